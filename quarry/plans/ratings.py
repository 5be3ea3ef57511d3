"""Named ratings queries over the ``product_ratings`` table of a folder.

Each function takes ``(spark, folder)`` and returns a lazy DataFrame; only
:func:`dedupe_product_ratings` and :func:`upsert_latest_ratings` write tables, because keeping a
deduplicated or merged table is their job.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import prediction as P
from quarry.operators import ratings as R
from quarry.session import run_folder
from quarry.sources import rating_lines as RL
from quarry.sources.tables import read_table

LOG = logging.getLogger(__name__)

TOP_T = 10
TOP_REVIEWERS_K = 10


def _ratings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "product_ratings")


def user_mean_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's number of counted ratings and mean rating."""
    return R.user_mean_ratings(_ratings(spark, folder))


def normalize_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Each counted rating minus its user's mean, one row per counted row."""
    return R.normalize_ratings(_ratings(spark, folder))


def max_normalized_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Each product's best rating relative to the rating user's own mean."""
    return R.max_normalized_ratings(_ratings(spark, folder))


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    """The ten products with the highest maximum user-normalized rating."""
    return R.top_products(_ratings(spark, folder), TOP_T)


def top_products_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Per rating year, the ten best products by maximum user-normalized rating."""
    return R.top_products_per_year(_ratings(spark, folder), TOP_T)


def product_rating_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per product: ratings, distinct raters, mean rating and best normalized rating."""
    return R.product_rating_summary(_ratings(spark, folder))


def top_reviewers(spark: SparkSession, folder: str) -> DataFrame:
    """The ten users with the most counted ratings."""
    return R.top_reviewers(_ratings(spark, folder), TOP_REVIEWERS_K)


def daily_rating_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per day a rating was given: ratings, raters and mean rating."""
    return R.daily_rating_counts(_ratings(spark, folder))


def approx_distinct_reviewers_per_product(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct raters per product, within a few percent."""
    return R.approx_distinct_reviewers(_ratings(spark, folder))


def dedupe_product_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ratings with exact re-sends collapsed, and return the written table."""
    out = run_folder(spark, "dedupe_product_ratings") + "/ratings"
    R.dedupe_ratings(_ratings(spark, folder)).write.parquet(out)
    return spark.read.parquet(out)


def upsert_latest_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the ratings, one received year at a time, into a latest-rating table.

    Each merge writes a new version of the table from the previous version plus the chunk, so a
    failed merge leaves the previous version intact and re-running it gives the same result.
    """
    ratings = _ratings(spark, folder)
    root = run_folder(spark, "upsert_latest_ratings")
    years = [
        r["y"]
        for r in ratings.select(F.year("received_at").alias("y")).distinct().orderBy("y").collect()
    ]
    current = R.latest_ratings(ratings.limit(0))
    for version, year in enumerate(years):
        start, end = (F.lit(f"{y}-01-01").cast("timestamp_ntz") for y in (year, year + 1))
        chunk = ratings.filter((F.col("received_at") >= start) & (F.col("received_at") < end))
        path = f"{root}/v{version:06d}"
        R.merge_latest(current, chunk).write.parquet(path)
        current = spark.read.parquet(path)
    return current


DRIFT_MIN_RATINGS = 10


def reviewer_rating_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Per user with at least ten ratings: mean rating before and after their median rating time."""
    return R.rating_drift(_ratings(spark, folder), DRIFT_MIN_RATINGS)


def rating_feed_rank_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Products that enter, leave or move within the top ten when the raw ratings feed is loaded.

    Writes the feed's records and its malformed lines, then the ratings table extended by the feed (without
    times, which the feed's records lack), and ranks from that table.
    """
    root = run_folder(spark, "rating_feed_rank_changes")
    RL.ingest(read_table(spark, folder, "rating_lines"), f"{root}/feed", f"{root}/quarantine")
    feed = spark.read.parquet(f"{root}/feed").select("product_id", "user_id", "rating", F.lit(True).alias("from_feed"))
    _ratings(spark, folder).withColumn("from_feed", F.lit(False)).unionByName(feed, allowMissingColumns=True).write.parquet(f"{root}/ratings")
    R.scores_with_feed(spark.read.parquet(f"{root}/ratings")).write.parquet(f"{root}/scores")
    return R.rank_changes(spark.read.parquet(f"{root}/scores"), TOP_T)


def top_products_without_best_rater(spark: SparkSession, folder: str) -> DataFrame:
    """How far each of the ten top products would fall without the one reviewer who rated it best."""
    ratings = _ratings(spark, folder)
    out = run_folder(spark, "top_products_without_best_rater") + "/scores"
    R.best_two_scores(ratings).write.parquet(out)
    return R.ranks_without_best_rater(spark.read.parquet(out), ratings, TOP_T)


TRAINING_PERCENT = 80


def predict_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the latest fifth of the ratings from the earlier ones.

    Writes the predictions and, beside them, the test error of the model and of the user means, which is also
    logged. Returns the predictions.
    """
    root = run_folder(spark, "predict_ratings")
    train, test = P.split_by_time(_ratings(spark, folder), TRAINING_PERCENT)
    P.predict(train, test).write.parquet(f"{root}/predictions")
    predicted = spark.read.parquet(f"{root}/predictions")
    P.held_out_errors(predicted).write.parquet(f"{root}/errors")
    LOG.info("test errors: %s", spark.read.parquet(f"{root}/errors").first())
    return predicted.select("user_id", "product_id", "n_ratings", "mean_rating", "predicted_rating")
