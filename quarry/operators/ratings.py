"""Ratings: user means, user-normalized ratings and product rankings.

A rating's normalized value is the rating minus the mean of all of its user's counted ratings.
A product's score is the largest normalized rating it received. Counted rows have a non-null
user and a finite, non-null rating; repeated rows all count, and ids compare exactly.

Scale notes. One reviewer may hold a large share of all rows, so no step sends a user's raw rows
to one task: user statistics are hash aggregates (combined map-side before the shuffle), and the
user mean reaches each row through an equi-join that adaptive execution can broadcast when the
user table is small or split when one user's partition is skewed. Product scores first collapse
the rows to one per (user, product) pair, since only the pair's best rating can be a maximum.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from quarry.functions.numbers import is_finite
from quarry.operators.ranking import top_k, top_k_per_group

SCORE_DECIMALS = 6


def counted_ratings(ratings: DataFrame) -> DataFrame:
    """Rows that take part: non-null user_id and a finite, non-null rating."""
    return ratings.filter(F.col("user_id").isNotNull() & is_finite(F.col("rating")))


def user_mean_ratings(ratings: DataFrame) -> DataFrame:
    """(user_id, n_ratings, mean_rating) over counted rows."""
    return (
        counted_ratings(ratings)
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("mean_rating"))
    )


def normalize_ratings(ratings: DataFrame) -> DataFrame:
    """Every counted row with ``norm_rating = rating - mean of the user's counted ratings``."""
    rows = counted_ratings(ratings)
    means = rows.groupBy("user_id").agg(F.avg("rating").alias("_user_mean"))
    return (
        rows.join(means, "user_id")
        .withColumn("norm_rating", F.col("rating") - F.col("_user_mean"))
        .select(*ratings.columns, "norm_rating")
    )


def user_product_pairs(ratings: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per (by..., user_id, product_id): how many counted ratings, their sum and maximum."""
    return (
        counted_ratings(ratings)
        .groupBy(*by, "user_id", "product_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("rating").alias("rating_sum"),
            F.max("rating").alias("rating_max"),
        )
    )


def _with_user_mean(pairs: DataFrame, ratings: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``pairs`` with each user's mean, taken from the rows, so that pairs are only shuffled once."""
    means = counted_ratings(ratings).groupBy(*by, "user_id").agg(F.avg("rating").alias("user_mean"))
    return pairs.join(means, [*by, "user_id"])


def max_normalized_ratings(ratings: DataFrame, floor: float | None = None, by: Sequence[str] = ()) -> DataFrame:
    """(by..., product_id, max_norm_rating): each product's largest user-normalized rating.

    The true maximum is kept even when negative; pass ``floor`` to clamp scores from below. ``by`` names
    columns that split the rows into independent sets, such as files.
    """
    pairs = _with_user_mean(user_product_pairs(ratings, by), ratings, by)
    scores = pairs.groupBy(*by, "product_id").agg(
        F.max(F.col("rating_max") - F.col("user_mean")).alias("max_norm_rating")
    )
    if floor is not None:
        scores = scores.withColumn(
            "max_norm_rating", F.greatest(F.col("max_norm_rating"), F.lit(float(floor)))
        )
    return scores


def _ranked_scores(scores: DataFrame) -> DataFrame:
    return scores.withColumn(
        "max_norm_rating", F.round(F.col("max_norm_rating"), SCORE_DECIMALS) + F.lit(0.0)
    )


def _score_order():
    return [F.col("max_norm_rating").desc(), F.col("product_id").asc()]


def rank_scores(scores: DataFrame, t: int = 10, keep: Sequence[str] = ()) -> DataFrame:
    """(rank, product_id, max_norm_rating, keep...): the ``t`` best of a (product_id, max_norm_rating) table.

    Scores are rounded to six decimals (halves away from zero) before ranking, and ties go to
    the smaller product_id, so the list is the same on every run.
    """
    best = top_k(_ranked_scores(scores), t, _score_order())
    return best.select("rank", "product_id", "max_norm_rating", *keep)


def top_products(ratings: DataFrame, t: int = 10) -> DataFrame:
    """(rank, product_id, max_norm_rating): the ``t`` products with the best scores."""
    return rank_scores(max_normalized_ratings(ratings), t)


def top_products_by(ratings: DataFrame, by: Sequence[str], t: int = 10) -> DataFrame:
    """(by..., rank, product_id, max_norm_rating): the ``t`` best products of each set of rows by itself."""
    scores = _ranked_scores(max_normalized_ratings(ratings, by=by))
    return top_k_per_group(scores, t, by, _score_order()).select(*by, "rank", "product_id", "max_norm_rating")


def top_products_per_year(ratings: DataFrame, t: int = 10) -> DataFrame:
    """(year, rank, product_id, max_norm_rating): the ``t`` best products of each rating year.

    User means are taken over all years; a product's yearly score is its best normalized rating
    given in that calendar year of ``rated_at``.
    """
    dated = counted_ratings(ratings).withColumn("year", F.year("rated_at"))
    pairs = user_product_pairs(dated, ["year"])
    scores = (
        _with_user_mean(pairs, ratings)
        .groupBy("year", "product_id")
        .agg(F.max(F.col("rating_max") - F.col("user_mean")).alias("max_norm_rating"))
    )
    best = top_k_per_group(_ranked_scores(scores), t, ["year"], _score_order())
    return best.select(F.col("year").cast("int"), "rank", "product_id", "max_norm_rating")


def product_rating_summary(ratings: DataFrame) -> DataFrame:
    """(product_id, n_ratings, n_users, mean_rating, max_norm_rating) per rated product."""
    pairs = _with_user_mean(user_product_pairs(ratings), ratings)
    return pairs.groupBy("product_id").agg(
        F.sum("n").alias("n_ratings"),
        F.count(F.lit(1)).alias("n_users"),
        (F.sum("rating_sum") / F.sum("n")).alias("mean_rating"),
        F.max(F.col("rating_max") - F.col("user_mean")).alias("max_norm_rating"),
    )


def top_reviewers(ratings: DataFrame, k: int = 10) -> DataFrame:
    """(rank, user_id, n_ratings, n_products, mean_rating): the ``k`` users with most ratings."""
    users = user_product_pairs(ratings).groupBy("user_id").agg(
        F.sum("n").alias("n_ratings"),
        F.count(F.lit(1)).alias("n_products"),
        (F.sum("rating_sum") / F.sum("n")).alias("mean_rating"),
    )
    best = top_k(users, k, [F.col("n_ratings").desc(), F.col("user_id").asc()])
    return best.select("rank", "user_id", "n_ratings", "n_products", "mean_rating")


def daily_rating_counts(ratings: DataFrame) -> DataFrame:
    """(day, n_ratings, n_users, mean_rating) per calendar day of ``rated_at``, late rows included."""
    return (
        counted_ratings(ratings)
        .withColumn("day", F.to_date("rated_at"))
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("n_ratings"),
            F.count_distinct("user_id").alias("n_users"),
            F.avg("rating").alias("mean_rating"),
        )
    )


def approx_distinct_reviewers(ratings: DataFrame, lg_k: int = 14) -> DataFrame:
    """(product_id, approx_users): HyperLogLog estimate of distinct users per product.

    Each product keeps a DataSketches HLL sketch with 2^lg_k buckets (relative standard error
    about 1.04 / sqrt(2^lg_k), 0.8% at the default). A sketch stays an exact compact list while
    a product has few raters, so memory follows the data, and partial sketches merge map-side.
    """
    return (
        ratings.filter(F.col("user_id").isNotNull())
        .groupBy("product_id")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), "user_id"), lg_k)).alias("approx_users"))
        .withColumn("approx_users", F.greatest(F.col("approx_users"), F.lit(1)).cast("long"))
    )


def dedupe_ratings(ratings: DataFrame) -> DataFrame:
    """Exact copies collapsed to one row each, with ``n_copies``; null and NaN match themselves."""
    return ratings.groupBy(*ratings.columns).agg(F.count(F.lit(1)).alias("n_copies"))


LATEST_ORDER = ("rated_at", "received_at", "rating")


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """One row per (user_id, product_id): the record with the latest rated_at, then received_at,
    then the higher rating. Taking a maximum is order-free and idempotent, so merging chunks in any
    order, or a chunk twice, gives the same table.
    """
    best = F.max(F.struct(*[F.col(c) for c in LATEST_ORDER])).alias("best")
    return (
        counted_ratings(ratings)
        .groupBy("user_id", "product_id")
        .agg(best)
        .select("user_id", "product_id", *[F.col(f"best.{c}").alias(c) for c in ("rating", "rated_at", "received_at")])
    )


def merge_latest(target: DataFrame, chunk: DataFrame) -> DataFrame:
    """Merge a chunk of rating records into a latest-rating table keyed by (user_id, product_id)."""
    cols = ["user_id", "product_id", "rating", "rated_at", "received_at"]
    return latest_ratings(target.select(*cols).unionByName(chunk.select(*cols)))


def split_times(rows: DataFrame, at_least: int = 1, percent: int = 50) -> DataFrame:
    """(user_id, n_ratings, split_at): the earliest rated_at by which ``percent`` of a user's ratings were given.

    Users with fewer than ``at_least`` rows are left out; at 50 percent the time is the lower median. It is
    selected in steps: rows are counted per day, then only those of the time's day per second, then only those
    of its second per exact time. Each step sorts counts, of which a user has no more than there are days,
    seconds in a day or microseconds in a second, however many ratings the user gave.
    """
    time = F.col("rated_at")
    steps = {"_day": F.to_date(time), "_second": 3600 * F.hour(time) + 60 * F.minute(time) + F.second(time), "_time": time}
    rows = rows.select("user_id", time, *[step.alias(name) for name, step in steps.items()])
    left, found = rows, None
    for name in steps:
        counts = left.groupBy("user_id", name).agg(F.count(F.lit(1)).alias("_n"))
        user = Window.partitionBy("user_id")
        upto = F.sum("_n").over(user.orderBy(name).rowsBetween(Window.unboundedPreceding, Window.currentRow))
        if found is None:
            counts = counts.withColumn("n_ratings", F.sum("_n").over(user)).where(F.col("n_ratings") >= at_least).withColumn(
                "_place", F.ceil(F.col("n_ratings") * percent / 100))
        else:
            counts = counts.join(found.select("user_id", "n_ratings", "_place"), "user_id")
        found = counts.withColumn("_upto", upto).where((F.col("_upto") >= F.col("_place")) & (F.col("_upto") - F.col("_n") < F.col("_place"))).select(
            "user_id", name, "n_ratings", (F.col("_place") - F.col("_upto") + F.col("_n")).alias("_place"))
        left = left.join(found.select("user_id", name), ["user_id", name])
    return found.select("user_id", "n_ratings", F.col("_time").alias("split_at"))


def rating_drift(ratings: DataFrame, min_ratings: int = 10) -> DataFrame:
    """(user_id, n_ratings, split_at, n_before, n_after, mean_before, mean_after, drift).

    For each user with at least ``min_ratings`` counted ratings, ``split_at`` is the lower median of the
    user's rated_at times; ratings at or before it form the first half. ``drift`` is the mean of the later
    ratings minus the mean of the earlier ones, null when every rating shares the median time. One heavy
    reviewer never lands in a single task.
    """
    rows = counted_ratings(ratings)
    early = F.col("rated_at") <= F.col("split_at")
    halves = (
        rows.join(split_times(rows, min_ratings), "user_id")
        .groupBy("user_id", "n_ratings", "split_at")
        .agg(
            F.count_if(early).alias("n_before"),
            F.count_if(~early).alias("n_after"),
            F.avg(F.when(early, F.col("rating"))).alias("mean_before"),
            F.avg(F.when(~early, F.col("rating"))).alias("mean_after"),
        )
    )
    return halves.withColumn("drift", F.col("mean_after") - F.col("mean_before"))


def scores_with_feed(rows: DataFrame) -> DataFrame:
    """(product_id, before, after): each product's rounded score without and with the rows of a feed.

    ``rows`` holds the ratings and the feed, told apart by ``from_feed``. User means and the best rating of
    every pair are taken for both sets in the same aggregates. ``before`` is null for products that only the
    feed rates.
    """
    known = ~F.col("from_feed")
    rows = counted_ratings(rows)
    means = rows.groupBy("user_id").agg(F.avg(F.when(known, F.col("rating"))).alias("mean_before"), F.avg("rating").alias("mean_after"))
    pairs = rows.groupBy("user_id", "product_id").agg(
        F.max(F.when(known, F.col("rating"))).alias("best_before"), F.max("rating").alias("best_after"))
    return pairs.join(means, "user_id").groupBy("product_id").agg(*[
        (F.round(F.max(F.col(f"best_{side}") - F.col(f"mean_{side}")), SCORE_DECIMALS) + F.lit(0.0)).alias(side) for side in ("before", "after")])


def rank_changes(scores: DataFrame, t: int = 10) -> DataFrame:
    """(product_id, rank_before, score_before, rank_after, score_after) of products in either top ``t``.

    A product outside a top list is ranked by counting the products ahead of it, which takes one pass over
    ``scores`` for all of them and no sorting.
    """
    top = {}
    for side in ("before", "after"):
        for row in scores.where(F.col(side).isNotNull()).orderBy(F.desc(side), "product_id").limit(t).collect():
            top[row["product_id"]] = row

    def rank(row: Row, side: str) -> Column:
        if row[side] is None:
            return F.lit(None).cast("bigint")
        tied = (F.col(side) == row[side]) & (F.col("product_id") < row["product_id"])
        return 1 + F.count_if((F.col(side) > row[side]) | tied)

    listed = [F.struct(
        F.lit(row["product_id"]).alias("product_id"), rank(row, "before").alias("rank_before"), F.lit(row["before"]).cast("double").alias("score_before"),
        rank(row, "after").alias("rank_after"), F.lit(row["after"]).alias("score_after")) for row in top.values()]
    kind = "array<struct<product_id:string,rank_before:bigint,score_before:double,rank_after:bigint,score_after:double>>"
    return scores.agg(F.array(*listed).cast(kind).alias("listed")).select(F.inline("listed"))


def best_two_scores(ratings: DataFrame) -> DataFrame:
    """(product_id, score, score_without): each product's score, and its score without its best rater.

    Both are rounded; ``score_without`` is the second highest of all users' best normalized ratings, null for
    products with a single rater. Only two pairs per product and partition reach the shuffle by product.
    """
    pairs = _with_user_mean(user_product_pairs(ratings), ratings).select(
        "product_id", "user_id", (F.round(F.col("rating_max") - F.col("user_mean"), SCORE_DECIMALS) + F.lit(0.0)).alias("best"))
    best = top_k_per_group(pairs, 2, ["product_id"], [F.col("best").desc(), F.col("user_id").asc()])
    return best.groupBy("product_id").agg(F.max("best").alias("score"), F.max(F.when(F.col("rank") == 2, F.col("best"))).alias("score_without"))


def ranks_without_best_rater(scores: DataFrame, ratings: DataFrame, t: int = 10) -> DataFrame:
    """(rank, product_id, max_norm_rating, n_users, score_without, rank_without) of the ``t`` best products.

    ``scores`` comes from :func:`best_two_scores`. ``rank_without`` is the place a product would take with
    ``score_without`` while all others keep their scores; it is counted in one pass over ``scores``.
    """
    top = rank_scores(scores.select("product_id", F.col("score").alias("max_norm_rating"), "score_without"), t, ["score_without"]).collect()
    users = counted_ratings(ratings).where(F.col("product_id").isin([row["product_id"] for row in top])).groupBy("product_id").agg(
        F.count_distinct("user_id").alias("n_users"))

    def rank(row: Row) -> Column:
        if row["score_without"] is None:
            return F.lit(None).cast("bigint")
        tied = (F.col("score") == row["score_without"]) & (F.col("product_id") < row["product_id"])
        return 1 + F.count_if((F.col("product_id") != row["product_id"]) & ((F.col("score") > row["score_without"]) | tied))

    listed = [F.struct(*[F.lit(row[c]) for c in ("rank", "product_id", "max_norm_rating", "score_without")], rank(row)) for row in top]
    kind = "array<struct<rank:int,product_id:string,max_norm_rating:double,score_without:double,rank_without:bigint>>"
    return scores.agg(F.array(*listed).cast(kind).alias("listed")).select(F.inline("listed")).join(users, "product_id").select(
        "rank", "product_id", "max_norm_rating", "n_users", "score_without", "rank_without")
