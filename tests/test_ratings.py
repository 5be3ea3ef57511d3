"""Ratings queries against their SQL statements, plus hand-made rows and laws."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from quarry.operators import ratings as R
from quarry.plans import ratings as plans

KEYED = {
    "user_mean_ratings": ["user_id"],
    "max_normalized_ratings": ["product_id"],
    "top_products": ["rank"],
    "top_products_per_year": ["year", "rank"],
    "product_rating_summary": ["product_id"],
    "top_reviewers": ["rank"],
    "daily_rating_counts": ["day"],
    "upsert_latest_ratings": ["user_id", "product_id"],
    "reviewer_rating_drift": ["user_id"],
    "rating_feed_rank_changes": ["product_id"],
    "top_products_without_best_rater": ["rank"],
}


def _rows(spark, records):
    t0 = dt.datetime(2022, 1, 1)
    data = [(p, u, r, t0 + dt.timedelta(days=i), t0 + dt.timedelta(days=i)) for i, (p, u, r) in enumerate(records)]
    return spark.createDataFrame(
        data, "product_id string, user_id string, rating double, rated_at timestamp_ntz, received_at timestamp_ntz"
    )


HAND = [
    ("p1", "u1", 5.0), ("p2", "u1", 1.0), ("p3", "u1", 1.0), ("p1", "u2", 4.0), ("p2", "u2", 2.0),
    ("p3", "u3", 3.0), ("p4", "u4", 5.0), ("p2", "u4", 3.0), ("p5", "u5", 3.0), ("p6", "u5", 1.0),
]


def test_hand_ranking(spark):
    ratings = _rows(spark, HAND + [("p9", None, 5.0), ("p9", "u9", float("nan")), ("p9", "u9", None)])
    top = R.top_products(ratings, 2).collect()
    assert [(r["rank"], r["product_id"], r["max_norm_rating"]) for r in top] == [(1, "p1", 2.666667), (2, "p4", 1.0)]
    scores = {r["product_id"]: r["max_norm_rating"] for r in R.max_normalized_ratings(ratings).collect()}
    assert scores.keys() == {"p1", "p2", "p3", "p4", "p5", "p6"}
    assert scores["p2"] == pytest.approx(-1.0) and scores["p6"] == pytest.approx(-1.0)
    assert scores["p3"] == pytest.approx(0.0)
    floored = {r["product_id"]: r["max_norm_rating"] for r in R.max_normalized_ratings(ratings, floor=-0.5).collect()}
    assert floored["p2"] == -0.5


def test_normalized_sum_to_zero_per_user(spark):
    ratings = _rows(spark, HAND + [("p7", "u1", 4.0)])
    sums = R.normalize_ratings(ratings).groupBy("user_id").agg(F.sum("norm_rating").alias("s")).collect()
    assert all(abs(r["s"]) < 1e-12 for r in sums)


def test_latest_merge_laws(spark):
    t = dt.datetime(2023, 5, 1)
    rows = [
        ("p1", "u1", 3.0, t, t), ("p1", "u1", 4.0, t + dt.timedelta(days=1), t + dt.timedelta(days=1)),
        ("p1", "u1", 1.0, t - dt.timedelta(days=9), t + dt.timedelta(days=30)),  # late and older
        ("p1", "u1", 2.0, t + dt.timedelta(days=1), t + dt.timedelta(days=1)),  # tie: higher rating wins
        ("p2 ", "u1", 5.0, t, t), ("p2", "u1", 5.0, t, t),
    ]
    df = spark.createDataFrame(rows, "product_id string, user_id string, rating double, rated_at timestamp_ntz, received_at timestamp_ntz")
    once = sorted(map(tuple, R.latest_ratings(df).collect()))
    a, b = df.limit(3), df.subtract(df.limit(3))
    empty = R.latest_ratings(df.limit(0))
    staged = R.merge_latest(R.merge_latest(R.merge_latest(empty, b), a), a)
    assert sorted(map(tuple, staged.collect())) == once
    assert len(once) == 3
    assert [r for r in once if r[0] == "u1" and r[1] == "p1"][0][2] == 4.0


def test_approx_distinct_reviewers_within_five_percent(spark, sf001):
    ratings = spark.read.parquet(f"{sf001}/product_ratings.parquet")
    exact = {
        r["product_id"]: r["n"]
        for r in ratings.filter(F.col("user_id").isNotNull()).groupBy("product_id").agg(F.count_distinct("user_id").alias("n")).collect()
    }
    got = {r["product_id"]: r["approx_users"] for r in plans.approx_distinct_reviewers_per_product(spark, sf001).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - n) <= 0.05 * n and got[k] >= 1 for k, n in exact.items())


def test_lower_medians_are_exact(spark):
    # Made-up times that crowd into few days, seconds and microseconds, with repeats.
    rng, start = random.Random(4), dt.datetime(2023, 3, 26, 1, 59, 59)
    steps = [dt.timedelta(days=1), dt.timedelta(hours=1), dt.timedelta(seconds=1), dt.timedelta(microseconds=1)]
    times = {f"u{n}": [start + rng.choice(steps) * rng.randrange(4) for _ in range(n)] for n in (1, 2, 9, 10, 11, 200, 3001)}
    rows = spark.createDataFrame([(u, t) for u, held in times.items() for t in held], "user_id string, rated_at timestamp_ntz").repartition(5)
    found = {r["user_id"]: (r["n_ratings"], r["split_at"]) for r in R.split_times(rows, 2).collect()}
    assert found == {u: (len(held), sorted(held)[(len(held) - 1) // 2]) for u, held in times.items() if len(held) >= 2}


def test_an_empty_feed_changes_no_rank(spark, odd):
    rows = spark.read.parquet(f"{odd}/product_ratings.parquet").withColumn("from_feed", F.lit(False))
    changes = R.rank_changes(R.scores_with_feed(rows), 10).collect()
    top = {r["product_id"]: (r["rank"], r["max_norm_rating"]) for r in R.top_products(rows, 10).collect()}
    assert {r["product_id"]: (r["rank_before"], r["score_before"]) for r in changes} == top
    assert {r["product_id"]: (r["rank_after"], r["score_after"]) for r in changes} == top
    assert R.rank_changes(R.scores_with_feed(rows.limit(0)), 10).count() == 0


def test_place_without_best_rater(spark):
    # u1 alone rates p3; p1 and p2 share their best score, p2 also with two raters
    records = [("p1", "u1", 5.0), ("p3", "u1", 3.0), ("p2", "u2", 5.0), ("p4", "u2", 3.0), ("p2", "u3", 4.0), ("p4", "u3", 2.0), ("p1", "u4", 3.0), ("p1", "u4", 3.0)]
    rows = _rows(spark, records)
    scores = R.best_two_scores(rows)
    found = [tuple(r) for r in R.ranks_without_best_rater(scores, rows, 3).orderBy("rank").collect()]
    assert found == [(1, "p1", 1.0, 2, 0.0, 2), (2, "p2", 1.0, 2, 1.0, 2), (3, "p3", -1.0, 1, None, None)]
    assert R.ranks_without_best_rater(R.best_two_scores(rows.limit(0)), rows.limit(0)).count() == 0
