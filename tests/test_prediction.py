"""Predicted ratings: errors against the user means, and what predictions may depend on."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quarry.operators import prediction as P
from quarry.plans import ratings as plans


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_beats_user_means(spark, request, folder):
    path = request.getfixturevalue(folder)
    train, test = P.split_by_time(plans._ratings(spark, path))
    errors = P.held_out_errors(P.predict(train, test)).first()
    assert errors["n_ratings"] == test.count() and errors["model_mse"] < errors["user_mean_mse"]


def _rows(spark, records):
    start = dt.datetime(2023, 1, 1)
    return spark.createDataFrame([(p, u, r, start + dt.timedelta(hours=h)) for p, u, r, h in records],
                                 "product_id string, user_id string, rating double, rated_at timestamp_ntz")


HISTORY = [("good", "u1", 5.0, 0), ("bad", "u1", 1.0, 1), ("good", "u2", 5.0, 2), ("bad", "u2", 2.0, 3),
           ("good", "u3", 4.0, 4), ("bad", "u3", 1.0, 5), ("good", "kind", 5.0, 6), ("other", "kind", 5.0, 7)]


def test_split_leaves_ties_in_training(spark):
    """A row is tested when at least four fifths of all rows are earlier; rows of one time stay together."""
    train, test = P.split_by_time(_rows(spark, [("p", "u", 3.0, h) for h in (0, 1, 2, 3, 4, 5, 6, 7, 8, 9)]))
    assert (train.count(), test.count()) == (8, 2)
    train, test = P.split_by_time(_rows(spark, [("p", "u", 3.0, h) for h in (0, 1, 2, 3, 4, 5, 6, 7, 7, 9)]))
    assert (train.count(), test.count()) == (9, 1)


def test_draws_on_user_and_product_but_not_on_test_ratings(spark):
    wanted = [("good", "u1", 1.0, 90), ("good", "u1", 4.0, 91), ("bad", "u1", 5.0, 92), ("good", "kind", 2.0, 93), ("new", "stranger", 3.0, 94)]
    train, test = _rows(spark, HISTORY), _rows(spark, wanted)

    def guesses(rows):
        return {(r["user_id"], r["product_id"]): r["predicted_rating"] for r in P.predict(train, rows).collect()}

    found = guesses(test)
    assert len(found) == 4 and guesses(test.withColumn("rating", 6 - F.col("rating"))) == found
    assert found["u1", "good"] > found["u1", "bad"] and found["kind", "good"] > found["u1", "good"]
    assert found["stranger", "new"] == pytest.approx(sum(r for _, _, r, _ in HISTORY) / len(HISTORY))
    by_hand = sum((r - found[u, p]) ** 2 for p, u, r, _ in wanted) / len(wanted)
    assert P.held_out_errors(P.predict(train, test)).first()["model_mse"] == pytest.approx(by_hand)


def test_query_returns_one_row_per_pair(spark, sf0001):
    predicted = plans.predict_ratings(spark, sf0001)
    assert predicted.columns == ["user_id", "product_id", "n_ratings", "mean_rating", "predicted_rating"]
    assert predicted.count() == predicted.select("user_id", "product_id").distinct().count() > 0
    assert predicted.where("predicted_rating is null or isnan(predicted_rating)").count() == 0
