"""What a user will give a product, learned from earlier ratings.

A prediction is the user's usual rating plus what the product's raters give it above or below their own usual
ratings. Both are drawn towards the overall mean as long as there are few ratings to go by, so new users and
new products get a finite prediction as well. Everything is learned by aggregates over (user, product) pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.ratings import counted_ratings, split_times, user_product_pairs

#: How many ratings at the overall mean each user, and each product, starts with.
USER_PRIOR = 10.0
PRODUCT_PRIOR = 20.0


def split_by_time(ratings: DataFrame, percent: int = 80) -> tuple[DataFrame, DataFrame]:
    """The counted ratings up to the time by which ``percent`` of them were given, and the later ones."""
    rows = counted_ratings(ratings)
    split_at = split_times(rows.select(F.lit("everyone").alias("user_id"), "rated_at"), percent=percent).select("split_at").scalar()
    return rows.where(F.col("rated_at") <= split_at), rows.where(F.col("rated_at") > split_at)


def predict(train: DataFrame, test: DataFrame) -> DataFrame:
    """One row per (user_id, product_id) of ``test``, with its ``predicted_rating`` learned from ``train`` alone.

    Further columns: n_ratings, mean_rating and square_sum of the test ratings, and ``user_mean``, the user's mean
    training rating (or the mean of all training ratings), as the plain guess to compare with.
    """
    overall = train.agg(F.avg("rating")).scalar()
    users = train.groupBy("user_id").agg(
        F.avg("rating").alias("user_mean"),
        ((F.sum("rating") + USER_PRIOR * overall) / (F.count(F.lit(1)) + USER_PRIOR)).alias("usual"))
    products = user_product_pairs(train).join(users, "user_id").groupBy("product_id").agg(
        (F.sum(F.col("rating_sum") - F.col("n") * F.col("usual")) / (F.sum("n") + PRODUCT_PRIOR)).alias("above"))
    wanted = test.groupBy("user_id", "product_id").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("mean_rating"), F.sum(F.col("rating") * F.col("rating")).alias("square_sum"))
    return wanted.join(users, "user_id", "left").join(products, "product_id", "left").select(
        "user_id", "product_id", "n_ratings", "mean_rating", "square_sum", F.coalesce("user_mean", overall).alias("user_mean"),
        (F.coalesce("usual", overall) + F.coalesce("above", F.lit(0.0))).alias("predicted_rating"))


def held_out_errors(predicted: DataFrame) -> DataFrame:
    """(n_ratings, model_mse, user_mean_mse): mean squared errors over all test ratings."""
    def mse(guess: str):
        g = F.col(guess)
        return F.sum(F.col("square_sum") + F.col("n_ratings") * g * (g - 2 * F.col("mean_rating"))) / F.sum("n_ratings")

    return predicted.agg(F.sum("n_ratings").alias("n_ratings"), mse("predicted_rating").alias("model_mse"), mse("user_mean").alias("user_mean_mse"))
