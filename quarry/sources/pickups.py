"""Pickups as labelled points: the input of every clustering-quality job on ride data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

POINT_COLUMNS = ("point_id", "features", "cluster_id")


def _is_point() -> F.Column:
    return F.col("lat").isNotNull() & F.col("lon").isNotNull() & F.col("cluster_id").isNotNull()


def pickup_points(pickups: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """(point_id, features [lat, lon], cluster_id, keep...) for pickups with a place and a label.

    Coordinates are used as stored, so repeated places, repeated pickups under a new id and
    out-of-area points such as (0, 0) all stay separate points.
    """
    return pickups.filter(_is_point()).select(
        F.col("pickup_id").alias("point_id"),
        F.array(F.col("lat"), F.col("lon")).alias("features"),
        F.col("cluster_id"),
        *keep,
    )


def rejected_pickups(pickups: DataFrame) -> DataFrame:
    """Pickups that cannot be points: a null coordinate or a null label."""
    return pickups.filter(~_is_point())


def unlabelled_points(pickups: DataFrame) -> DataFrame:
    """(point_id, features [lat, lon]) for pickups with a place but no label."""
    return pickups.filter("lat is not null and lon is not null and cluster_id is null").select(
        F.col("pickup_id").alias("point_id"), F.array("lat", "lon").alias("features")
    )
