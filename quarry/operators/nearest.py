"""Nearest of many centers, found without measuring the distance to each of them.

The centers are sorted and cut into about as many boxes as each box has centers. A point cannot be nearer
to a center than to its box, nor farther than from the box's farthest corner. So only boxes that start no
farther off than some other box ends are opened, and distances are measured to their centers alone. The
bounds add up the same squares in the same order as the distance does, so rounding never closes a box that
holds the nearest center.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.vectors import squared_distance


def _boxes(centers: DataFrame) -> Column:
    """One array of boxes: their ranges in every dimension and their centers."""
    every = centers.agg(F.array_sort(F.collect_list(F.struct("center", "label"))).alias("every")).where(F.size("every") > 0)
    width = F.ceil(F.sqrt(F.size("every"))).cast("int")
    cut = every.select(F.transform(F.sequence(F.lit(1), F.size("every"), width), lambda i: F.slice("every", i, width)).alias("cut"))

    def spans(held: Column) -> Column:
        def span(i: Column) -> Column:
            values = F.transform(held, lambda c: F.get(c["center"], i))
            return F.struct(F.array_min(values).alias("low"), F.array_max(values).alias("high"))

        return F.transform(F.sequence(F.lit(0), F.size(F.get(held, F.lit(0))["center"]) - 1), span)

    return cut.select(F.transform("cut", lambda held: F.struct(spans(held).alias("spans"), held.alias("held"))).alias("boxes")).scalar()


def _sum_of_squares(gaps: Column) -> Column:
    return F.aggregate(gaps, F.lit(0.0), lambda total, gap: total + gap * gap)


def add_nearest(points: DataFrame, centers: DataFrame) -> DataFrame:
    """``points`` with ``nearest``: the squared distance (``sqdist``) and ``label`` of the nearest center.

    ``centers`` has (label, center), one row per center, and travels to every task as one value. Ties go to
    the smaller label; ``nearest`` is null when there are no centers. Points and centers must have the same
    number of coordinates.
    """
    x = F.col("features")

    def closest(box: Column) -> Column:
        return _sum_of_squares(F.zip_with(x, box["spans"], lambda v, s: F.greatest(s["low"] - v, v - s["high"], F.lit(0.0))))

    def farthest(box: Column) -> Column:
        return _sum_of_squares(F.zip_with(x, box["spans"], lambda v, s: F.greatest(F.abs(s["low"] - v), F.abs(v - s["high"]))))

    def measured(center: Column) -> Column:
        distance = F.when(F.size(x) == F.size(center["center"]), squared_distance(x, center["center"])).otherwise(
            F.raise_error(F.lit("point and center differ in dimension")))
        return F.struct(distance.alias("sqdist"), center["label"].alias("label"))

    step = points.withColumn("_boxes", _boxes(centers))
    step = step.withColumn("_reach", F.array_min(F.transform("_boxes", farthest)))
    opened = F.flatten(F.transform(F.filter("_boxes", lambda box: F.coalesce(closest(box) <= F.col("_reach"), F.lit(True))), lambda box: box["held"]))
    return step.withColumn("nearest", F.array_min(F.transform(opened, measured))).drop("_boxes", "_reach")
