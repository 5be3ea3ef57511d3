"""How far two labellings of the same points agree."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _pairs(count: Column) -> Column:
    """Twice the number of pairs among so many points, exact beyond 64 bits."""
    wide = count.cast("decimal(19, 0)")
    return F.sum(wide * (wide - 1))


def rand_index(points: DataFrame, first: str, second: str) -> DataFrame:
    """(rand_index): the share of all pairs of points that both labellings put together, or both apart.

    Pairs are counted from the table of how many points carry each two labels, never listed. Null with
    fewer than two points.
    """
    table = points.groupBy(first, second).agg(F.count(F.lit(1)).alias("n"))

    def together(by: list[str]) -> Column:
        return F.coalesce(table.groupBy(*by).agg(F.sum("n").alias("n")).agg(_pairs(F.col("n"))).scalar(), F.lit(0)).cast("double")

    total = together([])
    alike = total + 2 * together([first, second]) - together([first]) - together([second])
    return points.sparkSession.range(1).select(F.when(total > 0, alike / total).alias("rand_index"))
