"""Top-k helpers that keep the ranking work distributed.

A global top-k is ``orderBy(...).limit(k)``, which Spark runs as a per-partition top-k followed
by a k-row merge (``TakeOrderedAndProject``), so no full sort and no big single task. A top-k
per group filters a ``row_number`` window, which Spark turns into a partial per-partition group
limit before the shuffle, so each group ships at most k rows per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of ``df`` in ``order`` (which must be a total order), ranked 1..k."""
    if k < 1:
        raise ValueError("k must be at least 1")
    best = df.orderBy(*order).limit(k)
    # At most k rows reach this window, so one task numbering them is bounded by k.
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(
    df: DataFrame, k: int, group: Sequence[str], order: Sequence[Column], rank_col: str = "rank"
) -> DataFrame:
    """For each group, its first ``k`` rows in ``order``, ranked 1..k."""
    if k < 1:
        raise ValueError("k must be at least 1")
    w = Window.partitionBy(*group).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w))
    return ranked.filter(F.col(rank_col) <= k).withColumn(rank_col, F.col(rank_col).cast("int"))
