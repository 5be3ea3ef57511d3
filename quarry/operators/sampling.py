"""Cluster sizes and repeatable per-cluster Poisson sampling.

A point of cluster j is kept when its hash variate u(point_id) is below t / n_j, so each point is
kept independently with probability min(t / n_j, 1). The variate depends only on the seed and the
point id: the sample is identical under any partitioning, ordering or task retry, and it only
grows as t grows. ``t`` may be a number or a column, so several sample sizes can be drawn in one
pass by replicating points over a ``t`` grouping column.

Every function takes ``by``: extra grouping columns that split the input into independent
clusterings (one per file, per month, per t, ...). Cluster sizes reach the points without moving
them: up to 64 sizes (checked with a bounded collect) are compiled into the sampling expression
as constants; more go through an equi-join on (by, cluster_id) with a one-row-per-cluster table
that adaptive execution broadcasts when small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.hashing import uniform_variate
from quarry.operators.groups import join_groups

DEFAULT_SEED = 42


def _t_col(t: int | Column) -> Column:
    if isinstance(t, Column):
        return t
    if t < 1:
        raise ValueError("the sample size t must be at least 1")
    return F.lit(int(t))


def cluster_sizes(points: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """(by..., cluster_id, cluster_size): points per cluster."""
    return points.groupBy(*by, "cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))


def flag_sample(
    points: DataFrame, t: int | Column, seed: int = DEFAULT_SEED, by: Sequence[str] = ()
) -> DataFrame:
    """Points with ``cluster_size`` and a boolean ``sampled`` column added."""
    sizes = cluster_sizes(points, by)
    u = uniform_variate(F.col("point_id"), seed)
    threshold = _t_col(t).cast("double") / F.col("cluster_size").cast("double")
    return join_groups(points, sizes, [*by, "cluster_id"]).withColumn("sampled", u < threshold)


def stratified_sample(
    points: DataFrame, t: int | Column, seed: int = DEFAULT_SEED, by: Sequence[str] = ()
) -> DataFrame:
    """The sampled points, with the input's columns."""
    return flag_sample(points, t, seed, by).filter("sampled").select(*points.columns)


def sample_sizes(
    points: DataFrame, t: int | Column, seed: int = DEFAULT_SEED, by: Sequence[str] = ()
) -> DataFrame:
    """(by..., cluster_id, cluster_size, sample_size), clusters with an empty sample included."""
    return (
        flag_sample(points, t, seed, by)
        .groupBy(*by, "cluster_id")
        .agg(
            F.first("cluster_size").alias("cluster_size"),
            F.count_if(F.col("sampled")).alias("sample_size"),
        )
    )
