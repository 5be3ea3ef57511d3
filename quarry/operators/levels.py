"""Silhouettes of nested subsets of the same points, from one pass for summaries and one for scores.

Each point has a ``ring``: the first of several growing subsets ("levels") that it belongs to. The points
between two subsets are summarised once, and a subset's clusters are merged from the rings inside it. So
many sample sizes, or several cutoffs for outliers, cost no more passes over the points than one does, and
no point is copied. Merging only ever adds, so nothing is lost to rounding when most of a cluster's squared
distance lies in points that a level leaves out.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.hashing import uniform_variate
from quarry.functions.vectors import squared_distance
from quarry.operators.groups import join_groups
from quarry.operators.nearest import add_nearest
from quarry.operators.sampling import DEFAULT_SEED, cluster_sizes
from quarry.operators.silhouette import cluster_moments

SUMS = ("n_points", "n_inside", "inside", "whole", "estimate")


def _merged(rings: Column) -> Column:
    """Size, centroid and squared distances of the points of several rings together.

    A coordinate on which all rings agree is kept as it is, so coincident points stay at distance 0.
    """
    size = F.aggregate(rings, F.lit(0).cast("bigint"), lambda total, r: total + r["n_points"])

    def mean(first: Column, i: Column) -> Column:
        total = F.aggregate(rings, F.lit(0.0), lambda held, r: held + r["n_points"] * F.get(r["centroid"], i))
        return F.when(F.forall(rings, lambda r: F.get(r["centroid"], i) == first), first).otherwise(total / size)

    centroid = F.transform(F.get(rings, F.lit(0))["centroid"], mean)
    return F.struct(size.alias("m"), centroid.alias("centroid"))


def _level_summaries(points: DataFrame, levels: int, by: Sequence[str]) -> DataFrame:
    """(by..., clusters): for each level an array of its clusters with n (all points), m, centroid and sse."""
    rings = cluster_moments(points, [*by, "ring"]).groupBy(*by, "cluster_id").agg(
        F.sum("n_points").alias("n"), F.array_sort(F.collect_list(F.struct("ring", "n_points", "centroid", "sse"))).alias("rings"))
    each = rings.select(*by, "cluster_id", "n", "rings", F.explode(F.array(*map(F.lit, range(levels)))).alias("level"))
    inside = each.withColumn("rings", F.filter("rings", lambda r: r["ring"] <= F.col("level"))).withColumn("all", _merged(F.col("rings")))
    sse = F.aggregate("rings", F.lit(0.0), lambda total, r: total + r["sse"] + r["n_points"] * squared_distance(r["centroid"], F.col("all.centroid")))
    return inside.select(*by, "level", F.struct("cluster_id", "n", "all.m", "all.centroid", sse.alias("sse")).alias("cluster")).groupBy(
        *by, "level").agg(F.collect_list("cluster").alias("held")).groupBy(*by).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("level", "held"))), lambda level: level["held"]).alias("clusters"))


def _pack_points(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of points: one row for each group in a batch, so that a group's summaries join it once."""
    for batch in batches:
        groups = batch.column("group").to_numpy()
        for group in np.unique(groups).tolist():
            held = batch.filter(pa.array(groups == group))
            sizes = np.unique(pc.list_value_length(held.column("features")).to_numpy())
            if len(sizes) > 1:
                raise ValueError("points of one clustering differ in dimension")
            values = held.column("features").flatten().to_numpy()
            yield pa.RecordBatch.from_pydict({
                "group": pa.array([group], pa.int64()), "features": [values.tobytes()],
                "cluster": [held.column("cluster").to_numpy().tobytes()], "ring": [held.column("ring").to_numpy().tobytes()]})


def _silhouettes(totals: np.ndarray, sizes: np.ndarray, own: np.ndarray) -> np.ndarray:
    """Coefficients from distance sums to every cluster (infinite for clusters to ignore) and their divisors."""
    means = totals / sizes
    rows = np.arange(len(means))
    a = means[rows, own]
    means[rows, own] = np.inf
    b = means.min(axis=1)
    top = np.maximum(a, b)
    with np.errstate(invalid="ignore", divide="ignore"):
        return np.where(np.isinf(b), 1.0, np.where(top == 0, 0.0, (b - a) / top))


def _score_levels(points: DataFrame, levels: int, by: Sequence[str], expected: Sequence[int]) -> DataFrame:
    """(by..., cluster_id, level, n_points, n_inside, inside, whole, estimate): sums of silhouettes per cluster and level.

    ``whole`` scores all points of the cluster among the level's points, ``inside`` only those of the level.
    ``estimate`` scores all points, but divides by a cluster's ``expected`` sample size at each level and takes
    an empty sample to be at distance 0. Points travel in blocks, each with the summaries of its group.
    """
    group, cluster = F.xxhash64(F.lit(0), *by), F.xxhash64("cluster_id")
    packed = points.select(group.alias("group"), "features", cluster.alias("cluster"), "ring").mapInArrow(
        _pack_points, "group bigint, features binary, cluster binary, ring binary")
    summaries = _level_summaries(points, levels, by).select(group.alias("group"), F.transform("clusters", lambda held: F.transform(
        held, lambda c: c.withField("cluster", F.xxhash64(c["cluster_id"])).dropFields("cluster_id"))).alias("clusters"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                ring, clusters = np.frombuffer(block["ring"], np.int32), np.frombuffer(block["cluster"], np.int64)
                x = np.frombuffer(block["features"], np.float64).reshape(len(ring), -1)
                for level, held in enumerate(block["clusters"]):
                    names, place = np.unique([c["cluster"] for c in held], return_index=True)
                    own = place[np.searchsorted(names, clusters)]
                    m, n, sse = (np.array([c[k] for c in held], np.float64) for k in ("m", "n", "sse"))
                    totals = np.full((len(x), len(held)), np.inf)
                    for j, c in enumerate(held):
                        if c["m"]:
                            if len(c["centroid"]) != x.shape[1]:
                                raise ValueError("point and cluster differ in dimension")
                            totals[:, j] = m[j] * ((x - np.array(c["centroid"])) ** 2).sum(axis=1) + sse[j]
                    of_level = ring <= level
                    whole = _silhouettes(totals, np.maximum(m, 1), own)
                    estimate = _silhouettes(np.where(m > 0, totals, 0), np.minimum(expected[level], n), own)
                    sums = [np.bincount(own, w, len(held)) for w in (None, of_level, np.where(of_level, whole, 0), whole, estimate)]
                    columns = [pa.array(np.full(len(held), block["group"])), pa.array([c["cluster"] for c in held], pa.int64()),
                               pa.array(np.full(len(held), level), pa.int32()), *(pa.array(v.astype(t)) for v, t in zip(sums, [int, int, float, float, float]))]
                    yield pa.RecordBatch.from_arrays(columns, ["group", "cluster", "level", *SUMS])

    scored = join_groups(packed, summaries, ["group"]).mapInArrow(
        score, "group bigint, cluster bigint, level int, n_points bigint, n_inside bigint, inside double, whole double, estimate double")
    names = cluster_sizes(points, by).select(group.alias("group"), cluster.alias("cluster"), *by, "cluster_id")
    return scored.groupBy("group", "cluster", "level").agg(*[F.sum(c).alias(c) for c in SUMS]).join(
        names, ["group", "cluster"]).select(*by, "cluster_id", "level", *SUMS)


def silhouette_reports(points: DataFrame, ts: Sequence[int], seed: int = DEFAULT_SEED, by: Sequence[str] = ()) -> DataFrame:
    """(by..., t, n_points, n_clusters, sample_size, approx_silh_full, exact_silh_sample, exact_silh_full) for every t.

    Every t draws its sample from the same hash values, so a larger t keeps a superset. All points form the
    last level, which gives the exact score along the way.
    """
    ts = sorted({int(t) for t in ts})
    if not ts or ts[0] < 1:
        raise ValueError("sample sizes t must be at least 1")
    sized = join_groups(points, cluster_sizes(points, by), [*by, "cluster_id"]).withColumn("_u", uniform_variate(F.col("point_id"), seed))
    left_out = [(F.col("_u") >= F.lit(float(t)) / F.col("cluster_size").cast("double")).cast("int") for t in ts]
    ringed = sized.select(*by, "features", "cluster_id", sum(left_out).alias("ring"))
    sums = _score_levels(ringed, len(ts) + 1, by, [*ts, 2**62])
    per_level = sums.groupBy(*by, "level").agg(*[F.sum(c).alias(c) for c in SUMS], F.count(F.lit(1)).alias("n_clusters"))
    exact = F.max(F.when(F.col("level") == len(ts), F.col("whole"))).over(Window.partitionBy(*by))
    return per_level.withColumn("exact", exact).where(F.col("level") < len(ts)).select(
        *by, F.get(F.array(*map(F.lit, ts)), F.col("level")).cast("bigint").alias("t"), "n_points", "n_clusters",
        F.col("n_inside").alias("sample_size"), (F.col("estimate") / F.col("n_points")).alias("approx_silh_full"),
        F.try_divide("inside", "n_inside").alias("exact_silh_sample"), (F.col("exact") / F.col("n_points")).alias("exact_silh_full"))


def outlier_sensitivity(points: DataFrame, cutoffs: Sequence[float]) -> DataFrame:
    """(cutoff, cluster_id, n_points, n_outliers, mean_silhouette, mean_silhouette_kept) per cutoff and cluster.

    A point is an outlier when it lies farther than the cutoff from the centroid of every cluster. The last
    column is the cluster's mean when the outliers of all clusters are left out, null when nothing remains.
    """
    cutoffs = sorted({float(c) for c in cutoffs})
    centers = cluster_moments(points).select(F.col("cluster_id").alias("label"), F.col("centroid").alias("center"))
    distance = F.sqrt(F.col("nearest.sqdist"))
    ringed = add_nearest(points.select("features", "cluster_id"), centers).withColumn(
        "ring", sum((distance > c).cast("int") for c in cutoffs)).drop("nearest")
    sums = _score_levels(ringed, len(cutoffs) + 1, [], [2**62] * (len(cutoffs) + 1))
    whole = F.max(F.when(F.col("level") == len(cutoffs), F.col("whole"))).over(Window.partitionBy("cluster_id"))
    return sums.withColumn("all", whole).where(F.col("level") < len(cutoffs)).select(
        F.get(F.array(*map(F.lit, cutoffs)), F.col("level")).alias("cutoff"), "cluster_id", "n_points",
        (F.col("n_points") - F.col("n_inside")).alias("n_outliers"), (F.col("all") / F.col("n_points")).alias("mean_silhouette"),
        F.try_divide("inside", "n_inside").alias("mean_silhouette_kept"))
