"""Silhouette coefficients under squared Euclidean distance, computed from cluster moments.

Definitions (no square root anywhere): d(p, q) = sum_i (p_i - q_i)^2. For a point p and a cluster
j, D_j(p) is the mean of d(p, q) over the points q of j, p itself included when j is p's own
cluster. a = D of p's own cluster, b = the least D over the other clusters (null when there is
none), and s = (b - a) / max(a, b), with s = 0 when a = b = 0 and s = 1 when b is null. A
singleton cluster therefore has a = 0 and s = 1.

Pairwise distances are never materialised. For a set S_j with m_j points, centroid mu_j and
SSE_j = sum_{q in S_j} |q - mu_j|^2, the identity

    sum_{q in S_j} |p - q|^2  =  m_j * |p - mu_j|^2 + SSE_j

turns every D_j(p) into a few array operations against a table of k cluster summaries. Scoring
costs O(N * k * dim) instead of O(N^2 * dim), and the points are scored where they lie, with no
shuffle. Centroids are taken as the exact common value when all coordinates of a cluster agree,
so coincident points keep a = b = 0 exactly.

Three variants share one scoring routine:

* exact: summaries of all points, divisor n_j;
* estimated (sample-based) over all points: summaries of a Poisson sample, divisor min(t, n_j)
  (the expected sample size), and a cluster whose sample is empty has D = 0 and so wins b;
* exact on the sample alone: summaries of the sample, divisor m_j, points scored only if sampled,
  and clusters with an empty sample are ignored.

``by`` names columns that split the input into independent clusterings (per file, per month, per
t). The summaries are carried to the points as data: per group by a null-safe join that leaves the
points in place when the summaries are few, or, with no grouping, as one scalar-subquery row.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.vectors import squared_distance
from quarry.operators.groups import join_groups
from quarry.operators.sampling import DEFAULT_SEED, _t_col, flag_sample


def cluster_moments(points: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """(by..., cluster_id, n_points, centroid array<double>, sse) per cluster.

    Aggregates run per (cluster, dimension) with map-side combining, so a cluster holding most
    of the points is reduced in parallel before the shuffle.
    """
    per_dim = (
        points.select(*by, "cluster_id", F.posexplode("features").alias("dim", "x"))
        .groupBy(*by, "cluster_id", "dim")
        .agg(
            F.count("x").alias("n"),
            F.min("x").alias("lo"),
            F.max("x").alias("hi"),
            F.avg("x").alias("mean"),
            F.var_pop("x").alias("var"),
        )
        .select(
            *by,
            "cluster_id",
            "dim",
            "n",
            F.when(F.col("lo") == F.col("hi"), F.col("lo")).otherwise(F.col("mean")).alias("mean"),
            F.when(F.col("lo") == F.col("hi"), F.lit(0.0))
            .otherwise(F.col("var") * F.col("n"))
            .alias("sse"),
        )
    )
    summary = per_dim.groupBy(*by, "cluster_id").agg(
        F.max("n").alias("n_points"),
        F.min("n").alias("_n_min"),
        F.transform(
            F.array_sort(F.collect_list(F.struct("dim", "mean"))), lambda e: e["mean"]
        ).alias("centroid"),
        F.sum("sse").alias("sse"),
    )
    # Every point of a cluster must have the same number of coordinates (and none null):
    # otherwise some dimension has fewer values than the cluster has points.
    return summary.select(
        *by,
        "cluster_id",
        F.when(
            F.col("_n_min") == F.col("n_points"), F.col("n_points")
        ).otherwise(F.raise_error(F.lit("points of one cluster differ in dimension or hold nulls"))).alias("n_points"),
        "centroid",
        "sse",
    )


def _pack(summaries: DataFrame, by: Sequence[str]) -> DataFrame:
    """One row per group holding the array of its cluster summaries."""
    fields = [c for c in summaries.columns if c not in by]
    return summaries.groupBy(*by).agg(F.collect_list(F.struct(*fields)).alias("clusters"))


def _attach(points: DataFrame, packed: DataFrame, by: Sequence[str]) -> DataFrame:
    if by:
        return join_groups(points, packed, by)
    return points.withColumn("clusters", packed.select("clusters").scalar())


def _score(df: DataFrame, dists: Column, prefix: str = "", keep_nearest: bool = False) -> DataFrame:
    """Add a, b (and the nearest other cluster) and the silhouette from struct(cid, d) distances.

    Each step is its own projection of a column the previous step produced, so the distance
    array is built once per point rather than once per use.
    """
    own = F.col("cluster_id")
    tmp = f"_{prefix}dists"
    near = f"_{prefix}nearest"
    a, b, s = f"{prefix}a", f"{prefix}b", f"{prefix}silhouette"
    step = df.withColumn(tmp, dists)
    step = step.withColumn(a, F.get(F.filter(F.col(tmp), lambda x: x["cid"] == own), 0)["d"]).withColumn(
        near,
        F.array_min(
            F.transform(
                F.filter(F.col(tmp), lambda x: x["cid"] != own),
                lambda x: F.struct(x["d"].alias("d"), x["cid"].alias("cid")),
            )
        ),
    )
    step = step.withColumn(b, F.col(near)["d"])
    top = F.greatest(F.col(a), F.col(b))
    step = step.withColumn(
        s,
        F.when(F.col(b).isNull(), F.lit(1.0))
        .when(top == F.lit(0.0), F.lit(0.0))
        .otherwise((F.col(b) - F.col(a)) / top),
    )
    if keep_nearest:
        step = step.withColumn(f"{prefix}nearest_cluster_id", F.col(near)["cid"])
    return step.drop(tmp, near)


def _same_dimension(features: Column, centroid: Column, value: Column) -> Column:
    """``value``, or a job failure when a point and a centroid differ in dimension."""
    return F.when(F.size(features) == F.size(centroid), value).otherwise(
        F.raise_error(F.lit("point and cluster differ in dimension"))
    )


def _exact_dists(features: Column, clusters: Column) -> Column:
    """D_j for every cluster of ``clusters`` (struct of cluster_id, m, centroid, sse), divisor m."""
    return F.transform(
        F.filter(clusters, lambda c: c["m"] > 0),
        lambda c: F.struct(
            c["cluster_id"].alias("cid"),
            _same_dimension(
                features, c["centroid"], (c["m"] * squared_distance(features, c["centroid"]) + c["sse"]) / c["m"]
            ).alias("d"),
        ),
    )


def _estimated_dists(features: Column, clusters: Column, t: Column) -> Column:
    """D_j estimated from samples: divisor min(t, n_j), and 0 for an empty sample."""
    return F.transform(
        clusters,
        lambda c: F.struct(
            c["cluster_id"].alias("cid"),
            F.when(c["m"] == 0, F.lit(0.0))
            .otherwise(
                _same_dimension(
                    features,
                    c["centroid"],
                    (c["m"] * squared_distance(features, c["centroid"]) + c["sse"])
                    / F.least(t.cast("double"), c["n"].cast("double")),
                )
            )
            .alias("d"),
        ),
    )


def _exact_summaries(points: DataFrame, by: Sequence[str]) -> DataFrame:
    return cluster_moments(points, by).select(
        *by, "cluster_id", F.col("n_points").alias("m"), "centroid", "sse"
    )


def exact_cluster_distances(points: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Points with ``dists``: array of struct(cid, d) holding the exact D_j for every cluster j."""
    scored = _attach(points, _pack(_exact_summaries(points, by), by), by)
    return scored.withColumn("dists", _exact_dists(F.col("features"), F.col("clusters"))).drop("clusters")


def _explode_dists(scored: DataFrame, value: str, keep: Sequence[str] = ()) -> DataFrame:
    return scored.select(
        "point_id", "cluster_id", *keep, F.explode("dists").alias("e")
    ).select(
        "point_id",
        "cluster_id",
        *keep,
        F.col("e.cid").alias("other_cluster_id"),
        F.col("e.d").alias(value),
    )


def cluster_distances(points: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """(point_id, cluster_id, by..., other_cluster_id, mean_sqdist) for every point and cluster."""
    return _explode_dists(exact_cluster_distances(points, by), "mean_sqdist", by)


def point_silhouettes(points: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Every input column plus a, b, nearest_cluster_id and silhouette (exact).

    Every point is scored against the summaries of its group's clusters, carried as data.
    """
    summaries = _exact_summaries(points, by)
    scored = _attach(points, _pack(summaries, by), by)
    dists = _exact_dists(F.col("features"), F.col("clusters"))
    return _score(scored, dists, keep_nearest=True).drop("clusters")


def exact_silhouette(points: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """(by..., n_points, n_clusters, exact_silhouette): mean exact coefficient per clustering."""
    return point_silhouettes(points, by).groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_points"),
        F.count_distinct("cluster_id").alias("n_clusters"),
        F.avg("silhouette").alias("exact_silhouette"),
    )


def sample_summaries(
    points: DataFrame, t: int | Column, seed: int = DEFAULT_SEED, by: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """(flagged points, per-cluster summaries of the sample with n, m, centroid, sse).

    Every cluster present among the points has a summary row; m = 0 marks an empty sample.
    """
    flagged = flag_sample(points, t, seed, by)
    sampled = cluster_moments(flagged.filter("sampled"), by)
    sizes = flagged.groupBy(*by, "cluster_id").agg(F.first("cluster_size").alias("n"))
    keys = [*by, "cluster_id"]
    named = sampled.withColumnsRenamed({c: f"_of_{c}" for c in keys})
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in keys])
    summaries = sizes.join(named, same, "left").select(
        *by,
        "cluster_id",
        "n",
        F.coalesce(F.col("n_points"), F.lit(0)).alias("m"),
        "centroid",
        F.coalesce(F.col("sse"), F.lit(0.0)).alias("sse"),
    )
    return flagged, summaries


def sampled_silhouettes(
    points: DataFrame,
    t: int | Column,
    seed: int = DEFAULT_SEED,
    by: Sequence[str] = (),
) -> DataFrame:
    """Every point with ``sampled``, its estimated a, b, silhouette (``est_*`` columns over all
    points) and, for sampled points, the exact coefficient within the sample (``sample_*``).
    """
    flagged, summaries = sample_summaries(points, t, seed, by)
    scored = _attach(flagged, _pack(summaries, by), by)
    scored = _score(scored, _estimated_dists(F.col("features"), F.col("clusters"), _t_col(t)), "est_")
    scored = _score(scored, _exact_dists(F.col("features"), F.col("clusters")), "sample_")
    return scored.select(
        *flagged.columns,
        "est_a",
        "est_b",
        "est_silhouette",
        F.when(F.col("sampled"), F.col("sample_silhouette")).alias("sample_silhouette"),
    )


def approx_silhouette(
    points: DataFrame, t: int | Column, seed: int = DEFAULT_SEED, by: Sequence[str] = ()
) -> DataFrame:
    """(by..., approx_silhouette): mean sample-based coefficient over all points."""
    return sampled_silhouettes(points, t, seed, by).groupBy(*by).agg(
        F.avg("est_silhouette").alias("approx_silhouette")
    )


def estimated_cluster_distances(
    points: DataFrame, t: int | Column, seed: int = DEFAULT_SEED, by: Sequence[str] = ()
) -> DataFrame:
    """(point_id, cluster_id, by..., other_cluster_id, est_sqdist) from the sample."""
    flagged, summaries = sample_summaries(points, t, seed, by)
    scored = _attach(flagged, _pack(summaries, by), by).withColumn(
        "dists", _estimated_dists(F.col("features"), F.col("clusters"), _t_col(t))
    )
    return _explode_dists(scored, "est_sqdist", by)


def silhouette_report(
    points: DataFrame,
    t: int | Column,
    seed: int = DEFAULT_SEED,
    by: Sequence[str] = (),
    k: int | None = None,
) -> DataFrame:
    """(by..., n_points, n_clusters, sample_size, approx_silh_full, exact_silh_sample).

    Both scores come from one shared sample and one scoring pass over the points. The number of
    clusters is inferred; pass ``k`` to have the job fail when a clustering has another count.
    """
    report = sampled_silhouettes(points, t, seed, by).groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_points"),
        F.count_distinct("cluster_id").alias("n_clusters"),
        F.count_if(F.col("sampled")).alias("sample_size"),
        F.avg("est_silhouette").alias("approx_silh_full"),
        F.avg("sample_silhouette").alias("exact_silh_sample"),
    )
    if k is None:
        return report
    return report.withColumn(
        "n_clusters",
        F.when(F.col("n_clusters") == F.lit(k), F.col("n_clusters")).otherwise(
            F.raise_error(F.concat(F.lit(f"expected {k} clusters, found "), F.col("n_clusters").cast("string")))
        ),
    )


def cluster_separation(points: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """(by..., cluster_id, other_cluster_id, mean_sqdist) for every ordered pair of clusters.

    The mean of d(p, q) over p in i and q in j is |mu_i - mu_j|^2 + SSE_i/n_i + SSE_j/n_j, so
    the k x k table comes from the k summaries alone.
    """
    packed = _pack(_exact_summaries(points, by), by)
    left = packed.select(*by, "clusters", F.explode("clusters").alias("ci"))
    pairs = left.select(
        *by,
        F.col("ci.cluster_id").alias("cluster_id"),
        F.explode(
            F.transform(
                F.col("clusters"),
                lambda cj: F.struct(
                    cj["cluster_id"].alias("other_cluster_id"),
                    (
                        squared_distance(F.col("ci.centroid"), cj["centroid"])
                        + F.col("ci.sse") / F.col("ci.m")
                        + cj["sse"] / cj["m"]
                    ).alias("mean_sqdist"),
                ),
            )
        ).alias("p"),
    )
    return pairs.select(*by, "cluster_id", "p.other_cluster_id", "p.mean_sqdist")
