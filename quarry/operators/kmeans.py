"""k-means reclustering of labelled points, to compare with a given clustering.

:func:`recluster` fits Spark MLlib's k-means (k-means|| initialisation, iterated until the centers
hardly move) and then runs Lloyd rounds as Spark jobs until a round changes no assignment. Each round
assigns every point to its nearest center (ties to the smaller index) and averages the points of
each center in one distributed aggregate; only the k centers (k x dim numbers) travel through the
driver between rounds. Rounds run over the distinct places with their numbers of points, which are far
fewer than the points where places repeat. Most places are so much closer to one center that the small moves
of late rounds can't change it: these are summed up once, and only the places near a border are compared again
until the centers have gone too far for that. At the fixed point every center is the mean of its points and no point has
a strictly closer center. A cluster that empties is re-seeded with the point farthest from its
center. With no more than k distinct places every place is a cluster, and places with several points are
split so that no cluster stays empty while there are points for it. If the optimum found is looser than the given labelling (total squared distance to the
labels' own means), Lloyd's algorithm restarts from the labels' centroids, and since a Lloyd round
never increases the total, the result is then at least as tight as the given labelling.

:func:`kmeans_by_k` fits MLlib's k-means for several k, for choosing k by silhouette.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from quarry.functions.vectors import squared_distance

MAX_ROUNDS = 10_000

#: How many times the last round's way the centers may go before all places are compared with them again.
SLACK = 20


def _centers_literal(centers: Sequence[Sequence[float]]) -> Column:
    return F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in centers])


def nearest_center(features: Column, centers: Sequence[Sequence[float]]) -> Column:
    """struct(d, i): squared distance to and index of the nearest center (ties: smaller i).

    The centers travel as one array literal, which generated code references rather than
    inlines, so successive rounds reuse the same compiled code.
    """
    return F.array_min(
        F.transform(
            _centers_literal(centers),
            lambda c, i: F.struct(squared_distance(features, c).alias("d"), i.alias("i")),
        )
    )


def _initial_centers(points: DataFrame, k: int) -> list[list[float]]:
    """Centroids of the given labels, ordered by label (at most k of them)."""
    first = points.select("features").first()
    if first is None:
        return []
    dim = len(first["features"])
    rows = (
        points.groupBy("cluster_id")
        .agg(*[F.avg(F.col("features")[j]).alias(f"x{j}") for j in range(dim)])
        .orderBy("cluster_id")
        .limit(k)
        .collect()
    )
    return [[r[f"x{j}"] for j in range(dim)] for r in rows]


def _places(points: DataFrame) -> DataFrame:
    """(features, n): every distinct place with its number of points."""
    return points.groupBy("features").agg(F.count(F.lit(1)).alias("n"))


def _farthest_places(places: DataFrame, centers, count: int) -> list[list[float]]:
    near = nearest_center(F.col("features"), centers)
    far = places.select("features", near["d"].alias("d")).orderBy(F.col("d").desc(), F.col("features")).limit(count).collect()
    return [list(r["features"]) for r in far]


def _sums(dim: int) -> list[Column]:
    """Number of points, and per coordinate its sum, minimum and maximum, over the points of all places."""
    x = [F.col("features")[j] for j in range(dim)]
    return [F.sum("n").alias("n"), F.array(*[F.sum(v * F.col("n")) for v in x]).alias("sum"),
            F.array(*[F.min(v) for v in x]).alias("min"), F.array(*[F.max(v) for v in x]).alias("max")]


def _mean(parts: Sequence[Row]) -> list[float]:
    """Mean of the points that ``parts`` sum up; exact where all places agree."""
    n = sum(p["n"] for p in parts)
    low, high = [min(x) for x in zip(*[p["min"] for p in parts])], [max(x) for x in zip(*[p["max"] for p in parts])]
    return [a if a == b else sum(x) / n for a, b, x in zip(low, high, zip(*[p["sum"] for p in parts]))]


def _moved(before, after) -> float:
    """The longest way that any center went."""
    return max(math.dist(a, b) for a, b in zip(before, after))


def _margin(features: Column, centers) -> Column:
    """How much farther the second nearest center is than the nearest; null with one center."""
    by_distance = F.array_sort(F.transform(_centers_literal(centers), lambda c: squared_distance(features, c)))
    return F.sqrt(F.get(by_distance, F.lit(1))) - F.sqrt(by_distance[0])


def _lloyd(work: DataFrame, k: int, centers: list[list[float]]) -> tuple[DataFrame, list[list[float]]]:
    """Lloyd rounds from ``centers`` until no assignment changes; (assignments, final centers)."""
    places = _places(work).persist()
    try:
        return _settle(work, places, k, centers)
    finally:
        places.unpersist()


def _settle(work: DataFrame, places: DataFrame, k: int, centers: list[list[float]]) -> tuple[DataFrame, list[list[float]]]:
    dim = len(centers[0])
    if len(centers) < k:
        centers = centers + _farthest_places(places, centers, k - len(centers))
    previous, origin, slack, fixed, loose = None, None, 0.0, {}, places
    try:
        for _ in range(MAX_ROUNDS):
            if origin and _moved(origin, centers) > slack:
                loose.unpersist()
                origin, fixed, loose = None, {}, places
            now = nearest_center(F.col("features"), centers)["i"]
            before = nearest_center(F.col("features"), previous)["i"] if previous else F.lit(-1)
            stats = (
                loose.select("features", "n", now.alias("c"), before.alias("p"))
                .groupBy("c")
                .agg(F.count_if(F.col("c") != F.col("p")).alias("changed"), *_sums(dim))
                .collect()
            )
            changed = sum(r["changed"] for r in stats)
            parts = {r["c"]: [r] for r in stats}
            for c, row in fixed.items():
                parts.setdefault(c, []).append(row)
            means = {c: _mean(rows) for c, rows in parts.items()}
            empty = [i for i in range(k) if i not in means]
            if changed == 0 and previous and not empty:
                final = [means[i] for i in range(k)]
                assign = nearest_center(F.col("features"), centers)["i"]
                out = work.select("point_id", "features", assign.cast("int").alias("cluster_id")).withColumn(
                    "center", F.element_at(_centers_literal(final), F.col("cluster_id") + 1)
                )
                return out, final
            previous = centers
            centers = [means.get(i, centers[i]) for i in range(k)]
            if empty:
                for i, seed in zip(empty, _farthest_places(places, centers, len(empty))):
                    centers[i] = seed
                previous = None
            elif not origin:
                # a place keeps its center while no center goes farther than half the place's margin
                origin, slack = previous, SLACK * _moved(previous, centers)
                keeps = F.coalesce(_margin(F.col("features"), origin) > 2.001 * slack, F.lit(True))
                loose = places.where(~keeps).persist()
                fixed = {r["c"]: r for r in places.where(keeps).groupBy(
                    nearest_center(F.col("features"), origin)["i"].alias("c")).agg(*_sums(dim)).collect()}
        raise RuntimeError(f"k-means did not settle within {MAX_ROUNDS} rounds")
    finally:
        if origin:
            loose.unpersist()


def _one_cluster_each(work: DataFrame, places: list[Row], k: int) -> DataFrame:
    """(point_id, cluster_id, center) when there are at most ``k`` places: nothing is left to fit.

    Clusters left over take one point each from places that have several.
    """
    centers = [list(r["features"]) for r in places]
    spare, moved = list(range(len(centers), k)), {}
    for place in places:
        taken = min(len(spare), place["n"] - 1)
        if taken:
            first = work.where(F.col("features") == _centers_literal([place["features"]])[0]).orderBy("point_id").limit(taken)
            moved |= {r["point_id"]: spare.pop(0) for r in first.select("point_id").collect()}
    own = nearest_center(F.col("features"), centers)["i"]
    numbered = work.select("point_id", own.cast("int").alias("own"))
    if moved:
        extra = F.create_map(*[F.lit(x) for pair in moved.items() for x in pair])
        numbered = numbered.withColumn("cluster_id", F.coalesce(F.try_element_at(extra, F.col("point_id")), F.col("own")))
    else:
        numbered = numbered.withColumn("cluster_id", F.col("own"))
    return numbered.select("point_id", "cluster_id", F.element_at(_centers_literal(centers), F.col("own") + 1).alias("center"))


def _total_sqdist(assigned: DataFrame) -> float:
    return assigned.agg(F.sum(squared_distance(F.col("features"), F.col("center")))).first()[0] or 0.0


def recluster(points: DataFrame, k: int, seed: int = 42) -> DataFrame:
    """(point_id, cluster_id, center): a k-means clustering at least as tight as the given labels.

    MLlib's k-means (k-means|| start, run until the centers hardly move) does the bulk of the work;
    Lloyd rounds then reach a fixed point. If that optimum has a larger total squared distance
    than the given labelling measured to its own means, Lloyd's algorithm is run from the given
    labels' centroids instead, which cannot end above that total.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    if k < 1:
        raise ValueError("k must be at least 1")
    work = points.select("point_id", "features", "cluster_id").persist()
    try:
        start = _initial_centers(work, k)
        if not start:
            return work.select(
                "point_id",
                F.lit(None).cast("int").alias("cluster_id"),
                F.lit(None).cast("array<double>").alias("center"),
            )
        few = _places(work).orderBy("features").limit(k + 1).collect()
        if len(few) <= k:
            return _one_cluster_each(work, few, k)
        vectors = _places(work).select(array_to_vector("features").alias("v"), F.col("n").cast("double").alias("weight"))
        model = KMeans(k=k, seed=seed, featuresCol="v", weightCol="weight", maxIter=1000).fit(vectors)
        assigned, _ = _lloyd(work, k, [list(map(float, c)) for c in model.clusterCenters()])
        given = work.join(
            work.groupBy("cluster_id").agg(
                *[F.avg(F.col("features")[j]).alias(f"x{j}") for j in range(len(start[0]))]
            ),
            "cluster_id",
        ).select("features", F.array(*[F.col(f"x{j}") for j in range(len(start[0]))]).alias("center"))
        if _total_sqdist(assigned) > _total_sqdist(given):
            assigned, _ = _lloyd(work, k, start)
        return assigned.select("point_id", "cluster_id", "center")
    finally:
        work.unpersist()


def kmeans_by_k(points: DataFrame, ks: Sequence[int], seed: int = 42) -> DataFrame:
    """(k, point_id, features, cluster_id): MLlib k-means assignments for every k in ``ks``."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    assigned = points.select("point_id", "features", array_to_vector("features").alias("v"))
    vectors = assigned.select("v").persist()
    try:
        for k in ks:
            assigned = KMeans(k=k, seed=seed, featuresCol="v", predictionCol=f"of_{k}").fit(vectors).transform(assigned)
    finally:
        vectors.unpersist(blocking=False)
    # one row per point and k from a single pass over the points
    each = F.inline(F.array(*[F.struct(F.lit(k).alias("k"), F.col(f"of_{k}").cast("int").alias("cluster_id")) for k in ks]))
    return assigned.select("point_id", "features", each).select("k", "point_id", "features", "cluster_id")
