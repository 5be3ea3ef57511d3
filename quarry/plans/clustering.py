"""Named clustering-quality queries over the ``pickups`` table (and ``pickup_bases``).

Pickups with a place and a label are points in (lat, lon); their given ``cluster_id`` is the
clustering under evaluation. Sampling uses t = 100 points per cluster and seed 42 unless a query
says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators import agreement as A
from quarry.operators import levels as L
from quarry.operators import sampling as S
from quarry.operators import silhouette as SI
from quarry.operators.density import density_clusters
from quarry.operators.nearest import add_nearest
from quarry.session import run_folder
from quarry.sources.pickups import pickup_points, rejected_pickups, unlabelled_points
from quarry.sources.tables import read_table

T = 100
SEED = 42
ACCURACY_TS = (10, 30, 100, 300, 1000, 3000)
ADAPTIVE_START = 10
ADAPTIVE_TOLERANCE = 0.01


def _points(spark: SparkSession, folder: str, keep=()) -> DataFrame:
    return pickup_points(read_table(spark, folder, "pickups"), keep)


def load_pickup_points(spark: SparkSession, folder: str) -> DataFrame:
    """Write the points table and a quarantine of rejected pickups; return the points."""
    pickups = read_table(spark, folder, "pickups")
    root = run_folder(spark, "load_pickup_points")
    pickup_points(pickups).write.parquet(f"{root}/points")
    rejected_pickups(pickups).write.parquet(f"{root}/rejected")
    return spark.read.parquet(f"{root}/points")


def cluster_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Points per given cluster."""
    return S.cluster_sizes(_points(spark, folder))


def stratified_sample(spark: SparkSession, folder: str) -> DataFrame:
    """The repeatable Poisson sample of each cluster (t = 100, seed 42)."""
    return S.stratified_sample(_points(spark, folder), T, SEED)


def sample_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Per cluster, its size and its sample size."""
    return S.sample_sizes(_points(spark, folder), T, SEED)


def cluster_moments(spark: SparkSession, folder: str) -> DataFrame:
    """Per cluster: size, centroid (lat, lon) and sum of squared distances to the centroid."""
    m = SI.cluster_moments(_points(spark, folder))
    return m.select(
        "cluster_id",
        "n_points",
        F.col("centroid")[0].alias("centroid_lat"),
        F.col("centroid")[1].alias("centroid_lon"),
        "sse",
    )


def cluster_distances(spark: SparkSession, folder: str) -> DataFrame:
    """Exact mean squared distance from every point to every cluster."""
    return SI.cluster_distances(_points(spark, folder))


def point_silhouettes(spark: SparkSession, folder: str) -> DataFrame:
    """Exact silhouette of every point, with its a and b."""
    return SI.point_silhouettes(_points(spark, folder)).select(
        "point_id", "cluster_id", "a", "b", "silhouette"
    )


def exact_silhouette(spark: SparkSession, folder: str) -> DataFrame:
    """Exact mean silhouette of the whole clustering."""
    return SI.exact_silhouette(_points(spark, folder)).select("exact_silhouette")


def approx_cluster_distances(spark: SparkSession, folder: str) -> DataFrame:
    """Sample-based estimate of every point's mean squared distance to every cluster."""
    return SI.estimated_cluster_distances(_points(spark, folder), T, SEED)


def approx_point_silhouettes(spark: SparkSession, folder: str) -> DataFrame:
    """Sample-based silhouette of every point."""
    s = SI.sampled_silhouettes(_points(spark, folder), T, SEED)
    return s.select(
        "point_id",
        "cluster_id",
        F.col("est_a").alias("a"),
        F.col("est_b").alias("b"),
        F.col("est_silhouette").alias("silhouette"),
    )


def approx_silhouette(spark: SparkSession, folder: str) -> DataFrame:
    """Sample-based estimate of the mean silhouette over all points."""
    return SI.approx_silhouette(_points(spark, folder), T, SEED)


def sample_exact_silhouette(spark: SparkSession, folder: str) -> DataFrame:
    """Exact mean silhouette of the sample on its own."""
    s = SI.sampled_silhouettes(_points(spark, folder), T, SEED)
    return s.agg(
        F.count_if(F.col("sampled")).alias("sample_size"),
        F.avg("sample_silhouette").alias("exact_silh_sample"),
    )


def silhouette_report(spark: SparkSession, folder: str) -> DataFrame:
    """Both scores from one shared sample, with counts."""
    return SI.silhouette_report(_points(spark, folder), T, SEED)


def silhouette_accuracy_by_t(spark: SparkSession, folder: str) -> DataFrame:
    """Errors of both sample-based scores against the exact one, for several t in one pass over the points."""
    return L.silhouette_reports(_points(spark, folder), ACCURACY_TS, SEED).select(
        F.col("t").cast("int").alias("t"),
        "sample_size",
        "approx_silh_full",
        "exact_silh_sample",
        "exact_silh_full",
        F.abs(F.col("approx_silh_full") - F.col("exact_silh_full")).alias("approx_abs_error"),
        F.abs(F.col("exact_silh_sample") - F.col("exact_silh_full")).alias("sample_abs_error"),
    )


def adaptive_sample_size(spark: SparkSession, folder: str) -> DataFrame:
    """Smallest t in 10, 20, 40, ... whose estimate is within 0.01 of the exact silhouette.

    Candidates are scored a few at a time in one query each, stopping at the first batch that
    contains an acceptable t; the series ends once t reaches the largest cluster, where the
    estimate is exact.
    """
    points = _points(spark, folder)
    exact_row = SI.exact_silhouette(points).first()
    largest = S.cluster_sizes(points).agg(F.max("cluster_size")).first()[0]
    schema = "t bigint, sample_size bigint, approx_silh_full double, exact_silh_full double, abs_error double"
    if exact_row is None or largest is None:
        return spark.createDataFrame([], schema)
    exact = exact_row["exact_silhouette"]
    series = [ADAPTIVE_START]
    while series[-1] < largest:
        series.append(series[-1] * 2)
    batch = 6
    for start in range(0, len(series), batch):
        report = L.silhouette_reports(points, series[start : start + batch], SEED)
        found = (
            report.withColumn("abs_error", F.abs(F.col("approx_silh_full") - F.lit(exact)))
            .filter(F.col("abs_error") <= F.lit(ADAPTIVE_TOLERANCE))
            .orderBy("t")
            .limit(1)
            .select("t", "sample_size", "approx_silh_full", F.lit(exact).alias("exact_silh_full"), "abs_error")
            .collect()
        )
        if found:
            return spark.createDataFrame(found, schema)
    raise AssertionError("the estimate must equal the exact score once t reaches the largest cluster")


def cluster_silhouette_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per cluster: size, mean and minimum silhouette, and how many points score below zero."""
    return (
        SI.point_silhouettes(_points(spark, folder))
        .groupBy("cluster_id")
        .agg(
            F.count(F.lit(1)).alias("cluster_size"),
            F.avg("silhouette").alias("mean_silhouette"),
            F.min("silhouette").alias("min_silhouette"),
            F.count_if(F.col("silhouette") < 0).alias("n_negative"),
        )
    )


def approx_silhouette_per_cluster(spark: SparkSession, folder: str) -> DataFrame:
    """Per cluster: size, sample size and mean sample-based silhouette of its points."""
    return (
        SI.sampled_silhouettes(_points(spark, folder), T, SEED)
        .groupBy("cluster_id")
        .agg(
            F.first("cluster_size").alias("cluster_size"),
            F.count_if(F.col("sampled")).alias("sample_size"),
            F.avg("est_silhouette").alias("approx_mean_silhouette"),
        )
    )


def cluster_separation(spark: SparkSession, folder: str) -> DataFrame:
    """Mean squared distance between the points of every ordered pair of clusters."""
    return SI.cluster_separation(_points(spark, folder))


def misassigned_points(spark: SparkSession, folder: str) -> DataFrame:
    """Points closer on average to another cluster than to their own."""
    return (
        SI.point_silhouettes(_points(spark, folder))
        .filter(F.col("b").isNotNull() & (F.col("b") < F.col("a")))
        .select("point_id", "cluster_id", "nearest_cluster_id", "a", "b")
    )


def silhouette_by_base(spark: SparkSession, folder: str) -> DataFrame:
    """Mean exact silhouette of the points of each dispatch base, with the base's name."""
    scored = SI.point_silhouettes(_points(spark, folder, keep=["base_code"]))
    per_base = scored.groupBy("base_code").agg(
        F.count(F.lit(1)).alias("n_points"), F.avg("silhouette").alias("mean_silhouette")
    )
    bases = read_table(spark, folder, "pickup_bases").select("base_code", "base_name")
    return per_base.join(bases, "base_code", "left").select(
        "base_code", "base_name", "n_points", "mean_silhouette"
    )


def monthly_exact_silhouette(spark: SparkSession, folder: str) -> DataFrame:
    """Exact silhouette of each calendar month's pickups scored as their own clustering."""
    points = _points(spark, folder, keep=["picked_at"]).withColumn(
        "month", F.trunc(F.col("picked_at").cast("date"), "month")
    )
    return SI.exact_silhouette(points.drop("picked_at"), by=["month"]).select(
        "month", "n_points", "n_clusters", "exact_silhouette"
    )


RECLUSTER_K = 12
CANDIDATE_KS = (2, 3, 4, 6, 8, 10, 12)


def kmeans_recluster_pickups(spark: SparkSession, folder: str) -> DataFrame:
    """A fresh 12-means clustering of the pickup coordinates, never looser than the given labels."""
    from quarry.operators.kmeans import recluster

    fitted = recluster(_points(spark, folder), RECLUSTER_K, SEED)
    return fitted.select(
        "point_id",
        "cluster_id",
        F.col("center")[0].alias("center_lat"),
        F.col("center")[1].alias("center_lon"),
    )


def choose_k_by_silhouette(spark: SparkSession, folder: str) -> DataFrame:
    """Exact silhouette of k-means clusterings for several k; ``best`` marks the highest.

    All candidate clusterings are scored in one job, each k as its own group.
    """
    from quarry.operators.kmeans import kmeans_by_k

    assigned = kmeans_by_k(_points(spark, folder), CANDIDATE_KS, SEED)
    scores = SI.exact_silhouette(assigned, by=["k"])
    place = F.row_number().over(Window.orderBy(F.col("exact_silhouette").desc(), F.col("k")))  # one row per k
    return scores.select(
        F.col("k").cast("int"),
        "n_points",
        "n_clusters",
        "exact_silhouette",
        (place == 1).alias("best"),
    )


def hourly_exact_silhouette(spark: SparkSession, folder: str) -> DataFrame:
    """Exact silhouette of the pickups of each hour of the day scored as their own clustering.

    Shows at which hours the given clustering fits the rides best; hours are 0-23 of the stored
    wall-clock pickup time, over all days.
    """
    points = _points(spark, folder, keep=["picked_at"]).withColumn("hour", F.hour("picked_at"))
    return SI.exact_silhouette(points.drop("picked_at"), by=["hour"]).select(
        F.col("hour").cast("int").alias("hour"), "n_points", "n_clusters", "exact_silhouette"
    )


OUTLIER_CUTOFFS = (0.1, 1.0)


def silhouette_outlier_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    """Per cluster, its mean silhouette with and without pickups that lie far from every centroid.

    Squared distances let a handful of GPS faults decide a whole cluster's score. Cutoffs are in degrees.
    """
    return L.outlier_sensitivity(_points(spark, folder), OUTLIER_CUTOFFS)


def label_unlabelled_pickups(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster with the nearest centroid for every pickup that has a place but no label."""
    pickups = read_table(spark, folder, "pickups")
    centers = SI.cluster_moments(pickup_points(pickups)).select(F.col("cluster_id").alias("label"), F.col("centroid").alias("center"))
    return add_nearest(unlabelled_points(pickups), centers).where("nearest is not null").select(
        F.col("point_id").alias("pickup_id"), F.col("nearest.label").alias("cluster_id"), F.col("nearest.sqdist").alias("sqdist")
    )


def nearest_base_clustering(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the given clustering with one by nearest dispatch base: both scores, and how far they agree.

    The points are written once with both labels, and every figure is taken from that table.
    """
    bases = read_table(spark, folder, "pickup_bases").select(F.col("base_code").alias("label"), F.array("lat", "lon").alias("center"))
    out = run_folder(spark, "nearest_base_clustering") + "/points"
    add_nearest(_points(spark, folder), bases).withColumn("area", F.col("nearest.label")).drop("nearest").write.parquet(out)
    points = spark.read.parquet(out)
    given = SI.exact_silhouette(points)
    areas = SI.exact_silhouette(points.withColumn("cluster_id", F.col("area"))).select(F.struct("n_clusters", "exact_silhouette").alias("s")).scalar()
    return given.select(
        "n_points",
        "n_clusters",
        areas["n_clusters"].alias("n_areas"),
        F.col("exact_silhouette").alias("given_silhouette"),
        areas["exact_silhouette"].alias("area_silhouette"),
        A.rand_index(points, "cluster_id", "area").scalar().alias("rand_index"),
    )


#: Pickups within about a hundred metres, in degrees, and how many of them make a busy spot.
SPOT_RADIUS = 0.00105
SPOT_PICKUPS = 10


def density_cluster_pickups(spark: SparkSession, folder: str) -> DataFrame:
    """Busy spots and districts of any shape and number among all pickups with a place; stray pickups are noise."""
    places = read_table(spark, folder, "pickups").where("lat is not null and lon is not null")
    points = places.select(F.col("pickup_id").alias("point_id"), F.col("lat").alias("x"), F.col("lon").alias("y"))
    return density_clusters(points, SPOT_RADIUS, SPOT_PICKUPS).withColumnRenamed("point_id", "pickup_id")
