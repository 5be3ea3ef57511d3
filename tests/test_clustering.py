"""Clustering-quality queries against pairwise SQL statements, plus hand-made point sets."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from quarry.operators import agreement as A
from quarry.operators import groups
from quarry.operators import levels as L
from quarry.operators import sampling as S
from quarry.operators import silhouette as SI
from quarry.operators.nearest import add_nearest
from quarry.plans import clustering as plans

KEYED = {
    "cluster_sizes": ["cluster_id"],
    "stratified_sample": ["point_id"],
    "sample_sizes": ["cluster_id"],
    "cluster_moments": ["cluster_id"],
    "cluster_distances": ["point_id", "other_cluster_id"],
    "point_silhouettes": ["point_id"],
    "exact_silhouette": None,
    "cluster_silhouette_summary": ["cluster_id"],
    "misassigned_points": ["point_id"],
    "silhouette_by_base": ["base_code"],
    "cluster_separation": ["cluster_id", "other_cluster_id"],
    "approx_cluster_distances": ["point_id", "other_cluster_id"],
    "approx_point_silhouettes": ["point_id"],
    "approx_silhouette": None,
    "approx_silhouette_per_cluster": ["cluster_id"],
    "sample_exact_silhouette": None,
    "silhouette_report": None,
    "monthly_exact_silhouette": ["month"],
    "hourly_exact_silhouette": ["hour"],
    "silhouette_accuracy_by_t": ["t"],
    "silhouette_outlier_sensitivity": ["cutoff", "cluster_id"],
    "label_unlabelled_pickups": ["pickup_id"],
    "nearest_base_clustering": None,
}


def _points(spark, rows):
    return spark.createDataFrame(
        [(i, [float(x) for x in f], c) for i, (f, c) in enumerate(rows, start=1)],
        "point_id bigint, features array<double>, cluster_id int",
    )


FOUR = [((0, 0), 0), ((2, 0), 0), ((10, 0), 1), ((12, 0), 1)]


def test_four_points_exact(spark):
    s = {r["point_id"]: r["silhouette"] for r in SI.point_silhouettes(_points(spark, FOUR)).collect()}
    assert s[1] == pytest.approx(120 / 122) and s[2] == pytest.approx(80 / 82)
    assert s[3] == pytest.approx(80 / 82) and s[4] == pytest.approx(120 / 122)
    mean = SI.exact_silhouette(_points(spark, FOUR)).first()["exact_silhouette"]
    assert mean == pytest.approx(0.979608157, abs=1e-9)


def test_coincident_points_score_zero(spark):
    pts = _points(spark, [((0.1, 0.1), 0)] * 3 + [((0.1, 0.1), 1)] * 2)
    rows = SI.point_silhouettes(pts).collect()
    assert all(r["a"] == 0.0 and r["b"] == 0.0 and r["silhouette"] == 0.0 for r in rows)


def test_single_cluster_and_singleton(spark):
    one = SI.point_silhouettes(_points(spark, [((0, 0), 0), ((1, 1), 0)])).collect()
    assert all(r["b"] is None and r["silhouette"] == 1.0 for r in one)
    single = SI.point_silhouettes(_points(spark, [((0, 0), 0), ((1, 1), 1), ((1, 2), 1)])).collect()
    alone = [r for r in single if r["cluster_id"] == 0][0]
    assert alone["a"] == 0.0 and alone["silhouette"] == 1.0


def test_estimate_equals_exact_when_t_covers_clusters(spark, sf0001):
    pts = plans._points(spark, sf0001)
    largest = S.cluster_sizes(pts).agg(F.max("cluster_size")).first()[0]
    report = SI.silhouette_report(pts, largest, 42).first()
    exact = SI.exact_silhouette(pts).first()["exact_silhouette"]
    assert report["approx_silh_full"] == pytest.approx(exact, abs=1e-9)
    assert report["exact_silh_sample"] == pytest.approx(exact, abs=1e-9)
    assert report["sample_size"] == report["n_points"]


def test_unsampled_cluster_wins_estimate(spark):
    # t = 1 keeps exactly one point per cluster unless the hash says otherwise; force a sample
    # by scoring against summaries where cluster 1 has no sampled point.
    pts = _points(spark, FOUR)
    flagged = pts.withColumn("sampled", F.col("point_id").isin(1, 2)).withColumn("cluster_size", F.lit(2).cast("long"))
    sample = SI.cluster_moments(flagged.filter("sampled"))
    sizes = flagged.groupBy("cluster_id").agg(F.first("cluster_size").alias("n"))
    summaries = sizes.join(sample, "cluster_id", "left").select(
        "cluster_id", "n", F.coalesce("n_points", F.lit(0)).alias("m"), "centroid", F.coalesce("sse", F.lit(0.0)).alias("sse")
    )
    packed = SI._pack(summaries, [])
    scored = SI._attach(flagged, packed, [])
    scored = SI._score(scored, SI._estimated_dists(F.col("features"), F.col("clusters"), F.lit(1)))
    s = {r[0]: r[1] for r in scored.select("point_id", "silhouette").collect()}
    assert s == {1: -1.0, 2: -1.0, 3: 1.0, 4: 1.0}


def test_sample_grows_with_t_and_ignores_partitioning(spark, sf001):
    pts = plans._points(spark, sf001)
    small = {r[0] for r in S.stratified_sample(pts, 20, 42).select("point_id").collect()}
    large = {r[0] for r in S.stratified_sample(pts.repartition(13), 40, 42).select("point_id").collect()}
    again = {r[0] for r in S.stratified_sample(pts.repartition(3), 20, 42).select("point_id").collect()}
    assert small <= large and small == again


def test_silhouette_invariant_under_translation_and_scaling(spark, sf0001):
    pts = plans._points(spark, sf0001)
    moved = pts.withColumn("features", F.transform("features", lambda x: x * 3.0 + 7.0))
    a = {r["point_id"]: r["silhouette"] for r in SI.point_silhouettes(pts).collect()}
    b = {r["point_id"]: r["silhouette"] for r in SI.point_silhouettes(moved).collect()}
    assert a.keys() == b.keys()
    assert all(abs(a[k] - b[k]) < 1e-6 for k in a)


def test_broadcast_and_shuffled_summaries_agree(spark, sf0001, monkeypatch):
    pts = plans._points(spark, sf0001)
    sent_exact = {r["point_id"]: (r["a"], r["b"], r["silhouette"], r["nearest_cluster_id"]) for r in SI.point_silhouettes(pts).collect()}
    sent_report = SI.silhouette_report(pts, 30, 42).first()
    monkeypatch.setattr(groups, "BROADCAST_BYTES", 0)
    joined_exact = {r["point_id"]: (r["a"], r["b"], r["silhouette"], r["nearest_cluster_id"]) for r in SI.point_silhouettes(pts).collect()}
    joined_report = SI.silhouette_report(pts, 30, 42).first()
    assert sent_exact.keys() == joined_exact.keys()
    for k, v in sent_exact.items():
        w = joined_exact[k]
        assert v[3] == w[3] and all(abs(x - y) <= 1e-12 * max(1.0, abs(x)) for x, y in zip(v[:3], w[:3]) if x is not None)
    for c in ("n_points", "n_clusters", "sample_size"):
        assert sent_report[c] == joined_report[c]
    for c in ("approx_silh_full", "exact_silh_sample"):
        assert sent_report[c] == pytest.approx(joined_report[c], abs=1e-12)


def test_adaptive_sample_size_is_first_within_tolerance(spark, sf0001):
    row = plans.adaptive_sample_size(spark, sf0001).first()
    pts = plans._points(spark, sf0001)
    exact = SI.exact_silhouette(pts).first()["exact_silhouette"]
    t = 10
    while t < row["t"]:
        approx = SI.silhouette_report(pts, t, 42).first()["approx_silh_full"]
        assert abs(approx - exact) > 0.01
        t *= 2
    assert t == row["t"]
    again = SI.silhouette_report(pts, t, 42).first()
    assert again["approx_silh_full"] == pytest.approx(row["approx_silh_full"], abs=1e-12)
    assert again["sample_size"] == row["sample_size"]
    assert row["abs_error"] <= 0.01


def test_empty_inputs_give_zero_counts_and_null_averages(spark):
    from quarry.operators import text as TX

    pts = spark.createDataFrame([], "point_id long, features array<double>, cluster_id int")
    exact = SI.exact_silhouette(pts).first()
    assert exact["n_points"] == 0 and exact["exact_silhouette"] is None
    report = SI.silhouette_report(pts, 10, 42).first()
    assert report["n_points"] == 0 and report["approx_silh_full"] is None and report["exact_silh_sample"] is None
    assert SI.approx_silhouette(pts, 10, 42).first()["approx_silhouette"] is None
    docs = spark.createDataFrame([(1, None), (2, "   ")], "doc_id long, text string")
    stats = TX.average_word_length(docs).first()
    assert (stats["total_length"], stats["n_distinct_words"], stats["avg_word_length"]) == (0, 0, None)
    assert TX.document_count(docs).first()["n_documents"] == 2
    with pytest.raises(ValueError):
        S.stratified_sample(pts, 0, 42)


def _score_with_sample(spark, rows, sampled_ids, t):
    """Estimated and within-sample silhouettes for a sample chosen by hand."""
    pts = _points(spark, rows)
    sizes = pts.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("n"))
    flagged = pts.withColumn("sampled", F.col("point_id").isin(*sampled_ids))
    sample = SI.cluster_moments(flagged.filter("sampled"))
    summaries = sizes.join(sample, "cluster_id", "left").select(
        "cluster_id", "n", F.coalesce("n_points", F.lit(0)).alias("m"), "centroid", F.coalesce("sse", F.lit(0.0)).alias("sse")
    )
    scored = SI._attach(flagged, SI._pack(summaries, []), [])
    scored = SI._score(scored, SI._estimated_dists(F.col("features"), F.col("clusters"), F.lit(t)), "est_")
    scored = SI._score(scored, SI._exact_dists(F.col("features"), F.col("clusters")), "in_")
    out = scored.select("point_id", "sampled", "est_silhouette", "in_silhouette").collect()
    est = {r["point_id"]: r["est_silhouette"] for r in out}
    within = {r["point_id"]: r["in_silhouette"] for r in out if r["sampled"]}
    return est, within


def test_four_points_with_sample_a_c_d(spark):
    est, within = _score_with_sample(spark, FOUR, [1, 3, 4], 2)
    assert [est[i] for i in (1, 2, 3, 4)] == pytest.approx([1.0, 0.975609756, 0.96, 0.972222222], abs=1e-9)
    assert sum(est.values()) / 4 == pytest.approx(0.976957995, abs=1e-9)
    assert [within[i] for i in (1, 3, 4)] == pytest.approx([1.0, 0.98, 0.986111111], abs=1e-9)
    assert sum(within.values()) / 3 == pytest.approx(0.988703704, abs=1e-9)


def test_four_points_with_sample_a_b(spark):
    est, within = _score_with_sample(spark, FOUR, [1, 2], 1)
    assert [est[i] for i in (1, 2, 3, 4)] == [-1.0, -1.0, 1.0, 1.0]
    assert within == {1: 1.0, 2: 1.0}


def test_silhouette_laws(spark, sf001):
    scored = plans.point_silhouettes(spark, sf001).collect()
    assert all(-1.0 <= r["silhouette"] <= 1.0 for r in scored)
    negative = {r["point_id"] for r in scored if r["silhouette"] < 0}
    assert {r["point_id"] for r in plans.misassigned_points(spark, sf001).collect()} == negative
    exact = plans.exact_silhouette(spark, sf001).first()["exact_silhouette"]
    summary = plans.cluster_silhouette_summary(spark, sf001).collect()
    weighted = sum(r["mean_silhouette"] * r["cluster_size"] for r in summary) / sum(r["cluster_size"] for r in summary)
    assert weighted == pytest.approx(exact, abs=1e-12)
    approx = plans.approx_silhouette(spark, sf001).first()["approx_silhouette"]
    per_cluster = plans.approx_silhouette_per_cluster(spark, sf001).collect()
    weighted = sum(r["approx_mean_silhouette"] * r["cluster_size"] for r in per_cluster) / sum(r["cluster_size"] for r in per_cluster)
    assert weighted == pytest.approx(approx, abs=1e-12)


def test_unequal_dimensions_fail(spark, monkeypatch):
    mixed = spark.createDataFrame(
        [(1, [0.0, 0.0], 0), (2, [1.0, 0.0, 5.0], 0), (3, [9.0, 0.0], 1)],
        "point_id long, features array<double>, cluster_id int",
    )
    with pytest.raises(Exception):
        SI.exact_silhouette(mixed).collect()
    across = spark.createDataFrame(
        [(1, [0.0, 0.0], 0), (2, [1.0, 0.0], 0), (3, [9.0, 0.0, 1.0], 1)],
        "point_id long, features array<double>, cluster_id int",
    )
    with pytest.raises(Exception):
        SI.exact_silhouette(across).collect()
    monkeypatch.setattr(groups, "BROADCAST_BYTES", 0)
    with pytest.raises(Exception):
        SI.exact_silhouette(across).collect()


def test_distances_fail_on_unequal_dimensions(spark):
    across = spark.createDataFrame(
        [(1, [0.0, 0.0], 0), (2, [1.0, 0.0], 0), (3, [9.0, 0.0, 1.0], 1)],
        "point_id long, features array<double>, cluster_id int",
    )
    with pytest.raises(Exception):
        SI.cluster_distances(across).collect()


def test_empty_distances(spark):
    pts = spark.createDataFrame([], "point_id long, features array<double>, cluster_id int")
    assert SI.cluster_distances(pts).count() == 0
    assert SI.estimated_cluster_distances(pts, 5, 42).count() == 0
    assert SI.point_silhouettes(pts).count() == 0


@pytest.mark.parametrize("limit", [0, 10 << 20])
def test_null_groups_and_many_summaries(spark, monkeypatch, limit):
    monkeypatch.setattr(groups, "BROADCAST_BYTES", limit)
    rows = [(10 * g + i, [float(i), float(g)], i % 2, None if g == 0 else g) for g in range(300) for i in range(6)]
    pts = spark.createDataFrame(rows, "point_id long, features array<double>, cluster_id int, part int")
    exact = {r["part"]: r["exact_silhouette"] for r in SI.exact_silhouette(pts, ["part"]).collect()}
    assert len(exact) == 300 and None in exact
    assert all(v == pytest.approx(exact[None]) for v in exact.values())  # the same shape everywhere
    report = SI.silhouette_report(pts, 100, 42, ["part"]).collect()
    assert len(report) == 300 and all(r["n_points"] == r["sample_size"] == 6 for r in report)
    assert all(r["approx_silh_full"] == pytest.approx(exact[None]) for r in report)


@pytest.mark.parametrize("dims", [1, 3])
def test_nearest_center_equals_brute_force(spark, dims):
    # Made-up places on a coarse grid, so that many centers tie and some coincide.
    rng = random.Random(dims)
    centers = [(label, [rng.randrange(12) / 4 for _ in range(dims)]) for label in rng.sample(range(500), 60)]
    points = [(i, [rng.randrange(30) / 8 for _ in range(dims)]) for i in range(400)] + [(400, [1e9] * dims)]
    found = add_nearest(spark.createDataFrame(points, "point_id int, features array<double>"),
                        spark.createDataFrame(centers, "label int, center array<double>")).collect()
    for r in found:
        assert tuple(r.nearest) == min((sum((x - y) ** 2 for x, y in zip(r.features, c)), label) for label, c in centers)
    none = spark.createDataFrame([], "label int, center array<double>")
    assert add_nearest(spark.createDataFrame(points[:2], "point_id int, features array<double>"), none).where("nearest is null").count() == 2


def test_outliers_may_empty_a_cluster(spark):
    # Cluster 1's centroid lies between its two far ends, so all of it is outlying; the rest is as if alone.
    rows = [((0, 0), 0), ((0.1, 0), 0), ((5, 5), 1), ((-5, -5), 1), ((0, 0.2), 2), ((0, 0.3), 2), ((30, 0), 2)]
    points = _points(spark, rows)
    found = {r["cluster_id"]: r for r in L.outlier_sensitivity(points, [4.0]).collect()}
    moments = {r["cluster_id"]: r["centroid"] for r in SI.cluster_moments(points).collect()}
    kept = [(f, c) for f, c in rows if min(math.dist(f, m) for m in moments.values()) <= 4.0]
    alone = SI.point_silhouettes(_points(spark, kept)).groupBy("cluster_id").agg(F.avg("silhouette").alias("s")).collect()
    alone = {r["cluster_id"]: r["s"] for r in alone}
    assert set(alone) < {0, 1, 2} and found[1]["mean_silhouette_kept"] is None and found[1]["n_outliers"] == 2
    for c, s in alone.items():
        assert found[c]["mean_silhouette_kept"] == pytest.approx(s, abs=1e-12)
    same = L.outlier_sensitivity(points, [1000.0]).collect()
    assert all(r["mean_silhouette"] == r["mean_silhouette_kept"] and r["n_outliers"] == 0 for r in same)


def test_rand_index_counts_pairs(spark):
    rng = random.Random(1)
    labels = [(rng.randrange(4), rng.choice("abc")) for _ in range(60)]
    pairs = [(p, q) for i, p in enumerate(labels) for q in labels[:i]]
    want = sum((p[0] == q[0]) == (p[1] == q[1]) for p, q in pairs) / len(pairs)
    table = spark.createDataFrame(labels, "x int, y string")
    assert A.rand_index(table, "x", "y").first()[0] == pytest.approx(want, abs=1e-15)
    assert A.rand_index(table.limit(1), "x", "y").first()[0] is None
    assert A.rand_index(table.limit(0), "x", "y").first()[0] is None
