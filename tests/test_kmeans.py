"""k-means reclustering: the result must be a Lloyd fixed point at least as tight as the labels."""

from __future__ import annotations

import numpy as np
import pytest

from quarry.operators import kmeans as KM
from quarry.plans import clustering as plans


def _check_fixed_point(rows, k, given_cost):
    pts = np.array([r["features"] for r in rows])
    lab = np.array([r["cluster_id"] for r in rows])
    centers = {}
    for r in rows:
        centers[r["cluster_id"]] = np.array(r["center"])
    assert set(lab) == set(range(k))
    for c in range(k):
        assert np.allclose(pts[lab == c].mean(axis=0), centers[c], rtol=0, atol=1e-9)
    cmat = np.array([centers[c] for c in range(k)])
    d = ((pts[:, None, :] - cmat[None, :, :]) ** 2).sum(axis=2)
    own = d[np.arange(len(pts)), lab]
    assert np.all(d.min(axis=1) >= own * (1 - 1e-9) - 1e-12)
    assert own.sum() <= given_cost * (1 + 1e-12)


def _given_cost(rows):
    pts = np.array([r["features"] for r in rows])
    lab = np.array([r["cluster_id"] for r in rows])
    return sum(((pts[lab == c] - pts[lab == c].mean(axis=0)) ** 2).sum() for c in set(lab))


def test_recluster_pickups(spark, sf0001):
    pts = plans._points(spark, sf0001)
    given = pts.collect()
    out = KM.recluster(pts, 12, 42).join(pts.select("point_id", "features"), "point_id").collect()
    assert len(out) == len(given)
    _check_fixed_point(out, 12, _given_cost(given))


def test_lloyd_from_labels_never_looser(spark):
    # Made-up points: two tight groups mislabelled across, plus a duplicate point.
    rows = [(1, [0.0, 0.0], 1), (2, [0.1, 0.0], 0), (3, [5.0, 5.0], 0), (4, [5.1, 5.0], 1), (5, [5.1, 5.0], 1)]
    pts = spark.createDataFrame(rows, "point_id long, features array<double>, cluster_id int")
    work = pts.persist()
    assigned, _ = KM._lloyd(work, 2, KM._initial_centers(work, 2))
    out = assigned.collect()
    _check_fixed_point(out, 2, _given_cost([{"features": r[1], "cluster_id": r[2]} for r in rows]))
    groups = {}
    for r in out:
        groups.setdefault(r["cluster_id"], set()).add(r["point_id"])
    assert sorted(map(sorted, groups.values())) == [[1, 2], [3, 4, 5]]


def test_choose_k_marks_one_best(spark, sf0001):
    out = plans.choose_k_by_silhouette(spark, sf0001).collect()
    assert sum(r["best"] for r in out) == 1
    best = [r for r in out if r["best"]][0]
    assert best["exact_silhouette"] == max(r["exact_silhouette"] for r in out)


def test_recluster_of_no_points_is_empty(spark):
    pts = spark.createDataFrame([], "point_id long, features array<double>, cluster_id int")
    assert KM.recluster(pts, 3).count() == 0


@pytest.mark.parametrize("places, points, k", [(5, 30, 12), (12, 30, 12), (13, 60, 12), (3, 4, 12), (1, 20, 3)])
def test_few_distinct_places(spark, places, points, k):
    # Made-up points on few places, labelled across them.
    spots = [[float(i % 4), float(i * i)] for i in range(places)]
    rows = [(i, spots[i % places], i % 2) for i in range(points)]
    table = spark.createDataFrame(rows, "point_id long, features array<double>, cluster_id int")
    out = KM.recluster(table, k, 42).join(table.select("point_id", "features"), "point_id").collect()
    assert len(out) == points
    _check_fixed_point(out, min(k, points), _given_cost([{"features": f, "cluster_id": c} for _, f, c in rows]))


def test_late_rounds_compare_only_places_near_a_border(spark, monkeypatch):
    rng = np.random.default_rng(5)
    rows = [(i, [float(x), float(y)], i % 4) for i, (x, y) in enumerate(rng.normal(0, 1, (2000, 2)))]
    table = spark.createDataFrame(rows, "point_id long, features array<double>, cluster_id int")
    margins = []
    monkeypatch.setattr(KM, "_margin", lambda *args, own=KM._margin: margins.append(1) or own(*args))
    assigned, _ = KM._lloyd(table, 4, [[0.0, 0.0], [0.1, 0.0], [0.0, 0.1], [3.0, 3.0]])
    _check_fixed_point(assigned.collect(), 4, _given_cost([{"features": f, "cluster_id": c} for _, f, c in rows]))
    assert margins


def test_all_ks_come_from_one_pass_over_the_points(spark):
    rows = [(i, [float(i % 7), float(i % 5)]) for i in range(60)]
    table = spark.createDataFrame(rows, "point_id long, features array<double>")
    out = KM.kmeans_by_k(table, (2, 3))
    assert "Union" not in out._jdf.queryExecution().optimizedPlan().toString()
    assert {r["k"]: r["count"] for r in out.groupBy("k").count().collect()} == {2: 60, 3: 60}
