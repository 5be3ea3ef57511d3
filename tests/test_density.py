"""Density clusters against a comparison of all pairs of points."""

from __future__ import annotations

import numpy as np
import pytest

from quarry.operators.density import density_clusters
from quarry.plans import clustering


def by_all_pairs(ids, xy, radius, min_points):
    near = ((xy[:, None, :] - xy[None, :, :]) ** 2).sum(axis=2) <= radius * radius
    core = near.sum(axis=1) >= min_points
    cluster = np.where(core, ids, np.iinfo(np.int64).max)
    while True:  # every core point takes the smallest id near it until nothing changes
        taken = np.where(core, np.where(near & core[None, :], cluster[None, :], np.iinfo(np.int64).max).min(axis=1), cluster)
        if (taken == cluster).all():
            break
        cluster = taken
    joined = np.where(near & core[None, :], cluster[None, :], np.iinfo(np.int64).max).min(axis=1)
    return {int(i): (bool(c), None if j == np.iinfo(np.int64).max else int(j)) for i, c, j in zip(ids, core, joined)}


def result(df):
    rows = df.collect()
    found = {r[0]: (r[1], r[2]) for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_pickups(spark, request, folder):
    path = request.getfixturevalue(folder)
    pickups = spark.read.parquet(f"{path}/pickups.parquet").where("lat is not null and lon is not null").toPandas()
    expected = by_all_pairs(pickups["pickup_id"].to_numpy(), pickups[["lat", "lon"]].to_numpy(), 0.00105, 10)
    assert result(clustering.density_cluster_pickups(spark, path)) == expected


@pytest.mark.parametrize("seed, spread", [(1, 3.0), (2, 8.0), (3, 20.0)])
def test_random_points(spark, seed, spread):
    """Sparse and crowded cells, on both sides of zero, with repeated points."""
    rng = np.random.default_rng(seed)
    xy = rng.normal(0, spread, (500, 2)).round(1)
    xy[:40] = xy[40:80]
    ids = rng.permutation(500) + 1
    points = spark.createDataFrame([(int(i), float(x), float(y)) for i, (x, y) in zip(ids, xy)], "point_id long, x double, y double")
    found = result(density_clusters(points, 1.03, 5))
    assert found == by_all_pairs(ids, xy, 1.03, 5)
    assert len({c for _, c in found.values()}) > 1


def test_long_chain_noise_and_no_points(spark):
    chain = [(i, i * 0.9, 0.0) for i in range(60)] + [(100, 500.0, 0.0), (101, float("nan"), 0.0)]
    points = spark.createDataFrame(chain, "point_id long, x double, y double")
    found = result(density_clusters(points, 1.0, 3))
    assert found[0] == (False, 1) and found[59] == (False, 1) and all(found[i] == (True, 1) for i in range(1, 59))
    assert found[100] == found[101] == (False, None)
    assert density_clusters(points.limit(0), 1.0, 3).count() == 0


def test_places_repeated_for_the_cells_around_them_are_not_broadcast(spark):
    points = spark.createDataFrame([(i, i * 0.4, 0.0) for i in range(20)], "point_id long, x double, y double")
    plan = density_clusters(points, 1.0, 3)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
