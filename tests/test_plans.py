"""Physical plan checks: the shapes that keep the queries distributed and skew-safe."""

from __future__ import annotations

import re

import pytest

from quarry.plans import clustering, jobs, ratings, text


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


@pytest.mark.parametrize(
    "fn",
    [
        ratings.top_products, ratings.normalize_ratings, ratings.product_rating_summary, ratings.top_products_per_year,
        clustering.point_silhouettes, clustering.silhouette_report, clustering.cluster_distances,
        clustering.monthly_exact_silhouette, text.word_count, text.term_frequencies, text.document_frequency,
        jobs.quarantine_rating_lines, jobs.quarantine_point_lines, jobs.point_file_exact_silhouettes,
    ],
)
def test_no_python_in_plan(spark, sf0001, fn):
    p = plan(fn(spark, sf0001))
    assert not any(node in p for node in PYTHON_NODES), p


def test_global_top_k_is_take_ordered(spark, sf0001):
    assert "TakeOrderedAndProject" in plan(ratings.top_products(spark, sf0001))
    assert "TakeOrderedAndProject" in plan(text.top_words(spark, sf0001))


def test_per_year_top_k_limits_before_shuffle(spark, sf0001):
    assert "WindowGroupLimit" in plan(ratings.top_products_per_year(spark, sf0001))


def test_user_means_use_joins_not_windows(spark, sf0001):
    for fn in (ratings.normalize_ratings, ratings.max_normalized_ratings, ratings.product_rating_summary):
        p = plan(fn(spark, sf0001))
        assert "Window" not in p, p


@pytest.mark.parametrize(
    "fn",
    [
        clustering.point_silhouettes, clustering.exact_silhouette, clustering.silhouette_report,
        clustering.approx_silhouette, clustering.cluster_distances, clustering.cluster_separation,
        clustering.monthly_exact_silhouette, jobs.point_file_exact_silhouettes,
    ],
)
def test_silhouettes_never_pair_points(spark, sf0001, fn):
    p = plan(fn(spark, sf0001))
    assert "CartesianProduct" not in p and "BroadcastNestedLoopJoin" not in p, p
    keys = re.findall(r"Join \[(.*?)\], \[(.*?)\], ", p)
    assert "point_id" not in str(keys), keys


def test_parquet_scans_are_pruned(spark, sf0001):
    p = plan(ratings.top_products(spark, sf0001))
    assert "rated_at" not in p.split("ReadSchema:")[1].split("\n")[0]


@pytest.mark.parametrize("fn", [ratings.top_products, ratings.max_normalized_ratings, ratings.product_rating_summary])
def test_pairs_are_shuffled_once(spark, sf0001, fn):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        p = plan(fn(spark, sf0001))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert len(re.findall(r"Exchange hashpartitioning\(user_id#\d+, product_id#\d+", p)) == 1, p


def test_upsert_reads_each_year_by_range(spark, sf0001, monkeypatch):
    chunks = []
    monkeypatch.setattr(ratings.R, "merge_latest", lambda current, chunk: chunks.append(plan(chunk)) or current)
    ratings.upsert_latest_ratings(spark, sf0001)
    assert chunks and all("GreaterThanOrEqual(received_at" in p and "LessThan(received_at" in p for p in chunks)
