"""Raw-line ingest and whole programs against their SQL statements, plus hand-made lines."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from quarry.operators.sketches import approx_distinct_words
from quarry.sources.point_lines import classify_point_lines
from quarry.operators import ratings as R
from quarry.plans import jobs as plans
from quarry.sources import corpus as C
from quarry.sources import point_lines as P
from quarry.sources import rating_lines as RL
from tests.compare import assert_same_rows, spark_frame

KEYED = {
    "ingest_rating_lines": ["line_id", "record_no"],
    "quarantine_rating_lines": ["line_id"],
    "rating_lines_validation_summary": ["source_file"],
    "top_products_job": ["rank"],
    "ingest_point_lines": ["point_id"],
    "quarantine_point_lines": ["line_id"],
    "point_file_exact_silhouettes": ["source_file"],
    "silhouette_report_job": ["source_file"],
    "silhouette_report_from_files": ["source_file"],
    "top_products_from_files": ["source_file", "rank"],
}


def _lines(spark, texts):
    return spark.createDataFrame(
        [(i, "f.csv", i, t) for i, t in enumerate(texts, start=1)],
        "line_id long, source_file string, line_no long, text string",
    )


GOOD = ["p1,u1,5,100", "p2,u1,1,101", "p3,u1,1,102", "p1,u2,4,103,p2,u2,2,104", "p3,u3,3",
        "p4,u4,5,106", "p2,u4,3,107", "p5,u5,3,108", "p6,u5,1,109", ",,,", "p7, u7 ,\t4.0\r,1,"]
BAD = ["", "p1,u1", "p1,u1,x,0", "p1,u1,NaN,0", "p1,u1,5,0,p2", "p1,u1,Infinity", "p1,u1,1e999"]


def test_rating_line_rules(spark):
    classified = RL.classify_rating_lines(_lines(spark, GOOD + BAD))
    bad = {r["text"] for r in RL.malformed_lines(classified).collect()}
    assert bad == set(BAD)
    recs = RL.rating_records(classified).collect()
    assert len(recs) == 11
    odd = [r for r in recs if r["product_id"] == "p7"][0]
    assert odd["user_id"] == " u7 " and odd["rating"] == 4.0
    two = sorted((r["record_no"], r["product_id"]) for r in recs if r["line_id"] == 4)
    assert two == [(0, "p1"), (1, "p2")]
    top = R.top_products(RL.rating_records(classified).filter(F.col("product_id") != "p7"), 2).collect()
    assert [(r["product_id"], r["max_norm_rating"]) for r in top] == [("p1", 2.666667), ("p4", 1.0)]


def test_point_line_rules(spark):
    texts = ["1.0,2.0,0", "1.5e1,2,1", "3,4,1,", "1,2,3,0", " 1, 2,0", "1,2, 0", "1,n/a,0", "", "5,0", "1,2,99999999999"]
    classified = P.classify_point_lines(_lines(spark, texts))
    good = {r["point_id"]: (r["features"], r["cluster_id"]) for r in P.points(classified).collect()}
    assert good == {1: ([1.0, 2.0], 0), 2: ([15.0, 2.0], 1), 3: ([3.0, 4.0], 1), 5: ([1.0, 2.0], 0)}
    assert P.malformed_lines(classified).count() == len(texts) - 4


def test_fail_mode_raises_on_malformed_lines(spark):
    good = _lines(spark, ["p1,u1,5,1", "p2,u2,3"])
    assert RL.parse_ratings(good, "fail").count() == 2
    with pytest.raises(Exception):
        RL.parse_ratings(_lines(spark, ["p1,u1,5,1", "p1,u1,x,0"]), "fail").collect()
    assert RL.parse_ratings(_lines(spark, ["p1,u1,5,1", "p1,u1,x,0"]), "drop").count() == 1
    with pytest.raises(Exception):
        P.parse_points(_lines(spark, ["1,2,0", "1,n/a,0"]), "fail").collect()
    assert P.parse_points(_lines(spark, ["1,2,0", "1,n/a,0"])).count() == 1


def test_report_checks_cluster_count(spark):
    from quarry.operators import silhouette as SI

    pts = spark.createDataFrame(
        [(1, [0.0, 0.0], 0), (2, [1.0, 0.0], 0), (3, [9.0, 0.0], 1)],
        "point_id long, features array<double>, cluster_id int",
    )
    assert SI.silhouette_report(pts, 5, 42, k=2).first()["n_clusters"] == 2
    with pytest.raises(Exception):
        SI.silhouette_report(pts, 5, 42, k=3).collect()


def test_point_file_accuracy_agrees_with_report_and_exact(spark, sf001):
    acc = {(r["source_file"], r["t"]): r for r in plans.point_file_silhouette_accuracy(spark, sf001).collect()}
    report = {r["source_file"]: r for r in plans.silhouette_report_job(spark, sf001).collect()}
    exact = {r["source_file"]: r for r in plans.point_file_exact_silhouettes(spark, sf001).collect()}
    assert {f for f, _ in acc} == set(report) == set(exact)
    for f, r in report.items():
        row = acc[(f, 100)]
        assert row["sample_size"] == r["sample_size"]
        assert row["approx_silh_full"] == pytest.approx(r["approx_silh_full"], abs=1e-12)
        assert row["exact_silh_sample"] == pytest.approx(r["exact_silh_sample"], abs=1e-12)
        assert row["exact_silh_full"] == pytest.approx(exact[f]["exact_silhouette"], abs=1e-12)
    for (f, t), row in acc.items():
        assert row["approx_abs_error"] == pytest.approx(abs(row["approx_silh_full"] - row["exact_silh_full"]), abs=1e-15)


def test_wide_and_carriage_return_point_lines(spark):
    # Made-up lines: one very wide, one whose label is followed by a carriage return.
    wide = ",".join(["1.5"] * 20_000 + ["3"])
    rows = [(1, "wide.csv", 1, wide), (2, "plain.csv", 1, "1.0,2.0,3\r"), (3, "plain.csv", 2, "1.0,2.0,3")]
    lines = spark.createDataFrame(rows, "line_id long, source_file string, line_no long, text string")
    found = {r["line_id"]: r["malformed"] for r in classify_point_lines(lines).collect()}
    assert found == {1: False, 2: True, 3: False}


def test_distinct_estimates_count_empty_strings(spark):
    docs = spark.createDataFrame([(1, " a")], "doc_id long, text string")
    assert approx_distinct_words(docs).first()[0] == 2


@pytest.mark.parametrize("split", ["64", "1000000"])
def test_parsers_read_files_with_any_line_end(spark, scratch, split):
    # Made-up files that mix the three line ends; one has no end after its last line.
    os.makedirs(f"{scratch}/in")
    points = "".join(f"{i}.5,{i % 7},{i % 3}{end}" for i, end in zip(range(90), ["\n", "\r\n", "\r", "\n\n", "\r\r\n"] * 18))
    texts = {"points.csv": points, "ratings.csv": "p1,u1,5,1\r\np2,u1,1\rp1,u1\n\np3,u2,3,7"}
    for name, text in texts.items():
        with open(f"{scratch}/in/{name}", "w", newline="") as f:
            f.write(text)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    try:
        lines = C.read_lines(spark, f"{scratch}/in").withColumn("source_file", F.element_at(F.split("source_file", "/"), -1)).collect()
        read = C.read_lines(spark, f"{scratch}/in/points.csv")
        found = {r.point_id.rsplit("/", 1)[1]: (r.features, r.cluster_id) for r in P.parse_points(read).collect()}
        records = RL.parse_ratings(C.read_lines(spark, f"{scratch}/in/ratings.csv")).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    for name, text in texts.items():
        want = list(enumerate(text.replace("\r\n", "\n").replace("\r", "\n").removesuffix("\n").split("\n"), 1))
        assert sorted((r.line_no, r.text) for r in lines if r.source_file == name) == want
    numbered = enumerate(points.replace("\r\n", "\n").replace("\r", "\n").split("\n"), 1)
    want = {f"points.csv:{n}": line.split(",") for n, line in numbered if line}
    assert found == {k: ([float(x), float(y)], int(c)) for k, (x, y, c) in want.items()}
    assert sorted((r.line_id.rsplit(":", 1)[1], r.product_id, r.rating) for r in records) == [
        ("1", "p1", 5.0), ("2", "p2", 1.0), ("5", "p3", 3.0)]


def test_file_programs_do_not_depend_on_splits(spark, sf0001):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    for program in (plans.silhouette_report_from_files, plans.top_products_from_files):
        whole = spark_frame(program(spark, sf0001))
        spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
        try:
            split = spark_frame(program(spark, sf0001))
        finally:
            spark.conf.set("spark.sql.files.maxPartitionBytes", before)
        assert_same_rows(split, whole, ["source_file"] + (["rank"] if "rank" in whole else []), rel=1e-12, abs_=1e-12)


def test_rating_lines_are_split_once(spark):
    classified = RL.classify_rating_lines(_lines(spark, GOOD + BAD))
    for result in (RL.rating_records(classified), RL.malformed_lines(classified), classified):
        plan = result._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("split(") == 1
