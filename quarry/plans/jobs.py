"""Named ingest queries and whole programs over raw ``rating_lines`` and ``point_lines``.

The programs run end to end: read raw lines with an explicit schema, write the parsed table and
a quarantine of malformed lines, compute the result from the written table and write it too.
Writing the parsed table cuts the lineage, so the result stage restarts from durable data
rather than from re-parsing if executors are lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import levels as L
from quarry.operators import ratings as R
from quarry.operators import silhouette as SI
from quarry.session import run_folder
from quarry.sources import corpus as C
from quarry.sources import point_lines as P
from quarry.sources import rating_lines as RL
from quarry.sources.tables import read_table

TOP_T = 10
T = 100
SEED = 42


def ingest_rating_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Parse raw ratings lines: write records and a quarantine, return the records."""
    root = run_folder(spark, "ingest_rating_lines")
    RL.ingest(read_table(spark, folder, "rating_lines"), f"{root}/records", f"{root}/quarantine")
    return spark.read.parquet(f"{root}/records")


def quarantine_rating_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The raw ratings lines that cannot be parsed, as stored."""
    return RL.malformed_lines(RL.classify_rating_lines(read_table(spark, folder, "rating_lines")))


def rating_lines_validation_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per source file: lines, malformed lines, parsed records and empty lines."""
    return RL.validation_summary(RL.classify_rating_lines(read_table(spark, folder, "rating_lines")))


def top_products_job(spark: SparkSession, folder: str) -> DataFrame:
    """The whole ratings program: ingest raw lines, rank products, write the top list."""
    root = run_folder(spark, "top_products_job")
    RL.ingest(read_table(spark, folder, "rating_lines"), f"{root}/records", f"{root}/quarantine")
    records = spark.read.parquet(f"{root}/records")
    R.top_products(records, TOP_T).write.parquet(f"{root}/top_products")
    return spark.read.parquet(f"{root}/top_products")


def ingest_point_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Parse raw labelled-point lines: write points and a quarantine, return the points."""
    root = run_folder(spark, "ingest_point_lines")
    P.ingest(read_table(spark, folder, "point_lines"), f"{root}/points", f"{root}/quarantine")
    return spark.read.parquet(f"{root}/points")


def quarantine_point_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The raw labelled-point lines that cannot be parsed or miss their file's dimension."""
    return P.malformed_lines(P.classify_point_lines(read_table(spark, folder, "point_lines")))


def point_file_exact_silhouettes(spark: SparkSession, folder: str) -> DataFrame:
    """Exact mean silhouette of each labelled-point file, each file its own clustering."""
    pts = P.points(P.classify_point_lines(read_table(spark, folder, "point_lines")))
    return SI.exact_silhouette(pts, by=["source_file"]).select(
        "source_file", "n_points", "n_clusters", "exact_silhouette"
    )


def silhouette_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """The whole silhouette program, per labelled-point file (t = 100, seed 42)."""
    root = run_folder(spark, "silhouette_report_job")
    P.ingest(read_table(spark, folder, "point_lines"), f"{root}/points", f"{root}/quarantine")
    pts = spark.read.parquet(f"{root}/points")
    SI.silhouette_report(pts, T, SEED, by=["source_file"]).select(
        "source_file", "n_points", "n_clusters", "sample_size", "approx_silh_full", "exact_silh_sample"
    ).write.parquet(f"{root}/report")
    return spark.read.parquet(f"{root}/report")


def _as_text_files(spark: SparkSession, folder: str, table: str, path: str) -> DataFrame:
    """Export a table of raw lines as one text file per source file, and read the files' lines back."""
    C.export_text_files(read_table(spark, folder, table), path, ties=["line_id"])
    return C.read_lines(spark, path, exported=True)


def silhouette_report_from_files(spark: SparkSession, folder: str) -> DataFrame:
    """The whole silhouette program on text files of labelled points, one clustering per file.

    Points are known by their file and line number, so the sample and both scores stay the same however
    the files are split.
    """
    root = run_folder(spark, "silhouette_report_from_files")
    P.ingest(_as_text_files(spark, folder, "point_lines", f"{root}/files"), f"{root}/points", f"{root}/quarantine")
    return SI.silhouette_report(spark.read.parquet(f"{root}/points"), T, SEED, by=["source_file"]).select(
        "source_file", "n_points", "n_clusters", "sample_size", "approx_silh_full", "exact_silh_sample"
    )


def top_products_from_files(spark: SparkSession, folder: str) -> DataFrame:
    """The whole ratings program on text files of ratings, each file ranked by itself."""
    root = run_folder(spark, "top_products_from_files")
    lines = _as_text_files(spark, folder, "rating_lines", f"{root}/files")
    RL.ingest(lines, f"{root}/records", f"{root}/quarantine", keep=["source_file"])
    return R.top_products_by(spark.read.parquet(f"{root}/records"), ["source_file"], TOP_T)


ACCURACY_TS = (10, 30, 100, 300, 1000, 3000)


def point_file_silhouette_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Per labelled-point file and sample size t: both sample-based scores and their errors.

    The accuracy-against-sample-size table of the silhouette program, for every file at once:
    one row per (source_file, t) with sample_size, approx_silh_full, exact_silh_sample, the
    file's exact silhouette and the absolute errors of both estimates.
    """
    pts = P.points(P.classify_point_lines(read_table(spark, folder, "point_lines")))
    return L.silhouette_reports(pts, ACCURACY_TS, SEED, by=["source_file"]).select(
        "source_file",
        F.col("t").cast("int").alias("t"),
        "sample_size",
        "approx_silh_full",
        "exact_silh_sample",
        "exact_silh_full",
        F.abs(F.col("approx_silh_full") - F.col("exact_silh_full")).alias("approx_abs_error"),
        F.abs(F.col("exact_silh_sample") - F.col("exact_silh_full")).alias("sample_abs_error"),
    )
