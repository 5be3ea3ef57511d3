"""Raw labelled-point CSV lines parsed into points, with malformed lines set aside.

A line is ``x1,...,xd,label``. After dropping trailing empty fields it needs at least two fields;
every coordinate, once surrounding white space is trimmed, must be a finite decimal number, and
the label must be a plain integer in int range with no spaces. Each source file is one clustering
of one dimension: the most common coordinate count among its well-formed lines (the smaller on a
tie). Lines of another dimension are malformed too. The point id is the line id, so repeated lines
stay separate points.

Parsing is a per-row projection. The per-file dimension is a small aggregate (one row per file and
dimension) joined back by file, which adaptive execution broadcasts when it is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.numbers import decimal_value, trim_blank

LINE_COLUMNS = ("line_id", "source_file", "line_no", "text")

INTEGER_PATTERN = r"^[+-]?[0-9]+\z"

POINT_COLUMNS = ("point_id", "source_file", "features", "cluster_id")


def classify_point_lines(lines: DataFrame) -> DataFrame:
    """Lines with ``features``, ``cluster_id`` and a ``malformed`` flag.

    Each field is checked by itself, so a line may have any number of them.
    """
    stripped = F.rtrim(F.col("text"), F.lit(","))
    fields = F.split(stripped, ",")
    n = F.size(fields)
    label = F.element_at(fields, -1)
    numbers = F.transform(F.slice(fields, 1, F.greatest(n - 1, F.lit(1))), lambda x: decimal_value(trim_blank(x)))
    shape = (n > 1) & label.rlike(INTEGER_PATTERN)
    coords = F.when(shape, numbers)
    label = F.when(shape, label.try_cast("int"))
    parsed = lines.select(*LINE_COLUMNS, coords.alias("features"), label.alias("cluster_id")).withColumn(
        "well_formed",
        F.col("cluster_id").isNotNull()
        & ~F.exists("features", lambda x: x.isNull()),
    )
    dims = (
        parsed.filter("well_formed")
        .groupBy("source_file", F.size("features").alias("dim"))
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("source_file")
        .agg(F.max(F.struct(F.col("n"), -F.col("dim"))).alias("best"))
        .select("source_file", (-F.col("best.col2")).alias("file_dim"))
    )
    return (
        parsed.join(dims, "source_file", "left")
        .withColumn(
            "malformed",
            ~F.col("well_formed") | (F.size("features") != F.coalesce(F.col("file_dim"), F.lit(-1))),
        )
        .drop("well_formed", "file_dim")
    )


def points(classified: DataFrame) -> DataFrame:
    """(point_id, source_file, features, cluster_id) for every well-formed line."""
    return classified.filter(~F.col("malformed")).select(
        F.col("line_id").alias("point_id"), "source_file", "features", "cluster_id"
    )


def malformed_lines(classified: DataFrame) -> DataFrame:
    """(line_id, source_file, line_no, text) of every malformed line."""
    return classified.filter(F.col("malformed")).select(*LINE_COLUMNS)


def parse_points(lines: DataFrame, on_error: str = "drop") -> DataFrame:
    """Points of raw lines; a malformed line is dropped, or fails the job with "fail"."""
    if on_error not in ("drop", "fail"):
        raise ValueError("on_error must be 'drop' or 'fail'")
    classified = classify_point_lines(lines)
    if on_error == "fail":
        classified = classified.withColumn(
            "malformed",
            F.when(
                F.col("malformed"),
                F.raise_error(F.concat(F.lit("malformed point line: "), F.col("line_id").cast("string"))),
            ).otherwise(F.lit(False)),
        )
    return points(classified)


def ingest(lines: DataFrame, points_path: str, quarantine_path: str) -> None:
    """Write the points and the quarantined lines as Parquet tables."""
    # Both outputs come from one parse: the classified lines are kept (memory, then disk) for
    # the two writes; a lost block is recomputed from the input lines.
    classified = classify_point_lines(lines).persist()
    try:
        points(classified).write.parquet(points_path)
        malformed_lines(classified).write.parquet(quarantine_path)
    finally:
        classified.unpersist()
