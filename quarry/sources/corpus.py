"""Lines of text files: as documents, as input of the line parsers, and their export to files.

A document is one line of a source file: ``doc_id`` is the line's id, and the text is kept byte for
byte (a null text becomes the empty string, since a line of a text file cannot be null). The
export writes one text file per source file, lines in ``line_no`` order and separated by ``\\n``
only, so a carriage return or tab inside a document survives the round trip.

Files from elsewhere may end their lines with ``\\n``, ``\\r`` or both together, which
:func:`read_lines` tells apart by default. A line's id is its file and its number there, so it stays the
same however the files are split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

LINE_SEPARATOR = "\n"


def documents(corpus_lines: DataFrame) -> DataFrame:
    """(doc_id, source_file, line_no, text) with null texts as empty strings."""
    return corpus_lines.select(
        F.col("line_id").alias("doc_id"),
        "source_file",
        "line_no",
        F.coalesce(F.col("text"), F.lit("")).alias("text"),
    )


def export_text_files(docs: DataFrame, path: str, ties: Sequence[str] = ()) -> None:
    """Write one text file per source_file under ``path/source_file=<name>/``, in line order.

    Lines of equal number are ordered by the columns ``ties``.

    Each source file's lines go to one writer task, sorted by line_no (the sort spills, so a
    large file needs no more memory than a small one).
    """
    (
        docs.select("source_file", "line_no", *ties, F.col("text").alias("value"))
        .repartition("source_file")
        .sortWithinPartitions("source_file", "line_no", *ties)
        .select("source_file", "value")
        .write.option("lineSep", LINE_SEPARATOR)
        .partitionBy("source_file")
        .text(path)
    )


def number_lines(lines: DataFrame, file_col: str = "source_file", block_col: str = "_block") -> DataFrame:
    """Add ``line_no`` (1-based position within its file) to lines read from text files.

    ``block_col`` holds the byte offset of the split each line was read from
    (``_metadata.file_block_start``). A split's lines are read in order, so their position is the
    line's rank within the split plus the number of lines in the same file's earlier splits. Those
    counts come from a small table with one row per split, so no task ever holds a whole file.
    """
    tagged = lines.withColumn("_row", F.monotonically_increasing_id())
    pieces = tagged.groupBy(file_col, block_col).agg(
        F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    earlier = Window.partitionBy(file_col).orderBy(block_col).rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    return (
        tagged.join(pieces, [file_col, block_col])
        .withColumn("line_no", (F.col("_before") + F.col("_row") - F.col("_first") + 1).cast("long"))
        .drop("_row", "_first", "_n", "_before", block_col)
    )


def read_lines(spark: SparkSession, path: str, exported: bool = False, line_end: str | None = None) -> DataFrame:
    """(line_id, source_file, line_no, text): every line of the text files under ``path``.

    ``line_id`` is the file, a colon and the line's number, counted from 1. ``source_file`` is the file's
    path, or for an export by :func:`export_text_files` the name it was written under. Lines end at
    ``line_end``, or at a line feed, a carriage return or the two together.
    """
    reader = spark.read if line_end is None else spark.read.option("lineSep", line_end)
    if exported:
        reader = reader.schema("value string, source_file string")
    file = F.col("source_file") if exported else F.col("_metadata.file_path").alias("source_file")
    raw = reader.text(path).select("value", file, F.col("_metadata.file_block_start").alias("_block"))
    return number_lines(raw).select(
        F.concat_ws(":", "source_file", "line_no").alias("line_id"), "source_file", "line_no", F.col("value").alias("text")
    )


def read_text_files(spark: SparkSession, path: str) -> DataFrame:
    """(source_file, line_no, text) from an export, exactly as it was written."""
    return read_lines(spark, path, exported=True, line_end=LINE_SEPARATOR).drop("line_id")


def export_mismatches(docs: DataFrame, back: DataFrame) -> DataFrame:
    """Rows present on one side only, as (side, source_file, line_no, text)."""
    want = docs.select("source_file", "line_no", "text")
    return want.exceptAll(back).withColumn("side", F.lit("missing")).unionByName(
        back.exceptAll(want).withColumn("side", F.lit("unexpected"))
    )


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, source_file, line_no, text): every line of the text files under ``path`` as a document."""
    return documents(read_lines(spark, path))
