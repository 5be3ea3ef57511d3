"""Raw ratings CSV lines parsed into rating records, with malformed lines set aside.

A line holds one or more records ``product,user,rating,time`` joined by commas, with no header or
quoting. Fields are read four at a time; the fourth is ignored and the last record may lack it.
After dropping trailing empty fields, a line is malformed when its field count modulo 4 is 1 or 2,
or when a rating field is not a finite decimal number once surrounding white space and control
characters are trimmed. Ids are kept exactly as written. A line of only commas is well formed and
holds no records. A malformed line never stops the job: it goes to the quarantine instead.

Parsing is a per-row projection (split, then array functions), so lines are never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.numbers import decimal_value, trim_blank
from quarry.functions.text import csv_fields
from quarry.functions.values import with_value

LINE_COLUMNS = ("line_id", "source_file", "line_no", "text")
RECORD_COLUMNS = ("line_id", "record_no", "product_id", "user_id", "rating")


def classify_rating_lines(lines: DataFrame) -> DataFrame:
    """Lines with ``records`` (array of parsed records, empty for a malformed line) and a
    ``malformed`` flag.

    Products, users and ratings are taken as every fourth field and zipped. A line is split once, and
    its ratings are read once: array functions would otherwise repeat both for every use.
    """
    def parse(fields: Column) -> Column:
        n = F.size(fields)

        def every_fourth(offset: int) -> Column:
            return F.filter(fields, lambda x, i: i % 4 == offset)

        def judge(ratings: Column) -> Column:
            malformed = (n % 4 == 1) | (n % 4 == 2) | F.exists(ratings, lambda r: r.isNull())
            records = F.arrays_zip(
                every_fourth(0).alias("product_id"),
                every_fourth(1).alias("user_id"),
                ratings.alias("rating"),
            )
            return F.struct(
                F.when(malformed, F.array().cast(records_type())).otherwise(records).alias("records"),
                malformed.alias("malformed"),
            )

        return with_value(F.transform(F.transform(every_fourth(2), trim_blank), decimal_value), judge)

    parsed = lines.select(*lines.columns, with_value(csv_fields(F.col("text")), parse).alias("__parsed"))
    return parsed.select(*lines.columns, "__parsed.records", "__parsed.malformed")


def records_type() -> str:
    return "array<struct<product_id:string,user_id:string,rating:double>>"


def rating_records(classified: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """(line_id, keep..., record_no, product_id, user_id, rating): one row per record of a good line.

    Malformed lines carry no records, so no filter is needed (a filter would be pushed below
    the parse and repeat it). Spark adds a filter of its own when a plain column is exploded.
    """
    records = F.coalesce("records", F.array().cast(records_type()))
    return classified.select(
        "line_id", *keep, F.posexplode(records).alias("record_no", "r")
    ).select(
        "line_id",
        *keep,
        F.col("record_no").cast("int"),
        F.col("r.product_id").alias("product_id"),
        F.col("r.user_id").alias("user_id"),
        F.col("r.rating").alias("rating"),
    )


def malformed_lines(classified: DataFrame) -> DataFrame:
    """(line_id, source_file, line_no, text) of every malformed line, text as stored."""
    return classified.filter(F.col("malformed")).select(*LINE_COLUMNS)


def validation_summary(classified: DataFrame) -> DataFrame:
    """Per source_file: lines, malformed lines, parsed records and empty lines."""
    return classified.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("malformed")).alias("n_malformed"),
        F.coalesce(F.sum(F.size("records")), F.lit(0)).cast("long").alias("n_records"),
        F.count_if(F.col("text") == F.lit("")).alias("n_empty_lines"),
    )


def parse_ratings(lines: DataFrame, on_error: str = "drop") -> DataFrame:
    """Rating records of raw lines; a malformed line is dropped, or fails the job with "fail"."""
    if on_error not in ("drop", "fail"):
        raise ValueError("on_error must be 'drop' or 'fail'")
    classified = classify_rating_lines(lines)
    if on_error == "fail":
        classified = classified.withColumn(
            "records",
            F.when(
                F.col("malformed"),
                F.raise_error(F.concat(F.lit("malformed ratings line: "), F.col("line_id").cast("string"))),
            ).otherwise(F.col("records")),
        )
    return rating_records(classified)


def ingest(lines: DataFrame, records_path: str, quarantine_path: str, keep: Sequence[str] = ()) -> None:
    """Write the parsed records, with the lines' columns ``keep``, and the quarantined lines as Parquet tables."""
    # Both outputs come from one parse: the classified lines are kept (memory, then disk) for
    # the two writes; a lost block is recomputed from the input lines.
    classified = classify_rating_lines(lines).persist()
    try:
        rating_records(classified, keep).write.parquet(records_path)
        malformed_lines(classified).write.parquet(quarantine_path)
    finally:
        classified.unpersist()
