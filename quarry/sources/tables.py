"""Typed readers for the input tables, one Parquet dataset per table inside a folder.

Schemas are declared, not inferred, so a reader fails fast on a drifted file and Catalyst knows
the column types before touching the data. Column selection and filters written after a read
are pushed into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "product_ratings": "product_id string, user_id string, rating double, "
    "rated_at timestamp_ntz, received_at timestamp_ntz",
    "rating_lines": "line_id bigint, source_file string, line_no bigint, text string",
    "pickups": "pickup_id bigint, picked_at timestamp_ntz, lat double, lon double, "
    "base_code string, cluster_id int",
    "point_lines": "line_id bigint, source_file string, line_no bigint, text string",
    "corpus_lines": "line_id bigint, source_file string, line_no bigint, text string",
    "pickup_bases": "base_code string, base_name string, lat double, lon double",
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def _is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, asked of the file system Spark uses for it."""
    try:
        jvm = spark.sparkContext._jvm
        hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
        fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        return bool(fs.getFileStatus(hadoop_path).isDirectory())
    except Exception:
        # Without access to the file system API, stream the path as a folder.
        return True


def stream_table(spark: SparkSession, folder: str, name: str, files_per_batch: int | None = 1, bytes_per_batch: int | None = None) -> DataFrame:
    """Read table ``name`` as a file stream: each micro-batch takes the next files of the table.

    A batch takes up to ``files_per_batch`` files, or files of up to ``bytes_per_batch`` in all if that is given;
    with neither, it takes all that have arrived.

    A table stored as a folder of part files streams that folder; a table stored as one file
    streams its enclosing folder filtered to that file name.
    """
    path = table_path(folder, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if bytes_per_batch is not None:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    elif files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if _is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder.rstrip("/"))
