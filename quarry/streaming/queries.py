"""Named streaming queries: each runs its stream over a folder's table and returns the result.

The table is read as a file stream, the job runs until it has caught up, and the function returns the
job's output table as it stands. All files that have arrived are taken in one micro-batch: every batch
updates the whole output, so a backlog taken file by file would repeat that work for each file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.session import run_folder
from quarry.sources.tables import stream_table

#: Days close between micro-batches, so a large backlog of ratings is taken in several (bytes each).
DAILY_BATCH = 256 * 1024**2
