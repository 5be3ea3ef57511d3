"""Where jobs keep the tables they write.

Jobs that must leave durable output (ingest tables, quarantines, streaming state) write under the
shared folder named by ``spark.checkpoint.dir``. Every run takes a fresh sub-folder, so a run never
overwrites or removes another run's output. Only a local-mode session without that setting gets a
private temporary folder; on a cluster the setting is required, because a machine-local folder is
not visible to other executors and does not survive their loss.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"

# Local-mode sessions without the setting get one private folder each, chosen on first use.
_LOCAL_ROOTS: dict[str, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for durable job output, from the session's ``spark.checkpoint.dir``."""
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if root:
        return root.rstrip("/")
    master = spark.conf.get("spark.master", "")
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_KEY} is not set; point it at a folder shared by all executors"
        )
    app = spark.conf.get("spark.app.id", "local")
    if app not in _LOCAL_ROOTS:
        _LOCAL_ROOTS[app] = tempfile.mkdtemp(prefix="quarry-checkpoints-")
    return _LOCAL_ROOTS[app]


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/quarry-runs/{job}-{uuid.uuid4().hex[:12]}"
