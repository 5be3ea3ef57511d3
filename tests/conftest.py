"""Shared fixtures: one local Spark session and the folder of input tables.

The folder holding the ``sf0.001``, ``sf0.01`` and ``sf0.1`` table sets comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding the sf0.001/sf0.01/sf0.1 tables")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="quarry-tests-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("quarry-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.driver.memory", "8g")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_root()


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return os.path.join(data_root, "odd")


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="quarry-case-")
