"""Shared fixtures: one local Spark session and the folder of sample tables.

The sample tables live under the folder named by TEST_DATA_DIR (it holds
sf0.001, sf0.01 and sf0.1).
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark import cloudpickle
from pyspark.sql import SparkSession

import furrow
from furrow.session import REQUIRED_CONF


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    # executors' Python workers get this package's functions by value, not by import
    cloudpickle.register_pickle_by_value(furrow)
    builder = (SparkSession.builder.master("local[4]").appName("furrow-tests")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", "8"))
    for k, v in REQUIRED_CONF.items():
        builder = builder.config(k, v)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_dir: str) -> str:
    return os.path.join(data_dir, "sf0.001")


def lines_df(spark: SparkSession, files: dict[str, list[str]], archive: str | None = None):
    """Record lines of made-up files, numbered from 1 (line 1 is the header)."""
    rows = [(name, archive, i + 1, text) for name, texts in files.items() for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "file_name string, archive_name string, line_number bigint, line string")
