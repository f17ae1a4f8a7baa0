"""Shared fixtures: one local Spark session and the test data folders.

The data folders are found under ``TEST_DATA_DIR``, which holds ``sf0.001``,
``sf0.01``, ``sf0.1`` and ``odd`` (a small copy with nulls, repeated rows and
repeated keys).
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ("name_counts", "name_counts_extract", "reported_top_names", "export_lines")


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="summit-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("summit-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "4g")
        .config("spark.checkpoint.dir", checkpoints)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


def data_folder(data_root: str, name: str) -> str:
    """A data folder under ``TEST_DATA_DIR``; tests needing an absent one are skipped."""
    path = os.path.join(data_root, name)
    if not os.path.isdir(path):
        pytest.skip(f"no {name} folder under TEST_DATA_DIR")
    return path


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return data_folder(data_root, "odd")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per table of ``data_dir``."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


@pytest.fixture
def tmp_out():
    return tempfile.mkdtemp(prefix="summit-out-")
