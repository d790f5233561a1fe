"""Shared fixtures: a local Spark session and the test tables.

``TEST_DATA_DIR`` names the folder holding the ``sf0.001``, ``sf0.01`` and
``sf0.1`` table folders (and ``odd``, a small copy with nulls and repeats).
"""

from __future__ import annotations

import collections
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ("position_reports", "report_lines", "camera_lines", "resent_lines", "speed_checks")


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="roadwatch-tests-")
    session = (SparkSession.builder.master("local[4]")
               .appName("roadwatch-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.checkpoint.dir", os.path.join(work, "checkpoints"))
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the tables of ``tables_dir`` as views."""
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{tables_dir}/{name}.parquet'")
    return con


def normalize(rows) -> collections.Counter:
    """Rows as a multiset, with floats rounded and NaN comparable."""
    def cell(v):
        if isinstance(v, float):
            return "nan" if math.isnan(v) else round(v, 9)
        return v
    return collections.Counter(tuple(cell(v) for v in row) for row in rows)


def assert_same_rows(actual, expected) -> None:
    a, b = normalize(actual), normalize(expected)
    assert a == b, (f"{sum(a.values())} rows vs {sum(b.values())} expected; "
                    f"only actual: {list((a - b).items())[:3]}; "
                    f"only expected: {list((b - a).items())[:3]}")
