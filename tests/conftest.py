"""Shared fixtures: one local Spark session and the test tables.

The folder holding the scale folders (``sf0.001``, ``sf0.01``, ``sf0.1``)
and the ``odd`` folder comes from the TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import math
import os
import tempfile
from datetime import date, datetime

import duckdb
import pytest
from pyspark.sql import SparkSession

from quoteflow import runtime

TABLES = ("quote_feed", "quote_batch", "feed_loads", "feed_config", "quality_checks", "url_lists", "pages")


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="quoteflow-test-ckpt-")
    session = (SparkSession.builder.master("local[8]")
               .appName("quoteflow-tests")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.checkpoint.dir", ckpt)
               .config("spark.driver.memory", "4g")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    runtime.configure(session)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd():
    return data_dir("odd")


def canon(value):
    """A comparable text form of one cell."""
    if value is None:
        return "<NULL>"
    if isinstance(value, float):
        if math.isnan(value):
            return "<NULL>"
        return f"{value:.9g}"
    if isinstance(value, datetime):
        return value.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(value, date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return "[" + ",".join(canon(v) for v in value) + "]"
    if hasattr(value, "tolist"):
        return canon(value.tolist())
    return str(value)


def spark_rows(df) -> list[tuple]:
    return sorted(tuple(canon(v) for v in row) for row in df.collect())


def duck_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = sorted(tuple(canon(v) for v in row) for row in cur.fetchall())
    return cols, rows


def assert_matches_sql(df, sql: str, folder: str) -> None:
    """The DataFrame equals the SQL result as a multiset of rows, with the same columns."""
    cols, expected = duck_rows(sql, folder)
    assert df.columns == cols
    actual = spark_rows(df)
    assert len(actual) == len(expected)
    assert actual == expected
