"""Shared fixtures: one local Spark session, the test-data folders and a
DuckDB runner for the expected SQL."""

from __future__ import annotations

import os
import tempfile
from datetime import date, datetime
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import SparkSession

from tacfreq.schema import HISTORY_TABLE, MANIFEST_TABLE, STAGE_TABLES

STORE_TABLES = (*STAGE_TABLES.values(), HISTORY_TABLE, MANIFEST_TABLE, "enriched_output")


def data_root() -> str:
    """The folder holding sf0.001, sf0.01 and sf0.1."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("tacfreq-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
    )
    session = builder.getOrCreate()
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tacfreq-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root().rstrip("/")), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-data folder")
    return path


def run_sql(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run expected SQL in DuckDB over views of the store's tables."""
    con = duckdb.connect()
    for table in STORE_TABLES:
        path = os.path.join(folder, f"{table}.parquet")
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, Decimal):
        return value.normalize()
    if isinstance(value, datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, (bytes, bytearray)):
        return bytes(value)
    return value


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def normalized(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in row) for row in rows]
    return sorted(out, key=_sort_key)


def assert_same_rows(frame, folder: str, sql: str):
    """The DataFrame has the SQL's columns, in order, and the same rows."""
    names, expected = run_sql(folder, sql)
    assert frame.columns == names
    actual = normalized(tuple(r) for r in frame.collect())
    expected = normalized(expected)
    assert len(actual) == len(expected)
    assert actual == expected


__all__ = ["assert_same_rows", "data_root", "date", "normalized", "run_sql"]
