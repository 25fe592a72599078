"""Shared fixtures: one local Spark session, data folders and a DuckDB comparison helper."""

from __future__ import annotations

import datetime
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from tickframe.session import build_session
from tickframe.sources.tables import TABLE_NAMES, table_path


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session("local[4]", "tickframe-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def medium(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return os.path.join(data_root, "odd")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``folder`` as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = table_path(folder, name)
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if math.isinf(v):
            return v
        return round(v + 1e-9, 6) + 0.0
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(records) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in records), key=repr)


def assert_same_rows(df, con, sql: str) -> None:
    """The Spark result equals the DuckDB statement's rows (as bags, values rounded to 1e-6)."""
    got = rows_of(df.collect())
    want = rows_of(con.execute(sql).fetchall())
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    if got != want:
        missing = [r for r in want if r not in set(got)][:3]
        extra = [r for r in got if r not in set(want)][:3]
        raise AssertionError(f"rows differ; missing {missing}; unexpected {extra}")
