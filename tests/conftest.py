"""Shared fixtures: one local Spark session, the test tables and a DuckDB runner."""

from __future__ import annotations

import collections
import datetime
import math
import os

import duckdb
import pytest

from tripworks.session import build_session

TABLES = ["trip_records", "taxi_zones", "landing_files", "file_ledger", "recent_pickups"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", **{"spark.sql.shuffle.partitions": "4"})
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return f"{data_root}/odd"


def duck_rows(tables_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return v
        return round(v, 6) if abs(v) < 1e6 else round(v, 2)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def as_bag(rows) -> collections.Counter:
    return collections.Counter(tuple(_norm(v) for v in tuple(r)) for r in rows)


@pytest.fixture(scope="session")
def duck():
    return duck_rows


@pytest.fixture(scope="session")
def bag():
    return as_bag
