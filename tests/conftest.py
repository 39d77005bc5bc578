"""Shared fixtures: one local Spark session, the test data folders, a DuckDB oracle."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from tickerhouse import schemas
from tickerhouse.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    scratch = tempfile.mkdtemp(prefix="tickerhouse-tests-")
    session = build_session(
        "local[8]", "tickerhouse-tests", shuffle_partitions=8,
        extra={"spark.checkpoint.dir": f"{scratch}/checkpoints",
               "spark.sql.warehouse.dir": f"{scratch}/warehouse",
               "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf01() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def odd() -> str:
    path = f"{data_root()}/odd"
    if not os.path.isdir(path):
        pytest.skip("no odd-row table copy next to the scale folders")
    return path


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{data_root()}/sf0.001"


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every input table of ``root`` as a view of its name."""
    con = duckdb.connect()
    for name in schemas.INPUTS:
        path = f"{root}/{name}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def normalize(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def spark_rows(df) -> list[tuple]:
    return normalize(tuple(r) for r in df.collect())


def duck_rows(root: str, sql: str) -> list[tuple]:
    return normalize(duck(root).execute(sql).fetchall())


def assert_same_rows(df, root: str, sql: str):
    got, want = spark_rows(df), duck_rows(root, sql)
    assert len(got) == len(want), (len(got), len(want), got[:5], want[:5])
    assert got == want, [(a, b) for a, b in zip(got, want) if a != b][:5]
