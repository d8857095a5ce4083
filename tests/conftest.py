"""Shared fixtures: one local Spark session, the test-data folder and a DuckDB
comparison helper."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

from fieldlab.session import local_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = local_session(cores=8, shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


def duck_query(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in sorted(os.listdir(data_dir)):
        if name.endswith(".parquet"):
            con.execute(
                f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{data_dir}/{name}')"
            )
    return con.execute(sql).df()


def _normal(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return value
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        return (dt.datetime(value.year, value.month, value.day) - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)
    if isinstance(value, pd.Timestamp):
        return value.tz_convert("UTC").value // 1000 if value.tzinfo else value.value // 1000
    if hasattr(value, "tolist"):
        value = value.tolist()
    if isinstance(value, (list, tuple)):
        return tuple(_normal(v) for v in value)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    return value


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in pdf.astype(object).where(pdf.notna(), None).itertuples(index=False):
        out.append(tuple(_normal(v) for v in rec))
    return sorted(out, key=_sort_key)


def _sort_key(row):
    def one(v):
        if isinstance(v, float):
            return (v is None, f"{v:.4f}")
        if isinstance(v, tuple):
            return (False, str(tuple(one(x) for x in v)))
        return (v is None, str(v))

    return tuple(one(v) for v in row)


def assert_same_rows(spark_df, duck_df: pd.DataFrame, tol: float = 1e-6) -> None:
    left = spark_df.toPandas()
    assert list(left.columns) == list(duck_df.columns), (list(left.columns), list(duck_df.columns))
    a, b = rows_of(left), rows_of(duck_df)
    assert len(a) == len(b), (len(a), len(b))
    for x, y in zip(a, b):
        assert _close(x, y, tol), (x, y)


def _close(u, v, tol) -> bool:
    if isinstance(u, float) and isinstance(v, (float, int)) and not isinstance(v, bool):
        return abs(u - v) <= tol * max(1.0, abs(u), abs(v))
    if isinstance(u, tuple) and isinstance(v, tuple):
        return len(u) == len(v) and all(_close(a, b, tol) for a, b in zip(u, v))
    return u == v
