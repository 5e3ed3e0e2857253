"""Shared fixtures: one local Spark session, table folders and a DuckDB view of the tables."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest

from roadgaze.session import build_session

TABLES = ("photos", "photo_files", "record_lines", "prediction_lines", "embeddings")


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", 8, extra={"spark.ui.showConsoleProgress": "false"})
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


def duck_views(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def normal(value):
    """Comparable form of a value: floats rounded, NaN named, lists as tuples."""
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        if value == 0:
            return 0.0
        return float(f"{value:.9g}")
    if isinstance(value, (list, tuple)):
        return tuple(normal(v) for v in value)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if hasattr(value, "tolist"):
        return normal(value.tolist())
    return value


def normal_rows(rows) -> list:
    return sorted((tuple(normal(v) for v in row) for row in rows), key=repr)


def spark_rows(df) -> list:
    return normal_rows([tuple(r) for r in df.collect()])


def duck_rows(con, sql: str) -> list:
    return normal_rows(con.execute(sql).fetchall())
