"""Shared fixtures: one local Spark session, the test tables and a DuckDB view of them."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import pytest

from orrery.session import build_session

TABLES = ["point_rows", "point_lines", "vector_points", "datasets", "models", "model_params",
          "palette_colours", "embeddings", "orders", "lineitem"]


@pytest.fixture(scope="session")
def spark():
    checkpoint = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session("local[*]", "orrery-tests", {
        "spark.sql.shuffle.partitions": "8", "spark.checkpoint.dir": checkpoint})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf01(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def duck(sf01):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf01}/{t}.parquet')")
    return con


def canon(value, digits: int = 9):
    """A comparable form of one value: floats to ``digits`` significant digits, UTC times."""
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        if value == 0:
            return 0.0
        return float(f"{value:.{digits}g}")
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(canon(v, digits) for v in value)
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        return canon(value.item(), digits)
    return value


def canon_rows(rows, digits: int = 9) -> list:
    out = [tuple(canon(v, digits) for v in r) for r in rows]
    return sorted(out, key=repr)
