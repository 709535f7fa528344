"""Shared fixtures: a local Spark session and DuckDB views over dataset folders."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest

from staylens.session import build_session, checkpoint_root
from staylens.sources.tables import TABLE_NAMES, table_path


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def dataset(name: str) -> str:
    """A dataset folder under TEST_DATA_DIR, such as ``sf0.01`` or ``odd``."""
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=4, app="staylens-tests")
    checkpoint_root(session)
    yield session


@pytest.fixture
def scratch():
    """A new temporary folder for one test."""
    return tempfile.mkdtemp(prefix="staylens-test-")


def duck_for(base: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with every table of ``base`` registered as a view."""
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = table_path(base, name)
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return ("nan",) if math.isnan(v) else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None) if v.utcoffset() is None else (v - v.utcoffset()).replace(tzinfo=None)
    return v


def _close(a, b, rel=1e-9):
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, (float, int)):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def _key(row):
    return tuple((v is None, str(type(v).__name__), repr(v) if not isinstance(v, float) else f"{v:.6e}") for v in row)


def assert_same_rows(spark_rows, duck_rows, ordered: bool = False, rel: float = 1e-9):
    """Compare result rows, doubles within ``rel`` relative tolerance."""
    a = [tuple(_norm(v) for v in r) for r in spark_rows]
    b = [tuple(_norm(v) for v in r) for r in duck_rows]
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs duckdb {len(b)}"
    if not ordered:
        a = sorted(a, key=_key)
        b = sorted(b, key=_key)
    for x, y in zip(a, b):
        assert _close(x, y, rel), f"rows differ:\n spark  {x}\n duckdb {y}"
