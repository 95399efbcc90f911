"""Shared fixtures: one local Spark session and a DuckDB comparison helper."""

from __future__ import annotations

import decimal
import math
import os

import duckdb
import pytest

from tablegate.session import local_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=8, shuffle_partitions=8, app="tablegate-tests")
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


def duck_rows(folder: str, sql: str):
    con = duckdb.connect()
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{folder}/{name}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _sort_key(row):
    return tuple("" if v is None else (f"{v:.6g}" if isinstance(v, float) else str(v)) for v in row)


def assert_same_rows(left_cols, left_rows, right_cols, right_rows, rel=1e-9):
    assert list(left_cols) == list(right_cols), (left_cols, right_cols)
    a = sorted((tuple(_norm(v) for v in r) for r in left_rows), key=_sort_key)
    b = sorted((tuple(_norm(v) for v in r) for r in right_rows), key=_sort_key)
    assert len(a) == len(b), (len(a), len(b))
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) or isinstance(v, float):
                assert u is not None and v is not None and math.isclose(u, v, rel_tol=rel, abs_tol=1e-9), (x, y)
            else:
                assert u == v, (x, y)


def assert_matches_sql(df, folder: str, sql: str):
    rows = [tuple(r) for r in df.collect()]
    cols, duck = duck_rows(folder, sql)
    assert_same_rows(df.columns, rows, cols, duck)
