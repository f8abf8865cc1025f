"""Shared fixtures: one local Spark session and DuckDB views over the test tables."""

from __future__ import annotations

import math
import os
import tempfile

import pytest

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(DATA_ROOT, scale)


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession
    builder = (SparkSession.builder.master("local[4]")
               .appName("tessera-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.driver.memory", "6g"))
    session = builder.getOrCreate()
    if not session.conf.get("spark.checkpoint.dir", None):
        # Tests may choose their own shared folder when the session names none.
        folder = tempfile.mkdtemp(prefix="tessera-test-")
        session.conf.set("spark.checkpoint.dir", folder)
        session.sparkContext.setCheckpointDir(folder)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="tessera-run-")


def duck(scale: str = "sf0.01"):
    import duckdb
    con = duckdb.connect()
    folder = data_dir(scale)
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{folder}/{name}')")
    return con


def _sort_key(row):
    # Floats only break ties, coarsely, so last-bit differences cannot reorder rows.
    exact = tuple((x is None, str(x)) for x in row if not isinstance(x, float))
    coarse = tuple(round(x, 4) if isinstance(x, float) and math.isfinite(x) else str(x)
                   for x in row if isinstance(x, float))
    return exact, coarse


def _same(u, v, digits):
    if isinstance(u, float) and isinstance(v, float):
        if math.isnan(u) or math.isnan(v):
            return math.isnan(u) and math.isnan(v)
        return math.isclose(u, v, rel_tol=10.0 ** -digits, abs_tol=1e-12)
    if isinstance(u, (list, tuple)) and isinstance(v, (list, tuple)):
        return len(u) == len(v) and all(_same(a, b, digits) for a, b in zip(u, v))
    return u == v


def rows_of(df):
    return [tuple(r) for r in df.collect()]


def assert_same_rows(actual, expected, digits: int = 9, ordered: bool = False):
    """Compare row lists; floats agree to a relative tolerance of 10**-digits."""
    a, e = [tuple(r) for r in actual], [tuple(r) for r in expected]
    if not ordered:
        a, e = sorted(a, key=_sort_key), sorted(e, key=_sort_key)
    assert len(a) == len(e), f"{len(a)} rows != {len(e)} rows"
    for x, y in zip(a, e):
        assert len(x) == len(y) and all(_same(u, v, digits) for u, v in zip(x, y)), f"{x} != {y}"


def compare_with_sql(df, sql: str, scale: str = "sf0.01", digits: int = 9, ordered=False):
    expected = duck(scale).execute(sql).fetchall()
    assert_same_rows(rows_of(df), expected, digits=digits, ordered=ordered)
