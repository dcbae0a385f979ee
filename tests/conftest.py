"""Shared fixtures: one local Spark session, the test-data folders and a DuckDB helper.

The folder holding the ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd`` table sets
is taken from the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import DataFrame, SparkSession

TABLES = [
    "records",
    "record_lines",
    "pair_lines",
    "apps",
    "stage_attempts",
    "stage_tasks",
    "event_log_lines",
    "run_event_lines",
    "bench_results",
]


def data_dir(name: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, name)


@pytest.fixture(scope="session")
def scratch() -> str:
    """A fresh folder for this test run."""
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture(scope="session")
def spark(scratch: str) -> SparkSession:
    session = (
        SparkSession.builder.master("local[*]")
        .appName("skewkit-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def sf01() -> str:
    return data_dir("sf0.1")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return data_dir("odd")


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with one view per stored table of ``base_dir``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        path = os.path.join(base_dir, f"{table}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    return con


def _normalise(frame: pd.DataFrame) -> pd.DataFrame:
    out = frame.copy()
    for col in out.columns:
        if pd.api.types.is_datetime64_any_dtype(out[col]):
            series = out[col]
            if getattr(series.dt, "tz", None) is not None:
                series = series.dt.tz_convert("UTC").dt.tz_localize(None)
            out[col] = series.astype("datetime64[us]")
    return out


def _sort_all(frame: pd.DataFrame) -> pd.DataFrame:
    keyed = frame.copy()
    order = []
    for col in frame.columns:
        keyed[f"__null_{col}"] = frame[col].isna()
        order += [f"__null_{col}", col]
    keyed = keyed.sort_values(order, kind="mergesort", na_position="first")
    return keyed[list(frame.columns)].reset_index(drop=True)


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9) -> None:
    """Same columns, and the same multiset of rows up to float tolerance."""
    assert list(actual.columns) == list(expected.columns), (actual.columns, expected.columns)
    assert len(actual) == len(expected), (len(actual), len(expected))
    a = _sort_all(_normalise(actual))
    e = _sort_all(_normalise(expected))
    for col in a.columns:
        for i, (x, y) in enumerate(zip(a[col].tolist(), e[col].tolist())):
            x_null = x is None or (isinstance(x, float) and math.isnan(x)) or x is pd.NaT
            y_null = y is None or (isinstance(y, float) and math.isnan(y)) or y is pd.NaT
            if x_null or y_null:
                assert x_null and y_null, (col, i, x, y)
            elif isinstance(x, float) or isinstance(y, float):
                assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=1e-9), (col, i, x, y)
            else:
                assert x == y, (col, i, x, y)


def to_pandas(df: DataFrame) -> pd.DataFrame:
    rows = df.collect()
    return pd.DataFrame([r.asDict() for r in rows], columns=df.columns, dtype=object)


def assert_matches_sql(df: DataFrame, sql: str, base_dir: str, columns: list[str] | None = None) -> None:
    """Compare a Spark result with DuckDB running ``sql`` over the same tables."""
    expected = duck(base_dir).sql(sql).df()
    actual = to_pandas(df)
    if columns is not None:
        actual = actual[columns]
        expected = expected[columns]
    expected = expected.astype(object).where(expected.notna(), None)
    assert_frames_match(actual, expected)
