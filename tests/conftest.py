from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(scale: str) -> str:
    return os.path.join(data_root(), scale)


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("cardwatch-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "4g")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cardwatch-tests-"))
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return sf_dir("sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return sf_dir("sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return sf_dir("odd")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in ("payments", "cardholders", "fraud_alerts", "merchants", "payment_merchants", "alert_reviews"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck(data_dir)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        return abs(a - b) <= 1e-9 * max(1.0, abs(a), abs(b)) or abs(a - b) <= 0.0100001 and _half_case(a, b)
    return a == b


def _half_case(a: float, b: float) -> bool:
    # Two-place rounding of an exact half may land on either side; unrounded values must agree.
    return round(abs(a - b), 6) == 0.01 and a == round(a, 2) and b == round(b, 2)


def _sort_key(row):
    return tuple((0, "") if v is None else (1, str(v) if not isinstance(v, (int, float)) else v) for v in row)


def assert_rows_match(actual_cols, actual_rows, expected_cols, expected_rows, ordered=False):
    assert list(actual_cols) == list(expected_cols)
    assert len(actual_rows) == len(expected_rows)
    a = [tuple(_norm(v) for v in r) for r in actual_rows]
    e = [tuple(_norm(v) for v in r) for r in expected_rows]
    if not ordered:
        a = sorted(a, key=_sort_key)
        e = sorted(e, key=_sort_key)
    for i, (ra, re_) in enumerate(zip(a, e)):
        for j, (x, y) in enumerate(zip(ra, re_)):
            assert _close(x, y), f"row {i} col {actual_cols[j]}: {x!r} != {y!r}\n{ra}\n{re_}"


def assert_matches_sql(df, data_dir: str, sql: str, ordered=False):
    rows = [tuple(r) for r in df.collect()]
    cols, expected = duck_rows(data_dir, sql)
    assert_rows_match(df.columns, rows, cols, expected, ordered=ordered)
