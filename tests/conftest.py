"""Shared fixtures: one local Spark session, DuckDB views over the same tables."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest

from shelfcast.session import build_session

TABLES = ["inventory_raw", "inventory_incoming", "incoming_forecasts", "incoming_labels", "feature_rows",
          "model_predictions", "model_weights"]


def data_root(scale: str) -> str:
    """Folder of one scale of the test tables, under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "shelfcast-tests", shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_root():
    return data_root("sf0.001")


@pytest.fixture(scope="session")
def mid_root():
    return data_root("sf0.01")


def duck_over(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="session")
def duck_small(small_root):
    return duck_over(small_root)


def _norm(value, digits):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, (int, float)):
        f = float(value)
        if math.isnan(f):
            return None
        return round(f, digits) + 0.0
    if hasattr(value, "tolist"):
        value = value.tolist()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    return value


def rows_of(records, columns, digits=6):
    return sorted((tuple(_norm(r[c], digits) for c in columns) for r in records), key=repr)


def assert_same_rows(spark_df, duck_con, sql, digits=6):
    """The Spark result and the DuckDB result hold the same multiset of rows."""
    columns = spark_df.columns
    left = rows_of([r.asDict() for r in spark_df.collect()], columns, digits)
    pdf = duck_con.execute(sql).df()
    assert set(columns) <= set(pdf.columns), (columns, list(pdf.columns))
    recs = pdf.astype(object).where(pdf.notna(), None).to_dict("records")
    right = rows_of(recs, columns, digits)
    assert len(left) == len(right), (len(left), len(right))
    diff = [(a, b) for a, b in zip(left, right) if a != b]
    assert not diff, diff[:5]
