"""Shared fixtures: one local Spark session and the test-data folder."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest

from basketry.session import build_session

RAW_TABLES = ["shoppers", "products", "shop_orders", "order_lines", "order_changes",
              "order_envelopes", "daily_transactions", "reviews"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("basketry-tests", master="local[4]", shuffle_partitions=4,
                            extra_conf={"spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="basketry-tests-"))
    yield session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_dir) -> str:
    return os.path.join(data_dir, "sf0.001")


def duck(root: str, sql: str) -> pd.DataFrame:
    """Run DuckDB SQL with the raw tables of ``root`` registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con.execute(sql).fetchdf()


def _cell(v):
    if v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and math.isnan(v)):
        return "null"
    if isinstance(v, float):
        v = round(v, 6)
        return "int:" + str(int(v)) if v.is_integer() else f"{v:.6f}"
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return str(v.date()) if v == v.normalize() else str(v.to_pydatetime())
    if isinstance(v, int) and not isinstance(v, bool):
        return "int:" + str(v)
    if hasattr(v, "tolist"):
        return str([_cell(x) for x in v.tolist()])
    if isinstance(v, list):
        return str([_cell(x) for x in v])
    return str(v)


def as_bag(df: pd.DataFrame) -> list[tuple]:
    """Rows as comparable strings, order-insensitive."""
    return sorted(tuple(_cell(v) for v in row) for row in df.astype(object).itertuples(index=False))


def assert_same(spark_df, duck_df: pd.DataFrame) -> None:
    got = spark_df.toPandas()
    assert list(got.columns) == list(duck_df.columns)
    assert as_bag(got) == as_bag(duck_df)
