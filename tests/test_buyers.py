"""Order history, product pairs, cohorts, buyer scores, CSV loads and deduplicated streams."""

from __future__ import annotations

import datetime as dt
import itertools
import json
import random
from collections import Counter

import pytest
from pyspark.sql import types as T

from basketry.operators import buyers, cdc
from basketry.plans import buyers as B
from basketry.plans import cdc as C
from basketry.session import run_dir
from basketry.sources import files
from conftest import assert_same, duck


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query, sql", [
    (C.order_history_periods, C.ORDER_HISTORY_PERIODS_SQL),
    (B.products_bought_together, B.PRODUCTS_BOUGHT_TOGETHER_SQL),
    (B.user_cohort_retention, B.USER_COHORT_RETENTION_SQL),
    (B.user_rfm_scores, B.USER_RFM_SCORES_SQL),
], ids=lambda x: getattr(x, "__name__", ""))
def test_equals_sql(spark, data_dir, folder, query, sql):
    assert_same(query(spark, f"{data_dir}/{folder}"), duck(f"{data_dir}/{folder}", sql))


def test_periods_do_not_depend_on_arrival(spark):
    day = lambda n: dt.datetime(2026, 1, n)
    rows = [("a", 1, "c", "new", 5.0, day(1)), ("b", 1, "u", "paid", 5.0, day(2)), ("c", 1, "u", "paid", 5.0, day(3)),
            ("d", 1, "d", None, None, day(4)), ("e", 1, "c", "paid", 5.0, day(5)), ("f", 1, "u", None, None, day(5)), ("g", 1, "u", None, None, day(6))]
    want = [("new", day(1), day(2)), ("paid", day(2), day(4)), (None, day(5), None)]
    for order in (rows, rows[::-1]):
        events = spark.createDataFrame([(*r, day(20), "x") for r in order],
                                       "event_id string, order_id int, op string, status string, amount double, event_ts timestamp, ingest_ts timestamp, city string")
        got = cdc.history_periods(events).orderBy("valid_from").select("status", "valid_from", "valid_to").collect()
        assert [tuple(r) for r in got] == want


def test_pairs_of_large_orders_are_dealt_out(spark):
    pick = random.Random(2)
    baskets = {1: range(60), 2: [3, 4], 3: [5], 4: pick.sample(range(60), 25)}
    sales = spark.createDataFrame([(o, p) for o, products in baskets.items() for p in products] * 2, "order_id int, product_id int")
    want = Counter(pair for products in baskets.values() for pair in itertools.combinations(sorted(products), 2))
    got = buyers.bought_together(sales, block=7).collect()
    assert {(r["product_a"], r["product_b"]): r["orders_cnt"] for r in got} == want
    pairs = buyers.basket_pairs(sales.distinct(), block=7)
    assert pairs.count() == sum(want.values())


def test_csv_keys_are_exact_and_misfits_set_aside(spark):
    # Keys and values made up to hold what number parsing tends to lose.
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType()), T.StructField("amount", T.DoubleType())])
    rows = [("7.0", "a", "1.5"), ("9007199254740993.0", "", "2"), (None, None, None), ("7.5", "b", "1"), ("9223372036854775808", "c", "1"),
            ("1e3", "d", "1"), ("-4.", "two\nlines", "1"), ("5", "e", "much")]
    base = run_dir(spark, "test_ingest")
    files.write_csv(spark.createDataFrame(rows, "id string, name string, amount string"), f"{base}/in")
    counts = files.ingest_csv(spark, f"{base}/in", schema, f"{base}/bronze", f"{base}/aside", keys=["id"]).first()
    assert tuple(counts) == (8, 4, 4)
    loaded = {(r["id"], r["name"], r["amount"]) for r in spark.read.parquet(f"{base}/bronze").collect()}
    assert loaded == {(7, "a", 1.5), (9007199254740993, "", 2.0), (None, None, None), (-4, "two\nlines", 1.0)}
    aside = {(r["name"], r["reason"]) for r in spark.read.parquet(f"{base}/aside").collect()}
    assert aside == {("b", "id_not_whole"), ("c", "id_not_whole"), ("d", "id_not_whole"), ("e", "malformed_value")}


def test_scores_do_not_build_the_sales_again(spark):
    sales = spark.createDataFrame([(1, 1, dt.date(2026, 1, 1), 5.0), (2, 2, dt.date(2026, 1, 2), 7.0)],
                                  "order_id bigint, user_id bigint, order_date date, gross_revenue double")
    scored = buyers.buyer_scores(sales)
    assert "order_id" not in scored._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r)[4:] for r in scored.orderBy("user_id").collect()] == [(1, 1, 1), (3, 1, 3)]
