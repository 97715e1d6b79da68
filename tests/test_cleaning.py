"""Cleaning rules, dimensions, quality checks and marts on hand-built rows with odd cases."""

from __future__ import annotations

import datetime as dt

import pytest

from basketry.operators import cleaning, marts, orders, quality
from basketry.schemas import ORDER_LINES, PRODUCTS, SHOP_ORDERS, SHOPPERS

T0 = dt.datetime(2026, 3, 1, 10, 0)
T1 = dt.datetime(2026, 3, 1, 11, 0)


@pytest.fixture()
def shop(spark):
    shoppers = spark.createDataFrame([
        (1, "Ann", "DE", "Berlin", "vip", None, dt.date(2025, 1, 1)),
        (1, None, "DE", "Bonn", "consumer", "organic", dt.date(2025, 1, 1)),
        (2, "Bo", "FR", "Paris", "consumer", "social", dt.date(2025, 1, 1)),
    ], SHOPPERS)
    products = spark.createDataFrame([
        (10, None, "Acme", "a", 5.0, True), (10, "toys", "Acme", "a", 5.5, False),
        (11, None, "Zed", "b", 2.0, True), (12, "home", "Zed", "c", 1.0, True),
    ], PRODUCTS)
    shop_orders = spark.createDataFrame([
        (100, 1, T0, "paid", "card", None, "Berlin", 10.0, 1.0, T0),
        (100, None, T0, "cancelled", "card", None, "Berlin", 10.0, 1.0, T1),  # newer, lost its user
        (101, 2, T0, "paid", "card", "web", "Paris", 20.0, 0.5, T0),
        (101, 2, T0, "paid", "card", "web", "Paris", 20.0, 0.5, T0),          # exact repeat
        (102, 9, T0, "paid", "card", "web", "Nice", 5.0, 0.0, T0),            # unknown user
        (103, 1, T0, "paid", "wallet", "web", None, None, None, T0),
        (103, 9, T0, "shipped", "wallet", "web", None, None, None, T1),       # newest names unknown user
    ], SHOP_ORDERS)
    lines = spark.createDataFrame([
        (1, 100, 10, 2, 0.0), (1, 100, None, 2, 0.0), (2, 100, 10, 1, 0.1), (3, 101, 11, 0, 0.0),
        (4, 101, 99, 1, 0.0), (5, 102, 10, 1, 0.0), (6, 101, 12, 3, 0.2), (6, 101, 12, 3, 0.2),
        (7, 101, 10, 1, 0.0),
    ], ORDER_LINES)
    return shoppers, products, shop_orders, lines


def test_silver_orders_rules(shop):
    shoppers, _, shop_orders, _ = shop
    silver = {r["order_id"]: r for r in cleaning.silver_orders(shop_orders, shoppers).collect()}
    assert sorted(silver) == [100, 101]
    assert silver[100]["status"] == "paid" and silver[100]["order_date"] == dt.date(2026, 3, 1)


def test_silver_lines_and_fact(shop):
    shoppers, products, shop_orders, lines = shop
    silver = cleaning.silver_orders(shop_orders, shoppers)
    kept = cleaning.silver_lines(lines, products, silver)
    assert sorted(r["line_id"] for r in kept.collect()) == [1, 2, 6, 7]
    fact = {r["line_id"]: r for r in cleaning.fact_lines(kept, silver, products, shoppers).collect()}
    assert fact[1]["category"] == "toys" and fact[1]["price"] == 5.5 and fact[1]["country"] == "DE"
    assert fact[1]["gross_revenue"] == pytest.approx(11.0)
    assert fact[2]["net_revenue"] == pytest.approx(5.5 * 0.9)
    assert fact[1]["marketing_channel"] == "organic" and fact[1]["segment"] == "vip"


def test_unknown_category_and_unsold_products(shop):
    _, products, _, _ = shop
    dim = {r["product_id"]: r for r in cleaning.product_dimension(products).collect()}
    assert dim[11]["category"] == "unknown" and dim[10]["is_active"] is True


def test_money_is_exact_and_half_up(spark):
    df = spark.createDataFrame([("a", 0.1), ("a", 0.2), ("a", 0.705), ("b", 1.005)], "k STRING, v DOUBLE")
    from basketry.functions.money import money_sum
    got = dict(df.groupBy("k").agg(money_sum("v").alias("s")).collect())
    assert got == {"a": 1.01, "b": 1.01}


def test_quality_gate_blocks_on_violation(spark):
    df = spark.createDataFrame([(1, 5.0), (1, -1.0), (None, 2.0)], "id BIGINT, amount DOUBLE")
    report = quality.table_checks(df, "t", {"unique": quality.surplus_rows(["id"]),
                                            "not_null": quality.null_rows(["id"]),
                                            "non_negative": quality.negative_rows(["amount"]),
                                            "not_empty": quality.empty_table()})
    got = {r["check_name"]: r["violations"] for r in report.collect()}
    assert got == {"unique": 2, "not_null": 1, "non_negative": 1, "not_empty": 0}
    with pytest.raises(quality.QualityGateError):
        quality.gate(report)


def test_bucket_and_top_users_with_ties(spark):
    proj = spark.createDataFrame([(1, None, 50.0), (2, None, 1500.0), (3, None, None)],
                                 "order_id BIGINT, c STRING, amount DOUBLE")
    from pyspark.sql import functions as F
    got = [r[0] for r in proj.select(orders.case_bucket(F.col("amount"))).collect()]
    assert got == ["small", "xlarge", "xlarge"]
    sales = spark.createDataFrame([(1, 10.0), (2, 10.0), (3, 5.0), (4, 1.0)], "user_id BIGINT, gross_revenue DOUBLE")
    top = sorted((r["user_id"], r["user_rank"]) for r in marts.top_users(sales, 2).collect())
    assert top == [(1, 1), (2, 1), (3, 2)]
