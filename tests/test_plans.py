"""Physical plans: pruning, pushdown, bucket pruning and top-k."""

from __future__ import annotations

import datetime as dt

import pytest

from basketry.operators import cleaning, orders
from basketry.plans import buyers, cdc, defects, marts, tables
from basketry.plans.layers import ShopLayers
from basketry.session import run_dir
from basketry.sources import files
from basketry.sources.profiles import profile_csv


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_one_day_scan_prunes_partitions_and_columns(spark, small):
    path = tables.write_partitioned_orders(spark, small)
    text = plan(tables.one_day_orders(spark, path, dt.date(2026, 3, 15)))
    assert "PartitionFilters: [isnotnull(order_date" in text
    assert "ReadSchema: struct<status:string,amount:double>" in text


def test_top_segments_is_a_top_k(spark, small):
    layers = ShopLayers(spark, small)
    df = orders.top_city_segments(orders.size_projection(layers.silver_orders), layers.users, 20)
    assert "TakeOrderedAndProject" in plan(df)


def test_raw_scan_filters_are_pushed(spark, small):
    df = ShopLayers(spark, small).raw("shop_orders").where("user_id IS NOT NULL").select("order_id")
    text = plan(df)
    assert "PushedFilters: [IsNotNull(user_id)]" in text


# Adaptive execution may not merge partitions with a given count, so a task sorts few lines.
@pytest.mark.parametrize("query", [
    defects.mart_stage_counts,
    defects.raw_defect_profile,
    marts.mart_category_cancellations,
    marts.mart_brand_category,
    marts.mart_brand_sales,
    marts.mart_category_returns,
    marts.mart_country_avg_check,
    marts.mart_country_sales,
    marts.mart_dimension_lookup,
    marts.mart_repeat_purchases,
    cdc.mart_top_categories,
    marts.mart_top_users,
    marts.mart_unsold_products,
    buyers.products_bought_together,
], ids=lambda q: q.__name__)
def test_lines_are_spread_before_they_are_sorted(spark, small, query):
    assert "REPARTITION_BY_NUM" in plan(query(spark, small))


def test_clean_lines_move_twice_for_the_fact(spark, small):
    """By product and by order; users are joined to the orders."""
    raw = ShopLayers(spark, small).raw
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        text = plan(cleaning.fact_lines(raw("order_lines"), tables.silver_shop_orders(spark, small), raw("products"), raw("shoppers")))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    lines = [row for row in text.splitlines() if "Exchange" in row or "line_id" in row]
    moves = [a for a, b in zip(lines, lines[1:]) if "Exchange" in a and "line_id" in b]
    assert len(moves) == 2


def test_csv_values_are_spread_before_they_are_counted(spark):
    path = f"{run_dir(spark, 'profile')}/t"
    files.write_csv(spark.range(3), path)
    assert "REPARTITION_BY_NUM" in plan(profile_csv(spark, path, "t"))
