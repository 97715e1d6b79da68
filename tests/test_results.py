"""Results of jobs that write tables, against DuckDB or against what their tables must hold."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketry.plans import defects, models, tables
from basketry.plans.layers import ShopLayers


def test_compaction_keeps_rows_in_few_files(spark, small):
    got, want = tables.order_file_compaction(spark, small), ShopLayers(spark, small).raw("order_lines")
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
    assert got.select(F.input_file_name()).distinct().count() <= 4


def test_storage_profile_counts_rows_and_dates(spark, small):
    silver = ShopLayers(spark, small).silver_orders
    rows, dates = silver.count(), silver.select("order_date").distinct().count()
    got = {r["dataset"]: (r["rows"], r["partitions"]) for r in tables.storage_profile(spark, small).collect()}
    assert got == {"orders_csv": (rows, 0), "orders_parquet": (rows, dates)}


def test_quality_errors_agree_with_rejected_rows(spark, small):
    """Null keys are counted by one job and listed row by row by the other."""
    listed = defects.mart_rejected_rows(spark, small).select("table_name", F.explode("reasons").alias("reason"))
    listed = {(r["table_name"], r["reason"]): r["count"] for r in listed.groupBy("table_name", "reason").count().collect()}
    raw = ShopLayers(spark, small)
    assert listed["shop_orders", "null_user_id"] == raw.raw("shop_orders").where("user_id is null").count()
    assert listed["order_lines", "non_positive_quantity"] == raw.raw("order_lines").where("quantity <= 0").count()
    errors = defects.mart_quality_errors(spark, small)
    assert errors.where("violations < 0").isEmpty() and errors.agg(F.sum("violations")).first()[0] > 0


def test_model_summaries_are_finite(spark, small):
    binary = models.cancel_logreg(spark, small).toPandas()
    assert len(binary) and np.isfinite(binary.select_dtypes("number").to_numpy(float)).all()
    several = models.status_logreg_multinomial(spark, small).toPandas()
    assert len(several) > len(binary) and np.isfinite(several.select_dtypes("number").to_numpy(float)).all()
