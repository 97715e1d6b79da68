"""Reports on dirty raw data: planted-defect profile, rule violations, rejected
rows with every reason, and row counts through the cleaning stages.

Each report reads each raw table once; membership tests (known user, known
product, order present) are left joins against distinct key sets, so no
fact row is ever duplicated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.operators.keys import spread
from basketry.plans.layers import ShopLayers, with_layers


def _flag_known(df: DataFrame, keys: DataFrame, key: str, flag: str) -> DataFrame:
    """``df`` with a boolean ``flag``: is its ``key`` among ``keys``."""
    known = keys.select(key).where(F.col(key).isNotNull()).distinct().withColumn(flag, F.lit(True))
    return df.join(known, key, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def _metrics(table: str, wide: DataFrame, names: list[str], label: str) -> DataFrame:
    return (wide.select(*[F.col(n).cast("bigint").alias(n) for n in names])
                .unpivot([], names, label, "value")
                .select(F.lit(table).alias("table_name"), label, "value"))


def _surplus(key: str) -> Column:
    return F.count(F.lit(1)) - F.countDistinct(key)


def raw_defect_profile(spark: SparkSession, root: str) -> DataFrame:
    """Counts of planted defects per raw table: one row per (table, metric)."""
    layers = ShopLayers(spark, root)
    shoppers, products = layers.raw("shoppers"), layers.raw("products")
    orders, lines = layers.raw("shop_orders"), layers.raw("order_lines")
    o = _flag_known(orders, shoppers, "user_id", "_known").agg(
        F.count(F.lit(1)).alias("rows"), _surplus("order_id").alias("repeated_keys"),
        F.count_if(F.col("user_id").isNull()).alias("null_user_id"),
        F.count_if(F.col("user_id").isNotNull() & ~F.col("_known")).alias("unknown_user_id"))
    lk = _flag_known(spread(_flag_known(lines, products, "product_id", "_pk"), "order_id"), orders, "order_id", "_ok")
    li = lk.agg(
        F.count(F.lit(1)).alias("rows"), _surplus("line_id").alias("repeated_keys"),
        F.count_if(F.col("product_id").isNull()).alias("null_product_id"),
        F.count_if(F.col("product_id").isNotNull() & ~F.col("_pk")).alias("unknown_product_id"),
        F.count_if(F.col("quantity") <= 0).alias("non_positive_quantity"),
        F.count_if(~F.col("_ok")).alias("orphan_order_id"))
    p = products.agg(F.count(F.lit(1)).alias("rows"), _surplus("product_id").alias("repeated_keys"),
                     F.count_if(F.col("category").isNull()).alias("null_category"))
    s = shoppers.agg(F.count(F.lit(1)).alias("rows"), _surplus("user_id").alias("repeated_keys"))
    ch = layers.raw("order_changes").agg(F.count(F.lit(1)).alias("rows"),
                                         _surplus("event_id").alias("repeated_keys"))
    en = layers.raw("order_envelopes").agg(F.count(F.lit(1)).alias("rows"),
                                           _surplus("event_id").alias("repeated_keys"))
    tx = layers.raw("daily_transactions").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("transaction_id").isNull()).alias("null_transaction_id"),
        F.count_if(F.col("amount") < 0).alias("negative_amount"),
        (F.count("transaction_id") - F.countDistinct("transaction_id")).alias("repeated_keys"))
    parts = [
        _metrics("shop_orders", o, ["rows", "repeated_keys", "null_user_id", "unknown_user_id"], "metric"),
        _metrics("order_lines", li, ["rows", "repeated_keys", "null_product_id", "unknown_product_id",
                                     "non_positive_quantity", "orphan_order_id"], "metric"),
        _metrics("products", p, ["rows", "repeated_keys", "null_category"], "metric"),
        _metrics("shoppers", s, ["rows", "repeated_keys"], "metric"),
        _metrics("order_changes", ch, ["rows", "repeated_keys"], "metric"),
        _metrics("order_envelopes", en, ["rows", "repeated_keys"], "metric"),
        _metrics("daily_transactions", tx, ["rows", "null_transaction_id", "negative_amount",
                                            "repeated_keys"], "metric"),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


RAW_DEFECT_PROFILE_SQL = """
WITH su AS (SELECT DISTINCT user_id FROM shoppers),
sp AS (SELECT DISTINCT product_id FROM products),
so AS (SELECT DISTINCT order_id FROM shop_orders)
SELECT 'shop_orders' AS table_name, m.metric, m.value FROM (
  SELECT count(*) AS rows, count(*) - count(DISTINCT order_id) AS repeated_keys,
         count_if(user_id IS NULL) AS null_user_id,
         count_if(user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM su)) AS unknown_user_id
  FROM shop_orders) UNPIVOT (value FOR metric IN (rows, repeated_keys, null_user_id, unknown_user_id)) AS m
UNION ALL
SELECT 'order_lines', m.metric, m.value FROM (
  SELECT count(*) AS rows, count(*) - count(DISTINCT line_id) AS repeated_keys,
         count_if(product_id IS NULL) AS null_product_id,
         count_if(product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM sp))
           AS unknown_product_id,
         count_if(quantity <= 0) AS non_positive_quantity,
         count_if(order_id NOT IN (SELECT order_id FROM so)) AS orphan_order_id
  FROM order_lines) UNPIVOT (value FOR metric IN (rows, repeated_keys, null_product_id,
                             unknown_product_id, non_positive_quantity, orphan_order_id)) AS m
UNION ALL
SELECT 'products', m.metric, m.value FROM (
  SELECT count(*) AS rows, count(*) - count(DISTINCT product_id) AS repeated_keys,
         count_if(category IS NULL) AS null_category FROM products)
  UNPIVOT (value FOR metric IN (rows, repeated_keys, null_category)) AS m
UNION ALL
SELECT 'shoppers', m.metric, m.value FROM (
  SELECT count(*) AS rows, count(*) - count(DISTINCT user_id) AS repeated_keys FROM shoppers)
  UNPIVOT (value FOR metric IN (rows, repeated_keys)) AS m
UNION ALL
SELECT 'order_changes', m.metric, m.value FROM (
  SELECT count(*) AS rows, count(*) - count(DISTINCT event_id) AS repeated_keys FROM order_changes)
  UNPIVOT (value FOR metric IN (rows, repeated_keys)) AS m
UNION ALL
SELECT 'order_envelopes', m.metric, m.value FROM (
  SELECT count(*) AS rows, count(*) - count(DISTINCT event_id) AS repeated_keys FROM order_envelopes)
  UNPIVOT (value FOR metric IN (rows, repeated_keys)) AS m
UNION ALL
SELECT 'daily_transactions', m.metric, m.value FROM (
  SELECT count(*) AS rows, count_if(transaction_id IS NULL) AS null_transaction_id,
         count_if(amount < 0) AS negative_amount,
         count(transaction_id) - count(DISTINCT transaction_id) AS repeated_keys
  FROM daily_transactions)
  UNPIVOT (value FOR metric IN (rows, null_transaction_id, negative_amount, repeated_keys)) AS m
"""


def mart_quality_errors(spark: SparkSession, root: str) -> DataFrame:
    """Violations per raw table and cleaning rule, ranked (1 = commonest)."""
    layers = ShopLayers(spark, root)
    shoppers, products = layers.raw("shoppers"), layers.raw("products")
    orders, lines = layers.raw("shop_orders"), layers.raw("order_lines")
    with_user = F.col("user_id").isNotNull()
    o = _flag_known(orders, shoppers, "user_id", "_known").agg(
        F.count_if(~with_user).alias("null_user_id"),
        F.count_if(with_user & ~F.col("_known")).alias("unknown_user"),
        (F.count_if(with_user) - F.countDistinct(F.when(with_user, F.col("order_id")))).alias("superseded_row"))
    lk = _flag_known(spread(_flag_known(lines, products, "product_id", "_pk"), "order_id"), orders, "order_id", "_ok")
    li = lk.agg(F.count_if(F.col("product_id").isNull()).alias("null_product_id"),
                F.count_if(F.col("product_id").isNotNull() & ~F.col("_pk")).alias("unknown_product"),
                F.count_if(F.col("quantity") <= 0).alias("non_positive_quantity"),
                F.count_if(~F.col("_ok")).alias("orphan_order"))
    p = products.agg(F.count_if(F.col("category").isNull()).alias("null_category"))
    ch = layers.raw("order_changes").agg(_surplus("event_id").alias("repeated_event"))
    en = layers.raw("order_envelopes").agg(_surplus("event_id").alias("repeated_event"))
    parts = [_metrics("shop_orders", o, ["null_user_id", "unknown_user", "superseded_row"], "rule"),
             _metrics("order_lines", li, ["null_product_id", "unknown_product",
                                          "non_positive_quantity", "orphan_order"], "rule"),
             _metrics("products", p, ["null_category"], "rule"),
             _metrics("order_changes", ch, ["repeated_event"], "rule"),
             _metrics("order_envelopes", en, ["repeated_event"], "rule")]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    # One row per rule: the rank runs over this ten-row report.
    rank = F.dense_rank().over(Window.orderBy(F.col("value").desc()))
    return out.select("table_name", "rule", F.col("value").alias("violations"),
                      rank.cast("int").alias("error_rank"))


REJECT_REASONS_ORDERS = ("null_user_id", "superseded", "unknown_user")
REJECT_REASONS_LINES = ("duplicate_line", "non_positive_quantity", "null_product_id",
                        "orphan_order", "unknown_product")


def _reasons(conds: dict[str, Column]) -> Column:
    return F.array_sort(F.array_compact(F.array(*[F.when(c, F.lit(n)) for n, c in conds.items()])))


def mart_rejected_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every raw order and line row that cleaning rejects, with all its reasons sorted."""
    layers = ShopLayers(spark, root)
    shoppers, products = layers.raw("shoppers"), layers.raw("products")
    orders = layers.raw("shop_orders")
    with_user = F.col("user_id").isNotNull()
    rank = F.when(with_user, F.row_number().over(
        Window.partitionBy("order_id", with_user).orderBy(F.col("updated_at").desc())))
    o = _flag_known(orders.withColumn("_rank", rank), shoppers, "user_id", "_known")
    o_reasons = _reasons({"null_user_id": ~with_user,
                          "superseded": with_user & (F.col("_rank") > 1),
                          "unknown_user": with_user & ~F.col("_known")})
    rej_orders = o.select(F.lit("shop_orders").alias("table_name"),
                          F.col("order_id").alias("row_key"), o_reasons.alias("reasons"))
    lines = _flag_known(_flag_known(layers.raw("order_lines"), products, "product_id", "_pk"),
                        layers.silver_orders, "order_id", "_ok")
    valid = (F.col("product_id").isNotNull() & (F.col("quantity") > 0) & F.col("_pk") & F.col("_ok"))
    valid_rank = F.when(valid, F.row_number().over(
        Window.partitionBy("line_id", valid).orderBy("product_id", "quantity", "discount_pct", "order_id")))
    lines = lines.withColumn("_rank", valid_rank)
    l_reasons = _reasons({"duplicate_line": valid & (F.col("_rank") > 1),
                          "non_positive_quantity": F.col("quantity") <= 0,
                          "null_product_id": F.col("product_id").isNull(),
                          "orphan_order": ~F.col("_ok"),
                          "unknown_product": F.col("product_id").isNotNull() & ~F.col("_pk")})
    rej_lines = lines.select(F.lit("order_lines").alias("table_name"),
                             F.col("line_id").alias("row_key"), l_reasons.alias("reasons"))
    return rej_orders.unionByName(rej_lines).where(F.size("reasons") > 0)


STAGES = [
    (1, "orders_user_not_null"), (2, "orders_newest_per_key"), (3, "orders_user_known"),
    (4, "lines_product_not_null"), (5, "lines_quantity_positive"), (6, "lines_product_known"),
    (7, "lines_order_known"), (8, "lines_unique"),
]


def mart_stage_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows entering, leaving and dropped at each cleaning stage, in order."""
    layers = ShopLayers(spark, root)
    orders = layers.raw("shop_orders")
    with_user = F.col("user_id").isNotNull()
    o = orders.agg(F.count(F.lit(1)).alias("raw_orders"), F.count_if(with_user).alias("o1"),
                   F.countDistinct(F.when(with_user, F.col("order_id"))).alias("o2"))
    o3 = layers.silver_orders.agg(F.count(F.lit(1)).alias("o3"))
    lines = _flag_known(layers.raw("order_lines"), layers.raw("products"), "product_id", "_pk")
    lines = _flag_known(spread(lines, "order_id"), layers.silver_orders, "order_id", "_ok")
    c4 = F.col("product_id").isNotNull()
    c5 = c4 & (F.col("quantity") > 0)
    c6 = c5 & F.col("_pk")
    c7 = c6 & F.col("_ok")
    li = lines.agg(F.count(F.lit(1)).alias("raw_lines"), F.count_if(c4).alias("l4"),
                   F.count_if(c5).alias("l5"), F.count_if(c6).alias("l6"), F.count_if(c7).alias("l7"),
                   F.countDistinct(F.when(c7, F.col("line_id"))).alias("l8"))
    wide = _one_row(o, o3, li)
    ins = ["raw_orders", "o1", "o2", "raw_lines", "l4", "l5", "l6", "l7"]
    outs = ["o1", "o2", "o3", "l4", "l5", "l6", "l7", "l8"]
    rows = ", ".join(f"{no}, '{name}', CAST({i} AS BIGINT), CAST({x} AS BIGINT)"
                     for (no, name), i, x in zip(STAGES, ins, outs))
    stacked = wide.selectExpr(f"stack({len(STAGES)}, {rows}) AS (stage_no, stage, rows_in, rows_out)")
    return stacked.select(F.col("stage_no").cast("int"), "stage", "rows_in", "rows_out",
                          (F.col("rows_in") - F.col("rows_out")).alias("dropped"))


def _one_row(*frames: DataFrame) -> DataFrame:
    """Side by side columns of single-row aggregates (joined on a constant key)."""
    out = frames[0].withColumn("_one", F.lit(1))
    for f in frames[1:]:
        out = out.join(F.broadcast(f.withColumn("_one", F.lit(1))), "_one")
    return out.drop("_one")


MART_STAGE_COUNTS_SQL = with_layers("""
, o AS (SELECT count(*) AS raw_orders, count_if(user_id IS NOT NULL) AS o1,
               count(DISTINCT CASE WHEN user_id IS NOT NULL THEN order_id END) AS o2 FROM shop_orders),
o3 AS (SELECT count(*) AS o3 FROM silver_shop_orders),
l AS (SELECT count(*) AS raw_lines,
             count_if(product_id IS NOT NULL) AS l4,
             count_if(product_id IS NOT NULL AND quantity > 0) AS l5,
             count_if(product_id IS NOT NULL AND quantity > 0
                      AND product_id IN (SELECT product_id FROM products)) AS l6,
             count_if(product_id IS NOT NULL AND quantity > 0
                      AND product_id IN (SELECT product_id FROM products)
                      AND order_id IN (SELECT order_id FROM silver_shop_orders)) AS l7
      FROM order_lines),
l8 AS (SELECT count(*) AS l8 FROM silver_order_lines),
w AS (SELECT * FROM o, o3, l, l8)
SELECT CAST(stage_no AS INTEGER) AS stage_no, stage, CAST(rows_in AS BIGINT) AS rows_in,
       CAST(rows_out AS BIGINT) AS rows_out, CAST(rows_in - rows_out AS BIGINT) AS dropped FROM (
  SELECT 1 AS stage_no, 'orders_user_not_null' AS stage, raw_orders AS rows_in, o1 AS rows_out FROM w
  UNION ALL SELECT 2, 'orders_newest_per_key', o1, o2 FROM w
  UNION ALL SELECT 3, 'orders_user_known', o2, o3 FROM w
  UNION ALL SELECT 4, 'lines_product_not_null', raw_lines, l4 FROM w
  UNION ALL SELECT 5, 'lines_quantity_positive', l4, l5 FROM w
  UNION ALL SELECT 6, 'lines_product_known', l5, l6 FROM w
  UNION ALL SELECT 7, 'lines_order_known', l6, l7 FROM w
  UNION ALL SELECT 8, 'lines_unique', l7, l8 FROM w) AS s""")
