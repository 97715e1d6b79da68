"""Cleaning rules that turn raw shop exports into silver tables and the line fact.

Order of steps matters and is part of the rules:

* orders drop rows without a user *before* picking the newest row, so a newer
  row that lost its user never displaces an older good one; unknown users are
  dropped *after*, so an order whose newest row names an unknown user is gone;
* lines are filtered on every rule first and deduplicated by ``line_id`` last,
  so a bad copy of a line never hides its good copy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions.times import utc_date
from basketry.operators.keys import greatest_per_key, latest_per_key, spread
from basketry.schemas import SILVER_ORDER_COLUMNS

# Statuses that carry no revenue: cancelled orders and returned ones (the
# shop's refunds).
NON_SALE_STATUSES = ("cancelled", "returned")

USER_ATTRIBUTES = ["name", "country", "city", "segment", "marketing_channel", "signup_date"]
PRODUCT_ATTRIBUTES = ["category", "brand", "product_name", "price", "is_active"]


def newest_orders(orders: DataFrame) -> DataFrame:
    """Rows with a user, newest ``updated_at`` per order (equal rows are copies)."""
    with_user = orders.where(F.col("user_id").isNotNull())
    return latest_per_key(with_user, ["order_id"], [F.col("updated_at").desc()])


def silver_orders(orders: DataFrame, shoppers: DataFrame) -> DataFrame:
    """One current row per order whose user exists, with its UTC order date."""
    known = newest_orders(orders).join(shoppers.select("user_id"), "user_id", "left_semi")
    return known.withColumn("order_date", utc_date("order_ts")).select(*SILVER_ORDER_COLUMNS)


def valid_lines(lines: DataFrame, products: DataFrame, orders: DataFrame) -> DataFrame:
    """Lines passing every row rule: product given and known, quantity positive, order known."""
    return (lines
            .where(F.col("product_id").isNotNull() & (F.col("quantity") > 0))
            .join(products.select("product_id"), "product_id", "left_semi")
            .join(orders.select("order_id"), "order_id", "left_semi"))


def silver_lines(lines: DataFrame, products: DataFrame, orders: DataFrame) -> DataFrame:
    """Valid lines, one per ``line_id`` (smallest product, quantity, discount wins).

    Lines are never merged by (order, product): an order may list a product twice.
    """
    kept = latest_per_key(valid_lines(lines, products, orders), ["line_id"],
                          ["product_id", "quantity", "discount_pct", "order_id"])
    return kept.select("line_id", "order_id", "product_id", "quantity", "discount_pct")


def user_dimension(shoppers: DataFrame) -> DataFrame:
    """One row per user; each attribute the greatest non-null over repeated rows."""
    return greatest_per_key(shoppers, "user_id", USER_ATTRIBUTES)


def product_dimension(products: DataFrame) -> DataFrame:
    """One row per product: greatest non-null attributes, highest price,
    active if any row is active, category ``unknown`` when never given."""
    dim = products.groupBy("product_id").agg(
        F.coalesce(F.max("category"), F.lit("unknown")).alias("category"),
        F.max("brand").alias("brand"),
        F.max("product_name").alias("product_name"),
        F.max("price").alias("price"),
        F.bool_or("is_active").alias("is_active"),
    )
    return dim


ORDER_ATTRIBUTES = ["order_id", "user_id", "order_ts", "order_date", "status", "payment_method",
                    "channel", "city"]
FACT_COLUMNS = ["line_id", "order_id", "user_id", "product_id", "order_ts", "order_date", "status",
                "payment_method", "channel", "city", "country", "segment", "marketing_channel",
                "category", "brand", "quantity", "price", "discount_pct"]


def _product_columns(products: DataFrame) -> DataFrame:
    return product_dimension(products).select("product_id", "category", "brand", "price")


def _user_columns(shoppers: DataFrame) -> DataFrame:
    return user_dimension(shoppers).select("user_id", "country", "segment", "marketing_channel")


def _with_revenue(lines: DataFrame) -> DataFrame:
    gross = F.col("quantity") * F.col("price")
    return lines.select(*FACT_COLUMNS, gross.alias("gross_revenue"),
                        (gross * (F.lit(1.0) - F.col("discount_pct"))).alias("net_revenue"))


def fact_lines(lines: DataFrame, orders: DataFrame, products: DataFrame,
               shoppers: DataFrame) -> DataFrame:
    """Line-grain sales fact of (already clean) silver lines, their order, product and user.

    All statuses are kept; marts choose. The product and user dimensions are
    collapsed to one row per key first, so joins never multiply lines. Users are
    joined to the orders, of which there are fewer than lines. The join by order
    comes last: an order's lines then lie together, and marts that count orders
    need not move them again.
    """
    priced = lines.join(_product_columns(products), "product_id")
    placed = orders.select(*ORDER_ATTRIBUTES).join(_user_columns(shoppers), "user_id")
    return _with_revenue(spread(priced, "order_id").join(placed, "order_id"))


def fact_from_raw_lines(raw_lines: DataFrame, orders: DataFrame, products: DataFrame,
                        shoppers: DataFrame) -> DataFrame:
    """The same fact built straight from raw lines, touching silver orders once.

    The inner join with silver orders (one row per order) is the
    order-known rule and brings the order's attributes along; the
    ``line_id`` deduplication then runs over rows that passed every rule,
    exactly as for silver lines. The join can reuse the partitioning by
    ``order_id`` that the silver order window already produced. Lines are
    spread before both steps, so that a task sorts few of them at a time.
    """
    known = (raw_lines
             .where(F.col("product_id").isNotNull() & (F.col("quantity") > 0))
             .join(products.select("product_id"), "product_id", "left_semi"))
    valid = spread(known, "order_id").join(orders.select(*ORDER_ATTRIBUTES), "order_id")
    kept = latest_per_key(spread(valid, "line_id"), ["line_id"], ["product_id", "quantity", "discount_pct", "order_id"])
    return _with_revenue(kept.join(_product_columns(products), "product_id").join(_user_columns(shoppers), "user_id"))


def sales_rows(fact: DataFrame, excluded: Sequence[str] = NON_SALE_STATUSES) -> DataFrame:
    """Fact rows that count as sales: status not in ``excluded``."""
    return fact.where(~F.col("status").isin(*excluded))
