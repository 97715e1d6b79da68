"""The shop's layered model: raw sources, silver tables and the line fact.

``ShopLayers`` builds every layer lazily from one data folder, so a job asks
only for the layers it needs and Catalyst prunes and pushes filters through
the whole chain down to the Parquet scans.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from basketry.operators import cleaning
from basketry.sources.shop import read_raw


class ShopLayers:
    """Raw, silver and fact layers of one shop data folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def raw(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.root, name)

    @cached_property
    def silver_orders(self) -> DataFrame:
        return cleaning.silver_orders(self.raw("shop_orders"), self.raw("shoppers"))

    @cached_property
    def silver_lines(self) -> DataFrame:
        return cleaning.silver_lines(self.raw("order_lines"), self.raw("products"),
                                     self.silver_orders)

    @cached_property
    def users(self) -> DataFrame:
        return cleaning.user_dimension(self.raw("shoppers"))

    @cached_property
    def products(self) -> DataFrame:
        return cleaning.product_dimension(self.raw("products"))

    @cached_property
    def fact(self) -> DataFrame:
        return cleaning.fact_from_raw_lines(self.raw("order_lines"), self.silver_orders,
                                            self.raw("products"), self.raw("shoppers"))

    @cached_property
    def sales(self) -> DataFrame:
        """Fact rows with revenue: neither cancelled nor returned."""
        return cleaning.sales_rows(self.fact)

    @cached_property
    def kept_orders(self) -> DataFrame:
        """Fact rows of every order that is not cancelled (returns stay)."""
        return cleaning.sales_rows(self.fact, ("cancelled",))


# DuckDB rendering of the same layers, for checking queries against an
# independent engine. Raw tables are views under their own names.
SHOP_LAYERS_SQL = """
WITH silver_shop_orders AS (
  SELECT order_id, user_id, timezone('UTC', order_ts) AS order_ts,
         CAST(timezone('UTC', order_ts) AS DATE) AS order_date, status, payment_method,
         channel, city, amount, discount, timezone('UTC', updated_at) AS updated_at
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) AS rn
        FROM shop_orders WHERE user_id IS NOT NULL) AS newest
  WHERE rn = 1 AND user_id IN (SELECT user_id FROM shoppers)
),
silver_order_lines AS (
  SELECT line_id, order_id, product_id, quantity, discount_pct
  FROM (SELECT *, row_number() OVER (PARTITION BY line_id
                                     ORDER BY product_id, quantity, discount_pct, order_id) AS rn
        FROM order_lines
        WHERE product_id IS NOT NULL AND quantity > 0
          AND product_id IN (SELECT product_id FROM products)
          AND order_id IN (SELECT order_id FROM silver_shop_orders)) AS kept
  WHERE rn = 1
),
user_dim AS (
  SELECT user_id, max(name) AS name, max(country) AS country, max(city) AS city,
         max(segment) AS segment, max(marketing_channel) AS marketing_channel
  FROM shoppers GROUP BY user_id
),
product_dim AS (
  SELECT product_id, coalesce(max(category), 'unknown') AS category, max(brand) AS brand,
         max(price) AS price, bool_or(is_active) AS is_active
  FROM products GROUP BY product_id
),
fact_order_lines AS (
  SELECT l.line_id, l.order_id, o.user_id, l.product_id, o.order_ts, o.order_date, o.status,
         o.payment_method, o.channel, o.city, u.country, u.segment, u.marketing_channel,
         p.category, p.brand, l.quantity, p.price, l.discount_pct,
         l.quantity * p.price AS gross_revenue,
         l.quantity * p.price * (1 - l.discount_pct) AS net_revenue
  FROM silver_order_lines AS l
  JOIN silver_shop_orders AS o USING (order_id)
  JOIN product_dim AS p USING (product_id)
  JOIN user_dim AS u ON u.user_id = o.user_id
),
sales AS (
  SELECT * FROM fact_order_lines WHERE status NOT IN ('cancelled', 'returned')
),
kept_orders AS (
  SELECT * FROM fact_order_lines WHERE status <> 'cancelled'
),
order_size_projection AS (
  SELECT order_id, user_id, city, channel, status, order_date, amount, discount,
         CAST(round(CAST(amount AS DECIMAL(18,6)) - CAST(discount AS DECIMAL(18,6)), 2) AS DOUBLE)
           AS net_amount,
         CASE WHEN amount < 100 THEN 'small' WHEN amount < 500 THEN 'medium'
              WHEN amount < 1000 THEN 'large' ELSE 'xlarge' END AS amount_bucket
  FROM silver_shop_orders WHERE status <> 'cancelled'
)
"""


def exact_ratio_sql(money_expr: str, count_expr: str) -> str:
    """DuckDB: ``money_expr / count_expr`` rounded half up to cents with integer arithmetic.

    DuckDB divides decimals in floating point, so the quotient is formed
    from whole micro-units to round exactly as Spark's decimal division does.
    """
    m = f"CAST(CAST({money_expr} AS DECIMAL(38,6)) * 1000000 AS HUGEINT)"
    n = f"CAST({count_expr} AS HUGEINT)"
    return (f"CAST(sign({m}) * ((abs({m}) * 100 + 500000 * {n}) // (1000000 * {n})) / 100.0 AS DOUBLE)")


def with_layers(select_sql: str) -> str:
    """A complete DuckDB query: the layer definitions followed by ``select_sql``."""
    return SHOP_LAYERS_SQL + select_sql
