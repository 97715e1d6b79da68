"""Buyer reports over the sales of a shop folder: product pairs, cohorts and buyer scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.operators import buyers
from basketry.plans.layers import ShopLayers, with_layers


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of products bought in one order, and how much more often than by chance."""
    return buyers.bought_together(ShopLayers(spark, root).sales)


PRODUCTS_BOUGHT_TOGETHER_SQL = with_layers("""
, baskets AS (SELECT DISTINCT order_id, product_id FROM sales),
single AS (SELECT product_id, count(*) AS n FROM baskets GROUP BY product_id)
SELECT p.product_a, p.product_b, p.orders_cnt, a.n AS orders_a, b.n AS orders_b,
       p.orders_cnt * (SELECT count(DISTINCT order_id) FROM sales) / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM (SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders_cnt
      FROM baskets AS x JOIN baskets AS y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY ALL) AS p
JOIN single AS a ON a.product_id = p.product_a JOIN single AS b ON b.product_id = p.product_b""")


def user_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many users of each first-purchase month buy again in each later month, and for how much."""
    return buyers.cohort_retention(ShopLayers(spark, root).sales)


USER_COHORT_RETENTION_SQL = with_layers("""
, first_sale AS (SELECT user_id, min(date_trunc('month', order_date)) AS cohort FROM sales GROUP BY user_id),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM first_sale GROUP BY cohort),
months AS (SELECT unnest(generate_series((SELECT min(cohort) FROM sizes), (SELECT max(order_date) FROM sales), INTERVAL 1 MONTH)) AS month)
SELECT CAST(z.cohort AS DATE) AS cohort_month, CAST(date_diff('month', z.cohort, m.month) AS INTEGER) AS months_since,
       max(z.cohort_size) AS cohort_size, count(DISTINCT s.user_id) AS buyers,
       count(DISTINCT s.user_id) / max(z.cohort_size) AS retention,
       CAST(round(coalesce(sum(CAST(s.gross_revenue AS DECIMAL(18,6))), 0), 2) AS DOUBLE) AS revenue
FROM sizes AS z JOIN months AS m ON m.month >= z.cohort
LEFT JOIN (SELECT s.*, f.cohort FROM sales AS s JOIN first_sale AS f USING (user_id)) AS s
  ON s.cohort = z.cohort AND date_trunc('month', s.order_date) = m.month
GROUP BY z.cohort, m.month""")


def user_rfm_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every buyer scored from 1 to 5 by how recently, how often and for how much they bought."""
    return buyers.buyer_scores(ShopLayers(spark, root).sales)


USER_RFM_SCORES_SQL = with_layers("""
, buyers AS (
  SELECT user_id, max(order_date) AS last_order_date, count(DISTINCT order_id) AS orders_cnt,
         CAST(round(sum(CAST(gross_revenue AS DECIMAL(18,6))), 2) AS DOUBLE) AS revenue
  FROM sales GROUP BY user_id
)
SELECT user_id, last_order_date, orders_cnt, revenue,
       CAST(1 + 5 * (rank() OVER (ORDER BY last_order_date) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY orders_cnt) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER () AS INTEGER) AS monetary_score
FROM buyers""")
