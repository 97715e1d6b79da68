"""Explicit schemas of the shop's raw sources and derived layers.

Pipelines never infer types: every raw read names its schema, so a file with
a drifted column fails loudly instead of silently changing a mart.
"""

from pyspark.sql import types as T

SHOPPERS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("segment", T.StringType()),
    T.StructField("marketing_channel", T.StringType()),
    T.StructField("signup_date", T.DateType()),
])

PRODUCTS = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("category", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("is_active", T.BooleanType()),
])

SHOP_ORDERS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("order_ts", T.TimestampType()),
    T.StructField("status", T.StringType()),
    T.StructField("payment_method", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("discount", T.DoubleType()),
    T.StructField("updated_at", T.TimestampType()),
])

ORDER_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("discount_pct", T.DoubleType()),
])

ORDER_CHANGES = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("op", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("city", T.StringType()),
    T.StructField("event_ts", T.StringType()),
    T.StructField("ingest_ts", T.StringType()),
    T.StructField("batch_no", T.IntegerType()),
])

ORDER_IMAGE = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("payment_method", T.StringType()),
])

ORDER_ENVELOPES = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("entity", T.StringType()),
    T.StructField("entity_id", T.StringType()),
    T.StructField("op", T.StringType()),
    T.StructField("event_ts", T.StringType()),
    T.StructField("ingest_ts", T.StringType()),
    T.StructField("before", ORDER_IMAGE),
    T.StructField("after", ORDER_IMAGE),
    T.StructField("batch_no", T.IntegerType()),
])

DAILY_TRANSACTIONS = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("currency", T.StringType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("file_date", T.DateType()),
])

REVIEWS = T.StructType([
    T.StructField("review_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("rating", T.IntegerType()),
    T.StructField("review_ts", T.TimestampType()),
    T.StructField("text", T.StringType()),
    T.StructField("label", T.DoubleType()),
])

RAW_SCHEMAS = {
    "shoppers": SHOPPERS,
    "products": PRODUCTS,
    "shop_orders": SHOP_ORDERS,
    "order_lines": ORDER_LINES,
    "order_changes": ORDER_CHANGES,
    "order_envelopes": ORDER_ENVELOPES,
    "daily_transactions": DAILY_TRANSACTIONS,
    "reviews": REVIEWS,
}

# Silver orders: the raw export plus the UTC calendar date of the order.
SILVER_ORDER_COLUMNS = [
    "order_id", "user_id", "order_ts", "order_date", "status", "payment_method",
    "channel", "city", "amount", "discount", "updated_at",
]
