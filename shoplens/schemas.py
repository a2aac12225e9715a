"""Fixed schemas of the shop's retail tables, its log records and result tables."""

from __future__ import annotations

from pyspark.sql import types as T

DEPARTMENTS = T.StructType([
    T.StructField("department_id", T.LongType()),
    T.StructField("department_name", T.StringType()),
])

CATEGORIES = T.StructType([
    T.StructField("category_id", T.LongType()),
    T.StructField("category_department_id", T.LongType()),
    T.StructField("category_name", T.StringType()),
])

PRODUCTS = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("product_category_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("product_description", T.StringType()),
    T.StructField("product_price", T.FloatType()),
    T.StructField("product_image", T.StringType()),
])

SHOP_ORDERS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("order_customer_id", T.LongType()),
    T.StructField("order_status", T.StringType()),
])

ORDER_ITEMS = T.StructType([
    T.StructField("order_item_id", T.LongType()),
    T.StructField("order_item_order_id", T.LongType()),
    T.StructField("order_item_product_id", T.LongType()),
    T.StructField("order_item_quantity", T.IntegerType()),
    T.StructField("order_item_subtotal", T.FloatType()),
    T.StructField("order_item_product_price", T.FloatType()),
])

RETAIL_SCHEMAS = {
    "departments": DEPARTMENTS,
    "categories": CATEGORIES,
    "products": PRODUCTS,
    "shop_orders": SHOP_ORDERS,
    "order_items": ORDER_ITEMS,
}

# One record of a landed log file.
LOG_RECORDS = T.StructType([
    T.StructField("spool_file", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("arrived_at", T.TimestampNTZType()),
    T.StructField("value", T.StringType()),
])

# A count file line: key<TAB>count.
COUNTS = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("n", T.LongType()),
])

# Result tables the reports read.
BROWSING = T.StructType([
    T.StructField("product_name", T.StringType()),
    T.StructField("product_count", T.IntegerType()),
])

BROWSING_HOURS = T.StructType([
    T.StructField("hour", T.IntegerType(), nullable=False),
    T.StructField("amount", T.IntegerType(), nullable=False),
])
