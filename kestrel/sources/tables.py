"""Reading the landed tables.

Every job reads a folder that holds one ``<name>.parquet`` per table.  Reads go
through ``spark.read.parquet`` so column pruning and filter pushdown reach the
scan.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None before its first rows are written."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def _ts() -> T.TimestampType:
    return T.TimestampType()


# Declared schemas of the shop tables, used wherever files are read without
# trusting their own metadata (CSV, JSON lines and streams).
STORES = T.StructType([
    T.StructField("store_id", T.IntegerType()),
    T.StructField("store_code", T.StringType()),
    T.StructField("store_name", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("sales_region", T.StringType()),
    T.StructField("timezone", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("opened_on", T.DateType()),
    T.StructField("closed_on", T.DateType()),
])

ACCOUNTS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("email", T.StringType()),
    T.StructField("display_name", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("signup_ts", _ts()),
    T.StructField("tier", T.StringType()),
    T.StructField("birth_year", T.IntegerType()),
    T.StructField("device_ids", T.ArrayType(T.StringType())),
])

ACCOUNT_UPDATES = T.StructType([
    T.StructField("change_seq", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("op", T.StringType()),
    T.StructField("changed_at", _ts()),
    T.StructField("email", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("tier", T.StringType()),
])

PRODUCTS = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("sku", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("list_price", T.DecimalType(10, 2)),
    T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("attrs", T.StructType([
        T.StructField("color", T.StringType()),
        T.StructField("size", T.StringType()),
        T.StructField("weight_g", T.IntegerType()),
    ])),
    T.StructField("created_at", _ts()),
])

PURCHASES = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("store_id", T.IntegerType()),
    T.StructField("order_ts", _ts()),
    T.StructField("status", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("total_amount", T.DecimalType(12, 2)),
    T.StructField("coupon_code", T.StringType()),
])

PURCHASE_LINES = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("unit_price", T.DecimalType(10, 2)),
    T.StructField("discount_pct", T.DecimalType(4, 2)),
])

WEB_EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("event_ts", _ts()),
    T.StructField("ingest_ts", _ts()),
    T.StructField("user_id", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("store_id", T.IntegerType()),
    T.StructField("page_url", T.StringType()),
    T.StructField("referrer", T.StringType()),
    T.StructField("device", T.StringType()),
    T.StructField("props", T.StringType()),
])

PRODUCT_REVIEWS = T.StructType([
    T.StructField("review_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("rating", T.IntegerType()),
    T.StructField("review_ts", _ts()),
    T.StructField("lang", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("helpful_votes", T.IntegerType()),
])

ORDER_FEED_RAW = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

SHOP_SCHEMAS = {
    "stores": STORES,
    "accounts": ACCOUNTS,
    "account_updates": ACCOUNT_UPDATES,
    "products": PRODUCTS,
    "purchases": PURCHASES,
    "purchase_lines": PURCHASE_LINES,
    "web_events": WEB_EVENTS,
    "product_reviews": PRODUCT_REVIEWS,
    "order_feed_raw": ORDER_FEED_RAW,
}
