"""Jobs over the web clickstream (web_events) and its links to orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.jsonprops import (
    is_json_object, json_decimal_str, json_int, json_object, json_member_rows, json_str)
from kestrel.functions.text import clean_label, clean_code
from kestrel.functions.time import MICROS_PER_HOUR, seconds_between, utc_date
from kestrel.functions.urls import url_host, url_path, url_query
from kestrel.operators.dedup import first_arrival
from kestrel.operators.lookup import left_lookup
from kestrel.operators.sketches import heavy_hitters
from kestrel.operators.temporal import asof_latest, interval_join, sessionize
from kestrel.sources.tables import read_table

EVENT_TYPES = ["view", "click", "search", "add_to_cart", "purchase", "error", "signup", "logout"]


# --- per-event fields -----------------------------------------------------------

def event_props_fields_from(events: DataFrame) -> DataFrame:
    obj = json_object("props")
    return first_arrival(events, ["props"]).select(
        "event_id",
        is_json_object("props").alias("valid_json"),
        json_int(obj, "order_id").alias("order_id"),
        json_decimal_str(obj, "value").alias("order_value"),
        json_str(obj, "currency").alias("currency"),
        json_int(obj, "qty", "int").alias("qty"),
        json_str(obj, "q").alias("query"),
        json_int(obj, "code", "int").alias("error_code"),
    )


def event_props_fields(spark: SparkSession, folder: str) -> DataFrame:
    return event_props_fields_from(read_table(spark, folder, "web_events"))


def props_key_values_from(events: DataFrame) -> DataFrame:
    """One row per event and top-level key of its JSON properties, with the
    values as they are written."""
    valid = F.when(is_json_object("props"), F.col("props"))
    return first_arrival(events, ["props"]).select("event_id", F.inline(json_member_rows(valid)))


def props_key_values(spark: SparkSession, folder: str) -> DataFrame:
    return props_key_values_from(read_table(spark, folder, "web_events"))


def url_parts_from(events: DataFrame) -> DataFrame:
    query = url_query("page_url")
    pieces = F.filter(F.split(query, "&"), lambda p: p != "")
    campaign = F.filter(pieces, lambda p: p.startswith("utm_campaign="))
    return first_arrival(events, ["page_url"]).select(
        "event_id",
        url_host("page_url").alias("host"),
        url_path("page_url").alias("path"),
        F.size(pieces).cast("int").alias("n_params"),
        F.when(F.size(campaign) > 0,
               F.substring(F.element_at(campaign, 1), len("utm_campaign=") + 1, 1 << 30)).alias("utm_campaign"),
        F.length("page_url").cast("int").alias("url_length"),
    )


def url_parts(spark: SparkSession, folder: str) -> DataFrame:
    return url_parts_from(read_table(spark, folder, "web_events"))


# --- daily traffic ----------------------------------------------------------------

def daily_active_users_from(events: DataFrame) -> DataFrame:
    """Two-level aggregation: events per (day, user) first, then per day, so
    the busiest user's share needs no second pass and no user is gathered."""
    per_user = (first_arrival(events, ["event_ts", "user_id"]).filter(F.col("event_ts").isNotNull())
                .groupBy(utc_date("event_ts").alias("event_day"), "user_id")
                .agg(F.count(F.lit(1)).alias("_n")))
    known = F.col("user_id").isNotNull()
    return (per_user.groupBy("event_day")
            .agg(F.count("user_id").alias("active_users"),
                 F.coalesce(F.sum(F.when(~known, F.col("_n"))), F.lit(0)).cast("bigint").alias("anonymous_events"),
                 F.sum("_n").cast("bigint").alias("n_events"),
                 F.max(F.when(known, F.col("_n"))).alias("_top"))
            .select("event_day", "active_users", "anonymous_events", "n_events",
                    F.coalesce(F.col("_top") / F.col("n_events"), F.lit(0.0)).alias("top_user_share")))


def daily_active_users(spark: SparkSession, folder: str) -> DataFrame:
    return daily_active_users_from(read_table(spark, folder, "web_events"))


def event_type_pivot_daily_from(events: DataFrame) -> DataFrame:
    typed = (first_arrival(events, ["event_ts", "event_type"]).filter(F.col("event_ts").isNotNull())
             .select(utc_date("event_ts").alias("event_day"), clean_label("event_type").alias("t")))
    counts = [F.count(F.when(F.col("t") == name, 1)).alias(f"n_{name}") for name in EVENT_TYPES]
    other = F.count(F.when(~F.col("t").isin(*EVENT_TYPES) | F.col("t").isNull(), 1)).alias("n_other")
    return typed.groupBy("event_day").agg(*counts, other)


def event_type_pivot_daily(spark: SparkSession, folder: str) -> DataFrame:
    return event_type_pivot_daily_from(read_table(spark, folder, "web_events"))


def late_event_report_from(events: DataFrame, threshold_hours: float = 1.0) -> DataFrame:
    e = first_arrival(events, ["event_ts"])
    delay = F.unix_micros("ingest_ts") - F.unix_micros("event_ts")
    return (e.groupBy(utc_date("ingest_ts").alias("ingest_date"))
            .agg(F.count(F.lit(1)).alias("n_events"),
                 F.count(F.when(F.col("event_ts").isNull(), 1)).alias("n_no_event_ts"),
                 F.count(F.when(delay > threshold_hours * MICROS_PER_HOUR, 1)).alias("n_late"),
                 F.count(F.when(delay < 0, 1)).alias("n_ahead"),
                 (F.max(delay) / MICROS_PER_HOUR).alias("max_delay_hours")))


def late_event_report(spark: SparkSession, folder: str) -> DataFrame:
    return late_event_report_from(read_table(spark, folder, "web_events"))


def events_enriched_from(events: DataFrame, accounts: DataFrame, products: DataFrame,
                         stores: DataFrame) -> DataFrame:
    """Events with the account, product and store that they name.  Many name
    none, so those are spread over all tasks; adaptive execution splits the
    join partition of a very active user."""
    e = first_arrival(events, ["event_ts", "user_id", "event_type", "product_id", "store_id"]).select(
        "event_id", "event_ts", "user_id", clean_label("event_type").alias("event_type"), "product_id", "store_id")
    acc = accounts.select("user_id", clean_code("country").alias("user_country"),
                          F.col("tier").alias("user_tier"))
    prod = products.select("product_id", F.col("category").alias("product_category"))
    st = stores.select("store_id", F.col("country").alias("store_country"))
    for dimension, key in ((acc, "user_id"), (prod, "product_id"), (st, "store_id")):
        e = left_lookup(e, dimension, key, "event_id")
    return (e
            .select("event_id", "event_ts", "user_id", "event_type", "user_country", "user_tier",
                    "product_id", "product_category", "store_id", "store_country"))


def events_enriched(spark: SparkSession, folder: str) -> DataFrame:
    return events_enriched_from(*(read_table(spark, folder, t) for t in
                                  ("web_events", "accounts", "products", "stores")))


def conversion_funnel_daily_from(events: DataFrame) -> DataFrame:
    e = (first_arrival(events, ["event_ts", "user_id", "event_type"])
         .filter(F.col("event_ts").isNotNull() & F.col("user_id").isNotNull())
         .select(utc_date("event_ts").alias("event_day"), "user_id", clean_label("event_type").alias("t")))
    per_user = (e.groupBy("event_day", "user_id")
                .agg(F.max((F.col("t") == "view").cast("int")).alias("v"),
                     F.max((F.col("t") == "add_to_cart").cast("int")).alias("c"),
                     F.max((F.col("t") == "purchase").cast("int")).alias("p")))
    return (per_user.filter(F.col("v") == 1).groupBy("event_day")
            .agg(F.count(F.lit(1)).alias("viewers"),
                 F.count(F.when(F.col("c") == 1, 1)).alias("carters"),
                 F.count(F.when((F.col("c") == 1) & (F.col("p") == 1), 1)).alias("buyers"))
            .withColumn("view_to_buy", F.col("buyers") / F.col("viewers")))


def conversion_funnel_daily(spark: SparkSession, folder: str) -> DataFrame:
    return conversion_funnel_daily_from(read_table(spark, folder, "web_events"))


def approx_distinct_users_daily_from(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ sketches per (day, store); sketches merge across
    partitions, so the state per group is a few kilobytes whatever its size."""
    return (events.filter(F.col("event_ts").isNotNull() & F.col("user_id").isNotNull())
            .groupBy(utc_date("event_ts").alias("event_day"), "store_id")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.approx_count_distinct("user_id", rsd).cast("double").alias("approx_users")))


def approx_distinct_users_daily(spark: SparkSession, folder: str) -> DataFrame:
    return approx_distinct_users_daily_from(read_table(spark, folder, "web_events"))


def heavy_hitter_products_from(events: DataFrame, report_share: float = 0.005,
                               error: float = 0.0025) -> DataFrame:
    """Products drawing at least ``report_share`` of views, from per-partition
    Misra-Gries summaries with error below ``error`` of all views."""
    views = events.filter((clean_label("event_type") == "view") & F.col("product_id").isNotNull())
    n = views.count()
    eps = error * 0.99
    counts = heavy_hitters(views.select("product_id"), "product_id", eps)
    return (counts.filter(F.col("count") >= F.lit((report_share - eps) * n))
            .select("product_id", F.col("count").alias("approx_views"),
                    (F.col("count") / F.lit(n)).alias("approx_share")))


def heavy_hitter_products(spark: SparkSession, folder: str) -> DataFrame:
    return heavy_hitter_products_from(read_table(spark, folder, "web_events"))


# --- sessions and links to orders -----------------------------------------------

SESSION_GAP = 30 * 60 * 1_000_000


def sessionize_events_from(events: DataFrame) -> DataFrame:
    e = (first_arrival(events, ["user_id", "event_ts"])
         .filter(F.col("event_ts").isNotNull() & F.col("user_id").isNotNull())
         .select("event_id", "user_id", "event_ts"))
    return sessionize(e, "user_id", "event_ts", "event_id", SESSION_GAP).select(
        "event_id", "user_id", "event_ts", "session_index", "session_start", "event_seq")


def sessionize_events(spark: SparkSession, folder: str) -> DataFrame:
    return sessionize_events_from(read_table(spark, folder, "web_events"))


def typed_events(events: DataFrame, event_type: str) -> DataFrame:
    return (first_arrival(events, ["event_type", "event_ts", "user_id", "product_id"])
            .filter((clean_label("event_type") == event_type) & F.col("event_ts").isNotNull()
                    & F.col("user_id").isNotNull()))


def clicks_before_purchase_from(purchases: DataFrame, events: DataFrame) -> DataFrame:
    clicks = typed_events(events, "click").select("user_id", "event_id", "event_ts", "product_id")
    orders = purchases.filter(F.col("user_id").isNotNull()).select("order_id", "user_id", "order_ts")
    pairs = interval_join(orders, clicks, "user_id", "order_ts", "event_ts", before=MICROS_PER_HOUR)
    return pairs.select("order_id", "user_id", "event_id", "event_ts", "product_id",
                        seconds_between("order_ts", "event_ts").alias("seconds_before"))


def clicks_before_purchase(spark: SparkSession, folder: str) -> DataFrame:
    return clicks_before_purchase_from(read_table(spark, folder, "purchases"),
                                       read_table(spark, folder, "web_events"))


def last_view_before_purchase_from(purchases: DataFrame, events: DataFrame) -> DataFrame:
    views = typed_events(events, "view").select(
        "user_id", "event_ts", "event_id", F.col("event_id").alias("view_event_id"),
        F.col("event_ts").alias("view_ts"), F.col("product_id").alias("view_product_id"))
    orders = purchases.filter(F.col("user_id").isNotNull()).select("order_id", "user_id", "order_ts")
    matched = asof_latest(orders, views, "user_id", "order_ts", "event_ts", "event_id",
                          ["view_event_id", "view_ts", "view_product_id"])
    return matched.select("order_id", "user_id", "order_ts", "view_event_id", "view_ts", "view_product_id")


def last_view_before_purchase(spark: SparkSession, folder: str) -> DataFrame:
    return last_view_before_purchase_from(read_table(spark, folder, "purchases"),
                                          read_table(spark, folder, "web_events"))


def last_touch_attribution_from(purchases: DataFrame, events: DataFrame,
                                lookback_hours: int = 24) -> DataFrame:
    """The latest referred event at or before the order; it is the touch when
    it lies within the lookback, else the order is 'direct'."""
    touches = (first_arrival(events, ["user_id", "event_ts", "referrer"])
               .filter(F.col("user_id").isNotNull() & F.col("event_ts").isNotNull()
                       & F.col("referrer").isNotNull())
               .select("user_id", "event_ts", "event_id", F.col("event_id").alias("touch_event_id"),
                       F.col("event_ts").alias("touch_ts"), "referrer"))
    orders = purchases.filter(F.col("user_id").isNotNull()).select("order_id", "user_id", "order_ts")
    matched = asof_latest(orders, touches, "user_id", "order_ts", "event_ts", "event_id",
                          ["touch_event_id", "touch_ts", "referrer"])
    in_window = (F.unix_micros("order_ts") - F.unix_micros("touch_ts")) <= lookback_hours * MICROS_PER_HOUR
    touch = F.when(in_window, F.col("touch_event_id"))
    return matched.select("order_id", "user_id", touch.alias("touch_event_id"),
                          F.when(in_window, url_host("referrer")).otherwise(F.lit("direct")).alias("channel"))


def last_touch_attribution(spark: SparkSession, folder: str) -> DataFrame:
    return last_touch_attribution_from(read_table(spark, folder, "purchases"),
                                       read_table(spark, folder, "web_events"))


def purchase_events(events: DataFrame) -> DataFrame:
    """First-arrival purchase events whose props carry an integer order_id."""
    obj = json_object("props")
    return (first_arrival(events, ["event_type", "event_ts", "store_id", "props"])
            .filter(clean_label("event_type") == "purchase")
            .select("event_id", "event_ts", "store_id",
                    json_int(obj, "order_id").alias("order_id"),
                    json_decimal_str(obj, "value").alias("value"),
                    json_str(obj, "currency").alias("currency"))
            .filter(F.col("order_id").isNotNull()))


def order_lifecycle_latest_from(purchases: DataFrame, events: DataFrame) -> DataFrame:
    per_order = (purchase_events(events).groupBy("order_id")
                 .agg(F.count(F.lit(1)).alias("n_purchase_events"),
                      F.min("event_ts").alias("first_event_ts"),
                      F.min_by("value", "event_id").alias("event_value")))
    j = purchases.select("order_id", "status", "total_amount").join(per_order, "order_id", "left")
    n = F.coalesce("n_purchase_events", F.lit(0)).cast("bigint")
    matches = F.when(F.col("event_value").isNotNull() & F.col("total_amount").isNotNull(),
                     F.col("event_value") == F.col("total_amount"))
    return j.select("order_id", clean_label("status").alias("status"), n.alias("n_purchase_events"),
                    "first_event_ts", F.col("event_value").cast("decimal(12,2)").alias("event_value"),
                    (n > 0).alias("tracked"), matches.alias("value_matches"))


def order_lifecycle_latest(spark: SparkSession, folder: str) -> DataFrame:
    return order_lifecycle_latest_from(read_table(spark, folder, "purchases"),
                                       read_table(spark, folder, "web_events"))


# --- reference SQL (DuckDB dialect) used by the tests -----------------------------

_FIRST_ARRIVAL = """fa AS (SELECT * FROM web_events
       QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingest_ts) = 1)"""

DAILY_ACTIVE_USERS_SQL = f"""
WITH {_FIRST_ARRIVAL},
d AS (SELECT CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS event_day, user_id, COUNT(*) AS n
      FROM fa WHERE event_ts IS NOT NULL GROUP BY 1, 2)
SELECT event_day, COUNT(user_id) AS active_users,
       CAST(COALESCE(SUM(CASE WHEN user_id IS NULL THEN n END), 0) AS BIGINT) AS anonymous_events,
       CAST(SUM(n) AS BIGINT) AS n_events,
       CAST(COALESCE(MAX(CASE WHEN user_id IS NOT NULL THEN n END) / SUM(n), 0) AS DOUBLE) AS top_user_share
FROM d GROUP BY 1
"""

EVENT_TYPE_PIVOT_DAILY_SQL = f"""
WITH {_FIRST_ARRIVAL},
t AS (SELECT CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS event_day, lower(trim(event_type)) AS t
      FROM fa WHERE event_ts IS NOT NULL)
SELECT event_day,
  COUNT(*) FILTER (WHERE t = 'view') AS n_view, COUNT(*) FILTER (WHERE t = 'click') AS n_click,
  COUNT(*) FILTER (WHERE t = 'search') AS n_search,
  COUNT(*) FILTER (WHERE t = 'add_to_cart') AS n_add_to_cart,
  COUNT(*) FILTER (WHERE t = 'purchase') AS n_purchase, COUNT(*) FILTER (WHERE t = 'error') AS n_error,
  COUNT(*) FILTER (WHERE t = 'signup') AS n_signup, COUNT(*) FILTER (WHERE t = 'logout') AS n_logout,
  COUNT(*) FILTER (WHERE t NOT IN ('view','click','search','add_to_cart','purchase','error','signup','logout'))
    AS n_other
FROM t GROUP BY 1
"""

LATE_EVENT_REPORT_SQL = f"""
WITH {_FIRST_ARRIVAL},
d AS (SELECT CAST(ingest_ts AT TIME ZONE 'UTC' AS DATE) AS ingest_date, event_ts,
             epoch_us(ingest_ts) - epoch_us(event_ts) AS delay FROM fa)
SELECT ingest_date, COUNT(*) AS n_events, COUNT(*) FILTER (WHERE event_ts IS NULL) AS n_no_event_ts,
       COUNT(*) FILTER (WHERE delay > 3600000000) AS n_late, COUNT(*) FILTER (WHERE delay < 0) AS n_ahead,
       CAST(MAX(delay) / 3600000000.0 AS DOUBLE) AS max_delay_hours
FROM d GROUP BY 1
"""

CONVERSION_FUNNEL_DAILY_SQL = f"""
WITH {_FIRST_ARRIVAL},
u AS (SELECT CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS event_day, user_id,
             MAX(CASE WHEN lower(trim(event_type)) = 'view' THEN 1 ELSE 0 END) AS v,
             MAX(CASE WHEN lower(trim(event_type)) = 'add_to_cart' THEN 1 ELSE 0 END) AS c,
             MAX(CASE WHEN lower(trim(event_type)) = 'purchase' THEN 1 ELSE 0 END) AS p
      FROM fa WHERE event_ts IS NOT NULL AND user_id IS NOT NULL GROUP BY 1, 2)
SELECT event_day, COUNT(*) AS viewers, COUNT(*) FILTER (WHERE c = 1) AS carters,
       COUNT(*) FILTER (WHERE c = 1 AND p = 1) AS buyers,
       CAST(COUNT(*) FILTER (WHERE c = 1 AND p = 1) / COUNT(*) AS DOUBLE) AS view_to_buy
FROM u WHERE v = 1 GROUP BY 1
"""

CLICKS_BEFORE_PURCHASE_SQL = f"""
WITH {_FIRST_ARRIVAL},
c AS (SELECT * FROM fa WHERE lower(trim(event_type)) = 'click' AND event_ts IS NOT NULL)
SELECT o.order_id, o.user_id, c.event_id, c.event_ts, c.product_id,
       CAST((epoch_us(o.order_ts) - epoch_us(c.event_ts)) / 1000000.0 AS DOUBLE) AS seconds_before
FROM purchases o JOIN c ON c.user_id = o.user_id
 AND c.event_ts BETWEEN o.order_ts - INTERVAL 1 HOUR AND o.order_ts
WHERE o.user_id IS NOT NULL
"""

LAST_VIEW_BEFORE_PURCHASE_SQL = f"""
WITH {_FIRST_ARRIVAL},
v AS (SELECT * FROM fa WHERE lower(trim(event_type)) = 'view' AND event_ts IS NOT NULL),
m AS (SELECT o.order_id, o.user_id, o.order_ts, v.event_id, v.event_ts, v.product_id,
             row_number() OVER (PARTITION BY o.order_id ORDER BY v.event_ts DESC, v.event_id) AS r
      FROM purchases o LEFT JOIN v ON v.user_id = o.user_id AND v.event_ts <= o.order_ts
      WHERE o.user_id IS NOT NULL)
SELECT order_id, user_id, order_ts, event_id AS view_event_id, event_ts AS view_ts,
       product_id AS view_product_id FROM m WHERE r = 1
"""

LAST_TOUCH_ATTRIBUTION_SQL = f"""
WITH {_FIRST_ARRIVAL},
t AS (SELECT * FROM fa WHERE user_id IS NOT NULL AND event_ts IS NOT NULL AND referrer IS NOT NULL),
m AS (SELECT o.order_id, o.user_id, t.event_id, t.referrer,
             row_number() OVER (PARTITION BY o.order_id ORDER BY t.event_ts DESC, t.event_id) AS r
      FROM purchases o LEFT JOIN t ON t.user_id = o.user_id
       AND t.event_ts BETWEEN o.order_ts - INTERVAL 24 HOUR AND o.order_ts
      WHERE o.user_id IS NOT NULL)
SELECT order_id, user_id, event_id AS touch_event_id,
       CASE WHEN event_id IS NULL THEN 'direct'
            ELSE lower(regexp_extract(referrer, '://([^/?]*)', 1)) END AS channel
FROM m WHERE r = 1
"""

SESSIONIZE_EVENTS_SQL = f"""
WITH {_FIRST_ARRIVAL},
e AS (SELECT event_id, user_id, event_ts,
             CASE WHEN lag(event_ts) OVER w IS NULL
                    OR epoch_us(event_ts) - epoch_us(lag(event_ts) OVER w) > 1800000000
                  THEN 1 ELSE 0 END AS s
      FROM fa WHERE event_ts IS NOT NULL AND user_id IS NOT NULL
      WINDOW w AS (PARTITION BY user_id ORDER BY event_ts, event_id)),
n AS (SELECT *, SUM(s) OVER (PARTITION BY user_id ORDER BY event_ts, event_id
                             ROWS UNBOUNDED PRECEDING) AS session_index FROM e)
SELECT event_id, user_id, event_ts, CAST(session_index AS INTEGER) AS session_index,
       MIN(event_ts) OVER (PARTITION BY user_id, session_index) AS session_start,
       CAST(row_number() OVER (PARTITION BY user_id, session_index ORDER BY event_ts, event_id) AS INTEGER)
         AS event_seq
FROM n
"""

URL_PARTS_SQL = f"""
WITH {_FIRST_ARRIVAL},
u AS (SELECT event_id, page_url,
             CASE WHEN strpos(page_url, '?') > 0 THEN substr(page_url, strpos(page_url, '?') + 1)
                  ELSE '' END AS q FROM fa),
p AS (SELECT *, list_filter(string_split(q, '&'), lambda x: x <> '') AS pieces FROM u)
SELECT event_id,
       CASE WHEN strpos(page_url, '://') > 0 THEN lower(regexp_extract(page_url, '://([^/?]*)', 1)) END AS host,
       CASE WHEN regexp_extract(page_url, '://[^/?]*([^?]*)', 1) = '' THEN '/'
            ELSE regexp_extract(page_url, '://[^/?]*([^?]*)', 1) END AS path,
       CAST(len(pieces) AS INTEGER) AS n_params,
       substr(list_filter(pieces, lambda x: starts_with(x, 'utm_campaign='))[1], 14) AS utm_campaign,
       CAST(length(page_url) AS INTEGER) AS url_length
FROM p
"""

EVENTS_ENRICHED_SQL = f"""
WITH {_FIRST_ARRIVAL}
SELECT e.event_id, e.event_ts, e.user_id, lower(trim(e.event_type)) AS event_type,
       upper(trim(a.country)) AS user_country, a.tier AS user_tier, e.product_id,
       p.category AS product_category, e.store_id, s.country AS store_country
FROM fa e LEFT JOIN accounts a ON a.user_id = e.user_id
LEFT JOIN products p ON p.product_id = e.product_id
LEFT JOIN stores s ON s.store_id = e.store_id
"""

_VALID = f"""{_FIRST_ARRIVAL},
fj AS (SELECT *, CASE WHEN json_valid(props) THEN props END AS j FROM fa),
fo AS (SELECT *, CASE WHEN json_type(j) = 'OBJECT' THEN j END AS o FROM fj)"""

EVENT_PROPS_FIELDS_SQL = f"""
WITH {_VALID}
SELECT event_id,
       CASE WHEN props IS NULL THEN NULL ELSE o IS NOT NULL END AS valid_json,
       CASE WHEN json_type(o, '$.order_id') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(json_extract(o, '$.order_id') AS BIGINT) END AS order_id,
       CASE WHEN json_type(o, '$.value') = 'VARCHAR'
            THEN TRY_CAST(json_extract_string(o, '$.value') AS DECIMAL(12,2)) END AS order_value,
       CASE WHEN json_type(o, '$.currency') = 'VARCHAR' THEN json_extract_string(o, '$.currency') END
         AS currency,
       CASE WHEN json_type(o, '$.qty') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(json_extract(o, '$.qty') AS INTEGER) END AS qty,
       CASE WHEN json_type(o, '$.q') = 'VARCHAR' THEN json_extract_string(o, '$.q') END AS query,
       CASE WHEN json_type(o, '$.code') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(json_extract(o, '$.code') AS INTEGER) END AS error_code
FROM fo
"""

ORDER_LIFECYCLE_LATEST_SQL = f"""
WITH {_VALID},
pe AS (SELECT event_id, event_ts, TRY_CAST(json_extract(o, '$.order_id') AS BIGINT) AS order_id,
              CASE WHEN json_type(o, '$.value') = 'VARCHAR'
                   THEN TRY_CAST(json_extract_string(o, '$.value') AS DECIMAL(12,2)) END AS value
       FROM fo WHERE lower(trim(event_type)) = 'purchase'
         AND json_type(o, '$.order_id') IN ('BIGINT', 'UBIGINT')),
po AS (SELECT order_id, COUNT(*) AS n, MIN(event_ts) AS first_ts, arg_min(value, event_id) AS v
       FROM pe GROUP BY order_id)
SELECT p.order_id, lower(trim(p.status)) AS status, COALESCE(po.n, 0) AS n_purchase_events,
       po.first_ts AS first_event_ts, CAST(po.v AS DECIMAL(12,2)) AS event_value,
       COALESCE(po.n, 0) > 0 AS tracked,
       CASE WHEN po.v IS NOT NULL AND p.total_amount IS NOT NULL THEN po.v = p.total_amount END
         AS value_matches
FROM purchases p LEFT JOIN po ON po.order_id = p.order_id
"""
