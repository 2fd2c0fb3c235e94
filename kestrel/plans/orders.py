"""Jobs over order headers (purchases) and order lines (purchase_lines)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.functions.money import line_amount
from kestrel.functions.text import clean_label
from kestrel.functions.time import days_between, local_wallclock, utc_date, utc_month
from kestrel.operators.dedup import unique_lines
from kestrel.operators.ranking import global_rank, top_k_per_group
from kestrel.operators.temporal import running_and_trailing_sums
from kestrel.session import new_run_dir
from kestrel.sources.tables import read_table

PURCHASE_COLUMNS = ["order_id", "user_id", "store_id", "order_ts", "status", "currency",
                    "total_amount", "coupon_code"]


def _read(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, n) for n in names]


def not_cancelled(purchases: DataFrame) -> DataFrame:
    return purchases.filter(clean_label("status") != "cancelled")


def known_buyer_orders(purchases: DataFrame) -> DataFrame:
    """Orders of known users that were not cancelled."""
    return not_cancelled(purchases.filter(F.col("user_id").isNotNull()))


def order_revenue(lines: DataFrame) -> DataFrame:
    """Per order id: distinct lines, units and the sum of rounded line amounts."""
    return (unique_lines(lines)
            .groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.sum("quantity").alias("units"),
                 F.sum(line_amount()).cast("decimal(18,2)").alias("lines_total")))


# --- semi / anti / outer joins -------------------------------------------------

def orders_with_lines_from(purchases: DataFrame, lines: DataFrame) -> DataFrame:
    return purchases.join(lines.select("order_id"), "order_id", "left_semi").select(*PURCHASE_COLUMNS)


def orders_without_lines_from(purchases: DataFrame, lines: DataFrame) -> DataFrame:
    return purchases.join(lines.select("order_id"), "order_id", "left_anti").select(*PURCHASE_COLUMNS)


def orders_with_lines(spark: SparkSession, folder: str) -> DataFrame:
    return orders_with_lines_from(*_read(spark, folder, "purchases", "purchase_lines"))


def orders_without_lines(spark: SparkSession, folder: str) -> DataFrame:
    return orders_without_lines_from(*_read(spark, folder, "purchases", "purchase_lines"))


ORDERS_WITH_LINES_SQL = """
SELECT * FROM purchases p WHERE EXISTS (SELECT 1 FROM purchase_lines l WHERE l.order_id = p.order_id)
"""

ORDERS_WITHOUT_LINES_SQL = """
SELECT * FROM purchases p WHERE NOT EXISTS (SELECT 1 FROM purchase_lines l WHERE l.order_id = p.order_id)
"""


def lines_per_order_from(purchases: DataFrame, lines: DataFrame) -> DataFrame:
    per_order = order_revenue(lines)
    return (purchases.select("order_id")
            .join(per_order, "order_id", "left")
            .select("order_id",
                    F.coalesce("n_lines", F.lit(0)).cast("bigint").alias("n_lines"),
                    F.coalesce("units", F.lit(0)).cast("bigint").alias("units")))


def lines_per_order(spark: SparkSession, folder: str) -> DataFrame:
    return lines_per_order_from(*_read(spark, folder, "purchases", "purchase_lines"))


LINES_PER_ORDER_SQL = """
WITH u AS (SELECT DISTINCT order_id, line_no, quantity FROM purchase_lines)
SELECT p.order_id, CAST(COUNT(u.line_no) AS BIGINT) AS n_lines,
       CAST(COALESCE(SUM(u.quantity), 0) AS BIGINT) AS units
FROM purchases p LEFT JOIN u ON u.order_id = p.order_id
GROUP BY p.order_id
"""


# --- per-customer windows -------------------------------------------------------

def top3_orders_per_customer_from(purchases: DataFrame, k: int = 3) -> DataFrame:
    orders = purchases.filter(F.col("user_id").isNotNull() & F.col("total_amount").isNotNull())
    order = [F.col("total_amount").desc(), F.col("order_ts").asc(), F.col("order_id").asc()]
    ranked = top_k_per_group(orders.select("user_id", "order_id", "total_amount", "currency",
                                           "order_ts"),
                             ["user_id"], order, k, rank_col="order_rank")
    return ranked.select("user_id", F.col("order_rank").cast("int").alias("order_rank"),
                         "order_id", "total_amount", "currency", "order_ts")


def top3_orders_per_customer(spark: SparkSession, folder: str) -> DataFrame:
    return top3_orders_per_customer_from(read_table(spark, folder, "purchases"))


TOP3_ORDERS_PER_CUSTOMER_SQL = """
SELECT user_id, CAST(order_rank AS INTEGER) AS order_rank, order_id, total_amount, currency, order_ts
FROM (SELECT *, row_number() OVER (PARTITION BY user_id
                                   ORDER BY total_amount DESC, order_ts, order_id) AS order_rank
      FROM purchases WHERE user_id IS NOT NULL AND total_amount IS NOT NULL)
WHERE order_rank <= 3
"""


def running_customer_spend_from(purchases: DataFrame) -> DataFrame:
    """Running and trailing-30-day spend per known customer, with the previous
    order and the gap since it.

    The sums are computed per (customer, day) and stitched together with a
    per-day summary, so a customer holding a large share of all orders is
    spread over many tasks instead of one window partition.
    """
    orders = (not_cancelled(purchases)
              .filter(F.col("user_id").isNotNull() & F.col("total_amount").isNotNull())
              .select("order_id", "user_id", "order_ts", "total_amount"))
    thirty_days = 30 * 86_400 * 1_000_000
    sums = running_and_trailing_sums(orders, "user_id", "order_ts", "order_id", "total_amount",
                                     lookback=thirty_days, prev_cols=["order_id", "order_ts"])
    return sums.select(
        "order_id", "user_id", "order_ts", "total_amount",
        F.col("_running").cast("decimal(22,2)").alias("running_spend"),
        F.col("_trailing").cast("decimal(22,2)").alias("trailing_30d_spend"),
        "prev_order_id", "prev_order_ts",
        days_between(F.col("order_ts"), F.col("prev_order_ts")).alias("gap_days"),
    )


def running_customer_spend(spark: SparkSession, folder: str) -> DataFrame:
    return running_customer_spend_from(read_table(spark, folder, "purchases"))


def top_products_by_units_from(lines: DataFrame, k: int = 20) -> DataFrame:
    per_product = (unique_lines(lines).groupBy("product_id")
                   .agg(F.sum("quantity").cast("bigint").alias("units"),
                        F.count_distinct("order_id").alias("n_orders")))
    top = per_product.orderBy(F.desc("units"), F.asc("product_id")).limit(k)
    w = Window.orderBy(F.desc("units"), F.asc("product_id"))
    return top.select(F.row_number().over(w).cast("int").alias("product_rank"),
                      "product_id", "units", "n_orders")


def top_products_by_units(spark: SparkSession, folder: str) -> DataFrame:
    return top_products_by_units_from(read_table(spark, folder, "purchase_lines"))


TOP_PRODUCTS_BY_UNITS_SQL = """
WITH u AS (SELECT DISTINCT order_id, line_no, product_id, quantity FROM purchase_lines),
p AS (SELECT product_id, CAST(SUM(quantity) AS BIGINT) AS units,
             CAST(COUNT(DISTINCT order_id) AS BIGINT) AS n_orders FROM u GROUP BY product_id)
SELECT CAST(row_number() OVER (ORDER BY units DESC, product_id) AS INTEGER) AS product_rank,
       product_id, units, n_orders
FROM p ORDER BY units DESC, product_id LIMIT 20
"""


def retained_lost_customers_from(purchases: DataFrame) -> DataFrame:
    orders = known_buyer_orders(purchases).select("user_id", F.year(utc_date("order_ts")).alias("y"))
    flags = (orders.filter(F.col("y").isin(2024, 2025))
             .groupBy("user_id")
             .agg(F.max((F.col("y") == 2024).cast("int")).alias("b24"),
                  F.max((F.col("y") == 2025).cast("int")).alias("b25")))
    status = (F.when((F.col("b24") == 1) & (F.col("b25") == 1), "retained")
              .when(F.col("b24") == 1, "lost").otherwise("new"))
    return flags.select("user_id", status.alias("status"))


def retained_lost_customers(spark: SparkSession, folder: str) -> DataFrame:
    return retained_lost_customers_from(read_table(spark, folder, "purchases"))


RETAINED_LOST_CUSTOMERS_SQL = """
WITH k AS (SELECT user_id, year(order_ts AT TIME ZONE 'UTC') AS y FROM purchases
           WHERE user_id IS NOT NULL AND lower(trim(status)) <> 'cancelled'),
f AS (SELECT user_id, MAX(CASE WHEN y = 2024 THEN 1 ELSE 0 END) AS b24,
             MAX(CASE WHEN y = 2025 THEN 1 ELSE 0 END) AS b25
      FROM k WHERE y IN (2024, 2025) GROUP BY user_id)
SELECT user_id, CASE WHEN b24 = 1 AND b25 = 1 THEN 'retained' WHEN b24 = 1 THEN 'lost' ELSE 'new' END
       AS status FROM f
"""


# --- row-level derivations ------------------------------------------------------

def price_band_lines_from(lines: DataFrame) -> DataFrame:
    price = F.col("unit_price")
    band = F.when(price < 10, "low").when(price < 50, "mid").otherwise("high")
    gross = (F.col("quantity").cast("decimal(10,0)") * price).cast("decimal(21,2)")
    return (lines.filter(F.col("quantity") > 0)
            .select("order_id", "line_no", "product_id", "quantity", "unit_price",
                    band.alias("price_band"), gross.alias("gross")))


def price_band_lines(spark: SparkSession, folder: str) -> DataFrame:
    return price_band_lines_from(read_table(spark, folder, "purchase_lines"))


PRICE_BAND_LINES_SQL = """
SELECT order_id, line_no, product_id, quantity, unit_price,
       CASE WHEN unit_price < 10 THEN 'low' WHEN unit_price < 50 THEN 'mid' ELSE 'high' END AS price_band,
       CAST(quantity * unit_price AS DECIMAL(21,2)) AS gross
FROM purchase_lines WHERE quantity > 0
"""


def order_time_fields_from(purchases: DataFrame, stores: DataFrame, accounts: DataFrame) -> DataFrame:
    orders = (purchases.select("order_id", "user_id", "store_id", "order_ts", "total_amount")
              .join(stores.select("store_id", "timezone"), "store_id", "left")
              .join(accounts.select("user_id", "signup_ts"), "user_id", "left"))
    day = utc_date("order_ts")
    return orders.select(
        "order_id",
        F.trunc(day, "month").alias("order_month"),
        (F.weekday(day) + 1).cast("int").alias("weekday"),
        local_wallclock("order_ts", "timezone").alias("local_ts"),
        F.floor(days_between("order_ts", "signup_ts")).cast("int").alias("account_age_days"),
        F.round("total_amount", 0).cast("decimal(11,0)").alias("total_whole"),
    )


def order_time_fields(spark: SparkSession, folder: str) -> DataFrame:
    return order_time_fields_from(*_read(spark, folder, "purchases", "stores", "accounts"))


# --- clean lines, reconciliation and revenue ------------------------------------

def split_clean_lines(lines: DataFrame, purchases: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Deduplicated lines with their order header, and the lines of unknown
    orders (quarantine)."""
    u = unique_lines(lines)
    headers = purchases.select("order_id", "user_id", "store_id", "order_ts", "currency")
    discount = F.coalesce(F.col("discount_pct"), F.lit(0).cast("decimal(4,2)")).cast("decimal(4,2)")
    clean = (u.join(headers, "order_id", "inner")
             .select("order_id", "line_no", "product_id", "quantity", "unit_price",
                     discount.alias("discount_pct"), line_amount().alias("line_amount"),
                     "user_id", "store_id", "order_ts", "currency"))
    quarantine = (u.join(headers.select("order_id"), "order_id", "left_anti")
                  .withColumn("reason", F.lit("unknown order_id")))
    return clean, quarantine


def clean_purchase_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Write the clean line table and its quarantine, and return the clean table."""
    clean, quarantine = split_clean_lines(*_read(spark, folder, "purchase_lines", "purchases"))
    out = new_run_dir(spark, "clean_purchase_lines")
    clean.write.mode("errorifexists").parquet(os.path.join(out, "clean"))
    quarantine.write.mode("errorifexists").parquet(os.path.join(out, "quarantine"))
    return spark.read.parquet(os.path.join(out, "clean"))


CLEAN_PURCHASE_LINES_SQL = """
WITH u AS (SELECT DISTINCT * FROM purchase_lines)
SELECT u.order_id, u.line_no, u.product_id, u.quantity, u.unit_price,
       CAST(COALESCE(u.discount_pct, 0) AS DECIMAL(4,2)) AS discount_pct,
       CAST(round(u.quantity * u.unit_price * (1 - COALESCE(u.discount_pct, 0)), 2) AS DECIMAL(18,2))
         AS line_amount,
       p.user_id, p.store_id, p.order_ts, p.currency
FROM u JOIN purchases p ON p.order_id = u.order_id
"""


def reconcile_order_totals_from(purchases: DataFrame, lines: DataFrame) -> DataFrame:
    per_order = order_revenue(lines)
    joined = purchases.select("order_id", "total_amount").join(per_order, "order_id", "left")
    n_lines = F.coalesce("n_lines", F.lit(0)).cast("bigint")
    lines_total = F.coalesce("lines_total", F.lit(0)).cast("decimal(18,2)")
    difference = (F.col("total_amount") - lines_total).cast("decimal(18,2)")
    outcome = (F.when(n_lines == 0, "no_lines")
               .when(F.col("total_amount").isNull(), "missing_total")
               .when(difference == 0, "match").otherwise("mismatch"))
    return joined.select("order_id", n_lines.alias("n_lines"), lines_total.alias("lines_total"),
                         "total_amount", difference.alias("difference"), outcome.alias("outcome"))


def reconcile_order_totals(spark: SparkSession, folder: str) -> DataFrame:
    return reconcile_order_totals_from(*_read(spark, folder, "purchases", "purchase_lines"))


RECONCILE_ORDER_TOTALS_SQL = """
WITH u AS (SELECT DISTINCT * FROM purchase_lines),
o AS (SELECT order_id, COUNT(*) AS n_lines,
             SUM(round(quantity * unit_price * (1 - COALESCE(discount_pct, 0)), 2)) AS lines_total
      FROM u GROUP BY order_id),
j AS (SELECT p.order_id, CAST(COALESCE(o.n_lines, 0) AS BIGINT) AS n_lines,
             CAST(COALESCE(o.lines_total, 0) AS DECIMAL(18,2)) AS lines_total, p.total_amount
      FROM purchases p LEFT JOIN o ON o.order_id = p.order_id)
SELECT order_id, n_lines, lines_total, total_amount,
       CAST(total_amount - lines_total AS DECIMAL(18,2)) AS difference,
       CASE WHEN n_lines = 0 THEN 'no_lines' WHEN total_amount IS NULL THEN 'missing_total'
            WHEN total_amount - lines_total = 0 THEN 'match' ELSE 'mismatch' END AS outcome
FROM j
"""


def category_summary_from(lines: DataFrame, purchases: DataFrame, products: DataFrame) -> DataFrame:
    sold = (unique_lines(lines)
            .join(purchases.select("order_id", "currency"), "order_id", "inner")
            .join(products.select("product_id", "category"), "product_id", "left"))
    return (sold.groupBy("category", "currency")
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.sum("quantity").cast("bigint").alias("units"),
                 F.count_distinct("order_id").alias("n_orders"),
                 F.count_distinct("product_id").alias("n_products"),
                 F.sum(line_amount()).cast("decimal(18,2)").alias("revenue")))


def category_summary(spark: SparkSession, folder: str) -> DataFrame:
    return category_summary_from(*_read(spark, folder, "purchase_lines", "purchases", "products"))


CATEGORY_SUMMARY_SQL = """
WITH u AS (SELECT DISTINCT * FROM purchase_lines)
SELECT pr.category, p.currency, COUNT(*) AS n_lines, CAST(SUM(u.quantity) AS BIGINT) AS units,
       COUNT(DISTINCT u.order_id) AS n_orders, COUNT(DISTINCT u.product_id) AS n_products,
       CAST(SUM(round(u.quantity * u.unit_price * (1 - COALESCE(u.discount_pct, 0)), 2))
            AS DECIMAL(18,2)) AS revenue
FROM u JOIN purchases p ON p.order_id = u.order_id
LEFT JOIN products pr ON pr.product_id = u.product_id
GROUP BY pr.category, p.currency
"""


def _kept_order_revenue(purchases: DataFrame, lines: DataFrame) -> DataFrame:
    """Non-cancelled orders with their revenue, 0 for orders without lines."""
    per_order = order_revenue(lines).select("order_id", "lines_total")
    return (not_cancelled(purchases)
            .select("order_id", "store_id", "order_ts", "currency")
            .join(per_order, "order_id", "left")
            .withColumn("revenue", F.coalesce("lines_total", F.lit(0)).cast("decimal(18,2)")))


def revenue_subtotals_from(purchases: DataFrame, lines: DataFrame, stores: DataFrame) -> DataFrame:
    orders = (_kept_order_revenue(purchases, lines)
              .join(stores.select("store_id", "country"), "store_id", "left"))
    gid = F.grouping_id("currency", "country", "store_id")
    rolled = (orders.rollup("currency", "country", "store_id")
              .agg(F.count(F.lit(1)).alias("n_orders"),
                   F.sum("revenue").cast("decimal(18,2)").alias("revenue"),
                   gid.alias("_gid")))
    return (rolled.filter(F.col("_gid") < 7)
            .select(F.when(F.col("_gid") == 0, "store").when(F.col("_gid") == 1, "country")
                    .otherwise("currency").alias("grouping_level"),
                    "currency", "country", "store_id", "n_orders", "revenue"))


def revenue_subtotals(spark: SparkSession, folder: str) -> DataFrame:
    return revenue_subtotals_from(*_read(spark, folder, "purchases", "purchase_lines", "stores"))


def daily_store_revenue_from(purchases: DataFrame, lines: DataFrame, stores: DataFrame) -> DataFrame:
    orders = (_kept_order_revenue(purchases, lines)
              .join(stores.select("store_id", "timezone"), "store_id", "left")
              .withColumn("order_date", F.to_date(local_wallclock("order_ts", "timezone"))))
    return (orders.groupBy("store_id", "order_date", "currency")
            .agg(F.count(F.lit(1)).alias("n_orders"),
                 F.sum("revenue").cast("decimal(18,2)").alias("revenue")))


def write_date_partitions(df: DataFrame, path: str, date_col: str) -> None:
    """Write ``df`` partitioned by ``date_col``; partitions present in ``df``
    are replaced and all others are left as they are.  Rows are rebalanced
    by date (adaptive execution splits a very large date) to keep files few
    and of even size."""
    (df.hint("rebalance", date_col).write
     .mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(date_col).parquet(path))


def daily_store_revenue(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Write the daily revenue to the table below ``root`` and return it."""
    result = daily_store_revenue_from(*_read(spark, folder, "purchases", "purchase_lines", "stores"))
    path = os.path.join(root or new_run_dir(spark, "daily_store_revenue"), "table")
    write_date_partitions(result, path, "order_date")
    return spark.read.parquet(path).select("store_id", "order_date", "currency", "n_orders", "revenue")


# --- per-customer statistics ----------------------------------------------------

def user_order_zscores_from(purchases: DataFrame) -> DataFrame:
    """Standardize each order total against its customer's own mean and sample
    standard deviation; the per-customer moments are a combinable aggregation,
    joined back on the customer key."""
    orders = (purchases.filter(F.col("user_id").isNotNull() & F.col("total_amount").isNotNull())
              .select("order_id", "user_id", F.col("total_amount").cast("double").alias("total_amount")))
    moments = (orders.groupBy("user_id")
               .agg(F.count(F.lit(1)).alias("_n"), F.avg("total_amount").alias("user_mean"),
                    F.stddev_samp("total_amount").alias("user_sd"))
               .filter(F.col("_n") >= 2).drop("_n"))
    z = F.when(F.col("user_sd") != 0, (F.col("total_amount") - F.col("user_mean")) / F.col("user_sd"))
    return (orders.join(moments, "user_id")
            .select("order_id", "user_id", "total_amount", "user_mean", "user_sd", z.alias("z")))


def user_order_zscores(spark: SparkSession, folder: str) -> DataFrame:
    return user_order_zscores_from(read_table(spark, folder, "purchases"))


RFM_REFERENCE = "2026-01-01 00:00:00"


def rfm_segments_from(purchases: DataFrame, reference: str = RFM_REFERENCE) -> DataFrame:
    ref = F.to_timestamp(F.lit(reference + "+00:00"), "yyyy-MM-dd HH:mm:ssXXX")
    per_user = (known_buyer_orders(purchases).groupBy("user_id")
                .agg(F.max("order_ts").alias("_last"),
                     F.count(F.lit(1)).alias("frequency"),
                     F.coalesce(F.sum("total_amount"), F.lit(0)).cast("decimal(22,2)").alias("monetary"))
                .withColumn("recency_days", F.floor(days_between(ref, F.col("_last"))).cast("int"))
                .drop("_last"))
    n = per_user.count()

    def score(rank_col: str) -> Column:
        return (F.lit(5) - F.floor(F.lit(5) * (F.col(rank_col) - 1) / F.lit(n))).cast("int")

    ranked = global_rank(per_user, [F.col("recency_days").asc(), F.col("user_id").asc()], "_rr")
    ranked = global_rank(ranked, [F.col("frequency").desc(), F.col("user_id").asc()], "_fr")
    ranked = global_rank(ranked, [F.col("monetary").desc(), F.col("user_id").asc()], "_mr")
    scored = ranked.select("user_id", "recency_days", "frequency", "monetary",
                           score("_rr").alias("r_score"), score("_fr").alias("f_score"),
                           score("_mr").alias("m_score"))
    return scored.withColumn("segment", F.concat_ws("", "r_score", "f_score", "m_score"))


def rfm_segments(spark: SparkSession, folder: str) -> DataFrame:
    return rfm_segments_from(read_table(spark, folder, "purchases"))


def cohort_retention_monthly_from(purchases: DataFrame) -> DataFrame:
    orders = known_buyer_orders(purchases).select("user_id", utc_month("order_ts").alias("m"))
    active = orders.distinct()
    cohorts = active.groupBy("user_id").agg(F.min("m").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    months = (F.year("m") - F.year("cohort_month")) * 12 + F.month("m") - F.month("cohort_month")
    return (active.join(cohorts, "user_id")
            .groupBy("cohort_month", months.cast("int").alias("months_since"))
            .agg(F.count(F.lit(1)).alias("active_users"))
            .join(sizes, "cohort_month")
            .select("cohort_month", "months_since", "cohort_size", "active_users",
                    (F.col("active_users") / F.col("cohort_size")).alias("retention")))


def cohort_retention_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return cohort_retention_monthly_from(read_table(spark, folder, "purchases"))


def approx_order_value_quantiles_from(purchases: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per currency and month, approximate percentiles from Spark's mergeable
    quantile summaries (rank error at most 1/accuracy of the group)."""
    q = F.percentile_approx("total_amount", [0.5, 0.9, 0.99], accuracy)
    return (purchases.filter(F.col("total_amount").isNotNull())
            .groupBy("currency", utc_month("order_ts").alias("order_month"))
            .agg(F.count(F.lit(1)).alias("n_orders"), q.alias("_q"))
            .select("currency", "order_month", "n_orders",
                    F.col("_q")[0].cast("decimal(12,2)").alias("p50"),
                    F.col("_q")[1].cast("decimal(12,2)").alias("p90"),
                    F.col("_q")[2].cast("decimal(12,2)").alias("p99")))


def approx_order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx_order_value_quantiles_from(read_table(spark, folder, "purchases"))


# --- reference SQL (DuckDB dialect) used by the tests -----------------------------

_LINE_AMOUNT = "round(quantity * unit_price * (1 - COALESCE(discount_pct, 0)), 2)"

RUNNING_CUSTOMER_SPEND_SQL = """
WITH k AS (SELECT order_id, user_id, order_ts, total_amount FROM purchases
           WHERE user_id IS NOT NULL AND total_amount IS NOT NULL AND lower(trim(status)) <> 'cancelled')
SELECT order_id, user_id, order_ts, total_amount,
       CAST(SUM(total_amount) OVER (PARTITION BY user_id ORDER BY order_ts, order_id
                                    ROWS UNBOUNDED PRECEDING) AS DECIMAL(22,2)) AS running_spend,
       CAST(SUM(total_amount) OVER (PARTITION BY user_id ORDER BY order_ts
            RANGE BETWEEN INTERVAL '29 days 23:59:59.999999' PRECEDING AND CURRENT ROW)
            AS DECIMAL(22,2)) AS trailing_30d_spend,
       lag(order_id) OVER w AS prev_order_id, lag(order_ts) OVER w AS prev_order_ts,
       CAST((epoch_us(order_ts) - epoch_us(lag(order_ts) OVER w)) / 86400000000.0 AS DOUBLE) AS gap_days
FROM k WINDOW w AS (PARTITION BY user_id ORDER BY order_ts, order_id)
"""

_KEPT_ORDER_REVENUE = f"""
u AS (SELECT DISTINCT * FROM purchase_lines),
r AS (SELECT order_id, SUM({_LINE_AMOUNT}) AS rev FROM u GROUP BY order_id),
k AS (SELECT p.order_id, p.store_id, p.order_ts, p.currency,
             CAST(COALESCE(r.rev, 0) AS DECIMAL(18,2)) AS revenue
      FROM purchases p LEFT JOIN r ON r.order_id = p.order_id
      WHERE lower(trim(p.status)) <> 'cancelled')"""

REVENUE_SUBTOTALS_SQL = f"""
WITH {_KEPT_ORDER_REVENUE}
SELECT CASE WHEN GROUPING(store_id) = 0 THEN 'store' WHEN GROUPING(country) = 0 THEN 'country'
            ELSE 'currency' END AS grouping_level,
       currency, country, store_id, COUNT(*) AS n_orders,
       CAST(SUM(revenue) AS DECIMAL(18,2)) AS revenue
FROM k LEFT JOIN stores USING (store_id)
GROUP BY GROUPING SETS ((currency, country, store_id), (currency, country), (currency))
"""

DAILY_STORE_REVENUE_SQL = f"""
WITH {_KEPT_ORDER_REVENUE}
SELECT k.store_id, CAST(timezone(s.timezone, k.order_ts) AS DATE) AS order_date, currency,
       COUNT(*) AS n_orders, CAST(SUM(revenue) AS DECIMAL(18,2)) AS revenue
FROM k LEFT JOIN stores s ON s.store_id = k.store_id
GROUP BY 1, 2, 3
"""

ORDER_TIME_FIELDS_SQL = """
SELECT p.order_id,
       CAST(date_trunc('month', CAST(timezone('UTC', p.order_ts) AS DATE)) AS DATE) AS order_month,
       CAST(isodow(timezone('UTC', p.order_ts)) AS INTEGER) AS weekday,
       timezone(s.timezone, p.order_ts) AS local_ts,
       CAST(floor((epoch_us(p.order_ts) - epoch_us(a.signup_ts)) / 86400000000.0) AS INTEGER)
         AS account_age_days,
       CAST(round(p.total_amount, 0) AS DECIMAL(11,0)) AS total_whole
FROM purchases p LEFT JOIN stores s ON s.store_id = p.store_id
LEFT JOIN accounts a ON a.user_id = p.user_id
"""

USER_ORDER_ZSCORES_SQL = """
WITH k AS (SELECT order_id, user_id, CAST(total_amount AS DOUBLE) AS x FROM purchases
           WHERE user_id IS NOT NULL AND total_amount IS NOT NULL),
m AS (SELECT user_id, AVG(x) AS mu, stddev_samp(x) AS sd FROM k GROUP BY user_id HAVING COUNT(*) >= 2)
SELECT order_id, user_id, x AS total_amount, mu AS user_mean, sd AS user_sd,
       CASE WHEN sd <> 0 THEN (x - mu) / sd END AS z
FROM k JOIN m USING (user_id)
"""

RFM_SEGMENTS_SQL = """
WITH k AS (SELECT * FROM purchases WHERE user_id IS NOT NULL AND lower(trim(status)) <> 'cancelled'),
u AS (SELECT user_id,
             CAST(floor((epoch_us(TIMESTAMPTZ '2026-01-01 00:00:00+00') - epoch_us(MAX(order_ts)))
                        / 86400000000.0) AS INTEGER) AS recency_days,
             COUNT(*) AS frequency,
             CAST(COALESCE(SUM(total_amount), 0) AS DECIMAL(22,2)) AS monetary
      FROM k GROUP BY user_id),
r AS (SELECT *, row_number() OVER (ORDER BY recency_days, user_id) AS rr,
             row_number() OVER (ORDER BY frequency DESC, user_id) AS fr,
             row_number() OVER (ORDER BY monetary DESC, user_id) AS mr,
             COUNT(*) OVER () AS n FROM u)
SELECT user_id, recency_days, frequency, monetary,
       CAST(5 - floor(5 * (rr - 1) / n) AS INTEGER) AS r_score,
       CAST(5 - floor(5 * (fr - 1) / n) AS INTEGER) AS f_score,
       CAST(5 - floor(5 * (mr - 1) / n) AS INTEGER) AS m_score,
       CAST(5 - floor(5 * (rr - 1) / n) AS INTEGER) || CAST(5 - floor(5 * (fr - 1) / n) AS INTEGER)
         || CAST(5 - floor(5 * (mr - 1) / n) AS INTEGER) AS segment
FROM r
"""

COHORT_RETENTION_MONTHLY_SQL = """
WITH k AS (SELECT DISTINCT user_id,
                  CAST(date_trunc('month', CAST(timezone('UTC', order_ts) AS DATE)) AS DATE) AS m
           FROM purchases WHERE user_id IS NOT NULL AND lower(trim(status)) <> 'cancelled'),
c AS (SELECT user_id, MIN(m) AS cohort_month FROM k GROUP BY user_id),
s AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM c GROUP BY 1)
SELECT c.cohort_month,
       CAST(date_diff('month', c.cohort_month, k.m) AS INTEGER) AS months_since,
       s.cohort_size, COUNT(*) AS active_users, CAST(COUNT(*) / s.cohort_size AS DOUBLE) AS retention
FROM k JOIN c USING (user_id) JOIN s USING (cohort_month)
GROUP BY 1, 2, 3
"""
