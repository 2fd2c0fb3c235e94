import math
import os

import pytest
from pyspark.sql import functions as F

from kestrel.plans import orders
from kestrel.sources.tables import read_table
from tests.helpers import assert_same_rows, duck

SQL_CASES = [
    (orders.running_customer_spend, orders.RUNNING_CUSTOMER_SPEND_SQL),
    (orders.revenue_subtotals, orders.REVENUE_SUBTOTALS_SQL),
    (orders.daily_store_revenue, orders.DAILY_STORE_REVENUE_SQL),
    (orders.order_time_fields, orders.ORDER_TIME_FIELDS_SQL),
    (orders.user_order_zscores, orders.USER_ORDER_ZSCORES_SQL),
    (orders.rfm_segments, orders.RFM_SEGMENTS_SQL),
    (orders.cohort_retention_monthly, orders.COHORT_RETENTION_MONTHLY_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, job, sql, scale):
    folder = os.path.join(data_root, scale)
    assert_same_rows(job(spark, folder), duck(folder), sql)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quantile_ranks_within_one_percent(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    got = orders.approx_order_value_quantiles(spark, folder).collect()
    con = duck(folder)
    for r in got:
        values = [v for (v,) in con.execute(
            "SELECT total_amount FROM purchases WHERE total_amount IS NOT NULL AND currency = ? "
            "AND CAST(date_trunc('month', CAST(timezone('UTC', order_ts) AS DATE)) AS DATE) = ? "
            "ORDER BY 1", [r.currency, r.order_month]).fetchall()]
        assert len(values) == r.n_orders
        assert r.p50 <= r.p90 <= r.p99
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * len(values))
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= max(0.01 * len(values), 1)


def test_daily_revenue_rerun_replaces_only_its_dates(spark, sf01, scratch):
    result = orders.daily_store_revenue_from(*(read_table(spark, sf01, t) for t in
                                               ("purchases", "purchase_lines", "stores")))
    path = os.path.join(scratch, "daily")
    orders.write_date_partitions(result, path, "order_date")
    before = spark.read.parquet(path).count()
    one_day = result.filter(F.col("order_date") == F.lit("2025-03-01").cast("date"))
    orders.write_date_partitions(one_day.withColumn("n_orders", F.col("n_orders") * 0), path, "order_date")
    after = spark.read.parquet(path)
    assert after.count() == before
    changed = after.filter(F.col("n_orders") == 0).select("order_date").distinct().collect()
    assert [str(r.order_date) for r in changed] == ["2025-03-01"]
