import os

import pytest
from pyspark.sql import functions as F

from kestrel.plans import orders, star
from tests.helpers import assert_same_rows, duck

SQL_CASES = [
    (star.revenue_by_region_year, star.REVENUE_BY_REGION_YEAR_SQL),
    (star.lineitem_flag_summary, star.LINEITEM_FLAG_SUMMARY_SQL),
    (orders.orders_with_lines, orders.ORDERS_WITH_LINES_SQL),
    (orders.orders_without_lines, orders.ORDERS_WITHOUT_LINES_SQL),
    (orders.lines_per_order, orders.LINES_PER_ORDER_SQL),
    (orders.top3_orders_per_customer, orders.TOP3_ORDERS_PER_CUSTOMER_SQL),
    (orders.top_products_by_units, orders.TOP_PRODUCTS_BY_UNITS_SQL),
    (orders.retained_lost_customers, orders.RETAINED_LOST_CUSTOMERS_SQL),
    (orders.price_band_lines, orders.PRICE_BAND_LINES_SQL),
    (orders.clean_purchase_lines, orders.CLEAN_PURCHASE_LINES_SQL),
    (orders.reconcile_order_totals, orders.RECONCILE_ORDER_TOTALS_SQL),
    (orders.category_summary, orders.CATEGORY_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, job, sql, scale):
    folder = os.path.join(data_root, scale)
    assert_same_rows(job(spark, folder), duck(folder), sql)


def test_flagship_totals(spark, sf001):
    row = star.revenue_by_region_year(spark, sf001).agg(
        F.count(F.lit(1)), F.sum("n_lines"), F.sum("revenue")).collect()[0]
    assert (row[0], row[1], str(row[2])) == (35, 6000, "301270840.1572")
