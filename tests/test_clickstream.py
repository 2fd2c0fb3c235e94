import os

import pytest

from kestrel.plans import clickstream as cs
from tests.helpers import assert_same_rows, duck

SQL_CASES = [
    (cs.daily_active_users, cs.DAILY_ACTIVE_USERS_SQL),
    (cs.event_type_pivot_daily, cs.EVENT_TYPE_PIVOT_DAILY_SQL),
    (cs.late_event_report, cs.LATE_EVENT_REPORT_SQL),
    (cs.conversion_funnel_daily, cs.CONVERSION_FUNNEL_DAILY_SQL),
    (cs.clicks_before_purchase, cs.CLICKS_BEFORE_PURCHASE_SQL),
    (cs.last_view_before_purchase, cs.LAST_VIEW_BEFORE_PURCHASE_SQL),
    (cs.last_touch_attribution, cs.LAST_TOUCH_ATTRIBUTION_SQL),
    (cs.sessionize_events, cs.SESSIONIZE_EVENTS_SQL),
    (cs.url_parts, cs.URL_PARTS_SQL),
    (cs.events_enriched, cs.EVENTS_ENRICHED_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, job, sql, scale):
    folder = os.path.join(data_root, scale)
    assert_same_rows(job(spark, folder), duck(folder), sql)


@pytest.mark.parametrize("job", [cs.daily_active_users, cs.sessionize_events, cs.late_event_report,
                                 cs.conversion_funnel_daily])
def test_event_jobs_read_only_needed_columns(spark, sf001, job):
    plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "web_events" in line]
    assert scans
    for line in scans:
        columns = line.split("FileScan parquet [")[1].split("]")[0]
        assert "props#" not in columns and "page_url#" not in columns and "referrer#" not in columns
