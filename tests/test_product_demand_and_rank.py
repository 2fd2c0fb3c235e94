import os

import numpy as np
from pyspark.sql import functions as F

from kestrel.plans.mining import product_browse_rank, product_browse_rank_from, product_demand_forecast_from
from kestrel.sources.tables import read_table
from tests.helpers import duck

MOVES = """
WITH e AS (SELECT event_id, arg_min(struct_pack(event_ts, user_id, product_id, event_type), ingest_ts) AS r
           FROM web_events GROUP BY event_id),
v AS (SELECT event_id, r.event_ts AS t, r.user_id AS u, r.product_id AS p FROM e
      WHERE lower(trim(r.event_type)) = 'view' AND r.event_ts IS NOT NULL AND r.user_id IS NOT NULL AND r.product_id IS NOT NULL)
SELECT p, lag(p) OVER w, t - lag(t) OVER w <= INTERVAL 30 MINUTE FROM v WINDOW w AS (PARTITION BY u ORDER BY t, event_id)
"""


def test_browse_rank_solves_its_equations(spark, data_root):
    for name in ("sf0.001", "odd"):
        folder = os.path.join(data_root, name)
        moves = duck(folder).execute(MOVES).fetchall()
        ids = sorted({m[0] for m in moves})
        at = {p: i for i, p in enumerate(ids)}
        n = len(ids)
        weights = np.zeros((n, n))
        for product, before, soon in moves:
            if soon and before != product:
                weights[at[product], at[before]] += 1
        left = weights.sum(axis=0)
        step = np.where(left > 0, weights / np.maximum(left, 1), 1 / n)
        want = np.linalg.solve(np.eye(n) - 0.85 * step, np.full(n, 0.15 / n))
        got = {r.product_id: r for r in product_browse_rank(spark, folder).collect()}
        assert sorted(got) == ids and sum(r.n_views for r in got.values()) == len(moves)
        assert np.allclose([got[p].score for p in ids], want, rtol=1e-7, atol=0)


def test_browse_rank_without_events(spark, sf001):
    assert product_browse_rank_from(read_table(spark, sf001, "web_events").limit(0)).count() == 0


def test_demand_forecast_beats_repeated_demand(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.1")
    purchases, lines = read_table(spark, folder, "purchases"), read_table(spark, folder, "purchase_lines")
    report = os.path.join(scratch, "report")
    rows = product_demand_forecast_from(purchases, lines, report_path=report).collect()
    want = dict(duck(folder).execute("""
        SELECT product_id, coalesce(sum(quantity) FILTER (order_ts >= '2025-12-04' AND order_ts < '2026-01-01'), 0)
        FROM (SELECT DISTINCT order_id, line_no, product_id, quantity FROM purchase_lines) JOIN purchases USING (order_id)
        GROUP BY 1 HAVING min(order_ts) < '2025-12-04'""").fetchall())
    assert {r.product_id: r.actual_units for r in rows} == want
    assert min(r.forecast_units for r in rows) >= 0
    found = spark.read.json(report).first()
    assert found.forecast_error <= 0.85 * found.repeated_demand_error
    assert abs(found.forecast_units / found.actual_units - 1) <= 0.15
    # Later orders change no forecast.
    earlier = purchases.filter(F.col("order_ts") < F.to_timestamp(F.lit("2025-12-04T00:00:00Z")))
    again = product_demand_forecast_from(earlier, lines).collect()
    assert {r.product_id: r.forecast_units for r in rows} == {r.product_id: r.forecast_units for r in again}


def test_browse_rank_keeps_scores_off_the_driver(spark, sf001, monkeypatch):
    events, plans = read_table(spark, sf001, "web_events"), []
    whole = type(events).checkpoint

    def checkpoint(frame):
        done = whole(frame)
        if "_in" in frame.columns:
            plans.append(frame._jdf.queryExecution().executedPlan().toString())
        return done

    monkeypatch.setattr(type(events), "checkpoint", checkpoint)
    product_browse_rank_from(events, tolerance=0.1)
    assert plans and all("isFinalPlan=true" in p and "Broadcast" not in p for p in plans)
