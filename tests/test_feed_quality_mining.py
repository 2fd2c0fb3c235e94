import csv
import datetime as dt
import decimal
import itertools
import os
import random
import re

import pytest
from pyspark.ml.recommendation import ALS
from pyspark.sql import functions as F

from kestrel.plans import mining, quality
from kestrel.sources.tables import SHOP_SCHEMAS, read_table
from tests.helpers import assert_same_rows, duck

LAYOUTS = [(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z", "%Y-%m-%dT%H:%M:%SZ"),
           (r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", "%Y-%m-%d %H:%M:%S"),
           (r"\d{2}/\d{2}/\d{4} \d{2}:\d{2}", "%d/%m/%Y %H:%M")]


def _parse_line(line):
    """Brute-force reading of one feed line; None for a bad line."""
    try:
        fields = next(csv.reader([line], strict=True))
    except csv.Error:
        return None
    if len(fields) != 8:
        return None
    ref, at, email, sku, qty, price, cur, note = fields
    q = qty.strip()
    if not re.fullmatch(r"[+-]?\d+", q) or not -2**31 <= int(q) < 2**31:
        return None
    p = price.strip()
    if not re.fullmatch(r"[+-]?\d+([.,]\d+)?", p):
        return None
    value = decimal.Decimal(p.replace(",", ".")).quantize(decimal.Decimal("0.01"), decimal.ROUND_HALF_UP)
    if abs(value) >= 10**8:
        return None
    stamp = None
    for pattern, fmt in LAYOUTS:
        if re.fullmatch(pattern, at.strip()):
            try:
                stamp = dt.datetime.strptime(at.strip(), fmt)
            except ValueError:
                return None
    if stamp is None:
        return None
    return (ref, stamp, email.strip().lower(), sku.strip().upper(), int(q), value, cur.upper(), note or None)


def _brute_feed(rows):
    names = {r["file_name"] for r in rows}
    out = {}
    for r in rows:
        name = r["file_name"]
        if name.endswith("_retry.csv") and name[: -len("_retry.csv")] + ".csv" in names:
            continue
        line = r["line"]
        if line.startswith("﻿"):
            line = line[1:]
        if line.endswith("\r"):
            line = line[:-1]
        if r["line_no"] == 1 or not line.strip():
            continue
        out[(name, r["line_no"])] = _parse_line(line)
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quality_profile_matches_duckdb(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    got = {(r.table_name, r.column_name): r for r in quality.data_quality_report(spark, folder).collect()}
    con = duck(folder)
    assert len(got) == sum(len(s.fields) for s in SHOP_SCHEMAS.values())
    for table, schema in SHOP_SCHEMAS.items():
        n, n_distinct_rows = con.execute(
            f"SELECT COUNT(*), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {table})) FROM {table}").fetchone()
        for field in schema.fields:
            c = field.name
            nulls, distinct = con.execute(
                f"SELECT COUNT(*) FILTER (WHERE {c} IS NULL), COUNT(DISTINCT {c}) FROM {table}").fetchone()
            r = got[(table, c)]
            assert (r.n_rows, r.n_null, r.n_distinct, r.n_repeated_rows) == \
                (n, nulls, distinct, n - n_distinct_rows), (table, c)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_pair_affinity_matches_sql(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    assert_same_rows(mining.product_pair_affinity(spark, folder), duck(folder), mining.PRODUCT_PAIR_AFFINITY_SQL)


def test_frequent_itemsets_are_complete_and_exact(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    con = duck(folder)
    baskets = {}
    for order_id, product_id in con.execute("SELECT DISTINCT order_id, product_id FROM purchase_lines").fetchall():
        baskets.setdefault(order_id, set()).add(product_id)
    n = len(baskets)
    threshold = 0.0005 * n
    counts = {}
    for items in baskets.values():
        for k in range(1, len(items) + 1):
            for combo in itertools.combinations(sorted(items), k):
                counts[combo] = counts.get(combo, 0) + 1
    want = {k: v for k, v in counts.items() if v >= threshold}
    got = {tuple(r.items): (r.n_items, r.n_baskets, r.support) for r in mining.frequent_itemsets(spark, folder).collect()}
    assert set(got) == set(want)
    for items, (size, count, support) in got.items():
        assert size == len(items) and count == want[items] and abs(support - count / n) < 1e-12


def test_models_produce_sane_output(spark, sf01):
    recs = mining.product_recommendations(spark, sf01)
    r = recs.agg(F.count(F.lit(1)), F.max("rec_rank"), F.min("rec_rank")).collect()[0]
    assert r[0] > 0 and r[1] <= 10 and r[2] == 1
    segs = mining.customer_segments_kmeans(spark, sf01)
    assert {x.segment for x in segs.select("segment").distinct().collect()} <= set(range(5))
    assert segs.count() == segs.select("user_id").distinct().count()
    scored = mining.review_rating_classifier(spark, sf01)
    s = scored.agg(F.min("p_positive"), F.max("p_positive"),
                   F.avg((F.col("predicted") == F.col("label")).cast("double"))).collect()[0]
    assert 0.0 <= s[0] <= s[1] <= 1.0 and s[2] > 0.6
    held = read_table(spark, sf01, "product_reviews").filter(
        F.col("rating").isNotNull() & (F.col("review_id") % 5 == 0)).count()
    assert scored.count() == held


def test_segments_hold_many_customers_each(spark, data_root):
    sizes = [r["count"] for r in mining.customer_segments_kmeans(spark, os.path.join(data_root, "sf0.1")).groupBy("segment").count().collect()]
    assert len(sizes) == 5 and min(sizes) > 0.05 * sum(sizes)


def test_classifier_tells_positive_reviews(spark, data_root):
    scored = mining.review_rating_classifier(spark, os.path.join(data_root, "sf0.1")).toPandas()
    ranks, positive = scored.p_positive.rank(), scored.label == 1
    n, m = positive.sum(), (~positive).sum()
    assert (scored.predicted == scored.label).mean() > 0.82
    assert (ranks[positive].sum() - n * (n + 1) / 2) / (n * m) > 0.88


def test_recommendations_second_pass_is_exact(spark, sf001):
    tables = [read_table(spark, sf001, t) for t in ("purchases", "purchase_lines", "web_events")]
    bought = (tables[1].join(tables[0], "order_id").select("user_id", "product_id").distinct())
    n_products = tables[1].select("product_id").distinct().count()
    wide = mining.product_recommendations_from(*tables, k=5, margin=n_products)
    narrow = mining.product_recommendations_from(*tables, k=5, margin=0)
    cols = ["user_id", "rec_rank", "product_id"]
    assert narrow.join(bought, ["user_id", "product_id"]).count() == 0
    assert sorted(narrow.select(*cols).collect()) == sorted(wide.select(*cols).collect())


def test_best_items_equal_comparing_all(spark):
    rng = random.Random(3)
    rows = [(u, i, float(rng.randint(1, 9))) for u in range(40) for i in rng.sample(range(150), 12)]
    model = ALS(userCol="_u", itemCol="_i", ratingCol="strength", implicitPrefs=True, rank=2, maxIter=3, seed=1,
                nonnegative=True).fit(spark.createDataFrame(rows, "_u int, _i int, strength double"))
    wanted = {u: u % 7 + 1 for u in range(40)} | {5: 120, 6: 500}
    want = {r._u: [x.rating for x in r.recommendations][:wanted[r._u]] for r in model.recommendForAllUsers(150).collect()}
    users, asked = spark.createDataFrame(list(wanted.items()), "_u int, _wanted int"), []
    all_items = model.recommendForUserSubset
    model.recommendForUserSubset = lambda few, n: asked.append(few.count()) or all_items(few, n)
    for depth in (2, 30, 1024):
        got = {}
        for r in mining.best_items(model, users, depth).collect():
            got.setdefault(r._u, {})[r._i] = r.score
        assert {u: sorted(s.values(), reverse=True) for u, s in got.items()} == want
    assert len(asked) == 2 and 2 <= asked[1] < asked[0]
