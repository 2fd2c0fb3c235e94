import datetime as dt
import json
import math
import os
import re
import unicodedata
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from kestrel.plans import retention, search
from kestrel.sources.tables import PURCHASES, read_table


def words(text):
    kept = "".join(c if unicodedata.category(c)[0] == "L" or unicodedata.category(c) == "Nd" else " " for c in text.lower())
    return kept.split()


def test_product_search_equals_scoring_every_product(spark, sf001):
    events, products = read_table(spark, sf001, "web_events"), read_table(spark, sf001, "products")
    terms = set()
    for r in events.filter("props is not null").select("event_type", "props").collect():
        try:
            q = json.loads(r.props).get("q") if r.event_type.strip().lower() == "search" else None
        except ValueError:
            continue
        if isinstance(q, str) and q.strip():
            terms.add(re.sub(r"\s+", " ", q.strip()).lower())
    texts = {p.product_id: words(f"{p.title or ''} {p.category or ''}") for p in products.collect()}
    mean, df = sum(map(len, texts.values())) / len(texts), Counter(w for t in texts.values() for w in set(t))
    want = {}
    for term in terms:
        scores = []
        for product, text in texts.items():
            counts = Counter(text)
            score = sum(math.log(1 + (len(texts) - df[w] + 0.5) / (df[w] + 0.5)) * 2.2 * counts[w] / (counts[w] + 0.3 + 0.9 * len(text) / mean)
                        for w in set(words(term)) if counts[w])
            if score > 0:
                scores.append((-round(score, 6), product))
        for rank, (score, product) in enumerate(sorted(scores)[:10], 1):
            want[term, rank] = (product, pytest.approx(-score, abs=2e-6))
    got = {(r.term, r.result_rank): (r.product_id, r.score) for r in search.product_search_from(events, products).collect()}
    assert got == want and want


def check_neighbours(rows, table, k, share):
    ids, vectors = zip(*[(i, v) for i, v in table if v and all(x is not None and math.isfinite(x) for x in v) and any(v)], strict=True)
    near = {}
    for r in rows:
        near.setdefault(r[0], []).append(r[1:])
    units = {i: np.array(v) / np.linalg.norm(v) for i, v in zip(ids, vectors, strict=True)}
    right = total = 0
    assert set(near) == {i for i in ids if sum(len(units[j]) == len(units[i]) for j in ids) > 1}
    for i, found in near.items():
        exact = sorted((float(units[i] @ units[j]) for j in ids if j != i and len(units[j]) == len(units[i])), reverse=True)[:k]
        assert [r[1] for r in sorted(found, key=lambda r: r[1])] == list(range(1, len(exact) + 1))
        assert len({r[0] for r in found}) == len(found) and i not in {r[0] for r in found}
        for other, _, similarity in found:
            assert similarity == pytest.approx(float(units[i] @ units[other]), abs=1e-5)
            right, total = right + (similarity >= exact[-1] - 1e-5), total + 1
    assert right >= share * total


def test_neighbours_are_exact_in_small_tables(spark, data_root):
    table = read_table(spark, os.path.join(data_root, "odd"), "embeddings")
    got = [tuple(r) for r in search.nearest_embeddings(spark, os.path.join(data_root, "odd")).collect()]
    check_neighbours(got, [(r.vec_id, r.embedding) for r in table.collect()], 10, 1.0)


def test_reorder_survival_equals_a_plain_computation(spark, data_root):
    purchases = read_table(spark, os.path.join(data_root, "odd"), "purchases")
    by_user = {}
    for r in purchases.collect():
        if r.user_id is not None and r.status.strip().lower() != "cancelled":
            by_user.setdefault(r.user_id, []).append((r.order_ts, r.order_id))
    end = max(ts for orders in by_user.values() for ts, _ in orders)
    seen = [((sorted(o)[1][0] if len(o) > 1 else end) - min(o)[0], len(o) > 1) for o in by_user.values()]
    days, survival, want = Counter((d // dt.timedelta(days=1), again) for d, again in seen), 1.0, []
    for day in sorted({d for d, _ in days}):
        at_risk = sum(n for (d, _), n in days.items() if d >= day)
        survival *= 1 - days[day, True] / at_risk
        want.append((day, at_risk, days[day, True], days[day, False], pytest.approx(survival, abs=1e-9)))
    assert sorted(tuple(r) for r in retention.reorder_survival_from(purchases).collect()) == want
    assert retention.reorder_survival_from(spark.createDataFrame([], PURCHASES)).count() == 0
