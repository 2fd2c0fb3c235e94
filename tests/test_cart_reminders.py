import datetime as dt
import os
import random

import pyarrow as pa
import pyarrow.parquet as pq

from kestrel.sources.tables import WEB_EVENTS, read_table
from kestrel.streaming.reminders import stream_cart_reminders

IDLE, KEEP = dt.timedelta(hours=24), dt.timedelta(days=7)


def replayed(rows):
    """The reminders, by looking at each addition with what was known when it fell due."""
    first = {}
    for r in rows:
        if r["event_id"] not in first or r["ingest_ts"] < first[r["event_id"]]["ingest_ts"]:
            first[r["event_id"]] = r
    now, by_user = max(r["ingest_ts"] for r in rows), {}
    for r in first.values():
        kind = r["event_type"].strip().lower()
        if r["event_ts"] and r["user_id"] is not None and (kind == "purchase" or (kind == "add_to_cart" and r["product_id"] is not None)):
            by_user.setdefault(r["user_id"], []).append((r["event_ts"], r["event_id"], r["ingest_ts"], None if kind == "purchase" else r["product_id"]))
    out = set()
    for user, events in by_user.items():
        for ts, event, arrived, product in events:
            due = ts + IDLE
            known = [e for e in events if e[2] <= due]
            if product is None or arrived > due or due > now or any(e[:2] > (ts, event) for e in known):
                continue
            sold = max((e[:2] for e in known if e[3] is None), default=None)
            products = {e[3] for e in known if e[3] is not None and (sold is None or e[:2] > sold) and e[0] >= due - KEEP}
            out.add((event, user, due, tuple(sorted(products))))
    return out


def got(df):
    rows = [(r.event_id, r.user_id, r.reminder_ts, tuple(r.product_ids)) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_equals_a_replay_of_the_given_events(spark, data_root):
    folder = os.path.join(data_root, "odd")
    want = replayed([r.asDict() for r in read_table(spark, folder, "web_events").collect()])
    assert want and got(stream_cart_reminders(spark, folder)) == want


def test_batches_and_restarts_change_nothing(spark, tmp_path, scratch):
    """Made-up events of a few busy users, with late ones, copies and ties."""
    rng, start = random.Random(8), dt.datetime(2025, 3, 1)
    rows = []
    for i in range(400):
        ts = start + dt.timedelta(hours=rng.randint(0, 24 * 40))
        arrived = ts + dt.timedelta(hours=rng.choice([0, 0, 0, 1, 30, 70]))
        row = (i, ts if rng.random() > 0.02 else None, arrived, rng.choice([1, 2, 3, None]), rng.choice(["add_to_cart", "Add_to_cart ", "purchase", "view"]),
               rng.choice([10, 11, 12, None]), 1, "u", None, None, None)
        rows += [row] + [(i, ts, arrived + dt.timedelta(hours=5), *row[3:])] * (rng.random() < 0.1)
    rows.sort(key=lambda r: r[2])
    names = [f.name for f in WEB_EVENTS.fields]
    root = os.path.join(scratch, "reminders")
    for i in range(4):
        part = spark.createDataFrame(rows[i * len(rows) // 4:(i + 1) * len(rows) // 4], WEB_EVENTS).toArrow()
        path = str(tmp_path / f"web_events_{i}.parquet")
        pq.write_table(pa.table(part), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
        if i != 1:  # the second and third file are read in one run
            result = stream_cart_reminders(spark, str(tmp_path), root, max_files_per_trigger=1)
    want = replayed([dict(zip(names, r, strict=True)) for r in rows])
    assert len(want) > 20 and got(result) == want
    held = [spark.read.parquet(os.path.join(root, "carts", slot)).count() for slot in ("slot0", "slot1")]
    assert max(held) < 100
