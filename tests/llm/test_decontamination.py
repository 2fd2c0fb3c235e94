import random
from collections import Counter

import numpy as np
from made_up_corpus import SCHEMA, documents, prose
from pyspark.sql import functions as F

from kestrel.llm import decontamination
from kestrel.llm.decontamination import drop_contaminated, find_benchmark_items, simhash

ITEMS = "item_id bigint, text string"


def test_finds_items_and_close_variants_and_nothing_else(spark):
    rng = random.Random(2)
    items = [(i, prose(rng, rng.randint(20, 60))) for i in range(12)] + [(90, "too short"), (91, None), (92, "")]
    rows = [r[:2] for r in documents(4)]
    whole = items[0][1]
    edited = items[1][1].split()
    edited[-1] = "changed"
    rows += [(500, prose(rng, 80) + " " + whole.upper().replace("\n", ", ") + ". " + prose(rng, 30)), (501, whole),
             (502, prose(rng, 15) + "\n" + " ".join(edited)), (503, " ".join(whole.split()[:12]) + " " + prose(rng, 60)),
             (504, prose(rng, 3) + " " + whole + " " + whole)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = {(r.doc_id, r.item_id): r for r in find_benchmark_items(docs, spark.createDataFrame(items, ITEMS)).collect()}
    assert set(got) == {(500, 0), (501, 0), (502, 1), (504, 0)}
    assert got[500, 0].similarity == 1 and got[500, 0].first_word == 80 and got[504, 0].first_word == 3
    assert got[500, 0].n_words == len(whole.split()) and 0.8 <= got[502, 1].similarity < 1
    kept = drop_contaminated(docs, spark.createDataFrame(items, ITEMS))
    assert kept.count() == len(rows) - 4


def test_shingles_weigh_as_often_as_they_occur(spark):
    item = "one two three four five " * 6
    docs = [(1, item), (2, "one two three four five " * 2 + "six seven eight nine ten " * 4)]
    got = find_benchmark_items(spark.createDataFrame(docs, "doc_id bigint, text string"), spark.createDataFrame([(1, item)], ITEMS))
    assert [(r.doc_id, r.similarity) for r in got.collect()] == [(1, 1.0)]


def test_empty_tables(spark):
    docs, none = spark.createDataFrame(documents(), SCHEMA), spark.createDataFrame([], SCHEMA)
    assert find_benchmark_items(none, spark.createDataFrame([(1, "a b c d e f g")], ITEMS)).count() == 0
    assert find_benchmark_items(docs, spark.createDataFrame([], ITEMS)).count() == 0


def runs(text, n=5):
    words = text.lower().split()
    return [tuple(words[i:i + n]) for i in range(len(words) - n + 1)]


def similar(a, b):
    a, b = Counter(a), Counter(b)
    shared = (a & b).total()
    return shared / (a.total() + b.total() - shared)


def test_finds_what_comparing_every_window_finds(spark, monkeypatch):
    """Made-up items in texts, with words changed, dropped or added."""
    rng = random.Random(9)
    items = [(i, prose(rng, rng.choice([20, 30, 45, 90]))) for i in range(40)]
    docs = []
    for i in range(160):
        words = items[i % 40][1].split()
        for _ in range(rng.randint(0, 3)):
            at = rng.randrange(len(words))
            words[at:at + 1] = rng.choice([[], ["changed"], [words[at], "added"]])
        docs.append((i, " ".join([prose(rng, rng.randint(0, 40)), *words, prose(rng, rng.randint(0, 40))])))
    held, want = {i: runs(text) for i, text in items}, set()
    for d, text in docs:
        found = runs(text)
        for i, item in held.items():
            if set(item) & set(found) and any(similar(found[s:s + len(item)], item) >= 0.8 for s in range(len(found))):
                want.add((d, i))
    frames = spark.createDataFrame(docs, "doc_id bigint, text string"), spark.createDataFrame(items, ITEMS)
    got = {(r.doc_id, r.item_id) for r in find_benchmark_items(*frames).collect()}
    assert got <= want and len(got) >= 0.95 * len(want) and len(want) >= 60
    monkeypatch.setattr(decontamination, "BROADCAST_ROWS", 0)  # a benchmark too large to send to every task
    assert {(r.doc_id, r.item_id) for r in find_benchmark_items(*frames).collect()} == got


def test_fingerprints_of_short_and_very_long_texts(spark):
    frame = spark.createDataFrame([(9,), (70_000,)], "n int").select("n", F.expr("transform(sequence(1, n), i -> xxhash64(i % 60000))").alias("h"))
    for row in frame.withColumn("print", simhash("h")).collect():
        bits = (np.array(row.h, dtype=np.int64).view(np.uint64)[:, None] >> np.arange(64, dtype=np.uint64)) & np.uint64(1)
        want = sum(1 << k for k in range(64) if 2 * int(bits[:, k].sum()) > row.n)
        assert row.print & (1 << 64) - 1 == want
