import random

import pytest
from made_up_corpus import SCHEMA, documents

from kestrel.llm import source_mixing
from kestrel.llm.source_mixing import mix_sources, source_targets


def plain_targets(sizes, weights=(5, 2, 1), share=1.5):
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, open_, out = share * sum(sizes.values()), set(names), {}
    while True:
        level = left / max(sum(weight[s] for s in open_), 1e-9)
        over = [s for s in open_ if level * weight[s] > 2 * sizes[s]]
        if not over:
            return out | {s: level * weight[s] for s in open_}
        for s in over:
            out[s] = 2.0 * sizes[s]
            left -= out[s]
            open_.remove(s)


def test_targets_match_sharing_out_by_turns(spark):
    rng = random.Random(1)
    for _ in range(4):
        sizes = {rng.choice("abcdefgéz") * rng.randint(1, 3): rng.choice([0, 5, 100, 3000]) for _ in range(8)} | {None: 40}
        got = source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size bigint")).collect()
        assert {r.source: r.target for r in got} == pytest.approx(plain_targets(sizes))


def test_sources_meet_their_targets_through_several_levels(spark, monkeypatch):
    monkeypatch.setattr(source_mixing, "GROUP", 16)
    rng = random.Random(7)
    rows = [(i, "w " * rng.choice([1, 3, 20, 90, 400]), None, rng.choice(["a"] * 6 + ["b", "c", None]), 0) for i in range(1500)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = mix_sources(docs).collect()
    assert len(got) == len(rows) and all(r.taken == r.copies * r.size and 0 <= r.copies <= 2 for r in got)
    for source in ("a", "b", "c", None):
        own = [r for r in got if r.source == source]
        assert sum(r.taken for r in own) == pytest.approx(own[0].target, rel=0.002)
        assert own[0].source_size == sum(r.size for r in own)
    assert {(r.doc_id, r.copies) for r in mix_sources(docs.repartition(3)).collect()} == {(r.doc_id, r.copies) for r in got}


def test_odd_rows(spark):
    got = mix_sources(spark.createDataFrame(documents(), SCHEMA)).collect()
    assert len(got) == len(documents())
    assert all(r.taken == 0 for r in got if r.size == 0)
    assert mix_sources(spark.createDataFrame([], SCHEMA)).count() == 0
    assert [r.taken for r in mix_sources(spark.createDataFrame([(1, None, None, None, 0)], SCHEMA)).collect()] == [0]


def test_rows_that_share_an_id_are_dealt_out(spark, monkeypatch):
    """Made-up rows without an id, many of them equal, in several groups."""
    monkeypatch.setattr(source_mixing, "GROUP", 16)
    largest = []
    round_up = source_mixing._round

    def watched(docs, by, order):
        largest.append(docs.groupBy(*by).count().agg({"count": "max"}).first()[0])
        return round_up(docs, by, order)

    monkeypatch.setattr(source_mixing, "_round", watched)
    rows = [(None, "same words here" if i % 2 else "w " * (i % 50), None, "ab"[i % 3 == 0], 0) for i in range(1200)]
    got = mix_sources(spark.createDataFrame(rows, SCHEMA)).collect()
    for source in "ab":
        own = [r for r in got if r.source == source]
        assert sum(r.taken for r in own) == pytest.approx(own[0].target, rel=0.01)
    assert max(largest) < 80
