import math
import random

import numpy as np
import pytest

from kestrel.llm.vector_codes import Codebook, compress_vectors, embedding_codes, squared

SCHEMA = "vec_id bigint, embedding array<float>, label int, whole string, code int"


def plain_codes(rows, parts, entries, rounds, scale=256):
    """The same by comparing every part with every entry."""
    width = -(-max(len(v) for _, v in rows) // parts)
    whole = [[math.floor(float(np.float32(x)) * scale) for x in v] + [0] * (parts * width - len(v)) for _, v in rows]
    cut = [[w[p * width:(p + 1) * width] for p in range(parts)] for w in whole]
    books = [[cut[i][p] for i in sorted(range(len(rows)), key=lambda i: rows[i][0])[:entries]] for p in range(parts)]

    def assign():
        return [[min((sum((x - y) ** 2 for x, y in zip(c[p], e, strict=True)), k) for k, e in enumerate(books[p])) for p in range(parts)] for c in cut]

    for _ in range(rounds):
        near = assign()
        for p in range(parts):
            for k in range(len(books[p])):
                mine = [c[p] for c, n in zip(cut, near, strict=True) if n[p][1] == k]
                if mine:
                    books[p][k] = [sum(x) // len(mine) for x in zip(*mine, strict=True)]
    return {r[0]: (bytes(k for _, k in n), sum(d for d, _ in n)) for r, n in zip(rows, assign(), strict=True)}, books


@pytest.mark.parametrize(("dims", "parts", "spread"), [(8, 4, 1.0), (7, 3, 0.02), (4, 4, 0.01)])
def test_equals_comparing_with_every_entry(spark, dims, parts, spread):
    rng = random.Random(dims)
    centres = [[rng.gauss(0, 1) for _ in range(dims)] for _ in range(6)]
    rows = [(i * 3 % 401, [rng.gauss(c, spread) for c in rng.choice(centres)]) for i in range(401)]
    frame = spark.createDataFrame([(i, v, i % 3 or None, "x", 1) for i, v in rows], SCHEMA)
    codes, books = compress_vectors(frame, parts=parts, entries=20, rounds=3)
    want, want_books = plain_codes(rows, parts, 20, 3)
    assert {r.id: (bytes(r.code), r.error) for r in codes.collect()} == want
    assert books.tolist() == want_books


def test_search_skips_most_entries_and_misses_none():
    rng = np.random.default_rng(5)
    entries = rng.integers(-40, 40, (64, 3))
    entries[9] = entries[4]  # equal entries: the first one counts
    points = rng.integers(-50, 50, (5_000, 3))
    distances = squared(points[:, None], entries[None])
    for held in (np.zeros(len(points), dtype=np.int64), distances.argmin(axis=1)):
        best, least = Codebook(entries).nearest(points, held)
        assert (best == distances.argmin(axis=1)).all() and (least == distances.min(axis=1)).all()


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, None, 1, "", 0), (2, [1.0, None], 1, "", 0), (3, [nan, 1.0], 1, "", 0), (4, [1.0, -inf], 1, "", 0),
            (5, [0.5], None, "", 0), (6, [], 2, "", 0), (7, [0.5, 1e30], 2, "", 0), (7, [0.5, 1e30], 2, "", 0), (None, [0.5, 0.0], 2, "", 0)]
    codes, books = compress_vectors(spark.createDataFrame(rows, SCHEMA), parts=2, entries=4)
    assert sorted((r.id or 0) for r in codes.collect()) == [0, 5, 6, 7, 7]
    assert books.shape == (2, 4, 1)
    codes, books = compress_vectors(spark.createDataFrame(rows[:4], SCHEMA))
    assert codes.count() == 0 and books.size == 0


def test_embeddings_of_a_label_share_their_error(spark, sf001):
    rows = embedding_codes(spark, sf001).collect()
    assert len({r.codebooks_sha256 for r in rows}) == 1 and all(len(r.code) == 32 for r in rows)
    table = {r.vec_id: r.label for r in spark.read.parquet(f"{sf001}/embeddings.parquet").collect()}
    for label in set(table.values()):
        mine = [r for r in rows if table[r.vec_id] == label]
        assert {r.label_error for r in mine} == {sum(r.error for r in mine)}
