import random

import pytest
from made_up_corpus import SCHEMA, documents

from kestrel.llm.substring_dedup import COVER, PERIOD, find_repeats


def plain_repeats(rows, length):
    """Every string of ``length`` bytes in order; bytes under one seen before go."""
    seen, out = set(), []
    for i, text in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        gone = [False] * len(data)
        for p in range(len(data) - length + 1):
            if data[p:p + length] in seen:
                gone[p:p + length] = [True] * length
            seen.add(data[p:p + length])
        edges = [k for k in range(len(data) + 1) if (k < len(data) and gone[k]) != (k > 0 and gone[k - 1])]
        spans = [(a, b - a) for a, b in zip(edges[::2], edges[1::2], strict=True)]
        out.append((i, bytes(c for c, g in zip(data, gone, strict=True) if not g), spans))
    return sorted(out)


def found(spark, rows, block_bytes):
    got = find_repeats(spark.createDataFrame(rows, "doc_id bigint, text string"), block_bytes=block_bytes).collect()
    return sorted((r.doc_id, bytes(r.kept), [tuple(s) for s in r.spans]) for r in got)


def test_cover_gives_every_difference():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


@pytest.mark.parametrize("block_bytes", [200, 1 << 20])
def test_matches_a_plain_search(spark, block_bytes):
    rows = [(r[0], r[1]) for r in documents(1)]
    rng = random.Random(5)
    long = "".join(rng.choice("abcdefgh ") for _ in range(3000))
    # Pieces just below, at and above the limit, from and to all kinds of places.
    rows += [(1000, long)] + [(1001 + k, "-" * (k % 61) + long[k * 7:k * 7 + 97 + k % 9] + str(k)) for k in range(150)]
    rows += [(2000, "ab" * 200), (-5, long[500:900]), (3000, long[100:1500] + "Ä" + long[1400:2900])]
    assert found(spark, rows, block_bytes) == plain_repeats(rows, 100)


def test_null_ids_come_first_and_stay_null(spark):
    text = "".join(chr(97 + k * k % 23) + str(k) for k in range(60))
    got = find_repeats(spark.createDataFrame([(1, text), (None, text + "!"), (2, None)], "doc_id bigint, text string")).collect()
    assert {r.doc_id: bytes(r.kept).decode() for r in got} == {None: text + "!", 1: "", 2: ""}


def test_empty_table_and_columns_left_unread(spark):
    assert find_repeats(spark.createDataFrame([], SCHEMA)).count() == 0
    assert find_repeats(spark.createDataFrame(documents(), SCHEMA)).columns == ["doc_id", "kept", "spans"]
