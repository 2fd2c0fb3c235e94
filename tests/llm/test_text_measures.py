"""Quality rules, quality classifier and token counts."""

import os
import random
import re
from collections import Counter

import pytest
from made_up_corpus import SCHEMA, WORDS, documents

from kestrel.llm.quality_classifier import score_documents, score_quality
from kestrel.llm.quality_rules import quality_rules
from kestrel.llm.token_counts import PieceCounter, count_tokens, read_ranks


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def plain_counts(text):
    words, text = words_of(text), text or ""
    runs = Counter(zip(words, words[1:], words[2:], strict=False))
    inside = {i + k for i, run in enumerate(zip(words, words[1:], words[2:], strict=False)) if runs[run] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if words_of(line)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(inside))


def test_quality_rules_count_as_a_plain_reading_does(spark):
    rows = [*documents(), (900, "a b c a b c d\na b\na b\n\n\n" * 3, "en", "a", 0), (901, "#** x|y <" * 80, "en", "a", 0)]
    got = quality_rules(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows)
    texts = {r[0]: r[1] for r in rows}
    for r in got:
        counts = plain_counts(texts[r.doc_id])
        assert tuple(r[1:6]) == counts
        assert r.base_failed == (counts[0] < 50 or 100 * counts[4] > 50 * counts[0])
        assert not (r.base_failed and r.kept)
    assert quality_rules(spark.createDataFrame([], SCHEMA)).count() == 0


def test_quality_rules_tell_usual_text_from_symbols(spark):
    rng = random.Random(3)
    usual = ["the", "of", "and", "to", "in", *WORDS]
    texts = [" ".join(rng.choice(usual) for _ in range(120)) for _ in range(30)]
    odd = [" ".join(f"{w.upper()}$$$" for w in t.split()) for t in texts[:4]]
    rows = [(i, t, "en", "a", 0) for i, t in enumerate(texts + odd)]
    got = {r.doc_id: r.kept for r in quality_rules(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert [i for i, kept in got.items() if not kept] == [30, 31, 32, 33]


def test_quality_rules_reject_long_lists_of_rare_words(spark):
    """Made-up texts with ordinary letters and punctuation; some lack all common words."""
    rng = random.Random(5)

    def text(words, n):
        return " ".join(w.capitalize() if i % 12 == 0 else w + "." * (i % 12 == 11) for i, w in enumerate(rng.choice(words) for _ in range(n)))

    usual = ["the", "of", "and", "to", "in"] * 4 + WORDS
    rows = [(i, text(usual, 400), "en", "a", 0) for i in range(30)] + [(100, text(WORDS, 400), "en", "a", 0), (101, text(WORDS, 100), "en", "a", 0)]
    got = {r.doc_id: r.kept for r in quality_rules(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert [i for i, kept in got.items() if not kept] == [100]


def test_classifier_ranks_held_out_documents(spark, sf01):
    scores = {r.doc_id: r for r in score_documents(spark, sf01).collect()}
    labels = {r.doc_id: r.quality for r in spark.read.parquet(os.path.join(sf01, "labels.parquet")).collect()}
    held = [(scores[i], y) for i, y in labels.items() if scores[i].held_out]
    assert len(held) > 50 and len(scores) == spark.read.parquet(os.path.join(sf01, "documents.parquet")).count()
    assert sum((r.predicted == y) for r, y in held) >= 0.95 * len(held)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in scores.values())


def test_classifier_handles_odd_rows_and_missing_labels(spark):
    docs = spark.createDataFrame(documents(), SCHEMA)
    labels = spark.createDataFrame([(i, i % 2) for i in range(30)] + [(31, None), (None, 1), (5, 1)], "doc_id bigint, quality int")
    got = score_quality(docs, labels).collect()
    assert len(got) == len(documents()) and {r.score for r in got if r.doc_id in (40, 41, 42)} == {0.0}
    assert {r.score for r in score_quality(docs, labels.limit(0)).collect()} == {0.0}
    assert score_quality(docs.limit(0), labels).count() == 0


def greedy(word, pieces):
    """Longest match, piece by piece."""
    n = 0
    while word:
        cut = next((k for k in range(len(word), 0, -1) if word[:k] in pieces), None)
        if cut is None:
            return 1
        word, n = word[cut:], n + 1
    return n


def test_automaton_counts_as_greedy_matching_does():
    rng = random.Random(11)
    for _ in range(60):
        pieces = {"".join(rng.choice("abc") for _ in range(rng.randint(1, 6))).encode() for _ in range(rng.randint(1, 14))}
        counter = PieceCounter(pieces)
        for _ in range(60):
            word = "".join(rng.choice("abc") for _ in range(rng.randint(0, 15))).encode()
            assert counter.count(word) == greedy(word, pieces), (word, pieces)


def test_tokens_of_odd_documents(spark):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("no vocabulary files here")
    pieces = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    known = set(pieces)
    got = count_tokens(spark.createDataFrame(documents(), SCHEMA), pieces).collect()
    texts = {r[0]: r[1] for r in documents()}
    assert len(got) == len(documents())
    for r in got:
        words = words_of(texts[r.doc_id])
        assert (r.n_words, r.n_tokens) == (len(words), sum(greedy(b" " + w.encode(), known) for w in words))


