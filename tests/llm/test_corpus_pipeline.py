"""Stages of the corpus pipeline."""

import random

from made_up_corpus import prose

import corpus_pipeline


def test_texts_without_an_id_or_under_one_id_are_documents_of_their_own(spark, scratch):
    rng = random.Random(2)
    texts = [prose(rng, 120) for _ in range(40)]
    # Made-up ids: four texts have none and four share one; one of each holds a benchmark item.
    ids = [None] * 4 + [7] * 4 + list(range(100, 132))
    docs = spark.createDataFrame([(i, t, "en", "a") for i, t in zip(ids, texts, strict=True)], "doc_id bigint, text string, lang string, source string")
    spark.createDataFrame([(i, 1) for i in range(100, 132)], "doc_id bigint, quality int").write.parquet(f"{scratch}/labels.parquet")
    items = [(k, " ".join(texts[k].split()[20:60])) for k in (0, 4)]
    spark.createDataFrame(items, "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")
    for stage, gone in ((corpus_pipeline.keep_good, set()), (corpus_pipeline.remove_repeats, set()),
                        (corpus_pipeline.keep_distinct, set()), (corpus_pipeline.remove_leaks, {texts[0], texts[4]})):
        got = stage(spark, docs, scratch)
        assert {r.text for r in got.collect()} == set(texts) - gone, stage
    # One source gets all its words once and half of them again.
    got = corpus_pipeline.mix(spark, docs, scratch).collect()
    assert sorted(r.text for r in got) == sorted(texts)
