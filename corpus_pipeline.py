"""A training corpus from raw documents: poor documents, repeated passages,
near duplicates and benchmark items go, then sources are mixed to their
target weights."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.common import document_key, unused
from kestrel.llm.decontamination import drop_contaminated
from kestrel.llm.line_dedup import remove_repeated_chunks
from kestrel.llm.near_duplicates import keep_one_per_group
from kestrel.llm.quality_classifier import held_out, score_quality
from kestrel.llm.source_mixing import mix_sources
from kestrel.session import new_run_dir
from kestrel.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts, by a score of 0.3 or more."""
    labels = read_table(spark, sf_dir, "labels").filter(~held_out("doc_id"))
    own = unused(docs, "_document")
    keyed = docs.withColumn(own, document_key("doc_id", "text"))
    good = score_quality(keyed, labels, key_col=own).filter(F.col("score") >= 0.3).select(F.col(own).alias("_good")).distinct()
    return keyed.join(good, F.col(own) == F.col("_good"), "left_semi").drop(own)


def remove_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without passages that occur earlier."""
    return remove_repeated_chunks(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one_per_group(docs)


def remove_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the mix takes, with their number of copies and words
    taken; columns of these names that the documents have already stay apart."""
    own, mixed = unused(docs, "_document"), unused(docs, "_mixed")
    keyed = docs.withColumn(own, document_key("doc_id", "text"))
    taken = (mix_sources(keyed, own).filter("copies > 0")
             .select(F.col(own).alias(mixed), F.col("copies").alias(unused(docs, "copies")), F.col("taken").alias(unused(docs, "taken")))
             .dropDuplicates([mixed]))
    return keyed.join(taken, F.col(own) == F.col(mixed)).drop(own, mixed)


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", remove_repeats),
    ("near duplicates", keep_distinct),
    ("decontamination", remove_leaks),
    ("source mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each one's result is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    folder = new_run_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        path = posixpath.join(folder, str(i))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
