"""Mixing sources to target weights: how many copies of each document a
training mix takes, so that every source comes out at its target size."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.llm.common import stored
from kestrel.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
MOST_COPIES = 2
# Documents rounded together by one task at a time.
GROUP = 512


def source_targets(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5) -> DataFrame:
    """The words to take from each source.

    ``sizes`` has a row per source: source and source_size.  In the order of
    their names, null last, sources weigh ``weights``, repeating, and share
    ``share`` times all words by weight.  A target above twice its source's
    size stops there, and the others share the excess by weight: targets are
    ``least(2 * source_size, level * weight)`` with one common level.  The
    windows run over one row per source.
    """
    cap = F.col("source_size") * float(MOST_COPIES)
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_ratio = Window.orderBy("_ratio", F.col("source").asc_nulls_last())
    upto = by_ratio.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy()
    wanted = share * F.sum("source_size").over(whole)
    full = F.col("_caps") + F.col("_ratio") * (F.col("_weights") - F.col("_upto")) <= F.col("_wanted")
    return (sizes
            .withColumn("_weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                                ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int")))
            .withColumn("_ratio", cap / F.col("_weight"))
            .withColumn("_caps", F.sum(cap).over(upto)).withColumn("_upto", F.sum("_weight").over(upto))
            .withColumn("_weights", F.sum("_weight").over(whole)).withColumn("_wanted", wanted)
            .withColumn("_full", full)
            .withColumn("_rest", F.col("_wanted") - F.sum(F.when(F.col("_full"), cap).otherwise(0.0)).over(whole))
            .withColumn("_open", F.sum(F.when(F.col("_full"), 0.0).otherwise(F.col("_weight"))).over(whole))
            .select("source", "source_size",
                    F.when(F.col("_full"), cap)
                    .otherwise(F.least(cap, F.col("_rest") * F.col("_weight") / F.col("_open"))).alias("target")))


_DOC = "struct<key: bigint, row: bigint, size: double, part: double>"
_DONE = "array<struct<key: bigint, row: bigint, size: double, copies: int>>"


def _doc(of: Column, part: Column) -> Column:
    return F.struct(of["key"], of["row"], of["size"], part).cast(_DOC)


def _decided(doc: Column, copies: int) -> Column:
    return F.array(F.struct(doc["key"], doc["row"], doc["size"], F.lit(copies))).cast(_DONE)


def _pair(state: Column, new: Column) -> Column:
    """Pivotal step: the document held in ``state`` and the ``new`` one trade
    expected words until one of them is in or out for certain.  Which way is
    drawn so that both keep their probabilities; the other stays held."""
    old = state["held"]
    words = old["size"] * old["part"] + new["size"] * new["part"]
    # Old takes all it can, or new does.
    most_old = F.least(F.lit(1.0), words / old["size"])
    least_old = F.greatest(F.lit(0.0), (words - new["size"]) / old["size"])
    draw = F.pmod(F.xxhash64(old["key"], new["key"]), F.lit(1 << 52)) / float(1 << 52)
    to_old = draw * (most_old - least_old) < old["part"] - least_old

    def outcome(held, done):
        return F.struct(held.alias("held"), F.concat(state["done"], done).alias("done"))

    return (F.when(old.isNull(), outcome(new, F.array().cast(_DONE)))
            .when(to_old & (words >= old["size"]), outcome(_doc(new, (words - old["size"]) / new["size"]), _decided(old, 1)))
            .when(to_old, outcome(_doc(old, words / old["size"]), _decided(new, 0)))
            .when(words >= new["size"], outcome(_doc(old, (words - new["size"]) / old["size"]), _decided(new, 1)))
            .otherwise(outcome(_doc(new, words / new["size"]), _decided(old, 0))))


def _round(docs: DataFrame, by: Sequence[str], order: Column) -> DataFrame:
    """Round each group of ``docs`` to whole copies but for one held document."""
    start = F.struct(F.lit(None).cast(_DOC).alias("held"), F.array().cast(_DONE).alias("done"))
    listed = F.sort_array(F.collect_list(F.struct(order.alias("order"), F.col("doc"))))
    return (docs.groupBy(*by).agg(F.transform(listed, lambda x: x["doc"]).alias("_docs"))
            .select(*by, F.aggregate("_docs", start, _pair).alias("_out")).select(*by, "_out.held", "_out.done"))


def _settle(held: Column, done: Column) -> Column:
    """Give the last held document the nearer whole number, then flip
    documents, largest first, where that brings the source nearer its target."""
    last = F.when(held["part"] >= 0.5, 1).otherwise(0)
    whole = F.when(held.isNull(), done).otherwise(
        F.concat(done, F.array(F.struct(held["key"], held["row"], held["size"], last)).cast(_DONE)))
    short = F.coalesce(held["size"] * (held["part"] - last), F.lit(0.0))  # words missing, or over if negative

    def step(state, doc):
        gain = F.when(doc["copies"] == 0, doc["size"]).otherwise(-doc["size"])
        flip = F.abs(state["short"] - gain) < F.abs(state["short"])
        copies = F.when(flip, 1 - doc["copies"]).otherwise(doc["copies"])
        return F.struct((state["short"] - F.when(flip, gain).otherwise(0.0)).alias("short"),
                        F.concat(state["done"], F.array(F.struct(doc["key"], doc["row"], doc["size"], copies)).cast(_DONE)).alias("done"))

    largest_first = F.array_sort(whole, lambda a, b: F.when(a["size"] > b["size"], -1).when(a["size"] < b["size"], 1)
                                 .when(a["key"] < b["key"], -1).when(a["key"] > b["key"], 1).otherwise(0))
    return F.aggregate(largest_first, F.struct(short.alias("short"), F.array().cast(_DONE).alias("done")), step)["done"]


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: Sequence[float] = (5, 2, 1), share: float = 1.5) -> DataFrame:
    """Choose 0, 1 or 2 copies of every document so that each source meets its
    target (see ``source_targets``).

    A document's expected copies are its source's target over its size.  The
    whole part is taken; the fractions are rounded by pairs (``_pair``),
    which leaves a source's expected words as they are.  Groups of documents
    are rounded side by side, each leaves one undecided, and those form the
    groups of the next level, until one group per source is left.  That one
    also holds up to about ``GROUP`` documents kept aside, so that the last
    fraction can be made up from small documents.

    Draws are hashes of ids and texts, so reruns agree.  A null or empty text has size
    0 and is not taken.  Null is a source of its own.  Repeated rows are
    separate documents.  An empty table gives an empty result.  Only the id,
    text and source columns are read.

    Returns ``id_col``, source, size, source_size, target, copies and taken.
    """
    sized = stored(docs.select(F.col(id_col), F.col(source_col).alias("source"),
                               F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"),
                               F.xxhash64(F.col(id_col), F.col(text_col), F.lit(share)).alias("_key"))
                   .withColumn("_row", F.monotonically_increasing_id()), "mix_sources")
    # Rows with equal ids and texts are told apart by row, so that they are dealt out over all groups.
    equal = stored(sized.groupBy(F.col("_key").alias("_equal")).agg(F.count("*").alias("_times")).filter("_times > 1"), "mix_sources")
    sized = (sized.join(equal, F.col("_key") == F.col("_equal"), "left")
             .withColumn("_key", F.when(F.col("_equal").isNull(), F.col("_key")).otherwise(F.xxhash64("_key", "_row"))).drop("_equal", "_times"))
    per_source = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("_n"))
    targets = (source_targets(per_source.drop("_n"), weights, share).withColumnRenamed("source", "_source")
               .join(per_source.select(F.col("source").alias("_of"), "_n"), F.col("_source").eqNullSafe(F.col("_of"))).drop("_of"))
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    planned = stored(sized.join(targets, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
                     .withColumn("_whole", F.when(F.col("size") > 0, F.floor(expected)).otherwise(0).cast("int"))
                     .withColumn("_part", F.when(F.col("size") > 0, expected - F.floor(expected)).otherwise(0.0)), "mix_sources")

    doc = F.struct(F.col("_key"), F.col("_row"), F.col("size").cast("double"), F.col("_part")).cast(_DOC)
    open_docs = planned.filter("_part > 0").select("source", "_n", doc.alias("doc"))
    aside = F.pmod(F.col("doc.key"), F.col("_n")) < GROUP
    last, rest = open_docs.filter(aside), open_docs.filter(~aside)
    n = per_source.agg(F.max("_n")).first()[0] or 0
    decided = []
    while n > GROUP:
        groups = F.ceil(F.col("_n") / GROUP)
        level = stored(_round(rest.withColumn("_group", F.pmod(F.xxhash64("doc.key", F.lit(n)), groups)),
                              ["source", "_n", "_group"], F.col("doc.key")), "mix_sources")
        decided.append(level.select(F.explode("done").alias("_d")))
        rest = level.filter(F.col("held").isNotNull()).select("source", F.ceil(F.col("_n") / GROUP).alias("_n"), F.col("held").alias("doc"))
        n = math.ceil(n / GROUP)
    final = _round(last.select("source", "doc").unionByName(rest.select("source", "doc")), ["source"], -F.col("doc.size"))
    decided.append(final.select(F.explode(_settle(F.col("held"), F.col("done"))).alias("_d")))
    extra = decided[0]
    for more in decided[1:]:
        extra = extra.unionByName(more)
    copies = F.col("_whole") + F.coalesce(F.col("_d.copies"), F.lit(0))
    return (planned.join(extra, F.col("_row") == F.col("_d.row"), "left")
            .select(F.col(id_col), "source", "size", "source_size", "target", copies.alias("copies"),
                    (copies * F.col("size")).alias("taken")))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Copies of every document in a mix of all sources."""
    return mix_sources(read_table(spark, folder, "documents")).drop("source")
