"""Finding benchmark items in documents: windows of an item's size are
fingerprinted, looked up by Hamming distance and then compared exactly."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.text import tokens
from kestrel.llm.common import document_key, stored, unused
from kestrel.sources.tables import read_table

BLOCKS = 8  # of 8 bits each
# Rows of a benchmark's shingles up to which they are sent to every task.
BROADCAST_ROWS = 1_000_000


def shingles(text: Column, words: int) -> Column:
    """Hashes of all runs of ``words`` words, in order, repeats included."""
    return F.transform(F.array(tokens(text)), lambda found: F.when(
        F.size(found) >= words, F.transform(F.sequence(F.lit(1), F.size(found) - (words - 1)),
                                            lambda i: F.xxhash64(F.slice(found, i, words))))
        .otherwise(F.array().cast("array<bigint>")))[0]


def simhash(hashes: str) -> Column:
    """Fingerprint of the array column ``hashes``: each bit as in most of them.

    Several bits are counted in one number, each in a lane of 16 bits; arrays
    whose counts could outgrow these get lanes of 32 bits.
    """
    def counted(lane: int) -> str:
        places, most = range(64 // lane), (1 << lane) - 1
        mask = sum(1 << lane * j for j in places)
        sums = ", ".join(f"aggregate({hashes}, 0L, (s, h) -> s + (shiftrightunsigned(h, {k}) & {mask}L))" for k in range(lane))
        bits = " ".join(f"| if(2 * (shiftrightunsigned(x.s, {lane * j}) & {most}L) > size({hashes}), shiftleft(1L, x.k + {lane * j}), 0L)" for j in places)
        return f"aggregate(transform(array({sums}), (s, k) -> struct(s, k)), 0L, (print, x) -> print {bits})"

    return F.expr(f"if(size({hashes}) < 65536, {counted(16)}, {counted(32)})")


def blocks_near(fingerprint: str, distance: int) -> Column:
    """Every (block, value) that a fingerprint within ``distance`` bits may
    share: one of its ``BLOCKS`` bytes differs in no more than an even part
    of the distance."""
    masks = [m for m in range(256) if m.bit_count() <= distance // BLOCKS]
    return F.expr(f"""flatten(transform(sequence(0, {BLOCKS - 1}), b -> transform(array({", ".join(map(str, masks))}),
        m -> b * 256 + ((shiftrightunsigned({fingerprint}, b * 8) & 255) ^ m))))""")


def weighted_similarity(a: str, b: str) -> Column:
    """Shared over all shingles of two arrays, each weighing as often as it occurs."""
    count = "size(filter({0}, y -> y = x))"
    shared = f"""if(size(array_distinct({a})) = size({a}) or size(array_distinct({b})) = size({b}),
        size(array_intersect({a}, {b})),
        aggregate(array_intersect({a}, {b}), 0, (s, x) -> s + least({count.format(a)}, {count.format(b)})))"""
    return F.expr(f"transform(array({shared}), s -> s / (size({a}) + size({b}) - s))[0]")


def find_benchmark_items(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         item_col: str = "item_id", item_text_col: str = "text", words: int = 5,
                         similarity: float = 0.8, distance: int = 15) -> DataFrame:
    """Find the documents that hold an item of a benchmark, or nearly so.

    Words are runs of letters and digits, lower-cased.  A window as long as
    an item is laid wherever a document has one of the item's shingles, so
    that the two line up; any other window shares nothing.  The windows'
    SimHash fingerprints are looked up in blocks among those of all items of
    the window's size, which finds all within ``distance`` bits.  Those whose
    shingles, weighted by how often they occur, are similar to at least
    ``similarity`` are returned.  Of pairs that are just similar enough, 97%
    are within 15 bits, of closer ones nearly all.

    Null and short texts, and items of fewer than ``words`` words, have no
    shingles and match nothing.  Of equal matches of a document and an item
    the first is returned.  Repeated rows of a document or an item count as
    one.  Only the named columns are read.

    Returns ``id_col``, ``item_col``, similarity, first_word (from 0) and
    n_words of the best window of each document and item.
    """
    known = stored(items.select(F.col(item_col), shingles(F.col(item_text_col), words).alias("_item"))
                   .filter(F.size("_item") > 0).withColumn("_item_print", simhash("_item")), "benchmark")
    marks = known.select(F.size("_item").alias("_length"), F.posexplode("_item").alias("_offset", "_shingle")).distinct()
    texts = docs.select(F.col(id_col), document_key(id_col, text_col).alias("_key"), shingles(F.col(text_col), words).alias("_all"))
    if marks.count() <= BROADCAST_ROWS:
        found = texts.select(id_col, "_all", F.posexplode("_all").alias("_at", "_shingle")).join(F.broadcast(marks), "_shingle")
    else:  # the places are found first, so that texts are not shuffled once a word
        places = texts.select("_key", F.posexplode("_all").alias("_at", "_shingle")).join(marks, "_shingle").drop("_shingle").distinct()
        found = texts.join(places, "_key")
    start = F.greatest(F.col("_at") - F.col("_offset"), F.lit(0))
    windows = (found.select(id_col, start.alias("_start"), "_length", F.slice("_all", start + 1, F.col("_length")).alias("_window"))
               .dropDuplicates([id_col, "_start", "_length"]))
    prints = stored(windows.withColumn("_print", simhash("_window")), "benchmark")
    index = known.select(item_col, "_item", "_item_print", F.size("_item").alias("_length"), F.explode(blocks_near("_item_print", distance)).alias("_block"))
    near = (prints.withColumn("_block", F.explode(blocks_near("_print", 0))).join(index, ["_length", "_block"])
            .filter(F.bit_count(F.col("_print").bitwiseXOR(F.col("_item_print"))) <= distance)
            .withColumn("similarity", weighted_similarity("_window", "_item"))
            .filter(F.col("similarity") >= similarity))
    best = F.max(F.struct("similarity", (-F.col("_start")).alias("first"), F.size("_window").alias("n"))).alias("_best")
    return (near.groupBy(id_col, item_col).agg(best)
            .select(id_col, item_col, "_best.similarity", (-F.col("_best.first")).alias("first_word"),
                    (F.col("_best.n") + (words - 1)).alias("n_words")))


def drop_contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the documents that hold an item of the benchmark."""
    own = unused(docs, "_document")
    keyed = docs.withColumn(own, document_key(id_col, text_col))
    found = find_benchmark_items(keyed, items, own, text_col).select(F.col(own).alias("_found")).distinct()
    return keyed.join(found, F.col(own) == F.col("_found"), "left_anti").drop(own)


def document_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return find_benchmark_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
