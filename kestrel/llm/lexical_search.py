"""Ranked search for words over all documents.

An index of bit-sliced Bloom signatures says which documents may hold a term.
That bounds every document's score from above, and only documents whose bound
reaches the best scores known are read and scored exactly.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from kestrel.llm.common import stored, text_chunks
from kestrel.operators.ranking import top_k_per_group
from kestrel.sources.tables import read_table

# Terms are runs of ASCII letters and digits and of everything beyond ASCII.
# In UTF-8 that is a matter of single bytes; only A-Z are lower-cased.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))

# Occurrences from which a term is entered once more, so that a signature also
# bounds how often a document holds it.
LEVELS = (1, 2, 3, 4, 6, 8, 12, 16, 32, 64)
HASHES = 4
BITS = 12  # of a signature for each entry, at least
BLOCK_DOCS = 1024
QUERY_BYTES = 1 << 18  # text of the items that are searched for at once
INDEX = "width int, keys array<bigint>, sizes array<bigint>, slices binary, terms array<binary>, counts array<bigint>"


def text_terms(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(FOLD).split()


class TermHashes(dict):
    """64-bit hashes of terms, each computed when first asked for."""

    def __missing__(self, term: bytes) -> int:
        self[term] = value = xxhash.xxh64_intdigest(term)
        return value


def bit_places(hashes: np.ndarray, level: int, width: np.ndarray | int) -> Iterator[np.ndarray]:
    """Where a signature of ``width`` bits (a power of two) has a term's bits."""
    mixed = (hashes ^ np.uint64(level * 0x9E3779B97F4A7C15 & (1 << 64) - 1)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(29)
    first, step = (mixed & np.uint64(0xFFFFFFFF)).astype(np.int64), (mixed >> np.uint64(32)).astype(np.int64) | 1
    for i in range(HASHES):
        yield (first + i * step) & (width - 1)


def signature_blocks(texts: list[bytes | None], keys: np.ndarray, hashes: TermHashes) -> Iterator[dict]:
    """Index rows for some documents: blocks of signatures of equal width, and
    one row with the number of documents that hold each term.

    A block's ``slices`` hold, for every place of a signature, that bit of all
    of its documents.
    """
    held, sizes, found, times = Counter(), [], [], []
    distinct = np.zeros(len(texts), dtype=np.int64)
    for i, text in enumerate(texts):
        terms = text_terms(text)
        counts = Counter(terms)
        sizes.append(len(terms))
        distinct[i] = len(counts)
        held.update(counts.keys())
        found.extend(map(hashes.__getitem__, counts))
        times.extend(counts.values())
    if not found:
        return
    yield {"terms": list(held), "counts": list(held.values())}
    owner, times, found = np.repeat(np.arange(len(texts)), distinct), np.array(times), np.array(found, dtype=np.uint64)
    entries = sum(np.bincount(owner[times >= least], minlength=len(texts)) for least in LEVELS)
    width = np.where(entries > 0, 1 << np.ceil(np.log2(np.maximum(entries * BITS, 64))).astype(np.int64), 0)
    sizes, column = np.array(sizes), np.zeros(len(texts), dtype=np.int64)
    for w in np.unique(width[width > 0]):
        alike = np.flatnonzero(width == w)
        for start in range(0, len(alike), BLOCK_DOCS):
            block = alike[start:start + BLOCK_DOCS]
            column[:] = -1
            column[block] = np.arange(len(block))
            mine = column[owner] >= 0
            bits = np.zeros((w, len(block)), dtype=bool)
            for level, least in enumerate(LEVELS):
                often = mine & (times >= least)
                for places in bit_places(found[often], level, w):
                    bits[places, column[owner[often]]] = True
            yield {"width": int(w), "keys": keys[block].tolist(), "sizes": sizes[block].tolist(), "slices": np.packbits(bits, axis=1).tobytes()}


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Signatures of all documents with a term, for any number of searches.

    Documents are known by a hash of id and text.  The index takes about a
    third of the space of the texts.
    """
    schema = pa.schema([("width", pa.int32()), ("keys", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())), ("slices", pa.binary()),
                        ("terms", pa.list_(pa.binary())), ("counts", pa.list_(pa.int64()))])

    def run(batches):
        hashes = TermHashes()
        for batch in batches:
            keys = batch["key"].to_numpy()
            for start, texts in text_chunks(batch["text"]):
                for row in signature_blocks(texts, keys[start:start + len(texts)], hashes):
                    yield pa.RecordBatch.from_pylist([row], schema)
                if len(hashes) > 1_000_000:
                    hashes.clear()

    return stored(docs.select(F.xxhash64(id_col, text_col).alias("key"), F.col(text_col).cast("binary").alias("text"))
                  .mapInArrow(run, INDEX), "lexical_search")


@dataclass
class Query:
    """Items to search for, with their terms' weights and the documents' mean size."""

    ids: list
    items: list[np.ndarray]  # of each item, its terms' places in ``terms``
    terms: list[bytes]
    weights: np.ndarray
    n_docs: int
    n_terms: int

    def __post_init__(self) -> None:
        self.places = {t: i for i, t in enumerate(self.terms)}

    def gain(self, times, size):
        """What a term adds for each unit of weight, when a document of
        ``size`` terms holds it ``times`` times; grows with ``times``."""
        length = 50 + 50 * size * self.n_docs // self.n_terms
        return 1_000_000_000 * times // (1000 * times + 20 * length)

    def bounds(self, width: int, sizes: np.ndarray, slices: bytes) -> np.ndarray:
        """The highest score that each document of a block can have for each item."""
        hashes = np.array([xxhash.xxh64_intdigest(t) for t in self.terms], dtype=np.uint64)
        bits = np.frombuffer(slices, dtype=np.uint8).reshape(width, -1)
        most = np.zeros((len(self.terms), len(sizes)), dtype=np.int64)
        alive, held = np.arange(len(self.terms)), np.full((len(self.terms), bits.shape[1]), 255, dtype=np.uint8)
        for level, most_times in enumerate([*(n - 1 for n in LEVELS[1:]), None]):
            for places in bit_places(hashes[alive], level, width):
                held &= bits[places]
            some = held.any(axis=1)
            alive, held = alive[some], held[some]
            if not len(alive):
                break
            term, doc = np.nonzero(np.unpackbits(held, axis=1, count=len(sizes)))
            most[alive[term], doc] = sizes[doc] if most_times is None else np.minimum(most_times, sizes[doc])
        term, doc = np.nonzero(most)
        most[term, doc] = self.weights[term] * self.gain(most[term, doc], sizes[doc])
        return np.stack([most[item].sum(axis=0) for item in self.items])

    def scores(self, text: bytes, items: list[int]) -> list[int]:
        """Exact scores of one document for some items."""
        terms = text_terms(text)
        counts, gains = Counter(terms), np.zeros(len(self.terms), dtype=np.int64)
        for term in counts.keys() & self.places.keys():
            place = self.places[term]
            gains[place] = int(self.weights[place]) * self.gain(counts[term], len(terms))
        return [int(gains[self.items[i]].sum()) for i in items]


def _blocks(batches):
    for batch in batches:
        for row in range(batch.num_rows):
            yield (batch["width"][row].as_py(), batch["keys"][row].values.to_numpy(), batch["sizes"][row].values.to_numpy(), batch["slices"][row].as_py())


def _candidates(index: DataFrame, query: Query, k: int, least: np.ndarray | None) -> DataFrame:
    """Documents to be scored, as item (its number) and key: of each task the
    ``k`` with the highest bounds, or all whose bound is ``least`` or more."""
    n_items = len(query.items)

    def highest(batches):
        top = np.zeros((n_items, k), dtype=np.int64)
        whose = np.zeros((n_items, k), dtype=np.int64)
        for width, keys, sizes, slices in _blocks(batches):
            bounds = np.concatenate([top, query.bounds(width, sizes, slices)], axis=1)
            best = np.argpartition(-bounds, k - 1, axis=1)[:, :k]
            whose = np.take_along_axis(np.concatenate([whose, np.broadcast_to(keys, (n_items, len(keys)))], axis=1), best, axis=1)
            top = np.take_along_axis(bounds, best, axis=1)
        item, at = np.nonzero(top)
        yield pa.RecordBatch.from_arrays([pa.array(item.astype(np.int32)), pa.array(whose[item, at]), pa.array(top[item, at])], names=["item", "key", "bound"])

    def reaching(batches):
        for width, keys, sizes, slices in _blocks(batches):
            bounds = query.bounds(width, sizes, slices)
            item, doc = np.nonzero(bounds >= least[:, None])
            yield pa.RecordBatch.from_arrays([pa.array(item.astype(np.int32)), pa.array(keys[doc]), pa.array(bounds[item, doc])], names=["item", "key", "bound"])

    blocks = index.filter("width is not null").select("width", "keys", "sizes", "slices")
    found = blocks.mapInArrow(highest if least is None else reaching, "item int, key bigint, bound bigint")
    return top_k_per_group(found, ["item"], [F.desc("bound"), F.col("key")], k) if least is None else found


def _scored(docs: DataFrame, wanted: DataFrame, query: Query, k: int, id_col: str, text_col: str) -> DataFrame:
    """The ``k`` best documents of each item among those wanted, by exact scores."""
    id_type = docs.schema[id_col].dataType
    arrow_type = to_arrow_type(id_type)
    # Stored, so that its size decides whether it is sent to all tasks.
    asked = stored(wanted.groupBy("key").agg(F.collect_set("item").alias("items")), "lexical_search")

    def run(batches):
        for batch in batches:
            asked_items = batch["items"].to_pylist()
            for start, texts in text_chunks(batch["text"]):
                items, places, scores = [], [], []
                for i, text in enumerate(texts, start):
                    items += asked_items[i]
                    places += [i] * len(asked_items[i])
                    scores += query.scores(text, asked_items[i])
                yield pa.RecordBatch.from_arrays([pa.array(items, pa.int32()), batch["id"].take(pa.array(places, pa.int64())).cast(arrow_type),
                                                  pa.array(scores, pa.int64())], names=["item", "id", "score"])

    texts = docs.select(F.xxhash64(id_col, text_col).alias("key"), F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    found = (texts.join(asked, "key").select("id", "text", "items")
             .mapInArrow(run, f"item int, id {id_type.simpleString()}, score bigint").filter("score > 0"))
    return top_k_per_group(found, ["item"], [F.desc("score"), F.col("id").asc_nulls_last()], k)


def _queries(index: DataFrame, items: DataFrame, item_col: str, item_text_col: str) -> Iterator[Query]:
    """The items in blocks of about ``QUERY_BYTES`` of text, with their weights."""
    spark = index.sparkSession
    n_docs, n_terms = index.select(F.explode("sizes").alias("n")).agg(F.count("n"), F.sum("n")).first()
    size = items.agg(F.sum(F.octet_length(item_text_col))).first()[0]
    if not n_docs or not size:
        return
    blocks = -(-size // QUERY_BYTES)
    known = index.filter("terms is not null").select(F.explode(F.arrays_zip("terms", "counts")).alias("t")).select("t.terms", "t.counts")
    for block in range(blocks):
        rows = (items.filter(F.pmod(F.xxhash64(item_col), F.lit(blocks)) == block)
                .select(F.col(item_col).alias("id"), F.col(item_text_col).cast("binary").alias("text")).collect())
        terms_of = {}
        for row in rows:
            terms_of.setdefault(row["id"], set()).update(text_terms(row["text"]))
        asked = spark.createDataFrame([(t,) for t in set().union(*terms_of.values())], "terms binary")
        found = {bytes(r["terms"]): r["n"] for r in known.join(asked, "terms").groupBy("terms").agg(F.sum("counts").alias("n")).collect()}
        places = {t: i for i, t in enumerate(sorted(found))}
        items_of = {i: np.array(sorted(places[t] for t in terms if t in places), dtype=np.int64) for i, terms in terms_of.items()}
        items_of = {i: terms for i, terms in items_of.items() if len(terms)}
        if items_of:
            weights = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * found[t] + 1))) for t in places]
            yield Query(list(items_of), list(items_of.values()), list(places), np.array(weights), n_docs, n_terms)


def search(docs: DataFrame, items: DataFrame, k: int = 50, id_col: str = "doc_id", text_col: str = "text",
           item_col: str = "item_id", item_text_col: str = "text", index: DataFrame | None = None) -> DataFrame:
    """The ``k`` best documents for each item, by the terms they share.

    A term's weight is ``floor(1000 * ln((2N + 2) / (2df + 1)))`` for N
    documents with terms, df of them with this one; see ``Query.gain`` for
    what an occurrence adds to the score.  First, the documents with the
    highest bounds are scored.  The last of the ``k`` best scores among them
    then excludes all documents with a lower bound; the others are scored.

    Only scores above 0 count; equal ones rank by id, nulls last.  Null and
    empty texts match nothing.  Repeated documents are ranked side by side,
    repeated items as one item with all of their terms.  Empty tables give an
    empty result.  Only the named columns are read.  ``index`` is what
    ``build_index`` returned for these documents; it is built if missing.

    Returns ``item_col``, rank (from 1), ``id_col`` and score.
    """
    spark, item_type, id_type = docs.sparkSession, items.schema[item_col].dataType, docs.schema[id_col].dataType
    names = ["item_id", "rank", "doc_id", "score"]
    found = spark.createDataFrame([], f"item_id {item_type.simpleString()}, rank int, doc_id {id_type.simpleString()}, score bigint")
    index = build_index(docs, id_col, text_col) if index is None else index
    for query in _queries(index, items, item_col, item_text_col):
        first = _scored(docs, _candidates(index, query, k, None), query, k, id_col, text_col)
        least = np.ones(len(query.items), dtype=np.int64)
        for row in first.filter(F.col("rank") == k).select("item", "score").collect():
            least[row["item"]] = row["score"]
        best = _scored(docs, _candidates(index, query, k, least), query, k, id_col, text_col)
        ids = spark.createDataFrame(list(enumerate(query.ids)), f"item int, item_id {item_type.simpleString()}")
        found = found.unionByName(best.join(F.broadcast(ids), "item").withColumnRenamed("id", "doc_id").select(*names))
    return found.select(F.col("item_id").alias(item_col), "rank", F.col("doc_id").alias(id_col), "score")


def benchmark_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents closest in words to each benchmark item."""
    return search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
