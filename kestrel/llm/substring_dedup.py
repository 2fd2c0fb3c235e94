"""Removing text that occurs earlier in the corpus, to the byte.

All places where a string of ``length`` bytes starts are sorted by that
string, a bucket at a time; of equal ones the first stays.  Most places are
settled before, by a difference cover: a set of offsets modulo PERIOD such
that any two places have some step, below PERIOD, that leads both into the
set.  Strings at the cover's places are ranked first.  A place that meets no
repeated short string on its way into the cover is unique, and one inside a
long string that occurs earlier is a repeat; only the rest is sorted.
"""

from __future__ import annotations

import math
import uuid
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.common import stored
from kestrel.session import new_run_dir
from kestrel.sources.tables import read_table

PERIOD = 57
# Differences of these give every number modulo PERIOD.
COVER = (0, 1, 3, 13, 32, 36, 43, 52)
# Bytes of text that are handled at once, and that a bucket or partition has.
BLOCK_BYTES = 1 << 20
PART_BYTES = 16 << 20
# Stands for a null id while texts are packed.
NO_ID = -(1 << 63)

_BASE = 0x9E3779B97F4A7C15
_TABLE = np.random.default_rng(1).integers(0, 1 << 64, 256, dtype=np.uint64)
_powers = {}


def _power(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64."""
    if len(_powers.get(base, ())) < n:
        out = np.ones(max(n, BLOCK_BYTES + 1), np.uint64)
        done = 1
        while done < len(out):
            more = min(done, len(out) - done)
            out[done:done + more] = out[:more] * np.uint64(pow(base, done, 1 << 64))
            done += more
        _powers[base] = out
    return _powers[base][:n]


class Block:
    """Neighbouring texts, in the order of their ids."""

    def __init__(self, ids: np.ndarray, ends: np.ndarray, data: bytes, length: int):
        self.ids, self.ends, self.length = ids, ends, length
        self.starts = np.concatenate([[0], ends[:-1]])
        self.data = np.frombuffer(data, np.uint8)

    @cached_property
    def sums(self) -> np.ndarray:
        out = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_TABLE[self.data] * _power(_BASE, len(self.data)), out=out[1:])
        return out

    @cached_property
    def text_at(self) -> np.ndarray:
        """The text of every place."""
        return np.repeat(np.arange(len(self.ends), dtype=np.int32), self.ends - self.starts)

    def keys(self, at: np.ndarray, length: int) -> np.ndarray:
        """Hashes of the strings of ``length`` bytes at the places ``at``."""
        key = (self.sums[at + length] - self.sums[at]) * _power(pow(_BASE, -1, 1 << 64), len(self.data) + 1)[at]
        key ^= key >> np.uint64(32)
        return key * np.uint64(0xD6E8FEB86659FD93)

    def spread(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """Which places lie in any of the ranges."""
        n = len(self.data) + 1
        return np.cumsum(np.bincount(start, minlength=n) - np.bincount(stop, minlength=n))[:-1] > 0

    def fitting(self, at: np.ndarray, length: int) -> np.ndarray:
        """Those of ``at`` where ``length`` bytes do not run over their text's end."""
        return at[at + length <= self.ends[self.text_at[at]]]


class Ranking:
    """Strings at some places of a block, each distinct one once, by hash."""

    def __init__(self, block: Block, at: np.ndarray, length: int):
        self.at = at
        keys = block.keys(at, length)
        order = np.argsort(keys)
        keys = keys[order]
        new = np.ones(len(at), bool)
        np.not_equal(keys[1:], keys[:-1], out=new[1:])
        starts = np.flatnonzero(new)
        self.keys, self.counts = keys[starts], np.diff(starts, append=len(at))
        self.first = np.minimum.reduceat(order, starts) if len(at) else order
        self.which = np.empty(len(at), np.int32)
        self.which[order] = np.cumsum(new, dtype=np.int32) - 1
        self.ids = block.ids[block.text_at[at[self.first]]]

    def bounds(self, buckets: int) -> np.ndarray:
        edges = np.arange(1, buckets, dtype=np.uint64) * np.uint64((1 << 64) // buckets)
        return np.concatenate([[0], np.searchsorted(self.keys, edges), [len(self.keys)]])

    def rows(self, block: int, buckets: int, short: bool) -> list[dict]:
        """A row per bucket: the keys (their last 32 bits, if ``short``, which
        may only make unique strings look repeated) and the ids of their texts."""
        cut = self.bounds(buckets)
        keys = self.keys.astype(np.uint32) if short else self.keys
        return [{"bucket": b, "block": block, "keys": keys[x:y].tobytes(), "ids": b"" if short else self.ids[x:y].tobytes()}
                for b, (x, y) in enumerate(zip(cut, cut[1:], strict=False)) if y > x]

    def marks(self, found: list[dict] | None, buckets: int) -> np.ndarray:
        """For each distinct string, what its bucket found."""
        out, cut = np.zeros(len(self.keys), bool), self.bounds(buckets)
        for row in found or ():
            x, y = cut[row["bucket"]], cut[row["bucket"] + 1]
            out[x:y] = np.unpackbits(np.frombuffer(row["marks"], np.uint8), count=y - x)
        return out

    def repeats(self, found: list[dict] | None, buckets: int) -> np.ndarray:
        """The places whose string starts earlier, in this block or another."""
        later = np.arange(len(self.at)) != self.first[self.which]
        return self.at[later | self.marks(found, buckets)[self.which]]


def examine(block: Block, found: list[list[dict] | None], buckets: int) -> Ranking | np.ndarray:
    """The next strings to rank, given what was found of those before; after
    the third ranking, which bytes of the block occur earlier."""
    n, length = len(block.data), block.length
    cover = np.tile(np.isin(np.arange(PERIOD), COVER), max(block.ends - block.starts, default=0) // PERIOD + 1)
    covered = np.concatenate([np.zeros(0, bool), *[cover[:size] for size in block.ends - block.starts]])
    samples = Ranking(block, block.fitting(np.flatnonzero(covered), length - PERIOD + 1), length - PERIOD + 1)
    if not found:
        return samples
    tied = samples.at[(samples.marks(found[0], buckets) | (samples.counts > 1))[samples.which]]
    longer = Ranking(block, block.fitting(tied, length + PERIOD - 1), length + PERIOD - 1)
    if len(found) == 1:
        return longer
    settled = longer.repeats(found[1], buckets)
    settled = block.spread(settled, settled + PERIOD)
    unsure = block.spread(np.maximum(tied - PERIOD + 1, block.starts[block.text_at[tied]]), tied + 1) & ~settled
    rest = Ranking(block, block.fitting(np.flatnonzero(unsure), length), length)
    if len(found) == 2:
        return rest
    repeated = np.concatenate([np.flatnonzero(settled), rest.repeats(found[2], buckets)])
    return block.spread(repeated, repeated + length)


def _pack(batches, block_bytes: int):
    """Rows of texts to rows of blocks."""
    held, size = [], 0

    def block():
        held.sort(key=lambda x: x[0])
        return pa.RecordBatch.from_pylist([{
            "ids": np.array([i for i, _ in held], np.int64).tobytes(), "data": b"".join(t for _, t in held),
            "ends": np.cumsum([len(t) for _, t in held], dtype=np.int64).tobytes()}])

    for batch in batches:
        for key, text in zip(*batch.columns, strict=True):
            text = text.as_py()
            if held and size + len(text) > block_bytes:
                yield block()
                held, size = [], 0
            held.append((key.as_py(), text))
            size += len(text)
    if held:
        yield block()


def _mark(group: pd.DataFrame) -> pd.DataFrame:
    """Sort one bucket.  Marks keys that another block has too, if there are
    no ids, and otherwise those of which an earlier text has one."""
    group = group.sort_values("block")
    with_ids = len(group["ids"].iloc[0]) > 0
    keys = np.frombuffer(b"".join(group["keys"]), np.uint64 if with_ids else np.uint32)
    order = np.lexsort((np.frombuffer(b"".join(group["ids"]), np.int64), keys)) if with_ids else np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    marks = np.zeros(len(keys), bool)
    marks[order[1:]] = same
    if not with_ids:
        marks[order[:-1]] |= same
    ends = np.cumsum(group["keys"].str.len() // keys.itemsize)
    return pd.DataFrame({"block": group["block"], "bucket": group["bucket"],
                         "marks": [np.packbits(part).tobytes() for part in np.split(marks, ends[:-1])]})


def find_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 100,
                 block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """What stays of every text once all is removed that occurs earlier.

    A byte goes if a string of ``length`` bytes (at least 80) covers it that
    also starts earlier: in a text of a smaller id, or before in the same
    text.  Strings do not run over the end of a text, and are judged on the
    texts as given.  Strings are taken as equal by a 64-bit hash.

    Texts are packed into blocks, stored as a table in buckets by block, so
    that what is found can be joined to them without moving them again.  A
    block sends each distinct string once, however often it has it.

    ``id_col`` is an integer.  A null id comes before all others and stays
    null; the least 64-bit integer counts as null.  A null text is empty.  Of
    rows that repeat an id, one comes first.  Other columns are not read.

    Returns ``id_col``, kept (the remaining bytes) and spans (start and
    length of each removed run, in bytes).
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(F.col(id_col).cast("bigint"), F.lit(NO_ID)).alias("id"),
                        F.coalesce(F.col(text_col).cast("binary"), F.lit(b"")).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 1 << max(3, math.ceil(math.log2(max(1, size / PART_BYTES))))
    parts = max(buckets, int(spark.conf.get("spark.sql.shuffle.partitions")))
    name = f"text_blocks_{uuid.uuid4().hex}"
    (texts.mapInArrow(lambda batches: _pack(batches, block_bytes), "ids binary, data binary, ends binary").withColumn("block", F.monotonically_increasing_id())
     .write.bucketBy(parts, "block").option("path", new_run_dir(spark, "text_blocks")).saveAsTable(name))
    blocks = spark.table(name)
    known: list[str] = []

    def opened(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                block = Block(np.frombuffer(row["ids"], np.int64), np.frombuffer(row["ends"], np.int64), row["data"], length)
                yield row["block"], block, examine(block, [row[k] for k in known], buckets)

    def rank(batches):
        for number, _, ranking in opened(batches):
            if rows := ranking.rows(number, buckets, short=not known):
                yield pa.RecordBatch.from_pylist(rows)

    def finish(batches):
        for _, block, gone in opened(batches):
            for k, (a, b) in enumerate(zip(block.starts, block.ends, strict=True)):
                edges = np.flatnonzero(np.diff(gone[a:b], prepend=False, append=False))
                spans = [{"start": int(x), "length": int(y - x)} for x, y in zip(edges[::2], edges[1::2], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block.ids[k]]), pa.array([block.data[a:b][~gone[a:b]].tobytes()]),
                     pa.array([spans], pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())])))],
                    [id_col, "kept", "spans"])

    for step in range(3):
        found = stored(
            blocks.mapInArrow(rank, "bucket bigint, block bigint, keys binary, ids binary")
            .groupBy("bucket").applyInPandas(_mark, "block bigint, bucket bigint, marks binary")
            .groupBy("block").agg(F.collect_list(F.struct("bucket", "marks")).alias(f"_found{step}")), "text_blocks")
        blocks = blocks.join(found, "block", "left")
        known = [*known, f"_found{step}"]
    return (blocks.mapInArrow(finish, f"`{id_col}` bigint, kept binary, spans array<struct<start: bigint, length: bigint>>")
            .withColumn(id_col, F.nullif(F.col(id_col), F.lit(NO_ID))))


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document occurs earlier, and a digest of the rest."""
    removed = F.aggregate("spans", F.lit(0).cast("bigint"), lambda s, x: s + x["length"])
    return (find_repeats(read_table(spark, folder, "documents"))
            .select("doc_id", (F.octet_length("kept") + removed).alias("n_bytes"), removed.alias("n_removed"),
                    F.size("spans").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")))
