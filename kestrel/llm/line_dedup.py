"""Removing passages of lines that occur more than once in a corpus."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.common import document_key, stored, text_chunks, unused
from kestrel.sources.tables import read_table

_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def line_cuts(text: bytes, borders: np.ndarray | None = None) -> np.ndarray:
    """Where lines start, and the text's length; lines have their ends with them.

    A line ends after its line feeds.  A paragraph written as one long line is
    broken at its sentences, so that a passage inside it has several lines, too.

    Where ``text`` holds several texts in a row, ``borders`` gives where they
    start and end, and no line reaches from one into the next.
    """
    data = np.frombuffer(text, np.uint8)
    border, cut = np.zeros(len(data) + 1, bool), np.zeros(len(data) + 1, bool)
    border[[0, -1]] = True
    if borders is not None:
        border[borders] = True
    feed = data == ord("\n")
    cut[1:] = feed
    cut[1:-1] &= ~feed[1:]
    stop = np.flatnonzero((data[:-1] == ord(".")) | (data[:-1] == ord("!")) | (data[:-1] == ord("?")))
    cut[stop[(data[stop + 1] == ord(" ")) & ~border[stop + 1]] + 2] = True
    one, two, three = "\u3002".encode()
    stop = np.flatnonzero(data[2:] == three)
    cut[stop[(data[stop] == one) & (data[stop + 1] == two) & ~border[stop + 1] & ~border[stop + 2]] + 3] = True
    return np.flatnonzero(cut | border)


def chunk_bounds(text: bytes, cuts: np.ndarray, least_words: int, owners: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """First line of each chunk and the line after its last.

    From every line on, and up to every line, the shortest run of lines with
    ``least_words`` words is a chunk.  So any passage of whole lines with as
    many words is covered by the chunks inside it, whatever stands around it.

    Where ``text`` holds several texts in a row, ``owners`` gives the number
    of each line's text, and no chunk reaches from one into the next.
    """
    if len(cuts) < 2:
        return np.zeros(0, int), np.zeros(0, int)
    gap = _SPACE[np.frombuffer(text, np.uint8)]
    begins = ~gap
    begins[1:] &= gap[:-1]
    begins[cuts[:-1]] = ~gap[cuts[:-1]]
    words = np.append(0, np.cumsum(np.add.reduceat(begins, cuts[:-1], dtype=np.int64)))
    n = len(words)
    end = np.searchsorted(words, words[:-1] + least_words)
    start = np.searchsorted(words, words[1:] - least_words, "right") - 1
    from_line, to_line = np.flatnonzero(end < n), np.flatnonzero(start >= 0)
    if owners is not None:
        from_line = from_line[owners[end[from_line] - 1] == owners[from_line]]
        to_line = to_line[owners[start[to_line]] == owners[to_line]]
    both = np.concatenate([from_line * n + end[from_line], start[to_line] * n + to_line + 1])
    return np.divmod(np.unique(both), n)


def chunk_hashes(text: bytes, cuts: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each chunk, as a column, made of those of its lines
    without white space at their ends."""
    places = cuts.tolist()
    lines = np.frombuffer(b"".join([xxhash.xxh3_64_digest(text[a:b].rstrip()) for a, b in pairwise(places)]),
                          np.uint64).reshape(-1, 1)
    # A polynomial of the lines' hashes modulo 2^64: sums up to each line, shifted back to the chunk's start.
    sums = np.zeros((len(cuts), 1), np.uint64)
    np.cumsum(lines * _powers(_BASE, len(lines)), axis=0, out=sums[1:])
    return (sums[end] - sums[start]) * _powers(_INVERSE, len(cuts))[start]


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full((n, 1), base, np.uint64)
    powers[:1] = 1
    return np.cumprod(powers, axis=0, dtype=np.uint64)


def plain_chunks(text: bytes, start: np.ndarray, end: np.ndarray) -> list[bytes]:
    """The bytes of each chunk, its lines without white space at their ends."""
    lines = [text[a:b].rstrip() for a, b in pairwise(line_cuts(text).tolist())]
    places = np.cumsum([0, *[len(line) + 1 for line in lines]])
    plain = b"\n".join(lines)
    return [plain[a:b] for a, b in zip(places[start].tolist(), (places[end] - 1).tolist(), strict=True)]


def _chunks(texts: DataFrame, least_words: int) -> DataFrame:
    """One row per chunk of the texts: _key, its first line, its number of lines, and its hash."""
    def run(batches):
        for batch in batches:
            # Short texts are measured together, as one array operation costs more than
            # their lines, but no more than a processor's cache holds.
            for first, part in text_chunks(batch.column(1), 1 << 20):
                data = b"".join([text or b"" for text in part])
                borders = np.cumsum([0, *[len(text or b"") for text in part]])
                cuts = line_cuts(data, borders)
                owners = np.searchsorted(borders[1:], cuts[:-1], "right")
                start, end = chunk_bounds(data, cuts, least_words, owners)
                if len(start):
                    hashes, own = chunk_hashes(data, cuts, start, end)[:, 0], owners[start]
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(own + first)), pa.array((start - np.searchsorted(cuts, borders[own])).astype(np.int32)),
                         pa.array((end - start).astype(np.int32)), pa.array(hashes.view(np.int64))],
                        ["_key", "line", "lines", "hash"])

    return texts.mapInArrow(run, f"_key {texts.schema['_key'].dataType.simpleString()}, line int, lines int, hash bigint")


def _read_chunks(texts: DataFrame) -> DataFrame:
    """The chunks listed in _same, one per row, with their bytes."""
    def run(batches):
        for batch in batches:
            keys, texts, same = batch.columns
            ends = np.cumsum([0, *same.value_lengths().to_pylist()])
            listed = same.flatten()
            start = listed.field("line").to_numpy()
            end = start + listed.field("lines").to_numpy()
            for first, part in text_chunks(texts):
                found = []
                for text, a, b in zip(part, ends[first:], ends[first + 1:], strict=False):
                    found += plain_chunks(text, start[a:b], end[a:b])
                own = listed.slice(ends[first], len(found))
                owners = np.repeat(np.arange(first, first + len(part)), np.diff(ends[first:first + len(part) + 1]))
                yield pa.RecordBatch.from_arrays(
                    [keys.take(pa.array(owners)), *[own.field(name) for name in ("line", "lines", "hash")], pa.array(found, pa.binary())],
                    ["_key", "line", "lines", "hash", "chunk"])

    return (texts.select("_key", "_text", "_same")
            .mapInArrow(run, f"_key {texts.schema['_key'].dataType.simpleString()}, line int, lines int, hash bigint, chunk binary"))


def _stored(df: DataFrame) -> DataFrame:
    """``df`` written and read back.  What was shuffled for it leaves the disk
    at once, as texts are shuffled more than once."""
    conf, setting = df.sparkSession.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = conf.get(setting, "false")
    conf.set(setting, "true")
    try:
        return stored(df, "line_dedup")
    finally:
        conf.set(setting, before)


def remove_repeated_chunks(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_words: int = 20) -> DataFrame:
    """``docs`` with repeated passages taken out of ``text_col``.

    A passage is a run of whole lines with ``least_words`` words or more;
    sentences of a longer line count as lines.  Each that occurs more than
    once stays in its first place (least id, then place in the text) and
    goes from all others, so each line that goes has an equal one earlier.
    Lines are equal if they are so without white space at their ends.
    Hashes find the passages that may be equal, and their bytes decide.
    Shorter passages and the order of what stays are left alone.

    All rows and columns stay; a text of which nothing is left is empty.  A
    null text stays null.  Rows that repeat an id and text are one document
    and keep the same; other columns are not looked at.
    """
    key = document_key(id_col, text_col)
    texts = docs.select(key.alias("_key"), F.col(text_col).cast("binary").alias("_text"))
    hashed = _stored(_chunks(texts, least_words))
    at = F.struct("_key", "line", "lines")
    first = _stored(hashed.groupBy("hash").agg(F.min(at).alias("_first"), F.count("*").alias("_n"))
                    .filter("_n > 1").drop("_n"))
    listed = F.collect_set(F.struct("line", "lines", "hash", "stays")).alias("_same")
    same = _stored(hashed.join(first, "hash").withColumn("stays", at == F.col("_first")).groupBy("_key").agg(listed))

    clashes = _stored(_read_chunks(texts.join(same, "_key")).select("hash", "chunk").distinct()
                      .groupBy("hash").count().filter("count > 1").select("hash"))
    if not clashes.isEmpty():
        # Different chunks have one hash: the first of each stays.
        few = _stored(same.select("_key", F.inline("_same")).join(clashes, "hash").groupBy("_key").agg(listed))
        firsts = (_read_chunks(texts.join(few, "_key")).groupBy("chunk").agg(F.min(at).alias("_first"))
                  .select("_first.*", F.lit(True).alias("_different")))
        same = _stored(same.select("_key", F.inline("_same")).join(firsts, ["_key", "line", "lines"], "left")
                       .withColumn("stays", F.col("stays") | F.col("_different").isNotNull()).groupBy("_key").agg(listed))

    @F.pandas_udf("string")
    def without(texts: pd.Series, starts: pd.Series, lengths: pd.Series) -> pd.Series:
        out = []
        for text, start, length in zip(texts, starts, lengths, strict=True):
            if start is None:
                out.append(text)
                continue
            data = text.encode()
            cuts = line_cuts(data)
            depth = np.zeros(len(cuts), int)  # chunks that go, by the lines where they start and end
            np.add.at(depth, start, 1)
            np.add.at(depth, start + length, -1)
            stays = np.cumsum(depth)[:-1] == 0
            edges = cuts[np.flatnonzero(np.diff(stays, prepend=False, append=False))].tolist()
            out.append(b"".join([data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)]).decode())
        return pd.Series(out)

    own, other, start, length = [unused(docs, name) for name in ("_own", "_key", "_start", "_length")]
    gone = (same.select("_key", F.filter("_same", lambda chunk: ~chunk["stays"]).alias("_gone")).filter(F.size("_gone") > 0)
            .select(F.col("_key").alias(other), F.col("_gone.line").alias(start), F.col("_gone.lines").alias(length)))
    return (docs.withColumn(own, key).join(gone, F.col(own) == F.col(other), "left")
            .withColumn(text_col, F.when(F.col(start).isNull(), F.col(text_col)).otherwise(without(text_col, start, length)))
            .select(*docs.columns))


def deduplicated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without repeated passages, and how much went."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", F.octet_length("text").alias("n_bytes"))
    return (remove_repeated_chunks(docs)
            .withColumn("n_removed", F.col("n_bytes") - F.octet_length("text")))
