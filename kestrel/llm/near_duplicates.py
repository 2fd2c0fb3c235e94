"""Near-duplicate documents by SimHash fingerprints, compared with the help of
vantage-point trees."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.common import document_key, map_texts, stored, unused
from kestrel.llm.components import connected_components, merge_labels
from kestrel.sources.tables import read_table

BITS = 64
# Fingerprints that call a leaf of a tree their own, and the most leaves.
LEAF = 2048
MOST_LEVELS = 14


def simhash(text: bytes | None, words: int) -> int:
    """Fingerprint of a text: bit by bit, what most of its shingles' hashes have."""
    found = (text or b"").lower().split()
    if not found:
        return 0
    digest, join = xxhash.xxh64_intdigest, b" ".join
    hashes = np.array([digest(join(found[i:i + words]), 42) for i in range(max(1, len(found) - words + 1))], "<u8")
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, words: int) -> DataFrame:
    """``id_col`` and the fingerprint, as a signed 64-bit number, of every document."""
    return map_texts(docs, id_col, text_col, lambda texts: [[simhash(t, words) for t in texts]],
                     [("fingerprint", "bigint", pa.int64())])


@dataclass
class VantageTree:
    """A complete binary tree over the bits of ``mask``.  Node n holds a
    vantage point and a radius; fingerprints no farther from it than the
    radius belong to child 2n, the others to 2n + 1."""

    mask: np.uint64
    points: np.ndarray
    radii: np.ndarray
    levels: int

    @classmethod
    def grow(cls, sample: np.ndarray, mask: int, levels: int, rng: np.random.Generator) -> VantageTree:
        points, radii = np.zeros(1 << levels, np.uint64), np.zeros(1 << levels, np.int64)
        parts = {1: sample}
        for node in range(1, 1 << levels):
            part = parts.pop(node)
            if not len(part):
                part = sample
            points[node] = part[rng.integers(len(part))]
            far = np.bitwise_count((part ^ points[node]) & np.uint64(mask)).astype(np.int64)
            radii[node] = np.median(far)
            inside = far <= radii[node]
            parts[2 * node], parts[2 * node + 1] = part[inside], part[~inside]
        return cls(np.uint64(mask), points, radii, levels)

    def route(self, prints: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The leaves where each fingerprint lives or may find others within
        ``reach``: positions in ``prints``, leaves, and whether it lives there.

        By the triangle inequality, a branch whose distances to the vantage
        point all differ from the fingerprint's by more than ``reach`` has
        none.  Of two that live on different sides, the inner one looks for
        the outer one.
        """
        at, node, lives = np.arange(len(prints)), np.ones(len(prints), np.int64), np.ones(len(prints), bool)
        for _ in range(self.levels):
            far = np.bitwise_count((prints[at] ^ self.points[node]) & self.mask).astype(np.int64) - self.radii[node]
            inner = np.where(lives, far <= 0, far <= reach)
            outer = far > -reach
            at, lives, node = (np.concatenate([at[inner], at[outer]]),
                               np.concatenate([lives[inner], lives[outer] & (far[outer] > 0)]),
                               np.concatenate([2 * node[inner], 2 * node[outer] + 1]))
        return at, node, lives


def leaf_links(prints: np.ndarray, lives: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all fingerprints of a leaf that are, directly or
    through others, within ``distance``: each with the least of its group.
    Compares all with those that live there, in blocks."""
    prints, first = np.unique(prints, return_index=True)
    own = np.flatnonzero(lives[first])
    labels = np.arange(len(prints))
    step = max(1, (1 << 22) // max(1, len(prints)))
    for start in range(0, len(own), step):
        rows = own[start:start + step]
        near = np.bitwise_count(prints[rows, None] ^ prints[None, :]) <= distance
        if np.count_nonzero(near) > len(rows):  # each is near itself
            left, right = np.nonzero(near)
            merge_labels(labels, rows[left], right)
    linked = np.flatnonzero(labels != np.arange(len(prints)))
    return prints[linked], prints[labels[linked]]


def fingerprint_groups(prints: DataFrame, distance: int, trees: int = 3, sample_rows: int = 1 << 17) -> DataFrame:
    """Connect distinct fingerprints that differ in at most ``distance`` bits.

    The bits are cut into ``trees`` blocks.  Two fingerprints within
    ``distance`` agree up to ``distance // trees`` bits in one of them, so
    each block has a tree of its own that searches within that smaller
    radius; what meets in a leaf is compared on all bits.  The trees are
    grown from at most about ``sample_rows`` fingerprints.

    ``prints`` has one column, fingerprint, without repeats.  Returns key and
    root for every fingerprint that is linked to another.
    """
    n = prints.count()
    share = min(1.0, sample_rows / max(n, 1))
    drawn = prints.filter(F.pmod(F.xxhash64("fingerprint"), F.lit(1 << 30)) < int(share * (1 << 30))).collect()
    sample = np.sort(np.array([r[0] for r in drawn], np.int64)).view(np.uint64)
    levels = min(MOST_LEVELS, max(0, math.ceil(math.log2(max(n, 1) / LEAF)))) if len(sample) else 0
    cuts = [BITS * i // trees for i in range(trees + 1)]
    rng = np.random.default_rng(0)
    grown = [VantageTree.grow(sample, (1 << b) - (1 << a), levels, rng) for a, b in zip(cuts, cuts[1:], strict=False)]
    forest = prints.sparkSession.sparkContext.broadcast(grown)

    def route(batches):
        for batch in batches:
            values = batch.column(0).to_numpy().view(np.uint64)
            for k, tree in enumerate(forest.value):
                for start in range(0, len(values), 4096):
                    part = values[start:start + 4096]
                    at, leaf, lives = tree.route(part, distance // trees)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(leaf * trees + k), pa.array(part[at].view(np.int64)), pa.array(lives)],
                        ["leaf", "fingerprint", "lives"])

    def link(group: pd.DataFrame) -> pd.DataFrame:
        a, b = leaf_links(group.fingerprint.to_numpy().view(np.uint64), group.lives.to_numpy(), distance)
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    links = (prints.mapInArrow(route, "leaf bigint, fingerprint bigint, lives boolean")
             .groupBy("leaf").applyInPandas(link, "a bigint, b bigint"))
    return connected_components(links)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    words: int = 4, distance: int = 4) -> DataFrame:
    """Group documents whose SimHash fingerprints differ in at most
    ``distance`` bits, directly or through others.

    Words are runs of characters other than ASCII white space, with A-Z
    lower-cased; shingles have ``words`` of them.  A shorter text is one
    shingle.  A null text or one without words has fingerprint 0 and is
    linked like any other.  Equal fingerprints are compared once, whatever
    their number.  Repeated rows fall into one group.  Only the id and text
    columns are read.

    Returns ``id_col``, fingerprint (16 hexadecimal digits) and component_id,
    the least id of the group.
    """
    prints = stored(fingerprints(docs, id_col, text_col, words), "near_duplicates")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min(id_col).alias("_least")), "near_duplicates")
    groups = fingerprint_groups(distinct.select("fingerprint"), distance)
    rooted = stored(distinct.join(groups, F.col("fingerprint") == F.col("key"), "left")
                    .select("fingerprint", "_least", F.coalesce("root", "fingerprint").alias("root")), "near_duplicates")
    least = rooted.groupBy("root").agg(F.min("_least").alias("component_id"))
    named = rooted.join(least, "root").select("fingerprint", "component_id")
    return (prints.join(named, "fingerprint")
            .select(F.col(id_col), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"))


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       words: int = 4, distance: int = 4) -> DataFrame:
    """``docs`` with only the document of the least id of each group of near duplicates.

    Rows that repeat an id and text are one document; different texts under
    one id, or without an id, are several.
    """
    own = unused(docs, "_document")
    keyed = docs.withColumn(own, document_key(id_col, text_col))
    groups = near_duplicates(keyed.select(own, text_col), own, text_col, words, distance)
    first = groups.select(F.col("component_id").alias("_first")).distinct()
    return keyed.join(first, F.col(own) == F.col("_first"), "left_semi").dropDuplicates([own]).drop(own)


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of near duplicates of every document."""
    return near_duplicates(read_table(spark, folder, "documents"))
