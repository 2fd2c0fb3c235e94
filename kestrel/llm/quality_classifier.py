"""Document quality by the votes of the most similar labelled documents."""

from __future__ import annotations

import re
from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.common import map_texts
from kestrel.sources.tables import read_table

N_TERMS = 4096


def _shapes() -> bytes:
    """Bytes with letters (and all beyond ASCII) as ``a`` or ``A``, digits as ``0``."""
    table = bytearray(range(256))
    for b in range(256):
        c = chr(b)
        table[b] = ord("a") if b >= 0x80 or c.islower() else ord("A") if c.isupper() else ord("0") if c.isdigit() else b
    return bytes(table)


SHAPES = _shapes()


def terms(text: bytes) -> dict[int, float]:
    """Hashed terms of a text with their counts: each word's shape (``Aa``,
    ``a,``, ``0-0``), repetition of the word before, and the words themselves."""
    counts: Counter[int] = Counter()
    for shape, n in Counter(text.translate(SHAPES).split()).items():
        counts[crc32(re.sub(rb"(.)\1+", rb"\1", shape)) % (N_TERMS // 4)] += n
    words = text.lower().split()
    again = sum(map(bytes.__eq__, words, words[1:]))
    if again:
        counts[N_TERMS // 4] += again
    for word, n in Counter(words).items():
        counts[N_TERMS // 4 + 1 + crc32(word) % (3 * N_TERMS // 4 - 1)] += n
    return counts


def vectors(texts: list[bytes | None]) -> np.ndarray:
    """A row per text: the root of each term's share."""
    out = np.zeros((len(texts), N_TERMS), np.float32)
    for row, text in zip(out, texts, strict=True):
        if found := terms(text or b""):
            row[list(found)] = list(found.values())
            row /= row.sum()
    return np.sqrt(out, out=out)


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)


def latent_space(x: np.ndarray, dims: int, seed: int = 0) -> np.ndarray:
    """The ``dims`` leading right singular vectors of ``x``, as columns, by
    randomized subspace iteration."""
    start = np.random.default_rng(seed).standard_normal((x.shape[1], min(dims + 10, *x.shape))).astype(np.float32)
    basis = np.linalg.qr(x @ start)[0]
    for _ in range(4):
        basis = np.linalg.qr(x @ np.linalg.qr(x.T @ basis)[0])[0]
    return np.linalg.svd(basis.T @ x, full_matrices=False)[2][:dims].T


def score_quality(docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality", max_labelled: int = 4000, dims: int = 48,
                  neighbours: int = 15, key_col: str | None = None) -> DataFrame:
    """Score every document from 0 to 1; higher means that label 1 is likelier.

    ``labelled`` holds ids of ``docs`` with a label of 0 or 1; of these, at
    most ``max_labelled`` in the order of a hash of the id are learned from,
    which bounds what reaches the driver and each task.  Their term vectors
    span a latent-semantic space.  Every document's exact cosine with every
    learned one is computed in blocks, and the ``neighbours`` most similar
    ones vote with their similarity as weight.

    Null and empty texts score 0, as nothing speaks for them; so does every
    document when no label can be learned from.  Null labels and ids are not
    learned from.  Repeated rows score alike.  Only the named columns are read.

    Returns ``id_col`` and score; ``key_col`` instead of the id if it is given.
    """
    spark = docs.sparkSession
    chosen = (labelled.filter(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
              .groupBy(F.col(id_col).alias("_id")).agg(F.max(label_col).cast("int").alias("_label"))
              .orderBy(F.xxhash64("_id"), "_id").limit(max_labelled))
    rows = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")).join(F.broadcast(chosen), "_id")
    sample = map_texts(rows.select(F.struct("_id", "_label").alias("_key"), "_text"), "_key", "_text",
                       lambda texts: [[v.astype(np.float16).tobytes() for v in vectors(texts)]],
                       [("_vector", "binary", pa.binary())]).collect()
    sample.sort(key=lambda r: r["_key"]["_id"])
    labels = np.array([r["_key"]["_label"] for r in sample], np.float32)
    x = np.array([np.frombuffer(r["_vector"], np.float16) for r in sample], np.float32).reshape(-1, N_TERMS)
    space = latent_space(x, dims) if len(x) else np.zeros((N_TERMS, 1), np.float32)
    model = spark.sparkContext.broadcast((space, _unit(x @ space), labels))
    k = min(neighbours, len(x))

    def compute(texts):
        space, known, labels = model.value
        scores = np.zeros(len(texts))
        for at in range(0, len(texts) if k else 0, 512):
            block = vectors(texts[at:at + 512])
            near = _unit(block @ space) @ known.T
            best = np.argpartition(near, -k, axis=1)[:, -k:]
            weight = np.maximum(np.take_along_axis(near, best, axis=1), 0)
            scores[at:at + 512] = (weight * labels[best]).sum(axis=1) / np.maximum(weight.sum(axis=1), 1e-12)
        return [np.clip(scores, 0, 1)]

    return map_texts(docs, key_col or id_col, text_col, compute, [("score", "double", pa.float64())])


def held_out(id_col: str) -> Column:
    """Whether a document's label is kept for measuring: a fifth, by its id."""
    return F.crc32(F.col(id_col).cast("string")) % 5 == 0


def score_documents(spark: SparkSession, folder: str, threshold: float = 0.3) -> DataFrame:
    """Quality score of every document, with the labels of a fifth held out."""
    labels = read_table(spark, folder, "labels").filter(~held_out("doc_id"))
    scores = score_quality(read_table(spark, folder, "documents"), labels)
    return scores.select("doc_id", held_out("doc_id").alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))
