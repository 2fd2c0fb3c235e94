"""Short codes for vectors: each part of a vector is replaced by the number of
the nearest entry in a codebook, which ball k-means learns from all vectors."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.common import stored
from kestrel.sources.tables import read_table

# Components stay below this size, so that squared distances fit in 64 bits.
LARGEST = 1 << 28


def whole_parts(vectors: pa.Array, parts: int, width: int, scale: int) -> np.ndarray:
    """Vectors as whole numbers, by vector, part and position in the part."""
    ends = vectors.offsets.to_numpy()
    lengths, values = np.diff(ends), vectors.values.to_numpy(zero_copy_only=False)[ends[0]:ends[-1]]
    whole = np.zeros((len(vectors), parts * width), dtype=np.int64)
    rows = np.repeat(np.arange(len(vectors)), lengths)
    places = np.arange(len(values)) - np.repeat(ends[:-1] - ends[0], lengths)
    whole[rows, places] = np.clip(np.floor(values.astype(np.float64) * scale), -LARGEST, LARGEST)
    return whole.reshape(len(vectors), parts, width)


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances along the last axis."""
    return ((a - b) ** 2).sum(axis=-1)


class Codebook:
    """The entries for one part, with every entry's neighbours by distance."""

    def __init__(self, entries: np.ndarray) -> None:
        self.entries = entries
        apart = squared(entries[:, None], entries[None])
        np.fill_diagonal(apart, -1)  # an entry is not its own neighbour
        self.order = np.argsort(apart, axis=1, kind="stable")[:, 1:]
        self.apart = np.take_along_axis(apart, self.order, axis=1)

    def nearest(self, points: np.ndarray, held: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each point and the squared distance to it,
        given the entry that holds the point now; ties go to the first entry.

        An entry and the points that it holds form a ball.  Only entries less
        than two radii away can be nearer to one of them, so these are its
        neighbours.  A point within half the distance to the first neighbour
        lies in the stable core and is done.  The others lie in rings: each is
        compared with as many neighbours as are within twice its own distance.
        """
        own = squared(points, self.entries[held])
        best, least = held.copy(), own.copy()
        radius = np.zeros(len(self.entries), dtype=np.int64)
        np.maximum.at(radius, held, own)
        neighbours = (self.apart <= 4 * radius[:, None]).sum(axis=1)
        open_points = np.flatnonzero(neighbours[held] > 0)
        for i in range(neighbours.max(initial=0)):
            open_points = open_points[self.apart[held[open_points], i] <= 4 * own[open_points]]
            if not len(open_points):
                break
            entry = self.order[held[open_points], i]
            distance = squared(points[open_points], self.entries[entry])
            nearer = (distance < least[open_points]) | ((distance == least[open_points]) & (entry < best[open_points]))
            best[open_points[nearer]], least[open_points[nearer]] = entry[nearer], distance[nearer]
        return best, least


def _assign(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """``vectors`` with the numbers of the nearest entries and the error."""
    parts, width = books.shape[0], books.shape[2]

    def run(batches):
        found = [Codebook(book) for book in books]
        for batch in batches:
            if not batch.num_rows:
                continue
            whole = batch["whole"].flatten().to_numpy().astype(np.int64).reshape(batch.num_rows, parts, width)
            held = np.frombuffer(b"".join(batch["code"].to_pylist()), dtype=np.uint8).reshape(batch.num_rows, parts).astype(np.int64)
            near = [book.nearest(whole[:, p], held[:, p]) for p, book in enumerate(found)]
            codes = np.stack([n for n, _ in near], axis=1).astype(np.uint8)
            yield pa.RecordBatch.from_arrays([
                batch["id"], batch["label"], batch["whole"], pa.array([c.tobytes() for c in codes], pa.binary()),
                pa.array(np.sum([d for _, d in near], axis=0))], names=["id", "label", "whole", "code", "error"])

    return vectors.mapInArrow(run, vectors.schema)


def _means(assigned: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks with every entry moved to the mean of its parts, rounded
    down.  Each task adds up its own parts, so a row per component is left."""
    parts, entries, width = books.shape

    def run(batches):
        sums, counts = np.zeros(books.shape, dtype=np.int64), np.zeros(books.shape[:2], dtype=np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            whole = batch["whole"].flatten().to_numpy().astype(np.int64).reshape(batch.num_rows, parts, width)
            codes = np.frombuffer(b"".join(batch["code"].to_pylist()), dtype=np.uint8).reshape(batch.num_rows, parts)
            for p in range(parts):
                np.add.at(sums[p], codes[:, p], whole[:, p])
                counts[p] += np.bincount(codes[:, p], minlength=entries)
        used = np.flatnonzero(np.repeat(counts.ravel(), width))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(sums.ravel()[used]), pa.array(np.repeat(counts.ravel(), width)[used])],
                                         names=["place", "total", "n"])

    sums = (assigned.select("whole", "code").mapInArrow(run, "place bigint, total bigint, n bigint")
            .groupBy("place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")))
    moved = books.copy()
    for r in sums.collect():  # as many rows as the codebooks have components
        moved.ravel()[r["place"]] = r["total"] // r["n"]
    return moved


def compress_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                     parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256) -> tuple[DataFrame, np.ndarray]:
    """Learn codebooks from all vectors and code every vector with them.

    Components are multiplied by ``scale`` and rounded down.  A vector is cut
    into ``parts`` equal parts, each with a codebook of up to 256 ``entries``
    of its own, at first those of the vectors with the smallest ids.  Each of
    ``rounds`` rounds assigns all parts to their nearest entries and moves the
    entries to the means; then parts are assigned once more.  See
    ``Codebook.nearest`` for the search, which is exact.

    Rows whose vector is null or holds a null, NaN or infinite component are
    left out.  Shorter vectors, and those that can't be cut evenly, count as
    followed by zeros.  Components are limited to ``LARGEST``.  With fewer
    vectors than entries there are fewer entries.  Repeated rows count as
    often as they occur.  An empty table gives an empty result.

    Returns the codes, with columns id, label, code (one byte a part) and
    error (squared distances added up), and the codebooks by part, entry and
    position.
    """
    finite = F.forall(F.col(vector_col), lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    kept = (vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
            .filter(F.col("vector").isNotNull() & finite))
    width = -(-(kept.agg(F.max(F.size("vector"))).first()[0] or parts) // parts)

    def quantized(batches):
        for batch in batches:
            whole = whole_parts(batch["vector"], parts, width, scale).astype(np.int32)
            ends = np.arange(batch.num_rows + 1, dtype=np.int32) * (parts * width)
            yield pa.RecordBatch.from_arrays([
                batch["id"], batch["label"], pa.ListArray.from_arrays(pa.array(ends), pa.array(whole.ravel())),
                pa.array([bytes(parts)] * batch.num_rows, pa.binary()), pa.array(np.zeros(batch.num_rows, dtype=np.int64))],
                names=["id", "label", "whole", "code", "error"])

    types = {f.name: f.dataType.simpleString() for f in kept.schema}
    coded = stored(kept.mapInArrow(quantized, f"id {types['id']}, label {types['label']}, whole array<int>, code binary, error bigint"),
                   "vector_codes")
    first = [r["whole"] for r in coded.orderBy(F.col("id").asc_nulls_last(), "whole").select("whole").limit(entries).collect()]
    books = np.array(first, dtype=np.int64).reshape(len(first), parts, width).transpose(1, 0, 2).copy()
    for _ in range(rounds if first else 0):
        coded = stored(_assign(coded, books), "vector_codes")
        books = _means(coded, books)
    coded = stored(_assign(coded, books), "vector_codes") if first else coded
    return coded.drop("whole"), books


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of all embeddings, with the error of each and of all with its label."""
    codes, books = compress_vectors(read_table(spark, folder, "embeddings"))
    # Stored, so that its size decides how the two are joined.
    errors = stored(codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), "vector_codes")
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return (codes.join(errors, F.col("label").eqNullSafe(F.col("of")))
            .select(F.col("id").alias("vec_id"), F.lower(F.hex("code")).alias("code"), "error", "label_error",
                    F.lit(digest).alias("codebooks_sha256")))
