"""Helpers shared by the corpus operators."""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.session import new_run_dir

# Texts handed to Python at once, so that memory does not follow the batch size.
CHUNK_BYTES = 8 << 20


def text_chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, list[bytes | None]]]:
    """Consecutive runs of ``texts`` as (start, list), each of about ``limit``
    bytes; a longer text forms a run of its own."""
    start, size, held = 0, 0, []
    for i, value in enumerate(texts):
        text = value.as_py()
        if held and size + len(text or b"") > limit:
            yield start, held
            start, size, held = i, 0, []
        held.append(text)
        size += len(text or b"")
    if held:
        yield start, held


def map_texts(docs: DataFrame, id_col: str, text_col: str,
              compute: Callable[[list[bytes | None]], Sequence],
              columns: Sequence[tuple[str, str, pa.DataType]]) -> DataFrame:
    """One row per document: its id, as column ``id_col``, and ``columns``.

    ``compute`` gets a run of UTF-8 texts (None for null) and returns one
    sequence of values per column of ``columns`` (name, SQL type, Arrow type).
    Other columns of ``docs`` are not read.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    names = [id_col, *[name for name, _, _ in columns]]
    types = [t for _, _, t in columns]

    def run(batches):
        for batch in batches:
            for start, texts in text_chunks(batch.column(1)):
                values = compute(texts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, len(texts)),
                     *[pa.array(v, type=t) for v, t in zip(values, types, strict=True)]], names)

    schema = ", ".join([f"`{id_col}` {id_type}", *[f"`{n}` {t}" for n, t, _ in columns]])
    return (docs.select(F.col(id_col), F.col(text_col).cast("binary").alias("_text"))
            .mapInArrow(run, schema))


def document_key(id_col: str, text_col: str) -> Column:
    """Tells documents apart by id and text.  It is never null, so documents
    without an id can be joined by it, too."""
    return F.struct(F.col(id_col).alias("id"), F.xxhash64(id_col, text_col).alias("hash"))


def unused(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to the shared folder and read back, so that later steps
    neither repeat its work nor depend on the executors that did it."""
    path = posixpath.join(new_run_dir(df.sparkSession, job), "part")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
