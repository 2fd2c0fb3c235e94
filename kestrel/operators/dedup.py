"""Deduplication operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_by(df: DataFrame, key_cols: Sequence[str], order_col: str,
             tie_cols: Sequence[str] = ()) -> DataFrame:
    """Keep one row per key: the one with the least ``order_col`` (then the
    least ``tie_cols``).

    Written as a hash aggregation with ``min_by`` over a struct of the row, so
    Spark combines map-side and never sorts a whole key group; a key with many
    copies costs no more than one with few.
    """
    key_cols = list(key_cols)
    others = [c for c in df.columns if c not in key_cols]
    rank_key = F.struct(F.col(order_col).isNull(), F.col(order_col), *[F.col(c) for c in tie_cols])
    picked = (df.groupBy(*key_cols)
              .agg(F.min_by(F.struct(*[F.col(c) for c in others]), rank_key).alias("_row")))
    return picked.select(*[F.col(c) for c in key_cols],
                         *[F.col("_row")[c].alias(c) for c in others]).select(*df.columns)


def first_arrival(events: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``event_id``: its earliest-arriving copy (least ``ingest_ts``).

    Copies that share ``event_id`` and ``ingest_ts`` are equal, so any of them
    is the copy.  ``columns`` names the other columns the caller needs; the
    row struct the aggregation carries hides its fields from column pruning,
    so without it every column of the table is read and shuffled.
    """
    if columns is not None:
        keys = ["event_id", "ingest_ts"]
        events = events.select(*keys, *[c for c in columns if c not in keys])
    return first_by(events, ["event_id"], "ingest_ts")


def unique_lines(lines: DataFrame) -> DataFrame:
    """Order lines with repeated (order_id, line_no) rows counted once.

    The deduplication shuffles on both columns, so an order with a huge
    number of lines is still spread over many tasks.
    """
    return lines.dropDuplicates(["order_id", "line_no"])
