"""Bounded-memory frequency sketches."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _misra_gries(batches: Iterator[pd.DataFrame], key: str, capacity: int) -> Iterator[pd.DataFrame]:
    """Weighted Misra-Gries over one partition: at most ``capacity`` counters;
    each estimate undercounts by at most (rows seen) / (capacity + 1)."""
    counters = pd.Series(dtype="int64")
    for batch in batches:
        counts = batch[key].value_counts()
        counters = counters.add(counts, fill_value=0).astype("int64")
        if len(counters) > capacity:
            cut = counters.nlargest(capacity + 1).iloc[-1]
            counters = counters[counters > cut] - cut
    yield pd.DataFrame({key: counters.index.astype("int64"), "count": counters.values.astype("int64")})


def heavy_hitters(df: DataFrame, key: str, error: float) -> DataFrame:
    """Approximate counts of the frequent values of an integer column.

    Each partition keeps a Misra-Gries summary of ``ceil(1/error)`` counters;
    summing the partition summaries per key (a small distributed aggregation)
    gives estimates ``c`` with ``true - error * N <= c <= true``.  Any value
    with ``true > error * N`` is among the result's keys.
    """
    capacity = int(-(-1 // error))
    schema = T.StructType([T.StructField(key, T.LongType()), T.StructField("count", T.LongType())])
    summaries = df.select(F.col(key).cast("long").alias(key)).mapInPandas(
        lambda it: _misra_gries(it, key, capacity), schema)
    return summaries.groupBy(key).agg(F.sum("count").alias("count"))
