"""Ranking operators that stay distributed when one group is very large."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.session import shared_dir


def top_k_per_group(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column],
                    k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of every group under ``order_cols`` (a total order).

    Spark cuts each group to ``k`` rows per task before the shuffle, so a
    group holding a large share of all rows costs no more than others.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


def global_rank(df: DataFrame, order_cols: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Number all rows 1..n in the total order ``order_cols`` without a
    single-partition window.

    Rows are range-partitioned and sorted within partitions; the sorted frame
    is checkpointed so partition ids and positions are fixed, each partition's
    row count gives its offset (one number per partition), and a row's rank is
    its partition's offset plus its position in the partition.
    """
    order_cols = list(order_cols)
    shared_dir(df.sparkSession)
    ordered = (df.repartitionByRange(*order_cols)
               .sortWithinPartitions(*order_cols)
               .withColumn("_pid", F.spark_partition_id())
               .withColumn("_mid", F.monotonically_increasing_id())
               .checkpoint())
    sizes = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    position = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return (ordered.join(F.broadcast(offsets), "_pid")
            .withColumn(rank_col, F.col("_off") + position + 1)
            .drop("_pid", "_mid", "_off"))
