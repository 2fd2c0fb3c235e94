"""Column profiling of the landed shop tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.sources.tables import SHOP_SCHEMAS, read_table


def profile_table(name: str, df: DataFrame) -> DataFrame:
    """One aggregation pass: row count, per-column nulls and distinct values,
    and the distinct row count, then unpivoted to one row per column."""
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("_rows"),
            F.count_distinct(F.struct(*[F.col(c) for c in cols])).alias("_distinct_rows")]
    for i, c in enumerate(cols):
        aggs.append(F.count(F.col(c)).alias(f"_nn{i}"))
        aggs.append(F.count_distinct(F.col(c)).alias(f"_nd{i}"))
    stats = df.agg(*aggs)
    entries = ", ".join(f"'{c}', _nn{i}, _nd{i}" for i, c in enumerate(cols))
    long = stats.selectExpr("_rows", "_distinct_rows",
                            f"stack({len(cols)}, {entries}) as (column_name, n_not_null, n_distinct)")
    return long.select(F.lit(name).alias("table_name"), "column_name",
                       F.col("_rows").alias("n_rows"),
                       (F.col("_rows") - F.col("n_not_null")).alias("n_null"),
                       F.col("n_distinct").cast("bigint").alias("n_distinct"),
                       (F.col("_rows") - F.col("_distinct_rows")).alias("n_repeated_rows"))


def data_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    profiles = [profile_table(name, read_table(spark, folder, name)) for name in SHOP_SCHEMAS]
    return reduce(DataFrame.unionByName, profiles)
