"""Jobs over the star-schema sales tables and the shared document tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.text import tokens
from kestrel.sources.tables import read_table


def discounted_price() -> F.Column:
    """``l_extendedprice * (1 - l_discount)`` exactly, on decimal(12,2) x decimal(4,2)."""
    price = F.col("l_extendedprice").cast("decimal(12,2)")
    disc = F.col("l_discount").cast("decimal(4,2)")
    return price * (F.lit(1).cast("decimal(1,0)") - disc)


def revenue_by_region_year_from(lineitem: DataFrame, orders: DataFrame, customer: DataFrame,
                                nation: DataFrame, region: DataFrame) -> DataFrame:
    """Line count and discounted revenue per customer region and order year.

    Lineitem is first reduced to one row per order key (count and exact sum),
    so the only large shuffle is lineitem's own, on the order key, and the join
    to orders reuses that partitioning.  Orders meet the customer -> nation ->
    region chain on the customer key; nation and region are tiny dimensions
    that Spark broadcasts.  Revenue stays an exact decimal throughout.
    """
    geo = (customer.select("c_custkey", "c_nationkey")
           .join(nation.select("n_nationkey", "n_regionkey"),
                 F.col("c_nationkey") == F.col("n_nationkey"))
           .join(region.select("r_regionkey", "r_name"),
                 F.col("n_regionkey") == F.col("r_regionkey"))
           .select("c_custkey", "r_name"))
    ords = (orders.select("o_orderkey", "o_custkey",
                          F.year("o_orderdate").cast("int").alias("order_year"))
            .join(geo, F.col("o_custkey") == F.col("c_custkey"))
            .select("o_orderkey", "r_name", "order_year"))
    per_order = (lineitem.groupBy("l_orderkey")
                 .agg(F.count(F.lit(1)).alias("n"), F.sum(discounted_price()).alias("rev")))
    return (per_order.join(ords, F.col("l_orderkey") == F.col("o_orderkey"))
            .groupBy("r_name", "order_year")
            .agg(F.sum("n").alias("n_lines"),
                 F.sum("rev").cast("decimal(28,4)").alias("revenue")))


def revenue_by_region_year(spark: SparkSession, folder: str) -> DataFrame:
    return revenue_by_region_year_from(*(read_table(spark, folder, t) for t in
                                         ("lineitem", "orders", "customer", "nation", "region")))


REVENUE_BY_REGION_YEAR_SQL = """
SELECT r_name, CAST(year(o_orderdate) AS INTEGER) AS order_year,
       COUNT(*) AS n_lines,
       CAST(SUM(CAST(l_extendedprice AS DECIMAL(12,2)) * (1 - CAST(l_discount AS DECIMAL(4,2))))
            AS DECIMAL(28,4)) AS revenue
FROM lineitem
JOIN orders ON l_orderkey = o_orderkey
JOIN customer ON o_custkey = c_custkey
JOIN nation ON c_nationkey = n_nationkey
JOIN region ON n_regionkey = r_regionkey
GROUP BY 1, 2
"""


def lineitem_flag_summary_from(lineitem: DataFrame) -> DataFrame:
    """Pricing summary per return flag and line status (one hash aggregation;
    the distinct-part count is planned by Spark as a two-phase aggregation)."""
    return (lineitem
            .groupBy("l_returnflag", "l_linestatus")
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.sum(F.col("l_quantity").cast("decimal(12,2)")).cast("decimal(22,2)").alias("sum_qty"),
                 F.sum(F.col("l_extendedprice").cast("decimal(12,2)")).cast("decimal(22,2)")
                 .alias("sum_base_price"),
                 F.sum(discounted_price()).cast("decimal(28,4)").alias("sum_disc_price"),
                 F.avg(F.col("l_discount").cast("double")).alias("avg_discount"),
                 F.count_distinct("l_partkey").alias("n_parts")))


def lineitem_flag_summary(spark: SparkSession, folder: str) -> DataFrame:
    return lineitem_flag_summary_from(read_table(spark, folder, "lineitem"))


LINEITEM_FLAG_SUMMARY_SQL = """
SELECT l_returnflag, l_linestatus, COUNT(*) AS n_lines,
       CAST(SUM(CAST(l_quantity AS DECIMAL(12,2))) AS DECIMAL(22,2)) AS sum_qty,
       CAST(SUM(CAST(l_extendedprice AS DECIMAL(12,2))) AS DECIMAL(22,2)) AS sum_base_price,
       CAST(SUM(CAST(l_extendedprice AS DECIMAL(12,2)) * (1 - CAST(l_discount AS DECIMAL(4,2))))
            AS DECIMAL(28,4)) AS sum_disc_price,
       AVG(l_discount) AS avg_discount,
       COUNT(DISTINCT l_partkey) AS n_parts
FROM lineitem GROUP BY 1, 2
"""


def token_frequencies(docs: DataFrame, id_col: str, group_col: str, text_col: str,
                      token_name: str, count_name: str) -> DataFrame:
    """Token counts per group: occurrences and number of documents holding it.

    Tokens are first counted per document (a partial aggregation that shrinks
    long texts to their vocabulary), then per group; no text is ever gathered
    in one place.
    """
    per_doc = (docs
               .select(id_col, group_col, F.explode(tokens(text_col)).alias(token_name))
               .groupBy(id_col, group_col, token_name)
               .agg(F.count(F.lit(1)).alias("_n")))
    return (per_doc.groupBy(group_col, token_name)
            .agg(F.sum("_n").alias("n"), F.count(F.lit(1)).alias(count_name)))


def document_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    docs = read_table(spark, folder, "documents")
    return token_frequencies(docs, "doc_id", "lang", "text", "token", "n_docs")


def embedding_stats_from(embeddings: DataFrame) -> DataFrame:
    """Scalar statistics of each vector with higher-order array functions,
    evaluated row by row inside generated code."""
    v = F.col("embedding")
    as_double = F.transform(v, lambda x: x.cast("double"))
    dim = F.size(v)
    max_value = F.array_max(as_double)
    non_empty = dim > 0
    return embeddings.select(
        "vec_id", "label",
        F.when(v.isNotNull(), dim).cast("int").alias("dim"),
        F.when(non_empty, F.sqrt(F.aggregate(as_double, F.lit(0.0), lambda acc, x: acc + x * x)))
        .alias("l2_norm"),
        F.when(non_empty, F.aggregate(as_double, F.lit(0.0), lambda acc, x: acc + x) / dim)
        .alias("mean_value"),
        F.when(non_empty, max_value).alias("max_value"),
        F.when(non_empty, F.array_position(as_double, max_value)).cast("int").alias("argmax"),
    )


def embedding_stats(spark: SparkSession, folder: str) -> DataFrame:
    return embedding_stats_from(read_table(spark, folder, "embeddings"))


# --- reference SQL (DuckDB dialect) used by the tests -----------------------------

DOCUMENT_WORD_COUNTS_SQL = r"""
WITH t AS (SELECT doc_id, lang, unnest(regexp_split_to_array(lower(text), '[^\p{L}\p{N}]+')) AS token
           FROM documents)
SELECT lang, token, COUNT(*) AS n, COUNT(DISTINCT doc_id) AS n_docs
FROM t WHERE token <> '' GROUP BY 1, 2
"""

EMBEDDING_STATS_SQL = """
WITH d AS (SELECT vec_id, label, list_transform(embedding, lambda x: CAST(x AS DOUBLE)) AS v FROM embeddings)
SELECT vec_id, label, CAST(len(v) AS INTEGER) AS dim,
       CASE WHEN len(v) > 0 THEN sqrt(list_sum(list_transform(v, lambda x: x * x))) END AS l2_norm,
       CASE WHEN len(v) > 0 THEN CAST(list_sum(v) / len(v) AS DOUBLE) END AS mean_value,
       CASE WHEN len(v) > 0 THEN list_max(v) END AS max_value,
       CASE WHEN len(v) > 0 THEN CAST(list_position(v, list_max(v)) AS INTEGER) END AS argmax
FROM d
"""
