"""Jobs over the product catalogue and product reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.text import NON_WORD, clean_code, clean_label, norm_lower
from kestrel.plans.star import token_frequencies
from kestrel.sources.tables import read_table


def normalize_product_text_from(products: DataFrame) -> DataFrame:
    sku = clean_code("sku")
    parts = F.split(sku, "-")
    family = F.when(F.size(parts) >= 3, F.element_at(parts, 2))
    title = norm_lower("title")
    words = F.filter(F.split(title, NON_WORD), lambda w: w != "")
    return products.select("product_id", sku.alias("sku_clean"), family.alias("sku_family"),
                           title.alias("title_clean"), words.alias("title_words"))


def normalize_product_text(spark: SparkSession, folder: str) -> DataFrame:
    return normalize_product_text_from(read_table(spark, folder, "products"))


def product_tag_sets_from(products: DataFrame) -> DataFrame:
    tags = F.col("tags")
    tag_set = F.array_sort(F.array_distinct(tags))
    return products.select("product_id", tag_set.alias("tag_set"),
                           F.when(tags.isNotNull(), F.size(tag_set)).cast("int").alias("n_tags"),
                           F.coalesce(F.array_contains(tags, "sale"), F.lit(False)).alias("on_sale"))


def product_tag_sets(spark: SparkSession, folder: str) -> DataFrame:
    return product_tag_sets_from(read_table(spark, folder, "products"))


def product_attrs_flat_from(products: DataFrame) -> DataFrame:
    a = F.col("attrs")
    return products.select("product_id", a["color"].alias("color"), a["size"].alias("size_label"),
                           a["weight_g"].alias("weight_g"),
                           (a["weight_g"].cast("double") / 1000).alias("weight_kg"),
                           a.isNotNull().alias("has_attrs"))


def product_attrs_flat(spark: SparkSession, folder: str) -> DataFrame:
    return product_attrs_flat_from(read_table(spark, folder, "products"))


def product_rating_summary_from(reviews: DataFrame) -> DataFrame:
    """Latest review per (product, user) by a combinable ``max_by``; reviews
    without a user all count."""
    keyed = reviews.filter(F.col("user_id").isNotNull())
    latest = (keyed.groupBy("product_id", "user_id")
              .agg(F.max_by(F.struct("rating", "review_ts"), F.struct("review_ts", "review_id")).alias("r"))
              .select("product_id", "r.rating", "r.review_ts"))
    anonymous = reviews.filter(F.col("user_id").isNull()).select("product_id", "rating", "review_ts")
    counted = latest.unionByName(anonymous)
    return (counted.groupBy("product_id")
            .agg(F.count(F.lit(1)).alias("n_reviews"), F.count("rating").alias("n_rated"),
                 F.avg("rating").alias("avg_rating"),
                 F.count(F.when(F.col("rating") == 5, 1)).alias("n_five"),
                 F.max("review_ts").alias("latest_review_ts")))


def product_rating_summary(spark: SparkSession, folder: str) -> DataFrame:
    return product_rating_summary_from(read_table(spark, folder, "product_reviews"))


PRODUCT_RATING_SUMMARY_SQL = """
WITH l AS (SELECT * FROM product_reviews WHERE user_id IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY product_id, user_id
                                      ORDER BY review_ts DESC, review_id DESC) = 1
           UNION ALL SELECT * FROM product_reviews WHERE user_id IS NULL)
SELECT product_id, COUNT(*) AS n_reviews, COUNT(rating) AS n_rated, AVG(rating) AS avg_rating,
       COUNT(*) FILTER (WHERE rating = 5) AS n_five, MAX(review_ts) AS latest_review_ts
FROM l GROUP BY product_id
"""


def review_word_counts_from(reviews: DataFrame) -> DataFrame:
    r = reviews.select("review_id", clean_label("lang").alias("lang"), "body")
    return token_frequencies(r, "review_id", "lang", "body", "word", "n_reviews")


def review_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    return review_word_counts_from(read_table(spark, folder, "product_reviews"))


# --- reference SQL (DuckDB dialect) used by the tests -----------------------------

REVIEW_WORD_COUNTS_SQL = r"""
WITH t AS (SELECT review_id, lower(trim(lang)) AS lang,
                  unnest(regexp_split_to_array(lower(body), '[^\p{L}\p{N}]+')) AS word
           FROM product_reviews)
SELECT lang, word, COUNT(*) AS n, COUNT(DISTINCT review_id) AS n_reviews
FROM t WHERE word <> '' GROUP BY 1, 2
"""

PRODUCT_TAG_SETS_SQL = """
SELECT product_id, list_sort(list_distinct(tags)) AS tag_set,
       CAST(len(list_distinct(tags)) AS INTEGER) AS n_tags,
       COALESCE(list_contains(tags, 'sale'), false) AS on_sale
FROM products
"""

PRODUCT_ATTRS_FLAT_SQL = """
SELECT product_id, attrs.color AS color, attrs.size AS size_label, attrs.weight_g AS weight_g,
       CAST(attrs.weight_g / 1000.0 AS DOUBLE) AS weight_kg, attrs IS NOT NULL AS has_attrs
FROM products
"""
