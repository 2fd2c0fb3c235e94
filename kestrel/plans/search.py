"""Finding products by what visitors type, and vectors by their likeness."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.jsonprops import json_object, json_str
from kestrel.functions.text import clean_label, norm_lower
from kestrel.operators.neighbours import nearest_neighbours
from kestrel.operators.ranking import top_k_per_group
from kestrel.sources.tables import read_table

BM25_K1, BM25_B = 1.2, 0.75


def search_words(text: Column) -> Column:
    """Runs of letters and decimal digits of the lower-cased text."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{Nd}]+"), lambda word: word != "")


def search_terms(events: DataFrame) -> DataFrame:
    """What visitors searched for, each term once."""
    typed = events.filter(clean_label("event_type") == "search").select(norm_lower(json_str(json_object("props"), "q")).alias("term"))
    return typed.filter(F.col("term") != "").distinct()


def product_search_from(events: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best products for each term, by BM25 over title and category.

    Products are filed under their words with each word's weight for the
    product, so a term meets only products that share a word with it.
    """
    text = F.concat_ws(" ", F.coalesce("title", F.lit("")), F.coalesce("category", F.lit("")))
    sized = products.select("product_id", search_words(text).alias("words")).withColumn("n_words", F.size("words"))
    n_products, mean_words = sized.agg(F.count("*"), F.avg("n_words")).first()
    found = sized.select("product_id", "n_words", F.explode("words").alias("word")).groupBy("product_id", "n_words", "word").agg(F.count("*").alias("f"))
    rarity = found.groupBy("word").agg(F.count("*").alias("n")).select("word", F.log(1 + (n_products - F.col("n") + 0.5) / (F.col("n") + 0.5)).alias("idf"))
    length = BM25_K1 * (1 - BM25_B + BM25_B * F.col("n_words") / F.lit(mean_words))
    index = found.join(rarity, "word").select("word", "product_id", (F.col("idf") * (BM25_K1 + 1) * F.col("f") / (F.col("f") + length)).alias("weight"))
    asked = search_terms(events).select("term", F.explode(F.array_distinct(search_words(F.col("term")))).alias("word"))
    scored = (asked.join(index, "word").groupBy("term", "product_id").agg(F.round(F.sum("weight"), 6).alias("score")).filter("score > 0"))
    return top_k_per_group(scored, ["term"], [F.desc("score"), F.col("product_id")], k, "result_rank").select("term", "result_rank", "product_id", "score")


def product_search(spark: SparkSession, folder: str) -> DataFrame:
    """The best products for everything that visitors searched for."""
    return product_search_from(read_table(spark, folder, "web_events"), read_table(spark, folder, "products"))


def nearest_embeddings(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` most similar vectors of every stored embedding."""
    found = nearest_neighbours(read_table(spark, folder, "embeddings"), "vec_id", "embedding", k)
    return found.select(F.col("query").alias("vec_id"), F.col("neighbour").alias("neighbour_id"), "neighbour_rank", "similarity")
