"""Basket mining and learned models: frequent itemsets, product pairs,
recommendations, customer segments, a review sentiment classifier, product
demand and where browsing leads."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import (
    HashingTF, IDF, NGram, RegexTokenizer, SQLTransformer, StandardScaler, VectorAssembler)
from pyspark.ml.fpm import FPGrowth
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.ml.functions import vector_to_array

from kestrel.functions.text import clean_label, norm_lower
from kestrel.functions.time import MICROS_PER_DAY, days_between
from kestrel.operators.dedup import first_arrival, unique_lines
from kestrel.operators.ranking import global_rank
from kestrel.operators.temporal import HOUR
from kestrel.plans.clickstream import SESSION_GAP, typed_events
from kestrel.plans.orders import known_buyer_orders
from kestrel.session import new_run_dir, shared_dir
from kestrel.sources.tables import read_table


def baskets(lines: DataFrame) -> DataFrame:
    """One row per order: the set of distinct products on its lines."""
    return (lines.select("order_id", "product_id").distinct()
            .groupBy("order_id").agg(F.collect_set("product_id").alias("items")))


def frequent_itemsets_from(lines: DataFrame, min_support: float = 0.0005) -> DataFrame:
    """All product sets in at least ``min_support`` of baskets, by Spark's
    parallel FP-growth (conditional trees per item group, no candidate
    enumeration)."""
    b = baskets(lines)
    n = b.count()
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=1.0).fit(b)
    return model.freqItemsets.select(
        F.array_sort("items").alias("items"), F.size("items").cast("int").alias("n_items"),
        F.col("freq").alias("n_baskets"), (F.col("freq") / F.lit(n)).alias("support"))


def frequent_itemsets(spark: SparkSession, folder: str) -> DataFrame:
    return frequent_itemsets_from(read_table(spark, folder, "purchase_lines"))


def product_pair_affinity_from(lines: DataFrame, min_orders: int = 3) -> DataFrame:
    """Support, confidence and lift of product pairs bought together.

    Products in fewer than ``min_orders`` baskets cannot be in a reported pair,
    so they are dropped before pairs are formed (an Apriori prune); pairs are
    then formed per order and counted with a combinable aggregation.
    """
    items = lines.select("order_id", "product_id").distinct()
    n = items.select("order_id").distinct().count()
    per_product = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    frequent = per_product.filter(F.col("n") >= min_orders)
    kept = items.join(frequent.select("product_id"), "product_id", "left_semi")
    a = kept.select("order_id", F.col("product_id").alias("product_a"))
    b = kept.select("order_id", F.col("product_id").alias("product_b"))
    pairs = (a.join(b, "order_id").filter(F.col("product_a") < F.col("product_b"))
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("n_both"))
             .filter(F.col("n_both") >= min_orders))
    na = frequent.select(F.col("product_id").alias("product_a"), F.col("n").alias("n_a"))
    nb = frequent.select(F.col("product_id").alias("product_b"), F.col("n").alias("n_b"))
    return (pairs.join(na, "product_a").join(nb, "product_b")
            .select("product_a", "product_b", "n_both", "n_a", "n_b",
                    (F.col("n_both") / F.lit(n)).alias("support"),
                    (F.col("n_both") / F.col("n_a")).alias("confidence"),
                    (F.col("n_both").cast("double") * n / (F.col("n_a").cast("double") * F.col("n_b"))).alias("lift")))


def product_pair_affinity(spark: SparkSession, folder: str) -> DataFrame:
    return product_pair_affinity_from(read_table(spark, folder, "purchase_lines"))


PRODUCT_PAIR_AFFINITY_SQL = """
WITH i AS (SELECT DISTINCT order_id, product_id FROM purchase_lines),
n AS (SELECT COUNT(DISTINCT order_id) AS n FROM i),
c AS (SELECT product_id, COUNT(*) AS k FROM i GROUP BY product_id),
p AS (SELECT a.product_id AS product_a, b.product_id AS product_b, COUNT(*) AS n_both
      FROM i a JOIN i b ON a.order_id = b.order_id AND a.product_id < b.product_id
      GROUP BY 1, 2 HAVING COUNT(*) >= 3)
SELECT product_a, product_b, n_both, ca.k AS n_a, cb.k AS n_b, CAST(n_both / n.n AS DOUBLE) AS support,
       CAST(n_both / ca.k AS DOUBLE) AS confidence, CAST(n_both * n.n / (ca.k * cb.k) AS DOUBLE) AS lift
FROM p, n, c ca, c cb WHERE ca.product_id = product_a AND cb.product_id = product_b
"""


# --- recommendations -----------------------------------------------------------------

def interactions(purchases: DataFrame, lines: DataFrame, events: DataFrame) -> DataFrame:
    """Implicit feedback per (user, product): 3 per purchased unit line, 1 per
    product view or click, 2 per add to cart."""
    bought = (lines.select("order_id", "line_no", "product_id").distinct()
              .join(purchases.filter(F.col("user_id").isNotNull()).select("order_id", "user_id"), "order_id")
              .select("user_id", "product_id", F.lit(3.0).alias("w")))
    t = clean_label("event_type")
    weight = F.when(t == "add_to_cart", 2.0).when(t.isin("view", "click"), 1.0)
    browsed = (first_arrival(events, ["user_id", "product_id", "event_type"])
               .filter(F.col("user_id").isNotNull() & F.col("product_id").isNotNull())
               .select("user_id", "product_id", weight.alias("w")).filter(F.col("w").isNotNull()))
    return (bought.unionByName(browsed).groupBy("user_id", "product_id")
            .agg(F.sum("w").alias("strength")))


def best_items(model: ALSModel, users: DataFrame, depth: int = 1024) -> DataFrame:
    """The ``_wanted`` highest-scoring items of each user ``_u`` of ``users``:
    _u, _i and score.  The model's factors must not be negative.

    Users are compared with the ``depth`` items that are highest in each
    factor.  No other item exceeds the lowest of those in any factor, which
    limits its score; who has enough items at or above that limit has the
    best ones.  Only users without are compared with all items.
    """
    items, near, limit = model.itemFactors, {}, []
    n_items = items.count()
    for f in range(model.rank):
        top = items.orderBy(F.desc(F.col("features")[f]), "id").limit(depth).collect()
        near |= {r["id"]: r["features"] for r in top}
        limit.append(top[-1]["features"][f] if len(top) == depth else 0.0)
    ids, factors, limit = np.array(sorted(near), np.int32), np.array([near[i] for i in sorted(near)], np.float32), np.array(limit, np.float32)

    def rated(tastes, factors):
        # Factor by factor in 4-byte floats, which rounds as ALS does.
        return sum(np.multiply.outer(tastes[:, f], factors[..., f]) for f in range(tastes.shape[1]))

    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 1024):
                part = batch.slice(start, 1024)
                tastes = part["features"].flatten().to_numpy().reshape(part.num_rows, -1)
                wanted, scores = part["_wanted"].to_numpy(), rated(tastes, factors)
                most = min(wanted.max(), len(ids))
                best = np.argpartition(-scores, most - 1, axis=1)[:, :most]
                best = np.take_along_axis(best, np.argsort(-np.take_along_axis(scores, best, axis=1), axis=1, kind="stable"), axis=1)
                scores = np.take_along_axis(scores, best, axis=1)
                last = scores[np.arange(len(scores)), np.minimum(wanted, most) - 1]
                settled = (wanted <= most) & (last >= rated(tastes, limit)) | (len(ids) == n_items)
                user, place = np.nonzero(np.where(settled[:, None], np.arange(most) < wanted[:, None], np.arange(most) == 0))
                yield pa.RecordBatch.from_arrays([part["_u"].take(pa.array(user)), pa.array(ids[best[user, place]], mask=~settled[user]),
                                                  pa.array(scores[user, place])], ["_u", "_i", "score"])

    asked = model.userFactors.select(F.col("id").alias("_u"), "features").join(users.select("_u", F.col("_wanted").cast("int")), "_u")
    found = asked.mapInArrow(run, "_u int, _i int, score float").checkpoint()
    others = found.filter("_i is null").select("_u").join(users, "_u").checkpoint()
    most = others.agg(F.max("_wanted")).first()[0]
    if most is None:
        return found
    listed = model.recommendForUserSubset(others, min(most, n_items)).join(others, "_u")
    listed = listed.select("_u", F.explode(F.slice("recommendations", F.lit(1), F.col("_wanted").cast("int"))).alias("r"))
    return found.filter("_i is not null").unionByName(listed.select("_u", "r._i", F.col("r.rating").alias("score")))


def product_recommendations_from(purchases: DataFrame, lines: DataFrame, events: DataFrame,
                                 k: int = 10, rank: int = 2, alpha: float = 0.1, seed: int = 7, margin: int = 20) -> DataFrame:
    """Top-k products per known customer from implicit-feedback ALS, leaving
    out products the customer already bought.

    Every customer first gets ``k + margin`` candidates.  A customer who had
    bought more than ``margin`` of them is asked again for ``k`` plus the
    number of products bought, which always leaves ``k`` unseen products when
    the catalogue has them, so the result is the exact top-k of unseen
    products for everyone.

    ``rank`` and ``alpha`` suit a shop whose customers mostly buy what is
    popular; more factors pay where tastes differ.
    """
    shared_dir(purchases.sparkSession)
    data = interactions(purchases, lines, events).checkpoint()
    # ALS wants int ids; number the distinct ids 0..n-1 with a distributed rank.
    users = global_rank(data.select("user_id").distinct(), [F.col("user_id")], "_u") \
        .select("user_id", (F.col("_u") - 1).cast("int").alias("_u"))
    items = global_rank(data.select("product_id").distinct(), [F.col("product_id")], "_i") \
        .select("product_id", (F.col("_i") - 1).cast("int").alias("_i"))
    indexed = data.join(users, "user_id").join(items, "product_id").select("_u", "_i", "strength")
    als = ALS(userCol="_u", itemCol="_i", ratingCol="strength", implicitPrefs=True,
              rank=rank, maxIter=8, regParam=0.05, alpha=alpha, seed=seed,
              coldStartStrategy="drop", nonnegative=True)
    model = als.fit(indexed)
    seen = (lines.select("order_id", "product_id")
            .join(purchases.select("order_id", "user_id"), "order_id")
            .join(users, "user_id").join(items, "product_id").select("_u", "_i").distinct())
    everyone = model.userFactors.select(F.col("id").alias("_u"), F.lit(k + margin).alias("_wanted"))
    first = best_items(model, everyone).join(seen, ["_u", "_i"], "left_anti").checkpoint()
    n_seen = seen.groupBy("_u").agg(F.count(F.lit(1)).alias("_n_seen"))
    got = first.groupBy("_u").agg(F.count(F.lit(1)).alias("_got"))
    short = (n_seen.filter(F.col("_n_seen") > margin).join(got, "_u", "left")
             .filter(F.coalesce(F.col("_got"), F.lit(0)) < k).select("_u", (F.col("_n_seen") + k).alias("_wanted")).checkpoint())
    fresh = first
    if k + margin < items.count() and not short.isEmpty():
        again = best_items(model, short).join(seen, ["_u", "_i"], "left_anti")
        fresh = first.join(short.select("_u"), "_u", "left_anti").unionByName(again)
    w = Window.partitionBy("_u").orderBy(F.desc("score"), F.asc("_i"))
    top = fresh.withColumn("rec_rank", F.row_number().over(w)).filter(F.col("rec_rank") <= k)
    return (top.join(users, "_u").join(items, "_i")
            .select("user_id", F.col("rec_rank").cast("int").alias("rec_rank"), "product_id", "score"))


def product_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    return product_recommendations_from(*(read_table(spark, folder, t) for t in
                                          ("purchases", "purchase_lines", "web_events")))


# --- customer segments ------------------------------------------------------------------

# Counts are taken as logarithms: a few customers, or a crawler, have thousands
# of times the events of others and would each fill a segment.
SEGMENT_FEATURES = ["log_spend", "log_orders", "recency_days", "log_events", "log_views", "tenure_days"]


def customer_features(purchases: DataFrame, events: DataFrame, accounts: DataFrame,
                      as_of: str = "2026-01-01 00:00:00") -> DataFrame:
    ref = F.to_timestamp(F.lit(as_of + "+00:00"), "yyyy-MM-dd HH:mm:ssXXX")
    orders = (known_buyer_orders(purchases).groupBy("user_id")
              .agg(F.coalesce(F.sum("total_amount"), F.lit(0)).cast("double").alias("spend"),
                   F.count(F.lit(1)).cast("double").alias("n_orders"),
                   F.max("order_ts").alias("_last")))
    browse = (first_arrival(events, ["user_id", "event_type"]).filter(F.col("user_id").isNotNull()).groupBy("user_id")
              .agg(F.count(F.lit(1)).alias("n_events"),
                   F.count(F.when(clean_label("event_type") == "view", 1)).alias("n_views")))
    return (orders.join(browse, "user_id", "left").join(accounts.select("user_id", "signup_ts"), "user_id", "left")
            .select("user_id", F.log1p(F.greatest(F.col("spend"), F.lit(0.0))).alias("log_spend"),
                    F.log1p("n_orders").alias("log_orders"),
                    days_between(ref, F.col("_last")).alias("recency_days"),
                    F.log1p(F.coalesce("n_events", F.lit(0))).alias("log_events"),
                    F.log1p(F.coalesce("n_views", F.lit(0))).alias("log_views"),
                    F.coalesce(days_between(ref, F.col("signup_ts")), F.lit(0.0)).alias("tenure_days")))


def customer_segments_kmeans_from(purchases: DataFrame, events: DataFrame, accounts: DataFrame,
                                  k: int = 5, seed: int = 11) -> DataFrame:
    """Standardized behaviour features per buying customer, clustered with
    k-means; each customer gets a segment and its distance to the centre."""
    feats = customer_features(purchases, events, accounts)
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=SEGMENT_FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment", maxIter=30),
    ])
    model = pipeline.fit(feats)
    centers = model.stages[-1].clusterCenters()
    scored = model.transform(feats)
    centre_rows = scored.sparkSession.createDataFrame(
        [(i, [float(x) for x in c]) for i, c in enumerate(centers)], "segment int, centre array<double>")
    with_centre = scored.join(F.broadcast(centre_rows), "segment")
    dist = F.sqrt(F.aggregate(F.zip_with(vector_to_array("features"), F.col("centre"),
                                         lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda s, x: s + x))
    return with_centre.select("user_id", F.col("segment").cast("int").alias("segment"),
                              *SEGMENT_FEATURES, dist.alias("distance"))


def customer_segments_kmeans(spark: SparkSession, folder: str) -> DataFrame:
    return customer_segments_kmeans_from(*(read_table(spark, folder, t) for t in
                                           ("purchases", "web_events", "accounts")))


# --- review sentiment -------------------------------------------------------------------

def review_rating_classifier_from(reviews: DataFrame, model_path: str | None = None,
                                  metrics_path: str | None = None) -> DataFrame:
    """TF-IDF of words and word pairs plus the language, into a logistic
    regression; trained on reviews whose id is not a multiple of 5 and
    scored on the rest."""
    data = (reviews.filter(F.col("rating").isNotNull())
            .select("review_id", (F.col("rating") >= 4).cast("int").alias("label"),
                    F.concat_ws(" ", F.concat(F.lit("__lang_"), F.coalesce(clean_label("lang"), F.lit("none"))),
                                norm_lower("body")).alias("text")))
    held = F.pmod(F.col("review_id"), F.lit(5)) == 0
    train, test = data.filter(~held), data.filter(held)
    pipeline = Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}\p{N}_]+", toLowercase=True),
        NGram(n=2, inputCol="words", outputCol="bigrams"),
        SQLTransformer(statement="SELECT *, concat(words, bigrams) AS terms FROM __THIS__"),
        HashingTF(inputCol="terms", outputCol="tf", numFeatures=1 << 18),
        IDF(inputCol="tf", outputCol="features", minDocFreq=2),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=60, regParam=0.02,
                           elasticNetParam=0.0),
    ])
    model = pipeline.fit(train)
    if model_path:
        model.write().overwrite().save(model_path)
    scored = model.transform(test).select(
        "review_id", "label", vector_to_array("probability")[1].alias("p_positive"))
    scored = scored.withColumn("predicted", (F.col("p_positive") >= 0.5).cast("int"))
    if metrics_path:
        shared_dir(scored.sparkSession)
        scored = scored.checkpoint()
        auc = BinaryClassificationEvaluator(rawPredictionCol="p_positive", labelCol="label",
                                            metricName="areaUnderROC").evaluate(scored)
        acc = scored.agg(F.avg((F.col("predicted") == F.col("label")).cast("double"))).collect()[0][0]
        n = scored.count()
        scored.sparkSession.createDataFrame([(n, acc, auc)], "n_held_out bigint, accuracy double, auc double") \
            .write.mode("errorifexists").json(metrics_path)
    return scored


def review_rating_classifier(spark: SparkSession, folder: str) -> DataFrame:
    out = new_run_dir(spark, "review_rating_classifier")
    return review_rating_classifier_from(read_table(spark, folder, "product_reviews"),
                                         os.path.join(out, "model"), os.path.join(out, "metrics"))


# --- product demand ---------------------------------------------------------------------

FOUR_WEEKS = 28 * MICROS_PER_DAY


def product_demand_forecast_from(purchases: DataFrame, lines: DataFrame, cutoff: str = "2025-12-04 00:00:00",
                                 periods: int = 13, report_path: str | None = None) -> DataFrame:
    """Units of each product ordered in the four weeks from ``cutoff`` (UTC):
    the forecast, made from earlier orders alone, and what came.

    Most products sell a few units a month, so their last month says little.
    The forecast takes the shop's units from a straight line through the last
    ``periods`` four-week periods and gives each product its share of the
    units sold in them.  The summed error, and that of repeating each
    product's last four weeks, go to ``report_path`` as JSON.
    """
    shared_dir(purchases.sparkSession)
    at = F.to_timestamp(F.lit(cutoff + "+00:00"), "yyyy-MM-dd HH:mm:ssXXX")
    sold = (unique_lines(lines.select("order_id", "line_no", "product_id", "quantity"))
            .join(purchases.select("order_id", "order_ts"), "order_id")
            .withColumn("_ago", F.floor((F.unix_micros(at) - 1 - F.unix_micros("order_ts")) / FOUR_WEEKS)))
    recent = F.when(F.col("_ago").between(0, periods - 1), F.col("quantity"))

    def total(units):
        return F.coalesce(F.sum(units), F.lit(0))

    products = (sold.groupBy("product_id")
                .agg(F.max("_ago").alias("_oldest"), total(recent).alias("_units"),
                     total(recent * (periods - 1 - F.col("_ago"))).alias("_moment"),
                     total(F.when(F.col("_ago") == 0, F.col("quantity"))).alias("_last"),
                     total(F.when(F.col("_ago") == -1, F.col("quantity"))).alias("actual_units"))
                .filter("_oldest >= 0").checkpoint())
    share = F.greatest("_units", F.lit(0))
    units, moment, shares = (x or 0 for x in products.agg(F.sum("_units"), F.sum("_moment"), F.sum(share)).first())
    # Least squares over periods 0, 1, ..., taken one period further.
    middle, spread = (periods - 1) / 2, periods * (periods ** 2 - 1) / 12
    level = max(0.0, units / periods + (periods - middle) * (moment - middle * units) / spread)
    products = products.withColumn("forecast_units", share * F.lit(level / max(shares, 1)))
    if report_path:
        (products.agg(F.sum("actual_units").alias("actual_units"), F.sum("forecast_units").alias("forecast_units"),
                      F.sum(F.abs(F.col("forecast_units") - F.col("actual_units"))).alias("forecast_error"),
                      F.sum(F.abs(F.col("_last") - F.col("actual_units"))).alias("repeated_demand_error"))
         .write.mode("errorifexists").json(report_path))
    return products.select("product_id", "forecast_units", "actual_units")


def product_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return product_demand_forecast_from(read_table(spark, folder, "purchases"), read_table(spark, folder, "purchase_lines"),
                                        report_path=os.path.join(new_run_dir(spark, "product_demand_forecast"), "report"))


# --- where browsing leads ---------------------------------------------------------------

def browse_moves(views: DataFrame, gap: int = SESSION_GAP, bucket: int = HOUR) -> DataFrame:
    """How often users went from one product straight to another, at most
    ``gap`` microseconds later: came_from, product_id and n.

    The view before is in the same time bucket or, as ``gap`` is no longer
    than a bucket, the last of the bucket before; no task sorts all views of
    a user.
    """
    view = F.struct("event_ts", "product_id")
    v = views.withColumn("_b", F.floor(F.unix_micros("event_ts") / bucket))
    last = (v.groupBy("user_id", (F.col("_b") + 1).alias("_b"))
            .agg(F.max_by(view, F.struct("event_ts", "event_id")).alias("_carried")))
    w = Window.partitionBy("user_id", "_b").orderBy("event_ts", "event_id")
    before = F.coalesce("_lag", "_carried")
    return (v.withColumn("_lag", F.lag(view).over(w)).join(last, ["user_id", "_b"], "left")
            .withColumn("_before", before)
            .filter((F.col("_before.product_id") != F.col("product_id"))
                    & (F.unix_micros("event_ts") - F.unix_micros("_before.event_ts") <= gap))
            .groupBy(F.col("_before.product_id").alias("came_from"), "product_id").agg(F.count(F.lit(1)).alias("n")))


def product_browse_rank_from(events: DataFrame, damping: float = 0.85, tolerance: float = 1e-9) -> DataFrame:
    """PageRank of products over the moves between product views.

    Products that nobody moves on from pass their score to all.  Steps repeat
    until no score changes by more than ``tolerance`` of itself; each is
    checkpointed, and only sums come to the driver: scores are joined by
    merging, as a broadcast would send them all through it at every step.
    """
    shared_dir(events.sparkSession)
    views = (typed_events(events, "view").filter(F.col("product_id").isNotNull())
             .select("event_id", "event_ts", "user_id", "product_id").checkpoint())
    moves = browse_moves(views).checkpoint()
    leaving = moves.groupBy("came_from").agg(F.sum("n").alias("_all"))
    links = moves.join(leaving, "came_from").select("came_from", "product_id", (F.col("n") / F.col("_all")).alias("_share")).checkpoint()
    ranks = views.groupBy("product_id").agg(F.count(F.lit(1)).alias("n_views")).checkpoint()
    n = max(ranks.count(), 1)
    ranks, change = ranks.withColumn("score", F.lit(1 / n)), 1.0
    while change > tolerance:
        passed = (links.join(ranks.select(F.col("product_id").alias("came_from"), "score").hint("merge"), "came_from")
                  .groupBy("product_id").agg(F.sum(F.col("score") * F.col("_share")).alias("_in")))
        step = ranks.join(passed.hint("merge"), "product_id", "left").withColumn("_in", F.coalesce("_in", F.lit(0.0))).checkpoint()
        kept_back = 1 - (step.agg(F.sum("_in")).first()[0] or 0.0)
        score = (1 - damping) / n + damping * (F.col("_in") + kept_back / n)
        change = step.agg(F.max(F.abs(score - F.col("score")) / score)).first()[0] or 0.0
        ranks = step.select("product_id", "n_views", score.alias("score"))
    return ranks


def product_browse_rank(spark: SparkSession, folder: str) -> DataFrame:
    return product_browse_rank_from(read_table(spark, folder, "web_events"))
