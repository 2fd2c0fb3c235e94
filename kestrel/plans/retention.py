"""Whether and when customers come back."""

from __future__ import annotations

import datetime as dt
import functools
import posixpath

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.functions.text import clean_label
from kestrel.functions.time import MICROS_PER_DAY
from kestrel.operators.ranking import top_k_per_group
from kestrel.session import new_run_dir, shared_dir
from kestrel.sources.tables import read_table
from kestrel.sources.versions import publish


def kept_orders(purchases: DataFrame) -> DataFrame:
    """Orders of known users that were not cancelled."""
    return purchases.filter(F.col("user_id").isNotNull() & F.coalesce(clean_label("status") != "cancelled", F.lit(True)))


def reorder_survival_from(purchases: DataFrame) -> DataFrame:
    """The Kaplan-Meier estimate of the share of customers without a second
    order after any number of days.  Customers with one order count for as
    long as they could be observed."""
    orders = kept_orders(purchases)
    first_two = top_k_per_group(orders.select("user_id", "order_ts", "order_id"), ["user_id"], [F.col("order_ts"), F.col("order_id")], 2)
    end = orders.agg(F.max("order_ts").alias("end")).first()["end"]
    until = F.when(F.count("*") > 1, F.max("order_ts")).otherwise(F.lit(end))
    days = (F.unix_micros(until) - F.unix_micros(F.min("order_ts"))) / MICROS_PER_DAY
    per_user = first_two.groupBy("user_id").agg(F.floor(days).cast("int").alias("days"), (F.count("*") > 1).alias("reordered"))
    per_day = per_user.groupBy("days").agg(F.count_if("reordered").alias("n_reordered"), F.count_if(~F.col("reordered")).alias("n_censored"))
    # One row per day of the period, so one task can add them up.
    longer = Window.orderBy(F.desc("days")).rowsBetween(Window.unboundedPreceding, 0)
    shorter = Window.orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    at_risk = per_day.withColumn("n_at_risk", F.sum(F.col("n_reordered") + F.col("n_censored")).over(longer))
    return (at_risk.withColumn("survival", F.product(1 - F.col("n_reordered") / F.col("n_at_risk")).over(shorter))
            .select("days", "n_at_risk", "n_reordered", "n_censored", "survival"))


def reorder_survival(spark: SparkSession, folder: str) -> DataFrame:
    """Share of customers who have not ordered again after any number of days."""
    return reorder_survival_from(read_table(spark, folder, "purchases"))


# --- who will order again -----------------------------------------------------------

WINDOW_DAYS = 28
EVENT_DAYS = (7, 28, 91)
ORDER_DAYS = (28, 91, 182)
# What is counted up to a cutoff; the model takes the logarithm of each plus one.
FEATURES = ["n_orders", "since_last", "since_first", "mean_gap", "spend", *[f"orders_{d}" for d in ORDER_DAYS], *[f"events_{d}" for d in EVENT_DAYS], "carts"]


def customers_at(orders: DataFrame, events: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """What was known of each customer at ``cutoff``, and whether they ordered
    within ``WINDOW_DAYS`` after it."""
    at = F.lit(cutoff.replace(tzinfo=dt.timezone.utc))

    def within(ts: str, days: int) -> Column:
        return F.col(ts) >= at - F.expr(f"INTERVAL {days} DAYS")

    def days_ago(ts: Column) -> Column:
        return (F.unix_micros(at) - F.unix_micros(ts)) / MICROS_PER_DAY

    bought = (orders.filter(F.col("order_ts") < at).groupBy("user_id")
              .agg(F.count("*").alias("n_orders"), days_ago(F.max("order_ts")).alias("since_last"), days_ago(F.min("order_ts")).alias("since_first"),
                   F.coalesce(F.sum("total_amount"), F.lit(0)).cast("double").alias("spend"),
                   *[F.count_if(within("order_ts", d)).alias(f"orders_{d}") for d in ORDER_DAYS])
              .withColumn("mean_gap", F.col("since_first") / F.col("n_orders")))
    seen = (events.filter((F.col("ingest_ts") < at) & within("ingest_ts", max(EVENT_DAYS)) & F.col("user_id").isNotNull()).groupBy("user_id")
            .agg(*[F.count_if(within("ingest_ts", d)).alias(f"events_{d}") for d in EVENT_DAYS],
                 F.count_if(clean_label("event_type") == "add_to_cart").alias("carts")))
    later = (orders.filter((F.col("order_ts") >= at) & (F.col("order_ts") < at + F.expr(f"INTERVAL {WINDOW_DAYS} DAYS")))
             .select("user_id").distinct().withColumn("ordered", F.lit(True)))
    wide = bought.join(seen, "user_id", "left").join(later, "user_id", "left")
    return wide.select("user_id", F.coalesce("ordered", F.lit(False)).alias("ordered"),
                       F.array(*[F.log1p(F.greatest(F.coalesce(f, F.lit(0)).cast("double"), F.lit(0.0))) for f in FEATURES]).alias("known"))


def reorder_propensity_from(purchases: DataFrame, events: DataFrame, cutoff: dt.datetime, model_path: str, report_path: str,
                            periods: int = 6) -> DataFrame:
    """The chance of each customer to order within four weeks after ``cutoff``.

    A logistic regression learns from ``periods`` earlier cutoffs, four weeks
    apart, each with what was known then and the orders of the four weeks
    after it; all of them end by ``cutoff``.  The model is saved, and a report
    sets its area under the ROC curve beside that of the order count.
    """
    shared_dir(purchases.sparkSession)
    orders = kept_orders(purchases).select("user_id", "order_ts", "total_amount")
    events = events.select("user_id", "ingest_ts", "event_type")
    before = orders.filter(F.col("order_ts") < F.lit(cutoff.replace(tzinfo=dt.timezone.utc)))
    past = [customers_at(before, events, cutoff - dt.timedelta(days=WINDOW_DAYS * (i + 1))) for i in range(periods)]
    learned = functools.reduce(DataFrame.unionByName, past).select(array_to_vector("known").alias("features"), F.col("ordered").cast("double").alias("label")).checkpoint()
    now = customers_at(orders, events, cutoff).withColumn("features", array_to_vector("known"))
    if learned.select("label").distinct().count() < 2:  # nothing to tell apart yet
        return now.select("user_id", F.lit(0.0).alias("p_order"), "ordered")
    model = LogisticRegression(regParam=0.001).fit(learned)
    model.write().overwrite().save(model_path)
    scored = publish(model.transform(now).select("user_id", vector_to_array("probability")[1].alias("p_order"), "ordered",
                                                 F.expr("known[0]").alias("n_orders")), report_path + "_scores")
    labelled = scored.withColumn("label", F.col("ordered").cast("double"))
    areas = [float(BinaryClassificationEvaluator(rawPredictionCol=c).evaluate(labelled)) for c in ("p_order", "n_orders")]
    publish(scored.sparkSession.createDataFrame([(cutoff, *areas)], "cutoff timestamp_ntz, auc double, auc_order_count double"), report_path)
    return scored.drop("n_orders")


def reorder_propensity(spark: SparkSession, folder: str, cutoff: dt.datetime = dt.datetime(2025, 12, 4), root: str | None = None) -> DataFrame:
    """Which customers will order again within four weeks; the model and its
    report are kept below ``root``."""
    root = root or new_run_dir(spark, "reorder_propensity")
    return reorder_propensity_from(read_table(spark, folder, "purchases"), read_table(spark, folder, "web_events"), cutoff,
                                   posixpath.join(root, "model"), posixpath.join(root, "report"))
