"""Where visitors come from, what they look at in a row, and which stores
they share."""

from __future__ import annotations

import posixpath

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.functions.text import clean_label
from kestrel.functions.time import utc_month
from kestrel.operators.dedup import first_arrival
from kestrel.operators.temporal import DAY, sessionize
from kestrel.plans.clickstream import SESSION_GAP, typed_events
from kestrel.session import new_run_dir, shared_dir
from kestrel.sources.tables import read_table
from kestrel.sources.versions import publish, read_current

# --- users that stores share ----------------------------------------------------

SKETCH_SIZE = 14  # up to 2**14 users a sketch: shared users are off by a standard error of 0.8% of sqrt(shared * all)


def store_month_sketches(events: DataFrame) -> DataFrame:
    """A Theta sketch of the known users of each store and month."""
    return (events.filter(F.col("event_ts").isNotNull() & F.col("user_id").isNotNull() & F.col("store_id").isNotNull())
            .groupBy("store_id", utc_month("event_ts").alias("month")).agg(F.theta_sketch_agg("user_id", SKETCH_SIZE).alias("users")))


def audience_overlap_from(sketches: DataFrame, first: str | None = None, last: str | None = None) -> DataFrame:
    """Estimated users of every two stores, and users they share, from the
    stored sketches of the months from ``first`` to ``last`` (as '2025-01')."""
    month = F.date_format("month", "yyyy-MM")
    chosen = sketches.filter((F.lit(first).isNull() | (month >= F.lit(first))) & (F.lit(last).isNull() | (month <= F.lit(last))))
    stores = chosen.groupBy("store_id").agg(F.theta_union_agg("users", SKETCH_SIZE).alias("users"))
    a = stores.select(F.col("store_id").alias("store_a"), F.col("users").alias("_a"))
    b = stores.select(F.col("store_id").alias("store_b"), F.col("users").alias("_b"))
    # One row per store, whose number does not grow with the events.
    further = F.collect_list("store_id").over(Window.orderBy("store_id").rowsBetween(1, Window.unboundedFollowing))
    pairs = stores.select(F.col("store_id").alias("store_a"), further.alias("_further")).select("store_a", F.explode("_further").alias("store_b"))
    return (pairs.join(a, "store_a").join(b, "store_b")
            .select("store_a", "store_b", F.theta_sketch_estimate("_a").cast("double").alias("users_a"),
                    F.theta_sketch_estimate("_b").cast("double").alias("users_b"),
                    F.theta_sketch_estimate(F.theta_intersection("_a", "_b")).cast("double").alias("users_both")))


def audience_overlap(spark: SparkSession, folder: str, root: str | None = None, first: str | None = None,
                     last: str | None = None) -> DataFrame:
    """Users that stores share in a range of months.  The sketches are stored
    below ``root``; once there, any range is answered from them alone."""
    path = posixpath.join(root or new_run_dir(spark, "audience_overlap"), "sketches")
    sketches = read_current(spark, path)
    if sketches is None:
        sketches = publish(store_month_sketches(read_table(spark, folder, "web_events")), path)
    return audience_overlap_from(sketches, first, last)


# --- products viewed in a row ----------------------------------------------------

def browse_sequences_from(events: DataFrame, min_visits: int = 5) -> DataFrame:
    """Product sequences that occur in at least ``min_visits`` visits.
    ``confidence`` is how often the last product follows where the ones before
    it occur.

    Sequences grow by one product at a time, as in PrefixSpan: each visit keeps
    the earliest place where a sequence ends in it, and only what it views
    after that place can follow.  So a visit meets its own sequences alone,
    however many others are common.
    """
    shared_dir(events.sparkSession)
    visit = ["user_id", "session_index"]
    views = typed_events(events, "view").filter("product_id is not null").select("event_id", "event_ts", "user_id", "product_id").checkpoint()
    views = (sessionize(views, "user_id", "event_ts", "event_id", SESSION_GAP)
             .select(*visit, "event_seq", F.col("product_id").alias("next")).checkpoint())
    ends = views.select(*visit, F.array("next").alias("products"), F.lit(None).cast("bigint").alias("n_before"), "event_seq")
    found = None
    while True:
        ends = ends.groupBy(*visit, "products", "n_before").agg(F.min("event_seq").alias("_end")).checkpoint()
        common = ends.groupBy("products", "n_before").agg(F.count("*").alias("n_visits")).filter(F.col("n_visits") >= min_visits).checkpoint()
        if found is None:
            views = views.join(common.select(F.col("products")[0].alias("next")), "next", "left_semi").checkpoint()
            found = common.limit(0)
        else:
            found = found.unionByName(common)
        if common.isEmpty():
            break
        ends = (ends.drop("n_before").join(common.select("products", F.col("n_visits").alias("n_before")), "products")
                .join(views, visit).filter(F.col("event_seq") > F.col("_end"))
                .select(*visit, F.concat("products", F.array("next")).alias("products"), "n_before", "event_seq"))
    return found.select("products", F.size("products").alias("n_products"), "n_visits", (F.col("n_visits") / F.col("n_before")).alias("confidence"))


def browse_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Orders in which visitors commonly view products."""
    return browse_sequences_from(read_table(spark, folder, "web_events"))


# --- what each referring site adds to sales -----------------------------------------

START, SOLD, LOST = "start", "sold", "lost"


def journey_moves(events: DataFrame) -> DataFrame:
    """How often journeys move from one state to the next: ``source`` and
    ``target`` are channels' hosts with a leading '@', or start, sold or lost.

    The step before each event is found within its user's day; a row per user
    and day carries the last step to the next day.
    """
    host = F.lower(F.regexp_extract("referrer", r"://([^/?#]*)", 1))
    sale = F.coalesce(clean_label("event_type") == "purchase", F.lit(False))
    steps = (first_arrival(events, ["event_ts", "user_id", "event_type", "referrer"])
             .filter(F.col("event_ts").isNotNull() & F.col("user_id").isNotNull() & (sale | (host != "")))
             .select("user_id", F.struct("event_ts", "event_id").alias("at"), F.floor(F.unix_micros("event_ts") / DAY).alias("day"),
                     F.when(sale, SOLD).otherwise(F.concat(F.lit("@"), host)).alias("step")))
    in_day = Window.partitionBy("user_id", "day").orderBy("at")
    days = (steps.groupBy("user_id", "day").agg(F.max_by("step", "at").alias("last"))
            .select("user_id", "day", F.lag("last").over(Window.partitionBy("user_id").orderBy("day")).alias("carried")))
    before = F.coalesce("before", "carried", F.lit(START))
    moves = (steps.withColumn("before", F.lag("step").over(in_day)).join(days, ["user_id", "day"])
             .select(F.when(before == SOLD, START).otherwise(before).alias("source"), F.col("step").alias("target"))
             .filter(~((F.col("source") == START) & (F.col("target") == SOLD))))  # a sale without touches
    ends = (steps.groupBy("user_id").agg(F.max_by("step", "at").alias("source")).filter(F.col("source") != SOLD)
            .select("source", F.lit(LOST).alias("target")))
    return moves.unionByName(ends).groupBy("source", "target").agg(F.count("*").alias("n"))


def removal_effects(moves: list[tuple[str, str, int]]) -> dict[str, float]:
    """What share of sold journeys would be lost without each channel.

    With N the expected visits of each channel from each channel, a journey
    ever reaches c with N[start, c] / N[c, c], and is sold from there with the
    channel's own chance; without c, just these sales are gone.
    """
    channels = sorted({s for s, _, _ in moves} - {START})
    place = {c: i for i, c in enumerate(channels)}
    total = {}
    for source, _, n in moves:
        total[source] = total.get(source, 0) + n
    step, sold, start = np.zeros((len(channels), len(channels))), np.zeros(len(channels)), np.zeros(len(channels))
    for source, target, n in moves:
        if source == START:
            start[place[target]] = n / total[source]
        elif target == SOLD:
            sold[place[source]] = n / total[source]
        elif target != LOST:
            step[place[source], place[target]] = n / total[source]
    visits = np.linalg.inv(np.eye(len(channels)) - step)
    from_channel, reached = visits @ sold, (start @ visits) / np.diag(visits)
    return dict(zip(channels, (reached * from_channel / (start @ from_channel)).tolist(), strict=True))


def channel_attribution_markov_from(events: DataFrame) -> DataFrame:
    """Sales shared out among referring sites by an absorbing Markov chain.

    Spark counts the moves between sites; their matrix is solved on the
    driver, so its size is the square of the number of sites.
    """
    moves = [tuple(r) for r in journey_moves(events).collect()]
    touches, sales = {}, sum(n for _, target, n in moves if target == SOLD)
    for source, _, n in moves:
        if source != START:
            touches[source] = touches.get(source, 0) + n
    effects = removal_effects(moves) if sales else {}
    total = sum(effects.values())
    rows = [(c[1:], n, effects.get(c), sales * effects[c] / total if effects else None) for c, n in sorted(touches.items())]
    return events.sparkSession.createDataFrame(rows, "channel string, n_touches bigint, removal_effect double, sales double")


def channel_attribution_markov(spark: SparkSession, folder: str) -> DataFrame:
    """What each referring site adds to sales, over whole customer journeys."""
    return channel_attribution_markov_from(read_table(spark, folder, "web_events"))
