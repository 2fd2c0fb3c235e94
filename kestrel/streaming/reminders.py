"""Reminders of carts that were left, from the event stream."""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.functions.text import clean_label
from kestrel.operators.dedup import first_by
from kestrel.operators.temporal import DAY, HOUR, interval_join
from kestrel.session import new_run_dir
from kestrel.sources.tables import read_or_none
from kestrel.streaming.arrivals import not_yet_seen
from kestrel.streaming.common import run_available, table_stream, write_batch

REMINDER = "event_id bigint, user_id bigint, reminder_ts timestamp, product_ids array<bigint>"


def cart_events(events: DataFrame) -> DataFrame:
    """Additions to carts and purchases of known users."""
    kind = clean_label("event_type")
    return (events.filter(F.col("event_ts").isNotNull() & F.col("user_id").isNotNull()
                          & ((kind == "purchase") | ((kind == "add_to_cart") & F.col("product_id").isNotNull())))
            .select("event_id", "event_ts", "ingest_ts", "user_id",
                    F.when(kind == "add_to_cart", F.col("product_id")).alias("product_id"), (kind == "purchase").alias("bought")))


def _moved(c: Column | str, micros: int) -> Column:
    return F.timestamp_micros(F.unix_micros(c) + micros)


def cart_reminders(carts: DataFrame, after: Column, until: Column, idle: int, keep: int) -> DataFrame:
    """The reminders that fall due after ``after`` (null: ever) and by ``until``.

    A reminder is due ``idle`` microseconds after an addition, if by then no
    later addition or purchase of the user had arrived.  The least arrival
    time of all later events tells; it is found per user and day, and a row
    per user and day carries it to earlier days.  Only for due reminders are
    the user's events of the last ``keep`` microseconds looked at, for the
    products: those added since the last purchase.
    """
    carts = carts.withColumn("_day", F.floor(F.unix_micros("event_ts") / DAY))
    later = Window.partitionBy("user_id", "_day").orderBy(F.desc("event_ts"), F.desc("event_id")).rowsBetween(Window.unboundedPreceding, -1)
    later_days = Window.partitionBy("user_id").orderBy(F.desc("_day")).rowsBetween(Window.unboundedPreceding, -1)
    days = (carts.groupBy("user_id", "_day").agg(F.min("ingest_ts").alias("_heard"))
            .select("user_id", "_day", F.min("_heard").over(later_days).alias("_heard_after")))
    heard = F.least("_heard", "_heard_after")  # of whichever is not null
    due = (carts.withColumn("_heard", F.min("ingest_ts").over(later)).filter(~F.col("bought")).join(days, ["user_id", "_day"])
           .withColumn("reminder_ts", _moved("event_ts", idle))
           .filter((F.col("ingest_ts") <= F.col("reminder_ts")) & (F.col("reminder_ts") <= until)
                   & (after.isNull() | (F.col("reminder_ts") > after)) & (heard.isNull() | (heard > F.col("reminder_ts"))))
           .select(F.col("event_id").alias("reminder_id"), "user_id", "reminder_ts"))
    known = interval_join(due, carts.drop("_day"), "user_id", "reminder_ts", "event_ts", before=keep).filter("ingest_ts <= reminder_ts")
    latest = (known.groupBy("reminder_id", "user_id", "reminder_ts", "product_id").agg(F.max(F.struct("event_ts", "event_id")).alias("at"), F.max("bought").alias("bought"))
              .groupBy("reminder_id", "user_id", "reminder_ts")
              .agg(F.max(F.when(F.col("bought"), F.col("at"))).alias("sold"), F.collect_list(F.when(~F.col("bought"), F.struct("product_id", "at"))).alias("added")))
    open_products = F.filter("added", lambda a: F.col("sold").isNull() | (a["at"] > F.col("sold")))
    return latest.select(F.col("reminder_id").alias("event_id"), "user_id", "reminder_ts", F.array_sort(open_products["product_id"]).alias("product_ids"))


def stream_cart_reminders(spark: SparkSession, folder: str, root: str | None = None, max_files_per_trigger: int | None = None,
                          idle: int = 24 * HOUR, keep: int = 7 * DAY) -> DataFrame:
    """Remind known users of a cart that nothing has happened to for ``idle``.

    The clock is the latest arrival time in the stream, whose files must come
    in order of arrival.  A batch writes the reminders that fell due since the
    batch before, in a folder that a replay replaces, so none is issued twice.
    Between batches only cart events of the last ``keep`` are held; two folders
    take turns, so the last state is there until the next one is written.  The
    ids of all events are logged, to know a later copy of one; the log is read
    as far back as ``arrivals.LOOK_BACK_DAYS``, and older parts can be removed.
    """
    root = root or new_run_dir(spark, "stream_cart_reminders")
    seen, reminders = posixpath.join(root, "seen"), posixpath.join(root, "reminders")

    def slot(name: str, batch_id: int) -> str:
        return posixpath.join(root, name, f"slot{batch_id % 2}")

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        fresh = not_yet_seen(batch, read_or_none(spark, seen), batch_id).persist()
        write_batch(fresh.select("event_id", "ingest_ts"), seen, batch_id)
        clock, held = (read_or_none(spark, slot(name, batch_id - 1)) if batch_id else None for name in ("clock", "carts"))
        before = clock.first()["now"] if clock is not None else None
        now = max((t for t in (before, batch.agg(F.max("ingest_ts")).first()[0]) if t), default=None)
        carts = cart_events(fresh)
        carts = (first_by(carts.unionByName(held), ["event_id"], "ingest_ts") if held is not None else carts).persist()
        write_batch(cart_reminders(carts, F.lit(before).cast("timestamp"), F.lit(now).cast("timestamp"), idle, keep), reminders, batch_id)
        (carts.filter(F.col("event_ts") >= _moved(F.lit(now).cast("timestamp"), -keep)).write.mode("overwrite").parquet(slot("carts", batch_id)))
        spark.createDataFrame([(now,)], "now timestamp").coalesce(1).write.mode("overwrite").parquet(slot("clock", batch_id))
        for frame in (carts, fresh, batch):
            frame.unpersist()

    columns = ["event_id", "event_ts", "ingest_ts", "user_id", "event_type", "product_id"]
    run_available(table_stream(spark, folder, "web_events", max_files_per_trigger).select(*columns), posixpath.join(root, "checkpoint"), "append", apply)
    issued = read_or_none(spark, reminders)
    return spark.createDataFrame([], REMINDER) if issued is None else issued.drop("batch_id")
