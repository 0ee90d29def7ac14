"""Reminders of abandoned carts: the products left in each cart that ended without a checkout.

A cart is the events of one shopper and session.  Spark keeps it as a session window, which ends a day
after the cart's last event, and hands it over once, when the watermark has passed that end.  The
checkpoint holds the open carts, so a stopped job goes on where it was.

A watermark only moves with newer events.  So that a quiet feed doesn't keep carts open, the job also
reads a clock: ``tick`` adds a point in time to it, which counts like an event without a cart.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import output_dir
from ..sources import tables as T
from .cart import ADD, LATENESS
from .store import read_parquet_stream, write_batch

CART_PAUSE = timedelta(days=1)
REMOVE, CHECKOUT = "remove_from_cart", "checkout"
REMINDER_SCHEMA = "shopper_id BIGINT, session_id STRING, product_id BIGINT, added_at TIMESTAMP_NTZ"
CLOCK_SCHEMA = "event_ts TIMESTAMP_NTZ"


def tick(spark: SparkSession, root: str, *now: datetime) -> None:
    """Tell the job under ``root`` that all events of more than a day before ``now`` have arrived."""
    spark.createDataFrame([(t,) for t in now], CLOCK_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/clock")


def ended_carts(events: DataFrame, clock: DataFrame) -> DataFrame:
    """Carts of a stream of events that are over: whether they were checked out, and all their changes.

    Changes are kept as a set, so redelivered events leave no trace.  Watermarks need a point in time,
    so event times, which have no time zone, are taken as UTC.
    """
    kind = F.lower("event_type")
    events = events.select("shopper_id", "session_id", "product_id", "event_ts", kind.alias("kind"))
    micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("event_ts"))
    change = F.when(F.col("kind").isin(ADD, REMOVE) & F.col("product_id").isNotNull(),
                    F.struct("product_id", "event_ts", (F.col("kind") == REMOVE).alias("removed")))
    return (events.unionByName(clock, allowMissingColumns=True).withColumn("event_time", F.timestamp_micros(micros))
            .withWatermark("event_time", f"{int(LATENESS.total_seconds())} seconds")
            .groupBy("shopper_id", "session_id", F.session_window("event_time", f"{int(CART_PAUSE.total_seconds())} seconds"))
            .agg(F.max(F.coalesce(F.col("kind") == CHECKOUT, F.lit(False))).alias("bought"), F.collect_set(change).alias("changes")))


def left_over(carts: DataFrame) -> DataFrame:
    """The products still in the carts that were not checked out, and when they were added.

    Of changes at the same time, a removal is the later one.
    """
    changes = carts.where("not bought").select("shopper_id", "session_id", F.explode("changes").alias("c"))
    last = F.max(F.struct("c.event_ts", "c.removed")).alias("last")
    return (changes.groupBy("shopper_id", "session_id", "c.product_id").agg(last).where("not last.removed")
            .select("shopper_id", "session_id", "product_id", F.col("last.event_ts").alias("added_at")))


def run_reminders(spark: SparkSession, events_path: str, root: str, max_files: int | None = None) -> None:
    """Write reminders under ``root`` for the carts that have ended by the events and ticks so far.

    Each micro-batch has a folder of its own, which it replaces if it is run again after a stop.
    """
    tick(spark, root)
    clock = spark.readStream.schema(CLOCK_SCHEMA).parquet(f"{root}/clock")
    query = (ended_carts(read_parquet_stream(spark, events_path, max_files), clock).writeStream.outputMode("append")
             .foreachBatch(lambda carts, number: write_batch(left_over(carts), f"{root}/reminders", number))
             .option("checkpointLocation", f"{root}/_stream").trigger(availableNow=True).start())
    query.awaitTermination()


def reminders(spark: SparkSession, root: str) -> DataFrame:
    """All reminders written so far."""
    return spark.read.schema(REMINDER_SCHEMA).parquet(f"{root}/reminders").drop("batch_id")


def abandoned_cart_reminders(spark: SparkSession, base: str) -> DataFrame:
    """Reminders after streaming all cart events and letting the time run until every cart is over."""
    root = output_dir(spark, "reminders")
    run_reminders(spark, T.table_path(base, "cart_events"), root)
    last = T.cart_events(spark, base, "event_ts").agg(F.max("event_ts")).first()[0]
    if last:
        tick(spark, root, last + CART_PAUSE + LATENESS + timedelta(seconds=1))
        run_reminders(spark, T.table_path(base, "cart_events"), root)
    return reminders(spark, root)


# DuckDB SQL stating the same result.
ABANDONED_CART_REMINDERS_SQL = """
WITH e AS (SELECT *, lower(event_type) AS kind FROM cart_events),
open AS (SELECT shopper_id, session_id FROM e GROUP BY 1, 2 HAVING count(*) FILTER (WHERE kind = 'checkout') = 0),
last AS (SELECT shopper_id, session_id, product_id, max(event_ts) FILTER (WHERE kind = 'add_to_cart') AS added_at,
                max(event_ts) FILTER (WHERE kind = 'remove_from_cart') AS removed_at
         FROM e JOIN open USING (shopper_id, session_id) WHERE product_id IS NOT NULL GROUP BY 1, 2, 3)
SELECT shopper_id, session_id, product_id, added_at FROM last
WHERE added_at IS NOT NULL AND (removed_at IS NULL OR removed_at < added_at)
"""
