"""Cart-event streams: shopper sessions split by inactivity, and hourly trending products.

Both jobs read the cart events as a stream and resume after a stop without losing or repeating
events.  Sessions are kept as per-batch Parquet folders under a commit log (see ``store``).  Redelivered events are dropped against the ids already seen; only batches still
inside the lateness allowance are consulted, and events older than the watermark (beyond
the allowance) are not counted.

Sessions: a shopper's events form one session while each gap to the next event is at most
30 minutes.  Open sessions are kept as intervals with their counts; each batch merges its
new events into them.  The watermark is the latest event time seen minus the lateness
allowance (one day); a session is closed and emitted once the watermark has passed its end
by more than the gap, as no later event can reach it any more.

Trending: Spark's own windows and state count the adds per product and clock hour of event time;
each batch writes the counts it changed, and the final report ranks the products of each hour.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import output_dir
from ..sources import tables as T
from .store import (BatchLog, history_for, read_batches, read_parquet_stream, run_available,
                    write_batch)

SESSION_GAP = timedelta(minutes=30)
LATENESS = timedelta(days=1)
TOP_PRODUCTS = 10
ADD = "add_to_cart"

SESSION_SCHEMA = ("shopper_id BIGINT, session_start TIMESTAMP_NTZ, session_end TIMESTAMP_NTZ, "
                  "events BIGINT, adds BIGINT")
SEEN_SCHEMA = "event_id BIGINT"
TREND_SCHEMA = "window_start TIMESTAMP_NTZ, product_id BIGINT, adds BIGINT"


def _watermark(facts: list) -> datetime | None:
    """The latest event time of the committed batches minus the lateness allowance."""
    stamps = [datetime.fromisoformat(r["max_event_ts"]) for r in facts if r["max_event_ts"]]
    return max(stamps) - LATENESS if stamps else None


def _live_batches(facts: list, mark: datetime | None) -> list[int]:
    """Committed batches that may still hold ids of events inside the lateness allowance.

    A batch whose newest event is older than the watermark holds only ids that no allowed
    copy can repeat, so its seen ids need not be read again: the state read per batch stays
    bounded by the allowance instead of growing with the whole stream.
    """
    return sorted(r["batch_id"] for r in facts
                  if mark is None or (r["max_event_ts"] and datetime.fromisoformat(r["max_event_ts"]) >= mark))


def _on_time(events: DataFrame, mark: datetime | None) -> DataFrame:
    """Events not older than the watermark (later ones exceed the lateness allowance)."""
    if mark is None:
        return events
    return events.where(F.col("event_ts") >= F.lit(mark.isoformat(sep=" ")).cast("timestamp_ntz"))


def _batch_max(fresh: DataFrame, facts: list) -> str | None:
    top = fresh.agg(F.max("event_ts").cast("string")).first()[0]
    known = [r["max_event_ts"] for r in facts if r["max_event_ts"]] + ([top] if top else [])
    return max(known, key=datetime.fromisoformat) if known else None


def _fresh_events(batch: DataFrame, seen: DataFrame) -> DataFrame:
    """The batch's events not seen before, one row per event_id: its earliest arrival, with
    copies that arrived together ordered by their other columns, as in the batch dedup."""
    rest = [c for c in ("session_id", "shopper_id", "event_type", "product_id", "order_id", "event_ts")
            if c in batch.columns]
    first = batch.groupBy("event_id").agg(
        F.min_by(F.struct(*rest), F.struct("arrival_ts", *rest)).alias("_e"))
    first = first.select("event_id", "_e.*")
    return first.join(seen, "event_id", "left_anti")


def _merge_within(intervals: DataFrame, keys: list[str], gap: timedelta) -> DataFrame:
    """Merge intervals of the same ``keys`` that lie within ``gap`` of each other."""
    w = Window.partitionBy(*keys).orderBy("session_start", "session_end")
    reach = F.max("session_end").over(w.rowsBetween(Window.unboundedPreceding, -1))
    limit = reach + F.expr(f"INTERVAL {int(gap.total_seconds())} SECONDS")
    starts = F.when(reach.isNull() | (F.col("session_start") > limit), 1).otherwise(0)
    numbered = intervals.withColumn("_new", starts).withColumn(
        "_sid", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*keys, "_sid").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
        F.sum("events").alias("events"), F.sum("adds").alias("adds")).drop("_sid")


def merge_sessions(intervals: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Merge a shopper's intervals (sessions and single events) that lie within ``gap``.

    Merging intervals is associative, so it runs in two steps: first within each shopper and
    day of the interval's start, which spreads a shopper with very many events over many
    tasks, then per shopper over the partial sessions, which joins sessions crossing
    midnight and is far smaller than the events.
    """
    daily = intervals.withColumn("_day", F.to_date("session_start"))
    partial = _merge_within(daily, ["shopper_id", "_day"], gap).drop("_day")
    return _merge_within(partial, ["shopper_id"], gap).select(
        "shopper_id", "session_start", "session_end", "events", "adds")


class SessionStore:
    """Open and closed sessions of a cart-event stream, with seen event ids."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log = BatchLog(spark, self.root)

    def _facts(self):
        facts = self.log.facts()
        return [] if facts is None else facts.select("batch_id", "max_event_ts").collect()

    def merge(self, batch: DataFrame, batch_id: int) -> bool:
        facts = self._facts()
        committed = sorted(r["batch_id"] for r in facts)
        if batch_id in committed:
            return False
        mark = _watermark(facts)
        seen = read_batches(self.spark, f"{self.root}/seen", _live_batches(facts, mark), SEEN_SCHEMA)
        fresh = _on_time(_fresh_events(batch, history_for(seen, batch, ["event_id"])), mark)
        points = fresh.select(
            "shopper_id", F.col("event_ts").alias("session_start"), F.col("event_ts").alias("session_end"),
            F.lit(1).cast("long").alias("events"),
            F.when(F.lower("event_type") == ADD, 1).otherwise(0).cast("long").alias("adds"))
        open_before = read_batches(self.spark, f"{self.root}/open", committed[-1:], SESSION_SCHEMA)
        sessions = merge_sessions(open_before.unionByName(points))
        latest_text = _batch_max(fresh, facts)
        latest = datetime.fromisoformat(latest_text) if latest_text else None
        if latest is None:
            closed_now = F.lit(False)
        else:
            watermark = F.lit((latest - LATENESS).isoformat(sep=" ")).cast("timestamp_ntz")
            closed_now = F.col("session_end") + F.expr(
                f"INTERVAL {int(SESSION_GAP.total_seconds())} SECONDS") < watermark
        sessions = sessions.withColumn("_closed", closed_now)
        write_batch(sessions.where("_closed").drop("_closed"), f"{self.root}/closed", batch_id)
        write_batch(sessions.where(~F.col("_closed")).drop("_closed"), f"{self.root}/open", batch_id)
        write_batch(fresh.select("event_id"), f"{self.root}/seen", batch_id)
        self.log.commit(batch_id, "committed BOOLEAN, max_event_ts STRING",
                        max_event_ts=latest.isoformat(sep=" ") if latest else None)
        return True

    def emitted(self) -> DataFrame:
        """Sessions emitted as closed so far."""
        ids = self.log.committed()
        return read_batches(self.spark, f"{self.root}/closed", ids, SESSION_SCHEMA)

    def sessions(self) -> DataFrame:
        """All sessions: the closed ones and those still open at the latest batch."""
        ids = self.log.committed()
        return self.emitted().unionByName(
            read_batches(self.spark, f"{self.root}/open", ids[-1:], SESSION_SCHEMA))


def hourly_adds(events: DataFrame) -> DataFrame:
    """Cart additions per clock hour and product of a stream of events, redelivered ones counted once.

    Ids are remembered, and hours kept open, for as long as an event may be late.  Watermarks need a
    point in time, so event times, which have no time zone, are taken as UTC in between.
    """
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    adds = events.where((F.lower("event_type") == ADD) & F.col("product_id").isNotNull())
    adds = adds.select("event_id", "product_id", F.timestamp_micros(
        F.timestamp_diff("MICROSECOND", epoch, F.col("event_ts"))).alias("event_time"))
    hour = (F.unix_seconds("hour.start") / 3600).cast("int")
    return (adds.withWatermark("event_time", f"{int(LATENESS.total_seconds())} seconds")
            .dropDuplicatesWithinWatermark(["event_id"])
            .groupBy(F.window("event_time", "1 hour").alias("hour"), "product_id").agg(F.count(F.lit(1)).alias("adds"))
            .select(F.timestamp_add("HOUR", hour, epoch).alias("window_start"), "product_id", "adds"))


def top_products(spark: SparkSession, root: str, n: int = TOP_PRODUCTS) -> DataFrame:
    """The products added most often in each hour, by what ``run_trending`` has written under ``root``."""
    # a count only grows, so its greatest value is its latest
    totals = (spark.read.schema(TREND_SCHEMA).parquet(f"{root}/counts")
              .groupBy("window_start", "product_id").agg(F.max("adds").alias("adds")))
    w = Window.partitionBy("window_start").orderBy(F.col("adds").desc(), F.col("product_id"))
    ranked = totals.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select("window_start", F.col("rank").cast("int").alias("rank"), "product_id", "adds")


def run_sessionization(spark: SparkSession, events_path: str, root: str,
                       max_files: int | None = None) -> SessionStore:
    store = SessionStore(spark, root)
    run_available(read_parquet_stream(spark, events_path, max_files),
                  lambda b, i: store.merge(b, i), f"{root}/_stream")
    return store


def run_trending(spark: SparkSession, events_path: str, root: str, max_files: int | None = None) -> None:
    """Bring the hourly counts under ``root`` up to date with all events that have arrived.

    Each micro-batch writes the counts it changed to a folder of its own.  A batch that is run again
    after a stop replaces its folder, so a restart neither loses nor repeats an event.
    """
    query = (hourly_adds(read_parquet_stream(spark, events_path, max_files)).writeStream.outputMode("update")
             .foreachBatch(lambda batch, number: write_batch(batch, f"{root}/counts", number))
             .option("checkpointLocation", f"{root}/_stream").trigger(availableNow=True).start())
    query.awaitTermination()


def cart_sessionization(spark: SparkSession, base: str) -> DataFrame:
    """Shopper sessions after streaming all cart events."""
    store = run_sessionization(spark, T.table_path(base, "cart_events"), output_dir(spark, "sessions"))
    return store.sessions()


def trending_products_hourly(spark: SparkSession, base: str) -> DataFrame:
    """Top ten added products per event-time hour after streaming all cart events."""
    root = output_dir(spark, "trending")
    run_trending(spark, T.table_path(base, "cart_events"), root)
    return top_products(spark, root)


# DuckDB SQL stating the same results, used by the tests as an independent check.
CART_SESSIONIZATION_SQL = """
WITH ev AS (SELECT event_id, shopper_id, event_type, event_ts FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY arrival_ts, session_id, shopper_id,
    event_type NULLS FIRST, product_id NULLS FIRST, order_id NULLS FIRST, event_ts) AS rn
  FROM cart_events) WHERE rn = 1),
g AS (SELECT *, CASE WHEN lag(event_ts) OVER (PARTITION BY shopper_id ORDER BY event_ts, event_id) IS NULL
                       OR event_ts - lag(event_ts) OVER (PARTITION BY shopper_id ORDER BY event_ts, event_id)
                          > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS new FROM ev),
s AS (SELECT *, sum(new) OVER (PARTITION BY shopper_id ORDER BY event_ts, event_id) AS sid FROM g)
SELECT shopper_id, min(event_ts) AS session_start, max(event_ts) AS session_end, count(*) AS events,
       count(*) FILTER (WHERE lower(event_type) = 'add_to_cart') AS adds
FROM s GROUP BY shopper_id, sid
"""

TRENDING_PRODUCTS_HOURLY_SQL = """
WITH ev AS (SELECT event_id, product_id, event_type, event_ts FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY arrival_ts, session_id, shopper_id,
    event_type NULLS FIRST, product_id NULLS FIRST, order_id NULLS FIRST, event_ts) AS rn
  FROM cart_events) WHERE rn = 1),
c AS (SELECT date_trunc('hour', event_ts) AS window_start, product_id, count(*) AS adds FROM ev
      WHERE lower(event_type) = 'add_to_cart' AND product_id IS NOT NULL GROUP BY 1, 2)
SELECT window_start, CAST(rank AS INTEGER) AS rank, product_id, adds FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY adds DESC, product_id) AS rank FROM c)
WHERE rank <= 10
"""
