"""Streaming and incremental jobs over tables split into arrival-ordered files: results equal
the batch answers, and reruns and restarts neither lose nor double-count rows."""

from __future__ import annotations

import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from basketry.operators import pairs as P
from basketry.streaming import cart as CS
from basketry.streaming import orders as O

from .conftest import assert_same_rows


def split_by_arrival(spark, path: str, column: str, parts: int) -> str:
    """Write the table as ``parts`` files in arrival order, one write after another."""
    df = spark.read.parquet(path)
    folder = tempfile.mkdtemp(prefix="arrivals-")
    bounds = df.select(F.percentile_approx(F.unix_micros(F.col(column).cast("timestamp")),
                                           [i / parts for i in range(1, parts)], 10000)).first()[0]
    edges = [None, *bounds, None]
    micros = F.unix_micros(F.col(column).cast("timestamp"))
    for i in range(parts):
        cond = F.lit(True)
        if edges[i] is not None:
            cond = cond & (micros > edges[i])
        if edges[i + 1] is not None:
            cond = cond & (micros <= edges[i + 1])
        df.where(cond).coalesce(1).write.parquet(f"{folder}/part{i:03d}")
        time.sleep(0.05)
    return folder


def flat_files(folder: str) -> str:
    """A folder holding the part files directly (the stream reads one folder)."""
    out = tempfile.mkdtemp(prefix="stream-in-")
    n = 0
    for sub in sorted(os.listdir(folder)):
        for f in sorted(os.listdir(os.path.join(folder, sub))):
            if f.endswith(".parquet"):
                os.link(os.path.join(folder, sub, f), os.path.join(out, f"{n:05d}.parquet"))
                os.utime(os.path.join(out, f"{n:05d}.parquet"), (1_000_000 + n, 1_000_000 + n))
                n += 1
    return out


@pytest.fixture(scope="module")
def line_files(spark, sf001):
    return flat_files(split_by_arrival(spark, f"{sf001}/order_lines.parquet", "ingested_at", 5))


@pytest.fixture(scope="module")
def event_files(spark, sf001):
    return flat_files(split_by_arrival(spark, f"{sf001}/cart_events.parquet", "arrival_ts", 4))


def test_current_orders_any_order(spark, sf001):
    log = spark.read.parquet(f"{sf001}/order_headers.parquet")
    split = F.pmod(F.xxhash64("updated_at"), F.lit(3))
    for order, ids in (([0, 1, 2], [0, 1, 2]), ([2, 1, 0, 2, 0], range(5)), ([0, 1, 2], [7, 3, 5])):
        table = O.CurrentOrders(spark, tempfile.mkdtemp(prefix="co-"), buckets=4)
        for i, part in zip(ids, order):
            table.upsert(log.where(split == part), i)
        assert_same_rows(table.read(), O.ORDER_HEADERS_CURRENT_UPSERT_SQL, sf001)


def test_sessions_across_batches(spark, sf001, event_files):
    root = os.path.join(tempfile.mkdtemp(prefix="se-"), "store")
    store = CS.run_sessionization(spark, event_files, root, max_files=1)
    assert len(store.log.committed()) == 4
    assert_same_rows(store.sessions(), CS.CART_SESSIONIZATION_SQL, sf001)
    assert store.emitted().count() > 0
    CS.run_sessionization(spark, event_files, root, max_files=1)
    assert_same_rows(store.sessions(), CS.CART_SESSIONIZATION_SQL, sf001)


def test_trending_across_batches_and_restarts(spark, sf001, event_files):
    root = os.path.join(tempfile.mkdtemp(prefix="tr-"), "store")
    CS.run_trending(spark, event_files, root, max_files=1)
    assert_same_rows(CS.top_products(spark, root), CS.TRENDING_PRODUCTS_HOURLY_SQL, sf001)
    # a stop after the last batch was written, but before it was committed
    commits = os.path.join(root, "_stream", "commits")
    last = max((name for name in os.listdir(commits) if name.isdigit()), key=int)
    assert int(last) > 1
    for name in (last, f".{last}.crc"):
        os.remove(os.path.join(commits, name))
    CS.run_trending(spark, event_files, root, max_files=1)
    assert_same_rows(CS.top_products(spark, root), CS.TRENDING_PRODUCTS_HOURLY_SQL, sf001)


def test_cart_state_bounded_by_allowance(spark):
    # made-up cart events: times are chosen to straddle the one-day lateness allowance
    from datetime import datetime
    cols = "event_id BIGINT, shopper_id BIGINT, event_type STRING, product_id BIGINT, event_ts TIMESTAMP_NTZ, arrival_ts TIMESTAMP_NTZ"

    d = datetime
    batches = [
        [(1, 7, "add_to_cart", 5, d(2025, 1, 1, 10), d(2025, 1, 1, 10))],
        [(2, 7, "add_to_cart", 5, d(2025, 1, 5, 10), d(2025, 1, 5, 10))],
        # the watermark that the batch above sets drops late events from the batch after this one on
        [(5, 7, "add_to_cart", 5, d(2025, 1, 5, 10, 30), d(2025, 1, 5, 10, 30))],
        # event 3 is older than the watermark (day 4, 10:00): beyond the allowance, not counted;
        # event 4 is inside it and counts once although delivered twice
        [(3, 7, "add_to_cart", 5, d(2025, 1, 2, 10), d(2025, 1, 5, 11)),
         (4, 7, "ADD_TO_CART", 5, d(2025, 1, 4, 12), d(2025, 1, 5, 11))],
        [(4, 7, "add_to_cart", 5, d(2025, 1, 4, 12), d(2025, 1, 5, 12))]]
    folder, root = tempfile.mkdtemp(prefix="late-events-"), tempfile.mkdtemp(prefix="allow-")
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, cols).coalesce(1).write.parquet(f"{folder}/part{i:03d}")
    CS.run_trending(spark, flat_files(folder), root, max_files=1)
    got = sorted((r["window_start"], r["adds"]) for r in CS.top_products(spark, root).collect())
    assert got == [(d(2025, 1, 1, 10), 1), (d(2025, 1, 4, 12), 1), (d(2025, 1, 5, 10), 2)]


def test_a_table_folder_named_like_a_file_is_streamed(spark, sf0001):
    base = tempfile.mkdtemp(prefix="tables-")
    spark.read.parquet(f"{sf0001}/cart_events.parquet").repartition(3).write.parquet(f"{base}/cart_events.parquet")
    assert_same_rows(CS.trending_products_hourly(spark, base), CS.TRENDING_PRODUCTS_HOURLY_SQL, sf0001)
