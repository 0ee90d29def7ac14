"""Cart reminders over several batches and stops, and the assortment and replenishment jobs."""

from __future__ import annotations

import os
import tempfile
from datetime import date, datetime, timedelta

import pytest

from basketry.plans import assortment as A
from basketry.streaming import reminders as R

from .conftest import assert_same_rows
from .test_streaming import event_files

EVENTS = "event_id BIGINT, session_id STRING, shopper_id BIGINT, event_type STRING, product_id BIGINT, event_ts TIMESTAMP_NTZ"
CASES = [(A, "store_assortment_gaps"), (A, "replenishment_due_dates"), (R, "abandoned_cart_reminders")]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("mod,name", CASES, ids=[c[1] for c in CASES])
def test_matches_sql(spark, request, folder, mod, name):
    base = request.getfixturevalue(folder)
    assert_same_rows(getattr(mod, name)(spark, base), getattr(mod, name.upper() + "_SQL"), base)


def test_reminders_in_batches(spark, sf001, event_files):
    root = os.path.join(tempfile.mkdtemp(prefix="reminders-"), "job")
    R.run_reminders(spark, event_files, root, max_files=1)
    early = R.reminders(spark, root).count()
    R.tick(spark, root, datetime(2030, 1, 1))
    R.run_reminders(spark, event_files, root, max_files=1)
    assert 0 < early < R.reminders(spark, root).count()
    assert_same_rows(R.reminders(spark, root), R.ABANDONED_CART_REMINDERS_SQL, sf001)


def test_each_cart_once_and_a_stop_between_write_and_commit(spark, monkeypatch):
    # events made up for this test
    root, feed = (os.path.join(tempfile.mkdtemp(prefix="reminders-"), x) for x in ("job", "feed"))
    noon = datetime(2025, 5, 1, 12)

    def arrive(*events):
        rows = [(i, s, 1, kind, p, noon + timedelta(hours=h)) for i, (s, kind, p, h) in enumerate(events)]
        spark.createDataFrame(rows, EVENTS).coalesce(1).write.mode("append").parquet(feed)

    def sent():
        return sorted((r.session_id, r.product_id, r.added_at) for r in R.reminders(spark, root).collect())

    arrive(("a", "ADD_TO_CART", 1, 0), ("a", "add_to_cart", 2, 0), ("a", "remove_from_cart", 2, 0), ("a", "view", 3, 1),
           ("b", "add_to_cart", 1, 0), ("b", "checkout", None, 1), ("c", "add_to_cart", 5, 40))
    R.run_reminders(spark, feed, root)
    assert sent() == []
    R.tick(spark, root, noon + timedelta(hours=50))
    write = R.write_batch

    def write_and_stop(*args):
        write(*args)
        raise RuntimeError("stopped after the write")

    with monkeypatch.context() as m:
        m.setattr(R, "write_batch", write_and_stop)
        with pytest.raises(Exception):
            R.run_reminders(spark, feed, root)
    arrive(("c", "add_to_cart", 6, 41))
    R.run_reminders(spark, feed, root)
    assert sent() == [("a", 1, noon)]
    R.tick(spark, root, noon + timedelta(hours=95))
    R.run_reminders(spark, feed, root)
    R.run_reminders(spark, feed, root)
    assert sent() == [("a", 1, noon), ("c", 5, noon + timedelta(hours=40)), ("c", 6, noon + timedelta(hours=41))]


def test_due_dates_round_half_days_up(spark):
    days = [1, 4, 8, 8]  # gaps of 3 and 4 days; two orders on the last one
    headers = spark.createDataFrame([(i, 1, datetime(2025, 1, d), "completed", datetime(2025, 2, 1)) for i, d in enumerate(days)],
                                    "order_id BIGINT, shopper_id BIGINT, order_ts TIMESTAMP_NTZ, status STRING, updated_at TIMESTAMP_NTZ")
    lines = spark.createDataFrame([(i, 7) for i in range(4)] * 2 + [(0, 8), (0, None)], "order_id BIGINT, product_id BIGINT")
    assert [tuple(r) for r in A.due_dates(lines, headers).collect()] == [(1, 7, 3, date(2025, 1, 8), 3.5, date(2025, 1, 12))]
