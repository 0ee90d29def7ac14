"""The nightly sales table: the same whatever way the feeds are split, and restated when they change."""

from __future__ import annotations

import os
import tempfile
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from basketry.sources import tables as T
from basketry.streaming import sales as S

from .conftest import assert_same_rows

LINES = S.LINE_SCHEMA + ", ingested_at TIMESTAMP_NTZ"
HEADERS = "order_id BIGINT, order_ts TIMESTAMP_NTZ, store_id INT, status STRING, updated_at TIMESTAMP_NTZ"


def new_store(spark) -> S.DailySales:
    return S.DailySales(spark, os.path.join(tempfile.mkdtemp(prefix="sales-"), "store"))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_one_run_matches_sql(spark, request, folder):
    base = request.getfixturevalue(folder)
    assert_same_rows(S.daily_sales_refresh(spark, base), S.DAILY_SALES_REFRESH_SQL, base)


def test_any_split_and_order(spark, sf0001):
    lines, headers, products, aisles = (t(spark, sf0001) for t in (T.order_lines, T.order_headers, T.products, T.aisles))
    part = lambda df, i: df.where(F.pmod(F.xxhash64(*df.columns), F.lit(3)) == i)
    sales = new_store(spark)
    # the first lines come before any header, and one batch comes twice
    sales.refresh(part(lines, 0), headers.limit(0), products, aisles)
    assert sales.totals().count() == 0
    for i, k in ((1, 2), (2, 0), (2, 0), (0, 1)):
        sales.refresh(part(lines, i), part(headers, k), products, aisles)
    assert_same_rows(sales.totals(), S.DAILY_SALES_REFRESH_SQL, sf0001)
    report = sales.refresh(lines, headers, products, aisles)
    assert report.repeated_lines == report.input_lines == lines.count()
    assert_same_rows(sales.totals(), S.DAILY_SALES_REFRESH_SQL, sf0001)


def test_release_restatement_and_report(spark):
    products = spark.createDataFrame([(1, 2.5, 7), (2, None, None)], "product_id BIGINT, unit_price DOUBLE, aisle_id INT")
    aisles = spark.createDataFrame([(7, 3)], "aisle_id INT, department_id INT")
    at = lambda day: datetime(2025, 3, day, 12)
    line = lambda order, product, quantity, day=1: (order, product, 1, quantity, 0, at(day))
    head = lambda order, day, status, updated: (order, at(day), 5, status, at(updated))
    sales = new_store(spark)

    def run(lines, headers):
        return sales.refresh(spark.createDataFrame(lines, LINES), spark.createDataFrame(headers, HEADERS), products, aisles)

    def totals():
        return sorted(map(tuple, sales.totals().collect()), key=str)

    report = run([line(10, 1, 2), line(10, 1, 2, 2), line(10, 2, None), line(11, 1, 4), line(10, None, 1), line(10, 9, 1)],
                 [head(10, 1, "completed", 1)])
    assert (report.input_lines, report.repeated_lines) == (6, 1)
    assert report.quarantined_lines == {"missing_header": 1, "missing_product": 1, "unknown_product": 1}
    first = (date(2025, 3, 1), 5, 3, 1, 2, 5.0)
    no_department = (date(2025, 3, 1), 5, None, 1, 0, 0.0)
    assert totals() == sorted([first, no_department], key=str)

    report = run([], [head(11, 2, "completed", 2)])  # releases the line that waited
    assert (report.input_lines, report.repeated_lines, report.restated_days) == (0, 0, 1)
    assert "missing_header" not in report.quarantined_lines
    second = (date(2025, 3, 2), 5, 3, 1, 4, 10.0)
    assert totals() == sorted([first, no_department, second], key=str)

    run([], [head(10, 1, "cancelled", 9)])
    run([], [head(10, 1, "completed", 4)])  # an older version that comes late
    assert totals() == [second]

    report = run([line(11, 1, 4), line(11, 1, 1)], [head(11, 3, "completed", 5)])  # the order moves to another day
    assert (report.input_lines, report.repeated_lines) == (2, 1)
    assert totals() == [(date(2025, 3, 3), 5, 3, 1, 5, 12.5)]


def test_a_stopped_run_changes_nothing(spark, sf0001, monkeypatch):
    feed = [t(spark, sf0001) for t in (T.order_lines, T.order_headers, T.products, T.aisles)]
    sales = new_store(spark)

    def stop(*args, **kwargs):
        raise RuntimeError("stopped before the commit")

    with monkeypatch.context() as m:
        m.setattr(S.BatchLog, "commit", stop)
        with pytest.raises(RuntimeError):
            sales.refresh(*feed)
    sales = S.DailySales(spark, sales.root)
    assert sales.totals().count() == 0
    sales.refresh(*feed)
    assert_same_rows(sales.totals(), S.DAILY_SALES_REFRESH_SQL, sf0001)
