"""Pair counts over slices of orders, each compared with its DuckDB statement at sf0.01."""

from __future__ import annotations

import pytest

from basketry.plans import variants as V

from .conftest import assert_same_rows

CASES = [
    ("pair_counts_completed_orders", V.PAIR_COUNTS_COMPLETED_ORDERS_SQL),
    ("pair_counts_by_month", V.PAIR_COUNTS_BY_MONTH_SQL),
    ("pair_trend_month_over_month", V.PAIR_TREND_MONTH_OVER_MONTH_SQL),
    ("pair_counts_by_region", V.PAIR_COUNTS_BY_REGION_SQL),
    ("pair_counts_rolling_28d", V.PAIR_COUNTS_ROLLING_28D_SQL),
    ("repeat_pairs_by_shopper", V.REPEAT_PAIRS_BY_SHOPPER_SQL),
    ("pair_counts_first_vs_repeat", V.PAIR_COUNTS_FIRST_VS_REPEAT_SQL),
    ("bulk_order_report", V.BULK_ORDER_REPORT_SQL),
    ("basket_size_distribution", V.BASKET_SIZE_DISTRIBUTION_SQL),
    ("pair_count_histogram", V.PAIR_COUNT_HISTOGRAM_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, name, sql):
    assert_same_rows(getattr(V, name)(spark, sf001), sql, sf001)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_odd_tables(spark, odd, name, sql):
    assert_same_rows(getattr(V, name)(spark, odd), sql, odd)


def test_pair_counts_by_store(spark, sf001):
    assert_same_rows(V.pair_counts_by_store(spark, sf001), V.PAIR_COUNTS_BY_STORE_SQL, sf001)


def test_shopper_span_report(spark, odd):
    assert_same_rows(V.shopper_span_report(spark, odd), V.SHOPPER_SPAN_REPORT_SQL, odd)


def test_time_slices_ignore_session_time_zone(spark, sf001):
    """Order times have no time zone, so day and month slices must not depend on the session's."""
    from basketry.plans import quality as Q
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert_same_rows(V.pair_counts_by_month(spark, sf001), V.PAIR_COUNTS_BY_MONTH_SQL, sf001)
        assert_same_rows(Q.late_line_report(spark, sf001), Q.LATE_LINE_REPORT_SQL, sf001)
        assert_same_rows(V.shopper_span_report(spark, sf001), V.SHOPPER_SPAN_REPORT_SQL, sf001)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_pairs_are_not_shuffled_after_they_are_repeated_per_day(spark, sf0001, capsys):
    V.pair_counts_rolling_28d(spark, sf0001).explain()
    plan = capsys.readouterr().out
    assert plan.index("explode(sequence(") < plan.index("Exchange")


def test_monthly_pairs_are_counted_once_for_both_months(spark, sf0001, capsys):
    V.pair_trend_month_over_month(spark, sf0001).explain()
    assert "Union" not in capsys.readouterr().out
