"""The co-purchase jobs on order_lines, each compared with its DuckDB statement at sf0.01."""

from __future__ import annotations

import pytest

from basketry.plans import copurchase as C

from .conftest import assert_same_rows

CASES = [
    ("pair_counts", C.PAIR_COUNTS_SQL, False),
    ("order_baskets", C.ORDER_BASKETS_SQL, False),
    ("order_baskets_with_repeats", C.ORDER_BASKETS_WITH_REPEATS_SQL, False),
    ("basket_pair_rows", C.BASKET_PAIR_ROWS_SQL, False),
    ("pair_ranking", C.PAIR_RANKING_SQL, True),
    ("purchase_record_count", C.PURCHASE_RECORD_COUNT_SQL, False),
    ("record_vs_distinct_counts", C.RECORD_VS_DISTINCT_COUNTS_SQL, False),
    ("copurchase_table_job", C.COPURCHASE_TABLE_JOB_SQL, False),
    ("pair_export_single_csv", C.PAIR_COUNTS_SQL, False),
    ("pair_export_partitioned", C.PAIR_COUNTS_SQL, False),
]


@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, name, sql, ordered):
    assert_same_rows(getattr(C, name)(spark, sf001), sql, sf001, ordered)


@pytest.mark.parametrize("name,sql,ordered", CASES[:4], ids=[c[0] for c in CASES[:4]])
def test_odd_tables(spark, odd, name, sql, ordered):
    assert_same_rows(getattr(C, name)(spark, odd), sql, odd, ordered)


def test_pair_count_schema(spark, sf0001):
    df = C.pair_counts(spark, sf0001)
    assert [(f.name, f.dataType.simpleString()) for f in df.schema.fields] == [
        ("product1", "bigint"), ("product2", "bigint"), ("count", "bigint")]
