"""Physical-plan properties of the core jobs: pruned scans, pushed filters, JVM-only
expressions, no Cartesian products, partial aggregation and group-limited top-k."""

from __future__ import annotations

from basketry.plans import copurchase as C
from basketry.plans import similarity as S
from basketry.plans import variants as V


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_pair_counts_reads_two_columns_with_pushed_filter(spark, sf0001):
    plan = plan_of(C.pair_counts(spark, sf0001))
    assert "ReadSchema: struct<order_id:bigint,product_id:bigint>" in plan
    assert "PushedFilters: [IsNotNull(product_id)]" in plan
    assert "partial_collect_set" in plan and "partial_count" in plan


def test_core_jobs_stay_in_the_jvm(spark, sf0001):
    for df in (C.pair_counts(spark, sf0001), C.basket_pair_rows(spark, sf0001),
               V.pair_counts_by_month(spark, sf0001), S.pair_association_metrics(spark, sf0001)):
        plan = plan_of(df)
        assert "Python" not in plan and "ArrowEval" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_top_partners_limit_before_shuffle(spark, sf0001):
    plan = plan_of(S.top_partners_per_product(spark, sf0001))
    limit = plan.index("WindowGroupLimit")
    # a partial group limit sits below the exchange on product_id
    assert plan.count("WindowGroupLimit") == 2
    assert "Exchange hashpartitioning(product_id" in plan[limit:]


def test_month_slices_prune_header_columns(spark, sf0001):
    plan = plan_of(V.pair_counts_by_month(spark, sf0001))
    assert "ReadSchema: struct<order_id:bigint,order_ts:timestamp_ntz>" in plan
