"""Orders in time, the order cube and the shop feed against DuckDB statements."""

from __future__ import annotations

import pytest

from basketry.plans import orders as O
from basketry.plans import shop_feed as F
from basketry.sources import tables as T

from .conftest import assert_same_rows

CASES = [(O, "line_status_on_arrival"), (O, "cart_adds_before_order"), (O, "order_cube"), (F, "shop_recommendation_feed")]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("mod,name", CASES, ids=[c[1] for c in CASES])
def test_matches_sql(spark, request, folder, mod, name):
    base = request.getfixturevalue(folder)
    assert_same_rows(getattr(mod, name)(spark, base), getattr(mod, name.upper() + "_SQL"), base)


def test_times_ignore_session_time_zone(spark, sf001):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert_same_rows(O.cart_adds_before_order(spark, sf001), O.CART_ADDS_BEFORE_ORDER_SQL, sf001)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_feed_is_replaced_and_lines_accounted_for(spark, sf0001):
    lines, headers, products = (T.read_table(spark, sf0001, t) for t in ("order_lines", "order_headers", "products"))
    F.run_feed_job(lines, headers, products, "feed_of_the_test")
    reader = spark.table("feed_of_the_test")
    first = reader.count()
    report = F.run_feed_job(lines.limit(500), headers, products, "feed_of_the_test")
    assert 0 < spark.table("feed_of_the_test").count() < first
    assert report.input_lines == 500
    rejected = spark.read.parquet(report.quarantine_path)
    assert rejected.count() == sum(report.quarantined_lines.values()) and rejected.where("reason is null").count() == 0
    # a run that fails leaves the feed as it was
    now = spark.table("feed_of_the_test").count()
    with pytest.raises(Exception):
        F.run_feed_job(lines.withColumn("product_id", lines.product_id / 0), headers, products, "feed_of_the_test")
    assert spark.table("feed_of_the_test").count() == now
    spark.sql("DROP TABLE feed_of_the_test")


def test_unnamed_products_stay_apart(spark):
    rows = [(3, "Red  Tea"), (2, "red tea "), (5, None), (6, None)]
    got = F.merged_products(spark.createDataFrame(rows, "product_id long, product_name string")).collect()
    assert sorted((x["product_id"], x["merged_id"], x["name"]) for x in got) == [
        (2, 2, "red tea"), (3, 2, "red tea"), (5, 5, None), (6, 6, None)]
