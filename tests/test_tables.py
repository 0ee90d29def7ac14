"""Quality, export-feed and similarity jobs, each compared with its DuckDB statement."""

from __future__ import annotations

import pytest

from .conftest import assert_same_rows


CART = ["cart_add_pairs", "cart_abandonment_by_product", "product_funnel"]


@pytest.mark.parametrize("name", CART)
def test_cart_jobs(spark, sf001, name):
    from basketry.plans import cart as K
    assert_same_rows(getattr(K, name)(spark, sf001), getattr(K, name.upper() + "_SQL"), sf001)


@pytest.mark.parametrize("name", CART)
def test_cart_jobs_odd_tables(spark, odd, name):
    from basketry.plans import cart as K
    assert_same_rows(getattr(K, name)(spark, odd), getattr(K, name.upper() + "_SQL"), odd)
