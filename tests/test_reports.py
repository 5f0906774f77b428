"""Seller reports against their reference SQL, on generated tables and odd rows."""

from __future__ import annotations

import pytest
from helpers import assert_same_rows, duck

from bazaar.plans import reports as R

CASES = [
    (R.run_monthly_top_sellers, R.MONTHLY_TOP_SELLERS_SQL, True),
    (R.run_monthly_top_sellers_by_currency, R.MONTHLY_TOP_SELLERS_ARS_SQL, True),
    (R.run_sales_count, R.COMPLETED_SALES_JANUARY_2020_SQL, False),
    (R.run_seller_sales_threshold, R.SELLERS_ABOVE_1500_SQL, True),
    (R.run_birthday_sellers, R.BIRTHDAY_SELLERS_SQL, False),
    (R.run_monthly_seller_sales, R.MONTHLY_SELLER_SALES_SQL, False),
    (R.run_rank_sellers, R.SELLER_RANKING_SQL, False),
    (R.run_category_month_leaderboard, R.CATEGORY_MONTH_LEADERBOARD_SQL, False),
    (R.run_enrich_ranked, R.TOP_SELLERS_BY_ORDERS_SQL, False),
    (R.run_seller_return_rates, R.SELLER_RETURN_RATES_SQL, False),
]


@pytest.mark.parametrize("run,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, run, sql, ordered, scale, request):
    from conftest import data_root

    root = data_root(scale)
    assert_same_rows(run(spark, root), duck(root).execute(sql).fetchall(), ordered=ordered)
