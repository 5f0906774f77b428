"""Approximate analytics within their error bounds, and held-out model quality."""

from __future__ import annotations

import pytest
from conftest import data_root
from helpers import duck
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from bazaar.plans import analytics as A
from bazaar.plans import prediction as M
from bazaar.sources.tables import Tables

SCALES = ["sf0.01", "odd"]

EXACT_BUYERS_SQL = """
SELECT CAST(year(created_at) AS INT), CAST(month(created_at) AS INT), seller_id, count(DISTINCT buyer_id)
FROM purchases WHERE status = 'COMPLETED' AND payment_status = 'PAID' GROUP BY ALL
"""

EXACT_SELLER_SHARES_SQL = """
WITH o AS (SELECT DISTINCT ON (order_id) * FROM purchases WHERE status = 'COMPLETED' AND payment_status = 'PAID')
SELECT y, m, seller_id, n, sum(n) OVER (PARTITION BY y, m) AS total FROM (
  SELECT CAST(year(created_at) AS INT) AS y, CAST(month(created_at) AS INT) AS m, seller_id, count(*) AS n
  FROM o GROUP BY ALL)
"""


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_buyers_within_error(spark, scale):
    root = data_root(scale)
    exact = {(y, m, s): n for y, m, s, n in duck(root).execute(EXACT_BUYERS_SQL).fetchall()}
    got = {(r.year, r.month, r.seller_id): r.buyers for r in A.run_approx_distinct_buyers(spark, root).collect()}
    assert set(got) == set(exact)
    for key, n in exact.items():
        assert abs(got[key] - n) <= (2 if n < 40 else 0.05 * n), key


@pytest.mark.parametrize("scale", SCALES)
def test_price_quantiles_within_rank_error(spark, scale):
    root = data_root(scale)
    prices = {}
    for r in Tables(spark, root).listings.filter("deleted_at IS NULL AND price IS NOT NULL").collect():
        prices.setdefault(r.category_id, []).append(r.price)
    got = {r.category_id: r for r in A.run_approx_price_quantiles(spark, root).collect()}
    assert set(got) == set(prices)
    for cat, values in prices.items():
        values.sort()
        n = len(values)
        row = got[cat]
        assert row.n == n
        slack = max(1, 0.01 * n)
        for q, v in ((0.5, row.p50), (0.9, row.p90)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(rk - q * n) for rk in ranks) <= slack + 1, (cat, q)


@pytest.mark.parametrize("scale", SCALES)
def test_heavy_sellers_bounds(spark, scale):
    root = data_root(scale)
    exact = {(y, m, s): (n, t) for y, m, s, n, t in duck(root).execute(EXACT_SELLER_SHARES_SQL).fetchall()}
    got = {(r.year, r.month, r.seller_id): r.est_count for r in A.run_approx_top_sellers(spark, root).collect()}
    for key, (n, total) in exact.items():
        if n >= 0.05 * total:
            assert key in got, key
        if n < 0.04 * total:
            assert key not in got, key
        if key in got:
            assert n - 0.01 * total <= got[key] <= n, key


def test_cancellation_model_beats_chance(spark):
    root = data_root("sf0.01")
    purchases = Tables(spark, root).purchases
    scored = M.predict_order_cancellation(purchases)
    labels = M.labelled_orders(purchases).select("order_id", "label", "created_at")
    joined = scored.join(labels, "order_id")
    assert joined.filter(F.col("created_at") < F.lit("2021-07-01").cast("timestamp_ntz")).count() == 0
    assert scored.count() == scored.select("order_id").distinct().count()
    assert joined.filter((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label").evaluate(
        joined.filter(F.col("label").isNotNull())
    )
    assert auc >= 0.60, auc
