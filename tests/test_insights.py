"""Operational insight queries against reference SQL."""

from __future__ import annotations

import pytest
from conftest import data_root
from helpers import assert_same_rows, duck

from bazaar.plans import insights as I

CASES = [
    (I.run_snapshot_sold_out_days, I.SOLD_OUT_DAYS_SQL),
    (I.run_seller_currency_mix, I.CURRENCY_MIX_SQL),
    (I.run_request_latency, I.REQUEST_LATENCY_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, run, sql, scale):
    root = data_root(scale)
    assert_same_rows(run(spark, root), duck(root).execute(sql).fetchall())
