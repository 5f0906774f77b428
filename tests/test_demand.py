"""Demand reports against reference SQL, a sequential replay and held-out orders."""

from __future__ import annotations

from collections import defaultdict

import pytest
from conftest import data_root
from helpers import assert_same_rows, duck
from replay import load, replay

from bazaar.plans import demand as D

CASES = [
    (D.run_buyer_retention, D.BUYER_RETENTION_SQL),
    (D.run_listing_price_elasticity, D.LISTING_PRICE_ELASTICITY_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, run, sql, scale):
    root = data_root(scale)
    assert_same_rows(run(spark, root), duck(root).execute(sql).fetchall())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stock_outs_match_sequential_replay(spark, scale):
    root = data_root(scale)
    decided = replay(root)
    sellers = dict(load(root, "listings")[["item_id", "seller_id"]].itertuples(index=False))
    requests = load(root, "purchase_requests").drop_duplicates("request_id").sort_values(["created_at", "request_id"])
    gone, expected = set(), defaultdict(lambda: [0, 0, 0])
    for r in requests.itertuples():
        outcome, stock, _, _ = decided[r.request_id]
        key = (sellers.get(r.item_id), r.created_at.year, r.created_at.month)
        if outcome == "ACCEPTED" and stock == r.quantity:
            gone.add(r.item_id)
            expected[key][0] += 1
        elif outcome == "ITEM_NOT_ACTIVE" and r.item_id in gone:
            expected[key][1] += 1
            expected[key][2] += int(r.quantity) if r.quantity == r.quantity and r.quantity is not None else 0
    assert expected
    assert_same_rows(D.run_seller_stock_outs(spark, root), [(*k, *v) for k, v in expected.items()])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_restock_priorities_match_sequential_replay(spark, scale):
    root = data_root(scale)
    decided, unlimited = replay(root), replay(root, always_open=True)
    live = {r.item_id: r for r in load(root, "listings").itertuples() if r.deleted_at is None or r.deleted_at != r.deleted_at}
    requests = load(root, "purchase_requests").drop_duplicates("request_id").sort_values(["created_at", "request_id"])
    gone, missed = {k: None for k, r in live.items() if r.status == "SOLD_OUT"}, defaultdict(list)
    for r in requests.itertuples():
        outcome, stock, _, _ = decided[r.request_id]
        if outcome == "ACCEPTED" and stock == r.quantity and r.item_id in live:
            gone[r.item_id] = r.created_at.to_pydatetime()
        elif outcome == "ITEM_NOT_ACTIVE" and r.item_id in gone and unlimited[r.request_id][0] == "ACCEPTED":
            missed[r.item_id].append(int(r.quantity))
    rows = [(i, live[i].seller_id, live[i].currency, gone[i], len(q), sum(q), sum(q) * live[i].price) for i, q in missed.items()]
    by_currency, by_seller, expected = defaultdict(int), defaultdict(int), []
    for row in sorted(rows, key=lambda row: (-row[6], row[0])):
        by_currency[row[2]] += 1
        by_seller[row[1:3]] += 1
        expected.append((*row, by_currency[row[2]], by_seller[row[1:3]]))
    assert expected
    assert_same_rows(D.run_seller_restock_priority(spark, root), expected)


def test_forecast_beats_repeating_the_last_month(spark):
    root = data_root("sf0.01")
    true = """
        SELECT category_id, month(created_at), count(DISTINCT order_id) FROM purchases JOIN listings USING (item_id)
        WHERE created_at >= '2021-09-01' GROUP BY ALL"""
    true = {(c, m): n for c, m, n in duck(root).execute(true.replace("created_at", "purchases.created_at")).fetchall()}
    rows = D.run_forecast_category_demand(spark, root).collect()
    assert {r.month for r in rows} == {10, 11, 12} and all(r.orders >= 0 and r.year == 2021 for r in rows)
    ours = sum(abs(r.orders - true.get((r.category_id, r.month), 0)) for r in rows)
    repeated = sum(abs(true.get((r.category_id, 9), 0) - true.get((r.category_id, r.month), 0)) for r in rows)
    assert ours < 0.9 * repeated
