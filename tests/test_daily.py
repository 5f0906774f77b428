"""Days closed one after the other, on made-up listings, changes and requests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from helpers import as_multiset
from test_purchases import _frame, _listing, _request

from bazaar.plans import daily

DAYS = [dt.date(2022, 1, d) for d in (1, 2, 3)]


def _received(day, *request, **more):
    return _request(*request, **more) | {"received_at": dt.datetime(2022, 1, day, 12)}


def test_each_day_continues_where_the_last_one_ended(spark, tmp_path):
    requests = [
        _received(1, 1, 7, 3),
        _received(1, 2, 7, 9, number="ORD-AGAIN"),  # more than there is: its number is free the next day
        _received(2, 3, 7, 3),  # two are left
        _received(2, 4, 7, 1, number="ORD-1"),  # taken the day before
        _received(2, 5, 7, 2, number="ORD-AGAIN"),
        _received(3, 6, 7, 4),  # restocked by a change
    ]
    change = {"change_id": 1, "item_id": 7, "changed_at": dt.datetime(2022, 1, 3, 9), "price": Decimal("50.00"), "currency": "ARS",
              "stock_quantity": 10, "status": "ACTIVE"}
    unpriced = _listing(8, 1) | {"price": None}
    tables = (
        _frame(spark, "listings", [_listing(7, 5), unpriced]),
        _frame(spark, "listing_changes", [change, change]),
        _frame(spark, "purchase_requests", requests + requests[:1]),
        _frame(spark, "members", [{"customer_id": c} for c in (10, 20)]),
        _frame(spark, "purchases", [{"order_id": 5, "order_number": "ORD-OLD"}]),
    )
    store = f"{tmp_path}/store"
    assert daily.days_with_work(tables[1], tables[2]) == DAYS
    for day in DAYS:
        daily.close_day(spark, store, day, *tables)
    expected = [
        (DAYS[0], 7, Decimal("99.00"), "ACTIVE", "ARS", 2, 3),
        (DAYS[1], 7, Decimal("99.00"), "SOLD_OUT", "ARS", 0, 2),
        (DAYS[2], 7, Decimal("50.00"), "ACTIVE", "ARS", 6, 4),
    ]
    recorded = as_multiset(daily.recorded_days(spark, store).collect())
    assert recorded == as_multiset(expected)
    orders = daily.read_days(spark, store, "purchases/accepted_orders", "order_id bigint, order_number string").collect()
    assert sorted((r.order_id, r.order_number) for r in orders) == [(6, "ORD-1"), (7, "ORD-AGAIN"), (8, "ORD-6")]
    left_out = daily.read_days(spark, store, "quarantine", "item_id bigint, rules array<string>").collect()
    assert [(r.item_id, r.rules) for r in left_out] == [(8, ["not_null:price"])] * 3

    daily.close_day(spark, store, DAYS[1], *tables)
    assert as_multiset(daily.recorded_days(spark, store).collect()) == recorded
    with pytest.raises(ValueError, match="is closed"):
        daily.close_day(spark, store, dt.date(2021, 12, 31), *tables)


def test_orders_kept_for_all_days(spark):
    stored = _frame(spark, "purchases", [{"order_id": k, "order_number": f"ORD-{k}"} for k in (1, 2, 3, 9)])
    requests = _frame(spark, "purchase_requests", [_request(1, 7, 1, number="ORD-2"), _request(2, 7, 1, number="ORD-2")])
    kept = daily.orders_that_matter(stored, requests).collect()
    assert sorted(map(tuple, kept)) == [(2, "ORD-2"), (9, None)]
