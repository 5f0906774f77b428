"""Purchase processing against a sequential replay, reference SQL and hand-built cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from conftest import data_root
from helpers import assert_same_rows, duck
from replay import replay

from bazaar.plans import purchases as P
from bazaar.sources.schemas import SCHEMAS

CASES = [
    (P.run_item_lookup, P.LISTING_LOOKUP_SQL),
    (P.run_stamp_price, P.STAMPED_PRICE_SQL),
    (P.run_purchase_checks, P.STORED_STATE_CHECKS_SQL),
    (P.run_assign_ids, P.NEW_ORDER_IDS_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, run, sql, scale):
    root = data_root(scale)
    assert_same_rows(run(spark, root), duck(root).execute(sql).fetchall())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_decisions_match_sequential_replay(spark, scale):
    root = data_root(scale)
    expected = replay(root)
    got = {r.request_id: (r.outcome, r.final_price) for r in P.run_process_purchases(spark, root).collect()}
    assert set(got) == set(expected)
    mismatched = [k for k in got if got[k] != (expected[k][0], expected[k][3])]
    assert not mismatched, [(k, got[k], expected[k]) for k in mismatched[:5]]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_allocation_matches_replay_without_order_checks(spark, scale):
    root = data_root(scale)
    expected = {k: v for k, v in replay(root, checks=False).items() if v[0] not in ("INVALID_QUANTITY", "ITEM_NOT_FOUND")}
    got = P.run_allocate_stock(spark, root).collect()
    quantities = {r.request_id: r.quantity for r in spark.read.parquet(root + "/purchase_requests.parquet").collect()}
    got = {r.request_id: (r.accepted, r.stock_before, r.status_before) for r in got if quantities[r.request_id] is not None}
    for k, (accepted, stock, status) in got.items():
        assert (accepted, stock, status) == (expected[k][0] == "ACCEPTED", expected[k][1], expected[k][2]), k


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stock_balances(spark, scale):
    rows = P.run_stock_reconciliation(spark, data_root(scale)).collect()
    assert rows and all(r.balanced for r in rows)


def test_wrong_closing_stock_does_not_balance(spark):
    decisions = spark.createDataFrame([(7, "ACCEPTED", 2), (7, "INSUFFICIENT_STOCK", 9)], "item_id bigint, outcome string, quantity int")
    stock = lambda n: _frame(spark, "listings", [_listing(7, n)])
    for closing, balanced in ((3, True), (4, False), (None, False)):
        (row,) = P.stock_reconciliation(stock(5), decisions, stock(closing)).collect()
        assert (row.units_accepted, row.accepted_count, row.balanced) == (2, 1, balanced)


def _frame(spark, table, rows):
    schema = SCHEMAS[table]
    data = []
    for r in rows:
        base = dict.fromkeys(schema.fieldNames())
        base.update(r)
        data.append(tuple(base[c] for c in schema.fieldNames()))
    return spark.createDataFrame(data, schema)


T0 = dt.datetime(2022, 1, 1)


def _request(i, item, qty, buyer=10, seller=20, number=None, minutes=None):
    # Made-up purchase request for the test.
    return {
        "request_id": i,
        "item_id": item,
        "quantity": qty,
        "buyer_id": buyer,
        "seller_id": seller,
        "order_number": number or f"ORD-{i}",
        "created_at": T0 + dt.timedelta(minutes=i if minutes is None else minutes),
        "received_at": T0,
        "discount": Decimal("0"),
        "taxes": Decimal("0"),
        "shipping_cost": Decimal("0"),
        "unit_price": Decimal("1.00"),
        "currency": "USD",
    }


def _listing(item, stock, status="ACTIVE", price="99.00"):
    return {"item_id": item, "seller_id": 20, "category_id": 1, "stock_quantity": stock, "status": status,
            "price": Decimal(price), "currency": "ARS"}


def _run(spark, requests, listings):
    members = _frame(spark, "members", [{"customer_id": c} for c in (10, 11, 20)])
    purchases = _frame(spark, "purchases", [{"order_id": 5, "order_number": "ORD-TAKEN"}])
    out = P.process_purchases(_frame(spark, "purchase_requests", requests), _frame(spark, "listings", listings), members, purchases)
    return {r.request_id: r for r in out.collect()}


def test_rejected_request_consumes_no_stock(spark):
    got = _run(
        spark,
        [_request(1, 7, 3), _request(2, 7, 4), _request(3, 7, 2), _request(4, 7, 1)],
        [_listing(7, 5)],
    )
    assert [got[i].outcome for i in (1, 2, 3, 4)] == ["ACCEPTED", "INSUFFICIENT_STOCK", "ACCEPTED", "ITEM_NOT_ACTIVE"]
    assert got[4].status_before == "SOLD_OUT" and got[2].stock_before == 2


def test_precedence_and_price_stamping(spark):
    got = _run(
        spark,
        [
            _request(1, 99, 0),  # missing item, but the quantity check comes first
            _request(2, 8, 1, buyer=20, seller=20),  # self-purchase of a draft listing
            _request(3, 7, 1, buyer=999),  # unknown buyer: a rule breach that takes no stock
            _request(4, 7, 1),
            _request(5, 9, 2),  # null status and null stock pass
            _request(6, 7, 1, number="ORD-TAKEN"),
        ],
        [_listing(7, 1), _listing(8, 5, status="DRAFT"), _listing(9, None, status=None)],
    )
    assert got[1].outcome == "INVALID_QUANTITY"
    assert got[2].outcome == "ITEM_NOT_ACTIVE"
    assert got[3].outcome == "CONSTRAINT_VIOLATION"
    assert got[4].outcome == "ACCEPTED" and got[4].unit_price == Decimal("99.00") and got[4].currency == "ARS"
    assert got[5].outcome == "ACCEPTED" and got[5].stock_before is None
    assert got[6].outcome == "ITEM_NOT_ACTIVE"


def test_listing_without_price_or_currency_sells_nothing(spark):
    listings = [_listing(7, 5) | {"price": None}, _listing(8, 5) | {"currency": None}, _listing(9, 5) | {"currency": "PESO"}]
    got = _run(spark, [_request(1, 7, 1), _request(2, 8, 1), _request(3, 9, 1)], listings)
    assert {r.outcome for r in got.values()} == {"CONSTRAINT_VIOLATION"}


def test_later_holder_of_an_order_number_is_rejected(spark):
    got = _run(spark, [_request(1, 7, 1, number="ORD-X"), _request(2, 7, 1, number="ORD-X")], [_listing(7, 5)])
    assert (got[1].outcome, got[2].outcome) == ("ACCEPTED", "CONSTRAINT_VIOLATION")


def test_ids_do_not_depend_on_partitioning(spark):
    root = data_root("sf0.01")
    reqs = spark.read.schema(SCHEMAS["purchase_requests"]).parquet(root + "/purchase_requests.parquet")
    purchases = spark.read.schema(SCHEMAS["purchases"]).parquet(root + "/purchases.parquet")
    a = {tuple(r) for r in P.new_order_ids(reqs.repartition(3), purchases).collect()}
    b = {tuple(r) for r in P.new_order_ids(reqs.repartition(11), purchases).collect()}
    assert a == b


def test_strict_mode_raises_with_the_reason(spark):
    members = _frame(spark, "members", [{"customer_id": c} for c in (10, 20)])
    purchases = _frame(spark, "purchases", [])
    decisions = P.process_purchases(
        _frame(spark, "purchase_requests", [_request(1, 7, 2), _request(2, 7, 9)]), _frame(spark, "listings", [_listing(7, 5)]), members, purchases
    )
    with pytest.raises(P.PurchaseRejected, match="INSUFFICIENT_STOCK: Item 7 has insufficient stock: 3 available, 9 requested"):
        P.require_all_accepted(decisions)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_parallel_allocation_equals_sequential_walk(spark, seed):
    import random

    from bazaar.operators import allocation as A

    rng = random.Random(seed)
    starts = {1: (rng.randint(50, 400), "ACTIVE")}  # a hot listing
    for item in range(2, 30):
        starts[item] = (rng.choice([None, -3, 0, 1, 5, 20, 60]), rng.choice(["ACTIVE", "ACTIVE", None, "PAUSED", "SOLD_OUT"]))
    rows = []
    t0 = dt.datetime(2022, 1, 1)
    for rid in range(1, 1500):
        item = 1 if rng.random() < 0.4 else rng.randint(2, 29)
        stock, status = starts[item]
        rows.append(
            (
                rid,
                item,
                rng.choice([None, 1, 1, 2, 3, 5, 8]),
                stock,
                status,
                rng.random() < 0.05,
                rng.random() < 0.1,
                t0 + dt.timedelta(seconds=rng.randint(0, 5000)),
            )
        )
    schema = (
        "request_id bigint, item_id bigint, quantity int, start_stock int, start_status string, "
        "self_purchase boolean, violation boolean, created_at timestamp_ntz"
    )
    df = spark.createDataFrame(rows, schema).repartition(7)
    order = ["created_at", "request_id"]
    walk = {r.request_id: tuple(r) for r in A.serve_in_order(df, order).collect()}
    fast = {r.request_id: tuple(r) for r in A.allocate(df, order).collect()}
    assert fast == walk


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_loaded_requests_keep_explicit_nulls_and_default_the_rest(spark, scale):
    from helpers import as_multiset

    root = data_root(scale)
    now = dt.datetime(2022, 2, 1, 8, 0)
    got = P.run_load_purchase_requests(spark, root, now=now)
    assert {r.updated_at for r in got.select("updated_at").distinct().collect()} == {now}
    assert got.filter("updated_by IS NOT NULL").count() == 0
    expected = duck(root).execute(P.LOADED_REQUESTS_SQL).fetchall()
    assert as_multiset(got.drop("updated_at", "updated_by").collect()) == as_multiset(expected)
