"""Hand-worked cases for the birthday and leaderboard reports."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from bazaar.plans import reports as R
from bazaar.sources.schemas import SCHEMAS

T = dt.datetime(2020, 3, 10, 12, 0)


def _frame(spark, table, rows):
    schema = SCHEMAS[table]
    data = []
    for r in rows:
        base = dict.fromkeys(schema.fieldNames())
        base.update(r)
        data.append(tuple(base[c] for c in schema.fieldNames()))
    return spark.createDataFrame(data, schema)


def _member(i, born=dt.date(1990, 5, 17), deleted=None):
    # Made-up member for the test: names and email are placeholders.
    return {"customer_id": i, "first_name": f"F{i}", "last_name": f"L{i}", "email": f"m{i}@x.co", "birth_date": born, "deleted_at": deleted}


def _order(oid, seller, item=1, qty=1, price="10.00", status="COMPLETED", paid="PAID", when=T, currency="ARS", discount="0"):
    return {
        "order_id": oid, "order_number": f"O{oid}", "buyer_id": 99, "seller_id": seller, "item_id": item, "quantity": qty,
        "unit_price": Decimal(price), "discount": None if discount is None else Decimal(discount), "taxes": Decimal("0"),
        "shipping_cost": Decimal("0"), "currency": currency, "status": status, "payment_status": paid, "created_at": when,
    }


def test_birthday_threshold_is_strict_and_ignores_payment(spark):
    members = _frame(spark, "members", [_member(1), _member(2), _member(3, born=dt.date(1992, 2, 29))])
    jan = dt.datetime(2020, 1, 15)
    orders = [_order(10_000 + i, 1, paid="PENDING", when=jan) for i in range(3)]
    orders += [_order(20_000 + i, 2, paid="FAILED", when=jan) for i in range(4)]
    orders += [_order(20_000, 2, paid="FAILED", when=jan)]  # an exported copy counts once
    orders += [_order(30_000 + i, 3, when=jan) for i in range(5)]
    purchases = _frame(spark, "purchases", orders)
    got = R.birthday_sellers(members, purchases, as_of="2024-05-17", threshold=3).collect()
    assert [(r.customer_id, r.sales_count) for r in got] == [(2, 4)]
    for day in ("2025-02-28", "2025-03-01"):
        assert R.birthday_sellers(members, purchases, as_of=day, threshold=3).count() == 0
    assert [r.customer_id for r in R.birthday_sellers(members, purchases, as_of="2024-02-29", threshold=3).collect()] == [3]


def test_leaderboard_ranks_then_drops_deleted_sellers(spark):
    categories = _frame(
        spark,
        "categories",
        [{"category_id": 1, "name": "Phones"}, {"category_id": 2, "parent_id": 1, "name": "Refurbished"}],
    )
    listings = _frame(
        spark,
        "listings",
        [{"item_id": 1, "seller_id": 1, "category_id": 1}, {"item_id": 2, "seller_id": 1, "category_id": 2}],
    )
    members = _frame(spark, "members", [_member(i, deleted=T if i == 2 else None) for i in range(1, 8)])
    orders = []
    oid = 1
    # Sellers 1..6 with decreasing revenue; seller 2 is soft-deleted.
    for seller, price in [(1, "60"), (2, "50"), (3, "40"), (4, "30"), (5, "20"), (6, "10")]:
        orders.append(_order(oid, seller, price=price))
        oid += 1
    orders.append(_order(oid, 7, item=2, price="999"))  # a child category does not count
    purchases = _frame(spark, "purchases", orders)
    got = R.monthly_top_sellers(categories, listings, purchases, members, category_name="Phones").collect()
    assert [r.seller_first_name for r in got] == ["F1", "F3", "F4", "F5"]


def test_leaderboard_ties_nulls_and_currencies(spark):
    categories = _frame(spark, "categories", [{"category_id": 1, "name": "Phones"}])
    listings = _frame(spark, "listings", [{"item_id": 1, "seller_id": 1, "category_id": 1}])
    members = _frame(spark, "members", [_member(i) for i in range(1, 6)])
    orders = [
        _order(1, 1, qty=3, price="10.00"),
        _order(2, 2, qty=2, price="15.00"),  # same revenue, fewer units
        _order(3, 3, qty=2, price="15.00"),  # full tie with seller 2: lower id first
        _order(4, 4, discount=None),  # null final price ranks first
        _order(5, 5, price="10.00", currency="ARS"),
        _order(6, 5, price="10.00", currency="USD"),
    ]
    purchases = _frame(spark, "purchases", orders)
    got = R.monthly_top_sellers(categories, listings, purchases, members, category_name="Phones").collect()
    assert [(r.seller_first_name, r.total_amount) for r in got] == [
        ("F4", None),
        ("F1", Decimal("30.00")),
        ("F2", Decimal("30.00")),
        ("F3", Decimal("30.00")),
        ("F5", Decimal("20.00")),
    ]
    assert got[0].sales_count == 1
    ars = R.monthly_top_sellers(categories, listings, purchases, members, category_name="Phones", currency="ARS").collect()
    assert [(r.seller_first_name, r.total_amount) for r in ars][-1] == ("F5", Decimal("10.00"))
