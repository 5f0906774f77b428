"""Linked accounts against reference SQL and a hand-built chain."""

from __future__ import annotations

import pytest
from conftest import data_root
from helpers import assert_same_rows, duck

from bazaar.plans import linked_accounts as L


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, scale):
    root = data_root(scale)
    expected = duck(root).execute(L.LINKED_ACCOUNTS_SQL).fetchall()
    assert expected
    assert_same_rows(L.run_linked_accounts(spark, root), expected)


def test_a_long_chain_is_one_group(spark):
    # Made-up members: each shares its phone with the next one, and the last an email with nobody.
    members = spark.createDataFrame([(k, None, f" M{k}@x.ar ") for k in range(1, 41)], "customer_id long, dni string, email string")
    phones = [(k, f"11-{5550000 + k + d}") for k in range(1, 40) for d in (0, 1)] + [(99, "11-5550001")]
    phones = spark.createDataFrame(phones, "customer_id long, phone_number string")
    orders = [(1, 1, 39), (1, 1, 39), (2, 1, 40), (3, 1, 1), (4, 40, 1)]
    orders = spark.createDataFrame(orders, "order_id long, seller_id long, buyer_id long")
    got = {r.customer_id: tuple(r)[1:] for r in L.linked_accounts(members, phones, orders).collect()}
    assert got == {1: (1, 39, 3, 2)} | {k: (1, 39, 0, 0) for k in range(2, 40)}
