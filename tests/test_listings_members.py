"""Listing change feed and member maintenance."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import data_root
from helpers import as_multiset, assert_same_rows, duck

from bazaar.operators.updates import DuplicateUpdateError
from bazaar.plans import listings as L
from bazaar.sources.schemas import SCHEMAS
from bazaar.sources.tables import Tables

NOW = dt.datetime(2022, 2, 1, 12, 0, 0)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_effective_changes(spark, scale):
    root = data_root(scale)
    assert_same_rows(L.run_effective_changes(spark, root), duck(root).execute(L.EFFECTIVE_CHANGES_SQL).fetchall())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_apply_listing_changes(spark, scale):
    root = data_root(scale)
    got = L.run_apply_listing_changes(spark, root, now=NOW)
    # The reference SQL reports whether a listing was touched where updated_at sits.
    stamped = got.withColumn("updated_at", got.updated_at == NOW)
    expected = duck(root).execute(L.LISTINGS_AFTER_CHANGES_SQL).fetchall()
    assert as_multiset(stamped.collect()) == as_multiset(expected)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_keyed_update_and_soft_delete_agree_with_full_apply(spark, scale):
    root = data_root(scale)
    t = Tables(spark, root)
    full = {r.item_id: r for r in L.apply_changes(t.listings, t.listing_changes, NOW).collect()}
    for r in L.changed_price_and_stock(t.listings, t.listing_changes, NOW).collect():
        f = full[r.item_id]
        assert (r.price, r.stock_quantity, r.updated_at) == (f.price, f.stock_quantity, f.updated_at)
    for r in L.soft_delete(t.listings, t.listing_changes, NOW).collect():
        f = full[r.item_id]
        assert (r.deleted_at, r.updated_at) == (f.deleted_at, f.updated_at)


def test_latest_change_wins_regardless_of_arrival(spark):
    T = dt.datetime(2022, 1, 5)
    listings = spark.createDataFrame(
        [(1, 9, 1, "old", None, None, "ARS", 5, "ACTIVE", None, None, T, T, None, None),
         (2, 9, 1, "other", None, None, "ARS", 5, "ACTIVE", None, None, T, T, None, None)],
        SCHEMAS["listings"],
    )
    changes = spark.createDataFrame(
        [
            (11, 1, T + dt.timedelta(hours=2), "newest", None, "ARS", 3, "ACTIVE", None, T, "ops"),  # arrives first
            (10, 1, T + dt.timedelta(hours=1), "older", None, "ARS", 4, "ACTIVE", None, None, "ops"),
            (10, 1, T + dt.timedelta(hours=1), "older", None, "ARS", 4, "ACTIVE", None, None, "ops"),
            (12, 99, T, "unknown item", None, "ARS", 1, "ACTIVE", None, None, "ops"),
        ],
        SCHEMAS["listing_changes"],
    )
    out = {r.item_id: r for r in L.apply_changes(listings, changes, NOW).collect()}
    assert set(out) == {1, 2}
    assert (out[1].title, out[1].stock_quantity, out[1].deleted_at, out[1].updated_at) == ("newest", 3, T, NOW)
    assert (out[2].title, out[2].updated_at) == ("other", T)
    flags = L.effective_changes(listings, changes).collect()
    assert [(r.item_id, r.price_changed, r.stock_changed, r.deleted_changed) for r in flags] == [(1, False, True, True)]


def test_defaults_fill_only_absent_columns(spark):
    changes = spark.createDataFrame(
        [(1, 7, NOW, "t", None, "ARS", None, None, None, None, None)], SCHEMAS["listing_changes"]
    )
    row = L.changes_as_listings(changes, NOW).first()
    assert row.stock_quantity is None and row.status is None  # present columns keep their nulls
    assert row.created_at == NOW and row.updated_at == NOW and row.description is None
    shaped = L.apply_defaults(changes.drop("status", "stock_quantity"), "listings", NOW)
    row = shaped.first()
    assert (row.status, row.stock_quantity) == ("DRAFT", 0)


def _members(spark, rows):
    # Made-up members for the test.
    data = [(i, f, l, None, None, None, None, NOW, NOW, None, None) for i, f, l in rows]
    return spark.createDataFrame(data, SCHEMAS["members"])
