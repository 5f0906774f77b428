"""Daily snapshots: all-or-nothing loads, re-runs, quarantine and history reports."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

import pandas as pd
import pytest
from conftest import data_root
from helpers import as_multiset, assert_same_rows, duck
from pyspark.sql import functions as F

from bazaar.plans import snapshots as S
from bazaar.sources.schemas import SCHEMAS
from bazaar.sources.tables import Tables
from bazaar.sources.versions import SwitchedTable

NOW = dt.datetime(2022, 1, 1, 6, 0, 0)
T0 = dt.datetime(2021, 12, 1)


@pytest.mark.parametrize(
    "run,sql",
    [
        (S.run_snapshot_price_changes, S.SNAPSHOT_CHANGES_SQL),
        (S.run_snapshot_gaps, S.SNAPSHOT_GAPS_SQL),
        (S.run_orders_at_snapshot_price, S.ORDERS_AT_SNAPSHOT_PRICE_SQL),
    ],
    ids=["changes", "gaps", "as_of"],
)
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_history_reports(spark, run, sql, scale):
    root = data_root(scale)
    assert_same_rows(run(spark, root), duck(root).execute(sql).fetchall())


def _listings(spark, rows):
    data = [(i, 1, 1, "t", None, None if p is None else Decimal(p), c, 1, s, None, None, T0, T0, None, None) for i, p, s, c in rows]
    return spark.createDataFrame(data, SCHEMAS["listings"])


def _history(spark, rows):
    data = [(sid, i, d, Decimal(p), s, "ARS", T0) for sid, i, d, p, s in rows]
    return spark.createDataFrame(data, SCHEMAS["listing_snapshots"])


def _store(spark, history):
    path = tempfile.mkdtemp(prefix="history-") + "/store"
    S.import_history(history, path)
    return path


def _rows(spark, path):
    return sorted(tuple(r) for r in S.read_history(spark, path).collect())


D1, D2 = dt.date(2021, 12, 30), dt.date(2021, 12, 31)


def test_rerun_keeps_ids_and_other_dates(spark):
    history = _history(spark, [(5, 1, D1, "9.00", "SOLD"), (7, 1, D2, "1.00", "ACTIVE"), (8, 3, D2, "2.00", "ACTIVE")])
    path = _store(spark, history)
    listings = _listings(spark, [(1, "10.00", "SOLD_OUT", "ARS"), (2, "20.00", "ACTIVE", "ARS")])
    S.item_daily_snapshot(spark, listings, path, D2, NOW)
    once = _rows(spark, path)
    assert (5, 1, D1, Decimal("9.00"), "SOLD", "ARS", T0) in once  # other dates untouched
    assert (7, 1, D2, Decimal("10.00"), "SOLD_OUT", "ARS", T0) in once  # id and creation time kept
    assert (8, 3, D2, Decimal("2.00"), "ACTIVE", "ARS", T0) in once  # item no longer listed stays
    assert (9, 2, D2, Decimal("20.00"), "ACTIVE", "ARS", NOW) in once  # new id above every stored one
    S.item_daily_snapshot(spark, listings, path, D2, dt.datetime(2022, 1, 2))
    assert _rows(spark, path) == once


def test_bad_listing_fails_the_whole_date(spark):
    history = _history(spark, [(7, 1, D2, "1.00", "ACTIVE")])
    path = _store(spark, history)
    before = _rows(spark, path)
    listings = _listings(spark, [(1, "10.00", "ACTIVE", "ARS"), (2, "20.00", None, "ARS")])
    with pytest.raises(S.SnapshotError, match="2021-12-31"):
        S.item_daily_snapshot(spark, listings, path, D2, NOW)
    assert _rows(spark, path) == before


def test_quarantine_loads_the_rest(spark):
    history = _history(spark, [(7, 1, D2, "1.00", "ACTIVE"), (8, 2, D2, "2.00", "ACTIVE")])
    path = _store(spark, history)
    quarantine = tempfile.mkdtemp(prefix="quarantine-") + "/q"
    listings = _listings(spark, [(1, "10.00", "ACTIVE", "ARS"), (2, "-1.00", "PAUSED", "ARS"), (3, "3.00", "DRAFT", "U$S$")])
    S.item_daily_snapshot_quarantine(spark, listings, path, quarantine, D2, NOW)
    assert _rows(spark, path) == [
        (7, 1, D2, Decimal("10.00"), "ACTIVE", "ARS", T0),
        (8, 2, D2, Decimal("2.00"), "ACTIVE", "ARS", T0),
    ]
    rules = {r.item_id: sorted(r.rules) for r in spark.read.parquet(quarantine).collect()}
    assert rules == {2: ["domain:status", "range:price"], 3: ["length:currency"]}


def test_several_dates_equal_one_by_one(spark):
    history = _history(spark, [(4, 1, D1, "1.00", "ACTIVE")])
    listings = _listings(spark, [(1, "10.00", "ACTIVE", "ARS"), (2, "20.00", "ACTIVE", "ARS")])
    together = _store(spark, history)
    S.snapshot_dates(spark, listings, together, [D2, D1, D2], NOW)
    apart = _store(spark, history)
    S.item_daily_snapshot(spark, listings, apart, D1, NOW)
    S.item_daily_snapshot(spark, listings, apart, D2, NOW)
    assert _rows(spark, together) == _rows(spark, apart)


def _expected_merge(root: str, day: dt.date, insert_only: bool, listings: str = "listings") -> list[tuple]:
    hist = pd.read_parquet(f"{root}/listing_snapshots.parquet")
    listings = pd.read_parquet(f"{root}/{listings}.parquet")
    top = int(hist.snapshot_id.max())
    rows = [tuple(r) for r in hist.itertuples(index=False)]
    on_day = set(hist.loc[hist.snapshot_date == pd.Timestamp(day).date(), "item_id"])
    values = {r.item_id: (r.price, r.status, r.currency) for r in listings.itertuples()}
    out = []
    for sid, item, d, price, status, currency, created in rows:
        if not insert_only and d == day and item in values:
            price, status, currency = values[item]
        out.append((sid, item, d, price, status, currency, created))
    fresh = sorted(i for i in values if i not in on_day)
    for k, item in enumerate(fresh, start=1):
        out.append((top + k, item, day, *values[item], NOW))
    return out


@pytest.mark.parametrize("insert_only", [False, True], ids=["upsert", "insert_select"])
def test_upsert_and_insert_select_against_brute_force(spark, insert_only):
    root = data_root("sf0.01")
    run = S.run_insert_select if insert_only else S.run_upsert
    got = run(spark, root, snapshot_date=D2, now=NOW).collect()
    assert as_multiset(got) == as_multiset(_expected_merge(root, D2, insert_only))


def test_run_merges_the_store_listings(spark):
    root = data_root("sf0.01")
    got = S.run_item_daily_snapshot(spark, root, snapshot_date=D2, now=NOW).collect()
    assert as_multiset(got) == as_multiset(_expected_merge(root, D2, insert_only=False, listings="store_listings"))


def test_listings_that_break_a_rule_are_refused(spark):
    t = Tables(spark, data_root("sf0.01"))
    path = _store(spark, t.listing_snapshots)
    before = _rows(spark, path)
    with pytest.raises(S.SnapshotError, match="2021-12-31"):
        S.item_daily_snapshot(spark, t.listings, path, D2, NOW)
    assert _rows(spark, path) == before


def test_old_rows_of_unlisted_items_are_not_checked(spark):
    path = _store(spark, _history(spark, [(7, 9, D2, "-1.00", "UNKNOWN")]))
    S.item_daily_snapshot(spark, _listings(spark, [(1, "10.00", "ACTIVE", "ARS")]), path, D2, NOW)
    assert _rows(spark, path) == [
        (7, 9, D2, Decimal("-1.00"), "UNKNOWN", "ARS", T0),
        (8, 1, D2, Decimal("10.00"), "ACTIVE", "ARS", NOW),
    ]


def test_orders_far_after_the_last_snapshot_take_it(spark):
    history = _history(spark, [(1, 1, D1, "9.00", "ACTIVE")])
    columns = "order_id bigint, item_id bigint, unit_price decimal(12,2), created_at timestamp_ntz"
    rows = [(1, 1, Decimal("9.50"), dt.datetime(2121, 1, 1)), (2, 1, Decimal("9.00"), dt.datetime(2021, 12, 29))]
    got = S.orders_at_snapshot_price(spark.createDataFrame(rows, columns), history)
    assert [tuple(r) for r in got.collect()] == [(1, D1, Decimal("9.00"), Decimal("9.50"), Decimal("0.50"))]
    assert S.orders_at_snapshot_price(spark.createDataFrame([], columns), history).columns == got.columns


def test_runs_share_one_history_that_is_never_copied(spark, tmp_path):
    root, store = data_root("sf0.01"), f"{tmp_path}/history"
    for day in (D1, D2, D2):
        got = S.run_item_daily_snapshot(spark, root, day, NOW, store)
    exported = pd.read_parquet(f"{root}/listing_snapshots.parquet")
    listed = set(pd.read_parquet(f"{root}/store_listings.parquet").item_id)
    assert got.filter(F.col("created_at") == NOW).count() == sum(
        len(listed - set(exported.item_id[exported.snapshot_date == day])) for day in (D1, D2)
    )
    untouched = [r for r in as_multiset(exported.itertuples(index=False)) if r[2] not in (D1.isoformat(), D2.isoformat())]
    assert as_multiset(got.filter(~F.col("snapshot_date").isin(D1, D2)).collect()) == untouched
    assert {part.name for part in (tmp_path / "history/data").glob("*/*=*")} == {"part=2021-12-30", "part=2021-12-31"}


@pytest.mark.parametrize("stopped_at", ["_write", "_switch"])
def test_a_stopped_run_leaves_the_old_date(spark, monkeypatch, stopped_at):
    path = _store(spark, _history(spark, [(7, 1, D2, "1.00", "ACTIVE")]))
    listings, before = _listings(spark, [(1, "10.00", "ACTIVE", "ARS")]), _rows(spark, path)
    finish = getattr(SwitchedTable, stopped_at)

    def stop(self, *args):
        if stopped_at == "_write":
            finish(self, *args)
        raise KeyboardInterrupt

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(SwitchedTable, stopped_at, stop)
        S.item_daily_snapshot(spark, listings, path, D2, NOW)
    assert _rows(spark, path) == before
    S.item_daily_snapshot(spark, listings, path, D2, NOW)
    assert _rows(spark, path) == [(7, 1, D2, Decimal("10.00"), "ACTIVE", "ARS", T0)]


def test_parts_that_become_empty_and_half_written_lists(spark, tmp_path):
    _history(spark, [(7, 1, D1, "1.00", "ACTIVE"), (8, 1, D2, "2.00", "ACTIVE")]).write.parquet(f"{tmp_path}/exported")
    table = S.stored_history(spark, S.open_history(spark, f"{tmp_path}/history", f"{tmp_path}/exported"))
    table.replace(table.read().limit(0), [D1], ["item_id"])
    assert [r.snapshot_id for r in table.read().collect()] == [8]
    (tmp_path / "history/lists/000000009").mkdir()  # the list of a run that was stopped
    table.append(_history(spark, [(9, 2, D2, "3.00", "ACTIVE")]), ["item_id"])
    assert sorted(r.snapshot_id for r in table.read().collect()) == [8, 9]
    assert table.read([D1]).count() == 0 and table.read([D2]).count() == 2
    with pytest.raises(ValueError, match="other parts: 2021-12-31"):
        table.replace(table.read(), [D1], ["item_id"])
