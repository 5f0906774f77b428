"""Streaming jobs equal their batch forms across micro-batches and restarts."""

from __future__ import annotations

import os
import tempfile
import time

import pyarrow.parquet as pq
import pytest
from conftest import data_root
from helpers import as_multiset, duck

from bazaar.plans import listings as L
from bazaar.plans import purchases as P
from bazaar.plans import reports as R
from bazaar.sources.tables import Tables, table_path
from bazaar.sources.versions import SwitchedTable
from bazaar.streaming import listings as SL
from bazaar.streaming import purchases as SP
from bazaar.streaming import requests as SR
from bazaar.streaming import sales as SS
from bazaar.streaming.common import rows_before


def _landing(root: str, table: str, parts: int, sort_by: list[str] | None = None) -> tuple[str, list[str]]:
    """Split a table into ``parts`` files (in arrival order) in a fresh folder; return the folder and files."""
    data = pq.read_table(table_path(root, table))
    if sort_by:
        data = data.sort_by([(c, "ascending") for c in sort_by])
    folder = tempfile.mkdtemp(prefix=f"landing-{table}-")
    staged = tempfile.mkdtemp(prefix=f"staged-{table}-")
    size = -(-data.num_rows // parts)
    files = []
    base = time.time() - 3600
    for i in range(parts):
        name = f"part-{i:03d}.parquet"
        path = os.path.join(staged, name)
        pq.write_table(data.slice(i * size, size), path)
        # The stream takes files in modification-time order: make arrival order explicit.
        os.utime(path, (base + 10 * i, base + 10 * i))
        files.append(name)
    return folder, [os.path.join(staged, f) for f in files]


def _arrive(folder: str, files: list[str]) -> None:
    for f in files:
        os.link(f, os.path.join(folder, os.path.basename(f)))


def _batch_decisions(spark, root):
    t = Tables(spark, root)
    order = ["received_at", "request_id"]
    out = P.decide(P.prepare_requests(t.purchase_requests, t.listings, t.members, t.purchases, order), order)
    return out.select(*P.DECISION_COLUMNS)


def test_stream_purchases_equals_batch_across_restart(spark):
    root = data_root("sf0.01")
    t = Tables(spark, root)
    folder, files = _landing(root, "purchase_requests", 4, ["received_at", "request_id"])
    out = tempfile.mkdtemp(prefix="stream-purchases-")
    _arrive(folder, files[:2])
    SP.start_purchase_stream(spark, folder, t.listings, t.members, t.purchases, out, max_files_per_trigger=1)
    _arrive(folder, files[2:])
    SP.start_purchase_stream(spark, folder, t.listings, t.members, t.purchases, out, max_files_per_trigger=1)
    got = SP.read_decisions(spark, out).collect()
    assert as_multiset(got) == as_multiset(_batch_decisions(spark, root).collect())
    orders = spark.read.parquet(out + "/accepted_orders")
    assert orders.select("order_id").distinct().count() == orders.count()


@pytest.mark.parametrize("scale", ["odd"])
def test_stream_purchases_query(spark, scale):
    root = data_root(scale)
    got = SP.run_stream_purchases(spark, root).collect()
    assert as_multiset(got) == as_multiset(_batch_decisions(spark, root).collect())


def test_merged_state_decides_alike_and_bounds_what_a_batch_reads(spark):
    root = data_root("odd")
    t = Tables(spark, root)
    folder, files = _landing(root, "purchase_requests", 6, ["received_at", "request_id"])
    out = tempfile.mkdtemp(prefix="stream-merged-")
    tables = t.listings, t.members, t.purchases, out
    _arrive(folder, files[:4])
    SP.start_purchase_stream(spark, folder, *tables, max_files_per_trigger=1, merge_every=2)
    _arrive(folder, files[4:])
    SP.start_purchase_stream(spark, folder, *tables, max_files_per_trigger=1, merge_every=2)
    got = SP.read_decisions(spark, out).collect()
    assert as_multiset(got) == as_multiset(_batch_decisions(spark, root).collect())
    orders = spark.read.parquet(out + "/accepted_orders")
    assert orders.select("order_id").distinct().count() == orders.count()
    state = rows_before(spark, out + "/listing_state", SP.STATE_SCHEMA, 5, SP.latest_state, 2)
    read = {os.path.basename(os.path.dirname(f)) for f in state.inputFiles()}
    assert read == {"until=4", "batch_id=4"}


def test_stream_listing_changes_across_restart(spark):
    root = data_root("odd")
    t = Tables(spark, root)
    folder, files = _landing(root, "listing_changes", 3)
    out = tempfile.mkdtemp(prefix="stream-listings-")
    SL.stage_listing_table(t.listings, out + "/listings", in_bucket=150)
    _arrive(folder, files[:1])
    SL.start_listing_change_stream(spark, folder, out, max_files_per_trigger=1)
    _arrive(folder, files[1:])
    SL.start_listing_change_stream(spark, folder, out, max_files_per_trigger=1)
    cols = ["item_id", "title", "price", "currency", "stock_quantity", "status", "end_date", "deleted_at", "updated_by"]
    table = SL.stored_listings(spark, out + "/listings")
    assert len(table.folders()) > 1
    got = table.read().select(*cols).collect()
    assert as_multiset(got) == as_multiset(L.apply_changes(t.listings, t.listing_changes).select(*cols).collect())
    rejected = {r.item_id for r in spark.read.parquet(out + "/rejected_changes").collect()}
    known = {r.item_id for r in t.listings.select("item_id").collect()}
    assert rejected and not rejected & known


def test_changes_of_a_stopped_micro_batch_are_not_lost(spark, monkeypatch):
    root = data_root("odd")
    t = Tables(spark, root)
    folder, files = _landing(root, "listing_changes", 2)
    out = tempfile.mkdtemp(prefix="stream-stopped-")
    SL.stage_listing_table(t.listings, out + "/listings", in_bucket=150)
    _arrive(folder, files)
    with monkeypatch.context() as patched, pytest.raises(Exception, match="stopped before the switch"):

        def stop(self, listed):
            raise RuntimeError("stopped before the switch")

        patched.setattr(SwitchedTable, "_switch", stop)
        SL.start_listing_change_stream(spark, folder, out)
    SL.start_listing_change_stream(spark, folder, out)
    cols = ["item_id", "title", "price", "stock_quantity", "status"]
    got = SL.stored_listings(spark, out + "/listings").read().select(*cols).collect()
    assert as_multiset(got) == as_multiset(L.apply_changes(t.listings, t.listing_changes).select(*cols).collect())


def test_stream_monthly_sales_across_restart(spark):
    root = data_root("odd")
    folder, files = _landing(root, "purchases", 3)
    out = tempfile.mkdtemp(prefix="stream-sales-")
    _arrive(folder, files[:2])
    SS.start_sales_stream(spark, folder, out, max_files_per_trigger=1)
    _arrive(folder, files[2:])
    SS.start_sales_stream(spark, folder, out, max_files_per_trigger=1)
    got = SS.stored_sales(spark, out).read().select(
        "year", "month", "seller_id", "sales_count", "units_sold", "total_amount"
    )
    assert as_multiset(got.collect()) == as_multiset(duck(root).execute(R.MONTHLY_SELLER_SALES_SQL).fetchall())


def test_stream_validation_across_restart(spark):
    root = data_root("odd")
    folder, files = _landing(root, "purchase_requests", 3)
    out = tempfile.mkdtemp(prefix="stream-validate-")
    _arrive(folder, files[:1])
    SR.start_request_validation(spark, folder, out, max_files_per_trigger=1)
    _arrive(folder, files[1:])
    SR.start_request_validation(spark, folder, out, max_files_per_trigger=1)
    got = SR.read_validation(spark, out).collect()
    assert as_multiset(got) == as_multiset(duck(root).execute(SR.VALIDATED_REQUESTS_SQL).fetchall())


def test_redelivery_in_a_later_batch_is_decided_once(spark):
    root = data_root("odd")
    t = Tables(spark, root)
    folder, files = _landing(root, "purchase_requests", 2, ["received_at", "request_id"])
    # A redelivered copy of the first request arrives with the second file.
    first = pq.read_table(files[0]).slice(0, 1)
    redelivered = os.path.join(os.path.dirname(files[0]), "part-999.parquet")
    pq.write_table(first, redelivered)
    last = os.path.getmtime(files[-1]) + 10
    os.utime(redelivered, (last, last))
    out = tempfile.mkdtemp(prefix="stream-redelivery-")
    _arrive(folder, files[:1])
    SP.start_purchase_stream(spark, folder, t.listings, t.members, t.purchases, out, max_files_per_trigger=1)
    _arrive(folder, files[1:] + [redelivered])
    SP.start_purchase_stream(spark, folder, t.listings, t.members, t.purchases, out, max_files_per_trigger=1)
    got = SP.read_decisions(spark, out)
    assert got.count() == got.select("request_id").distinct().count()
    assert as_multiset(got.collect()) == as_multiset(_batch_decisions(spark, root).collect())
