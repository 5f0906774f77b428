"""Updates by key in every table, merged accounts and closed ones."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import data_root
from helpers import as_multiset, assert_same_rows, duck
from pyspark.sql import functions as F

from bazaar.operators import updates as U
from bazaar.plans import accounts as A
from bazaar.sources.schemas import ROW_ID, SCHEMAS
from bazaar.sources.tables import read_table

NOW = dt.datetime(2022, 2, 1, 6, 0, 0)
STAMPED = ["members", "addresses", "phones", "categories", "listings", "purchases"]


def _expected(table, rows, changes):
    """Rows changed one by one in Python."""
    key, out = ROW_ID[table], []
    for row in rows:
        row = row.asDict()
        if row[key] in changes:
            row |= changes[row[key]] | {"updated_at": NOW}
        out.append(tuple(row.values()))
    return as_multiset(out)


@pytest.mark.parametrize("table", STAMPED)
def test_update_of_any_table(spark, table):
    rows, key = read_table(spark, data_root("odd"), table), ROW_ID[table]
    changed = SCHEMAS[table].fieldNames()[1:4]
    new = rows.filter(F.col(key) % 3 == 0).dropDuplicates([key])
    # One column keeps its value, one turns null, one takes another column's place in text.
    new = new.select(key, changed[0], F.lit(None).cast(SCHEMAS[table][changed[1]].dataType).alias(changed[1]), changed[2])
    unknown = new.limit(1).withColumn(key, F.lit(-1).cast("bigint"))
    changes = {row[key]: {c: row[c] for c in changed} for row in new.collect()}
    assert changes
    got = U.keyed_update(rows, table, new.unionByName(unknown), NOW)
    assert got.columns == rows.columns
    assert as_multiset(got.collect()) == _expected(table, rows.collect(), changes)


@pytest.mark.parametrize("table", ["members", "addresses", "phones", "listings"])
def test_soft_delete_of_any_table(spark, table):
    rows, key = read_table(spark, data_root("odd"), table), ROW_ID[table]
    ids = rows.select(key).filter(F.col(key) % 2 == 0)
    live = rows.filter(F.col("deleted_at").isNull() & (F.col(key) % 2 == 0)).select(key)
    changes = {row[key]: {"deleted_at": NOW} for row in live.collect()}
    assert changes
    assert as_multiset(U.soft_delete(rows, table, ids, NOW).collect()) == _expected(table, rows.collect(), changes)


def test_refused_updates(spark):
    root = data_root("odd")
    orders = read_table(spark, root, "purchases")
    with pytest.raises(ValueError, match="not soft-deleted"):
        U.soft_delete(orders, "purchases", orders.select("order_id"), NOW)
    with pytest.raises(ValueError, match="no columns to set named .'colour'"):
        U.keyed_update(orders, "purchases", orders.select("order_id", F.lit("red").alias("colour")), NOW)
    with pytest.raises(U.DuplicateUpdateError, match="more than once"):
        U.require_single(orders.select("order_id").limit(1).union(orders.select("order_id").limit(1)), "order_id")


@pytest.mark.parametrize("run,sql", [(A.run_merge_duplicate_members, A.MERGED_VALUES_SQL), (A.run_close_deleted_accounts, A.CLOSED_ROWS_SQL)], ids=["merge", "close"])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_changes_match_reference_sql(spark, run, sql, scale):
    root = data_root(scale)
    assert_same_rows(run(spark, root, NOW), duck(root).execute(sql).fetchall())


@pytest.mark.parametrize("plan", [A.merge_changes, A.closing_changes], ids=["merge", "close"])
def test_changed_rows_are_stamped_and_a_second_run_changes_nothing(spark, tmp_path, plan):
    tables = {name: read_table(spark, data_root("odd"), name) for name in ("members", *A.OWNERS)}
    changes = A.write_changed(spark, tables, plan(tables, NOW), f"{tmp_path}/run", NOW)
    after = {name: spark.read.parquet(f"{tmp_path}/run/{name}") if name in changes else table for name, table in tables.items()}
    for name, change in changes.items():
        key = ROW_ID[name]
        ids = {row[0] for row in change.select(key).collect()}
        assert {row[0] for row in after[name].filter(F.col("updated_at") == NOW).select(key).collect()} == ids
        same = lambda table: as_multiset(table.filter(~F.col(key).isin(*ids)).collect())
        assert same(after[name]) == same(tables[name])
    assert sum(change.count() for change in changes.values()) > 0
    assert all(not change.take(1) for change in plan(after, NOW).values())
