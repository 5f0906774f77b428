"""Whole accounts: merging those of one person, and withdrawing what members who left still have.

Both jobs first work out what changes (a few rows of each table), then write
all tables with these changes together, and report every change.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.functions.dates import ts_literal
from bazaar.operators.filters import live_rows
from bazaar.operators.updates import keyed_update
from bazaar.sources.schemas import ROW_ID
from bazaar.sources.storage import new_run_dir, publish, run_together
from bazaar.sources.tables import read_table

Now = dt.datetime | str | None
CONTACTS = ["addresses", "phones"]
#: Columns that name a member.
OWNERS = {"addresses": ["customer_id"], "phones": ["customer_id"], "listings": ["seller_id"], "purchases": ["buyer_id", "seller_id"]}


def write_changed(spark: SparkSession, tables: dict[str, DataFrame], changes: dict[str, DataFrame], run_dir: str, now: Now) -> dict[str, DataFrame]:
    """Writes the changes, then all tables with them applied; the run is published when all are complete."""
    jobs = [lambda c=change, t=table: c.write.parquet(f"{run_dir}/changes/{t}") for table, change in changes.items()]
    run_together(*jobs)
    stored = {table: spark.read.parquet(f"{run_dir}/changes/{table}") for table in changes}
    applied = {table: keyed_update(tables[table], table, change.drop(*_notes(change)), now) for table, change in stored.items()}
    run_together(*(lambda r=rows, t=table: r.write.parquet(f"{run_dir}/{t}") for table, rows in applied.items()))
    publish(spark, run_dir, list(changes))
    return stored


def _notes(change: DataFrame) -> list[str]:
    """Columns that only the report needs."""
    return [c for c in change.columns if c.startswith("_")]


# --------------------------------------------------------------------------
# Accounts of one person
# --------------------------------------------------------------------------


def duplicate_members(members: DataFrame) -> DataFrame:
    """(old_id, kept_id, live) for every account that another one of the same person replaces.

    Accounts are one person's if their national ids have the same 7 or 8
    digits.  The live one with the smallest id stays, or the smallest if none is live.
    """
    digits = members.select("customer_id", F.col("deleted_at").isNull().alias("live"), F.regexp_replace("dni", "[^0-9]", "").alias("digits"))
    digits = digits.filter(F.length("digits").isin(7, 8))
    kept = digits.groupBy("digits").agg(F.min(F.struct(~F.col("live"), "customer_id"))["customer_id"].alias("kept_id"), F.count("*").alias("n"))
    replaced = digits.join(kept.filter("n > 1"), "digits").filter("customer_id <> kept_id")
    return replaced.select(F.col("customer_id").alias("old_id"), "kept_id", "live")


def merge_changes(tables: dict[str, DataFrame], now: Now = None) -> dict[str, DataFrame]:
    """What changes in each table when the accounts of one person are merged.

    A phone stays where it is if the kept account has its number already, or
    gets it from a phone with a smaller id.
    """
    moves = duplicate_members(tables["members"])
    changes = {"members": moves.filter("live").select(F.col("old_id").alias("customer_id"), ts_literal(now).alias("deleted_at"))}
    for table, owners in OWNERS.items():
        rows = tables[table]
        for owner in owners:
            new = moves.select(F.col("old_id").alias(f"_old_{owner}"), F.col("kept_id").alias(f"_new_{owner}"))
            rows = rows.join(new, F.col(owner) == F.col(f"_old_{owner}"), "left")
        rows = rows.filter(" OR ".join(f"_new_{owner} IS NOT NULL" for owner in owners))
        if table == "phones":
            present = tables[table].select(F.col("customer_id").alias("_new_customer_id"), "phone_number")
            first = rows.groupBy("_new_customer_id", "phone_number").agg(F.min("phone_id").alias("phone_id"))
            first = first.join(present, ["_new_customer_id", "phone_number"], "left_anti")
            rows = rows.join(first.select("phone_id"), "phone_id", "left_semi")
        values = [F.coalesce(f"_new_{owner}", owner).alias(owner) for owner in owners]
        if table in CONTACTS:
            values += [F.when(F.col("is_primary"), False).otherwise(F.col("is_primary")).alias("is_primary"), F.col("is_primary").alias("_was_primary")]
        changes[table] = rows.select(ROW_ID[table], *values, *(f"_new_{owner}" for owner in owners)).dropDuplicates([ROW_ID[table]])
    return changes


def merged_values(changes: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_id, column_name, new_id): one row for each value that the merge changes."""

    def changed(table: str, column: str, when: str, new_id) -> DataFrame:
        rows = changes[table].filter(when)
        return rows.select(F.lit(table).alias("table_name"), F.col(ROW_ID[table]).alias("row_id"), F.lit(column).alias("column_name"), new_id.cast("bigint").alias("new_id"))

    parts = [changed("members", "deleted_at", "true", F.lit(None))]
    parts += [changed(table, owner, f"_new_{owner} IS NOT NULL", F.col(owner)) for table, owners in OWNERS.items() for owner in owners]
    parts += [changed(table, "is_primary", "_was_primary", F.lit(None)) for table in CONTACTS]
    return reduce(DataFrame.unionByName, parts)


def run_merge_duplicate_members(spark: SparkSession, root: str, now: Now = None) -> DataFrame:
    """Merge the accounts of one person in all five tables and return every changed value."""
    now = now or dt.datetime.now()
    tables = {name: read_table(spark, root, name) for name in ("members", *OWNERS)}
    return merged_values(write_changed(spark, tables, merge_changes(tables, now), new_run_dir(spark, "merge_duplicate_members"), now))


# --------------------------------------------------------------------------
# Members who left
# --------------------------------------------------------------------------


def closing_changes(tables: dict[str, DataFrame], now: Now = None) -> dict[str, DataFrame]:
    """The live addresses, phones and listings of soft-deleted members, as deleted; listings also take that status."""
    left = tables["members"].filter(F.col("deleted_at").isNotNull()).select(F.col("customer_id").alias("_member")).distinct()
    changes = {}
    for table in (*CONTACTS, "listings"):
        rows = live_rows(tables[table]).join(left, F.col(OWNERS[table][0]) == F.col("_member"))
        status = [F.lit("DELETED").alias("status")] if table == "listings" else []
        changes[table] = rows.select(ROW_ID[table], ts_literal(now).alias("deleted_at"), *status, "_member")
    return changes


def run_close_deleted_accounts(spark: SparkSession, root: str, now: Now = None) -> DataFrame:
    """Withdraw what members who left still have, and return the changed rows with their member."""
    now = now or dt.datetime.now()
    tables = {name: read_table(spark, root, name) for name in ("members", *CONTACTS, "listings")}
    changes = write_changed(spark, tables, closing_changes(tables, now), new_run_dir(spark, "close_deleted_accounts"), now)
    parts = [
        rows.select(F.lit(table).alias("table_name"), F.col(ROW_ID[table]).alias("row_id"), F.col("_member").alias("customer_id"))
        for table, rows in changes.items()
    ]
    return reduce(DataFrame.unionByName, parts)


# --------------------------------------------------------------------------
# Reference SQL (DuckDB)
# --------------------------------------------------------------------------

CLOSED_ROWS_SQL = """
WITH gone AS (SELECT customer_id FROM members WHERE deleted_at IS NOT NULL)
SELECT 'addresses' AS table_name, address_id AS row_id, customer_id FROM addresses WHERE deleted_at IS NULL AND customer_id IN (FROM gone)
UNION ALL
SELECT 'phones', phone_id, customer_id FROM phones WHERE deleted_at IS NULL AND customer_id IN (FROM gone)
UNION ALL
SELECT 'listings', item_id, seller_id FROM listings WHERE deleted_at IS NULL AND seller_id IN (FROM gone)
"""

MERGED_VALUES_SQL = """
WITH people AS (
    SELECT customer_id, deleted_at, regexp_replace(dni, '[^0-9]', '', 'g') AS digits FROM members),
placed AS (
    SELECT *, first_value(customer_id) OVER (PARTITION BY digits ORDER BY deleted_at IS NOT NULL, customer_id) AS kept
    FROM people WHERE length(digits) IN (7, 8)),
moves AS (SELECT * FROM placed WHERE customer_id <> kept),
phone_moves AS (
    SELECT phone_id, is_primary, kept,
           row_number() OVER (PARTITION BY kept, phone_number ORDER BY phone_id) AS place,
           EXISTS (SELECT 1 FROM phones p WHERE p.customer_id = kept AND p.phone_number = phones.phone_number) AS present
    FROM phones JOIN moves USING (customer_id)),
orders AS (SELECT DISTINCT order_id, buyer_id, seller_id FROM purchases)
SELECT 'members' AS table_name, customer_id AS row_id, 'deleted_at' AS column_name, NULL::BIGINT AS new_id FROM moves WHERE deleted_at IS NULL
UNION ALL SELECT 'addresses', address_id, 'customer_id', kept FROM addresses JOIN moves USING (customer_id)
UNION ALL SELECT 'addresses', address_id, 'is_primary', NULL FROM addresses JOIN moves USING (customer_id) WHERE is_primary
UNION ALL SELECT 'phones', phone_id, 'customer_id', kept FROM phone_moves WHERE place = 1 AND NOT present
UNION ALL SELECT 'phones', phone_id, 'is_primary', NULL FROM phone_moves WHERE place = 1 AND NOT present AND is_primary
UNION ALL SELECT 'listings', item_id, 'seller_id', kept FROM listings JOIN moves ON seller_id = moves.customer_id
UNION ALL SELECT 'purchases', order_id, 'buyer_id', kept FROM orders JOIN moves ON buyer_id = moves.customer_id
UNION ALL SELECT 'purchases', order_id, 'seller_id', kept FROM orders JOIN moves ON seller_id = moves.customer_id
"""
