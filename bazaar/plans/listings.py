"""Listing maintenance from the change feed.

The listing table keeps only the latest state of each listing.  The change
feed carries new values of the mutable columns, possibly redelivered and out
of order; per listing the change with the greatest ``(changed_at, change_id)``
wins whatever its arrival order.  Picking the winner is a max over a struct,
aggregated partially in each map task, so a listing with very many changes is
reduced before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.functions.dates import ts_literal
from bazaar.operators.updates import keyed_update
from bazaar.sources.schemas import DEFAULTS, SCHEMAS
from bazaar.sources.storage import new_run_dir, publish
from bazaar.sources.tables import Tables

CHANGED_COLUMNS = ["title", "price", "currency", "stock_quantity", "status", "end_date", "deleted_at", "updated_by"]


def winning_changes(changes: DataFrame, columns: list[str] = CHANGED_COLUMNS) -> DataFrame:
    """(item_id, change_id, changed_at, <columns>) of each item's latest change."""
    latest = F.max(F.struct("changed_at", "change_id", *columns)).alias("w")
    won = changes.groupBy("item_id").agg(latest)
    return won.select("item_id", "w.*")


def apply_changes(
    listings: DataFrame,
    changes: DataFrame,
    now: dt.datetime | str | None = None,
    columns: list[str] = CHANGED_COLUMNS,
) -> DataFrame:
    """Listings with their winning change applied (nulls included) and ``updated_at = now``.

    Listings without a change are unchanged; changes for unknown listings are
    not inserted.
    """
    return keyed_update(listings, "listings", winning_changes(changes, columns).select("item_id", *columns), now)


def unknown_listing_changes(listings: DataFrame, changes: DataFrame) -> DataFrame:
    """Changes whose item is not a listing (each change once)."""
    return changes.dropDuplicates(["change_id"]).join(listings.select("item_id"), "item_id", "left_anti")


def write_listing_changes(
    spark: SparkSession, listings: DataFrame, changes: DataFrame, run_dir: str, now=None
) -> DataFrame:
    """Write the new listing table and the rejected changes, then publish the run.

    The new table is a complete replacement written to a fresh folder; readers
    switch to it when the run's manifest appears, so the swap is atomic.
    """
    updated = apply_changes(listings, changes, now)
    updated.write.mode("overwrite").parquet(f"{run_dir}/listings")
    unknown_listing_changes(listings, changes).write.mode("overwrite").parquet(f"{run_dir}/rejected_changes")
    publish(spark, run_dir, ["listings", "rejected_changes"])
    return spark.read.parquet(f"{run_dir}/listings")


def effective_changes(listings: DataFrame, changes: DataFrame) -> DataFrame:
    """Per listing with a winning change: which of price, status, stock and deletion really change."""
    won = winning_changes(changes, ["price", "status", "stock_quantity", "deleted_at"])
    won = won.select("item_id", *[F.col(c).alias(f"new_{c}") for c in ("price", "status", "stock_quantity", "deleted_at")])
    joined = listings.select("item_id", "price", "status", "stock_quantity", "deleted_at").join(won, "item_id", "inner")

    def differs(column: str) -> F.Column:
        return ~F.col(column).eqNullSafe(F.col(f"new_{column}"))

    return joined.select(
        "item_id",
        differs("price").alias("price_changed"),
        differs("status").alias("status_changed"),
        differs("stock_quantity").alias("stock_changed"),
        differs("deleted_at").alias("deleted_changed"),
    )


def changed_price_and_stock(listings: DataFrame, changes: DataFrame, now=None) -> DataFrame:
    """Set price and stock from each listing's winning change; others unchanged."""
    updated = apply_changes(listings, changes, now, ["price", "stock_quantity"])
    return updated.select("item_id", "price", "stock_quantity", "updated_at")


def soft_delete(listings: DataFrame, changes: DataFrame, now=None) -> DataFrame:
    """Set, change or clear deletion times from the winning change; stamp update times.

    Deletion cascades to nothing.
    """
    updated = apply_changes(listings, changes, now, ["deleted_at"])
    return updated.select("item_id", "deleted_at", "updated_at")


def apply_defaults(df: DataFrame, table: str, now: dt.datetime | str | None = None, keep: list[str] | None = None) -> DataFrame:
    """Shape ``df`` as ``table``: present columns keep their values (nulls included);
    absent ones take their declared default, or null without one."""
    out = []
    for field in SCHEMAS[table].fields:
        if field.name in df.columns:
            out.append(F.col(field.name).cast(field.dataType).alias(field.name))
            continue
        default = DEFAULTS.get(table, {}).get(field.name)
        value = ts_literal(now) if default == "now" else F.lit(default)
        out.append(value.cast(field.dataType).alias(field.name))
    return df.select(*(keep or []), *out)


def changes_as_listings(changes: DataFrame, now=None) -> DataFrame:
    """Each distinct change as a listing-shaped row with defaults for absent columns."""
    shaped = apply_defaults(changes.dropDuplicates(["change_id"]), "listings", now, keep=["change_id"])
    return shaped.drop("seller_id", "category_id")


# --------------------------------------------------------------------------
# Runners
# --------------------------------------------------------------------------


def run_apply_listing_changes(spark: SparkSession, root: str, now=None) -> DataFrame:
    t = Tables(spark, root)
    return write_listing_changes(spark, t.listings, t.listing_changes, new_run_dir(spark, "apply_listing_changes"), now)


def run_effective_changes(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return effective_changes(t.listings, t.listing_changes)


def run_keyed_update(spark: SparkSession, root: str, now=None) -> DataFrame:
    t = Tables(spark, root)
    return changed_price_and_stock(t.listings, t.listing_changes, now)


def run_soft_delete(spark: SparkSession, root: str, now=None) -> DataFrame:
    t = Tables(spark, root)
    return soft_delete(t.listings, t.listing_changes, now)


def run_apply_defaults(spark: SparkSession, root: str, now=None) -> DataFrame:
    return changes_as_listings(Tables(spark, root).listing_changes, now)


# --------------------------------------------------------------------------
# Reference SQL (DuckDB).  Update times depend on the run clock and are left out
# of the comparison columns where they would differ.
# --------------------------------------------------------------------------

_WINNERS = """
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY changed_at DESC, change_id DESC) AS rn
  FROM (SELECT DISTINCT ON (change_id) * FROM listing_changes)
) WHERE rn = 1
"""

EFFECTIVE_CHANGES_SQL = f"""
SELECT l.item_id,
       l.price IS DISTINCT FROM w.price AS price_changed,
       l.status IS DISTINCT FROM w.status AS status_changed,
       l.stock_quantity IS DISTINCT FROM w.stock_quantity AS stock_changed,
       l.deleted_at IS DISTINCT FROM w.deleted_at AS deleted_changed
FROM listings l JOIN ({_WINNERS}) w USING (item_id)
"""

LISTINGS_AFTER_CHANGES_SQL = f"""
SELECT l.item_id, l.seller_id, l.category_id,
       CASE WHEN w.item_id IS NULL THEN l.title ELSE w.title END AS title,
       l.description,
       CASE WHEN w.item_id IS NULL THEN l.price ELSE w.price END AS price,
       CASE WHEN w.item_id IS NULL THEN l.currency ELSE w.currency END AS currency,
       CASE WHEN w.item_id IS NULL THEN l.stock_quantity ELSE w.stock_quantity END AS stock_quantity,
       CASE WHEN w.item_id IS NULL THEN l.status ELSE w.status END AS status,
       l.published_at,
       CASE WHEN w.item_id IS NULL THEN l.end_date ELSE w.end_date END AS end_date,
       l.created_at,
       w.item_id IS NOT NULL AS touched,
       CASE WHEN w.item_id IS NULL THEN l.updated_by ELSE w.updated_by END AS updated_by,
       CASE WHEN w.item_id IS NULL THEN l.deleted_at ELSE w.deleted_at END AS deleted_at
FROM listings l LEFT JOIN ({_WINNERS}) w USING (item_id)
"""
