"""Daily listing snapshots: a re-runnable, all-or-nothing history of price and status.

The history is divided by ``snapshot_date`` and lasts from run to run.  It can
start from an exported one, which is not copied.  A run for date ``d``
takes every listing's current price, status and currency (whatever its
status or deletion, and even for a past ``d``: the listing table only holds
the latest state), validates all candidate rows first, merges them into the
stored rows of ``d`` (existing rows keep their ``snapshot_id`` and
``created_at``; new ones get fresh ids above every stored id) and switches that
date to the new rows once they are complete.  A bad input raises an error naming
the date and changes nothing, and neither does a run that is stopped; running
twice equals running once.

Reports over the history: gaps on run dates, day-over-day changes and each
order's price against the snapshot in force on its creation date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bazaar.functions.dates import date_literal, run_date, ts_literal
from bazaar.operators.filters import distinct_orders
from bazaar.operators.ids import assign_ids
from bazaar.sources.schemas import SCHEMAS, SNAPSHOT_STATUSES
from bazaar.sources.storage import cut_lineage, new_run_dir
from bazaar.sources.tables import Tables, table_path
from bazaar.sources.versions import SwitchedTable

SNAPSHOT_COLUMNS = SCHEMAS["listing_snapshots"].fieldNames()
VALUE_COLUMNS = ["price", "status", "currency"]


class SnapshotError(RuntimeError):
    """A snapshot run refused its input; nothing was written."""


# --------------------------------------------------------------------------
# Rules and candidates
# --------------------------------------------------------------------------


def snapshot_rule_breaks(with_ids: bool = False) -> Column:
    """Names of the snapshot rules a row breaks (empty when it passes)."""
    checks = []
    if with_ids:
        checks += [("not_null:snapshot_id", F.col("snapshot_id").isNull()), ("not_null:item_id", F.col("item_id").isNull())]
    checks += [
        ("not_null:price", F.col("price").isNull()),
        ("not_null:status", F.col("status").isNull()),
        ("not_null:currency", F.col("currency").isNull()),
        ("range:price", F.col("price") < 0),
        ("length:currency", F.length("currency") > 3),
        ("domain:status", F.col("status").isNotNull() & ~F.col("status").isin(*SNAPSHOT_STATUSES)),
    ]
    return F.array_compact(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks]))


def candidates(listings: DataFrame, dates: list[dt.date]) -> DataFrame:
    """(item_id, snapshot_date, price, status, currency) for every listing and date."""
    days = F.explode(F.array(*[date_literal(d) for d in dates])).alias("snapshot_date")
    return listings.select("item_id", days, *VALUE_COLUMNS)


def require_valid(rows: DataFrame, dates: list[dt.date], with_ids: bool = False) -> None:
    """Raise :class:`SnapshotError` naming the dates when any row breaks a snapshot rule."""
    bad = rows.select("item_id", snapshot_rule_breaks(with_ids).alias("broken")).filter(F.size("broken") > 0)
    sample = bad.limit(3).collect()
    if sample:
        shown = ", ".join(d.isoformat() for d in dates)
        detail = "; ".join(f"item {r.item_id}: {', '.join(r.broken)}" for r in sample)
        raise SnapshotError(f"snapshot for {shown} rejected, nothing written ({detail})")


# --------------------------------------------------------------------------
# Merge and write
# --------------------------------------------------------------------------


def stored_history(spark: SparkSession, path: str) -> SwitchedTable:
    return SwitchedTable(spark, path, SCHEMAS["listing_snapshots"], "snapshot_date")


def read_history(spark: SparkSession, path: str) -> DataFrame:
    return stored_history(spark, path).read()


def import_history(history: DataFrame, path: str) -> None:
    """Store a history given as a table; one that lies in files already needs no copy, see :func:`open_history`."""
    days = [row[0] for row in history.select("snapshot_date").distinct().collect()]
    stored_history(history.sparkSession, path).replace(history, days, ["item_id"])


def open_history(spark: SparkSession, path: str, exported: str) -> str:
    """The history at ``path``, which starts from the exported one if it doesn't exist yet."""
    history = stored_history(spark, path)
    if not history.exists():
        history.start_from(exported)
    return path


def merge_dates(
    history: DataFrame, source: DataFrame, now: dt.datetime | str | None, dates: list[dt.date]
) -> DataFrame:
    """Stored rows of ``dates``, updated from ``source``, plus new rows.

    A stored row whose (item, date) is in the source takes the source values
    (nulls included) and keeps its id and creation time; source keys absent
    from the store become new rows with ids above every stored id, numbered
    in (date, item) order so that several dates equal applying them one by one.
    Only the partitions of ``dates`` are read.
    """
    stored = history.filter(F.col("snapshot_date").isin(*[date_literal(d) for d in dates]))
    src = source.select("item_id", "snapshot_date", *[F.col(c).alias(f"_src_{c}") for c in VALUE_COLUMNS])
    src = src.withColumn("_matched", F.lit(True))
    updated = stored.join(src, ["item_id", "snapshot_date"], "left")
    matched = F.col("_matched").isNotNull()
    updated = updated.withColumns({c: F.when(matched, F.col(f"_src_{c}")).otherwise(F.col(c)) for c in VALUE_COLUMNS})
    fresh = source.join(stored.select("item_id", "snapshot_date"), ["item_id", "snapshot_date"], "left_anti")
    fresh = assign_ids(fresh, history.select("snapshot_id"), ["snapshot_date", "item_id"], "snapshot_id")
    fresh = fresh.withColumn("created_at", ts_literal(now))
    return updated.select(*SNAPSHOT_COLUMNS).unionByName(fresh.select(*SNAPSHOT_COLUMNS))


def reprocess_partition(spark: SparkSession, path: str, rows: DataFrame, dates: list[dt.date]) -> None:
    """Replace the stored rows of ``dates`` with ``rows``, after validating them.

    Rows are materialised first, so that those written are those checked.
    """
    fixed = cut_lineage(rows.select(*SNAPSHOT_COLUMNS))
    require_valid(fixed, dates, with_ids=True)
    stored_history(spark, path).replace(fixed, dates, ["item_id"])


def replace_merged(path: str, merged: DataFrame, dates: list[dt.date]) -> None:
    """Replace ``dates`` by rows that were merged from the store and from checked candidates.

    Stored rows of items that are no longer listed stay as they are, valid or not.
    """
    stored_history(merged.sparkSession, path).replace(merged, dates, ["item_id"])


def snapshot_dates(
    spark: SparkSession,
    listings: DataFrame,
    path: str,
    dates: list[dt.date | str] | None = None,
    now: dt.datetime | str | None = None,
) -> None:
    """Snapshot the listings under each date of ``dates`` (default: the run date)."""
    days = sorted({run_date(d) for d in (dates or [None])})
    source = candidates(listings, days)
    require_valid(source, days)
    replace_merged(path, merge_dates(read_history(spark, path), source, now, days), days)


def item_daily_snapshot(
    spark: SparkSession,
    listings: DataFrame,
    path: str,
    snapshot_date: dt.date | str | None = None,
    now: dt.datetime | str | None = None,
) -> None:
    """Snapshot every listing under one date; all or nothing."""
    snapshot_dates(spark, listings, path, [snapshot_date], now)


def item_daily_snapshot_quarantine(
    spark: SparkSession,
    listings: DataFrame,
    path: str,
    quarantine_path: str,
    snapshot_date: dt.date | str | None = None,
    now: dt.datetime | str | None = None,
) -> None:
    """Snapshot the listings that pass the rules; write the others, with their broken rules, aside.

    A stored row of the date whose listing is quarantined stays as it was.
    """
    day = run_date(snapshot_date)
    checked = candidates(listings, [day]).withColumn("broken", snapshot_rule_breaks())
    checked = cut_lineage(checked)
    rejected = checked.filter(F.size("broken") > 0)
    rejected.select("item_id", "snapshot_date", *VALUE_COLUMNS, F.col("broken").alias("rules")).write.mode(
        "overwrite"
    ).parquet(quarantine_path)
    passing = checked.filter(F.size("broken") == 0).drop("broken")
    replace_merged(path, merge_dates(read_history(spark, path), passing, now, [day]), [day])


def upsert_snapshot(
    spark: SparkSession,
    listings: DataFrame,
    path: str,
    snapshot_date: dt.date | str | None = None,
    now: dt.datetime | str | None = None,
) -> None:
    """Merge one date's listing values into the store without validation; never deletes."""
    day = run_date(snapshot_date)
    replace_merged(path, merge_dates(read_history(spark, path), candidates(listings, [day]), now, [day]), [day])


def insert_select(
    spark: SparkSession,
    listings: DataFrame,
    path: str,
    snapshot_date: dt.date | str | None = None,
    now: dt.datetime | str | None = None,
) -> None:
    """Append a row for each listing without a stored row on the date; stored rows stay."""
    day = run_date(snapshot_date)
    history = read_history(spark, path)
    present = history.filter(F.col("snapshot_date") == date_literal(day)).select("item_id")
    new = candidates(listings, [day]).join(present, "item_id", "left_anti")
    new = assign_ids(new, history.select("snapshot_id"), ["item_id"], "snapshot_id").withColumn("created_at", ts_literal(now))
    stored_history(spark, path).append(new, ["item_id"])


# --------------------------------------------------------------------------
# History reports
# --------------------------------------------------------------------------


def latest_per_day(history: DataFrame) -> DataFrame:
    """One row per (item, date): the one with the greatest (created_at, snapshot_id)."""
    best = F.max(F.struct("created_at", "snapshot_id", "price", "status", "currency")).alias("b")
    return history.groupBy("item_id", "snapshot_date").agg(best).select("item_id", "snapshot_date", "b.*")


def snapshot_price_changes(history: DataFrame) -> DataFrame:
    """Snapshots whose price or status differs from the item's previous snapshot."""
    days = latest_per_day(history)
    w = Window.partitionBy("item_id").orderBy("snapshot_date")
    prev = days.select(
        "item_id",
        "snapshot_date",
        F.lag("snapshot_date").over(w).alias("previous_date"),
        F.lag("price").over(w).alias("old_price"),
        F.col("price").alias("new_price"),
        F.lag("status").over(w).alias("old_status"),
        F.col("status").alias("new_status"),
    )
    changed = ~F.col("old_price").eqNullSafe(F.col("new_price")) | ~F.col("old_status").eqNullSafe(F.col("new_status"))
    return prev.filter(F.col("previous_date").isNotNull() & changed)


def snapshot_gaps(history: DataFrame, listings: DataFrame) -> DataFrame:
    """(item_id, snapshot_date) of current listings missing on a run date after their first snapshot."""
    # All run dates: one row, as long as the history has days.
    runs = history.agg(F.collect_set("snapshot_date").alias("runs"))
    present = history.join(listings.select("item_id"), "item_id", "left_semi").groupBy("item_id").agg(
        F.collect_set("snapshot_date").alias("present")
    )
    due = F.filter("runs", lambda day: day >= F.array_min("present"))
    return present.join(F.broadcast(runs)).select("item_id", F.explode(F.array_except(due, "present")).alias("snapshot_date"))


def orders_at_snapshot_price(purchases: DataFrame, history: DataFrame) -> DataFrame:
    """Each order's unit price against the item's latest snapshot on or before its creation date.

    Each item's order days are put in line with its snapshots, and the last
    snapshot is carried forward to them; orders then join on (item_id, day).
    The line has one row for each day that has orders or a snapshot, however
    many orders fall on it and however far apart the days are.
    """
    days = latest_per_day(history).select("item_id", F.col("snapshot_date").alias("day"), F.struct("snapshot_date", "price").alias("snapshot"))
    orders = distinct_orders(purchases.select("order_id", "item_id", "unit_price", "created_at"))
    orders = orders.withColumn("day", F.to_date("created_at"))
    asked = orders.select("item_id", "day").distinct().withColumn("asked", F.lit(True))
    line = Window.partitionBy("item_id").orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    in_force = asked.unionByName(days, allowMissingColumns=True).withColumn("snapshot", F.last("snapshot", ignorenulls=True).over(line))
    in_force = in_force.filter("asked and snapshot is not null").select(
        "item_id", "day", "snapshot.snapshot_date", F.col("snapshot.price").alias("snapshot_price")
    )
    joined = orders.join(in_force, ["item_id", "day"])
    return joined.select(
        "order_id",
        "snapshot_date",
        "snapshot_price",
        "unit_price",
        (F.col("unit_price") - F.col("snapshot_price")).cast("decimal(13,2)").alias("price_gap"),
    )


# --------------------------------------------------------------------------
# Runners: the history at ``history``, or a new one, starts from the exported one
# --------------------------------------------------------------------------


def _history(spark: SparkSession, root: str, path: str | None, job: str) -> str:
    return open_history(spark, path or f"{new_run_dir(spark, job)}/history", table_path(root, "listing_snapshots"))


def store_listings(spark: SparkSession, root: str) -> DataFrame:
    """Listings as the store exports them that enforces the declared rules."""
    return spark.read.schema(SCHEMAS["listings"]).parquet(table_path(root, "store_listings"))


def run_item_daily_snapshot(spark: SparkSession, root: str, snapshot_date=None, now=None, history: str | None = None) -> DataFrame:
    """Snapshot one date and return the whole history afterwards."""
    path = _history(spark, root, history, "item_daily_snapshot")
    item_daily_snapshot(spark, store_listings(spark, root), path, snapshot_date, now)
    return read_history(spark, path)


def run_item_daily_snapshot_quarantine(
    spark: SparkSession, root: str, snapshot_date=None, now=None, history: str | None = None
) -> DataFrame:
    path = _history(spark, root, history, "item_daily_snapshot_quarantine")
    quarantine = f"{new_run_dir(spark, 'item_daily_snapshot_quarantine')}/quarantine"
    item_daily_snapshot_quarantine(spark, Tables(spark, root).listings, path, quarantine, snapshot_date, now)
    return read_history(spark, path)


def run_snapshot_dates(spark: SparkSession, root: str, dates=None, now=None, history: str | None = None) -> DataFrame:
    path = _history(spark, root, history, "snapshot_dates")
    snapshot_dates(spark, store_listings(spark, root), path, dates, now)
    return read_history(spark, path)


def run_reprocess_partition(spark: SparkSession, root: str, snapshot_date=None, now=None, history: str | None = None) -> DataFrame:
    path, day = _history(spark, root, history, "reprocess_partition"), run_date(snapshot_date)
    rows = merge_dates(read_history(spark, path), candidates(store_listings(spark, root), [day]), now, [day])
    reprocess_partition(spark, path, rows, [day])
    return read_history(spark, path)


def run_upsert(spark: SparkSession, root: str, snapshot_date=None, now=None, history: str | None = None) -> DataFrame:
    path = _history(spark, root, history, "upsert")
    upsert_snapshot(spark, Tables(spark, root).listings, path, snapshot_date, now)
    return read_history(spark, path)


def run_insert_select(spark: SparkSession, root: str, snapshot_date=None, now=None, history: str | None = None) -> DataFrame:
    path = _history(spark, root, history, "insert_select")
    insert_select(spark, Tables(spark, root).listings, path, snapshot_date, now)
    return read_history(spark, path)


def run_snapshot_gaps(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return snapshot_gaps(t.listing_snapshots, t.listings)


def run_snapshot_price_changes(spark: SparkSession, root: str) -> DataFrame:
    return snapshot_price_changes(Tables(spark, root).listing_snapshots)


def run_orders_at_snapshot_price(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return orders_at_snapshot_price(t.purchases, t.listing_snapshots)


# --------------------------------------------------------------------------
# Reference SQL (DuckDB)
# --------------------------------------------------------------------------

_DAY_ROWS = """
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY item_id, snapshot_date ORDER BY created_at DESC, snapshot_id DESC) AS rn
  FROM listing_snapshots) WHERE rn = 1
"""

SNAPSHOT_CHANGES_SQL = f"""
SELECT item_id, snapshot_date, previous_date, old_price, new_price, old_status, new_status FROM (
  SELECT item_id, snapshot_date,
         lag(snapshot_date) OVER w AS previous_date, lag(price) OVER w AS old_price, price AS new_price,
         lag(status) OVER w AS old_status, status AS new_status
  FROM ({_DAY_ROWS}) WINDOW w AS (PARTITION BY item_id ORDER BY snapshot_date))
WHERE previous_date IS NOT NULL
  AND (old_price IS DISTINCT FROM new_price OR old_status IS DISTINCT FROM new_status)
"""

SNAPSHOT_GAPS_SQL = """
WITH runs AS (SELECT DISTINCT snapshot_date FROM listing_snapshots),
firsts AS (SELECT item_id, min(snapshot_date) AS first_date FROM listing_snapshots
           WHERE item_id IN (SELECT item_id FROM listings) GROUP BY item_id)
SELECT f.item_id, r.snapshot_date FROM firsts f JOIN runs r ON r.snapshot_date >= f.first_date
WHERE NOT EXISTS (SELECT 1 FROM listing_snapshots s WHERE s.item_id = f.item_id AND s.snapshot_date = r.snapshot_date)
"""

ORDERS_AT_SNAPSHOT_PRICE_SQL = f"""
WITH days AS ({_DAY_ROWS}),
orders AS (SELECT DISTINCT ON (order_id) order_id, item_id, unit_price, created_at FROM purchases),
matched AS (
  SELECT o.order_id, o.unit_price, d.snapshot_date, d.price AS snapshot_price,
         row_number() OVER (PARTITION BY o.order_id ORDER BY d.snapshot_date DESC) AS k
  FROM orders o JOIN days d ON d.item_id = o.item_id AND d.snapshot_date <= CAST(o.created_at AS DATE))
SELECT order_id, snapshot_date, snapshot_price, unit_price, unit_price - snapshot_price AS price_gap
FROM matched WHERE k = 1
"""
