"""The marketplace day by day, each day starting from the state that the day before left.

A store folder keeps everything, in one folder for each finished day::

    day=2022-01-05/purchases/listings           listings at the end of the day
                   purchases/accepted_orders    orders the day added to the history
                   purchases/rejected_requests  refused requests with their reasons
                   rejected_changes             changes for unknown listings
                   snapshot                     the listings recorded for the day
                   quarantine                   listings left out, with the rules they break
                   _manifest                    written last

A day counts once its manifest exists.  A day that was stopped half-way is done
again from the same state; a finished one is left alone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.functions.dates import ts_literal
from bazaar.operators.allocation import ACCEPTED
from bazaar.plans.listings import apply_changes, unknown_listing_changes
from bazaar.plans.purchases import write_purchase_run
from bazaar.plans.snapshots import snapshot_rule_breaks
from bazaar.sources.schemas import SCHEMAS
from bazaar.sources.storage import cut_lineage, new_run_dir, publish, published_runs, run_together, stored
from bazaar.sources.tables import Tables


def _on(column: str, day: dt.date) -> Column:
    start = dt.datetime.combine(day, dt.time())
    return (F.col(column) >= ts_literal(start)) & (F.col(column) < ts_literal(start + dt.timedelta(days=1)))


def days_with_work(changes: DataFrame, requests: DataFrame) -> list[dt.date]:
    """Every date with a listing change or an arriving request, ascending."""
    dates = changes.select(F.to_date("changed_at").alias("day")).union(requests.select(F.to_date("received_at")))
    return [r.day for r in dates.distinct().orderBy("day").collect()]


def finished_days(spark: SparkSession, store: str) -> list[dt.date]:
    return [dt.date.fromisoformat(name.removeprefix("day=")) for name in published_runs(spark, store)]


def read_days(spark: SparkSession, store: str, output: str, schema) -> DataFrame:
    """An output of all days, with the column ``day``."""
    files = spark.read.schema(f"{schema}, day date").option("basePath", store)
    return files.parquet(f"{store}/day=*/{output}")


def close_day(
    spark: SparkSession,
    store: str,
    day: dt.date,
    listings: DataFrame,
    changes: DataFrame,
    requests: DataFrame,
    members: DataFrame,
    purchases: DataFrame,
) -> None:
    """Apply the day's changes, decide its requests and record the listings, unless that is done.

    ``listings`` and ``purchases`` are the state before the first day of the
    store; later days continue from the listings and orders in the store.
    """
    finished = finished_days(spark, store)
    if day in finished:
        return
    if finished and day < max(finished):
        raise ValueError(f"{day} lies before {max(finished)}, which is closed")
    if finished:
        listings = spark.read.schema(SCHEMAS["listings"]).parquet(f"{store}/day={max(finished)}/purchases/listings")
        added = read_days(spark, store, "purchases/accepted_orders", _ddl("purchases")).filter(F.col("day") < F.lit(day))
        purchases = purchases.select("order_id", "order_number").unionByName(added.select("order_id", "order_number"))
    end, folder = dt.datetime.combine(day, dt.time()) + dt.timedelta(days=1), f"{store}/day={day}"
    changes = changes.filter(_on("changed_at", day))
    changed = cut_lineage(apply_changes(listings, changes, end))
    write_purchase_run(spark, requests.filter(_on("received_at", day)), changed, members, purchases, f"{folder}/purchases", end)

    decisions = spark.read.parquet(f"{folder}/purchases/decisions").filter(F.col("outcome") == ACCEPTED)
    sold = decisions.groupBy("item_id").agg(F.sum(F.col("quantity").cast("bigint")).alias("units_sold"))
    after = spark.read.schema(SCHEMAS["listings"]).parquet(f"{folder}/purchases/listings")
    rows = after.select("item_id", "price", "status", "currency", "stock_quantity", snapshot_rule_breaks().alias("rules"))
    snapshot = rows.filter(F.size("rules") == 0).drop("rules").join(sold, "item_id", "left").fillna(0, ["units_sold"])
    unknown = unknown_listing_changes(listings, changes)
    run_together(
        lambda: snapshot.write.mode("overwrite").parquet(f"{folder}/snapshot"),
        lambda: rows.filter(F.size("rules") > 0).write.mode("overwrite").parquet(f"{folder}/quarantine"),
        lambda: unknown.write.mode("overwrite").parquet(f"{folder}/rejected_changes"),
    )
    publish(spark, folder, ["purchases", "snapshot", "quarantine", "rejected_changes"])


def _ddl(table: str) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SCHEMAS[table].fields)


def recorded_days(spark: SparkSession, store: str) -> DataFrame:
    """Every recorded listing and day, with the stock left and the units sold."""
    columns = "item_id bigint, price decimal(12,2), status string, currency string, stock_quantity int, units_sold bigint"
    return read_days(spark, store, "snapshot", columns).select(F.col("day").alias("snapshot_date"), *[c.split()[0] for c in columns.split(", ")])


def orders_that_matter(purchases: DataFrame, requests: DataFrame) -> DataFrame:
    """The stored orders that can decide a request or its order's id: those with a requested number, and the newest id.

    Found once for all days, so that no day searches the whole history.
    """
    orders = purchases.select("order_id", "order_number")
    asked = orders.join(requests.select("order_number").distinct(), "order_number", "left_semi").select(orders.columns)
    newest = orders.agg(F.max("order_id").alias("order_id"), F.lit(None).cast("string").alias("order_number"))
    return stored(asked.union(newest), "daily_close_orders")


def run_daily_close(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Close every day that has changes or requests, in ``store`` or in a fresh folder."""
    t = Tables(spark, root)
    store = store or new_run_dir(spark, "daily_close")
    purchases = orders_that_matter(t.purchases, t.purchase_requests)
    for day in days_with_work(t.listing_changes, t.purchase_requests):
        close_day(spark, store, day, t.listings, t.listing_changes, t.purchase_requests, t.members, purchases)
    return recorded_days(spark, store)
