"""The listing change feed applied as a stream to the latest-state listing table.

Per listing, the latest change is a streaming ``max`` over
``(changed_at, change_id, new values)`` kept in the JVM state store: each
micro-batch emits the current latest change of every listing it touched
(update mode), redeliveries change nothing, and an older change arriving
after a newer one cannot win.

The listing table is divided into hash buckets of ``item_id``, as many as its
size asks for, and remembers the key of the change applied to each row.  Each
micro-batch reads the buckets its winners touch, sets aside winners whose
listing is not there (unknown listings are never inserted), applies a winner
only when it is newer than the applied change (so re-emitted winners do
nothing), and switches those buckets to new files together.  A stream that is
stopped meanwhile finds the table as it was and repeats the micro-batch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaar.plans.listings import CHANGED_COLUMNS
from bazaar.sources.schemas import SCHEMAS
from bazaar.sources.storage import cut_lineage, new_run_dir
from bazaar.sources.tables import read_table, table_path
from bazaar.sources.versions import SwitchedTable
from bazaar.streaming.common import run_until_caught_up, stream_table, write_batch

#: A micro-batch rewrites whole buckets, so they are kept small.
LISTINGS_IN_BUCKET = 200_000
APPLIED = ["applied_changed_at", "applied_change_id"]
STORED = T.StructType(
    [*SCHEMAS["listings"].fields, T.StructField(APPLIED[0], T.TimestampNTZType()), T.StructField(APPLIED[1], T.LongType()), T.StructField("bucket", T.StringType())]
)


def latest_changes(changes: DataFrame) -> DataFrame:
    """(item_id, changed_at, change_id, <new values>) of each listing's latest change so far."""
    latest = F.max(F.struct("changed_at", "change_id", *CHANGED_COLUMNS)).alias("w")
    return changes.groupBy("item_id").agg(latest).select("item_id", "w.*")


def with_bucket(df: DataFrame, buckets: int) -> DataFrame:
    """Adds the listing's bucket, named ``3-of-64``."""
    return df.withColumn("bucket", F.format_string(f"%d-of-{buckets}", F.pmod(F.xxhash64("item_id"), F.lit(buckets))))


def stored_listings(spark: SparkSession, path: str) -> SwitchedTable:
    return SwitchedTable(spark, path, STORED, "bucket")


def stage_listing_table(listings: DataFrame, path: str, in_bucket: int = LISTINGS_IN_BUCKET) -> None:
    """Store the listing table in the layout the stream changes, in buckets of about ``in_bucket`` listings."""
    buckets = -(-listings.count() // in_bucket) or 1
    staged = listings.withColumns({name: F.lit(None).cast(STORED[name].dataType) for name in APPLIED})
    names = [f"{k}-of-{buckets}" for k in range(buckets)]
    stored_listings(listings.sparkSession, path).replace(with_bucket(staged, buckets), names, ["item_id"])


def _upsert(table: SwitchedTable, rejected_path: str):
    buckets = max((int(name.rsplit("-", 1)[1]) for name in table.folders()), default=1)

    def handle(batch: DataFrame, batch_id: int) -> None:
        processed_at = dt.datetime.now().replace(microsecond=0)
        winners = with_bucket(batch, buckets).persist()
        # Only the buckets this batch touches are read and rewritten.
        touched = [row["bucket"] for row in winners.select("bucket").distinct().collect()]
        stored = table.read(touched)
        present = stored.select("item_id")
        write_batch(winners.join(present, "item_id", "left_anti").drop("bucket"), rejected_path, batch_id)
        new = winners.join(present, "item_id", "left_semi").select(
            "item_id",
            F.struct("changed_at", "change_id").alias("_key"),
            *[F.col(c).alias(f"_new_{c}") for c in CHANGED_COLUMNS],
        )
        merged = stored.join(new, "item_id", "left")
        applied = F.struct(F.col("applied_changed_at").alias("changed_at"), F.col("applied_change_id").alias("change_id"))
        newer = F.col("_key").isNotNull() & (F.col("applied_change_id").isNull() | (F.col("_key") > applied))
        values = {c: F.when(newer, F.col(f"_new_{c}")).otherwise(F.col(c)) for c in CHANGED_COLUMNS}
        stamp = F.lit(processed_at.isoformat(sep=" ")).cast("timestamp_ntz")
        values["updated_at"] = F.when(newer, stamp).otherwise(F.col("updated_at"))
        values["applied_changed_at"] = F.when(newer, F.col("_key.changed_at")).otherwise(F.col("applied_changed_at"))
        values["applied_change_id"] = F.when(newer, F.col("_key.change_id")).otherwise(F.col("applied_change_id"))
        table.replace(cut_lineage(merged.withColumns(values)), touched, ["item_id"])
        winners.unpersist()

    return handle


def start_listing_change_stream(
    spark: SparkSession,
    changes_location: str,
    out_dir: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Apply every change available now to the table at ``out_dir/listings``
    (staged beforehand with :func:`stage_listing_table`)."""
    changes = stream_table(spark, changes_location, "listing_changes", max_files_per_trigger)
    query = (
        latest_changes(changes)
        .writeStream.foreachBatch(_upsert(stored_listings(spark, f"{out_dir}/listings"), f"{out_dir}/rejected_changes"))
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .outputMode("update")
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(query)


def run_stream_listing_changes(spark: SparkSession, root: str) -> DataFrame:
    """Stage the listing table, stream the change feed into it, return the final table."""
    out_dir = new_run_dir(spark, "stream_listing_changes")
    listings = read_table(spark, root, "listings")
    stage_listing_table(listings, f"{out_dir}/listings")
    start_listing_change_stream(spark, table_path(root, "listing_changes"), out_dir)
    table = stored_listings(spark, f"{out_dir}/listings").read()
    return table.select("item_id", *CHANGED_COLUMNS[:-1], "updated_by", "updated_at")
