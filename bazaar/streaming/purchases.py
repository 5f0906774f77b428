"""Purchase requests decided as they arrive, with stock carried across micro-batches.

The streaming form of :mod:`bazaar.plans.purchases`, served in arrival order
``(received_at, request_id)``:

* a redelivered request id is passed on once (streaming de-duplication, kept
  in the JVM state store and the checkpoint);
* each micro-batch is then decided by the batch pipeline itself
  (:func:`~bazaar.plans.purchases.prepare_requests` and
  :func:`~bazaar.plans.purchases.decide`), against the state left by the
  earlier micro-batches, which lives in tables written under each batch id:
  the order numbers earlier requests hold, and the stock and status of every
  listing an earlier batch changed (the latest batch that touched a listing
  holds its current state).  Listings never touched keep their stored state,
  so state is taken from the listings at the first sight of each item.

Each micro-batch writes its decisions first, then its accepted orders (with
fresh ids above every stored and earlier id), rejections, held numbers and
listing state, all under its batch id and reading only earlier batches: a
batch replayed after a failure rewrites exactly the same folders, so restarts
neither repeat nor skip a decision.  Every so many micro-batches this state is
merged (one row for each listing and number), so a micro-batch reads about as
much after a year as on the first day; of the order numbers it reads only the
row groups in the range of its own.  Late rows are served when they arrive;
nothing is dropped for lateness.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.functions.dates import ts_literal
from bazaar.operators import allocation as A
from bazaar.operators.ids import assign_ids
from bazaar.plans.purchases import DECISION_COLUMNS, decide, prepare_requests, rejection_message
from bazaar.sources.storage import cut_lineage, new_run_dir
from bazaar.sources.tables import read_table, table_path
from bazaar.streaming.common import (
    MERGE_EVERY,
    read_batches,
    rows_before,
    run_until_caught_up,
    stream_table,
    write_batch,
)

SERVING_ORDER = ["received_at", "request_id"]

DECISION_SCHEMA = (
    "request_id bigint, item_id bigint, buyer_id bigint, seller_id bigint, quantity int, order_number string, "
    "payment_method string, discount decimal(12,2), taxes decimal(12,2), shipping_cost decimal(12,2), "
    "created_at timestamp_ntz, received_at timestamp_ntz, stock_before int, status_before string, outcome string, "
    "unit_price decimal(12,2), currency string, total_amount decimal(14,2), final_price decimal(14,2), batch_id int"
)
STATE_SCHEMA = "item_id bigint, stock_quantity int, status string, batch_id int"
NUMBER_SCHEMA = "order_number string, batch_id int"
ORDER_ID_SCHEMA = "order_id bigint, batch_id int"


def latest_state(state: DataFrame) -> DataFrame:
    """The state that the last micro-batch left of each listing."""
    last = F.max_by(F.struct("stock_quantity", "status"), "batch_id").alias("last")
    latest = state.groupBy("item_id").agg(last, F.max("batch_id").alias("batch_id"))
    return latest.select("item_id", "last.stock_quantity", "last.status", "batch_id")


def _numbers_once(held: DataFrame) -> DataFrame:
    """Each order number once, sorted, so that a range of them is found without reading the rest."""
    once = held.groupBy("order_number").agg(F.min("batch_id").alias("batch_id"))
    return once.repartitionByRange("order_number").sortWithinPartitions("order_number")


def _last_id(orders: DataFrame) -> DataFrame:
    return orders.agg(F.max("order_id").alias("order_id"), F.max("batch_id").alias("batch_id"))


def _in_range_of(batch: DataFrame) -> Column:
    """Whether an order number lies between the lowest and the highest of ``batch``."""
    low, high = batch.agg(F.min("order_number"), F.max("order_number")).first()
    return F.col("order_number").between(F.lit(low), F.lit(high))


def current_listings(listings: DataFrame, state: DataFrame) -> DataFrame:
    """Listings with the stock and status carried by earlier micro-batches (nulls included)."""
    latest = latest_state(state).select("item_id", F.struct("stock_quantity", "status").alias("_carried"))
    merged = listings.join(latest, "item_id", "left")
    carried = F.col("_carried").isNotNull()
    return merged.withColumns(
        {
            "stock_quantity": F.when(carried, F.col("_carried.stock_quantity")).otherwise(F.col("stock_quantity")),
            "status": F.when(carried, F.col("_carried.status")).otherwise(F.col("status")),
        }
    ).drop("_carried")


def _decide_batches(
    spark: SparkSession,
    out_dir: str,
    listings: DataFrame,
    members: DataFrame,
    purchases: DataFrame,
    now: dt.datetime | str | None,
    merge_every: int,
):
    stored_id = cut_lineage(purchases.agg(F.max("order_id").alias("order_id")))

    def earlier(name: str, schema: str, batch_id: int, merge) -> DataFrame:
        return rows_before(spark, f"{out_dir}/{name}", schema, batch_id, merge, merge_every)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        state = earlier("listing_state", STATE_SCHEMA, batch_id, latest_state)
        held = earlier("held_numbers", NUMBER_SCHEMA, batch_id, _numbers_once).select("order_number")
        known = current_listings(listings, state)
        numbers_in_use = purchases.select("order_number").unionByName(held).filter(_in_range_of(batch))
        prepared = prepare_requests(batch, known, members, numbers_in_use, SERVING_ORDER)
        write_batch(decide(prepared, SERVING_ORDER), f"{out_dir}/decisions", batch_id)

        decisions = spark.read.schema(DECISION_SCHEMA).parquet(f"{out_dir}/decisions/batch_id={batch_id}")
        write_batch(
            batch.select("order_number").filter(F.col("order_number").isNotNull()).distinct(),
            f"{out_dir}/held_numbers",
            batch_id,
        )
        accepted = decisions.filter(F.col("outcome") == A.ACCEPTED)
        touched = A.final_stock(known.select("item_id", "stock_quantity", "status"), accepted.select("item_id", "quantity"))
        write_batch(touched.filter("touched").drop("touched"), f"{out_dir}/listing_state", batch_id)
        write_batch(
            decisions.filter(F.col("outcome") != A.ACCEPTED).select(
                "request_id", F.col("outcome").alias("reason"), rejection_message().alias("message")
            ),
            f"{out_dir}/rejected_requests",
            batch_id,
        )
        ids_so_far = stored_id.unionByName(
            earlier("accepted_orders", ORDER_ID_SCHEMA, batch_id, _last_id).select("order_id")
        )
        numbered = assign_ids(accepted, ids_so_far, SERVING_ORDER, "order_id")
        write_batch(
            numbered.select(
                "order_id",
                "order_number",
                "buyer_id",
                "seller_id",
                "item_id",
                "quantity",
                "unit_price",
                "discount",
                "taxes",
                "shipping_cost",
                "currency",
                F.lit("CREATED").alias("status"),
                F.lit("PENDING").alias("payment_status"),
                F.lit("PENDING").alias("shipping_status"),
                "payment_method",
                F.lit(None).cast("timestamp_ntz").alias("delivered_at"),
                "created_at",
                ts_literal(now).alias("updated_at"),
                F.lit(None).cast("string").alias("updated_by"),
            ),
            f"{out_dir}/accepted_orders",
            batch_id,
        )
        batch.unpersist()

    return handle


def start_purchase_stream(
    spark: SparkSession,
    requests_location: str,
    listings: DataFrame,
    members: DataFrame,
    purchases: DataFrame,
    out_dir: str,
    max_files_per_trigger: int | None = None,
    now: dt.datetime | str | None = None,
    merge_every: int = MERGE_EVERY,
) -> None:
    """Decide every request available now; resumable from ``out_dir``'s checkpoint.

    State is merged once it stems from ``merge_every`` micro-batches.
    """
    requests = stream_table(spark, requests_location, "purchase_requests", max_files_per_trigger)
    query = (
        requests.dropDuplicates(["request_id"])
        .writeStream.foreachBatch(_decide_batches(spark, out_dir, listings, members, purchases, now, merge_every))
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(query)


def read_decisions(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, f"{out_dir}/decisions", DECISION_SCHEMA).select(*DECISION_COLUMNS)


def run_stream_purchases(spark: SparkSession, root: str, now=None) -> DataFrame:
    """Stream the request feed through the decision pipeline and return all decisions."""
    out_dir = new_run_dir(spark, "stream_purchases")
    start_purchase_stream(
        spark,
        table_path(root, "purchase_requests"),
        read_table(spark, root, "listings"),
        read_table(spark, root, "members"),
        read_table(spark, root, "purchases"),
        out_dir,
        now=now,
    )
    return read_decisions(spark, out_dir)

