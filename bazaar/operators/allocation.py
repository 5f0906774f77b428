"""Serving purchase requests against listing stock.

Stock allocation is sequential per listing: with stock 5 and requests for 3,
4 and 2, the first and the third are accepted, which no single running-sum
window reproduces.  :func:`allocate` still decides almost every request in
parallel, and exactly:

* Listings whose state cannot change (status neither ACTIVE nor null, unknown
  stock, stock <= 0) decide every request from the stored state alone.
* For the others, a running sum of the quantities that *would* be consumed
  (requests that are neither self-purchases nor rule breaks) is computed per
  listing in levels (within a second, plus the totals of earlier seconds and
  hours), so a listing with a third of all requests is spread over many tasks,
  even if they arrive within minutes.  Every request before
  the first one that overshoots the stock is decided from that sum (all
  earlier consumers were accepted; exactly reaching 0 sells the listing out).
* After the overshoot the remaining stock ``R`` is smaller than that
  request's quantity, so only later consumers with quantity <= ``R`` can ever
  be accepted.  Only those are walked sequentially (:func:`serve_in_order`),
  and a second running sum over the accepted ones decides the rest of the
  tail in parallel.

The sequential walk hash-partitions by ``item_id``, sorts, and streams each
partition's Arrow batches through one ``mapInPandas`` that keeps the current
listing's state between batches: constant memory, nothing grouped or
collected.

For any request, the first matching rule decides:

1. running status neither null nor ``ACTIVE``  -> ``ITEM_NOT_ACTIVE``
2. ``self_purchase`` flag                       -> ``SELF_PURCHASE``
3. quantity above a non-null running stock      -> ``INSUFFICIENT_STOCK``
4. ``violation`` flag                            -> ``CONSTRAINT_VIOLATION``
5. otherwise ``ACCEPTED``: stock drops by the quantity (null stays null) and
   the status becomes ``SOLD_OUT`` when the stock reaches exactly 0.

Rejected requests change nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaar.sources.storage import cut_lineage

ACCEPTED = "ACCEPTED"
INVALID_QUANTITY = "INVALID_QUANTITY"
ITEM_NOT_FOUND = "ITEM_NOT_FOUND"
ITEM_NOT_ACTIVE = "ITEM_NOT_ACTIVE"
SELF_PURCHASE = "SELF_PURCHASE"
INSUFFICIENT_STOCK = "INSUFFICIENT_STOCK"
CONSTRAINT_VIOLATION = "CONSTRAINT_VIOLATION"

PASS_COLUMNS = [
    "request_id",
    "item_id",
    "quantity",
    "start_stock",
    "start_status",
    "self_purchase",
    "violation",
]
PASS_SCHEMA = "request_id bigint, stock_before int, status_before string, outcome string"


def _clean_int(value):
    """Arrow hands nullable integers to pandas as floats with NaN."""
    if value is None or value != value:
        return None
    return int(value)


def _serve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    current = object()
    stock = None
    status = None
    for pdf in batches:
        items = pdf["item_id"].tolist()
        quantities = pdf["quantity"].tolist()
        start_stock = pdf["start_stock"].tolist()
        start_status = pdf["start_status"].tolist()
        selfs = pdf["self_purchase"].tolist()
        violations = pdf["violation"].tolist()
        stock_before, status_before, outcome = [], [], []
        for i, item in enumerate(items):
            if item != current:
                current = item
                stock = _clean_int(start_stock[i])
                status = start_status[i]
            stock_before.append(stock)
            status_before.append(status)
            q = _clean_int(quantities[i])
            if status is not None and status != "ACTIVE":
                outcome.append(ITEM_NOT_ACTIVE)
            elif selfs[i] is True:
                outcome.append(SELF_PURCHASE)
            elif q is not None and stock is not None and q > stock:
                outcome.append(INSUFFICIENT_STOCK)
            elif violations[i] is True:
                outcome.append(CONSTRAINT_VIOLATION)
            else:
                outcome.append(ACCEPTED)
                if stock is not None and q is not None:
                    stock -= q
                    if stock == 0:
                        status = "SOLD_OUT"
        yield pd.DataFrame(
            {
                "request_id": pdf["request_id"],
                "stock_before": pd.array(stock_before, dtype="Int32"),
                "status_before": pd.Series(status_before, dtype=object),
                "outcome": pd.Series(outcome, dtype=object),
            }
        )


def serve_in_order(candidates: DataFrame, order_cols: list[str]) -> DataFrame:
    """Run the sequential pass.

    ``candidates`` holds one row per request that reaches the pass, with the
    columns of :data:`PASS_COLUMNS` plus ``order_cols`` (a total order within
    a listing).  ``start_stock`` and ``start_status`` are the listing's state
    before its first request.  Returns (request_id, stock_before,
    status_before, outcome).
    """
    arranged = candidates.select(*PASS_COLUMNS, *order_cols).repartition("item_id")
    arranged = arranged.sortWithinPartitions("item_id", *order_cols)
    return arranged.select(*PASS_COLUMNS).mapInPandas(_serve, PASS_SCHEMA)


def _rules(status_before: Column, stock_before: Column) -> Column:
    """Outcome of a request that reached the stock stage, given the state before it."""
    q = F.col("quantity")
    return (
        F.when(status_before.isNotNull() & (status_before != "ACTIVE"), F.lit(ITEM_NOT_ACTIVE))
        .when(F.col("self_purchase"), F.lit(SELF_PURCHASE))
        .when(F.coalesce(q > stock_before, F.lit(False)), F.lit(INSUFFICIENT_STOCK))
        .when(F.col("violation"), F.lit(CONSTRAINT_VIOLATION))
        .otherwise(F.lit(ACCEPTED))
    )


def _decided(df: DataFrame, stock_before: Column, status_before: Column) -> DataFrame:
    return df.select(
        "request_id",
        stock_before.cast("int").alias("stock_before"),
        status_before.alias("status_before"),
        _rules(status_before, stock_before).alias("outcome"),
    )


def running_total(
    df: DataFrame, key: str, order: list[str], value: Column, name: str, units: tuple[str, ...] = ("second", "hour")
) -> DataFrame:
    """Adds ``name``: the sum of ``value`` over the key's earlier rows (exclusive).

    A key holding a large share of the rows is spread over many tasks, also
    when they all fall within minutes: a window only sums the key's rows of
    one second of the first order column.  What came before that second is
    itself a running total, over the key's seconds of an hour, and then over
    its hours.  The plan is deterministic, so a recomputed task gives the same
    sums.
    """
    if not units:
        earlier = Window.partitionBy(key).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
        return df.withColumn(name, F.coalesce(F.sum(value).over(earlier), F.lit(0)).cast("bigint"))
    bucket, added, local, before = (f"_{part}_{units[0]}" for part in ("bucket", "added", "local", "before"))
    bucketed = df.withColumns({added: value, bucket: F.date_trunc(units[0], F.col(order[0]))})
    totals = bucketed.groupBy(key, bucket).agg(F.sum(added).alias(added))
    totals = running_total(totals, key, [bucket], F.col(added), before, units[1:]).select(key, bucket, before)
    earlier = Window.partitionBy(key, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    out = bucketed.withColumn(local, F.coalesce(F.sum(added).over(earlier), F.lit(0))).join(totals, [key, bucket])
    return out.withColumn(name, (F.col(before) + F.col(local)).cast("bigint")).drop(added, bucket, local, before)


def allocate(candidates: DataFrame, order_cols: list[str]) -> DataFrame:
    """Decide every request of ``candidates`` (see the module doc); same result as a sequential walk.

    Returns (request_id, stock_before, status_before, outcome).
    """
    # Read by every branch below: materialised once.
    df = cut_lineage(candidates.select(*PASS_COLUMNS, *order_cols))
    stock, status = F.col("start_stock"), F.col("start_status")
    closed = status.isNotNull() & (status != "ACTIVE")
    fixed = closed | stock.isNull() | (stock <= 0)
    constant = _decided(df.filter(fixed), stock, status)

    moving = df.filter(~fixed)
    consumes = ~F.col("self_purchase") & ~F.col("violation") & F.col("quantity").isNotNull()
    moving = moving.withColumn("_consumes", consumes)
    moving = running_total(moving, "item_id", order_cols, F.when(consumes, F.col("quantity")).otherwise(0), "_used")
    # The running sums feed the overshoot search and both regions: materialised once.
    moving = cut_lineage(moving)

    position = F.struct(*[F.col(c) for c in order_cols])
    overshoot = F.col("_consumes") & (F.col("_used") < stock) & (F.col("_used") + F.col("quantity") > stock)
    first = moving.filter(overshoot).groupBy("item_id").agg(
        F.min(F.struct(position.alias("pos"), (stock - F.col("_used")).alias("rest"))).alias("_b")
    )
    moving = moving.join(first, "item_id", "left")
    before = F.col("_b").isNull() | (position < F.col("_b.pos"))

    head = moving.filter(before)
    sold_out = F.col("_used") >= stock
    prefix = _decided(
        head,
        F.when(sold_out, F.lit(0)).otherwise(stock - F.col("_used")),
        F.when(sold_out, F.lit("SOLD_OUT")).otherwise(status),
    )

    tail = moving.filter(~before).withColumn("_rest", F.col("_b.rest"))
    hopeful = tail.filter(F.col("_consumes") & (F.col("quantity") <= F.col("_rest")))
    walked = serve_in_order(hopeful.withColumn("start_stock", F.col("_rest").cast("int")), order_cols)
    events = cut_lineage(walked.filter(F.col("outcome") == ACCEPTED).select("request_id", F.lit(True).alias("_event")))
    tail = tail.join(events, "request_id", "left")
    tail = running_total(
        tail, "item_id", order_cols, F.when(F.col("_event").isNotNull(), F.col("quantity")).otherwise(0), "_spent"
    )
    left = F.col("_rest") - F.col("_spent")
    rest = _decided(tail, left, F.when(left == 0, F.lit("SOLD_OUT")).otherwise(status))
    return constant.unionByName(prefix).unionByName(rest)


def final_stock(listings: DataFrame, accepted: DataFrame) -> DataFrame:
    """(item_id, stock_quantity, status, touched) after subtracting accepted quantities.

    ``accepted`` holds (item_id, quantity) of accepted requests; they are summed
    per listing (partial aggregation, so a hot listing is pre-summed in the map
    tasks) before the join.  Listings without an accepted request keep their
    stock and status, even an ACTIVE one at 0.
    """
    sold = accepted.groupBy("item_id").agg(F.sum(F.col("quantity").cast("bigint")).alias("sold"))
    joined = listings.join(sold, "item_id", "left")
    touched = F.col("sold").isNotNull()
    new_stock = F.when(touched, (F.col("stock_quantity") - F.col("sold")).cast("int")).otherwise(F.col("stock_quantity"))
    new_status = F.when(touched & (new_stock == 0), F.lit("SOLD_OUT")).otherwise(F.col("status"))
    return joined.select("item_id", new_stock.alias("stock_quantity"), new_status.alias("status"), touched.alias("touched"))
