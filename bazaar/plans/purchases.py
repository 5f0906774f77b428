"""Purchase processing: decide each new request against listing stock.

A request is served in ``(created_at, request_id)`` order.  The first failing
check decides its outcome::

    quantity <= 0                          INVALID_QUANTITY
    item is not a listing                  ITEM_NOT_FOUND
    running status not ACTIVE (null ok)    ITEM_NOT_ACTIVE
    seller_id = buyer_id                   SELF_PURCHASE
    quantity > running stock (null ok)     INSUFFICIENT_STOCK
    the priced order breaks a table rule   CONSTRAINT_VIOLATION
    otherwise                              ACCEPTED

An accepted request takes the listing's price and currency, its quantity
leaves the listing's stock, and the listing becomes SOLD_OUT at exactly 0.
Only accepted requests consume stock.

Everything except the running stock and status is computed set-wise first:
de-duplication of redelivered requests, the listing lookup, member and order
number checks and the exact amounts.  Only the per-listing walk runs in
Python (:mod:`bazaar.operators.allocation`).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.functions.amounts import fit_amount, overflows, raw_final, raw_total
from bazaar.functions.dates import ts_literal
from bazaar.operators import allocation as A
from bazaar.operators.ids import assign_ids
from bazaar.sources.schemas import PAYMENT_METHODS, SCHEMAS
from bazaar.sources.storage import new_run_dir, publish, run_together, write_metrics
from bazaar.sources.tables import Tables, read_table

SERVING_ORDER = ["created_at", "request_id"]

DECISION_COLUMNS = ["request_id", "outcome", "unit_price", "currency", "total_amount", "final_price"]


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request id; redelivered copies are identical."""
    return requests.dropDuplicates(["request_id"])


def listing_state(listings: DataFrame) -> DataFrame:
    return listings.select(
        "item_id",
        F.lit(True).alias("found"),
        F.col("stock_quantity").alias("start_stock"),
        F.col("status").alias("start_status"),
        F.col("price").alias("listing_price"),
        F.col("currency").alias("listing_currency"),
    )


def item_lookup(requests: DataFrame, listings: DataFrame) -> DataFrame:
    """Each request with its listing's stored state; ``found`` flags a missing listing."""
    joined = distinct_requests(requests).select("request_id", "item_id").join(listing_state(listings), "item_id", "left")
    return joined.select(
        "request_id",
        F.coalesce("found", F.lit(False)).alias("found"),
        F.col("start_stock").alias("stock_quantity"),
        F.col("start_status").alias("status"),
        F.col("listing_price").alias("price"),
        F.col("listing_currency").alias("currency"),
    )


def stamped_amounts(price: str = "unit_price") -> dict[str, Column]:
    return {
        "total_amount": fit_amount(raw_total(unit_price=price)),
        "final_price": fit_amount(raw_final(unit_price=price)),
    }


def stamp_price(requests: DataFrame, listings: DataFrame) -> DataFrame:
    """Requests for existing listings, priced at the listing's price and currency."""
    joined = distinct_requests(requests).drop("unit_price", "currency").join(
        listings.select("item_id", F.col("price").alias("unit_price"), "currency"), "item_id", "inner"
    )
    return joined.select("request_id", "unit_price", "currency", *[v.alias(k) for k, v in stamped_amounts().items()])


def purchase_checks(requests: DataFrame, listings: DataFrame) -> DataFrame:
    """First failing check of each request against its listing as stored (no running stock)."""
    joined = distinct_requests(requests).join(listing_state(listings), "item_id", "left")
    reason = (
        F.when(F.col("quantity") <= 0, A.INVALID_QUANTITY)
        .when(F.col("found").isNull(), A.ITEM_NOT_FOUND)
        .when(F.col("start_status").isNotNull() & (F.col("start_status") != "ACTIVE"), A.ITEM_NOT_ACTIVE)
        .when(F.col("seller_id") == F.col("buyer_id"), A.SELF_PURCHASE)
        .when(F.col("quantity") > F.col("start_stock"), A.INSUFFICIENT_STOCK)
    )
    return joined.select("request_id", reason.alias("reason"))


def _known(ids: DataFrame, column: str, flag: str) -> DataFrame:
    return ids.select(F.col("customer_id").alias(column), F.lit(True).alias(flag))


def prepare_requests(
    requests: DataFrame,
    listings: DataFrame,
    members: DataFrame,
    purchases: DataFrame,
    order: list[str] = SERVING_ORDER,
) -> DataFrame:
    """Distinct requests with their listing state and every state-free verdict.

    Adds ``pre_reason`` (INVALID_QUANTITY or ITEM_NOT_FOUND; such requests
    never reach the stock pass), ``self_purchase``, ``violation`` (the priced
    order would break a table rule) and the stamped price and amounts.
    """
    reqs = distinct_requests(requests)
    reqs = reqs.join(listing_state(listings), "item_id", "left")

    # Member ids are the table's key (never repeated), so a lookup join cannot fan out.
    member_ids = members.select("customer_id")
    reqs = reqs.join(_known(member_ids, "buyer_id", "buyer_known"), "buyer_id", "left")
    reqs = reqs.join(_known(member_ids, "seller_id", "seller_known"), "seller_id", "left")

    # Order numbers already used by stored orders: only the numbers the requests
    # carry are looked up (the distinct request numbers are the small side).
    wanted = reqs.select("order_number").filter(F.col("order_number").isNotNull()).distinct()
    taken = purchases.select("order_number").join(wanted, "order_number", "left_semi").distinct()
    reqs = reqs.join(taken.withColumn("number_taken", F.lit(True)), "order_number", "left")

    # The earliest request (in serving order) holding a number keeps it; later ones break uniqueness.
    key = F.struct(*[F.col(c) for c in order])
    first = (
        reqs.filter(F.col("order_number").isNotNull())
        .groupBy("order_number")
        .agg(F.min(key).alias("first_holder"))
    )
    reqs = reqs.join(first, "order_number", "left")

    total, final = raw_total(unit_price="listing_price"), raw_final(unit_price="listing_price")
    breaks = (
        F.col("quantity").isNull()
        | F.col("buyer_id").isNull()
        | F.col("buyer_known").isNull()
        | F.col("seller_known").isNull()
        | F.col("order_number").isNull()
        | (F.length("order_number") > 20)
        | F.col("number_taken").isNotNull()
        | (F.col("first_holder") != key)
        | (F.col("payment_method").isNotNull() & ~F.col("payment_method").isin(*PAYMENT_METHODS))
        | F.col("listing_price").isNull()
        | (F.col("listing_price") < 0)
        | F.col("listing_currency").isNull()
        | (F.length("listing_currency") > 3)
        | overflows(total)
        | overflows(final)
    )
    pre_reason = F.when(F.col("quantity") <= 0, A.INVALID_QUANTITY).when(F.col("found").isNull(), A.ITEM_NOT_FOUND)
    return reqs.withColumns(
        {
            "pre_reason": pre_reason,
            "self_purchase": F.coalesce(F.col("seller_id") == F.col("buyer_id"), F.lit(False)),
            "violation": F.coalesce(breaks, F.lit(False)),
            "stamped_total": fit_amount(total),
            "stamped_final": fit_amount(final),
        }
    )


def decide(prepared: DataFrame, order: list[str] = SERVING_ORDER) -> DataFrame:
    """Outcome, running state before the request and priced amounts, per request.

    ``orderable`` requests can only fail for their listing's status or stock.
    """
    in_pass = prepared.filter(F.col("pre_reason").isNull())
    served = A.allocate(in_pass, order)
    decided = prepared.join(served, "request_id", "left")
    outcome = F.coalesce(F.col("pre_reason"), F.col("outcome"))
    accepted = outcome == A.ACCEPTED
    return decided.select(
        "request_id",
        "item_id",
        "buyer_id",
        "seller_id",
        "quantity",
        "order_number",
        "payment_method",
        "discount",
        "taxes",
        "shipping_cost",
        "created_at",
        "received_at",
        "stock_before",
        "status_before",
        outcome.alias("outcome"),
        (F.col("pre_reason").isNull() & ~F.col("self_purchase") & ~F.col("violation")).alias("orderable"),
        F.when(accepted, F.col("listing_price")).alias("unit_price"),
        F.when(accepted, F.col("listing_currency")).alias("currency"),
        F.when(accepted, F.col("stamped_total")).alias("total_amount"),
        F.when(accepted, F.col("stamped_final")).alias("final_price"),
    )


def process_purchases(
    requests: DataFrame, listings: DataFrame, members: DataFrame, purchases: DataFrame
) -> DataFrame:
    """All decisions (see :func:`decide`)."""
    return decide(prepare_requests(requests, listings, members, purchases))


def rejection_message() -> Column:
    """Human-readable reason, with the values that led to it."""
    o = F.col("outcome")
    return (
        F.when(o == A.INVALID_QUANTITY, F.format_string("Invalid quantity %s: it must be greater than 0", F.col("quantity")))
        .when(o == A.ITEM_NOT_FOUND, F.format_string("Item %s does not exist", F.col("item_id")))
        .when(
            o == A.ITEM_NOT_ACTIVE,
            F.format_string("Item %s is not active (status %s)", F.col("item_id"), F.coalesce(F.col("status_before"), F.lit("NULL"))),
        )
        .when(
            o == A.SELF_PURCHASE,
            F.format_string(
                "Item %s: seller %s cannot buy from themselves (buyer %s)",
                F.col("item_id"),
                F.col("seller_id"),
                F.col("buyer_id"),
            ),
        )
        .when(
            o == A.INSUFFICIENT_STOCK,
            F.format_string(
                "Item %s has insufficient stock: %s available, %s requested",
                F.col("item_id"),
                F.col("stock_before"),
                F.col("quantity"),
            ),
        )
        .when(
            o == A.CONSTRAINT_VIOLATION,
            F.format_string("Request %s breaks an order rule (order number %s)", F.col("request_id"), F.col("order_number")),
        )
    )


class PurchaseRejected(RuntimeError):
    """Strict mode: a request was refused."""


def require_all_accepted(decisions: DataFrame) -> None:
    """Strict mode: raise with the first refused request's message, as a failing insert would."""
    first = rejections(decisions).orderBy("request_id").limit(1).collect()
    if first:
        raise PurchaseRejected(f"{first[0].reason}: {first[0].message}")


def rejections(decisions: DataFrame) -> DataFrame:
    rejected = decisions.filter(F.col("outcome") != A.ACCEPTED)
    return rejected.select("request_id", F.col("outcome").alias("reason"), rejection_message().alias("message"))


def accepted_orders(decisions: DataFrame, purchases: DataFrame, now: dt.datetime | str | None) -> DataFrame:
    """Accepted requests as new order rows with fresh ids above every stored one."""
    accepted = decisions.filter(F.col("outcome") == A.ACCEPTED)
    numbered = assign_ids(accepted, purchases.select("order_id"), SERVING_ORDER, "order_id")
    stamp = ts_literal(now)
    return numbered.select(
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
        stamp.alias("updated_at"),
        F.lit(None).cast("string").alias("updated_by"),
    )


def updated_listings(listings: DataFrame, decisions: DataFrame, now: dt.datetime | str | None) -> DataFrame:
    """Every listing, with new stock, status and update time where an order was accepted."""
    accepted = decisions.filter(F.col("outcome") == A.ACCEPTED).select("item_id", "quantity")
    state = A.final_stock(listings.select("item_id", "stock_quantity", "status"), accepted)
    merged = listings.drop("stock_quantity", "status").join(state, "item_id", "inner")
    merged = merged.withColumn("updated_at", F.when(F.col("touched"), ts_literal(now)).otherwise(F.col("updated_at")))
    return merged.select(*SCHEMAS["listings"].fieldNames())


def write_purchase_run(
    spark: SparkSession,
    requests: DataFrame,
    listings: DataFrame,
    members: DataFrame,
    purchases: DataFrame,
    run_dir: str,
    now: dt.datetime | str | None = None,
) -> DataFrame:
    """Decide, then write accepted orders, rejections and updated listings; publish together.

    The full decisions are written first and read back by the other outputs,
    so all of them agree; the same input always gives the same outputs, ids
    included.
    """
    process_purchases(requests, listings, members, purchases).write.mode("overwrite").parquet(f"{run_dir}/decisions")
    decisions = spark.read.parquet(f"{run_dir}/decisions")
    orders = accepted_orders(decisions, purchases, now)
    refused = rejections(decisions)
    stock = updated_listings(listings, decisions, now)
    # Three independent outputs of the same decisions: written side by side.
    run_together(
        lambda: orders.write.mode("overwrite").parquet(f"{run_dir}/accepted_orders"),
        lambda: refused.write.mode("overwrite").parquet(f"{run_dir}/rejected_requests"),
        lambda: stock.write.mode("overwrite").parquet(f"{run_dir}/listings"),
    )
    publish(spark, run_dir, ["accepted_orders", "rejected_requests", "listings", "decisions"])
    return decisions.select(*DECISION_COLUMNS)


def allocate_stock(requests: DataFrame, listings: DataFrame) -> DataFrame:
    """Pure stock allocation: requests with quantity > 0 for existing listings, served in order.

    Accepted when the running status is ACTIVE or null and the running stock is
    null or covers the quantity; no other check applies.
    """
    reqs = distinct_requests(requests).filter(F.col("quantity") > 0)
    reqs = reqs.join(listing_state(listings), "item_id", "inner")
    reqs = reqs.withColumns({"self_purchase": F.lit(False), "violation": F.lit(False)})
    served = A.allocate(reqs, SERVING_ORDER)
    out = reqs.select("request_id", "item_id").join(served, "request_id")
    return out.select(
        "request_id", "item_id", "stock_before", "status_before", (F.col("outcome") == A.ACCEPTED).alias("accepted")
    )


def decrement_stock(
    requests: DataFrame, listings: DataFrame, now: dt.datetime | str | None = None
) -> DataFrame:
    """Listings after subtracting the quantities :func:`allocate_stock` accepts."""
    allocated = allocate_stock(requests, listings).filter("accepted")
    accepted = allocated.join(distinct_requests(requests).select("request_id", "quantity"), "request_id")
    state = A.final_stock(listings.select("item_id", "stock_quantity", "status"), accepted.select("item_id", "quantity"))
    state = state.join(listings.select("item_id", "updated_at"), "item_id")
    return state.select(
        "item_id",
        "stock_quantity",
        "status",
        F.when(F.col("touched"), ts_literal(now)).otherwise(F.col("updated_at")).alias("updated_at"),
    )


def stock_reconciliation(opening: DataFrame, decisions: DataFrame, closing: DataFrame) -> DataFrame:
    """Per listing with known opening stock and at least one request: whether opening equals
    closing stock plus the accepted units.

    ``opening`` and ``closing`` are the listings before and after the run that made ``decisions``.
    """
    accepted = F.col("outcome") == A.ACCEPTED
    per_item = decisions.groupBy("item_id").agg(
        F.coalesce(F.sum(F.when(accepted, F.col("quantity").cast("bigint"))), F.lit(0)).alias("units_accepted"),
        F.count_if(accepted).alias("accepted_count"),
    )
    before = opening.filter(F.col("stock_quantity").isNotNull()).select("item_id", F.col("stock_quantity").alias("opening_stock"))
    after = closing.select("item_id", F.col("stock_quantity").alias("closing_stock"))
    balanced = F.col("opening_stock").eqNullSafe(F.col("closing_stock") + F.col("units_accepted"))
    return before.join(per_item, "item_id").join(after, "item_id", "left").select(
        "item_id", "opening_stock", "units_accepted", "closing_stock", "accepted_count", balanced.alias("balanced")
    )


def load_purchase_requests(requests: DataFrame, now: dt.datetime | str | None = None) -> DataFrame:
    """Distinct requests with the order columns the feed omits set to their defaults."""
    return distinct_requests(requests).select(
        *SCHEMAS["purchase_requests"].fieldNames(),
        F.lit("CREATED").alias("status"),
        F.lit("PENDING").alias("payment_status"),
        F.lit("PENDING").alias("shipping_status"),
        F.lit(None).cast("timestamp_ntz").alias("delivered_at"),
        ts_literal(now).alias("updated_at"),
        F.lit(None).cast("string").alias("updated_by"),
    )


def write_loaded_requests(spark: SparkSession, requests: DataFrame, run_dir: str, now=None) -> DataFrame:
    """Load the feed, write it with the count of dropped redeliveries."""
    counts = requests.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("request_id").alias("ids")).first()
    load_purchase_requests(requests, now).write.mode("overwrite").parquet(f"{run_dir}/requests")
    write_metrics(spark, f"{run_dir}/metrics", {"rows": counts["rows"], "dropped_redeliveries": counts["rows"] - counts["ids"]})
    publish(spark, run_dir, ["requests", "metrics"])
    return spark.read.parquet(f"{run_dir}/requests")


def new_order_ids(requests: DataFrame, purchases: DataFrame) -> DataFrame:
    """Every distinct request gets ``max(order_id) + position`` in serving order."""
    reqs = distinct_requests(requests).select("request_id", "created_at")
    return assign_ids(reqs, purchases.select("order_id"), SERVING_ORDER, "order_id").select("request_id", "order_id")


# --------------------------------------------------------------------------
# Runners
# --------------------------------------------------------------------------


def run_item_lookup(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return item_lookup(t.purchase_requests, t.listings)


def run_stamp_price(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return stamp_price(t.purchase_requests, t.listings)


def run_purchase_checks(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return purchase_checks(t.purchase_requests, t.listings)


def run_allocate_stock(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return allocate_stock(t.purchase_requests, t.listings)


def run_decrement_stock(spark: SparkSession, root: str, now=None) -> DataFrame:
    t = Tables(spark, root)
    return decrement_stock(t.purchase_requests, t.listings, now)


def run_process_purchases(spark: SparkSession, root: str, now=None) -> DataFrame:
    """Decide, write the three outputs to a fresh run folder, return the decisions."""
    t = Tables(spark, root)
    run_dir = new_run_dir(spark, "process_purchases")
    return write_purchase_run(spark, t.purchase_requests, t.listings, t.members, t.purchases, run_dir, now)


def run_rejection_message(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return rejections(process_purchases(t.purchase_requests, t.listings, t.members, t.purchases))


def run_stock_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Decide and write a purchase run, then hold the stock it wrote against the stock before."""
    t = Tables(spark, root)
    run_dir = new_run_dir(spark, "stock_reconciliation")
    write_purchase_run(spark, t.purchase_requests, t.listings, t.members, t.purchases, run_dir)
    return stock_reconciliation(
        t.listings, spark.read.parquet(f"{run_dir}/decisions"), spark.read.parquet(f"{run_dir}/listings")
    )


def run_load_purchase_requests(spark: SparkSession, root: str, now=None) -> DataFrame:
    return write_loaded_requests(
        spark, read_table(spark, root, "purchase_requests"), new_run_dir(spark, "load_purchase_requests"), now
    )


def run_assign_ids(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return new_order_ids(t.purchase_requests, t.purchases)


# --------------------------------------------------------------------------
# Reference SQL (DuckDB)
# --------------------------------------------------------------------------

LISTING_LOOKUP_SQL = """
SELECT r.request_id, l.item_id IS NOT NULL AS found, l.stock_quantity, l.status, l.price, l.currency
FROM (SELECT DISTINCT request_id, item_id FROM purchase_requests) r LEFT JOIN listings l USING (item_id)
"""

STAMPED_PRICE_SQL = """
SELECT r.request_id, l.price AS unit_price, l.currency,
       TRY_CAST(CAST(r.quantity AS DECIMAL(10,0)) * l.price AS DECIMAL(14,2)) AS total_amount,
       TRY_CAST(CAST(r.quantity AS DECIMAL(10,0)) * l.price + r.shipping_cost + r.taxes - r.discount AS DECIMAL(14,2))
           AS final_price
FROM (SELECT DISTINCT ON (request_id) * FROM purchase_requests) r JOIN listings l USING (item_id)
"""

STORED_STATE_CHECKS_SQL = """
SELECT r.request_id,
       CASE WHEN r.quantity <= 0 THEN 'INVALID_QUANTITY'
            WHEN l.item_id IS NULL THEN 'ITEM_NOT_FOUND'
            WHEN l.status IS NOT NULL AND l.status <> 'ACTIVE' THEN 'ITEM_NOT_ACTIVE'
            WHEN r.seller_id = r.buyer_id THEN 'SELF_PURCHASE'
            WHEN r.quantity > l.stock_quantity THEN 'INSUFFICIENT_STOCK' END AS reason
FROM (SELECT DISTINCT ON (request_id) * FROM purchase_requests) r LEFT JOIN listings l USING (item_id)
"""

NEW_ORDER_IDS_SQL = """
SELECT request_id,
       (SELECT coalesce(max(order_id), 0) FROM purchases) + row_number() OVER (ORDER BY created_at, request_id)
           AS order_id
FROM (SELECT DISTINCT ON (request_id) * FROM purchase_requests)
"""

LOADED_REQUESTS_SQL = """
SELECT DISTINCT ON (request_id) *, 'CREATED' AS status, 'PENDING' AS payment_status, 'PENDING' AS shipping_status,
       CAST(NULL AS TIMESTAMP) AS delivered_at
FROM purchase_requests
"""
