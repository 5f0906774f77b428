"""Order-history operators and layout jobs.

Scans under the declared schema, exact filters, exact decimal amounts, the
joins the reports are built from, and the jobs that write the order history
in layouts that let period queries skip data.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.functions.amounts import final_price, fit_amount, overflows, raw_final, raw_total, total_amount
from bazaar.operators.aggregates import with_period_parts
from bazaar.operators.filters import anniversary_filter, distinct_orders, live_rows, period_filter, settled
from bazaar.sources.storage import new_run_dir, write_metrics, write_partitioned
from bazaar.sources.tables import Tables

# --------------------------------------------------------------------------
# Scans and filters
# --------------------------------------------------------------------------


def table_scan(spark: SparkSession, root: str) -> DataFrame:
    """The order history under its declared types, every stored row once per occurrence."""
    return Tables(spark, root).purchases


def live_listings(listings: DataFrame) -> DataFrame:
    """Listings that are not soft-deleted, whatever their status."""
    return live_rows(listings).select("item_id", "seller_id", "status", "price")


def completed_and_paid(purchases: DataFrame) -> DataFrame:
    """Orders completed and paid by exact status values, one row per order."""
    return distinct_orders(settled(purchases).select("order_id", "seller_id", "status", "payment_status"))


def birthdays(members: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Members (soft-deleted included) born on the month and day of ``as_of``."""
    return anniversary_filter(members, "birth_date", as_of).select("customer_id", "birth_date")


def orders_in_period(purchases: DataFrame, year: int = 2020, month: int | None = 1) -> DataFrame:
    """Orders created in a calendar month (or year), with exact half-open bounds."""
    return distinct_orders(period_filter(purchases, "created_at", year, month).select("order_id", "created_at"))


def order_amounts(purchases: DataFrame) -> DataFrame:
    """Exact total and final amount per order; overflow of decimal(14,2) gives null and a flag."""
    orders = distinct_orders(
        purchases.select("order_id", "quantity", "unit_price", "discount", "taxes", "shipping_cost")
    )
    total, final = raw_total(), raw_final()
    return orders.select(
        "order_id",
        fit_amount(total).alias("total_amount"),
        fit_amount(final).alias("final_price"),
        (overflows(total) | overflows(final)).alias("overflow"),
    )


# --------------------------------------------------------------------------
# Joins
# --------------------------------------------------------------------------


def seller_orders_join(members: DataFrame, purchases: DataFrame) -> DataFrame:
    """Members joined to the orders they sold (soft-deleted members included).

    Inner equi-join on the seller; orders are de-duplicated first.  A seller
    holding a large share of orders is one skewed join key: adaptive execution
    splits that partition (the member side has one row per key).
    """
    orders = distinct_orders(purchases.select("order_id", "seller_id", "status", "created_at"))
    people = members.select("customer_id", "first_name", "last_name")
    joined = orders.join(people, orders.seller_id == people.customer_id, "inner")
    return joined.select("order_id", "customer_id", "first_name", "last_name", "status", "created_at")


def category_sales_join(
    purchases: DataFrame,
    listings: DataFrame,
    categories: DataFrame,
    category_name: str = "Celulares y Smartphones",
) -> DataFrame:
    """Orders whose listing (any status or deletion) is in the exactly named category."""
    chosen = categories.filter(F.col("name") == F.lit(category_name)).select("category_id")
    items = listings.select("item_id", "category_id", F.col("deleted_at").alias("listing_deleted_at"))
    # Categories are a small fixed dimension; the listing side is left to adaptive planning.
    items = items.join(F.broadcast(chosen), "category_id", "left_semi")
    orders = distinct_orders(purchases.select("order_id", "item_id"))
    return orders.join(items, "item_id", "inner").select("order_id", "item_id", "category_id", "listing_deleted_at")


# --------------------------------------------------------------------------
# Layout jobs
# --------------------------------------------------------------------------


def settled_sales_extract(purchases: DataFrame) -> DataFrame:
    """Narrow extract of completed-and-paid orders for monthly sales reports."""
    orders = distinct_orders(
        settled(purchases).select(
            "order_id",
            "seller_id",
            "item_id",
            "quantity",
            "unit_price",
            "discount",
            "taxes",
            "shipping_cost",
            "created_at",
        )
    )
    orders = with_period_parts(orders)
    return orders.select("order_id", "year", "month", "seller_id", "item_id", "quantity", final_price().alias("final_price"))


def write_settled_sales_extract(purchases: DataFrame, path: str) -> None:
    """Write the extract partitioned by year and month, sorted by seller."""
    write_partitioned(settled_sales_extract(purchases), path, ["year", "month"], ["seller_id"], "order_id")


def write_partitioned_layout(purchases: DataFrame, path: str) -> None:
    """Write every purchases row (repeats included) partitioned by year and month
    of ``created_at``, sorted by seller and status within each partition.

    Period and seller queries skip files and row groups by these; lookups by
    order number or buyer (see :func:`orders_by_number`) by Bloom filters.
    """
    rows = with_period_parts(purchases)
    write_partitioned(rows, path, ["year", "month"], ["seller_id", "status"], "order_id", looked_up=("order_number", "buyer_id"))


def orders_by_number(history: DataFrame, numbers: list[str]) -> DataFrame:
    """The rows of a few order numbers.

    Parquet tests up to ten values against its Bloom filters at a time, so
    more numbers are asked for in groups of ten, joined by "or".
    """
    groups = [F.col("order_number").isin(numbers[k : k + 10]) for k in range(0, len(numbers), 10)]
    return history.filter(reduce(or_, groups, F.lit(False)))


def dedupe_purchases(purchases: DataFrame) -> DataFrame:
    """One row per order with its stored values and exact derived amounts."""
    orders = distinct_orders(purchases)
    return orders.select(
        "order_id",
        "order_number",
        "buyer_id",
        "seller_id",
        "item_id",
        "quantity",
        "unit_price",
        total_amount().alias("total_amount"),
        final_price().alias("final_price"),
        "status",
        "created_at",
    )


def write_clean_purchases(purchases: DataFrame, path: str) -> int:
    """Write the de-duplicated history partitioned by year and month.

    Returns the number of repeated rows dropped, also written as metrics.
    """
    counts = purchases.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("order_id").alias("orders")).first()
    dropped = int(counts["rows"] - counts["orders"])
    clean = with_period_parts(dedupe_purchases(purchases))
    write_partitioned(clean, f"{path}/orders", ["year", "month"], ["seller_id"], "order_id")
    write_metrics(purchases.sparkSession, f"{path}/metrics", {"rows": counts["rows"], "dropped_repeats": dropped})
    return dropped


# --------------------------------------------------------------------------
# Runners
# --------------------------------------------------------------------------


def run_live_rows(spark: SparkSession, root: str) -> DataFrame:
    return live_listings(Tables(spark, root).listings)


def run_status_filter(spark: SparkSession, root: str) -> DataFrame:
    return completed_and_paid(Tables(spark, root).purchases)


def run_anniversary_filter(spark: SparkSession, root: str, as_of: dt.date | str | None = None) -> DataFrame:
    return birthdays(Tables(spark, root).members, as_of)


def run_period_filter(spark: SparkSession, root: str, year: int = 2020, month: int | None = 1) -> DataFrame:
    return orders_in_period(Tables(spark, root).purchases, year, month)


def run_order_amounts(spark: SparkSession, root: str) -> DataFrame:
    return order_amounts(Tables(spark, root).purchases)


def run_seller_orders_join(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return seller_orders_join(t.members, t.purchases)


def run_category_sales_join(spark: SparkSession, root: str, **params) -> DataFrame:
    t = Tables(spark, root)
    return category_sales_join(t.purchases, t.listings, t.categories, **params)


def run_settled_sales_extract(spark: SparkSession, root: str) -> DataFrame:
    """Write the extract to a fresh run folder and read it back."""
    path = new_run_dir(spark, "settled_sales_extract")
    write_settled_sales_extract(Tables(spark, root).purchases, path)
    back = spark.read.parquet(path)
    return back.select("order_id", "year", "month", "seller_id", "item_id", "quantity", "final_price")


def run_partitioned_layout(spark: SparkSession, root: str) -> DataFrame:
    """Write the partitioned order history to a fresh run folder and read it back."""
    path = new_run_dir(spark, "partitioned_layout")
    write_partitioned_layout(Tables(spark, root).purchases, path)
    return spark.read.parquet(path).select("order_id", "seller_id", "status", "created_at", "year", "month")


def run_dedupe_purchases(spark: SparkSession, root: str) -> DataFrame:
    """Write the clean history to a fresh run folder and read it back."""
    path = new_run_dir(spark, "dedupe_purchases")
    write_clean_purchases(Tables(spark, root).purchases, path)
    back = spark.read.parquet(f"{path}/orders")
    return back.select(
        "order_id",
        "order_number",
        "buyer_id",
        "seller_id",
        "item_id",
        "quantity",
        "unit_price",
        "total_amount",
        "final_price",
        "status",
        "created_at",
    )


# --------------------------------------------------------------------------
# Reference SQL (DuckDB)
# --------------------------------------------------------------------------

_TOTAL = "CAST(quantity AS DECIMAL(10,0)) * unit_price"
_FINAL = f"{_TOTAL} + shipping_cost + taxes - discount"

ALL_PURCHASE_ROWS_SQL = "SELECT * FROM purchases"

LIVE_LISTINGS_SQL = "SELECT item_id, seller_id, status, price FROM listings WHERE deleted_at IS NULL"

COMPLETED_AND_PAID_SQL = """
SELECT DISTINCT order_id, seller_id, status, payment_status FROM purchases
WHERE status = 'COMPLETED' AND payment_status = 'PAID'
"""

BIRTHDAYS_TODAY_SQL = """
SELECT customer_id, birth_date FROM members
WHERE month(birth_date) = month(current_date) AND day(birth_date) = day(current_date)
"""

ORDERS_JANUARY_2020_SQL = """
SELECT DISTINCT order_id, created_at FROM purchases
WHERE created_at >= TIMESTAMP '2020-01-01' AND created_at < TIMESTAMP '2020-02-01'
"""

ORDER_AMOUNTS_SQL = f"""
SELECT order_id,
       TRY_CAST({_TOTAL} AS DECIMAL(14,2)) AS total_amount,
       TRY_CAST({_FINAL} AS DECIMAL(14,2)) AS final_price,
       coalesce(({_TOTAL}) IS NOT NULL AND TRY_CAST({_TOTAL} AS DECIMAL(14,2)) IS NULL, false)
         OR coalesce(({_FINAL}) IS NOT NULL AND TRY_CAST({_FINAL} AS DECIMAL(14,2)) IS NULL, false) AS overflow
FROM (SELECT DISTINCT ON (order_id) * FROM purchases)
"""

SELLER_ORDERS_SQL = """
SELECT o.order_id, m.customer_id, m.first_name, m.last_name, o.status, o.created_at
FROM (SELECT DISTINCT ON (order_id) * FROM purchases) o JOIN members m ON m.customer_id = o.seller_id
"""

CATEGORY_SALES_SQL = """
SELECT o.order_id, o.item_id, l.category_id, l.deleted_at AS listing_deleted_at
FROM (SELECT DISTINCT ON (order_id) order_id, item_id FROM purchases) o
JOIN listings l ON l.item_id = o.item_id
WHERE l.category_id IN (SELECT category_id FROM categories WHERE name = 'Celulares y Smartphones')
"""

SETTLED_SALES_EXTRACT_SQL = f"""
SELECT order_id, CAST(year(created_at) AS INT) AS year, CAST(month(created_at) AS INT) AS month,
       seller_id, item_id, quantity, TRY_CAST({_FINAL} AS DECIMAL(14,2)) AS final_price
FROM (SELECT DISTINCT ON (order_id) * FROM purchases WHERE status = 'COMPLETED' AND payment_status = 'PAID')
"""

PARTITIONED_LAYOUT_SQL = """
SELECT order_id, seller_id, status, created_at,
       CAST(year(created_at) AS INT) AS year, CAST(month(created_at) AS INT) AS month
FROM purchases
"""

CLEAN_PURCHASES_SQL = f"""
SELECT order_id, order_number, buyer_id, seller_id, item_id, quantity, unit_price,
       TRY_CAST({_TOTAL} AS DECIMAL(14,2)) AS total_amount,
       TRY_CAST({_FINAL} AS DECIMAL(14,2)) AS final_price, status, created_at
FROM (SELECT DISTINCT ON (order_id) * FROM purchases)
"""
