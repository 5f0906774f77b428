"""Seller reports: birthday sellers, monthly leaderboards and sales measures.

Every report reads the order history as exported, where an order may appear
several times, so orders are first reduced to one row per ``order_id``.
Revenue is the sum of the orders' exact final prices.

Shape of the plans at scale: filters and column lists reach the Parquet scan;
de-duplication shuffles on ``order_id`` (evenly spread); measures are
pre-aggregated per listing, month and seller *before* any join with listings,
so a listing or seller holding a large share of all orders is summed inside
the map tasks instead of being shuffled row by row into one join task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.functions.amounts import revenue
from bazaar.functions.dates import same_month_day
from bazaar.operators.aggregates import above_threshold, order_counts, sales_measures, with_period_parts
from bazaar.operators.filters import distinct_orders, live_rows, period_filter, settled, status_filter
from bazaar.operators.ids import positions_within
from bazaar.operators.ranking import revenue_order, top_n_per_group
from bazaar.sources.tables import Tables

ORDER_MEASURE_COLUMNS = [
    "order_id",
    "seller_id",
    "item_id",
    "quantity",
    "unit_price",
    "discount",
    "taxes",
    "shipping_cost",
    "created_at",
]

LEADERBOARD_CATEGORY = "Celulares y Smartphones"


# --------------------------------------------------------------------------
# Completed sales per seller in a month
# --------------------------------------------------------------------------


def completed_sales_count(purchases: DataFrame, year: int = 2020, month: int = 1) -> DataFrame:
    """Distinct completed orders per seller in one calendar month.

    Payment status is ignored; the seller need not be a member.
    """
    orders = period_filter(status_filter(purchases, status="COMPLETED"), "created_at", year, month)
    orders = distinct_orders(orders.select("order_id", "seller_id"))
    return order_counts(orders, ["seller_id"])


def seller_sales_threshold(
    purchases: DataFrame, year: int = 2020, month: int = 1, threshold: int = 1500
) -> DataFrame:
    """Sellers with strictly more than ``threshold`` completed orders in the month, most first."""
    counts = above_threshold(completed_sales_count(purchases, year, month), "sales_count", threshold)
    return counts.orderBy(F.col("sales_count").desc(), F.col("seller_id"))


def birthday_sellers(
    members: DataFrame,
    purchases: DataFrame,
    as_of: dt.date | str | None = None,
    year: int = 2020,
    month: int = 1,
    threshold: int = 1500,
) -> DataFrame:
    """Live members whose birthday is ``as_of`` and who sold more than ``threshold``
    completed orders in the given month, highest count first.

    Orders are counted per seller before the join (member ids are unique), so
    the join sees one row per seller instead of one per order.
    """
    counts = above_threshold(completed_sales_count(purchases, year, month), "sales_count", threshold)
    people = live_rows(members).filter(same_month_day("birth_date", as_of))
    people = people.select("customer_id", "first_name", "last_name", "email", "birth_date")
    joined = people.join(counts, people.customer_id == counts.seller_id, "inner").drop("seller_id")
    return joined.orderBy(F.col("sales_count").desc(), F.col("customer_id"))


# --------------------------------------------------------------------------
# Monthly seller sales and rankings
# --------------------------------------------------------------------------


def settled_orders(purchases: DataFrame, year: int | None = None, currency: str | None = None) -> DataFrame:
    """One row per completed-and-paid order, with the columns the measures need."""
    orders = settled(purchases)
    if year is not None:
        orders = period_filter(orders, "created_at", year)
    if currency is not None:
        orders = orders.filter(F.col("currency") == F.lit(currency))
    return distinct_orders(orders.select(*ORDER_MEASURE_COLUMNS))


def monthly_seller_sales(purchases: DataFrame, year: int | None = None) -> DataFrame:
    """Order count, units and settled revenue per (year, month, seller)."""
    orders = with_period_parts(settled_orders(purchases, year))
    return sales_measures(orders, ["year", "month", "seller_id"])


def rank_sellers(purchases: DataFrame) -> DataFrame:
    """Every seller's gap-free position within its month by revenue, then units.

    Numbered with range partitions and per-month offsets, so a month with
    millions of sellers is not sorted in a single task.
    """
    monthly = monthly_seller_sales(purchases)
    ranked = positions_within(monthly, ["year", "month"], revenue_order(), "ranking")
    return ranked.select("year", "month", "seller_id", "total_amount", "units_sold", "ranking")


def _item_month_seller_sales(orders: DataFrame) -> DataFrame:
    """Measures pre-aggregated per (item, year, month, seller); re-summable."""
    orders = with_period_parts(orders)
    return sales_measures(orders, ["item_id", "year", "month", "seller_id"])


def _resum(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.sum("sales_count").alias("sales_count"),
        F.sum("units_sold").alias("units_sold"),
        revenue(F.col("total_amount")).alias("total_amount"),
    )


def category_item_ids(categories: DataFrame, listings: DataFrame, category_name: str) -> DataFrame:
    """Live listings whose category carries exactly ``category_name`` (no descendants)."""
    chosen = categories.filter(F.col("name") == F.lit(category_name)).select("category_id")
    items = live_rows(listings).select("item_id", "category_id")
    # The category table is a small fixed dimension: broadcasting the chosen ids is bounded.
    return items.join(F.broadcast(chosen), "category_id", "left_semi").select("item_id")


def live_sellers(members: DataFrame) -> DataFrame:
    return live_rows(members).select(
        F.col("customer_id").alias("seller_id"),
        F.col("first_name").alias("seller_first_name"),
        F.col("last_name").alias("seller_last_name"),
    )


def monthly_top_sellers(
    categories: DataFrame,
    listings: DataFrame,
    purchases: DataFrame,
    members: DataFrame,
    category_name: str = LEADERBOARD_CATEGORY,
    year: int = 2020,
    n: int = 5,
    currency: str | None = None,
) -> DataFrame:
    """Top ``n`` sellers of one category per month of ``year`` by settled revenue.

    Ranks are taken before dropping sellers that are not live members, so a
    month can show fewer than ``n`` rows (no promotion).  With ``currency``,
    only orders in exactly that currency count.
    """
    per_item = _item_month_seller_sales(settled_orders(purchases, year, currency))
    in_category = per_item.join(category_item_ids(categories, listings, category_name), "item_id", "left_semi")
    monthly = _resum(in_category, ["year", "month", "seller_id"])
    top = top_n_per_group(monthly, ["year", "month"], revenue_order(), n)
    # At most n rows per month of one year: a proven bound, so broadcast it.
    named = live_sellers(members).join(F.broadcast(top), "seller_id", "inner")
    return named.orderBy("year", "month", "ranking").select(
        "month",
        "year",
        "seller_first_name",
        "seller_last_name",
        "sales_count",
        "units_sold",
        "total_amount",
    )


def category_month_leaderboard(
    listings: DataFrame, purchases: DataFrame, categories: DataFrame, year: int = 2020, n: int = 5
) -> DataFrame:
    """Top ``n`` sellers by settled revenue for every (category, month) of ``year``.

    The category is the listing's current one, known to the category table or
    not; deleted listings are left out.
    """
    per_item = _item_month_seller_sales(settled_orders(purchases, year))
    items = live_rows(listings).select("item_id", "category_id")
    by_category = _resum(per_item.join(items, "item_id", "inner"), ["category_id", "month", "seller_id"])
    top = top_n_per_group(by_category, ["category_id", "month"], revenue_order(), n)
    return top.select(
        "category_id",
        "month",
        "seller_id",
        "ranking",
        "sales_count",
        "units_sold",
        "total_amount",
    )


def enrich_ranked(purchases: DataFrame, members: DataFrame, year: int = 2020, n: int = 5) -> DataFrame:
    """Top ``n`` sellers per month by settled order count, with live members' names."""
    orders = with_period_parts(settled_orders(purchases, year))
    counts = order_counts(orders, ["year", "month", "seller_id"])
    order = [F.col("sales_count").desc(), F.col("seller_id").asc()]
    top = top_n_per_group(counts, ["year", "month"], order, n)
    names = live_rows(members).select(F.col("customer_id").alias("seller_id"), "first_name", "last_name")
    joined = names.join(F.broadcast(top), "seller_id", "inner")
    return joined.select("year", "month", "seller_id", "ranking", "first_name", "last_name")


def seller_return_rates(purchases: DataFrame) -> DataFrame:
    """Per year and seller: closed orders and the share returned or refunded."""
    closed = purchases.filter(F.col("status").isin("COMPLETED", "DELIVERED", "RETURNED"))
    closed = distinct_orders(closed.select("order_id", "seller_id", "status", "payment_status", "created_at"))
    returned = (F.col("status") == "RETURNED") | (F.col("payment_status") == "REFUNDED")
    out = closed.groupBy(F.year("created_at").alias("year"), "seller_id").agg(
        F.count("order_id").alias("closed_orders"),
        F.count(F.when(returned, 1)).alias("returned_orders"),
    )
    return out.withColumn("return_rate", F.col("returned_orders").cast("double") / F.col("closed_orders"))


# --------------------------------------------------------------------------
# Runners over a folder of tables
# --------------------------------------------------------------------------


def run_birthday_sellers(spark: SparkSession, root: str, **params) -> DataFrame:
    t = Tables(spark, root)
    return birthday_sellers(t.members, t.purchases, **params)


def run_sales_count(spark: SparkSession, root: str, year: int = 2020, month: int = 1) -> DataFrame:
    return completed_sales_count(Tables(spark, root).purchases, year, month)


def run_seller_sales_threshold(spark: SparkSession, root: str, **params) -> DataFrame:
    return seller_sales_threshold(Tables(spark, root).purchases, **params)


def run_monthly_seller_sales(spark: SparkSession, root: str) -> DataFrame:
    return monthly_seller_sales(Tables(spark, root).purchases)


def run_rank_sellers(spark: SparkSession, root: str) -> DataFrame:
    return rank_sellers(Tables(spark, root).purchases)


def run_monthly_top_sellers(spark: SparkSession, root: str, **params) -> DataFrame:
    t = Tables(spark, root)
    return monthly_top_sellers(t.categories, t.listings, t.purchases, t.members, **params)


def run_monthly_top_sellers_by_currency(spark: SparkSession, root: str, currency: str = "ARS", **params) -> DataFrame:
    t = Tables(spark, root)
    return monthly_top_sellers(t.categories, t.listings, t.purchases, t.members, currency=currency, **params)


def run_category_month_leaderboard(spark: SparkSession, root: str, **params) -> DataFrame:
    t = Tables(spark, root)
    return category_month_leaderboard(t.listings, t.purchases, t.categories, **params)


def run_enrich_ranked(spark: SparkSession, root: str, **params) -> DataFrame:
    t = Tables(spark, root)
    return enrich_ranked(t.purchases, t.members, **params)


def run_seller_return_rates(spark: SparkSession, root: str) -> DataFrame:
    return seller_return_rates(Tables(spark, root).purchases)


# --------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their names)
# --------------------------------------------------------------------------

_DEDUPED_SETTLED = """
    SELECT DISTINCT ON (order_id) *
    FROM purchases
    WHERE status = 'COMPLETED' AND payment_status = 'PAID'
"""

_FINAL_PRICE = (
    "TRY_CAST(CAST(quantity AS DECIMAL(10,0)) * unit_price + shipping_cost + taxes - discount AS DECIMAL(14,2))"
)

MONTHLY_TOP_SELLERS_SQL = f"""
WITH orders AS (
    SELECT * FROM ({_DEDUPED_SETTLED}) o
    WHERE created_at >= TIMESTAMP '2020-01-01' AND created_at < TIMESTAMP '2021-01-01'
      AND item_id IN (
        SELECT l.item_id FROM listings l JOIN categories c ON l.category_id = c.category_id
        WHERE c.name = 'Celulares y Smartphones' AND l.deleted_at IS NULL)
),
monthly AS (
    SELECT CAST(year(created_at) AS INT) AS year, CAST(month(created_at) AS INT) AS month, seller_id,
           count(*) AS sales_count, sum(quantity) AS units_sold, sum({_FINAL_PRICE}) AS total_amount
    FROM orders GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY year, month
        ORDER BY total_amount DESC NULLS FIRST, units_sold DESC NULLS LAST, seller_id) AS ranking
    FROM monthly
)
SELECT r.month, r.year, m.first_name AS seller_first_name, m.last_name AS seller_last_name,
       r.sales_count, r.units_sold, r.total_amount
FROM ranked r JOIN members m ON m.customer_id = r.seller_id
WHERE r.ranking <= 5 AND m.deleted_at IS NULL
ORDER BY r.month, r.ranking
"""

MONTHLY_TOP_SELLERS_ARS_SQL = MONTHLY_TOP_SELLERS_SQL.replace(
    "WHERE created_at >= TIMESTAMP '2020-01-01'",
    "WHERE currency = 'ARS' AND created_at >= TIMESTAMP '2020-01-01'",
)

COMPLETED_SALES_JANUARY_2020_SQL = """
SELECT seller_id, count(DISTINCT order_id) AS sales_count
FROM purchases
WHERE status = 'COMPLETED'
  AND created_at >= TIMESTAMP '2020-01-01' AND created_at < TIMESTAMP '2020-02-01'
GROUP BY seller_id
"""

SELLERS_ABOVE_1500_SQL = f"""
SELECT * FROM ({COMPLETED_SALES_JANUARY_2020_SQL}) WHERE sales_count > 1500 ORDER BY sales_count DESC
"""

BIRTHDAY_SELLERS_SQL = f"""
SELECT m.customer_id, m.first_name, m.last_name, m.email, m.birth_date, s.sales_count
FROM members m JOIN ({COMPLETED_SALES_JANUARY_2020_SQL}) s ON s.seller_id = m.customer_id
WHERE m.deleted_at IS NULL
  AND month(m.birth_date) = month(current_date) AND day(m.birth_date) = day(current_date)
  AND s.sales_count > 1500
ORDER BY s.sales_count DESC
"""

MONTHLY_SELLER_SALES_SQL = f"""
SELECT CAST(year(created_at) AS INT) AS year, CAST(month(created_at) AS INT) AS month, seller_id,
       count(*) AS sales_count, sum(quantity) AS units_sold, sum({_FINAL_PRICE}) AS total_amount
FROM ({_DEDUPED_SETTLED}) o
GROUP BY ALL
"""

SELLER_RANKING_SQL = f"""
SELECT year, month, seller_id, total_amount, units_sold,
       CAST(row_number() OVER (PARTITION BY year, month
           ORDER BY total_amount DESC NULLS FIRST, units_sold DESC NULLS LAST, seller_id) AS INT) AS ranking
FROM ({MONTHLY_SELLER_SALES_SQL}) s
"""

CATEGORY_MONTH_LEADERBOARD_SQL = f"""
WITH orders AS (
    SELECT o.*, l.category_id FROM ({_DEDUPED_SETTLED}) o
    JOIN listings l ON l.item_id = o.item_id AND l.deleted_at IS NULL
    WHERE o.created_at >= TIMESTAMP '2020-01-01' AND o.created_at < TIMESTAMP '2021-01-01'
),
agg AS (
    SELECT category_id, CAST(month(created_at) AS INT) AS month, seller_id,
           count(*) AS sales_count, sum(quantity) AS units_sold, sum({_FINAL_PRICE}) AS total_amount
    FROM orders GROUP BY ALL
),
ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY category_id, month
        ORDER BY total_amount DESC NULLS FIRST, units_sold DESC NULLS LAST, seller_id) AS INT) AS ranking
    FROM agg
)
SELECT category_id, month, seller_id, ranking, sales_count, units_sold, total_amount
FROM ranked WHERE ranking <= 5
"""

TOP_SELLERS_BY_ORDERS_SQL = f"""
WITH counts AS (
    SELECT CAST(year(created_at) AS INT) AS year, CAST(month(created_at) AS INT) AS month, seller_id,
           count(*) AS sales_count
    FROM ({_DEDUPED_SETTLED}) o
    WHERE created_at >= TIMESTAMP '2020-01-01' AND created_at < TIMESTAMP '2021-01-01'
    GROUP BY ALL
),
ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY year, month ORDER BY sales_count DESC, seller_id) AS INT)
        AS ranking
    FROM counts
)
SELECT r.year, r.month, r.seller_id, r.ranking, m.first_name, m.last_name
FROM ranked r JOIN members m ON m.customer_id = r.seller_id AND m.deleted_at IS NULL
WHERE r.ranking <= 5
"""

SELLER_RETURN_RATES_SQL = """
WITH closed AS (
    SELECT DISTINCT ON (order_id) * FROM purchases WHERE status IN ('COMPLETED', 'DELIVERED', 'RETURNED')
)
SELECT CAST(year(created_at) AS INT) AS year, seller_id, count(*) AS closed_orders,
       count(*) FILTER (WHERE status = 'RETURNED' OR payment_status = 'REFUNDED') AS returned_orders,
       CAST(count(*) FILTER (WHERE status = 'RETURNED' OR payment_status = 'REFUNDED') AS DOUBLE) / count(*)
           AS return_rate
FROM closed GROUP BY ALL
"""
