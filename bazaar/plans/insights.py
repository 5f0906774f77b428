"""Operational insights: sold-out history, currency mix and request latency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.functions.amounts import revenue
from bazaar.operators.aggregates import with_period_parts
from bazaar.operators.filters import distinct_orders, settled
from bazaar.plans.purchases import distinct_requests
from bazaar.plans.snapshots import latest_per_day
from bazaar.sources.tables import Tables

LATE_AFTER_SECONDS = 3600


def snapshot_sold_out_days(history: DataFrame) -> DataFrame:
    """Per listing: days snapshotted as sold out (SOLD or SOLD_OUT), first and last such day."""
    days = latest_per_day(history).filter(F.col("status").isin("SOLD", "SOLD_OUT"))
    return days.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("sold_out_days"),
        F.min("snapshot_date").alias("first_sold_out"),
        F.max("snapshot_date").alias("last_sold_out"),
    )


def _settled_with_currency(purchases: DataFrame) -> DataFrame:
    rows = settled(purchases).select(
        "order_id", "seller_id", "currency", "quantity", "unit_price", "discount", "taxes", "shipping_cost", "created_at"
    )
    return with_period_parts(distinct_orders(rows))


def currency_mix(purchases: DataFrame) -> DataFrame:
    """Settled orders and revenue per (year, month, seller, currency as stored)."""
    orders = _settled_with_currency(purchases)
    return orders.groupBy("year", "month", "seller_id", "currency").agg(
        F.count("order_id").alias("sales_count"),
        revenue().alias("total_amount"),
    )


def request_latency(requests: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per arrival day: distinct requests, mean and max delay between creation and arrival, late ones."""
    reqs = distinct_requests(requests).select("request_id", "received_at", "created_at")
    # Both times are without zone, so their difference must not pass through the session's.
    waited = F.col("received_at") - F.col("created_at")
    parts = {"DAY": 86400, "HOUR": 3600, "MINUTE": 60, "SECOND": 1}
    delay = sum(F.extract(F.lit(part), waited).cast("double") * seconds for part, seconds in parts.items())
    reqs = reqs.withColumns({"day": F.to_date("received_at"), "delay": delay})
    return reqs.groupBy("day").agg(
        F.count("request_id").alias("requests"),
        F.avg("delay").alias("mean_delay_seconds"),
        F.max("delay").alias("max_delay_seconds"),
        F.count(F.when(F.col("delay") > late_after_seconds, 1)).alias("late_requests"),
    )


def run_snapshot_sold_out_days(spark: SparkSession, root: str) -> DataFrame:
    return snapshot_sold_out_days(Tables(spark, root).listing_snapshots)


def run_seller_currency_mix(spark: SparkSession, root: str) -> DataFrame:
    return currency_mix(Tables(spark, root).purchases)


def run_request_latency(spark: SparkSession, root: str) -> DataFrame:
    return request_latency(Tables(spark, root).purchase_requests)


SOLD_OUT_DAYS_SQL = """
WITH days AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY item_id, snapshot_date ORDER BY created_at DESC, snapshot_id DESC) AS rn
    FROM listing_snapshots) WHERE rn = 1)
SELECT item_id, count(*) AS sold_out_days, min(snapshot_date) AS first_sold_out, max(snapshot_date) AS last_sold_out
FROM days WHERE status IN ('SOLD', 'SOLD_OUT') GROUP BY item_id
"""

CURRENCY_MIX_SQL = """
SELECT CAST(year(created_at) AS INT) AS year, CAST(month(created_at) AS INT) AS month, seller_id, currency,
       count(*) AS sales_count,
       sum(TRY_CAST(CAST(quantity AS DECIMAL(10,0)) * unit_price + shipping_cost + taxes - discount AS DECIMAL(14,2)))
           AS total_amount
FROM (SELECT DISTINCT ON (order_id) * FROM purchases WHERE status = 'COMPLETED' AND payment_status = 'PAID')
GROUP BY ALL
"""

REQUEST_LATENCY_SQL = """
WITH r AS (
  SELECT DISTINCT ON (request_id) request_id, received_at, created_at,
         (epoch_us(received_at) - epoch_us(created_at)) / 1e6 AS delay
  FROM purchase_requests)
SELECT CAST(received_at AS DATE) AS day, count(*) AS requests, avg(delay) AS mean_delay_seconds,
       max(delay) AS max_delay_seconds, count(*) FILTER (WHERE delay > 3600) AS late_requests
FROM r GROUP BY ALL
"""
