"""Demand reports: returning buyers, sold-out listings and how orders follow prices.

Months are counted from year 0 (``year * 12 + month - 1``), so that neighbours
differ by one across a year's end.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bazaar.operators import allocation as A
from bazaar.operators.ids import positions_within
from bazaar.plans.purchases import process_purchases
from bazaar.plans.snapshots import latest_per_day
from bazaar.sources.schemas import SCHEMAS
from bazaar.sources.storage import cut_lineage
from bazaar.sources.tables import Tables, table_path

#: After so many months an order weighs about a third in its category's share.
MEMORY_MONTHS = 12.0


def month_index(day: str) -> Column:
    return F.year(day) * 12 + F.month(day) - 1


def year_and_month(index: str, prefix: str = "") -> list[Column]:
    return [
        F.floor(F.col(index) / 12).cast("int").alias(f"{prefix}year"),
        (F.col(index) % 12 + 1).cast("int").alias(f"{prefix}month"),
    ]


def buyer_retention(purchases: DataFrame) -> DataFrame:
    """Per cohort of buyers (the month of their first settled order): how many ordered again, months later.

    A buyer is reduced to the set of their months before the only large
    shuffle, so neither repeated rows nor very busy buyers weigh on it.
    """
    settled = purchases.filter((F.col("status") == "COMPLETED") & (F.col("payment_status") == "PAID"))
    months = settled.groupBy("buyer_id").agg(F.collect_set(month_index("created_at")).alias("months"))
    active = months.select(F.array_min("months").alias("cohort"), F.explode("months").alias("month"))
    counts = active.groupBy("cohort", "month").agg(F.count(F.lit(1)).alias("buyers"))
    # Every buyer is active in the cohort month itself, which has the most buyers therefore.
    counts = counts.withColumn("cohort_buyers", F.max("buyers").over(Window.partitionBy("cohort")))
    return counts.select(
        *year_and_month("cohort", "cohort_"),
        (F.col("month") - F.col("cohort")).cast("int").alias("months_later"),
        "cohort_buyers",
        "buyers",
        (F.col("buyers") / F.col("cohort_buyers")).alias("retention"),
    )


def seller_stock_outs(decisions: DataFrame, listings: DataFrame) -> DataFrame:
    """Per seller and month: accepted requests that sold a listing out, and the demand refused afterwards.

    ``decisions`` come from :func:`bazaar.plans.purchases.process_purchases`.
    A listing that sells out in a run was open until then, so each of its
    refusals as inactive came later.
    """
    sold_out = (F.col("outcome") == A.ACCEPTED) & (F.col("stock_before") == F.col("quantity"))
    refused = F.col("outcome") == A.ITEM_NOT_ACTIVE
    monthly = decisions.groupBy("item_id", month_index("created_at").alias("at")).agg(
        F.count_if(sold_out).alias("sell_outs"),
        F.count_if(refused).alias("refused"),
        F.coalesce(F.sum(F.when(refused, F.col("quantity").cast("bigint"))), F.lit(0)).alias("units"),
    )
    ever = F.max("sell_outs").over(Window.partitionBy("item_id")) > 0
    monthly = monthly.withColumn("ever", ever).filter("ever and sell_outs + refused > 0")
    totals = monthly.join(listings.select("item_id", "seller_id"), "item_id").groupBy("seller_id", "at").agg(
        F.sum("sell_outs").alias("sell_outs"),
        F.sum("refused").alias("refused_requests"),
        F.sum("units").alias("refused_units"),
    )
    return totals.select("seller_id", *year_and_month("at"), "sell_outs", "refused_requests", "refused_units")


def seller_restock_priority(decisions: DataFrame, listings: DataFrame) -> DataFrame:
    """Sold-out live listings with the orders they missed, ranked by what these would have earned.

    ``decisions`` come from :func:`bazaar.plans.purchases.process_purchases`.
    A missed request was refused only because its listing was sold out, either
    from the start or by an earlier request (``sold_out_at``).  ``priority``
    ranks the listings of one currency, ``seller_priority`` those of one seller
    and currency.
    """
    sold_out = (F.col("outcome") == A.ACCEPTED) & (F.col("stock_before") == F.col("quantity"))
    missed = (F.col("outcome") == A.ITEM_NOT_ACTIVE) & F.col("orderable")
    demand = decisions.groupBy("item_id").agg(
        F.min(F.when(sold_out, F.col("created_at"))).alias("sold_out_at"),
        F.count_if(missed).alias("missed_requests"),
        F.sum(F.when(missed, F.col("quantity").cast("bigint"))).alias("missed_units"),
    )
    live = listings.filter(F.col("deleted_at").isNull()).select("item_id", "seller_id", "currency", "price", "status")
    rows = demand.filter("missed_requests > 0").join(live, "item_id")
    rows = rows.filter(F.col("sold_out_at").isNotNull() | (F.col("status") == "SOLD_OUT"))
    amount = (F.col("missed_units").cast("decimal(20,0)") * F.col("price")).cast("decimal(24,2)")
    rows = rows.select(
        "item_id", "seller_id", "currency", "sold_out_at", "missed_requests", "missed_units", amount.alias("missed_amount")
    )
    best_first = [F.col("missed_amount").desc(), F.col("item_id").asc()]
    ranked = positions_within(rows, ["currency"], best_first, "priority")
    ranked = positions_within(ranked, ["seller_id", "currency"], best_first, "seller_priority")
    return ranked.select(*rows.columns, "priority", "seller_priority")


def listing_price_elasticity(snapshots: DataFrame, purchases: DataFrame, listings: DataFrame) -> DataFrame:
    """Per category and month: how the listings' orders moved with their snapshotted prices.

    A listing is compared with itself in the month before, if both months have
    snapshots in one currency.  ``elasticity`` is the slope of the change in
    orders on the relative change in price, over the mean of the orders before.
    """
    prices = latest_per_day(snapshots).groupBy("item_id", month_index("snapshot_date").alias("at")).agg(
        (F.sum("price").cast("double") / F.count("price")).alias("price"),
        F.min("currency").alias("low"),
        F.max("currency").alias("high"),
    )
    line = Window.partitionBy("item_id").orderBy("at")
    prices = prices.withColumn("old", F.lag(F.struct("at", "price", "low", "high")).over(line))
    one_currency = (F.least("low", "old.low") == F.greatest("high", "old.high")) & (F.col("old.price") > 0)
    compared = prices.filter((F.col("old.at") == F.col("at") - 1) & one_currency).select(
        "item_id", "at", (F.col("price") / F.col("old.price") - 1).alias("change")
    )

    orders = purchases.select("order_id", "item_id", month_index("created_at").alias("at")).distinct()
    orders = orders.groupBy("item_id", "at").agg(F.count(F.lit(1)).alias("n"))
    # Each month's orders are the "now" of that month and the "before" of the next.
    none = F.lit(0).cast("bigint")
    roles = F.inline(
        F.array(
            F.struct(F.col("at"), F.col("n").alias("now"), none.alias("before")),
            F.struct((F.col("at") + 1).alias("at"), none.alias("now"), F.col("n").alias("before")),
        )
    )
    orders = orders.select("item_id", roles).groupBy("item_id", "at").agg(F.sum("now").alias("now"), F.sum("before").alias("before"))

    rows = compared.join(orders, ["item_id", "at"], "left").fillna(0, ["now", "before"])
    rows = rows.join(listings.select("item_id", "category_id"), "item_id").withColumn("rounded", F.round("change", 6))
    sums = rows.groupBy("category_id", "at").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count_if(F.col("rounded") != 0).alias("repriced"),
        F.sum("before").alias("orders_before"),
        F.sum("now").alias("orders_now"),
        F.regr_slope(F.col("now") - F.col("before"), F.col("change")).alias("slope"),
        (F.min("rounded") != F.max("rounded")).alias("moved"),
    )
    elasticity = F.round(F.col("slope") * F.col("listings") / F.col("orders_before"), 6)
    return sums.select(
        "category_id",
        *year_and_month("at"),
        "listings",
        "repriced",
        "orders_before",
        "orders_now",
        F.when(F.col("moved") & (F.col("orders_before") > 0), elasticity).alias("elasticity"),
    )


def forecast_category_demand(purchases: DataFrame, listings: DataFrame, start: dt.date, months: int = 3) -> DataFrame:
    """Expected orders of each category in the ``months`` from ``start`` on, learned from orders before it.

    The marketplace's monthly total follows a straight line through its last
    year.  A category gets its share of that total, in which an order counts
    less the older it is: single categories are too small to fit a line each.
    """
    first = start.year * 12 + start.month - 1
    known = purchases.filter(F.col("created_at") < F.lit(start.isoformat()).cast("timestamp_ntz"))
    orders = known.select("order_id", "item_id", month_index("created_at").alias("at")).distinct()
    orders = orders.groupBy("item_id", "at").agg(F.count(F.lit(1)).alias("n")).join(listings.select("item_id", "category_id"), "item_id")
    monthly = cut_lineage(orders.groupBy("category_id", "at").agg(F.sum("n").alias("n")))
    weighed = F.sum(F.col("n") * F.exp((F.col("at") - first) / F.lit(MEMORY_MONTHS)))
    totals = monthly.groupBy("at").agg(F.sum("n").alias("n"))
    recent = F.col("at") >= first - 12
    # One row: the line, the mean if one month gives no line, and the sum of all weights.
    line = totals.agg(
        F.regr_slope(F.when(recent, F.col("n")), F.col("at") - first).alias("slope"),
        F.regr_intercept(F.when(recent, F.col("n")), F.col("at") - first).alias("level"),
        F.coalesce(F.avg(F.when(recent, F.col("n"))), F.lit(0.0)).alias("mean"),
        weighed.alias("weights"),
    )
    shares = monthly.groupBy("category_id").agg(weighed.alias("weight")).join(F.broadcast(line))
    ahead = F.explode(F.sequence(F.lit(0), F.lit(months - 1))).alias("ahead")
    total = F.greatest(F.coalesce(F.col("level") + F.col("slope") * F.col("ahead"), F.col("mean")), F.lit(0.0))
    return shares.select("*", ahead).withColumn("at", F.col("ahead") + first).select(
        "category_id", *year_and_month("at"), (total * F.col("weight") / F.col("weights")).alias("orders")
    )


# --------------------------------------------------------------------------
# Runners
# --------------------------------------------------------------------------


def run_buyer_retention(spark: SparkSession, root: str) -> DataFrame:
    return buyer_retention(Tables(spark, root).purchases)


def run_seller_stock_outs(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return seller_stock_outs(process_purchases(t.purchase_requests, t.listings, t.members, t.purchases), t.listings)


def run_seller_restock_priority(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return seller_restock_priority(process_purchases(t.purchase_requests, t.listings, t.members, t.purchases), t.listings)


def run_listing_price_elasticity(spark: SparkSession, root: str) -> DataFrame:
    """Over the archived and the recent snapshots together."""
    t = Tables(spark, root)
    archive = spark.read.schema(SCHEMAS["listing_snapshots"]).parquet(table_path(root, "snapshot_archive"))
    return listing_price_elasticity(archive.unionByName(t.listing_snapshots), t.purchases, t.listings)


def run_forecast_category_demand(spark: SparkSession, root: str, start: dt.date = dt.date(2021, 10, 1)) -> DataFrame:
    t = Tables(spark, root)
    return forecast_category_demand(t.purchases, t.listings, start)


# --------------------------------------------------------------------------
# Reference SQL (DuckDB)
# --------------------------------------------------------------------------

BUYER_RETENTION_SQL = """
WITH orders AS (
  SELECT DISTINCT buyer_id, year(created_at) * 12 + month(created_at) - 1 AS m
  FROM purchases WHERE status = 'COMPLETED' AND payment_status = 'PAID'),
firsts AS (SELECT buyer_id, min(m) AS cohort FROM orders GROUP BY 1),
sizes AS (SELECT cohort, count(*) AS cohort_buyers FROM firsts GROUP BY 1)
SELECT cohort // 12 AS cohort_year, cohort % 12 + 1 AS cohort_month, m - cohort AS months_later,
       cohort_buyers, count(*) AS buyers, count(*) / cohort_buyers AS retention
FROM orders JOIN firsts USING (buyer_id) JOIN sizes USING (cohort) GROUP BY cohort, m, cohort_buyers
"""

LISTING_PRICE_ELASTICITY_SQL = """
WITH days AS (
  SELECT DISTINCT ON (item_id, snapshot_date) *
  FROM (SELECT * FROM snapshot_archive UNION ALL BY NAME SELECT * FROM listing_snapshots)
  ORDER BY item_id, snapshot_date, created_at DESC, snapshot_id DESC),
monthly AS (
  SELECT item_id, year(snapshot_date) * 12 + month(snapshot_date) - 1 AS m, avg(price) AS price,
         min(currency) AS low, max(currency) AS high
  FROM days GROUP BY 1, 2),
orders AS (
  SELECT item_id, year(created_at) * 12 + month(created_at) - 1 AS m, count(DISTINCT order_id) AS n
  FROM purchases GROUP BY 1, 2),
compared AS (
  SELECT l.category_id, b.m, b.price / a.price - 1 AS change, coalesce(x.n, 0) AS before, coalesce(y.n, 0) AS now
  FROM monthly a JOIN monthly b ON b.item_id = a.item_id AND b.m = a.m + 1 JOIN listings l ON l.item_id = a.item_id
  LEFT JOIN orders x ON x.item_id = a.item_id AND x.m = a.m LEFT JOIN orders y ON y.item_id = a.item_id AND y.m = b.m
  WHERE a.price > 0 AND a.low = a.high AND b.low = b.high AND a.low = b.low)
SELECT category_id, m // 12 AS year, m % 12 + 1 AS month, count(*) AS listings,
       count(*) FILTER (round(change, 6) <> 0) AS repriced, sum(before)::BIGINT AS orders_before, sum(now)::BIGINT AS orders_now,
       CASE WHEN min(round(change, 6)) <> max(round(change, 6)) AND sum(before) > 0
            THEN round(regr_slope(now - before, change) / avg(before), 6) END AS elasticity
FROM compared GROUP BY category_id, m
"""
