"""Approximate analytics for large histories, and order cancellation risk.

* Distinct buyers per seller and month with HyperLogLog sketches
  (``hll_sketch_agg``): mergeable, so monthly sketches can be stored and
  re-combined, and repeated order rows need no de-duplication shuffle.
* Price quantiles per category with ``percentile_approx`` (bounded rank error).
* Sellers holding a large share of a month's settled orders, by a grouped count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.operators.aggregates import order_counts, with_period_parts
from bazaar.operators.filters import distinct_orders, live_rows, settled
from bazaar.sources.tables import Tables

# --------------------------------------------------------------------------
# Distinct buyers
# --------------------------------------------------------------------------


def approx_distinct_buyers(purchases: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct non-null buyers per (year, month, seller) of settled orders."""
    orders = settled(purchases).select("seller_id", "buyer_id", "created_at")
    grouped = orders.groupBy(F.year("created_at").alias("year"), F.month("created_at").alias("month"), "seller_id")
    return grouped.agg(F.hll_sketch_estimate(F.hll_sketch_agg("buyer_id", lg_config_k)).alias("buyers"))


# --------------------------------------------------------------------------
# Price quantiles
# --------------------------------------------------------------------------


def approx_price_quantiles(listings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact count and approximate median and 90th percentile of live listing prices per category."""
    priced = live_rows(listings).filter(F.col("price").isNotNull())
    agg = priced.groupBy("category_id").agg(
        F.count("price").alias("n"),
        F.percentile_approx("price", [0.5, 0.9], accuracy).alias("q"),
    )
    return agg.select(
        "category_id",
        "n",
        F.col("q")[0].cast("decimal(12,2)").alias("p50"),
        F.col("q")[1].cast("decimal(12,2)").alias("p90"),
    )


# --------------------------------------------------------------------------
# Heavy sellers
# --------------------------------------------------------------------------


def approx_top_sellers(purchases: DataFrame, share: float = 0.05) -> DataFrame:
    """Sellers with at least ``share`` of a month's settled orders.

    Orders are counted exactly: once repeated rows are dropped by their id, a
    grouped count costs less than any sketch of the same rows.
    """
    orders = with_period_parts(distinct_orders(settled(purchases).select("order_id", "seller_id", "created_at")))
    counts = order_counts(orders, ["year", "month", "seller_id"], "est_count")
    totals = counts.groupBy("year", "month").agg(F.sum("est_count").alias("total"))
    heavy = counts.join(totals, ["year", "month"]).filter(F.col("seller_id").isNotNull() & (F.col("est_count") >= share * F.col("total")))
    return heavy.select("year", "month", "seller_id", "est_count")


def run_approx_distinct_buyers(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_buyers(Tables(spark, root).purchases)


def run_approx_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx_price_quantiles(Tables(spark, root).listings)


def run_approx_top_sellers(spark: SparkSession, root: str) -> DataFrame:
    return approx_top_sellers(Tables(spark, root).purchases)
