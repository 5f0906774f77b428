"""Grouped measures over orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.functions.amounts import revenue


def with_period_parts(df: DataFrame, column: str = "created_at") -> DataFrame:
    """Adds integer ``year`` and ``month`` of a timestamp column."""
    return df.withColumns({"year": F.year(column), "month": F.month(column)})


def sales_measures(df: DataFrame, keys: list[str]) -> DataFrame:
    """Order count, units and revenue per group of de-duplicated orders.

    ``total_amount`` sums the non-null final prices as decimal(24,2) and is null when all are null; ``sales_count``
    counts every order, priced or not.  Aggregation is partial per map task
    before the shuffle, so a hot seller is pre-summed where it is read.
    """
    return df.groupBy(*keys).agg(
        F.count("order_id").alias("sales_count"),
        F.sum(F.col("quantity").cast("bigint")).alias("units_sold"),
        revenue().alias("total_amount"),
    )


def order_counts(df: DataFrame, keys: list[str], name: str = "sales_count") -> DataFrame:
    """Number of (de-duplicated) orders per group."""
    return df.groupBy(*keys).agg(F.count("order_id").alias(name))


def above_threshold(df: DataFrame, column: str, threshold: int) -> DataFrame:
    """Groups strictly above a threshold."""
    return df.filter(F.col(column) > F.lit(threshold))


def duplicate_values(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key values held by two or more rows, nulls ignored, with the row count."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.filter(cond).groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
