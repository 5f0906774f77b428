"""Row filters over the marketplace tables.

All predicates are plain column expressions, so Catalyst pushes them into the
Parquet scan and keeps them inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.functions.dates import in_period, same_month_day


def live_rows(df: DataFrame) -> DataFrame:
    """Rows that are not soft-deleted (``deleted_at`` is null)."""
    return df.filter(F.col("deleted_at").isNull())


def status_filter(df: DataFrame, **equals: str) -> DataFrame:
    """ANDed exact equality; case and spaces matter and null never matches."""
    cond = F.lit(True)
    for column, value in equals.items():
        cond = cond & (F.col(column) == F.lit(value))
    return df.filter(cond)


def settled(df: DataFrame) -> DataFrame:
    """Orders that are both completed and paid, by exact status values."""
    return status_filter(df, status="COMPLETED", payment_status="PAID")


# Partition columns of an order history stored by creation year and month.
PERIOD_PARTITIONS = ("year", "month")


def period_filter(df: DataFrame, column: str, year: int, month: int | None = None) -> DataFrame:
    """Rows whose ``column`` lies in the calendar month (or year), half-open.

    When the table is stored partitioned by the creation ``year`` and
    ``month`` (the layout :mod:`bazaar.plans.orders` writes), the same period
    is also stated on those columns so that only its partitions are read.
    """
    cond = in_period(column, year, month)
    if column == "created_at" and set(PERIOD_PARTITIONS) <= set(df.columns):
        cond = cond & (F.col("year") == F.lit(year))
        if month is not None:
            cond = cond & (F.col("month") == F.lit(month))
    return df.filter(cond)


def anniversary_filter(df: DataFrame, column: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Rows whose date has the month and day of ``as_of``, in any year."""
    return df.filter(same_month_day(column, as_of))


def distinct_orders(df: DataFrame, key: str = "order_id") -> DataFrame:
    """One row per order id.  Rows sharing an id are copies, so any one stands.

    Planned as a hash aggregate on the id: a partial de-duplication inside
    each map task, then one shuffle on the id, which spreads evenly however
    skewed sellers or items are.
    """
    return df.dropDuplicates([key])
