"""Ranking and top-N per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def revenue_order() -> list[Column]:
    """Revenue descending with null totals first, then units, then seller id."""
    return [
        F.col("total_amount").desc_nulls_first(),
        F.col("units_sold").desc_nulls_last(),
        F.col("seller_id").asc(),
    ]


def rank_within(df: DataFrame, groups: list[str], order: list[Column], name: str = "ranking") -> DataFrame:
    """Gap-free position (1, 2, 3...) within each group under a total order."""
    window = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(name, F.row_number().over(window))


def top_n_per_group(
    df: DataFrame, groups: list[str], order: list[Column], n: int, name: str = "ranking"
) -> DataFrame:
    """The first ``n`` rows of each group; ties never add rows.

    ``row_number() <= n`` is planned with a partial ``WindowGroupLimit`` before
    the shuffle, so each map task forwards at most ``n`` rows per group and a
    group with millions of candidates does not land whole on one task.
    """
    return rank_within(df, groups, order, name).filter(F.col(name) <= n)
