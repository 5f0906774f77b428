"""Repeatable 64-bit ids and global positions without a single-task window.

A global ``row_number()`` (a window with no partition) moves every row to one
task.  Instead rows are range-partitioned and sorted on a total order, each
partition's row count is taken, and positions are the partition's offset
(sum of the counts of earlier partitions) plus the row's place inside it.
Range partitions are contiguous in the order, so the result is the exact
global position whatever the number of partitions or their bounds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaar.sources.storage import cut_lineage


def with_positions(df: DataFrame, order: list[str | Column], name: str = "position") -> DataFrame:
    """Adds the 1-based position of each row under ``order`` (must be a total order)."""
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    ranged = ranged.withColumns({"_part": F.spark_partition_id(), "_seq": F.monotonically_increasing_id()})
    # Both uses below must see the same partitions: materialise them once.
    ranged = cut_lineage(ranged)
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_seq").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: a bounded table, computed in one task and broadcast.
    offsets = counts.select("_part", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    out = ranged.join(F.broadcast(offsets), "_part")
    position = F.col("_offset") + (F.col("_seq") - F.col("_first")) + F.lit(1)
    return out.withColumn(name, position.cast("bigint")).drop("_part", "_seq", "_first", "_offset")


def positions_within(df: DataFrame, groups: list[str], order: list[Column], name: str = "position") -> DataFrame:
    """Adds the 1-based position of each row within its group under ``order`` (a total order).

    Like :func:`with_positions`, per group: a group holding most rows is split
    over several range partitions, and its rows are numbered from the counts
    of its earlier partitions (one row per group and partition), so no group
    is ever sorted in one task.
    """
    keys = [F.col(g).asc_nulls_first() for g in groups] + list(order)
    ranged = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    ranged = cut_lineage(ranged.withColumns({"_part": F.spark_partition_id(), "_seq": F.monotonically_increasing_id()}))
    counts = ranged.groupBy(*groups, "_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_seq").alias("_first"))
    before = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*groups, "_part", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    out = ranged.join(offsets, [*groups, "_part"])
    position = F.col("_offset") + (F.col("_seq") - F.col("_first")) + F.lit(1)
    return out.withColumn(name, position.cast("int")).drop("_part", "_seq", "_first", "_offset")


def assign_ids(new_rows: DataFrame, existing_ids: DataFrame, order: list[str | Column], id_col: str) -> DataFrame:
    """Gives ``new_rows`` ids ``M + position`` where ``M`` is the largest existing id (0 if none)."""
    top = existing_ids.agg(F.coalesce(F.max(id_col), F.lit(0)).alias("_max")).first()["_max"]
    placed = with_positions(new_rows, order, "_position")
    return placed.withColumn(id_col, (F.lit(int(top)) + F.col("_position")).cast("bigint")).drop("_position")
