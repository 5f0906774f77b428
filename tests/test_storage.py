"""Helpers for writing side by side."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from bazaar.plans import orders
from bazaar.sources.storage import run_together


def test_run_together_runs_every_job_and_raises_the_first_failure():
    done = []

    def ok(i):
        return lambda: done.append(i)

    def broken():
        raise ValueError("boom")

    run_together(ok(1), ok(2), ok(3))
    assert sorted(done) == [1, 2, 3]
    with pytest.raises(ValueError, match="boom"):
        run_together(ok(4), broken, ok(5))
    assert 4 in done and 5 in done


def test_a_lookup_by_order_number_reads_few_rows(spark, tmp_path):
    # Made-up orders: a year of numbers that don't rise with time.
    start = F.lit(dt.datetime(2021, 1, 1)).cast("timestamp_ntz")
    rows = spark.range(12_000).select(
        F.col("id").alias("order_id"),
        F.substring(F.sha2(F.col("id").cast("string"), 256), 1, 20).alias("order_number"),
        (F.col("id") % 7).alias("buyer_id"),
        (F.col("id") % 50).alias("seller_id"),
        F.lit("COMPLETED").alias("status"),
        (start + F.make_dt_interval(F.lit(0), (F.col("id") % 8760).cast("int"))).alias("created_at"),
    )
    orders.write_partitioned_layout(rows, f"{tmp_path}/history")
    numbers = [r.order_number for r in rows.filter("order_id % 4000 = 1").collect()]
    found = orders.orders_by_number(spark.read.parquet(f"{tmp_path}/history"), numbers)
    assert sorted(r.order_id for r in found.collect()) == [1, 4001, 8001]
    scan = found._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 6_000
    many = [*numbers, *(f"unknown-{k}" for k in range(25))]
    assert orders.orders_by_number(spark.read.parquet(f"{tmp_path}/history"), many).count() == 3
    assert orders.orders_by_number(rows, []).count() == 0
