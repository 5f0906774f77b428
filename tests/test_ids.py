"""Distributed positions equal a plain window numbering, whatever the partitioning."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from bazaar.operators.ids import positions_within, with_positions


@pytest.mark.parametrize("parts", [1, 5, 23])
def test_grouped_positions_match_row_number(spark, parts):
    rng = random.Random(parts)
    rows = [
        (1 if rng.random() < 0.6 else rng.randint(2, 9), rng.choice([None, 1.0, 2.5, 7.0, rng.random()]), i)
        for i in range(3000)
    ]
    df = spark.createDataFrame(rows, "g int, v double, id bigint").repartition(parts)
    order = [F.col("v").desc_nulls_first(), F.col("id").asc()]
    expected = df.withColumn("p", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    got = positions_within(df, ["g"], order, "p")
    assert sorted(tuple(r) for r in got.select("id", "p").collect()) == sorted(
        tuple(r) for r in expected.select("id", "p").collect()
    )


def test_global_positions_are_dense(spark):
    df = spark.range(0, 5000).withColumn("k", (F.col("id") * 7919) % 5003).repartition(9)
    got = with_positions(df, ["k", "id"], "p").orderBy("k", "id").select("p").collect()
    assert [r.p for r in got] == list(range(1, 5001))
