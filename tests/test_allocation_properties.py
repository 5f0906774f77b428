"""Generated cases: the parallel allocation equals a plain sequential replay."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from bazaar.operators import allocation as A

T0 = dt.datetime(2022, 1, 1)

requests = st.lists(
    st.tuples(
        st.integers(1, 3),  # item
        st.one_of(st.none(), st.integers(1, 6)),  # quantity
        st.booleans(),  # self purchase
        st.booleans(),  # rule break
        st.integers(0, 7200),  # seconds after T0
    ),
    min_size=1,
    max_size=40,
)
starts = st.fixed_dictionaries(
    {
        item: st.tuples(st.one_of(st.none(), st.integers(-2, 12)), st.sampled_from(["ACTIVE", None, "PAUSED"]))
        for item in (1, 2, 3)
    }
)


def replay(rows, start):
    state = {item: list(s) for item, s in start.items()}
    out = {}
    for rid, item, qty, selfp, broken, _ in sorted(rows, key=lambda r: (r[5], r[0])):
        stock, status = state[item]
        if status is not None and status != "ACTIVE":
            outcome = A.ITEM_NOT_ACTIVE
        elif selfp:
            outcome = A.SELF_PURCHASE
        elif qty is not None and stock is not None and qty > stock:
            outcome = A.INSUFFICIENT_STOCK
        elif broken or qty is None:
            outcome = A.CONSTRAINT_VIOLATION
        else:
            outcome = A.ACCEPTED
            if stock is not None:
                state[item][0] = stock - qty
                if stock - qty == 0:
                    state[item][1] = "SOLD_OUT"
        out[rid] = (stock, status, outcome)
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=requests, start=starts)
def test_allocation_equals_replay(spark, rows, start):
    data = []
    for rid, (item, qty, selfp, broken, secs) in enumerate(rows, start=1):
        stock, status = start[item]
        data.append((rid, item, qty, stock, status, selfp, broken or qty is None, T0 + dt.timedelta(seconds=secs)))
    schema = (
        "request_id bigint, item_id bigint, quantity int, start_stock int, start_status string, "
        "self_purchase boolean, violation boolean, created_at timestamp_ntz"
    )
    df = spark.createDataFrame(data, schema).repartition(3)
    got = {r.request_id: (r.stock_before, r.status_before, r.outcome) for r in A.allocate(df, ["created_at", "request_id"]).collect()}
    expected = replay([(d[0], d[1], d[2], d[5], d[6], d[7]) for d in data], start)
    assert got == expected


def test_requests_of_one_minute_are_summed_in_many_tasks(spark):
    # Made-up flash sale: 50,000 requests for one listing, within a minute and across an hour's end.
    at = F.timestamp_seconds(F.lit(1_641_000_000 + 3_540) + F.col("id") % 60 + F.lit(30)).cast("timestamp_ntz")
    rows = spark.range(50_000).select(F.lit(7).alias("item_id"), "id", at.alias("created_at"), (F.col("id") % 5).alias("quantity"))
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        got = A.running_total(rows, "item_id", ["created_at", "id"], F.col("quantity"), "used").withColumn("task", F.spark_partition_id())
        earlier = Window.partitionBy("item_id").orderBy("created_at", "id").rowsBetween(Window.unboundedPreceding, -1)
        plain = rows.select("id", F.coalesce(F.sum("quantity").over(earlier), F.lit(0)).alias("expected"))
        checked = got.join(plain, "id").agg(F.count("*").alias("n"), F.count_if(F.col("used") != F.col("expected")).alias("wrong"))
        assert checked.first() == (50_000, 0)
        assert max(r["count"] for r in got.groupBy("task").count().collect()) < 25_000
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
