"""Order-history scans, filters, amounts, joins and layouts against reference SQL."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from conftest import data_root
from helpers import assert_same_rows, duck
from pyspark.sql import types as T

from bazaar.functions.dates import in_period
from bazaar.plans import orders as O
from bazaar.sources.schemas import SCHEMAS

CASES = [
    (O.table_scan, O.ALL_PURCHASE_ROWS_SQL),
    (O.run_live_rows, O.LIVE_LISTINGS_SQL),
    (O.run_status_filter, O.COMPLETED_AND_PAID_SQL),
    (O.run_anniversary_filter, O.BIRTHDAYS_TODAY_SQL),
    (O.run_period_filter, O.ORDERS_JANUARY_2020_SQL),
    (O.run_order_amounts, O.ORDER_AMOUNTS_SQL),
    (O.run_seller_orders_join, O.SELLER_ORDERS_SQL),
    (O.run_category_sales_join, O.CATEGORY_SALES_SQL),
    (O.run_settled_sales_extract, O.SETTLED_SALES_EXTRACT_SQL),
    (O.run_partitioned_layout, O.PARTITIONED_LAYOUT_SQL),
    (O.run_dedupe_purchases, O.CLEAN_PURCHASES_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, run, sql, scale):
    root = data_root(scale)
    assert_same_rows(run(spark, root), duck(root).execute(sql).fetchall())


def _orders(spark, rows):
    schema = SCHEMAS["purchases"]
    full = []
    for r in rows:
        base = dict.fromkeys(schema.fieldNames())
        base.update(r)
        full.append(tuple(base[c] for c in schema.fieldNames()))
    return spark.createDataFrame(full, schema)


def test_month_bounds_are_half_open(spark):
    df = _orders(
        spark,
        [
            {"order_id": 1, "created_at": dt.datetime(2020, 1, 31, 23, 59, 59, 999999)},
            {"order_id": 2, "created_at": dt.datetime(2020, 2, 1)},
            {"order_id": 3, "created_at": dt.datetime(2020, 1, 1)},
            {"order_id": 4, "created_at": dt.datetime(2019, 12, 31, 23, 59, 59, 999999)},
        ],
    )
    got = sorted(r.order_id for r in O.orders_in_period(df, 2020, 1).collect())
    assert got == [1, 3]


def test_period_filter_reaches_the_scan(spark):
    df = spark.read.schema(SCHEMAS["purchases"]).parquet(data_root("sf0.01") + "/purchases.parquet")
    plan = df.filter(in_period("created_at", 2020, 1))._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(created_at), GreaterThanOrEqual(created_at" in plan


def test_amounts_keep_negative_and_flag_overflow(spark):
    df = _orders(
        spark,
        [
            {
                "order_id": 1,
                "quantity": 3,
                "unit_price": Decimal("10.50"),
                "shipping_cost": Decimal("2.00"),
                "taxes": Decimal("1.25"),
                "discount": Decimal("40.00"),
            },
            {
                "order_id": 2,
                "quantity": 2_000_000,
                "unit_price": Decimal("9999999999.99"),
                "shipping_cost": Decimal("0"),
                "taxes": Decimal("0"),
                "discount": Decimal("0"),
            },
            {"order_id": 3, "quantity": 1, "unit_price": Decimal("5.00"), "taxes": Decimal("1")},
        ],
    )
    got = {r.order_id: r for r in O.order_amounts(df).collect()}
    assert got[1].total_amount == Decimal("31.50") and got[1].final_price == Decimal("-5.25")
    assert got[1].overflow is False
    assert got[2].total_amount is None and got[2].overflow is True
    assert got[3].total_amount == Decimal("5.00") and got[3].final_price is None


def test_layout_prunes_partitions(spark):
    path = O.new_run_dir(spark, "layout-test")
    O.write_partitioned_layout(spark.read.schema(SCHEMAS["purchases"]).parquet(data_root("sf0.01") + "/purchases.parquet"), path)
    df = spark.read.parquet(path).filter("year = 2020 AND month = 1")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan
    assert df.schema["year"].dataType == T.IntegerType()


def test_create_tables_is_idempotent(spark):
    import tempfile

    from bazaar.sources.catalog import create_tables
    from bazaar.sources.tables import read_table

    root = tempfile.mkdtemp(prefix="catalog-")
    assert set(create_tables(spark, root)) == set(SCHEMAS)
    read_table(spark, root, "purchases").limit(1).write.mode("append").parquet(root + "/purchases.parquet")
    assert create_tables(spark, root) == []
    assert read_table(spark, root, "listing_snapshots").schema == SCHEMAS["listing_snapshots"]


def test_reports_prune_a_partitioned_history(spark):
    import tempfile

    from bazaar.plans import reports as R
    from bazaar.sources.tables import read_table

    root = tempfile.mkdtemp(prefix="layout-")
    source = read_table(spark, data_root("sf0.01"), "purchases")
    O.write_partitioned_layout(source, root + "/purchases.parquet")
    stored = read_table(spark, root, "purchases")
    counts = R.completed_sales_count(stored, 2020, 1)
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert "(year#" in plan and "= 2020)" in plan and "(month#" in plan
    assert sorted(map(tuple, counts.collect())) == sorted(map(tuple, R.completed_sales_count(source, 2020, 1).collect()))
