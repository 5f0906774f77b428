"""Plan shapes that matter at scale: pruning, partial limits, no single-task stages."""

from __future__ import annotations

from conftest import data_root

from bazaar.plans import purchases as P
from bazaar.plans import reports as R
from bazaar.plans.prediction import order_features
from bazaar.sources.tables import Tables


def _plan(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "2000")
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_leaderboard_limits_each_month_before_the_shuffle(spark):
    plan = _plan(R.run_monthly_top_sellers(spark, data_root("sf0.01")))
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert "EqualTo(status,COMPLETED)" in plan and "EqualTo(payment_status,PAID)" in plan
    assert "GreaterThanOrEqual(created_at,2020-01-01T00:00)" in plan


def test_seller_ranking_never_runs_in_one_task(spark):
    plan = _plan(R.run_rank_sellers(spark, data_root("sf0.01")))
    assert "SinglePartition" not in plan


def test_stock_allocation_never_runs_in_one_task(spark):
    t = Tables(spark, data_root("sf0.01"))
    plan = _plan(P.allocate_stock(t.purchase_requests, t.listings))
    assert "SinglePartition" not in plan


def test_scans_read_only_needed_columns(spark):
    plan = _plan(R.run_monthly_seller_sales(spark, data_root("sf0.01")))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "order_number" not in scan and "buyer_id" not in scan and "updated_by" not in scan


def test_training_reads_stored_features(spark):
    plan = _plan(order_features(Tables(spark, data_root("sf0.01")).purchases))
    assert "FileScan" in plan and "Exchange" not in plan and "Join" not in plan
