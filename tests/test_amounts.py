"""Revenue totals."""

from __future__ import annotations

from decimal import Decimal

from bazaar.operators.aggregates import sales_measures


def test_an_oversized_order_counts_in_the_total(spark):
    columns = "order_id bigint, seller_id bigint, quantity int, unit_price decimal(12,2), shipping_cost decimal(12,2), taxes decimal(12,2), discount decimal(12,2)"
    zero, most = Decimal("0.00"), Decimal("9999999999.99")
    got = sales_measures(spark.createDataFrame([(1, 1, 1000, most, zero, zero, zero), (2, 1, 1, None, zero, zero, zero)], columns), ["seller_id"])
    assert dict(got.dtypes)["total_amount"] == "decimal(24,2)"
    assert got.first()["total_amount"] == 1000 * most
