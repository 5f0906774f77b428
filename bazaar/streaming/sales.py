"""Monthly seller sales kept current while order rows arrive as a stream.

Settled orders are de-duplicated by ``order_id`` with streaming state (a
repeated order counts once even across micro-batches), then aggregated per
(year, month, seller) in the state store.  No watermark: an order arriving
late for an old month still counts there, nothing is dropped for lateness.
Each micro-batch upserts the groups it changed into a result table divided by
month, and switches those months to new files together: a stream that is
stopped meanwhile finds all months as they were.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaar.functions.amounts import revenue
from bazaar.operators.filters import settled
from bazaar.sources.storage import cut_lineage, new_run_dir
from bazaar.sources.tables import table_path
from bazaar.sources.versions import SwitchedTable
from bazaar.streaming.common import run_until_caught_up, stream_table

KEYS = ["year", "month", "seller_id"]
STORED = (
    T.StructType()
    .add("year", T.IntegerType())
    .add("month", T.IntegerType())
    .add("seller_id", T.LongType())
    .add("sales_count", T.LongType())
    .add("units_sold", T.LongType())
    .add("total_amount", T.DecimalType(24, 2))
    .add("period", T.StringType())
)


def stored_sales(spark: SparkSession, out_dir: str) -> SwitchedTable:
    return SwitchedTable(spark, f"{out_dir}/monthly_seller_sales", STORED, "period")


def sales_stream(orders: DataFrame) -> DataFrame:
    """Running measures per (year, month, seller) over a stream of order rows."""
    settled_rows = settled(orders).select(
        "order_id", "seller_id", "quantity", "unit_price", "discount", "taxes", "shipping_cost", "created_at"
    )
    unique = settled_rows.dropDuplicates(["order_id"])
    return unique.groupBy(F.year("created_at").alias("year"), F.month("created_at").alias("month"), "seller_id").agg(
        F.count("order_id").alias("sales_count"),
        F.sum(F.col("quantity").cast("bigint")).alias("units_sold"),
        revenue().alias("total_amount"),
    )


def _upsert(table: SwitchedTable):
    def handle(batch: DataFrame, batch_id: int) -> None:
        changed = batch.withColumn("period", F.format_string("%d-%d", "year", "month")).persist()
        periods = [row["period"] for row in changed.select("period").distinct().collect()]
        kept = table.read(periods).join(changed.select(*KEYS), KEYS, "left_anti")
        table.replace(cut_lineage(kept.unionByName(changed)), periods, ["seller_id"])
        changed.unpersist()

    return handle


def start_sales_stream(
    spark: SparkSession, orders_location: str, out_dir: str, max_files_per_trigger: int | None = None
) -> None:
    orders = stream_table(spark, orders_location, "purchases", max_files_per_trigger)
    query = (
        sales_stream(orders)
        .writeStream.foreachBatch(_upsert(stored_sales(spark, out_dir)))
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .outputMode("update")
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(query)


def run_stream_monthly_seller_sales(spark: SparkSession, root: str) -> DataFrame:
    out_dir = new_run_dir(spark, "stream_monthly_seller_sales")
    start_sales_stream(spark, table_path(root, "purchases"), out_dir)
    table = stored_sales(spark, out_dir).read()
    return table.select("year", "month", "seller_id", "sales_count", "units_sold", "total_amount")
