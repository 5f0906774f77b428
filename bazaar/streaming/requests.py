"""Quarantine malformed purchase requests as they arrive, passing the rest on.

Stateless checks on each request, after streaming de-duplication of
redelivered request ids.  Valid requests go to one sink and malformed ones,
with the names of the failed conditions, to a quarantine sink; both are
written under the micro-batch id, so a replay after a restart overwrites
instead of duplicating.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.sources.schemas import PAYMENT_METHODS
from bazaar.sources.storage import new_run_dir
from bazaar.sources.tables import table_path
from bazaar.streaming.common import read_batches, run_until_caught_up, stream_table, write_batch


def request_problems() -> Column:
    """Names of the failed conditions, each once, ascending (empty when valid)."""
    checks = [
        ("amounts", (F.col("discount") < 0) | (F.col("taxes") < 0) | (F.col("shipping_cost") < 0)),
        ("buyer_id", F.col("buyer_id").isNull()),
        (
            "order_number",
            F.col("order_number").isNull() | (F.length("order_number") > 20),
        ),
        (
            "payment_method",
            F.col("payment_method").isNotNull() & ~F.col("payment_method").isin(*PAYMENT_METHODS),
        ),
        ("quantity", F.col("quantity").isNull() | (F.col("quantity") <= 0)),
    ]
    return F.array_compact(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks]))


def validated(requests: DataFrame) -> DataFrame:
    """Distinct requests with ``valid`` and ``problems``."""
    unique = requests.dropDuplicates(["request_id"])
    checked = unique.withColumn("problems", request_problems())
    return checked.withColumn("valid", F.size("problems") == 0)


def _route(valid_path: str, quarantine_path: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write_batch(batch.filter("valid").drop("valid", "problems"), valid_path, batch_id)
        write_batch(batch.filter(~F.col("valid")).drop("valid"), quarantine_path, batch_id)
        batch.unpersist()

    return handle


def start_request_validation(
    spark: SparkSession, requests_location: str, out_dir: str, max_files_per_trigger: int | None = None
) -> None:
    requests = stream_table(spark, requests_location, "purchase_requests", max_files_per_trigger)
    query = (
        validated(requests)
        .writeStream.foreachBatch(_route(f"{out_dir}/valid", f"{out_dir}/quarantine"))
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(query)


def read_validation(spark: SparkSession, out_dir: str) -> DataFrame:
    valid = read_batches(spark, f"{out_dir}/valid", "request_id bigint, batch_id int").select(
        "request_id", F.lit(True).alias("valid"), F.array().cast("array<string>").alias("problems")
    )
    bad = read_batches(spark, f"{out_dir}/quarantine", "request_id bigint, problems array<string>, batch_id int").select(
        "request_id", F.lit(False).alias("valid"), "problems"
    )
    return valid.unionByName(bad)


def run_stream_validate_requests(spark: SparkSession, root: str) -> DataFrame:
    out_dir = new_run_dir(spark, "stream_validate_requests")
    start_request_validation(spark, table_path(root, "purchase_requests"), out_dir)
    return read_validation(spark, out_dir)


VALIDATED_REQUESTS_SQL = """
SELECT request_id, len(problems) = 0 AS valid, problems FROM (
  SELECT request_id, list_sort(list_filter([
      CASE WHEN discount < 0 OR taxes < 0 OR shipping_cost < 0 THEN 'amounts' END,
      CASE WHEN buyer_id IS NULL THEN 'buyer_id' END,
      CASE WHEN order_number IS NULL OR length(order_number) > 20 THEN 'order_number' END,
      CASE WHEN payment_method IS NOT NULL AND payment_method NOT IN ('CREDIT_CARD', 'DEBIT_CARD', 'TRANSFER')
           THEN 'payment_method' END,
      CASE WHEN quantity IS NULL OR quantity <= 0 THEN 'quantity' END], lambda x: x IS NOT NULL)) AS problems
  FROM (SELECT DISTINCT ON (request_id) * FROM purchase_requests))
"""
