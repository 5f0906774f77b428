"""Where jobs write, and how they publish several outputs together.

Jobs write under the shared folder the cluster names in ``spark.checkpoint.dir``
(falling back to the session's warehouse folder when that is unset), each run
in a fresh directory.  A run is published by writing its manifest last:
readers only trust runs that have one, so a crash mid-write leaves nothing
half-visible and a re-run simply writes a new run directory.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MANIFEST = "_manifest"


def work_root(spark: SparkSession) -> str:
    """Shared folder for job outputs and lineage cuts.

    Uses ``spark.checkpoint.dir`` when the cluster sets it; otherwise the
    warehouse folder, and then also makes that the checkpoint folder so that
    ``DataFrame.checkpoint()`` works.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/bazaar-work"
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base + "/checkpoints")
    return base


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``checkpoint()`` has a reliable folder, without overriding the cluster's."""
    if spark.sparkContext.getCheckpointDir() is None:
        root = work_root(spark)
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(root + "/checkpoints")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique directory for one run of ``job``."""
    stamp = dt.datetime.now().strftime("%Y%m%dT%H%M%S")
    return f"{work_root(spark)}/bazaar/{job}/run-{stamp}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably (to the checkpoint folder) and cut its lineage.

    Used where a result is read twice and must be the same both times, or
    where a long plan should not be recomputed after an executor is lost.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a fresh folder of ``job`` as Parquet and read back.

    For tables that a loop joins again and again, and for wide ones that are
    read several times.  A checkpoint keeps Spark's estimate of the table's
    size, which every join multiplies: after some rounds the number itself is
    too long to compute with.  Files have the size they have.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_cols: list[str],
    sort_cols: list[str] | None = None,
    tie_breaker: str | None = None,
    mode: str = "overwrite",
    looked_up: tuple[str, ...] = (),
) -> None:
    """Write ``df`` partitioned by ``partition_cols``, rows sorted within each file.

    Rows are range-partitioned on the partition columns, then ``sort_cols``,
    then a unique ``tie_breaker``: each task writes a contiguous slice of few
    directories, files come out sorted (so Parquet min/max statistics skip row
    groups), and a directory or sort key holding a large share of the rows is
    split over several tasks instead of landing on one.

    Columns in ``looked_up`` get Bloom filters, with which a search for a few
    of their values passes over nearly all row groups, whatever the sorting.
    """
    keys = partition_cols + (sort_cols or []) + ([tie_breaker] if tie_breaker else [])
    out = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    writer = out.write.mode(mode).partitionBy(*partition_cols)
    if looked_up:
        # Each filter is sized by the distinct values that its row group turns out to have.
        writer = writer.option("parquet.bloom.filter.adaptive.enabled", "true")
    for column in looked_up:
        writer = writer.option(f"parquet.bloom.filter.enabled#{column}", "true")
    writer.parquet(path)


def write_metrics(spark: SparkSession, path: str, metrics: dict[str, int | str]) -> None:
    """Write a one-row table of run metrics next to a job's outputs."""
    schema = T.StructType([T.StructField(k, T.StringType()) for k in metrics])
    spark.createDataFrame([tuple(str(v) for v in metrics.values())], schema).coalesce(1).write.mode(
        "overwrite"
    ).parquet(path)


def publish(spark: SparkSession, run_dir: str, outputs: list[str]) -> None:
    """Mark a run complete by writing its manifest after all outputs exist."""
    write_metrics(spark, f"{run_dir}/{MANIFEST}", {name: f"{run_dir}/{name}" for name in outputs})


def published_runs(spark: SparkSession, root: str) -> list[str]:
    """Names of the run folders under ``root`` whose manifest is complete, ascending."""
    manifests = spark._jvm.org.apache.hadoop.fs.Path(f"{root}/*/{MANIFEST}/_SUCCESS")
    found = manifests.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(manifests)
    return sorted(f.getPath().getParent().getParent().getName() for f in found or [])


def run_together(*jobs) -> None:
    """Run independent Spark jobs (callables that each write their own output) concurrently.

    Spark schedules jobs submitted from several driver threads side by side,
    so their fixed costs overlap; the first failure is raised once all ended.
    """
    with ThreadPoolExecutor(max_workers=min(8, len(jobs)) or 1) as pool:
        futures = [pool.submit(job) for job in jobs]
    for future in futures:
        future.result()
