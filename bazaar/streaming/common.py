"""Shared plumbing for the streaming jobs: sources, checkpoints and idempotent sinks.

Every job reads its feed with an explicit schema, keeps its progress and
state under a checkpoint folder (so a restart resumes where it stopped), and
writes each micro-batch under its batch id with overwrite semantics: a batch
replayed after a failure rewrites the same folder instead of adding rows
twice.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from bazaar.sources.schemas import SCHEMAS
from bazaar.sources.versions import matching_paths

#: Micro-batches after which their state is merged into one table.
MERGE_EVERY = 20


def _reader(spark: SparkSession, table: str, max_files_per_trigger: int | None) -> DataStreamReader:
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader


def stream_table(
    spark: SparkSession, location: str, table: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A stream over the Parquet files of ``table``.

    ``location`` is a landing folder of files, or a single Parquet file (then
    its folder is watched, filtered to that file name).  Files are taken in
    arrival order; ``max_files_per_trigger`` bounds a micro-batch.
    """
    reader = _reader(spark, table, max_files_per_trigger)
    local = "://" not in location and not location.startswith("file:")
    if local and os.path.isfile(location):
        folder, name = os.path.split(location)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(location)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows under its batch id; a replay overwrites them."""
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All micro-batches written by :func:`write_batch` (empty if none yet)."""
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as err:  # no batch written yet
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def _number(path: str) -> int:
    """The number in ``.../batch_id=12`` or ``.../until=12``."""
    return int(path.rsplit("=", 1)[1])


def rows_before(
    spark: SparkSession,
    path: str,
    schema: str,
    batch_id: int,
    merge: Callable[[DataFrame], DataFrame],
    every: int = MERGE_EVERY,
) -> DataFrame:
    """What the micro-batches before ``batch_id`` wrote with :func:`write_batch`, as far as ``merge`` keeps it.

    Once ``every`` of them have gathered, ``merge`` reduces their rows and the
    last merged table to a new one beside ``path``; later micro-batches read
    that and the few written since, however long the stream has run.  A merged
    table holds only micro-batches before the one that made it, so a replay
    reads the same rows.
    """
    complete = matching_paths(spark, f"{path}_merged/until=*/_SUCCESS")
    merged = [folder for folder in (p.removesuffix("/_SUCCESS") for p in complete) if _number(folder) <= batch_id]
    newest = max(merged, key=_number, default=None)
    first = _number(newest) if newest else 0
    since = [p for p in matching_paths(spark, f"{path}/batch_id=*") if first <= _number(p) < batch_id]
    rows = spark.createDataFrame([], schema)
    if since:
        rows = spark.read.schema(schema).option("basePath", since[0].rsplit("/", 1)[0]).parquet(*since)
    if newest:
        rows = rows.unionByName(spark.read.schema(schema).parquet(newest))
    if len(since) < every:
        return rows
    target = f"{path}_merged/until={batch_id}"
    merge(rows).write.mode("overwrite").parquet(target)
    return spark.read.schema(schema).parquet(target)


def run_until_caught_up(query) -> None:
    """Block until an ``availableNow`` query has processed everything, then raise its error if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
