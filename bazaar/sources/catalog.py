"""Creating the marketplace tables under a root folder.

Each table is a Parquet dataset with its declared schema.  Creation is
idempotent: an existing table (and its data) is left alone.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from bazaar.sources.schemas import SCHEMAS
from bazaar.sources.tables import table_path

# Layouts that let period and date reads skip data.
PARTITIONS = {"purchases": [], "listing_snapshots": ["snapshot_date"]}


def _exists(spark: SparkSession, name: str, path: str) -> bool:
    try:
        spark.read.schema(SCHEMAS[name]).parquet(path).schema
        return True
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return False
        raise


def create_tables(spark: SparkSession, root: str, tables: list[str] | None = None) -> list[str]:
    """Create each missing table as an empty typed dataset; return the names created."""
    created = []
    for name in tables or list(SCHEMAS):
        path = table_path(root, name)
        if _exists(spark, name, path):
            continue
        empty = spark.createDataFrame([], SCHEMAS[name])
        writer = empty.write.mode("errorifexists")
        if PARTITIONS.get(name):
            writer = writer.partitionBy(*PARTITIONS[name])
        writer.parquet(path)
        created.append(name)
    return created
