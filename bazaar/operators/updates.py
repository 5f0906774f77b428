"""Updates of stored tables by key, with the stamping and deletion rules that their schemas declare."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.functions.dates import ts_literal
from bazaar.sources.schemas import ROW_ID, SCHEMAS


class DuplicateUpdateError(ValueError):
    """An update set names the same key more than once."""


def require_single(changes: DataFrame, key: str) -> None:
    """Raise :class:`DuplicateUpdateError` if ``changes`` names a key twice."""
    repeated = changes.groupBy(key).count().filter("count > 1").select(key).limit(5).collect()
    if repeated:
        raise DuplicateUpdateError(f"{key} updated more than once: {[row[0] for row in repeated]}")


def keyed_update(rows: DataFrame, table: str, changes: DataFrame, now: dt.datetime | str | None = None) -> DataFrame:
    """``rows`` of ``table`` with the values that ``changes`` has for them.

    ``changes`` holds the table's first column, each value once, and the
    columns to set.  A row with a change takes all its values, nulls included,
    and ``updated_at = now`` even if they equal the old ones; snapshots, which
    have no such column, aren't stamped.  Rows without a change stay as they
    are, and changes without a row do nothing.
    """
    key, known = ROW_ID[table], SCHEMAS[table].fieldNames()
    columns = [c for c in changes.columns if c != key]
    if unknown := set(columns) - (set(known) - {"updated_at"}):
        raise ValueError(f"{table} has no columns to set named {sorted(unknown)}")
    new = changes.select(F.col(key).alias("_key"), F.struct(*columns).alias("_new"))
    joined, matched = rows.join(new, F.col(key) == F.col("_key"), "left"), F.col("_key").isNotNull()
    values = {c: F.when(matched, F.col("_new")[c]).otherwise(F.col(c)) for c in columns}
    if "updated_at" in known:
        values["updated_at"] = F.when(matched, ts_literal(now)).otherwise(F.col("updated_at"))
    return joined.withColumns(values).drop("_key", "_new")


def soft_delete(rows: DataFrame, table: str, ids: DataFrame, now: dt.datetime | str | None = None) -> DataFrame:
    """``rows`` of ``table`` with ``deleted_at = now`` for the live ones among ``ids``; earlier deletions keep their time."""
    if "deleted_at" not in SCHEMAS[table].fieldNames():
        raise ValueError(f"rows of {table} are not soft-deleted")
    live = rows.filter(F.col("deleted_at").isNull()).join(ids, ROW_ID[table], "left_semi")
    return keyed_update(rows, table, live.select(ROW_ID[table], ts_literal(now).alias("deleted_at")).distinct(), now)
