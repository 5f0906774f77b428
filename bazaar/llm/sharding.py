"""Shards of bounded size by extendible hashing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaar.llm.joins import sent_if_small
from bazaar.sources.storage import cut_lineage

#: Bits by which a round refines the shards that are still too large.
STEP = 8
MAX_BYTES = 64_000_000


def _prefix(key: Column | str, depth: Column) -> Column:
    """The highest ``depth`` bits of a 64-bit key (0 bits: 0)."""
    key = F.col(key) if isinstance(key, str) else key
    return F.when(depth == 0, F.lit(0).cast("bigint")).otherwise(F.call_function("shiftrightunsigned", key, (64 - depth).cast("int")))


def shard_directory(sizes: DataFrame, max_bytes: int = MAX_BYTES) -> DataFrame:
    """The shards of rows with a hash ``key`` and ``bytes``: ``depth``, ``prefix``, ``shard_bytes``, ``shard_rows``, ``low``.

    A shard holds the rows whose key begins with its prefix of ``depth`` bits.
    All rows start in one shard; a shard above the limit splits on the next
    bit, the others stay.  Sums over prefixes eight bits deeper than before
    decide eight splits in one pass.  A shard whose rows all have one key can't
    split and stays as it is.  ``low`` is the smallest key of the shard.
    """
    sizes, depth, done = cut_lineage(sizes.select("key", "bytes")), 0, None
    while True:
        deep = min(64, depth + STEP)
        cells = sizes.groupBy(_prefix("key", F.lit(deep)).alias("cell")).agg(
            F.sum("bytes").alias("bytes"), F.count(F.lit(1)).alias("rows"), F.min("key").alias("low"), F.max("key").alias("high")
        )
        level = F.explode(F.sequence(F.lit(depth), F.lit(deep))).alias("depth")
        levels = cells.select("*", level).withColumn(
            "prefix", F.when(F.col("depth") == 0, F.lit(0).cast("bigint")).otherwise(F.call_function("shiftrightunsigned", F.col("cell"), (deep - F.col("depth")).cast("int")))
        )
        sums = levels.groupBy("depth", "prefix").agg(
            F.sum("bytes").alias("shard_bytes"), F.sum("rows").alias("shard_rows"), F.min("low").alias("low"), F.max("high").alias("high")
        )
        sums = cut_lineage(sums.withColumn("fits", (F.col("shard_bytes") <= max_bytes) | (F.col("low") == F.col("high"))))
        # A prefix is a shard if it fits and the one above it doesn't.
        above = sums.filter("not fits").select((F.col("depth") + 1).alias("depth"), F.col("prefix").alias("parent"))
        parent = F.call_function("shiftrightunsigned", F.col("prefix"), F.lit(1))
        split = sums.withColumn("parent", parent).join(above, ["depth", "parent"], "left_semi")
        own = split if depth else split.union(sums.filter("depth = 0").withColumn("parent", F.lit(0).cast("bigint")).select(split.columns))
        own = own.filter("fits").select("depth", "prefix", "shard_bytes", "shard_rows", "low")
        done = own if done is None else done.union(own)
        large = sums.filter((F.col("depth") == deep) & ~F.col("fits")).select(F.col("prefix").alias("cell"))
        if deep == 64 or not large.limit(1).count():
            return cut_lineage(done)
        sizes = cut_lineage(sizes.withColumn("cell", _prefix("key", F.lit(deep))).join(large, "cell", "left_semi").select("key", "bytes"))
        depth = deep


def _key() -> Column:
    return F.xxhash64("doc_id", F.coalesce("text", F.lit("")))


def shard_documents(docs: DataFrame, max_bytes: int = MAX_BYTES) -> DataFrame:
    """``docs`` with the shard of each document: ``shard`` (its bits), ``shard_bytes`` and ``shard_rows``.

    Sizes are UTF-8 bytes of ``text`` (null: 0).  No shard is above
    ``max_bytes``, except one that holds a single larger document.  Rows that
    repeat one id and text share a key; where they exceed a shard, each gets a
    key of its own.  Columns of ``docs`` with one of the three names are replaced.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    rows = docs.select(_key().alias("key"), F.struct("*").alias("doc"))
    directory = shard_directory(docs.select(_key().alias("key"), size.alias("bytes")), max_bytes)
    repeated = directory.filter((F.col("shard_bytes") > max_bytes) & (F.col("shard_rows") > 1)).select(F.col("low").alias("key"))
    if repeated.limit(1).count():
        repeated = sent_if_small(repeated)
        apart = rows.join(repeated, "key", "left_semi").select(F.xxhash64("key", F.monotonically_increasing_id()).alias("key"), "doc")
        rows = rows.join(repeated, "key", "left_anti").union(cut_lineage(apart))
        size = F.coalesce(F.octet_length("doc.text"), F.lit(0)).cast("bigint")
        directory = shard_directory(rows.select("key", size.alias("bytes")), max_bytes)
    least = directory.agg(F.coalesce(F.min("depth"), F.lit(0)).alias("least")).first()["least"]
    above = F.col("depth") - least
    near = F.when(F.col("depth") == 0, F.lit(0).cast("bigint")).otherwise(F.call_function("shiftrightunsigned", F.col("prefix"), above.cast("int")))
    bits = F.when(F.col("depth") == 0, F.lit("")).otherwise(F.lpad(F.bin("prefix"), 64, "0").substr(65 - F.col("depth"), F.col("depth")))
    directory = directory.drop("low").select("*", near.alias("near"), bits.alias("shard"))
    rows = rows.withColumn("near", _prefix("key", F.lit(least)))
    placed = rows.join(sent_if_small(directory), "near").filter(_prefix("key", F.col("depth")) == F.col("prefix"))
    own = ["shard", "shard_bytes", "shard_rows"]
    kept = [F.col("doc").getField(c).alias(c) for c in docs.columns if c.lower() not in own]
    return placed.select(*kept, *own)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Writes each shard to a folder of its own under ``path``, by one task."""
    sharded.repartition("shard").write.partitionBy("shard").parquet(path)
