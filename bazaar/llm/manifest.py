"""Merkle manifest of a dataset: digests that prove every record unchanged."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaar.llm.joins import sent_if_small
from bazaar.operators.ids import with_positions
from bazaar.sources.storage import cut_lineage

#: So many consecutive nodes have one parent.
RUN = 8
#: Siblings are looked up in windows of so many nodes, which hold whole runs and keep a large group from one task.
BLOCK = RUN**3


def record_digest(columns: list[Column]) -> Column:
    """SHA-256 over values in order, each as ``-`` if null, else its length in bytes, a colon and its text."""
    texts = [column.cast("string") for column in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def _with_siblings(nodes: DataFrame) -> DataFrame:
    """Adds the digests ``before`` and ``after`` each node within its run of siblings.

    ``nodes`` has ``group``, ``at`` (0-based place in the group), ``size`` (of the group) and ``digest``.
    """
    run = Window.partitionBy("group", F.expr(f"at div {BLOCK}")).orderBy("at")
    slot = F.col("at") % RUN
    length = F.least(F.lit(RUN), F.col("size") - F.col("at") + slot)
    earlier = [F.when(slot >= k, F.lag("digest", k).over(run)) for k in range(RUN - 1, 0, -1)]
    later = [F.when(slot + k < length, F.lead("digest", k).over(run)) for k in range(1, RUN)]
    joined = lambda digests: F.concat(*(F.coalesce(d, F.lit("")) for d in digests))
    return nodes.withColumns({"before": joined(earlier), "after": joined(later)})


def _levels(nodes: DataFrame, largest: int) -> list[DataFrame]:
    """The nodes of every level, with siblings; groups with one node left don't go on."""
    levels = []
    while largest > 1:
        levels.append(cut_lineage(_with_siblings(nodes)))
        # The first child of a run has all its siblings after it.
        firsts = levels[-1].filter((F.col("at") % RUN == 0) & (F.col("size") > 1))
        nodes = firsts.select(
            "group",
            F.expr(f"at div {RUN}").alias("at"),
            F.expr(f"(size + {RUN - 1}) div {RUN}").alias("size"),
            F.sha2(F.concat("digest", "after"), 256).alias("digest"),
        )
        largest = -(-largest // RUN)
    return levels + [cut_lineage(_with_siblings(nodes))]


def _with_paths(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The lowest level with the siblings of every node on its way up, own ones first.

    ``tops`` has the ``subroot`` of each ``group`` and the ``path`` on from there.
    """
    paths = None
    for nodes in reversed(levels):
        ended = nodes.filter("size = 1").join(tops, "group")
        if paths is None:
            paths = ended
            continue
        parents = paths.select("group", F.col("at").alias("parent"), "subroot", F.col("path").alias("above"))
        going = nodes.filter("size > 1").withColumn("parent", F.expr(f"at div {RUN}")).join(parents, ["group", "parent"])
        going = going.withColumn("path", F.concat(F.array(F.struct("before", "after")), "above")).drop("parent", "above")
        paths = going.unionByName(ended)
    return paths


def merkle_manifest(leaves: DataFrame, group: str, order: list[str]) -> DataFrame:
    """The way of every leaf up to the root of a Merkle tree over the whole table.

    ``leaves`` has a ``leaf`` digest for each row.  The rows of one ``group``
    ascend by the columns ``order`` (nulls first), and every 8 consecutive
    nodes have their joint digest as parent until one node is left, the
    group's subroot.  Subroots, ordered by group (null first, by bytes), lead
    up to the root in the same way.  All digests are hexadecimal.

    Adds ``subroot``, ``root`` and ``path``: for each level from the leaf up,
    the digests ``before`` and ``after`` the node among its siblings.
    :func:`folded` computes the root from a leaf and its path.  Rows that are
    equal in ``order`` follow the order of their leaves, so repeated rows give
    the same tree in every run; each has a place of its own.  Columns of
    ``leaves`` are kept whatever their names.

    Siblings are found with windows over blocks of 512 nodes, so a group may
    hold most rows.
    """
    key = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    rows = leaves.select(key.alias("group"), F.struct(*(F.col(c) for c in order)).alias("place"), F.col("leaf").alias("digest"), F.struct("*").alias("row"))
    rows = with_positions(rows, ["group", "place", "digest"]).drop("place")
    groups = rows.groupBy("group").agg(F.min("position").alias("first"), F.count(F.lit(1)).alias("size"))
    groups = cut_lineage(groups)
    nodes = rows.join(sent_if_small(groups), "group").withColumn("at", F.col("position") - F.col("first"))
    levels = _levels(nodes.drop("position", "first"), groups.agg(F.max("size")).first()[0] or 0)

    subroots = reduce(DataFrame.union, (level.filter("size = 1").select("group", "digest") for level in levels))
    count = groups.count()
    subroots = with_positions(subroots.withColumnRenamed("group", "own"), ["own"]).select(
        F.lit("").alias("group"), (F.col("position") - 1).alias("at"), F.lit(count).cast("bigint").alias("size"), "digest", "own"
    )
    upper = _levels(subroots, count)
    top = upper[-1].select("group", F.col("digest").alias("subroot"), F.array().cast("array<struct<before:string,after:string>>").alias("path"))
    root = top.first()
    tops = _with_paths(upper, top).select(F.col("own").alias("group"), F.col("digest").alias("subroot"), "path")
    root = F.lit(root and root["subroot"]).cast("string").alias("root")
    return _with_paths(levels, cut_lineage(tops)).select("row.*", "subroot", root, "path")


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to with the siblings on its path; another leaf gives another root."""
    return F.aggregate(path, leaf, lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]), 256))


def proof_digest(path: Column) -> Column:
    """SHA-256 over all siblings on a path, from the leaf up and from left to right."""
    return F.sha2(F.concat_ws("", F.transform(path, lambda level: F.concat(level["before"], level["after"]))), 256)
