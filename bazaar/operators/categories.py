"""The category tree: derived depth and path, closure, and unreachable nodes.

The tree is an adjacency list (``parent_id``; null marks a root).  Stored
``level`` and ``path`` are not trusted.  Every category climbs towards its
root at once, and each pass doubles how far it has come: it takes over what
the category it has reached knows of its own ancestors.  A tree of depth 1,000
takes ten passes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.sources.storage import cut_lineage

PATH_SEPARATOR = " > "

#: How a climb ends: at a root, at a parent that is no category, or where it has been before.
ROOT, MISSING, CYCLE = "root", "missing", "cycle"


def _climb(climbs: DataFrame) -> DataFrame:
    """One pass: each category that is still on its way takes over the way of the one it has reached."""
    above = climbs.select(*(F.col(c).alias(f"above_{c}") for c in climbs.columns))
    joined = climbs.join(above, (F.col("next") == F.col("above_category_id")) & F.col("end").isNull(), "left")
    going, lost = F.col("end").isNull(), F.col("above_end").isin(MISSING, CYCLE)
    chain, path = F.concat("above_chain", "chain"), F.concat("above_path", F.lit(PATH_SEPARATOR), "path")
    end = (
        F.when(~going, F.col("end"))
        .when(F.col("above_category_id").isNull(), MISSING)
        .when(F.array_contains(chain, F.col("above_next")), CYCLE)
        .otherwise(F.col("above_end"))
    )
    moves = going & F.col("above_category_id").isNotNull() & ~F.coalesce(lost, F.lit(False))
    return joined.select(
        "category_id",
        F.when(moves, F.col("above_next")).otherwise(F.col("next")).alias("next"),
        F.when(moves, chain).otherwise(F.col("chain")).alias("chain"),
        F.when(moves, path).otherwise(F.col("path")).alias("path"),
        end.alias("end"),
    )


def climbs_to_roots(categories: DataFrame) -> DataFrame:
    """(category_id, next, chain, path, end) for every category, with ``end`` as above.

    ``chain`` lists the ids and ``path`` the names from the highest category reached down to this one.
    """
    climbs = categories.select(
        "category_id",
        F.col("parent_id").alias("next"),
        F.array("category_id").alias("chain"),
        F.col("name").alias("path"),
        F.when(F.col("parent_id").isNull(), ROOT).alias("end"),
    )
    while True:
        # Two passes suit trees of four levels, so most need one job.
        climbs = cut_lineage(_climb(_climb(climbs)))
        if not climbs.filter(F.col("end").isNull()).limit(1).count():
            return climbs


def reachable_categories(climbs: DataFrame) -> DataFrame:
    """(category_id, level, path, chain) of the categories that a root reaches."""
    level = (F.size("chain") - 1).alias("level")
    return climbs.filter(F.col("end") == ROOT).select("category_id", level, "path", "chain")


def category_paths(categories: DataFrame) -> DataFrame:
    """(category_id, reachable, level, path) for every category; unreachable ones get nulls."""
    reachable = F.col("end") == ROOT
    level, path = F.when(reachable, F.size("chain") - 1), F.when(reachable, F.col("path"))
    climbs = climbs_to_roots(categories)
    return climbs.select("category_id", reachable.alias("reachable"), level.alias("level"), path.alias("path"))


def category_closure(categories: DataFrame) -> DataFrame:
    """(ancestor_id, descendant_id, distance) over reachable categories, self pairs included."""
    reached = reachable_categories(climbs_to_roots(categories))
    pairs = reached.select(F.col("category_id").alias("descendant_id"), "level", F.posexplode("chain").alias("pos", "ancestor_id"))
    return pairs.select("ancestor_id", "descendant_id", (F.col("level") - F.col("pos")).cast("int").alias("distance"))


def category_problems(categories: DataFrame) -> DataFrame:
    """(category_id, reason) for categories no root reaches or with a stale stored level.

    ``missing_parent``: the parent chain hits an id that is no category.
    ``cycle``: the chain comes back to a node already on it (self-parents
    included).  ``stale_level``: reachable, but the stored level is null or
    differs from the derived depth.
    """
    climbs = climbs_to_roots(categories).select("category_id", "end", (F.size("chain") - 1).alias("derived"))
    tagged = categories.select("category_id", "level").join(climbs, "category_id")
    reason = (
        F.when(F.col("end") == MISSING, "missing_parent")
        .when(F.col("end") == CYCLE, "cycle")
        .when(F.col("level").isNull() | (F.col("level") != F.col("derived")), "stale_level")
    )
    return tagged.select("category_id", reason.alias("reason")).filter(F.col("reason").isNotNull())
