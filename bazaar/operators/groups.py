"""Groups of linked rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.sources.storage import stored


def linked_groups(links: DataFrame) -> DataFrame:
    """Connected groups of ``links`` (``a``, ``b``): one row (``node``, ``root``) for each linked node.

    ``root`` is the smallest node of the group.  Every pass gives each node
    the smallest root among its neighbours and then that root's own root, so
    the number of passes grows with the logarithm of the longest chain.  Links
    and roots stay distributed; only whether anything changed reaches the
    driver.
    """
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = stored(both.filter("a <> b").distinct(), "linked_groups")
    roots = both.groupBy("a").agg(F.min("b").alias("near")).select(
        F.col("a").alias("node"), F.least("a", "near").alias("root")
    )
    roots = stored(roots, "linked_groups")
    while True:
        near = both.join(roots, both.b == roots.node).groupBy("a").agg(F.min("root").alias("near"))
        better = roots.join(near, F.col("node") == F.col("a")).select(
            "node", F.col("root").alias("old"), F.least("root", "near").alias("root")
        )
        parents = better.select(F.col("node").alias("parent"), F.col("root").alias("top"))
        passed = better.join(parents, F.col("root") == F.col("parent")).select("node", "old", F.col("top").alias("root"))
        passed = stored(passed, "linked_groups")
        roots = passed.select("node", "root")
        if not passed.filter("root <> old").limit(1).count():
            return roots
