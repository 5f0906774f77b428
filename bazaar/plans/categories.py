"""Category-tree jobs: derived paths, closure, integrity report, subtree revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.functions.amounts import revenue
from bazaar.operators import categories as C
from bazaar.operators.aggregates import sales_measures, with_period_parts
from bazaar.operators.filters import live_rows
from bazaar.plans.reports import settled_orders
from bazaar.sources.tables import Tables


def category_subtree_sales(
    categories: DataFrame, listings: DataFrame, purchases: DataFrame, year: int = 2020
) -> DataFrame:
    """Monthly settled revenue of each category including all its descendants.

    Orders are summed per (listing, month) first, then per (category, month),
    and only those small partial sums are fanned out to the ancestors through
    the closure; unreachable or unknown categories count nowhere.
    """
    orders = with_period_parts(settled_orders(purchases, year))
    per_item = sales_measures(orders, ["item_id", "month"])
    items = live_rows(listings).select("item_id", "category_id")
    per_category = per_item.join(items, "item_id", "inner").groupBy("category_id", "month").agg(
        F.sum("sales_count").alias("sales_count"),
        F.sum("units_sold").alias("units_sold"),
        revenue(F.col("total_amount")).alias("total_amount"),
    )
    closure = C.category_closure(categories).select(F.col("descendant_id").alias("category_id"), "ancestor_id")
    rolled = per_category.join(closure, "category_id", "inner")
    out = rolled.groupBy(F.col("ancestor_id").alias("category_id"), "month").agg(
        F.sum("sales_count").alias("sales_count"),
        F.sum("units_sold").alias("units_sold"),
        revenue(F.col("total_amount")).alias("total_amount"),
    )
    return out


def run_category_paths(spark: SparkSession, root: str) -> DataFrame:
    return C.category_paths(Tables(spark, root).categories)


def run_category_closure(spark: SparkSession, root: str) -> DataFrame:
    return C.category_closure(Tables(spark, root).categories)


def run_category_cycles(spark: SparkSession, root: str) -> DataFrame:
    return C.category_problems(Tables(spark, root).categories)


def run_category_subtree_sales(spark: SparkSession, root: str, year: int = 2020) -> DataFrame:
    t = Tables(spark, root)
    return category_subtree_sales(t.categories, t.listings, t.purchases, year)


# --------------------------------------------------------------------------
# Reference SQL (DuckDB)
# --------------------------------------------------------------------------

_REACHABLE = """
WITH RECURSIVE walk (category_id, level, path, chain) AS (
  SELECT category_id, 0, name, [category_id] FROM categories WHERE parent_id IS NULL
  UNION ALL
  SELECT c.category_id, w.level + 1, w.path || ' > ' || c.name, list_append(w.chain, c.category_id)
  FROM categories c JOIN walk w ON c.parent_id = w.category_id
)
"""

CATEGORY_PATHS_SQL = f"""
{_REACHABLE}
SELECT c.category_id, w.category_id IS NOT NULL AS reachable, CAST(w.level AS INT) AS level, w.path
FROM categories c LEFT JOIN walk w USING (category_id)
"""

CATEGORY_CLOSURE_SQL = f"""
{_REACHABLE}
SELECT u.ancestor_id, w.category_id AS descendant_id, CAST(w.level - (u.pos - 1) AS INT) AS distance
FROM walk w, LATERAL (SELECT unnest(w.chain) AS ancestor_id, generate_subscripts(w.chain, 1) AS pos) u
"""

# Follows each node's parent chain upward, remembering the visited ids.
CATEGORY_PROBLEMS_SQL = """
WITH RECURSIVE up (start_id, cur, visited, outcome) AS (
  SELECT category_id, parent_id, [category_id], CASE WHEN parent_id IS NULL THEN 'root' END FROM categories
  UNION ALL
  SELECT u.start_id, c.parent_id, list_append(u.visited, u.cur),
         CASE WHEN c.category_id IS NULL THEN 'missing_parent'
              WHEN list_contains(u.visited, u.cur) THEN 'cycle'
              WHEN c.parent_id IS NULL THEN 'root' END
  FROM up u LEFT JOIN categories c ON c.category_id = u.cur
  WHERE u.outcome IS NULL
),
ends AS (SELECT start_id, outcome, len(visited) - 1 AS depth FROM up WHERE outcome IS NOT NULL)
SELECT c.category_id,
       CASE WHEN e.outcome = 'cycle' THEN 'cycle'
            WHEN e.outcome = 'missing_parent' THEN 'missing_parent'
            ELSE 'stale_level' END AS reason
FROM categories c JOIN ends e ON e.start_id = c.category_id
WHERE e.outcome <> 'root' OR c.level IS NULL OR c.level <> e.depth
"""

CATEGORY_SUBTREE_SALES_SQL = f"""
{_REACHABLE},
orders AS (
    SELECT o.*, l.category_id FROM (SELECT DISTINCT ON (order_id) * FROM purchases
        WHERE status = 'COMPLETED' AND payment_status = 'PAID'
          AND created_at >= TIMESTAMP '2020-01-01' AND created_at < TIMESTAMP '2021-01-01') o
    JOIN listings l ON l.item_id = o.item_id AND l.deleted_at IS NULL
),
closure AS (SELECT unnest(chain) AS ancestor_id, category_id AS descendant_id FROM walk)
SELECT cl.ancestor_id AS category_id, CAST(month(o.created_at) AS INT) AS month,
       count(*) AS sales_count, sum(o.quantity) AS units_sold,
       sum(TRY_CAST(CAST(o.quantity AS DECIMAL(10,0)) * o.unit_price + o.shipping_cost + o.taxes - o.discount
                    AS DECIMAL(14,2))) AS total_amount
FROM orders o JOIN closure cl ON cl.descendant_id = o.category_id
GROUP BY ALL
"""
