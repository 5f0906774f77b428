"""Accounts that probably belong to the same people, and how much they sell to each other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.operators.groups import linked_groups
from bazaar.sources.tables import Tables


def _digits(column: str) -> Column:
    return F.regexp_replace(column, "[^0-9]", "")


def identifiers(members: DataFrame, phones: DataFrame) -> DataFrame:
    """(kind, value, customer_id): what tells people apart, in one spelling; unusable values are left out."""
    email = F.lower(F.regexp_replace("email", r"^\s+|\s+$", ""))
    of_members = members.select(
        "customer_id", F.inline(F.array(F.struct(F.lit("dni").alias("kind"), _digits("dni").alias("value")),
                                        F.struct(F.lit("email").alias("kind"), email.alias("value"))))
    )
    of_phones = phones.join(members.select("customer_id"), "customer_id", "left_semi").select(
        "customer_id", F.lit("phone").alias("kind"), _digits("phone_number").alias("value")
    )
    length = F.length("value")
    usable = (
        F.when(F.col("kind") == "dni", length.between(7, 8))
        .when(F.col("kind") == "phone", length.between(8, 15))
        .otherwise(length > 0)
    )
    return of_members.unionByName(of_phones).filter(usable).select("kind", "value", "customer_id")


def linked_accounts(members: DataFrame, phones: DataFrame, purchases: DataFrame) -> DataFrame:
    """Members linked by a shared national id, email or phone, directly or through others, with their sales.

    One row for each member of a group of two or more; ``group_id`` is the
    smallest id in the group.  ``sales`` are the member's orders as a seller,
    ``sales_inside`` those bought by the same group.  Each holder of an
    identifier is linked to its smallest holder only, so one that many share
    (a shop's phone, say) costs no more than its number of holders.
    """
    held = identifiers(members, phones)
    first = held.groupBy("kind", "value").agg(F.min("customer_id").alias("b"), F.max("customer_id").alias("last"))
    shared = first.filter("b <> last").drop("last")
    groups = linked_groups(held.join(shared, ["kind", "value"]).select(F.col("customer_id").alias("a"), "b"))
    groups = groups.select(F.col("node").alias("customer_id"), F.col("root").alias("group_id"))
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))

    sellers = groups.select(F.col("customer_id").alias("seller_id"), F.col("group_id").alias("selling"))
    buyers = groups.select(F.col("customer_id").alias("buyer_id"), F.col("group_id").alias("buying"))
    # Exports repeat rows; an order counts once.
    orders = purchases.select("order_id", "seller_id", "buyer_id").join(sellers, "seller_id").distinct()
    traded = orders.groupBy("seller_id", "selling", "buyer_id").agg(F.count(F.lit(1)).alias("n"))
    inside = F.when(F.col("buying") == F.col("selling"), F.col("n")).otherwise(0)
    sales = traded.join(buyers, "buyer_id", "left").groupBy(F.col("seller_id").alias("customer_id")).agg(
        F.sum("n").alias("sales"), F.sum(inside).alias("sales_inside")
    )
    out = groups.join(sizes, "group_id").join(sales, "customer_id", "left").fillna(0, ["sales", "sales_inside"])
    return out.select("customer_id", "group_id", "group_size", "sales", "sales_inside")


def run_linked_accounts(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return linked_accounts(t.members, t.phones, t.purchases)


# --------------------------------------------------------------------------
# Reference SQL (DuckDB)
# --------------------------------------------------------------------------

LINKED_ACCOUNTS_SQL = r"""
WITH RECURSIVE held AS (
  SELECT 'dni' AS kind, regexp_replace(dni, '[^0-9]', '', 'g') AS value, customer_id FROM members
  WHERE length(regexp_replace(dni, '[^0-9]', '', 'g')) BETWEEN 7 AND 8
  UNION ALL
  SELECT 'email', lower(regexp_replace(email, '^\s+|\s+$', '', 'g')), customer_id FROM members
  WHERE regexp_replace(email, '^\s+|\s+$', '', 'g') <> ''
  UNION ALL
  SELECT 'phone', regexp_replace(phone_number, '[^0-9]', '', 'g'), customer_id FROM phones
  WHERE length(regexp_replace(phone_number, '[^0-9]', '', 'g')) BETWEEN 8 AND 15
    AND customer_id IN (SELECT customer_id FROM members)),
links AS (SELECT DISTINCT x.customer_id AS a, y.customer_id AS b FROM held x JOIN held y USING (kind, value)),
reached AS (SELECT a, b FROM links UNION SELECT r.a, l.b FROM reached r JOIN links l ON r.b = l.a),
groups AS (SELECT a AS customer_id, min(b) AS group_id, count(*) AS group_size FROM reached GROUP BY a HAVING count(*) > 1),
orders AS (SELECT DISTINCT order_id, seller_id, buyer_id FROM purchases)
SELECT g.customer_id, g.group_id, g.group_size, count(o.order_id) AS sales,
       count(o.order_id) FILTER (WHERE b.group_id = g.group_id) AS sales_inside
FROM groups g LEFT JOIN orders o ON o.seller_id = g.customer_id LEFT JOIN groups b ON b.customer_id = o.buyer_id
GROUP BY ALL
"""
