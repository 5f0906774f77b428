"""Data-quality rules of the marketplace tables, as set operations.

The source declares NOT NULL, lengths, patterns, enumerations, bounds, keys
and foreign keys but the exported files enforce none of them.  A rule fails
only when its condition is false: a null passes every rule except NOT NULL.

To check all rules, every row states in one projection which row-level rules
it breaks, which keys it holds and which rows it refers to
(:func:`statements`).  One aggregation over the held and referenced values
(:func:`values_in_use`) then shows repeated and missing ones, and a second look
at the rows finds those that name them.  So each table is read twice, however
many rules it has, and values of earlier loads can be counted along without
reading their rows again.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaar.functions.amounts import overflows, raw_final, raw_total
from bazaar.operators.filters import live_rows
from bazaar.sources.schemas import (
    DOMAINS,
    FOREIGN_KEYS,
    FORMATS,
    MAX_LENGTH,
    RANGES,
    REQUIRED,
    ROW_ID,
    RULE_TABLES,
    UNIQUE_KEYS,
)


def _violations(df: DataFrame, table: str, checks: list[tuple[str, Column, Column | None]], with_value: bool) -> DataFrame:
    """One row per (row, broken rule) from a list of (rule, broken?, value)."""
    base = [F.lit(table).alias("table_name"), F.col(ROW_ID[table]).alias("row_id")]
    if not with_value:
        names = F.array_compact(F.array(*[F.when(F.coalesce(b, F.lit(False)), F.lit(r)) for r, b, _ in checks]))
        return df.select(*base, F.explode(names).alias("rule"))
    structs = [
        F.when(
            F.coalesce(broken, F.lit(False)),
            F.struct(F.lit(rule).alias("rule"), (value if value is not None else F.lit(None)).cast("string").alias("value")),
        )
        for rule, broken, value in checks
    ]
    out = df.select(*base, F.explode(F.array_compact(F.array(*structs))).alias("hit"))
    return out.select("table_name", "row_id", F.col("hit.rule").alias("rule"), F.col("hit.value").alias("value"))


def not_null_checks(table: str) -> list[tuple[str, Column, Column | None]]:
    return [(f"not_null:{c}", F.col(c).isNull(), None) for c in REQUIRED.get(table, [])]


def length_checks(table: str) -> list[tuple[str, Column, Column | None]]:
    return [
        (f"length:{c}", F.length(F.rtrim(F.col(c))) > F.lit(n), F.col(c))
        for c, n in MAX_LENGTH.get(table, {}).items()
    ]


def precision_checks(table: str) -> list[tuple[str, Column, Column | None]]:
    if table != "purchases":
        return []
    return [
        ("precision:total_amount", overflows(raw_total()), None),
        ("precision:final_price", overflows(raw_final()), None),
    ]


def format_checks(table: str) -> list[tuple[str, Column, Column | None]]:
    return [
        (f"format:{c}", F.col(c).isNotNull() & ~F.col(c).rlike(pattern), F.col(c))
        for c, pattern in FORMATS.get(table, {}).items()
    ]


def domain_checks(table: str) -> list[tuple[str, Column, Column | None]]:
    return [
        (f"domain:{c}", F.col(c).isNotNull() & ~F.col(c).isin(*values), F.col(c))
        for c, values in DOMAINS.get(table, {}).items()
    ]


def range_checks(table: str) -> list[tuple[str, Column, Column | None]]:
    out = []
    for c, bound, strict in RANGES.get(table, []):
        broken = F.col(c) <= F.lit(bound) if strict else F.col(c) < F.lit(bound)
        out.append((f"range:{c}", broken, F.col(c)))
    return out


def date_order_checks(table: str) -> list[tuple[str, Column, Column | None]]:
    if table != "listings":
        return []
    broken = F.col("end_date").isNotNull() & F.col("published_at").isNotNull() & (F.col("end_date") <= F.col("published_at"))
    return [("date_order:end_date", broken, None)]


ROW_RULE_KINDS = {
    "not_null": not_null_checks,
    "length": length_checks,
    "precision": precision_checks,
    "format": format_checks,
    "domain": domain_checks,
    "range": range_checks,
    "date_order": date_order_checks,
}


def row_rule_violations(
    tables: dict[str, DataFrame], kinds: list[str], with_value: bool = False, distinct: bool = True
) -> DataFrame:
    """(table_name, row_id, rule[, value]) for the given row-level rule kinds, distinct unless asked not to."""
    parts = []
    for table in RULE_TABLES:
        checks = [c for kind in kinds for c in ROW_RULE_KINDS[kind](table)]
        if checks:
            parts.append(_violations(tables[table], table, checks, with_value))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct() if distinct else out


def check_date_order(listings: DataFrame) -> DataFrame:
    """Listings whose end date is not after their publication date (nulls pass)."""
    (_, broken, _), = date_order_checks("listings")
    return listings.filter(broken).select("item_id", "published_at", "end_date").distinct()


# --------------------------------------------------------------------------
# Keys
# --------------------------------------------------------------------------


def _key_text(keys: list[str]) -> Column:
    return F.concat_ws("|", *[F.col(k).cast("string") for k in keys])


def _key_holders(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, key_columns, key_value, row_id) for every row and declared unique key.

    All keys of all tables in one relation, so a single aggregation finds
    every repeated value.  Rows with a null in the key hold no value.
    """
    parts = []
    for table, keys in UNIQUE_KEYS:
        present = F.lit(True)
        for k in keys:
            present = present & F.col(k).isNotNull()
        parts.append(
            tables[table]
            .filter(present)
            .select(
                F.lit(table).alias("table_name"),
                F.lit(",".join(keys)).alias("key_columns"),
                _key_text(keys).alias("key_value"),
                F.col(ROW_ID[table]).alias("row_id"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _repeated_values(holders: DataFrame) -> DataFrame:
    keys = ["table_name", "key_columns", "key_value"]
    return holders.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).filter("n > 1")


def duplicate_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Values of primary and unique keys held by two or more rows (repeats count)."""
    return _repeated_values(_key_holders(tables))


def live_primary_counts(contacts: DataFrame) -> DataFrame:
    """Per customer: live primary rows (``is_primary`` true, not soft-deleted)."""
    live = live_rows(contacts).filter(F.col("is_primary") == F.lit(True))
    return live.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))


def duplicate_primaries(addresses: DataFrame, phones: DataFrame) -> DataFrame:
    """Customers with two or more live primary addresses or phones."""
    parts = []
    for name, df in (("addresses", addresses), ("phones", phones)):
        counts = live_primary_counts(df).filter("n > 1")
        parts.append(counts.select(F.lit(name).alias("table_name"), "customer_id", "n"))
    return parts[0].unionByName(parts[1])


def orphan_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows whose non-null foreign key matches no parent row.

    All nine references are checked together: the distinct referenced values
    are anti-joined with the parent keys first (a small join), and only then
    are the child rows holding a missing value fetched, so hot values that do
    exist are never shuffled row by row.
    """
    refs = None
    for child, column, parent, _ in FOREIGN_KEYS:
        part = tables[child].select(
            F.lit(child).alias("table_name"),
            F.col(ROW_ID[child]).alias("row_id"),
            F.lit(column).alias("column_name"),
            F.lit(parent).alias("parent_table"),
            F.col(column).alias("missing_id"),
        )
        refs = part if refs is None else refs.unionByName(part)
    refs = refs.filter(F.col("missing_id").isNotNull())
    parents = None
    for parent, key in sorted({(p, k) for _, _, p, k in FOREIGN_KEYS}):
        part = tables[parent].select(F.lit(parent).alias("parent_table"), F.col(key).alias("missing_id"))
        parents = part if parents is None else parents.unionByName(part)
    wanted = refs.select("parent_table", "missing_id").distinct()
    missing = wanted.join(parents, ["parent_table", "missing_id"], "left_anti")
    rows = refs.join(missing, ["parent_table", "missing_id"], "left_semi")
    return rows.select("table_name", "row_id", "column_name", "missing_id").distinct()


# --------------------------------------------------------------------------
# All rules together
# --------------------------------------------------------------------------

#: Live rows of these tables say which customer they are the primary contact of.
PRIMARY_TABLES = ["addresses", "phones"]


def statements(tables: dict[str, DataFrame], of_values: bool) -> DataFrame:
    """What each row says: (table_name, row_id, rule, scope, value, offers).

    * scope ``row``: the row breaks ``rule`` by itself, or several, joined by semicolons;
    * scope ``once:...``: it holds ``value``, and breaks ``rule`` if another row does too;
    * scope ``refers:...``: it refers to ``value``, and breaks ``rule`` if no row offers it;
    * ``offers`` is true for the rows that others refer to; these have no ``rule``.

    To count values (``of_values``), statements of the first kind are left out;
    to find the rows that break a rule, those of the last.
    """

    def said(when: Column, rule: Column | str | None, scope: str, value: Column, offers: bool = False) -> Column:
        rule = rule if isinstance(rule, Column) else F.lit(rule).cast("string")
        parts = {"rule": rule, "scope": F.lit(scope), "value": value.cast("string"), "offers": F.lit(offers)}
        return F.when(when, F.struct(*(column.alias(name) for name, column in parts.items())))

    out = None
    for table in RULE_TABLES:
        row_id = F.col(ROW_ID[table])
        own = []
        if not of_values:
            rules = F.concat_ws(";", *(F.when(broken, rule) for kind in ROW_RULE_KINDS.values() for rule, broken, _ in kind(table)))
            own.append(said(rules != "", rules, "row", row_id))
        for named, keys in UNIQUE_KEYS:
            if named == table:
                columns, present = ",".join(keys), reduce(and_, (F.col(k).isNotNull() for k in keys))
                own.append(said(present, f"unique:{columns}", f"once:{table}:{columns}", _key_text(keys)))
        if table in PRIMARY_TABLES:
            live = F.col("is_primary") & F.col("deleted_at").isNull() & F.col("customer_id").isNotNull()
            own.append(said(live, "primary:customer_id", f"once:{table}:primary", F.col("customer_id")))
        for child, column, parent, _ in FOREIGN_KEYS:
            if child == table:
                own.append(said(F.col(column).isNotNull(), f"foreign_key:{column}", f"refers:{parent}", F.col(column)))
        for key in sorted({key for _, _, parent, key in FOREIGN_KEYS if of_values and parent == table}):
            own.append(said(F.col(key).isNotNull(), None, f"refers:{table}", F.col(key), offers=True))
        rows = tables[table].select(F.lit(table).alias("table_name"), row_id.alias("row_id"), F.explode(F.array(*own)).alias("said"))
        rows = rows.filter("said IS NOT NULL").select("table_name", "row_id", "said.*")
        out = rows if out is None else out.unionByName(rows)
    return out


def values_in_use(tables: dict[str, DataFrame], earlier: DataFrame | None = None) -> DataFrame:
    """(scope, value, held, offered): how many rows hold or refer to each value, and whether a row offers it.

    ``earlier`` is such a table of earlier loads, which count along.
    """
    counts = statements(tables, of_values=True).select(
        "scope", "value", F.when(F.col("offers"), 0).otherwise(1).cast("bigint").alias("held"), F.col("offers").alias("offered")
    )
    if earlier is not None:
        counts = counts.unionByName(earlier)
    return counts.groupBy("scope", "value").agg(F.sum("held").alias("held"), F.bool_or("offered").alias("offered"))


def broken_values(values: DataFrame) -> DataFrame:
    """(scope, value) that several rows hold though only one may, or that rows refer to though none offers it."""
    missing = F.col("scope").startswith("refers:") & ~F.col("offered")
    return values.filter(missing | (F.col("scope").startswith("once:") & (F.col("held") > 1))).select("scope", "value")


def all_violations(tables: dict[str, DataFrame], broken: DataFrame | None = None) -> DataFrame:
    """Distinct (table_name, row_id, rule) over every declared rule.

    ``broken`` gives the broken values if they are known already, see :func:`broken_values`.
    """
    broken = broken_values(values_in_use(tables)) if broken is None else broken
    found = statements(tables, of_values=False).join(broken.withColumn("hit", F.lit(True)), ["scope", "value"], "left")
    return found.filter("scope = 'row' OR hit").select("table_name", "row_id", F.explode(F.split("rule", ";")).alias("rule")).distinct()


def rules_per_row(violations: DataFrame) -> DataFrame:
    """(table_name, row_id, rules): each broken rule once, ascending."""
    return violations.groupBy("table_name", "row_id").agg(F.array_sort(F.collect_set("rule")).alias("rules"))


def rule_counts(violations: DataFrame, values: DataFrame) -> DataFrame:
    """Violating row ids per (table, rule) next to the table's distinct row ids, which are among the ``values`` in use."""
    per_rule = violations.groupBy("table_name", "rule").agg(F.count_distinct("row_id").alias("violations"))
    ids = {f"once:{table}:{ROW_ID[table]}": table for table in RULE_TABLES}
    totals = values.filter(F.col("scope").isin(*ids)).groupBy("scope").agg(F.count(F.lit(1)).alias("total_rows"))
    # One row for each table: a fixed bound, broadcast.
    totals = totals.select(F.split("scope", ":")[1].alias("table_name"), "total_rows")
    return per_rule.join(F.broadcast(totals), "table_name", "inner")


def primary_contacts(members: DataFrame, addresses: DataFrame, phones: DataFrame) -> DataFrame:
    """Each live member with their single live primary address and phone.

    The id is null when the member has no live primary or several; the counts
    say how many there are.
    """

    def per_customer(df: DataFrame, id_col: str, prefix: str) -> DataFrame:
        live = live_rows(df).filter(F.col("is_primary") == F.lit(True))
        agg = live.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"), F.min(id_col).alias("first_id"))
        return agg.select(
            "customer_id",
            F.when(F.col("n") == 1, F.col("first_id")).alias(f"primary_{prefix}_id"),
            F.col("n").alias(f"{prefix}_count"),
        )

    people = live_rows(members).select("customer_id")
    out = people.join(per_customer(addresses, "address_id", "address"), "customer_id", "left")
    out = out.join(per_customer(phones, "phone_id", "phone"), "customer_id", "left")
    return out.select(
        "customer_id",
        "primary_address_id",
        "primary_phone_id",
        F.coalesce("address_count", F.lit(0)).alias("address_count"),
        F.coalesce("phone_count", F.lit(0)).alias("phone_count"),
    )
