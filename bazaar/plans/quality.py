"""Data-quality jobs: rule checks, duplicate and orphan finders, table validation.

``validate_tables`` splits each table into valid rows and quarantined rows that
name their broken rules, and writes per-rule counts for a dashboard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.operators import quality as Q
from bazaar.sources.schemas import (
    DOMAINS,
    FOREIGN_KEYS,
    MAX_LENGTH,
    RANGES,
    REQUIRED,
    ROW_ID,
    RULE_TABLES,
    UNIQUE_KEYS,
)
from bazaar.sources.storage import cut_lineage, new_run_dir, publish, run_together
from bazaar.sources.tables import read_table


def rule_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, root, name) for name in RULE_TABLES}


def validate_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_id, rules) for every row breaking at least one rule."""
    return Q.rules_per_row(Q.all_violations(tables))


def write_validation(
    spark: SparkSession, tables: dict[str, DataFrame], run_dir: str, earlier: str | None = None
) -> DataFrame:
    """Write each table split into valid and quarantined rows, plus per-rule counts.

    Each table is written once, partitioned by ``quarantined``: ``false`` holds
    the valid rows, ``true`` the others with their ``rules``.  The run is
    published when all outputs exist.

    The values that rows hold and refer to are kept as well.  To check a new
    day's rows alone, pass them as ``tables`` and the folder of the run before
    as ``earlier``: its values count along, and no older row is read.
    """

    def kept(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{run_dir}/{name}")
        return spark.read.parquet(f"{run_dir}/{name}")

    before = None if earlier is None else spark.read.parquet(f"{earlier}/values_in_use")
    values = kept(Q.values_in_use(tables, before), "values_in_use")
    # Few as a rule, and then sent to every task: files of known size let Spark decide.
    broken = kept(Q.broken_values(values), "broken_values")
    violations = kept(Q.all_violations(tables, broken), "violations")
    flagged = kept(Q.rules_per_row(violations), "rules_per_row")
    outputs = ["values_in_use", "broken_values", "violations", "rules_per_row"]
    jobs = []
    for table in RULE_TABLES:
        bad = flagged.filter(F.col("table_name") == table).select("row_id", "rules")
        # A row without an id is quarantined too.
        split = tables[table].join(bad, F.col(ROW_ID[table]).eqNullSafe(F.col("row_id")), "left").drop("row_id")
        split = split.withColumn("quarantined", F.col("rules").isNotNull())
        writer = split.write.partitionBy("quarantined")
        jobs.append(lambda w=writer, t=table: w.parquet(f"{run_dir}/tables/{t}"))
        outputs.append(f"tables/{table}")
    counts = Q.rule_counts(violations, values)
    jobs.append(lambda: counts.write.parquet(f"{run_dir}/rule_counts"))
    # The eight outputs are independent: written side by side.
    run_together(*jobs)
    publish(spark, run_dir, outputs + ["rule_counts"])
    return flagged


# --------------------------------------------------------------------------
# Runners
# --------------------------------------------------------------------------


def run_check_not_null(spark: SparkSession, root: str) -> DataFrame:
    return Q.row_rule_violations(rule_tables(spark, root), ["not_null"])


def run_check_type_bounds(spark: SparkSession, root: str) -> DataFrame:
    return Q.row_rule_violations(rule_tables(spark, root), ["length", "precision"])


def run_check_format(spark: SparkSession, root: str) -> DataFrame:
    return Q.row_rule_violations(rule_tables(spark, root), ["format"], with_value=True)


def run_check_domain(spark: SparkSession, root: str) -> DataFrame:
    return Q.row_rule_violations(rule_tables(spark, root), ["domain"], with_value=True)


def run_check_range(spark: SparkSession, root: str) -> DataFrame:
    return Q.row_rule_violations(rule_tables(spark, root), ["range"])


def run_check_date_order(spark: SparkSession, root: str) -> DataFrame:
    return Q.check_date_order(read_table(spark, root, "listings"))


def run_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    return Q.duplicate_keys(rule_tables(spark, root))


def run_duplicate_primaries(spark: SparkSession, root: str) -> DataFrame:
    return Q.duplicate_primaries(read_table(spark, root, "addresses"), read_table(spark, root, "phones"))


def run_orphan_rows(spark: SparkSession, root: str) -> DataFrame:
    return Q.orphan_rows(rule_tables(spark, root))


def run_rule_counts(spark: SparkSession, root: str) -> DataFrame:
    tables = rule_tables(spark, root)
    values = cut_lineage(Q.values_in_use(tables))
    return Q.rule_counts(Q.all_violations(tables, Q.broken_values(values)), values)


def run_validate_tables(spark: SparkSession, root: str) -> DataFrame:
    """Validate every table, write the split to a fresh run folder, return the flagged rows."""
    return write_validation(spark, rule_tables(spark, root), new_run_dir(spark, "validate_tables"))


def run_primary_contacts(spark: SparkSession, root: str) -> DataFrame:
    return Q.primary_contacts(
        read_table(spark, root, "members"), read_table(spark, root, "addresses"), read_table(spark, root, "phones")
    )


# --------------------------------------------------------------------------
# Reference SQL (DuckDB), stated rule by rule
# --------------------------------------------------------------------------

# RE2 full-match forms of the declared patterns.
_FULL_MATCH = {
    ("members", "dni"): "[0-9]{7,8}",
    ("members", "email"): "[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\\.[A-Za-z]{2,}",
    ("addresses", "zip_code"): "[0-9]{4,10}",
    ("phones", "phone_number"): "[0-9]{8,15}",
}
_FINAL = "CAST(quantity AS DECIMAL(10,0)) * unit_price + shipping_cost + taxes - discount"
_TOTAL = "CAST(quantity AS DECIMAL(10,0)) * unit_price"


def _select(table: str, rule: str, where: str, value: str | None = None) -> str:
    val = f", CAST({value} AS VARCHAR) AS value" if value else ""
    return f"SELECT '{table}' AS table_name, {ROW_ID[table]} AS row_id, '{rule}' AS rule{val} FROM {table} WHERE {where}"


def _union(parts: list[str]) -> str:
    return "SELECT DISTINCT * FROM (\n" + "\nUNION ALL\n".join(parts) + "\n)"


def _not_null_parts() -> list[str]:
    return [_select(t, f"not_null:{c}", f"{c} IS NULL") for t in RULE_TABLES for c in REQUIRED[t]]


def _type_bound_parts() -> list[str]:
    parts = [
        _select(t, f"length:{c}", f"length(rtrim({c}, ' ')) > {n}") for t in RULE_TABLES for c, n in MAX_LENGTH[t].items()
    ]
    for name, expr in (("total_amount", _TOTAL), ("final_price", _FINAL)):
        parts.append(
            _select("purchases", f"precision:{name}", f"({expr}) IS NOT NULL AND TRY_CAST({expr} AS DECIMAL(14,2)) IS NULL")
        )
    return parts


def _format_parts(with_value: bool = True) -> list[str]:
    return [
        _select(t, f"format:{c}", f"{c} IS NOT NULL AND NOT regexp_full_match({c}, '{p}')", c if with_value else None)
        for (t, c), p in _FULL_MATCH.items()
    ]


def _domain_parts(with_value: bool = True) -> list[str]:
    parts = []
    for t, cols in DOMAINS.items():
        for c, values in cols.items():
            listed = ", ".join(f"'{v}'" for v in values)
            parts.append(_select(t, f"domain:{c}", f"{c} IS NOT NULL AND {c} NOT IN ({listed})", c if with_value else None))
    return parts


def _range_parts() -> list[str]:
    return [
        _select(t, f"range:{c}", f"{c} {'<=' if strict else '<'} {bound}")
        for t, checks in RANGES.items()
        for c, bound, strict in checks
    ]


def _date_order_parts() -> list[str]:
    return [
        _select(
            "listings",
            "date_order:end_date",
            "end_date IS NOT NULL AND published_at IS NOT NULL AND end_date <= published_at",
        )
    ]


def _unique_parts() -> list[str]:
    parts = []
    for t, keys in UNIQUE_KEYS:
        cols = ", ".join(keys)
        present = " AND ".join(f"{k} IS NOT NULL" for k in keys)
        parts.append(
            _select(
                t,
                "unique:" + ",".join(keys),
                f"({cols}) IN (SELECT ({cols}) FROM {t} WHERE {present} GROUP BY ALL HAVING count(*) > 1)",
            )
        )
    return parts


def _primary_parts() -> list[str]:
    return [
        _select(
            t,
            "primary:customer_id",
            "is_primary AND deleted_at IS NULL AND customer_id IN (SELECT customer_id FROM "
            f"{t} WHERE is_primary AND deleted_at IS NULL GROUP BY 1 HAVING count(*) > 1)",
        )
        for t in ("addresses", "phones")
    ]


def _orphan_parts(as_rule: bool) -> list[str]:
    parts = []
    for child, col, parent, key in FOREIGN_KEYS:
        where = f"{col} IS NOT NULL AND {col} NOT IN (SELECT {key} FROM {parent} WHERE {key} IS NOT NULL)"
        if as_rule:
            parts.append(_select(child, f"foreign_key:{col}", where))
        else:
            parts.append(
                f"SELECT '{child}' AS table_name, {ROW_ID[child]} AS row_id, '{col}' AS column_name, "
                f"{col} AS missing_id FROM {child} WHERE {where}"
            )
    return parts


NULL_REQUIRED_SQL = _union(_not_null_parts())
TYPE_BOUNDS_SQL = _union(_type_bound_parts())
FORMAT_SQL = _union(_format_parts())
DOMAIN_SQL = _union(_domain_parts())
RANGE_SQL = _union(_range_parts())
DATE_ORDER_SQL = """
SELECT DISTINCT item_id, published_at, end_date FROM listings
WHERE end_date IS NOT NULL AND published_at IS NOT NULL AND end_date <= published_at
"""
ORPHAN_SQL = _union(_orphan_parts(as_rule=False))

DUPLICATE_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{','.join(keys)}' AS key_columns, "
    f"concat_ws('|', {', '.join(f'CAST({k} AS VARCHAR)' for k in keys)}) AS key_value, count(*) AS n "
    f"FROM {t} WHERE {' AND '.join(f'{k} IS NOT NULL' for k in keys)} GROUP BY {', '.join(keys)} HAVING count(*) > 1"
    for t, keys in UNIQUE_KEYS
)

DUPLICATE_PRIMARIES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, customer_id, count(*) AS n FROM {t} "
    "WHERE is_primary AND deleted_at IS NULL GROUP BY customer_id HAVING count(*) > 1"
    for t in ("addresses", "phones")
)

_ALL_RULES = _union(
    _not_null_parts()
    + _type_bound_parts()
    + _format_parts(with_value=False)
    + _domain_parts(with_value=False)
    + _range_parts()
    + _date_order_parts()
    + _unique_parts()
    + _primary_parts()
    + _orphan_parts(as_rule=True)
)

RULES_PER_ROW_SQL = f"""
SELECT table_name, row_id, list_sort(list(DISTINCT rule)) AS rules FROM ({_ALL_RULES}) GROUP BY ALL
"""

RULE_COUNTS_SQL = f"""
WITH v AS ({_ALL_RULES}),
totals AS (
    {" UNION ALL ".join(f"SELECT '{t}' AS table_name, count(DISTINCT {ROW_ID[t]}) AS total_rows FROM {t}" for t in RULE_TABLES)}
)
SELECT v.table_name, v.rule, count(DISTINCT v.row_id) AS violations, t.total_rows
FROM v JOIN totals t USING (table_name) GROUP BY ALL
"""

PRIMARY_CONTACTS_SQL = """
WITH a AS (SELECT customer_id, count(*) AS n, min(address_id) AS id FROM addresses
           WHERE is_primary AND deleted_at IS NULL GROUP BY 1),
     p AS (SELECT customer_id, count(*) AS n, min(phone_id) AS id FROM phones
           WHERE is_primary AND deleted_at IS NULL GROUP BY 1)
SELECT m.customer_id,
       CASE WHEN a.n = 1 THEN a.id END AS primary_address_id,
       CASE WHEN p.n = 1 THEN p.id END AS primary_phone_id,
       coalesce(a.n, 0) AS address_count, coalesce(p.n, 0) AS phone_count
FROM members m LEFT JOIN a USING (customer_id) LEFT JOIN p USING (customer_id)
WHERE m.deleted_at IS NULL
"""
