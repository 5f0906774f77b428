"""Data-quality rules against reference SQL, plus hand-built edge cases."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from conftest import data_root
from helpers import as_multiset, assert_same_rows, duck
from pyspark.sql import functions as F

from bazaar.operators import quality as Q
from bazaar.plans import quality as P
from bazaar.sources.schemas import SCHEMAS

CASES = [
    (P.run_check_not_null, P.NULL_REQUIRED_SQL),
    (P.run_check_type_bounds, P.TYPE_BOUNDS_SQL),
    (P.run_check_format, P.FORMAT_SQL),
    (P.run_check_domain, P.DOMAIN_SQL),
    (P.run_check_range, P.RANGE_SQL),
    (P.run_check_date_order, P.DATE_ORDER_SQL),
    (P.run_duplicate_keys, P.DUPLICATE_KEYS_SQL),
    (P.run_duplicate_primaries, P.DUPLICATE_PRIMARIES_SQL),
    (P.run_orphan_rows, P.ORPHAN_SQL),
    (P.run_rule_counts, P.RULE_COUNTS_SQL),
    (P.run_validate_tables, P.RULES_PER_ROW_SQL),
    (P.run_primary_contacts, P.PRIMARY_CONTACTS_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, run, sql, scale):
    root = data_root(scale)
    assert_same_rows(run(spark, root), duck(root).execute(sql).fetchall())


def _rows(spark, table, rows):
    schema = SCHEMAS[table]
    full = []
    for r in rows:
        base = dict.fromkeys(schema.fieldNames())
        base.update(r)
        full.append(tuple(base[c] for c in schema.fieldNames()))
    return spark.createDataFrame(full, schema)


def test_dni_pattern_is_whole_value(spark):
    # Made-up national ids for the test, some deliberately malformed.
    members = _rows(
        spark,
        "members",
        [
            {"customer_id": 1, "dni": "123456"},
            {"customer_id": 2, "dni": "1234567"},
            {"customer_id": 3, "dni": "12345678"},
            {"customer_id": 4, "dni": "123456789"},
            {"customer_id": 5, "dni": "1234567\n"},
            {"customer_id": 6, "dni": None},
        ],
    )
    checks = Q.format_checks("members")
    bad = Q._violations(members, "members", [c for c in checks if c[0] == "format:dni"], False)
    assert sorted(r.row_id for r in bad.collect()) == [1, 4, 5]


def test_end_date_equal_to_publication_fails(spark):
    listings = _rows(
        spark,
        "listings",
        [
            {"item_id": 1, "published_at": dt.date(2020, 1, 1), "end_date": dt.date(2020, 1, 1)},
            {"item_id": 2, "published_at": None, "end_date": dt.date(2020, 1, 1)},
            {"item_id": 3, "published_at": dt.date(2020, 1, 1), "end_date": dt.date(2020, 1, 2)},
        ],
    )
    assert [r.item_id for r in Q.check_date_order(listings).collect()] == [1]


def test_soft_deleted_rows_still_hold_unique_keys(spark):
    # Made-up emails for the test.
    now = dt.datetime(2020, 1, 1)
    members = _rows(
        spark,
        "members",
        [
            {"customer_id": 1, "email": "a@b.co", "deleted_at": now},
            {"customer_id": 2, "email": "a@b.co"},
            {"customer_id": 3, "email": "A@b.co"},
        ],
    )
    tables = {t: _rows(spark, t, []) for t in SCHEMAS}
    tables["members"] = members
    got = {(r.row_id, r.rule) for r in Q.all_violations(tables).filter("rule LIKE 'unique:%'").collect()}
    assert got == {(1, "unique:email"), (2, "unique:email")}


def test_soft_deleted_primary_is_allowed(spark):
    now = dt.datetime(2020, 1, 1)
    addresses = _rows(
        spark,
        "addresses",
        [
            {"address_id": 1, "customer_id": 7, "is_primary": True},
            {"address_id": 2, "customer_id": 7, "is_primary": True, "deleted_at": now},
            {"address_id": 3, "customer_id": 8, "is_primary": True},
            {"address_id": 4, "customer_id": 8, "is_primary": True},
            {"address_id": 5, "customer_id": 8, "is_primary": None},
        ],
    )
    got = Q.duplicate_primaries(addresses, _rows(spark, "phones", [])).collect()
    assert [(r.table_name, r.customer_id, r.n) for r in got] == [("addresses", 8, 2)]


def test_each_table_is_read_twice_for_all_rules(spark):
    plan = P.validate_tables(P.rule_tables(spark, data_root("odd")))._jdf.queryExecution().executedPlan().toString()
    assert 1 <= len(re.findall(r"FileScan parquet \[[^\n]*order_number", plan)) <= 2


def _split(spark, run_dir, table):
    return spark.read.parquet(f"{run_dir}/tables/{table}")


def test_tables_are_written_as_valid_and_quarantined_rows(spark, tmp_path):
    root, run_dir = data_root("odd"), f"{tmp_path}/run"
    tables = P.rule_tables(spark, root)
    P.write_validation(spark, tables, run_dir)
    expected = {(name, row_id): sorted(rules) for name, row_id, rules in duck(root).execute(P.RULES_PER_ROW_SQL).fetchall()}
    for name, table in tables.items():
        written = _split(spark, run_dir, name)
        assert as_multiset(written.select(table.columns).collect()) == as_multiset(table.collect())
        for row in written.select(table.columns[0], "rules", "quarantined").collect():
            rules = expected.get((name, row[0]))
            assert (row.rules, row.quarantined) == (rules, "false" if rules is None else "true")
    assert as_multiset(spark.read.parquet(f"{run_dir}/rule_counts").collect()) == as_multiset(duck(root).execute(P.RULE_COUNTS_SQL).fetchall())


def test_a_new_day_is_checked_against_values_of_earlier_ones(spark, tmp_path):
    tables = P.rule_tables(spark, data_root("odd"))
    late = {"purchases": F.col("order_id") % 3 == 0, "phones": F.col("phone_id") % 2 == 0}
    first = {name: table.filter(~late[name]) if name in late else table for name, table in tables.items()}
    second = {name: table.filter(late.get(name, F.lit(False))) for name, table in tables.items()}
    P.write_validation(spark, first, f"{tmp_path}/first")
    got = P.write_validation(spark, second, f"{tmp_path}/second", earlier=f"{tmp_path}/first").collect()
    ids = {(name, row[0]) for name in late for row in second[name].select(second[name].columns[0]).collect()}
    together = [row for row in P.validate_tables(tables).collect() if (row.table_name, row.row_id) in ids]
    assert got and as_multiset(got) == as_multiset(together)
