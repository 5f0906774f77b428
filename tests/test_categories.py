"""Category tree derivations against reference SQL and hand-built trees."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import data_root
from helpers import assert_same_rows, duck

from bazaar.operators import categories as C
from bazaar.plans import categories as P
from bazaar.sources.schemas import SCHEMAS
from bazaar.sources.storage import cut_lineage

CASES = [
    (P.run_category_paths, P.CATEGORY_PATHS_SQL),
    (P.run_category_closure, P.CATEGORY_CLOSURE_SQL),
    (P.run_category_cycles, P.CATEGORY_PROBLEMS_SQL),
    (P.run_category_subtree_sales, P.CATEGORY_SUBTREE_SALES_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, run, sql, scale):
    root = data_root(scale)
    assert_same_rows(run(spark, root), duck(root).execute(sql).fetchall())


def _tree(spark, rows):
    now = dt.datetime(2020, 1, 1)
    data = [(i, p, lvl, n, n.lower(), None, True, now, now, None) for i, p, lvl, n in rows]
    return spark.createDataFrame(data, SCHEMAS["categories"])


def test_cycles_missing_parents_and_stale_levels(spark):
    cats = _tree(
        spark,
        [
            (1, None, 0, "Root"),
            (2, 1, 1, "Child"),
            (3, 2, 5, "Grandchild"),  # stored level is stale
            (4, 5, 1, "A"),  # 4 and 5 are each other's parent
            (5, 4, 1, "B"),
            (6, 6, 0, "Self"),
            (7, 99, 1, "Orphan"),  # parent 99 does not exist
            (8, 7, 2, "Below orphan"),
            (9, 4, 2, "Below cycle"),
        ],
    )
    got = {r.category_id: r.reason for r in C.category_problems(cats).collect()}
    assert got == {3: "stale_level", 4: "cycle", 5: "cycle", 6: "cycle", 7: "missing_parent", 8: "missing_parent", 9: "cycle"}
    paths = {r.category_id: (r.reachable, r.level, r.path) for r in C.category_paths(cats).collect()}
    assert paths[3] == (True, 2, "Root > Child > Grandchild")
    assert paths[4] == (False, None, None)
    closure = {(r.ancestor_id, r.descendant_id, r.distance) for r in C.category_closure(cats).collect()}
    assert closure == {(1, 1, 0), (2, 2, 0), (3, 3, 0), (1, 2, 1), (2, 3, 1), (1, 3, 2)}


def test_a_deep_tree_takes_few_passes(spark, monkeypatch):
    rows = [(k, k - 1 if k else None, f"c{k}") for k in range(1000)]
    # A long cycle with a tail, and a tail below a missing parent.
    rows += [(k, k - 1 if k > 2000 else 2049, "x") for k in range(2000, 2100)] + [(k, k - 1, "y") for k in range(3000, 3050)]
    tree = spark.createDataFrame(rows, "category_id bigint, parent_id bigint, name string")
    jobs = []
    monkeypatch.setattr(C, "cut_lineage", lambda df: jobs.append(df) or cut_lineage(df))
    climbs = C.climbs_to_roots(tree)
    assert len(jobs) <= 5
    assert {r.end: r["count"] for r in climbs.groupBy("end").count().collect()} == {"root": 1000, "cycle": 100, "missing": 50}
    deepest = C.reachable_categories(climbs).filter("category_id = 999").first()
    assert deepest.level == 999 and deepest.chain == list(range(1000))
    assert deepest.path == " > ".join(f"c{k}" for k in range(1000))
