"""The Merkle manifest against a tree built in plain Python."""

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from bazaar.llm import manifest

SCHEMA = "doc_id bigint, lang string, text string, digest string, at int"


def digest(*parts) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def record(*values) -> str:
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(nodes):
    """Joins runs of eight until one node is left, and notes every leaf's siblings on the way."""
    while len(nodes) > 1:
        parents = []
        for start in range(0, len(nodes), 8):
            run = nodes[start : start + 8]
            for k, (_, leaves) in enumerate(run):
                for leaf in leaves:
                    leaf["path"].append(("".join(d for d, _ in run[:k]), "".join(d for d, _ in run[k + 1 :])))
            parents.append((digest(*(d for d, _ in run)), [leaf for _, leaves in run for leaf in leaves]))
        nodes = parents
    return nodes[0]


def expected(rows):
    groups = {}
    for doc_id, lang, text in rows:
        groups.setdefault(lang, []).append({"id": doc_id, "leaf": record(doc_id, text), "path": []})
    subroots = []
    for lang in sorted(groups, key=lambda g: (g is not None, (g or "").encode())):
        leaves = sorted(groups[lang], key=lambda leaf: (leaf["id"] is not None, leaf["id"] or 0, leaf["leaf"]))
        top, _ = climb([(leaf["leaf"], [leaf]) for leaf in leaves])
        subroots.append((top, [leaf | {"subroot": top} for leaf in leaves]))
    root, leaves = climb(subroots)
    return sorted((leaf["leaf"], leaf["subroot"], root, leaf["path"]) for leaf in leaves)


def tree(spark, rows):
    docs = spark.createDataFrame([(*row, "clash", 7) for row in rows], SCHEMA)
    leaves = docs.withColumn("leaf", manifest.record_digest([F.col("doc_id"), F.col("text")]))
    return manifest.merkle_manifest(leaves.repartition(3), "lang", ["doc_id"])


@pytest.mark.parametrize("count", [1, 2, 9, 700])
def test_equals_a_tree_built_in_python(spark, count):
    rng = random.Random(count)
    langs = ["en"] * 6 + ["fr", "", None, "é"] + [f"l{k}" for k in range(9)]
    rows = [(rng.choice([None, *range(count * 2)]), rng.choice(langs), rng.choice([None, "", "Text", "ñ" * 30])) for _ in range(count)]
    rows += rows[: count // 9]
    found = tree(spark, rows).collect()
    assert {(row["digest"], row["at"]) for row in found} == {("clash", 7)}
    assert sorted((r["leaf"], r["subroot"], r["root"], [tuple(level) for level in r["path"]]) for r in found) == expected(rows)


def test_a_changed_record_leads_to_another_root(spark):
    found = tree(spark, [(k, "en" if k % 3 else "fr", f"text {k}") for k in range(100)])
    leaf = F.when(F.col("doc_id") == 42, manifest.record_digest([F.col("doc_id"), F.lit("another")])).otherwise(F.col("leaf"))
    wrong = found.filter(manifest.folded(leaf, F.col("path")) != F.col("root"))
    assert [row["doc_id"] for row in wrong.collect()] == [42]


def test_no_records(spark):
    assert tree(spark, []).collect() == []
