"""Document quality by a sparse ensemble of rules over text statistics, learned from labels."""

from __future__ import annotations

import math
import re
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaar.sources.storage import cut_lineage

#: Labelled documents used to learn from at most; those with the smallest hash of their id.
TRAINING_ROWS = 20_000
TREES, DEPTH, PENALTY, SEED = 20, 3, 0.0005, 7

#: Names of the statistics, in the order in which trees number them.
NAMES = [
    "words", "word_length", "different_words", "different_lines", "words_in_line", "symbols", "marks", "stops", "digits", "capitals",
]

Rule = tuple[tuple[str, str, float], ...]


def _characters(text: Column, which: str) -> Column:
    return F.length(text) - F.length(F.translate(text, which, ""))


def statistics(text: Column) -> list[Column]:
    """What rules can ask about a text, in the order of ``NAMES``.  All are 0 for an empty one."""
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.trim(line) != "")
    per = lambda part, whole: F.coalesce(F.try_divide(part.cast("double"), whole), F.lit(0.0))
    length = F.length(text)
    return [
        F.size(words).cast("double"),
        per(length, F.size(words)),
        per(F.size(F.array_distinct(words)), F.size(words)),
        per(F.size(F.array_distinct(lines)), F.size(lines)),
        per(F.size(words), F.size(lines)),
        per(_characters(text, "#*$%&|<>@=_~^{}[]\\/"), length),
        per(_characters(text, "!?"), length),
        per(_characters(text, ".,;:"), length),
        per(_characters(text, "0123456789"), length),
        per(F.regexp_count(text, F.lit(r"\p{Lu}")), length),
    ]


def with_statistics(rows: DataFrame, text: Column) -> DataFrame:
    """Adds the statistics of a text as the struct ``stats``.

    They pass through a generator of one row, so that Spark computes them once
    instead of copying their expressions into every rule that asks for them.
    """
    stats = F.struct(*[value.alias(name) for name, value in zip(NAMES, statistics(text))])
    return rows.select("*", F.explode(F.array(stats)).alias("stats"))


def tree_rules(described: str) -> set[Rule]:
    """The paths of a described tree, from the root to every node, as conjunctions of comparisons."""
    path, rules = [], set()
    for line in described.splitlines():
        found = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if found:
            depth = len(found[1])
            path = [step for step in path if step[0] < depth] + [(depth, (NAMES[int(found[2])], found[3], float(found[4])))]
            rules.add(tuple(sorted(step[1] for step in path)))
    return rules


def rule_column(rule: Rule) -> Column:
    """1 where all of a rule's comparisons hold, else 0."""
    holds = [F.col("stats")[name] <= limit if sign == "<=" else F.col("stats")[name] > limit for name, sign, limit in rule]
    return F.when(reduce(Column.__and__, holds), 1.0).otherwise(0.0)


class QualityModel:
    """Weighted rules; their sum is the log odds that a text is of good quality."""

    def __init__(self, base: float, weights: dict[Rule, float]):
        self.base, self.weights = base, weights

    def score(self) -> Column:
        """The probability of good quality, from the column ``stats``."""
        odds = reduce(Column.__add__, [rule_column(r) * w for r, w in self.weights.items()], F.lit(self.base))
        return 1 / (1 + F.exp(-odds))


def in_test_fold(doc_id: Column) -> Column:
    """Documents whose labels are only for measuring; not those without an id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def learn_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Learns from ``labels.quality`` (0 or 1) outside the test fold.

    A random forest of shallow trees proposes rules; a lasso-penalised logistic
    regression weighs them and drops most.  Ids with contradicting labels are
    left out.  Without labels of both kinds every text gets the same score:
    the share of good ones, smoothed.
    """
    known = labels.filter("quality in (0, 1)").filter(~in_test_fold(F.col("doc_id"))).dropna(subset=["doc_id"])
    known = known.groupBy("doc_id").agg(F.min("quality").alias("label"), F.max("quality").alias("most")).filter("label = most")
    known = known.select("doc_id", F.col("label").cast("double").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS)
    rows = with_statistics(docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("text", "label"), F.col("text"))
    rows = cut_lineage(rows.select("label", "stats"))
    seen = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    if len(seen) < 2:
        return QualityModel(math.log((seen.get(1.0, 0) + 1) / (seen.get(0.0, 0) + 1)), {})
    vector = lambda columns: array_to_vector(F.array(*columns)).alias("features")
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=SEED).fit(
        rows.select("label", vector([F.col("stats")[n] for n in NAMES]))
    )
    rules = sorted(set().union(*(tree_rules(tree.toDebugString) for tree in forest.trees)))
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=PENALTY, maxIter=60).fit(
        cut_lineage(rows.select("label", vector([rule_column(r) for r in rules])))
    )
    weights = {r: float(w) for r, w in zip(rules, lasso.coefficients) if w}
    return QualityModel(float(lasso.intercept), weights)


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row for each document: ``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on).

    Only the text decides a score; a null text counts as empty.  ``held_out``
    marks the fold whose labels the model hasn't seen.
    """
    model = learn_quality(docs, labels)
    rows = with_statistics(docs.select("doc_id", "text"), F.col("text"))
    rows = rows.select("doc_id", in_test_fold(F.col("doc_id")).alias("held_out"), model.score().alias("score"))
    return rows.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those more likely of bad quality than good.  All columns stay, whatever their names."""
    model = learn_quality(docs, labels)
    rows = with_statistics(docs.select(F.struct("*").alias("doc")), F.col("doc.text"))
    return rows.filter(model.score() >= 0.5).select("doc.*")
