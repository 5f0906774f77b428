"""Quality rules weighed by weak supervision instead of being required all at once."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaar.llm.words import WHITE_SPACE, hash_words, mix, shingles, slices, split_words
from bazaar.sources.storage import cut_lineage

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_different_words", "n_capitals", "n_marks", "n_stops"]
WINDOW = 5
#: Share of good texts to expect before any rule votes.
GOOD_SHARE = 0.7

_OF = lambda characters: np.isin(np.arange(256), list(characters.encode()))
SYMBOLS, CAPITALS, MARKS, STOPS = _OF("#*$%&|<>"), _OF("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), _OF("!?"), _OF(".")
LINE_END = _OF("\n")


def count_words(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """The counts of each text of a slice, in the order of ``COUNTS``."""
    texts = len(offsets) - 1

    def within(marked: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(marked)])[bounds])

    starts, ends, first = split_words(data, offsets)
    hashes = hash_words(data, starts, ends)
    owner = np.repeat(np.arange(texts, dtype=np.uint64), np.diff(first))

    # Lines with a word; one that repeats an earlier line of its text has the same hash and text.
    breaks = np.flatnonzero(LINE_END[data])
    begin = np.unique(np.concatenate([offsets[:-1], breaks + 1]))
    text = np.searchsorted(offsets, begin, "right") - 1
    begin, text = begin[text < texts], text[text < texts]
    end = np.append(breaks, len(data))[np.searchsorted(breaks, begin)]
    end = np.minimum(end, offsets[text + 1])
    filled = np.searchsorted(starts, begin) < np.searchsorted(starts, end)
    line = mix(hash_words(data, begin[filled], end[filled]) + text[filled].astype(np.uint64))
    _, earliest = np.unique(line, return_index=True)
    lines = np.bincount(text[filled], minlength=texts)
    repeated_lines = lines - np.bincount(text[filled][earliest], minlength=texts)

    # Words that lie in a window of five words which the text holds twice or more.
    runs, run_first = shingles(hashes, first, WINDOW)
    counts = np.diff(run_first)
    runs = mix(runs + np.repeat(np.arange(texts, dtype=np.uint64), counts))
    ordered = np.sort(runs)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    again = np.flatnonzero(twice[np.minimum(np.searchsorted(twice, runs), len(twice) - 1)] == runs) if len(twice) else np.zeros(0, np.int64)
    place = again + np.repeat(first[:-1] - run_first[:-1], counts)[again]
    change = np.zeros(len(starts) + WINDOW + 1, np.int64)
    change[place] += 1
    change[place + WINDOW] -= 1
    covered = np.cumsum(change)[: len(starts)] > 0

    different = np.unique((owner << np.uint64(48)) | (hashes >> np.uint64(16))) >> np.uint64(48)
    letters = ((data & 0xC0) != 0x80) & ~WHITE_SPACE[data]
    return [
        np.diff(first),
        within(letters, offsets),
        within(SYMBOLS[data], offsets),
        repeated_lines,
        within(covered, first),
        lines,
        np.bincount(different.astype(np.int64), minlength=texts),
        *(within(kind[data], offsets) for kind in (CAPITALS, MARKS, STOPS)),
    ]


@F.arrow_udf(T.StructType([T.StructField(name, T.LongType()) for name in COUNTS]))
def text_counts(texts: pa.Array) -> pa.Array:
    """Counts of words, symbols, lines and repetitions of each text."""
    parts = [count_words(*part) for part in slices(texts)] or [[np.zeros(0, np.int64)] * len(COUNTS)]
    columns = [pa.array(np.concatenate(column).astype(np.int64)) for column in zip(*parts)]
    return pa.StructArray.from_arrays(columns, COUNTS)


def votes() -> dict[str, tuple[bool, Column]]:
    """The rules: whether each votes for a good text, and when it votes.  Otherwise it abstains."""
    c = {name: F.col(name) for name in COUNTS}
    n = c["n_words"]
    return {
        "symbols": (False, 10 * c["n_symbols"] > n),
        "marked_words": (False, 2 * (c["n_symbols"] + c["n_marks"]) > n),
        "shouting": (False, 2 * c["n_capitals"] > c["word_chars"]),
        "exclaiming": (False, 4 * c["n_marks"] > n),
        "repeated_windows": (False, 10 * c["n_repeat_words"] > n),
        "few_different_words": (False, (n >= 50) & (5 * c["n_different_words"] < n)),
        "repeated_lines": (False, 3 * c["n_dup_lines"] > c["n_lines"]),
        "word_length": (False, (2 * c["word_chars"] < 5 * n) | (c["word_chars"] > 14 * n)),
        "plain_prose": (True, (c["n_symbols"] == 0) & (c["n_marks"] * 20 < n) & (c["n_stops"] * 60 > n) & (c["n_different_words"] * 4 > n)),
    }


def rule_weights(fired: np.ndarray, texts: np.ndarray, good: np.ndarray) -> tuple[float, np.ndarray]:
    """Estimates by expectation-maximisation how far each rule's vote can be trusted.

    ``fired`` has a row for each combination of votes that occurs and a column
    for each rule, ``texts`` how many texts have it, ``good`` which rules vote
    for a good text.  Rounds estimate from the likely quality of all texts how
    often each rule's votes are right, and from that the quality anew.  A rule
    is never trusted less than chance, and one that abstains says nothing.
    Returns the log odds of a good text without any vote, and what each vote adds.
    """
    accuracy, prior = np.full(fired.shape[1], 0.8), GOOD_SHARE
    for _ in range(500):
        weights = np.where(good, 1, -1) * np.log(accuracy / (1 - accuracy))
        likely = 1 / (1 + np.exp(-(np.log(prior / (1 - prior)) + fired @ weights)))
        right = np.where(good, (likely * texts) @ fired, ((1 - likely) * texts) @ fired)
        before, accuracy = accuracy, np.maximum(0.5, (right + 0.8) / (texts @ fired + 1))
        if np.abs(accuracy - before).max(initial=0) < 1e-9:
            break
    return float(np.log(prior / (1 - prior))), np.where(good, 1, -1) * np.log(accuracy / (1 - accuracy))


def judge_quality(docs: DataFrame) -> DataFrame:
    """One row for each document: ``doc_id``, the counts, ``base_failed``, ``quality`` (0 to 1) and ``kept``.

    ``base_failed`` marks texts of fewer than ten words or with over a fifth of
    their words in repeated windows; they are never kept.  Others are kept if
    the rules' votes make a good text likelier than a bad one.  What each vote
    is worth comes from all documents: their combinations of votes, at most
    512, are counted on the cluster and weighed on the driver.  A null text
    counts as empty.
    """
    rows = cut_lineage(docs.select("doc_id", text_counts("text").alias("c")).select("doc_id", "c.*"))
    rules = votes()
    fired = F.array(*[when.cast("int") for _, when in rules.values()]).alias("fired")
    seen = rows.groupBy(fired).count().collect()
    good = np.array([for_good for for_good, _ in rules.values()])
    table = np.array([r["fired"] for r in seen], float).reshape(len(seen), len(rules))
    base, weights = rule_weights(table, np.array([r["count"] for r in seen], float), good)
    each = [F.when(when, float(w)).otherwise(0.0) for (_, when), w in zip(rules.values(), weights)]
    odds = reduce(Column.__add__, each, F.lit(base))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    rows = rows.withColumns({"base_failed": failed, "quality": 1 / (1 + F.exp(-odds))})
    return rows.withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= 0.5))
