"""Fingerprints: edits and neighbours against plain Python, and likeness on texts of known likeness."""

import random
from hashlib import sha256

import numpy as np
import pytest

from bazaar.llm import fingerprints

SCHEMA = "doc_id bigint, text string, part string, next bigint"


def mark(text: str) -> str:
    return fingerprints.fingerprint([np.frombuffer(text.encode(), np.uint8)])


def invented_text(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices("abcdeéñ", k=rng.randrange(1, 9))) for _ in range(words))


def near(spark, pairs):
    rows = [(k, mark(a), mark(b)) for k, (a, b) in enumerate(pairs)]
    frame = spark.createDataFrame(rows, "k int, a string, b string")
    return [row["near"] for row in frame.select("k", fingerprints.likeness("a", "b").alias("near")).orderBy("k").collect()]


@pytest.mark.parametrize("ranges", ["1", "7"])
def test_edits_and_neighbours(spark, ranges):
    rng = random.Random(5)
    texts = [invented_text(rng, rng.choice([0, 1, 5, 80, 900])) for _ in range(60)] + [None, "", "😀é" * 9, "a" * 5000]
    docs = spark.createDataFrame([(k * 3, text, "clash", 1) for k, text in enumerate(texts)], SCHEMA)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", ranges)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = {row["doc_id"]: row for row in fingerprints.edited_fingerprints(docs.repartition(4)).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(found) == len(texts)
    for k, text in enumerate(texts):
        text, following, row = text or "", texts[k - 1] or "", found[k * 3]
        edited = text[: len(text) - len(text) // 3] + following[: len(text) // 3]
        assert row["n_chars"] == len(text)
        assert row["edited_sha256"] == sha256(edited.encode()).hexdigest()
        assert (row["fingerprint"], row["edited_fingerprint"]) == (mark(text), mark(edited))
        assert 0 <= row["near_next"] <= 1 and (row["near_edited"] == 1 or edited != text)


def test_one_document_and_none(spark):
    one = fingerprints.edited_fingerprints(spark.createDataFrame([(None, "abcabc", "", 1)], SCHEMA)).collect()
    assert [(r["doc_id"], r["edited_sha256"], r["near_next"]) for r in one] == [(None, sha256(b"abcaab").hexdigest(), 1.0)]
    assert fingerprints.edited_fingerprints(spark.createDataFrame([], SCHEMA)).collect() == []


def test_repeated_rows_are_their_own_neighbours(spark):
    rows = [(1, "some text", "", 1)] * 3 + [(2, "other words", "", 1)]
    found = fingerprints.edited_fingerprints(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(r["near_next"] == 1 for r in found) == [False, False, True, True]


def test_likeness_follows_what_texts_share(spark):
    rng = random.Random(9)
    pairs, shares = [], []
    for share in (1.0, 0.9, 0.6, 0.3, 0.0):
        for _ in range(20):
            a, b = invented_text(rng, 1000), invented_text(rng, 1000)
            pairs.append((a, a[: int(len(a) * share)] + b[: len(a) - int(len(a) * share)]))
            shares.append(share)
    found = near(spark, pairs)
    means = [np.mean(found[k : k + 20]) for k in range(0, 100, 20)]
    assert means[0] == 1 and means[-1] < 0.2
    assert all(abs(mean - share) < 0.12 for mean, share in zip(means, (1.0, 0.9, 0.6, 0.3, 0.1)))


def test_text_moved_along_stays_alike(spark):
    rng = random.Random(11)
    a = invented_text(rng, 800)
    assert near(spark, [(a, "A new first line.\n" + a), (a, a + a[:100])]) == pytest.approx([1, 1], abs=0.1)


def test_unlike_lengths_and_empty_texts(spark):
    a = invented_text(random.Random(1), 2000)
    assert near(spark, [("", ""), ("", a), (a, a * 9)]) == [1, 0, 0]


def test_pieces_don_t_change_a_fingerprint(monkeypatch):
    data = np.frombuffer((invented_text(random.Random(2), 900) + "z" * 400).encode(), np.uint8)
    whole = fingerprints.fingerprint([data])
    monkeypatch.setattr(fingerprints, "PIECE", 64)
    assert fingerprints.fingerprint([data]) == whole
    assert fingerprints.fingerprint([data[:5], data[5:5], data[5:1234], data[1234:]]) == whole
    assert fingerprints._length(data) == len(data.tobytes().decode())
    assert all(fingerprints._first(data, k) == len(data.tobytes().decode()[:k].encode()) for k in (0, 1, 63, 64, 65, 700, 10**6))
