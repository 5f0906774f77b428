"""Collocations against counting every phrase in plain Python."""

import random
import re
import tracemalloc
from collections import Counter
from itertools import batched
from types import SimpleNamespace

import pyarrow as pa

from bazaar.llm import collocations

SCHEMA = "doc_id bigint, text string, lang string, count string, rank int"


def counted(rows) -> dict[str, Counter]:
    """By language, how often every phrase of up to five words occurs; the empty one at every word."""
    counts = {}
    for text, lang in rows:
        own = counts.setdefault("und" if lang is None else lang, Counter())
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            own[()] += len(words)
            for n in range(1, 6):
                own.update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    return counts


def expected(rows, least, top):
    out = []
    for lang, f in counted(rows).items():
        frequent = {p for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {p[i:j] for p in frequent for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and f[p] >= f[p[i:j]]}
        ranked = []
        for p in frequent - inside:
            score, _, left, right = min((1000 * f[p] * f[()] // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            ranked.append((-score, -f[p], " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, f[()], -score))
    return sorted(out)


def invented_texts(seed: int, count: int) -> list[tuple]:
    """Texts made up for the test from few words, so that phrases repeat, with marks, odd spaces and a common pair."""
    rng = random.Random(seed)
    words = ["New", "york", "a", "b", "É", "ß", "x\x01", "the", "of", "B", "\x02"]
    ends = [" ", " ", " ", "  ", "\t", ", ", ".\n", " ! ", ""]
    texts = ["".join(("of the" if rng.random() < 0.3 else rng.choice(words)) + rng.choice(ends) for _ in range(rng.randrange(60))) for _ in range(count)]
    return [(text, rng.choice(["en", "en", "en", "fr", None])) for text in texts]


def counted_by_tasks(batches, least):
    """Rows of words, and of phrases of two words and more, as handed on if each batch is read by a task of its own."""
    words = pa.Table.from_batches([part for batch in batches for part in collocations._count_words(iter([batch]))])
    frequent = SimpleNamespace(value=collocations._numbered(words))
    runs = pa.Table.from_batches([part for batch in batches for part in collocations._count_runs(frequent)(iter([batch]))])
    runs = runs.sort_by([(name, "ascending") for name in ("last", "middle", "early")]).combine_chunks()
    phrases = [row for part in collocations._count_phrases(frequent, least)(iter(runs.to_batches())) for row in part.to_pylist()]
    return [{**row, "words": [row["word"]] if row["word"] else []} for row in words.to_pylist()], phrases


def test_equals_counting_every_phrase(spark):
    rows = [*invented_texts(1, 150), (None, "en"), ("", None), ("...", "xx"), ("of the " * 2000, "en")]
    docs = spark.createDataFrame([(k % 100, text, lang, "clash", 1) for k, (text, lang) in enumerate(rows)], SCHEMA)
    for least, top in ((2, 2000), (7, 5)):
        got = collocations.collocations(docs.repartition(5), least, top)
        assert sorted(map(tuple, got.collect())) == expected(rows, least, top)


def test_streams_cut_into_many_ranges(spark):
    rows = invented_texts(2, 80)
    docs = spark.createDataFrame([(k, text, lang, "", 1) for k, (text, lang) in enumerate(rows)], SCHEMA)
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(name, "false")
    try:
        assert sorted(map(tuple, collocations.collocations(docs, 3).collect())) == expected(rows, 3, 2000)
    finally:
        spark.conf.unset(name)


def test_no_documents(spark):
    assert collocations.collocations(spark.createDataFrame([], SCHEMA)).collect() == []


def test_long_texts_are_read_in_parts(monkeypatch):
    monkeypatch.setattr(collocations, "SLICE_BYTES", 40)
    rows = [*invented_texts(3, 20), ("word" * 100 + " of the " + "long" * 30 + " of the end", "en")]
    batch = pa.RecordBatch.from_pydict({"lang": [lang or "und" for _, lang in rows], "text": [text for text, _ in rows]})
    words, phrases = counted_by_tasks([batch], 1)
    found = {}
    for row in words + phrases:
        found.setdefault(row["lang"], Counter())[tuple(row["words"])] += row["count"]
    assert found == counted(rows)


def test_phrases_are_handed_on_once_however_many_tasks_read_the_texts():
    rows = invented_texts(4, 400)
    batches = [pa.RecordBatch.from_pydict({"lang": [lang or "und" for _, lang in part], "text": [text for text, _ in part]}) for part in batched(rows, 10)]
    _, phrases = counted_by_tasks(batches, 5)
    frequent = {(lang, p): a for lang, own in counted(rows).items() for p, a in own.items() if len(p) > 1 and a >= 5}
    assert len(frequent) > 100
    found = {(row["lang"], tuple(row["words"])): row["count"] for row in phrases}
    assert len(found) == len(phrases)
    assert {phrase: a for phrase, a in found.items() if a >= 5} == frequent
    # Besides, for each size, the phrases at both ends of what is read at once.
    assert len(phrases) <= len(frequent) + 2 * 4


def test_runs_handed_on_in_parts_are_counted_whole(monkeypatch):
    for name, size in (("SLICE_BYTES", 400), ("KEPT_RUNS", 300), ("SENT_RUNS", 7), ("READ_RUNS", 50)):
        monkeypatch.setattr(collocations, name, size)
    rows = invented_texts(5, 60)
    batch = pa.RecordBatch.from_pydict({"lang": [lang or "und" for _, lang in rows], "text": [text for text, _ in rows]})
    found = {}
    for row in sum(counted_by_tasks([batch], 1), []):
        found.setdefault(row["lang"], Counter())[tuple(row["words"])] += row["count"]
    assert found == counted(rows)


def test_memory_does_not_grow_with_the_texts_that_arrive_together(monkeypatch):
    monkeypatch.setattr(collocations, "SLICE_BYTES", 2000)
    monkeypatch.setattr(collocations, "KEPT_RUNS", 1000)
    texts = [text for text, _ in invented_texts(6, 100)]
    frequent = SimpleNamespace(value=(pa.array(["en"]), pa.array([b"of", b"the", b"a", b"york"])))
    counts, peaks = [], []
    for times in (1, 20):
        batch = pa.RecordBatch.from_pydict({"lang": ["en"] * len(texts) * times, "text": texts * times})
        tracemalloc.start()
        counts.append(sum(sum(part["count"].to_pylist()) for part in collocations._count_runs(frequent)(iter([batch]))))
        peaks.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
    assert counts[1] == 20 * counts[0] > 20_000
    assert peaks[1] < 2 * peaks[0]
