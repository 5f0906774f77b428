"""Benchmark items that leaked into training documents, found by BM25 search over the items."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaar.llm.words import hash_words, shingles, slices, split_words

#: Documents are searched in overlapping passages; every segment of an item fits one of them whole.
PASSAGE_WORDS, PASSAGE_STEP, SEGMENT_WORDS = 96, 32, 64
#: Share of a segment's own BM25 score that a passage must reach to be looked at.
SCORE = 0.5
#: Share of the word triples of an item's question and of its answer that the document must hold.
OVERLAP = 0.6
#: One changed word breaks most triples of a short answer, so an item's end counts as well: its answer, and at least so many words.
CLOSING_WORDS = 10
#: An item with fewer words is looked for as it is, word for word.
SEARCHED_WORDS = 5
#: Item text in one index, which is sent to every executor.
INDEX_BYTES = 8_000_000
#: Segments in a block, which share one bound for each term.
BLOCK = 8
K1, B = 1.2, 0.75

#: Words for comparison are letters and digits in lower case; all other ASCII characters separate them.
BETWEEN = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

LEAKS = T.ArrayType(
    T.StructType(
        [
            T.StructField("item_id", T.LongType()),
            T.StructField("score", T.DoubleType()),
            T.StructField("question_overlap", T.DoubleType()),
            T.StructField("answer_overlap", T.DoubleType()),
            T.StructField("first_word", T.LongType()),
        ]
    )
)


def _hashed(texts: pa.Array):
    """Word hashes of each slice of ``texts``, and where each text's words begin."""
    for data, offsets in slices(pc.utf8_lower(pc.fill_null(texts, ""))):
        starts, ends, first = split_words(data, offsets, BETWEEN)
        yield hash_words(data, starts, ends), first


def _rows(begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places of the ranges ``begin`` to ``end``, and the number of the range that each is from."""
    size = end - begin
    source = np.repeat(np.arange(len(size)), size)
    return np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + np.repeat(begin, size), source


def _sums(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys and the sum of each one's values."""
    found, at = np.unique(keys, return_inverse=True)
    return found, np.bincount(at, values, len(found))


def question_and_answer(text: str) -> tuple[str, str]:
    """An item's question and its answer: what follows the last question mark, else the last sentence or line.

    An item of one sentence has its last third as the answer.
    """
    parts = re.split(r"(?<=\?)\s+(?!.*\?)", text, maxsplit=1, flags=re.S)
    if len(parts) < 2 or not re.search(r"\w", parts[1]):
        parts = re.split(r"(?:(?<=[.!?])\s+|\n+)(?=[^.!?\n]*\w[^.!?\n]*[.!?\s]*$)", text.strip(), maxsplit=1)
    if len(parts) < 2 or not re.search(r"\w", parts[0]):
        words = text.split()
        cut = len(words) - max(1, len(words) // 3)
        parts = [" ".join(words[:cut]), " ".join(words[cut:])]
    return parts[0], parts[1]


@dataclass
class ItemIndex:
    """Inverted index of item segments.  Scores are shares of a segment's own BM25 score, so 1 means all of it.

    ``postings`` has the segments and impacts of each term; ``blocks`` has the
    blocks of segments that hold a rare term and its highest impact in each.
    Terms are rare except the most common ones, as many as give no segment more
    than half of ``SCORE``; ``common`` is the most that they give within a block.
    ``parts`` has the word triples of question and answer; ``closings`` has the
    words of the answer and the triples of the item's last words.  ``short`` has,
    for each number of words, the whole items of that length and their ids.
    """

    items: list[int]
    item_of: np.ndarray
    terms: np.ndarray
    known: np.ndarray
    postings: tuple[np.ndarray, np.ndarray, np.ndarray]
    blocks: tuple[np.ndarray, np.ndarray, np.ndarray]
    rare: np.ndarray
    common: np.ndarray
    lengths: np.ndarray
    parts: list[tuple[tuple[int, np.ndarray], tuple[int, np.ndarray]]]
    closings: list[tuple[tuple[int, np.ndarray], tuple[int, np.ndarray]]]
    short: dict[int, tuple[np.ndarray, list[list[int]]]]

    @classmethod
    def build(cls, items: list[tuple[int, str]]) -> ItemIndex:
        words = [h[a:b] for h, first in _hashed(pa.array([t for _, t in items], pa.string())) for a, b in zip(first[:-1], first[1:])]
        short = {size: cls._whole_items(items, words, size) for size in {len(w) for w in words} if 0 < size < SEARCHED_WORDS}
        enough = [k for k, w in enumerate(words) if len(w) >= SEARCHED_WORDS]
        words, items = [words[k] for k in enough], [items[k] for k in enough]
        segments = [(k, part) for k, w in enumerate(words) for part in np.array_split(w, -(-len(w) // SEGMENT_WORDS))]
        item_of = np.array([k for k, _ in segments], np.int64)
        lengths = np.array([len(p) for _, p in segments], np.int64)
        flat = np.concatenate([p for _, p in segments]) if segments else np.zeros(0, np.uint64)
        terms, term = np.unique(flat, return_inverse=True)
        pairs, count = np.unique(term * max(1, len(segments)) + np.repeat(np.arange(len(segments)), lengths), return_counts=True)
        term, segment = np.divmod(pairs, max(1, len(segments)))
        holding = np.bincount(term, minlength=len(terms))
        rarity = np.log1p((len(segments) - holding + 0.5) / (holding + 0.5))[term]
        long = lengths[segment] / max(1.0, lengths.mean() if len(lengths) else 1.0)
        impact = rarity * count * (K1 + 1) / (count + K1 * (1 - B + B * long))
        impact /= np.bincount(segment, impact, len(segments))[segment]
        bounds = lambda of: np.searchsorted(of, np.arange(len(terms) + 1))
        rare, given, ends = np.ones(len(terms), bool), np.zeros(len(segments)), bounds(term)
        for one in np.argsort(-holding, kind="stable"):
            own = slice(ends[one], ends[one + 1])
            if (given[segment[own]] + impact[own]).max() <= SCORE / 2:
                given[segment[own]] += impact[own]
                rare[one] = False
        common = np.zeros(len(segments) // BLOCK + 1)
        np.maximum.at(common, np.arange(len(segments)) // BLOCK, given)
        own = rare[term]
        pair, at = np.unique(term[own] * len(common) + segment[own] // BLOCK, return_inverse=True)
        top = np.zeros(len(pair))
        np.maximum.at(top, at, impact[own])
        known = np.zeros(2**20, bool)
        known[terms & np.uint64(2**20 - 1)] = True
        parts, closings = [], []
        for _, text in items:
            own = [h for h, _ in _hashed(pa.array(question_and_answer(text), pa.string()))]
            cut = [f for _, f in _hashed(pa.array(question_and_answer(text), pa.string()))][0]
            parts.append(tuple(cls._grams(own[0][a:b]) for a, b in zip(cut[:-1], cut[1:])))
            closing = max(CLOSING_WORDS, cut[2] - cut[1])
            closings.append((cls._grams(own[0][cut[1] :], 1), cls._grams(own[0][-closing:])))
        return cls([i for i, _ in items], item_of, terms, known, (bounds(term), segment, impact),
                   (bounds(pair // len(common)), pair % len(common), top), rare, common,
                   np.array([len(w) for w in words], np.int64), parts, closings, short)

    @staticmethod
    def _whole_items(items: list[tuple[int, str]], words: list[np.ndarray], size: int) -> tuple[np.ndarray, list[list[int]]]:
        """The distinct items of ``size`` words as one hash each, ascending, and the ids of each."""
        ids: dict[int, list[int]] = {}
        for (item, _), own in zip(items, words):
            if len(own) == size:
                ids.setdefault(int(shingles(own, np.array([0, size]), size)[0][0]), []).append(item)
        return np.array(sorted(ids), np.uint64), [ids[run] for run in sorted(ids)]

    @staticmethod
    def _grams(words: np.ndarray, size: int = 3) -> tuple[int, np.ndarray]:
        """Runs of three words, or the run of all if there are fewer."""
        size = min(size, max(1, len(words)))
        return size, np.unique(shingles(words, np.array([0, len(words)]), size)[0])

    def search(self, hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Every passage and segment whose score reaches ``SCORE``: text, first word, item and score.

        As in block-max WAND, bounds decide which blocks of segments a passage
        is scored against, here for all passages at once: the highest impacts
        that its rare terms have in a block, and what common terms can add
        there at most.  A block is only passed over when that sum shows that no
        segment in it can reach the score, so none is lost.
        """
        at = np.flatnonzero(self.known[hashes & np.uint64(2**20 - 1)])
        term = np.minimum(np.searchsorted(self.terms, hashes[at]), len(self.terms) - 1)
        real = self.terms[term] == hashes[at]
        at, term = at[real], term[real]
        words = np.diff(first)
        steps = np.where(words, 1 + np.maximum(0, -(-(words - PASSAGE_WORDS) // PASSAGE_STEP)), 0)
        step, text = _rows(np.zeros(len(words), np.int64), steps)
        begin = first[text] + step * PASSAGE_STEP
        low, high = np.searchsorted(at, begin), np.searchsorted(at, np.minimum(begin + PASSAGE_WORDS, first[text + 1]))
        some = self.rare[term]
        rare, rare_at = term[some], at[some]
        found = [tuple(np.zeros(0, np.int64) for _ in range(3)) + (np.zeros(0),)]
        for own in np.array_split(np.arange(len(begin)), -(-len(begin) // 20_000) or 1):
            limits = begin[own], np.minimum(begin[own] + PASSAGE_WORDS, first[text[own] + 1])
            place, passage = _rows(*(np.searchsorted(rare_at, x) for x in limits))
            ends, block, top = self.blocks
            posting, pair = _rows(ends[rare[place]], ends[rare[place] + 1])
            width = len(self.common)
            alive, bound = _sums(passage[pair] * width + block[posting], top[posting])
            alive = alive[bound + self.common[alive % width] >= SCORE]
            left = np.unique(alive // width)
            place, passage = _rows(*(np.searchsorted(at, x[left]) for x in limits))
            passage, word = np.divmod(np.unique(left[passage] * len(self.terms) + term[place]), len(self.terms))
            ends, segment, impact = self.postings
            posting, pair = _rows(ends[word], ends[word + 1])
            inside = np.isin(passage[pair] * width + segment[posting] // BLOCK, alive)
            posting, passage = posting[inside], passage[pair[inside]]
            width = len(self.item_of) + 1
            match, score = _sums(passage * width + segment[posting], impact[posting])
            match, score = match[score >= SCORE], score[score >= SCORE]
            passage, segment = own[match // width], match % width
            found.append((text[passage], begin[passage], self.item_of[segment], score))
        return tuple(np.concatenate(x) for x in zip(*found))

    def leaks(self, hashes: np.ndarray, first: np.ndarray) -> list[list[dict]]:
        """For each text, the items whose question and answer it holds, best passage of each, and the short items in it."""
        out: list[dict[int, dict]] = [{} for _ in first[1:]]
        for text, begin, item, score in zip(*self.search(hashes, first)) if self.items else ():
            if score <= out[text].get(item, {"score": 0})["score"]:
                continue
            low = max(first[text], begin - self.lengths[item])
            near = hashes[low : min(first[text + 1], begin + PASSAGE_WORDS + self.lengths[item])]
            held = lambda part: float(np.isin(part[1], shingles(near, np.array([0, len(near)]), part[0])[0]).mean())
            shares = [held(part) for part in self.parts[item]]
            if shares[1] < OVERLAP <= shares[0]:
                shares[1] = max(shares[1], min(held(part) for part in self.closings[item]))
            if min(shares) >= OVERLAP:
                out[text][item] = {"item_id": self.items[item], "score": min(1.0, float(score)), "question_overlap": shares[0],
                                   "answer_overlap": shares[1], "first_word": int(begin - first[text])}
        found = [list(x.values()) for x in out]
        for text, item_id, place in self.short_items(hashes, first):
            found[text].append({"item_id": item_id, "score": 1.0, "question_overlap": 1.0, "answer_overlap": 1.0, "first_word": place})
        return [sorted(x, key=lambda leak: leak["item_id"]) for x in found]

    def short_items(self, hashes: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Text, item id and first word of the first place where a text holds all words of a short item in a row."""
        for size, (whole, ids) in self.short.items():
            runs, begin = shingles(hashes, first, size)
            at = np.flatnonzero(np.isin(runs, whole))
            text = np.searchsorted(begin, at, "right") - 1
            match, earliest = np.unique(text * len(whole) + np.searchsorted(whole, runs[at]), return_index=True)
            for one, place in zip(match, at[earliest]):
                text, which = divmod(int(one), len(whole))
                yield from ((text, item_id, int(place - begin[text])) for item_id in ids[which])


def _leaks_udf(index: Broadcast):
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("score", pa.float64()), ("question_overlap", pa.float64()),
                               ("answer_overlap", pa.float64()), ("first_word", pa.int64())]))

    @F.arrow_udf(LEAKS)
    def leaks(texts: pa.Array) -> pa.Array:
        return pa.array([x for hashes, first in _hashed(texts) for x in index.value.leaks(hashes, first)], kind)

    return leaks


def leaks_of(items: DataFrame) -> Column:
    """A column with the leaked items of ``text``: item, score, shares of question and answer held, first word.

    ``items`` has ``item_id`` and ``text``; items without an id or without words
    are left out, and one of fewer than five words leaks where a text holds
    exactly these in a row.  They are indexed in parts of a bounded size, each
    of which is sent to the executors; a document is read once for all.
    """
    items = items.select(F.col("item_id").cast("bigint").alias("item_id"), "text").dropna().distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-size // INDEX_BYTES) or 1
    found = []
    for part in range(parts):
        own = items.filter(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).orderBy("item_id", "text").collect()
        index = ItemIndex.build([(r.item_id, r.text) for r in own])
        if index.items or index.short:
            found.append(_leaks_udf(items.sparkSession.sparkContext.broadcast(index))("text"))
    return F.concat(*found) if found else F.array().cast(LEAKS)


def benchmark_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """One row for each document and benchmark item that it leaks.

    A null or empty text leaks nothing; repeated rows give repeated results.
    """
    found = docs.select("doc_id", "text").select("doc_id", F.explode(leaks_of(items)).alias("leak"))
    return found.select("doc_id", "leak.*")


def drop_leaking(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without those that hold a benchmark item; all columns stay, whatever their names."""
    return docs.filter(F.size(leaks_of(items)) == 0)
