"""Phrases whose words stand together far more often than their parts would by chance."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaar.llm.words import slices, split_words
from bazaar.sources.storage import cut_lineage

LONGEST = 5
#: Documents without a language count together under this name.
NO_LANGUAGE = "und"
#: No phrase reaches over these marks; space and tab separate words inside a piece.
MARKS = np.isin(np.arange(256), list(b".,;:!?\x0a\x0b\x0c\x0d"))
BETWEEN = MARKS | np.isin(np.arange(256), list(b"\x20\x09"))
LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256)).astype(np.uint8)
#: Text whose phrases are found in one go.
SLICE_BYTES = 2_000_000
#: Runs of words that a task gathers and puts in order before it hands them on; more at once leave fewer and more alike rows.
KEPT_RUNS = 4_000_000
#: Runs handed on in one batch, and runs in order whose phrases are counted in one go.
SENT_RUNS, READ_RUNS = 100_000, 500_000


def _stretches(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """The texts in slices of bounded size: bytes, offsets, the text of each part, and the words it repeats.

    A text above the size is cut between words.  Each further part starts with
    the last words of the one before it, so that no phrase is lost; these
    words are not counted again.
    """
    seen = 0
    for data, offsets in slices(texts, SLICE_BYTES):
        data = LOWER[data]
        if len(offsets) > 2 or len(data) <= 2 * SLICE_BYTES:
            yield data, offsets, seen + np.arange(len(offsets) - 1), np.zeros(len(offsets) - 1, np.int64)
        else:
            start = end = repeated = 0
            while end < len(data):
                gap = end = min(end + SLICE_BYTES, len(data))
                while gap < len(data) and not BETWEEN[data[gap : gap + SLICE_BYTES]].any():
                    gap += SLICE_BYTES
                end = gap + int(np.argmax(BETWEEN[data[gap : gap + SLICE_BYTES]])) if gap < len(data) else len(data)
                part = data[start:end]
                yield part, np.array([0, len(part)]), np.array([seen]), np.array([repeated])
                again = split_words(part, np.array([0, len(part)]), BETWEEN)[0][1 - LONGEST :]
                start, repeated = (start + int(again[0]), len(again)) if len(again) else (end, 0)
        seen += len(offsets) - 1


class _Words:
    """The words of one slice, and how many words stand before each in its piece."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, repeated: np.ndarray):
        starts, ends, first = split_words(data, offsets, BETWEEN)
        counts = np.diff(first)
        self.text = np.repeat(np.arange(len(counts)), counts)
        borders = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int32)
        letters = data[~BETWEEN[data]]
        self.words = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(borders), pa.py_buffer(letters)])
        numbers = np.arange(len(starts))
        place = numbers - first[:-1][self.text]
        self.new = place >= repeated[self.text]
        marks = np.concatenate([[0], np.cumsum(MARKS[data])])
        joined = np.zeros(len(place), bool)
        joined[1:] = (place[1:] > 0) & (marks[starts[1:]] == marks[ends[:-1]])
        self.before = numbers - np.maximum.accumulate(np.where(joined, 0, numbers)) if len(numbers) else numbers


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each word occurs in a slice by language; the empty word stands for all of them."""
    for batch in batches:
        langs = batch["lang"].dictionary_encode()
        for data, offsets, texts, repeated in _stretches(batch["text"]):
            words = _Words(data, offsets, repeated)
            lang = langs.indices.to_numpy()[texts]
            distinct = words.words.dictionary_encode()
            size = max(len(distinct.dictionary), 1)
            both = lang[words.text].astype(np.int64) * size + distinct.indices.to_numpy()
            both, counts = np.unique(both[words.new], return_counts=True)
            totals = np.bincount(lang, np.bincount(words.text[words.new], minlength=len(texts))).astype(np.int64)
            present = np.unique(lang)
            yield pa.RecordBatch.from_arrays(
                [
                    langs.dictionary.take(pa.array(np.concatenate([both // size, present]))).cast(pa.string()),
                    pa.concat_arrays([distinct.dictionary.take(pa.array(both % size)), pa.array([b""] * len(present), pa.binary())]).cast(pa.string()),
                    pa.array(np.concatenate([counts, totals[present]])),
                ],
                ["lang", "word", "count"],
            )


def _summed(runs: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The runs in order with their counts, in small batches; equal ones are one row, or two where a batch ends between them."""
    order = np.lexsort(runs[::-1])
    for start in range(0, len(order), SENT_RUNS):
        part = runs[:, order[start : start + SENT_RUNS]]
        first = np.flatnonzero(np.concatenate([[True], (part[:, 1:] != part[:, :-1]).any(axis=0)]))
        columns = [*part[:, first], np.diff(first, append=part.shape[1])]
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in columns], ["last", "middle", "early", "count"])


def _count_runs(frequent: Broadcast):
    """Counts the runs of frequent words that end at each word: it and up to four before it, the last one first.

    A run is the numbers of its language and words, two to a column; 0 stands after its end.
    Runs fill one array of fixed size, so memory doesn't grow with the texts that arrive together.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        langs, vocabulary = frequent.value
        kept, filled = np.empty((3, KEPT_RUNS), np.int64), 0
        for batch in batches:
            lang = pc.index_in(batch["lang"].cast(pa.string()), langs).to_numpy()
            for data, offsets, texts, repeated in _stretches(batch["text"]):
                words = _Words(data, offsets, repeated)
                number = pc.index_in(words.words, vocabulary).fill_null(-1).to_numpy().astype(np.int64) + 1
                run = [lang[texts][words.text].astype(np.int64), number]
                for step in range(1, LONGEST):
                    earlier = np.concatenate([np.zeros(step, np.int64), number])[: len(number)]
                    run.append(np.where((words.before >= step) & (run[-1] > 0), earlier, 0))
                run = np.stack(run)[:, words.new & (run[2] > 0)]
                run = run[::2] << 32 | run[1::2]
                while run.shape[1]:
                    part, run = np.split(run, [KEPT_RUNS - filled], axis=1)
                    kept[:, filled : filled + part.shape[1]] = part
                    filled += part.shape[1]
                    if filled == KEPT_RUNS:
                        yield from _summed(kept)
                        filled = 0
        yield from _summed(kept[:, :filled])

    return count


def _count_phrases(frequent: Broadcast, least: int):
    """Counts the phrases of two words and more in runs that come in order.

    Runs that end in the same phrase follow each other.  A phrase at either
    end of what is read at once may go on beyond it, so it is handed on with
    the count so far; any other is complete, and handed on only if frequent.
    """

    def phrases(batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        langs, vocabulary = frequent.value
        columns = [np.concatenate([batch[name].to_numpy() for batch in batches]) for name in ("last", "middle", "early", "count")]
        run = [half for column in columns[:3] for half in (column >> 32, column & 0xFFFFFFFF)]
        differs = run[0][1:] != run[0][:-1]
        differs |= run[1][1:] != run[1][:-1]
        for size in range(2, LONGEST + 1):
            differs |= run[size][1:] != run[size][:-1]
            first = np.flatnonzero(np.concatenate([[True], differs]))
            counts = np.add.reduceat(columns[3], first)
            wanted = counts >= least
            wanted[[0, -1]] = True
            wanted &= run[size][first] > 0
            first = first[wanted]
            words = np.stack([run[k][first] - 1 for k in range(size, 0, -1)], axis=1)
            borders = pa.array(np.arange(len(first) + 1) * size, pa.int32())
            words = pa.ListArray.from_arrays(borders, vocabulary.take(pa.array(words.ravel())).cast(pa.string()))
            yield pa.RecordBatch.from_arrays([langs.take(pa.array(run[0][first])), words, pa.array(counts[wanted])], ["lang", "words", "count"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = []
        for batch in batches:
            kept += [batch] if batch.num_rows else []
            if sum(b.num_rows for b in kept) > READ_RUNS:
                yield from phrases(kept)
                kept = []
        if kept:
            yield from phrases(kept)

    return count


def _numbered(words: pa.Table) -> tuple[pa.Array, pa.Array]:
    """The languages and the frequent words of all of them; places in these lists are their numbers."""
    return pc.unique(words["lang"]).cast(pa.string()), pc.unique(words["word"]).cast(pa.binary())


def frequent_phrases(docs: DataFrame, least: int = 100) -> DataFrame:
    """Every phrase of up to five words that occurs ``least`` times in a language: ``lang``, ``words``, ``count``.

    A row without words has the number of all words of the language.

    Words are counted first.  The frequent ones are numbered, and every task
    gets the list; it is as long as the vocabulary in use, not as the corpus.
    Then each place in the texts gives one run of up to five frequent words,
    equal ones added up.  In order, runs with the same last words stand
    together, so reading them once gives the exact counts of all phrases.
    What is shuffled grows with the number of words, whatever share of the phrases is frequent.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(NO_LANGUAGE)).alias("lang"), "text")
    words = texts.mapInArrow(_count_words, "lang string, word string, count bigint").groupBy("lang", "word").agg(F.sum("count").alias("count"))
    words = cut_lineage(words.filter((F.col("count") >= least) | (F.col("word") == "")))
    frequent = docs.sparkSession.sparkContext.broadcast(_numbered(words.select("lang", "word").toArrow()))
    order = ["last", "middle", "early"]
    runs = texts.mapInArrow(_count_runs(frequent), "last bigint, middle bigint, early bigint, count bigint")
    runs = runs.repartitionByRange(*order).sortWithinPartitions(*order)
    phrases = runs.mapInArrow(_count_phrases(frequent, least), "lang string, words array<string>, count bigint")
    phrases = phrases.groupBy("lang", "words").agg(F.sum("count").alias("count")).filter(F.col("count") >= least)
    single = F.when(F.col("word") == "", F.array().cast("array<string>")).otherwise(F.array("word"))
    return cut_lineage(phrases.unionByName(words.select("lang", single.alias("words"), "count")))


def _in_step(phrases: DataFrame, order: Column) -> DataFrame:
    """Reads the stream of counts in one order, and adds to each phrase the counts of its beginnings in that order.

    A beginning stands before all its extensions, so the last phrase of ``k``
    words that went by is the beginning of ``k`` words.  An extension that
    occurs as often as the phrase is its only one, and comes right after it.
    Adds ``parts``, the counts by ``k``, and ``extended``, whether there is such an extension.

    The stream is cut into ranges; what the ranges before one have left over
    is carried into it, so a very common beginning doesn't keep a stream in one task.
    """
    place = F.struct("lang", "order")
    stream = phrases.withColumn("order", order).repartitionByRange("lang", "order").sortWithinPartitions("lang", "order")
    stream = cut_lineage(stream.withColumn("range", F.spark_partition_id()))
    sizes = range(1, LONGEST)
    of_size = lambda k: F.when(F.size("order") == k, F.col("count"))
    here = Window.partitionBy("range").orderBy("lang", "order")
    follower = F.struct("lang", "order", "count")

    # One row for each range.
    left = stream.groupBy("range").agg(
        F.min(follower).alias("opening"), *(F.max_by(of_size(k), F.when(F.size("order") == k, place)).alias(f"left_{k}") for k in sizes)
    )
    ranges = Window.orderBy("range")
    carried = left.select(
        "range",
        F.lead("opening").over(ranges).alias("next_opening"),
        *(F.last(f"left_{k}", True).over(ranges.rowsBetween(Window.unboundedPreceding, -1)).alias(f"left_{k}") for k in sizes),
    )
    so_far = here.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    seen = stream.withColumns({f"seen_{k}": F.last(of_size(k), True).over(so_far) for k in sizes} | {"follower": F.lead(follower).over(here)})
    seen = seen.join(F.broadcast(carried), "range")
    following = F.coalesce("follower", "next_opening")
    extends = (
        (following["lang"] == F.col("lang"))
        & (F.slice(following["order"], 1, F.size("order")) == F.col("order"))
        & (following["count"] == F.col("count"))
    )
    return seen.select(
        *phrases.columns,
        F.array(*(F.coalesce(f"seen_{k}", f"left_{k}") for k in sizes)).alias("parts"),
        F.coalesce(extends, F.lit(False)).alias("extended"),
    )


def collocations(docs: DataFrame, least: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` collocations of each language: phrases of two to five words that occur ``least`` times.

    Words are what white space and the marks ``.,;:!?`` separate, in lower case
    for A to Z; phrases don't reach over a mark or a line's end.  For every way
    to cut a phrase in two, the score is 1000 times how much more often it
    occurs than its two parts would meet by chance, rounded down.  The cut
    with the lowest score counts (the first, if several tie), with the counts
    ``l`` and ``r`` of its parts.  A phrase is left out if a longer one that contains it occurs as often.

    Returns ``lang`` (null: ``und``), ``rank``, ``phrase``, its count ``a``, ``l``,
    ``r``, the number ``n`` of the language's words, and ``score``, by falling
    score, falling count and the phrase's bytes.  Null and empty texts have no
    words; repeated rows count each time; other columns are ignored.

    Counts are kept as two streams, in order of the phrases' first and last
    words; beginnings, endings and extensions are found by reading each stream
    once in its order, without hash tables or joins of phrases.
    """
    phrases = frequent_phrases(docs, least)
    totals = phrases.filter(F.size("words") == 0).select("lang", F.col("count").alias("n"))
    phrases = phrases.filter(F.size("words") > 0)
    forward = _in_step(phrases, F.col("words")).withColumnsRenamed({"parts": "beginnings", "extended": "extended_right"})
    both = _in_step(forward, F.reverse("words")).withColumnRenamed("parts", "endings")
    candidates = both.filter((F.size("words") > 1) & ~F.col("extended") & ~F.col("extended_right")).join(totals, "lang")

    exact = lambda column: column.cast("decimal(16,0)")

    def cut(k: int) -> Column:
        begins, ends = F.col("beginnings")[k - 1], F.get("endings", F.size("words") - k - 1)
        chance = exact(begins) * exact(ends)
        together = F.lit(1000).cast("decimal(4,0)") * exact(F.col("count")) * exact(F.col("n"))
        score = F.call_function("div", together, chance)
        return F.when(F.size("words") > k, F.struct(score.alias("score"), F.lit(k).alias("k"), begins.alias("l"), ends.alias("r")))

    best = candidates.withColumn("cut", F.least(*(cut(k) for k in range(1, LONGEST))))
    best = best.select("lang", F.array_join("words", " ").alias("phrase"), F.col("count").alias("a"), "cut.l", "cut.r", "n", "cut.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = best.withColumn("rank", F.row_number().over(order).cast("bigint")).filter(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
