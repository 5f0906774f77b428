"""Fingerprints that show how much two texts have in common, by context-triggered piecewise hashing."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaar.llm.words import mix
from bazaar.sources.storage import cut_lineage

#: A chunk ends where the hash of the last 7 bytes says so, whatever stands before them.
WINDOW = 7
#: A signature has one letter for each chunk, and at most so many.
CHUNKS = 64
#: Bytes of a text that are hashed at a time.
PIECE = 2**20

_LETTERS = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", np.uint8)
_WORD = 2**64
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, _WORD)


def _powers(base: int) -> np.ndarray:
    steps = np.full(PIECE + WINDOW + 1, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


_POWERS, _INVERSES = _powers(_BASE), _powers(_INVERSE)


def fingerprint(parts: list[np.ndarray]) -> str:
    """The fingerprint of a text, given as consecutive arrays of its UTF-8 bytes: ``size:signature:signature``.

    Chunks end after bytes whose rolling hash ends in ``size`` zero bits, so
    they are 2 ** ``size`` bytes long on average; ``size`` is the smallest that
    leaves at most 64 chunks.  The second signature is that of the next size,
    for comparison with texts about half or twice as long.  The text is read in
    pieces of bounded size, and only possible chunk ends are kept.
    """
    total = sum(map(len, parts))
    lowest = max(0, (total // (4 * CHUNKS)).bit_length())
    mask = np.uint64(2**lowest - 1)
    # Sums of byte * base ** place up to a chunk's ends give the chunk's own hash as a difference.
    ends, zeros, sums, shifts = [], [], [], []
    done, so_far, context = 0, 0, np.zeros(0, np.uint8)
    for part in parts if total > PIECE else [np.concatenate(parts)]:
        for start in range(0, len(part), PIECE):
            data = np.concatenate([context, part[start : start + PIECE]])
            known, offset = len(context), done - len(context)
            local = np.zeros(len(data) + 1, np.uint64)
            np.cumsum((data + np.uint64(1)) * _POWERS[: len(data)], out=local[1:])
            begin = np.maximum(np.arange(known + 1, len(data) + 1) - WINDOW, 0)
            rolling = mix((local[known + 1 :] - local[begin]) * _INVERSES[begin])
            found = np.flatnonzero((rolling & mask) == 0)
            hit = rolling[found]
            zeros.append(np.bitwise_count((hit & (~hit + np.uint64(1))) - np.uint64(1)))
            ends.append(found + done + 1)
            scale = np.uint64(pow(_BASE, offset, _WORD))
            sums.append((local[found + known + 1] - local[known]) * scale + np.uint64(so_far))
            shifts.append(_INVERSES[found + known + 1] * np.uint64(pow(_INVERSE, offset, _WORD)))
            so_far = (so_far + (int(local[-1]) - int(local[known])) * int(scale)) % _WORD
            done += len(data) - known
            context = data[-(WINDOW - 1) :]
    ends, zeros, sums, shifts = map(np.concatenate, (ends, zeros, sums, shifts)) if ends else [np.zeros(0, np.uint64)] * 4
    size = lowest
    while np.count_nonzero((zeros >= size) & (ends < total)) >= CHUNKS:
        size += 1
    signatures = []
    for level in (size, size + 1):
        at = np.flatnonzero((zeros >= level) & (ends < total))
        sum_at = np.concatenate([np.zeros(1, np.uint64), sums[at], np.array([so_far], np.uint64)])
        shift = np.concatenate([np.ones(1, np.uint64), shifts[at]])
        letters = _LETTERS[(mix(np.diff(sum_at) * shift) >> np.uint64(58)).astype(np.int64)]
        signatures.append(letters.tobytes().decode() if total else "")
    return f"{size}:{signatures[0]}:{signatures[1]}"


def likeness(a: str, b: str) -> Column:
    """How alike the texts behind two columns of fingerprints are, from 0 to 1.

    That is the share of chunks that needn't be edited to turn one signature
    into the other, of signatures with the same chunk size.  Without a common
    size, one text is at least about four times as long, and the result is 0.
    """
    left, right = F.split(a, ":"), F.split(b, ":")
    apart = left[0].cast("int") - right[0].cast("int")
    mine = F.when(apart.isin(0, 1), left[1]).when(apart == -1, left[2])
    other = F.when(apart.isin(0, -1), right[1]).when(apart == 1, right[2])
    longest = F.greatest(F.length(mine), F.length(other), F.lit(1))
    return F.coalesce(1 - F.levenshtein(mine, other) / longest, F.lit(0.0))


def _views(texts: pa.Array) -> list[np.ndarray]:
    """The UTF-8 bytes of each text (null: none), without copying them."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    return [data[a:b] for a, b in zip(offsets[:-1], offsets[1:])]


def _length(text: np.ndarray) -> int:
    """Code points of a text."""
    return sum(int(np.count_nonzero(text[k : k + PIECE].view(np.int8) >= -64)) for k in range(0, len(text), PIECE))


def _first(text: np.ndarray, points: int) -> int:
    """Bytes of the first ``points`` code points of a text, or of all if it has fewer."""
    for start in range(0, len(text), PIECE):
        begins = text[start : start + PIECE].view(np.int8) >= -64
        inside = int(np.count_nonzero(begins))
        if points < inside:
            return start + int(np.flatnonzero(begins)[points])
        points -= inside
    return len(text)


def _edited(text: np.ndarray, following: np.ndarray) -> tuple[str, str]:
    """Digest and fingerprint of a text whose last third gives way to the beginning of another."""
    length = _length(text)
    parts = [text[: _first(text, length - length // 3)], following[: _first(following, length // 3)]]
    digest = hashlib.sha256()
    for part in parts:
        digest.update(part)
    return digest.hexdigest(), fingerprint(parts)


_ROW = "doc_id bigint, n_chars bigint, fingerprint string, edited_sha256 string, edited_fingerprint string, next_fingerprint string"


def _walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compares each row with the next one; the partition's first and last text go along for its neighbours."""
    held, mark = None, None
    opening = True

    def rows(ids: pa.Array, texts: pa.Array, last: bool) -> pa.RecordBatch:
        nonlocal opening, mark
        views = _views(texts)
        marks = [mark or fingerprint([views[0]])] + [fingerprint([v]) for v in views[1:]]
        mark = marks[-1]
        edited = [_edited(a, b) for a, b in zip(views[:-1], views[1:])]
        own = len(views) if last else len(views) - 1
        missing = [None] * (own - len(edited))
        first, opening = (texts[0].as_py() or "" if opening else None), False
        return pa.RecordBatch.from_pydict({
            "doc_id": ids[:own],
            "n_chars": pa.array(map(_length, views[:own]), pa.int64()),
            "fingerprint": marks[:own],
            "edited_sha256": pa.array([e[0] for e in edited] + missing, pa.string()),
            "edited_fingerprint": pa.array([e[1] for e in edited] + missing, pa.string()),
            "next_fingerprint": pa.array(marks[1:] + missing, pa.string()),
            "opening": pa.array([first] + [None] * (own - 1), pa.large_string()),
            "closing": pa.array([None] * (own - 1) + [texts[-1].as_py() or "" if last else None], pa.large_string()),
        })

    for batch in batches:
        if not len(batch):
            continue
        if held is not None:
            batch = pa.concat_batches([held, batch])
        if len(batch) > 1:
            yield rows(batch["doc_id"], batch["text"], False)
        held = batch.slice(len(batch) - 1)
    if held is not None:
        yield rows(held["doc_id"], held["text"], True)


def _edited_column(texts: pa.Array, following: pa.Array) -> pa.Array:
    edited = [_edited(a, b) for a, b in zip(_views(texts), _views(following))]
    return pa.StructArray.from_arrays([pa.array([e[k] for e in edited], pa.string()) for k in (0, 1)], ["edited_sha256", "edited_fingerprint"])


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """How the fingerprint of every document holds up against an edit, and against another document.

    The edit replaces the last third of a text's characters by the first as
    many of the next document, in descending order of ``doc_id``; the last
    document takes those of the first.  Returns ``doc_id``, ``n_chars``,
    ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, and the likeness
    ``near_edited`` to the edited text and ``near_next`` to the next document.

    A null text is empty, and empty texts are fully alike.  Null ids come last;
    rows with the same id follow each other in order of their texts' hashes, so
    repeated rows are next to each other.  A single document is its own next.
    Other columns are ignored.

    Texts are shuffled once, into ranges of ids.  Only each range's first and
    last text are joined afterwards.
    """
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", F.xxhash64("text").alias("tie"))
    order = [F.col("doc_id").desc_nulls_last(), F.col("tie"), F.col("text")]
    rows = rows.repartitionByRange(*order[:2]).sortWithinPartitions(*order).select("doc_id", "text")
    done = rows.mapInArrow(_walk, f"{_ROW}, opening string, closing string").withColumn("part", F.spark_partition_id())
    done = cut_lineage(done)
    complete = done.filter("closing IS NULL")

    openings = done.filter("opening IS NOT NULL").select(F.col("part").alias("next"), "opening", F.col("fingerprint").alias("next_fingerprint"))
    # One number for each partition.
    parts = openings.select(F.col("next").alias("part"))
    following = F.coalesce(F.lead("part").over(Window.orderBy("part")), F.min("part").over(Window.partitionBy()))
    edges = done.filter("closing IS NOT NULL").drop("edited_sha256", "edited_fingerprint", "next_fingerprint", "opening")
    edges = edges.join(parts.withColumn("next", following), "part").join(openings, "next")
    edited = F.arrow_udf(_edited_column, "edited_sha256 string, edited_fingerprint string")
    edges = edges.withColumn("edited", edited("closing", "opening")).select("*", "edited.*")

    names = [column.split()[0] for column in _ROW.split(", ")]
    return complete.select(names).union(edges.select(names)).select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        "fingerprint",
        "edited_fingerprint",
        likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
        likeness("fingerprint", "next_fingerprint").alias("near_next"),
    )
