"""Words and word shingles of many texts at once.

A batch of texts reaches a Python task as one UTF-8 buffer with offsets.  The
functions here find and hash every word of that buffer with array operations,
so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text handled in one go; one longer text is a slice of its own.
SLICE_BYTES, SLICE_TEXTS = 4_000_000, 2**16
#: The white space that separates words: tab to carriage return, and the space.
WHITE_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


def slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The texts in order, in slices of bounded size: UTF-8 bytes and the offset of each text (null: empty)."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
        last = min(last, first + SLICE_TEXTS)
        own = offsets[first : last + 1]
        yield data[own[0] : own[-1]], own - own[0]
        first = last


def split_words(data: np.ndarray, offsets: np.ndarray, between: np.ndarray = WHITE_SPACE):
    """Start and end byte of every word, and where each text's words begin in that list.

    ``between`` says for each byte value whether it separates words; the end of a text always does.
    """
    word = np.zeros(len(data) + 1, bool)
    word[:-1] = ~between[data]
    begins, ends = word[:-1].copy(), word[:-1].copy()
    begins[1:] &= ~word[:-2]
    ends &= ~word[1:]
    edges = offsets[1:-1][offsets[1:-1] < len(data)]
    begins[edges] = word[edges]
    edges = offsets[1:][offsets[1:] > 0] - 1
    ends[edges] = word[edges]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit values over all bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, most: int = SLICE_BYTES) -> np.ndarray:
    """A 64-bit hash of each word, the same wherever the word stands.

    Words are hashed in pieces of about ``most`` bytes, so that a very long
    text needs little more memory than its hashes; a longer word is added up
    from pieces of its own.
    """
    hashes, word = np.zeros(len(starts), np.uint64), 0
    while word < len(starts):
        low = starts[word]
        last = int(np.searchsorted(ends, low + most, "right"))
        if last > word:
            own = slice(word, last)
            hashes[own] = _word_sums(data[low : ends[last - 1]], starts[own] - low, ends[own] - low)
        else:
            last, total = word + 1, 0
            for place in range(low, ends[word], most):
                piece = data[place : min(place + most, ends[word])]
                total += int(_word_sums(piece, np.array([0]), np.array([len(piece)]))[0]) * pow(_BASE, int(place - low), 2**64)
            hashes[word] = total % 2**64
        word = last
    return mix(hashes)


def _word_sums(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The sum of ``byte * base**place`` of each word, places counted from its start.

    Sums up to every place of ``data`` give each word's own sum as a
    difference, which is then moved back to the start of the buffer.
    """
    powers = np.full(len(data) + 1, _BASE, np.uint64)
    powers[0] = 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data + np.uint64(1)) * np.cumprod(powers, dtype=np.uint64)[:-1], out=sums[1:])
    powers[1:] = _INVERSE
    return (sums[ends] - sums[starts]) * np.cumprod(powers, dtype=np.uint64)[starts]


def shingles(hashes: np.ndarray, first: np.ndarray, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every run of ``size`` words, and where each text's runs begin.

    A text with fewer words gives one run of all of them; one without words gives none.
    """
    words = np.diff(first)
    runs = np.where(words == 0, 0, np.maximum(words - size + 1, 1))
    begin = np.concatenate([[0], np.cumsum(runs)])
    place = np.arange(begin[-1]) + np.repeat(first[:-1] - begin[:-1], runs)
    end = np.repeat(first[1:], runs)
    values = np.zeros(len(place), np.uint64)
    for step in range(size):
        at = place + step
        values = values * np.uint64(_BASE) + np.where(at < end, hashes[np.minimum(at, len(hashes) - 1)], np.uint64(0))
    return mix(values), begin


def lists(values: np.ndarray, begin: np.ndarray) -> pa.Array:
    """One list of 64-bit integers for each text."""
    return pa.ListArray.from_arrays(pa.array(begin.astype(np.int32)), pa.array(values.view(np.int64)))
