"""Token counts of documents, from the pieces of each distinct word."""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.llm.tokens import WordTokens
from bazaar.sources.storage import new_run_dir

#: Distinct words of a chunk of documents, beyond which the next chunk begins.
CHUNK_WORDS = 1_000_000
CHUNK = pa.schema(
    [
        ("chunk", pa.int64()),
        ("doc_id", pa.list_(pa.int64())),
        ("n_bytes", pa.list_(pa.int64())),
        ("n_words", pa.list_(pa.int64())),
        ("steps", pa.binary()),
        ("times", pa.binary()),
        ("words", pa.list_(pa.binary())),
    ]
)


def squeezed(values: np.ndarray) -> bytes:
    """Numbers below 2**32, compressed; their high bytes, mostly 0, stand together."""
    return zlib.compress(np.ascontiguousarray(values.astype("<u4").view(np.uint8).reshape(-1, 4).T), 1)


def restored(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zlib.decompress(data), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel().astype(np.int64)


def chunk_frequencies(parts: int):
    """Word frequencies of chunks of documents.

    A chunk lists its distinct words once, dealt to ``parts`` by their hash.
    For each document it has the number of its distinct words, and for each of
    those the place in that list (as the distance from the one before) and how
    often the document has it.
    """

    def packed(chunk: int, seen: dict, ids: list, sizes: list, counts: list, places: list, times: list) -> pa.RecordBatch:
        words = list(seen)
        part = np.fromiter((zlib.crc32(word) % parts for word in words), np.int64, len(words))
        order = np.argsort(part, kind="stable")
        place = np.empty(len(words), np.int64)
        place[order] = np.arange(len(words))
        place = place[np.concatenate(places)]
        inside = np.lexsort((place, np.repeat(np.arange(len(counts)), counts)))
        place, first = place[inside], (np.cumsum(counts) - counts)[np.array(counts) > 0]
        steps = np.diff(place, prepend=0)
        steps[first] = place[first]
        ends = np.searchsorted(part[order], np.arange(parts + 1))
        dealt = [zlib.compress(b" ".join([words[k] for k in order[a:b]]), 1) for a, b in zip(ends[:-1], ends[1:])]
        columns = [chunk, ids, sizes, counts, squeezed(steps), squeezed(np.concatenate(times)[inside]), dealt]
        return pa.RecordBatch.from_arrays([pa.array([c], field.type) for c, field in zip(columns, CHUNK)], schema=CHUNK)

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, seen, lists = TaskContext.get().partitionId() << 32, {}, ([], [], [], [], [])
        ids, sizes, counts, places, times = lists
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"].cast(pa.binary())):
                text = text.as_py() or b""
                found = Counter(text.split())
                ids.append(doc_id.as_py())
                sizes.append(len(text))
                counts.append(len(found))
                places.append(np.array([seen.setdefault(word, len(seen)) for word in found], np.int64))
                times.append(np.fromiter(found.values(), np.int64, len(found)))
                if len(seen) >= CHUNK_WORDS:
                    yield packed(chunk, seen, *lists)
                    chunk += 1
                    for kept in (seen, *lists):
                        kept.clear()
        if ids:
            yield packed(chunk, seen, *lists)

    return chunks


def count_pieces(path: str):
    """Replaces words by the number of their tokens, which is counted once for each distinct word."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = WordTokens(path)
        for batch in batches:
            pieces = []
            for words in batch["words"]:
                found = zlib.decompress(words.as_py()).split()
                pieces.append(squeezed(np.fromiter((len(tokens[word]) // tokens.width for word in found), np.int64, len(found))))
            yield pa.RecordBatch.from_arrays([batch["chunk"], batch["part"], pa.array(pieces, pa.binary())], ["chunk", "part", "pieces"])

    return counted


def sum_pieces(chunk: pa.Table, pieces: pa.Table) -> pa.Table:
    """Joins the frequencies of a chunk's documents to the pieces of its words."""
    each = np.concatenate([restored(part) for part in pieces.sort_by("part")["pieces"].to_pylist()])
    flat = lambda name: chunk[name].combine_chunks().flatten()
    n_words, steps, times = flat("n_words").to_numpy(), restored(chunk["steps"][0].as_py()), restored(chunk["times"][0].as_py())
    end = np.cumsum(n_words)
    sums = np.concatenate([[0], np.cumsum(steps)])
    place = sums[1:] - np.repeat(sums[end - n_words], n_words)
    total = np.concatenate([[0], np.cumsum(each[place] * times)])
    return pa.table({"doc_id": flat("doc_id"), "n_bytes": flat("n_bytes"), "n_tokens": total[end] - total[end - n_words]})


def token_counts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """One row for each document: ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens``.

    ``tokenizer`` is the path of a tokenizer file that every executor has; it
    must treat words apart, as those that drop white space do.  No ids are kept:
    documents are reduced to word frequencies, each distinct word is split once,
    and its number of pieces goes back to the documents that hold it.  A null
    text counts as empty; repeated rows count each for itself.

    A chunk of documents names each of its words once.  Its words travel in as
    many parts as the session's shuffles have partitions, so a word that all
    documents share meets no more rows than there are chunks.
    """
    spark = docs.sparkSession
    path, parts = new_run_dir(spark, "token_counts"), int(spark.conf.get("spark.sql.shuffle.partitions"))
    kinds = "chunk bigint, doc_id array<bigint>, n_bytes array<bigint>, n_words array<bigint>, steps binary, times binary, words array<binary>"
    docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(chunk_frequencies(parts), kinds).write.parquet(path)
    chunks = spark.read.schema(kinds).parquet(path)
    words = chunks.select("chunk", F.posexplode("words").alias("part", "words")).repartition("part")
    pieces = words.mapInArrow(count_pieces(tokenizer), "chunk bigint, part int, pieces binary")
    return (
        chunks.drop("words")
        .groupBy("chunk")
        .cogroup(pieces.groupBy("chunk"))
        .applyInArrow(sum_pieces, "doc_id bigint, n_bytes bigint, n_tokens bigint")
    )
