"""Token ids of a corpus in flat binary files for training."""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaar.llm.tokens import WordTokens, word_tokens
from bazaar.llm.words import SLICE_BYTES, WHITE_SPACE, hash_words, slices, split_words
from bazaar.sources.storage import cut_lineage

END = 2


def _between_words(data: np.ndarray, most: int) -> Iterator[np.ndarray]:
    """Parts of a text of about ``most`` bytes, cut at white space."""
    start = 0
    while start < len(data):
        end = start + most
        while end < len(data) and not WHITE_SPACE[data[end : end + most]].any():
            end += most
        end += int(np.argmax(WHITE_SPACE[data[end : end + most]])) if end < len(data) else 0
        yield data[start:end]
        start = end


def _encoded(tokens: WordTokens, data: np.ndarray, offsets: np.ndarray, ending: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of some texts, with ``ending`` after each one, and how many each text has.

    Every distinct word is looked up once; its ids are then copied to all its places.
    """
    starts, ends, first = split_words(data, offsets)
    _, at, words = np.unique(hash_words(data, starts, ends), return_index=True, return_inverse=True)
    whole = data.tobytes()
    found = [tokens[whole[a:b]] for a, b in zip(starts[at].tolist(), ends[at].tolist())] + [ending]
    table, lengths = np.frombuffer(b"".join(found), f"<u{tokens.width}"), np.array([len(ids) for ids in found]) // tokens.width
    # The ending stands like one more word after the last one of each text.
    words = np.insert(words, first[1:], len(found) - 1)
    counts = lengths[words]
    before = np.concatenate([[0], np.cumsum(counts)])
    place = np.repeat((np.cumsum(lengths) - lengths)[words] - before[:-1], counts)
    sizes = np.diff(before[first + np.arange(len(first))])
    return table[place + np.arange(before[-1])], sizes


def _write_part(tokenizer: str, folder: str, end: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        part = TaskContext.get().partitionId()
        # An attempt that is lost or repeated leaves files that no result names.
        name = f"{part:06d}-{uuid.uuid4().hex}"
        tokens, ids, sizes = word_tokens(tokenizer), [], [np.zeros(1, np.int64)]
        ending = tokens.packed([end])
        with store.open_output_stream(f"{root}/{name}.ids") as out:
            for batch in batches:
                ids.append(batch["doc_id"])
                for data, offsets in slices(batch["text"]):
                    if len(data) <= 2 * SLICE_BYTES:
                        found, size = _encoded(tokens, data, offsets, ending)
                        out.write(found.tobytes())
                    else:
                        size = np.ones(1, np.int64)
                        for piece in _between_words(data, SLICE_BYTES):
                            found, more = _encoded(tokens, piece, np.array([0, len(piece)]), b"")
                            out.write(found.tobytes())
                            size += more
                        out.write(ending)
                    sizes.append(size)
        sizes = np.concatenate(sizes)
        with store.open_output_stream(f"{root}/{name}.offsets") as out:
            out.write(np.cumsum(sizes).astype("<i8").tobytes())
        table = pa.table({"doc_id": pa.chunked_array(ids, pa.int64())})
        with store.open_output_stream(f"{root}/{name}.docs") as out, pa.ipc.new_file(out, table.schema) as docs:
            docs.write_table(table)
        yield pa.RecordBatch.from_pydict(
            {"part": [part], "name": [name], "width": [tokens.width], "n_docs": [len(sizes) - 1], "n_tokens": [int(sizes.sum())]}
        )

    return write


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end: int = END) -> DataFrame:
    """Writes the token ids of all documents under ``folder``, in ascending order of ``doc_id`` (null first).

    Returns the parts in order: ``part``, ``name``, ``base`` (ids in all parts
    before it), ``width``, ``n_docs`` and ``n_tokens``.  A part is three files: ``.ids``
    with little-endian unsigned ids of ``width`` bytes, two if the vocabulary
    fits them, else four, where ``end`` follows each document; ``.offsets`` with the 64-bit start of each document in it and
    the end of the last; ``.docs`` with the document ids, in Arrow's file
    format.  The first two can be memory-mapped as they are.

    ``folder`` must be shared by all executors and lie in a file system that
    Arrow opens (local or mounted, HDFS, S3, GCS).  A null text gives only the
    end id.  Documents with the same id stand in order of their texts' hashes.
    """
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    order = ["doc_id", "tie"]
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", F.xxhash64("text").alias("tie"))
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "text")
    parts = cut_lineage(rows.mapInArrow(_write_part(tokenizer, folder, end), "part bigint, name string, width bigint, n_docs bigint, n_tokens bigint"))
    # One row for each part: a prefix sum over them gives every part its base.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return parts.withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def _read_part(folder: str):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        local = isinstance(store, fs.LocalFileSystem)

        def opened(name: str) -> pa.NativeFile:
            return pa.memory_map(f"{root}/{name}") if local else store.open_input_file(f"{root}/{name}")

        for batch in batches:
            for name, base, width in zip(*(batch[c].to_pylist() for c in ("name", "base", "width"))):
                with opened(f"{name}.offsets") as file:
                    offsets = np.frombuffer(file.read_buffer(), "<i8")
                with opened(f"{name}.docs") as file:
                    ids = pa.ipc.open_file(file).read_all()["doc_id"].combine_chunks()
                if not len(ids):
                    continue
                with opened(f"{name}.ids") as file:
                    stored = (file.read_at(int(b - a) * width, int(a) * width) for a, b in zip(offsets[:-1], offsets[1:]))
                    crc = [zlib.crc32(np.frombuffer(part, f"<u{width}").astype("<u4")) for part in stored]
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(offsets[:-1] + base), pa.array(np.diff(offsets)), pa.array(crc, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    return read


def read_token_files(parts: DataFrame, folder: str) -> DataFrame:
    """Reads written parts back: ``doc_id``, ``start`` in the whole corpus, ``n_tokens`` and ``ids_crc32``.

    That checksum is over the ids as little-endian unsigned 32-bit integers, whatever their width in the files.
    """
    # As many tasks as parts: Spark would merge them, since the rows that name them are few.
    rows = parts.select("name", "base", "width").repartition(max(1, parts.count()), "name")
    return rows.mapInArrow(_read_part(folder), "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
