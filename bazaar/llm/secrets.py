"""Secrets in documents, told from copied examples by how many owners hold them."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaar.sources.storage import cut_lineage

#: Kinds of spans, in the order in which they are listed where they begin at one place.
KINDS = ["assign", "access", "hex", "opaque"]
#: A named secret and its value, of at least eight characters.
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
#: An access key id, of at least 16 characters.
ACCESS = re.compile("AKIA[A-Z0-9]+")
#: A whole run of hexadecimal digits, of at least 32.
HEX = re.compile("[0-9a-f]{32,}")
#: A word that could be a bare credential: long, with digits and letters of both cases.
OPAQUE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")
#: A value that this many owners or more hold is a copied example, no live credential.
EXAMPLE_OWNERS = 3

SPANS = T.ArrayType(
    T.StructType(
        [
            T.StructField("start", T.LongType()),
            T.StructField("order", T.LongType()),
            T.StructField("end", T.LongType()),
            T.StructField("value", T.LongType()),
        ]
    )
)


def find_spans(text: str) -> Iterator[tuple[int, int, int, str]]:
    """Start, number of the kind, end and value of every candidate.  Bare credentials leave out what others cover."""
    base = [(m.start(), 0, m.end(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    base += [(m.start(), 1, m.end(), m[0]) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    base += [(m.start(), 2, m.end(), m[0]) for m in HEX.finditer(text)]
    yield from base
    for m in OPAQUE.finditer(text):
        word = m[0]
        if re.search("[0-9]", word) and re.search("[a-z]", word) and re.search("[A-Z]", word):
            if not any(a < m.end() and m.start() < b for a, _, b, _ in base):
                yield m.start(), 3, m.end(), word


@F.arrow_udf(SPANS)
def secret_spans(texts: pa.Array) -> pa.Array:
    """Candidates of each text by start and kind, each value as a 64-bit hash."""
    digest = lambda value: int.from_bytes(hashlib.blake2b(value.encode(), digest_size=8).digest(), "little", signed=True)
    found = [
        [{"start": a, "order": k, "end": b, "value": digest(value)} for a, k, b, value in sorted(find_spans(text.as_py() or ""))]
        for text in texts
    ]
    return pa.array(found, pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "order", "end", "value")])))


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["order"].cast("int")), s["start"], s["end"])), ",")


def scan_secrets(docs: DataFrame, owner: Column, repository: Column) -> DataFrame:
    """One row for each document: ``doc_id``, ``spans`` and ``live``, arrays of the secrets found.

    A span has ``start`` and ``end`` in code points, ``order`` (its place in
    ``KINDS``) and the hash of its value.  All named secrets, access keys and
    hexadecimal keys are in ``spans``.  A bare credential is there only if it
    looks live: few owners and repositories hold its value in the whole corpus.
    ``live`` has the spans of any kind for which that is so; the others are
    examples copied from one place to another.

    A null text has no spans; null owners count as one owner.  Each value is
    first reduced to its distinct owners and repositories, so a value that is
    copied everywhere adds no more rows than these.
    """
    rows = docs.select("doc_id", owner.alias("owner"), repository.alias("repository"), secret_spans("text").alias("spans"))
    rows = cut_lineage(rows.withColumn("place", F.monotonically_increasing_id()))
    one = rows.select("place", "owner", "repository", F.explode("spans").alias("span"))
    holders = one.groupBy(F.col("span.value").alias("value"), "owner", "repository").agg(F.lit(1).alias("held"))
    owners = holders.groupBy("value", "owner").agg(F.sum("held").alias("repositories"))
    spread = owners.groupBy("value").agg(F.count(F.lit(1)).alias("owners"), F.sum("repositories").alias("repositories"))
    live = (F.col("owners") < EXAMPLE_OWNERS) & (F.col("repositories") <= 2 * EXAMPLE_OWNERS)
    judged = one.join(spread, F.col("span.value") == F.col("value")).select("place", "span", live.alias("live"))
    kept = F.when((F.col("span.order") < 3) | F.col("live"), F.col("span"))
    own = judged.groupBy("place").agg(
        F.sort_array(F.collect_list(kept)).alias("all"), F.sort_array(F.collect_list(F.when(F.col("live"), F.col("span")))).alias("live")
    )
    none = F.array().cast(SPANS)
    out = rows.select("doc_id", "place").join(own, "place", "left")
    return out.select("doc_id", F.coalesce("all", none).alias("spans"), F.coalesce("live", none).alias("live"))
