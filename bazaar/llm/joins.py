"""Joins that spare large tables a shuffle."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Numbers of 64 bits in a filter of keys: 8 MB, whatever the number of keys.
FILTER_WORDS = 2**20


def sent_if_small(table: DataFrame, rows: int = 100_000) -> DataFrame:
    """``table``, to be sent to every executor if it has at most ``rows`` rows, which are counted.

    A larger table is left as it is, and Spark joins it by a shuffle.
    """
    return F.broadcast(table) if table.limit(rows + 1).count() <= rows else table


def likely_among(keys: DataFrame) -> Callable[[str], Column]:
    """A condition on a column of 64-bit hashes: false only for hashes that are not among ``keys`` (one column).

    Put before a join, it keeps most rows without a partner out of the shuffle.
    Every key sets one bit of a table of fixed size, so the more keys there
    are, the more other rows pass: 1.5% at a million keys, 14% at ten million.
    """
    bit = F.expr("bit_or(shiftleft(1L, cast(shiftrightunsigned(key, 58) AS int)))").alias("bits")
    word = F.col("key").bitwiseAND(F.lit(FILTER_WORDS - 1)).alias("word")
    found = keys.toDF("key").groupBy(word).agg(bit).toArrow()
    bits = np.zeros(FILTER_WORDS, np.uint64)
    bits[found["word"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    sent = keys.sparkSession.sparkContext.broadcast(bits)

    @F.arrow_udf(T.BooleanType())
    def likely(hashes: pa.Array) -> pa.Array:
        hashes = hashes.to_numpy().view(np.uint64)
        return pa.array((sent.value[hashes & np.uint64(FILTER_WORDS - 1)] >> (hashes >> np.uint64(58))) & np.uint64(1) == 1)

    return likely
