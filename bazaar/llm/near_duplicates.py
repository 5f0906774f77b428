"""Near-duplicate documents by ProbMinHash signatures, banding and exact verification."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaar.llm.joins import likely_among
from bazaar.llm.words import hash_words, lists, mix, shingles, slices, split_words
from bazaar.operators.groups import linked_groups
from bazaar.sources.storage import cut_lineage, stored

SHINGLE_WORDS = 5
#: A shingle that a text repeats weighs more, up to this much.  Similarity by weight is therefore at least the plain one
#: divided by it: 0.727 for a pair at 0.8.
MOST_WEIGHT = 1.1
#: A pair at weighted similarity 0.727 misses itself in all bands once in 580 times, one at 0.8 once in 67,000.
BANDS, BAND_ROWS = 28, 5
#: Leaders sort buckets until none holds more groups than this; the exact join compares what is left.
GROUPS_IN_BUCKET = 1000
#: Shingles are counted by their lowest bits, so that the counts have a bounded size.
COUNTERS = 2**20
#: An outline has a 64-bit number for this many shingles, or up to twice as many numbers.
OUTLINED = 32
#: Bounds on similarity give way by this much, so that rounding loses no pair.
SLACK = 1e-6


def weighted_shingles(values: np.ndarray, begin: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's distinct shingles: their hashes, the text they belong to, and their weights by how often they occur."""
    # The text's number fits the highest 16 bits, see SLICE_TEXTS; the shingle's hash keeps 48.
    owner = np.repeat(np.arange(len(begin) - 1, dtype=np.uint64), np.diff(begin))
    keys = np.sort((owner << np.uint64(48)) | (values >> np.uint64(16)))
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    counts = np.diff(np.flatnonzero(np.append(new, True)))
    keys = keys[new]
    weights = MOST_WEIGHT - (MOST_WEIGHT - 1) / counts
    return keys & np.uint64(2**48 - 1), (keys >> np.uint64(48)).astype(np.int64), weights


def signatures(elements: np.ndarray, owner: np.ndarray, weights: np.ndarray, texts: int, size: int) -> np.ndarray:
    """ProbMinHash signatures, one row of ``size`` registers for each text.

    Every element sends arrivals of a Poisson process whose rate is its weight;
    each arrival goes to one register at random, and a register keeps the
    element that arrived there first.  The draws come from the element's hash
    alone, so two texts agree in a register with their probability Jaccard
    similarity.  An element stops at its first arrival after the time at which
    all registers of its text are taken for good.  All elements of a batch
    advance together, one arrival a round.
    """
    taken = np.full(texts * size, np.inf)
    winners = np.zeros(texts * size, np.uint64)
    time, step = np.zeros(len(elements)), 0
    while len(elements):
        step += 1
        draw = mix(elements + np.uint64(step * 0x9E3779B97F4A7C15 % 2**64))
        time = time - np.log1p(-(draw >> np.uint64(11)).astype(float) * 2.0**-53) / weights
        register = owner * size + (mix(draw + np.uint64(1)) % np.uint64(size)).astype(np.int64)
        np.minimum.at(taken, register, time)
        won = taken[register] == time
        winners[register[won]] = elements[won]
        going = time < taken.reshape(texts, size).max(axis=1)[owner]
        elements, owner, weights, time = elements[going], owner[going], weights[going], time[going]
    return winners.reshape(texts, size)


@F.arrow_udf(T.ArrayType(T.LongType()))
def band_keys(texts: pa.Array) -> pa.Array:
    """A key for each band of a text's signature; none for a text without words."""
    found = [pa.array([], pa.list_(pa.int64()))]
    for data, offsets in slices(texts):
        starts, ends, first = split_words(data, offsets)
        weighted = weighted_shingles(*shingles(hash_words(data, starts, ends), first, SHINGLE_WORDS))
        rows = signatures(*weighted, len(offsets) - 1, BANDS * BAND_ROWS)
        keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(rows), BANDS))
        for row in range(BAND_ROWS):
            keys = mix(keys * np.uint64(31) + rows[:, row::BAND_ROWS])
        filled = np.diff(first) > 0
        found.append(lists(keys[filled].ravel(), np.concatenate([[0], np.cumsum(filled * BANDS)])))
    return pa.concat_arrays(found)


@F.arrow_udf(T.ArrayType(T.LongType()))
def shingle_sets(texts: pa.Array) -> pa.Array:
    """The distinct shingles of each text."""
    found = [pa.array([], pa.list_(pa.int64()))]
    for data, offsets in slices(texts):
        starts, ends, first = split_words(data, offsets)
        values, begin = shingles(hash_words(data, starts, ends), first, SHINGLE_WORDS)
        owner = np.repeat(np.arange(len(begin) - 1), np.diff(begin))
        order = np.lexsort((values, owner))
        values, owner = values[order], owner[order]
        new = np.ones(len(values), bool)
        new[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
        found.append(lists(values[new], np.searchsorted(owner[new], np.arange(len(begin)))))
    return pa.concat_arrays(found)


def _begin(sizes: np.ndarray) -> np.ndarray:
    """Where lists of these sizes begin, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes)])


@F.arrow_udf(T.ArrayType(T.LongType()))
def outline(sets: pa.Array) -> pa.Array:
    """A bit for each value that the lowest bits of a set's shingles take; larger sets have more bits, by powers of two."""
    sizes = sets.value_lengths().to_numpy().astype(np.int64)
    length = 2 ** np.ceil(np.log2(np.maximum(sizes / OUTLINED, 1))).astype(np.int64)
    begin, bits = _begin(length), np.zeros(64 * length.sum(), bool)
    place = np.repeat(64 * length - 1, sizes)
    place &= sets.flatten().to_numpy()
    place += np.repeat(64 * begin[:-1], sizes)
    bits[place] = True
    return lists(np.packbits(bits).view(np.uint64), begin)


@F.arrow_udf(T.LongType())
def most_shared(own: pa.Array, own_size: pa.Array, other: pa.Array, other_size: pa.Array) -> pa.Array:
    """The most shingles that two sets can share by their outlines: a bit that only one set has is a shingle of its own."""
    lengths = [bits.value_lengths().to_numpy().astype(np.int64) for bits in (own, other)]
    length = np.minimum(*lengths)
    begin, pair = _begin(length), np.repeat(np.arange(len(length)), length)
    folded = np.zeros((2, begin[-1]), np.uint64)
    for side, bits in enumerate((own, other)):
        # The longer outline is laid over itself until it has the length of the other.
        owner = np.repeat(np.arange(len(length)), lengths[side])
        place = np.arange(len(owner)) - _begin(lengths[side])[owner]
        np.bitwise_or.at(folded[side], begin[owner] + place % length[owner], bits.flatten().to_numpy().view(np.uint64))
    alone = np.bitwise_count(folded & ~folded[::-1])
    left = [size.to_numpy() - np.bincount(pair, n, len(length)) for size, n in zip((own_size, other_size), alone, strict=True)]
    return pa.array(np.minimum(*left).astype(np.int64))


def _row_key():
    return F.xxhash64("doc_id", "text")


def _rare_shingles(counts: Broadcast, threshold: float):
    """The rarest shingles of each set, rarest first: as many as surely hold the rarest one shared with a similar set."""

    @F.arrow_udf(T.ArrayType(T.LongType()))
    def rare_shingles(sets: pa.Array) -> pa.Array:
        values, sizes = sets.flatten().to_numpy(), sets.value_lengths().to_numpy().astype(np.int64)
        owner = np.repeat(np.arange(len(sizes)), sizes)
        values = values[np.lexsort((values, counts.value[values & (COUNTERS - 1)], owner))]
        left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(values))
        kept = left >= threshold * sizes[owner] - SLACK
        return lists(values[kept], np.searchsorted(owner[kept], np.arange(len(sizes) + 1)))

    return rare_shingles


def pairs_across_groups(texts: DataFrame, groups: DataFrame, threshold: float) -> DataFrame:
    """Pairs (``node``, ``head``) of texts of different groups, among them every pair at ``threshold`` or more.

    ``texts`` has (``node``, ``shingles``), ``groups`` (``node``, ``root``) for
    those to be paired.  This is a prefix-filter join: shingles have one order
    for all texts, rare ones first, and a pair is found by the first shingle it
    shares.  What is ``left`` of both texts from there on bounds what they
    share, so a passage that many texts have in common pairs only those that
    hold little else.  Groups are matched before their texts, so the texts of a
    large group never meet each other.  Only rare shingles are shuffled.
    """
    slot = F.col("shingle").bitwiseAND(F.lit(COUNTERS - 1)).alias("slot")
    counted = texts.select(F.explode("shingles").alias("shingle")).groupBy(slot).agg(F.count(F.lit(1)).alias("n")).toArrow()
    counts = np.zeros(COUNTERS, np.int64)
    counts[counted["slot"].to_numpy()] = counted["n"].to_numpy()
    rare = _rare_shingles(texts.sparkSession.sparkContext.broadcast(counts), threshold)
    sets = cut_lineage(texts.select("node", F.size("shingles").alias("n"), rare("shingles").alias("rare")).join(groups, "node"))
    rows = sets.select("node", "root", "n", F.posexplode("rare").alias("place", "shingle"))
    rows = rows.withColumn("left", F.col("n") - F.col("place")).drop("place")
    spread = rows.groupBy("shingle").agg(F.min("root").alias("low"), F.max("root").alias("high")).filter("low <> high")
    rows = cut_lineage(rows.filter(likely_among(spread.select("shingle"))("shingle")))
    # The smaller text of a pair shares a larger part of itself, so fewer of its shingles can be the first.
    small = rows.filter(F.col("left") * (1 + threshold) >= 2 * threshold * F.col("n") - SLACK)

    def side(of: DataFrame, name: str) -> DataFrame:
        return of.select("shingle", *(F.col(c).alias(f"{name}_{c}") for c in of.columns if c != "shingle"))

    def grouped(of: DataFrame) -> DataFrame:
        return of.groupBy("shingle", "root").agg(F.max("left").alias("left"), F.min("n").alias("n"))

    enough = F.least("a_left", "b_left") * (1 + threshold) >= threshold * (F.col("a_n") + F.col("b_n")) - SLACK
    facing = side(grouped(small), "a").join(side(grouped(rows), "b"), "shingle").filter("a_root <> b_root").filter(enough)
    facing = facing.select("shingle", "a_root", "b_root")
    pairs = facing.join(side(small, "a"), ["shingle", "a_root"]).join(side(rows, "b"), ["shingle", "b_root"])
    pairs = pairs.filter(enough).filter("a_n < b_n or a_n = b_n and a_node < b_node")
    return pairs.select(F.col("a_node").alias("node"), F.col("b_node").alias("head")).distinct()


def possible_pairs(pairs: DataFrame, outlines: DataFrame, threshold: float) -> DataFrame:
    """``pairs`` (``node``, ``head``) without those whose ``outlines`` (``node``, ``size``, ``outline``) differ too much.

    No pair at ``threshold`` or more is lost.
    """
    pairs = pairs.alias("pair").join(outlines.alias("own"), F.col("pair.node") == F.col("own.node"))
    pairs = pairs.join(outlines.alias("other"), F.col("pair.head") == F.col("other.node"))
    most = most_shared("own.outline", "own.size", "other.outline", "other.size")
    enough = most * (1 + threshold) >= threshold * (F.col("own.size") + F.col("other.size")) - SLACK
    return pairs.filter(enough).select("pair.node", "pair.head")


def similar_pairs(pairs: DataFrame, texts: DataFrame, outlines: DataFrame, threshold: float) -> DataFrame:
    """Those of ``pairs`` (``node``, ``head``) whose texts share enough shingles.

    Outlines rule out most other pairs, so that few shingles are shuffled in vain.
    """
    pairs = cut_lineage(possible_pairs(pairs, outlines, threshold))
    texts = texts.filter(likely_among(pairs.select("node").union(pairs.select("head")))("node"))
    pairs = pairs.alias("pair").join(texts.alias("own"), F.col("pair.node") == F.col("own.node"))
    pairs = pairs.join(texts.alias("other"), F.col("pair.head") == F.col("other.node"))
    shared = F.size(F.array_intersect("own.shingles", "other.shingles"))
    similar = shared >= threshold * (F.size("own.shingles") + F.size("other.shingles") - shared)
    return cut_lineage(pairs.filter(similar).select("pair.node", "pair.head"))


def similar_groups(
    texts: DataFrame, members: DataFrame, threshold: float, most_groups: int = GROUPS_IN_BUCKET
) -> DataFrame:
    """Groups (``node``, ``root``) of similar texts, found among those that share a band key.

    ``members`` has a row (``bucket``, ``node``) for each text in a bucket of
    two or more; ``texts`` has (``node``, ``shingles``).  A bucket's texts are
    compared with its leaders, the two texts (one of each half of all texts)
    that meet the most others over all their buckets: the original of a group
    of copies, as a rule.  Links join texts to groups.  A round makes two pairs
    for each member at most, so a bucket that holds a third of all texts costs
    no more than its size.  While a bucket still holds more than
    ``most_groups`` groups and rounds find links, the next leaders are compared
    with the texts outside their group.  The texts of buckets with several
    groups then go through an exact join, so no similar pair that shares a
    bucket is lost.
    """
    outlines = cut_lineage(texts.select("node", F.size("shingles").alias("size"), outline("shingles").alias("outline")))
    crowd = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"))
    fame = members.join(crowd, "bucket").groupBy("node").agg(F.sum("n").alias("fame"))
    fame = fame.join(outlines.drop("outline"), "node")
    half, rank = F.pmod("node", F.lit(2)).alias("half"), F.struct("fame", "node", "size").alias("rank")
    told = members.join(fame, "node")
    rest = cut_lineage(told.select("bucket", "node", half, rank, F.col("node").alias("root"), F.lit(False).alias("led")))
    sizes = F.col("rank.size"), F.col("leader.rank.size")
    groups = None
    while True:
        best = F.max(F.struct("rank", "root")).alias("leader")
        leaders = cut_lineage(rest.filter("not led").groupBy("bucket", "half").agg(best))
        asked = rest.join(leaders.drop("half"), "bucket").filter("root <> leader.root")
        asked = asked.filter(F.least(*sizes) >= threshold * F.greatest(*sizes) - SLACK)
        asked = asked.select("node", F.col("leader.rank.node").alias("head")).distinct()
        links = similar_pairs(asked, texts, outlines, threshold)
        if groups is not None and not links.limit(1).count():
            break
        links = links.toDF("a", "b")
        groups = linked_groups(links if groups is None else links.union(groups))
        rest = rest.drop("root", "groups").join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
        mixed = rest.groupBy("bucket").agg(F.count_distinct("root").alias("groups")).filter("groups > 1")
        rest = rest.join(mixed, "bucket").join(leaders, ["bucket", "half"], "left")
        led = F.col("led") | F.coalesce(F.col("rank") == F.col("leader.rank"), F.lit(False))
        rest = stored(rest.select("bucket", "node", "half", "rank", "root", led.alias("led"), "groups"), "similar_groups")
        if not rest.filter(F.col("groups") > most_groups).limit(1).count():
            break
    pairs = pairs_across_groups(texts, rest.select("node", "root").distinct(), threshold)
    links = similar_pairs(pairs, texts, outlines, threshold)
    return linked_groups(links.toDF("a", "b").union(groups)) if links.limit(1).count() else groups


def near_duplicate_classes(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """The class of near-duplicates of each document.

    Two documents are linked if the sets of their five-word shingles (words
    between white space) have a Jaccard similarity of ``threshold`` or more;
    classes are the groups that links connect.  Returns one row for each row of
    ``docs``: ``doc_id``, ``class_id`` (the smallest ``doc_id`` of the class),
    ``class_size`` (rows), ``kept`` (true for one row of the class, that with
    the smallest ``doc_id``) and ``row_key`` (a hash of id and text).

    Identical texts are always one class, so are all empty or null texts.  Null
    ids count as larger than others; a class of null ids only has a null
    ``class_id``.  Repeated rows are members like any other.  Texts are told
    apart by 64-bit hashes (about one false pair in 6 billion texts).

    The corpus is read twice: for signatures, and for the shingles of texts
    that share a band with another.  Exact copies leave before the search, and
    texts that share no band are left out before any text is shuffled.
    """
    whole = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = cut_lineage(
        whole.select(
            "doc_id",
            F.xxhash64("text").alias("node"),
            _row_key().alias("row_key"),
            F.monotonically_increasing_id().alias("place"),
            band_keys("text").alias("bands"),
        )
    )
    ids = rows.drop("bands")
    banded = rows.select("node", F.explode("bands").alias("bucket"))
    count = F.count(F.lit(1)).alias("n")
    # Most buckets hold one row: they leave before texts are told apart from their exact copies.
    repeated = banded.groupBy("bucket").agg(count).filter("n > 1").select("bucket")
    banded = banded.filter(likely_among(repeated)("bucket")).distinct()
    crowded = banded.groupBy("bucket").agg(count).filter("n > 1").select("bucket")
    members = cut_lineage(banded.join(crowded, "bucket").select("bucket", "node"))
    carriers = ids.join(members.select("node").distinct(), "node", "left_semi")
    carriers = cut_lineage(carriers.groupBy("node").agg(F.min("row_key").alias("row_key")))
    carried = whole.select(_row_key().alias("row_key"), "text").filter(likely_among(carriers.select("row_key"))("row_key"))
    texts = carried.dropDuplicates(["row_key"]).join(carriers, "row_key")
    texts = cut_lineage(texts.select("node", shingle_sets("text").alias("shingles")))
    groups = similar_groups(texts, members, threshold)
    classed = cut_lineage(ids.join(groups, "node", "left").withColumn("root", F.coalesce("root", "node")))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "place"))
    classes = classed.groupBy("root").agg(first.alias("first"), F.count(F.lit(1)).alias("class_size"))
    return classed.join(classes, "root").select(
        "doc_id",
        F.col("first.doc_id").alias("class_id"),
        "class_size",
        (F.col("place") == F.col("first.place")).alias("kept"),
        "row_key",
    )


def drop_near_duplicates(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``docs`` with one document of each class of near-duplicates, that with the smallest ``doc_id``.

    All columns stay as they are.  See :func:`near_duplicate_classes` for nulls, empty texts and repeated rows.
    """
    classes = cut_lineage(near_duplicate_classes(docs, threshold).select(F.col("row_key").alias("key"), "kept"))
    # Most rows are surely not among the dropped ones and stay where they are; only the others are shuffled.
    dropped = likely_among(classes.filter("not kept").select("key"))("key")
    key = F.xxhash64("doc_id", F.coalesce("text", F.lit("")))
    rows = docs.select(key.alias("key"), F.struct("*").alias("doc"))
    asked = rows.filter(dropped).dropDuplicates(["key"]).join(classes.filter("kept").select("key"), "key", "left_semi")
    return rows.filter(~dropped).union(asked).select("doc.*")
