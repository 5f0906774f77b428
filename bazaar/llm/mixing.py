"""Mixing sources to target weights along a curriculum that changes over the training run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaar.llm.joins import sent_if_small
from bazaar.sources.storage import cut_lineage

#: A document's words are what white space (tab to carriage return, and the space) separates.
WORD = r"[^\x20\x09-\x0D]+"
#: Slices of a source, by the highest bits of its documents' random tickets.
SLICE_BITS = 10
#: Words of the mix as a share of all words, and how often a document may be repeated.
SHARE, MOST_REPEATS = 1.5, 2
#: Weights at the start and the end of training, given to the sources in turn.
SCHEDULES = [[7.5, 2.5], [2.0, 2.0], [0.5, 1.5]]


def words_in(text: Column | str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def ticket() -> Column:
    """A repeatable random place of a document in its source: 63 bits of a hash of id and text."""
    return F.call_function("shiftrightunsigned", F.xxhash64("doc_id", "text"), F.lit(1))


def cycled_schedules(sources: DataFrame, schedules: list[list[float]] = SCHEDULES) -> DataFrame:
    """A schedule for every ``source``, dealt in turn by code point, null last."""
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    dealt = F.array(*[F.array(*map(F.lit, s)) for s in schedules])
    return sources.select("source", F.element_at(dealt, F.pmod(turn, F.lit(len(schedules))) + 1).alias("schedule"))


def demand(schedule: Column) -> Column:
    """Integral of a schedule up to each of its points, which are spread evenly over training; linear between them."""
    steps = F.transform(
        F.sequence(F.lit(1), F.size(schedule) - 1),
        lambda i: (F.get(schedule, i - 1) + F.get(schedule, i)) / 2 / (F.size(schedule) - 1),
    )
    return F.aggregate(steps, F.array(F.lit(0.0)), lambda sums, x: F.concat(sums, F.array(F.element_at(sums, -1) + x)))


def moment(share: Column) -> Column:
    """The time from 0 to 1 at which a source has spent ``share`` of its words: its demand, inverted."""
    wanted = share * F.element_at("demand", -1)
    passed = F.least(F.size(F.filter("demand", lambda d: d <= wanted)), F.size("demand") - 1) - 1
    weight, after = F.get("schedule", passed), F.get("schedule", passed + 1)
    rest, steps = wanted - F.get("demand", passed), F.size("demand") - 1
    slope = (after - weight) * steps
    root = F.sqrt(F.greatest(F.lit(0.0), weight * weight + 2 * slope * rest))
    return passed / steps + F.when(weight + root > 0, F.least(1 / steps, 2 * rest / (weight + root))).otherwise(0.0)


def source_targets(sources: DataFrame, share: float = SHARE, most: int = MOST_REPEATS) -> DataFrame:
    """Adds ``target``, the words to take from each source (one row each: ``source_size``, ``demand``).

    The mix has ``share`` times all words.  Sources share it by the integral of
    their schedules; none gives more than ``most`` times its size, and what
    that leaves over goes to the others by the same weights.  Sources fill up
    in the order of size against weight, so running sums in that order find the
    level of the rest at once.
    """
    weight, full = F.element_at("demand", -1), most * F.col("source_size")
    order = Window.orderBy(full / weight, F.col("source").asc_nulls_last())
    before, everything = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy(F.lit(0))
    left = share * F.sum("source_size").over(everything) - F.coalesce(F.sum(full).over(before), F.lit(0))
    level = left / (F.sum(weight).over(everything) - F.coalesce(F.sum(weight).over(before), F.lit(0.0)))
    ranked = sources.withColumn("level", level)
    # Sources fill up until the first that has more than the level gives it; the level stays there for all others.
    filled = F.min(full <= F.col("level") * weight).over(order.rowsBetween(Window.unboundedPreceding, 0))
    ranked = ranked.withColumn("filled", filled)
    common = F.max(F.when(~F.col("filled"), F.col("level"))).over(everything)
    target = F.when(F.col("filled"), full).otherwise(F.least(full, common * weight)).cast("double")
    return ranked.withColumn("target", target).drop("level", "filled")


def mixing_plan(docs: DataFrame, schedules: list[list[float]] = SCHEDULES, share: float = SHARE, most: int = MOST_REPEATS) -> DataFrame:
    """What to take from each source of ``docs`` (``source``, ``ticket``, ``size``), one row each.

    Columns: ``source_size``, ``target``, ``schedule``, ``demand``, ``starts``
    (words before each slice of the source), ``repeats`` (how often all of its
    documents are taken) and ``cut``: documents with a ticket below it are
    taken once more.  The slice in which the target ends is the only one whose
    documents are put in order to find the cut, and a document that crosses the
    target is taken if most of it lies before.
    """
    place = F.shiftright("ticket", 63 - SLICE_BITS)
    parts = cut_lineage(docs.groupBy("source", place.alias("slice")).agg(F.sum("size").alias("words")))
    sizes = F.map_from_entries(F.collect_list(F.struct("slice", "words")))
    starts = F.aggregate(
        F.sequence(F.lit(0), F.lit(2**SLICE_BITS - 1)),
        F.array(F.lit(0).cast("bigint")),
        lambda sums, i: F.concat(sums, F.array(F.element_at(sums, -1) + F.coalesce(F.try_element_at("sizes", i.cast("bigint")), F.lit(0)))),
    )
    sources = parts.groupBy("source").agg(sizes.alias("sizes")).select("source", starts.alias("starts"))
    sources = sources.withColumn("source_size", F.element_at("starts", -1))
    given = cycled_schedules(parts.select("source").distinct(), schedules).withColumn("demand", demand(F.col("schedule")))
    given = given.withColumnRenamed("source", "named")
    sources = source_targets(sources.join(given, F.col("source").eqNullSafe(F.col("named"))).drop("named"), share, most)
    repeats = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)).cast("int")
    sources = sources.withColumn("repeats", repeats).withColumn("rest", F.col("target") - F.col("repeats") * F.col("source_size"))
    last = F.size(F.filter("starts", lambda s: s <= F.col("rest"))) - 1
    sources = cut_lineage(sources.withColumn("slice", F.least(last, F.lit(2**SLICE_BITS - 1)).cast("bigint")))

    ends = sources.select(F.col("source").alias("named"), "slice", "rest", F.get("starts", F.col("slice").cast("int")).alias("start"))
    inside = docs.join(sent_if_small(ends), F.col("source").eqNullSafe(F.col("named")) & (place == F.col("slice")))
    middle = F.sum("size").over(Window.partitionBy("named").orderBy("ticket")) - F.col("size") / 2
    taken = inside.select("named", "ticket", (F.col("start") + middle < F.col("rest")).alias("taken")).filter("taken")
    cuts = taken.groupBy("named").agg((F.max("ticket") + 1).alias("cut"))
    low = F.call_function("shiftleft", F.col("slice"), F.lit(63 - SLICE_BITS))
    joined = sources.join(cuts, F.col("source").eqNullSafe(F.col("named")), "left")
    joined = joined.withColumn("cut", F.when(F.col("rest") > 0, F.coalesce("cut", low)).otherwise(0))
    return cut_lineage(joined.drop("named", "slice", "rest"))


def moments(plan: DataFrame, docs: DataFrame) -> DataFrame:
    """``docs`` (``source``, ``ticket`` and others) with the plan of its source and ``moments``, when each copy is trained on.

    A document's copies stand at its place in the source's words, one pass
    after another; that place as a share of the target gives the time.
    """
    plan = plan.withColumnRenamed("source", "named")
    slice_ = F.shiftright("ticket", 63 - SLICE_BITS).cast("int")
    start, end = F.get("starts", slice_), F.get("starts", slice_ + 1)
    within = F.col("ticket") / F.lit(2.0 ** (63 - SLICE_BITS)) - slice_
    place = start + (end - start) * within
    copies = F.col("repeats") + F.when(F.col("ticket") < F.col("cut"), 1).otherwise(0)
    share = lambda k: F.least(F.lit(1.0), F.coalesce(F.try_divide(place + k * F.col("source_size"), F.col("target")), F.lit(0.0)))
    each = F.when(copies > 0, F.transform(F.sequence(F.lit(0), copies - 1), lambda k: moment(share(k)))).otherwise(F.array().cast("array<double>"))
    joined = docs.join(sent_if_small(plan, 5_000), F.col("source").eqNullSafe(F.col("named")))
    return joined.withColumn("moments", each)


def mixed_sizes(docs: DataFrame) -> DataFrame:
    """How often the mix takes each document: one row for each row of ``docs``, in training order.

    Columns: ``doc_id``, ``size`` (words), ``source_size``, ``target``,
    ``taken`` (words, repeats counted) and ``first_moment`` (0 to 1, null for a
    document that isn't taken; these come first).  A null source is a source of
    its own.  A null text has no words; a source without words gives nothing.
    Rows that repeat an id and text are taken equally often.
    """
    rows = cut_lineage(docs.select("doc_id", "source", words_in("text").alias("size"), ticket().alias("ticket")))
    taken = (F.size("moments") * F.col("size")).cast("bigint").alias("taken")
    out = moments(mixing_plan(rows), rows).select("doc_id", "size", "source_size", "target", taken, F.get("moments", F.lit(0)).alias("first_moment"))
    order = [F.col("first_moment"), F.xxhash64("doc_id", "size")]
    return out.repartitionByRange(*order).sortWithinPartitions(*order)


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents to train on, each as often as the mix takes it, in training order.  All columns stay."""
    own = [F.col("source"), ticket().alias("ticket")]
    plan = mixing_plan(docs.select(*own, words_in("text").alias("size")))
    rows = moments(plan, docs.select(*own, F.struct("*").alias("doc"))).select("doc", F.explode("moments").alias("moment"))
    order = [F.col("moment"), F.xxhash64("doc.doc_id", "doc.text")]
    return rows.repartitionByRange(*order).sortWithinPartitions(*order).select("doc.*")
