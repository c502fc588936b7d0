"""Mixing sources to target weights.

Every source gets a target number of words from its weight.  It is taken in
complete epochs first; what remains of its target is filled by weighted
sampling without replacement (Efraimidis and Spirakis): each document draws an
exponential key divided by its quality weight, and documents are taken in key
order until the word budget is met.

The prefix sums never gather a source in one task: keys fall into a fixed
number of slots, slot sums locate the slot in which the budget ends, and only
that slot is sorted.  A document is then chosen by comparing its key with its
source's cutoff.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridform.llm.tables import attachable, stored
from gridform.llm.words import words

SLOTS = 4096
WEIGHTS = (5, 2, 1)
SHARE = 1.5
MAX_EPOCHS = 2


def quality_weight(text: Column) -> Column:
    """Between 0.1 and 1: falls with the share of digits and markup symbols, and is
    lowest where they make up a fifth of the text or more."""
    noise = F.regexp_count(text, F.lit(r"[0-9#*$%&|<>{}=_/\\]")) / F.greatest(F.length(text), F.lit(1))
    return F.greatest(F.lit(0.1), F.coalesce(1 - 4.5 * noise, F.lit(0.1)))


def source_targets(sources: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                   max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """``sources`` (source, source_size) with its ``target`` words.

    Weights repeat over the sources in code point order, null last.  A target
    stops at ``max_epochs`` times its source; the excess goes to the others by
    weight.  That is the level at which the capped shares use up the whole: with
    sources in order of cap per weight, it follows from running sums.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    by_room = Window.orderBy("room", "place")
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("place") - 1) % len(weights) + 1)
    levels = (
        sources.withColumn("place", F.row_number().over(in_order))
        .withColumn("weight", weight)
        .withColumn("cap", F.col("source_size") * float(max_epochs))
        .withColumn("room", F.col("cap") / F.col("weight"))
        .withColumn("left", F.sum("source_size").over(every) * float(share)
                    - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
        .withColumn("open", F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
        .withColumn("level", F.col("left") / F.col("open"))
    )
    level = F.min(F.when(F.col("level") <= F.col("room"), F.struct("room", "place", "level"))).over(every)["level"]
    target = F.least(F.col("cap"), F.coalesce(level * F.col("weight"), F.col("cap")))
    return levels.select("source", "source_size", target.alias("target"))


def sized(docs: DataFrame, seed: int = 17) -> DataFrame:
    """``docs`` with ``size`` (words), ``key`` (the exponential key) and ``slot``."""
    u = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id").cast("string")), 11) + 0.5) / float(2**53)
    key = -F.log(u) / quality_weight(F.col("text"))
    return (
        docs.withColumn("size", F.size(words(F.col("text"))).cast("long"))
        .withColumn("key", key)
        .withColumn("slot", F.least(F.lit(SLOTS - 1), F.floor((1 - F.exp(-F.col("key"))) * SLOTS)).cast("int"))
    )


def mix_plan(sizes: DataFrame, **targets) -> DataFrame:
    """Per source: its size and target, the complete ``epochs``, and the ``cutoff``
    key up to which documents are taken once more (null: none)."""
    slots = stored(sizes.groupBy("source", "slot").agg(F.sum("size").alias("slot_size")), "mix-slots")
    sources = slots.groupBy("source").agg(F.sum("slot_size").alias("source_size"))
    plan = stored(
        source_targets(sources, **targets)
        .withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-12)).otherwise(0))
        .withColumn("rest", F.greatest(F.lit(0.0), F.col("target") - F.col("epochs") * F.col("source_size"))),
        "mix-targets")
    lookup = attachable(plan.select(F.col("source").alias("of"), "rest"))
    running = Window.partitionBy("source").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    last = (
        slots.withColumn("before", F.coalesce(F.sum("slot_size").over(running), F.lit(0)))
        .join(lookup, F.col("source").eqNullSafe(F.col("of")))
        .filter((F.col("before") < F.col("rest")) & (F.col("rest") <= F.col("before") + F.col("slot_size")))
        .select("of", "slot", "before", "rest")
    )
    last = attachable(stored(last.withColumnRenamed("slot", "last_slot"), "mix-last-slots"))
    by_key = Window.partitionBy("source").orderBy("key", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    # The document at which the budget ends is taken if that brings the sum nearer.
    cutoffs = (
        sizes.join(last, F.col("source").eqNullSafe(F.col("of")) & (F.col("slot") == F.col("last_slot")))
        .withColumn("upto", F.col("before") + F.sum("size").over(by_key))
        .groupBy("of", "last_slot")
        .agg(F.max(F.when(F.col("upto") - F.col("size") / 2 <= F.col("rest"), F.col("key"))).alias("key"))
    )
    below = F.col("last_slot") / float(SLOTS)  # no key of the slot is taken: end before it
    cutoffs = cutoffs.select("of", F.coalesce("key", -F.log(1 - below)).alias("cutoff"))
    return stored(
        plan.join(cutoffs, F.col("source").eqNullSafe(F.col("of")), "left").drop("of", "rest"), "mix-plan")


def with_copies(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """``rows`` of :func:`sized` with the plan of their source and ``copies``,
    how often the mix takes them."""
    plan = attachable(plan.withColumnRenamed("source", "of"))
    once_more = F.coalesce(F.col("key") <= F.col("cutoff"), F.lit(False)) & (F.col("epochs") < MAX_EPOCHS)
    return rows.join(plan, F.col("source").eqNullSafe(F.col("of"))).withColumn(
        "copies", (F.col("epochs") + once_more.cast("int")).cast("int"))


def mix_counts(docs: DataFrame, seed: int = 17) -> DataFrame:
    """One row per document: ``size``, ``source_size``, ``target``, ``copies`` and
    ``taken`` (the words that the mix takes of it).

    Needs ``doc_id``, ``text`` and ``source``.  A null text has size 0; a null
    source is a source of its own, the last in order.  Repeated rows share a key
    and are taken together.  Reruns take the same documents.
    """
    sizes = stored(sized(docs.select("doc_id", "text", "source"), seed).drop("text"), "mix-sizes")
    return with_copies(sizes, mix_plan(sizes)).select(
        "doc_id", "source", "size", "source_size", "target", "copies",
        (F.col("copies") * F.col("size")).alias("taken"))


def mix(docs: DataFrame, seed: int = 17) -> DataFrame:
    """The mixed corpus: rows of ``docs``, repeated or left out as the plan says.
    Complete epochs come one after the other, so copies do not stand together."""
    rows = sized(docs.select(F.struct(*docs.columns).alias("row"), "doc_id", "text", "source"), seed)
    plan = mix_plan(stored(rows.drop("row", "text"), "mix-sizes"))
    mixed = with_copies(rows.drop("text"), plan)
    epochs = [mixed.filter(F.col("copies") > epoch).select("row.*") for epoch in range(MAX_EPOCHS)]
    return reduce(DataFrame.union, epochs)
