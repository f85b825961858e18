"""Mixing sources to target weights with a low-discrepancy schedule.

The mixture is a schedule of slots of equal size. Slot i owns the point frac(i * golden
ratio); the sources' target shares, laid end to end, cut the unit interval, and the
piece in which the point falls names the slot's source. Any stretch of the schedule then
holds every source close to its share. A source's documents are shuffled and cut into
blocks of as many words as a slot holds; its slots, in order, take its blocks, and start
again when they run out. Sources whose target is only a few slots have a finer schedule of
their own, with smaller slots.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threatlens.llm.frames import written

GOLDEN = (5 ** 0.5 - 1) / 2
SLOTS = 1 << 20
LEAST_SLOTS = 500
BINS = 4096
MAX_REPEATS = 3


def n_words(text: Column) -> Column:
    """Number of runs of characters other than space, tab, line feed, vertical tab, form
    feed and carriage return; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def cycled_weight(cycle: int = 3) -> Column:
    """Weights 1, 2, ..., `cycle`, 1, 2, ... for sources by code point, null last."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    return ((F.row_number().over(order) - 1) % cycle + 1).cast("double")


def source_targets(sizes: DataFrame, weight: Column, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Rows (source, source_size, target): the words that the mixture takes of each source.

    The targets share the size of all sources by weight. None exceeds `max_repeats` times
    its source's size; what that leaves over is shared by weight among the others. In the
    order of limit / weight the limited sources come first, so running totals give the
    level at which the sharing ends. One row per source meets in one task here.
    """
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("weight", weight)
               .withColumn("limit", F.col("source_size") * max_repeats))
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_first())
    before, everything = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    ranked = sources.withColumn("level", level).withColumn("free", F.col("level") * F.col("weight") <= F.col("limit"))
    final = F.min(F.when(F.col("free"), F.struct(F.col("limit") / F.col("weight"), F.col("level")))).over(everything)["level"]
    return ranked.select("source", "source_size",
                         F.least(F.col("limit").cast("double"), final * F.col("weight")).alias("target"))


def schedule(targets: DataFrame, total: int, block: int) -> DataFrame:
    """Rows (slot, source, turn): which source each slot takes, and the how-manieth slot
    of that source it is, from 0.

    Points meet shares through the bins of the unit interval that both touch.
    """
    upto = Window.orderBy(F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    shares = (targets.withColumn("high", F.try_divide(F.sum("target").over(upto), F.sum("target").over(Window.partitionBy())))
              .withColumn("low", F.coalesce(F.lag("high").over(Window.orderBy(F.col("source").asc_nulls_last())), F.lit(0.0)))
              .where("high > low")
              .withColumn("high", F.when(F.col("high") > 1 - 1e-12, 1.0).otherwise(F.col("high")))
              .withColumn("bin", F.explode(F.sequence(F.floor(F.col("low") * BINS), F.least(F.floor(F.col("high") * BINS), F.lit(BINS - 1))))))
    point = (F.col("slot") + 1) * F.lit(GOLDEN)
    slots = (targets.sparkSession.range(-(-total // block)).withColumnRenamed("id", "slot")
             .withColumn("point", point - F.floor(point)).withColumn("bin", F.floor(F.col("point") * BINS)))
    own = Window.partitionBy("source").orderBy("slot")
    return (slots.join(shares, "bin").where("point >= low and point < high")
            .select("slot", "source", (F.row_number().over(own) - 1).alias("turn")))


def schedules(targets: DataFrame, slots: int) -> DataFrame:
    """Rows (slot, source, turn, block, position) of one or more schedules of about `slots` slots each.

    The first has slots of equal size for all sources. Those that would get fewer than
    LEAST_SLOTS of them go to a next one, with slots of `block` words that suit them, and so on.
    """
    plan, rest = None, targets
    while True:
        total, mean = rest.agg(F.sum("target"), F.avg("target")).first()
        if plan is not None and total is None:
            return plan
        block = max(1, math.ceil((total or 0) / slots))
        enough = 0 if block == 1 else min(LEAST_SLOTS * block, mean)  # the largest source always has enough
        served = rest.where(F.col("target") >= enough).select(F.col("source").alias("_served"))
        part = schedule(rest, math.ceil(total or 0), block)
        part = part.join(served, part["source"].eqNullSafe(served["_served"]), "left_semi").withColumns(
            {"block": F.lit(block), "position": F.col("slot") * block / F.lit(max(total or 0, 1))})
        plan, rest = part if plan is None else plan.union(part), rest.where(F.col("target") < enough)


def lay_out(sizes: DataFrame, seed: int = 0, shelves: int = 1024) -> DataFrame:
    """`sizes` with `start`: the words before each document in its source's shuffled order;
    `place` tells apart documents that start together.

    Running totals over a whole source would put a large one into one task. Documents are
    dealt to shelves by hash; totals run within a shelf, and over the shelves' totals.
    """
    shuffled = (sizes.withColumn("_mix", F.xxhash64("key", F.lit(seed)))
                .withColumn("_shelf", F.pmod("_mix", F.lit(shelves))))
    shelved = Window.partitionBy("source", "_shelf").orderBy("_mix", "key")
    across = Window.partitionBy("source").orderBy("_shelf").rowsBetween(Window.unboundedPreceding, -1)
    shelf = (shuffled.groupBy("source", "_shelf").agg(F.sum("size").alias("_size"))
             .withColumn("_before", F.coalesce(F.sum("_size").over(across), F.lit(0)))
             .select(F.col("source").alias("_source"), F.col("_shelf").alias("_of"), "_before"))
    inner = (shuffled.withColumn("place", F.row_number().over(shelved))
             .withColumn("_inner", F.sum("size").over(shelved.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")))
    return (inner.join(shelf, inner["source"].eqNullSafe(shelf["_source"]) & (inner["_shelf"] == shelf["_of"]))
            .withColumn("start", F.col("_before") + F.col("_inner"))
            .drop("_mix", "_shelf", "_source", "_of", "_before", "_inner"))


class Mixture(NamedTuple):
    """A planned mixture: its slots, its sources, and every document cut at the borders of blocks."""

    plan: DataFrame
    sources: DataFrame
    pieces: DataFrame


def plan_mixture(docs: DataFrame, weight: Column | None = None, seed: int = 0, slots: int = SLOTS,
                 max_repeats: int = MAX_REPEATS) -> Mixture:
    """Which block of its source each slot takes (`_block`), and which documents lie in which block (`_at`)."""
    sizes = written(docs.select("doc_id", F.xxhash64("doc_id", "text").alias("key"), "source",
                                n_words(F.col("text")).alias("size")), "mix-sizes")
    targets = written(source_targets(sizes, cycled_weight() if weight is None else weight, max_repeats), "mix-targets")
    plan = written(schedules(targets, slots), "mix-schedule")
    blocks = plan.groupBy(F.col("source").alias("_planned")).agg(F.max("block").alias("block"))
    of = targets.join(blocks, targets["source"].eqNullSafe(blocks["_planned"]), "left").select(
        F.col("source").alias("_source"), "source_size", "target", F.coalesce("block", F.greatest("source_size", F.lit(1))).alias("block"))
    of = written(of, "mix-sources")  # of known size, so that Spark need not gather a source's documents to join it
    own = of.select("_source", "source_size")
    n_blocks = F.greatest(F.ceil(F.col("source_size") / F.col("block")), F.lit(1))
    taken = (plan.join(own, plan["source"].eqNullSafe(own["_source"])).where(F.col("turn") < n_blocks * max_repeats)
             .select("_source", "position", (F.col("turn") % n_blocks).alias("_block")))
    placed = lay_out(sizes, seed)
    sized = of.select(F.col("_source").alias("_sized"), "block")
    placed = placed.join(sized, placed["source"].eqNullSafe(sized["_sized"])).drop("_sized")
    block = F.col("block")
    first, last = F.floor(F.col("start") / block), F.floor((F.col("start") + F.greatest("size", F.lit(1)) - 1) / block)
    pieces = (placed.withColumn("_first", first).withColumn("_at", F.explode(F.sequence(first, last)))
              .withColumn("_words", F.least(F.col("start") + F.col("size"), (F.col("_at") + 1) * block)
                          - F.greatest(F.col("start"), F.col("_at") * block)))
    return Mixture(taken, of, pieces)


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """What the mixture takes of each row of `docs` (doc_id, text, source).

    Returns doc_id, key (a hash of id and text), source, size (words), source_size,
    target, taken (words, repeats counted) and copies (times that the block with the
    document's first word is taken). A null or empty text has size 0 and is never taken.
    Null is a source of its own. Rows that repeat an id are documents of their own.
    Results depend on the rows and `seed` alone. `slots` bounds a schedule's length, and
    so how finely targets are met, not what is taken. Options are those of `plan_mixture`.
    """
    plan, of, pieces = plan_mixture(docs, **options)
    draws = plan.groupBy("_source", "_block").agg(F.count("*").alias("_draws"))
    taken = (pieces.join(draws, pieces["source"].eqNullSafe(draws["_source"]) & (pieces["_at"] == draws["_block"]), "left")
             .groupBy("doc_id", "key", "source", "size", "start", "place")
             .agg(F.coalesce(F.sum(F.col("_words") * F.col("_draws")), F.lit(0)).alias("taken"),
                  F.coalesce(F.max(F.when((F.col("_at") == F.col("_first")) & (F.col("size") > 0), F.col("_draws"))), F.lit(0)).alias("copies")))
    return taken.join(of, taken["source"].eqNullSafe(of["_source"])).drop("_source", "start", "place", "block")


def scheduled(docs: DataFrame, **options) -> DataFrame:
    """The mixture in reading order: a row for each time that a slot takes part of a document.

    Returns position (0 to 1; sort by it to read the mixture, in which any stretch holds every
    source close to its share), doc_id, key, source, first_word (in the document, from 0) and
    n_words. Options are those of `plan_mixture`.
    """
    plan, _, pieces = plan_mixture(docs, **options)
    return (pieces.where("_words > 0")
            .join(plan, pieces["source"].eqNullSafe(plan["_source"]) & (pieces["_at"] == plan["_block"]))
            .select("position", "doc_id", "key", "source",
                    F.greatest(F.col("_at") * F.col("block") - F.col("start"), F.lit(0)).alias("first_word"),
                    F.col("_words").alias("n_words")))


def mixed(docs: DataFrame, **options) -> DataFrame:
    """The rows of `docs` as often as the mixture takes them, with the same columns."""
    plan = (mix_sources(docs, **options).groupBy("key").agg(F.max("copies").alias("_copies"))
            .where("_copies > 0").withColumnRenamed("key", "_key"))
    keyed = docs.withColumn("_key", F.xxhash64("doc_id", "text"))
    return (keyed.join(plan, "_key").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))))
            .select(docs.columns))
