"""Mixing sources to target weights.

Every source wants the share of all words that its weight gives it. A source can be repeated only so often:
what it can't supply is clamped off and shared out again among the others by weight, until every target can be
met. A target is then met by whole repetitions of the source and one part of it, the documents that come first
in a seeded hashed order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.llm.common import read_table, saved

#: A word is a run of anything but ASCII white space.
WORD = "[^\\x20\\x09-\\x0D]+"
MOST_EPOCHS = 3
#: Weights that sources get in turn, in order of their names.
WEIGHTS = (5, 2, 1)
#: Sources are cut at this many leading bits of the hash first, and within one such step document by document.
STEP_BITS = 12


def words(text: str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def order(seed: int) -> Column:
    """A document's place in the seeded order."""
    return F.xxhash64(F.lit(seed), F.col("doc_id"))


def by_source(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Both tables joined on ``source``, a null source with a null source."""
    return left.join(right.withColumnRenamed("source", "other_source"), F.col("source").eqNullSafe(F.col("other_source")), how).drop("other_source")


def water_fill(sources: DataFrame, most_epochs: int = MOST_EPOCHS) -> DataFrame:
    """``target`` of every source: of all words together, its share by ``weight``, at most ``most_epochs`` times its ``source_size``."""
    cap = F.col("source_size") * most_epochs
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level, before = 0.0, None
    while level != before:
        before = level
        clamped = F.col("weight") * before >= cap
        given, open_weight = sources.agg(F.sum(F.when(clamped, cap)), F.sum(F.when(~clamped, F.col("weight")))).first()
        # The level only rises, so a source once clamped stays so, and the loop ends.
        level = max(before, (total - (given or 0)) / open_weight) if open_weight else before
    return sources.withColumn("target", F.least(F.col("weight") * F.lit(float(level)), cap.cast("double")))


def plan_mix(sized: DataFrame, weights: DataFrame, seed: int = 1, most_epochs: int = MOST_EPOCHS) -> DataFrame:
    """For every source its ``target``, its ``whole`` repetitions, and where in the seeded order its part ends.

    ``sized`` holds ``doc_id``, ``source`` and ``size``; ``weights`` holds ``source`` and ``weight``. The part is all
    documents in steps before ``step``, and in that step those up to ``last``.
    """
    sized = sized.select("source", "size", order(seed).alias("place")).withColumn("step", F.shiftright("place", 64 - STEP_BITS))
    steps = saved(sized.groupBy("source", "step").agg(F.sum("size").alias("step_size")))
    sources = steps.groupBy("source").agg(F.sum("step_size").alias("source_size"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = saved(water_fill(saved(by_source(sources, weights)), most_epochs).withColumn("whole", F.floor(rate)).withColumn("part", F.col("target") - F.col("whole") * F.col("source_size")))
    passed = steps.withColumn("upto", F.sum("step_size").over(Window.partitionBy("source").orderBy("step")))
    left = F.col("part") - F.col("upto") + F.col("step_size")
    cut = by_source(passed, targets).where("upto > part").groupBy("source").agg(F.min(F.struct("step", left.alias("left"))).alias("cut")).select("source", "cut.*")
    inside = by_source(sized, cut.withColumnRenamed("step", "cut_step")).where("step = cut_step")
    # A document is in if at least half of it still fits.
    middle = F.sum("size").over(Window.partitionBy("source").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)) - F.col("size") / 2
    last = inside.withColumn("middle", middle).where("middle <= left").groupBy("source").agg(F.max("place").alias("last"))
    ends = by_source(cut.drop("left"), last, "left")
    return saved(by_source(targets, ends, "left").select("source", "source_size", "target", "whole", "step", "last"))


def repeats(seed: int = 1, plan: str = "") -> Column:
    """How often a document is taken, from its source's plan, whose columns may lie within the column ``plan``."""
    place, whole, step, last = order(seed), *[F.col(f"{plan}.{name}" if plan else name) for name in ("whole", "step", "last")]
    in_part = step.isNotNull() & ((F.shiftright(place, 64 - STEP_BITS) < step) | (place <= F.coalesce(last, F.lit(-(1 << 63)))))
    return whole + in_part.cast("long")


def weights_in_turn(docs: DataFrame) -> DataFrame:
    """``WEIGHTS`` in turn for the sources by code point, null last."""
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return docs.select("source").distinct().select("source", F.element_at(F.array(*map(F.lit, WEIGHTS)), (turn % len(WEIGHTS) + 1).cast("int")).alias("weight"))


def mixed(docs: DataFrame, weights: DataFrame | None = None, seed: int = 1) -> DataFrame:
    """The rows of ``docs`` that enter the mix, with all their columns and how often each counts, as ``repeats``.

    A column of that name gives way; so do ``other_source`` and ``source_plan``.
    """
    sized = saved(docs.select("doc_id", "source", words("text").alias("size")))
    plan = plan_mix(sized, weights if weights is not None else weights_in_turn(sized), seed)
    ends = plan.select("source", F.struct("whole", "step", "last").alias("source_plan"))
    planned = by_source(docs.drop("source_plan", "other_source"), ends)
    return planned.withColumn("repeats", repeats(seed, "source_plan")).drop("source_plan").where("repeats > 0")


def mix(docs: DataFrame, weights: DataFrame | None = None, seed: int = 1) -> DataFrame:
    """How often each document enters the mix.

    Returns one row for each row of ``docs``: ``doc_id``, ``size`` in words (a null text has none), its source's
    ``source_size`` and ``target``, ``repeats``, and ``taken``, the words it adds. A null source is one like any
    other; repeated rows are taken alike, and the same seed gives the same mix. Other columns are not read.
    """
    sized = saved(docs.select("doc_id", "source", words("text").alias("size")))
    plan = plan_mix(sized, weights if weights is not None else weights_in_turn(sized), seed)
    return by_source(sized, plan).select("doc_id", "size", "source_size", "target", repeats(seed).alias("repeats"), (F.col("size") * repeats(seed)).alias("taken"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The words that every document adds to a mix of all sources."""
    return mix(read_table(spark, folder, "documents"))
