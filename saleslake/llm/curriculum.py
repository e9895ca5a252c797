"""Mixing sources to target weights along a training run."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, functions as F

from saleslake.llm.scratch import Scratch

WORDS = r"[^\x20\x09-\x0D]+"


def word_count(text: str | Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("long")


def cyclic_weights(weights: tuple[float, ...] = (5, 2, 1)) -> Callable[[Column], Column]:
    """The weight of the source of a given rank (from 0): the weights in turn, repeating."""
    return lambda rank: F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (rank % len(weights) + 1).cast("int"))


def source_targets(sizes: DataFrame, weight: Callable[[Column], Column], budget: float = 1.5, most_repeats: float = 2.0) -> DataFrame:
    """source, source_size and target for each source of ``sizes`` (source, size).

    ``budget`` times all sizes is shared by weight; a source stops at
    ``most_repeats`` times its size and the others share its excess by weight.
    Sources are ranked by code point, null last.  The windows run over one row
    per source.
    """
    everything = Window.partitionBy(F.lit(0))
    by_name = everything.orderBy(F.col("source").isNull(), "source")
    filling = everything.orderBy("full_at", F.col("source").isNull(), "source")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    onward = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    # A source is full once the words shared per unit of weight reach full_at.  In that order, the first
    # source that the rest of the budget cannot fill sets the level for itself and all after it; the
    # levels computed for later sources are lower.
    return (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", weight(F.row_number().over(by_name) - 1))
        .withColumn("cap", most_repeats * F.col("source_size"))
        .withColumn("full_at", F.col("cap") / F.col("weight"))
        .withColumn("total", budget * F.sum("source_size").over(everything))
        .withColumn("level", (F.col("total") - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(onward))
        .withColumn("level", F.max(F.when(F.col("level") < F.col("full_at"), F.col("level"))).over(everything))
        .withColumn("target", F.least("cap", F.coalesce(F.col("level") * F.col("weight"), F.col("cap"))))
        .select("source", "source_size", "target")
    )


def demand_met_at(share: Column, growth: Column) -> Column:
    """Position in the run (0 to 1) at which a share of a source's demand is met.

    The source's weight changes linearly over the run, from 1 - growth to
    1 + growth times its mean.  Its integral, the demand up to position t, is
    (1 - growth) * t + growth * t^2; this solves it for t.
    """
    steady = 1 - growth
    return F.when(growth == 0, share).otherwise((F.sqrt(steady * steady + 4 * growth * share) - steady) / (2 * growth))


def mix_sources(
    docs: DataFrame,
    weight: Callable[[Column], Column],
    budget: float = 1.5,
    most_repeats: float = 2.0,
    late_growth: float = 0.5,
) -> DataFrame:
    """``docs`` (doc_id, source, size and any other columns) laid out along a training run.

    Adds source_size, target, ``taken`` (words of the document that the mix
    takes, repeats counted), ``position`` (0 to 1, where its first reading
    starts; null if nothing is taken) and ``positions`` (where each of its
    readings starts, in order), and range-sorts by position.  All readings but
    the last take the whole document.

    Each source is read as a stream of its documents in a fixed shuffled order,
    again from the start once it ends, until its target is met; the last
    document may be read in part.  Weights vary over the run: sources that
    repeat shift towards its end by ``late_growth``, the others towards its
    start.  A reading's position is where the source's cumulative demand
    reaches its place in the stream.  Repeated rows are separate documents;
    rows of size 0 take nothing; the order depends on ids and sizes alone, so
    reruns agree.  Columns of ``docs`` with the names of added ones are replaced.
    """
    scratch = Scratch(docs.sparkSession, "source-mix")
    added = ("source_size", "target", "taken", "position", "positions")
    kept = [c for c in docs.columns if c not in added]
    sizes = scratch.save(docs.select("doc_id", "source", "size"), "sizes")
    targets = scratch.save(source_targets(sizes, weight, budget, most_repeats), "targets")
    # Running sums in two steps: over hash ranges of each source, then inside a range.  With as many
    # ranges as the root of the row count, neither step holds more than about that many rows of a source.
    ranges = math.isqrt(sizes.count()) + 1
    place = F.xxhash64("doc_id", "size")
    key = {"_source": F.coalesce("source", F.lit("")), "_unnamed": F.col("source").isNull()}
    dealing = {**key, "_place": place, "_range": F.pmod(place, F.lit(ranges))}
    before = Window.partitionBy(*key).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        sizes.withColumns(dealing)
        .groupBy(*key, "_range")
        .agg(F.sum("size").alias("_in_range"))
        .withColumn("_range_start", F.coalesce(F.sum("_in_range").over(before), F.lit(0)))
        .drop("_in_range")
        .join(targets.withColumns(key).drop("source"), list(key))
    )
    inside = Window.partitionBy(*key, "_range").orderBy("_place", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    laid = (
        docs.select("doc_id", "source", "size", F.struct(*kept).alias("doc")).withColumns(dealing)
        .withColumn("_start", F.coalesce(F.sum("size").over(inside), F.lit(0)))
        .join(starts, [*key, "_range"])
        .withColumn("_start", F.col("_start") + F.col("_range_start"))
    )
    goal = F.round("target").cast("long")
    starts_at = [F.col("_start") + k * F.col("source_size") for k in range(math.ceil(most_repeats))]
    readings = [F.greatest(F.lit(0), F.least(F.col("size"), goal - start)) for start in starts_at]
    growth = F.when(F.col("target") > F.col("source_size"), F.lit(float(late_growth))).otherwise(F.lit(-float(late_growth)))
    positions = [F.when(words > 0, F.abs(demand_met_at(F.try_divide(start, "target"), growth))) for start, words in zip(starts_at, readings, strict=True)]
    return (
        laid.withColumn("taken", sum(readings[1:], readings[0]))
        .withColumn("position", positions[0])
        .withColumn("positions", F.array_compact(F.array(*positions)))
        .orderBy(F.col("position").asc_nulls_last(), "_place")
        .select("doc.*", *added)
    )
