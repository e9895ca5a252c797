"""Slow, lasting shifts that no single day or batch reveals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saleslake.functions.periods import period_start

LIMIT = 25.0


def cumulative_shifts(periods: DataFrame, base: int, tolerance: float, limit: float = LIMIT) -> DataFrame:
    """Watch the share part / whole of each series drift from its first ``base`` periods.

    ``periods`` has series, period, part and whole.  For every later period the
    excess of ``part`` over (1 + tolerance) times what the base share allows is
    added up in ``above``, which never falls under 0; ``below`` adds up what is
    missing to (1 - tolerance) times.  A small but lasting excess grows past the
    limit in time, while chance ups and downs cancel out.

    A sum that starts again at 0 equals the running sum less its lowest value so
    far, so both need only window sums over one row per series and period.
    """
    in_order = Window.partitionBy("series").orderBy("period")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    whole_series = Window.partitionBy("series")
    first = F.col("_n") <= base
    share = F.try_divide(F.sum(F.when(first, F.col("part"))).over(whole_series).cast("double"),
                         F.sum(F.when(first, F.col("whole"))).over(whole_series).cast("double"))
    numbered = periods.withColumn("_n", F.row_number().over(in_order)).withColumn("_allowed", share * F.col("whole"))
    later = numbered.where(F.col("_n") > base)
    steps = {"above": F.col("part") - (1 + tolerance) * F.col("_allowed"), "below": (1 - tolerance) * F.col("_allowed") - F.col("part")}
    for name, step in steps.items():
        later = later.withColumn(f"_{name}", F.sum(step).over(so_far))
    for name in steps:
        later = later.withColumn(name, F.col(f"_{name}") - F.least(F.lit(0.0), F.min(f"_{name}").over(so_far)))
    return later.select("series", "period", "above", "below", ((F.col("above") > limit) | (F.col("below") > limit)).alias("flagged"))


def lasting_shifts(batches: DataFrame, fact: DataFrame) -> DataFrame:
    """Shifts in each source's quarantine rate by landed batch and in each distributor's share of weekly sales.

    ``batches`` has source, batch_id, read and quarantined.  A distributor
    without sales in a week has a share of 0 there, from the first week on.
    """
    sources = batches.select(F.col("source").alias("series"), F.col("batch_id").alias("period"), F.col("quarantined").alias("part"), F.col("read").alias("whole"))
    week = F.date_format(period_start(F.col("invoice_date"), "week"), "yyyy-MM-dd").alias("period")
    sold = fact.groupBy(F.col("distributor_id").alias("series"), week).agg(F.count(F.lit(1)).alias("part"))
    weeks = sold.groupBy("period").agg(F.sum("part").alias("whole"))
    # Every distributor meets every week: as many rows as the report has.
    calendar = weeks.agg(F.collect_list(F.struct("period", "whole"))).scalar()
    all_weeks = sold.select("series").distinct().select("series", F.inline(calendar))
    shares = all_weeks.join(sold, ["series", "period"], "left").select("series", "period", F.coalesce("part", F.lit(0)).alias("part"), "whole")
    return (
        cumulative_shifts(sources, base=26, tolerance=0.2).select(F.lit("source").alias("kind"), "*")
        .union(cumulative_shifts(shares, base=52, tolerance=0.5).select(F.lit("distributor").alias("kind"), "*"))
    )
