"""How many invoices, retailers, distributors and SKUs a date range reaches, from daily summaries.

Distinct counts don't add up over days.  A sketch does: it is a small summary
of the ids of one day, and the sketches of several days merge into that of all
of them.  With one stored row per selling day any date range is answered
without the sales fact, at an error of about 0.8 % (standard deviation).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from saleslake.operators.kpis import APPROX_KPIS

# 2^14 registers a sketch: at most 16 KB for each day and kind of id.
PRECISION = 14


def daily_reach(fact: DataFrame) -> DataFrame:
    """One row per selling day: its date and a sketch of each kind of id."""
    return fact.groupBy("invoice_date").agg(
        *[F.hll_sketch_agg(column, PRECISION).alias(name) for name, column in APPROX_KPIS.items()])


def reach_between(daily: DataFrame, start: str, end: str) -> DataFrame:
    """One row of estimated distinct counts for the days from ``start`` to ``end``, from :func:`daily_reach`."""
    days = daily.where(F.col("invoice_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    return days.agg(*[F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(name)), F.lit(0)).cast("double").alias(name) for name in APPROX_KPIS])


def running_reach(daily: DataFrame, trailing_days: int = 28) -> DataFrame:
    """Estimated distinct counts for three ranges that end on each selling day.

    The ranges are the last ``trailing_days`` calendar days, the month so far
    and the year so far.  The windows run over one row per day; those that start
    with a month or year add one day's sketch at a time.
    """
    day = F.unix_date("invoice_date")
    so_far = lambda unit: Window.partitionBy(F.trunc("invoice_date", unit)).orderBy("invoice_date").rowsBetween(Window.unboundedPreceding, 0)
    ranges: dict[str, WindowSpec] = {
        f"trailing_{trailing_days}": Window.partitionBy(F.lit(0)).orderBy(day).rangeBetween(1 - trailing_days, 0),
        "month_to_date": so_far("month"),
        "year_to_date": so_far("year"),
    }
    answers = [
        F.struct(F.lit(name).alias("range_name"), *[F.hll_sketch_estimate(F.hll_union_agg(kind).over(window)).cast("double").alias(kind) for kind in APPROX_KPIS])
        for name, window in ranges.items()
    ]
    columns = [a.alias(f"_{i}") for i, a in enumerate(answers)]
    return daily.select(F.col("invoice_date").alias("as_of"), *columns).select("as_of", F.inline(F.array(*[f"_{i}" for i in range(len(answers))])))
