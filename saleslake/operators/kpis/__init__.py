"""The sales KPI catalogue over the sales fact.

Each KPI is a named aggregate expression, so any subset can be computed in a
single ``groupBy`` at any period grain (day, Monday week, month, quarter,
year or the whole range).  Money totals are exact decimal sums (nulls
skipped); ratios are computed as doubles and are null instead of failing when
their denominator is zero.  Distinct counts are recomputed at every grain,
never added up from finer groups.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saleslake.functions.periods import period_start, utc_date

SUM_TYPE = "decimal(28,2)"


def _sales_sum() -> Column:
    return F.sum("sales_value").cast(SUM_TYPE)


# Named KPI expressions over fact rows.
KPIS: dict[str, Callable[[], Column]] = {
    "total_sales": _sales_sum,
    "gross_revenue": lambda: F.sum("gross_amount").cast(SUM_TYPE),
    "net_revenue": lambda: F.sum("net_amount").cast(SUM_TYPE),
    "total_quantity": lambda: F.sum("quantity").cast("bigint"),
    "invoices": lambda: F.count_distinct("invoice_id"),
    "retailers": lambda: F.count_distinct("retailer_id"),
    "distributors": lambda: F.count_distinct("distributor_id"),
    "skus": lambda: F.count_distinct("sku_id"),
    "avg_order_value": lambda: F.try_divide(_sales_sum().cast("double"),
                                            F.count_distinct("invoice_id").cast("double")),
    "avg_line_value": lambda: F.try_divide(_sales_sum().cast("double"),
                                           F.count("sales_value").cast("double")),
}

MONTHLY_SUMMARY = tuple(KPIS)

# Approximate distinct counts (HyperLogLog++) for dashboards over very large
# facts: one hash aggregate with no distinct expansion of the rows.
APPROX_RELATIVE_SD = 0.01
APPROX_KPIS: dict[str, str] = {
    "invoices": "invoice_id",
    "retailers": "retailer_id",
    "distributors": "distributor_id",
    "skus": "sku_id",
}


def kpis(fact: DataFrame, metrics: Sequence[str], grain: str = "month",
         by: Sequence[str] = (), start: str | None = None, end: str | None = None) -> DataFrame:
    """Compute the named KPIs per period (and optional breakdown columns).

    ``start``/``end`` bound ``invoice_date`` (inclusive) and are applied before
    aggregating, so the filter reaches the scan of a stored fact.
    """
    unknown = [m for m in metrics if m not in KPIS]
    if unknown:
        raise ValueError(f"unknown KPIs {unknown}; known: {list(KPIS)}")
    if start is not None:
        fact = fact.where(F.col("invoice_date") >= F.lit(start).cast("date"))
    if end is not None:
        fact = fact.where(F.col("invoice_date") <= F.lit(end).cast("date"))
    return (
        fact.groupBy(period_start(F.col("invoice_date"), grain).alias("period_start"), *by)
        .agg(*[KPIS[m]().alias(m) for m in metrics])
    )


def monthly_summary(fact: DataFrame) -> DataFrame:
    """All ten sales KPIs per calendar month: the gold table dashboards read."""
    return kpis(fact, MONTHLY_SUMMARY, "month")


def approx_distinct(fact: DataFrame, grain: str = "month",
                    rsd: float = APPROX_RELATIVE_SD) -> DataFrame:
    """Approximate distinct invoices, retailers, distributors and SKUs per period."""
    aggs = [F.approx_count_distinct(col, rsd).cast("bigint").alias(name)
            for name, col in APPROX_KPIS.items()]
    return fact.groupBy(period_start(F.col("invoice_date"), grain).alias("period_start")).agg(*aggs)


def quarantine_rate(fact: DataFrame, rejects: DataFrame, grain: str = "month") -> DataFrame:
    """Share of joined sales rows rejected by the sales rules, per period.

    A fact row belongs to the period of its invoice date; a rejected order line
    to the period of its purchase time (null times form a null period).
    """
    valid = fact.select(period_start(F.col("invoice_date"), grain).alias("period_start"),
                        F.lit(False).alias("rejected"))
    bad = rejects.select(
        period_start(utc_date(F.col("order_purchase_timestamp")), grain).alias("period_start"),
        F.lit(True).alias("rejected"))
    both = valid.unionByName(bad)
    return both.groupBy("period_start").agg(
        F.count_if(~F.col("rejected")).alias("valid_rows"),
        F.count_if(F.col("rejected")).alias("quarantined_rows"),
    ).select(
        "period_start", "valid_rows", "quarantined_rows",
        F.try_divide(F.col("quarantined_rows").cast("double"),
                     (F.col("valid_rows") + F.col("quarantined_rows")).cast("double")).alias("quarantine_rate"),
    )
