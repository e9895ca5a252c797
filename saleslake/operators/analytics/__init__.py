"""Business analytics over the sales fact and the enriched fact.

Everything is aggregated first and compared or joined afterwards: growth and
alerts send each period's total to the later periods that compare with it (a
calendar shift, so a gap in selling days gives no prior value), master
attributes are joined to sums per id, never to fact rows, and rankings use
per-period windows over already-aggregated rows, which Spark limits per
partition before shuffling (``row_number() <= n``).  No step runs an
unpartitioned window over fact rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saleslake.functions.periods import period_start

SUM_TYPE = "decimal(28,2)"


def _month(col: str = "invoice_date") -> Column:
    return period_start(F.col(col), "month").alias("period_start")


def _growth(totals: DataFrame, key: str, next_key: Column) -> DataFrame:
    """Each period's total beside the total of the period before it."""
    own = F.struct(F.col(key), F.lit(True).alias("own"), "sales")
    ahead = F.struct(next_key.alias(key), F.lit(False).alias("own"), "sales")
    paired = totals.select(F.inline(F.array(own, ahead))).groupBy(key).agg(
        F.bool_or("own").alias("sold"),
        F.max(F.when(F.col("own"), F.col("sales"))).alias("sales"),
        F.max(F.when(~F.col("own"), F.col("sales"))).alias("prior_sales"))
    return paired.where("sold").select(
        key, "sales", "prior_sales",
        F.when(F.col("prior_sales") != 0,
               F.try_divide((F.col("sales") - F.col("prior_sales")).cast("double"),
                            F.col("prior_sales").cast("double"))).alias("growth"),
    )


def sales_growth_daily(fact: DataFrame) -> DataFrame:
    """Day-over-day growth against the previous calendar day."""
    daily = fact.groupBy("invoice_date").agg(F.sum("sales_value").cast(SUM_TYPE).alias("sales"))
    return _growth(daily, "invoice_date", F.date_add(F.col("invoice_date"), 1))


def sales_growth_monthly(fact: DataFrame) -> DataFrame:
    """Month-over-month growth against the previous calendar month."""
    monthly = fact.groupBy(_month()).agg(F.sum("sales_value").cast(SUM_TYPE).alias("sales"))
    return _growth(monthly, "period_start", F.add_months(F.col("period_start"), 1))


def _with_region(per_retailer: DataFrame, retailers: DataFrame) -> DataFrame:
    region = retailers.select("retailer_id", F.col("region").alias("retailer_region"))
    return per_retailer.join(region, "retailer_id", "left")


def revenue_by_region(fact: DataFrame, retailers: DataFrame) -> DataFrame:
    """Monthly revenue by the region of the retailer."""
    per_retailer = fact.groupBy(_month(), "retailer_id").agg(F.sum("sales_value").alias("sales"))
    return _with_region(per_retailer, retailers).groupBy("period_start", "retailer_region").agg(
        F.sum("sales").cast(SUM_TYPE).alias("revenue"))


def revenue_by_distributor(fact: DataFrame) -> DataFrame:
    """Monthly revenue (exact decimal sum of sales value) and lines by distributor."""
    return fact.groupBy(_month(), "distributor_id").agg(
        F.sum("sales_value").cast(SUM_TYPE).alias("revenue"), F.count(F.lit(1)).alias("lines"))


def avg_order_value_by_region(fact: DataFrame, retailers: DataFrame) -> DataFrame:
    """Monthly sales, invoices and average order value by retailer region.

    An invoice has one retailer and one date, so invoices counted per retailer
    and month add up.
    """
    per_retailer = fact.groupBy(_month(), "retailer_id").agg(
        F.sum("sales_value").alias("sales"), F.count_distinct("invoice_id").alias("invoices"))
    return _with_region(per_retailer, retailers).groupBy("period_start", "retailer_region").agg(
        F.sum("sales").cast(SUM_TYPE).alias("sales"),
        F.sum("invoices").alias("invoices"),
    ).select("period_start", "retailer_region", "sales", "invoices",
             F.try_divide(F.col("sales").cast("double"), F.col("invoices").cast("double"))
             .alias("avg_order_value"))


def top_skus(fact: DataFrame, measure: str = "revenue", n: int = 10) -> DataFrame:
    """The ``n`` best SKUs per month by revenue or by quantity.

    Ties go to the smaller sku_id; null totals rank last.
    """
    if measure == "revenue":
        total = F.sum("sales_value").cast(SUM_TYPE)
    elif measure == "quantity":
        total = F.sum("quantity").cast("bigint")
    else:
        raise ValueError("measure must be 'revenue' or 'quantity'")
    per_sku = fact.groupBy(_month(), "sku_id").agg(total.alias(measure))
    w = Window.partitionBy("period_start").orderBy(F.col(measure).desc_nulls_last(),
                                                   F.col("sku_id").asc_nulls_last())
    return (
        per_sku.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("period_start", F.col("rank").cast("int").alias("rank"), "sku_id", measure)
    )


def category_contribution(fact: DataFrame, skus: DataFrame) -> DataFrame:
    """Each category's share of its month's revenue."""
    per_sku = fact.groupBy(_month(), "sku_id").agg(F.sum("sales_value").alias("sales"))
    per_category = per_sku.join(skus.select("sku_id", "category"), "sku_id", "left").groupBy(
        "period_start", "category").agg(F.sum("sales").cast(SUM_TYPE).alias("revenue"))
    month_total = F.sum("revenue").over(Window.partitionBy("period_start"))
    return per_category.select(
        "period_start", "category", "revenue",
        F.try_divide(F.col("revenue").cast("double"), month_total.cast("double")).alias("share"),
    )


def sku_velocity(fact: DataFrame, days: int = 28) -> DataFrame:
    """Units per day over a trailing calendar window, per SKU and selling day."""
    daily = fact.groupBy("sku_id", "invoice_date").agg(F.sum("quantity").cast("bigint").alias("units"))
    w = (Window.partitionBy("sku_id").orderBy(F.unix_date(F.col("invoice_date")))
         .rangeBetween(-(days - 1), 0))
    return daily.select(
        "sku_id", "invoice_date",
        F.sum("units").over(w).cast("bigint").alias("units_window"),
    ).withColumn("velocity", F.col("units_window") / F.lit(float(days)))


def sales_by_channel(fact: DataFrame) -> DataFrame:
    """Monthly sales and invoices by channel (the raw order status)."""
    return fact.groupBy(_month(), "channel").agg(
        F.sum("sales_value").cast(SUM_TYPE).alias("sales"),
        F.count_distinct("invoice_id").alias("invoices"),
    )


def active_retailers(fact: DataFrame, grains: Sequence[str] = ("week", "month")) -> DataFrame:
    """Distinct retailers with at least one invoice, per period of each grain."""
    periods = F.array(*[
        F.struct(F.lit(grain).alias("grain"), period_start(F.col("invoice_date"), grain).alias("period_start"))
        for grain in grains])
    return fact.select("retailer_id", F.inline(periods)).groupBy("grain", "period_start").agg(
        F.count_distinct("retailer_id").alias("active_retailers"))


def repeat_retailers(fact: DataFrame) -> DataFrame:
    """Per month: active retailers and those with two or more distinct invoices."""
    per_retailer = fact.groupBy(_month(), "retailer_id").agg(
        F.count_distinct("invoice_id").alias("_invoices"))
    return per_retailer.groupBy("period_start").agg(
        F.count("retailer_id").alias("active_retailers"),
        F.count_if(F.col("retailer_id").isNotNull() & (F.col("_invoices") >= 2)).alias("repeat_retailers"),
    )


def distributor_coverage(fact: DataFrame, retailers: DataFrame) -> DataFrame:
    """Per retailer region: distinct distributors, distinct retailers and sales."""
    pairs = fact.groupBy("retailer_id", "distributor_id").agg(F.sum("sales_value").alias("sales"))
    return _with_region(pairs, retailers).groupBy("retailer_region").agg(
        F.count_distinct("distributor_id").alias("distributors"),
        F.count_distinct("retailer_id").alias("retailers"),
        F.sum("sales").cast(SUM_TYPE).alias("sales"),
    )


def revenue_variance(fact: DataFrame, days: int = 7, tolerance: float = 0.5) -> DataFrame:
    """Flag selling days whose sales stray from the mean of the selling days in
    the preceding ``days`` calendar days by more than ``tolerance`` (relative).

    Each day's total is sent to its own date and to the ``days`` dates it is a
    baseline for, then averaged per date: one aggregate that stays partitioned
    however long the calendar is.
    """
    daily = fact.groupBy("invoice_date").agg(F.sum("sales_value").cast("double").alias("sales"))
    dates = F.sequence(F.col("invoice_date"), F.date_add("invoice_date", days))
    own = F.col("ahead") == 0
    out = daily.select("sales", F.posexplode(dates).alias("ahead", "invoice_date")).groupBy("invoice_date").agg(
        F.bool_or(own).alias("sold"),
        F.max(F.when(own, F.col("sales"))).alias("sales"),
        F.avg(F.when(~own, F.col("sales"))).alias("baseline"),
    ).where("sold")
    deviation = F.when(F.col("baseline") != 0,
                       F.abs(F.col("sales") - F.col("baseline")) / F.col("baseline"))
    return out.select("invoice_date", "sales", "baseline", deviation.alias("deviation")).withColumn(
        "flagged", F.coalesce(F.col("deviation") > F.lit(tolerance), F.lit(False)))
