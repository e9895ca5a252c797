"""Sales by the region a retailer had on the day of sale."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saleslake.functions.periods import MICROS_PER_DAY, period_start

SUM_TYPE = "decimal(28,2)"


def regions_in_force(history: DataFrame) -> DataFrame:
    """retailer_id, region_sold, since, until and region_now from ``master_history``.

    ``since`` is null for a retailer's first region, which also holds for sales
    before the retailer was known; ``until`` is null for the current one.
    """
    changes = Window.partitionBy("party_id").orderBy("valid_from")
    whole = changes.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return history.where("party = 'retailer'").select(
        F.col("party_id").alias("retailer_id"),
        F.col("region").alias("region_sold"),
        F.when(F.row_number().over(changes) > 1, F.col("valid_from")).alias("since"),
        F.col("valid_to").alias("until"),
        F.last("region").over(whole).alias("region_now"))


def region_restatement(fact: DataFrame, history: DataFrame) -> DataFrame:
    """Monthly revenue by the retailer's region at the end of the day of sale and by its region today.

    The fact is summed per retailer and day first, so the as-of join sees one
    row for each, however much a retailer buys, and finds exactly one region.
    """
    days = fact.groupBy("retailer_id", "invoice_date").agg(
        F.sum("sales_value").alias("revenue"), F.count(F.lit(1)).alias("fact_rows"))
    midnight = F.timestamp_micros((F.unix_date("invoice_date") + 1).cast("bigint") * MICROS_PER_DAY)
    regions = regions_in_force(history)
    in_force = ((days["retailer_id"] == regions["retailer_id"])
                & F.coalesce(F.col("since") < midnight, F.lit(True))
                & F.coalesce(F.col("until") >= midnight, F.lit(True)))
    return (
        days.join(regions, in_force, "left")
        .groupBy(period_start(F.col("invoice_date")).alias("period_start"), "region_sold", "region_now")
        .agg(F.sum("revenue").cast(SUM_TYPE).alias("revenue"), F.sum("fact_rows").alias("fact_rows"))
    )
