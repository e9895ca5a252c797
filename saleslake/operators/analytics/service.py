"""Distributor service levels, SKUs bought together, and restated monthly sales."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saleslake.functions.money import to_money
from saleslake.functions.periods import period_start, utc_date
from saleslake.functions.rules import nulls_last_key

MICROS_PER_DAY = 86_400_000_000


def distributor_service(order_states: DataFrame, items: DataFrame) -> DataFrame:
    """Monthly late hand-overs, late deliveries, on-time rate and lead time per distributor.

    An order counts once for each distributor among its items.  It is handed
    over late if the carrier got it after the distributor's earliest shipping
    limit in it.  Comparisons with a missing time are not late; rates are null
    without deliveries.
    """
    shares = items.groupBy("order_id", F.col("seller_id").alias("distributor_id")).agg(
        F.min("shipping_limit_date").alias("limit"))
    delivered = F.col("order_delivered_customer_date")
    late = utc_date(delivered) > utc_date(F.col("order_estimated_delivery_date"))
    lead = F.unix_micros(delivered) - F.unix_micros("order_purchase_timestamp")
    return (
        shares.join(order_states, "order_id")
        .groupBy(period_start(utc_date(F.col("order_purchase_timestamp"))).alias("period_start"), "distributor_id")
        .agg(F.count(F.lit(1)).alias("orders"),
             F.count_if(F.col("order_delivered_carrier_date") > F.col("limit")).alias("late_handovers"),
             F.count(delivered).alias("deliveries"),
             F.count_if(late).alias("late_deliveries"),
             F.sum(lead).alias("lead"))
        .select("period_start", "distributor_id", "orders", "late_handovers", "deliveries", "late_deliveries",
                (1 - F.try_divide("late_deliveries", "deliveries")).alias("on_time_rate"),
                F.try_divide(F.col("lead").cast("double"), F.col("deliveries") * F.lit(float(MICROS_PER_DAY))).alias("avg_lead_days"))
    )


def sku_affinity(fact: DataFrame) -> DataFrame:
    """Every pair of SKUs on a common invoice, and how much more often than chance they meet.

    An invoice has few SKUs, so pairing them within invoices stays small.
    """
    lines = fact.select("invoice_id", "sku_id")
    per_sku = lines.groupBy("sku_id").agg(F.count(F.lit(1)).alias("invoices"))
    total = lines.agg(F.count_distinct("invoice_id")).scalar()
    pairs = (
        lines.withColumnRenamed("sku_id", "sku_a").join(lines.withColumnRenamed("sku_id", "sku_b"), "invoice_id")
        .where("sku_a < sku_b").groupBy("sku_a", "sku_b").agg(F.count(F.lit(1)).alias("invoices_together"))
    )
    for side in ("sku_a", "sku_b"):
        pairs = pairs.join(per_sku.select(F.col("sku_id").alias(side), F.col("invoices").alias(f"n_{side}")), side)
    expected = F.col("n_sku_a").cast("double") * F.col("n_sku_b") / total
    return pairs.select("sku_a", "sku_b", "invoices_together", (F.col("invoices_together") / expected).alias("lift"))


def _states(rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """The best row of each key after each batch that brought rows of it, and the batch that ends this state."""
    ranked = F.struct(*[k.alias(f"k{n}") for n, k in enumerate(nulls_last_key(order))])
    by_batch = Window.partitionBy(*keys).orderBy("batch_id")
    return rows.groupBy(*keys, "batch_id").agg(F.min(ranked).alias("best")).select(
        *keys, F.min("best").over(by_batch).alias("best"), "batch_id", F.lead("batch_id").over(by_batch).alias("until"))


def sales_restatements(orders: DataFrame, items: DataFrame) -> DataFrame:
    """How each landed batch changed the monthly sales reported before it.

    ``orders`` and ``items`` are accepted feed rows with their batch_id.  The
    line that counts for an (order, SKU), and the order row that dates it, each
    hold from one batch to another.  Where both hold, the line adds its value to
    its month at the first common batch and takes it back at the last, so all
    reports are restated in one pass.
    """
    lines = _states(items, ["order_id", "product_id"], ["order_item_id", "seller_id", "price", "freight_value"]).select(
        "order_id", F.coalesce(to_money(F.col("best.k5")), F.lit(0)).alias("value"),
        F.col("batch_id").alias("line_from"), F.col("until").alias("line_until"))
    dates = _states(orders, ["order_id"], ["order_purchase_timestamp", "customer_id", "order_status"]).select(
        "order_id", period_start(utc_date(F.col("best.k1"))).alias("period_start"),
        F.col("batch_id").alias("date_from"), F.col("until").alias("date_until"))
    start, end = F.greatest("line_from", "date_from"), F.least("line_until", "date_until")

    def change(batch: Column, value: Column) -> Column:
        return F.struct(batch.alias("batch_id"), value.cast("decimal(18,2)").alias("value"))

    changes = (
        lines.join(dates, "order_id").where(end.isNull() | (start < end))
        .select("period_start", F.inline(F.array(change(start, F.col("value")), change(end, -F.col("value")))))
        .where("batch_id IS NOT NULL")
        .groupBy("period_start", "batch_id").agg(F.sum("value").cast("decimal(28,2)").alias("change"))
        .where("change <> 0")
    )
    so_far = Window.partitionBy("period_start").orderBy("batch_id")
    return changes.select("period_start", "batch_id", F.sum("change").over(so_far).cast("decimal(28,2)").alias("sales"), "change")
