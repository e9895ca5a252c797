"""What became of every landed order item row: sold, or dropped at which step."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saleslake.functions.rules import holds, nulls_last_key
from saleslake.sources.contracts import CONTRACTS

ITEMS = CONTRACTS["order_items"]

# Equal rows are written out again in runs of this length, so no array grows with a group of copies.
RUN_LENGTH = 10_000


def repeat_rows(df: DataFrame, times: Column) -> DataFrame:
    """Each row of ``df`` as often as ``times`` says (at least once)."""
    left = df.withColumn("_times", times).withColumn("_run", F.explode(F.sequence(F.lit(0), F.floor((F.col("_times") - 1) / RUN_LENGTH))))
    length = F.least(F.lit(RUN_LENGTH), F.col("_times") - F.col("_run") * RUN_LENGTH)
    return left.withColumn("_copy", F.explode(F.sequence(F.lit(1), length.cast("int")))).drop("_times", "_run", "_copy")


def trace_items(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Every row of the item feed with its outcome, the first that applies.

    ``quarantined`` and ``lost`` rows fail the accept rule (``lost`` ones meet no
    reject rule either).  A ``copy`` equals another row that landed before it.
    ``no_order`` items belong to no accepted order.  Of the lines of one SKU in an
    order the sales fact keeps one, which is ``sold``; the others are
    ``collapsed``.

    Copies are counted before anything is shuffled.  What is left is dealt out
    by order once, which serves all comparisons.
    """
    source = [*ITEMS.names, "source_file"]
    accepted = holds(ITEMS.accept())
    dropped = items.where(~accepted).select(*source, F.when(holds(ITEMS.reject()), "quarantined").otherwise("lost").alias("outcome"))

    rows = items.where(accepted).groupBy(*source).agg(F.min("landed_at").alias("landed_at"), F.count(F.lit(1)).alias("n"))
    known = orders.where(CONTRACTS["orders"].accept()).select("order_id").distinct().withColumn("ordered", F.lit(True))
    dealt = rows.repartition("order_id").join(known, "order_id", "left")
    landing = ["landed_at", "source_file"]
    survivor = nulls_last_key(["order_item_id", "seller_id", "price", "freight_value", "shipping_limit_date"])
    first_copy = F.row_number().over(Window.partitionBy(*ITEMS.names).orderBy(*landing)) == 1
    first_line = F.row_number().over(Window.partitionBy("order_id", "product_id").orderBy(*survivor, *landing)) == 1
    outcome = (
        F.when(~first_copy, "copy").when(F.col("ordered").isNull(), "no_order")
        .when(first_line, "sold").otherwise("collapsed")
    )
    # Of equal rows in one file only one can be more than a copy.
    split = F.array(F.struct("outcome", F.lit(1).cast("bigint").alias("n")),
                    F.struct(F.lit("copy").alias("outcome"), (F.col("n") - 1).alias("n")))
    counted = dealt.withColumn("outcome", outcome).select(*source, F.explode(split).alias("part")).where("part.n > 0")
    traced = repeat_rows(counted.select(*source, "part.outcome", "part.n"), F.col("n"))
    return traced.select(*source, "outcome").union(dropped)
