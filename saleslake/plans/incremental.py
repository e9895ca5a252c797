"""The regular run between full refreshes: newly landed batches brought into the stored tables.

Only the new feed rows are read, and the tables that an earlier refresh stored.
New rows are carried on by the keys they touch:

* bronze and quarantine tables get the rows that they don't hold yet;
* the sales fact and the monthly KPIs are rebuilt for the months in which an
  order with new rows was bought, from the stored bronze tables;
* masters are rebuilt from stored bronze, since every delivery touches accounts
  all over them, and so is the sales quarantine, which is (nearly) empty.

Afterwards all tables equal those of a full refresh over everything that has
landed, but for run times.  Batches may be taken in one by one or several at
once, in the order they landed.  Each step depends only on the new rows and on
tables of the layer before, and adds or replaces rows that it can tell apart, so
repeating a run, finished or not, ends in the same tables.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake.functions.periods import month_of, utc_date
from saleslake.operators import bronze as B
from saleslake.operators import kpis as K
from saleslake.operators import silver as S
from saleslake.operators.slots import sharing_slots
from saleslake.plans import refresh as R
from saleslake.plans.context import RunContext
from saleslake.sources.contracts import BRONZE_LINEAGE, CONTRACTS, SOURCES
from saleslake.sources.tables import TableStore

# The tables that a run brings up to date, with their quality tags.
TABLES: dict[str, str] = {
    **{name: tag for c in CONTRACTS.values() for name, tag in ((c.bronze_table, "bronze"), (c.quarantine_table, "bronze_quarantine"))},
    "silver_retailer_master": "silver",
    "silver_distributor_master": "silver",
    "silver_sku_master": "silver",
    R.SALES_FACT: "silver",
    R.SALES_QUARANTINE: "silver_quarantine",
    R.MONTHLY_KPIS: "gold",
}


def add_accepted(landed: DataFrame, source: str, store: TableStore, run: RunContext) -> None:
    """Append the accepted rows of ``landed`` that no stored row equals."""
    c = CONTRACTS[source]
    new = B.not_stored(B.bronze_table(landed, c, run.run_ts), store.read(c.bronze_table), c)
    store.write(new, c.bronze_table, "bronze", mode="append")


def add_rejected(landed: DataFrame, source: str, store: TableStore, run: RunContext) -> None:
    """Append the rejected rows of ``landed``, copies included, unless an earlier try has stored them."""
    c = CONTRACTS[source]
    columns = [*c.names, "failure_reason", "_source_file", "_batch_id"]
    batches = landed.select(F.col("batch_id").alias("_batch_id")).distinct()
    stored = store.read(c.quarantine_table).join(batches, "_batch_id", "left_semi").select(*columns)
    new = B.quarantine_table(landed, c, run.run_ts).select(*columns).exceptAll(stored)
    stamped = new.withColumn("_ingest_ts", B.run_time_literal(run.run_ts))
    store.write(stamped.select(*c.names, "failure_reason", *BRONZE_LINEAGE), c.quarantine_table, "bronze_quarantine", mode="append")


def touched_months(landed: Mapping[str, DataFrame], store: TableStore) -> list[str]:
    """Months in which orders with newly landed rows were bought, by any of their stored rows."""
    ids = B.accepted_rows(landed["orders"], CONTRACTS["orders"]).select("order_id").union(
        B.accepted_rows(landed["order_items"], CONTRACTS["order_items"]).select("order_id")).distinct()
    month = month_of(utc_date(F.col("order_purchase_timestamp"))).alias("month")
    near = sharing_slots(store.read("orders_raw"), ids, "order_id")
    rows = near.join(ids, "order_id", "left_semi").select(month).distinct().collect()
    return sorted(r["month"] for r in rows)  # as many as the calendar has


def rebuild_months(store: TableStore, months: list[str], run: RunContext) -> None:
    """Replace the given months of the sales fact and of the monthly KPIs."""
    if not months:
        return
    orders, items = store.read("orders_raw"), store.read("order_items_raw")
    # An order counts in the month of its earliest purchase time, so all its rows are needed.
    bought = month_of(utc_date(F.col("order_purchase_timestamp"))).isin(months)
    ids = orders.where(bought).select("order_id").distinct()
    fact = S.sales_fact(orders.join(ids, "order_id", "left_semi"), items.join(ids, "order_id", "left_semi"), run.run_ts)
    month = month_of(F.col("invoice_date"))
    rows = store.write(fact.where(month.isin(months)), R.SALES_FACT, "silver", mode="parts", part=month,
                       metrics={m: F.count_if(month == m) for m in months})
    kpis = K.monthly_summary(store.read(R.SALES_FACT, [m for m in months if rows[m]]))
    store.write(kpis, R.MONTHLY_KPIS, "gold", mode="parts", part=month_of(F.col("period_start")))
    for m in months:
        if not rows[m]:
            store.clear_part(R.SALES_FACT, m)
            store.clear_part(R.MONTHLY_KPIS, m)


def bring_in(spark: SparkSession, landed: Mapping[str, DataFrame], store: TableStore, run: RunContext,
             workers: int = R.DEFAULT_PARALLEL_WRITES) -> DataFrame:
    """Bring the rows of newly landed batches, by source, into the tables of a full refresh.

    Returns the rows that each table held before and after.
    """
    count = lambda: R.run_concurrently([lambda n=name: store.read(n).count() for name in TABLES], workers)
    before = count()
    R.run_concurrently([lambda a=add, s=source: a(landed[s], s, store, run)
                        for source in SOURCES for add in (add_accepted, add_rejected)], workers)
    R.run_concurrently([
        lambda: R.write_masters(store, 1),
        lambda: R.write_sales_quarantine(store),
        lambda: rebuild_months(store, touched_months(landed, store), run),
    ], workers)
    rows = [(name, quality, b, a) for (name, quality), b, a in zip(TABLES.items(), before, count())]
    return spark.createDataFrame(rows, "table_name string, quality string, rows_before bigint, rows_after bigint")
