"""Refresh jobs: landed feeds -> bronze -> silver -> gold and checks -> audit.

Each layer reads what the previous layer *stored*, so a layer can be rerun on
its own and every stage boundary cuts the lineage.  All tables of one run
share its run time.  Tables are replaced whole, so a rerun after a failure or
stop converges to the same tables; the audit rows are appended last, only
after every other table is written, so their presence marks a run that
completed.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake.functions.periods import month_of
from saleslake.functions.rules import holds
from saleslake.operators import bronze as B
from saleslake.operators import kpis as K
from saleslake.operators import quality as Q
from saleslake.operators import silver as S
from saleslake.operators.slots import sharing_slots
from saleslake.plans.context import RunContext
from saleslake.sources.contracts import CONTRACTS, SOURCES
from saleslake.sources.feeds import csv_feeds
from saleslake.sources.tables import TableStore

REPORT_SCHEMA = "table_name string, quality string, row_count bigint"

# Expectations declared on bronze tables: name -> SQL predicate that must hold.
BRONZE_EXPECTATIONS: dict[str, dict[str, str]] = {
    "orders": {"valid_order_id": "order_id IS NOT NULL"},
}

AUDIT_TABLE = "run_audit"
SALES_FACT = "silver_sales_transactions"
SALES_QUARANTINE = "silver_quarantine_sales"
MONTHLY_KPIS = "kpi_monthly"

# Independent tables of one layer are written by concurrent Spark jobs, so a
# small table does not leave the cluster idle while it is written.
DEFAULT_PARALLEL_WRITES = 4

T_ = TypeVar("T_")


def run_concurrently(tasks: list[Callable[[], T_]], workers: int = DEFAULT_PARALLEL_WRITES) -> list[T_]:
    """Run independent write tasks as concurrent Spark jobs; results in task order."""
    if workers <= 1 or len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=workers) as pool:
        futures = [pool.submit(t) for t in tasks]
        return [f.result() for f in futures]


def _report(spark: SparkSession, rows: list[tuple[str, str, int]]) -> DataFrame:
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def write_bronze_source(feed: DataFrame, source: str, store: TableStore, run: RunContext
                        ) -> tuple[list[tuple[str, str, int]], dict[str, dict[str, int]]]:
    """Write ``<source>_raw`` and ``<source>_quarantine`` for one feed.

    Declared expectations are measured on the accepted rows while they are
    written; failing rows are counted, never dropped.
    """
    c = CONTRACTS[source]
    expectations = BRONZE_EXPECTATIONS.get(source, {})
    metrics = {f"failed__{name}": F.count_if(~holds(F.expr(sql))) for name, sql in expectations.items()}
    ok = store.write(B.bronze_table(feed, c, run.run_ts, large=True), c.bronze_table, "bronze", metrics=metrics)
    bad = store.write(B.quarantine_table(feed, c, run.run_ts), c.quarantine_table, "bronze_quarantine")
    measured = {name: {"rows_checked": ok["rows"], "failed_rows": ok[f"failed__{name}"]}
                for name in expectations}
    return ([(c.bronze_table, "bronze", ok["rows"]),
             (c.quarantine_table, "bronze_quarantine", bad["rows"])], measured)


def bronze_layer(spark: SparkSession, feeds: Mapping[str, DataFrame], store: TableStore,
                 run: RunContext, workers: int = DEFAULT_PARALLEL_WRITES) -> tuple[DataFrame, DataFrame]:
    """All six feeds to their accepted and quarantine tables.

    Returns the report of written tables and the measured expectations.
    """
    rows: list[tuple[str, str, int]] = []
    exp_rows = []
    results = run_concurrently(
        [lambda s=source: write_bronze_source(feeds[s], s, store, run) for source in SOURCES], workers)
    for source, (written, measured) in zip(SOURCES, results):
        rows += written
        for name, m in measured.items():
            exp_rows.append((CONTRACTS[source].bronze_table, name, m["rows_checked"], m["failed_rows"]))
    expectations = spark.createDataFrame(
        exp_rows, "table_name string, expectation string, rows_checked bigint, failed_rows bigint")
    return _report(spark, rows), expectations


def write_masters(store: TableStore, workers: int = DEFAULT_PARALLEL_WRITES) -> list[tuple[str, str, int]]:
    """The three masters from the stored bronze tables."""
    masters = (
        ("silver_retailer_master", lambda: S.retailer_master(store.read("customers_raw"))),
        ("silver_distributor_master", lambda: S.distributor_master(store.read("sellers_raw"))),
        ("silver_sku_master", lambda: S.sku_master(store.read("products_raw"))),
    )
    counts = run_concurrently(
        [lambda n=name, b=build: store.write(b(), n, "silver")["rows"] for name, build in masters], workers)
    return [(name, "silver", n) for (name, _), n in zip(masters, counts)]


def write_sales_quarantine(store: TableStore) -> int:
    """The sales quarantine from the stored order and item tables."""
    items = S.failing_sales_rules(store.read("order_items_raw"))
    orders = sharing_slots(store.read("orders_raw"), items, "order_id")  # failing items are few, and so are their orders
    rejects = S.quarantine_sales(S.order_lines(orders, items))
    return store.write(rejects, SALES_QUARANTINE, "silver_quarantine")["rows"]


def silver_layer(spark: SparkSession, store: TableStore, run: RunContext,
                 workers: int = DEFAULT_PARALLEL_WRITES) -> DataFrame:
    """Masters, sales fact and sales quarantine from the stored bronze tables.

    The masters are written first; the fact and the sales quarantine are then
    built from the stored order and item tables.  The fact is kept in monthly
    parts, so that later runs can replace single months.
    """
    rows = write_masters(store, workers)
    fact = S.sales_fact(store.read("orders_raw"), store.read("order_items_raw"), run.run_ts)
    n_fact, n_rejects = run_concurrently([
        lambda: store.write(fact, SALES_FACT, "silver", part=month_of(F.col("invoice_date")))["rows"],
        lambda: write_sales_quarantine(store),
    ], workers)
    rows += [(SALES_FACT, "silver", n_fact), (SALES_QUARANTINE, "silver_quarantine", n_rejects)]
    return _report(spark, rows)


def write_monthly_kpis(store: TableStore) -> int:
    """All KPIs of each month from the stored sales fact."""
    kpis = K.monthly_summary(store.read(SALES_FACT))
    return store.write(kpis, MONTHLY_KPIS, "gold", part=month_of(F.col("period_start")))["rows"]


def append_audit(audit: DataFrame, store: TableStore) -> int:
    """Add a run's rows to the audit table; returns how many the run has there.

    Rows of other runs stay.  A rerun with the same run time adds only the
    sources and batches that it has not logged yet, so their key stays unique.
    """
    if not store.exists(AUDIT_TABLE):
        return store.write(audit, AUDIT_TABLE, "audit", mode="append")["rows"]
    key = ["run_ts", "source", "batch_id"]
    known = store.read(AUDIT_TABLE).select(*key)
    store.write(audit.join(known, key, "left_anti").select(*audit.columns), AUDIT_TABLE, "audit", mode="append")
    return store.read(AUDIT_TABLE).join(audit.select("run_ts").distinct(), "run_ts", "left_semi").count()


def refresh(spark: SparkSession, feeds: Mapping[str, DataFrame], store: TableStore,
            run: RunContext) -> DataFrame:
    """One full refresh: bronze, silver, monthly KPIs and row reconciliation,
    then the audit rows of this run.

    Every table that it writes has the run's batch id in the property
    ``run_batch_id``.  The reconciliation sets the audit's counts against the
    rows that the bronze tables really hold.
    """
    store.tags = {"run_batch_id": run.batch_id}
    bronze_report, _ = bronze_layer(spark, feeds, store, run)
    silver_report = silver_layer(spark, store, run)
    audit = Q.run_audit(feeds, run.run_ts).persist()  # a row for each source and batch
    stored = {r["table_name"]: r["row_count"] for r in bronze_report.collect()}
    reconciled = Q.reconcile_stored_rows(audit, {s: stored[CONTRACTS[s].bronze_table] for s in SOURCES})
    gold_counts = run_concurrently([
        lambda: write_monthly_kpis(store),
        lambda: store.write(reconciled, "reconcile_rows", "gold")["rows"],
    ])
    gold_report = _report(spark, [(n, "gold", c) for n, c in zip((MONTHLY_KPIS, "reconcile_rows"), gold_counts)])
    audited = append_audit(audit, store)
    audit.unpersist()
    audit_report = _report(spark, [(AUDIT_TABLE, "audit", audited)])
    return bronze_report.unionByName(silver_report).unionByName(gold_report).unionByName(audit_report)


def refresh_from_csv(spark: SparkSession, csv_dir: str, store: TableStore, run: RunContext) -> DataFrame:
    """:func:`refresh` straight from landed CSV files; each row also names the run's batch id."""
    return refresh(spark, csv_feeds(spark, csv_dir), store, run).withColumn("batch_id", F.lit(run.batch_id))
