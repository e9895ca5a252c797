"""Named queries over a landing folder.

Each function takes a session and the folder holding the landed feed tables
(``customer_feed``, ``order_feed``, ``order_item_feed``, ``payment_feed``,
``product_feed``, ``seller_feed`` and ``landed_files``, one Parquet table
each) and returns a DataFrame.  Queries named for a table of the layers
write it, tagged, to the table store and return what was stored, as do the jobs
at the end (refreshes, audit); all others are lazy.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake.layers import Layers
from saleslake.operators import analytics as A
from saleslake.operators import kpis as K
from saleslake.operators import merge as M
from saleslake.operators import quality as Q
from saleslake.operators import silver as S
from saleslake.operators.analytics import buyers, reach, regions, shifts
from saleslake.operators.analytics import service as V
from saleslake.operators.quality import prices, trace
from saleslake.plans import refresh as R
from saleslake.sources.contracts import CONTRACTS
from saleslake.sources.tables import TableStore
from saleslake.streaming.merge import MERGES, merge_batch


def _stored(spark: SparkSession, df: DataFrame, table: str, quality: str) -> DataFrame:
    """Write ``df`` as a tagged table in a database of its own and return the stored rows."""
    store = TableStore(spark, f"saleslake_{table}")
    store.write(df, table, quality)
    return store.read(table)


def _bronze(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    """Write a feed's accepted and rejected rows in one run; return the accepted ones."""
    L = Layers(spark, data_dir)
    table = CONTRACTS[source].bronze_table
    store = TableStore(spark, f"saleslake_{table}")
    R.write_bronze_source(L.feed(source), source, store, L.run)
    return store.read(table)


def _quarantine(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    return _stored(spark, Layers(spark, data_dir).quarantine(source), CONTRACTS[source].quarantine_table, "bronze_quarantine")


# ------------------------------------------------------------------ bronze


def bronze_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """customers_raw: accepted customers, one row per distinct landed tuple."""
    return _bronze(spark, data_dir, "customers")


def bronze_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """orders_raw: accepted orders (ids and purchase time present)."""
    return _bronze(spark, data_dir, "orders")


def bronze_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """order_items_raw: accepted items (ids present, price > 0, NaN passes)."""
    return _bronze(spark, data_dir, "order_items")


def bronze_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """payments_raw: accepted payments (order id present, value > 0)."""
    return _bronze(spark, data_dir, "payments")


def bronze_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """products_raw: accepted products."""
    return _bronze(spark, data_dir, "products")


def bronze_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """sellers_raw: accepted sellers."""
    return _bronze(spark, data_dir, "sellers")


def quarantine_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """customers_quarantine: customer rows without an id, copies kept."""
    return _quarantine(spark, data_dir, "customers")


def quarantine_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """orders_quarantine: order rows missing the order or customer id."""
    return _quarantine(spark, data_dir, "orders")


def quarantine_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """order_items_quarantine: item rows missing an id or priced <= 0."""
    return _quarantine(spark, data_dir, "order_items")


def quarantine_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """payments_quarantine: payments missing the order id or valued <= 0."""
    return _quarantine(spark, data_dir, "payments")


def quarantine_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """products_quarantine: product rows without an id."""
    return _quarantine(spark, data_dir, "products")


def quarantine_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """sellers_quarantine: seller rows without an id."""
    return _quarantine(spark, data_dir, "sellers")


# ------------------------------------------------------------------ silver


def retailer_master(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored(spark, Layers(spark, data_dir).retailers, "silver_retailer_master", "silver")


def distributor_master(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored(spark, Layers(spark, data_dir).distributors, "silver_distributor_master", "silver")


def sku_master(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored(spark, Layers(spark, data_dir).skus, "silver_sku_master", "silver")


def order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return Layers(spark, data_dir).order_lines


def sales_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored(spark, Layers(spark, data_dir).fact, "silver_sales_transactions", "silver")


def quarantine_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored(spark, Layers(spark, data_dir).sales_quarantine, "silver_quarantine_sales", "silver_quarantine")


def sales_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    return Layers(spark, data_dir).enriched


def sales_units_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    L = Layers(spark, data_dir)
    return S.sales_units_rollup(L.accepted("orders"), L.bronze("order_items"))


# -------------------------------------------------------------------- KPIs


def _monthly(spark: SparkSession, data_dir: str, metric: str) -> DataFrame:
    return K.kpis(Layers(spark, data_dir).fact, [metric], "month")


def kpi_total_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return _monthly(spark, data_dir, "total_sales")


def kpi_gross_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return _monthly(spark, data_dir, "gross_revenue")


def kpi_net_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return _monthly(spark, data_dir, "net_revenue")


def kpi_total_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    return _monthly(spark, data_dir, "total_quantity")


def kpi_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    return _monthly(spark, data_dir, "invoices")


def kpi_retailers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _monthly(spark, data_dir, "retailers")


def kpi_distributors(spark: SparkSession, data_dir: str) -> DataFrame:
    return _monthly(spark, data_dir, "distributors")


def kpi_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    return _monthly(spark, data_dir, "skus")


def kpi_avg_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return _monthly(spark, data_dir, "avg_order_value")


def kpi_avg_line_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return _monthly(spark, data_dir, "avg_line_value")


def kpi_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored(spark, K.monthly_summary(Layers(spark, data_dir).fact), "kpi_monthly", "gold")


def kpi_quarantine_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    L = Layers(spark, data_dir)
    return K.quarantine_rate(L.fact, L.sales_quarantine)


def approx_kpi_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.approx_distinct(Layers(spark, data_dir).fact)


# --------------------------------------------------------------- analytics


def sales_growth_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.sales_growth_daily(Layers(spark, data_dir).fact)


def sales_growth_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.sales_growth_monthly(Layers(spark, data_dir).fact)


def avg_order_value_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    L = Layers(spark, data_dir)
    return A.avg_order_value_by_region(L.fact, L.retailers)


def revenue_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    L = Layers(spark, data_dir)
    return A.revenue_by_region(L.fact, L.retailers)


def revenue_by_distributor(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.revenue_by_distributor(Layers(spark, data_dir).fact)


def top_skus_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.top_skus(Layers(spark, data_dir).fact, "revenue", 10)


def top_skus_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.top_skus(Layers(spark, data_dir).fact, "quantity", 10)


def category_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    L = Layers(spark, data_dir)
    return A.category_contribution(L.fact, L.skus)


def sku_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.sku_velocity(Layers(spark, data_dir).fact, 28)


def sales_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.sales_by_channel(Layers(spark, data_dir).fact)


def active_retailers(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.active_retailers(Layers(spark, data_dir).fact)


def repeat_retailers(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.repeat_retailers(Layers(spark, data_dir).fact)


def distributor_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    L = Layers(spark, data_dir)
    return A.distributor_coverage(L.fact, L.retailers)


def revenue_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.revenue_variance(Layers(spark, data_dir).fact, days=7, tolerance=0.5)


def distributor_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly service level of each distributor, by the current state of its orders."""
    L = Layers(spark, data_dir)
    states = M.merge_order_status(None, M.order_updates(L.feed("orders")))
    return V.distributor_service(states, L.accepted("order_items"))


def sku_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """SKUs bought together, for assortment and promotion planning."""
    return V.sku_affinity(Layers(spark, data_dir).fact)


def sales_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each landed batch changed reported monthly sales, to reconcile old reports with new ones."""
    L = Layers(spark, data_dir)
    return V.sales_restatements(L.accepted("orders"), L.accepted("order_items"))


def region_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue by the retailer's region on the day of sale and by its region today."""
    L = Layers(spark, data_dir)
    return regions.region_restatement(L.fact, M.master_history(L.feed("customers"), L.feed("sellers")))


def reach_any_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct invoices, retailers, distributors and SKUs of running date ranges, from stored daily sketches."""
    return reach.running_reach(_stored(spark, reach.daily_reach(Layers(spark, data_dir).fact), "daily_reach", "gold"))


def buyer_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales of each buyer, whose accounts are linked through shared buyer ids."""
    L = Layers(spark, data_dir)
    return buyers.buyer_sales(L.accepted("customers"), L.fact)


def lasting_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slow shifts in quarantine rates and in distributors' shares of sales."""
    L = Layers(spark, data_dir)
    return shifts.lasting_shifts(Q.quarantine_growth(L.all_feeds()), L.fact)


# ----------------------------------------------------------------- quality


def order_item_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed order item row and whether it was sold, or where it was dropped."""
    L = Layers(spark, data_dir)
    return trace.trace_items(L.feed("order_items"), L.feed("orders"))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item lines priced far from their SKU's usual price, such as a slipped decimal point."""
    return prices.price_outliers(Layers(spark, data_dir).bronze("order_items"))


def dq_quarantine_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    L = Layers(spark, data_dir)
    quarantines = {s: L.quarantine(s) for s in L.all_feeds()}
    quarantines["sales"] = L.sales_quarantine
    return Q.quarantine_counts(quarantines)


def dq_quarantine_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.quarantine_rates(Layers(spark, data_dir).all_feeds())


def dq_missing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.missing_keys(Layers(spark, data_dir).all_feeds())


def dq_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.duplicates(Layers(spark, data_dir).all_feeds())


def reconcile_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored(spark, Q.reconcile_rows(Layers(spark, data_dir).all_feeds()), "reconcile_rows", "gold")


def reconcile_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    L = Layers(spark, data_dir)
    return Q.reconcile_revenue(L.accepted("orders"), L.bronze("order_items"), L.fact)


def quarantine_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.quarantine_growth(Layers(spark, data_dir).all_feeds(), tolerance=0.2)


def late_order_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.late_arrivals(Layers(spark, data_dir).feed("orders"), 7)


def file_manifest_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    L = Layers(spark, data_dir)
    return Q.manifest_reconcile(L.feeds.landed_files(), L.all_feeds())


def normalize_feed_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.normalize_headers(Layers(spark, data_dir).feeds.landed_files())


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.schema_drift(Layers(spark, data_dir).feeds.landed_files())


def contract_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.contract_violations(Layers(spark, data_dir).all_feeds())


def _lossless_split(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    """Write accepted rows to one table and rejected rows, with reasons, to another; return both."""
    split = Q.lossless_split(Layers(spark, data_dir).feed(source), source)
    store = TableStore(spark, f"saleslake_split_{source}")
    store.write(split.where("accepted"), f"{source}_accepted", "bronze")
    store.write(split.where("NOT accepted"), f"{source}_rejected", "bronze_quarantine")
    return store.read(f"{source}_accepted").unionByName(store.read(f"{source}_rejected"))


def lossless_split_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return _lossless_split(spark, data_dir, "orders")


def lossless_split_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return _lossless_split(spark, data_dir, "order_items")


def orphan_records(spark: SparkSession, data_dir: str) -> DataFrame:
    L = Layers(spark, data_dir)
    return Q.orphan_records(L.accepted("orders"), L.accepted("order_items"), L.fact,
                            L.retailers, L.distributors, L.skus)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    L = Layers(spark, data_dir)
    return Q.quality_report(
        Q.feed_profiles(L.all_feeds()),
        Q.reconcile_revenue(L.accepted("orders"), L.bronze("order_items"), L.fact))


# -------------------------------------------------------------------- jobs
# Jobs write to the table store: a database in the session's warehouse.


def bronze_layer_refresh(spark: SparkSession, data_dir: str, database: str = "saleslake_bronze") -> DataFrame:
    """Write the twelve bronze tables; one row per table with its row count."""
    L = Layers(spark, data_dir)
    report, _ = R.bronze_layer(spark, L.all_feeds(), TableStore(spark, database), L.run)
    return report


def silver_layer_refresh(spark: SparkSession, data_dir: str, database: str = "saleslake_silver") -> DataFrame:
    """Write the five silver tables from the stored bronze tables (bronze is
    refreshed first in the same database)."""
    L = Layers(spark, data_dir)
    store = TableStore(spark, database)
    R.bronze_layer(spark, L.all_feeds(), store, L.run)
    return R.silver_layer(spark, store, L.run)


def refresh_end_to_end(spark: SparkSession, data_dir: str, database: str = "saleslake") -> DataFrame:
    """Full refresh: bronze, silver, gold tables, then this run's audit rows."""
    L = Layers(spark, data_dir)
    return R.refresh(spark, L.all_feeds(), TableStore(spark, database), L.run)


def run_audit(spark: SparkSession, data_dir: str, database: str = "saleslake_audit") -> DataFrame:
    """Append this run's per-source, per-batch counts to the audit table and
    return the appended rows."""
    L = Layers(spark, data_dir)
    store = TableStore(spark, database)
    R.append_audit(Q.run_audit(L.all_feeds(), L.run.run_ts), store)
    return store.read(R.AUDIT_TABLE).where(F.col("run_ts") == F.lit(L.run.run_ts).cast("timestamp"))


def expectation_metrics(spark: SparkSession, data_dir: str, database: str = "saleslake_expectations") -> DataFrame:
    """Write orders_raw, measuring its declared expectation during the write."""
    L = Layers(spark, data_dir)
    store = TableStore(spark, database)
    _, measured = R.write_bronze_source(L.feed("orders"), "orders", store, L.run)
    rows = [("orders_raw", name, m["rows_checked"], m["failed_rows"]) for name, m in measured.items()]
    return spark.createDataFrame(rows, "table_name string, expectation string, rows_checked bigint, failed_rows bigint")


# ------------------------------------------------------------------ merges
# Merging all landed files at once gives the same table as merging them one by
# one (see saleslake.operators.merge); the streaming jobs merge file by file.


def order_status_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many orders stood in each status after each landed batch, entered it and left it."""
    return M.order_status_flow(Layers(spark, data_dir).feed("orders"))


def master_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every city and region a retailer or distributor has had, with its dates."""
    L = Layers(spark, data_dir)
    return M.master_history(L.feed("customers"), L.feed("sellers"))


def quarantine_remediation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Worklist of rejected records and whether a valid version has landed."""
    return Q.quarantine_remediation(Layers(spark, data_dir).all_feeds())


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per invoice, accepted payments against the value of all its unit lines."""
    L = Layers(spark, data_dir)
    return Q.payment_reconciliation(L.accepted("orders"), L.bronze("order_items"), L.bronze("payments"))


def kpi_weekly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ten sales KPIs per Monday-based week, matching the weekly landings."""
    return K.kpis(Layers(spark, data_dir).fact, K.MONTHLY_SUMMARY, "week")
