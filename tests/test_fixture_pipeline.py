"""Bronze, silver, KPIs and checks on the hand-sized landed CSV files."""

from datetime import date, datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from saleslake.operators import analytics as A
from saleslake.operators import bronze as B
from saleslake.operators import kpis as K
from saleslake.operators import quality as Q
from saleslake.operators import silver as S
from saleslake.operators import slots
from saleslake.plans.context import RunContext
from saleslake.plans.refresh import refresh_from_csv
from saleslake.sources.contracts import CONTRACTS, SOURCES
from saleslake.sources.feeds import scan_csv
from saleslake.sources.tables import TableStore
from tests.fixture_feeds import write_fixture

RUN_TS = datetime(2024, 2, 5, 3, 0, tzinfo=timezone.utc)


@pytest.fixture(scope="module")
def feeds(spark, scratch):
    folders = write_fixture(scratch + "/fixture")
    return {s: scan_csv(spark, folders[s], s, batch_id="batch_20240205") for s in SOURCES}


@pytest.fixture(scope="module")
def layers(feeds):
    orders = B.bronze_table(feeds["orders"], CONTRACTS["orders"], RUN_TS)
    items = B.bronze_table(feeds["order_items"], CONTRACTS["order_items"], RUN_TS)
    fact = S.sales_fact(orders, items, RUN_TS)
    return {
        "orders": orders, "items": items, "fact": fact,
        "retailers": S.retailer_master(B.bronze_table(feeds["customers"], CONTRACTS["customers"], RUN_TS)),
        "distributors": S.distributor_master(B.bronze_table(feeds["sellers"], CONTRACTS["sellers"], RUN_TS)),
        "skus": S.sku_master(B.bronze_table(feeds["products"], CONTRACTS["products"], RUN_TS)),
    }


def test_row_reconciliation(feeds):
    got = {r["source"]: (r["read"], r["accepted"], r["copies_removed"], r["quarantined"], r["lost"], r["balanced"])
           for r in Q.reconcile_rows(feeds).collect()}
    assert got == {
        "customers": (7, 4, 1, 2, 0, True),
        "orders": (9, 5, 1, 2, 1, True),
        "order_items": (15, 8, 1, 5, 1, True),
        "payments": (5, 1, 1, 2, 1, True),
        "products": (5, 4, 0, 1, 0, True),
        "sellers": (3, 2, 0, 1, 0, True),
    }


def test_bronze_keeps_values_as_landed_and_stamps_one_run_time(feeds):
    df = B.bronze_table(feeds["customers"], CONTRACTS["customers"], RUN_TS)
    rows = df.collect()
    assert {r["_ingest_ts"] for r in rows} == {RUN_TS.replace(tzinfo=None)}
    c1 = [r for r in rows if r["customer_id"] == "c1"]
    assert len(c1) == 1 and c1[0]["customer_city"] == " North Bay " and c1[0]["customer_zip_code_prefix"] == 1310
    assert {r["_batch_id"] for r in rows} == {"batch_20240205"}
    assert all(r["_source_file"].endswith("customers_raw.000.csv") for r in rows)


@pytest.mark.parametrize("n_slots", [1, 1 << 24])  # with a single slot, all rows come along with the copies
def test_large_feeds_shuffle_only_rows_that_may_have_copies(spark, monkeypatch, n_slots):
    monkeypatch.setattr(slots, "SLOTS", n_slots)
    # Made-up payments: copies with nulls, copies with NaN, two rows without a copy and one without an id.
    rows = [("o1", 1, None, None, 5.0, "f2", "b2", 2), ("o1", 1, None, None, 5.0, "f1", "b1", 1),
            ("o2", 1, "card", 1, float("nan"), "f1", "b1", 1), ("o2", 1, "card", 1, float("nan"), "f3", "b3", 3),
            ("o3", 1, "card", 1, 7.0, "f2", "b2", 2), ("o3", 2, "card", 1, 7.0, "f3", "b3", 3), (None, 1, "card", 1, 7.0, "f1", "b1", 1)]
    c = CONTRACTS["payments"]
    feed = spark.createDataFrame(rows, f"{c.ddl}, source_file string, batch_id string, landed_at long").withColumn(
        "landed_at", F.timestamp_seconds("landed_at"))
    got = B.bronze_table(feed, c, RUN_TS, large=True)
    assert sorted((r["order_id"], r["payment_sequential"], r["_source_file"], r["_batch_id"]) for r in got.collect()) == [
        ("o1", 1, "f1", "b1"), ("o2", 1, "f1", "b1"), ("o3", 1, "f2", "b2"), ("o3", 2, "f3", "b3")]
    near = B.collapse_few_copies(B.accepted_rows(feed, c), c)._jdf.queryExecution().optimizedPlan().toString()
    assert near.count("Join LeftAnti") == near.count("Join LeftSemi") == 1 and near.count("rightHint=(strategy=broadcast)") == 2


def test_quarantine_keeps_copies_and_reason(feeds):
    q = B.quarantine_table(feeds["customers"], CONTRACTS["customers"], RUN_TS).collect()
    assert len(q) == 2 and {r["failure_reason"] for r in q} == {"customer_id_null"}
    qi = B.quarantine_table(feeds["order_items"], CONTRACTS["order_items"], RUN_TS)
    assert qi.columns[-4:] == ["failure_reason", "_ingest_ts", "_source_file", "_batch_id"]
    assert qi.count() == 5


def test_masters(layers):
    assert {tuple(r) for r in layers["retailers"].collect()} == {
        ("c1", "north bay", "NB"), ("c2", "eastport", "WP"), ("c3", "hilltop", None)}
    assert {tuple(r) for r in layers["distributors"].collect()} == {
        ("s1", "harbor", "NB"), ("s2", "milltown", "WP")}
    assert {tuple(r) for r in layers["skus"].collect()} == {
        ("p1", "beverages"), ("p2", "snacks"), ("p3", None)}


def test_sales_fact_rows(layers):
    fact = layers["fact"]
    assert fact.columns == list(S.FACT_COLUMNS)
    got = {(r["invoice_id"], r["distributor_id"], r["retailer_id"], r["sku_id"], r["invoice_date"],
            r["gross_amount"], r["sales_value"], r["channel"]) for r in fact.collect()}
    d = Decimal
    assert got == {
        ("o1", "s1", "c1", "p1", date(2024, 1, 30), d("12.00"), d("10.00"), "delivered"),
        ("o1", "s2", "c1", "p2", date(2024, 1, 30), d("6.50"), d("5.50"), "delivered"),
        ("o2", "s2", "c2", "p2", date(2024, 1, 31), None, d("20.00"), "canceled"),
        ("o3", "s1", "c1", "p3", date(2024, 2, 2), d("8.00"), d("7.25"), "delivered"),
        ("o4", "s9", "c9", "p9", date(2024, 2, 2), d("33.00"), d("30.00"), "shipped"),
    }
    assert {r["quantity"] for r in fact.collect()} == {1}


def test_sales_fact_matches_survivor_over_order_lines(layers):
    """The pre-aggregated fact equals picking the survivor over all order lines."""
    from pyspark.sql import Window

    lines = S.order_lines(layers["orders"], layers["items"])
    order = [F.col(c).asc_nulls_last() for c in
             ("order_item_id", "seller_id", "price", "freight_value", "order_purchase_timestamp",
              "customer_id", "order_status")]
    w = Window.partitionBy("order_id", "product_id").orderBy(*order)
    brute = lines.withColumn("rn", F.row_number().over(w)).where("rn = 1")
    want = {(r["order_id"], r["product_id"], r["seller_id"], r["customer_id"], r["order_status"]) for r in brute.collect()}
    got = {(r["invoice_id"], r["sku_id"], r["distributor_id"], r["retailer_id"], r["channel"])
           for r in layers["fact"].collect()}
    assert got == want


def test_sales_quarantine_is_empty_on_bronze_but_not_on_raw_lines(feeds, layers):
    assert S.quarantine_sales(S.order_lines(layers["orders"], layers["items"])).count() == 0
    raw_lines = S.order_lines(feeds["orders"], feeds["order_items"])
    assert S.quarantine_sales(raw_lines).count() > 0


def test_kpis(layers):
    row = K.kpis(layers["fact"], list(K.KPIS), "all").collect()[0]
    assert row["total_sales"] == Decimal("72.75")
    assert row["gross_revenue"] == Decimal("59.50")
    assert row["net_revenue"] == Decimal("72.75")
    assert (row["total_quantity"], row["invoices"], row["retailers"], row["distributors"], row["skus"]) == (5, 4, 3, 3, 4)
    assert row["avg_order_value"] == pytest.approx(18.1875)
    assert row["avg_line_value"] == pytest.approx(14.55)


def test_growth(layers):
    daily = {r["invoice_date"]: r["growth"] for r in A.sales_growth_daily(layers["fact"]).collect()}
    assert daily[date(2024, 1, 30)] is None
    assert daily[date(2024, 1, 31)] == pytest.approx(4.5 / 15.5)
    assert daily[date(2024, 2, 2)] is None
    monthly = {r["period_start"]: r["growth"] for r in A.sales_growth_monthly(layers["fact"]).collect()}
    assert monthly[date(2024, 2, 1)] == pytest.approx(1.75 / 35.5)


def test_revenue_reconciliation(layers):
    r = Q.reconcile_revenue(layers["orders"], layers["items"], layers["fact"]).collect()[0]
    assert (r["items_value"], r["fact_value"], r["collapsed_value"], r["orphan_value"]) == (
        Decimal("94.75"), Decimal("72.75"), Decimal("18.00"), Decimal("4.00"))
    assert r["balanced"] is True


def test_orphans(layers):
    got = {tuple(r) for r in Q.orphan_records(layers["orders"], layers["items"], layers["fact"],
                                               layers["retailers"], layers["distributors"], layers["skus"]).collect()}
    assert got == {("item_without_order", "o6"), ("order_without_items", "o5"),
                   ("sale_unknown_retailer", "c9"), ("sale_unknown_distributor", "s9"),
                   ("sale_unknown_sku", "p9")}


def test_units_rollup(layers):
    r = S.sales_units_rollup(layers["orders"], layers["items"]).agg(
        F.sum("units").alias("u"), F.sum("sales_value").alias("v")).collect()[0]
    assert (r["u"], r["v"]) == (7, Decimal("90.75"))


def test_lossless_split_loses_nothing(feeds):
    split = Q.lossless_split(feeds["order_items"], "order_items")
    rows = split.collect()
    assert len(rows) == 15
    by_item = {(r["order_id"], r["order_item_id"]): r["failed_rules"] for r in rows}
    assert by_item[("o1", 8)] == "price_not_positive"
    assert by_item[(None, 1)] == "order_id_null,price_not_positive"
    assert by_item[("o1", 1)] is None


def test_expectation_counts_unknown_as_failed(spark):
    df = spark.createDataFrame([("a",), (None,)], "order_id string")
    r = Q.expectation_metrics(df, "t", {"valid_order_id": "order_id IS NOT NULL"}).collect()[0]
    assert (r["rows_checked"], r["failed_rows"]) == (2, 1)


def test_payment_reconciliation(feeds, layers):
    payments = B.bronze_table(feeds["payments"], CONTRACTS["payments"], RUN_TS)
    got = {r["invoice_id"]: (r["items_value"], r["paid_value"], r["status"])
           for r in Q.payment_reconciliation(layers["orders"], layers["items"], payments).collect()}
    d = Decimal
    assert got == {
        "o1": (d("30.50"), d("30.50"), "matched"),
        "o2": (d("20.00"), None, "unpaid"),
        "o3": (d("17.00"), None, "unpaid"),
        "o4": (d("33.00"), None, "unpaid"),
    }


def test_refresh_from_csv_files(spark, scratch):
    write_fixture(scratch + "/csv-refresh")
    store = TableStore(spark, "t_csv_refresh")
    report = refresh_from_csv(spark, scratch + "/csv-refresh/landing", store, RunContext(RUN_TS, "night_7")).collect()
    assert {r["batch_id"] for r in report} == {"night_7"}
    rows = {r["table_name"]: r["row_count"] for r in report}
    assert (rows["customers_raw"], rows["orders_raw"], rows["order_items_raw"]) == (4, 5, 8)
    assert (rows["orders_quarantine"], rows["order_items_quarantine"], rows["payments_quarantine"]) == (2, 5, 2)
    assert rows["silver_retailer_master"] == 3 and store.quality("kpi_monthly") == "gold"


def test_quoted_empty_field_is_null(spark, tmp_path):
    # Made-up rows.
    (tmp_path / "sellers_raw.000.csv").write_text('a,b,c,d\ns1,1,"",nb\n"",2,"He said ""hi"", twice",xx\n')
    rows = sorted(map(tuple, scan_csv(spark, str(tmp_path), "sellers").select("seller_id", "seller_city").collect()), key=str)
    assert rows == [("s1", None), (None, 'He said "hi", twice')]


# ------------------------------------------- masters, regions and quality checks, worked out by hand

def d(text):
    return Decimal(text)


def found(df, *columns):
    return {tuple(r) for r in df.select(*columns).collect()}


def test_sales_get_the_attributes_of_their_masters(layers):
    enriched = S.sales_enriched(layers["fact"], layers["retailers"], layers["distributors"], layers["skus"])
    columns = ("invoice_id", "sku_id", "retailer_city", "retailer_region", "distributor_city", "distributor_region", "category")
    assert found(enriched, *columns) == {
        ("o1", "p1", "north bay", "NB", "harbor", "NB", "beverages"), ("o1", "p2", "north bay", "NB", "milltown", "WP", "snacks"),
        ("o2", "p2", "eastport", "WP", "milltown", "WP", "snacks"), ("o3", "p3", "north bay", "NB", "harbor", "NB", None),
        ("o4", "p9", None, None, None, None, None)}


def test_revenue_by_region_and_distributor(layers):
    jan, feb = date(2024, 1, 1), date(2024, 2, 1)
    assert found(A.revenue_by_region(layers["fact"], layers["retailers"]), "period_start", "retailer_region", "revenue") == {
        (jan, "NB", d("15.50")), (jan, "WP", d("20.00")), (feb, "NB", d("7.25")), (feb, None, d("30.00"))}
    assert found(A.revenue_by_distributor(layers["fact"]), "period_start", "distributor_id", "revenue", "lines") == {
        (jan, "s1", d("10.00"), 1), (jan, "s2", d("25.50"), 2), (feb, "s1", d("7.25"), 1), (feb, "s9", d("30.00"), 1)}


def test_quarantine_rate_counts_rejected_lines_by_month_of_purchase(feeds, layers):
    rejects = S.quarantine_sales(S.order_lines(layers["orders"], feeds["order_items"]))
    rates = K.quarantine_rate(layers["fact"], rejects)
    assert found(rates, "period_start", "valid_rows", "quarantined_rows", "quarantine_rate") == {
        (date(2024, 1, 1), 3, 4, 4 / 7), (date(2024, 2, 1), 2, 0, 0.0)}


def test_quarantine_counts_rates_and_duplicates(feeds):
    quarantines = {s: B.quarantine_table(f, CONTRACTS[s], RUN_TS) for s, f in feeds.items()}
    assert found(Q.quarantine_counts(quarantines), "source", "failure_reason", "rows") == {
        ("customers", "customer_id_null", 2), ("orders", "invalid_order_record", 2), ("order_items", "invalid_order_item", 5),
        ("payments", "invalid_payment", 2), ("products", "product_id_null", 1), ("sellers", "seller_id_null", 1)}
    assert found(Q.quarantine_rates(feeds), "source", "accepted", "quarantine_rate") == {
        ("customers", 4, 2 / 6), ("orders", 5, 2 / 7), ("order_items", 8, 5 / 13), ("payments", 1, 2 / 3), ("products", 4, 1 / 5), ("sellers", 2, 1 / 3)}
    assert found(Q.duplicates(feeds), "source", "copies_removed", "key_repeats") == {
        ("customers", 1, 1), ("orders", 1, 0), ("order_items", 1, 0), ("payments", 1, 0), ("products", 0, 1), ("sellers", 0, 0)}


def test_audit_counts_each_batch(feeds):
    audit = Q.run_audit(feeds, RUN_TS)
    assert found(audit.where("source in ('orders', 'order_items')"), "source", "batch_id", "rows_read", "rows_accepted", "rows_quarantined", "rows_lost") == {
        ("orders", "batch_20240205", 9, 6, 2, 1), ("order_items", "batch_20240205", 15, 9, 5, 1)}


def test_growth_of_quarantine_is_relative_to_the_batch_before(spark, feeds):
    rows = [(None if i < bad else "s", 1, "x", "y", "f", batch, RUN_TS)
            for batch, n, bad in (("b1", 10, 1), ("b2", 10, 1), ("b3", 8, 1), ("b4", 8, 0), ("b5", 8, 1)) for i in range(n)]
    growth = Q.quarantine_growth({"sellers": spark.createDataFrame(rows, feeds["sellers"].schema)})
    assert found(growth, "batch_id", "rate", "prior_rate", "flagged") == {
        ("b1", 0.1, None, False), ("b2", 0.1, 0.1, False), ("b3", 0.125, 0.1, True), ("b4", 0.0, 0.125, False), ("b5", 0.125, 0.0, True)}
