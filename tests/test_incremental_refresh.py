"""Runs that take in new batches end in the tables of a full refresh."""

from collections import Counter
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from saleslake.layers import Layers
from saleslake.plans import incremental, refresh
from saleslake.plans.context import RunContext
from saleslake.sources.tables import TableStore
from saleslake.testing import spark_rows

RUN = RunContext(datetime(2025, 1, 6, tzinfo=timezone.utc))


def contents(store: TableStore) -> dict[str, Counter]:
    return {name: spark_rows(store.read(name)) for name in incremental.TABLES}


def full(spark, feeds, database) -> TableStore:
    store = TableStore(spark, database)
    refresh.bronze_layer(spark, feeds, store, RUN)
    refresh.silver_layer(spark, store, RUN)
    refresh.write_monthly_kpis(store)
    return store


def between(feeds, start, end):
    return {s: f.where((F.col("batch_id") >= start) & (F.col("batch_id") < end)) for s, f in feeds.items()}


@pytest.fixture(scope="module")
def feeds(spark, odd_dir):
    return Layers(spark, odd_dir).all_feeds()


@pytest.fixture(scope="module")
def expected(spark, feeds):
    return contents(full(spark, feeds, "incremental_expected"))


def differing(found, expected):
    return {t for t in expected if found[t] != expected[t]}


@pytest.mark.parametrize("cuts", [["batch_20240902"], ["batch_20230605", "batch_20240108", "batch_20241202"]])
def test_split_of_batches_does_not_matter(spark, feeds, expected, cuts):
    store = full(spark, between(feeds, "", cuts[0]), f"incremental_{len(cuts)}")
    for start, end in zip(cuts, [*cuts[1:], "z"]):
        report = incremental.bring_in(spark, between(feeds, start, end), store, RUN)
    assert not differing(contents(store), expected)
    assert {r.table_name: r.rows_after for r in report.collect()} == {t: sum(rows.values()) for t, (_, rows) in expected.items()}
    assert store.quality("silver_sales_transactions") == "silver"
    assert spark.table(store.ident("silver_sales_transactions")).columns == store.read("silver_sales_transactions").columns


def test_repeated_and_broken_runs(spark, feeds, expected):
    cut = "batch_20240902"
    store = full(spark, between(feeds, "", cut), "incremental_broken")
    new = between(feeds, cut, "z")
    # A first try stops after some of the bronze tables.
    incremental.add_accepted(new["orders"], "orders", store, RUN)
    incremental.add_rejected(new["order_items"], "order_items", store, RUN)
    for _ in range(2):
        report = incremental.bring_in(spark, new, store, RUN)
        assert not differing(contents(store), expected)
    assert all(r.rows_before == r.rows_after for r in report.collect())


def test_an_earlier_purchase_time_moves_a_sale_and_empties_its_month(spark, feeds):
    order = lambda day: (f"o1", "c1", "shipped", datetime(2024, *day), None, None, None, None)
    feed = lambda source, rows, batch: spark.createDataFrame(
        [(*r, f"{source}/{batch}", batch, datetime(2024, 6, 3)) for r in rows], feeds[source].schema)
    item = ("o1", 1, "p1", "s1", None, 5.0, 1.0)
    empty = {s: f.limit(0) for s, f in feeds.items()}
    first = empty | {"orders": feed("orders", [order((5, 7))], "batch_1"), "order_items": feed("order_items", [item], "batch_1")}
    store = full(spark, first, "incremental_moved")
    later = empty | {"orders": feed("orders", [order((4, 30))], "batch_2")}
    incremental.bring_in(spark, later, store, RUN)
    assert [str(r.invoice_date) for r in store.read("silver_sales_transactions").collect()] == ["2024-04-30"]
    assert [str(r.period_start) for r in store.read("kpi_monthly").collect()] == ["2024-04-01"]
