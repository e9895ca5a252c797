"""Item trace, regions of the day, reach of date ranges, buyers and slow shifts, on made-up rows worked out by hand."""

from collections import Counter
from datetime import date, datetime, timedelta
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from saleslake import queries as Q
from saleslake.layers import Layers
from saleslake.operators import merge as M
from saleslake.operators.analytics import buyers, reach, regions, shifts
from saleslake.operators.quality import trace
from saleslake.operators.quality.prices import price_outliers

FACT = "invoice_id string, sku_id string, distributor_id string, retailer_id string, invoice_date date, sales_value decimal(18,2)"
JAN, FEB = date(2024, 1, 1), date(2024, 2, 1)


def rows(df):
    return {tuple(r) for r in df.collect()}


# ------------------------------------------------------------------- trace


def test_every_item_row_has_one_outcome(spark, odd_dir):
    layers = Layers(spark, odd_dir)
    traced = Q.order_item_trace(spark, odd_dir).collect()
    feed = layers.feed("order_items").collect()
    columns = ("order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date", "price", "freight_value", "source_file")
    assert Counter(str([r[c] for c in columns]) for r in traced) == Counter(str([r[c] for c in columns]) for r in feed)
    sold = Counter((r.order_id, r.product_id, r.seller_id) for r in traced if r.outcome == "sold")
    assert sold == Counter((r.invoice_id, r.sku_id, r.distributor_id) for r in layers.fact.collect())
    kept = Counter(str([r[c] for c in columns[:7]]) for r in traced if r.outcome in ("sold", "collapsed", "no_order"))
    assert kept == Counter(str([r[c] for c in columns[:7]]) for r in layers.bronze("order_items").collect())


def test_outcomes_by_hand(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(trace, "RUN_LENGTH", 2)  # a group of copies takes several runs
    feeds = Layers(spark, odd_dir)
    at = lambda day: datetime(2024, 1, day)
    line = lambda order, n, sku, price, limit, file, day: (order, n, sku, "d1", limit, price, 1.0, file, "b", at(day))
    items = spark.createDataFrame(
        [line("o1", 1, "p1", 5.0, None, "late", 8), *[line("o1", 1, "p1", 5.0, None, "early", 1)] * 6, line("o1", 1, "p1", 5.0, at(3), "x", 9),
         line("o1", 2, "p1", 4.0, None, "x", 1), line("o2", 1, "p1", 4.0, None, "x", 1), line("o1", 3, "p2", 0.0, None, "x", 1),
         line("o1", 4, "p2", None, None, "x", 1), line(None, 4, "p2", None, None, "x", 1)], feeds.feed("order_items").schema)
    orders = spark.createDataFrame([("o1", "c1", "shipped", at(1), None, None, None, None, "f", "b", at(1))] * 2, feeds.feed("orders").schema)
    found = Counter((r.order_id, r.order_item_id, r.shipping_limit_date is None, r.source_file, r.outcome) for r in trace.trace_items(items, orders).collect())
    assert found == {
        ("o1", 1, True, "late", "copy"): 1, ("o1", 1, True, "early", "copy"): 5, ("o1", 1, True, "early", "collapsed"): 1,
        ("o1", 1, False, "x", "sold"): 1,  # of equal lines the one to be shipped first
        ("o1", 2, True, "x", "collapsed"): 1, ("o2", 1, True, "x", "no_order"): 1, ("o1", 3, True, "x", "quarantined"): 1,
        ("o1", 4, True, "x", "lost"): 1, (None, 4, True, "x", "quarantined"): 1,
    }


# ----------------------------------------------------------------- regions


def test_a_move_keeps_old_sales_in_the_old_region(spark):
    fact = spark.createDataFrame([
        ("i1", "p1", "d1", "c1", date(2024, 1, 1), D("1.00")), ("i2", "p1", "d1", "c1", date(2024, 1, 9), D("2.00")),
        ("i3", "p1", "d1", "c1", date(2024, 1, 10), D("4.00")), ("i4", "p1", "d1", "c1", date(2024, 2, 1), None),
        ("i5", "p1", "d1", "c9", date(2024, 2, 1), D("8.00"))], FACT)
    history = spark.createDataFrame([
        ("retailer", "c1", "x", "NB", datetime(2024, 1, 5, 3), datetime(2024, 1, 10, 3)),
        ("retailer", "c1", "x", "SB", datetime(2024, 1, 10, 3), None), ("distributor", "c1", "x", "WP", datetime(2024, 1, 1), None)],
        "party string, party_id string, city string, region string, valid_from timestamp, valid_to timestamp")
    assert rows(regions.region_restatement(fact, history)) == {
        (JAN, "NB", "SB", D("3.00"), 2), (JAN, "SB", "SB", D("4.00"), 1), (FEB, "SB", "SB", None, 1), (FEB, None, None, D("8.00"), 1)}


# ------------------------------------------------------------------- reach


def test_estimates_are_within_five_percent_of_exact_counts(spark, sf_small):
    found = {(r.as_of, r.range_name): r for r in Q.reach_any_period(spark, sf_small).collect()}
    fact = Layers(spark, sf_small).fact.select("invoice_date", "invoice_id", "retailer_id", "distributor_id", "sku_id").collect()
    days = sorted({r.invoice_date for r in fact})
    assert set(found) == {(d, n) for d in days for n in ("trailing_28", "month_to_date", "year_to_date")}
    for day in days[::40]:
        starts = {"trailing_28": day - timedelta(27), "month_to_date": day.replace(day=1), "year_to_date": day.replace(month=1, day=1)}
        for name, start in starts.items():
            inside = [r for r in fact if start <= r.invoice_date <= day]
            for i, kind in enumerate(("invoices", "retailers", "distributors", "skus"), 1):
                assert found[day, name][kind] == pytest.approx(len({r[i] for r in inside}), rel=0.05)


def test_any_range_is_answered_from_stored_days(spark):
    sales = spark.range(60_000).select(
        F.date_add(F.lit(JAN), (F.col("id") % 60).cast("int")).alias("invoice_date"), F.col("id").cast("string").alias("invoice_id"),
        (F.col("id") % 9000).cast("string").alias("retailer_id"), F.lit("d1").alias("distributor_id"), (F.col("id") % 7).cast("string").alias("sku_id"))
    daily = reach.daily_reach(sales)
    found = reach.reach_between(daily, "2024-01-11", "2024-01-30").first()
    assert found.invoices == pytest.approx(20_000, rel=0.05) and found.retailers == pytest.approx(3000, rel=0.05)
    assert (found.distributors, found.skus) == (1, 7)
    assert tuple(reach.reach_between(daily, "2020-01-01", "2020-01-02").first()) == (0, 0, 0, 0)


# ------------------------------------------------------------------ buyers


def test_accounts_are_linked_through_chains(spark):
    pairs = [(f"c{i}", f"u{i + k}") for i in range(10, 60) for k in (0, 1)] + [("a1", "x"), ("a2", "x"), ("a3", " "), ("a4", " "), ("a5", None), (" ", "x")]
    customers = spark.createDataFrame(pairs, "customer_id string, customer_unique_id string")
    linked = dict(rows(buyers.buyer_accounts(customers)))
    assert linked == {f"c{i}": "c10" for i in range(10, 60)} | {"a1": "a1", "a2": "a1"}
    sale = lambda i, account, day, value="1.00": (i, "p1", "d1", account, day, value and D(value))
    fact = spark.createDataFrame([
        sale("i1", "a1", date(2024, 1, 1)), sale("i1", "a1", date(2024, 1, 1), "2.00"), sale("i2", "a2", date(2024, 1, 31)),
        sale("i3", "a2", date(2024, 2, 1)), sale("i4", "a4", date(2024, 2, 1), None), sale("i5", "new", date(2024, 2, 1))], FACT)
    assert rows(buyers.buyer_sales(customers, fact)) == {
        ("a1", 2, 3, JAN, FEB, 1, D("5.00")), ("a4", 1, 1, FEB, FEB, 0, None), ("new", 1, 1, FEB, FEB, 0, D("1.00"))}


# ------------------------------------------------------------------ shifts


def test_a_slow_drift_is_flagged_in_the_end(spark):
    # 10 in 100 in the base periods, then 13 in 100: never a jump that stands out.
    periods = spark.createDataFrame([("slow", f"{i:03}", 10 if i < 4 else 13, 100) for i in range(40)] + [("steady", f"{i:03}", 8 + i % 5, 100) for i in range(40)],
                                    "series string, period string, part long, whole long")
    found = shifts.cumulative_shifts(periods, base=4, tolerance=0.2).orderBy("series", "period").collect()
    slow, steady = [r for r in found if r.series == "slow"], [r for r in found if r.series == "steady"]
    assert [round(r.above, 6) for r in slow[:3]] == [1.0, 2.0, 3.0] and len(slow) == 36
    assert [r.flagged for r in slow].index(True) == 25
    assert not any(r.flagged for r in steady)


# ------------------------------------------------------------------ status


def test_orders_flow_between_statuses(spark, odd_dir):
    at = datetime(2024, 1, 1)
    row = lambda order, status, batch, day: (order, "c1", status, at, None, None, None, None, "f", batch, datetime(2024, 1, day))
    feed = spark.createDataFrame([
        row("o1", "created", "b1", 1), row("o2", None, "b1", 1), row("o1", " Created ", "b2", 8), row("o3", "shipped", "b2", 8),
        row("o1", "shipped", "b3", 15), row("o1", "created", "b4", 22)], Layers(spark, odd_dir).feed("orders").schema)
    assert rows(M.order_status_flow(feed)) == {
        ("b1", "created", 1, 1, 0), ("b1", None, 1, 1, 0), ("b2", "created", 1, 0, 0), ("b2", None, 1, 0, 0), ("b2", "shipped", 1, 1, 0),
        ("b3", "created", 0, 0, 1), ("b3", None, 1, 0, 0), ("b3", "shipped", 2, 1, 0),
        ("b4", "created", 1, 1, 0), ("b4", None, 1, 0, 0), ("b4", "shipped", 1, 0, 1)}


# ------------------------------------------------------------------ prices


def test_slipped_decimal_points_stand_out(spark):
    line = lambda n, sku, price: ("o1", n, sku, "d1", price, "f")
    items = spark.createDataFrame(
        [line(i, "p1", p) for i, p in enumerate([1.0, 2.0, 3.0, 4.0, 26.0, 0.2, float("nan")])] + [line(i, "p2", p) for i, p in enumerate([1.0, 1.0, 1.0, 99.0])],
        "order_id string, order_item_id int, product_id string, seller_id string, price double, _source_file string")
    found = price_outliers(items).collect()
    assert {(r.order_item_id, r.usual_price) for r in found} == {(4, 2.5), (5, 2.5), (6, 2.5)}
