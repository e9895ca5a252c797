"""Analytics on a few made-up sales whose results are worked out by hand."""

from datetime import date, datetime, timezone
from decimal import Decimal as D

import pytest

from saleslake.operators import analytics as A
from saleslake.operators import merge as M
from saleslake.operators.analytics import service as V

SCHEMA = ("invoice_id string, sku_id string, distributor_id string, retailer_id string, invoice_date date, "
          "quantity int, sales_value decimal(18,2), channel string")


def rows(df):
    return {tuple(r) for r in df.collect()}


@pytest.fixture(scope="module")
def fact(spark):
    # p1 and p2 tie in January; i3 has no price; retailer c9 has no master row.
    return spark.createDataFrame([
        ("i1", "p1", "d1", "c1", date(2024, 1, 1), 1, D("10.00"), "delivered"),
        ("i1", "p2", "d1", "c1", date(2024, 1, 1), 1, D("10.00"), "delivered"),
        ("i2", "p3", "d2", "c1", date(2024, 1, 28), 1, D("5.00"), "shipped"),
        ("i3", "p3", "d2", "c2", date(2024, 1, 29), 1, None, None),
        ("i4", "p1", "d1", "c9", date(2024, 2, 5), 1, D("40.00"), "delivered"),
    ], SCHEMA)


@pytest.fixture(scope="module")
def retailers(spark):
    return spark.createDataFrame([("c1", "harbor", "NB"), ("c2", "harbor", "NB")], "retailer_id string, city string, region string")


JAN, FEB = date(2024, 1, 1), date(2024, 2, 1)


def test_top_skus_break_ties_by_id(fact):
    assert rows(A.top_skus(fact, "revenue", 2)) == {(JAN, 1, "p1", D("10.00")), (JAN, 2, "p2", D("10.00")), (FEB, 1, "p1", D("40.00"))}
    assert rows(A.top_skus(fact, "quantity", 1)) == {(JAN, 1, "p3", 2), (FEB, 1, "p1", 1)}


def test_category_share_counts_unknown_skus(spark, fact):
    skus = spark.createDataFrame([("p1", "tea"), ("p2", "tea")], "sku_id string, category string")
    assert rows(A.category_contribution(fact, skus)) == {
        (JAN, "tea", D("20.00"), 0.8), (JAN, None, D("5.00"), 0.2), (FEB, "tea", D("40.00"), 1.0)}


def test_velocity_window_holds_28_days(fact):
    got = {(r["sku_id"], r["invoice_date"]): r["units_window"] for r in A.sku_velocity(fact, 28).collect()}
    assert got[("p3", date(2024, 1, 29))] == 2 and got[("p1", date(2024, 2, 5))] == 1


def test_channels_keep_null(fact):
    assert rows(A.sales_by_channel(fact)) == {
        (JAN, "delivered", D("20.00"), 1), (JAN, "shipped", D("5.00"), 1), (JAN, None, None, 1), (FEB, "delivered", D("40.00"), 1)}


def test_retailer_activity(fact):
    assert rows(A.repeat_retailers(fact)) == {(JAN, 2, 1), (FEB, 1, 0)}
    assert rows(A.active_retailers(fact, ["month"])) == {("month", JAN, 2), ("month", FEB, 1)}


def test_coverage_and_region(fact, retailers):
    assert rows(A.distributor_coverage(fact, retailers)) == {("NB", 2, 2, D("25.00")), (None, 1, 1, D("40.00"))}
    assert rows(A.avg_order_value_by_region(fact, retailers)) == {
        (JAN, "NB", D("25.00"), 3, 25 / 3), (FEB, None, D("40.00"), 1, 40.0)}


def test_variance_skips_gaps_in_days(fact):
    got = {r["invoice_date"]: (r["baseline"], r["flagged"]) for r in A.revenue_variance(fact, days=8, tolerance=0.5).collect()}
    # The unpriced day before has no sales to average; 5 February compares with 28 January alone.
    assert got == {date(2024, 1, 1): (None, False), date(2024, 1, 28): (None, False),
                   date(2024, 1, 29): (5.0, False), date(2024, 2, 5): (5.0, True)}


def test_affinity(fact):
    assert rows(V.sku_affinity(fact)) == {("p1", "p2", 1, 2.0)}  # 1 * 4 / (2 * 1)


def at(month, day, hour=0):
    return datetime(2024, month, day, hour, tzinfo=timezone.utc)


def test_order_status_takes_the_newest_landing(spark):
    # The later landing re-sends an older state and still wins; within one landing the delivered row does.
    schema = ("order_id string, customer_id string, order_status string, order_purchase_timestamp timestamp, order_approved_at timestamp, "
              "order_delivered_carrier_date timestamp, order_delivered_customer_date timestamp, order_estimated_delivery_date timestamp, landed_at timestamp")
    feed = spark.createDataFrame([
        ("o1", "c1", "delivered", at(1, 1), None, None, at(1, 5), None, at(1, 8)),
        ("o1", "c1", "approved", at(1, 1), None, None, None, None, at(1, 15)),
        ("o2", "c1", "approved", at(1, 2), None, None, None, None, at(1, 8)),
        ("o2", "c1", "delivered", at(1, 2), None, at(1, 4), at(1, 6, 12), at(1, 5), at(1, 8)),
    ], schema)
    states = M.merge_order_status(None, M.order_updates(feed))
    assert {r["order_id"]: r["order_status"] for r in states.collect()} == {"o1": "approved", "o2": "delivered"}
    items = spark.createDataFrame([("o1", "d1", None), ("o2", "d1", at(1, 3)), ("o2", "d1", at(1, 9)), ("o2", "d2", at(1, 9))],
                                  "order_id string, seller_id string, shipping_limit_date timestamp")
    assert rows(V.distributor_service(states, items)) == {
        (JAN, "d1", 2, 1, 1, 1, 0.0, 4.5), (JAN, "d2", 1, 0, 1, 1, 0.0, 4.5)}


def test_restatements_follow_each_batch(spark):
    orders = spark.createDataFrame([
        ("o1", at(2, 1), "c1", "approved", "b2"), ("o1", at(1, 31), "c1", "approved", "b4")],
        "order_id string, order_purchase_timestamp timestamp, customer_id string, order_status string, batch_id string")
    items = spark.createDataFrame([
        ("o1", "p1", 2, "d1", 9.0, 1.0, "b1"), ("o1", "p1", 1, "d1", 4.0, 1.0, "b3"), ("o1", "p1", 1, "d1", 4.0, 1.0, "b4")],
        "order_id string, product_id string, order_item_id int, seller_id string, price double, freight_value double, batch_id string")
    # b1 has no order yet; b3 brings a lower line number; b4 moves the invoice to January.
    assert rows(V.sales_restatements(orders, items)) == {
        (FEB, "b2", D("9.00"), D("9.00")), (FEB, "b3", D("4.00"), D("-5.00")),
        (FEB, "b4", D("0.00"), D("-4.00")), (JAN, "b4", D("4.00"), D("4.00"))}
