"""Revenue reconciliation and key checks on a few made-up rows."""

from decimal import Decimal

from saleslake.operators import quality as Q


def test_unpriced_survivor_keeps_its_siblings_in_the_balance(spark):
    orders = spark.createDataFrame([("o1",)], "order_id string")
    items = spark.createDataFrame(
        [("o1", "p1", float("nan")), ("o1", "p1", 25.8), ("o1", "p1", 25.8), ("o2", "p1", 4.0)],
        "order_id string, product_id string, price double",
    )
    fact = spark.createDataFrame([("o1", "p1", None)], "invoice_id string, sku_id string, sales_value decimal(18,2)")
    row = Q.reconcile_revenue(orders, items, fact).first()
    assert row.balanced and row.gap == 0
    assert row.collapsed_value == Decimal("51.60") and row.orphan_value == Decimal("4.00")


def test_missing_keys_counts_nulls_per_id(spark):
    feed = spark.createDataFrame([("a", None), (None, None), ("a", "b")], "order_id string, customer_id string")
    feed = feed.selectExpr("*", "timestamp'2024-01-01' as order_purchase_timestamp")
    rows = {r.column_name: (r.missing, r.rows) for r in Q.missing_keys({"orders": feed}).collect()}
    assert rows == {"order_id": (1, 3), "customer_id": (2, 3)}
