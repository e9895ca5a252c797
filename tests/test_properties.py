"""Properties over random small feeds with copies, nulls, NaN and shared keys."""

from datetime import datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from saleslake.operators import bronze as B
from saleslake.operators import quality as Q
from saleslake.operators import silver as S
from saleslake.sources.contracts import CONTRACTS

LANDINGS = [("f1", "batch_20240101", datetime(2024, 1, 1, 2)), ("f2", "batch_20240108", datetime(2024, 1, 8, 2)),
            ("f0", "batch_20240108", datetime(2024, 1, 8, 2))]
TIMES = [None, datetime(2024, 1, 1, 10), datetime(2024, 1, 2, 0), datetime(2024, 1, 1, 23, 59)]

order_rows = st.lists(st.tuples(
    st.sampled_from(["o1", "o2", "o3", " ", None]), st.sampled_from(["c1", "c2", None]),
    st.sampled_from(["shipped", "delivered", None]), st.sampled_from(TIMES),
    st.sampled_from(LANDINGS)), min_size=1, max_size=25)
item_rows = st.lists(st.tuples(
    st.sampled_from(["o1", "o2", "o3", None]), st.sampled_from([1, 2, None]),
    st.sampled_from(["p1", "p2", None]), st.sampled_from(["s1", "s2", None]),
    st.sampled_from([1.0, 2.5, 1.005, 0.0, -1.0, float("nan"), None]),
    st.sampled_from([None, 0.0, 1.25]), st.sampled_from(LANDINGS)), min_size=1, max_size=25)

PROPS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def _orders(spark, rows):
    data = [(o, c, s, t, None, None, None, None, f, b, la) for o, c, s, t, (f, b, la) in rows]
    return spark.createDataFrame(data, CONTRACTS["orders"].ddl + ", source_file string, batch_id string, landed_at timestamp")


def _items(spark, rows):
    data = [(o, n, p, s, None, pr, fr, f, b, la) for o, n, p, s, pr, fr, (f, b, la) in rows]
    return spark.createDataFrame(data, CONTRACTS["order_items"].ddl + ", source_file string, batch_id string, landed_at timestamp")


def _rows(df):
    return sorted((tuple("NaN" if isinstance(v, float) and v != v else v for v in r) for r in df.collect()), key=repr)


@PROPS
@given(orders=order_rows, items=item_rows)
def test_fact_equals_survivor_over_all_order_lines(spark, orders, items):
    o = B.bronze_table(_orders(spark, orders), CONTRACTS["orders"])
    i = B.bronze_table(_items(spark, items), CONTRACTS["order_items"])
    lines = S.order_lines(o, i).where("price > 0")
    order = [F.col(c).asc_nulls_last() for c in ("order_item_id", "seller_id", "price", "freight_value",
                                                 "order_purchase_timestamp", "customer_id", "order_status")]
    brute = (lines.withColumn("rn", F.row_number().over(Window.partitionBy("order_id", "product_id").orderBy(*order)))
             .where("rn = 1")
             .select("order_id", "product_id", "seller_id", "customer_id", "order_status", "order_purchase_timestamp",
                     "price", "freight_value"))
    fact = S.sales_fact(o, i).select("invoice_id", "sku_id", "distributor_id", "retailer_id", "channel",
                                     "sales_value", "gross_amount")
    want = brute.select("order_id", "product_id", "seller_id", "customer_id", "order_status",
                        F.col("price").cast("decimal(18,2)"), (F.col("price") + F.col("freight_value")).cast("decimal(18,2)"))
    assert _rows(fact) == _rows(want)


@PROPS
@given(orders=order_rows, items=item_rows)
def test_rows_balance_and_lossless_split(spark, orders, items):
    feeds = {"orders": _orders(spark, orders), "order_items": _items(spark, items)}
    for r in Q.reconcile_rows(feeds).collect():
        assert r["balanced"]
    for source, rows in (("orders", orders), ("order_items", items)):
        split = Q.lossless_split(feeds[source], source)
        assert split.count() == len(rows)
        accepted = split.where("accepted").count()
        assert accepted == B.accepted_rows(feeds[source], CONTRACTS[source]).count()


@PROPS
@given(items=item_rows)
def test_bronze_ignores_input_order_and_partitioning(spark, items):
    feed = _items(spark, items)
    shuffled = _items(spark, list(reversed(items))).repartition(5)
    c = CONTRACTS["order_items"]
    run = datetime(2024, 2, 1)
    assert _rows(B.bronze_table(feed, c, run)) == _rows(B.bronze_table(shuffled, c, run))
    assert _rows(B.quarantine_table(feed, c, run)) == _rows(B.quarantine_table(shuffled, c, run))
