"""Streaming jobs over small landing folders of CSV files made up for the tests."""

import os
import tempfile
from datetime import datetime, timezone
from saleslake.operators.bronze import accepted_rows, bronze_table, not_stored
from saleslake.sources.contracts import CONTRACTS
from saleslake.sources.feeds import Feeds

ORDER_HEADER = ("order_id,customer_id,order_status,order_purchase_timestamp,order_approved_at,"
                "order_delivered_carrier_date,order_delivered_customer_date,order_estimated_delivery_date\n")
ITEM_HEADER = "order_id,order_item_id,product_id,seller_id,shipping_limit_date,price,freight_value\n"


def land(root: str, source: str, day: str, body: str, header: str) -> str:
    """Write one landed CSV file whose modification time is its landing day."""
    folder = os.path.join(root, source, day)
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, f"{CONTRACTS[source].file_stem}.000.csv")
    with open(path, "w") as fh:
        fh.write(header + body)
    ts = datetime.fromisoformat(day).replace(hour=2, tzinfo=timezone.utc).timestamp()
    os.utime(path, (ts, ts))
    return path


def run_dir(scratch: str, name: str) -> str:
    return tempfile.mkdtemp(prefix=f"{name}-", dir=scratch)


def await_all(queries):
    for q in queries:
        q.awaitTermination()


def test_stored_rows_are_not_shuffled_for_a_file(spark, odd_dir):
    feed = Feeds(spark, odd_dir)["payments"]
    rows = bronze_table(feed, CONTRACTS["payments"])
    new = not_stored(rows, feed, CONTRACTS["payments"], few=True)
    plan = new._jdf.queryExecution().optimizedPlan().toString()
    assert "Join LeftSemi" in plan and "rightHint=(strategy=broadcast)" in plan
    assert new.count() == 0


def test_stored_rows_are_not_shuffled_for_many_new_rows(spark, odd_dir):
    feed = Feeds(spark, odd_dir)["payments"]
    rows = bronze_table(feed, CONTRACTS["payments"])
    plan = not_stored(rows, feed, CONTRACTS["payments"])._jdf.queryExecution().optimizedPlan().toString()
    assert "Join LeftSemi" in plan and "rightHint=(strategy=broadcast)" in plan
