import os
from datetime import datetime, timezone
from glob import glob

from pyspark.sql import functions as F

from saleslake import queries as Q
from saleslake.operators.quality import reconcile_rows
from saleslake.plans import refresh as R
from saleslake.plans.context import RunContext
from saleslake.sources.feeds import Feeds
from saleslake.sources.contracts import SOURCES
from saleslake.sources.tables import TableStore


def test_roundtrip_with_quality_tag(spark):
    store = TableStore(spark, "t_roundtrip")
    df = spark.createDataFrame([("a", 1), ("b", None)], "k string, v int")
    assert store.write(df, "t1", "silver")["rows"] == 2
    assert sorted(map(tuple, store.read("t1").collect()), key=str) == sorted([("a", 1), ("b", None)], key=str)
    assert store.quality("t1") == "silver"
    assert spark.table("t_roundtrip.t1").count() == 2


def test_empty_table_is_written_with_schema(spark):
    store = TableStore(spark, "t_empty")
    df = spark.createDataFrame([], "k string, v int")
    assert store.write(df, "t0", "silver_quarantine")["rows"] == 0
    back = store.read("t0")
    assert back.columns == ["k", "v"] and back.count() == 0


def test_stored_ids_take_less_room_than_their_text(spark):
    store = TableStore(spark, "t_room")
    ids = spark.range(20_000).select(F.substring(F.sha2(F.col("id").cast("string"), 256), 1, 16).alias("k"))
    store.write(ids, "whole", "bronze")
    store.write(ids, "parts", "bronze", part=F.lit("a"))
    store.append(ids, "parts", F.lit("b"))
    for folder in ("whole", "parts/_part=a", "parts/_part=b"):
        assert 0 < sum(map(os.path.getsize, glob(store.path(folder) + "/*.parquet"))) < 16 * 20_000


def test_refresh_rerun_gives_equal_tables(spark, sf_small):
    run = RunContext(datetime(2025, 1, 6, 3, 0, tzinfo=timezone.utc))
    feeds = Feeds(spark, sf_small)
    store = TableStore(spark, "t_refresh")
    first = {r["table_name"]: r["row_count"] for r in R.refresh(spark, {s: feeds[s] for s in SOURCES}, store, run).collect()}
    fact1 = store.read("silver_sales_transactions")
    snapshot = sorted(map(tuple, fact1.collect()), key=str)
    second = {r["table_name"]: r["row_count"] for r in R.refresh(spark, {s: feeds[s] for s in SOURCES}, store, run).collect()}
    assert first == second
    assert sorted(map(tuple, store.read("silver_sales_transactions").collect()), key=str) == snapshot
    assert store.quality("orders_raw") == "bronze" and store.quality("kpi_monthly") == "gold"
    assert {store.tag(t, "run_batch_id") for t in first} == {run.batch_id}
    expected = reconcile_rows({s: feeds[s] for s in SOURCES})
    assert sorted(map(tuple, store.read("reconcile_rows").select(*expected.columns).collect())) == sorted(map(tuple, expected.collect()))
    # A rerun with the same run time leaves one row per source and batch; another run adds its own.
    assert store.read(R.AUDIT_TABLE).count() == first[R.AUDIT_TABLE]
    later = RunContext(datetime(2025, 1, 13, 3, 0, tzinfo=timezone.utc))
    R.refresh(spark, {s: feeds[s] for s in SOURCES}, store, later)
    assert store.read(R.AUDIT_TABLE).count() == 2 * first[R.AUDIT_TABLE]


def test_split_stores_accepted_and_rejected_rows(spark, odd_dir):
    total = Q.lossless_split_orders(spark, odd_dir).count()
    accepted, rejected = (spark.table(f"saleslake_split_orders.orders_{part}") for part in ("accepted", "rejected"))
    assert accepted.where("failed_rules IS NOT NULL").isEmpty() and rejected.where("failed_rules IS NULL").isEmpty()
    assert accepted.count() + rejected.count() == total == spark.read.parquet(f"{odd_dir}/order_feed.parquet").count()
