"""Exact deduplication on small made-up rows, odd ones included."""

import uuid

import pytest
from pyspark.sql import functions as F

from saleslake.llm.exact_dedup import DigestIndex, mark_copies, remove_copies
from saleslake.session import checkpoint_dir

SCHEMA = "doc_id long, text string, digest string, row int, kept string"
ROWS = [
    (1, "a b c", "x", 1, "x"), (2, "a  b\tc\n", "x", 1, "x"), (3, "a  b\tc ", None, 1, "x"), (4, "A b c", "x", 1, None),
    (5, None, "x", 1, "x"), (6, "", "x", None, "x"), (7, " \n", "x", 1, "x"), (None, "only this", "x", 1, "x"),
    (None, "only  this", "x", 1, "x"), (8, "twice", "x", 1, "x"), (8, "twice", "x", 1, "x"), (9, "é b", "x", 1, "x"), (10, "éb", "x", 1, "x"),
    (11, "long " * 200_000, "x", 1, "x"), (12, "long" * 200_000, "x", 1, "x"),
]


@pytest.fixture
def index(spark):
    return DigestIndex(spark, f"{checkpoint_dir(spark)}/index-{uuid.uuid4().hex}", buckets=4)


def test_the_longest_original_stays(spark, index):
    marked = mark_copies(spark.createDataFrame(ROWS, SCHEMA), index)
    assert marked.columns == ["doc_id", "digest", "row", "keep_id", "group_size", "kept", "text_sha256"]
    found = sorted(((r.doc_id or 0, r.keep_id, r.group_size, r.kept) for r in marked.collect()), key=str)
    expected = [
        (0, None, 2, False), (0, None, 2, True), (1, 2, 3, False), (2, 2, 3, True), (3, 2, 3, False), (4, 4, 1, True),
        (5, 7, 3, False), (6, 7, 3, False), (7, 7, 3, True), (8, 8, 2, False), (8, 8, 2, True), (9, 9, 1, True), (10, 10, 1, True),
        (11, 11, 2, True), (12, 11, 2, False),
    ]
    assert found == sorted(expected, key=str)


def test_rows_that_stay_keep_all_columns(spark, index):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    stay = remove_copies(docs, index)
    assert stay.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in stay.collect()) == [0, 2, 4, 7, 8, 9, 10, 11]


def test_later_deliveries_bring_only_new_texts(spark, index):
    first = spark.createDataFrame([(1, "a b"), (2, "c")], "doc_id long, text string")
    second = spark.createDataFrame([(3, "a    b"), (4, "d"), (5, "d ")], "doc_id long, text string")
    ids = lambda docs: sorted(r.doc_id for r in remove_copies(docs, index).collect())
    assert ids(first) == [1, 2]
    assert ids(second) == [5]
    assert ids(second) == [5]  # repeated, as after a failure
    assert ids(first) == [1, 2]
    assert index.read().count() == 3
    again = DigestIndex(spark, spark.sql(f"DESCRIBE FORMATTED {index.name}").where("col_name = 'Location'").first()["data_type"], buckets=4)
    assert again.read().count() == 3


def test_empty_table_and_plan(spark, index):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert mark_copies(docs, index).count() == 0
    texts = spark.range(100).select(F.sha2(F.col("id").cast("string"), 256).cast("binary").alias("digest"), F.col("id").alias("keep_id"))
    plan = texts.join(index.read(), "digest", "left_anti")._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan
    assert plan.count("Exchange hashpartitioning") == 1  # the index is not shuffled
