"""The corpus pipeline on the smallest tables, with made-up documents added to its stages' input."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from saleslake.llm import queries


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def test_whole_run(spark, folder):
    docs = queries.table(spark, folder, "documents")
    mixed = corpus_pipeline.run(spark, folder)
    assert set(docs.columns) < set(mixed.columns)
    kept = mixed.count()
    assert 0 < kept < docs.count() and mixed.select("doc_id").distinct().count() == kept
    assert mixed.join(docs, "doc_id", "left_anti").count() == 0


def test_stages_on_planted_documents(spark, folder):
    docs = queries.table(spark, folder, "documents")
    clean = docs.where("length(text) > 600").orderBy("doc_id").first()
    item = queries.table(spark, folder, "benchmark").where("length(text) > 100").orderBy("item_id").first().text
    rows = [
        (9001, clean.text), (9002, clean.text), (9003, f"{item} {item}"), (9004, None), (9005, ""), (9005, ""), (None, "Only one line."),
    ]
    planted = spark.createDataFrame(rows, "doc_id long, text string").withColumns(
        {c: F.lit(None).cast(docs.schema[c].dataType) for c in docs.columns if c not in ("doc_id", "text")}).select(*docs.columns)
    ids = {}
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, planted, folder)
        assert name == "mix" or out.columns == docs.columns
        ids[name] = sorted(r.doc_id or 0 for r in out.collect())
        assert stage(spark, planted.limit(0), folder).count() == 0
    assert ids["repeated lines"] == [0, 9001, 9003, 9004, 9005, 9005]
    assert ids["near duplicates"] == [0, 9001, 9003, 9004, 9005]
    assert 9003 not in ids["benchmark text"] and {0, 9001, 9002, 9004, 9005} <= set(ids["benchmark text"])
    assert len(ids["mix"]) == len(rows)
