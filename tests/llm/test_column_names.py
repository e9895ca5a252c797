"""Operators keep columns whose names they also use themselves."""

import random

import pytest
from pyspark.sql import functions as F

from saleslake.llm import curriculum, decontaminate, exact_dedup, line_dedup, near_duplicates, periodic_runs, quality_rules
from saleslake.session import checkpoint_dir

# Names of intermediate columns of the operators.
NAMES = [
    "id", "key", "number", "numbers", "line", "halves", "half", "n", "at", "first", "rest", "row", "doc", "digest", "place", "band", "value",
    "node", "component", "size", "weight", "cap", "level", "total", "start", "range", "_place", "_start", "_range", "window", "shingles", "count",
]


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(5)
    text = lambda: "\n".join(" ".join(rng.choices([f"word{i}" for i in range(300)], k=12)) for _ in range(6))
    rows = [(i, text(), "en", "ab"[i % 2]) for i in range(20)]
    rows += [(100 + i, rows[i][1], "en", None) for i in range(5)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").withColumns({n: F.lit(n) for n in NAMES})


def unchanged(df, docs, names=NAMES):
    assert df.columns[: len(docs.columns)] == docs.columns or set(docs.columns) <= set(df.columns)
    assert all(r[n] == n for r in df.select(*names).collect() for n in names)
    return df.count()


def test_names_survive(spark, docs):
    assert unchanged(line_dedup.remove_repeated_lines(docs), docs) == 25
    assert unchanged(near_duplicates.keep_one_of_each(docs), docs) == 20
    benchmark = spark.createDataFrame([(1, "word1 word2"), (None, "word1 word2")], "item_id long, text string")
    assert unchanged(decontaminate.find_benchmark_text(docs, benchmark), docs) == 25
    index = exact_dedup.DigestIndex(spark, f"{checkpoint_dir(spark)}/index-of-names", 4)
    assert unchanged(exact_dedup.remove_copies(docs, index), docs) == 20
    assert unchanged(periodic_runs.find_periodic_runs(docs), docs) == 25
    sized = docs.withColumn("size", curriculum.word_count("text")).withColumns({"target": F.lit("x"), "source_size": F.lit("x")})
    mixed = curriculum.mix_sources(sized, curriculum.cyclic_weights())
    assert unchanged(mixed, docs, [n for n in NAMES if n != "size"]) == 25
    assert mixed.schema["target"].dataType.simpleString() == "double"
    assert quality_rules.judge_quality(docs.select("doc_id", "text", "lang", *[n for n in NAMES if n != "size"])).count() == 25


def test_item_without_an_id_marks_words(spark):
    benchmark = spark.createDataFrame([(1, "same window"), (None, "same window"), (None, "unnamed only")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "a same window b"), (2, "unnamed only"), (None, "neither")], "doc_id long, text string")
    found = {r.doc_id: (len(r.spans), r["items"]) for r in decontaminate.find_benchmark_text(docs, benchmark).collect()}
    assert found == {1: (1, [1]), 2: (1, []), None: (0, [])}
