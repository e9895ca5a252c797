"""From raw documents to a training mix, in five stages.

Low-quality documents go, repeated lines go, one document of each group of near
duplicates stays, documents that hold benchmark text go, and the rest is mixed
to target weights by source.  Each stage takes (spark, docs, sf_dir) and returns
a DataFrame; its result is written as Parquet before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from saleslake.llm import curriculum, decontaminate, line_dedup, near_duplicates, quality_classifier, queries
from saleslake.llm.scratch import Scratch


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, trained on ``labels``, accepts."""
    scored = quality_classifier.score_quality(docs, queries.quality_model(spark, sf_dir, docs))
    return scored.where("predicted = 1").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that occur earlier; those of which nothing is left go."""
    cut = line_dedup.remove_repeated_lines(docs)
    emptied = (F.col("n_removed") > 0) & ~F.col("text").rlike(curriculum.WORDS)
    kept = cut.where(~F.coalesce(emptied, F.lit(False)))
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that don't repeat ``benchmark`` items."""
    return decontaminate.remove_contaminated(docs, queries.table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents in training order, with the words that the mix takes of each."""
    return curriculum.mix_sources(docs.withColumn("size", curriculum.word_count("text")), curriculum.cyclic_weights())


STAGES = [
    ("quality", drop_low_quality),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark text", drop_contaminated),
    ("mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of a data folder."""
    scratch = Scratch(spark, "corpus-pipeline")
    docs = queries.table(spark, sf_dir, "documents")
    for k, (_, stage) in enumerate(STAGES):
        docs = scratch.save(stage(spark, docs, sf_dir), f"stage-{k}")
        if k:
            scratch.drop(f"stage-{k - 1}")
    return docs
