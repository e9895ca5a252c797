"""Corpus queries over the tables ``documents``, ``labels``, ``benchmark`` and ``pages`` under a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from saleslake.llm import curriculum, decontaminate, exact_dedup, language_id, line_dedup, near_duplicates, quality_classifier, quality_rules, substring_dedup, token_counts, url_filter
from saleslake.llm.scratch import Scratch

TOKENIZER_FILE = "piece_bpe_32k.model"

URL_RULES = (
    url_filter.Rule("net", "/", url_filter.BLOCK),
    url_filter.Rule("example.net", "/en/", url_filter.ALLOW),
    url_filter.Rule("example.com", "/de/", url_filter.BLOCK),
    url_filter.Rule("org", "/fr/", url_filter.ALLOW),
)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def fold(doc_id: str, folds: int) -> Column:
    """The fold of a document by the checksum of its id; a null id is in none."""
    return F.crc32(F.col(doc_id).cast("string")) % folds


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three of four folds; ``held_out`` marks the fourth."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(fold("doc_id", 4) == 2, F.lit(False))
    found = language_id.identify(docs, language_id.train(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def quality_model(spark: SparkSession, data_dir: str, docs: DataFrame):
    """Trees that tell quality 1 from 0, learned from the labels of two of three folds."""
    labels = table(spark, data_dir, "labels").where(fold("doc_id", 3) != 1)
    return quality_classifier.train(docs, labels.select("doc_id", F.col("quality").alias("label")))


def classify_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; ``held_out`` marks the fold whose labels were not learned."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    scored = quality_classifier.score_quality(docs, quality_model(spark, data_dir, docs))
    return scored.select("doc_id", F.coalesce(fold("doc_id", 3) == 1, F.lit(False)).alias("held_out"), "score", "predicted")


def filter_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its url."""
    return url_filter.filter_urls(table(spark, data_dir, "pages"), URL_RULES)


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of 1.5 times the corpus takes, and where in the run they come."""
    docs = table(spark, data_dir, "documents").select("doc_id", "source", curriculum.word_count("text").alias("size"))
    mixed = curriculum.mix_sources(docs, curriculum.cyclic_weights())
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "position", "positions")


def count_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document; ``over_limit`` marks those beyond a 4,096-token context."""
    return token_counts.count_tokens(table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


def find_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that benchmark items contain in the same 13-word order."""
    found = decontaminate.find_benchmark_text(table(spark, data_dir, "documents").select("doc_id", "text"), table(spark, data_dir, "benchmark"))
    n_hit = decontaminate.covered_words("spans")
    names = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(names, 256).alias("items_sha256"),
        decontaminate.is_contaminated().alias("contaminated"),
    )


def judge_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule counts of every document and whether to keep it."""
    return quality_rules.judge_quality(table(spark, data_dir, "documents").select("doc_id", "text", "lang"))


def cut_repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once all 200-byte strings that occur again anywhere are cut."""
    cut = substring_dedup.remove_repeated_strings(table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def link_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates of every document, by two-word shingles; the smallest id of each is kept."""
    linked = near_duplicates.link_near_duplicates(table(spark, data_dir, "documents"), shingle_words=2)
    return linked.select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)).alias("kept"))


def remove_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that an earlier document or line has, up to one changed word."""
    return line_dedup.remove_repeated_lines(table(spark, data_dir, "documents").select("doc_id", "text"))


def keep_longest_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stands for each text, white space aside, when ``documents`` is the first delivery of an index."""
    index = exact_dedup.DigestIndex(spark, f"{Scratch(spark, 'digest-index').root}/index")
    return exact_dedup.mark_copies(table(spark, data_dir, "documents").select("doc_id", "text"), index)
