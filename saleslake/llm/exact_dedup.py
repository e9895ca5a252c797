"""Exact deduplication of texts against a persistent index of their digests."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from saleslake.llm.scratch import Scratch

WHITE_SPACE = r"[\x20\x09-\x0D]+"
ADDED = ("keep_id", "group_size", "kept", "text_sha256")


def text_digest(text: str | Column) -> Column:
    """SHA-256 of a text without its white space; a null text counts as empty."""
    squeezed = F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, "")
    return F.unhex(F.sha2(squeezed.cast("binary"), 256))


class DigestIndex:
    """The digest of every text taken in so far, with the id of the document that stands for it.

    The index is a Parquet folder, bucketed and sorted by digest, so that a
    delivery is compared with it by a sort-merge join for which only the
    delivery is shuffled.  It outlives the session: open the same ``path`` with
    the same number of ``buckets`` to go on.  Choose the buckets so that one of
    them, at some 50 bytes a text, fits a task.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64):
        self.spark = spark
        self.name = f"digest_index_{hashlib.sha256(path.encode()).hexdigest()[:32]}"
        location = path.replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} (digest BINARY, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{location}'"
        )

    def read(self) -> DataFrame:
        return self.spark.table(self.name).hint("merge")

    def add(self, texts: DataFrame) -> None:
        """Append those of ``texts`` (digest, keep_id; one row a digest) that the index doesn't have yet."""
        new = texts.select("digest", "keep_id").join(self.read(), "digest", "left_anti")
        new.write.insertInto(self.name)


def mark_copies(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """Tell for each row of ``docs`` (doc_id, text and any other columns) whether it stays.

    Texts are equal if they differ in white space only.  Returns the columns of
    ``docs`` but for the text, and keep_id (the document that stands for the
    text), group_size (rows of ``docs`` with that text), kept and text_sha256;
    columns of these names in ``docs`` are replaced.  Of equal texts the longest
    original stays, then the smallest doc_id (null last); of rows equal in both,
    one.  Null texts count as empty, and empty texts are equal to each other.

    A text that the index has from an earlier delivery goes, whatever its
    length, unless it is the very document that the index names: that one stays
    when it is delivered again, so a run repeated after a failure keeps the same
    rows.
    """
    scratch = Scratch(docs.sparkSession, "exact-dedup")
    others = [c for c in docs.columns if c not in ("text", *ADDED)]
    length = F.length(F.coalesce("text", F.lit("")))
    keyed = docs.select(
        F.struct(*others).alias("doc"),
        text_digest("text").alias("digest"),
        F.struct((-length).alias("shorter"), F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").cast("long").alias("id"), F.monotonically_increasing_id().alias("row")).alias("place"),
    )
    keyed = scratch.save(keyed, "keyed")
    groups = keyed.groupBy("digest").agg(F.min("place").alias("first"), F.count("*").alias("group_size"))
    groups = scratch.save(groups.withColumn("keep_id", F.col("first.id")), "groups")
    index.add(groups)
    known = groups.drop("keep_id").join(index.read(), "digest")
    known = scratch.save(known, "known")
    scratch.drop("groups")
    kept = (F.col("place") == F.col("first")) & F.col("first.id").eqNullSafe(F.col("keep_id"))
    return keyed.join(known, "digest").select("doc.*", "keep_id", "group_size", kept.alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def remove_copies(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns; see ``mark_copies``."""
    scratch = Scratch(docs.sparkSession, "exact-dedup-texts")
    numbered = scratch.save(docs.select(F.struct(*docs.columns).alias("doc"), F.monotonically_increasing_id().alias("row")), "numbered")
    staying = mark_copies(numbered.select("doc.doc_id", "doc.text", "row"), index).where("kept")
    return numbered.join(staying.select("row"), "row", "left_semi").select("doc.*")
