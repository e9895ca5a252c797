"""Scans of the landed sales feeds.

Two shapes of input are supported:

* landed feed tables (Parquet): one table per source holding every landed row
  with its lineage (``source_file``, ``batch_id``, ``landed_at``), as written
  by the landing zone loader;
* raw CSV files with a header line, as the senders deliver them.

Both bind the source columns **by position** to the contract's fixed names and
types, after the column names have been normalised; header names are not
trusted (drift is reported separately by the schema-drift check).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake.functions.names import normalize_columns
from saleslake.sources.contracts import FEED_LINEAGE, SOURCES, FeedContract, contract

LANDED_FILES = "landed_files"


def table_path(data_dir: str, table: str) -> str:
    return os.path.join(data_dir, f"{table}.parquet")


def bind_by_position(df: DataFrame, c: FeedContract, keep: tuple[str, ...] = ()) -> DataFrame:
    """Normalise names, then map the first columns onto the contract by position.

    Columns named in ``keep`` (for example the lineage) are carried over by
    name after the source columns.
    """
    df = normalize_columns(df)
    present = df.columns
    if len(present) < len(c.columns):
        raise ValueError(
            f"{c.source}: expected {len(c.columns)} source columns, found {len(present)}")
    source_cols = [
        F.col(f"`{found}`").cast(ddl).alias(name)
        for found, (name, ddl) in zip(present, c.columns)
    ]
    return df.select(*source_cols, *[F.col(k) for k in keep])


def read_feed(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    """One landed feed: the contract's source columns plus the row's lineage."""
    c = contract(source)
    raw = spark.read.parquet(table_path(data_dir, c.feed_table))
    return bind_by_position(raw, c, keep=FEED_LINEAGE)


def read_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register of landed files: name, source, batch, landing time, header line
    as sent and the row count the sender declares."""
    return spark.read.parquet(table_path(data_dir, LANDED_FILES)).select(
        "file_name", "source", "batch_id", "landed_at", "header_line",
        F.col("declared_rows").cast("bigint").alias("declared_rows"))


class Feeds:
    """Lazily scanned feeds of one landing folder, keyed by source name.

    Each feed's scan is defined once per instance, so a query that uses a
    feed in several branches resolves its files and schema only once (and
    identical branches can share their exchanges).
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._scans: dict[str, DataFrame] = {}

    def __getitem__(self, source: str) -> DataFrame:
        if source not in self._scans:
            self._scans[source] = read_feed(self.spark, self.data_dir, source)
        return self._scans[source]

    def landed_files(self) -> DataFrame:
        return read_landed_files(self.spark, self.data_dir)


def scan_csv(
    spark: SparkSession,
    path: str,
    source: str,
    batch_id: str | None = None,
) -> DataFrame:
    """Scan landed CSV files of one source with its fixed schema.

    The header line is skipped and columns bind by position; a value that does
    not parse becomes null, missing trailing fields are null and extra fields
    are dropped (the permissive CSV mode).  Lineage comes from the file itself:
    ``source_file`` is the scanned file's path, ``landed_at`` its modification
    time and ``batch_id`` the given id, or ``batch_<yyyymmdd>`` of the file's
    landing date when none is given.
    """
    c = contract(source)
    df = (
        spark.read.schema(c.schema)
        .option("header", "true")
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .option("recursiveFileLookup", "true")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
    df = normalize_columns(df)
    landed = F.col("_metadata.file_modification_time")
    batch = F.lit(batch_id) if batch_id else F.concat(F.lit("batch_"), F.date_format(landed, "yyyyMMdd"))
    return df.select(
        *c.names,
        F.col("_metadata.file_path").alias("source_file"),
        batch.alias("batch_id"),
        landed.alias("landed_at"),
    )


def csv_feeds(spark: SparkSession, csv_dir: str) -> dict[str, DataFrame]:
    """All feeds of a folder that holds one sub-folder of landed CSV files per source."""
    return {source: scan_csv(spark, os.path.join(csv_dir, source), source) for source in SOURCES}


def scan_csv_as_text(spark: SparkSession, path: str, source: str) -> DataFrame:
    """Scan CSV files of one source with every column as a string, so that the
    contract checks can see values that would not parse."""
    c = contract(source)
    schema = ", ".join(f"`{name}` string" for name in c.names)
    df = (
        spark.read.schema(schema)
        .option("header", "true")
        .option("escape", '"')
        .option("recursiveFileLookup", "true")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
    return df.withColumn("source_file", F.col("_metadata.file_path"))
