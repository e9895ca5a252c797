"""Landed CSV files loaded by their own header, with malformed lines kept.

The regular scans bind columns by position and turn what they cannot parse into
nulls.  Here each file's header says where its columns stand, and a line with
too many fields or with a value of the wrong type goes to quarantine as it came.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake.functions.names import clean_name
from saleslake.sources.contracts import FeedContract, contract

FIELD_COUNT, BAD_VALUE = "field_count", "bad_value"

# The parser sets memory aside for each column that a line may have.
MAX_FIELDS = "1000"

# A separator that no line holds leaves lines whole.
WHOLE_LINES = {"sep": "\x01", "maxColumns": MAX_FIELDS, "quote": "", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
# A buffer is made for each line.
FIELDS = {"inputBufferSize": "4096", "maxColumns": MAX_FIELDS, "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def header_names(spark: SparkSession, path: str) -> DataFrame:
    """source_file and ``names``, its column names in order, from the first line of each file under ``path``.

    Names are compared cleaned and in lower case, without a byte-order mark.
    """
    lines = spark.read.option("recursiveFileLookup", "true").text(path).select(
        F.col("_metadata.file_path").alias("source_file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("at"), "value")
    first = lines.where("block = 0").groupBy("source_file").agg(F.min_by("value", "at").alias("header"))
    bare = F.regexp_replace("header", "^\ufeff|\r$", "")
    return first.select("source_file", F.transform(F.split(bare, ","), lambda name: F.lower(clean_name(F.btrim(name, F.lit('"'))))).alias("names"))


def _parsed(lines: DataFrame, headers: DataFrame, c: FeedContract) -> DataFrame:
    """Each line with the value of each contract column as text, and whether there is one beyond its header."""
    # One row for each file, as in the listing that Spark keeps; collected, the files are read for it only once.
    known = headers.collect()
    headers = lines.sparkSession.createDataFrame(known, headers.schema)
    width = max((len(h["names"]) for h in known), default=len(c.columns))
    parsed = F.from_csv("line", ", ".join(f"f{i} string" for i in range(width + 1)), FIELDS)
    fields = lines.join(F.broadcast(headers), "source_file").withColumn("parsed", parsed).withColumn("fields", F.array(*[f"parsed.f{i}" for i in range(width + 1)]))
    value = lambda name: F.nullif(F.get("fields", (F.array_position("names", F.lit(name)) - 1).cast("int")), F.lit(""))
    judged = F.struct(F.get("fields", F.size("names")).isNotNull().alias("too_many"), F.struct(*[value(name).alias(name) for name in c.names]).alias("text"))
    # Filters stay above an explode; below it, they would parse a line again for each field that they name.
    return fields.select("source_file", "landed_at", "line", F.explode(F.array(judged)).alias("judged")).select("source_file", "landed_at", "line", "judged.*")


def load_by_header(spark: SparkSession, path: str, source: str, headers: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Well-formed lines as typed rows with their lineage, and malformed lines as they came.

    The second table has source, source_file, record_id (the first contract
    column, null if empty), failure_reason and raw_line.  ``field_count`` lines
    have a value beyond the last column of their header; ``bad_value`` lines have a non-empty
    field that is not of its column's type.  Columns that a header lacks are
    null.  Give ``headers`` (see :func:`header_names`) if they are registered
    elsewhere; otherwise the files are read once more for their first lines.
    """
    c = contract(source)
    landed = F.col("_metadata.file_modification_time")
    lines = spark.read.schema("line string").options(header="true", recursiveFileLookup="true", **WHOLE_LINES).csv(path).select(
        "line", F.col("_metadata.file_path").alias("source_file"), landed.alias("landed_at"))
    parsed = _parsed(lines, header_names(spark, path) if headers is None else headers, c)
    typed: dict[str, Column] = {name: F.col(f"text.{name}").try_cast(ddl) for name, ddl in c.columns}
    wrong = F.lit(False)
    for name, value in typed.items():
        wrong = wrong | (F.col(f"text.{name}").isNotNull() & value.isNull())
    reason = F.when(F.col("too_many"), FIELD_COUNT).when(wrong, BAD_VALUE)
    judged = parsed.withColumn("failure_reason", reason)
    batch = F.concat(F.lit("batch_"), F.date_format("landed_at", "yyyyMMdd"))
    loaded = judged.where("failure_reason is null").select(
        *[value.alias(name) for name, value in typed.items()], "source_file", batch.alias("batch_id"), "landed_at")
    malformed = judged.where("failure_reason is not null").select(
        F.lit(source).alias("source"), "source_file", F.col(f"text.{c.names[0]}").alias("record_id"), "failure_reason", F.col("line").alias("raw_line"))
    return loaded, malformed
