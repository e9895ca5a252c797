"""Bronze: split each landed feed into accepted and quarantined rows.

* Accepted rows meet the feed's accept rule.  Exact copies (equal in every
  source column, nulls equal nulls and NaN equal NaN, lineage ignored) are
  collapsed to one row that keeps the lineage of its earliest-landed copy
  (ties: the smallest file name).  Values are stored exactly as landed.
* Quarantined rows meet the reject rule; copies are kept and each row keeps
  its own lineage, tagged with the feed's failure reason.
* Both are stamped with one run time in ``_ingest_ts``.

The copy collapse is a ``groupBy`` over the source columns whose aggregate (a
``min`` over the landing order) is computed partially before the shuffle, so a
group of copies holding a large share of the feed is reduced on the map side.
Most rows have no copy.  They are told by their hash and pass as they are, so
that a large feed shuffles its hashes and only the rows that may have copies.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saleslake.operators.slots import sharing_slots, split_by_slots
from saleslake.sources.contracts import FeedContract

DEFAULT_BATCH_ID = "batch_001"


def run_time_literal(run_ts: datetime | None) -> Column:
    """The run time as a literal, so every table of one run shares it."""
    if run_ts is None:
        return F.current_timestamp()
    return F.lit(run_ts).cast("timestamp")


def accepted_rows(feed: DataFrame, c: FeedContract) -> DataFrame:
    """Feed rows meeting the accept rule, copies still present."""
    return feed.where(c.accept())


def rejected_rows(feed: DataFrame, c: FeedContract) -> DataFrame:
    """Feed rows meeting the reject rule, copies still present."""
    return feed.where(c.reject())


def collapse_copies(accepted: DataFrame, c: FeedContract) -> DataFrame:
    """One row per distinct source-column tuple with its earliest landing."""
    earliest = F.min(F.struct("landed_at", "source_file", "batch_id")).alias("_first")
    return (
        accepted.groupBy(*c.names)
        .agg(earliest)
        .select(*c.names,
                F.col("_first.source_file").alias("source_file"),
                F.col("_first.batch_id").alias("batch_id"),
                F.col("_first.landed_at").alias("landed_at"))
    )


def stamp_lineage(df: DataFrame, run_ts: datetime | None = None,
                  source_file: str | None = None, batch_id: str | None = None) -> DataFrame:
    """Append ``_ingest_ts``, ``_source_file`` and ``_batch_id``.

    Rows that carry their own ``source_file``/``batch_id`` keep them; otherwise
    the given file name and batch id (default ``batch_001``) are stamped.
    """
    cols = [c for c in df.columns if c not in ("source_file", "batch_id", "landed_at")]
    file_col = F.col("source_file") if "source_file" in df.columns else F.lit(source_file)
    if "batch_id" in df.columns:
        batch_col = F.col("batch_id")
    else:
        batch_col = F.lit(batch_id or DEFAULT_BATCH_ID)
    return df.select(
        *cols,
        run_time_literal(run_ts).alias("_ingest_ts"),
        file_col.cast("string").alias("_source_file"),
        batch_col.cast("string").alias("_batch_id"),
    )


def collapse_few_copies(accepted: DataFrame, c: FeedContract) -> DataFrame:
    """:func:`collapse_copies` for a large feed, which is read three times instead of being shuffled whole."""
    rows = accepted.select(*c.names, "source_file", "batch_id", "landed_at")
    row_hash = F.xxhash64(*c.names)
    repeated = rows.groupBy(row_hash.alias("_hash")).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    near, alone = split_by_slots(rows, row_hash, repeated, F.col("_hash"))
    return alone.unionByName(collapse_copies(near, c))


def bronze_table(feed: DataFrame, c: FeedContract, run_ts: datetime | None = None, large: bool = False) -> DataFrame:
    """The bronze ``<source>_raw`` table of one feed; say if it is ``large``, to shuffle less of it."""
    collapse = collapse_few_copies if large else collapse_copies
    return stamp_lineage(collapse(accepted_rows(feed, c), c), run_ts)


def not_stored(new: DataFrame, stored: DataFrame, c: FeedContract, few: bool = False) -> DataFrame:
    """The rows of ``new`` that equal no stored row in all source columns (nulls equal nulls).

    Only stored rows with the ids of new ones are compared in full; they are
    picked where they lie, so that the other stored rows are not shuffled.  With
    ``few`` new rows, such as those of one file, the ids themselves go to every
    executor, else their hash slots.
    """
    near = stored.select(*c.names)
    if few:
        near = near.join(F.broadcast(new.select(c.key[0])), c.key[0], "left_semi")
    else:
        near = sharing_slots(near, new, c.key[0])
    equal = reduce(and_, [new[name].eqNullSafe(near[name]) for name in c.names])
    return new.join(near, equal, "left_anti")


def quarantine_table(feed: DataFrame, c: FeedContract, run_ts: datetime | None = None) -> DataFrame:
    """The ``<source>_quarantine`` table of one feed."""
    tagged = rejected_rows(feed, c).select(
        *c.names, F.lit(c.reason).alias("failure_reason"), "source_file", "batch_id")
    return stamp_lineage(tagged, run_ts)


def drop_lineage(df: DataFrame) -> DataFrame:
    """Remove bronze lineage columns before joining tables."""
    return df.drop("_ingest_ts", "_source_file", "_batch_id")
