"""Picking the few rows of a large table that may join with given rows, without shuffling the table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# So many slots at most are sent to the executors, however many ids there are.
SLOTS = 1 << 24


def split_by_slots(rows: DataFrame, row_hash: Column, others: DataFrame, other_hash: Column) -> tuple[DataFrame, DataFrame]:
    """``rows`` whose hash is among those of ``others``, with some more, and all the rest.

    Hashes are dealt to slots, and every executor gets the slots that ``others`` fill.
    """
    slot = F.pmod(row_hash, F.lit(SLOTS))
    slots = F.broadcast(others.select(F.pmod(other_hash, F.lit(SLOTS)).alias("_slot")).distinct())
    shared = slot == slots["_slot"]
    return rows.join(slots, shared, "left_semi"), rows.join(slots, shared, "left_anti")


def sharing_slots(rows: DataFrame, others: DataFrame, key: str) -> DataFrame:
    """All of ``rows`` whose ``key`` is in ``others``, and some more.

    Rows with another id in a slot that ``others`` fill come along, so what
    follows must be a join on the id itself, or not be changed by them.
    """
    return split_by_slots(rows, F.xxhash64(key), others, F.xxhash64(key))[0]
