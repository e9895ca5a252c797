"""Three-valued rule helpers and deterministic survivor selection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def holds(rule: Column) -> Column:
    """True only when the rule is true; unknown (null) counts as not holding."""
    return F.coalesce(rule, F.lit(False))


def fails(rule: Column) -> Column:
    """True when the rule is false or unknown."""
    return ~holds(rule)


def nulls_last_key(cols: Sequence[str | Column]) -> list[Column]:
    """Sort-key fields that order ascending with nulls last inside a struct.

    Spark orders a struct field by field with nulls first, so each value is
    preceded by its null flag (false sorts before true).
    """
    out: list[Column] = []
    for c in cols:
        col = F.col(c) if isinstance(c, str) else c
        out += [col.isNull(), col]
    return out
