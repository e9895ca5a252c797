"""Standardisation of master attributes (cities, states, categories)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def standard_lower(col: Column) -> Column:
    """Trim U+0020 spaces at both ends (tabs and no-break spaces stay), then
    lower-case with the full Unicode mapping."""
    return F.lower(F.trim(col))


def standard_upper(col: Column) -> Column:
    """Trim U+0020 spaces at both ends, then upper-case (full Unicode mapping)."""
    return F.upper(F.trim(col))
