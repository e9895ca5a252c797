"""Reporting periods, each labelled by its first date (UTC calendar)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

GRAINS = ("day", "week", "month", "quarter", "year", "all")


def period_start(date_col: Column, grain: str = "month") -> Column:
    """First day of the period holding ``date_col``.

    Weeks start on Monday.  ``all`` puts every date into one period labelled
    by null, for whole-range totals.
    """
    d = date_col.cast("date")
    if grain == "day":
        return d
    if grain == "week":
        # dayofweek: Sunday = 1 ... Saturday = 7; step back to Monday.
        return F.date_sub(d, (F.dayofweek(d) + 5) % 7)
    if grain in ("month", "quarter", "year"):
        return F.trunc(d, grain)
    if grain == "all":
        return F.lit(None).cast("date")
    raise ValueError(f"unknown grain {grain!r}; expected one of {GRAINS}")


MICROS_PER_DAY = 86_400_000_000


def utc_date(ts_col: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts_col) / MICROS_PER_DAY).cast("int"))


def batch_date(batch_id_col: Column) -> Column:
    """Landing date encoded in a ``batch_<yyyymmdd>`` id."""
    return F.to_date(F.regexp_extract(batch_id_col, r"(\d{8})$", 1), "yyyyMMdd")


def month_of(day: Column) -> Column:
    """Calendar month of a date as text, such as 2024-03: the part of a monthly table that it belongs to."""
    return F.date_format(day, "yyyy-MM")
