"""Helpers to compare a query's Spark result with its reference SQL.

The reference SQL runs in DuckDB over the same feed tables, registered as
views under their own names.  Results are compared as multisets of rows:
floating-point values within a relative tolerance, decimals exactly, and
columns holding the run time (which differs between two engines' runs) left
out.
"""

from __future__ import annotations

import math
import os
from collections import Counter
from datetime import date, datetime, timezone
from decimal import Decimal

from pyspark.sql import DataFrame

# Columns whose value is the time of the run, not a function of the data.
RUN_TIME_COLUMNS = ("_ingest_ts", "processing_ts", "run_ts")

FEED_TABLES = ("customer_feed", "order_feed", "order_item_feed", "payment_feed",
               "product_feed", "seller_feed", "landed_files")


def duckdb_connection(data_dir: str, tables=FEED_TABLES):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.{digits}g}")
    if isinstance(v, Decimal):
        return Decimal(v).normalize() if v == v else "NaN"
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, date):
        return v
    return v


def spark_rows(df: DataFrame, drop=RUN_TIME_COLUMNS, digits: int = 9):
    cols = [c for c in df.columns if c not in drop]
    return cols, Counter(tuple(_norm(r[c], digits) for c in cols) for r in df.select(*cols).collect())


def duckdb_rows(con, sql: str, drop=RUN_TIME_COLUMNS, digits: int = 9):
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    keep = [i for i, n in enumerate(names) if n not in drop]
    rows = rel.fetchall()
    return [names[i] for i in keep], Counter(tuple(_norm(r[i], digits) for i in keep) for r in rows)


def compare(df: DataFrame, con, sql: str, digits: int = 9) -> list[str]:
    """Differences between the Spark result and the SQL result (empty if equal)."""
    s_cols, s_rows = spark_rows(df, digits=digits)
    d_cols, d_rows = duckdb_rows(con, sql, digits=digits)
    problems = []
    if s_cols != d_cols:
        problems.append(f"columns differ: spark={s_cols} sql={d_cols}")
        return problems
    only_s = s_rows - d_rows
    only_d = d_rows - s_rows
    if only_s or only_d:
        problems.append(
            f"rows differ: {sum(only_s.values())} only in spark, {sum(only_d.values())} only in sql; "
            f"e.g. spark={list(only_s)[:2]} sql={list(only_d)[:2]}")
    return problems
