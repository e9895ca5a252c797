"""Command line: run a full refresh, or one named query into a Parquet folder.

    python -m saleslake list
    python -m saleslake refresh --data-dir /landing --database sales [--run-ts 2025-01-06T03:00:00]
    python -m saleslake refresh --csv-dir /landing/csv --database sales
    python -m saleslake query kpi_monthly_summary --data-dir /landing --out /reports/kpi_monthly

Submit it with spark-submit on a cluster; the session's own settings (master,
warehouse, checkpoint directory, shuffle partitions) are kept, with the
saleslake defaults filled in where they are unset.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from saleslake import queries
from saleslake.plans.context import RUN_TS_CONF, RunContext
from saleslake.plans.refresh import refresh_from_csv
from saleslake.sources.tables import TableStore


def _query_names() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(queries, inspect.isfunction)
                  if fn.__module__ == queries.__name__ and not name.startswith("_"))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m saleslake")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the named queries")
    ref = sub.add_parser("refresh", help="bronze, silver, gold tables and the run audit")
    landed = ref.add_mutually_exclusive_group(required=True)
    landed.add_argument("--data-dir", help="folder of landed feed tables")
    landed.add_argument("--csv-dir", help="folder of landed CSV files, one sub-folder per source")
    ref.add_argument("--database", default="saleslake")
    ref.add_argument("--run-ts", help="pin the run time (ISO timestamp, UTC if no zone)")
    q = sub.add_parser("query", help="run one named query and write its result as Parquet")
    q.add_argument("name", choices=_query_names())
    q.add_argument("--data-dir", required=True)
    q.add_argument("--out", required=True)
    q.add_argument("--run-ts", help="pin the run time (ISO timestamp, UTC if no zone)")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(_query_names()))
        return 0

    from saleslake.session import build_session

    spark = build_session(app_name=f"saleslake-{args.command}")
    if args.run_ts:
        spark.conf.set(RUN_TS_CONF, args.run_ts)
    if args.command == "refresh":
        if args.csv_dir:
            report = refresh_from_csv(spark, args.csv_dir, TableStore(spark, args.database), RunContext.from_session(spark))
        else:
            report = queries.refresh_end_to_end(spark, args.data_dir, database=args.database)
        report.show(100, truncate=False)
    else:
        getattr(queries, args.name)(spark, args.data_dir).write.mode("overwrite").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
