"""Command line for scheduled runs.

    python -m mobilake refresh  --landing DIR --warehouse DIR --month 2026-03 [--no-enforce]
    python -m mobilake backfill --landing DIR --warehouse DIR [--months 2026-03,2026-04]
    python -m mobilake job      --landing DIR --name daily_kpis --output DIR

``refresh`` runs one month's whole job (loads, audits with gates, Silver, Gold); a stopping gate
exits with status 2 after its results are recorded. ``backfill`` takes several months through
the layers one at a time. ``job`` runs one named job and writes its result as Parquet.
"""

from __future__ import annotations

import argparse
import sys

from mobilake.plans.pipeline import Landing, Warehouse, backfill, monthly_refresh
from mobilake.quality.audits import GateStopped


def _session():
    from pyspark.sql import SparkSession

    return SparkSession.builder.appName("mobilake").config("spark.sql.session.timeZone", "UTC").getOrCreate()


def _jobs() -> dict:
    from mobilake.queries import ingest, layers, marts, profiles, quality

    out = {}
    for module in (ingest, layers, marts, profiles, quality):
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
                code = getattr(fn, "__code__", None)
                if code is not None and code.co_argcount == 2 and code.co_varnames[:2] == ("spark", "folder"):
                    out[name] = fn
    out["monthly_refresh"] = layers.monthly_refresh_job
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="mobilake")
    sub = parser.add_subparsers(dest="command", required=True)
    r = sub.add_parser("refresh", help="run one month's whole job")
    r.add_argument("--landing", required=True)
    r.add_argument("--warehouse", required=True)
    r.add_argument("--month", required=True)
    r.add_argument("--no-enforce", action="store_true", help="report gate verdicts without stopping")
    b = sub.add_parser("backfill", help="take several months through the layers one at a time")
    b.add_argument("--landing", required=True)
    b.add_argument("--warehouse", required=True)
    b.add_argument("--months", help="separated by commas; by default all that landed")
    j = sub.add_parser("job", help="run one named job and write its result")
    j.add_argument("--landing", required=True)
    j.add_argument("--name", required=True)
    j.add_argument("--output", required=True)
    args = parser.parse_args(argv)

    spark = _session()
    if args.command == "refresh":
        try:
            monthly_refresh(spark, Landing(spark, args.landing), Warehouse(args.warehouse), args.month,
                            enforce=not args.no_enforce).show(truncate=False)
        except GateStopped as stop:
            print(stop, file=sys.stderr)
            return 2
    elif args.command == "backfill":
        months = args.months.split(",") if args.months else None
        backfill(spark, Landing(spark, args.landing), Warehouse(args.warehouse), months)
    else:
        jobs = _jobs()
        if args.name not in jobs:
            parser.error(f"unknown job {args.name}; known: {', '.join(sorted(jobs))}")
        jobs[args.name](spark, args.landing).write.mode("errorifexists").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
