"""Command line: run one job over a folder of raw tables and write its result.

    spark-submit -m bazaar report fact_daily_marketplace_kpis /data/raw /data/out/kpis
    python -m bazaar warehouse /data/raw /data/warehouse
    python -m bazaar list
"""

from __future__ import annotations

import argparse
import inspect
import sys

from bazaar.plans import reports, warehouse
from bazaar.session import build_session


def report_jobs() -> dict:
    return {name: fn for name, fn in inspect.getmembers(reports, inspect.isfunction)
            if fn.__module__ == reports.__name__ and not name.startswith("_")}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="bazaar", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the report jobs")
    rep = sub.add_parser("report", help="run one report job and write its result")
    rep.add_argument("job")
    rep.add_argument("source_dir")
    rep.add_argument("output")
    rep.add_argument("--format", default="parquet")
    rep.add_argument("--mode", default="overwrite")
    wh = sub.add_parser("warehouse", help="build silver, the quality log and gold")
    wh.add_argument("source_dir")
    wh.add_argument("dest_root")
    wh.add_argument("--calendar-start", default="2016-01-01")
    wh.add_argument("--calendar-end", default="2020-12-31")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(sorted(report_jobs())))
        return 0
    spark = build_session("bazaar")
    if args.command == "report":
        jobs = report_jobs()
        if args.job not in jobs:
            parser.error(f"unknown job {args.job!r}; see 'bazaar list'")
        jobs[args.job](spark, args.source_dir).write.format(args.format).mode(args.mode).save(
            args.output)
    else:
        warehouse.build_warehouse(spark, args.source_dir, args.dest_root,
                                  calendar_start=args.calendar_start,
                                  calendar_end=args.calendar_end).show(100, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
