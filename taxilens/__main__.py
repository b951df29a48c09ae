"""Command line: run one report, or the whole batch report job, on a table folder.

    python -m taxilens list
    python -m taxilens run hourly_averages --tables /data/2024-02 [--out /reports/hourly]
    python -m taxilens report --tables /data/2024-02 --out /reports/2024-02
"""

from __future__ import annotations

import argparse
import logging
import sys

from taxilens.plans import batch, report, streams
from taxilens.session import build_session
from taxilens.sources import write_report

STREAM_JOBS = {
    name: getattr(streams, name)
    for name in (
        "stream_rides_by_hour",
        "stream_tips_by_zone",
        "stream_fares_by_day",
        "stream_zone_names",
        "stream_top_locations",
        "stream_hourly_windows",
        "stream_rides_outside_month",
        "stream_late_arrivals",
        "stream_service_summary",
    )
}
SKIP = {"folder_tag", "work_dir", "trips_from_folder", "weather_from_folder", "zones_from_folder", "table_path"}


def jobs() -> dict:
    found = {
        name: fn
        for name, fn in vars(batch).items()
        if callable(fn) and not name.startswith("_") and name not in SKIP and getattr(fn, "__module__", "").startswith("taxilens.plans")
    }
    found.update(STREAM_JOBS)
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="taxilens", description=__doc__.splitlines()[0])
    parser.add_argument("--master", default=None, help="Spark master (default: from the environment)")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the available reports")
    run = sub.add_parser("run", help="run one report and show or write it")
    run.add_argument("name")
    run.add_argument("--tables", required=True, help="folder holding the input tables")
    run.add_argument("--out", help="write the report to this Parquet folder instead of showing it")
    rep = sub.add_parser("report", help="write every report of both services as Parquet")
    rep.add_argument("--tables", required=True)
    rep.add_argument("--out", required=True, help="output root for the datasets")
    rep.add_argument("--month", default="2024-02", help="report month of the daily fares, as YYYY-MM")
    args = parser.parse_args(argv)

    available = jobs()
    if args.command == "list":
        print("\n".join(available))
        return 0
    logging.basicConfig(level=logging.INFO, format="%(levelname)s %(name)s: %(message)s")
    spark = build_session(args.master)
    if args.command == "report":
        year, month = map(int, args.month.split("-"))
        report.full_report(spark, args.tables, args.out, year, month).show(40, truncate=False)
        return 0
    if args.name not in available:
        print(f"unknown report {args.name!r}; see 'taxilens list'", file=sys.stderr)
        return 2
    df = available[args.name](spark, args.tables)
    if args.out:
        write_report(df, args.out)
    else:
        df.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
