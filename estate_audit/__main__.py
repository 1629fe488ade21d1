"""Command line: build the audit reports, or one query, from a folder of exports.

    python -m estate_audit run --exports DIR --out DIR [--stamp YYYYMMDD_HHMMSS] [--format csv] [--ordered]
    python -m estate_audit load --exports DIR --out DIR
    python -m estate_audit query NAME --exports DIR --out DIR [--format csv]

All work under ``spark-submit`` as well; the session comes from the environment.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from datetime import datetime, timezone

from pyspark.sql import SparkSession

from estate_audit import jobs
from estate_audit.plans.audit import audit_rollup_run
from estate_audit.plans.estate import Estate
from estate_audit.sources.loading import load_exporter_folder
from estate_audit.sources.sinks import write_report


def query_names() -> list[str]:
    return sorted(
        name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_") and name != "work_dir"
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "source_dir"]
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="estate_audit", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run", help="build and write all reports under a run stamp")
    run.add_argument("--exports", required=True)
    run.add_argument("--out", required=True)
    run.add_argument("--stamp", default=None, help="YYYYMMDD_HHMMSS; defaults to now (UTC)")
    run.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    run.add_argument("--ordered", action="store_true", help="write reports in report row order")
    load = sub.add_parser("load", help="load exports into typed tables and print control totals")
    load.add_argument("--exports", required=True)
    load.add_argument("--out", required=True)
    one = sub.add_parser("query", help="write one query's result")
    one.add_argument("name", metavar="NAME", choices=query_names(),
                     help="one of: " + ", ".join(query_names()))
    one.add_argument("--exports", required=True)
    one.add_argument("--out", required=True)
    one.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("estate-audit").getOrCreate()
    if args.command == "run":
        stamp = args.stamp or datetime.now(timezone.utc).strftime("%Y%m%d_%H%M%S")
        result = audit_rollup_run(spark, Estate.from_path(spark, args.exports), args.out, stamp,
                                  args.format, args.ordered)
        for row in result.orderBy("report").collect():
            print(f"{row.report}\t{row.rows}\t{row.run_ts}")
        return 0
    if args.command == "load":
        for row in load_exporter_folder(spark, args.exports, args.out).collect():
            print(*row, sep="\t")
        return 0
    df = getattr(jobs, args.name)(spark, args.exports)
    rows = write_report(df, args.out, args.format)
    print(f"{args.name}\t{rows}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
