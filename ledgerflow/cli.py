"""Command-line entry: run a job with its folders given as arguments.

    spark-submit -m ledgerflow.cli run order_analytics_report --source <tables> --output <folder>
    spark-submit -m ledgerflow.cli read-csv --input <csv folder> --columns 3 --output <folder>
    spark-submit -m ledgerflow.cli route-landing --source <tables> --accepted <folder> \
        --hold <folder> --format csv
    python -m ledgerflow.cli list

``run`` executes any job of ``ledgerflow.jobs`` on the source tables under ``--source`` and
writes its result as Parquet to ``--output``.  ``read-csv`` reads a folder of headerless CSV
files into positional text columns.  ``route-landing`` types the landing records and writes
accepted and held rows to their folders.  The Spark session comes from the submitting
environment.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from ledgerflow import jobs
from ledgerflow.plans import landing
from ledgerflow.sources import files
from ledgerflow.sources.tables import read_table


def job_names() -> list[str]:
    return sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
                  if f.__module__ == jobs.__name__ and not n.startswith("_"))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ledgerflow")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run a job on a folder of source tables")
    run.add_argument("job", choices=job_names())
    run.add_argument("--source", required=True, help="folder holding <table>.parquet files")
    run.add_argument("--output", required=True, help="folder for the result (Parquet)")
    run.add_argument("--mode", default="errorifexists",
                     choices=["overwrite", "append", "errorifexists", "ignore"])
    csv = sub.add_parser("read-csv", help="read headerless CSV files into _c0, _c1, ...")
    csv.add_argument("--input", required=True, help="folder of CSV files")
    csv.add_argument("--columns", type=int, default=3)
    csv.add_argument("--output", required=True, help="folder for the result (Parquet)")
    route = sub.add_parser("route-landing", help="type and route landing records")
    route.add_argument("--source", required=True, help="folder holding sale_landing.parquet")
    route.add_argument("--accepted", required=True, help="folder for accepted rows")
    route.add_argument("--hold", required=True, help="folder for held rows")
    route.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(job_names()))
        return
    spark = SparkSession.builder.appName(f"ledgerflow-{args.command}").getOrCreate()
    if args.command == "run":
        getattr(jobs, args.job)(spark, args.source).write.mode(args.mode).parquet(args.output)
    elif args.command == "route-landing":
        routed = landing.route_landing(read_table(spark, args.source, "sale_landing"))
        landing.write_routed(routed, args.accepted, args.hold, file_format=args.format)
    else:
        files.csv_scan_raw(spark, args.input, n_columns=args.columns).write.mode(
            "errorifexists").parquet(args.output)


if __name__ == "__main__":
    main()
