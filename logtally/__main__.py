"""Run logtally queries from the command line.

    python -m logtally list
    python -m logtally run QUERY FOLDER [--output PATH] [--show N] [--master URL]
    python -m logtally explain QUERY FOLDER [--master URL]
    python -m logtally job JOB INPUT OUTPUT [--master URL]

``run`` reads the tables in FOLDER, runs QUERY and either prints its first
rows or writes the whole result as Parquet to PATH; ``explain`` prints the
query's formatted physical plan without running it.  ``job`` reads raw text
files from INPUT and writes text files to OUTPUT, with lines that cannot be
parsed in ``OUTPUT-quarantine``.  The exit code is not 0 when anything fails.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from logtally.plans import access_log, activity, jobs, notes, quality, records, totals_files, traffic_log
from logtally.session import build_session

QUERY_MODULES = [traffic_log, access_log, totals_files, notes, records, activity, quality]

FILE_JOBS = {
    "word_count": jobs.word_count_job,
    "traffic_totals": jobs.traffic_totals_job,
    "totals_single_file": jobs.totals_single_file_job,
    "rank_by_total": jobs.rank_by_total_job,
    "clean_records": jobs.clean_records_job,
    "access_log_fields": jobs.access_log_fields_job,
    "access_log_totals": jobs.access_log_totals_job,
    "access_log_report": jobs.access_log_report_job,
    "daily_traffic": jobs.daily_traffic_job,
    "phone_buckets": jobs.phone_buckets_job,
    "traffic_by_prefix": jobs.traffic_by_prefix_job,
    "lowest_totals": jobs.lowest_totals_job,
    "copy_lines": jobs.copy_lines_job,
    "search_index": jobs.search_index_job,
}


def available_queries() -> dict:
    """Query name to function, for every public ``(spark, folder)`` function of the plan modules."""
    found = {}
    for module in QUERY_MODULES:
        for name, func in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or func.__module__ != module.__name__:
                continue
            params = list(inspect.signature(func).parameters)
            if params[:2] == ["spark", "folder"]:
                found[name] = func
    return found


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command, in ``spark`` when given and else in a session built for it; returns the exit code."""
    parser = argparse.ArgumentParser(prog="logtally")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the queries")
    run = sub.add_parser("run", help="run one query")
    run.add_argument("query")
    run.add_argument("folder", help="folder holding the Parquet tables")
    run.add_argument("--output", help="write the result as Parquet here instead of printing it")
    run.add_argument("--show", type=int, default=20, help="rows to print")
    run.add_argument("--master", help="Spark master URL, when not set by spark-submit")
    explain = sub.add_parser("explain", help="print a query's physical plan")
    explain.add_argument("query")
    explain.add_argument("folder", help="folder holding the Parquet tables")
    explain.add_argument("--master", help="Spark master URL, when not set by spark-submit")
    job = sub.add_parser("job", help="run a job from raw text files to text files")
    job.add_argument("job", choices=sorted([*FILE_JOBS, "word_count_dir"]))
    job.add_argument("input", help="text file or folder")
    job.add_argument("output", help="folder to write")
    job.add_argument("--master", help="Spark master URL, when not set by spark-submit")
    args = parser.parse_args(argv)

    queries = available_queries()
    if args.command == "list":
        for name in sorted(queries):
            doc = (queries[name].__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    if args.command == "job":
        spark = spark or build_session(args.master)
        if args.job == "word_count_dir":  # reads the folder itself and never replaces earlier output
            jobs.word_count_dir_job(spark, args.input, args.output)
        else:
            FILE_JOBS[args.job](jobs.lines_from_text(spark, args.input), args.output)
        return 0
    if args.query not in queries:
        print(f"unknown query {args.query!r}; see `python -m logtally list`", file=sys.stderr)
        return 2
    spark = spark or build_session(args.master)
    result = queries[args.query](spark, args.folder)
    if args.command == "explain":
        result.explain("formatted")
        return 0
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
