"""Command line: run a screening job or write a query's result.

Examples::

    python -m logscreen detect   --tables /data/screening --out /data/out/detect
    python -m logscreen query    window_counts --tables /data/screening --out /data/out/wc
    python -m logscreen export   --tables /data/screening --out /data/out/metrics
    python -m logscreen publish  --tables /data/screening --out /data/out/log-topic

Spark settings (master, ``spark.checkpoint.dir``, ...) come from
``spark-submit`` or the environment as usual.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from logscreen.plans import jobs
from logscreen.plans import queries as Q

QUERIES = {name: fn for name, fn in inspect.getmembers(Q, inspect.isfunction)
           if fn.__module__ == Q.__name__ and list(inspect.signature(fn).parameters)
           == ["spark", "tables_dir"] and name not in ("read_records",)}

JOBS = {
    "detect": lambda s, a: jobs.detection_job(s, a.tables, a.out, per_record=a.per_record),
    "quarantine": lambda s, a: jobs.quarantine_job(s, a.tables, a.out),
    "decode": lambda s, a: jobs.decode_topic_job(s, a.tables, a.out),
    "late-flags": lambda s, a: jobs.store_late_flags(s, a.tables, a.out),
    "access-log": lambda s, a: jobs.access_log_job(s, a.tables, a.out),
    "late-alerts": lambda s, a: jobs.late_corrections_job(s, a.tables, a.out),
    "split-bursts": lambda s, a: jobs.split_bursts_job(s, a.tables, a.out),
    "missed-blocklist": lambda s, a: jobs.missed_blocklist_job(s, a.tables, a.out),
    "republish": lambda s, a: jobs.republish_lines_job(s, a.tables, a.out),
    "screen-files": lambda s, a: jobs.screen_files_job(s, a.tables, a.out),
    "export": lambda s, a: jobs.export_metrics_job(s, a.tables, a.out),
    "publish": lambda s, a: jobs.publish_log_files_job(s, a.tables, a.out),
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="logscreen", description=__doc__.splitlines()[0])
    parser.add_argument("command", choices=sorted(JOBS) + ["query"])
    parser.add_argument("name", nargs="?", help="query name, for the 'query' command")
    parser.add_argument("--tables", required=True, help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", required=True, help="output folder (must not exist)")
    parser.add_argument("--per-record", action="store_true",
                        help="detect: one suspicious alert per request past the threshold")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"logscreen-{args.command}").getOrCreate()
    if args.command == "query":
        if args.name not in QUERIES:
            parser.error(f"unknown query {args.name!r}; one of: {', '.join(sorted(QUERIES))}")
        QUERIES[args.name](spark, args.tables).write.parquet(args.out)
    else:
        JOBS[args.command](spark, args)


if __name__ == "__main__":
    main()
