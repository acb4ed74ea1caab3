"""Command line: run one job over a data folder and save its result.

    spark-submit --py-files roadwatch.zip -m roadwatch incidents_by_district /data/alerts \\
        --output /out/by_district --format parquet

Jobs are the public functions of the ``roadwatch.plans`` modules that take
``(spark, folder)``; ``--list`` prints them.  Without ``--output`` the
first rows are shown.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable

from pyspark.sql import SparkSession

from roadwatch.plans import alerts, audits, cache, crawl, exports, feed, files, history, incidents, store, streams

JOB_MODULES = (incidents, alerts, audits, files, exports, store, crawl, history, cache, feed, streams)


def available_jobs() -> dict[str, Callable]:
    """Job name -> function, for every public (spark, folder) function of the plan modules."""
    jobs = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            extra_required = [p for p in params[2:] if p.default is inspect.Parameter.empty]
            if [p.name for p in params[:2]] == ["spark", "folder"] and not extra_required:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="roadwatch", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("folder", nargs="?", help="folder holding the tables as <name>.parquet")
    parser.add_argument("--output", help="where to save the result; shown on screen when absent")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv", "orc"])
    parser.add_argument("--rows", type=int, default=20, help="rows to show without --output")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--ui", action="store_true", help="start Spark's web UI (off by default)")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        for name in sorted(jobs):
            doc = (inspect.getdoc(jobs[name]) or "").split("\n")[0]
            print(f"{name:40s} {doc}")
        return
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; use --list")
    if not args.folder:
        parser.error("a data folder is required")
    spark = (SparkSession.builder.appName(f"roadwatch-{args.job}")
             .config("spark.ui.enabled", "true" if args.ui else "false").getOrCreate())
    result = jobs[args.job](spark, args.folder)
    if args.output:
        result.write.mode("errorifexists").format(args.format).save(args.output)
    else:
        result.show(args.rows, truncate=False)
