"""Run one named job from the command line and write its result as Parquet.

    spark-submit --py-files jobscope.zip -m jobscope JOB FOLDER OUTPUT
    python -m jobscope list

JOB is the name of a job function (for example ``jobs_per_company``);
FOLDER holds the input tables (``job_postings.parquet``,
``posting_csv_lines.parquet``, ``posting_feed.parquet``); OUTPUT is a new
folder for the result.  ``spark.checkpoint.dir`` must be set for jobs that
keep state.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from jobscope.plans import csv_files, feed, postings, publish
from jobscope.streaming import feed_streams

JOB_MODULES = (postings, csv_files, feed, publish, feed_streams)


def _is_job(fn: object, module: object) -> bool:
    if not inspect.isfunction(fn) or fn.__module__ != module.__name__ or fn.__name__.startswith("_"):
        return False
    params = list(inspect.signature(fn).parameters)
    return params[:2] == ["spark", "folder"]


def available_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every job function of the form ``f(spark, folder)``, by name."""
    jobs = {}
    for module in JOB_MODULES:
        for name, fn in vars(module).items():
            if _is_job(fn, module):
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="jobscope", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("folder", nargs="?", help="folder of input tables")
    parser.add_argument("output", nargs="?", help="new folder for the result")
    args = parser.parse_args(argv)

    jobs = available_jobs()
    if args.job == "list":
        for name in sorted(jobs):
            doc = (jobs[name].__doc__ or "").strip().split("\n")[0]
            print(f"{name}: {doc}")
        return 0
    if args.job not in jobs or not args.folder or not args.output:
        parser.error("give a known job name, an input folder and an output folder (see 'list')")
    spark = SparkSession.builder.appName(f"jobscope {args.job}").getOrCreate()
    jobs[args.job](spark, args.folder).write.parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
