"""Run one job over a data folder from the command line.

    python -m vectorfeed JOB DATA_DIR [--output DIR] [--show N] [--master URL]

JOB is a function of ``vectorfeed.plans.jobs`` (``python -m vectorfeed --list``
names them).  With ``--output`` the result is written there as Parquet;
otherwise its first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect

from vectorfeed.plans import jobs


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == jobs.__name__
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m vectorfeed", description="Run one vectorfeed job over a data folder.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", help="Spark master; a local session is built when omitted")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return
    if args.job not in job_names() or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing DATA_DIR")
    if args.master:
        from pyspark.sql import SparkSession

        spark = SparkSession.builder.master(args.master).appName(f"vectorfeed-{args.job}").getOrCreate()
    else:
        from vectorfeed.session import local_session

        spark = local_session(app_name=f"vectorfeed-{args.job}")
    result = getattr(jobs, args.job)(spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=80)


if __name__ == "__main__":
    main()
