"""Command line: run one named job over a folder of stored tables.

    python -m reviewlake rating_distribution /data/tables --show 20
    python -m reviewlake product_scorecard /data/tables --output /data/out/scorecard
    python -m reviewlake --list
"""

from __future__ import annotations

import argparse
import inspect
import sys

from reviewlake import jobs


def job_names() -> list[str]:
    """Names of the jobs that take (spark, tables_dir)."""
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if fn.__module__ != jobs.__name__ or name.startswith("_"):
            continue
        params = list(inspect.signature(fn).parameters)
        if params == ["spark", "tables_dir"]:
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> int:
    """Run the job named on the command line and show or write its result."""
    parser = argparse.ArgumentParser(prog="reviewlake", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables_dir", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--show", type=int, default=20, help="rows to print (0: none)")
    parser.add_argument("--output", help="write the result to this folder")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(job_names()))
        return 0
    if args.job not in job_names() or not args.tables_dir:
        parser.error("give a job name from --list and a tables folder")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"reviewlake-{args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.tables_dir)
    if args.output:
        writer = result.write.mode("errorifexists").format(args.format)
        if args.format == "csv":
            writer = writer.option("header", "true")
        writer.save(args.output)
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
