"""Run one job over a folder of tables.

    python -m homeledger --list
    python -m homeledger JOB FOLDER [--show N] [--write PATH]

``--write`` saves the result as Parquet at a new path; otherwise the first
rows are shown.  Spark settings come from the usual places (spark-submit,
``spark-defaults.conf``); on a cluster set ``spark.checkpoint.dir`` to shared
storage for the jobs that write tables.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
import sys

import homeledger.jobs


def available_jobs() -> dict:
    """Every public job function taking ``(spark, folder)``, by name."""
    found = {}
    for info in pkgutil.iter_modules(homeledger.jobs.__path__):
        module = importlib.import_module(f"homeledger.jobs.{info.name}")
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            if list(inspect.signature(fn).parameters) == ["spark", "folder"]:
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="homeledger", description="Run a homeledger job over a folder of tables.")
    parser.add_argument("job", nargs="?", help="job name; see --list")
    parser.add_argument("folder", nargs="?", help="folder holding the Parquet tables")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--write", help="save the result as Parquet at this new path")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list:
        for name, fn in jobs.items():
            summary = (fn.__doc__ or "").strip().splitlines()[0] if fn.__doc__ else ""
            print(f"{name:28s} {summary}")
        return 0
    if args.job not in jobs or not args.folder:
        parser.error("give a job name from --list and a folder of tables")

    from pyspark.sql import SparkSession

    spark = (
        SparkSession.builder.appName(f"homeledger-{args.job}")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    result = jobs[args.job](spark, args.folder)
    if args.write:
        result.write.mode("errorifexists").parquet(args.write)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
