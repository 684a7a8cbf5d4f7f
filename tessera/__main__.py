"""Run one job from the command line and save its result.

    python -m tessera <job> <source_dir> <output_dir> [--format parquet|csv|json] [--target <table_dir>]
    python -m tessera --list

The session comes from ``SparkSession.builder`` (so ``spark-submit`` settings apply);
outside a cluster it runs locally.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tessera.plans import analysis, closure, deliveries, features, indicators, jobs, portfolio, profiling, projects, suggestions

_MODULES = (projects, indicators, features, analysis, portfolio, profiling, jobs, deliveries, closure, suggestions)


def available_jobs() -> dict:
    """Public functions of the plan modules that take (spark, source_dir)."""
    out = {}
    for mod in _MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != mod.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "source_dir"]:
                out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tessera", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("source_dir", nargs="?")
    parser.add_argument("output_dir", nargs="?")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--target", help="table that a load adds to or updates; each run of a schedule names the same one")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    catalog = available_jobs()
    if args.list or not args.job:
        for name in sorted(catalog):
            doc = (inspect.getdoc(catalog[name]) or "").split("\n")[0]
            print(f"{name:32s} {doc}")
        return 0
    if args.job not in catalog or not args.source_dir or not args.output_dir:
        parser.error("give a known job, a source folder and an output folder")
    options = {"target_dir": args.target} if args.target else {}
    if options and "target_dir" not in inspect.signature(catalog[args.job]).parameters:
        parser.error(f"{args.job} has no target table")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"tessera-{args.job}").getOrCreate()
    df = catalog[args.job](spark, args.source_dir, **options)
    writer = df.write.mode("errorifexists")
    if args.format == "csv":
        writer.option("header", True).csv(args.output_dir)
    elif args.format == "json":
        writer.option("ignoreNullFields", False).json(args.output_dir)
    else:
        writer.parquet(args.output_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
