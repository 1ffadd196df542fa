"""Run one job over a folder of tables and write its result, or refresh a landing zone.

    python -m tsrefinery series_best_year --tables /data/tables --out /data/answers/best_year
    python -m tsrefinery refresh --landing /data/landing --warehouse /data/warehouse

Any ``tsrefinery.jobs`` function taking ``(spark, folder)`` can be named.  The result is
written with Spark (Parquet by default), never gathered on the driver; ``--show N``
prints the first rows instead of writing.  ``refresh`` rebuilds the raw, cleaned and
star tables from the landed files and prints one line per table written.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from tsrefinery import jobs


def available_jobs() -> dict[str, object]:
    """Public job functions of :mod:`tsrefinery.jobs` whose first two parameters are (spark, root)."""
    out = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "root"]:
            out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    known = available_jobs()
    parser = argparse.ArgumentParser(prog="python -m tsrefinery", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(known) + ["refresh"], metavar="JOB",
                        help="job name, e.g. series_best_year, or refresh")
    parser.add_argument("--tables", help="folder holding <table>.parquet inputs")
    parser.add_argument("--landing", help="landing zone folder (refresh)")
    parser.add_argument("--warehouse", help="folder for the refreshed tables (refresh)")
    parser.add_argument("--out", help="where to write the result")
    parser.add_argument("--format", default="parquet", help="output format (parquet, csv, json, ...)")
    parser.add_argument("--show", type=int, default=0, help="print this many rows instead of writing")
    args = parser.parse_args(argv)
    if args.job == "refresh":
        if not (args.landing and args.warehouse):
            parser.error("refresh needs --landing and --warehouse")
        from tsrefinery.plans.refresh import Layout, full_refresh

        spark = SparkSession.builder.appName("tsrefinery refresh").getOrCreate()
        full_refresh(spark, Layout(landing=args.landing, warehouse=args.warehouse)).show(50, truncate=False)
        return 0
    if not args.tables:
        parser.error("give --tables")
    if not args.out and not args.show:
        parser.error("give --out or --show")
    spark = SparkSession.builder.appName(f"tsrefinery {args.job}").getOrCreate()
    result = known[args.job](spark, args.tables)
    if args.show:
        result.show(args.show, truncate=False)
    else:
        result.write.mode("overwrite").format(args.format).save(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
