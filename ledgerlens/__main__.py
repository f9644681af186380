"""Command-line runner: ``python -m ledgerlens JOB DATA_DIR OUT_DIR`` (or through spark-submit).

Runs one job over the landing tables in DATA_DIR and writes its result to OUT_DIR as Parquet
(``--format csv`` for headed CSV), replacing earlier output. ``--list`` prints the available jobs.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from ledgerlens.plans import marts, operations, quality, retention, sales, sources
from ledgerlens.session import build_session
from ledgerlens.sources.csv import write_csv

MODULES = (sources, sales, retention, operations, quality, marts)


def available_jobs() -> dict:
    """Every job function of the plan modules, by name: public, taking ``(spark, data_dir)`` and
    nothing else that lacks a default."""
    jobs = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters.values())
            rest_optional = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if (fn.__module__ == module.__name__ and not name.startswith("_") and rest_optional
                    and [p.name for p in params[:2]] == ["spark", "data_dir"]):
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ledgerlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet landing tables")
    parser.add_argument("out_dir", nargs="?", help="where to write the result")
    parser.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    parser.add_argument("--master", default=None, help="Spark master; leave unset under spark-submit")
    parser.add_argument("--list", action="store_true", help="list the available jobs and exit")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list:
        for name in sorted(jobs):
            doc = (inspect.getdoc(jobs[name]) or "").splitlines()
            print(f"{name:34s} {doc[0] if doc else ''}")
        return 0
    if not (args.job and args.data_dir and args.out_dir):
        parser.error("JOB, DATA_DIR and OUT_DIR are required")
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see --list")
    spark = build_session(app_name=f"ledgerlens-{args.job}", master=args.master)
    result = jobs[args.job](spark, args.data_dir)
    if args.format == "csv":
        write_csv(result, args.out_dir)
    else:
        result.write.mode("overwrite").parquet(args.out_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
