"""Command-line runner for the named queries.

    python -m tallyho list
    python -m tallyho run monthly_sales --root /data/warehouse --out /out/monthly_sales
    python -m tallyho run rfm_segments --root /data/warehouse --out /out/rfm --format csv

``run`` writes the query result to ``--out`` (replacing it) and prints the
number of rows written.  Without ``--out`` it prints up to 20 rows instead.
``--explain`` prints the formatted physical plan instead of running the
query (queries that publish extracts or fit models still run those steps).
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys

from pyspark.sql import DataFrame

PLAN_MODULES = ("customer_reports", "regional_sales", "dashboard_feeds", "retail_rfm",
                "cohort_profile", "risk_model", "live_feeds", "relational",
                "warehouse_quality")


def catalogue() -> dict:
    """Every public ``(spark, root)`` query function of the plan modules, by name."""
    found = {}
    for name in PLAN_MODULES:
        module = importlib.import_module(f"tallyho.plans.{name}")
        for attr, fn in vars(module).items():
            if attr.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            sig = inspect.signature(fn)
            returns = sig.return_annotation
            if list(sig.parameters)[:2] == ["spark", "root"] and returns in ("DataFrame", DataFrame):
                found[attr] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tallyho")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the available queries")
    run = sub.add_parser("run", help="run one query")
    run.add_argument("query")
    run.add_argument("--root", required=True, help="folder holding <table>.parquet")
    run.add_argument("--out", help="where to write the result (replaced)")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    run.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    run.add_argument("--explain", action="store_true", help="print the physical plan only")
    args = parser.parse_args(argv)

    queries = catalogue()
    if args.command == "list":
        for name, fn in queries.items():
            summary = (inspect.getdoc(fn) or "").split("\n")[0]
            print(f"{name:36s} {summary}")
        return 0

    if args.query not in queries:
        print(f"unknown query {args.query!r}; see 'python -m tallyho list'", file=sys.stderr)
        return 2
    from tallyho.session import build_session
    from tallyho.sources.sinks import read_extract, write_extract

    spark = build_session(args.master)
    df = queries[args.query](spark, args.root)
    if args.explain:
        df.explain("formatted")
        return 0
    if args.out:
        write_extract(df, args.out, fmt=args.format)
        print(read_extract(spark, args.out, fmt=args.format).count())
    else:
        df.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
