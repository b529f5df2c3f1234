"""Command line: list the analyses, or run one over a data folder.

    python -m gambit list
    python -m gambit run NAME DATA_DIR [--show N] [--out PATH] [--format parquet|csv]
"""

from __future__ import annotations

import argparse
import inspect
import sys

from gambit.catalog import analyses


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m gambit")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the analyses")
    run = sub.add_parser("run", help="run one analysis")
    run.add_argument("name")
    run.add_argument("data_dir", help="folder holding <table>.parquet files")
    run.add_argument("--show", type=int, default=20, help="rows to print (0 for none)")
    run.add_argument("--out", help="write the result here instead of printing it")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    args = parser.parse_args(argv)

    catalog = analyses()
    if args.command == "list":
        for name, fn in sorted(catalog.items()):
            doc = (inspect.getdoc(fn) or "").split("\n")[0]
            print(f"{name:32s} {doc}")
        return 0
    if args.name not in catalog:
        print(f"unknown analysis {args.name!r}; see `python -m gambit list`", file=sys.stderr)
        return 2

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"gambit {args.name}").getOrCreate()
    result = catalog[args.name](spark, args.data_dir)
    if args.out:
        writer = result.write.mode("overwrite")
        if args.format == "csv":
            writer.option("header", True).csv(args.out)
        else:
            writer.parquet(args.out)
    elif args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
