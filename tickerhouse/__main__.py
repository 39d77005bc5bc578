"""Command line: ``python -m tickerhouse run <job> --input <folder> [--output <path>]``.

``list`` prints the job names. ``run`` executes one job over the raw input tables in
``--input`` and shows the result, or writes it as Parquet or CSV to ``--output``.
"""

from __future__ import annotations

import argparse
import sys

from tickerhouse.plans.catalog import JOBS
from tickerhouse.session import build_session
from tickerhouse.sources.files import sink_csv, sink_table


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tickerhouse")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="print the job names")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("--input", required=True, help="folder holding <table>.parquet inputs")
    run.add_argument("--output", help="write the result here instead of showing it")
    run.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    run.add_argument("--master", help="Spark master, e.g. local[8]; default from spark-submit")
    run.add_argument("--work-dir", help="shared folder for the job's tables (tickerhouse.output.dir)")
    args = parser.parse_args(argv)
    if args.command == "list":
        print("\n".join(sorted(JOBS)))
        return 0
    extra = {"tickerhouse.output.dir": args.work_dir} if args.work_dir else None
    spark = build_session(args.master, extra=extra)
    result = JOBS[args.job](spark, args.input)
    if args.output is None:
        result.show(50, truncate=False)
    elif args.format == "csv":
        sink_csv(result, args.output)
    else:
        sink_table(result, args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
