"""Command line: run one named job over a folder of input tables.

    python -m arenalytics list
    python -m arenalytics run established_attendance --tables /data/tables --out /data/out/attendance
    python -m arenalytics show rank_venues --tables /data/tables -n 20
"""

from __future__ import annotations

import argparse
import sys

from .plans.jobs import JOBS


def _session(master: str | None):
    from pyspark.sql import SparkSession

    builder = SparkSession.builder.appName("arenalytics").config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="arenalytics")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the job names")
    for name in ("run", "show"):
        p = sub.add_parser(name)
        p.add_argument("job", choices=sorted(JOBS))
        p.add_argument("--tables", required=True, help="folder holding <table>.parquet inputs")
        p.add_argument("--master", default=None)
        if name == "run":
            p.add_argument("--out", required=True, help="Parquet folder for the result (replaced)")
        else:
            p.add_argument("-n", type=int, default=20)
    args = parser.parse_args(argv)
    if args.command == "list":
        for name in sorted(JOBS):
            summary = (JOBS[name].__doc__ or "").strip().splitlines()[0]
            print(f"{name:32s} {summary}")
        return 0
    spark = _session(args.master)
    df = JOBS[args.job](spark, args.tables)
    if args.command == "run":
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.n, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
