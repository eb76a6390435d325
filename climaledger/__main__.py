"""Run one job of the library from the command line.

    python -m climaledger list
    python -m climaledger run <job> <data_dir> [--out <folder>] [--show N] [--master local[8]]

``run`` computes the job over the tables in ``data_dir``; with ``--out`` the
result is published as Parquet under ``<folder>/<job>`` (a new run folder
plus a commit marker, see ``climaledger.sinks.published``), otherwise the
first rows are printed.
"""

from __future__ import annotations

import argparse

from climaledger.plans.catalog import JOBS
from climaledger.session import build_session
from climaledger.sinks.published import write_dataset


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="climaledger")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("data_dir")
    run.add_argument("--out")
    run.add_argument("--show", type=int, default=20)
    run.add_argument("--master")
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, fn in sorted(JOBS.items()):
            print(f"{name:32s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return
    spark = build_session(args.master)
    df = JOBS[args.job](spark, args.data_dir)
    if args.out:
        print(write_dataset(df, args.out, args.job, "parquet"))
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
