"""Run one catalog job from the command line.

    python -m skuflow JOB DATA_DIR [--out PATH] [--format parquet|csv] [--show N]

JOB is any job of :mod:`skuflow.jobs` (``python -m skuflow --list`` names
them). The result is written to ``--out`` (Parquet by default) or, without
it, its first rows are printed. Under spark-submit the cluster's settings
apply; locally the recommended settings of :mod:`skuflow.session` are used.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from skuflow import jobs
from skuflow.session import build_session


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m skuflow", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("data_dir", nargs="?", help="folder with <table>.parquet snapshots")
    parser.add_argument("--out", help="write the result here")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return 0
    if args.job not in job_names() or not args.data_dir:
        parser.error(f"unknown job or missing data folder: {args.job}")
    spark = build_session(app_name=f"skuflow {args.job}")
    result = getattr(jobs, args.job)(spark, args.data_dir)
    if args.out:
        writer = result.write.mode("errorifexists")
        if args.format == "csv":
            writer.option("header", "true").option("escape", '"').csv(args.out)
        else:
            writer.parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
