"""Run one job from the command line.

    python -m funnelspark <job> <data_dir> [--out PATH] [--show N]

``<job>`` is a function of :mod:`funnelspark.jobs`, such as ``ab_test``.
With ``--out`` the result is written as Parquet to PATH (which must not
exist); otherwise the first rows are printed.
"""

from __future__ import annotations

import argparse
import sys

from funnelspark import jobs
from funnelspark.session import local_session


def _job_names() -> list[str]:
    return sorted(n for n, f in vars(jobs).items()
                  if callable(f) and not n.startswith("_") and getattr(f, "__module__", "") == jobs.__name__)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m funnelspark", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=_job_names())
    parser.add_argument("data_dir", help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", help="write the result as Parquet to this new path")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--local", action="store_true", help="start a local session instead of the launcher's")
    args = parser.parse_args(argv)
    if args.local:
        spark = local_session()
    else:
        from pyspark.sql import SparkSession
        spark = SparkSession.builder.appName(f"funnelspark-{args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
