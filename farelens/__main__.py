"""Run one job from the command line.

    python -m farelens <job> <data root> [--save PATH] [--show N]
    spark-submit --py-files farelens.zip farelens/__main__.py <job> <data root> ...
    python -m farelens --list

``--save`` writes the job's result as parquet (replacing PATH); ``--show``
prints the first N rows. Jobs that export or stream keep their own outputs
under the cluster's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import sys

from farelens.jobs import JOBS
from farelens.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="farelens", description="Run a farelens job over a data root.")
    parser.add_argument("job", nargs="?", choices=sorted(JOBS), metavar="job")
    parser.add_argument("root", nargs="?", help="folder holding <table>.parquet datasets")
    parser.add_argument("--save", help="write the result as parquet to this path")
    parser.add_argument("--show", type=int, default=20, help="rows to print (0 for none)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted(JOBS)))
        return 0
    if not args.root:
        parser.error("a data root is required")
    spark = build_session(f"farelens-{args.job}")
    result = JOBS[args.job](spark, args.root)
    if args.save:
        result.write.mode("overwrite").parquet(args.save)
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
