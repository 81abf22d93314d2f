"""Run one job from the command line and write its result as Parquet.

    python -m fundlake <job> <landed folder> <output folder> [--master local[8]]

<job> is any function name in fundlake.jobs (for example annual_fundamentals,
daily_quote_refresh, net_income_stream).
"""

from __future__ import annotations

import argparse

from fundlake import jobs
from fundlake.session import build_session


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="fundlake")
    parser.add_argument("job")
    parser.add_argument("folder")
    parser.add_argument("output")
    parser.add_argument("--master", default=None, help="Spark master when running outside a cluster launcher")
    args = parser.parse_args(argv)
    job = getattr(jobs, args.job, None)
    if job is None or args.job.startswith("_"):
        parser.error(f"unknown job {args.job}")
    spark = build_session(args.master)
    job(spark, args.folder).write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()
