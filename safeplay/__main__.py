"""Run one job from the command line and write its result as Parquet.

    python -m safeplay JOB FEED_FOLDER OUTPUT_FOLDER [--master local[8]]

JOB is a function name in ``safeplay.jobs`` (e.g. region_profile).
"""

import argparse

from safeplay import jobs
from safeplay.session import build_session


def main(argv=None):
    parser = argparse.ArgumentParser(prog="python -m safeplay")
    parser.add_argument("job")
    parser.add_argument("feeds")
    parser.add_argument("output")
    parser.add_argument("--master", help="by default as spark-submit sets it, else all local cores")
    args = parser.parse_args(argv)
    job = getattr(jobs, args.job, None)
    if not callable(job):
        parser.error(f"unknown job {args.job}")
    spark = build_session(master=args.master, shuffle_partitions=None)
    job(spark, args.feeds).write.mode("overwrite").parquet(args.output)
    spark.stop()


if __name__ == "__main__":
    main()
