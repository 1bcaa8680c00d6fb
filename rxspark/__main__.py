"""Run one packaged job from the command line.

    python -m rxspark stock_by_drug /data/pharmacy --show 20
    python -m rxspark insurer_claim_totals /data/pharmacy --output /data/reports/claims

The job's result is shown, or written as Parquet to a new folder with
`--output`. The session comes from the environment (`spark-submit`, or a
local session when run directly); Spark's web UI stays off unless `--ui` is given.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from rxspark import jobs


def job_names() -> list[str]:
    return sorted(n for n, f in vars(jobs).items()
                  if inspect.isfunction(f) and f.__module__ == jobs.__name__ and not n.startswith("_"))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m rxspark", description="Run a pharmacy data job.")
    parser.add_argument("job", choices=job_names(), metavar="job", help="job name, e.g. stock_by_drug")
    parser.add_argument("data_dir", help="folder with one Parquet dataset per table")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--output", help="write the result as Parquet to this new folder")
    parser.add_argument("--ui", action="store_true", help="serve Spark's web UI while the job runs")
    args = parser.parse_args(argv)
    builder = SparkSession.builder.appName(f"rxspark-{args.job}")
    if not args.ui:
        builder = builder.config("spark.ui.enabled", "false")
    spark = builder.getOrCreate()
    result = getattr(jobs, args.job)(spark, args.data_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
