"""Run one job from the command line.

    python -m lumenfold leaderboards.career_leader_birth_city /data/tables
    python -m lumenfold weather.hottest_period /data/tables --out /data/results/hottest

The job is named as ``<module>.<function>`` of ``lumenfold.jobs``. Without
``--out`` the first rows are printed; with it the result is written as
Parquet to that folder, which must not exist yet.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="lumenfold", description="Run a lumenfold job.")
    parser.add_argument("job", help="<module>.<function> of lumenfold.jobs, e.g. retail.top_spenders")
    parser.add_argument("tables", help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    args = parser.parse_args(argv)

    module_name, _, function_name = args.job.rpartition(".")
    if not module_name:
        parser.error("name the job as <module>.<function>")
    job = getattr(importlib.import_module(f"lumenfold.jobs.{module_name}"), function_name, None)
    if not callable(job) or function_name.startswith("_"):
        parser.error(f"no job {args.job!r}")

    spark = SparkSession.builder.appName(f"lumenfold {args.job}").getOrCreate()
    result = job(spark, args.tables)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
