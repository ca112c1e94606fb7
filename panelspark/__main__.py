"""Run one job from the command line.

    python -m panelspark plans.quotes.label_distribution /data/market
    python -m panelspark plans.models.forest_train_evaluate /data/market --output /data/out/forest_report

The job is named by its module path under `panelspark`; it is called with
(spark, base_dir) and its result is shown, or written as Parquet with --output.
Session settings (master, spark.checkpoint.dir, ...) come from spark-submit or
the environment as usual.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

from panelspark.session import configure


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m panelspark", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="module path of the job, e.g. plans.quotes.label_distribution")
    parser.add_argument("base_dir", help="folder holding the tables as <name>.parquet")
    parser.add_argument("--output", help="write the result here as Parquet instead of showing it")
    parser.add_argument("--rows", type=int, default=20, help="rows to show")
    args = parser.parse_args(argv)
    module_name, _, func_name = args.job.rpartition(".")
    if not module_name.startswith("plans") and not module_name.startswith("streaming"):
        parser.error("jobs live in panelspark.plans.* or panelspark.streaming.*")
    job = getattr(importlib.import_module(f"panelspark.{module_name}"), func_name)
    # batch jobs need no web UI; it stays off
    spark = configure(
        SparkSession.builder.appName(f"panelspark {args.job}").config("spark.ui.enabled", "false").getOrCreate()
    )
    result = job(spark, args.base_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
