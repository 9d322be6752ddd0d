"""Run one job over a data folder and write its result as Parquet.

    python -m clipstream plans.video_stats:sum_views_by_category /data/warehouse /out/sum_views

The job is named as ``module:function`` under ``clipstream``; the function
takes ``(spark, data_folder)``.  With ``--show`` the first rows are printed
instead of writing.  The session comes from ``SparkSession.builder``, so
``spark-submit`` settings apply; the session time zone is set to UTC and the
web UI is off.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="clipstream", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="module:function under clipstream, e.g. plans.trailing:trailing_sum")
    parser.add_argument("data", help="folder holding the input tables (<name>.parquet)")
    parser.add_argument("out", nargs="?", help="output folder for the result")
    parser.add_argument("--show", type=int, default=0, help="print this many rows instead of writing")
    args = parser.parse_args(argv)
    module_name, _, func_name = args.job.partition(":")
    job = getattr(importlib.import_module(f"clipstream.{module_name}"), func_name)
    spark = (
        SparkSession.builder.appName(f"clipstream {args.job}")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    result = job(spark, args.data)
    if args.show or not args.out:
        result.show(args.show or 20, truncate=False)
    else:
        result.write.mode("overwrite").parquet(args.out)


if __name__ == "__main__":
    main()
