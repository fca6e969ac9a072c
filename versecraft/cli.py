"""Run one job over a data folder and write its result.

    spark-submit --py-files versecraft.zip versecraft/cli.py \\
        scoring.predict_genres s3://bucket/lyrics/ s3://bucket/answers/ --format parquet

The job is named ``<module>.<function>`` within :mod:`versecraft.plans` or
:mod:`versecraft.streaming`.  The session must name a shared folder in
``spark.checkpoint.dir`` for jobs that write intermediate tables or checkpoints.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def resolve(name: str):
    module, function = name.rsplit(".", 1)
    for package in ("versecraft.plans", "versecraft.streaming"):
        try:
            return getattr(importlib.import_module(f"{package}.{module}"), function)
        except (ModuleNotFoundError, AttributeError):
            continue
    raise SystemExit(f"no job named {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Run a versecraft job and write its result.")
    parser.add_argument("job", help="<module>.<function>, e.g. scoring.predict_genres")
    parser.add_argument("data_dir", help="folder holding <table>.parquet for each input table")
    parser.add_argument("output", help="where to write the job's result")
    parser.add_argument("--format", default="parquet", help="output format (parquet, json, csv, ...)")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"versecraft {args.job}").getOrCreate()
    result = resolve(args.job)(spark, args.data_dir)
    result.write.mode("overwrite").format(args.format).save(args.output)


if __name__ == "__main__":
    main()
