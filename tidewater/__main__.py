"""Run one job and write its result: ``python -m tidewater JOB FOLDER OUTPUT``.

``JOB`` is a job's dotted name below the package, for example
``plans.marts.mart_deals``; ``FOLDER`` holds the input tables as
``<name>.parquet``; the result is written as Parquet to ``OUTPUT``. The
session comes from the environment (``spark-submit`` settings or a local
default).
"""

from __future__ import annotations

import argparse
from importlib import import_module

from pyspark.sql import SparkSession


def run(argv: list[str] | None = None, spark: SparkSession | None = None) -> str:
    parser = argparse.ArgumentParser(prog="python -m tidewater", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="dotted job name below the package, e.g. plans.marts.mart_deals")
    parser.add_argument("folder", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("output", help="where to write the result as Parquet")
    parser.add_argument("--mode", default="errorifexists", help="write mode (default: errorifexists)")
    args = parser.parse_args(argv)
    module, name = args.job.rsplit(".", 1)
    job = getattr(import_module(f"tidewater.{module}"), name)
    session = spark or SparkSession.builder.appName(f"tidewater {args.job}").getOrCreate()
    job(session, args.folder).write.mode(args.mode).parquet(args.output)
    return args.output


if __name__ == "__main__":
    run()
