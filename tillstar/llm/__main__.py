"""Command-line entry point for corpus jobs: ``python -m tillstar.llm <job> <data folder> <new output folder>``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tillstar.llm import jobs
from tillstar.session import build_session
from tillstar.sources.scratch import scratch_scope


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m tillstar.llm", description="Prepare a text corpus on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in inspect.getmembers(jobs, inspect.isfunction):
        if inspect.getfullargspec(job).args == ["spark", "data_dir"]:
            subparser = subparsers.add_parser(
                name, help=inspect.getdoc(job), description=inspect.getdoc(job)
            )
            subparser.add_argument("data_dir")
            subparser.add_argument(
                "output_dir", help="a new folder for the result, as Parquet"
            )
            subparser.set_defaults(job=job)
            for option, default in (job.__kwdefaults__ or {}).items():
                option_type = str if default is None else type(default)
                subparser.add_argument(
                    f"--{option.replace('_', '-')}", type=option_type, default=default
                )

    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    output_dir = options.pop("output_dir")
    spark = SparkSession.getActiveSession() or build_session()
    with scratch_scope(spark):
        job(spark, **options).write.parquet(output_dir)


if __name__ == "__main__":
    main()
