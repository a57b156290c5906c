"""Command-line interface for the corpus jobs: ``python -m hostpulse.llm --help``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from hostpulse.llm.jobs import JOBS
from hostpulse.session import build_session
from hostpulse.sources.files import store_table


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one job and write its result, building a Spark session if ``spark`` is not provided."""
    parser = argparse.ArgumentParser(
        prog="python -m hostpulse.llm",
        description="Prepare a text corpus for training.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__.splitlines()[0], description=job.__doc__
        )
        subparser.add_argument(
            "--data", required=True, help="folder that holds the tables"
        )
        subparser.add_argument("--output", required=True, help="folder for the result")
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    store_table(args.job(spark or build_session(), args.data), args.output).show()


if __name__ == "__main__":
    main()
