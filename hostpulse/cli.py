"""Command-line interface: ``python -m hostpulse --help``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from hostpulse import workflow
from hostpulse.config import DEFAULTS, Config, load_config
from hostpulse.errors import NotEnoughDataError, NotFittedError
from hostpulse.operators.readings import SOURCE_SERIES
from hostpulse.plans.catalog import JOBS
from hostpulse.session import build_session
from hostpulse.sources.consumer import BoundedConsumer
from hostpulse.sources.files import FORMATS, read_logs, store_table, summarize_log_files
from hostpulse.sources.topics import open_topic, publish_logs
from hostpulse.streaming.buffers import BufferedDetector
from hostpulse.streaming.ingest import LogIngestor
from hostpulse.streaming.monitor import ALERTS, CONSOLE, MONITOR, Monitor, WindowArchive
from hostpulse.streaming.scoring import ModelAlerter, StreamScorer

CONSUMERS = ("monitor", "closed-windows", "ingest", "scores", "model-alerts", "buffers")

Command = Callable[[SparkSession, argparse.Namespace, Config], None]


def _logs(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return read_logs(spark, args.logs, args.format, args.multiline)


def _run_detect(spark: SparkSession, args: argparse.Namespace, config: Config) -> None:
    """Train and evaluate a detector, replay the logs through it, or both."""
    training, replay = workflow.run(
        workflow.with_row_ids(_logs(spark, args)), args.output, args.mode, config
    )
    if training:
        training.record.show(vertical=True)
    if replay:
        store_table(replay.batches, f"{args.output}/replay").show()


def _run_tune(spark: SparkSession, args: argparse.Namespace, config: Config) -> None:
    """Tune the trained detector's ensemble weights on labelled logs."""
    logs = workflow.with_row_ids(_logs(spark, args))
    workflow.tune(
        logs, workflow.trained_detector(spark, args.output), args.output, config
    )


def _run_calibrate(
    spark: SparkSession, args: argparse.Namespace, config: Config
) -> None:
    """Calibrate the trained detector's fixed threshold, which is required to score a live topic."""
    logs = workflow.with_row_ids(_logs(spark, args))
    workflow.calibrate(
        logs, workflow.trained_detector(spark, args.output), args.output, config
    )


def _run_summarize(
    spark: SparkSession, args: argparse.Namespace, config: Config
) -> None:
    """Write a per-source summary of historical log files."""
    summarize_log_files(
        spark, args.logs, f"{args.output}/summary", args.format, args.multiline
    ).show()


def _run_publish(spark: SparkSession, args: argparse.Namespace, config: Config) -> None:
    """Publish log files to the log topic, ordered by time within each source."""
    topic = open_topic(spark, config.topics, config.topics.logs, args.output)
    publish_logs(
        _logs(spark, args).orderBy(*SOURCE_SERIES.terms),
        topic,
        args.key_column,
        args.output,
    )


def _run_consumer(
    spark: SparkSession, args: argparse.Namespace, config: Config
) -> None:
    """Consume the log topic with one of the streaming jobs, resuming from its last checkpoint."""
    starting_offsets = (
        "earliest" if args.from_start or args.seconds is None else "latest"
    )
    topic = open_topic(
        spark, config.topics, config.topics.logs, args.output, starting_offsets
    )
    if args.max_records is None:
        output_dir = f"{args.output}/{args.consumer}"
        messages = topic.stream()
    else:
        output_dir = f"{args.output}/{args.consumer}-bounded"
        bounded_consumer = BoundedConsumer(spark, f"{output_dir}/input")
        bounded_consumer.poll(topic, args.max_records)
        messages = bounded_consumer.stream()
    match args.consumer:
        case "monitor":
            Monitor(messages, output_dir, config).run(
                [MONITOR, ALERTS, *([CONSOLE] if args.console else [])], args.seconds
            )
        case "closed-windows":
            WindowArchive(messages, output_dir, config).run(args.seconds)
        case "ingest":
            LogIngestor(messages, output_dir).run(args.seconds)
        case "scores":
            StreamScorer(
                messages, output_dir, workflow.trained_detector(spark, args.output)
            ).run(args.seconds)
        case "model-alerts":
            ModelAlerter(
                messages,
                output_dir,
                workflow.trained_detector(spark, args.output),
                config,
            ).run(args.seconds)
        case "buffers":
            job = BufferedDetector(
                messages,
                output_dir,
                workflow.trained_detector(spark, args.output),
                config,
            )
            job.run(args.seconds)
            job.finish()
            job.statistics().per_source.show()


def _run_job(spark: SparkSession, args: argparse.Namespace, config: Config) -> None:
    """Run a built-in job on a directory of tables and write its result."""
    job = JOBS[args.name]
    output_dir = f"{args.output}/{args.name}"
    optional_kwargs = {"output_dir": output_dir, "config": config}
    job_kwargs = {
        name: value
        for name, value in optional_kwargs.items()
        if name in inspect.signature(job).parameters
    }
    store_table(job(spark, args.data, **job_kwargs), f"{output_dir}/result").show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="hostpulse",
        description="Monitor metric logs and detect anomalies in them.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Command, reads_logs: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        subparser.add_argument(
            "--output", required=True, help="folder for results, models and progress"
        )
        subparser.add_argument("--config", help="YAML file with settings")
        if reads_logs:
            subparser.add_argument(
                "--logs", required=True, help="log file, or folder of log files"
            )
            subparser.add_argument(
                "--format", default="parquet", type=str.lower, choices=FORMATS
            )
            subparser.add_argument(
                "--multiline",
                action="store_true",
                help="allow line breaks in CSV fields; slower",
            )
        return subparser

    add_command("detect", _run_detect).add_argument(
        "--mode", choices=workflow.MODES, default="both"
    )
    add_command("tune", _run_tune)
    add_command("calibrate", _run_calibrate)
    add_command("summarize", _run_summarize)
    add_command("publish", _run_publish).add_argument(
        "--key-column", help="column that keys the messages; none by default"
    )

    follow_parser = add_command("follow", _run_consumer, reads_logs=False)
    follow_parser.add_argument("consumer", choices=CONSUMERS)
    follow_parser.add_argument(
        "--seconds",
        type=float,
        help="stay live this long, or 'inf'; by default, end with the backlog",
    )
    follow_parser.add_argument(
        "--max-records",
        type=int,
        help="take only this many further messages, from the earliest on",
    )
    follow_parser.add_argument(
        "--from-start",
        action="store_true",
        help="let a new live consumer read Kafka's backlog too",
    )
    follow_parser.add_argument(
        "--console",
        action="store_true",
        help="also print the monitor's changed windows",
    )

    job_parser = add_command("job", _run_job, reads_logs=False)
    job_parser.add_argument(
        "name", choices=JOBS, metavar="NAME", help=f"one of: {', '.join(JOBS)}"
    )
    job_parser.add_argument(
        "--data", required=True, help="folder that holds the tables"
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command, building a Spark session if ``spark`` is not provided."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("hostpulse").setLevel(logging.INFO)
    try:
        config = load_config(args.config) if args.config else DEFAULTS
    except (OSError, ValueError) as exc:
        parser.error(str(exc))
    try:
        args.command(spark or build_session(), args, config)
    except (NotFittedError, NotEnoughDataError) as exc:
        parser.exit(1, f"hostpulse: {exc}\n")
