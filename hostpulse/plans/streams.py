"""Streaming jobs that use stored tables as their source.

A table is either consumed as a single backlog or replayed in segments, with a full stop and restart between them.
To consume a live topic, pass its stream to the classes in :mod:`hostpulse.streaming` instead.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import suppress
from dataclasses import replace
from functools import partial

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from hostpulse import workflow
from hostpulse.config import DEFAULTS, Config
from hostpulse.models.detector import Detector, fit_detector
from hostpulse.models.store import DetectorStore
from hostpulse.operators.joins import null_safe_join
from hostpulse.operators.readings import filter_usable_readings
from hostpulse.operators.summaries import (
    SOURCE_METRICS,
    WINDOW_KEY,
    aggregate_windows,
    round_summary,
    source_summary,
)
from hostpulse.plans.inputs import (
    read_archive,
    empty_if_nothing_to_fit,
    with_recurrent_autoencoder,
)
from hostpulse.schemas import MESSAGE_ID
from hostpulse.session import run_concurrently, repartition_small_scan
from hostpulse.sources.tables import read_table, stream_table
from hostpulse.sources.topics import open_topic, publish_logs
from hostpulse.storage import job_folder
from hostpulse.streaming import verdicts
from hostpulse.streaming.buffers import BufferedDetector
from hostpulse.streaming.ingest import LogIngestor
from hostpulse.streaming.load_test import run_load_test
from hostpulse.streaming.monitor import ALERTS, MONITOR, Monitor, WindowArchive
from hostpulse.streaming.replay import TableReplayer
from hostpulse.streaming.runner import StreamOutput
from hostpulse.streaming.scoring import ModelAlerter, SequenceBuilder, StreamScorer
from hostpulse.streaming.sinks import LiveTable


def _create_topic_replay(
    spark: SparkSession, data_dir: str, folder: str, segments: int
) -> TableReplayer:
    return TableReplayer.by_time(
        read_table(spark, data_dir, "log_messages"),
        "broker_timestamp",
        segments,
        f"{folder}/replay",
    )


def _load_detector_and_replay(
    spark: SparkSession, data_dir: str, folder: str, segments: int
) -> tuple[Detector, TableReplayer]:
    return run_concurrently(
        spark,
        DetectorStore(spark, data_dir).load,
        lambda: _create_topic_replay(spark, data_dir, folder, segments),
    )


def _backlog(spark: SparkSession, data_dir: str) -> int:
    return read_table(spark, data_dir, "log_messages").count()


def _create_backlog_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None, config: Config
) -> Monitor:
    messages = stream_table(spark, data_dir, "log_messages")
    return Monitor(
        messages, job_folder(spark, output_dir), config, _backlog(spark, data_dir)
    )


def stream_monitor_and_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: Config = DEFAULTS,
) -> DataFrame:
    """Run the monitor and alert queries on the topic and return the final window summaries with their alert counts."""
    monitor = _create_backlog_monitor(spark, data_dir, output_dir, config)
    monitor.run()
    window_seconds = config.monitor.window_seconds
    slide_seconds = config.monitor.slide_seconds
    alert_counts = aggregate_windows(
        monitor.alerts(), window_seconds, slide_seconds, alert_count="count(*)"
    ).drop("window_end")
    return null_safe_join(
        round_summary(monitor.windows()), alert_counts, WINDOW_KEY, "left"
    ).fillna({"alert_count": 0})


def stream_progress_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: Config = DEFAULTS,
) -> DataFrame:
    """Run the monitor and alert queries and report input rows, output rows and failure status for each."""
    monitor = _create_backlog_monitor(spark, data_dir, output_dir, config)
    # Query failures are logged and recorded with the progress metrics; this job reports them instead of raising.
    with suppress(StreamingQueryException):
        monitor.run()
    return monitor.health()


def stream_alerts_to_topic(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: Config = DEFAULTS,
) -> DataFrame:
    """Publish rule-based alerts across a restart and return the alert topic, which contains each alert exactly once."""
    folder = job_folder(spark, output_dir)
    replay = _create_topic_replay(spark, data_dir, folder, segments=2)
    monitor = Monitor(replay.stream(), folder, config)
    replay.through(partial(monitor.run, [ALERTS]))
    return monitor.alerts().drop("processing_time")


def stream_restart_late_data(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: Config = DEFAULTS,
) -> DataFrame:
    """Restart the monitor halfway through the topic, resuming open windows and dropping late data for closed ones."""
    folder = job_folder(spark, output_dir)
    replay = _create_topic_replay(spark, data_dir, folder, segments=2)
    monitor = Monitor(replay.stream(), folder, config, _backlog(spark, data_dir))
    replay.through(partial(monitor.run, [MONITOR]))
    metric_columns = (
        "record_count",
        "max_cpu_usage",
        "avg_response_time",
        "anomaly_count",
    )
    return monitor.windows().selectExpr(
        "window_start", "window_end", "source", *metric_columns
    )


def stream_closed_windows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: Config = DEFAULTS,
) -> DataFrame:
    """Append each source's one-minute summaries to a table as their windows close, and return that table."""
    messages = stream_table(spark, data_dir, "log_messages")
    job = WindowArchive(
        messages, job_folder(spark, output_dir), config, _backlog(spark, data_dir)
    )
    job.run()
    return job.read()


def publish_then_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: Config = DEFAULTS,
) -> DataFrame:
    """Publish and monitor the archive, then reconcile the produced, windowed and alert counts per source."""
    folder = job_folder(spark, output_dir)
    logs = read_archive(spark, data_dir)
    topic = open_topic(
        spark, config.topics, config.topics.logs, folder, starting_offsets="earliest"
    )
    publish_result = publish_logs(repartition_small_scan(logs), topic, folder=folder)
    # The job can only be resumed if the caller supplied an output directory.
    monitor = Monitor(
        topic.stream(),
        folder,
        config,
        publish_result.produced,
        single_run=not output_dir,
    )
    monitor.run()
    return monitor.reconcile(logs)


def stream_latency_and_throughput(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: Config = DEFAULTS,
    run_seconds: float = 12,
) -> DataFrame:
    """Replay the topic into the live monitor for ``run_seconds`` and compare latency and throughput with targets."""
    folder = job_folder(spark, output_dir)
    unthrottled_config = replace(
        config, monitor=replace(config.monitor, trigger_seconds=0)
    )
    messages = read_table(spark, data_dir, "log_messages")
    return run_load_test(
        messages,
        lambda stream: Monitor(stream, folder, unthrottled_config).outputs(),
        folder,
        run_seconds,
    )


def stream_model_alert_latency(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: Config = DEFAULTS,
    run_seconds: float = 20,
) -> DataFrame:
    """Load-test the saved detector for ``run_seconds`` and measure the latency from message to model alert."""
    folder = job_folder(spark, output_dir)
    detector = DetectorStore(spark, data_dir).load()

    def build_outputs(stream: DataFrame) -> dict[str, StreamOutput]:
        return {"model_alerts": ModelAlerter(stream, folder, detector, config).output()}

    return run_load_test(
        read_table(spark, data_dir, "log_messages"), build_outputs, folder, run_seconds
    )


def stream_ingest_log_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the topic into a deduplicated, date-partitioned table and return that table."""
    folder = job_folder(spark, output_dir)
    replay = _create_topic_replay(spark, data_dir, folder, segments=3)
    job = LogIngestor(replay.stream(), folder)
    replay.through(job.run)
    leading_columns = (*MESSAGE_ID, "broker_timestamp", "log_date")
    return job.table().selectExpr(
        *leading_columns, f"* EXCEPT ({', '.join(leading_columns)})"
    )


def stream_sequences_across_batches(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: Config = DEFAULTS,
) -> DataFrame:
    """Build feature sequences from consecutive messages across micro-batch boundaries and restarts."""
    folder = job_folder(spark, output_dir)
    replay = _create_topic_replay(spark, data_dir, folder, segments=3)
    job = SequenceBuilder(replay.stream(), folder, config.model.window_length)
    replay.through(job.run)
    return job.sequences.read()


def stream_score_fixed_threshold(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score the topic with the saved detector and its saved threshold, and return the written scores."""
    folder = job_folder(spark, output_dir)
    detector, replay = _load_detector_and_replay(spark, data_dir, folder, segments=3)
    job = StreamScorer(replay.stream(), folder, detector)
    replay.through(job.run)
    score_exprs = (
        "sequence_raw AS sequence_error",
        "isolation_raw AS isolation_score",
        "ensemble_score AS calibrated_score",
    )
    return job.scores.read().selectExpr(
        *MESSAGE_ID, "source", "log_timestamp", *score_exprs, "prediction"
    )


def stream_model_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: Config = DEFAULTS,
) -> DataFrame:
    """Publish and return rule-based alerts, plus the saved detector's alerts for anomalies the rules miss."""
    folder = job_folder(spark, output_dir)
    detector, replay = _load_detector_and_replay(spark, data_dir, folder, segments=2)
    job = ModelAlerter(replay.stream(), folder, detector, config)
    replay.through(job.run)
    return job.alerts()


def _run_buffered_detection(
    spark: SparkSession, data_dir: str, output_dir: str | None, config: Config
) -> BufferedDetector:
    folder = job_folder(spark, output_dir)
    detector, replay = _load_detector_and_replay(spark, data_dir, folder, segments=2)
    job = BufferedDetector(replay.stream(), folder, detector, config)
    replay.through(job.run)
    job.finish()
    return job


def stream_buffered_detection(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: Config = DEFAULTS,
) -> DataFrame:
    """Score each source's messages in buffers of 50 with the saved detector and return the anomaly events."""
    return _run_buffered_detection(spark, data_dir, output_dir, config).events.read()


def stream_processing_stats(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: Config = DEFAULTS,
) -> DataFrame:
    """Run buffered detection and return the final counts of processed messages, anomalies and errors per source."""
    return (
        _run_buffered_detection(spark, data_dir, output_dir, config)
        .statistics()
        .per_source
    )


@empty_if_nothing_to_fit(
    "topic_partition int, topic_offset bigint, source string, is_anomaly int, "
    "ensemble_score double, threshold double, prediction int"
)
def train_then_stream_detection(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: Config = DEFAULTS,
) -> DataFrame:
    """Train and calibrate a detector on the full archive, save it, and score the topic with the saved copy."""
    folder = job_folder(spark, output_dir)
    logs = read_archive(spark, data_dir)

    def train() -> None:
        workflow.calibrate(
            logs, fit_detector(filter_usable_readings(logs), config), folder, config
        )

    _, replay = run_concurrently(
        spark, train, lambda: _create_topic_replay(spark, data_dir, folder, segments=2)
    )
    job = StreamScorer(
        replay.stream(), folder, workflow.trained_detector(spark, folder)
    )
    replay.through(job.run)
    return job.scores.read().selectExpr(
        *MESSAGE_ID, "source", "is_anomaly", "ensemble_score", "threshold", "prediction"
    )


def stream_recurrent_ensemble(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: Config = DEFAULTS,
) -> DataFrame:
    """Train the LSTM autoencoder and the isolation forest on the archive, then score the topic with the ensemble."""
    return train_then_stream_detection(
        spark, data_dir, output_dir, with_recurrent_autoencoder(config)
    )


def _run_incremental_aggregation(
    df: DataFrame,
    row_id: str,
    aggregate_fn: Callable[[DataFrame], DataFrame],
    key_columns: Sequence[str],
    output_dir: str | None,
) -> DataFrame:
    """Replay ``df`` in three segments, upsert into an aggregate table after each, and return the final table."""
    folder = job_folder(df.sparkSession, output_dir)
    replay = TableReplayer.shuffled(df, row_id, 3, f"{folder}/replay")
    table = LiveTable(aggregate_fn(replay.stream()), key_columns, folder)
    replay.through(table.run)
    return table.read()


def stream_source_summary_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the per-source summary as log files arrive, without rereading earlier files."""
    logs = read_archive(spark, data_dir).select(
        "row_id", "source", *SOURCE_METRICS, "is_anomaly"
    )
    return _run_incremental_aggregation(
        logs, "row_id", source_summary, ["source"], output_dir
    )


def stream_detection_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update each detector's counts of predictions and flagged anomalies."""
    samples = read_table(spark, data_dir, "eval_samples").drop("y_true", "score")
    return _run_incremental_aggregation(
        samples, "sample_id", verdicts.detection_totals, ["model"], output_dir
    )


def stream_confusion_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update each detector's hourly precision, recall and false-positive rate."""
    samples = read_table(spark, data_dir, "eval_samples").drop("score")
    return _run_incremental_aggregation(
        samples,
        "sample_id",
        verdicts.hourly_confusion,
        ["model", "window_start"],
        output_dir,
    )


def stream_running_threshold(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: Config = DEFAULTS,
) -> DataFrame:
    """Incrementally update an estimate of each detector's alert threshold."""
    estimate_threshold = partial(
        verdicts.running_threshold, percentile=config.detection.percentile
    )
    samples = read_table(spark, data_dir, "eval_samples").select(
        "sample_id", "model", "score"
    )
    return _run_incremental_aggregation(
        samples, "sample_id", estimate_threshold, ["model"], output_dir
    )
