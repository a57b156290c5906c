"""Reporting, upload ingestion and file export jobs for the log archive."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hostpulse.config import DEFAULTS, Config
from hostpulse.evaluation.quality import compare_flags
from hostpulse.functions.confusion import rates
from hostpulse.functions.rules import any_rule_matches, limit_rules
from hostpulse.operators.alerts import ALERT_COLUMNS, raise_alerts
from hostpulse.operators.incidents import compute_incident_coverage
from hostpulse.operators.joins import union_with_label
from hostpulse.operators.summaries import (
    count_labels,
    round_summary,
    source_summary,
    summarize_windows,
)
from hostpulse.plans.inputs import read_archive
from hostpulse.schemas import LOG_SCHEMA, METRICS
from hostpulse.session import run_concurrently
from hostpulse.sources import files, uploads
from hostpulse.sources.tables import read_table, table_path
from hostpulse.storage import job_folder


def sliding_window_summary(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Backfill the monitor's statistics and anomaly rate per source, in one-minute windows sliding by 30 seconds."""
    return round_summary(
        summarize_windows(
            read_archive(spark, data_dir),
            config.monitor.window_seconds,
            config.monitor.slide_seconds,
        )
    )


def tumbling_window_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute statistics and the anomaly rate per source and UTC hour."""
    return round_summary(
        summarize_windows(read_archive(spark, data_dir), window_seconds=3600)
    )


def label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count anomalous, normal and unlabelled rows per load batch and in total."""
    return count_labels(read_archive(spark, data_dir))


def rule_alerts(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Return the archived rows that would have raised an alert, with their alert type."""
    return raise_alerts(read_archive(spark, data_dir), config.limits).selectExpr(
        "row_id", *ALERT_COLUMNS
    )


def alert_rule_quality(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Evaluate the threshold rules against the labels, separately and combined, as a baseline for trained detectors."""
    rules = limit_rules(config.limits)
    confusion_df = compare_flags(
        read_archive(spark, data_dir),
        "is_anomaly",
        {**rules, "ANY_RULE": any_rule_matches(rules)},
        "rule_name",
    )
    return confusion_df.selectExpr(
        "*", *rates("precision_rate", "recall_rate", "f1_score", "fpr")
    )


def incident_alert_coverage(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Compute the threshold rules' detection rate and delay for ticketed incidents, by fault type and severity."""
    alerts_df = read_archive(spark, data_dir).filter(
        any_rule_matches(limit_rules(config.limits))
    )
    return compute_incident_coverage(
        read_table(spark, data_dir, "incidents"), alerts_df
    )


def historical_source_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarise the archive per source, write the summary and return the stored result."""
    return files.summarize_log_files(
        spark,
        table_path(data_dir, "metric_logs"),
        f"{job_folder(spark, output_dir)}/summary",
    )


def export_log_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, gzip: bool = True
) -> DataFrame:
    """Export the archive as CSV, JSON and Parquet, then read the three exports back and return their union.

    Uncompressed CSV and JSON are many times larger than the archive, so they are compressed unless ``gzip`` is false.
    """
    job_dir = job_folder(spark, output_dir)
    logs_df = read_archive(spark, data_dir)
    run_concurrently(
        spark,
        *(
            partial(files.write_folder, logs_df, f"{job_dir}/{fmt}", fmt, gzip)
            for fmt in files.FORMATS
        ),
    )
    dfs_by_format = {
        fmt: files.read_folder(spark, f"{job_dir}/{fmt}", fmt, LOG_SCHEMA)
        for fmt in files.FORMATS
    }
    return union_with_label(dfs_by_format, "file_format")


def union_export_batches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse all uploaded CSV and JSON files into one typed table, with one batch ID per file."""
    job_dir = job_folder(spark, output_dir)
    uploads_df = read_table(spark, data_dir, "export_files")
    records_df, _ = run_concurrently(
        spark,
        lambda: uploads.parse_records_with_batch_id(uploads_df),
        lambda: uploads.report_rejected_files(uploads_df, f"{job_dir}/rejected"),
    )
    return records_df.selectExpr(
        "file_id",
        "record_no",
        "batch_id",
        "log_timestamp",
        *METRICS,
        "is_anomaly",
        "source",
    )


def export_files_source_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarise the uploaded records per source, write the summary and return the stored result."""
    job_dir = job_folder(spark, output_dir)
    uploads_df = read_table(spark, data_dir, "export_files")
    summary_df, _ = run_concurrently(
        spark,
        lambda: files.store_table(
            source_summary(uploads.parse_file_records(uploads_df)), f"{job_dir}/summary"
        ),
        lambda: uploads.report_rejected_files(uploads_df, f"{job_dir}/rejected"),
    )
    return summary_df


def rejected_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the uploaded files with an unsupported format, so that their senders can be asked to resubmit them."""
    return uploads.get_rejected_files(read_table(spark, data_dir, "export_files"))
