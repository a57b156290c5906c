"""Batch jobs that publish, consume, parse and audit messages on the log topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hostpulse.config import DEFAULTS, Config
from hostpulse.functions.sql import timestamp
from hostpulse.operators.delivery import lateness_by_source, quarantine_messages
from hostpulse.plans.inputs import read_archive
from hostpulse.schemas import MESSAGE_ID, METRICS
from hostpulse.session import repartition_small_scan
from hostpulse.sources.consumer import BoundedConsumer
from hostpulse.sources.messages import LOG_FIELDS, parse_messages
from hostpulse.sources.tables import read_table
from hostpulse.sources.topics import open_topic, publish_logs
from hostpulse.storage import job_folder


def _read_log_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "log_messages")


def parse_log_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each delivered message, in either JSON schema, into a flat typed row with its broker metadata."""
    parsed_df = parse_messages(
        repartition_small_scan(_read_log_messages(spark, data_dir))
    )
    return parsed_df.selectExpr(
        *MESSAGE_ID, "broker_timestamp", "message_key", *LOG_FIELDS
    )


def quarantine_bad_messages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid and invalid messages separately, and return the invalid ones with their rejection reason."""
    result = quarantine_messages(
        repartition_small_scan(_read_log_messages(spark, data_dir)),
        f"{job_folder(spark, output_dir)}/messages",
    )
    return result.quarantined.selectExpr(
        *MESSAGE_ID, "reason", "missing_metrics", "value_bytes", "delivery_count"
    )


def late_message_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late messages per source that a 30-second or 2-minute watermark would drop."""
    return lateness_by_source(
        repartition_small_scan(_read_log_messages(spark, data_dir))
    )


def consume_topic_bounded(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_records: int = 1000,
    runs: int = 2,
) -> DataFrame:
    """Consume the topic in bounded runs that resume from the stored offsets, and return each run's messages."""
    consumer = BoundedConsumer(spark, job_folder(spark, output_dir))
    for _ in range(runs):
        consumer.run(_read_log_messages(spark, data_dir), max_records)
    return parse_messages(consumer.consumed()).selectExpr(
        *MESSAGE_ID,
        "run_no",
        "broker_timestamp",
        "nullif(message_key, '') AS message_key",
        "bigint(octet_length(message_value)) AS value_bytes",
        "log_timestamp",
        "source",
    )


def publish_logs_to_topic(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: Config = DEFAULTS,
) -> DataFrame:
    """Publish every archived row, keyed by source, and return the topic's messages with their parsed fields.

    Rows with a null timestamp are published with the send time, which is mapped back to null in the result.
    """
    folder = job_folder(spark, output_dir)
    topic = open_topic(spark, config.topics, config.topics.logs, folder)
    report = publish_logs(
        repartition_small_scan(read_archive(spark, data_dir)), topic, folder=folder
    )
    return parse_messages(topic.read(), batch_id_type="bigint").selectExpr(
        "message_id AS row_id",
        "message_key",
        "string(message_value) AS message_value",
        f"nullif(log_timestamp, {timestamp(report.sent_at)}) AS log_timestamp",
        *METRICS,
        "is_anomaly",
        "source",
        "batch_id",
    )
