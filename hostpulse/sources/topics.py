"""Topics backed by Kafka or by a folder that emulates a broker.

Both backends expose the same columns: ``ENVELOPE_SCHEMA`` plus the producer's optional ``message_id``.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Protocol

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from hostpulse.config import TopicConfig
from hostpulse.functions.sql import aliased_columns
from hostpulse.schemas import ENVELOPE_SCHEMA
from hostpulse.sources.messages import encode_logs
from hostpulse.storage import list_folder, job_folder, make_folder

log = logging.getLogger(__name__)

# The Kafka connector's sentinel value for a partition's earliest offset.
_EARLIEST_OFFSET = -2


class Topic(Protocol):
    """Interface for reading and writing a topic. Outgoing messages have ``message_key`` and ``message_value``."""

    max_message_bytes: int | None

    def read(self, offsets: Mapping[int, int] | None = None) -> DataFrame:
        """Read the topic as a batch. Implementations may skip messages before the per-partition ``offsets``."""

    def stream(self) -> DataFrame:
        """Read the topic as a stream."""

    def publish(self, messages: DataFrame) -> None:
        """Append a batch of messages."""

    def publish_micro_batch(self, messages: DataFrame, batch_id: int) -> None:
        """Append one micro-batch of messages. The batch may be retried after a failure."""

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        """Return a stream writer that publishes ``messages`` to the topic."""


@dataclass(frozen=True)
class FolderTopic:
    """A single-writer topic backed by a folder of Parquet files. Streaming writes are exactly-once."""

    spark: SparkSession
    path: str
    max_message_bytes: int | None = None

    _SCHEMA = f"{ENVELOPE_SCHEMA}, message_id bigint"

    def read(self, offsets: Mapping[int, int] | None = None) -> DataFrame:
        make_folder(self.spark, self.path)
        return self.spark.read.schema(self._SCHEMA).parquet(
            self.path, recursiveFileLookup=True
        )

    def stream(self) -> DataFrame:
        make_folder(self.spark, self.path)
        return self.spark.readStream.schema(self._SCHEMA).parquet(
            self.path, recursiveFileLookup=True
        )

    def publish(self, messages: DataFrame) -> None:
        """Append messages with one topic partition per write task and offsets greater than all existing ones."""
        first_offset = 0
        if list_folder(self.spark, self.path):
            first_offset = (
                self.read().selectExpr("coalesce(max(topic_offset) + 1, 0)").first()[0]
            )
        position_exprs = (
            "spark_partition_id() AS topic_partition",
            f"{first_offset} + monotonically_increasing_id() AS topic_offset",
        )
        self._stamped(messages).selectExpr(*position_exprs, "*").write.parquet(
            self.path, mode="append"
        )

    def publish_micro_batch(self, messages: DataFrame, batch_id: int) -> None:
        self._stamped(messages).write.parquet(
            f"{self.path}/micro-batch-{batch_id}", mode="overwrite"
        )

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        return (
            self._stamped(messages)
            .writeStream.format("parquet")
            .option("path", self.path)
        )

    @staticmethod
    def _stamped(messages: DataFrame) -> DataFrame:
        return messages.selectExpr("now() AS broker_timestamp", "*")


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic accessed through Spark's ``spark-sql-kafka`` connector. Writes are at-least-once."""

    spark: SparkSession
    config: TopicConfig
    name: str
    starting_offsets: str = "latest"

    @property
    def max_message_bytes(self) -> int:
        return self.config.max_message_bytes

    def read(self, offsets: Mapping[int, int] | None = None) -> DataFrame:
        options = self.consumer_options(self.offsets_option(offsets or {}))
        return from_kafka(self.spark.read.format("kafka").options(**options).load())

    def stream(self) -> DataFrame:
        options = self.consumer_options(self.starting_offsets)
        return from_kafka(
            self.spark.readStream.format("kafka").options(**options).load()
        )

    def publish(self, messages: DataFrame) -> None:
        to_kafka(messages).write.format("kafka").options(
            **self.producer_options()
        ).save()

    def publish_micro_batch(self, messages: DataFrame, batch_id: int) -> None:
        self.publish(messages)

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        return (
            to_kafka(messages)
            .writeStream.format("kafka")
            .options(**self.producer_options())
        )

    def offsets_option(self, offsets: Mapping[int, int]) -> str:
        """Build the ``startingOffsets`` value, falling back to ``earliest``.

        The connector requires an offset for every partition, so explicit offsets need a configured partition count.
        """
        if not offsets or not self.config.log_partitions:
            return "earliest"
        return json.dumps(
            {
                self.name: {
                    n: offsets.get(n, _EARLIEST_OFFSET)
                    for n in range(self.config.log_partitions)
                }
            }
        )

    def consumer_options(self, starting_offsets: str) -> dict[str, str]:
        """Return the Kafka source options. By default, reads continue if retention has deleted unread messages."""
        return {
            "kafka.bootstrap.servers": self.config.bootstrap_servers,
            "subscribe": self.name,
            "startingOffsets": starting_offsets,
            "failOnDataLoss": "false",
            "includeHeaders": "true",
            "minPartitions": str(self.spark.sparkContext.defaultParallelism),
            **self.config.consumer_options,
        }

    def producer_options(self) -> dict[str, str]:
        """Return the Kafka sink options, defaulting to ``acks=all`` and gzip compression."""
        return {
            "kafka.bootstrap.servers": self.config.bootstrap_servers,
            "topic": self.name,
            "kafka.acks": "all",
            "kafka.compression.type": "gzip",
            **self.config.producer_options,
        }


def from_kafka(records: DataFrame) -> DataFrame:
    """Map the Kafka connector's columns to the internal message schema."""
    message_id = "get(filter(headers, header -> header.key = 'message_id'), 0).value"
    return records.selectExpr(
        "`partition` AS topic_partition",
        "`offset` AS topic_offset",
        "`timestamp` AS broker_timestamp",
        "key AS message_key",
        "value AS message_value",
        f"try_cast(string({message_id}) AS bigint) AS message_id",
    )


def to_kafka(messages: DataFrame) -> DataFrame:
    """Map messages to the Kafka connector's schema, sending ``message_id`` as a header if present."""
    columns = ["message_key AS key", "message_value AS value"]
    if "message_id" in messages.columns:
        columns.append(
            "array(struct('message_id' AS key, binary(string(message_id)) AS value)) AS headers"
        )
    return messages.selectExpr(*columns)


def open_topic(
    spark: SparkSession,
    topic_config: TopicConfig,
    name: str,
    folder: str,
    starting_offsets: str = "latest",
) -> Topic:
    """Return a Kafka topic if brokers are configured, otherwise a file-backed topic under ``folder``."""
    if topic_config.bootstrap_servers:
        return KafkaTopic(spark, topic_config, name, starting_offsets)
    return FolderTopic(spark, f"{folder}/topics/{name}")


@dataclass(frozen=True)
class PublishReport:
    """Counts of published and oversized messages, with the send time and the dead-letter path, if any."""

    produced: int
    failed: int
    sent_at: datetime
    failed_path: str | None = None


def publish_logs(
    logs: DataFrame,
    topic: Topic,
    key_column: str | None = "source",
    folder: str | None = None,
) -> PublishReport:
    """Publish each log row as a message. Spark retries failed sends and fails the job once retries are exhausted.

    Messages over the topic's size limit are appended, with their ``row_id``, to ``oversized_messages`` in ``folder``.
    """
    size_expr = "octet_length(message_value) + coalesce(octet_length(message_key), 0)"
    within_limit = (
        f"{size_expr} <= {topic.max_message_bytes}"
        if topic.max_message_bytes
        else "true"
    )
    observation = Observation()
    sent_at = datetime.now(UTC)
    count_aggs = aliased_columns(
        produced=f"count_if({within_limit})", failed=f"count_if(NOT {within_limit})"
    )
    messages = encode_logs(logs, key_column, sent_at)
    topic.publish(messages.observe(observation, *count_aggs).filter(within_limit))
    log.info("produced %(produced)d messages, %(failed)d failed", observation.get)
    if not observation.get["failed"]:
        return PublishReport(**observation.get, sent_at=sent_at)
    path = f"{job_folder(logs.sparkSession, folder)}/oversized_messages"
    messages.filter(f"NOT {within_limit}").withColumnRenamed(
        "message_id", "row_id"
    ).write.parquet(path, mode="append")
    log.warning("the messages that were too large are kept in %s", path)
    return PublishReport(**observation.get, sent_at=sent_at, failed_path=path)
