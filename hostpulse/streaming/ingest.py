"""Exactly-once ingestion of the log topic into a date-partitioned table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from hostpulse.functions.times import utc_date
from hostpulse.schemas import MESSAGE_ID, METRIC_FIELDS
from hostpulse.session import run_concurrently
from hostpulse.sources.messages import LOG_FIELDS, parse_messages
from hostpulse.storage import cached, list_folder, make_folder
from hostpulse.streaming.runner import StreamOutput, run_outputs

_ENVELOPE_FIELDS = (
    "topic_partition int, topic_offset bigint, broker_timestamp timestamp"
)
_TABLE_SCHEMA = f"{_ENVELOPE_FIELDS}, log_timestamp timestamp, {METRIC_FIELDS}, is_anomaly int, source string, batch_id int, log_date date"
_QUARANTINE_SCHEMA = f"{_ENVELOPE_FIELDS}, raw_value binary, arrival_date date"


class LogIngestor:
    """Deduplicates messages and appends them to the log table, quarantining those without a log timestamp.

    Deduplication uses the target tables instead of streaming state, so redeliveries are detected however late they
    arrive and no state accumulates. Writes are idempotent: a retried micro-batch appends only the missing rows.
    """

    def __init__(self, messages: DataFrame, folder: str) -> None:
        self._spark = messages.sparkSession
        self._folder = folder
        self._parsed = parse_messages(messages).selectExpr(
            *MESSAGE_ID,
            "broker_timestamp",
            *LOG_FIELDS,
            "if(log_timestamp IS NULL, message_value, NULL) AS raw_value",
            f"{utc_date('log_timestamp')} AS log_date",
            f"if(log_timestamp IS NULL, {utc_date('broker_timestamp')}, NULL) AS arrival_date",
        )

    def run(self, run_seconds: float | None = None) -> None:
        """Resume from the checkpoint and either process the backlog or run for ``run_seconds``."""
        outputs = {
            "ingest": StreamOutput(self._parsed.writeStream.foreachBatch(self._land))
        }
        run_outputs(self._spark, self._folder, outputs, run_seconds)

    def table(self) -> DataFrame:
        """Read the ingested messages that have a log timestamp, partitioned by ``log_date``."""
        return self._read("logs", _TABLE_SCHEMA)

    def quarantine(self) -> DataFrame:
        """Read the quarantined messages with their ``raw_value``, partitioned by ``arrival_date``."""
        return self._read("quarantine", _QUARANTINE_SCHEMA)

    def _read(self, table_name: str, schema: str) -> DataFrame:
        make_folder(self._spark, f"{self._folder}/{table_name}")
        return self._spark.read.schema(schema).parquet(f"{self._folder}/{table_name}")

    def _land(self, batch: DataFrame, _batch_id: int) -> None:
        with cached(batch.distinct()) as messages:
            self._add(messages)

    def _add(self, messages: DataFrame) -> None:
        batch_stats = messages.selectExpr(
            "min(unix_micros(broker_timestamp)) AS first",
            "max(unix_micros(broker_timestamp)) AS last",
            "collect_set(string(log_date)) AS log_date",
            "collect_set(string(arrival_date)) AS arrival_date",
        ).first()
        # Duplicates match on every column, so prune the scan to this batch's dates and broker timestamp range.
        in_time_range = f"broker_timestamp BETWEEN timestamp_micros({batch_stats['first']}) AND timestamp_micros({batch_stats['last']})"

        def append_new_rows(table_name: str, schema: str, date_col: str) -> None:
            if not batch_stats[date_col]:
                return
            path = f"{self._folder}/{table_name}"
            new_rows = messages.filter(f"{date_col} IS NOT NULL").select(
                *StructType.fromDDL(schema).names
            )
            partitions = {
                f"{date_col}={day}" for day in batch_stats[date_col]
            }.intersection(list_folder(self._spark, path))
            if partitions:
                existing_rows = self._spark.read.schema(_ENVELOPE_FIELDS).parquet(
                    *(f"{path}/{partition}" for partition in partitions)
                )
                new_rows = new_rows.join(
                    existing_rows.filter(in_time_range), list(MESSAGE_ID), "anti"
                )
            new_rows.write.parquet(path, mode="append", partitionBy=date_col)

        run_concurrently(
            self._spark,
            lambda: append_new_rows("logs", _TABLE_SCHEMA, "log_date"),
            lambda: append_new_rows("quarantine", _QUARANTINE_SCHEMA, "arrival_date"),
        )
