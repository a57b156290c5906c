"""The main streaming job: computes windowed statistics per source and publishes rule-based alerts to a topic."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame

from hostpulse.config import DEFAULTS, Config
from hostpulse.functions.sql import aliased_columns
from hostpulse.functions.times import utc_date
from hostpulse.operators.alerts import ALERT_COLUMNS, raise_alerts, with_processing_time
from hostpulse.operators.joins import null_safe_join
from hostpulse.operators.summaries import WINDOW_KEY, round_summary, summarize_windows
from hostpulse.schemas import METRIC_FIELDS
from hostpulse.sources.messages import (
    DEFAULT_SOURCE,
    decode_records,
    encode_records,
    parse_messages,
)
from hostpulse.sources.topics import open_topic
from hostpulse.streaming.progress import ProgressLog
from hostpulse.streaming.runner import StreamOutput, run_outputs
from hostpulse.streaming.sinks import UpsertTable, build_console_writer

MONITOR = "monitor"
ALERTS = "alerts"
CONSOLE = "console"

ALERT_SCHEMA = (
    f"log_timestamp timestamp, {METRIC_FIELDS}, is_anomaly int, source string, "
    "alert_type string, processing_time timestamp"
)

_ALERT_COUNT_COLUMNS = {
    "HIGH_CPU": "high_cpu_alerts",
    "HIGH_MEMORY": "high_memory_alerts",
    "SLOW_RESPONSE": "slow_response_alerts",
    "ML_DETECTED_ANOMALY": "ml_detected_alerts",
}

_NO_EMPTY_BATCHES = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}


class Monitor:
    """Fans out a parsed log stream to independently checkpointed outputs.

    ``monitor`` upserts window statistics into a table, ``alerts`` appends to the alert topic, and ``console``
    prints the updated windows. Partial aggregation before the shuffle limits skew: a high-volume source sends
    its state partition only one row per task and window. ``backlog`` is the number of pending messages; when
    provided, the window state is spread over enough partitions to bound memory per task.

    A final no-data micro-batch evicts closed windows from the state store, so the next run drops late messages for
    them. It does not change any results, so it is skipped with ``single_run``, where the job is never resumed.
    """

    def __init__(
        self,
        messages: DataFrame,
        folder: str,
        config: Config = DEFAULTS,
        backlog: int = 0,
        single_run: bool = False,
    ) -> None:
        self.spark = messages.sparkSession
        self.folder = folder
        self._config = config
        self._most_windows = backlog * math.ceil(
            config.monitor.window_seconds / config.monitor.slide_seconds
        )
        self._window_defaults = _NO_EMPTY_BATCHES if single_run else {}
        self._logs = parse_messages(messages)
        self.alert_topic = open_topic(
            self.spark, config.topics, config.topics.alerts, folder
        )
        self.progress = ProgressLog(self.spark, f"{folder}/progress")

    def run(
        self,
        output_names: Sequence[str] = (MONITOR, ALERTS),
        run_seconds: float | None = None,
    ) -> None:
        """Resume the named outputs from their checkpoints and either process the backlog or run for ``run_seconds``."""
        run_outputs(
            self.spark,
            self.folder,
            self.outputs(output_names),
            run_seconds,
            self.progress,
        )

    def outputs(
        self, output_names: Sequence[str] = (MONITOR, ALERTS)
    ) -> dict[str, StreamOutput]:
        """Build the named outputs. Alerts are emitted as soon as possible; windows use the configured trigger."""
        trigger_seconds = self._config.monitor.trigger_seconds
        state_keys = self._most_windows
        conf_defaults = self._window_defaults
        builders = {
            MONITOR: lambda: StreamOutput(
                self._window_table.writer(self._window_updates),
                trigger_seconds,
                state_keys,
                conf_defaults,
            ),
            CONSOLE: lambda: StreamOutput(
                build_console_writer(round_summary(self._window_updates)),
                trigger_seconds,
                state_keys,
                conf_defaults,
            ),
            ALERTS: lambda: StreamOutput(self.alert_topic.writer(self._alert_messages)),
        }
        return {name: builders[name]() for name in output_names}

    def windows(self) -> DataFrame:
        """Return the latest unrounded statistics for each window."""
        return self._window_table.read(self._most_windows)

    def alerts(self) -> DataFrame:
        """Read and deserialize the messages in the alert topic."""
        return decode_records(self.alert_topic.read(), ALERT_SCHEMA)

    def health(self) -> DataFrame:
        """Return the input row count, result row count and failure status of each query."""
        query_stats = self.progress.read().selectExpr(
            "query_name", "input_rows", "0L AS result_rows", "error"
        )
        for name, result in {
            MONITOR: self.windows(),
            ALERTS: self.alert_topic.read(),
        }.items():
            result_count = result.selectExpr(
                f"'{name}' AS query_name", "0L AS input_rows", "count(*) AS result_rows"
            )
            query_stats = query_stats.unionByName(
                result_count, allowMissingColumns=True
            )
        health_aggs = aliased_columns(
            input_rows="sum(input_rows)",
            result_rows="sum(result_rows)",
            failed="count(error) > 0",
        )
        return query_stats.groupBy("query_name").agg(*health_aggs)

    def reconcile(self, published: DataFrame) -> DataFrame:
        """Return each source's ``published`` row count alongside its window aggregates and alert counts."""
        window_aggs = aliased_columns(
            window_records="sum(record_count)",
            window_anomalies="sum(anomaly_count)",
            max_response_time="max(max_response_time)",
        )
        alert_count_exprs = {
            column: f"count_if(alert_type = '{alert_type}')"
            for alert_type, column in _ALERT_COUNT_COLUMNS.items()
        }
        sources = published.selectExpr(
            f"coalesce(source, '{DEFAULT_SOURCE}') AS source"
        )
        produced = sources.groupBy("source").agg(
            *aliased_columns(produced_count="count(*)")
        )
        windows = self.windows().groupBy("source").agg(*window_aggs)
        alerts = (
            self.alerts().groupBy("source").agg(*aliased_columns(**alert_count_exprs))
        )
        joined = null_safe_join(
            null_safe_join(produced, windows, ["source"], "left"),
            alerts,
            ["source"],
            "left",
        )
        return joined.fillna(0, list(alert_count_exprs))

    @cached_property
    def _window_updates(self) -> DataFrame:
        monitor_config = self._config.monitor
        return summarize_windows(
            self._logs,
            monitor_config.window_seconds,
            monitor_config.slide_seconds,
            monitor_config.lateness_seconds,
        )

    @cached_property
    def _window_table(self) -> UpsertTable:
        epoch_day = f"unix_date({utc_date('window_start')})"
        schema = self._window_updates.schema
        return UpsertTable(
            self.spark,
            f"{self.folder}/windows",
            schema,
            WINDOW_KEY,
            part=epoch_day,
            distinct_keys=True,
        )

    @cached_property
    def _alert_messages(self) -> DataFrame:
        alerts = with_processing_time(raise_alerts(self._logs, self._config.limits))
        return encode_records(alerts, (*ALERT_COLUMNS, "processing_time"))


class WindowArchive:
    """Appends each tumbling window to a table once the watermark has passed its end.

    Open windows remain in the checkpoint and are finalized by a later run. See :class:`Monitor` for ``backlog``.
    """

    def __init__(
        self,
        messages: DataFrame,
        folder: str,
        config: Config = DEFAULTS,
        backlog: int = 0,
    ) -> None:
        self._spark = messages.sparkSession
        self._folder = folder
        self._backlog = backlog
        self._path = f"{folder}/closed_windows"
        window_seconds = config.monitor.window_seconds
        lateness_seconds = config.monitor.lateness_seconds
        self._closed = round_summary(
            summarize_windows(
                parse_messages(messages),
                window_seconds,
                lateness_seconds=lateness_seconds,
            )
        )

    def run(self, run_seconds: float | None = None) -> None:
        """Resume from the checkpoint and either process the backlog or run for ``run_seconds``."""
        writer = (
            self._closed.writeStream.outputMode("append")
            .format("parquet")
            .option("path", self._path)
        )
        outputs = {"closed_windows": StreamOutput(writer, state_keys=self._backlog)}
        run_outputs(self._spark, self._folder, outputs, run_seconds)

    def read(self) -> DataFrame:
        """Read the finalized windows."""
        return self._spark.read.schema(self._closed.schema).parquet(self._path)
