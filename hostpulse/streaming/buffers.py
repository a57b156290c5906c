"""Streaming anomaly detection that scores each source's messages in buffers, with a dynamic threshold per buffer."""

from __future__ import annotations

import logging
import time
from dataclasses import dataclass

from pyspark.sql import DataFrame

from hostpulse.config import DEFAULTS, Config
from hostpulse.functions.sql import aliased_columns
from hostpulse.models.detector import Detector
from hostpulse.operators.ensemble import predict_per_batch
from hostpulse.schemas import MESSAGE_ID
from hostpulse.session import run_concurrently
from hostpulse.storage import materialize_with_aggregates
from hostpulse.streaming.series import LENGTHS, MESSAGE_NO, SeriesBatch, SeriesConsumer
from hostpulse.streaming.sinks import AppendTable

log = logging.getLogger(__name__)

_BUFFER_KEY = ("source", "buffer_no")
_EVENT_SCHEMA = (
    "topic_partition int, topic_offset bigint, source string, buffer_no bigint, broker_timestamp timestamp, "
    "ensemble_score double, threshold double"
)
_COUNTER_SCHEMA = "source string, processed bigint, errors bigint"


@dataclass(frozen=True, eq=False)
class ProcessingStatistics:
    """Per-source and total counters across all runs. ``seconds`` covers only the runs of one consumer instance."""

    per_source: DataFrame
    processed: int
    anomalies: int
    errors: int
    seconds: float

    @property
    def records_per_second(self) -> float:
        return self.processed / self.seconds if self.seconds else 0.0


class BufferedDetector(SeriesConsumer):
    """Buffers messages per source, then scales and thresholds each buffer's scores independently.

    Writes one event per anomaly, along with per-source counts of processed and unprocessable messages.
    """

    def __init__(
        self,
        messages: DataFrame,
        folder: str,
        detector: Detector,
        config: Config = DEFAULTS,
    ) -> None:
        detector.require_fitted()
        if config.detection.buffer_size < detector.window_length:
            raise ValueError("a buffer must hold at least one window")
        super().__init__(messages, folder, memory=config.detection.buffer_size - 1)
        self._detector = detector
        self._size = config.detection.buffer_size
        self._percentile = config.detection.percentile
        self._counters = AppendTable(self.spark, f"{folder}/counters", _COUNTER_SCHEMA)
        self._seconds = 0.0
        self.events = AppendTable(self.spark, f"{folder}/events", _EVENT_SCHEMA)

    def process(self, batch: SeriesBatch) -> None:
        self._judge(batch, up_to=f"length_now div {self._size} * {self._size}")

    def run(self, run_seconds: float | None = None) -> None:
        start = time.monotonic()
        super().run(run_seconds)
        self._seconds += time.monotonic() - start

    def finish(self) -> None:
        """Score the remaining partial buffers at the end of the input.

        Results are written under the next micro-batch ID. If more input arrives, that micro-batch
        overwrites them and the buffers continue to fill.
        """
        start = time.monotonic()
        if batch := self.remembered():
            self._judge(batch, up_to="length_now")
        self._seconds += time.monotonic() - start

    def statistics(self) -> ProcessingStatistics:
        """Return processed, anomaly and error counts and the anomaly rate, and log the totals and throughput."""
        counters = self._counters.read().selectExpr("*", "0L AS anomalies")
        events = self.events.read().selectExpr(
            "source", "0L AS processed", "0L AS errors", "1L AS anomalies"
        )
        source_aggs = aliased_columns(
            total_processed="sum(processed)",
            anomalies_detected="sum(anomalies)",
            processing_errors="sum(errors)",
            anomaly_rate="100D * sum(anomalies) / greatest(1, sum(processed))",
        )
        per_source, totals = materialize_with_aggregates(
            counters.unionByName(events).groupBy("source").agg(*source_aggs),
            processed="coalesce(sum(total_processed), 0)",
            anomalies="coalesce(sum(anomalies_detected), 0)",
            errors="coalesce(sum(processing_errors), 0)",
        )
        stats = ProcessingStatistics(per_source, **totals, seconds=self._seconds)
        log.info(
            "buffered detection: %s in %.1f s, %.0f records/s",
            totals,
            stats.seconds,
            stats.records_per_second,
        )
        return stats

    def _judge(self, batch: SeriesBatch, up_to: str) -> None:
        """Write events and counters per source, from the end of its previously full buffers to message ``up_to``."""
        start_after = f"length_before div {self._size} * {self._size}"
        run_concurrently(
            self.spark,
            lambda: self.events.write(
                self._anomalies(batch, start_after, up_to), batch.batch_id
            ),
            lambda: self._counters.write(
                self._counts(batch.sources(), start_after, up_to), batch.batch_id
            ),
        )

    def _anomalies(self, batch: SeriesBatch, start_after: str, up_to: str) -> DataFrame:
        windows = batch.windows(
            self._detector.window_length,
            self._detector.task_rows,
            message_no=MESSAGE_NO,
            **LENGTHS,
        )
        windows_to_score = (
            windows.with_columns(buffer_no=f"(message_no - 1) div {self._size}")
            .ending_where(f"message_no > {start_after} AND message_no <= {up_to}")
            .ending_where(f"message_no - buffer_no * {self._size} >= {windows.length}")
        )
        id_cols = (*MESSAGE_ID, *_BUFFER_KEY, "broker_timestamp")
        raw_scores = self._detector.raw_scores(windows_to_score, id_cols)
        predictions = predict_per_batch(
            raw_scores, _BUFFER_KEY, self._detector.weights, self._percentile
        )
        return predictions.filter("prediction = 1").selectExpr(
            *id_cols, "ensemble_score", "threshold"
        )

    def _counts(self, sources: DataFrame, start_after: str, up_to: str) -> DataFrame:
        remainder = f"({up_to}) % {self._size}"
        unscored = f"if({remainder} < {self._detector.window_length}, {remainder}, 0)"
        processed = f"{up_to} - {start_after} - {unscored}"
        return sources.selectExpr(
            "source", f"{processed} AS processed", f"incomplete + {unscored} AS errors"
        )
