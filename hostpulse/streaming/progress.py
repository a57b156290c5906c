"""Persist progress metrics and failures of a streaming job's queries."""

from __future__ import annotations

import logging
import threading
from collections import deque
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
    StreamingQueryProgress,
)

from hostpulse.session import create_small_dataframe
from hostpulse.storage import make_folder

log = logging.getLogger(__name__)

_LAST_EVENT_TIMEOUT_SECONDS = 60

PROGRESS_SCHEMA = (
    "query_name string, micro_batch bigint, started_at timestamp, duration_seconds double, "
    "input_rows bigint, input_rows_per_second double, processed_rows_per_second double, error string"
)


class ProgressRecord(NamedTuple):
    """Metrics for one micro-batch of a query or, if ``error`` is set, the failure that terminated the query."""

    query_name: str
    micro_batch: int | None = None
    started_at: datetime | None = None
    duration_seconds: float | None = None
    input_rows: int = 0
    input_rows_per_second: float | None = None
    processed_rows_per_second: float | None = None
    error: str | None = None


class _ProgressListener(StreamingQueryListener):
    """Buffers all progress updates in a session, since each query retains only its most recent ones."""

    def __init__(self) -> None:
        self.updates: deque[StreamingQueryProgress] = deque()
        self._ended: set[str] = set()
        self._news = threading.Condition()

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        pass

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        self.updates.append(event.progress)

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        with self._news:
            self._ended.add(str(event.runId))
            self._news.notify_all()

    def await_ends(self, run_ids: set[str]) -> bool:
        """Wait for the termination events of ``run_ids``, returning ``False`` on timeout.

        Events arrive in order, so a query has no updates in flight after its termination event.
        """
        with self._news:
            return self._news.wait_for(
                lambda: run_ids <= self._ended, _LAST_EVENT_TIMEOUT_SECONDS
            )


class ProgressLog:
    """An append-only table with one :class:`ProgressRecord` per micro-batch, written while the queries run."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path
        self._inbox = _ProgressListener()
        self._failures: list[ProgressRecord] = []

    @contextmanager
    def watching(self, queries: Mapping[str, StreamingQuery]) -> Iterator[None]:
        """Track the progress of queries that are started, added to ``queries`` and stopped within the block."""
        self._spark.streams.addListener(self._inbox)
        try:
            yield
        finally:
            if not self._inbox.await_ends(
                {str(query.runId) for query in queries.values()}
            ):
                log.warning(
                    "Spark did not report the end of all outputs; the last micro-batches may be missing"
                )
            self._spark.streams.removeListener(self._inbox)
            self.flush(queries)

    def note_failures(self, queries: Mapping[str, StreamingQuery]) -> None:
        """Log the exceptions of failed queries and buffer them for the next :meth:`flush`."""
        for name, query in queries.items():
            if failure := query.exception():
                log.error("%s is no longer active: %s", name, failure)
                self._failures.append(ProgressRecord(name, error=str(failure)))

    def flush(self, queries: Mapping[str, StreamingQuery]) -> None:
        """Log the progress since the last flush and append it to the table, along with any buffered failures."""
        records, self._failures = [
            *self._finished_batches(queries),
            *self._failures,
        ], []
        if records:
            create_small_dataframe(self._spark, records, PROGRESS_SCHEMA).coalesce(
                1
            ).write.parquet(self._path, mode="append")

    def read(self) -> DataFrame:
        """Return the progress records of all runs."""
        make_folder(self._spark, self._path)
        return self._spark.read.schema(PROGRESS_SCHEMA).parquet(self._path)

    def _finished_batches(
        self, queries: Mapping[str, StreamingQuery]
    ) -> Iterator[ProgressRecord]:
        names_by_run_id = {str(query.runId): name for name, query in queries.items()}
        while self._inbox.updates:
            progress = self._inbox.updates.popleft()
            name, was_idle = (
                names_by_run_id.get(str(progress.runId)),
                "addBatch" not in progress.durationMs,
            )
            if name is None or was_idle:
                continue
            log.info(
                "%s took in %d rows at %.0f rows/s",
                name,
                progress.numInputRows,
                progress.processedRowsPerSecond,
            )
            yield ProgressRecord(
                query_name=name,
                micro_batch=progress.batchId,
                started_at=datetime.fromisoformat(progress.timestamp),
                duration_seconds=progress.durationMs["triggerExecution"] / 1000,
                input_rows=progress.numInputRows,
                input_rows_per_second=progress.inputRowsPerSecond,
                processed_rows_per_second=progress.processedRowsPerSecond,
            )
