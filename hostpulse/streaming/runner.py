"""Start, monitor and stop the queries of a streaming job."""

from __future__ import annotations

import math
import threading
import time
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager, suppress
from dataclasses import dataclass, field

from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from hostpulse.session import run_concurrently, session_defaults, session_settings
from hostpulse.streaming.progress import ProgressLog

HEALTH_CHECK_SECONDS = 1
PROGRESS_SECONDS = 10

STATE_PARTITIONS_SETTING = "spark.hostpulse.statePartitions"
# A task keeps every key that a micro-batch updates in its partition in hash tables.
KEYS_PER_PARTITION = 1_000_000

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_STREAM_DEFAULTS = {
    # Keep state on executor disks instead of the heap, and upload only the changelog on commit.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Unlike the default type, this one has Parquet statistics, which let later scans skip files by time.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}
# Every state partition keeps a write buffer on its executor, even when no task is processing it.
_MANY_PARTITIONS_DEFAULTS = {
    "spark.sql.streaming.stateStore.rocksdb.writeBufferSizeMB": "16"
}
# A query copies the session config on start, so it must not start while another job's overrides are applied.
_STARTING = threading.Lock()

Queries = Mapping[str, StreamingQuery]


@dataclass(frozen=True, eq=False)
class StreamOutput:
    """A sink, its trigger interval in live mode, and an upper bound on the state keys its backlog creates.

    ``defaults`` are Spark settings that apply only to this output and do not override user settings.
    """

    writer: DataStreamWriter
    trigger_seconds: float = 0
    state_keys: int = 0
    defaults: Mapping[str, str] = field(default_factory=dict)

    def start(self, checkpoint_path: str, live: bool) -> StreamingQuery:
        """Start the query. Unless ``live`` is set, it processes the available data and then terminates."""
        interval = f"{int(self.trigger_seconds * 1000)} milliseconds"
        writer = (
            self.writer.trigger(processingTime=interval)
            if live
            else self.writer.trigger(availableNow=True)
        )
        return writer.start(checkpointLocation=checkpoint_path)


def compute_partition_count(keys: int) -> int:
    """Return the number of partitions needed to stay within ``KEYS_PER_PARTITION``."""
    return math.ceil(keys / KEYS_PER_PARTITION)


@contextmanager
def _configure_state_partitions(spark: SparkSession, keys: int) -> Iterator[None]:
    shuffle_partitions = int(spark.conf.get(_SHUFFLE_PARTITIONS))
    partitions = int(
        spark.conf.get(STATE_PARTITIONS_SETTING, None)
        or max(shuffle_partitions, compute_partition_count(keys))
    )
    buffer_defaults = (
        _MANY_PARTITIONS_DEFAULTS
        if compute_partition_count(keys) > shuffle_partitions
        else {}
    )
    with session_defaults(spark, buffer_defaults), session_settings(
        spark, {_SHUFFLE_PARTITIONS: str(partitions)}
    ):
        yield


@contextmanager
def started(
    spark: SparkSession,
    folder: str,
    outputs: Mapping[str, StreamOutput],
    live: bool,
    progress: ProgressLog | None = None,
) -> Iterator[Queries]:
    """Start one query per output, each with its own checkpoint in ``folder``, and stop them all on exit.

    A query's state partition count is fixed on first start. In order of precedence, it is
    ``spark.hostpulse.statePartitions``, ``spark.sql.shuffle.partitions`` if set, or one per core. The last two are
    increased if the output's ``state_keys`` require it. A query failure is raised on exit. Stopping interrupts any
    in-flight micro-batch, which the next run retries; this is not treated as a failure.
    """
    defaults = {
        **_STREAM_DEFAULTS,
        _SHUFFLE_PARTITIONS: str(spark.sparkContext.defaultParallelism),
    }
    queries = {}
    with ExitStack() as stack:
        if progress:
            stack.enter_context(progress.watching(queries))
        with _STARTING, session_defaults(spark, defaults):
            for name, output in outputs.items():
                with _configure_state_partitions(
                    spark, output.state_keys
                ), session_defaults(spark, output.defaults):
                    queries[name] = output.start(f"{folder}/checkpoints/{name}", live)
                stack.callback(_stop_query, spark, queries[name])
        yield queries
        failure = _get_first_exception(queries)
        if progress:
            progress.note_failures(queries)
    if failure:
        raise failure


def _stop_query(spark: SparkSession, query: StreamingQuery) -> None:
    """Stop the query and cancel its running and future jobs.

    ``query.stop`` cancels only running jobs, so a Python sink would otherwise keep submitting new ones.
    """
    if query.isActive:
        run_concurrently(
            spark,
            query.stop,
            lambda: spark._jsc.sc().cancelJobGroupAndFutureJobs(str(query.runId)),
        )
    query.stop()


def _get_first_exception(queries: Queries) -> StreamingQueryException | None:
    return next(filter(None, (query.exception() for query in queries.values())), None)


def await_queries(queries: Queries, deadline: float) -> bool:
    """Wait until ``deadline`` (monotonic clock). Return ``False`` as soon as all queries terminate or one fails."""
    while (
        active := [query for query in queries.values() if query.isActive]
    ) and not _get_first_exception(queries):
        remaining = deadline - time.monotonic()
        if remaining <= 0:
            return True
        with suppress(StreamingQueryException):
            active[0].awaitTermination(max(min(remaining, HEALTH_CHECK_SECONDS), 0.01))
    return False


def run_outputs(
    spark: SparkSession,
    folder: str,
    outputs: Mapping[str, StreamOutput],
    run_seconds: float | None = None,
    progress: ProgressLog | None = None,
) -> None:
    """Run until the backlog is consumed or, if given, for ``run_seconds`` (``math.inf`` runs until interrupted).

    If a query fails, all queries are stopped and its exception is recorded and then raised.
    """
    with started(spark, folder, outputs, run_seconds is not None, progress) as queries:
        deadline = time.monotonic() + (math.inf if run_seconds is None else run_seconds)
        while time.monotonic() < deadline and await_queries(
            queries, min(deadline, time.monotonic() + PROGRESS_SECONDS)
        ):
            if progress:
                progress.flush(queries)
