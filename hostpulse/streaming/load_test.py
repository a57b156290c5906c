"""Measure a streaming job's latency and throughput by replaying a captured topic on a wall-clock schedule."""

from __future__ import annotations

import math
import time
from collections.abc import Callable, Collection, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame

from hostpulse.functions.numeric import safe_divide
from hostpulse.functions.sql import double, aliased_columns
from hostpulse.functions.times import MICROS_PER_SECOND
from hostpulse.session import create_small_dataframe
from hostpulse.storage import exists
from hostpulse.streaming.progress import ProgressLog
from hostpulse.streaming.replay import TableReplayer
from hostpulse.streaming.runner import StreamOutput, started, await_queries

TARGET_LATENCY_SECONDS = 1.0
TARGET_EVENTS_PER_HOUR = 50_000_000

RELEASE_SECONDS = 0.25
# Stop releasing segments after this fraction of the run, so a job that keeps up has time to finish.
_RELEASE_DURATION_FRACTION = 0.75
_COMMITTED_AT = f"unix_micros(started_at) / {MICROS_PER_SECOND} + duration_seconds"
_RELEASE_SCHEMA = (
    "query_name string, released_at double, rows bigint, rows_so_far bigint"
)


def _compute_segment_latencies(batches: DataFrame, releases: DataFrame) -> DataFrame:
    """Compute each consumed segment's ``latency`` per query, from its release to the first commit that includes it."""
    commits = batches.selectExpr(
        "query_name",
        "sum(input_rows) OVER (PARTITION BY query_name ORDER BY micro_batch) AS rows_so_far",
        f"{_COMMITTED_AT} AS committed_at",
    )
    first_commit = (
        "min(committed_at) OVER (PARTITION BY query_name ORDER BY rows_so_far DESC)"
    )
    timeline = releases.unionByName(commits, allowMissingColumns=True)
    return timeline.selectExpr(
        "query_name", "rows", f"{first_commit} - released_at AS latency"
    ).dropna()


def build_load_report(
    progress: DataFrame,
    query_names: Collection[str],
    releases: Sequence[tuple[float, int]],
    total_rows: int,
) -> DataFrame:
    """Summarize latency and throughput per query from ``progress`` records and (time, row count) ``releases``."""
    spark = progress.sparkSession
    batches = progress.filter("input_rows > 0")
    running_totals = list(accumulate(row_count for _, row_count in releases))
    release_rows = [
        (name, *release, total)
        for name in query_names
        for release, total in zip(releases, running_totals, strict=True)
    ]
    latencies = _compute_segment_latencies(
        batches, create_small_dataframe(spark, release_rows, _RELEASE_SCHEMA)
    )
    queries = create_small_dataframe(
        spark, [[name] for name in query_names], "query_name string"
    )
    throughput_aggs = aliased_columns(
        micro_batches="count(*)",
        input_rows="sum(input_rows)",
        events_per_second=safe_divide("sum(input_rows)", "sum(duration_seconds)"),
    )
    latency_aggs = aliased_columns(
        avg_latency_seconds="sum(latency * rows) / sum(rows)",
        median_latency_seconds="percentile(latency, 0.5, rows)",
        max_latency_seconds="max(latency)",
    )
    return (
        queries.join(
            batches.groupBy("query_name").agg(*throughput_aggs), "query_name", "left"
        )
        .fillna(0)
        .join(latencies.groupBy("query_name").agg(*latency_aggs), "query_name", "left")
        .selectExpr(
            "*",
            f"{total_rows} - input_rows AS remaining_rows",
            "events_per_second * 3600 AS events_per_hour",
            f"input_rows = {total_rows} AND (max_latency_seconds < {double(TARGET_LATENCY_SECONDS)}) IS TRUE "
            "AS meets_latency_target",
            f"events_per_second * 3600 >= {TARGET_EVENTS_PER_HOUR} AS meets_volume_target",
        )
    )


def run_load_test(
    messages: DataFrame,
    build_outputs: Callable[[DataFrame], Mapping[str, StreamOutput]],
    folder: str,
    run_seconds: float,
) -> DataFrame:
    """Run the streaming queries for ``run_seconds``, releasing a segment of ``messages`` every ``RELEASE_SECONDS``.

    Returns one row per query, where ``remaining_rows`` counts rows not committed by the deadline. Latency is measured
    from a segment's release to its micro-batch commit, when the results become visible. Throughput is input rows
    per second of processing time. A load test cannot be resumed, so each run needs its own ``folder``.
    """
    spark = messages.sparkSession
    num_segments = math.ceil(run_seconds * _RELEASE_DURATION_FRACTION / RELEASE_SECONDS)
    if exists(spark, f"{folder}/replay"):
        raise FileExistsError(f"{folder} holds an earlier run")
    replayer = TableReplayer.by_time(
        messages, "broker_timestamp", num_segments, f"{folder}/replay"
    )
    segment_sizes = replayer.pending_sizes()
    outputs = build_outputs(replayer.stream())
    progress = ProgressLog(spark, f"{folder}/progress")
    pending_releases = replayer.releases()
    releases = []
    with started(spark, folder, outputs, live=True, progress=progress) as queries:
        start = time.monotonic()
        deadline = time.time() + run_seconds
        for segment_no, row_count in sorted(segment_sizes.items()):
            if (
                not await_queries(queries, start + segment_no * RELEASE_SECONDS)
                or time.monotonic() > start + run_seconds
            ):
                break
            releases.append((time.time(), row_count))
            next(pending_releases)
        await_queries(queries, start + run_seconds)
    committed_by_deadline = progress.read().filter(
        f"{_COMMITTED_AT} <= {double(deadline)}"
    )
    return build_load_report(
        committed_by_deadline, outputs, releases, sum(segment_sizes.values())
    )
