"""Log aggregations by time window, source and load batch. The first two also support streaming input."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostpulse.functions.sql import column_map, aliased_columns
from hostpulse.functions.times import add_seconds
from hostpulse.operators.readings import nullify_non_finite

WINDOW_KEY = ("window_start", "source")

WINDOW_STATISTICS = {
    "record_count": "count(*)",
    "avg_cpu_usage": "avg(cpu_usage)",
    "max_cpu_usage": "max(cpu_usage)",
    "avg_memory_usage": "avg(memory_usage)",
    "max_memory_usage": "max(memory_usage)",
    "avg_network_io": "avg(network_io)",
    "avg_disk_io": "avg(disk_io)",
    "avg_response_time": "avg(response_time)",
    "max_response_time": "max(response_time)",
    "anomaly_count": "sum(is_anomaly)",
    "anomaly_rate": "100D * sum(is_anomaly) / count(*)",
}

SOURCE_METRICS = ("cpu_usage", "memory_usage", "response_time")
SOURCE_STATISTICS = {
    "total_records": "count(*)",
    "avg_cpu": "avg(cpu_usage)",
    "max_cpu": "max(cpu_usage)",
    "avg_memory": "avg(memory_usage)",
    "avg_response_time": "avg(response_time)",
    "total_anomalies": "sum(is_anomaly)",
}

_SECONDS_IN_2000_YEARS = 730_485 * 86_400


def aggregate_windows(
    df: DataFrame,
    window_seconds: int,
    slide_seconds: int,
    lateness_seconds: int | None = None,
    **aggregates: str,
) -> DataFrame:
    """Compute SQL aggregates per source and ``log_timestamp`` window. ``lateness_seconds`` bounds streaming state.

    A stream's watermark starts at the Unix epoch, so Spark would drop readings from clocks that were reset to just
    before it, even if nothing newer has arrived. Event time is therefore shifted 2000 years forward inside the
    aggregation. The watermark reported in the query's progress includes this offset.
    """
    use_watermark = df.isStreaming and lateness_seconds is not None
    offset = (
        math.ceil(_SECONDS_IN_2000_YEARS / slide_seconds) * slide_seconds
        if use_watermark
        else 0
    )
    events_df = df.filter("log_timestamp IS NOT NULL").withColumn(
        "event_time", F.expr(add_seconds("log_timestamp", offset))
    )
    if use_watermark:
        events_df = events_df.withWatermark("event_time", f"{lateness_seconds} seconds")
    return (
        events_df.groupBy(
            F.window(
                "event_time", f"{window_seconds} seconds", f"{slide_seconds} seconds"
            ),
            "source",
        )
        .agg(*aliased_columns(**aggregates))
        .selectExpr(
            f"{add_seconds('window.start', -offset)} AS window_start",
            f"{add_seconds('window.end', -offset)} AS window_end",
            "source",
            *aggregates,
        )
    )


def summarize_windows(
    logs: DataFrame,
    window_seconds: int,
    slide_seconds: int | None = None,
    lateness_seconds: int | None = None,
) -> DataFrame:
    """Compute unrounded metric statistics and the anomaly rate per source and window. Defaults to tumbling windows."""
    slide_seconds = slide_seconds or window_seconds
    return aggregate_windows(
        nullify_non_finite(logs),
        window_seconds,
        slide_seconds,
        lateness_seconds,
        **WINDOW_STATISTICS,
    )


def round_summary(summary_df: DataFrame) -> DataFrame:
    """Round a window summary's averages and anomaly rate to two decimals for display."""
    cols_to_round = [
        name
        for name in WINDOW_STATISTICS
        if name.startswith("avg_") or name == "anomaly_rate"
    ]
    return summary_df.withColumns(
        column_map(**{name: f"round({name}, 2)" for name in cols_to_round})
    )


def source_summary(logs: DataFrame) -> DataFrame:
    """Compute the record count, metric statistics and labelled anomaly count per source."""
    return (
        nullify_non_finite(logs, SOURCE_METRICS)
        .groupBy("source")
        .agg(*aliased_columns(**SOURCE_STATISTICS))
    )


def count_labels(logs: DataFrame) -> DataFrame:
    """Count anomalous, normal and unlabelled rows per load batch. Adds a grand total row, even for empty input."""
    count_exprs = {
        "record_count": "count(*)",
        "anomaly_count": "count_if(is_anomaly = 1)",
        "normal_count": "count_if(is_anomaly = 0)",
        "unlabelled_count": "count_if((is_anomaly IN (0, 1)) IS NOT TRUE)",
    }
    counts_df = (
        logs.groupBy("batch_id")
        .agg(*aliased_columns(**count_exprs))
        .selectExpr("false AS is_total", "*")
    )
    total_exprs = (f"coalesce(sum({name}), 0) AS {name}" for name in count_exprs)
    return counts_df.unionByName(
        counts_df.selectExpr(
            "true AS is_total", "bigint(NULL) AS batch_id", *total_exprs
        )
    )
