"""Dashboard tables: score distributions and predicted anomalies over time."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from hostpulse.evaluation.samples import BY_MODEL, HAS_SCORE, HAS_TIME, HAS_VERDICT
from hostpulse.functions.sql import aliased_columns
from hostpulse.operators.joins import with_group_stats
from hostpulse.operators.running import RunningAggregate, with_row_index
from hostpulse.operators.slicing import Ordering

HISTOGRAM_BINS = 30


def histogram(
    samples: DataFrame, group_cols: Sequence[str] = BY_MODEL, bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Compute an equal-width histogram over each group's score range, including empty bins.

    A group with a constant score uses a range of width 1.
    """
    padding = "if(min(score) = max(score), 0.5D, 0D)"
    bounds = {"low": f"min(score) - {padding}", "high": f"max(score) + {padding}"}
    bin_no = f"int(least({bins - 1}, try_divide(score - low, high - low) * {bins}))"
    counts_by_bin = (
        "map_from_entries(collect_list(struct(bin_no, struct(samples, flagged))))"
    )
    return (
        with_group_stats(samples.filter(HAS_SCORE), group_cols, **bounds)
        .groupBy(*group_cols, *bounds, *aliased_columns(bin_no=bin_no))
        .agg(*aliased_columns(samples="count(*)", flagged="count_if(y_pred = 1)"))
        .groupBy(*group_cols, *bounds)
        .agg(*aliased_columns(total="sum(samples)", filled=counts_by_bin))
        .selectExpr(
            "*",
            f"(high - low) / {bins} AS width",
            f"explode(sequence(0, {bins - 1})) AS bin_no",
        )
        .selectExpr(
            *group_cols,
            "bin_no",
            "low + bin_no * width AS bin_start",
            "low + (bin_no + 1) * width AS bin_end",
            "coalesce(filled[bin_no].samples, 0) AS sample_count",
            "coalesce(filled[bin_no].flagged, 0) AS flagged_count",
            "try_divide(coalesce(filled[bin_no].samples, 0), total * width) AS density",
        )
    )


def running_flag_count(
    samples: DataFrame, group_cols: Sequence[str] = BY_MODEL
) -> DataFrame:
    """Add ``row_index`` and the running count ``cumulative_anomalies`` to each group's predictions, in time order."""
    predictions = samples.filter(f"{HAS_TIME} AND {HAS_VERDICT}")
    ordering = Ordering(tuple(group_cols), ("log_timestamp", "sample_id"))
    return with_row_index(
        predictions, ordering, cumulative_anomalies=RunningAggregate("sum", "y_pred")
    )


def flag_rate_by_count(
    samples: DataFrame,
    size: int = 100,
    stride: int = 25,
    group_cols: Sequence[str] = BY_MODEL,
) -> DataFrame:
    """Compute the percentage flagged in each complete window of ``size`` predictions, sliding by ``stride``.

    Predictions are pre-aggregated into panes aligned with the window boundaries, so panes rather than individual
    rows are exploded into windows.
    """
    pane_size = math.gcd(size, stride)
    latest_start = f"pane_start div {stride} * {stride}"
    pane_aggs = aliased_columns(
        verdicts="count(*)",
        flags="sum(y_pred)",
        first="min(log_timestamp)",
        last="max(log_timestamp)",
    )
    window_aggs = aliased_columns(
        first_timestamp="min(first)",
        last_timestamp="max(last)",
        anomaly_rate=f"100D * sum(flags) / {size}",
        verdicts="sum(verdicts)",
    )
    return (
        running_flag_count(samples, group_cols)
        .groupBy(
            *group_cols,
            *aliased_columns(pane_start=f"row_index div {pane_size} * {pane_size}"),
        )
        .agg(*pane_aggs)
        .selectExpr(
            "*",
            f"explode(sequence({latest_start}, {latest_start} - {size}, -{stride})) AS start_index",
        )
        .filter(f"start_index >= 0 AND pane_start < start_index + {size}")
        .groupBy(*group_cols, "start_index")
        .agg(*window_aggs)
        .filter(f"verdicts = {size}")
        .drop("verdicts")
    )
