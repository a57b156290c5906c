"""Filter and order log readings for the detectors, and split them into training and test periods."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostpulse.functions.numeric import finite_or_null, is_finite
from hostpulse.functions.sql import column_map
from hostpulse.operators.running import RunningAggregate
from hostpulse.operators.selection import find_split_predicate
from hostpulse.operators.sequences import SequenceWindows
from hostpulse.operators.slicing import Ordering
from hostpulse.schemas import METRICS

IS_COMPLETE = is_finite(*METRICS)
IS_USABLE = f"log_timestamp IS NOT NULL AND {IS_COMPLETE}"

TIME_ORDER = ("log_timestamp", "row_id")
TIME_ORDER_NULLS_LAST = ("log_timestamp IS NULL", *TIME_ORDER)
SOURCE_SERIES = Ordering(("source",), TIME_ORDER)


def nullify_non_finite(df: DataFrame, columns: Sequence[str] = METRICS) -> DataFrame:
    """Replace NaN and infinite values with null so that they count as missing."""
    return df.withColumns(
        column_map(**{name: finite_or_null(name) for name in columns})
    )


def filter_usable_readings(logs: DataFrame) -> DataFrame:
    """Return the rows that have a timestamp and finite values for all five metrics."""
    return logs.filter(IS_USABLE)


def build_source_windows(
    logs: DataFrame,
    length: int,
    row_count: int | None = None,
    max_rows: float = math.inf,
    **aggregates: RunningAggregate,
) -> SequenceWindows:
    """Build time-ordered windows over each source's usable rows, with at most about ``max_rows`` rows per task."""
    row_count = logs.count() if row_count is None else row_count
    return SequenceWindows.of(
        filter_usable_readings(logs),
        SOURCE_SERIES,
        length,
        row_count,
        max_rows=max_rows,
        **aggregates,
    )


@dataclass(frozen=True, eq=False)
class TimeSplit:
    """Readings with an ``is_train`` column. Each split is a scan filter, so nothing is shuffled or materialized."""

    rows: DataFrame
    train_count: int
    test_count: int
    tallies: tuple[int, ...] = ()

    @property
    def train(self) -> DataFrame:
        return self.rows.filter("is_train").drop("is_train")

    @property
    def test(self) -> DataFrame:
        return self.rows.filter("NOT is_train").drop("is_train")


def split_by_time(
    logs: DataFrame, train_ratio: float, count_conditions: Sequence[str] = ()
) -> TimeSplit:
    """Mark the earliest ``floor(train_ratio * n)`` of the n usable readings across all sources as training data.

    Ties are broken by ``row_id``. Also counts the log rows, usable or not, matching each of ``count_conditions``.
    """
    split = find_split_predicate(
        logs, TIME_ORDER, train_ratio, IS_USABLE, count_conditions
    )
    flagged_df = filter_usable_readings(logs).withColumn(
        "is_train", F.expr(split.condition)
    )
    return TimeSplit(flagged_df, split.count, split.total - split.count, split.tallies)
