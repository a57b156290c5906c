"""Exact percentiles and rank-based splits without a global sort.

Spark's ``percentile`` collects every distinct value in one task. Here, each pass builds a histogram with a
bounded number of buckets and narrows the search to the bucket containing the target rank, until that bucket is
small enough to sort. Only bucket counts are shuffled, and a trillion values take two or three passes.
"""

from __future__ import annotations

import math
import sys
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame

from hostpulse.functions.sql import array, column_map, double, aliased_columns
from hostpulse.storage import materialize_with_aggregates

# Maximum number of values to sort in a single task.
SORTABLE = 16_384
# Each pass uses at most MAX_CELLS histogram buckets across all series, but at least MIN_CELLS per series.
MAX_CELLS = 65_536
MIN_CELLS = 128


@dataclass(frozen=True)
class ValueRange:
    """The exact number of values, and the range in which most of them are expected."""

    count: int
    low: float
    high: float


@dataclass(frozen=True)
class _RankBracket:
    """A search range of ``count`` values from ``low`` to ``high``, with the target's 0-based ``rank`` within it."""

    low: float | int
    high: float | int
    count: int
    rank: int


def _literal(value: float | int) -> str:
    return f"({value}L)" if isinstance(value, int) else double(value)


def _bracket_field_sql(brackets: Mapping[int, _RankBracket], field: str) -> str:
    """Build SQL that looks up a bracket ``field`` by the row's series, or null if the series has no bracket."""
    series_ids = range(max(brackets) + 1)
    literals = [
        _literal(getattr(brackets[series], field)) if series in brackets else "NULL"
        for series in series_ids
    ]
    return f"get({array(literals)}, series)"


def _to_single_series(df: DataFrame, value: str) -> DataFrame:
    # A literal series would trigger Spark's unpartitioned window warning, even with at most MAX_CELLS buckets.
    return df.selectExpr("explode(array(0)) AS series", f"{value} AS value")


def _filter_to_brackets(
    values_df: DataFrame, brackets: Mapping[int, _RankBracket]
) -> DataFrame:
    return values_df.filter(
        f"value >= {_bracket_field_sql(brackets, 'low')} AND value <= {_bracket_field_sql(brackets, 'high')}"
    )


def _narrow_brackets(
    values_df: DataFrame, brackets: Mapping[int, _RankBracket]
) -> dict[int, list[_RankBracket]]:
    """Run one histogram pass and return, per series, the one or two buckets containing the target and next ranks."""
    desired_buckets = (
        32 * max(bracket.count for bracket in brackets.values()) // SORTABLE
    )
    bucket_count = max(min(desired_buckets, MAX_CELLS // len(brackets)), MIN_CELLS)
    low = _bracket_field_sql(brackets, "low")
    high = _bracket_field_sql(brackets, "high")
    # Halve the operands if the width of a range could overflow a bigint or a double.
    halve_sql = (
        " / 2"
        if any(bracket.high - bracket.low > 2**62 for bracket in brackets.values())
        else ""
    )
    scaled_value = f"try_divide(value{halve_sql} - {low}{halve_sql}, {high}{halve_sql} - {low}{halve_sql})"
    rank_in_bucket = f"{_bracket_field_sql(brackets, 'rank')} + size - sum(size) OVER (PARTITION BY series ORDER BY cell)"
    target_buckets_df = (
        values_df.groupBy(
            "series",
            *aliased_columns(
                cell=f"int(least(greatest({scaled_value}, 0D), 1D) * {bucket_count})"
            ),
        )
        .agg(*aliased_columns(low="min(value)", high="max(value)", size="count(*)"))
        .selectExpr("*", f"{rank_in_bucket} AS rank")
        .filter("rank BETWEEN -1 AND size - 1")
    )
    narrowed = defaultdict(list)
    for bucket in sorted(target_buckets_df.collect()):
        narrowed[bucket.series].append(
            _RankBracket(bucket.low, bucket.high, bucket.size, bucket.rank)
        )
    return narrowed


def _find_adjacent_rank_values(
    values_df: DataFrame, brackets: Mapping[int, _RankBracket]
) -> dict[int, tuple[float, float]]:
    """Return the values at the target and next ranks per series, repeating the target if it is the last value."""
    rank_values = {}
    while brackets and max(bracket.count for bracket in brackets.values()) > SORTABLE:
        narrowed, brackets = _narrow_brackets(values_df, brackets), {}
        for series, (bucket, *next_buckets) in narrowed.items():
            if next_buckets or bucket.low == bucket.high:
                rank_values[series] = (
                    bucket.high,
                    next_buckets[0].low if next_buckets else bucket.high,
                )
            else:
                brackets[series] = bucket
        values_df = _filter_to_brackets(values_df, brackets) if brackets else values_df
    if brackets:
        pair_expr = f"slice(sort_array(collect_list(value)), int({_bracket_field_sql(brackets, 'rank')}) + 1, 2)"
        pairs = (
            values_df.groupBy("series").agg(*aliased_columns(pair=pair_expr)).collect()
        )
        rank_values.update({row.series: (row.pair[0], row.pair[-1]) for row in pairs})
    return rank_values


def exact_percentiles(
    values_df: DataFrame, series_count: int, level: float, value_range: ValueRange
) -> list[float]:
    """Compute the linearly interpolated percentile of several non-empty, equal-length series in shared passes.

    ``values_df`` has the columns ``series`` (0 to ``series_count`` - 1) and ``value`` (a non-null double).
    """
    if not 0 <= level <= 100:
        raise ValueError(f"a percentile lies in [0, 100], not at {level}")
    position = (value_range.count - 1) * Fraction(str(level)) / 100
    # Clamp overflowed scores to the largest finite double so that every range has a well-defined width.
    max_double = sys.float_info.max
    values_df = values_df.selectExpr(
        "series",
        f"greatest(least(value, {double(max_double)}), {double(-max_double)}) AS value",
    )
    low, high = (
        max(min(max_double, float(bound)), -max_double)
        for bound in (value_range.low, value_range.high)
    )
    initial_bracket = _RankBracket(low, high, value_range.count, math.floor(position))
    rank_values = _find_adjacent_rank_values(
        values_df, dict.fromkeys(range(series_count), initial_bracket)
    )
    fraction = float(position - initial_bracket.rank)
    return [
        lower + (upper - lower) * fraction if fraction else lower
        for _, (lower, upper) in sorted(rank_values.items())
    ]


def value_range_aggregates(value: str) -> dict[str, str]:
    """Return the aggregates needed to build the :class:`ValueRange` of a SQL expression."""
    return {"count": f"count({value})", "low": f"min({value})", "high": f"max({value})"}


def exact_percentile(
    df: DataFrame, value: str, level: float, value_range: ValueRange | None = None
) -> float | None:
    """Return the linearly interpolated percentile of a SQL expression's non-null values, or None if there are none.

    Passing a precomputed ``value_range`` saves one scan.
    """
    value_range = value_range or ValueRange(
        *df.agg(*aliased_columns(**value_range_aggregates(value))).first()
    )
    if not value_range.count:
        return None
    values_df = _to_single_series(df, value).filter("value IS NOT NULL")
    return exact_percentiles(values_df, 1, level, value_range)[0]


def flag_above_threshold(
    df: DataFrame, score: str, threshold: float | None, name: str = "threshold"
) -> DataFrame:
    """Add the threshold as a column, and ``prediction``: 1 for a score strictly above it, else 0."""
    threshold_sql = double(threshold)
    return df.withColumns(
        column_map(
            **{name: threshold_sql}, prediction=f"if({score} > {threshold_sql}, 1, 0)"
        )
    )


def materialize_with_percentile(
    df: DataFrame, value: str, level: float
) -> tuple[DataFrame, float | None]:
    """Materialize an expensive DataFrame and return it with the exact percentile of a SQL expression."""
    materialized_df, stats = materialize_with_aggregates(
        df, **value_range_aggregates(value)
    )
    return materialized_df, exact_percentile(
        materialized_df, value, level, ValueRange(**stats)
    )


def flag_top_scores(df: DataFrame, score: str, level: float) -> DataFrame:
    """Flag the rows above the ``level``-th percentile of ``score``. The scores are computed once."""
    materialized_df, threshold = materialize_with_percentile(df, score, level)
    return flag_above_threshold(materialized_df, score, threshold)


@dataclass(frozen=True)
class SplitPredicate:
    """A SQL ``condition`` that matches exactly ``count`` of ``total`` rows."""

    condition: str
    count: int
    total: int
    tallies: tuple[int, ...] = ()


def find_split_predicate(
    df: DataFrame,
    sort_keys: Sequence[str],
    fraction: float,
    among: str = "true",
    tallies: Sequence[str] = (),
) -> SplitPredicate:
    """Build a predicate that selects the first ``floor(fraction * n)`` of n rows ordered by ``sort_keys``.

    The sort keys must be non-null timestamps or integers that order the rows without ties. The predicate compares
    them directly with literals, so scans can skip the files on the other side of the split.
    Only rows matching ``among`` are ranked. The first scan also counts all rows matching each condition in ``tallies``.
    """
    timestamp_keys = {
        key
        for key, (_, dtype) in zip(
            sort_keys, df.selectExpr(*sort_keys).dtypes, strict=True
        )
        if dtype == "timestamp"
    }
    numeric_exprs = {
        key: f"unix_micros({key})" if key in timestamp_keys else key
        for key in sort_keys
    }

    def comparison_sql(key: str, operator: str, value: int) -> str:
        return f"{key} {operator} {f'timestamp_micros({value})' if key in timestamp_keys else _literal(value)}"

    counts_sql = ", ".join(f"count_if({condition})" for condition in (among, *tallies))
    range_exprs = [
        f"array(min({expr}) FILTER (WHERE {among}), max({expr}) FILTER (WHERE {among}))"
        for expr in numeric_exprs.values()
    ]
    (total, *condition_counts), *ranges = df.selectExpr(
        f"array({counts_sql})", *range_exprs
    ).first()
    df = df.filter(among)
    count = math.floor(total * Fraction(str(fraction)))
    if not 0 < count < total:
        return SplitPredicate(
            "true" if count > 0 else "false",
            max(min(count, total), 0),
            total,
            tuple(condition_counts),
        )
    candidate_count, rank = total, count - 1
    for key, (low, high) in zip(sort_keys, ranges, strict=True):
        bracket = _RankBracket(low, high, candidate_count, rank)
        while bracket.count > SORTABLE and bracket.low < bracket.high:
            bracket = _narrow_brackets(
                _to_single_series(df, numeric_exprs[key]), {0: bracket}
            )[0][0]
            df = df.filter(
                f"{comparison_sql(key, '>=', bracket.low)} AND {comparison_sql(key, '<=', bracket.high)}"
            )
        candidate_count = bracket.count
        rank = bracket.rank
    keys_df = df.selectExpr(
        *(f"{expr} AS k{index}" for index, expr in enumerate(numeric_exprs.values()))
    )
    condition = "true"
    for key, value in reversed(
        list(
            zip(
                sort_keys,
                keys_df.orderBy(*keys_df.columns).offset(rank).first(),
                strict=True,
            )
        )
    ):
        condition = f"({comparison_sql(key, '<', value)} OR {comparison_sql(key, '=', value)} AND {condition})"
    return SplitPredicate(condition, count, total, tuple(condition_counts))
