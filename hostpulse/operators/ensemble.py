"""Combine ``sequence_raw`` and ``isolation_raw`` detector scores into an ensemble score, threshold and prediction."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostpulse.config import EnsembleWeights
from hostpulse.functions.numeric import is_finite, min_max_scale
from hostpulse.functions.sql import column_map, double
from hostpulse.operators.joins import with_group_stats
from hostpulse.operators.selection import (
    ValueRange,
    exact_percentile,
    flag_above_threshold,
)
from hostpulse.storage import materialize_with_aggregates

HAS_BOTH_SCORES = is_finite("sequence_raw", "isolation_raw")

RANGE_AGGREGATES = {
    "sequence_low": "min(sequence_raw)",
    "sequence_high": "max(sequence_raw)",
    "isolation_low": "min(isolation_raw)",
    "isolation_high": "max(isolation_raw)",
}


def _scaled(
    df: DataFrame,
    sequence_low: str,
    sequence_high: str,
    isolation_low: str,
    isolation_high: str,
) -> DataFrame:
    return df.withColumns(
        column_map(
            sequence_score=min_max_scale("sequence_raw", sequence_low, sequence_high),
            isolation_score=min_max_scale(
                "isolation_raw", isolation_low, isolation_high
            ),
        )
    )


def _scale_by_range_columns(df: DataFrame) -> DataFrame:
    return _scaled(df, *RANGE_AGGREGATES).drop(*RANGE_AGGREGATES)


@dataclass(frozen=True)
class ScoreRanges:
    """Min-max scaling bounds: the raw scores that map to 0 and 1."""

    sequence_low: float
    sequence_high: float
    isolation_low: float
    isolation_high: float

    @classmethod
    def measured(cls, stats: Mapping[str, float | None]) -> ScoreRanges:
        """Build ranges from the results of ``RANGE_AGGREGATES``. Nulls from an empty input default to 0."""
        return cls(**{name: stats[name] or 0.0 for name in RANGE_AGGREGATES})

    def scale(self, df: DataFrame) -> DataFrame:
        """Add ``sequence_score`` and ``isolation_score``. Raw scores outside the ranges are not clipped."""
        return _scaled(
            df, **{name: double(value) for name, value in asdict(self).items()}
        )


def scale_by_group(raw_scores_df: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Min-max scale both scores within groups of any size."""
    return _scale_by_range_columns(
        with_group_stats(raw_scores_df, group_keys, **RANGE_AGGREGATES)
    )


def with_ensemble_score(scaled_df: DataFrame, weights: EnsembleWeights) -> DataFrame:
    """Add ``ensemble_score``, the weighted sum of the two scaled scores."""
    weighted_sum = f"{double(weights.sequence)} * sequence_score + {double(weights.isolation)} * isolation_score"
    return scaled_df.withColumn("ensemble_score", F.expr(weighted_sum))


@dataclass(frozen=True, eq=False)
class PredictionResult:
    """Prediction ``rows`` and their ``count``, with the score ranges and threshold used (None for empty input)."""

    rows: DataFrame
    count: int
    ranges: ScoreRanges
    threshold: float | None


def predict_global(
    raw_scores_df: DataFrame, weights: EnsembleWeights, percentile: float
) -> PredictionResult:
    """Add the scaled scores, ``ensemble_score``, ``threshold`` and ``prediction``, all relative to the whole table.

    The raw scores are materialized once, and their ranges are computed in the same pass.
    """
    materialized_df, stats = materialize_with_aggregates(
        raw_scores_df, count="count(*)", **RANGE_AGGREGATES
    )
    ranges = ScoreRanges.measured(stats)
    scored_df = with_ensemble_score(ranges.scale(materialized_df), weights)
    threshold = exact_percentile(
        scored_df, "ensemble_score", percentile, ValueRange(stats["count"], 0, 1)
    )
    return PredictionResult(
        flag_above_threshold(scored_df, "ensemble_score", threshold),
        stats["count"],
        ranges,
        threshold,
    )


def predict_per_batch(
    raw_scores_df: DataFrame,
    batch_keys: Sequence[str],
    weights: EnsembleWeights,
    percentile: float,
) -> DataFrame:
    """Like :func:`predict_global`, but partitioned by ``batch_keys``. Each batch must be bounded in size."""
    over_clause = f"OVER (PARTITION BY {', '.join(batch_keys)})"
    with_ranges_df = raw_scores_df.selectExpr(
        "*",
        *(
            f"{aggregate} {over_clause} AS {name}"
            for name, aggregate in RANGE_AGGREGATES.items()
        ),
    )
    return (
        with_ensemble_score(_scale_by_range_columns(with_ranges_df), weights)
        .selectExpr(
            "*",
            f"percentile(ensemble_score, {double(percentile / 100)}) {over_clause} AS threshold",
        )
        .selectExpr("*", "if(ensemble_score > threshold, 1, 0) AS prediction")
    )
