"""Standard scaling of a detector's input metrics."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from hostpulse.errors import NotEnoughDataError
from hostpulse.functions.numeric import MIN_RANGE
from hostpulse.functions.sql import array, double, text
from hostpulse.operators.readings import TimeSplit
from hostpulse.schemas import METRICS


@dataclass(frozen=True, eq=False)
class Scaler:
    """A standard scaler with one mean and standard deviation per metric, in the order of ``features``."""

    means: np.ndarray
    stds: np.ndarray
    features: tuple[str, ...] = METRICS

    @classmethod
    def from_moments(
        cls, means: Sequence[float], stds: Sequence[float], features: Sequence[str]
    ) -> Scaler:
        """Build a scaler from means and standard deviations. Constant features are centred but not scaled."""
        return cls(
            np.array(means),
            np.where(np.array(stds) < MIN_RANGE, 1.0, stds),
            tuple(features),
        )

    def apply(self, readings: np.ndarray) -> np.ndarray:
        """Scale an array whose last axis holds the features."""
        return (readings - self.means) / self.stds

    def expressions(self) -> list[str]:
        """Return a SQL expression for each scaled feature."""
        feature_stats = zip(self.features, self.means, self.stds, strict=True)
        return [
            f"(({name} - {double(mean)}) / {double(std)})"
            for name, mean, std in feature_stats
        ]


def moment_aggregates(
    features: Sequence[str], condition: str = "true"
) -> dict[str, str]:
    """Build SQL arrays of feature means and population standard deviations over rows matching ``condition``."""
    return {
        "means": array(f"avg({name}) FILTER (WHERE {condition})" for name in features),
        "deviations": array(
            f"stddev_pop({name}) FILTER (WHERE {condition})" for name in features
        ),
    }


def fit_scaler(readings: DataFrame, features: Sequence[str] = METRICS) -> Scaler:
    """Fit a scaler on ``readings``. Feature values must be finite."""
    means, stds = readings.selectExpr(*moment_aggregates(features).values()).first()
    if means[0] is None:
        raise NotEnoughDataError("there are no training rows")
    return Scaler.from_moments(means, stds, features)


def scaler_drift(split: TimeSplit, features: Sequence[str] = METRICS) -> DataFrame:
    """Compute each feature's training mean and scale, and its test mean standardized by them, in a single scan."""
    train_aggregates = moment_aggregates(features, "is_train")
    scale = (
        f"if(deviations[feature_no] < {double(MIN_RANGE)}, 1D, deviations[feature_no])"
    )
    return (
        split.rows.selectExpr(
            "count_if(is_train) AS train_count",
            *(f"{aggregate} AS {name}" for name, aggregate in train_aggregates.items()),
            f"{moment_aggregates(features, 'NOT is_train')['means']} AS test_means",
        )
        .filter("train_count > 0")
        .selectExpr(
            "*", f"posexplode({array(map(text, features))}) AS (feature_no, feature)"
        )
        .selectExpr(
            "feature",
            "feature_no",
            "train_count",
            "means[feature_no] AS mean_value",
            f"{scale} AS scale_value",
            f"(test_means[feature_no] - means[feature_no]) / {scale} AS test_scaled_mean",
        )
    )
