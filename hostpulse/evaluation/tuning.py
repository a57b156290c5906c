"""Ensemble weight tuning on labelled samples with raw scores from both detectors."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame

from hostpulse.config import DEFAULTS, EnsembleWeights
from hostpulse.evaluation.samples import HAS_LABEL
from hostpulse.functions.sql import array, double, aliased_columns
from hostpulse.operators.ensemble import HAS_BOTH_SCORES, RANGE_AGGREGATES, ScoreRanges
from hostpulse.operators.selection import ValueRange, exact_percentiles
from hostpulse.storage import materialize_with_aggregates

# Candidate weights are multiples of 1 / _RESOLUTION; the initial grid uses every _INITIAL_STRIDE-th one.
_RESOLUTION = 25 << 16
_INITIAL_STRIDE = 1 << 16
_TRIALS_PER_ROUND = 37
# The slope between evaluated points is assumed to be at most this multiple of the steepest observed slope.
_SLOPE_MARGIN = 4


def _safe_divide(numerator: int, denominator: int) -> float:
    return numerator / denominator if denominator else 0.0


@dataclass(frozen=True)
class Trial:
    """The percentile threshold and resulting confusion matrix for one pair of weights."""

    weights: EnsembleWeights
    threshold: float
    tp: int
    fp: int
    fn: int
    tn: int

    @property
    def f1_score(self) -> float:
        return _safe_divide(2 * self.tp, 2 * self.tp + self.fp + self.fn)

    @property
    def fpr(self) -> float:
        return _safe_divide(self.fp, self.fp + self.tn)


def best_trial(trials: Sequence[Trial]) -> Trial:
    """Return the trial with the highest F1, breaking ties by lowest false-positive rate, then by input order."""
    return min(trials, key=lambda trial: (-trial.f1_score, trial.fpr))


def _weights(sequence_weight: float) -> EnsembleWeights:
    return EnsembleWeights(sequence_weight, 1 - sequence_weight)


def _propose_points(f1_by_point: dict[int, float], num_points: int) -> list[int]:
    """Propose the next points to evaluate by repeatedly bisecting the interval with the highest upper bound on F1.

    This is Lipschitz optimisation (Shubert, 1972), with bounds based on the steepest observed slope. It converges on
    the peak of a smooth curve and keeps exploring a noisy one. Until a proposed point is evaluated, its F1 is
    interpolated from its neighbours.
    """
    estimates = dict(f1_by_point)
    max_slope = max(
        abs(estimates[b] - estimates[a]) / (b - a)
        for a, b in pairwise(sorted(estimates))
    )

    def score_interval(interval: tuple[int, int]) -> tuple[float, int]:
        left, right = interval
        return (
            estimates[left]
            + estimates[right]
            + _SLOPE_MARGIN * max_slope * (right - left)
        ) / 2, right - left

    proposed = []
    for _ in range(num_points):
        left, right = max(
            (
                interval
                for interval in pairwise(sorted(estimates))
                if interval[1] - interval[0] > 1
            ),
            key=score_interval,
        )
        midpoint = (left + right) // 2
        estimates[midpoint] = (estimates[left] + estimates[right]) / 2
        proposed.append(midpoint)
    return proposed


def _series_lookup_expr(values: Iterable[float]) -> str:
    return f"{array(map(double, values))}[series]"


class WeightTuner:
    """Scales the valid samples once, then evaluates any number of candidate weights in shared passes over them."""

    def __init__(
        self, samples: DataFrame, percentile: float = DEFAULTS.detection.percentile
    ) -> None:
        materialized_df, stats = materialize_with_aggregates(
            samples.filter(f"{HAS_BOTH_SCORES} AND {HAS_LABEL}").select(
                "sequence_raw", "isolation_raw", "y_true"
            ),
            count="count(*)",
            positives="count_if(y_true = 1)",
            **RANGE_AGGREGATES,
        )
        self._scaled = ScoreRanges.measured(stats).scale(materialized_df)
        self._count = stats["count"]
        self._positives = stats["positives"]
        self._percentile = percentile

    def try_weights(self, candidates: Sequence[EnsembleWeights]) -> list[Trial]:
        """Return one trial per candidate, each with its own exact threshold, or an empty list if there are no samples.

        Every pass scores each sample for all candidates during the scan and shuffles only counts.
        """
        if not self._count:
            return []
        sequence_weight = _series_lookup_expr(
            weights.sequence for weights in candidates
        )
        isolation_weight = _series_lookup_expr(
            weights.isolation for weights in candidates
        )
        exploded_df = self._scaled.selectExpr(
            "*", f"explode(sequence(0, {len(candidates) - 1})) AS series"
        )
        scores = exploded_df.selectExpr(
            "*",
            f"{sequence_weight} * sequence_score + {isolation_weight} * isolation_score AS value",
        )
        thresholds = exact_percentiles(
            scores, len(candidates), self._percentile, ValueRange(self._count, 0, 1)
        )
        counts_df = (
            scores.filter(f"value > {_series_lookup_expr(thresholds)}")
            .groupBy("series")
            .agg(*aliased_columns(tp="count_if(y_true = 1)", fp="count_if(y_true = 0)"))
        )
        counts = {row.series: (row.tp, row.fp) for row in counts_df.collect()}
        trials = []
        for series, (weights, threshold) in enumerate(
            zip(candidates, thresholds, strict=True)
        ):
            tp, fp = counts.get(series, (0, 0))
            trials.append(
                Trial(
                    weights,
                    threshold,
                    tp,
                    fp,
                    self._positives - tp,
                    self._count - self._positives - fp,
                )
            )
        return trials

    def sweep(self, steps: int = 100) -> list[Trial]:
        """Run a grid search over evenly spaced sequence weights from 0 to 1."""
        return self.try_weights([_weights(step / steps) for step in range(steps + 1)])

    def search(
        self, trial_count: int = 100, start: EnsembleWeights = DEFAULTS.weights
    ) -> list[Trial]:
        """Evaluate ``start`` and a coarse grid, then batches of weights chosen adaptively from earlier results."""
        start_point = round(start.sequence * _RESOLUTION)
        batch = list(
            dict.fromkeys([start_point, *range(0, _RESOLUTION + 1, _INITIAL_STRIDE)])
        )[:trial_count]
        trials: dict[int, Trial] = {}
        while self._count:
            trials.update(
                zip(
                    batch,
                    self.try_weights(
                        [_weights(point / _RESOLUTION) for point in batch]
                    ),
                    strict=True,
                )
            )
            if len(trials) >= trial_count:
                break
            f1_by_point = {point: trial.f1_score for point, trial in trials.items()}
            batch = _propose_points(
                f1_by_point, min(_TRIALS_PER_ROUND, trial_count - len(trials))
            )
        return list(trials.values())
