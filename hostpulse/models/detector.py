"""The anomaly detector: a scaler plus a weighted ensemble of an isolation forest and a sequence autoencoder."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame

from hostpulse.config import DEFAULTS, Config, EnsembleWeights
from hostpulse.errors import NotEnoughDataError, NotFittedError
from hostpulse.functions.sql import aliased_columns
from hostpulse.models.forest import fit_forest
from hostpulse.models.linear import LinearAutoencoder, fit_linear_autoencoder
from hostpulse.models.lstm import RecurrentAutoencoder
from hostpulse.models.recurrent import fit_recurrent_autoencoder
from hostpulse.models.scaler import Scaler, fit_scaler
from hostpulse.models.trees import Forest
from hostpulse.operators import ensemble
from hostpulse.operators.readings import build_source_windows
from hostpulse.operators.running import RunningAggregate
from hostpulse.operators.selection import flag_above_threshold
from hostpulse.operators.sequences import SequenceWindows
from hostpulse.schemas import METRICS
from hostpulse.session import run_concurrently

Autoencoder = LinearAutoencoder | RecurrentAutoencoder

RAW_SCORES_SCHEMA = "sequence_raw double, isolation_raw double"
# LSTM scoring costs far more per window than sorting, so its tasks get fewer rows than the default slice size.
RECURRENT_TASK_ROWS = 100_000


@dataclass(frozen=True)
class Calibration:
    """Fixed score ranges and a fixed threshold for classifying each window independently."""

    ranges: ensemble.ScoreRanges
    threshold: float


@dataclass(frozen=True, eq=False)
class Detector:
    """An immutable model, created by :func:`fit_detector` or loaded from a model store.

    Scoring requires a fitted scaler, forest and autoencoder.
    """

    scaler: Scaler | None = None
    forest: Forest | None = None
    autoencoder: Autoencoder | None = None
    weights: EnsembleWeights = DEFAULTS.weights
    window_length: int = DEFAULTS.model.window_length
    calibration: Calibration | None = None
    training_losses: tuple[float, ...] = ()
    name: str = "ensemble"

    def require_fitted(self) -> None:
        """Raise :class:`NotFittedError` if the scaler, forest or autoencoder is missing."""
        if self.scaler is None or self.forest is None or self.autoencoder is None:
            raise NotFittedError("the detector has not been trained")

    def require_calibrated(self) -> Calibration:
        """Return the calibration, or raise :class:`NotFittedError` if the detector is unfitted or uncalibrated."""
        self.require_fitted()
        if self.calibration is None:
            raise NotFittedError(
                "the detector has no fixed threshold; calibrate it first"
            )
        return self.calibration

    def with_weights(self, weights: EnsembleWeights) -> Detector:
        """Return a copy with new ensemble weights, clearing the calibration fitted for the old ones."""
        return replace(self, weights=weights, calibration=None)

    def with_autoencoder(self, autoencoder: Autoencoder) -> Detector:
        """Return a copy with a new autoencoder, clearing the stale calibration and training losses."""
        return replace(
            self, autoencoder=autoencoder, calibration=None, training_losses=()
        )

    @property
    def task_rows(self) -> float:
        """Approximate maximum number of rows to score per task."""
        return (
            RECURRENT_TASK_ROWS
            if isinstance(self.autoencoder, RecurrentAutoencoder)
            else math.inf
        )

    def windows(self, logs: DataFrame, row_count: int | None = None) -> SequenceWindows:
        """Build this detector's sliding windows from the valid log rows, per source and in time order."""
        return build_source_windows(logs, self.window_length, row_count, self.task_rows)

    def score_array(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Scale raw windows and return each one's reconstruction error and its last reading's isolation score."""
        scaled = self.scaler.apply(windows)
        return self.autoencoder.errors(scaled), self.forest.scores(scaled[:, -1])

    def raw_scores(
        self,
        windows: SequenceWindows,
        keep_cols: Sequence[str],
        keep_unscored: bool = False,
    ) -> DataFrame:
        """Return ``sequence_raw`` and ``isolation_raw`` for each window, with ``keep_cols`` from its last row."""
        self.require_fitted()
        return windows.score(
            self.scaler.features,
            self.score_array,
            RAW_SCORES_SCHEMA,
            keep_cols,
            keep_unscored,
        )

    def detect(
        self, windows: SequenceWindows, keep_cols: Sequence[str], percentile: float
    ) -> ensemble.PredictionResult:
        """Score all windows, normalize the scores globally, and flag those above ``percentile``."""
        return ensemble.predict_global(
            self.raw_scores(windows, keep_cols), self.weights, percentile
        )

    def calibrate(self, windows: SequenceWindows, percentile: float) -> Detector:
        """Return a copy calibrated to the score ranges of ``windows``, with the threshold fixed at ``percentile``."""
        predictions = self.detect(windows, [], percentile)
        if not predictions.count:
            raise NotEnoughDataError("there are no windows to calibrate on")
        return replace(
            self, calibration=Calibration(predictions.ranges, predictions.threshold)
        )

    def detect_calibrated(
        self,
        windows: SequenceWindows,
        keep_cols: Sequence[str],
        keep_unscored: bool = False,
    ) -> DataFrame:
        """Like :meth:`detect`, but use the calibrated ranges and threshold to classify each window independently."""
        calibration = self.require_calibrated()
        scaled = calibration.ranges.scale(
            self.raw_scores(windows, keep_cols, keep_unscored)
        )
        return flag_above_threshold(
            ensemble.with_ensemble_score(scaled, self.weights),
            "ensemble_score",
            calibration.threshold,
        )

    def replay(self, logs: DataFrame, batch_size: int, percentile: float) -> DataFrame:
        """Backtest on each source's rows in batches and return one summary row per batch.

        Scores are normalized and thresholded per batch. Windows never cross batch boundaries, so a batch shorter
        than one window produces no row.
        """
        warmup_rows = self.window_length - 1
        windows = (
            build_source_windows(
                logs,
                self.window_length,
                max_rows=self.task_rows,
                rows_so_far=RunningAggregate("sum", "1"),
            )
            .with_columns(batch_no=f"(rows_so_far - 1) div {batch_size}")
            .ending_where(
                f"(rows_so_far - 1) - batch_no * {batch_size} >= {warmup_rows}"
            )
        )
        batch_keys = ("source", "batch_no")
        scores = self.raw_scores(windows, [*batch_keys, "is_anomaly"])
        agg_exprs = aliased_columns(
            record_count=f"count(*) + {warmup_rows}",
            scored_count="count(*)",
            threshold="max(threshold)",
            anomaly_count="count_if(prediction = 1)",
            hit_count="count_if(prediction = 1 AND is_anomaly = 1)",
            anomaly_rate="100D * count_if(prediction = 1) / count(*)",
        )
        return (
            ensemble.predict_per_batch(scores, batch_keys, self.weights, percentile)
            .groupBy(*batch_keys)
            .agg(*agg_exprs)
        )


def prepare_training(
    readings: DataFrame, row_count: int, config: Config = DEFAULTS
) -> tuple[Scaler, SequenceWindows]:
    """Fit the scaler and build the autoencoder's training windows from valid log rows."""
    return run_concurrently(
        readings.sparkSession,
        lambda: fit_scaler(readings, config.model.features),
        lambda: build_source_windows(readings, config.model.window_length, row_count),
    )


def held_out_windows(
    readings: DataFrame, row_count: int, config: Config = DEFAULTS
) -> SequenceWindows:
    """Build windows from valid log rows, with tasks sized for the configured autoencoder type."""
    task_rows = (
        RECURRENT_TASK_ROWS if config.model.autoencoder == "recurrent" else math.inf
    )
    return build_source_windows(
        readings, config.model.window_length, row_count, task_rows
    )


def fit_autoencoder(
    windows: SequenceWindows, scaler: Scaler, config: Config = DEFAULTS
) -> tuple[Autoencoder, tuple[float, ...]]:
    """Fit the configured autoencoder and return it with its loss curve (per epoch, or per component if linear)."""
    if config.model.autoencoder == "recurrent":
        recurrent_fit = fit_recurrent_autoencoder(
            windows, scaler, config.model, config.training
        )
        return recurrent_fit.model, recurrent_fit.losses
    linear_fit = fit_linear_autoencoder(windows, scaler, config.model.components)
    return linear_fit.model, tuple(linear_fit.train_errors.tolist())


def fit_detector(
    readings: DataFrame, config: Config = DEFAULTS, row_count: int | None = None
) -> Detector:
    """Fit all components on valid log rows without using labels. Passing an exact ``row_count`` avoids a scan."""
    readings = readings.selectExpr("row_id", "source", "log_timestamp", *METRICS)
    row_count = readings.count() if row_count is None else row_count
    scaler, windows = prepare_training(readings, row_count, config)
    forest, (autoencoder, losses) = run_concurrently(
        readings.sparkSession,
        lambda: fit_forest(readings, row_count, scaler, config.model),
        lambda: fit_autoencoder(windows, scaler, config),
    )
    return Detector(
        scaler,
        forest,
        autoencoder,
        config.weights,
        config.model.window_length,
        training_losses=losses,
    )
