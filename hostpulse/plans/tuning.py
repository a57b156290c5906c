"""Jobs that scale, threshold and weight the raw scores of the two detectors."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from hostpulse import workflow
from hostpulse.config import DEFAULTS, Config, EnsembleWeights
from hostpulse.evaluation.tuning import Trial, WeightTuner, best_trial
from hostpulse.functions.confusion import rates
from hostpulse.functions.numeric import is_finite, safe_divide
from hostpulse.functions.sql import double, aliased_columns
from hostpulse.models.store import DetectorStore
from hostpulse.operators.ensemble import HAS_BOTH_SCORES, predict_global, scale_by_group
from hostpulse.operators.ranks import RankedPercentile, rank_scores
from hostpulse.operators.selection import (
    ValueRange,
    exact_percentile,
    value_range_aggregates,
)
from hostpulse.plans.inputs import read_archive, empty_if_nothing_to_fit
from hostpulse.session import create_small_dataframe, repartition_small_scan
from hostpulse.sources.tables import read_table
from hostpulse.storage import job_folder

log = logging.getLogger(__name__)

_COUNTS = ("tp", "fp", "fn", "tn")


def _read_tuning_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tuning_samples")


def _create_tuner(spark: SparkSession, data_dir: str, config: Config) -> WeightTuner:
    return WeightTuner(
        repartition_small_scan(_read_tuning_samples(spark, data_dir)),
        config.detection.percentile,
    )


def _build_trial_table(spark: SparkSession, trials: list[Trial]) -> DataFrame:
    best = best_trial(trials) if trials else None
    rows = [
        (
            index,
            trial.weights.sequence,
            trial.threshold,
            trial.tp,
            trial.fp,
            trial.fn,
            trial.tn,
            trial is best,
        )
        for index, trial in enumerate(trials)
    ]
    schema = (
        "place int, sequence_weight double, threshold double, "
        "tp bigint, fp bigint, fn bigint, tn bigint, is_best boolean"
    )
    return create_small_dataframe(spark, rows, schema)


def batch_minmax_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale both raw scores to [0, 1] within each scoring batch."""
    scaled_df = scale_by_group(
        _read_tuning_samples(spark, data_dir).filter(HAS_BOTH_SCORES), ["batch_id"]
    )
    return scaled_df.selectExpr(
        "tuning_id", "batch_id", "sequence_score", "isolation_score"
    )


def weighted_ensemble_flags(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Combine the two scores using the configured weights and flag samples above the percentile threshold."""
    raw_df = (
        _read_tuning_samples(spark, data_dir)
        .filter(HAS_BOTH_SCORES)
        .selectExpr("tuning_id", "sequence_raw", "isolation_raw")
    )
    predictions = predict_global(raw_df, config.weights, config.detection.percentile)
    return predictions.rows.selectExpr(
        "tuning_id", "ensemble_score", "threshold", "prediction"
    )


def batch_percentile_thresholds(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Count each batch's samples above the per-batch and global percentile thresholds of the sequence score."""
    samples = _read_tuning_samples(spark, data_dir).filter(is_finite("sequence_raw"))
    percentile = config.detection.percentile
    value_range = ValueRange(
        *samples.agg(*aliased_columns(**value_range_aggregates("sequence_raw"))).first()
    )
    overall_threshold = double(
        exact_percentile(samples, "sequence_raw", percentile, value_range)
    )
    batch_percentile = RankedPercentile(percentile)
    return (
        rank_scores(
            samples, ["batch_id"], "sequence_raw", value_range.count, samples="true"
        )
        .groupBy("batch_id")
        .agg(
            *aliased_columns(
                sample_count="sum(samples)",
                batch_threshold=batch_percentile.threshold,
                overall_threshold=overall_threshold,
                batch_flagged=batch_percentile.above("samples"),
                overall_flagged=f"sum(if(score > {overall_threshold}, samples, 0))",
            )
        )
    )


def ensemble_weight_sweep(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Grid-search the sequence weight from 0 to 1 in steps of 0.01 and flag the best trial."""
    trials_df = _build_trial_table(
        spark, _create_tuner(spark, data_dir, config).sweep()
    )
    return trials_df.selectExpr(
        "place AS weight_no",
        "sequence_weight",
        "threshold",
        *_COUNTS,
        *rates("f1_score", "fpr"),
        "is_best",
    )


def _build_search_table(spark: SparkSession, trials: list[Trial]) -> DataFrame:
    columns = (
        "place + 1 AS trial_no",
        "sequence_weight",
        "threshold",
        *rates("f1_score", "fpr"),
        "is_best",
    )
    return _build_trial_table(spark, trials).selectExpr(*columns)


def ensemble_weight_search(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Run a 100-trial weight search starting from the configured weights and flag the best trial."""
    trials = _create_tuner(spark, data_dir, config).search(start=config.weights)
    if trials:
        log.info("best weights: %s", best_trial(trials).weights)
    return _build_search_table(spark, trials)


@empty_if_nothing_to_fit(
    "trial_no int, sequence_weight double, threshold double, f1_score double, fpr double, is_best boolean"
)
def tune_saved_detector(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: Config = DEFAULTS,
) -> DataFrame:
    """Tune the saved detector's weights against the archive's labels and save a copy with the best weights."""
    detector = DetectorStore(spark, data_dir).load()
    folder = job_folder(spark, output_dir)
    return _build_search_table(
        spark, workflow.tune(read_archive(spark, data_dir), detector, folder, config)
    )


def ensemble_false_positive_reduction(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Compute the ensemble's percentage reduction in false positives relative to each individual detector."""
    trials = _create_tuner(spark, data_dir, config).try_weights(
        [EnsembleWeights(1, 0), EnsembleWeights(0, 1), config.weights]
    )
    ensemble_fp = trials[-1].fp if trials else 0
    return _build_trial_table(spark, trials).selectExpr(
        "array('sequence', 'isolation', 'ensemble')[place] AS detector",
        "threshold",
        *_COUNTS,
        *rates("precision_rate", "specificity"),
        f"{safe_divide(f'100 * (fp - {ensemble_fp})', 'fp')} AS fp_reduction_pct",
    )
