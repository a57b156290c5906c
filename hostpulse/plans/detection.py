"""Batch inference jobs that run the saved detector, or its individual components, on the archive."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from hostpulse import workflow
from hostpulse.config import DEFAULTS, Config
from hostpulse.evaluation.detectors import fault_recall
from hostpulse.functions.rules import any_rule_matches, limit_rules
from hostpulse.functions.sql import array, aliased_columns, text
from hostpulse.functions.times import utc_date
from hostpulse.models.detector import RECURRENT_TASK_ROWS, Detector
from hostpulse.models.forest import compute_feature_importance, with_isolation_score
from hostpulse.models.store import DetectorStore
from hostpulse.operators.readings import IS_COMPLETE, build_source_windows
from hostpulse.operators.selection import flag_top_scores
from hostpulse.operators.sequences import with_window_variance
from hostpulse.plans.inputs import read_archive
from hostpulse.schemas import METRICS
from hostpulse.session import repartition_small_scan
from hostpulse.sources.tables import read_table

_ROW = ("row_id", "source", "log_timestamp")
_VERDICT = (
    "sequence_score",
    "isolation_score",
    "ensemble_score",
    "threshold",
    "prediction",
)


def _run_detection(
    spark: SparkSession, data_dir: str, detector: Detector, config: Config
) -> DataFrame:
    result = detector.detect(
        detector.windows(read_archive(spark, data_dir)),
        _ROW,
        config.detection.percentile,
    )
    return result.rows.selectExpr(*_ROW, *_VERDICT)


def _run_calibrated_detection(
    spark: SparkSession, data_dir: str, keep: Sequence[str]
) -> DataFrame:
    detector = DetectorStore(spark, data_dir).load()
    return detector.detect_calibrated(
        detector.windows(read_archive(spark, data_dir)), keep
    )


def detect_with_saved_model(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Return both component scores, the ensemble score, the threshold and the prediction for each archive window."""
    return _run_detection(
        spark, data_dir, DetectorStore(spark, data_dir).load(), config
    )


def detect_with_recurrent_ensemble(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Run ensemble detection with the saved LSTM autoencoder in place of the linear one."""
    store = DetectorStore(spark, data_dir)
    return _run_detection(
        spark, data_dir, store.load().with_autoencoder(store.network()), config
    )


def replay_batch_detection(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Backtest the saved detector on per-source batches, each scaled and thresholded independently."""
    return workflow.replay(
        read_archive(spark, data_dir), DetectorStore(spark, data_dir).load(), config
    ).batches


def anomaly_event_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the windows above the saved alert threshold, each with the timestamp and metrics of its last row."""
    events_df = _run_calibrated_detection(spark, data_dir, (*_ROW, *METRICS)).filter(
        "prediction = 1"
    )
    return events_df.selectExpr(*_ROW, *METRICS, "ensemble_score AS calibrated_score")


def rules_versus_detector(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Compare the threshold rules with the saved detector, counting rows and labels per day and pair of predictions."""
    group_cols = aliased_columns(
        log_date=utc_date("log_timestamp"),
        by_rule=any_rule_matches(limit_rules(config.limits)),
        by_detector="prediction = 1",
    )
    count_cols = aliased_columns(
        record_count="count(*)",
        anomaly_count="count_if(is_anomaly = 1)",
        normal_count="count_if(is_anomaly = 0)",
    )
    return (
        _run_calibrated_detection(
            spark, data_dir, ("log_timestamp", *METRICS, "is_anomaly")
        )
        .groupBy(*group_cols)
        .agg(*count_cols)
    )


def saved_forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved forest's mean path length and isolation score for each row whose five metrics are finite."""
    detector = DetectorStore(spark, data_dir).load()
    readings_df = repartition_small_scan(
        read_archive(spark, data_dir).filter(IS_COMPLETE).select("row_id", *METRICS)
    )
    scored_df = with_isolation_score(readings_df, detector.scaler, detector.forest)
    return scored_df.selectExpr("row_id", "mean_path_length", "isolation_score")


def forest_feature_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved forest's feature importance, by split count and by node visits on the archived readings."""
    detector = DetectorStore(spark, data_dir).load()
    readings_df = repartition_small_scan(
        read_archive(spark, data_dir).filter(IS_COMPLETE).select(*METRICS)
    )
    return compute_feature_importance(readings_df, detector.scaler, detector.forest)


def injected_fault_recall(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Compute the saved forest's recall per fault type by injecting each planned point fault into its reading."""
    detector = DetectorStore(spark, data_dir).load()
    readings_df = read_archive(spark, data_dir).filter(IS_COMPLETE)
    fault_plan_df = read_table(spark, data_dir, "fault_plan")
    return fault_recall(
        readings_df,
        fault_plan_df,
        detector.scaler,
        detector.forest,
        config.model.cutoff_percentile,
    )


def saved_sequence_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved linear autoencoder's reconstruction error and its top contributing metric for each window."""
    store = DetectorStore(spark, data_dir)
    scaler = store.scaler()
    autoencoder = store.linear_autoencoder()

    def score_windows(window_batch: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        feature_errors = autoencoder.squared_errors(scaler.apply(window_batch)).mean(
            axis=1
        )
        return feature_errors.mean(axis=1), feature_errors.argmax(axis=1)

    windows = build_source_windows(read_archive(spark, data_dir), store.window_length())
    errors_df = windows.score(
        scaler.features,
        score_windows,
        "sequence_error double, worst bigint",
        keep=("row_id", "source"),
    )
    worst_feature_expr = f"{array(map(text, scaler.features))}[worst] AS worst_feature"
    return errors_df.selectExpr(
        "row_id", "source", "sequence_error", worst_feature_expr
    )


def saved_network_detection(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Score each window with the saved LSTM autoencoder and flag those with the highest reconstruction error."""
    store = DetectorStore(spark, data_dir)
    scaler, network = store.scaler(), store.network()

    def score_windows(window_batch: np.ndarray) -> list[np.ndarray]:
        return [network.errors(scaler.apply(window_batch))]

    windows = build_source_windows(
        read_archive(spark, data_dir),
        store.window_length(),
        max_rows=RECURRENT_TASK_ROWS,
    )
    errors_df = windows.score(
        scaler.features,
        score_windows,
        "network_error double",
        keep=("row_id", "source"),
    )
    return flag_top_scores(errors_df, "network_error", config.detection.percentile)


def window_variance_residual(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Flag the windows with the highest mean per-metric variance. Requires no training."""
    windows = build_source_windows(
        read_archive(spark, data_dir), config.model.window_length
    )
    residuals_df = with_window_variance(windows, METRICS).selectExpr(
        "row_id", "source", "residual"
    )
    return flag_top_scores(residuals_df, "residual", config.detection.percentile)
