"""Jobs that evaluate detectors on labelled predictions and maintain the metrics history."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hostpulse import workflow
from hostpulse.config import DEFAULTS, Config
from hostpulse.evaluation import dashboard, estimates, history, quality, thresholds
from hostpulse.evaluation.samples import BY_MODEL, HAS_LABEL, HAS_SCORE
from hostpulse.functions.times import utc_date
from hostpulse.operators.joins import union_with_label
from hostpulse.operators.ranks import group_percentiles
from hostpulse.schemas import HISTORY_SCHEMA
from hostpulse.session import run_concurrently, create_small_dataframe
from hostpulse.sources.files import read_folder
from hostpulse.sources.tables import read_table
from hostpulse.storage import job_folder

_BINS = ("bin_no", "bin_start", "bin_end", "sample_count")


def _read_eval_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "eval_samples")


def evaluate_and_record_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute daily metrics for each detector, append them to the metrics history and return them."""
    group_cols = ("model", "log_date")
    samples_df = _read_eval_samples(spark, data_dir).selectExpr(
        "*", f"{utc_date('log_timestamp')} AS log_date"
    )
    return history.append_to_history(
        quality.evaluate(samples_df, group_cols),
        group_cols,
        workflow.history_folder(job_folder(spark, output_dir)),
    )


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of evaluation metrics per detector, computed over all its samples."""
    metric_cols = (
        "precision_rate",
        "recall_rate",
        "f1_score",
        "auc_roc",
        "fpr",
        "total_anomalies",
        "predicted_anomalies",
    )
    return quality.evaluate(_read_eval_samples(spark, data_dir)).selectExpr(
        "model", *metric_cols
    )


def confusion_matrix_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each detector's confusion matrix as four rows."""
    return quality.confusion_matrix(_read_eval_samples(spark, data_dir))


def roc_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each detector's full ROC curve."""
    return quality.roc_curve(_read_eval_samples(spark, data_dir))


def precision_recall_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each detector's full precision-recall curve, with the random-classifier baseline."""
    return quality.precision_recall_curve(_read_eval_samples(spark, data_dir))


def approx_ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each detector's ROC AUC and average precision without sorting its scores."""
    return estimates.estimate_auc_metrics(_read_eval_samples(spark, data_dir))


def percentile_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each detector's exact contamination threshold (90th percentile) and alert threshold (95th)."""
    return group_percentiles(
        _read_eval_samples(spark, data_dir).filter(HAS_SCORE),
        BY_MODEL,
        "score",
        levels=(90, 95),
    )


def approx_percentile_threshold(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Estimate each detector's daily and overall alert thresholds in a single scan."""
    return estimates.estimate_daily_thresholds(
        _read_eval_samples(spark, data_dir), config.detection.percentile
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each detector's precision, recall and F1 at 100 evenly spaced thresholds."""
    return thresholds.sweep_thresholds(_read_eval_samples(spark, data_dir)).drop("tn")


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best threshold for each detector and objective."""
    return thresholds.best_thresholds(_read_eval_samples(spark, data_dir))


def alert_budget_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the true positives among each detector's top 10, 50 and 100 alerts."""
    return thresholds.budget_efficiency(_read_eval_samples(spark, data_dir))


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each detector's score histogram, with the number of flagged samples per bin."""
    return dashboard.histogram(_read_eval_samples(spark, data_dir)).selectExpr(
        "model", *_BINS, "flagged_count"
    )


def score_histogram_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each detector's score density for normal and anomalous samples, to show class separation."""
    group_cols = ("model", "y_true")
    return dashboard.histogram(
        _read_eval_samples(spark, data_dir).filter(HAS_LABEL), group_cols
    ).selectExpr(*group_cols, *_BINS, "density")


def count_window_anomaly_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each detector's anomaly rate over sliding windows of 100 predictions with a step of 25."""
    return dashboard.flag_rate_by_count(_read_eval_samples(spark, data_dir))


def cumulative_anomaly_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each detector's running count of predicted anomalies."""
    counts_df = dashboard.running_flag_count(_read_eval_samples(spark, data_dir))
    return counts_df.selectExpr(
        "sample_id", "model", "row_index", "cumulative_anomalies"
    )


def metrics_history_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the run count and the mean and best metrics of past evaluations, per detector and overall."""
    return history.summarize_history(read_table(spark, data_dir, "eval_history"))


def export_metrics_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the evaluation history as CSV and JSON, and return the rows read back from both exports."""
    folder = job_folder(spark, output_dir)
    history_df = read_table(spark, data_dir, "eval_history")

    def export_and_read_back(file_format: str) -> DataFrame:
        path = f"{folder}/{file_format}"
        if history.export_history(history_df, path, file_format):
            return read_folder(spark, path, file_format, HISTORY_SCHEMA)
        return create_small_dataframe(spark, [], HISTORY_SCHEMA)

    exported_dfs = run_concurrently(
        spark, *(partial(export_and_read_back, fmt) for fmt in history.EXPORT_FORMATS)
    )
    return union_with_label(
        dict(zip(history.EXPORT_FORMATS, exported_dfs, strict=True)), "file_format"
    )
