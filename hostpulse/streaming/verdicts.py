"""Running aggregates of detector predictions, with identical results for batch and streaming input."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostpulse.evaluation.estimates import approx_percentile_expr
from hostpulse.evaluation.samples import HAS_LABEL, HAS_SCORE, HAS_TIME, HAS_VERDICT
from hostpulse.functions.confusion import confusion_counts, rates
from hostpulse.functions.sql import aliased_columns


def detection_totals(samples: DataFrame) -> DataFrame:
    """Return each model's prediction count, anomaly count, anomaly rate in percent and latest anomaly timestamp."""
    agg_exprs = aliased_columns(
        total_records="count(*)",
        total_anomalies="count_if(y_pred = 1)",
        anomaly_rate="100D * count_if(y_pred = 1) / count(*)",
        last_anomaly_at="max(if(y_pred = 1, log_timestamp, NULL))",
    )
    return samples.filter(HAS_VERDICT).groupBy("model").agg(*agg_exprs)


def hourly_confusion(
    samples: DataFrame, lateness_seconds: int | None = None
) -> DataFrame:
    """Compute confusion matrix counts and rates per model and UTC hour.

    Labels can arrive very late, so there is no watermark by default. Set ``lateness_seconds`` to bound the state.
    """
    valid_df = samples.filter(f"{HAS_TIME} AND {HAS_LABEL} AND {HAS_VERDICT}")
    if lateness_seconds is not None:
        valid_df = valid_df.withWatermark(
            "log_timestamp", f"{lateness_seconds} seconds"
        )
    count_exprs = confusion_counts("y_true", "y_pred = 1")
    rate_exprs = rates("precision_rate", "recall_rate", "f1_score", "fpr")
    return (
        valid_df.groupBy("model", F.window("log_timestamp", "1 hour"))
        .agg(*aliased_columns(**count_exprs))
        .selectExpr("model", "window.start AS window_start", *count_exprs, *rate_exprs)
    )


def running_threshold(samples: DataFrame, percentile: float) -> DataFrame:
    """Compute the approximate percentile of each model's scores so far. The state is one quantile sketch per model."""
    agg_exprs = aliased_columns(
        sample_count="count(*)", threshold=approx_percentile_expr("score", percentile)
    )
    return samples.filter(HAS_SCORE).groupBy("model").agg(*agg_exprs)
