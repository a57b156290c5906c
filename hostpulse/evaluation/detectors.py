"""Evaluations that include a scoring step: recall by fault type and detection metrics per source."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hostpulse.config import DEFAULTS, Config
from hostpulse.evaluation.quality import AREAS, CLASS_TALLIES
from hostpulse.functions.sql import aliased_columns
from hostpulse.models.forest import with_isolation_score
from hostpulse.models.scaler import Scaler
from hostpulse.models.trees import Forest
from hostpulse.operators.ensemble import scale_by_group, with_ensemble_score
from hostpulse.operators.faults import IS_POINT_FAULT, apply_point_fault
from hostpulse.operators.ranks import RankedPercentile, rank_scores
from hostpulse.operators.selection import (
    flag_above_threshold,
    materialize_with_percentile,
)
from hostpulse.schemas import METRICS
from hostpulse.session import repartition_small_scan
from hostpulse.storage import materialize_with_aggregates


def fault_recall(
    readings: DataFrame,
    fault_plan: DataFrame,
    scaler: Scaler,
    forest: Forest,
    cutoff_percentile: float,
) -> DataFrame:
    """Compute the isolation forest's recall per point-fault type, injecting each fault independently.

    The cutoff is a percentile of the scores of the unmodified ``readings``.
    """
    scores = with_isolation_score(
        repartition_small_scan(readings.select(*METRICS)), scaler, forest
    ).select("isolation_score")
    _, cutoff = materialize_with_percentile(
        scores, "isolation_score", cutoff_percentile
    )
    targets = (
        fault_plan.filter(IS_POINT_FAULT)
        .groupBy("row_id", "fault_type")
        .agg(*aliased_columns(faults="count(*)"))
    )
    baseline_df = with_isolation_score(targets.join(readings, "row_id"), scaler, forest)
    faulty_df = apply_point_fault(
        baseline_df.selectExpr(
            "fault_type", "faults", *METRICS, "isolation_score AS before"
        )
    )
    predictions = flag_above_threshold(
        with_isolation_score(faulty_df, scaler, forest), "isolation_score", cutoff
    )
    return predictions.groupBy("fault_type").agg(
        *aliased_columns(
            fault_count="sum(faults)",
            cutoff="max(threshold)",
            avg_score_before="sum(faults * before) / sum(faults)",
            avg_score_after="sum(faults * isolation_score) / sum(faults)",
            detected_count="sum(faults * prediction)",
            recall_rate="sum(faults * prediction) / sum(faults)",
        )
    )


def evaluate_by_source(raw_scores: DataFrame, config: Config = DEFAULTS) -> DataFrame:
    """Scale, combine, threshold and evaluate the raw scores of per-source detectors, independently for each source."""
    labelled_df = raw_scores.drop("row_id").withColumnRenamed("is_anomaly", "y_true")
    materialized_df, stats = materialize_with_aggregates(labelled_df, count="count(*)")
    ensemble_df = with_ensemble_score(
        scale_by_group(materialized_df, ["source"]), config.weights
    )
    group_cols = ("source", "train_count")
    ranked_df = rank_scores(
        ensemble_df,
        group_cols,
        "ensemble_score",
        stats["count"],
        samples="true",
        **CLASS_TALLIES,
    )
    percentile = RankedPercentile(config.detection.percentile)
    metric_aggs = aliased_columns(
        scored_count="sum(samples)",
        total_anomalies="sum(positives)",
        threshold=percentile.threshold,
        predicted_anomalies=percentile.above("samples"),
        tp=percentile.above("positives"),
        auc_roc=AREAS["auc_roc"],
    )
    return ranked_df.groupBy(*group_cols).agg(*metric_aggs)
