"""Approximate thresholds and AUC metrics from quantile sketches, for when sorting all scores is too expensive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hostpulse.evaluation.quality import AREAS
from hostpulse.evaluation.samples import BY_MODEL, HAS_LABEL, HAS_SCORE, HAS_TIME
from hostpulse.functions.numeric import safe_divide
from hostpulse.functions.sql import column_map, double, aliased_columns
from hostpulse.functions.times import utc_date
from hostpulse.operators.joins import with_group_stats
from hostpulse.operators.slicing import with_sorted_position

# The sketch's relative rank error is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000
EDGE_COUNT = 2_047


def approx_percentile_expr(value: str, level: float) -> str:
    """Build an approximate percentile aggregate. Its state is small and mergeable, so it also works on streams."""
    return f"percentile_approx({value}, {double(level / 100)}, {SKETCH_ACCURACY})"


def estimate_daily_thresholds(
    samples: DataFrame, level: float, group_cols: Sequence[str] = BY_MODEL
) -> DataFrame:
    """Estimate each group's score percentile per UTC day and across all days (null ``log_date``) in one scan."""
    return (
        samples.filter(f"{HAS_SCORE} AND {HAS_TIME}")
        .selectExpr("*", f"{utc_date('log_timestamp')} AS log_date")
        .groupingSets(
            [[*group_cols, "log_date"], list(group_cols)], *group_cols, "log_date"
        )
        .agg(
            *aliased_columns(
                sample_count="count(*)",
                threshold=approx_percentile_expr("score", level),
            )
        )
    )


def _count_classes_per_bin(samples: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count positives and negatives per bin, with one bin for each quantile edge and each gap between edges."""
    quantiles = f"from_json('{[step / (EDGE_COUNT - 1) for step in range(EDGE_COUNT)]}', 'array<double>')"
    edges = f"array_distinct(percentile_approx(if(y_true = 1, score, NULL), {quantiles}, {SKETCH_ACCURACY}))"

    def is_at_or_above_edge(position: str, step: int) -> str:
        return f"get(edges, {position} + {step - 1}) <= score"

    return (
        with_sorted_position(
            with_group_stats(samples, group_cols, edges=edges),
            "edges_passed",
            EDGE_COUNT,
            is_at_or_above_edge,
        )
        .groupBy(
            *group_cols,
            "edges_passed",
            *aliased_columns(is_gap="NOT (get(edges, edges_passed - 1) <=> score)"),
        )
        .agg(
            *aliased_columns(
                positives="count_if(y_true = 1)", negatives="count_if(y_true = 0)"
            )
        )
    )


def estimate_auc_metrics(
    samples: DataFrame, group_cols: Sequence[str] = BY_MODEL
) -> DataFrame:
    """Estimate ROC AUC and average precision per group, in two scans that shuffle only sketches and counts.

    Scores are binned by the quantiles of the positive class. Ties on an edge are exact, and a gap between edges
    contains less than 0.07% of the positives, regardless of the score range. Only the order within gaps is
    unknown, which bounds the error at 0.0004 for ROC AUC and 0.01 for average precision.
    """
    valid_df = samples.filter(f"{HAS_LABEL} AND {HAS_SCORE}").select(
        *group_cols, "score", "y_true"
    )
    window = f"OVER (PARTITION BY {', '.join(group_cols)} ORDER BY edges_passed DESC, is_gap DESC)"
    running_counts = column_map(
        positives_reached=f"sum(positives) {window}",
        negatives_reached=f"sum(negatives) {window}",
    )
    # All positives in a gap use the precision of the median one, averaged over the worst case (all of the gap's
    # negatives rank above it) and the best case (none do).
    tp = "(positives_reached - if(is_gap, (positives - 1) / 2, 0))"
    min_precision = safe_divide(tp, f"{tp} + negatives_reached")
    max_precision = safe_divide(
        tp, f"{tp} + negatives_reached - if(is_gap, negatives, 0)"
    )
    avg_precision = safe_divide(
        f"sum(positives * ({min_precision} + {max_precision}) / 2)", "sum(positives)"
    )
    auc_aggs = aliased_columns(
        positive_count="sum(positives)",
        negative_count="sum(negatives)",
        auc_roc=AREAS["auc_roc"],
        auc_pr=f"if(sum(negatives) > 0, {avg_precision}, 0D)",
    )
    return (
        _count_classes_per_bin(valid_df, group_cols)
        .withColumns(running_counts)
        .groupBy(*group_cols)
        .agg(*auc_aggs)
    )
