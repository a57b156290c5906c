"""Alert threshold selection: threshold sweeps and top-k metrics for fixed alert budgets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hostpulse.evaluation.samples import BY_MODEL, HAS_LABEL, HAS_SCORE
from hostpulse.functions.confusion import rates
from hostpulse.functions.numeric import safe_divide
from hostpulse.functions.sql import array, double, aliased_columns
from hostpulse.operators.joins import null_safe_join

THRESHOLD_COUNT = 100
# Maps each objective to its sweep column. Balanced is the harmonic mean of precision and recall, which is F1.
OBJECTIVES = {
    "f1": "f1_score",
    "precision": "precision_rate",
    "recall": "recall_rate",
    "balanced": "f1_score",
}
# Fallback for groups with a single class, where no threshold is better than another.
DEFAULT_THRESHOLD = 0.5
ALERT_BUDGETS = (10, 50, 100)

_HAS_BOTH_CLASSES = "tp + fn > 0 AND fp + tn > 0"
_TOP_K_SALT_BUCKETS = 32


def _sweep(
    samples: DataFrame, group_cols: Sequence[str], num_thresholds: int
) -> DataFrame:
    """Bin each sample by the highest threshold it meets, then sum the bins into a confusion matrix per threshold."""
    steps = num_thresholds - 1
    # Floating-point multiplication can be off by one step, so compare the nearest threshold with the score itself.
    nearest_index = f"int(rint(least(greatest(score, 0D), 1D) * {steps}))"
    bin_index = f"{nearest_index} - int(score < {nearest_index} / {steps})"

    def sum_bins(count_col: str, operator: str) -> str:
        return f"aggregate(cells, 0L, (sum, cell) -> sum + if(cell.reached {operator} threshold_no, cell.{count_col}, 0))"

    return (
        samples.filter(f"{HAS_LABEL} AND {HAS_SCORE}")
        .groupBy(*group_cols, *aliased_columns(reached=bin_index))
        .agg(
            *aliased_columns(
                positives="count_if(y_true = 1)", negatives="count_if(y_true = 0)"
            )
        )
        .groupBy(*group_cols)
        .agg(
            *aliased_columns(
                cells="collect_list(struct(reached, positives, negatives))"
            )
        )
        .selectExpr("*", f"explode(sequence(0, {steps})) AS threshold_no")
        .selectExpr(
            *group_cols,
            "threshold_no",
            f"threshold_no / {steps} AS threshold",
            f"{sum_bins('positives', '>=')} AS tp",
            f"{sum_bins('negatives', '>=')} AS fp",
            f"{sum_bins('positives', '<')} AS fn",
            f"{sum_bins('negatives', '<')} AS tn",
        )
        .selectExpr("*", *rates("precision_rate", "recall_rate", "f1_score"))
    )


def sweep_thresholds(
    samples: DataFrame,
    group_cols: Sequence[str] = BY_MODEL,
    num_thresholds: int = THRESHOLD_COUNT,
) -> DataFrame:
    """Compute confusion counts and rates at ``num_thresholds`` evenly spaced thresholds in [0, 1].

    Scores at or above the threshold are flagged. Groups with only one class are omitted.
    """
    return _sweep(samples, group_cols, num_thresholds).filter(_HAS_BOTH_CLASSES)


def best_thresholds(
    samples: DataFrame,
    objectives: Sequence[str] = tuple(OBJECTIVES),
    group_cols: Sequence[str] = BY_MODEL,
) -> DataFrame:
    """Return the lowest threshold in the sweep that maximizes each objective, per group."""
    if unknown := [
        objective for objective in objectives if objective not in OBJECTIVES
    ]:
        raise ValueError(
            f"unknown objective {unknown[0]!r}; choose from {', '.join(OBJECTIVES)}"
        )

    def best_threshold_expr(objective: str) -> str:
        candidate = (
            f"struct({OBJECTIVES[objective]} AS value, -threshold_no, threshold)"
        )
        best = f"max({candidate}) FILTER (WHERE {_HAS_BOTH_CLASSES})"
        threshold = f"coalesce(({best}).threshold, {double(DEFAULT_THRESHOLD)})"
        return f"struct('{objective}' AS objective, {threshold} AS threshold, ({best}).value AS objective_value)"

    return (
        _sweep(samples, group_cols, THRESHOLD_COUNT)
        .groupBy(*group_cols)
        .agg(*aliased_columns(choices=array(map(best_threshold_expr, objectives))))
        .selectExpr(*group_cols, "inline(choices)")
    )


def budget_efficiency(
    samples: DataFrame,
    budgets: Sequence[int] = ALERT_BUDGETS,
    group_cols: Sequence[str] = BY_MODEL,
) -> DataFrame:
    """Compute precision and recall at k per group, for each alert budget k that does not exceed the group's size."""
    valid_df = samples.filter(f"{HAS_LABEL} AND {HAS_SCORE}").select(
        *group_cols, "sample_id", "score", "y_true"
    )

    def select_top_k(df: DataFrame, *partition_by: str) -> DataFrame:
        rank_expr = f"row_number() OVER (PARTITION BY {', '.join(partition_by)} ORDER BY score DESC, sample_id) AS place"
        return df.selectExpr(*valid_df.columns, rank_expr).filter(
            f"place <= {max(budgets)}"
        )

    # Salting bounds the input to each group's final task. Spark also pushes a small limit below each shuffle;
    # with a large limit all rows are shuffled, so spread each group across the whole cluster.
    conf = samples.sparkSession.conf
    salt_buckets = _TOP_K_SALT_BUCKETS
    if max(budgets) > int(conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        salt_buckets = max(salt_buckets, int(conf.get("spark.sql.shuffle.partitions")))
    top_k_df = select_top_k(
        select_top_k(
            valid_df, *group_cols, f"pmod(xxhash64(sample_id), {salt_buckets})"
        ),
        *group_cols,
    )
    hits = top_k_df.groupBy(*group_cols).agg(
        *aliased_columns(hit_places="collect_list(if(y_true = 1, place, NULL))")
    )
    totals = valid_df.groupBy(*group_cols).agg(
        *aliased_columns(
            sample_count="count(*)", total_anomalies="count_if(y_true = 1)"
        )
    )
    return (
        null_safe_join(totals, hits, group_cols)
        .selectExpr("*", f"explode({array(map(str, budgets))}) AS alert_budget")
        .filter("alert_budget <= sample_count")
        .selectExpr(
            "*",
            "bigint(size(filter(hit_places, place -> place <= alert_budget))) AS detected_anomalies",
        )
        .selectExpr(
            *group_cols,
            "alert_budget",
            "detected_anomalies",
            "total_anomalies",
            f"{safe_divide('detected_anomalies', 'total_anomalies')} AS detection_rate",
            "detected_anomalies / alert_budget AS precision_at_k",
        )
    )
