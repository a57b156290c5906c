"""DuckDB reference queries for the jobs in :mod:`hostpulse.plans.evaluation`."""

from hostpulse.plans import inputs_sql as shared

_LABELLED_CTE = "labelled AS (SELECT * REPLACE (score + 0 AS score) FROM eval_samples WHERE y_true IN (0, 1) AND isfinite(score))"


def _evaluation_cte(group_cols: str) -> str:
    """Build the ``evaluated`` CTE of classification metrics per group.

    ROC AUC uses the rank sum of the positive samples, with average ranks for ties. Average precision is the mean
    of the precision at each positive sample's score.
    """
    return f"""{_LABELLED_CTE},
    ranked AS (
        SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mean_rank,
            avg(y_true) OVER (PARTITION BY {group_cols} ORDER BY score DESC) AS precision_here
        FROM (SELECT *, {shared.utc_date("log_timestamp")} AS log_date FROM labelled WHERE y_pred IN (0, 1))
        WINDOW rising AS (PARTITION BY {group_cols} ORDER BY score)
    ),
    counted AS (
        SELECT {group_cols}, count(*) AS sample_count, {shared.confusion_counts_sql("y_true", "y_pred = 1")},
            sum(mean_rank * y_true) AS rank_sum, avg(precision_here) FILTER (y_true = 1) AS mean_precision
        FROM ranked GROUP BY ALL
    ),
    evaluated AS (
        SELECT {group_cols}, sample_count, {shared.PRECISION}, {shared.RECALL}, {shared.F1},
            {shared.safe_divide("rank_sum - (tp + fn) * (tp + fn + 1) / 2", "(tp + fn) * (fp + tn)")} AS auc_roc,
            CASE WHEN tp + fn > 0 AND fp + tn > 0 THEN mean_precision ELSE 0 END AS auc_pr,
            (tp + tn) / sample_count AS accuracy, {shared.safe_divide("tn", "tn + fp")} AS specificity,
            {shared.safe_divide("tn", "tn + fn")} AS npv, {shared.FPR},
            tp, tn, fp, fn, tp + fn AS total_anomalies, tp + fp AS predicted_anomalies
        FROM counted
    )"""


EVALUATE_AND_RECORD_METRICS = (
    f"WITH {_evaluation_cte('model, log_date')} SELECT * FROM evaluated"
)

MODEL_COMPARISON = f"""
WITH {_evaluation_cte("model")}
SELECT model, precision_rate, recall_rate, f1_score, auc_roc, fpr, total_anomalies, predicted_anomalies FROM evaluated
"""

CONFUSION_MATRIX_CELLS = """
SELECT model, cell // 2 AS y_true, cell % 2 AS y_pred, count(*) FILTER (own_cell = cell) AS sample_count
FROM (
    SELECT model, 2 * y_true + y_pred AS own_cell, unnest([0, 1, 2, 3]) AS cell
    FROM eval_samples WHERE y_true IN (0, 1) AND y_pred IN (0, 1)
)
GROUP BY model, cell
"""

_CURVE_POINTS_CTE = f"""{_LABELLED_CTE},
points AS (
    SELECT DISTINCT model, dense_rank() OVER falling AS point_no, score AS threshold,
        sum(y_true) OVER falling AS tp, sum(1 - y_true) OVER falling AS fp,
        sum(y_true) OVER (PARTITION BY model) AS positives, sum(1 - y_true) OVER (PARTITION BY model) AS negatives
    FROM labelled WINDOW falling AS (PARTITION BY model ORDER BY score DESC) QUALIFY positives > 0 AND negatives > 0
)"""

ROC_CURVE_POINTS = f"""
WITH {_CURVE_POINTS_CTE}
SELECT model, point_no, threshold, fp / negatives AS fpr, tp / positives AS tpr FROM points
UNION ALL SELECT DISTINCT model, 0, NULL, 0, 0 FROM points
"""

PRECISION_RECALL_POINTS = f"""
WITH {_CURVE_POINTS_CTE}
SELECT model, point_no, threshold, tp / (tp + fp) AS precision_rate, tp / positives AS recall_rate,
    positives / (positives + negatives) AS baseline_precision
FROM points
UNION ALL SELECT DISTINCT model, 0, NULL, 1, 0, positives / (positives + negatives) FROM points
"""

PERCENTILE_THRESHOLD = f"""
WITH models AS (SELECT model, list_sort(list(score)) AS sorted FROM eval_samples WHERE isfinite(score) GROUP BY model)
SELECT model, percentile_level, len(sorted) AS sample_count, threshold,
    len(list_filter(sorted, lambda x: x > threshold)) AS flagged_count
FROM (
    SELECT *, {shared.percentile("sorted", "percentile_level")} AS threshold
    FROM (SELECT *, unnest([90, 95]) AS percentile_level FROM models)
)
"""

_SWEEP_CTE = f"""{_LABELLED_CTE},
sweep AS (
    SELECT *, {shared.PRECISION}, {shared.RECALL}, {shared.F1}, tp + fn > 0 AND fp + tn > 0 AS has_both
    FROM (
        SELECT model, threshold_no, threshold_no / 99 AS threshold,
            {shared.confusion_counts_sql("y_true", "score >= threshold_no / 99")}
        FROM (SELECT *, unnest(range(100))::INTEGER AS threshold_no FROM labelled) GROUP BY ALL
    )
)"""

THRESHOLD_SWEEP = (
    f"WITH {_SWEEP_CTE} SELECT * EXCLUDE (tn, has_both) FROM sweep WHERE has_both"
)

BEST_THRESHOLD = f"""
WITH {_SWEEP_CTE}
SELECT model, objective, CASE WHEN has_both THEN threshold ELSE 0.5 END AS threshold,
    CASE WHEN has_both THEN value END AS objective_value
FROM (
    SELECT *, unnest(['f1', 'precision', 'recall', 'balanced']) AS objective,
        unnest([f1_score, precision_rate, recall_rate, f1_score]) AS value
    FROM sweep
)
QUALIFY row_number() OVER (PARTITION BY model, objective ORDER BY value DESC, threshold_no) = 1
"""

ALERT_BUDGET_EFFICIENCY = f"""
WITH {_LABELLED_CTE},
ranked AS (SELECT *, row_number() OVER (PARTITION BY model ORDER BY score DESC, sample_id) AS place FROM labelled)
SELECT model, alert_budget, count(*) FILTER (y_true = 1 AND place <= alert_budget) AS detected_anomalies,
    count(*) FILTER (y_true = 1) AS total_anomalies,
    {shared.safe_divide("detected_anomalies", "total_anomalies")} AS detection_rate,
    detected_anomalies / alert_budget AS precision_at_k
FROM (SELECT *, unnest([10, 50, 100]) AS alert_budget FROM ranked)
GROUP BY model, alert_budget HAVING count(*) >= alert_budget
"""


def _histogram_bins_cte(group_cols: str, condition: str) -> str:
    return f"""ranged AS (
        SELECT *, least_score - widen AS low, most_score + widen AS high FROM (
            SELECT *, min(score) OVER whole AS least_score, max(score) OVER whole AS most_score,
                CASE WHEN least_score = most_score THEN 0.5 ELSE 0 END AS widen
            FROM eval_samples WHERE isfinite(score) AND {condition} WINDOW whole AS (PARTITION BY {group_cols})
        )
    ),
    bins AS (
        SELECT {group_cols}, bin_no, low + bin_no * width AS bin_start, low + (bin_no + 1) * width AS bin_end,
            count(*) FILTER (own_bin = bin_no) AS sample_count,
            count(*) FILTER (own_bin = bin_no AND y_pred = 1) AS flagged_count,
            sample_count / (count(*) * width) AS density
        FROM (
            SELECT *, (high - low) / 30 AS width, least(29, floor((score - low) / (high - low) * 30)) AS own_bin,
                unnest(range(30))::INTEGER AS bin_no
            FROM ranged
        )
        GROUP BY {group_cols}, bin_no, low, width
    )"""


SCORE_HISTOGRAM = (
    f"WITH {_histogram_bins_cte('model', 'true')} SELECT * EXCLUDE (density) FROM bins"
)

SCORE_HISTOGRAM_BY_CLASS = f"WITH {_histogram_bins_cte('model, y_true', 'y_true IN (0, 1)')} SELECT * EXCLUDE (flagged_count) FROM bins"

_PREDICTIONS_CTE = """verdicts AS (
    SELECT *, row_number() OVER (PARTITION BY model ORDER BY log_timestamp, sample_id) - 1 AS row_index
    FROM eval_samples WHERE log_timestamp IS NOT NULL AND y_pred IN (0, 1)
)"""

COUNT_WINDOW_ANOMALY_RATE = f"""
WITH {_PREDICTIONS_CTE}
SELECT model, row_index AS start_index, log_timestamp AS first_timestamp,
    max(log_timestamp) OVER ahead AS last_timestamp, (sum(y_pred) OVER ahead)::DOUBLE AS anomaly_rate
FROM verdicts WINDOW ahead AS (PARTITION BY model ORDER BY row_index ROWS BETWEEN CURRENT ROW AND 99 FOLLOWING)
QUALIFY row_index % 25 = 0 AND count(*) OVER ahead = 100
"""

CUMULATIVE_ANOMALY_COUNT = f"""
WITH {_PREDICTIONS_CTE}
SELECT sample_id, model, row_index,
    (sum(y_pred) OVER (PARTITION BY model ORDER BY row_index))::BIGINT AS cumulative_anomalies
FROM verdicts
"""

_EVALUATION_METRICS = (
    "threshold",
    "precision_rate",
    "recall_rate",
    "f1_score",
    "auc_roc",
    "auc_pr",
    "accuracy",
    "specificity",
    "npv",
    "fpr",
)
_RUNS_CTE = f"""runs AS (
    SELECT DISTINCT * REPLACE ({", ".join(f"{shared.finite_or_null(name)} AS {name}" for name in _EVALUATION_METRICS)}) FROM eval_history
)"""

METRICS_HISTORY_SUMMARY = f"""
WITH {_RUNS_CTE}
SELECT grouping(model) = 1 AS is_total, model, count(*) AS run_count, avg(precision_rate) AS avg_precision,
    avg(recall_rate) AS avg_recall, avg(f1_score) AS avg_f1, avg(auc_roc) AS avg_auc_roc,
    max(f1_score) AS best_f1, max(auc_roc) AS best_auc
FROM runs GROUP BY ROLLUP (model) HAVING count(*) > 0
"""

EXPORT_METRICS_HISTORY = (
    f"WITH {_RUNS_CTE} SELECT unnest(['csv', 'json']) AS file_format, * FROM runs"
)
