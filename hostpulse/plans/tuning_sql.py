"""DuckDB SQL for the results of :mod:`hostpulse.plans.tuning`."""

from hostpulse.plans import inputs_sql as shared

_BOTH_FINITE = "isfinite(sequence_raw) AND isfinite(isolation_raw)"


def _scaled(condition: str, partition: str = "") -> str:
    return f"""scaled AS (
        SELECT *, {shared.min_max_scale("sequence_raw", partition)} AS sequence_score,
            {shared.min_max_scale("isolation_raw", partition)} AS isolation_score
        FROM tuning_samples WHERE {condition}
    )"""


def _trials_cte(weight_percentages: str) -> str:
    return f"""{_scaled(f"{_BOTH_FINITE} AND y_true IN (0, 1)")},
    blended AS (
        SELECT *, weight_no / 100 * sequence_score + (1 - weight_no / 100) * isolation_score AS score
        FROM (SELECT *, unnest({weight_percentages})::INTEGER AS weight_no FROM scaled)
    ),
    thresholds AS (
        SELECT weight_no, {shared.percentile("sorted")} AS threshold
        FROM (SELECT weight_no, list_sort(list(score)) AS sorted FROM blended GROUP BY weight_no)
    ),
    trials AS (
        SELECT weight_no, weight_no / 100 AS sequence_weight, threshold,
            {shared.confusion_counts_sql("y_true", "score > threshold")}
        FROM blended JOIN thresholds USING (weight_no) GROUP BY ALL
    )"""


BATCH_MINMAX_SCORES = f"""
WITH {_scaled(_BOTH_FINITE, "PARTITION BY batch_id")}
SELECT tuning_id, batch_id, sequence_score, isolation_score FROM scaled
"""

WEIGHTED_ENSEMBLE_FLAGS = f"""
WITH {_scaled(_BOTH_FINITE)},
blended AS (SELECT tuning_id, 0.6 * sequence_score + 0.4 * isolation_score AS ensemble_score FROM scaled)
SELECT *, (ensemble_score > threshold)::INTEGER AS prediction
FROM (SELECT *, {shared.overall_percentile("blended", "ensemble_score")} AS threshold FROM blended)
"""

BATCH_PERCENTILE_THRESHOLDS = f"""
WITH taken AS (SELECT * FROM tuning_samples WHERE isfinite(sequence_raw)),
batches AS (
    SELECT *, {shared.percentile("sorted")} AS batch_threshold,
        {shared.overall_percentile("taken", "sequence_raw")} AS overall_threshold
    FROM (SELECT batch_id, list_sort(list(sequence_raw)) AS sorted FROM taken GROUP BY batch_id)
)
SELECT batch_id, len(sorted) AS sample_count, batch_threshold, overall_threshold,
    len(list_filter(sorted, lambda x: x > batch_threshold)) AS batch_flagged,
    len(list_filter(sorted, lambda x: x > overall_threshold)) AS overall_flagged
FROM batches
"""

ENSEMBLE_WEIGHT_SWEEP = f"""
WITH {_trials_cte("range(101)")}
SELECT *, row_number() OVER (ORDER BY f1_score DESC, fpr, weight_no) = 1 AS is_best
FROM (SELECT *, {shared.F1}, {shared.FPR} FROM trials)
"""

ENSEMBLE_FALSE_POSITIVE_REDUCTION = f"""
WITH {_trials_cte("[100, 0, 60]")}
SELECT CASE weight_no WHEN 100 THEN 'sequence' WHEN 0 THEN 'isolation' ELSE 'ensemble' END AS detector,
    threshold, tp, fp, fn, tn, {shared.PRECISION}, {shared.safe_divide("tn", "tn + fp")} AS specificity,
    {shared.safe_divide("100 * (fp - (SELECT fp FROM trials WHERE weight_no = 60))", "fp")} AS fp_reduction_pct
FROM trials
"""
