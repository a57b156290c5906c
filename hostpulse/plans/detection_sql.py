"""DuckDB reference queries for the jobs in :mod:`hostpulse.plans.detection`."""

from hostpulse.plans import inputs_sql as shared
from hostpulse.plans.features_sql import POINT_FAULTS, apply_fault_sql

_SCORED_CTE = f"RECURSIVE {shared.READINGS_CTE}, {shared.saved_scores_cte('readings')}"
_COMPLETE_ROWS_CTE = (
    f"complete AS (SELECT * FROM metric_logs WHERE {shared.ALL_FINITE})"
)
_ISOLATION_SCORES_CTE = f"RECURSIVE {_COMPLETE_ROWS_CTE}, {shared.isolation_scores_cte('complete', 'isolated')}"

DETECT_WITH_SAVED_MODEL = f"""
WITH {_SCORED_CTE},
blended AS (
    SELECT *, {shared.detector_setting("sequence_weight")} * sequence_score
        + {shared.detector_setting("isolation_weight")} * isolation_score AS ensemble_score
    FROM (
        SELECT row_id, source, log_timestamp, {shared.min_max_scale("sequence_raw")} AS sequence_score,
            {shared.min_max_scale("isolation_raw")} AS isolation_score
        FROM scored
    )
)
SELECT *, (ensemble_score > threshold)::INTEGER AS prediction
FROM (SELECT *, {shared.overall_percentile("blended", "ensemble_score")} AS threshold FROM blended)
"""

REPLAY_BATCH_DETECTION = f"""
WITH {_SCORED_CTE}, {shared.batch_detection_cte(100)}
SELECT source, batch_no, max(place % 100) + 1 AS record_count, count(*) AS scored_count, threshold,
    count(*) FILTER (ensemble_score > threshold) AS anomaly_count,
    count(*) FILTER (ensemble_score > threshold AND is_anomaly = 1) AS hit_count,
    100 * anomaly_count / scored_count AS anomaly_rate
FROM judged GROUP BY source, batch_no, threshold
"""

ANOMALY_EVENT_TIMELINE = f"""
WITH {_SCORED_CTE}
SELECT row_id, source, log_timestamp, {shared.METRIC_LIST}, calibrated_score FROM scored WHERE is_alert
"""

RULES_VERSUS_DETECTOR = f"""
WITH {_SCORED_CTE}
SELECT {shared.utc_date("log_timestamp")} AS log_date, {shared.EXCEEDS_THRESHOLD} AS by_rule, is_alert AS by_detector,
    count(*) AS record_count, count(*) FILTER (is_anomaly = 1) AS anomaly_count,
    count(*) FILTER (is_anomaly = 0) AS normal_count
FROM scored GROUP BY ALL
"""

SAVED_FOREST_SCORES = f"WITH {_ISOLATION_SCORES_CTE} SELECT row_id, mean_path_length, isolation_raw AS isolation_score FROM isolated"

FOREST_FEATURE_SHARE = f"""
WITH {_ISOLATION_SCORES_CTE},
counted AS (
    SELECT feature_no, (SELECT count(*) FROM isolated_nodes WHERE feature = feature_no) AS split_count,
        (SELECT count(*) FROM isolated_walk JOIN isolated_nodes USING (tree_id, node) WHERE feature = feature_no)
            AS visit_count
    FROM range(5) AS features(feature_no)
)
SELECT {list(shared.METRICS)}[feature_no + 1] AS feature,
    split_count, {shared.safe_divide("split_count", "sum(split_count) OVER ()")} AS split_share,
    visit_count, {shared.safe_divide("visit_count", "sum(visit_count) OVER ()")} AS visit_share,
    row_number() OVER (ORDER BY split_count DESC, feature_no)::INTEGER AS importance_rank
FROM counted
"""

INJECTED_FAULT_RECALL = f"""
WITH {_ISOLATION_SCORES_CTE},
faulty AS (
    SELECT fault_type, before, {", ".join(f"m[{index}] AS {name}" for index, name in enumerate(shared.METRICS, 1))}
    FROM (
        SELECT fault_type, isolation_raw AS before, {apply_fault_sql(f"[{shared.METRIC_LIST}]", "fault_type")} AS m
        FROM fault_plan JOIN isolated USING (row_id) WHERE fault_type IN {POINT_FAULTS}
    )
),
{shared.isolation_scores_cte("faulty", "rescored")}
SELECT fault_type, count(*) AS fault_count, cutoff, avg(before) AS avg_score_before,
    avg(isolation_raw) AS avg_score_after,
    count(*) FILTER (isolation_raw > cutoff) AS detected_count, detected_count / fault_count AS recall_rate
FROM (SELECT *, {shared.overall_percentile("isolated", "isolation_raw", "90")} AS cutoff FROM rescored)
GROUP BY fault_type, cutoff
"""

SAVED_SEQUENCE_ERRORS = f"""
WITH {shared.READINGS_CTE}, {shared.sequence_error_cte("readings", "rebuilt")}
SELECT row_id, source, sequence_raw AS sequence_error,
    {list(shared.METRICS)}[list_position(sums, list_max(sums))] AS worst_feature
FROM (SELECT *, [{", ".join(f"list_sum(squares[{index}:50:5])" for index in range(1, 6))}] AS sums FROM rebuilt)
"""

WINDOW_VARIANCE_RESIDUAL = f"""
WITH {shared.READINGS_CTE},
residuals AS (
    SELECT row_id, source,
        ({" + ".join(f"list_var_pop(list({name}) OVER run)" for name in shared.METRICS)}) / 5 AS residual
    FROM readings WINDOW run AS (PARTITION BY source ORDER BY place ROWS 9 PRECEDING) QUALIFY place >= 9
)
SELECT *, (residual > threshold)::INTEGER AS prediction
FROM (SELECT *, {shared.overall_percentile("residuals", "residual")} AS threshold FROM residuals)
"""
