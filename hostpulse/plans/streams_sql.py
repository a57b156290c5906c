"""DuckDB SQL for the final results of :mod:`hostpulse.plans.streams`, which are independent of micro-batching."""

from hostpulse.plans import inputs_sql as shared
from hostpulse.plans.archive_sql import HISTORICAL_SOURCE_SUMMARY

_MONITOR_WINDOWS_CTE = (
    f"{shared.DELIVERIES_CTE}, {shared.time_windows_cte('deliveries', 60, 30)}"
)
_IS_ALERT = f"{shared.EXCEEDS_THRESHOLD} OR is_anomaly = 1"

STREAM_MONITOR_AND_ALERTS = f"""
WITH {_MONITOR_WINDOWS_CTE}
SELECT {shared.WINDOW_SUMMARY_COLUMNS}, count(*) FILTER ({_IS_ALERT}) AS alert_count FROM windowed GROUP BY ALL
"""

STREAM_PROGRESS_REPORT = f"""
WITH {_MONITOR_WINDOWS_CTE}
SELECT 'monitor' AS query_name, count(*) AS input_rows,
    (SELECT count(*) FROM (SELECT DISTINCT window_start, source FROM windowed)) AS result_rows, false AS failed
FROM deliveries
UNION ALL SELECT 'alerts', count(*), count(*) FILTER ({_IS_ALERT}), false FROM deliveries
"""

STREAM_ALERTS_TO_TOPIC = f"""
WITH {shared.DELIVERIES_CTE}
SELECT source AS message_key, log_timestamp, {shared.METRIC_LIST}, is_anomaly, source,
    {shared.alert_type()} AS alert_type
FROM deliveries WHERE alert_type IS NOT NULL
"""

STREAM_RESTART_LATE_DATA = f"""
WITH {_MONITOR_WINDOWS_CTE},
first_run AS (
    SELECT max(broker_timestamp) AS last_arrival, max(log_timestamp) - INTERVAL 2 MINUTE AS watermark FROM deliveries
    WHERE 2 * epoch_us(broker_timestamp)
        <= (SELECT epoch_us(min(broker_timestamp)) + epoch_us(max(broker_timestamp)) FROM deliveries)
)
SELECT window_start, window_end, source, count(*) AS record_count, max(cpu_usage) AS max_cpu_usage,
    avg(response_time) AS avg_response_time, sum(is_anomaly)::BIGINT AS anomaly_count
FROM windowed
WHERE (broker_timestamp > (SELECT last_arrival FROM first_run)
    AND window_end <= (SELECT watermark FROM first_run)) IS NOT TRUE
GROUP BY ALL
"""

STREAM_CLOSED_WINDOWS = f"""
WITH {shared.DELIVERIES_CTE}, {shared.time_windows_cte("deliveries", 60, 60)}
SELECT {shared.WINDOW_SUMMARY_COLUMNS} FROM windowed
WHERE window_end <= (SELECT max(log_timestamp) - INTERVAL 2 MINUTE FROM deliveries) GROUP BY ALL
"""

PUBLISH_THEN_MONITOR = f"""
WITH {shared.CLEAN_LOGS_CTE}
SELECT coalesce(source, 'log_generator') AS source, count(*) AS produced_count, 2 * count(*) AS window_records,
    2 * sum(coalesce(is_anomaly, 0))::BIGINT AS window_anomalies, max(coalesce(response_time, 0)) AS max_response_time,
    count(*) FILTER (alert_type = 'HIGH_CPU') AS high_cpu_alerts,
    count(*) FILTER (alert_type = 'HIGH_MEMORY') AS high_memory_alerts,
    count(*) FILTER (alert_type = 'SLOW_RESPONSE') AS slow_response_alerts,
    count(*) FILTER (alert_type = 'ML_DETECTED_ANOMALY') AS ml_detected_alerts
FROM (SELECT *, {shared.alert_type()} AS alert_type FROM clean_logs) GROUP BY 1
"""

STREAM_INGEST_LOG_TABLE = f"""
WITH {shared.MESSAGES_CTE}
SELECT topic_partition, topic_offset, broker_timestamp, {shared.utc_date("log_timestamp")} AS log_date, log_timestamp,
    {shared.METRIC_LIST}, is_anomaly, source, batch_id
FROM messages WHERE log_timestamp IS NOT NULL
"""

_SERIES_CTE = f"""{shared.MESSAGES_CTE},
series AS (
    SELECT *, count(*) OVER (PARTITION BY source) AS series_length,
        row_number() OVER (PARTITION BY source ORDER BY broker_timestamp, topic_partition, topic_offset) - 1 AS place
    FROM messages WHERE {shared.ALL_FINITE}
)"""
_SCORED_CTE = f"RECURSIVE {_SERIES_CTE}, {shared.saved_scores_cte('series')}"

STREAM_SEQUENCES_ACROSS_BATCHES = f"""
WITH {_SERIES_CTE}
SELECT topic_partition, topic_offset, source, place - 9 AS sequence_no, is_anomaly,
    flatten(list([{shared.METRIC_LIST}]) OVER (PARTITION BY source ORDER BY place ROWS 9 PRECEDING)) AS sequence_values
FROM series QUALIFY place >= 9
"""

STREAM_SCORE_FIXED_THRESHOLD = f"""
WITH {_SCORED_CTE}
SELECT topic_partition, topic_offset, source, log_timestamp, sequence_raw AS sequence_error,
    isolation_raw AS isolation_score, calibrated_score, is_alert::INTEGER AS prediction
FROM scored
"""

STREAM_MODEL_ALERTS = f"""
WITH {_SCORED_CTE}
SELECT topic_partition, topic_offset, source, log_timestamp, calibrated_score,
    {shared.alert_type("is_alert")} AS alert_type
FROM messages LEFT JOIN (SELECT topic_partition, topic_offset, calibrated_score, is_alert FROM scored)
    USING (topic_partition, topic_offset)
WHERE alert_type IS NOT NULL
"""

STREAM_BUFFERED_DETECTION = f"""
WITH {_SCORED_CTE}, {shared.batch_detection_cte(50)}
SELECT topic_partition, topic_offset, source, batch_no AS buffer_no, broker_timestamp, ensemble_score, threshold
FROM judged WHERE ensemble_score > threshold
"""

STREAM_PROCESSING_STATS = f"""
WITH {_SCORED_CTE}, {shared.batch_detection_cte(50)},
facts AS (
    SELECT source, 'received' AS fact FROM messages
    UNION ALL SELECT source, 'processed' FROM series WHERE series_length - place // 50 * 50 >= 10
    UNION ALL SELECT source, 'flagged' FROM judged WHERE ensemble_score > threshold
)
SELECT source, count(*) FILTER (fact = 'processed') AS total_processed,
    count(*) FILTER (fact = 'flagged') AS anomalies_detected,
    count(*) FILTER (fact = 'received') - total_processed AS processing_errors,
    100 * anomalies_detected / greatest(1, total_processed) AS anomaly_rate
FROM facts GROUP BY source
"""

STREAM_SOURCE_SUMMARY_UPSERT = HISTORICAL_SOURCE_SUMMARY

STREAM_DETECTION_TOTALS = """
SELECT model, count(*) AS total_records, sum(y_pred)::BIGINT AS total_anomalies, 100 * avg(y_pred) AS anomaly_rate,
    max(log_timestamp) FILTER (y_pred = 1) AS last_anomaly_at
FROM eval_samples WHERE y_pred IN (0, 1) GROUP BY model
"""

STREAM_CONFUSION_METRICS = f"""
WITH {shared.time_windows_cte("eval_samples", 3600, 3600)}
SELECT *, {shared.PRECISION}, {shared.RECALL}, {shared.F1}, {shared.FPR}
FROM (
    SELECT model, window_start, {shared.confusion_counts_sql("y_true", "y_pred = 1")}
    FROM windowed WHERE y_true IN (0, 1) AND y_pred IN (0, 1) GROUP BY ALL
)
"""
