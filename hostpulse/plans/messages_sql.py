"""DuckDB reference queries for the jobs in :mod:`hostpulse.plans.messages`."""

from hostpulse.plans import inputs_sql as shared

PARSE_LOG_MESSAGES = f"WITH {shared.DELIVERIES_CTE} SELECT * EXCLUDE (is_readable, value_bytes) FROM deliveries"

QUARANTINE_BAD_MESSAGES = f"""
WITH {shared.DELIVERIES_CTE},
described AS (SELECT *, (5 - list_count([{shared.METRIC_LIST}]))::INTEGER AS missing_metrics FROM deliveries)
SELECT topic_partition, topic_offset,
    CASE WHEN coalesce(value_bytes, 0) = 0 THEN 'EMPTY' WHEN NOT is_readable THEN 'UNREADABLE'
        WHEN missing_metrics > 0 THEN 'MISSING_METRIC' WHEN log_timestamp IS NULL THEN 'BAD_TIMESTAMP' END AS reason,
    missing_metrics, coalesce(value_bytes, 0) AS value_bytes, count(*) AS delivery_count
FROM described WHERE reason IS NOT NULL GROUP BY ALL
"""

LATE_MESSAGE_AUDIT = f"""
WITH {shared.MESSAGES_CTE},
lags AS (
    SELECT source, max(epoch_us(log_timestamp)) OVER (ORDER BY broker_timestamp, topic_partition, topic_offset)
        - epoch_us(log_timestamp) AS micros
    FROM messages WHERE log_timestamp IS NOT NULL
)
SELECT source, count(*) AS message_count, count(*) FILTER (micros > 30000000) AS over_30_seconds,
    count(*) FILTER (micros > 120000000) AS over_2_minutes, max(micros) / 1e6 AS max_lateness_seconds
FROM lags GROUP BY source
"""

CONSUME_TOPIC_BOUNDED = f"""
WITH {shared.MESSAGES_CTE}
SELECT topic_partition, topic_offset,
    ((row_number() OVER (ORDER BY broker_timestamp, topic_partition, topic_offset) - 1) // 1000 + 1)::INTEGER AS run_no,
    broker_timestamp, nullif(message_key, '') AS message_key, value_bytes, log_timestamp, source
FROM messages QUALIFY run_no <= 2
"""
