"""DuckDB reference queries for the jobs in :mod:`hostpulse.plans.archive`."""

from hostpulse.plans import inputs_sql as shared

SLIDING_WINDOW_SUMMARY = f"""
WITH {shared.CLEAN_LOGS_CTE}, {shared.time_windows_cte("clean_logs", 60, 30)}
SELECT {shared.WINDOW_SUMMARY_COLUMNS} FROM windowed GROUP BY ALL
"""

TUMBLING_WINDOW_SUMMARY = f"""
WITH {shared.CLEAN_LOGS_CTE}, {shared.time_windows_cte("clean_logs", 3600, 3600)}
SELECT {shared.WINDOW_SUMMARY_COLUMNS} FROM windowed GROUP BY ALL
"""

LABEL_COUNTS = """
SELECT grouping(batch_id) = 1 AS is_total, batch_id, count(*) AS record_count,
    count(*) FILTER (is_anomaly = 1) AS anomaly_count, count(*) FILTER (is_anomaly = 0) AS normal_count,
    count(*) FILTER (is_anomaly IS NULL OR is_anomaly NOT IN (0, 1)) AS unlabelled_count
FROM metric_logs GROUP BY ROLLUP (batch_id)
"""

RULE_ALERTS = f"""
WITH {shared.CLEAN_LOGS_CTE}
SELECT row_id, log_timestamp, {shared.METRIC_LIST}, is_anomaly, source, {shared.alert_type()} AS alert_type
FROM clean_logs WHERE alert_type IS NOT NULL
"""

ALERT_RULE_QUALITY = f"""
WITH {shared.CLEAN_LOGS_CTE},
counted AS (
    SELECT 'HIGH_CPU' AS rule_name, {shared.confusion_counts_sql("is_anomaly", "(cpu_usage > 90) IS TRUE")} FROM clean_logs
    UNION ALL SELECT 'HIGH_MEMORY', {shared.confusion_counts_sql("is_anomaly", "(memory_usage > 85) IS TRUE")} FROM clean_logs
    UNION ALL SELECT 'SLOW_RESPONSE', {shared.confusion_counts_sql("is_anomaly", "(response_time > 1000) IS TRUE")} FROM clean_logs
    UNION ALL SELECT 'ANY_RULE', {shared.confusion_counts_sql("is_anomaly", f"{shared.EXCEEDS_THRESHOLD} IS TRUE")} FROM clean_logs
)
SELECT *, {shared.PRECISION}, {shared.RECALL}, {shared.F1}, {shared.FPR} FROM counted
"""

INCIDENT_ALERT_COVERAGE = f"""
WITH {shared.CLEAN_LOGS_CTE},
delays AS (
    SELECT incident_id, fault_type, severity, min(epoch_us(log_timestamp) - epoch_us(start_timestamp)) / 1e6 AS delay
    FROM incidents LEFT JOIN (SELECT * FROM clean_logs WHERE {shared.EXCEEDS_THRESHOLD}) AS alerts
        ON alerts.source = incidents.source AND log_timestamp >= start_timestamp
        AND epoch_us(log_timestamp) < epoch_us(start_timestamp) + duration_minutes * 60000000::BIGINT
    WHERE incidents.source IS NOT NULL AND start_timestamp IS NOT NULL AND duration_minutes > 0
    GROUP BY ALL
)
SELECT fault_type, severity, count(*) AS incident_count, count(delay) AS detected_count,
    count(delay) / count(*) AS detection_rate, avg(delay) AS avg_delay_seconds
FROM delays GROUP BY ALL
"""

HISTORICAL_SOURCE_SUMMARY = f"WITH {shared.CLEAN_LOGS_CTE} SELECT {shared.SOURCE_SUMMARY_COLUMNS} FROM clean_logs GROUP BY source"

EXPORT_LOG_TABLE = f"WITH {shared.CLEAN_LOGS_CTE} SELECT unnest(['csv', 'json', 'parquet']) AS file_format, * FROM clean_logs"


def _csv_fields(line: str) -> str:
    return f"""list_transform(
        regexp_extract_all(',' || {line}, ',("(?:[^"]|"")*"?|[^,]*)', 1),
        lambda f: CASE WHEN f LIKE '"%' THEN replace(regexp_extract(f, '"((?:[^"]|"")*)', 1), '""', '"') ELSE f END
    )"""


def _csv_field(name: str) -> str:
    return f"nullif(fields[list_position(header, '{name}')], '')"


_CSV_METRICS = ", ".join(
    f"{shared.finite_or_null(f'try_cast({_csv_field(name)} AS DOUBLE)')} AS {name}"
    for name in shared.METRICS
)

_UPLOADED_RECORDS = rf"""files AS (
    SELECT file_id, lower(file_format) AS kind, row_number() OVER (ORDER BY file_id) - 1 AS batch_id,
        list_filter(regexp_split_to_array(file_text, '\r?\n'), lambda line: regexp_matches(line, '\S')) AS lines
    FROM export_files WHERE lower(file_format) IN ('csv', 'json')
),
file_lines AS (
    SELECT * EXCLUDE (lines), lines[1] AS first_line, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line
    FROM files
),
json_lines AS (
    SELECT *, CASE
        WHEN json_type(document) = 'OBJECT' THEN [document]
        WHEN json_type(document) = 'ARRAY' AND list_has_all(['OBJECT'], json_type(document, '$[*]'))
            THEN json_extract(document, '$[*]')
        ELSE [NULL] END AS items
    FROM (SELECT *, try_cast(line AS JSON) AS document FROM file_lines WHERE kind = 'json')
),
records AS (
    SELECT file_id, line_no, 0 AS item_no, batch_id, {shared.parse_iso_timestamp(_csv_field("timestamp"), "T ")} AS log_timestamp,
        {_CSV_METRICS}, try_cast({_csv_field("is_anomaly")} AS INTEGER) AS is_anomaly, {_csv_field("source")} AS source
    FROM (
        SELECT *, {_csv_fields("first_line")} AS header, {_csv_fields("line")} AS fields
        FROM file_lines WHERE kind = 'csv' AND line_no > 1
    )
    UNION ALL
    SELECT file_id, line_no, item_no, batch_id, {shared.parse_iso_timestamp(shared.json_string("item", "timestamp"), "T ")},
        {", ".join(shared.json_number("item", name) for name in shared.METRICS)},
        {shared.json_int("item", "is_anomaly")}, {shared.json_string("item", "source")}
    FROM (SELECT *, generate_subscripts(items, 1) AS item_no, unnest(items) AS item FROM json_lines)
)"""

UNION_EXPORT_BATCHES = f"""
WITH {_UPLOADED_RECORDS}
SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY line_no, item_no) - 1 AS record_no,
    * EXCLUDE (file_id, line_no, item_no)
FROM records
"""

EXPORT_FILES_SOURCE_SUMMARY = f"WITH {_UPLOADED_RECORDS} SELECT {shared.SOURCE_SUMMARY_COLUMNS} FROM records GROUP BY source"

REJECTED_EXPORT_FILES = """
SELECT file_id, file_format, coalesce(strlen(file_text), 0) AS file_bytes
FROM export_files WHERE file_format IS NULL OR lower(file_format) NOT IN ('csv', 'json')
"""
