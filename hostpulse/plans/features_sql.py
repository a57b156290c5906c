"""DuckDB reference queries for the jobs in :mod:`hostpulse.plans.features`."""

from hostpulse.plans import inputs_sql as shared

ASSIGN_ROW_BATCHES = """
SELECT row_id, row_index, row_index // 100 AS batch_no, count(*) OVER (PARTITION BY row_index // 100) AS batch_size
FROM (SELECT row_id, row_number() OVER (ORDER BY log_timestamp NULLS LAST, row_id) - 1 AS row_index FROM metric_logs)
"""

CHRONOLOGICAL_SPLIT = f"""
WITH {shared.READINGS_CTE}
SELECT row_id, log_timestamp, CASE WHEN is_train THEN 'train' ELSE 'test' END AS split_name FROM readings
"""

_SCALER_CTE = f"""{shared.READINGS_CTE},
cells AS (
    SELECT row_id, is_train, unnest({list(shared.METRICS)}) AS feature, unnest(range(5))::INTEGER AS feature_no,
        unnest([{shared.METRIC_LIST}]) AS value
    FROM readings
),
scaler AS (
    SELECT feature, feature_no, count(*) AS train_count, avg(value) AS mean_value,
        CASE WHEN stddev_pop(value) < 1e-9 THEN 1 ELSE stddev_pop(value) END AS scale_value
    FROM cells WHERE is_train GROUP BY ALL
)"""

FIT_FEATURE_SCALER = f"""
WITH {_SCALER_CTE}
SELECT scaler.*, avg((value - mean_value) / scale_value) FILTER (NOT is_train) AS test_scaled_mean
FROM scaler JOIN cells USING (feature, feature_no) GROUP BY ALL
"""

SCALED_FEATURE_VECTORS = f"""
WITH {_SCALER_CTE}
SELECT row_id, is_train, list((value - mean_value) / scale_value ORDER BY feature_no) AS features
FROM scaler JOIN cells USING (feature, feature_no) GROUP BY ALL
"""

BUILD_SEQUENCES = f"""
WITH {shared.READINGS_CTE}
SELECT row_id, source, log_timestamp, first_value(row_id) OVER run AS first_row_id, is_anomaly,
    flatten(list([{shared.METRIC_LIST}]) OVER run) AS sequence_values
FROM readings WINDOW run AS (PARTITION BY source ORDER BY place ROWS 9 PRECEDING) QUALIFY place >= 9
"""

APPLY_SEASONAL_LOAD = f"""
WITH {shared.CLEAN_LOGS_CTE},
steps AS (
    SELECT *, row_number() OVER (PARTITION BY source ORDER BY log_timestamp, row_id) - 1 AS step_no
    FROM clean_logs WHERE log_timestamp IS NOT NULL
)
SELECT row_id, source, step_no,
    cpu_usage * (0.7 + 0.6 * h) AS cpu_usage, memory_usage * (0.8 + 0.4 * h) AS memory_usage,
    network_io * (0.7 + 0.6 * h) AS network_io, disk_io, response_time * (0.7 + 0.6 * h) AS response_time
FROM (SELECT *, 0.5 + 0.5 * sin(2 * pi() * step_no / 480) AS h FROM steps)
"""

REMOVE_SEASONAL_LOAD = f"""
WITH {shared.CLEAN_LOGS_CTE},
minutes AS (
    SELECT *, ((hour(utc) * 60 + minute(utc)) % 480)::INTEGER AS cycle_minute
    FROM (SELECT *, make_timestamp(epoch_us(log_timestamp)) AS utc FROM clean_logs WHERE log_timestamp IS NOT NULL)
)
SELECT row_id, cycle_minute, cpu_usage / (0.7 + 0.6 * h) AS cpu_usage, memory_usage / (0.8 + 0.4 * h) AS memory_usage,
    network_io / (0.7 + 0.6 * h) AS network_io, disk_io, response_time / (0.7 + 0.6 * h) AS response_time
FROM (SELECT *, 0.5 + 0.5 * sin(2 * pi() * cycle_minute / 480) AS h FROM minutes)
"""

LABEL_FROM_INCIDENTS = """
SELECT row_id, is_anomaly, (count(incident_id) > 0)::INTEGER AS incident_label,
    count(DISTINCT incident_id) AS incident_count, min(incident_id) AS first_incident_id
FROM metric_logs LEFT JOIN incidents ON metric_logs.source = incidents.source AND log_timestamp >= start_timestamp
    AND epoch_us(log_timestamp) < epoch_us(start_timestamp) + duration_minutes * 60000000::BIGINT
GROUP BY ALL
"""


def apply_fault_sql(metrics: str, fault_type: str, progress: str = "0") -> str:
    """Return a SQL expression that applies one fault to the five-element ``metrics`` list."""

    def scale_and_cap(index: int, factor: str, cap: int) -> str:
        return f"CASE WHEN {metrics}[{index}] * {factor} > {cap} THEN {cap} ELSE {metrics}[{index}] * {factor} END"

    return f"""CASE {fault_type}
        WHEN 'cpu_spike' THEN [{scale_and_cap(1, "2.5", 98)}, {metrics}[2], {metrics}[3], {metrics}[4], {metrics}[5] * 2.5]
        WHEN 'memory_leak'
            THEN [{metrics}[1], {scale_and_cap(2, f"(1 + 0.8 * {progress})", 95)}, {metrics}[3], {metrics}[4], {metrics}[5] * (1 + 0.5 * {progress})]
        WHEN 'network_drop' THEN [{metrics}[1], {metrics}[2], {metrics}[3] * 0.1, {metrics}[4], {metrics}[5] * 4]
        WHEN 'disk_thrashing' THEN [{scale_and_cap(1, "1.5", 90)}, {metrics}[2], {metrics}[3], {metrics}[4] * 5, {metrics}[5] * 2]
        WHEN 'response_degradation' THEN [{metrics}[1], {metrics}[2], {metrics}[3], {metrics}[4], {metrics}[5] * 5]
        WHEN 'cascade_failure' THEN [{scale_and_cap(1, "2", 95)}, {scale_and_cap(2, "1.8", 90)}, {metrics}[3] * 0.3, {metrics}[4], {metrics}[5] * 6]
    END"""


POINT_FAULTS = "('cpu_spike', 'network_drop', 'disk_thrashing', 'response_degradation', 'cascade_failure')"

OVERLAY_PLANNED_FAULTS = f"""
WITH RECURSIVE {shared.CLEAN_LOGS_CTE},
placed AS (
    SELECT *, row_number() OVER (PARTITION BY source ORDER BY log_timestamp NULLS LAST, row_id) AS place FROM clean_logs
),
touches AS (
    SELECT touched.row_id, fault_type, (touched.place - start.place) / duration_rows AS progress,
        row_number() OVER (PARTITION BY touched.row_id ORDER BY fault_id) - 1 AS fault_count
    FROM fault_plan JOIN placed AS start USING (row_id)
    JOIN placed AS touched ON touched.source IS NOT DISTINCT FROM start.source AND touched.place >= start.place
        AND touched.place < start.place
            + CASE WHEN fault_type = 'memory_leak' THEN duration_rows WHEN fault_type IN {POINT_FAULTS} THEN 1 END
),
states AS (
    SELECT row_id, is_anomaly, [{shared.METRIC_LIST}] AS m, 0::BIGINT AS fault_count FROM clean_logs
    UNION ALL
    SELECT row_id, 1, {apply_fault_sql("m", "fault_type", "progress")}, fault_count + 1
    FROM states JOIN touches USING (row_id, fault_count)
)
SELECT row_id, {", ".join(f"{shared.finite_or_null(f'm[{index}]')} AS {name}" for index, name in enumerate(shared.METRICS, 1))},
    is_anomaly, fault_count
FROM states QUALIFY fault_count = max(fault_count) OVER (PARTITION BY row_id)
"""
