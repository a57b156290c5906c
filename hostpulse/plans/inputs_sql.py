"""Shared DuckDB SQL fragments for job inputs, mostly common table expressions (CTEs).

The ``*_sql`` modules are reference implementations: they favour simplicity over scalability and share no code
with the Spark jobs. Each input table must be registered as a view with the same name.
"""

METRICS = ("cpu_usage", "memory_usage", "network_io", "disk_io", "response_time")
METRIC_LIST = ", ".join(METRICS)
ALL_FINITE = " AND ".join(f"isfinite({name})" for name in METRICS)
EXCEEDS_THRESHOLD = "(cpu_usage > 90 OR memory_usage > 85 OR response_time > 1000)"


def finite_or_null(value: str) -> str:
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def safe_divide(numerator: str, denominator: str) -> str:
    return f"coalesce(({numerator})::DOUBLE / nullif({denominator}, 0), 0)"


def utc_date(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


def timestamp_from_micros(micros: str) -> str:
    return f"make_timestamptz(({micros})::BIGINT)"


def min_max_scale(value: str, window_spec: str = "") -> str:
    min_expr = f"min({value}) OVER ({window_spec})"
    max_expr = f"max({value}) OVER ({window_spec})"
    return f"CASE WHEN {max_expr} - {min_expr} < 1e-9 THEN 0 ELSE ({value} - {min_expr}) / ({max_expr} - {min_expr}) END"


def percentile(sorted_values: str, level: str = "95") -> str:
    """Return a SQL expression for a percentile of a sorted list, using linear interpolation."""
    index_x100 = f"(len({sorted_values}) - 1) * {level}"
    lower = f"{sorted_values}[{index_x100} // 100 + 1]"
    upper = f"{sorted_values}[({index_x100} + 99) // 100 + 1]"
    return f"({lower} + ({upper} - {lower}) * ({index_x100} % 100 / 100))"


def overall_percentile(table: str, value: str, level: str = "95") -> str:
    return f"(SELECT {percentile('sorted', level)} FROM (SELECT list_sort(list({value})) AS sorted FROM {table}))"


def alert_type(is_anomalous: str = "is_anomaly = 1") -> str:
    return f"""CASE WHEN cpu_usage > 90 THEN 'HIGH_CPU' WHEN memory_usage > 85 THEN 'HIGH_MEMORY'
        WHEN response_time > 1000 THEN 'SLOW_RESPONSE' WHEN {is_anomalous} THEN 'ML_DETECTED_ANOMALY' END"""


def confusion_counts_sql(label: str, prediction: str) -> str:
    return f"""count(*) FILTER ({label} = 1 AND {prediction}) AS tp, count(*) FILTER ({label} = 0 AND {prediction}) AS fp,
        count(*) FILTER ({label} = 1 AND NOT ({prediction})) AS fn,
        count(*) FILTER ({label} = 0 AND NOT ({prediction})) AS tn"""


PRECISION = f"{safe_divide('tp', 'tp + fp')} AS precision_rate"
RECALL = f"{safe_divide('tp', 'tp + fn')} AS recall_rate"
F1 = f"{safe_divide('2 * tp', '2 * tp + fp + fn')} AS f1_score"
FPR = f"{safe_divide('fp', 'fp + tn')} AS fpr"

CLEAN_LOGS_CTE = f"""clean_logs AS (
    SELECT * REPLACE ({", ".join(f"{finite_or_null(name)} AS {name}" for name in METRICS)}) FROM metric_logs
)"""

READINGS_CTE = f"""readings AS (
    SELECT *, row_number() OVER (PARTITION BY source ORDER BY log_timestamp, row_id) - 1 AS place,
        row_number() OVER (ORDER BY log_timestamp, row_id) <= count(*) OVER () * 7 // 10 AS is_train
    FROM metric_logs WHERE log_timestamp IS NOT NULL AND {ALL_FINITE}
)"""


def json_number(document: str, path: str) -> str:
    value = f"try_cast({document} ->> '$.{path}' AS DOUBLE)"
    return f"CASE WHEN json_type({document}, '$.{path}') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN {finite_or_null(value)} END"


def json_int(document: str, path: str) -> str:
    value = f"try_cast({document} ->> '$.{path}' AS INTEGER)"
    return f"CASE WHEN json_type({document}, '$.{path}') IN ('BIGINT', 'UBIGINT') THEN {value} END"


def json_string(document: str, path: str) -> str:
    return f"CASE WHEN json_type({document}, '$.{path}') = 'VARCHAR' THEN {document} ->> '$.{path}' END"


def parse_iso_timestamp(value: str, separators: str = "T") -> str:
    pattern = rf"\d{{4}}-\d\d-\d\d[{separators}]\d\d:\d\d:\d\d(\.\d+)?"
    return rf"""try_cast(CASE WHEN regexp_full_match({value}, '{pattern}') THEN {value} || 'Z'
        WHEN regexp_full_match({value}, '{pattern}(Z|[+-]\d\d(:?\d\d)?)') THEN {value} END AS TIMESTAMPTZ)"""


DELIVERIES_CTE = f"""deliveries AS (
    SELECT topic_partition, topic_offset, broker_timestamp, try(decode(message_key)) AS message_key,
        {parse_iso_timestamp(json_string("body", "timestamp"))} AS log_timestamp,
        {", ".join(f"{json_number('body', f'metrics.{name}')} AS {name}" for name in METRICS)},
        coalesce({json_int("body", "metadata.is_anomaly")}, {json_int("body", "is_anomaly")}) AS is_anomaly,
        coalesce({json_string("body", "metadata.source")}, {json_string("body", "source")}) AS source,
        {json_int("body", "metadata.batch_id")} AS batch_id,
        body IS NOT NULL AS is_readable, octet_length(message_value) AS value_bytes
    FROM (
        SELECT *, CASE WHEN try(json_type(value_text)) = 'OBJECT' THEN value_text END AS body
        FROM (SELECT *, try(decode(message_value)) AS value_text FROM log_messages)
    )
)"""

MESSAGES_CTE = f"{DELIVERIES_CTE}, messages AS (SELECT DISTINCT * FROM deliveries)"


def time_windows_cte(table: str, window_seconds: int, slide_seconds: int) -> str:
    """Build the ``windowed`` CTE, which repeats each timestamped row of ``table`` for every window containing it."""
    slide_us = slide_seconds * 1_000_000
    start_us = f"epoch_us(log_timestamp) - (epoch_us(log_timestamp) % {slide_us} + {slide_us}) % {slide_us} - back * {slide_us}"
    return f"""windowed AS (
        SELECT *, {timestamp_from_micros(start_us)} AS window_start, {timestamp_from_micros(f"{start_us} + {window_seconds * 1_000_000}")} AS window_end
        FROM (SELECT *, unnest(range({window_seconds // slide_seconds})) AS back FROM {table})
        WHERE log_timestamp IS NOT NULL
    )"""


def _round_two_decimals(value: str) -> str:
    return f"round(({value})::DECIMAL(30, 12), 2)::DOUBLE"


WINDOW_SUMMARY_COLUMNS = f"""window_start, window_end, source, count(*) AS record_count,
    {_round_two_decimals("avg(cpu_usage)")} AS avg_cpu_usage, max(cpu_usage) AS max_cpu_usage,
    {_round_two_decimals("avg(memory_usage)")} AS avg_memory_usage, max(memory_usage) AS max_memory_usage,
    {_round_two_decimals("avg(network_io)")} AS avg_network_io, {_round_two_decimals("avg(disk_io)")} AS avg_disk_io,
    {_round_two_decimals("avg(response_time)")} AS avg_response_time, max(response_time) AS max_response_time,
    sum(is_anomaly)::BIGINT AS anomaly_count, {_round_two_decimals("100 * sum(is_anomaly) / count(*)")} AS anomaly_rate"""

SOURCE_SUMMARY_COLUMNS = """source, count(*) AS total_records, avg(cpu_usage) AS avg_cpu, max(cpu_usage) AS max_cpu,
    avg(memory_usage) AS avg_memory, avg(response_time) AS avg_response_time,
    sum(is_anomaly)::BIGINT AS total_anomalies"""


def detector_setting(name: str) -> str:
    return f"(SELECT {name} FROM saved_detector)"


SCALED_METRICS = "[{}]".format(
    ", ".join(
        f"({name} - {detector_setting(f'feature_means[{index}]')}) / {detector_setting(f'feature_stds[{index}]')}"
        for index, name in enumerate(METRICS, 1)
    )
)


def _average_path_length(size: str) -> str:
    return f"CASE WHEN {size} > 2 THEN 2 * (ln({size} - 1) + 0.5772156649) - 2 * ({size} - 1) / {size} ELSE {size} - 1 END"


def isolation_scores_cte(table: str, cte_name: str) -> str:
    """Build a CTE that scores the rows of ``table`` with the saved isolation forest. Requires ``WITH RECURSIVE``."""
    return f"""{cte_name}_rows AS MATERIALIZED (SELECT *, row_number() OVER () AS reading_no FROM {table}),
    {cte_name}_nodes AS (
        SELECT tree_id, generate_subscripts(node_sizes, 1) - 1 AS node, unnest(split_features) AS feature,
            unnest(split_values) AS split, unnest(left_nodes) AS left_node, unnest(right_nodes) AS right_node,
            unnest(node_sizes) AS size
        FROM saved_trees
    ),
    {cte_name}_walk AS (
        SELECT reading_no, {SCALED_METRICS} AS scaled, unnest((SELECT list(tree_id) FROM saved_trees)) AS tree_id,
            0 AS node, 0 AS depth
        FROM {cte_name}_rows
        UNION ALL
        SELECT reading_no, scaled, tree_id,
            CASE WHEN scaled[feature + 1] <= split THEN left_node ELSE right_node END, depth + 1
        FROM {cte_name}_walk JOIN {cte_name}_nodes USING (tree_id, node) WHERE feature >= 0
    ),
    {cte_name} AS (
        SELECT *, pow(2, -mean_path_length / ({_average_path_length("256")})) AS isolation_raw
        FROM {cte_name}_rows JOIN (
            SELECT reading_no, list_avg(list(depth + {_average_path_length("size")} ORDER BY tree_id)) AS mean_path_length
            FROM {cte_name}_walk JOIN {cte_name}_nodes USING (tree_id, node) WHERE feature < 0 GROUP BY reading_no
        ) USING (reading_no)
    )"""


def sequence_error_cte(table: str, cte_name: str) -> str:
    """Build a CTE with the last row of each complete window and that window's reconstruction error.

    ``table`` must have a ``place`` column holding the zero-based row index within each source.
    """
    components = [f"basis[{50 * index + 1}:{50 * index + 50}]" for index in range(8)]
    reconstruction = " + ".join(
        f"loads[{index + 1}] * basis[{50 * index} + i]" for index in range(8)
    )
    return f"""{cte_name}_windows AS (
        SELECT *, {detector_setting("basis")} AS basis, {detector_setting("window_mean")} AS window_mean,
            flatten(list({SCALED_METRICS}) OVER (PARTITION BY source ORDER BY place ROWS 9 PRECEDING)) AS cells
        FROM {table} QUALIFY place >= 9
    ),
    {cte_name} AS (
        SELECT * EXCLUDE (basis, window_mean, cells, centred, loads), list_avg(squares) AS sequence_raw FROM (
            SELECT *, list_transform(centred, lambda x, i: pow(x - ({reconstruction}), 2)) AS squares FROM (
                SELECT *, [{", ".join(f"list_dot_product(centred, {component})" for component in components)}] AS loads
                FROM (SELECT *, list_transform(cells, lambda x, i: x - window_mean[i]) AS centred FROM {cte_name}_windows)
            )
        )
    )"""


def saved_scores_cte(table: str) -> str:
    """Build the ``scored`` CTE: the last row of each complete window, with both raw scores and the calibrated score."""
    calibrated_score = " + ".join(
        f"{detector_setting(f'{model}_weight')} * ({model}_raw - {detector_setting(f'{model}_low')})"
        f" / {detector_setting(f'{model}_high - {model}_low')}"
        for model in ("sequence", "isolation")
    )
    return f"""{isolation_scores_cte(table, "isolated")}, {sequence_error_cte("isolated", "rebuilt")},
    scored AS (
        SELECT *, calibrated_score > {detector_setting("alert_threshold")} AS is_alert
        FROM (SELECT * EXCLUDE (squares), {calibrated_score} AS calibrated_score FROM rebuilt)
    )"""


def batch_detection_cte(batch_size: int) -> str:
    """Build the ``judged`` CTE, which adds per-batch ensemble scores and thresholds to ``scored``.

    Windows that cross a batch boundary are excluded.
    """
    window_spec = f"PARTITION BY source, place // {batch_size}"
    return f"""blended AS (
        SELECT *, place // {batch_size} AS batch_no, {detector_setting("sequence_weight")} * {min_max_scale("sequence_raw", window_spec)}
            + {detector_setting("isolation_weight")} * {min_max_scale("isolation_raw", window_spec)} AS ensemble_score
        FROM scored WHERE place % {batch_size} >= 9
    ),
    judged AS (
        SELECT * EXCLUDE (sorted), {percentile("sorted")} AS threshold
        FROM (SELECT *, list_sort(list(ensemble_score) OVER ({window_spec})) AS sorted FROM blended)
    )"""
