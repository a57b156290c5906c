"""Test helpers for comparing results and building small input datasets."""

import json
import math
from collections import defaultdict
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from hostpulse.schemas import METRICS, TABLE_SCHEMAS
from hostpulse.session import ddl_to_arrow_schema

START = datetime(2026, 3, 2, tzinfo=UTC)


def timestamp_at(seconds):
    return START + timedelta(seconds=seconds)


def metrics(*values):
    """Map the five metric names to ``values``, defaulting omitted metrics to 1."""
    return dict(zip(METRICS, [*values, *[1.0] * (5 - len(values))], strict=True))


def make_df(spark, schema, rows):
    """Create a DataFrame from dicts. ``schema`` is a DDL string or a table name; missing fields are null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(
            list(rows), ddl_to_arrow_schema(TABLE_SCHEMAS.get(schema, schema))
        )
    )


def write_tables(folder, **tables):
    """Write each collection of dict rows as a Parquet table in ``folder`` and return the folder path."""
    for name, rows in tables.items():
        table = pa.Table.from_pylist(
            list(rows), ddl_to_arrow_schema(TABLE_SCHEMAS[name])
        )
        pq.write_table(table, f"{folder}/{name}.parquet")
    return str(folder)


def generate_fleet_logs(rows_per_source, seed=0):
    """Generate shuffled synthetic logs: smooth series with labelled spikes, duplicate timestamps and dirty records."""
    rng, rows = np.random.default_rng(seed), []
    for source, row_count in rows_per_source.items():
        for step in range(row_count):
            is_spike = rng.random() < 0.06
            load = (
                np.sin(step / 9)
                + rng.normal(0, 0.15, 5)
                + is_spike * rng.uniform(2, 5, 5)
            )
            values = (
                np.array([40, 55, 35, 25, 300]) + load * [10, 8, 7, 6, 90]
            ).tolist()
            timestamp = timestamp_at(30 * (step * 600 // row_count))
            rows.append(
                {
                    "source": source,
                    "log_timestamp": timestamp,
                    **metrics(*values),
                    "is_anomaly": int(is_spike),
                }
            )
    dirty_overrides = [
        {"cpu_usage": math.nan},
        {"disk_io": math.inf},
        {"network_io": None},
        {"log_timestamp": None},
    ]
    dirty_overrides += [{"is_anomaly": None}, {}]
    rows += [
        rows[i] | dirty_overrides[i // 29 % len(dirty_overrides)]
        for i in range(0, len(rows), 29)
    ]
    rows_with_ids = [row | {"row_id": 7 * i - 1000} for i, row in enumerate(rows)]
    return [rows_with_ids[i] for i in rng.permutation(len(rows))]


def get_valid_logs(logs):
    """Return the rows that have a timestamp and five finite metrics, sorted by timestamp and row ID."""
    valid_rows = (
        r
        for r in logs
        if r["log_timestamp"]
        and all(r[m] is not None and math.isfinite(r[m]) for m in METRICS)
    )
    return sorted(valid_rows, key=lambda row: (row["log_timestamp"], row["row_id"]))


def split_train_test(logs):
    rows = get_valid_logs(logs)
    return rows[: len(rows) * 7 // 10], rows[len(rows) * 7 // 10 :]


def to_metric_matrix(rows):
    return np.array([[row[name] for name in METRICS] for row in rows])


def group_rows(rows, key="source"):
    groups = defaultdict(list)
    for row in rows:
        groups[row[key]].append(row)
    return groups


def runs(rows, length=10):
    """Return all sliding windows of ``length`` consecutive rows for each source."""
    return [
        series[end - length : end]
        for series in group_rows(rows).values()
        for end in range(length, len(series) + 1)
    ]


def make_message(offset, payload, partition=0, arrival=None, key=None):
    """Build a log topic message. ``payload`` is a dict to serialize as JSON, or the raw message value."""
    value = json.dumps(payload).encode() if isinstance(payload, dict) else payload
    broker_timestamp = timestamp_at(offset if arrival is None else arrival)
    metadata = {
        "topic_partition": partition,
        "topic_offset": offset,
        "broker_timestamp": broker_timestamp,
    }
    return {**metadata, "message_key": key, "message_value": value}


def body(seconds, source, *values, label=0):
    """Build a log message payload using the nested schema."""
    timestamp = None if seconds is None else timestamp_at(seconds).isoformat()
    return {
        "timestamp": timestamp,
        "metrics": metrics(*values),
        "metadata": {"is_anomaly": label, "source": source},
    }


def compute_roc_auc(labels, scores):
    """Compute ROC AUC as the fraction of (anomaly, normal) pairs ranked correctly, counting ties as half."""
    positives, negatives = (
        np.array([s for y, s in zip(labels, scores, strict=True) if y == label])
        for label in (1, 0)
    )
    if not len(positives) or not len(negatives):
        return 0.0
    return float(np.mean((np.sign(positives[:, None] - negatives) + 1) / 2))


def column(rows, name):
    return [row[name] for row in rows]


def assert_top_fraction_flagged(rows, score_col, level=95):
    threshold = np.percentile(column(rows, score_col), level)
    assert all(math.isclose(row["threshold"], threshold) for row in rows)
    assert all(row["prediction"] == (row[score_col] > row["threshold"]) for row in rows)


def records(result):
    """Convert a DataFrame or Arrow table to a list of dicts, with timestamps in UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    utc_fields = [
        f.with_type(pa.timestamp("us", "UTC")) if pa.types.is_timestamp(f.type) else f
        for f in table.schema
    ]
    return table.cast(pa.schema(utc_fields)).to_pylist()


@contextmanager
def settings(spark, values):
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_physical_plan(df):
    """Return the output of ``explain("formatted")`` as a string."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def run_sql(sql, data_dir):
    """Run a DuckDB query over the Parquet tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def _values_match(got, expected):
    if isinstance(got, list) and isinstance(expected, list):
        return len(got) == len(expected) and all(map(_values_match, got, expected))
    if isinstance(got, float) and isinstance(expected, float | int):
        return math.isclose(got, expected, rel_tol=1e-9, abs_tol=1e-11)
    return got == expected


def _sort_rows(rows):
    """Sort rows with float and list columns as the last sort keys, so rounding errors cannot misalign them."""
    columns = sorted(rows[0]) if rows else []
    columns.sort(
        key=lambda name: any(isinstance(row[name], float | list) for row in rows)
    )
    return sorted(
        rows, key=lambda row: [(row[name] is not None, row[name]) for name in columns]
    )


def assert_same_rows(got, expected):
    """Assert that both results contain the same rows in any order, comparing floats to nine significant digits."""
    got, expected = (
        rows if isinstance(rows, list) else records(rows) for rows in (got, expected)
    )
    assert len(got) == len(expected)
    for left, right in zip(_sort_rows(got), _sort_rows(expected), strict=True):
        assert left.keys() == right.keys()
        differences = {
            name: (left[name], right[name])
            for name in left
            if not _values_match(left[name], right[name])
        }
        assert not differences, f"{differences} in {left}"
