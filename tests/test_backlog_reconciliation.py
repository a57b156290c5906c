"""Tests for backlog reconciliation: skipping redundant work and handling edge-case rows. All logs are synthetic."""

import math
import shutil
from pathlib import Path

import pytest

from hostpulse.plans import streams, streams_sql
from hostpulse.streaming.sinks import UpsertTable
from tests.support import (
    assert_same_rows,
    timestamp_at,
    make_df,
    metrics,
    get_physical_plan,
    run_sql,
    settings,
    write_tables,
)

SCHEMA = "key string, value int"
EDGE_CASE_LOGS = [
    {"row_id": 1, "source": "a", "log_timestamp": timestamp_at(0), **metrics(95.0)},
    {"row_id": 1, "source": "a", "log_timestamp": timestamp_at(0), **metrics(95.0)},
    {
        "row_id": 1,
        "source": "a",
        "log_timestamp": timestamp_at(900),
        **metrics(),
        "is_anomaly": 1,
    },
    {
        "row_id": 2,
        "source": "",
        "log_timestamp": timestamp_at(5),
        "cpu_usage": math.nan,
        "response_time": math.inf,
    },
    {
        "row_id": 3,
        "source": "log_generator",
        "log_timestamp": timestamp_at(5),
        "response_time": 2000.0,
    },
    {"row_id": 4},
]


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": 2}):
        yield


def upsert_batches(spark, folder, batches, **options):
    table = UpsertTable(spark, folder, SCHEMA, ["key"], **options)
    for batch_id, keys in enumerate(batches):
        table.write(
            make_df(spark, SCHEMA, [{"key": key, "value": batch_id} for key in keys]),
            batch_id,
        )
    return table


@pytest.mark.parametrize("logs", [EDGE_CASE_LOGS, []], ids=["odd", "empty"])
def test_backlog_reconciliation_skips_window_merge(spark, folder, logs):
    data_dir = write_tables(folder, metric_logs=logs)
    result_df = streams.publish_then_monitor(spark, data_dir)
    assert_same_rows(result_df, run_sql(streams_sql.PUBLISH_THEN_MONITOR, data_dir))
    assert "row_number" not in get_physical_plan(result_df)


@pytest.mark.parametrize(("is_chosen", "micro_batches"), [(False, 1), (True, 2)])
def test_state_is_evicted_only_for_resumable_output_dir(
    spark, folder, monkeypatch, is_chosen, micro_batches
):
    output = f"{folder}/output"
    monkeypatch.setattr(streams, "job_folder", lambda spark, output_dir: output)
    streams.publish_then_monitor(
        spark,
        write_tables(folder, metric_logs=EDGE_CASE_LOGS),
        output if is_chosen else None,
    )
    assert (
        len(list(Path(output).glob("checkpoints/monitor/commits/[0-9]*")))
        == micro_batches
    )
    assert spark.conf.get("spark.sql.streaming.noDataMicroBatches.enabled") == "true"


@pytest.mark.parametrize(
    ("batches", "is_merged"),
    [
        ([[None, "a"]], False),
        ([[None, "a"], []], False),
        ([[None, "a"], [], [None], []], True),
    ],
)
def test_upsert_merges_only_when_later_batch_is_non_empty(
    spark, folder, batches, is_merged
):
    result_df = upsert_batches(spark, folder, batches, distinct_keys=True).read()
    latest_by_key = {
        key: batch_id for batch_id, keys in enumerate(batches) for key in keys
    }
    assert_same_rows(
        result_df,
        [{"key": key, "value": value} for key, value in latest_by_key.items()],
    )
    assert ("Exchange" in get_physical_plan(result_df)) == is_merged


def test_upsert_merges_single_batch_with_snapshot_of_expired_batches(spark, folder):
    table = upsert_batches(
        spark, folder, [["a"], ["b"], ["a"]], snapshot_interval=2, distinct_keys=True
    )
    for batch_id in (0, 1):
        shutil.rmtree(f"{folder}/changes/{batch_id}")
    assert_same_rows(table.read(), [{"key": "a", "value": 2}, {"key": "b", "value": 1}])


def test_upsert_deduplicates_keys_within_batch_by_default(spark, folder):
    assert_same_rows(
        upsert_batches(spark, folder, [[None, None]]).read(),
        [{"key": None, "value": 0}],
    )
