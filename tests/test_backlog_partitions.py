"""Tests that a large backlog's windows are spread across more partitions. All logs are synthetic test data."""

from pathlib import Path

import pytest

from hostpulse.plans import streams
from hostpulse.streaming import runner
from hostpulse.streaming.sinks import UpsertTable
from tests.support import (
    timestamp_at,
    body,
    make_message,
    metrics,
    records,
    settings,
    write_tables,
)


@pytest.fixture(autouse=True)
def small_partitions(spark, monkeypatch):
    monkeypatch.setattr(runner, "KEYS_PER_PARTITION", 20)
    with settings(spark, {"spark.sql.shuffle.partitions": 1}):
        yield


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    logs = [
        {"row_id": n, "source": "a", "log_timestamp": timestamp_at(60 * n), **metrics()}
        for n in range(40)
    ]
    messages = [make_message(n, body(60 * n, "a")) for n in range(40)]
    return write_tables(
        tmp_path_factory.mktemp("backlog"), metric_logs=logs, log_messages=messages
    )


def count_state_partitions(folder):
    return len(list(Path(folder).glob("checkpoints/*/state/0/[0-9]*")))


def test_state_partitions_scale_with_published_backlog(spark, data, folder):
    [row] = records(streams.publish_then_monitor(spark, data, folder))
    assert (
        row["produced_count"],
        row["window_records"],
        count_state_partitions(folder),
    ) == (40, 80, 4)


@pytest.mark.parametrize(
    ("chosen", "expected"), [({}, 2), ({runner.STATE_PARTITIONS_SETTING: 1}, 1)]
)
def test_state_partitions_scale_with_stored_backlog_unless_overridden(
    spark, data, folder, chosen, expected
):
    with settings(spark, chosen):
        streams.stream_closed_windows(spark, data, folder)
    assert (
        count_state_partitions(folder) == expected
        and spark.conf.get("spark.sql.shuffle.partitions") == "1"
    )


def test_upsert_merge_partitions_scale_with_key_count(spark, folder):
    table = UpsertTable(spark, folder, "id bigint", ["id"])
    table.write(spark.range(60), 0)
    assert (table.read(60).rdd.getNumPartitions(), table.read(60).count()) == (3, 60)
