"""Test restarts, failures, redeliveries and late data on small synthetic topics."""

import time
from datetime import UTC, datetime
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from hostpulse.config import Config, DetectionConfig, MonitorConfig
from hostpulse.models.store import DetectorStore
from hostpulse.plans import streams
from hostpulse.sources.topics import FolderTopic
from hostpulse.streaming.buffers import BufferedDetector
from hostpulse.streaming.ingest import LogIngestor
from hostpulse.streaming.load_test import build_load_report, run_load_test
from hostpulse.streaming.monitor import ALERTS, CONSOLE, MONITOR, Monitor, WindowArchive
from hostpulse.streaming.progress import PROGRESS_SCHEMA, ProgressLog
from hostpulse.streaming.replay import TableReplayer
from hostpulse.streaming.runner import (
    STATE_PARTITIONS_SETTING,
    StreamOutput,
    run_outputs,
    started,
)
from hostpulse.streaming.sinks import UpsertTable
from tests import naive
from tests.support import (
    START,
    assert_same_rows,
    timestamp_at,
    body,
    column,
    generate_fleet_logs,
    make_df,
    group_rows,
    to_metric_matrix,
    make_message,
    records,
    runs,
    settings,
    write_tables,
    get_valid_logs,
)


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": 2}):
        yield


@pytest.fixture
def topic(spark, folder):
    return FolderTopic(spark, f"{folder}/topic")


def publish_messages(topic, messages):
    make_df(topic.spark, "log_messages", messages).coalesce(1).write.parquet(
        topic.path, mode="append"
    )


def as_messages(rows):
    """Convert readings to messages, round-robin across three partitions, using the row index as the offset."""
    return [
        make_message(
            offset,
            body(
                offset,
                row["source"],
                *to_metric_matrix([row])[0],
                label=row["is_anomaly"],
            ),
            partition=offset % 3,
        )
        for offset, row in enumerate(rows)
    ]


def readings(rows_per_source, seed=0):
    return [
        row | {"topic_offset": offset}
        for offset, row in enumerate(
            get_valid_logs(generate_fleet_logs(rows_per_source, seed))
        )
    ]


def window_counts(windows_df):
    return {
        (row["window_start"] - START).total_seconds(): row["record_count"]
        for row in records(windows_df)
    }


def test_monitor_resumes_open_windows_and_drops_late_messages(topic, folder):
    before_1970 = (datetime(1969, 12, 31, 22, tzinfo=UTC) - START).total_seconds()
    publish_messages(
        topic,
        [
            make_message(0, body(10, "a")),
            make_message(1, body(180, "a", 90.0, 85.0)),
            make_message(2, body(before_1970, "a")),
        ],
    )
    Monitor(topic.stream(), folder).run()
    publish_messages(
        topic,
        [
            make_message(3, body(5, "a", 91.0, 99.0)),
            make_message(4, body(45, "a")),
            make_message(5, body(185, "a", label=1)),
        ],
    )
    monitor = Monitor(topic.stream(), folder)
    monitor.run()
    assert window_counts(monitor.windows()) == {
        before_1970 - 30: 1,
        before_1970: 1,
        -30: 1,
        0: 1,
        30: 1,
        150: 2,
        180: 2,
    }
    alerts = records(monitor.alerts().orderBy("log_timestamp"))
    assert [(row["message_key"], row["alert_type"]) for row in alerts] == [
        ("a", "HIGH_CPU"),
        ("a", "ML_DETECTED_ANOMALY"),
    ]
    assert all(column(alerts, "processing_time"))
    progress = group_rows(records(monitor.progress.read()), "query_name")
    assert {
        name: sum(column(rows, "input_rows")) for name, rows in progress.items()
    } == {"monitor": 6, "alerts": 6}


def test_timed_run_stops_all_queries(spark, topic, folder):
    monitor = Monitor(
        topic.stream(), folder, Config(monitor=MonitorConfig(trigger_seconds=0.5))
    )
    start = time.monotonic()
    monitor.run([ALERTS, CONSOLE], run_seconds=1.5)
    assert time.monotonic() - start >= 1.5 and not spark.streams.active


def test_console_sink_prints_updated_windows(spark, topic, folder):
    publish_messages(
        topic, [make_message(0, body(10, "a-long-name-that-is-not-cut", 12.345))]
    )
    captured_output = spark._jvm.java.io.ByteArrayOutputStream()
    console_class = getattr(spark._jvm.scala, "Console$")
    console = getattr(console_class, "MODULE$")
    original_stdout = console.out()
    console.setOutDirect(spark._jvm.java.io.PrintStream(captured_output, True))
    try:
        Monitor(topic.stream(), folder).run([CONSOLE])
    finally:
        console.setOutDirect(original_stdout)
    assert (
        captured_output.toString()
        .replace(" ", "")
        .count("|a-long-name-that-is-not-cut|1|12.35|12.345|")
        == 2
    )


def test_window_state_uses_rocksdb_with_configured_partition_count(
    spark, topic, folder
):
    publish_messages(topic, [make_message(0, body(10, "a"))])
    outputs = Monitor(topic.stream(), folder).outputs([MONITOR])
    with settings(spark, {STATE_PARTITIONS_SETTING: 3}), started(
        spark, folder, outputs, live=False
    ) as queries:
        queries[MONITOR].awaitTermination()
        [state] = queries[MONITOR].lastProgress.stateOperators
    assert state.numShufflePartitions == 3 and "rocksdbPutCount" in state.customMetrics
    assert (
        list(Path(folder).rglob("*.changelog"))
        and spark.conf.get("spark.sql.shuffle.partitions") == "2"
    )


def test_progress_log_records_batches_beyond_recent_progress_limit(
    spark, topic, folder
):
    for offset in range(7):
        publish_messages(topic, [make_message(offset, b"x")] * (offset + 1))
    stream_df = (
        spark.readStream.schema("topic_offset bigint")
        .option("maxFilesPerTrigger", 1)
        .parquet(topic.path)
    )
    progress = ProgressLog(spark, f"{folder}/progress")
    with settings(spark, {"spark.sql.streaming.numRecentProgressUpdates": 3}):
        run_outputs(
            spark,
            folder,
            {"all": StreamOutput(stream_df.writeStream.format("noop"))},
            progress=progress,
        )
    assert sorted(column(records(progress.read()), "input_rows")) == [
        1,
        2,
        3,
        4,
        5,
        6,
        7,
    ]


def test_query_failure_is_logged_and_stops_other_queries(spark, topic, folder):
    publish_messages(topic, [make_message(0, b"{}")])
    outputs = {
        "healthy": StreamOutput(topic.stream().writeStream.format("noop")),
        "broken": StreamOutput(
            topic.stream()
            .selectExpr("string(raise_error('disk full'))")
            .writeStream.format("noop")
        ),
    }
    progress = ProgressLog(spark, f"{folder}/progress")
    with pytest.raises(StreamingQueryException, match="disk full"):
        run_outputs(spark, folder, outputs, run_seconds=300, progress=progress)
    assert not spark.streams.active
    [failure] = records(progress.read().filter("error IS NOT NULL"))
    assert failure["query_name"] == "broken" and "disk full" in failure["error"]


def test_open_windows_are_appended_by_a_later_run(topic, folder):
    job = WindowArchive(topic.stream(), folder)
    publish_messages(
        topic,
        [
            make_message(0, body(59, "a")),
            make_message(1, body(60, "a")),
            make_message(2, body(180, "a")),
        ],
    )
    job.run()
    assert window_counts(job.read()) == {0: 1}
    publish_messages(
        topic,
        [
            make_message(3, body(30, "a")),
            make_message(4, body(61, "a")),
            make_message(5, body(240, "a")),
        ],
    )
    job.run()
    assert window_counts(job.read()) == {0: 1, 60: 2}


def test_ingest_deduplicates_out_of_order_redeliveries(topic, folder):
    messages = [
        make_message(0, body(0, "a")),
        make_message(1, b"\xff"),
        make_message(2, body(86_400, "a")),
        make_message(3, body(0, "a")),
        make_message(4, body(None, "a")),
    ]
    for message_batch in (messages[2:] * 2, messages):
        publish_messages(topic, message_batch)
        job = LogIngestor(topic.stream(), folder)
        job.run()
    assert sorted(
        (row.topic_offset, row.log_date.day) for row in job.table().collect()
    ) == [(0, 2), (2, 3), (3, 2)]
    quarantined = records(job.quarantine().orderBy("topic_offset"))
    assert column(quarantined, "raw_value") == [
        messages[offset]["message_value"] for offset in (1, 4)
    ]


def test_upserts_are_idempotent_across_retries_and_snapshots(spark, folder):
    table, expected = (
        UpsertTable(
            spark, folder, "key string, value int", ["key"], snapshot_interval=2
        ),
        {},
    )
    assert table.read().isEmpty()
    for batch_id, keys in [
        (8, [None, "a"]),
        (9, ["a", "b"]),
        (9, ["a", "b"]),
        (10, [None]),
    ]:
        table.write(
            make_df(
                spark,
                "key string, value int",
                [{"key": key, "value": batch_id} for key in keys],
            ),
            batch_id,
        )
        expected |= dict.fromkeys(keys, batch_id)
        assert_same_rows(
            table.read(),
            [{"key": key, "value": value} for key, value in expected.items()],
        )


def test_snapshot_rewrites_only_changed_partitions(spark, folder):
    schema, expected = "key int, value int", {}
    for batch_id, keys in enumerate([[1, 11], [2, 12], [11], [13], [], [], [12]]):
        table = UpsertTable(
            spark, folder, schema, ["key"], part="key div 10", snapshot_interval=2
        )
        table.write(
            make_df(spark, schema, [{"key": key, "value": batch_id} for key in keys]),
            batch_id,
        )
        expected |= dict.fromkeys(keys, batch_id)
    assert sorted(table.read().collect()) == sorted(expected.items())
    snapshots = {
        f"{path.parent.name}/{path.name}"
        for path in Path(folder).glob("snapshots/*/part=*")
    }
    assert snapshots == {"1/part=0", "1/part=1", "3/part=1"}


def test_buffering_resumes_after_early_finish(spark, topic, folder, tiny_data):
    rows = readings({"a": 50, None: 24})
    detector = DetectorStore(spark, tiny_data).load()
    messages = as_messages(rows)
    job = BufferedDetector(
        topic.stream(),
        folder,
        detector,
        Config(detection=DetectionConfig(buffer_size=20)),
    )
    for message_batch in (messages[:50], [*messages[50:], make_message(999, b"oops")]):
        publish_messages(topic, message_batch)
        job.run()
        job.finish()
    anomaly_offsets, processed = [], {}
    for source, series in group_rows(rows).items():
        buffers = [
            series[start : start + 20] for start in range(0, len(series) - 9, 20)
        ]
        processed[source] = sum(map(len, buffers))
        for buffer in buffers:
            sequence_scores, isolation_scores = map(
                naive.min_max,
                detector.score_array(
                    np.array([to_metric_matrix(window) for window in runs(buffer)])
                ),
            )
            scores = 0.6 * sequence_scores + 0.4 * isolation_scores
            anomaly_offsets += [
                buffer[9 + index]["topic_offset"]
                for index in np.flatnonzero(scores > np.percentile(scores, 95))
            ]
    assert sorted(column(records(job.events.read()), "topic_offset")) == sorted(
        anomaly_offsets
    )
    errors = {
        source: len(series) - processed[source] + (source is None)
        for source, series in group_rows(rows).items()
    }
    statistics = job.statistics()
    counters = {
        row.source: (row.total_processed, row.processing_errors)
        for row in statistics.per_source.collect()
    }
    assert counters == {
        source: (processed[source], errors[source]) for source in processed
    }
    assert (statistics.processed + statistics.errors, statistics.anomalies) == (
        len(rows) + 1,
        len(anomaly_offsets),
    )
    assert statistics.records_per_second > 0


def test_interrupted_replay_resumes_from_last_position(spark, folder):
    messages_df = make_df(
        spark, "log_messages", [make_message(offset, b"x") for offset in range(7)]
    )
    next(TableReplayer.by_time(messages_df, "broker_timestamp", 3, folder).releases())
    replayer = TableReplayer.by_time(messages_df, "broker_timestamp", 3, folder)
    batch_sizes = []
    output = StreamOutput(
        replayer.stream().writeStream.foreachBatch(
            lambda batch_df, _: batch_sizes.append(batch_df.count())
        )
    )
    replayer.through(lambda: run_outputs(spark, folder, {"sizes": output}))
    assert batch_sizes == [3, 2, 2]


@pytest.mark.parametrize(
    ("job", "names"),
    [
        (streams.stream_latency_and_throughput, ["alerts", "monitor"]),
        (streams.stream_model_alert_latency, ["model_alerts"]),
    ],
)
def test_load_test_accounts_for_every_message(spark, tiny_data, job, names):
    start = time.monotonic()
    report = records(job(spark, tiny_data, run_seconds=8))
    assert sorted(column(report, "query_name")) == names and not spark.streams.active
    for row in report:
        assert (
            row["input_rows"] + row["remaining_rows"]
            == pq.read_table(f"{tiny_data}/log_messages.parquet").num_rows
        )
        if row["input_rows"]:
            assert (
                0
                < row["avg_latency_seconds"]
                <= row["max_latency_seconds"]
                < time.monotonic() - start
            )


def test_segment_latency_is_measured_from_release_to_commit(spark):
    def make_progress_row(
        query_name, batch_id, start_seconds, duration_seconds, input_rows
    ):
        timing = {
            "started_at": timestamp_at(start_seconds),
            "duration_seconds": duration_seconds,
        }
        return {
            "query_name": query_name,
            "micro_batch": batch_id,
            "input_rows": input_rows,
            **timing,
        }

    batches = [
        make_progress_row("quick", 0, 0, 0.25, 10),
        make_progress_row("quick", 1, 1.5, 0.25, 50),
        make_progress_row("slow", 0, 1, 2.0, 30),
    ]
    releases = [
        (timestamp_at(seconds).timestamp(), row_count)
        for seconds, row_count in [(0, 10), (1, 20), (1.5, 30)]
    ]
    report = build_load_report(
        make_df(spark, PROGRESS_SCHEMA, batches),
        ["quick", "slow", "stuck"],
        releases,
        total_rows=60,
    )
    columns = "remaining_rows events_per_hour avg_latency_seconds max_latency_seconds meets_latency_target".split()
    assert list(
        map(tuple, report.orderBy("query_name").select(*columns).collect())
    ) == [
        (0, 120 * 3600, pytest.approx(25 / 60), 0.75, True),
        (30, 15 * 3600, pytest.approx(70 / 30), 3, False),
        (60, 0, None, None, False),
    ]


def test_load_test_stops_slow_job_at_deadline(spark, folder):
    messages_df = make_df(
        spark, "log_messages", [make_message(offset, b"x") for offset in range(60)]
    )

    def simulate_slow_batch(batch_df, _):
        while time.monotonic() < start + 300:
            batch_df.count()

    start = time.monotonic()
    report = run_load_test(
        messages_df,
        lambda stream_df: {
            "slow": StreamOutput(
                stream_df.writeStream.foreachBatch(simulate_slow_batch)
            )
        },
        folder,
        4,
    )
    assert report.select(
        "input_rows", "remaining_rows", "meets_latency_target"
    ).collect() == [(0, 60, False)]
    assert time.monotonic() < start + 300
