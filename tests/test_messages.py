"""Tests for message codecs, topics, quarantine and the bounded consumer. All malformed messages are synthetic."""

import json
import math
import random
from datetime import UTC, datetime

import pytest

from hostpulse.config import TopicConfig
from hostpulse.operators.delivery import lateness_by_source, quarantine_messages
from hostpulse.plans.messages import publish_logs_to_topic
from hostpulse.sources.consumer import BoundedConsumer
from hostpulse.sources.messages import LOG_FIELDS, encode_logs, parse_messages
from hostpulse.sources.topics import (
    FolderTopic,
    KafkaTopic,
    from_kafka,
    open_topic,
    publish_logs,
    to_kafka,
)
from tests.support import (
    timestamp_at,
    body,
    column,
    make_df,
    group_rows,
    make_message,
    metrics,
    records,
    write_tables,
)


def parse_values(spark, values):
    messages_df = make_df(
        spark,
        "log_messages",
        [make_message(offset, value) for offset, value in enumerate(values)],
    )
    return records(parse_messages(messages_df).orderBy("topic_offset"))


def test_payload_must_be_single_complete_json_object(spark):
    valid = b'{"source": "a", "metrics": {"cpu_usage": 1}}'
    values = [
        None,
        b"",
        b" ",
        b"12",
        b"null",
        b'"text"',
        b"[]",
        b"[" + valid + b"]",
        b"<error/>",
        b"\x1f\x8b\xff",
    ]
    values += [valid[:length] for length in range(1, len(valid))]
    values += [
        valid + suffix
        for suffix in (
            b" x",
            b"}",
            b",",
            b"]",
            valid,
            b"," + valid,
            b",1",
            b",null",
            b',"z":1',
        )
    ]
    values += [valid + b'],"x":[1', valid + b"]}", b'1],"items":[' + valid]
    values += [
        b"1," + valid,
        b"{'source': 'a'}",
        b'{"source": "\xff"}',
        b'{"source": "a\nb"}',
        b'{"source": "a\\q"}',
    ]
    values += [
        b'{"source": "a", "metrics": {"cpu_usage": %s}}' % token
        for token in (b"1,", b"xyz", b"01", b"1 2")
    ]
    for value, row in zip(values, parse_values(spark, values), strict=True):
        assert not row["is_readable"] and all(
            row[name] is None for name in LOG_FIELDS
        ), value


def test_fuzzed_message_validity_matches_python_json_parser(spark):
    rng = random.Random(0)
    originals = [
        json.dumps(body(0, "a", 99.0)),
        '{"metrics": {"cpu_usage": 99, "disk_io": "n/a"}, "metadata": [1, {"a": null}], "x": 1, "x": 2, "source": "b"}',
        '{"source": {"k": 1, "k": [true]}, "timestamp": {"t": 1}, "is_anomaly": "no", "metrics": {"cpu_usage": 99}}',
    ]
    tokens = [*'{}[],:"\\ 1-e.', "", "", "null", '],"x":[', '"y":2,', "},{"]

    def mutate(text):
        for _ in range(rng.randint(1, 2)):
            position = rng.randrange(len(text) + 1)
            text = (
                text[:position]
                + rng.choice(tokens)
                + text[position + rng.randint(0, 2) :]
            )
        return text

    def is_json_object(text):
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    texts = originals + [mutate(text) for text in originals * 2_000]
    rows = parse_values(spark, [text.encode() for text in texts])
    assert column(rows[:3], "cpu_usage") == [99] * 3
    assert [
        text
        for text, row in zip(texts, rows, strict=True)
        if row["is_readable"] != is_json_object(text)
    ] == []


def test_invalid_field_does_not_affect_other_fields(spark):
    template = (
        b'{"metrics": {"cpu_usage": %s, "disk_io": 2}, '
        b'"metadata": {"is_anomaly": %s, "source": " A "}, "is_anomaly": 1}'
    )
    invalid_values = [
        b"NaN",
        b"Infinity",
        b"-Infinity",
        b"1e999",
        b'"n/a"',
        b'"12"',
        b'"NaN"',
        b'""',
        b"true",
        b"null",
        b"[1]",
        b'{"disk_io": 7}',
    ]
    values = [
        template % (cpu_usage, label)
        for cpu_usage in invalid_values
        for label in invalid_values
    ]
    for value, row in zip(values, parse_values(spark, values), strict=True):
        assert (row["cpu_usage"], row["disk_io"], row["is_anomaly"], row["source"]) == (
            None,
            2,
            1,
            " A ",
        ), value


def test_nested_metadata_takes_precedence_over_top_level_fields(spark):
    values = [
        {"source": "flat", "is_anomaly": 1, "batch_id": 5},
        {
            "source": "flat",
            "is_anomaly": 1,
            "metadata": {"source": "", "is_anomaly": 0, "batch_id": 7},
        },
        {
            "source": "flat",
            "metadata": {"source": None, "batch_id": 2**40},
            "agent": {"source": "x" * 70_000},
        },
        {"Source": "flat", "metadata": {"source": 12}, "metrics": [1, 2]},
        b" {} ",
    ]
    rows = parse_values(spark, values)
    assert all(column(rows, "is_readable"))
    actual = [(row["source"], row["is_anomaly"], row["batch_id"]) for row in rows]
    assert actual == [
        ("flat", 1, None),
        ("", 0, 7),
        ("flat", None, None),
        (None, None, None),
        (None, None, None),
    ]


def test_timestamp_parsing(spark):
    valid = {
        "2026-03-02T00:00:01": timestamp_at(1),
        "2026-03-02T00:00:01.123456789Z": timestamp_at(1.123456),
        "2026-03-02T02:00:00.5+02:00": timestamp_at(0.5),
        "2026-03-01T18:30:00-0530": timestamp_at(0),
        "2026-03-02T00:01": timestamp_at(60),
        "2026-03-02T01:01+01": timestamp_at(60),
        "1969-12-31T23:59:59": datetime(1969, 12, 31, 23, 59, 59, tzinfo=UTC),
    }
    invalid = [
        "",
        "NaT",
        "2026",
        "2026-03-02",
        "09/03/2026 10:15",
        "2026-02-30T00:00:00",
        "2026-03-02T25:00:00",
        "now",
        1772409600,
    ]
    rows = parse_values(spark, [{"timestamp": ts} for ts in [*valid, *invalid]])
    assert column(rows, "log_timestamp") == [*valid.values(), *[None] * len(invalid)]


def test_published_rows_round_trip_or_fall_back_to_defaults(spark, folder):
    full_row = {
        "log_timestamp": timestamp_at(0.000001),
        "source": 'kö, "b"\n',
        "is_anomaly": 1,
        "batch_id": 2**40,
        **metrics(0.1 + 0.2, 1e-300),
    }
    logs = [
        {"row_id": 1, **full_row},
        {"row_id": 2, **metrics(math.nan, math.inf, None)},
        {"row_id": 3, **full_row, "source": ""},
    ]
    start = datetime.now(UTC)
    first, second, third = records(
        publish_logs_to_topic(spark, write_tables(folder, metric_logs=logs)).orderBy(
            "row_id"
        )
    )
    assert {name: first[name] for name in full_row} == full_row and first[
        "message_key"
    ] == full_row["source"]
    assert json.loads(first["message_value"]) == {
        "timestamp": "2026-03-02T00:00:00.000001",
        "metrics": metrics(0.1 + 0.2, 1e-300),
        "metadata": {"is_anomaly": 1, "source": full_row["source"], "batch_id": 2**40},
    }
    assert [second[name] for name in ("message_key", *LOG_FIELDS)] == [
        None,
        None,
        0,
        0,
        0,
        1,
        1,
        0,
        "log_generator",
        None,
    ]
    assert (
        start
        <= datetime.fromisoformat(
            json.loads(second["message_value"])["timestamp"] + "Z"
        )
        <= datetime.now(UTC)
    )
    assert (third["message_key"], third["source"]) == (None, "")


def test_publish_appends_messages_reports_counts_and_supports_null_keys(spark, folder):
    logs_df = make_df(
        spark,
        "metric_logs",
        [{"row_id": 1, "source": "a"}, {"row_id": 2, "source": "b" * 999}],
    )
    topic = FolderTopic(spark, folder, max_message_bytes=900)
    reports = publish_logs(logs_df, topic), publish_logs(
        logs_df, topic, key_column=None
    )
    assert [(report.produced, report.failed) for report in reports] == [(1, 1), (1, 1)]
    [oversized] = spark.read.parquet(reports[0].failed_path).collect()
    assert (
        oversized.row_id,
        json.loads(oversized.message_value)["metadata"]["source"],
    ) == (2, "b" * 999)
    earlier, later = records(topic.read().orderBy("broker_timestamp"))
    assert (earlier["message_key"], later["message_key"]) == (b"a", None)
    assert earlier["topic_offset"] < later["topic_offset"]


def test_kafka_options_and_column_mapping(spark, folder):
    topic = open_topic(
        spark, TopicConfig(bootstrap_servers="broker.invalid:9092"), "logs", folder
    )
    assert isinstance(topic, KafkaTopic) and topic.starting_offsets == "latest"
    assert (
        topic.consumer_options("earliest").items()
        >= {"subscribe": "logs", "failOnDataLoss": "false"}.items()
    )
    assert (
        topic.producer_options().items()
        >= {"topic": "logs", "kafka.acks": "all"}.items()
    )
    sent_df = to_kafka(
        encode_logs(make_df(spark, "metric_logs", [{"row_id": 7, "source": "a"}]))
    )
    received_df = sent_df.selectExpr(
        "*", "3 AS partition", "9L AS offset", "now() AS timestamp"
    )
    [row] = records(parse_messages(from_kafka(received_df)))
    assert [
        row[name]
        for name in (
            "topic_partition",
            "topic_offset",
            "message_id",
            "message_key",
            "source",
        )
    ] == [3, 9, 7, "a", "a"]


def test_configured_options_and_stored_offsets_are_passed_to_connector(spark, folder):
    consumer = {"maxOffsetsPerTrigger": "500", "failOnDataLoss": "true"}
    producer = {"kafka.security.protocol": "SSL"}
    config = TopicConfig(
        "broker.invalid:9092",
        log_partitions=2,
        consumer_options=consumer,
        producer_options=producer,
    )
    topic = open_topic(spark, config, "logs", folder)
    assert topic.consumer_options("latest").items() >= consumer.items()
    assert topic.producer_options().items() >= producer.items()
    assert json.loads(topic.offsets_option({1: 17})) == {"logs": {"0": -2, "1": 17}}
    assert topic.offsets_option({}) == "earliest"


def test_every_distinct_message_is_valid_or_quarantined(spark, folder):
    values = [body(0, None), None, b"[1]", body(None, "a", None), body(None, "a")]
    deliveries = [make_message(offset, value) for offset, value in enumerate(values)]
    result = quarantine_messages(
        make_df(spark, "log_messages", deliveries + deliveries[:3]), f"{folder}/out"
    )
    quarantined = records(result.quarantined.orderBy("topic_offset"))
    assert column(records(result.good), "topic_offset") == [0]
    assert column(quarantined, "reason") == [
        "EMPTY",
        "UNREADABLE",
        "MISSING_METRIC",
        "BAD_TIMESTAMP",
    ]
    assert [(row["missing_metrics"], row["delivery_count"]) for row in quarantined] == [
        (5, 2),
        (5, 2),
        (1, 1),
        (0, 1),
    ]
    assert column(quarantined, "raw_value") == column(deliveries[1:], "message_value")
    assert result.reason_counts == dict.fromkeys(column(quarantined, "reason"), 1)


def test_lateness_thresholds_are_exclusive(spark):
    events = [("a", 200), ("b", 170), ("b", 169.5), ("b", 80), ("b", 79), ("b", None)]
    messages_df = make_df(
        spark,
        "log_messages",
        [make_message(n, body(time, source)) for n, (source, time) in enumerate(events)]
        * 2,
    )
    assert [
        tuple(row)
        for row in lateness_by_source(messages_df).orderBy("source").collect()
    ] == [
        ("a", 1, 0, 0, 0),
        ("b", 4, 3, 1, 121),
    ]


@pytest.mark.parametrize("copies", [1, 40])
def test_new_consumer_resumes_from_stored_position(spark, folder, copies):
    deliveries = [
        make_message(10 - index, b"x", partition=index, arrival=index // 2)
        for index in range(5)
    ]
    messages_df = make_df(spark, "log_messages", deliveries + deliveries[:1] * copies)
    assert BoundedConsumer(spark, folder).consumed().isEmpty()
    assert [
        BoundedConsumer(spark, folder).run(messages_df, max_records=3) for _ in range(3)
    ] == [1, 2, 3]
    by_run = group_rows(records(BoundedConsumer(spark, folder).consumed()), "run_no")
    assert {
        run: sorted(column(rows, "topic_partition")) for run, rows in by_run.items()
    } == {1: [0, 1, 2], 2: [3, 4]}


def test_consumer_reads_lagging_partition(spark, folder):
    class RecordingTopic:
        deliveries, requests = [
            make_message(5, b"x", 0, arrival=100),
            make_message(9, b"x", 0, arrival=101),
        ], []

        def read(self, offsets):
            self.requests.append(offsets)
            return make_df(spark, "log_messages", self.deliveries)

    topic = RecordingTopic()
    consumer = BoundedConsumer(spark, folder)
    consumer.poll(topic, max_records=1)
    topic.deliveries.append(make_message(2, b"x", 1, arrival=50))
    consumer.poll(topic, max_records=5)
    assert sorted(consumer.consumed().select("run_no", "topic_offset").collect()) == [
        (1, 5),
        (2, 2),
        (2, 9),
    ]
    assert topic.requests == [{}, {0: 6}]
