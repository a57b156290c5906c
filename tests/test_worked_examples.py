"""Test jobs on small synthetic datasets against hand-calculated results."""

import math

import numpy as np
import pytest

from hostpulse.config import EnsembleWeights
from hostpulse.models.detector import Calibration, Detector
from hostpulse.models.linear import LinearAutoencoder
from hostpulse.models.scaler import Scaler
from hostpulse.models.store import DetectorStore
from hostpulse.models.trees import LEAF, Forest, Tree
from hostpulse.operators.ensemble import ScoreRanges
from hostpulse.plans import archive, detection, evaluation, streams, tuning
from hostpulse.schemas import METRICS
from tests.support import (
    START,
    timestamp_at,
    body,
    make_message,
    metrics,
    records,
    settings,
    write_tables,
)

# The detector uses windows of two unscaled readings. The autoencoder reconstructs only the first reading's CPU usage,
# so the sequence error is the sum of squares of all other values divided by 10.
# The isolation score is 0.5 for a response time above 100, and 0.25 otherwise.
# The calibrated score is 0.5 * error / 10 + 0.5 * isolation score.
TREE = Tree(
    split_features=np.array([4, 0, LEAF, LEAF, LEAF]),
    split_values=np.array([100.0, 0, 0, 0, 0]),
    left_nodes=np.array([1, 3, -1, -1, -1]),
    right_nodes=np.array([2, 4, -1, -1, -1]),
    node_sizes=np.array([2, 2, 1, 1, 1]),
)
DETECTOR = Detector(
    Scaler(np.zeros(5), np.ones(5), METRICS),
    Forest([TREE]),
    LinearAutoencoder(np.zeros(10), np.eye(1, 10)),
    EnsembleWeights(0.5, 0.5),
    window_length=2,
    calibration=Calibration(ScoreRanges(0, 10, 0, 1), threshold=0.625),
)

# Labelled readings for a single source. The sequence errors per window are 10, 40, 868.1 and 0.1, so the calibrated
# scores are 0.625 (equal to the threshold), 2.125, 43.53 and 0.13.
SERIES = [
    ((0, 0, 0, 0, 0), 0),
    ((10, 0, 0, 0, 0), 1),
    ((0, 0, 0, 20, 0), 1),
    ((91, 0, 0, 0, 0), 0),
    ((0, 1, 0, 0, 0), 0),
]

# The first row equals every alert threshold, the next three exceed each in turn, and the last is a labelled anomaly
# that triggers no rule.
THRESHOLD_BOUNDARY_READINGS = [
    ((90, 85, 1, 1, 1000), 0),
    ((90.5, 99, 1, 1, 1), 1),
    ((1, 85.5, 1, 1, 1), 0),
    ((1, 1, 1, 1, 1000.5), 0),
    ((1, 1, 1, 1, 1), 1),
]

# (offset in seconds, label, prediction) for a single model.
LABELLED_PREDICTIONS = [
    (0, 1, 1),
    (1, 0, 1),
    (2, 0, 1),
    (3, 0, 0),
    (3599, 1, 0),
    (3600, 0, 0),
    (9, None, 1),
    (99, 1, None),
]


def make_logs(readings):
    return [
        {
            "row_id": i,
            "source": "a",
            "log_timestamp": timestamp_at(i),
            **metrics(*map(float, values)),
            "is_anomaly": label,
        }
        for i, (values, label) in enumerate(readings)
    ]


def make_messages(readings):
    return [
        make_message(i, body(i, "a", *values, label=label))
        for i, (values, label) in enumerate(readings)
    ]


@pytest.fixture
def check(spark, folder):
    """Return a helper that runs a job, selects columns and asserts that the sorted rows match the expected rows."""

    def assert_job_output(job, tables, columns, expected):
        with settings(spark, {"spark.sql.shuffle.partitions": 2}):
            result = records(
                job(spark, write_tables(folder, **tables)).selectExpr(*columns.split())
            )
        actual = sorted(
            (tuple(row.values()) for row in result),
            key=lambda row: [(v is not None, v) for v in row],
        )
        assert actual == [
            tuple(pytest.approx(v) if isinstance(v, float) else v for v in row)
            for row in expected
        ]

    return assert_job_output


@pytest.fixture
def stored_detector(spark, folder):
    DetectorStore(spark, folder).save(DETECTOR)


@pytest.fixture
def verdicts():
    rows = [
        {
            "sample_id": i,
            "model": "m",
            "log_timestamp": timestamp_at(seconds),
            "y_true": label,
            "y_pred": prediction,
        }
        for i, (seconds, label, prediction) in enumerate(LABELLED_PREDICTIONS)
    ]
    return {"eval_samples": rows}


def test_window_averages_are_rounded_half_up(check):
    readings = [(0, 1.0, 1), (29, 1.25, 0), (30, math.nan, None), (60, 4.0, None)]
    logs = [
        {"log_timestamp": timestamp_at(seconds), "cpu_usage": cpu, "is_anomaly": label}
        for seconds, cpu, label in readings
    ]
    expected = [
        (timestamp_at(-30), 2, 1.13, 50.0),
        (timestamp_at(0), 3, 1.13, 33.33),
        (timestamp_at(30), 2, 4.0, None),
        (timestamp_at(60), 1, 4.0, None),
    ]
    columns = "window_start record_count avg_cpu_usage anomaly_rate"
    check(archive.sliding_window_summary, {"metric_logs": logs}, columns, expected)


def test_label_counts(check):
    logs = [
        {"batch_id": batch_id, "is_anomaly": label}
        for batch_id, label in [(7, 1), (7, 0), (7, 0), (7, 2), (None, None)]
    ]
    expected = [
        (False, None, 1, 0, 0, 1),
        (False, 7, 4, 1, 2, 1),
        (True, None, 5, 1, 2, 2),
    ]
    check(archive.label_counts, {"metric_logs": logs}, "*", expected)


def test_alert_rule_quality_uses_exclusive_thresholds(check):
    expected = [
        ("ANY_RULE", 1, 2, 1, 1, 1 / 3, 0.5, 0.4, 2 / 3),
        ("HIGH_CPU", 1, 0, 1, 3, 1.0, 0.5, 2 / 3, 0.0),
        ("HIGH_MEMORY", 1, 1, 1, 2, 0.5, 0.5, 0.5, 1 / 3),
        ("SLOW_RESPONSE", 0, 1, 2, 2, 0.0, 0.0, 0.0, 1 / 3),
    ]
    check(
        archive.alert_rule_quality,
        {"metric_logs": make_logs(THRESHOLD_BOUNDARY_READINGS)},
        "*",
        expected,
    )


def test_published_rows_appear_in_windows_and_alerts(check):
    expected = [("a", 5, 10, 4, 1000.5, 1, 1, 1, 1)]
    check(
        streams.publish_then_monitor,
        {"metric_logs": make_logs(THRESHOLD_BOUNDARY_READINGS)},
        "*",
        expected,
    )


def test_stream_progress_report(check):
    tables = {
        "log_messages": [
            *make_messages(THRESHOLD_BOUNDARY_READINGS),
            make_message(9, b"unreadable"),
        ]
    }
    check(
        streams.stream_progress_report,
        tables,
        "*",
        [("alerts", 6, 4, False), ("monitor", 6, 2, False)],
    )


def test_stream_source_summary_upsert(check):
    expected = [("a", 5, 36.7, 90.5, 54.3, 400.7, 2)]
    check(
        streams.stream_source_summary_upsert,
        {"metric_logs": make_logs(THRESHOLD_BOUNDARY_READINGS)},
        "*",
        expected,
    )


def test_confusion_matrix_cells(check, verdicts):
    expected = [("m", 0, 0, 2), ("m", 0, 1, 2), ("m", 1, 0, 1), ("m", 1, 1, 1)]
    check(evaluation.confusion_matrix_cells, verdicts, "*", expected)


def test_stream_detection_totals(check, verdicts):
    check(
        streams.stream_detection_totals,
        verdicts,
        "*",
        [("m", 7, 4, 400 / 7, timestamp_at(9))],
    )


def test_stream_hourly_confusion_metrics(check, verdicts):
    expected = [
        ("m", timestamp_at(0), 1, 2, 1, 1, 1 / 3, 0.5, 0.4, 2 / 3),
        ("m", timestamp_at(3600), 0, 0, 0, 1, 0.0, 0.0, 0.0, 0.0),
    ]
    check(streams.stream_confusion_metrics, verdicts, "*", expected)


def test_ensemble_avoids_base_model_false_positives(check):
    samples = [(10.0, -5.0, 0), (0.0, 5.0, 0), (8.0, 3.0, 1)]
    rows = [
        {"tuning_id": i, "sequence_raw": seq, "isolation_raw": iso, "y_true": y}
        for i, (seq, iso, y) in enumerate(samples)
    ]
    expected = [
        ("ensemble", 0.78, 1, 0, 0, 2, 1.0, 1.0, 0.0),
        ("isolation", 0.98, 0, 1, 1, 1, 0.0, 0.5, 100.0),
        ("sequence", 0.98, 0, 1, 1, 1, 0.0, 0.5, 100.0),
    ]
    check(
        tuning.ensemble_false_positive_reduction,
        {"tuning_samples": rows},
        "*",
        expected,
    )


def test_sequence_errors_and_worst_feature(check, stored_detector):
    expected = [
        (1, 10.0, "cpu_usage"),
        (2, 40.0, "disk_io"),
        (3, 868.1, "cpu_usage"),
        (4, 0.1, "memory_usage"),
    ]
    tables = {"metric_logs": make_logs(SERIES)}
    check(
        detection.saved_sequence_errors,
        tables,
        "row_id sequence_error worst_feature",
        expected,
    )


def test_anomaly_events_require_score_strictly_above_threshold(check, stored_detector):
    tables = {"metric_logs": make_logs(SERIES)}
    expected = [(timestamp_at(2), 0.0, 2.125), (timestamp_at(3), 91.0, 43.53)]
    check(
        detection.anomaly_event_timeline,
        tables,
        "log_timestamp cpu_usage calibrated_score",
        expected,
    )


def test_rules_versus_detector(check, stored_detector):
    day = START.date()
    expected = [
        (day, False, False, 2, 1, 1),
        (day, False, True, 1, 1, 0),
        (day, True, True, 1, 0, 1),
    ]
    check(
        detection.rules_versus_detector,
        {"metric_logs": make_logs(SERIES)},
        "*",
        expected,
    )


def test_rule_alerts_take_precedence_over_model_alerts(check, stored_detector):
    tables = {"log_messages": make_messages(SERIES)}
    expected = [(2, 2.125, "ML_DETECTED_ANOMALY"), (3, 43.53, "HIGH_CPU")]
    check(
        streams.stream_model_alerts,
        tables,
        "topic_offset calibrated_score alert_type",
        expected,
    )


def test_injected_fault_is_detected_when_response_time_exceeds_100(
    check, stored_detector
):
    logs = make_logs(
        [((1, 1, 1, 1, response_time), 0) for response_time in (20, 21, 40, 41)]
    )
    faults = [
        ("response_degradation", 0),
        ("response_degradation", 1),
        *(("cpu_spike", row_id) for row_id in range(4)),
    ]
    fault_plan = [
        {"fault_id": i, "fault_type": fault_type, "row_id": row_id}
        for i, (fault_type, row_id) in enumerate(faults)
    ]
    expected = [
        ("cpu_spike", 4, 0.25, 0.25, 0.3125, 1, 0.25),
        ("response_degradation", 2, 0.25, 0.25, 0.375, 1, 0.5),
    ]
    check(
        detection.injected_fault_recall,
        {"metric_logs": logs, "fault_plan": fault_plan},
        "*",
        expected,
    )
