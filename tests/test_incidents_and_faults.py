import math
import random
from collections import Counter
from datetime import timedelta

import pytest

from hostpulse.operators import faults, incidents
from hostpulse.operators.faults import FAULT_EFFECTS, sample_faults, overlay_faults
from hostpulse.operators.incidents import (
    compute_incident_coverage,
    with_incident_labels,
)
from hostpulse.operators.seasonality import add_load_cycle, remove_load_cycle
from hostpulse.plans.features import pick_fault_rows
from hostpulse.schemas import METRICS
from tests.support import (
    assert_same_rows,
    timestamp_at,
    column,
    generate_fleet_logs,
    make_df,
    metrics,
    records,
    write_tables,
    get_valid_logs,
)


def make_incident(id_, source, start, minutes):
    start = None if start is None else timestamp_at(start)
    return {
        "incident_id": id_,
        "source": source,
        "start_timestamp": start,
        "duration_minutes": minutes,
    }


def is_during_incident(incident, row):
    if (
        None in (*incident.values(), row["log_timestamp"])
        or incident["source"] != row["source"]
    ):
        return False
    return (
        timedelta(0)
        <= row["log_timestamp"] - incident["start_timestamp"]
        < timedelta(minutes=incident["duration_minutes"])
    )


@pytest.mark.parametrize("top_level", [2, incidents.TOP_LEVEL])
def test_labels_with_heavily_overlapping_incidents(
    spark, many_slices, monkeypatch, top_level
):
    monkeypatch.setattr(incidents, "TOP_LEVEL", top_level)
    rng = random.Random(5)
    logs = generate_fleet_logs({"hot": 150, "calm": 20, "other": 20, None: 10})
    sources = ["hot"] * 5 + ["other", "Hot", None]
    starts = range(-300, 18_000, 60)
    durations = [
        None,
        -5,
        0,
        1,
        2,
        30,
        200,
    ]
    incident_rows = [
        make_incident(id_, *map(rng.choice, (sources, starts, durations)))
        for id_ in range(120)
    ]
    incident_rows += [
        make_incident(500, "hot", 17_000, 2**31 - 1),
        make_incident(501, "hot", None, 10),
    ]
    expected = []
    for row in logs:
        matching_ids = [
            incident["incident_id"]
            for incident in incident_rows
            if is_during_incident(incident, row)
        ]
        labels = {
            "incident_label": int(bool(matching_ids)),
            "incident_count": len(matching_ids),
            "first_incident_id": min(matching_ids, default=None),
        }
        expected.append({"row_id": row["row_id"], **labels})
    labelled_df = with_incident_labels(
        make_df(spark, "metric_logs", logs),
        make_df(spark, "incidents", incident_rows + incident_rows[:30]),
    )
    assert_same_rows(labelled_df.select(*expected[0]), expected)


def test_incident_coverage_is_start_inclusive_and_end_exclusive(spark):
    incident_rows = [
        make_incident(1, "a", 0, 1),
        make_incident(2, "a", 60, 1),
        make_incident(3, "a", 58.5, 1),
        make_incident(4, "b", 0, 5),
    ]
    alerts = [
        {"row_id": second, "source": "a", "log_timestamp": timestamp_at(second)}
        for second in (-1, 60, 70)
    ]
    [result] = records(
        compute_incident_coverage(
            make_df(spark, "incidents", incident_rows * 2),
            make_df(spark, "metric_logs", alerts),
        )
    )
    assert (
        result["incident_count"],
        result["detected_count"],
        result["avg_delay_seconds"],
    ) == (4, 2, 0.75)


def make_fault(id_, row_id, fault_type, duration_rows=None):
    return {
        "fault_id": id_,
        "row_id": row_id,
        "fault_type": fault_type,
        "duration_rows": duration_rows,
    }


def apply_fault_plan(spark, logs, plan):
    result_df = overlay_faults(
        make_df(spark, "metric_logs", logs), make_df(spark, "fault_plan", plan)
    )
    return {row["row_id"]: row for row in records(result_df)}


def test_faults_compound_in_order_and_memory_leaks_stop_at_source_boundary(
    spark, monkeypatch
):
    monkeypatch.setattr(faults, "RUN_ROWS", 2)
    timestamps = {1: timestamp_at(0), 2: timestamp_at(1), 3: timestamp_at(2), 0: None}
    logs = [
        {"row_id": id_, "log_timestamp": ts, **metrics(50.0, 60.0, 10.0, 4.0, 100.0)}
        for id_, ts in timestamps.items()
    ]
    logs += [
        {"row_id": 8, "source": "z", **metrics(math.nan, None)},
        {"row_id": 9, "source": "z", **metrics(99.5)},
    ]
    plan = [
        make_fault(2, 1, "disk_thrashing"),
        make_fault(1, 1, "cpu_spike"),
        make_fault(3, 2, "memory_leak", 4),
        make_fault(4, 8, "cascade_failure"),
    ]
    plan += [
        make_fault(5, 9, "memory_leak", 0),
        make_fault(6, 9, "CPU_SPIKE"),
        make_fault(7, 9, None),
        make_fault(8, 77, "cpu_spike"),
    ]
    rows_by_id = apply_fault_plan(spark, logs, plan)
    assert [rows_by_id[1][name] for name in (*METRICS, "fault_count")] == [
        90,
        60,
        10,
        20,
        500,
        2,
    ]
    assert [rows_by_id[id_]["memory_usage"] for id_ in (2, 3, 0)] == pytest.approx(
        [60, 72, 84]
    )
    assert [rows_by_id[8][name] for name in (*METRICS, "is_anomaly")] == [
        None,
        None,
        0.3,
        1,
        6,
        1,
    ]
    assert [
        rows_by_id[9][name] for name in ("cpu_usage", "is_anomaly", "fault_count")
    ] == [99.5, None, 0]


def test_many_faults_compound_on_single_row(spark, many_slices):
    plan = [
        make_fault(id_, 1, ["cpu_spike", "network_drop", "disk_thrashing"][id_ % 3])
        for id_ in range(150)
    ]
    row = apply_fault_plan(spark, [{"row_id": 1, **metrics()}], plan[::-1])[1]
    expected = [90, 1, 0.1**50, 5.0**50, 20.0**50, 150]
    assert [row[name] for name in (*METRICS, "fault_count")] == pytest.approx(
        expected, rel=1e-12, abs=0
    )


def test_sample_faults_matches_expected_distribution_regardless_of_partitioning(spark):
    logs_df = spark.range(100_019).selectExpr("id AS row_id")
    plan = records(sample_faults(logs_df))
    assert len(set(column(plan, "row_id"))) == len(plan) == 5000
    probabilities = dict.fromkeys(FAULT_EFFECTS, 1 / 6) | {
        "low": 0.3,
        "medium": 0.5,
        "high": 0.2,
        True: 0.5,
    }
    counts = Counter(
        column(plan, "fault_type")
        + column(plan, "severity")
        + [row["row_id"] < 50_000 for row in plan]
    )
    assert all(
        abs(counts[name] - 5000 * prob) < 5 * math.sqrt(5000 * prob)
        for name, prob in probabilities.items()
    )
    durations = {
        (row["fault_type"] == "memory_leak", row["duration_rows"]) for row in plan
    }
    assert durations == {
        (False, 1),
        *((True, duration_rows) for duration_rows in range(5, 15)),
    }
    assert_same_rows(sample_faults(logs_df.repartition(3)), plan)
    assert set(column(records(sample_faults(logs_df, seed=7)), "row_id")) != set(
        column(plan, "row_id")
    )


def test_sampled_rows_preserve_source_and_timestamp(spark, folder):
    logs = generate_fleet_logs({"a": 200, None: 100})
    sampled_rows = records(
        pick_fault_rows(spark, write_tables(folder, metric_logs=logs))
    )
    input_keys = {(row["row_id"], row["source"], row["log_timestamp"]) for row in logs}
    assert len(sampled_rows) == len(logs) // 20
    assert all(
        (row["row_id"], row["source"], row["log_timestamp"]) in input_keys
        for row in sampled_rows
    )


def test_remove_load_cycle_inverts_add_load_cycle(spark):
    logs_df = make_df(
        spark, "metric_logs", get_valid_logs(generate_fleet_logs({"a": 200}))
    )
    assert_same_rows(
        remove_load_cycle(add_load_cycle(logs_df, "row_id"), "row_id"), logs_df
    )


def test_load_cycle_at_mean_peak_and_trough(spark):
    logs_df = make_df(
        spark,
        "metric_logs",
        [{"row_id": step, **dict.fromkeys(METRICS, 10.0)} for step in (0, 120, 360)],
    )
    rows = (
        add_load_cycle(logs_df, "row_id").orderBy("row_id").select(*METRICS).collect()
    )
    assert list(map(list, rows)) == [
        pytest.approx(row) for row in ([10] * 5, [13, 12, 13, 10, 13], [7, 8, 7, 10, 7])
    ]


def test_sample_faults_uses_only_requested_fault_types(spark):
    logs_df = spark.range(2_000).toDF("row_id")
    fault_types = ["memory_leak", "network_drop"]
    assert (
        sorted(
            set(
                column(
                    records(sample_faults(logs_df, fault_types=fault_types)),
                    "fault_type",
                )
            )
        )
        == fault_types
    )
    with pytest.raises(ValueError, match="fault_types"):
        sample_faults(logs_df, fault_types=["flood"])
