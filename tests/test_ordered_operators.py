"""Test slicing, running aggregates, windows and group statistics against plain Python references."""

import random
from collections import Counter
from itertools import accumulate
from types import SimpleNamespace

import numpy as np
import pytest

from hostpulse.operators.joins import BROADCAST_BYTES_SETTING, with_group_stats
from hostpulse.operators.readings import SOURCE_SERIES, filter_usable_readings
from hostpulse.operators.running import (
    RunningAggregate,
    TotalAggregate,
    with_batches,
    asof_join,
    with_row_index,
    with_running_aggregates,
)
from hostpulse.operators.sequences import SequenceWindows, with_window_variance
from hostpulse.operators.slicing import (
    OVERLAP,
    MAX_SLICES,
    SLICE,
    SLICE_ROWS_SETTING,
    Ordering,
    Slicing,
    compute_slice_count,
)
from hostpulse.schemas import METRICS
from tests.support import (
    assert_same_rows,
    column,
    generate_fleet_logs,
    make_df,
    group_rows,
    to_metric_matrix,
    get_physical_plan,
    records,
    runs,
    settings,
    get_valid_logs,
)

LOGS = generate_fleet_logs(
    {"hot": 260, None: 45, "": 10, "Hot": 9, "hot ": 1, "узел": 31}
)
SCHEMA = "id bigint, source string, moment bigint, value bigint"


def events(count=400):
    rng = random.Random(1)
    sources = ["hot"] * 6 + [None, None, "", "a", "b"]
    timestamps = [None, 5, 5, 5, *range(9)]
    return [
        {
            "id": id_,
            "source": rng.choice(sources),
            "moment": rng.choice(timestamps),
            "value": rng.randint(-9, 99),
        }
        for id_ in rng.sample(range(-(2**62), 2**62, 2**40), count)
    ]


def sort_rows(rows):
    return sorted(
        rows, key=lambda row: (row["moment"] is not None, row["moment"], row["id"])
    )


def test_running_aggregates_span_slice_boundaries(spark, many_slices):
    rows, expected = events(), []
    for series in group_rows(sort_rows(rows)).values():
        values = column(series, "value")
        for index, (row, running_sum, running_max) in enumerate(
            zip(series, accumulate(values), accumulate(values, max), strict=True)
        ):
            expected.append(
                row
                | {
                    "row_index": index,
                    "so_far": running_sum,
                    "peak": running_max,
                    "whole": sum(values),
                    "least": min(values),
                }
            )
    result = with_row_index(
        make_df(spark, SCHEMA, rows),
        Ordering(("source",), ("moment", "id")),
        so_far=RunningAggregate("sum", "value"),
        peak=RunningAggregate("max", "value"),
        whole=TotalAggregate("sum", "value"),
        least=TotalAggregate("min", "value"),
    )
    assert_same_rows(result, expected)


@pytest.mark.parametrize("count", [0, 230])
def test_assigns_batches_without_partition_keys(spark, many_slices, count):
    rows = events(count)
    expected = [
        row
        | {
            "row_index": index,
            "batch_no": index // 100,
            "batch_size": 100 if index < 200 else 30,
        }
        for index, row in enumerate(sort_rows(rows))
    ]
    assert_same_rows(
        with_batches(make_df(spark, SCHEMA, rows), Ordering((), ("moment", "id")), 100),
        expected,
    )


@pytest.mark.parametrize("fact_count", [0, 3, 200])
def test_asof_join_forward_fills_across_slices_without_facts(
    spark, many_slices, fact_count
):
    rows, expected = events(), []
    facts = [
        {"source": row["source"], "moment": index % 9, "fact_no": index}
        for index, row in enumerate(rows[:fact_count])
    ]
    for row in rows:
        prior_facts = [
            (fact["moment"], fact["fact_no"])
            for fact in facts
            if fact["source"] == row["source"]
            and row["moment"] is not None
            and fact["moment"] <= row["moment"]
        ]
        expected.append(
            {"id": row["id"], "fact_no": max(prior_facts, default=(None, None))[1]}
        )
    facts_df = make_df(spark, "source string, moment bigint, fact_no bigint", facts)
    result = asof_join(
        make_df(spark, SCHEMA, rows), facts_df, ["source"], "moment", "id"
    )
    assert_same_rows(result.select("id", "fact.fact_no"), expected)


def test_running_aggregate_ignores_consecutive_nulls(spark, many_slices):
    df = spark.range(300).selectExpr("id", "if(id IN (40, 250), id, NULL) AS value")
    result = with_running_aggregates(
        df,
        Ordering((), ("id",)),
        so_far=RunningAggregate("sum", "value"),
        whole=TotalAggregate("sum", "value"),
    )
    sums = [(row.so_far, row.whole) for row in result.orderBy("id").collect()]
    assert sums == [(None, 290)] * 40 + [(40, 290)] * 210 + [(290, 290)] * 50


@pytest.mark.parametrize(
    ("row_count", "expected"),
    [(0, 1), (5000, 2), (10**6, 8), (20 * 10**6, 16), (10**12, MAX_SLICES)],
)
def test_slice_count_is_bounded_and_aligned_to_parallelism(row_count, expected):
    mock_spark = SimpleNamespace(
        conf={}, sparkContext=SimpleNamespace(defaultParallelism=8)
    )
    assert compute_slice_count(mock_spark, row_count) == expected


def test_skewed_source_with_identical_timestamps_is_sliced_evenly(spark):
    df = spark.range(120_000).selectExpr(
        "id", "if(id % 3 = 0, 'hot', string(id % 997)) AS source", "0 AS moment"
    )
    with settings(spark, {SLICE_ROWS_SETTING: 4000}):
        slicing = Slicing.plan(df, Ordering(("source",), ("moment", "id")), lookback=9)
        assert slicing.count == compute_slice_count(spark, 120_000)
    sizes = records(slicing.assign(df).groupBy(SLICE, OVERLAP).count())
    assert max(row["count"] for row in sizes) < 1.4 * 4000
    assert sum(row["count"] for row in sizes if row[OVERLAP]) < 0.05 * 120_000


@pytest.mark.parametrize("length", [1, 10, 40])
def test_windows_are_complete_across_slices_and_arrow_batches(
    spark, many_slices, length
):
    windows = SequenceWindows.of(
        filter_usable_readings(make_df(spark, "metric_logs", LOGS)),
        SOURCE_SERIES,
        length,
    )
    expected = [
        {
            "row_id": window[-1]["row_id"],
            "cells": to_metric_matrix(window).ravel().tolist(),
        }
        for window in runs(get_valid_logs(LOGS), length)
    ]
    assert windows.slicing.count > 5
    assert_same_rows(
        windows.with_columns(cells=windows.flattened(METRICS))
        .last_rows()
        .select("row_id", "cells"),
        expected,
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        endpoints_df = windows.score(
            METRICS,
            lambda batch: (batch[:, 0, 0], batch[:, -1, -1]),
            "first double, last double",
            ["row_id"],
        )
        assert_same_rows(
            endpoints_df,
            [
                {"row_id": r["row_id"], "first": r["cells"][0], "last": r["cells"][-1]}
                for r in expected
            ],
        )


def test_keep_unscored_retains_rows_without_a_full_window(spark, many_slices):
    windows = SequenceWindows.of(
        filter_usable_readings(make_df(spark, "metric_logs", LOGS)), SOURCE_SERIES, 10
    )
    result = windows.score(
        METRICS,
        lambda batch: [batch.sum(axis=(1, 2))],
        "total double",
        ["row_id"],
        keep_unscored=True,
    )
    totals = {
        window[-1]["row_id"]: float(to_metric_matrix(window).sum())
        for window in runs(get_valid_logs(LOGS))
    }
    assert_same_rows(
        result,
        [
            {"row_id": row["row_id"], "total": totals.get(row["row_id"])}
            for row in get_valid_logs(LOGS)
        ],
    )


def test_window_variance_is_numerically_stable_with_large_offset(spark):
    df = spark.range(20).selectExpr("id", "1e9D + if(id < 10, 0.25D, id) AS x")
    residuals = records(
        with_window_variance(
            SequenceWindows.of(df, Ordering((), ("id",)), 10), ["x"]
        ).orderBy("id")
    )
    assert residuals[0]["residual"] == 0
    assert residuals[-1]["residual"] == pytest.approx(np.var(range(10)))


@pytest.mark.parametrize(("budget", "shuffles"), [(1 << 20, False), (300, True)])
def test_group_stats_join_strategy_depends_on_broadcast_threshold(
    spark, budget, shuffles
):
    rows = events() + [
        {"id": index, "source": f"s{index}", "moment": 0, "value": index}
        for index in range(50)
    ]
    sizes = Counter(column(rows, "source"))
    with settings(spark, {BROADCAST_BYTES_SETTING: budget}):
        result = with_group_stats(
            make_df(spark, SCHEMA, rows), ["source"], size="count(*)"
        )
    assert ("SortMergeJoin" in get_physical_plan(result)) == shuffles
    assert_same_rows(result, [row | {"size": sizes[row["source"]]} for row in rows])
