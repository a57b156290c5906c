"""Test exact percentiles and rank-based splits against NumPy and Python sorting."""

import math

import numpy as np
import pytest

from hostpulse.operators import selection
from hostpulse.operators.selection import (
    ValueRange,
    exact_percentile,
    exact_percentiles,
    flag_top_scores,
    find_split_predicate,
)
from tests.support import assert_same_rows, column, make_df, records

RNG = np.random.default_rng(3)
SERIES = {
    "smooth": RNG.normal(size=500),
    "heavy tail": np.exp(RNG.normal(size=500) * 4),
    "coarse": RNG.integers(0, 4, 500).astype(float),
    "constant": np.full(500, 0.1),
    "zeros": np.array([0.0, -0.0] * 240 + [1.0] * 20),
    "neighbours": 1 + np.arange(500) * 2.0**-52,
    "extreme": np.concatenate([RNG.normal(size=498), [1.7e308, -1.7e308]]),
}


@pytest.fixture
def several_passes(monkeypatch):
    for limit in ("SORTABLE", "MAX_CELLS", "MIN_CELLS"):
        monkeypatch.setattr(selection, limit, 16)


@pytest.mark.parametrize("level", [0, 95, 100])
def test_multi_pass_percentiles_match_numpy_for_multiple_series(
    spark, several_passes, level
):
    rows = [
        {"series": series_id, "value": value}
        for series_id, values in enumerate(SERIES.values())
        for value in values
    ]
    actual = exact_percentiles(
        make_df(spark, "series int, value double", rows),
        len(SERIES),
        level,
        ValueRange(500, 0, 1),
    )
    assert actual == pytest.approx(
        [np.percentile(values, level) for values in SERIES.values()], rel=1e-12, abs=0
    )


@pytest.mark.parametrize(
    ("values", "expected"),
    [([], None), ([None], None), ([4.0, None], 4), ([0.0, 10.0], 9.5)],
)
def test_percentile_handles_empty_null_and_small_inputs(spark, values, expected):
    assert (
        exact_percentile(
            make_df(spark, "x double", [{"x": x} for x in values]), "x", 95
        )
        == expected
    )


def test_inf_and_nan_scores_rank_highest(spark, several_passes):
    df = make_df(
        spark,
        "x double",
        [{"x": x} for x in [*map(float, range(99)), math.inf, math.nan]],
    )
    assert exact_percentile(df, "x", 95) == 95


def test_equal_scores_are_never_flagged(spark):
    assert set(
        column(
            records(flag_top_scores(spark.range(50).selectExpr("0.3D AS x"), "x", 95)),
            "prediction",
        )
    ) == {0}


@pytest.mark.parametrize(
    ("share", "count"), [(0.001, 0), (0.35, 59), (0.7, 119), (1, 170)]
)
def test_split_predicate_breaks_ties_on_secondary_sort_key(
    spark, several_passes, share, count
):
    ids = [2**62 + index for index in range(168)] + [-(2**63), 2**63 - 1]
    rows = [
        {"moment": 50 if index % 2 else index, "id": id_}
        for index, id_ in enumerate(ids)
    ]
    df = make_df(spark, "moment bigint, id bigint", rows)
    split = find_split_predicate(df, ("moment", "id"), share)
    assert (split.count, split.total) == (count, 170)
    assert_same_rows(
        df.filter(split.condition),
        sorted(rows, key=lambda row: (row["moment"], row["id"]))[:count],
    )


def test_split_predicate_splits_filtered_rows_and_counts_over_all_rows(spark):
    df = spark.range(100)
    split = find_split_predicate(
        df, ("id",), 0.5, among="id >= 60", tallies=("true", "id < 7")
    )
    assert (split.count, split.total, split.tallies) == (20, 40, (100, 7))
    assert [
        row.id for row in df.filter("id >= 60").filter(split.condition).collect()
    ] == list(range(60, 80))
