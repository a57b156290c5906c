"""Test training on synthetic logs with edge cases: against NumPy where deterministic, otherwise by held-out accuracy."""

from dataclasses import replace

import numpy as np
import pytest
from hostpulse.config import Config, ModelConfig
from hostpulse.models.forest import sample_candidate_rows, grow_forest
from hostpulse.models.per_source import score_with_own_detectors
from hostpulse.models.scaler import Scaler, fit_scaler
from hostpulse.plans import features
from tests import naive
from tests.support import (
    assert_same_rows,
    generate_fleet_logs,
    make_df,
    group_rows,
    to_metric_matrix,
    metrics,
    records,
    runs,
    settings,
    write_tables,
    split_train_test,
    get_valid_logs,
)

LOGS = generate_fleet_logs({"hot": 900, None: 400, "": 300, "short": 60, "tiny": 8})
TRAIN, TEST = split_train_test(LOGS)


def make_scaled_windows(rows, train_rows=TRAIN):
    return (
        np.array([to_metric_matrix(window) for window in runs(rows)])
        - to_metric_matrix(train_rows).mean(axis=0)
    ) / to_metric_matrix(train_rows).std(axis=0)


def make_window_records(rows, **values):
    return [
        {
            "row_id": window[-1]["row_id"],
            **{name: float(series[index]) for name, series in values.items()},
        }
        for index, window in enumerate(runs(rows))
    ]


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("fleet"), metric_logs=LOGS)


def test_constant_metric_is_centred_but_not_scaled(spark):
    scaler = fit_scaler(
        make_df(spark, "metric_logs", [metrics(1.0, 0.1), metrics(5.0, 0.1)])
    )
    assert scaler.apply(np.array([5, 0.1, 3, 1, 1])).tolist() == [1, 0, 2, 0, 0]


def test_trees_sample_full_table_regardless_of_partitioning(spark):
    df = spark.range(60_000).selectExpr(
        "id AS row_id", *(f"id / 60000 AS {name}" for name in metrics())
    )
    identity_scaler = Scaler(np.zeros(5), np.ones(5))
    trees = records(grow_forest(df, 60_000, identity_scaler, ModelConfig()))
    assert_same_rows(
        grow_forest(df.repartition(3), 60_000, identity_scaler, ModelConfig()), trees
    )
    left_fractions = [tree["node_sizes"][tree["left_nodes"][0]] / 256 for tree in trees]
    assert left_fractions == pytest.approx(
        [tree["split_values"][0] for tree in trees], abs=0.13
    )


def test_trees_sample_independently_from_all_rows(spark):
    row_count = 140_000
    model_config = ModelConfig(features=("cpu_usage",))
    candidates_df = sample_candidate_rows(
        spark.range(row_count).selectExpr("id AS row_id", "0D AS cpu_usage"),
        row_count,
        model_config,
    )
    rank_expr = "row_number() OVER (PARTITION BY tree_id ORDER BY lot) AS rank"
    sampled_ids = (
        candidates_df.selectExpr("row_id", rank_expr)
        .filter("rank <= 256")
        .toArrow()["row_id"]
        .to_numpy()
    )
    assert len(sampled_ids) == 25_600 and sampled_ids.mean() == pytest.approx(
        row_count / 2, rel=0.02
    )
    assert len(set(sampled_ids)) == pytest.approx(
        row_count * (1 - (1 - 256 / row_count) ** 100), rel=0.01
    )


def test_per_source_scores_are_independent_of_block_size(spark):
    readings_df = make_df(spark, "metric_logs", get_valid_logs(LOGS))
    baseline_scores = records(score_with_own_detectors(readings_df))
    assert_same_rows(
        score_with_own_detectors(readings_df, block_rows=120), baseline_scores
    )
    for source, scores in group_rows(baseline_scores).items():
        train, test = split_train_test(group_rows(LOGS)[source])
        expected = make_window_records(
            test,
            sequence_raw=naive.compute_pca_reconstruction_errors(
                make_scaled_windows(train, train), make_scaled_windows(test, train)
            ),
        )
        assert_same_rows(
            [{name: row[name] for name in expected[0]} for row in scores], expected
        )


def test_per_source_detectors_reject_oversized_window_length(spark):
    with pytest.raises(ValueError, match="window"):
        score_with_own_detectors(
            make_df(spark, "metric_logs", []),
            replace(Config(), model=ModelConfig(window_length=31)),
        )


@pytest.mark.parametrize(
    "job", [features.scaled_feature_vectors, features.fit_feature_scaler]
)
def test_empty_training_set_returns_empty_result_with_same_schema(
    spark, data, folder, job
):
    result = job(spark, write_tables(folder, metric_logs=TRAIN[:1]))
    assert result.isEmpty() and result.dtypes == job(spark, data).dtypes
