"""Test task sizing and per-window compute cost for LSTM scoring."""

import numpy as np
import pytest

from hostpulse.config import Config, ModelConfig
from hostpulse.models.detector import Detector, held_out_windows
from hostpulse.models.lstm import RecurrentAutoencoder
from hostpulse.operators.slicing import SLICE
from hostpulse.schemas import METRICS
from tests import naive


@pytest.fixture
def network():
    return RecurrentAutoencoder.random(5, 6, 2, np.random.default_rng(0))


def test_rows_per_scoring_task_are_bounded_at_low_parallelism(
    spark, network, monkeypatch
):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 1)
    metric_exprs = (f"double(id) AS {name}" for name in METRICS)
    logs_df = spark.range(250_000).selectExpr(
        "id AS row_id",
        "'a' AS source",
        "timestamp_seconds(id) AS log_timestamp",
        *metric_exprs,
    )
    config = Config(ModelConfig(autoencoder="recurrent"))
    for windows in (
        Detector(autoencoder=network).windows(logs_df),
        held_out_windows(logs_df, 250_000, config),
    ):
        assert (
            max(size for _, size in windows.laid_out.groupBy(SLICE).count().collect())
            <= 100_000
        )
        assert windows.last_rows().count() == 250_000 - 9
    assert Detector().windows(logs_df).slicing.count == 1


def test_scoring_skips_matmul_for_zero_initial_state_and_zero_inputs(
    network, monkeypatch
):
    original_matmul, nonzero_flags = np.matmul, []

    def matmul_spy(weights, operands, out):
        nonzero_flags.append(weights.all() and operands.all())
        return original_matmul(weights, operands, out=out)

    monkeypatch.setattr(np, "matmul", matmul_spy)
    network.errors(np.random.default_rng(1).normal(size=(256, 10, 5)))
    assert nonzero_flags and all(nonzero_flags)


def test_mean_score_matches_training_loss_without_dropout(network):
    rng = np.random.default_rng(1)
    windows = rng.normal(size=(150, 10, 5))
    assert network.errors(windows).mean() == pytest.approx(
        network.loss_and_gradient(windows, 0, rng)[0], rel=1e-12
    )


def test_scoring_applies_tanh_only_to_candidate_and_cell_states(network, monkeypatch):
    original_tanh, input_sizes = np.tanh, []

    def tanh_spy(values, out):
        input_sizes.append(values.size)
        return original_tanh(values, out=out)

    monkeypatch.setattr(np, "tanh", tanh_spy)
    num_windows = 256
    num_steps = 10
    num_layers = 4
    num_units = 6
    network.errors(np.random.default_rng(1).normal(size=(num_windows, num_steps, 5)))
    assert sum(input_sizes) == 2 * num_windows * num_steps * num_layers * num_units


@pytest.mark.filterwarnings("error")
@pytest.mark.parametrize("units", [6, 40, 64])
@pytest.mark.parametrize("scale", [0, 1, 1e4, 1e150])
def test_scores_match_reference_without_warnings_across_hidden_sizes_and_scales(
    units, scale
):
    rng = np.random.default_rng(2)
    network = RecurrentAutoencoder.random(5, units, 2, rng)
    windows = scale * rng.normal(size=(20, 10, 5))
    with np.errstate(over="ignore"):
        expected = [naive.network_error(network.layers, window) for window in windows]
    assert network.errors(windows) == pytest.approx(expected, rel=1e-14, abs=0)
    assert network.errors(windows[:0]).shape == (0,)
