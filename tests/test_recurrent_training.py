"""Test that reusing preallocated buffers does not change LSTM training results."""

import tracemalloc

import numpy as np
import pytest

from hostpulse.models.lstm import RecurrentAutoencoder, TrainingPass


@pytest.fixture
def network():
    return RecurrentAutoencoder.random(5, 64, 2, np.random.default_rng(0))


def batches(*sizes):
    rng = np.random.default_rng(1)
    return [rng.normal(size=(size, 10, 5)).astype(np.float32) for size in sizes]


def track_peak_memory(items, peaks):
    """Yield each item and append the peak bytes allocated while processing it to ``peaks``."""
    for item in items:
        tracemalloc.start()
        try:
            yield item
            peaks.append(tracemalloc.get_traced_memory()[1])
        finally:
            tracemalloc.stop()


@pytest.mark.parametrize("dropout", [0, 0.2, 0.9])
@pytest.mark.parametrize("shape", [(10, 32, 64), (3, 1, 5)])
def test_dropout_mask_matches_thresholded_uniform_samples(shape, dropout):
    num_steps, batch_size, num_units = shape
    training_pass = TrainingPass(
        RecurrentAutoencoder.random(5, num_units, 2, np.random.default_rng(0)),
        batch_size,
        num_steps,
    )
    rng = np.random.default_rng(4)
    for uniform_samples in np.random.default_rng(4).random((3, 4, *shape), np.float32):
        training_pass._draw_kept(dropout, rng)
        assert np.array_equal(training_pass._kept, uniform_samples >= dropout)


@pytest.mark.parametrize("depth", [1, 2, 3])
def test_full_size_network_gradient_matches_finite_differences(depth):
    rng = np.random.default_rng(depth)
    network = RecurrentAutoencoder.random(5, 64, depth, rng)
    windows = rng.normal(size=(32, 10, 5))

    def evaluate(params):
        return network.with_parameters(params).loss_and_gradient(
            windows, 0.2, np.random.default_rng(0)
        )

    initial_params = network.parameters()
    directions = rng.normal(size=(5, len(initial_params)))
    finite_diffs = [
        (evaluate(initial_params + step)[0] - evaluate(initial_params - step)[0]) / 2e-6
        for step in directions * 1e-6
    ]
    assert directions @ evaluate(initial_params)[1] == pytest.approx(
        finite_diffs, abs=1e-8
    )
