"""The numeric parts that run inside tasks, against naive versions."""

import numpy as np
import pytest

from hostpulse.errors import NotEnoughDataError
from hostpulse.models.linear import solve_linear_autoencoder, window_moments
from hostpulse.models.lstm import RecurrentAutoencoder
from hostpulse.models.trees import LEAF, Forest, Tree, grow_trees
from tests import naive


@pytest.fixture
def random():
    return np.random.default_rng(11)


def check_subtree(tree, node, rows, depth, limit):
    assert tree.node_sizes[node] == len(rows) > 0
    assert (tree.split_features[node] == LEAF) == (
        depth == limit or (rows == rows[0]).all()
    )
    if tree.split_features[node] == LEAF:
        return 1
    goes_left = rows[:, tree.split_features[node]] <= tree.split_values[node]
    sides = (tree.left_nodes[node], rows[goes_left]), (
        tree.right_nodes[node],
        rows[~goes_left],
    )
    return 1 + sum(
        check_subtree(tree, child, part, depth + 1, limit) for child, part in sides
    )


@pytest.mark.parametrize(("rows", "limit"), [(1, 0), (2, 1), (70, 7), (256, 8)])
def test_trees_split_until_rows_are_equal_or_the_depth_is_reached(random, rows, limit):
    samples = random.normal(size=(12, rows, 5))
    samples[:4] = samples[:4].round() * [0, 0, 1, 0, 1]
    samples[4], samples[5] = 3.0, 1 + (samples[5] > 0) * 2.0**-52
    for tree, sample in zip(grow_trees(samples, random), samples, strict=True):
        assert check_subtree(tree, 0, sample, 0, limit) == len(tree.node_sizes)
        assert tree.depths().max() <= limit


def test_features_and_split_values_are_drawn_uniformly(random):
    trees = grow_trees(
        np.tile([[0.0, 7, 0, 0, 7], [1, 7, 1, 1, 7]], (3000, 1, 1)), random
    )
    assert np.bincount(
        [tree.split_features[0] for tree in trees], minlength=5
    ) == pytest.approx([1000, 0, 1000, 1000, 0], rel=0.1)
    assert np.histogram([tree.split_values[0] for tree in trees], 3, (0, 1))[
        0
    ] == pytest.approx([1000] * 3, rel=0.1)


def test_look_ups_find_the_leaves_that_walking_finds(random):
    trees = grow_trees(random.uniform(-2, 2, (40, 1024, 5)), random) + grow_trees(
        np.ones((1, 9, 5)), random
    )
    # Made up for the test: children in another order, and a leaf that no reading can reach.
    odd = [
        [0, -1, 0, -1, -1],
        [0.0, 0, 1, 0, 0],
        [2, -1, 4, -1, -1],
        [1, -1, 3, -1, -1],
        [9, 3, 6, 2, 4],
    ]
    trees.append(Tree(*map(np.array, odd)))
    readings = np.vstack(
        [
            random.normal(size=(400, 5)),
            np.full((1, 5), trees[0].split_values[0]),
            np.zeros((1, 5)),
        ]
    )
    forest = Forest(trees)
    assert forest.scores(readings) == pytest.approx(
        [naive.isolation_score(trees, reading) for reading in readings], rel=1e-12
    )
    passed = [
        feature
        for reading in readings
        for tree in trees
        for feature in naive.traverse_tree(tree, reading)[0]
    ]
    assert forest.visit_counts(readings).tolist() == np.bincount(passed).tolist()
    assert forest.scores(readings[:0]).shape == (0,)


def test_the_linear_autoencoder_is_the_truncated_svd(random):
    windows = random.normal(size=(300, 10, 5)).cumsum(axis=1) + 3
    fit = solve_linear_autoencoder(
        window_moments(windows[:100]) + window_moments(windows[100:]), 8
    )
    flat = windows.reshape(300, 50)
    singular = np.linalg.svd(flat - flat.mean(axis=0), compute_uv=False)
    assert fit.explained_variances == pytest.approx(singular[:8] ** 2 / 300)
    assert fit.model.basis @ fit.model.basis.T == pytest.approx(np.eye(8))
    assert fit.model.errors(windows).mean() == pytest.approx(fit.train_errors[-1])
    with pytest.raises(NotEnoughDataError):
        solve_linear_autoencoder(window_moments(windows[:0]), 8)


def test_equal_windows_get_the_same_bits_wherever_they_lie(random):
    windows = random.normal(size=(700, 10, 5))
    forest = Forest(grow_trees(random.normal(size=(100, 256, 5)), random))
    linear = solve_linear_autoencoder(window_moments(windows), 8).model
    for score in (
        linear.errors,
        RecurrentAutoencoder.random(5, 64, 2, random).errors,
        lambda batch: forest.scores(batch[:, -1]),
    ):
        assert (
            np.concatenate(
                [score(part) for part in np.split(windows, [0, 1, 4, 71])]
            ).tolist()
            == score(windows).tolist()
        )


@pytest.mark.parametrize("depth", [1, 2, 3])
def test_the_network_follows_the_lstm_equations(random, depth):
    network = RecurrentAutoencoder.random(5, 6, depth, random)
    windows = random.normal(size=(70, 4, 5))
    assert network.errors(windows) == pytest.approx(
        [naive.network_error(network.layers, window) for window in windows], rel=1e-12
    )


@pytest.mark.parametrize("dropout", [0, 0.3])
def test_the_gradient_matches_finite_differences(random, dropout):
    network = RecurrentAutoencoder.random(2, 3, 2, random)
    windows = random.normal(size=(3, 4, 2))

    def evaluate(parameters):
        return network.with_parameters(parameters).loss_and_gradient(
            windows, dropout, np.random.default_rng(0)
        )

    start = network.parameters()
    numeric = [
        (evaluate(start + step)[0] - evaluate(start - step)[0]) / 2e-6
        for step in np.eye(len(start)) * 1e-6
    ]
    assert evaluate(start)[1] == pytest.approx(numeric, abs=1e-8)
