"""Naive reference implementations of the models, evaluated one reading or window at a time."""

import math

import numpy as np


def expected_depth(size):
    return (
        size - 1
        if size <= 2
        else 2 * (math.log(size - 1) + 0.5772156649) - 2 * (size - 1) / size
    )


def traverse_tree(tree, reading):
    """Return the split features along the reading's decision path and the size of its leaf."""
    node, path = 0, []
    while (feature := tree.split_features[node]) >= 0:
        path.append(feature)
        node = (
            tree.left_nodes
            if reading[feature] <= tree.split_values[node]
            else tree.right_nodes
        )[node]
    return path, tree.node_sizes[node]


def isolation_score(trees, reading):
    path_lengths = [
        len(path) + expected_depth(size)
        for path, size in (traverse_tree(tree, reading) for tree in trees)
    ]
    return 2 ** (-np.mean(path_lengths) / expected_depth(trees[0].node_sizes[0]))


def _logistic(x):
    return 1 / (1 + np.exp(-x))


def _step(layers, states, x):
    for layer_index, (input_weights, recurrent_weights, biases) in enumerate(layers):
        h, c = states[layer_index]
        i, f, g, o = np.split(input_weights @ x + recurrent_weights @ h + biases, 4)
        c = _logistic(f) * c + _logistic(i) * np.tanh(g)
        x = _logistic(o) * np.tanh(c)
        states[layer_index] = x, c
    return x


def network_error(layers, window):
    depth, (output_weights, _, output_biases) = len(layers) // 2, layers[-1]
    states = [np.zeros((2, output_weights.shape[1]))] * depth
    for reading in window:
        _step(layers[:depth], states, reading)
    reconstructed = [
        output_weights @ _step(layers[depth:-1], states, 0 * reading) + output_biases
        for reading in window
    ]
    return float(np.mean((window - reconstructed) ** 2))


def min_max(values):
    values = np.array(values)
    return (
        (values - values.min()) / np.ptp(values)
        if np.ptp(values) >= 1e-9
        else 0 * values
    )


def compute_pca_reconstruction_errors(training_windows, windows, n_components=8):
    """Return each window's mean squared error after projection onto the top principal components of the training set."""
    training, flattened = (
        np.reshape(batch, (len(batch), -1)) for batch in (training_windows, windows)
    )
    basis = np.linalg.svd(training - training.mean(axis=0), full_matrices=False)[2][
        :n_components
    ]
    centred = flattened - training.mean(axis=0)
    return ((centred - centred @ basis.T @ basis) ** 2).mean(axis=1)
