"""The optimal linear autoencoder for sequence windows, built from their mean and top principal components (PCA)."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from hostpulse.errors import NotEnoughDataError
from hostpulse.models.scaler import Scaler
from hostpulse.operators.sequences import SequenceWindows
from hostpulse.operators.vectors import VECTOR_SCHEMA, collect_sum, to_vector_batch


def _flatten(windows: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(windows).reshape(
        len(windows), math.prod(windows.shape[1:])
    )


@dataclass(frozen=True, eq=False)
class LinearAutoencoder:
    """Reconstructs a scaled window from ``mean`` and its projection onto the orthonormal rows of ``basis``."""

    mean: np.ndarray
    basis: np.ndarray

    def squared_errors(self, windows: np.ndarray) -> np.ndarray:
        """Return the element-wise squared reconstruction errors of each window."""
        centred = _flatten(windows) - self.mean
        # Unlike a BLAS product, einsum gives bit-identical results for equal windows at any position in a batch.
        reconstructed = np.einsum(
            "nk,kd->nd", np.einsum("nd,kd->nk", centred, self.basis), self.basis
        )
        return np.square(centred - reconstructed).reshape(windows.shape)

    def errors(self, windows: np.ndarray) -> np.ndarray:
        """Return the mean squared reconstruction error of each window."""
        return _flatten(self.squared_errors(windows)).mean(axis=1)


@dataclass(frozen=True, eq=False)
class LinearFit:
    """A fitted model, each component's explained variance, and the training error after adding each component."""

    model: LinearAutoencoder
    explained_variances: np.ndarray
    train_errors: np.ndarray


def window_moments(windows: np.ndarray) -> np.ndarray:
    """Return the Gram matrix of the flattened windows, augmented with a leading column of ones.

    It holds the count, sums and cross-products, and can be summed across batches.
    """
    augmented = np.column_stack([np.ones(len(windows)), _flatten(windows)])
    return augmented.T @ augmented


def solve_linear_autoencoder(moments: np.ndarray, num_components: int) -> LinearFit:
    """Fit from :func:`window_moments` summed over all training windows, given as a matrix or a flat vector."""
    if moments.size == 0 or moments.flat[0] == 0:
        raise NotEnoughDataError("no source has enough training rows for one window")
    mean_moments = moments.reshape(math.isqrt(moments.size), -1) / moments.flat[0]
    mean = mean_moments[0, 1:]
    variances, eigenvectors = np.linalg.eigh(
        mean_moments[1:, 1:] - np.outer(mean, mean)
    )
    variances = np.maximum(variances[::-1], 0)
    basis = np.ascontiguousarray(eigenvectors.T[::-1][:num_components])
    basis *= np.sign(basis[np.arange(len(basis)), np.abs(basis).argmax(axis=1)])[
        :, None
    ]
    residual_variances = np.maximum(variances.sum() - np.cumsum(variances), 0)
    return LinearFit(
        LinearAutoencoder(mean, basis),
        variances[:num_components],
        residual_variances[:num_components] / len(mean),
    )


def fit_linear_autoencoder(
    windows: SequenceWindows, scaler: Scaler, num_components: int
) -> LinearFit:
    """Fit in a single pass: each task reduces its windows to a small moment matrix, and Spark sums the matrices."""

    def sum_moments(batches: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        moments = sum(window_moments(scaler.apply(batch)) for batch in batches)
        if np.ndim(moments):
            yield to_vector_batch(moments)

    partial_moments = windows.summarize(scaler.features, sum_moments, VECTOR_SCHEMA)
    return solve_linear_autoencoder(collect_sum(partial_moments), num_components)
