"""The LSTM autoencoder's forward and backward pass over one batch: the part that runs inside tasks.

The encoder reads a window. The decoder starts from the encoder's final state, is fed zeros, and a linear layer
turns its output at step t into the reconstruction of reading t. Series have the shape (steps, batch, units).
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# Windows are scored in chunks whose working arrays stay in the processor's cache.
_CHUNK_WINDOWS = 128
_CACHE_LINE = 64
# BLAS multiplies small matrices without copying them first, so a large product is taken in bands of rows.
_TILE_ROWS = 16
# On some processors BLAS copies them anyway, once per band, so scoring with its wide chunks takes fewer bands.
_SCORING_TILE_ROWS = 32

State = tuple[np.ndarray, np.ndarray]


class Layer(NamedTuple):
    """The rows of a recurrent layer hold its input, forget, candidate and output gates, in that order."""

    input_weights: np.ndarray
    state_weights: np.ndarray
    biases: np.ndarray


def empty_aligned(shape: tuple[int, ...], kind: np.dtype) -> np.ndarray:
    """An empty array that starts on a cache line, where vector instructions run at full speed."""
    memory = np.empty(math.prod(shape) * kind.itemsize + _CACHE_LINE, np.uint8)
    return np.ndarray(shape, kind, memory, -memory.ctypes.data % _CACHE_LINE)


def _tiled_matmul(
    left: np.ndarray, right: np.ndarray, memory: np.ndarray, band: int = _TILE_ROWS
) -> np.ndarray:
    """``left @ right`` for each of the four gates, written over the contiguous array ``memory``."""
    _, rows, inner = left.shape
    band = rows if rows % band else band
    columns = right.shape[-1]
    np.matmul(
        left.reshape(4, -1, band, inner),
        right[..., None, :, :],
        out=memory.reshape(4, -1, band, columns),
    )
    return memory.reshape(4, rows, columns)


def _sum_over_gates(shares: Iterable[np.ndarray], out: np.ndarray) -> None:
    """Sum the four gates' ``shares``, the first of which is overwritten."""
    first, second, third, fourth = shares
    first += second
    first += third
    np.add(first, fourth, out=out)


class _UnrolledLayer:
    """A recurrent layer over all steps of a batch. It keeps what the backward pass needs, in reusable arrays.

    Its ``inputs`` are zeros until they are set. The derivatives by its weights go to ``by_layer``. All layers may
    share one ``scratch`` of five series.
    """

    def __init__(self, layer: Layer, by_layer: Layer, scratch: np.ndarray) -> None:
        self._layer = layer
        self._by_layer = by_layer
        self._scratch = scratch
        (_, steps, batch, units), kind = scratch.shape, scratch.dtype
        width = units + layer.input_weights.shape[1] + 1
        # One matrix per gate, applied to state, input and 1. The three logistic gates come first.
        self._weights = empty_aligned((4, width, units), kind)
        padding = -width % (_CACHE_LINE // kind.itemsize)
        operands = empty_aligned((steps + 1, batch, width + padding), kind)[..., :width]
        operands[..., :-1], operands[..., -1] = 0, 1
        self._operands = operands[:-1]
        self._hidden = operands[..., :units]
        self.inputs = operands[:-1, :, units:-1]
        self._gates = empty_aligned((4, steps, batch, units), kind)
        self._cells = empty_aligned((steps + 1, batch, units), kind)
        self._squashed = empty_aligned((steps, batch, units), kind)
        self._products = empty_aligned((4, batch, units), kind)
        self._by_state = tuple(empty_aligned((2, batch, units), kind))
        # Slicing costs about as much as a step's arithmetic, so the views are made once.
        forward = (
            self._operands,
            *self._gates,
            self._cells[:-1],
            self._cells[1:],
            self._squashed,
            self._hidden[1:],
        )
        backward = range(steps), scratch[:4].swapaxes(0, 1), *scratch, self._gates[1]
        self._forward_steps = list(zip(*forward, strict=True))
        self._backward_steps = list(zip(*backward, strict=True))[::-1]
        self._per_gate = tuple(self._products)

    def _load_weights(self) -> None:
        """The logistic function is (tanh(x / 2) + 1) / 2, so with halved weights tanh serves all four gates."""
        layer, units = self._layer, self._weights.shape[2]
        for weights, gate in zip(self._weights, (0, 1, 3, 2), strict=True):
            rows = slice(gate * units, (gate + 1) * units)
            weights[:units] = layer.state_weights[rows].T
            weights[units:-1] = layer.input_weights[rows].T
            weights[-1] = layer.biases[rows]
        self._weights[:3] *= 0.5

    def forward(self, state: State, outputs: np.ndarray) -> State:
        """Fill in the ``outputs`` for the layer's ``inputs``, and return the final state."""
        self._load_weights()
        self._hidden[0], self._cells[0] = state
        logistic = self._products[:3]
        half = np.array(0.5, outputs.dtype)
        of_write, of_keep, of_show, of_candidate = self._per_gate
        for output, views in zip(outputs, self._forward_steps, strict=True):
            (
                operands,
                write,
                keep,
                show,
                candidate,
                last_cell,
                cell,
                squashed,
                hidden,
            ) = views
            np.matmul(operands, self._weights, out=self._products)
            np.tanh(of_candidate, out=candidate)
            np.tanh(logistic, out=logistic)
            logistic *= half
            np.add(of_write, half, out=write)
            np.add(of_keep, half, out=keep)
            np.add(of_show, half, out=show)
            np.multiply(keep, last_cell, out=cell)
            cell += np.multiply(write, candidate, out=output)
            hidden[:] = np.multiply(show, np.tanh(cell, out=squashed), out=output)
        return self._hidden[-1], self._cells[-1]

    def _load_slopes(self) -> None:
        """The factors of the backward pass that do not depend on later steps, for all steps at once."""
        write, keep, show, candidate = self._gates
        by_write, by_keep, by_candidate, by_show, through_output = self._scratch
        logistic = (
            (by_keep, keep, self._cells[:-1]),
            (by_write, write, candidate),
            (by_show, show, self._squashed),
        )
        for slope, value, factor in logistic:
            np.subtract(1, value, out=slope)
            slope *= value
            slope *= factor
        for slope, value, factor in (through_output, self._squashed, show), (
            by_candidate,
            candidate,
            write,
        ):
            np.subtract(1, np.multiply(value, value, out=slope), out=slope)
            slope *= factor

    def backward(
        self, by_outputs: np.ndarray, by_state: State, by_inputs: np.ndarray | None
    ) -> State:
        """From the loss's derivatives by the outputs and the final state, those by the weights and by the start.

        Those by the outputs of a layer below go to ``by_inputs``, which may be the same array as ``by_outputs``.
        """
        self._load_slopes()
        by_hidden, by_cell = self._by_state
        by_hidden[:], by_cell[:] = by_state
        _, width, units = self._weights.shape
        input_weights, state_weights = (
            weights.reshape(4, units, -1) for weights in self._layer[:2]
        )
        for (
            step,
            by_gates,
            by_write,
            by_keep,
            by_candidate,
            by_show,
            through_output,
            keep,
        ) in self._backward_steps:
            by_hidden += by_outputs[step]
            through_output *= by_hidden
            by_cell += through_output
            by_write *= by_cell
            by_keep *= by_cell
            by_candidate *= by_cell
            by_show *= by_hidden
            by_cell *= keep
            np.matmul(by_gates, state_weights, out=self._products)
            _sum_over_gates(self._per_gate, by_hidden)
        # The forward pass fills in its gates and weights anew, so their arrays are free until then.
        by_gates = self._scratch[:4].reshape(4, -1, units)
        if by_inputs is not None:
            _sum_over_gates(
                _tiled_matmul(by_gates, input_weights, self._gates),
                by_inputs.reshape(-1, units),
            )
        by_weights = _tiled_matmul(
            by_gates.mT, self._operands.reshape(-1, width), self._weights
        ).reshape(-1, width)
        self._by_layer.state_weights[:] = by_weights[:, :units]
        self._by_layer.input_weights[:] = by_weights[:, units:-1]
        self._by_layer.biases[:] = by_weights[:, -1]
        return self._by_state


class _InferenceLayer:
    """A recurrent layer for scoring: the same equations as :class:`_Unrolled`, in fewer passes over less memory.

    Its arrays have the batch as their last axis, so every gate and state is contiguous, and each step overwrites the
    last one's gates and cell. A logistic gate is applied by dividing by 1 + exp(-x), which costs less than a tanh.
    """

    def __init__(self, layer: Layer, steps: int, batch: int, has_inputs: bool) -> None:
        units = layer.state_weights.shape[1]
        kind = layer.biases.dtype
        of_inputs = layer.input_weights if has_inputs else layer.input_weights[:, :0]
        write, keep, candidate, show = np.split(
            np.column_stack([layer.state_weights, of_inputs, layer.biases]), 4
        )
        self._weights = np.stack([-write, -keep, -show, candidate])
        self._gates = empty_aligned((4, units, batch), kind)
        self._cell = empty_aligned((units, batch), kind)
        self._operands = empty_aligned((steps + 1, self._weights.shape[2], batch), kind)
        self._operands[:, -1] = 1

    def forward(
        self, inputs: np.ndarray | float, state: State | None
    ) -> tuple[np.ndarray, State]:
        """The layer's outputs and its final state. Without a ``state``, it starts from zeros."""
        gates = self._gates
        cell = self._cell
        units = len(self._cell)
        write, keep, show, candidate = gates
        logistic = gates[:3]
        hidden = self._operands[:, :units]
        self._operands[:-1, units:-1] = inputs
        hidden[0], cell[:] = state or (0, 0)
        # On an extreme reading exp overflows, and dividing by infinity shuts the gate as it should.
        with np.errstate(over="ignore"):
            for step, operands in enumerate(self._operands[:-1]):
                first = 0 if step or state else units
                _tiled_matmul(
                    self._weights[..., first:],
                    operands[first:],
                    gates,
                    _SCORING_TILE_ROWS,
                )
                np.exp(logistic, out=logistic)
                logistic += 1
                np.tanh(candidate, out=candidate)
                candidate /= write
                cell /= keep
                cell += candidate
                np.divide(np.tanh(cell, out=candidate), show, out=hidden[step + 1])
        return hidden[1:], (hidden[-1], cell)


@dataclass(frozen=True, eq=False)
class RecurrentAutoencoder:
    """The encoder's layers, as many decoder layers, and the output layer, whose ``state_weights`` are empty."""

    layers: tuple[Layer, ...]

    @classmethod
    def random(
        cls, features: int, units: int, depth: int, random: np.random.Generator
    ) -> RecurrentAutoencoder:
        """An untrained network, with weights uniform within ``1 / sqrt(units)``."""

        def layer(rows: int, inputs: int, states: int) -> Layer:
            shapes = (rows, inputs), (rows, states), rows
            return Layer(
                *(random.uniform(-1, 1, shape) / np.sqrt(units) for shape in shapes)
            )

        inputs = [features] + [units] * (depth - 1)
        return cls(
            (
                *(layer(4 * units, size, units) for size in inputs * 2),
                layer(features, units, 0),
            )
        )

    def parameters(self) -> np.ndarray:
        """All weights as one vector."""
        return np.concatenate([part.ravel() for layer in self.layers for part in layer])

    def with_parameters(self, vector: np.ndarray) -> RecurrentAutoencoder:
        """A network of the same shape whose weights are views of ``vector``."""
        pieces = iter(
            np.split(
                vector,
                np.cumsum([part.size for layer in self.layers for part in layer]),
            )
        )
        return RecurrentAutoencoder(
            tuple(
                Layer(*(next(pieces).reshape(part.shape) for part in layer))
                for layer in self.layers
            )
        )

    def errors(self, windows: np.ndarray) -> np.ndarray:
        """The mean squared reconstruction error of each scaled window."""
        # Padding to whole chunks gives every window the same arithmetic, wherever it lies in a batch.
        padded = np.concatenate(
            [windows, np.zeros((-len(windows) % _CHUNK_WINDOWS, *windows.shape[1:]))]
        )
        chunks = padded.reshape(-1, _CHUNK_WINDOWS, *windows.shape[1:]).swapaxes(1, 2)
        depth = len(self.layers) // 2
        output = self.layers[-1]
        # The encoder is fed readings, the decoder zeros, and each higher layer the outputs of the one below.
        layers = [
            _InferenceLayer(
                layer, windows.shape[1], _CHUNK_WINDOWS, has_inputs=number != depth
            )
            for number, layer in enumerate(self.layers[:-1])
        ]
        errors = []
        for series in chunks:
            states, flow = [None] * depth, series.mT
            for number, layer in enumerate(layers):
                flow, states[number % depth] = layer.forward(
                    0 if number == depth else flow, states[number % depth]
                )
            rebuilt = flow.mT @ output.input_weights.T + output.biases
            errors.append(np.square(rebuilt - series).mean(axis=(0, 2)))
        return np.ravel(errors)[: len(windows)]

    def loss_and_gradient(
        self, windows: np.ndarray, dropout: float, random: np.random.Generator
    ) -> tuple[float, np.ndarray]:
        """The batch's mean squared error under dropout, and its derivative by :meth:`parameters`."""
        return TrainingPass(self, *windows.shape[:2]).loss_and_gradient(
            windows, dropout, random
        )


class TrainingPass:
    """The working arrays for batches of one shape, made once. Each call reads the network's current weights."""

    def __init__(self, network: RecurrentAutoencoder, batch: int, steps: int) -> None:
        *layers, self._output = network.layers
        parameters = network.parameters()
        self._gradient = empty_aligned(parameters.shape, parameters.dtype)
        *by_layers, self._by_output = network.with_parameters(self._gradient).layers
        shape = (steps, batch, self._output.input_weights.shape[1])
        kind = self._gradient.dtype
        scratch = empty_aligned((5, *shape), kind)
        self._layers = [
            _UnrolledLayer(*pair, scratch)
            for pair in zip(layers, by_layers, strict=True)
        ]
        self._depth = len(layers) // 2
        self._kept = np.empty((len(layers), *shape), bool)
        self._flow = empty_aligned(shape, kind)
        self._mask = scratch[0]

    def _draw_kept(self, dropout: float, random: np.random.Generator) -> None:
        """Decide which outputs dropout keeps. The top 24 bits of each half of a random word are one lot."""
        lowest = math.ceil(np.float32(dropout) * 2**24) << 8
        for kept in self._kept.reshape(self._depth, -1):
            np.greater_equal(
                random.integers(2**64, size=len(kept) // 2, dtype="u8").view("u4"),
                lowest,
                out=kept,
            )

    def _drop(self, number: int, dropout: float) -> None:
        """Apply a layer's dropout to its outputs, or to the derivatives by them."""
        self._mask[:] = self._kept[number].view(np.uint8)
        self._mask *= 1 / (1 - dropout)
        self._flow *= self._mask

    def _rebuild(
        self, series: np.ndarray, dropout: float, random: np.random.Generator
    ) -> np.ndarray:
        """The reconstruction. What went into the output layer stays in ``_flow``."""
        depth = self._depth
        states = [(0, 0)] * self._depth
        self._draw_kept(dropout, random)
        self._layers[0].inputs[:] = series
        for number, layer in enumerate(self._layers):
            if number % depth:
                layer.inputs[:] = self._flow
            states[number % depth] = layer.forward(states[number % depth], self._flow)
            if number != depth - 1:
                self._drop(number, dropout)
        return self._flow @ self._output.input_weights.T + self._output.biases

    def loss_and_gradient(
        self, windows: np.ndarray, dropout: float, random: np.random.Generator
    ) -> tuple[float, np.ndarray]:
        """The batch's mean squared error under dropout, and its gradient, which the next call overwrites."""
        series = windows.swapaxes(0, 1)
        depth = self._depth
        misses = self._rebuild(series, dropout, random) - series
        by_rebuilt = misses * (2 / series.size)
        self._by_output.input_weights[:] = np.tensordot(
            by_rebuilt, self._flow, axes=([0, 1], [0, 1])
        )
        self._by_output.biases[:] = by_rebuilt.sum(axis=(0, 1))
        by_flow = np.matmul(by_rebuilt, self._output.input_weights, out=self._flow)
        by_states = [(0, 0)] * depth
        for number in reversed(range(len(self._layers))):
            # Of the encoder's top layer, only the final state is used.
            if number == depth - 1:
                by_flow[:] = 0
            else:
                self._drop(number, dropout)
            place = number % depth
            by_states[place] = self._layers[number].backward(
                by_flow, by_states[place], by_flow if place else None
            )
        return float(np.square(misses).mean()), self._gradient
