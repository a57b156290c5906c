"""Isolation trees (Liu, Ting and Zhou, 2008) as arrays: the part of the forest that runs inside tasks."""

from __future__ import annotations

import operator
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import batched, pairwise
from typing import NamedTuple

import numpy as np

LEAF = -1
EULER_GAMMA = 0.5772156649

_WORD_BITS = 64
# Both keep the working arrays of a look-up in the processor's cache.
_TREES_PER_INDEX = 34
_CHUNK_READINGS = 320


class Tree(NamedTuple):
    """One entry per node, the root first. A reading goes left if its feature is at most the split value."""

    split_features: np.ndarray
    split_values: np.ndarray
    left_nodes: np.ndarray
    right_nodes: np.ndarray
    node_sizes: np.ndarray

    def depths(self) -> np.ndarray:
        """The number of splits above each node."""
        depths = np.zeros(len(self.node_sizes), dtype=int)
        parents = np.array([0])
        while len(parents := parents[self.split_features[parents] != LEAF]):
            children = np.concatenate(
                [self.left_nodes[parents], self.right_nodes[parents]]
            )
            depths[children] = depths[parents[0]] + 1
            parents = children
        return depths


def expected_depth(sizes: np.ndarray) -> np.ndarray:
    """How many more splits it would take, on average, to isolate one of ``sizes`` rows."""
    many = np.maximum(sizes, 3)
    return np.where(
        sizes > 2,
        2 * (np.log(many - 1) + EULER_GAMMA) - 2 * (many - 1) / many,
        sizes == 2,
    )


def _choose_features(
    cells: np.ndarray, starts: np.ndarray, node: np.ndarray, preferences: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per node, the first of its preferred features that varies among its rows, and that feature's range there."""
    node_count = len(preferences)
    chosen = np.zeros(node_count, dtype=int)
    low = np.zeros(node_count)
    high = np.zeros(node_count)
    for candidates in preferences.T:
        undecided = low == high
        if not undecided.all():
            starts = starts[undecided[node]]
            node = node[undecided[node]]
        if not len(node):
            break
        chosen[undecided], low[undecided], high[undecided] = (
            candidates[undecided],
            np.inf,
            -np.inf,
        )
        values = cells.take(starts + chosen.take(node))
        np.minimum.at(low, node, values)
        np.maximum.at(high, node, values)
    return chosen, low, high


def grow_trees(samples: np.ndarray, random: np.random.Generator) -> list[Tree]:
    """Grow one tree per sample of ``samples`` (trees, rows, features), all of them a level at a time."""
    tree_count, rows, feature_count = samples.shape
    cells = samples.ravel()
    starts = np.arange(tree_count * rows) * feature_count
    # Nodes are numbered within their level, across trees; the k-th node that splits has the children 2k and 2k + 1.
    tree_of = np.arange(tree_count)
    node = np.repeat(np.arange(tree_count), rows)
    levels = []
    for splits_left in reversed(range((rows - 1).bit_length() + 1)):
        sizes = np.bincount(node, minlength=len(tree_of))
        busy = np.flatnonzero(((sizes > 1) & (splits_left > 0)).take(node))
        starts, node = starts.take(busy), node.take(busy)
        feature, low, high = _choose_features(
            cells, starts, node, random.random((len(sizes), feature_count)).argsort()
        )
        divides, cut = high > low, np.zeros(len(sizes))
        low, high = low[divides], high[divides]
        cut[divides] = np.minimum(
            low + (high - low) * random.random(len(low)), np.nextafter(high, -np.inf)
        )
        levels.append((tree_of, np.where(divides, feature, LEAF), cut, sizes))
        if not (moving := divides.take(node)).all():
            starts, node = starts[moving], node[moving]
        node = (2 * np.cumsum(divides) - 2).take(node) + (
            cells.take(starts + feature.take(node)) > cut.take(node)
        )
        tree_of = np.repeat(tree_of[divides], 2)
    return _group_nodes_by_tree(*map(np.concatenate, zip(*levels, strict=True)))


def _group_nodes_by_tree(
    tree_of: np.ndarray, features: np.ndarray, splits: np.ndarray, sizes: np.ndarray
) -> list[Tree]:
    """From all trees' nodes level by level to each tree's own nodes, which keep that order."""
    order = np.argsort(tree_of, kind="stable")
    tree_of = tree_of[order]
    features = features[order]
    splits = splits[order]
    sizes = sizes[order]
    bounds = np.searchsorted(tree_of, np.arange(tree_of[-1] + 2))
    is_leaf = features == LEAF
    earlier_splits = np.cumsum(~is_leaf) - ~is_leaf
    left = 2 * (earlier_splits - earlier_splits[bounds[tree_of]]) + 1
    columns = (
        features,
        splits,
        np.where(is_leaf, LEAF, left),
        np.where(is_leaf, LEAF, left + 1),
        sizes,
    )
    return [
        Tree(*(column[start:stop] for column in columns))
        for start, stop in pairwise(bounds.tolist())
    ]


class _Leaves(NamedTuple):
    """Per leaf: its tree and size, and per feature the intervals [first, stop) it covers and the splits above it."""

    tree: np.ndarray
    sizes: np.ndarray
    first: np.ndarray
    stop: np.ndarray
    splits_passed: np.ndarray


def _leaf_boxes(
    trees: Sequence[Tree], feature_count: int
) -> tuple[list[np.ndarray], _Leaves]:
    """Each feature's sorted split values, and the reachable leaves in terms of the intervals between them."""
    features, splits, left, right, sizes = map(np.concatenate, zip(*trees, strict=True))
    tree_of = np.repeat(np.arange(len(trees)), [len(tree.node_sizes) for tree in trees])
    roots = np.searchsorted(tree_of, np.arange(len(trees)))
    edges = []
    edge_no = np.zeros(len(sizes), dtype=int)
    for feature in range(feature_count):
        values, edge_no[features == feature] = np.unique(
            splits[features == feature], return_inverse=True
        )
        edges.append(values)

    paths = np.zeros((len(sizes), 3, feature_count), dtype=np.int32)
    first, stop, passed = paths.swapaxes(0, 1)
    stop[roots] = [len(values) + 1 for values in edges]
    parents = roots
    while len(parents := parents[features[parents] != LEAF]):
        feature = features[parents]
        boundary = edge_no[parents] + 1
        root = roots[tree_of[parents]]
        lower = left[parents] + root
        upper = right[parents] + root
        passed[parents, feature] += 1
        paths[lower] = paths[upper] = paths[parents]
        stop[lower, feature] = np.minimum(stop[lower, feature], boundary)
        first[upper, feature] = np.maximum(first[upper, feature], boundary)
        parents = np.concatenate([lower, upper])
    is_leaf = (features == LEAF) & (first < stop).all(axis=1)
    return edges, _Leaves(
        tree_of[is_leaf], sizes[is_leaf], *paths[is_leaf].swapaxes(0, 1)
    )


class _LeafIndex:
    """Finds the leaves of many readings in several trees by table look-ups (after Lucchese et al., 2015).

    A leaf is a box, and has one bit in its tree's 64-bit words. For each feature and each interval between that
    feature's split values, a table row marks the leaves whose box includes the interval. Intersecting a reading's
    rows leaves exactly one bit per tree, which is an order of magnitude faster than walking down the trees.
    """

    def __init__(self, trees: Sequence[Tree], feature_count: int) -> None:
        self._edges, leaves = _leaf_boxes(trees, feature_count)
        place_in_tree = np.arange(len(leaves.tree)) - np.searchsorted(
            leaves.tree, leaves.tree
        )
        bits = place_in_tree % _WORD_BITS
        words = np.cumsum(bits == 0) - 1
        word_count = words[-1] + 1
        masks = np.uint64(1) << bits.astype(np.uint64)

        self._tables = []
        for feature, edges in enumerate(self._edges):
            toggles = np.zeros((len(edges) + 2, word_count), dtype=np.uint64)
            np.bitwise_xor.at(toggles, (leaves.first[:, feature], words), masks)
            np.bitwise_xor.at(toggles, (leaves.stop[:, feature], words), masks)
            self._tables.append(np.bitwise_xor.accumulate(toggles))

        # A word has a slot per bit and a last one, worth nothing, for when none of its bits is set.
        self._first_slots = np.arange(word_count) * (_WORD_BITS + 1)
        slots = self._first_slots[words] + bits
        self._path_lengths = np.zeros(word_count * (_WORD_BITS + 1))
        self._path_lengths[slots] = leaves.splits_passed.sum(axis=1) + expected_depth(
            leaves.sizes
        )
        self._leaf_slots = slots
        self._splits_passed = leaves.splits_passed

    def total_path_lengths(self, readings: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [
                self._path_lengths.take(slots).sum(axis=1)
                for slots in self._slots(readings)
            ]
        )

    def visit_counts(self, readings: np.ndarray) -> np.ndarray:
        arrivals = sum(
            np.bincount(slots.ravel(), minlength=len(self._path_lengths))
            for slots in self._slots(readings)
        )
        return arrivals[self._leaf_slots] @ self._splits_passed

    def _slots(self, readings: np.ndarray) -> Iterator[np.ndarray]:
        """For successive chunks of the readings, each reading's slot in every word."""
        intervals = [
            np.searchsorted(edges, values)
            for edges, values in zip(self._edges, readings.T, strict=True)
        ]
        for start in range(0, max(len(readings), 1), _CHUNK_READINGS):
            chunk = slice(start, start + _CHUNK_READINGS)
            marks = (
                table.take(rows[chunk], axis=0)
                for table, rows in zip(self._tables, intervals, strict=True)
            )
            yield self._first_slots + np.bitwise_count(
                reduce(operator.iand, marks) - np.uint64(1)
            )


class Forest:
    """Isolation trees that score together. Only the trees travel to a task; it builds its own look-up tables."""

    def __init__(self, trees: Sequence[Tree]) -> None:
        self.trees = list(trees)
        self.usual_path_length = max(
            float(expected_depth(self.trees[0].node_sizes[0])), 1.0
        )
        self._built_indexes: list[_LeafIndex] = []

    def _indexes(self, readings: np.ndarray) -> list[_LeafIndex]:
        if not self._built_indexes:
            groves = batched(self.trees, _TREES_PER_INDEX)
            self._built_indexes = [
                _LeafIndex(trees, readings.shape[1]) for trees in groves
            ]
        return self._built_indexes

    def mean_path_lengths(self, readings: np.ndarray) -> np.ndarray:
        """Per scaled reading, the splits passed plus the leaf's expected depth, averaged over the trees."""
        return sum(
            index.total_path_lengths(readings) for index in self._indexes(readings)
        ) / len(self.trees)

    def scores(self, readings: np.ndarray) -> np.ndarray:
        """Isolation scores in (0, 1]; the sooner a reading is isolated, the larger."""
        return np.exp2(-self.mean_path_lengths(readings) / self.usual_path_length)

    def split_counts(self, feature_count: int) -> np.ndarray:
        """Per feature, the nodes that split on it."""
        features = np.concatenate([tree.split_features for tree in self.trees])
        return np.bincount(features[features != LEAF], minlength=feature_count)

    def visit_counts(self, readings: np.ndarray) -> np.ndarray:
        """Per feature, how often the scaled ``readings`` pass a split on it."""
        return sum(index.visit_counts(readings) for index in self._indexes(readings))
