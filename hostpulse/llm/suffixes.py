"""Suffix sorting by bucket-pointer refinement (Schürmann and Stoye, 2007) for the text within a single task."""

from __future__ import annotations

import numpy as np

from hostpulse.llm.arrays import ranges, runs, slice_by_size

# Buckets are refined in batches of about this many suffixes; each batch sees the pointer updates of earlier ones.
_SUFFIXES_PER_BATCH = 1 << 14


class _Buckets:
    """A partially sorted suffix array. A bucket is a contiguous range of suffixes that compare equal so far."""

    def __init__(self, size: int, depth: int) -> None:
        self.depth = depth
        self.order = np.arange(size)
        # Each suffix's pointer is its bucket's first slot plus 1; 0 is the end-of-text sentinel.
        self.pointers = np.zeros(size + 1, np.int64)
        # Known common prefix length of each bucket's suffixes, indexed by bucket pointer.
        self.shared = np.full(size + 1, depth)

    def split(
        self, slots: np.ndarray, keys: np.ndarray, prefix_lens: np.ndarray
    ) -> np.ndarray:
        """Sort ``slots`` into one bucket per key. Return the start slots and sizes of buckets still to be refined."""
        index_bits = len(keys).bit_length()
        packed = np.sort(keys << index_bits | np.arange(len(keys)))
        sort_idx = packed & ((1 << index_bits) - 1)
        starts, sizes = runs(packed >> index_bits)
        suffixes = self.order[slots[sort_idx]]
        bucket_starts = slots[starts]
        prefix_lens = prefix_lens[sort_idx[starts]]
        self.order[slots] = suffixes
        self.pointers[suffixes] = np.repeat(bucket_starts + 1, sizes)
        self.shared[bucket_starts + 1] = np.minimum(prefix_lens, self.depth)
        unresolved = np.flatnonzero((sizes > 1) & (prefix_lens < self.depth))
        return np.stack([bucket_starts[unresolved], sizes[unresolved]])

    def refine(self, bucket_starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Split buckets by the bucket pointers of the suffixes that follow their common prefix."""
        slots = ranges(bucket_starts, sizes)
        bucket_idx = np.repeat(np.arange(len(bucket_starts)), sizes)
        offsets = self.shared[bucket_starts + 1][bucket_idx]
        next_pointers = self.pointers.take(self.order[slots] + offsets, mode="clip")
        return self.split(
            slots,
            bucket_idx * len(self.pointers) + next_pointers,
            offsets + self.shared[next_pointers],
        )


def build_suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix array of non-negative ``symbols``, sorted by at least the first ``depth`` symbols.

    The text is treated as zero-padded. Suffixes with the same first ``depth`` symbols are adjacent, in arbitrary order.
    """
    size = len(symbols)
    symbol_bits = int(symbols.max(initial=1)).bit_length()
    ngram_length = min((63 - size.bit_length()) // symbol_bits, depth)
    codes = np.zeros(size, np.int64)
    for offset in range(ngram_length):
        codes <<= symbol_bits
        codes[: max(size - offset, 0)] |= symbols[offset:]
    buckets = _Buckets(size, depth)
    starts, sizes = buckets.split(np.arange(size), codes, np.full(size, ngram_length))
    while len(starts):
        pending = [
            buckets.refine(starts[batch], sizes[batch])
            for batch in slice_by_size(sizes, _SUFFIXES_PER_BATCH)
        ]
        starts, sizes = np.concatenate(pending, axis=1)
    return buckets.order


def group_equal_windows(
    symbols: np.ndarray, bounds: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Group identical windows of ``length`` symbols, skipping those that cross a text boundary in ``bounds``.

    Returns the window start offsets in suffix order and their ascending group ids. Two windows have the same group id
    if and only if they are equal.
    """
    is_window = np.zeros(len(symbols), bool)
    is_window[ranges(bounds[:-1], np.maximum(np.diff(bounds) - length + 1, 0))] = True
    suffix_array = build_suffix_array(symbols, length)
    starts = suffix_array[is_window[suffix_array]]
    is_new_group = np.zeros(len(starts), bool)
    for offset in range(1, len(starts), _SUFFIXES_PER_BATCH):
        window_starts = starts[offset - 1 : offset + _SUFFIXES_PER_BATCH]
        windows = np.lib.stride_tricks.sliding_window_view(symbols, length)[
            window_starts
        ]
        is_new_group[offset : offset + _SUFFIXES_PER_BATCH] = (
            windows[1:] != windows[:-1]
        ).any(axis=1)
    return starts, np.cumsum(is_new_group)
