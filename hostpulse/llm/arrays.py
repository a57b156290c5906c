"""Task-side helpers for the corpus operators: flat numpy views of Arrow text and size-bounded batching."""

from __future__ import annotations

import codecs
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterable[pa.RecordBatch]

# 2^64 divided by the golden ratio, the standard multiplier for multiplicative hashing.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose total size is at most ``limit``. An oversized item gets its own slice."""
    ends, start = np.cumsum(sizes), 0
    while start < len(ends):
        stop = max(
            int(np.searchsorted(ends, ends[start] - sizes[start] + limit, "right")),
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def split_batches(
    batches: Batches, column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds at most ``max_bytes`` of ``column``, or a single oversized row."""
    for batch in batches:
        for row_slice in slice_by_size(
            pc.binary_length(batch[column]).to_numpy(), max_bytes
        ):
            yield batch[row_slice]


def byte_view(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return ``(data, offsets)`` for non-null strings, where string ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. The inverse of :func:`byte_view`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def iter_text_chunks(
    texts: pa.Array, max_bytes: int
) -> Iterator[tuple[slice, pa.Array]]:
    """Yield row slices of ``texts`` with their content, up to ``max_bytes`` at a time. Longer texts are chunked."""
    for row_slice in slice_by_size(pc.binary_length(texts).to_numpy(), max_bytes):
        data, _ = byte_view(texts[row_slice])
        if len(data) <= max_bytes:
            yield row_slice, texts[row_slice]
            continue
        for chunk in codecs.iterdecode(
            (data[i : i + max_bytes].tobytes() for i in range(0, len(data), max_bytes)),
            "utf-8",
        ):
            yield row_slice, pa.array([chunk])


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split ``texts`` on ASCII whitespace and return the words with the index of each word's source text."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    non_empty = pc.greater(pc.binary_length(words), 0)
    return (
        words.filter(non_empty),
        pc.list_parent_indices(word_lists).filter(non_empty).to_numpy(),
    )


def to_bytes_list(values: pa.Array) -> list[bytes]:
    """Convert the values to a list of ``bytes``. Several times faster than ``to_pylist``."""
    return values.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for every start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each maximal run of identical rows across the equal-length ``columns``."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def ngram_hashes(symbols: np.ndarray, length: int, seed: int = 0) -> np.ndarray:
    """Compute a 64-bit hash of every n-gram of ``length`` symbols by repeatedly doubling the window size."""
    hashes, window_size = symbols.astype(np.uint64), 1
    hashes += np.uint64(seed + 1)
    while window_size < length:
        step = min(window_size, length - window_size)
        mixed = hashes[:-step] * _MULTIPLIER
        mixed ^= mixed >> np.uint64(29)
        mixed += hashes[step:]
        hashes, window_size = mixed, window_size + step
    hashes *= _MULTIPLIER
    return hashes
