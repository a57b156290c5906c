"""Exact substring deduplication using a suffix sort whose initial buckets are distributed across the cluster.

A *window* is the first ``min_length`` bytes of a suffix. Its initial bucket key is its *anchor* (minimizer), the n-gram
in it with the smallest hash, so equal windows always share a bucket. Adjacent windows usually share an anchor too and
are grouped into one *segment*, so the corpus is shuffled as a few rows per kilobyte instead of one per byte.

Singleton buckets are pruned before any text is shuffled. The rest are sorted within tasks by bucket-pointer refinement
(:mod:`hostpulse.llm.suffixes`) until equal windows are adjacent. Hashes are used only for partitioning; matches are
determined by comparing bytes.

An oversized bucket is salted into sub-buckets (the ``lane`` column). One copy of each distinct window per sub-bucket
then moves to the next level, which uses longer n-grams. Once the n-gram spans the whole window, each level shrinks
oversized buckets by a factor of the sub-bucket size. This ensures that no match across sub-buckets is missed.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostpulse.llm.arrays import (
    Batches,
    split_batches,
    sizes_to_offsets,
    to_binary_array,
    byte_view,
    ngram_hashes,
    ranges,
    runs,
    slice_by_size,
)
from hostpulse.llm.suffixes import group_equal_windows
from hostpulse.llm.tables import (
    ROW_KEY,
    select_id_and_text,
    row_key,
    salted_join,
    materialize,
)
from hostpulse.session import session_defaults, repartition_small_scan

_PIECE_WINDOWS = 1 << 16
_ANCHOR_BLOCK_BYTES = 1 << 16
_SORT_BLOCK_BYTES = 1 << 17
_CUT_BLOCK_BYTES = 1 << 20

# The Parquet reader, Arrow, the socket and Python each hold a batch of text in buffers that grow by doubling.
# The search processes much smaller blocks, so it does not benefit from batches of thousands of documents.
_WHILE_SEARCHING = {
    "spark.sql.parquet.columnarReaderBatchSize": "128",
    "spark.sql.execution.arrow.maxBytesPerBatch": "1m",
}

# A piece is a byte range of a document, beginning at ``start``, whose windows are checked for duplicates.
_PIECE_KEY = [*ROW_KEY, "start"]
_SEGMENTS = "array<struct<anchor: long, offset: int, windows: int, recurs: boolean>>"
# Rows with non-null ``data`` are pieces for the next level; rows with null ``data`` are repeated spans.
_FINDINGS = "id_hash long, text_hash long, start long, end long, data binary"


def _ngram_length(min_length: int, level: int) -> int:
    return (max(min_length // 6, 1), min_length - min_length // 16, min_length)[
        min(level, 2)
    ]


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _list_segments(batches: Batches, min_length: int, level: int) -> Batches:
    """Group the windows of each piece into segments. ``recurs`` flags segments that may contain internal repeats."""
    ngram_length = _ngram_length(min_length, level)
    ngrams_per_window = min_length - ngram_length + 1
    for block in split_batches(batches, "data", _ANCHOR_BLOCK_BYTES):
        data, bounds = byte_view(block["data"])
        hashes = ngram_hashes(data, ngram_length, seed=level)
        min_hashes = _sliding_minimum(hashes, ngrams_per_window)
        window_ends = bounds[1:] - min_length + 1
        split_points = np.unique(
            np.concatenate([runs(min_hashes)[0], bounds[:-1], window_ends])
        )
        # Periodic text can keep one anchor indefinitely, so cap runs at the number of windows one occurrence covers.
        segment_counts = -(-np.diff(split_points) // ngrams_per_window)
        starts = (
            np.repeat(split_points[:-1], segment_counts)
            + ranges(0, segment_counts) * ngrams_per_window
        )
        window_counts = np.diff(starts, append=split_points[-1])
        row_idx = np.searchsorted(bounds, starts, "right") - 1
        in_bounds = starts < window_ends[row_idx]
        starts = starts[in_bounds]
        window_counts = window_counts[in_bounds]
        row_idx = row_idx[in_bounds]
        anchors = min_hashes[starts]
        low_hashes = np.sort(hashes[hashes <= anchors.max()])
        segments = {
            "anchor": anchors.view(np.int64),
            "offset": (starts - bounds[row_idx]).astype(np.int32),
            "windows": window_counts.astype(np.int32),
            "recurs": np.searchsorted(low_hashes, anchors, "right")
            - np.searchsorted(low_hashes, anchors)
            > 1,
        }
        lists = pa.ListArray.from_arrays(
            np.searchsorted(starts, bounds), pa.record_batch(segments).to_struct_array()
        )
        yield block.select(_PIECE_KEY).append_column("segments", lists)


def _find_candidate_segments(
    pieces: DataFrame, min_length: int, level: int, lane_segments: int
) -> DataFrame:
    """Return the segments whose bucket may contain duplicates, with their bytes and sub-bucket assignment."""
    schema = f"id_hash long, text_hash long, start long, segments {_SEGMENTS}"
    segment_lists = materialize(
        pieces.mapInArrow(
            partial(_list_segments, min_length=min_length, level=level), schema
        )
    )
    segments = segment_lists.select(*_PIECE_KEY, F.inline("segments"))
    buckets = segments.groupBy("anchor").agg(
        F.count("*").alias("members"), F.max("recurs").alias("recurs")
    )
    candidate_buckets = materialize(
        buckets.filter("members > 1 OR recurs").drop("recurs")
    )
    distinct_segments = F.collect_set(
        F.struct("anchor", "offset", "windows", "members")
    )
    candidates = materialize(
        salted_join(
            segments,
            candidate_buckets,
            ["anchor"],
            "members",
            salt=[*_PIECE_KEY, "offset"],
        )
        .groupBy(*_PIECE_KEY)
        .agg(
            distinct_segments.alias("segments"),
            (F.count("*") / F.size(distinct_segments)).alias("repeats"),
        )
    )
    if not candidates.filter(F.col("repeats") > lane_segments).isEmpty():
        # Duplicate rows hash to the same sub-buckets and would overflow them. Two copies yield the same matches.
        pieces = pieces.distinct()
        candidates = candidates.union(candidates.filter("repeats > 1"))
    return (
        pieces.join(candidates, _PIECE_KEY)
        .select(*_PIECE_KEY, "data", F.inline("segments"))
        .selectExpr(
            "anchor",
            f"pmod(xxhash64(id_hash, text_hash, start + offset), ceil(members / {lane_segments})) AS lane",
            f"members > {lane_segments} AS crowded",
            *ROW_KEY,
            "start + offset AS start",
            f"substring(data, offset + 1, windows + {min_length - 1}) AS data",
        )
    )


def _build_span_batch(
    segments: pa.RecordBatch,
    row_idx: np.ndarray,
    offsets: np.ndarray | int,
    sizes: np.ndarray,
    data: pa.Array | None,
) -> pa.RecordBatch:
    keys = segments.select(_PIECE_KEY).take(row_idx)
    starts = keys["start"].to_numpy() + offsets
    data = pa.nulls(len(row_idx), pa.binary()) if data is None else data
    return pa.record_batch(
        [*keys.columns[:2], starts, starts + sizes, data], [*_PIECE_KEY, "end", "data"]
    )


def _sort_segments(
    segments: pa.RecordBatch, min_length: int
) -> Iterator[pa.RecordBatch]:
    """Suffix-sort complete sub-buckets. Yield repeated spans, then the windows to compare across sub-buckets."""
    data, bounds = byte_view(segments["data"])
    starts, group_ids = group_equal_windows(data, bounds, min_length)
    group_starts, group_sizes = runs(group_ids)

    def merge_windows(window_starts: np.ndarray, with_data: bool) -> pa.RecordBatch:
        window_starts = np.sort(window_starts)
        run_starts, run_sizes = runs(window_starts - np.arange(len(window_starts)))
        span_starts = window_starts[run_starts]
        sizes = run_sizes + min_length - 1
        row_idx = np.searchsorted(bounds, span_starts, "right") - 1
        content = (
            to_binary_array(data[ranges(span_starts, sizes)], sizes_to_offsets(sizes))
            if with_data
            else None
        )
        return _build_span_batch(
            segments, row_idx, span_starts - bounds[row_idx], sizes, content
        )

    yield merge_windows(
        starts[np.repeat(group_sizes > 1, group_sizes)], with_data=False
    )
    is_oversized = segments["crowded"].to_numpy(zero_copy_only=False)
    if is_oversized.any():
        min_starts = np.minimum.reduceat(starts, group_starts)
        yield merge_windows(
            min_starts[np.repeat(is_oversized, np.diff(bounds))[min_starts]],
            with_data=True,
        )


def _lanes(segments: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return runs(segments["anchor"].to_numpy(), segments["lane"].to_numpy())


def _sort_sub_buckets(
    segments: pa.RecordBatch, min_length: int
) -> Iterator[pa.RecordBatch]:
    """Sort the sub-buckets that still contain unresolved segments, in small batches."""
    starts, sizes = _lanes(segments)
    is_unresolved = np.logical_or.reduceat(
        segments["open"].to_numpy(zero_copy_only=False), starts
    )
    sub_bucket_bytes = np.add.reduceat(
        pc.binary_length(segments["data"]).to_numpy(), starts
    )
    starts = starts[is_unresolved]
    sizes = sizes[is_unresolved]
    for batch_slice in slice_by_size(
        sub_bucket_bytes[is_unresolved], _SORT_BLOCK_BYTES
    ):
        yield from _sort_segments(
            segments.take(ranges(starts[batch_slice], sizes[batch_slice])), min_length
        )


def _refine_buckets(batches: Batches, min_length: int) -> Batches:
    """Find repeats in segments ordered by sub-bucket. Identical segments match in full and are sorted only once."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        content_ids = batch["data"].dictionary_encode().indices.to_numpy()
        _, unique_idx, counts = np.unique(
            content_ids, return_index=True, return_counts=True
        )
        duplicate_idx = np.flatnonzero(counts[content_ids] > 1)
        yield _build_span_batch(
            batch,
            duplicate_idx,
            0,
            pc.binary_length(batch["data"]).to_numpy()[duplicate_idx],
            None,
        )
        deduped = batch.take(unique_idx)
        segments = pa.concat_batches(
            [
                *pending,
                deduped.append_column("open", pc.or_(deduped["crowded"], counts == 1)),
            ]
        )
        last_sub_bucket_start = _lanes(segments)[0][-1]
        yield from _sort_sub_buckets(segments[:last_sub_bucket_start], min_length)
        pending = [segments[last_sub_bucket_start:]]
    for segments in pending:
        yield from _sort_sub_buckets(segments, min_length)


def _find_repeated_spans(
    texts: DataFrame, min_length: int, lane_segments: int
) -> DataFrame:
    """Return the sorted, possibly overlapping ``spans`` of repeated windows for each ``ROW_KEY`` that has any."""
    pieces = (
        texts.filter(F.length("data") >= min_length)
        .selectExpr(
            *ROW_KEY,
            "data",
            f"explode(sequence(0L, length(data) - {min_length}, {_PIECE_WINDOWS})) AS start",
        )
        .selectExpr(
            *_PIECE_KEY,
            f"substring(data, int(start) + 1, {_PIECE_WINDOWS + min_length - 1}) AS data",
        )
    )
    span_dfs = []
    for level in itertools.count():
        segments = _find_candidate_segments(pieces, min_length, level, lane_segments)
        partitioned = segments.repartition("anchor", "lane").sortWithinPartitions(
            "anchor", "lane"
        )
        results = materialize(
            partitioned.mapInArrow(
                partial(_refine_buckets, min_length=min_length), _FINDINGS
            )
        )
        span_dfs.append(results.filter("data IS NULL"))
        pieces = results.filter("data IS NOT NULL").drop("end")
        if pieces.isEmpty():
            break
    spans = F.sort_array(F.collect_set(F.struct("start", "end")))
    return materialize(
        reduce(DataFrame.union, span_dfs).groupBy(*ROW_KEY).agg(spans.alias("spans"))
    )


def _remove_spans(batches: Batches) -> Batches:
    for block in split_batches(batches, "data", _CUT_BLOCK_BYTES):
        data, bounds = byte_view(block["data"])
        row_idx = np.repeat(
            np.arange(len(block)),
            block["spans"].value_lengths().fill_null(0).to_numpy(),
        )
        starts, ends = (
            field.to_numpy() + bounds[row_idx]
            for field in block["spans"].flatten().flatten()
        )
        is_start = np.ones(len(starts), bool)
        is_start[1:] = (starts[1:] > np.maximum.accumulate(ends)[:-1]) | (
            row_idx[1:] != row_idx[:-1]
        )
        row_idx, starts, ends = (
            row_idx[is_start],
            starts[is_start],
            np.maximum.reduceat(ends, np.flatnonzero(is_start)),
        )
        split_points = np.concatenate(
            [[0], np.column_stack([starts, ends]).ravel(), [len(data)]]
        )
        keep_mask = np.repeat(
            np.arange(len(split_points) - 1) % 2 == 0, np.diff(split_points)
        )
        span_offsets = np.searchsorted(row_idx, np.arange(len(block) + 1))
        removed = pa.StructArray.from_arrays(
            [starts - bounds[row_idx], ends - bounds[row_idx]], ["start", "end"]
        )
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "n_bytes": np.diff(bounds),
                "removed": pa.ListArray.from_arrays(span_offsets, removed),
                "kept": to_binary_array(
                    data[keep_mask],
                    bounds - sizes_to_offsets(ends - starts)[span_offsets],
                ),
            }
        )


def remove_repeats(
    docs: DataFrame, min_length: int = 400, lane_segments: int = 1_024
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_length`` UTF-8 bytes that occurs more than once in the corpus.

    All occurrences are removed, including overlapping ones and those within a single document. Matches never cross
    document boundaries. For each row, returns ``doc_id``, ``n_bytes``, the maximal ``removed`` byte spans (end
    exclusive) and the ``kept`` bytes, which may contain partial UTF-8 characters. ``lane_segments`` limits how many
    segments are sorted together in a sub-bucket and does not affect the result.

    Null text is treated as empty, text shorter than ``min_length`` is unchanged, and long text is processed in
    overlapping pieces. Duplicate rows count as repeats, and ids are ignored when matching.
    """
    if min_length < 2 or lane_segments < 2:
        raise ValueError("min_length and lane_segments must be at least 2")
    texts = repartition_small_scan(select_id_and_text(docs)).select(
        "doc_id", *row_key(), F.col("text").cast("binary").alias("data")
    )
    with session_defaults(docs.sparkSession, _WHILE_SEARCHING):
        spans = _find_repeated_spans(texts, min_length, lane_segments)
    texts_with_spans = texts.join(spans, ROW_KEY, "left").drop(*ROW_KEY)
    schema = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
    return texts_with_spans.mapInArrow(_remove_spans, schema)
