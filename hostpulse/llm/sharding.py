"""Size-balanced sharding by histogram sort (Kalé and Krishnan, 1993), using only Spark expressions.

Rows are ordered by text hash and then by id hash, which interleaves sources and keeps identical texts together.
Each round computes exact row and byte counts below a set of candidate key boundaries. Splitters not yet within
tolerance probe their interval at a finer granularity in the next round. Rounds read only keys and sizes; full rows are
shuffled once, at the end. Additional splitters divide each shard into slices, so no task has to hold an entire shard.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Collection
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from hostpulse.llm.tables import ROW_KEY, row_key, materialize, text_or_empty
from hostpulse.operators.slicing import MAX_SLICES, with_sorted_position

# The sort key concatenates both hashes in hex, and a boundary is a key prefix. "G" sorts after every hex digit.
_SORT_KEY_EXPR = "concat(lpad(hex(text_hash), 16, '0'), lpad(hex(id_hash), 16, '0'))"
_TEXT_HASH_DIGITS = 16
_MAX_KEY_SENTINEL = "G"
_PROBES_PER_ROUND = 4_096
_ADDED_COLUMNS = ("size", "shard", "slot")


class _Boundary(NamedTuple):
    """A position in sort key order, with the cumulative row and byte counts below it."""

    key: str
    rows: int
    size: int


class _SplitTarget(NamedTuple):
    """A target split point. Rows with identical text are split only if their total size exceeds ``whole_size``."""

    size: float
    tolerance: float
    whole_size: float
    starts_shard: bool


# (boundary, starts_shard) pairs.
_Splitters = list[tuple[_Boundary, bool]]


def _collect_key_histogram(
    keys: DataFrame, prefixes: Collection[str], digits: int
) -> dict[str, list[Row]]:
    """Bin keys by their first ``digits`` digits and collect the non-empty bins under each equal-length prefix."""
    prefix_length = len(next(iter(prefixes)))
    prefix_df = keys.sparkSession.range(1).select(
        F.explode(F.split(F.lit(",".join(prefixes)), ",")).alias("prefix")
    )
    bins = (
        keys.join(
            F.broadcast(prefix_df),
            F.expr(f"left({_SORT_KEY_EXPR}, {prefix_length}) = prefix"),
            "semi",
        )
        .groupBy(F.expr(f"left({_SORT_KEY_EXPR}, {digits})").alias("key"))
        .agg(
            F.count("*").alias("rows"),
            F.sum("size").alias("size"),
            (F.min("text_hash") == F.max("text_hash")).alias("one_text"),
            (F.min("id_hash") == F.max("id_hash")).alias("one_id"),
        )
    )
    bins_by_prefix = defaultdict(list)
    for key_bin in sorted(bins.collect()):
        bins_by_prefix[key_bin.key[:prefix_length]].append(key_bin)
    return bins_by_prefix


def _find_splitters(
    keys: DataFrame, targets: list[_SplitTarget], slice_size: float
) -> _Splitters | None:
    """Return one boundary per target in sorted order, or None if rows with an identical key would overflow a slice.

    Each round collects at most ``_PROBES_PER_ROUND`` histogram bins or 16 per target, whichever is greater.
    """
    splitters, digits, split_by_id = [], 0, False
    pending = {_Boundary("", 0, 0): targets} if targets else {}
    while pending:
        step = max(int(math.log2(_PROBES_PER_ROUND / len(pending))) // 4, 1)
        digits = (
            max(digits, _TEXT_HASH_DIGITS) + step
            if split_by_id
            else min(digits + step, _TEXT_HASH_DIGITS)
        )
        histogram = _collect_key_histogram(
            keys, [start.key for start in pending], digits
        )
        unresolved, split_by_id = defaultdict(list), True
        for start, interval_targets in pending.items():
            bins = histogram[start.key]
            cumulative_rows = list(
                accumulate((key_bin.rows for key_bin in bins), initial=start.rows)
            )
            cumulative_sizes = list(
                accumulate((key_bin.size for key_bin in bins), initial=start.size)
            )
            for target in interval_targets:
                idx = bisect_right(cumulative_sizes, target.size) - 1
                key_bin = bins[idx]
                if (
                    key_bin.one_text
                    and key_bin.one_id
                    and key_bin.rows > 1
                    and key_bin.size > slice_size
                ):
                    return None
                lower = _Boundary(
                    key_bin.key, cumulative_rows[idx], cumulative_sizes[idx]
                )
                upper = _Boundary(
                    key_bin.key + _MAX_KEY_SENTINEL,
                    cumulative_rows[idx + 1],
                    cumulative_sizes[idx + 1],
                )
                nearest = (
                    lower
                    if target.size - lower.size <= upper.size - target.size
                    else upper
                )
                keep_together = (
                    digits <= _TEXT_HASH_DIGITS and key_bin.size <= target.whole_size
                )
                is_indivisible = key_bin.one_text and (key_bin.one_id or keep_together)
                if (
                    is_indivisible
                    or abs(nearest.size - target.size) <= target.tolerance
                ):
                    splitters.append((nearest, target.starts_shard))
                else:
                    unresolved[lower].append(target)
                    split_by_id &= key_bin.one_text
        pending = unresolved
    return sorted(splitters)


def _build_split_targets(
    total_size: int, shards: int, slices_per_shard: int, tolerance: float
) -> list[_SplitTarget]:
    shard_size = total_size / shards
    slice_size = total_size / (shards * slices_per_shard)
    return [
        (
            _SplitTarget(slice_idx * slice_size, slice_size / 4, 0, starts_shard=False)
            if slice_idx % slices_per_shard
            else _SplitTarget(
                slice_idx * slice_size,
                shard_size * tolerance / 2,
                shard_size,
                starts_shard=True,
            )
        )
        for slice_idx in range(1, shards * slices_per_shard if total_size else 0)
    ]


def _plan_slices(
    df: DataFrame, shards: int, tolerance: float, slice_bytes: int
) -> _Splitters | None:
    keys = materialize(df.select(*ROW_KEY, "size"))
    total_size = keys.agg(F.sum("size")).first()[0] or 0
    slices_per_shard = min(
        math.ceil(total_size / shards / slice_bytes) or 1, MAX_SLICES // shards
    )
    targets = _build_split_targets(total_size, shards, slices_per_shard, tolerance)
    return _find_splitters(
        keys, targets, slice_size=total_size / (shards * slices_per_shard)
    )


def _constant_array(values: list[int] | list[str], element_type: str) -> str:
    """Build a SQL array expression that Spark constant-folds and parses quickly regardless of its length."""
    return f"CAST(split('{','.join(map(str, values))}', ',') AS array<{element_type}>)"


def shard_documents(
    docs: DataFrame,
    shards: int = 16,
    tolerance: float = 0.001,
    slice_bytes: int | None = None,
) -> DataFrame:
    """Add ``size`` (UTF-8 bytes of the text plus 1), ``shard`` and ``slot`` (zero-based row index within the shard).

    Shard sizes are within ``tolerance`` of their mean, as far as keeping identical texts together allows. A group of
    identical texts is split only if it is larger than a shard, even if its rows also share an id. Small inputs can
    leave shards empty. Null text has size 1, ties get consecutive slots, and input columns with these names are
    replaced.

    Each output partition holds up to roughly ``slice_bytes`` (default: ``spark.sql.files.maxPartitionBytes``) of a
    single shard in slot order, ready for :func:`write_shards`. There are at most 65,536 partitions.
    """
    if not 1 <= shards <= MAX_SLICES or tolerance < 0:
        raise ValueError(
            f"shards must be between 1 and {MAX_SLICES}, and tolerance not negative"
        )
    slice_bytes = (
        slice_bytes
        or docs.sparkSession._jsparkSession.sessionState()
        .conf()
        .filesMaxPartitionBytes()
    )
    size = (F.octet_length(text_or_empty()).cast("long") + 1).alias("size")
    df = docs.select(F.struct("*").alias("row"), *row_key(), size)
    splitters = _plan_slices(df, shards, tolerance, slice_bytes)
    if splitters is None:
        # Duplicate rows differ only by input position. Materialize the ids so they are stable across passes and retries.
        df = materialize(
            df.withColumn("id_hash", F.xxhash64(F.monotonically_increasing_id()))
        )
        splitters = _plan_slices(df, shards, tolerance, slice_bytes)

    shard_by_slice = [0]
    first_slot_by_slice = [0]
    shard_start = 0
    for boundary, starts_shard in splitters:
        shard_start = boundary.rows if starts_shard else shard_start
        shard_by_slice.append(shard_by_slice[-1] + starts_shard)
        first_slot_by_slice.append(boundary.rows - shard_start)

    def build_boundary_predicate(position: str, step: int) -> str:
        candidate_keys = [
            boundary.key for boundary, _ in splitters[step - 1 :: 2 * step]
        ]
        return f"get({_constant_array(candidate_keys, 'string')}, int({position} div {2 * step})) <= key"

    def lookup_by_slice(values: list[int], element_type: str) -> Column:
        return F.expr(f"{_constant_array(values, element_type)}[slice]")

    keyed = df.withColumn("key", F.expr(_SORT_KEY_EXPR)).drop(*ROW_KEY)
    sliced = with_sorted_position(
        keyed, "slice", len(splitters), build_boundary_predicate
    )
    offset_in_slice = (
        F.row_number().over(Window.partitionBy("slice").orderBy("key")) - 1
    )
    return sliced.repartitionById(len(splitters) + 1, "slice").select(
        *(
            F.col("row")[name].alias(name)
            for name in docs.columns
            if name.lower() not in _ADDED_COLUMNS
        ),
        "size",
        lookup_by_slice(shard_by_slice, "int").alias("shard"),
        (lookup_by_slice(first_slot_by_slice, "long") + offset_in_slice).alias("slot"),
    )


def write_shards(sharded_df: DataFrame, folder: str) -> DataFrame:
    """Write the output of :func:`shard_documents` to a new ``folder`` as Parquet, partitioned by shard.

    Each file holds consecutive slots in order, and rows are not shuffled again. Returns a manifest that a training
    job can use to locate a slot, with one row per file: ``shard``, ``path``, ``first_slot``, ``rows`` and ``size``.
    Empty shards produce no files.
    """
    sharded_df.sortWithinPartitions("shard", "slot").write.parquet(
        folder, partitionBy="shard"
    )
    written_df = sharded_df.sparkSession.read.schema(
        "size long, slot long, shard int"
    ).parquet(folder)
    return written_df.groupBy("shard", F.col("_metadata.file_path").alias("path")).agg(
        F.min("slot").alias("first_slot"),
        F.count("*").alias("rows"),
        F.sum("size").alias("size"),
    )
