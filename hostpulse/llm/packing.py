"""Shortest-pack-first packing of documents into fixed-length training sequences (Krell et al., 2021).

Documents are tokenized once and split into full sequences and a remainder. Planning uses only the length histogram,
so its cost is independent of corpus size. The plan assigns ranges, such as "pieces of length 300 with ranks 50 to 79
go to sequences 900 to 929 at offset 700", and each piece is joined to its placement by length and rank.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hostpulse.llm.arrays import (
    Batches,
    split_batches,
    sizes_to_offsets,
    to_binary_array,
    byte_view,
    ranges,
)
from hostpulse.llm.tables import valid_utf8_text, select_id_and_text, materialize
from hostpulse.llm.tokens import ID_TYPE, encode_texts, load_tokenizer
from hostpulse.operators.joins import GroupStats
from hostpulse.session import create_small_dataframe, repartition_small_scan

_BLOCK_BYTES = 2 << 20
_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary, task long, rank_in_task long"


class Placement(NamedTuple):
    """Maps ``pieces`` pieces of one ``length`` one-to-one to sequences, from ``first_rank`` and ``first_sequence``.

    For each piece, the ``taken`` token ids following the first ``skipped`` are placed at ``offset``.
    """

    length: int
    first_rank: int
    pieces: int
    skipped: int
    taken: int
    first_sequence: int
    offset: int


def plan_packs(
    histogram: Mapping[int, int], capacity: int, max_padding: float
) -> Iterator[Placement]:
    """Assign lengths, longest first, to the currently shortest packing pattern, or to new packs if they do not fit.

    Packs that share a pattern are tracked as a count. The number of packs is capped to keep the padding ratio within
    ``max_padding``; at the cap, a length that does not fit fills the shortest packs and its remainder is requeued.
    At most ``2 * capacity`` patterns and pending lengths exist at any time, so ``capacity`` alone bounds the plan.
    """
    total_tokens = sum(length * count for length, count in histogram.items())
    max_packs = max(
        -(-total_tokens // capacity), int(total_tokens / (capacity * (1 - max_padding)))
    )
    pending = sorted((-length, length, 0, count) for length, count in histogram.items())
    patterns: list[tuple[int, int, int]] = []
    total_packs = 0
    while pending:
        negated_size, length, rank, count = heapq.heappop(pending)
        size = -negated_size
        if total_packs == max_packs or (patterns and patterns[0][0] + size <= capacity):
            offset, sequence_id, num_packs = heapq.heappop(patterns)
        else:
            offset = 0
            sequence_id = total_packs
            num_packs = min(-(-count // (capacity // size)), max_packs - total_packs)
            total_packs += num_packs
        num_placed = min(count, num_packs)
        slice_length = min(size, capacity - offset)
        yield Placement(
            length, rank, num_placed, length - size, slice_length, sequence_id, offset
        )
        if offset + slice_length < capacity:
            heapq.heappush(patterns, (offset + slice_length, sequence_id, num_placed))
        if num_placed < num_packs:
            heapq.heappush(
                patterns, (offset, sequence_id + num_placed, num_packs - num_placed)
            )
        if num_placed < count:
            heapq.heappush(
                pending, (-size, length, rank + num_placed, count - num_placed)
            )
        if slice_length < size:
            heapq.heappush(pending, (slice_length - size, length, rank, num_placed))


def _tokenize_and_split(
    docs: DataFrame, tokenizer_path: str | None, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize documents into pieces of at most ``capacity`` tokens, ranked per length within each task."""
    # Workers reuse broadcast values across tasks, so the cache of tokenized words is reused too.
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(
        (load_tokenizer(tokenizer_path), {})
    )

    def tokenize_partition(batches: Batches) -> Batches:
        tokenizer, token_cache = tokenizer_bc.value
        running_counts = np.zeros(capacity + 1, np.int64)
        for block in split_batches(batches, "text", _BLOCK_BYTES):
            ids, bounds = encode_texts(tokenizer, block["text"], token_cache)
            doc_tokens = np.diff(bounds) + 1
            piece_counts = -(-doc_tokens // capacity)
            doc_indices = np.repeat(np.arange(len(block)), piece_counts)
            starts = ranges(0, piece_counts) * capacity
            lengths = np.minimum(doc_tokens[doc_indices] - starts, capacity)
            histogram = np.bincount(lengths, minlength=capacity + 1)
            ranks = np.empty_like(lengths)
            ranks[np.argsort(lengths, kind="stable")] = ranges(
                running_counts, histogram
            )
            running_counts += histogram
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"].take(doc_indices),
                    "start": starts,
                    "length": lengths,
                    "doc_tokens": doc_tokens[doc_indices],
                    "ids": to_binary_array(
                        np.insert(ids, bounds[1:], end_id),
                        sizes_to_offsets(lengths) * ID_TYPE.itemsize,
                    ),
                    "task": np.full(len(lengths), TaskContext.get().partitionId()),
                    "rank_in_task": ranks,
                }
            )

    return (
        repartition_small_scan(select_id_and_text(docs))
        .select("doc_id", valid_utf8_text())
        .mapInArrow(tokenize_partition, _PIECE_SCHEMA)
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = 1024,
    end_id: int = 0,
    max_padding: float = 0.002,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and pack the ids into sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` (token offset in the document), ``length``, ``doc_tokens``,
    ``sequence_id`` and ``offset`` (both contiguous from 0), and ``ids`` as little-endian unsigned 32-bit integers.
    Total padding is either at most ``max_padding`` of all positions or less than one sequence.

    A null or empty text becomes the single token ``end_id``, and a long text spans as many sequences as needed.
    All rows are packed, including duplicates and rows with a null id. Equal-length pieces are ranked in input order.
    """
    if capacity < 1 or not 0 <= max_padding < 1:
        raise ValueError(
            "capacity must be positive, and max_padding at least 0 and below 1"
        )
    pieces = materialize(_tokenize_and_split(docs, tokenizer_path, capacity, end_id))

    # Global rank = rank in task + count in earlier tasks. This avoids sorting all pieces of a length in one partition.
    rank_offset = F.sum("in_task").over(
        Window.partitionBy("length").orderBy("task")
    ) - F.col("in_task")
    task_counts = (
        pieces.groupBy("length", "task")
        .agg(F.count("*").alias("in_task"))
        .withColumn("earlier", rank_offset)
    )
    task_stats = GroupStats.of(task_counts, ["length", "task"], weight="in_task")
    ranked = task_stats.join(pieces).withColumn(
        "rank", F.col("earlier") + F.col("rank_in_task")
    )

    histogram = dict(task_stats.table.groupBy("length").sum("in_task").collect())
    schema = ", ".join(f"{name} long" for name in Placement._fields)
    plan = create_small_dataframe(
        docs.sparkSession, plan_packs(histogram, capacity, max_padding), schema
    )
    return (
        ranked.join(F.broadcast(plan), "length")
        .filter("rank >= first_rank AND rank < first_rank + pieces")
        .selectExpr(
            "doc_id",
            "start + skipped AS start",
            "taken AS length",
            "doc_tokens",
            "first_sequence + rank - first_rank AS sequence_id",
            "offset",
            f"substring(ids, int(skipped * {ID_TYPE.itemsize}) + 1, int(taken * {ID_TYPE.itemsize})) AS ids",
        )
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = 1024, padding_id: int = 0
) -> DataFrame:
    """Assemble the output of :func:`pack_documents` into training sequences, one row per ``sequence_id``.

    ``input_ids`` is padded to ``capacity``; ``doc_ids`` and ``lengths`` list its pieces in order, for attention masks.
    """

    @F.arrow_udf("array<int>")
    def concat_and_pad(parts: pa.Array) -> pa.Array:
        data, bounds = byte_view(parts.flatten())
        lengths = (
            np.diff(bounds[sizes_to_offsets(parts.value_lengths().to_numpy())])
            // ID_TYPE.itemsize
        )
        ids = np.full((len(parts), capacity), padding_id, np.int32)
        ids[np.arange(capacity) < lengths[:, None]] = data.view(ID_TYPE)
        return pa.ListArray.from_arrays(
            np.arange(len(parts) + 1) * capacity, ids.ravel()
        )

    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            concat_and_pad("parts.ids").alias("input_ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.length").alias("lengths"),
        )
    )
