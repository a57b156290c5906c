"""Exact deduplication, using counting quotient filters to find candidate duplicates.

Every task counts its text fingerprints in one filter per fingerprint range. Filters are merged per range, so no
corpus-wide filter is ever built, and even a heavily duplicated text takes only one entry per task.
Only texts whose fingerprint occurs more than once are then grouped by their bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostpulse.llm.arrays import Batches, to_bytes_list, runs
from hostpulse.llm.quotient_filter import MAX_FINGERPRINT_BITS, CountingQuotientFilter
from hostpulse.llm.tables import (
    ROW_KEY,
    select_id_and_text,
    keep_representatives,
    row_key,
    salted_join,
    materialize,
)

_FILTER_ROWS = 1 << 20
# Fingerprint bits on top of log2(row count); about one in 2^12 unique texts is then a false positive candidate.
_SPARE_BITS = 12


def _build_filters(batches: Batches, bits_in_range: int) -> Batches:
    def build_filter_batch(chunks: list[np.ndarray]) -> pa.RecordBatch:
        fingerprints, counts = np.unique(np.concatenate(chunks), return_counts=True)
        range_numbers, low_bits = np.divmod(fingerprints, 1 << bits_in_range)
        range_starts, _ = runs(range_numbers)
        filters = [
            CountingQuotientFilter.of(*entries, bits_in_range).to_bytes()
            for entries in zip(
                np.split(low_bits, range_starts[1:]),
                np.split(counts, range_starts[1:]),
                strict=True,
            )
        ]
        return pa.record_batch(
            {
                "range_no": range_numbers[range_starts],
                "filter": pa.array(filters, pa.binary()),
            }
        )

    buffer: list[np.ndarray] = []
    for batch in batches:
        buffer.append(batch["fingerprint"].to_numpy())
        if sum(map(len, buffer)) >= _FILTER_ROWS:
            yield build_filter_batch(buffer)
            buffer = []
    if buffer:
        yield build_filter_batch(buffer)


def _find_duplicate_fingerprints(
    fingerprints: DataFrame, row_count: int, bits: int
) -> DataFrame:
    """Return each ``fingerprint`` that occurs more than once, with its count in ``occurrences``."""
    num_tasks = max(
        row_count // _FILTER_ROWS,
        2 * fingerprints.sparkSession.sparkContext.defaultParallelism,
    )
    bits_in_range = max(bits - num_tasks.bit_length(), 0)

    def merge_range(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        merged: list[CountingQuotientFilter] = []
        for batch in batches:
            batch_filters = map(
                CountingQuotientFilter.from_bytes, to_bytes_list(batch["filter"])
            )
            merged = [CountingQuotientFilter.merge([*merged, *batch_filters])]
        low_bits, counts = merged[0].items()
        dup_fingerprints = key[0].as_py() << bits_in_range | low_bits[counts > 1]
        yield pa.record_batch(
            {"fingerprint": dup_fingerprints, "occurrences": counts[counts > 1]}
        )

    build_filters = partial(_build_filters, bits_in_range=bits_in_range)
    filters = fingerprints.coalesce(num_tasks).mapInArrow(
        build_filters, "range_no long, filter binary"
    )
    return filters.groupBy("range_no").applyInArrow(
        merge_range, "fingerprint long, occurrences long"
    )


def _find_verified_duplicates(
    docs: DataFrame, fingerprint_bits: int | None
) -> DataFrame:
    """Return ``doc_id``, ``ROW_KEY``, ``keep_id`` and ``group_size`` for each row whose text is duplicated."""
    if (
        fingerprint_bits is not None
        and not 1 <= fingerprint_bits <= MAX_FINGERPRINT_BITS
    ):
        raise ValueError(
            f"fingerprint_bits must be between 1 and {MAX_FINGERPRINT_BITS}"
        )
    row_count = docs.count()
    bits = fingerprint_bits or min(
        row_count.bit_length() + _SPARE_BITS, MAX_FINGERPRINT_BITS
    )
    keyed_docs = select_id_and_text(docs).select(
        "doc_id", *row_key(), F.col("text").cast("binary").alias("data")
    )
    keyed_docs = keyed_docs.withColumn(
        "fingerprint", F.shiftrightunsigned("text_hash", 64 - bits)
    )
    dup_fingerprints = materialize(
        _find_duplicate_fingerprints(keyed_docs.select("fingerprint"), row_count, bits)
    )
    candidates = materialize(
        salted_join(
            keyed_docs,
            dup_fingerprints,
            ["fingerprint"],
            "occurrences",
            salt=ROW_KEY,
            how="semi",
        )
    )

    group_keys = ["fingerprint", "data"]
    groups = candidates.groupBy(*group_keys).agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    # Texts can be far larger than their compressed files suggest, so they are never broadcast.
    duplicates = salted_join(
        candidates.hint("merge"),
        materialize(groups.filter("group_size > 1")),
        group_keys,
        "group_size",
        ROW_KEY,
    )
    return duplicates.drop(*group_keys)


def exact_duplicate_groups(
    docs: DataFrame, fingerprint_bits: int | None = None
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the group key ``text_sha256`` for each row.

    Texts are compared byte for byte, with null treated as empty, and the largest id in each group is kept.
    ``fingerprint_bits`` scales with the row count by default; fewer bits add comparisons but never change the result.

    Rows with the same id and text all count towards ``group_size`` and get the same result. Null ids sort lowest.
    """
    duplicates = materialize(
        _find_verified_duplicates(docs, fingerprint_bits).drop("doc_id").distinct()
    )
    keyed_docs = select_id_and_text(docs).select(
        "doc_id", *row_key(), F.sha2("text", 256).alias("text_sha256")
    )
    keep_id = F.coalesce("keep_id", "doc_id")
    return keyed_docs.join(duplicates, ROW_KEY, "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        keep_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame, fingerprint_bits: int | None = None
) -> DataFrame:
    """Keep exactly one unchanged row, with the largest id, from each group in :func:`exact_duplicate_groups`."""
    duplicates = _find_verified_duplicates(docs, fingerprint_bits)
    return keep_representatives(
        docs, duplicates.selectExpr(*ROW_KEY, "doc_id <=> keep_id AS leads")
    )
