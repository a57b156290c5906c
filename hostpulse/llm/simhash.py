"""Near-duplicate detection using SimHash (Charikar, 2002) and multi-index hashing (Norouzi et al., 2012).

Fingerprints are split into two 32-bit segments, each the key of an index. If two fingerprints differ in at most ``d``
bits, their first segments differ in at most ``d // 2`` or their second segments in at most ``(d - 1) // 2``. Probing
those small Hamming balls therefore finds every neighbour. Candidates are then verified on the full Hamming distance.
"""

from __future__ import annotations

from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostpulse.llm.arrays import (
    Batches,
    split_batches,
    sizes_to_offsets,
    byte_view,
    ranges,
    split_words,
)
from hostpulse.llm.components import connected_components
from hostpulse.llm.tables import (
    ROW_KEY,
    select_id_and_text,
    keep_representatives,
    row_key,
    salted_join,
    materialize,
)
from hostpulse.session import repartition_small_scan

HASH_SEED = 42
MAX_DISTANCE = 3

_SEGMENT_BITS = 32
_BLOCK_BYTES = 1 << 19
_SHINGLES_PER_STEP = 1 << 17


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words, word_text_idx = split_words(pc.ascii_lower(texts.cast(pa.string())))
    data, word_bounds = byte_view(pc.binary_join_element_wise(words, " ", ""))
    buffer = data.tobytes()
    word_counts = np.bincount(word_text_idx, minlength=len(texts))
    widths = np.clip(word_counts, 1, shingle_words)
    shingle_counts = word_counts - widths + 1
    shingle_text_idx = np.repeat(np.arange(len(texts)), shingle_counts)
    first_word_idx = ranges(sizes_to_offsets(word_counts)[:-1], shingle_counts)
    starts = word_bounds[first_word_idx]
    ends = word_bounds[first_word_idx + widths[shingle_text_idx]] - 1

    byte_to_bits = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)
    bit_counts = np.zeros((len(texts), 8, 8))
    for offset in range(0, len(shingle_text_idx), _SHINGLES_PER_STEP):
        batch = slice(offset, offset + _SHINGLES_PER_STEP)
        shingles = [
            buffer[start:end]
            for start, end in zip(
                starts[batch].tolist(), ends[batch].tolist(), strict=True
            )
        ]
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)),
            "<u8",
            len(shingles),
        )
        for byte_idx, values in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
            histograms = np.bincount(
                shingle_text_idx[batch] * 256 + values, minlength=len(texts) * 256
            )
            bit_counts[:, byte_idx] += histograms.reshape(-1, 256) @ byte_to_bits
    majority = 2 * bit_counts.reshape(-1, 64) > shingle_counts[:, None]
    return np.packbits(majority, bitorder="little").view("<i8")


def _add_fingerprints(batches: Batches, shingle_words: int) -> Batches:
    for block in split_batches(batches, "text", _BLOCK_BYTES):
        fingerprints = pa.array(_compute_fingerprints(block["text"], shingle_words))
        yield block.drop_columns("text").append_column("fingerprint", fingerprints)


def hamming_ball(bits: int, radius: int) -> list[int]:
    """Return all ``bits``-bit masks with at most ``radius`` bits set, as signed 64-bit integers."""
    bit_masks = [
        1 << bit_idx if bit_idx < 63 else -(1 << 63) for bit_idx in range(bits)
    ]
    return [
        sum(subset)
        for size in range(radius + 1)
        for subset in combinations(bit_masks, size)
    ]


def find_similar_pairs(
    fingerprints: DataFrame, max_distance: int, bucket_limit: int = 256
) -> DataFrame:
    """Return all fingerprint pairs ``left < right`` with a Hamming distance of at most ``max_distance``.

    The input must be a materialized table of distinct ``fingerprint`` values. When more than ``bucket_limit``
    fingerprints share a segment value, they are excluded from the segment indexes to avoid an all-pairs comparison and
    probe their full Hamming ball instead. This is still exact, and the cost per fingerprint is independent of the
    bucket size.
    """
    segment_value = f"shiftrightunsigned(fingerprint, segment * {_SEGMENT_BITS}) & {(1 << _SEGMENT_BITS) - 1}"

    def build_probes(df: DataFrame, *radii: int) -> DataFrame:
        masks = [
            (n, mask)
            for n, radius in enumerate(radii)
            for mask in hamming_ball(_SEGMENT_BITS, radius)
        ]
        masks_sql = ", ".join(
            f"struct({segment} AS segment, {mask}L AS flip)" for segment, mask in masks
        )
        # Each pair only needs to be found from one side, so probe only values at or below the segment's own.
        probe_filter = f"(({segment_value}) ^ flip) <= ({segment_value})"
        exploded = df.selectExpr("fingerprint", f"inline(array({masks_sql}))").filter(
            probe_filter
        )
        return exploded.selectExpr(
            "fingerprint", f"(({segment_value}) ^ flip) * 2 + segment AS bucket"
        )

    entries = build_probes(fingerprints, 0, 0)
    hot_buckets = materialize(
        entries.groupBy("bucket").count().filter(F.col("count") > bucket_limit)
    )
    regular_fingerprints = fingerprints
    hot_matches = None
    if not hot_buckets.isEmpty():
        hot_entries = salted_join(
            entries, hot_buckets, ["bucket"], "count", salt=["fingerprint"]
        )
        hot_fingerprints = materialize(hot_entries.select("fingerprint").distinct())
        regular_fingerprints = fingerprints.join(
            hot_fingerprints, "fingerprint", "anti"
        )
        hamming_ball_sql = ", ".join(
            f"{mask}L" for mask in hamming_ball(64, max_distance)
        )
        hot_matches = (
            hot_fingerprints.selectExpr(
                "fingerprint", f"explode(array({hamming_ball_sql})) AS flip"
            )
            .selectExpr("fingerprint", "fingerprint ^ flip AS other")
            .join(
                fingerprints.selectExpr("fingerprint AS other").hint("merge"),
                "other",
                "semi",
            )
        )
    segment_index = build_probes(regular_fingerprints, 0, 0).withColumnRenamed(
        "fingerprint", "other"
    )
    probes = build_probes(
        regular_fingerprints, max_distance // 2, (max_distance - 1) // 2
    )
    matches = probes.join(segment_index.hint("merge"), "bucket").drop("bucket")
    if hot_matches is not None:
        matches = matches.unionByName(hot_matches)
    return (
        matches.filter(f"bit_count(fingerprint ^ other) BETWEEN 1 AND {max_distance}")
        .selectExpr(
            "least(fingerprint, other) AS left", "greatest(fingerprint, other) AS right"
        )
        .distinct()
    )


def _with_group_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's id, ``ROW_KEY``, ``fingerprint``, id sort key (``place``) and representative (``leader``).

    ``copies`` is the number of rows with the same fingerprint, or null if the row is the only member of its group.
    """
    if shingle_words < 1 or not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"shingle_words must be positive, and max_distance between 0 and {MAX_DISTANCE}"
        )
    keyed = repartition_small_scan(select_id_and_text(docs)).select("*", *row_key())
    schema = "doc_id long, id_hash long, text_hash long, fingerprint long"
    df = materialize(
        keyed.mapInArrow(
            partial(_add_fingerprints, shingle_words=shingle_words), schema
        )
    )
    df = df.withColumn(
        "place", F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "text_hash")
    )
    distinct = materialize(
        df.groupBy("fingerprint").agg(
            F.min("place").alias("first"), F.count("*").alias("copies")
        )
    )

    components = connected_components(
        find_similar_pairs(distinct.select("fingerprint"), max_distance)
    )
    members = materialize(
        distinct.join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        )
        .filter("root IS NOT NULL OR copies > 1")
        .withColumn("root", F.coalesce("root", "fingerprint"))
    )
    groups = materialize(
        members.groupBy("root").agg(
            F.min("first").alias("leader"), F.count("*").alias("members")
        )
    )
    members_with_representative = salted_join(
        members, groups, ["root"], "members", salt=["fingerprint"]
    )
    representatives = materialize(
        members_with_representative.select("fingerprint", "copies", "leader")
    )
    joined = salted_join(
        df, representatives, ["fingerprint"], "copies", salt=ROW_KEY, how="left"
    )
    return joined.withColumn("leader", F.coalesce("leader", "place"))


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's ``doc_id``, 64-bit ``fingerprint`` and ``component_id`` (its connected component's minimum id).

    Text is split on ASCII whitespace, with A-Z lowercased. A fingerprint bit is set if it is set in more than half of
    the XXH64 hashes of the text's shingles. Fingerprints are connected if they differ in at most ``max_distance`` bits.

    Text with fewer than ``shingle_words`` words forms a single shingle. Null and blank texts have fingerprint 0 and
    are matched like any other. Duplicate rows get the same result. Rows with a null id are matched as usual, but
    ``component_id`` is null only if every id in the component is null.
    """
    df = _with_group_representatives(docs, shingle_words, max_distance)
    return df.select(
        "doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row with the smallest id, unchanged, from each group in :func:`near_duplicate_groups`."""
    members = _with_group_representatives(docs, shingle_words, max_distance).filter(
        "copies IS NOT NULL"
    )
    return keep_representatives(
        docs, members.selectExpr(*ROW_KEY, "place = leader AS leads")
    )
