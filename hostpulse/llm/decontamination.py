"""Detect evaluation benchmark passages in training documents, including lightly edited copies.

Both sides are case-folded, and each run of non-alphanumeric characters becomes a single space. Every task searches its
documents for quotes from any part of an item (:mod:`hostpulse.llm.qgram_filter`), and only the matches are shuffled.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostpulse.llm.arrays import Batches, split_batches, sizes_to_offsets
from hostpulse.llm.qgram_filter import PassageIndex
from hostpulse.llm.tables import (
    ROW_KEY,
    valid_utf8_text,
    select_id_and_text,
    wrap_with_row_key,
    row_key,
    materialize,
)
from hostpulse.session import create_small_dataframe, repartition_small_scan

_BLOCK_BYTES = 1 << 18
_PASSAGE_STRIDE = 1 << 12
_MATCH_SCHEMA = (
    "id_hash long, text_hash long, item_id long, start long, end long, edits long"
)
# Separates documents. Case-folded text never contains a capital A, so it cannot match.
_SENTINEL_CHAR = "A"


@dataclass(frozen=True)
class MatchRule:
    """Fuzzy match thresholds. A quote matches if at most ``error_rate`` of its normalised characters are edited.

    A quote is any substring of an item with at least ``quote_length`` characters (about 13 words), or the whole item
    if it is shorter. Items shorter than ``min_length``, such as bare answers, are skipped because they would often
    match by chance.
    """

    quote_length: int = 80
    min_length: int = 20
    error_rate: float = 0.1
    gram: int = 8

    def __post_init__(self) -> None:
        if (
            not 2 <= self.gram <= self.min_length <= self.quote_length
            or not 0 <= self.error_rate < 1 / self.gram
        ):
            raise ValueError(
                "need 2 <= gram <= min_length <= quote_length, and 0 <= error_rate < 1 / gram"
            )


DEFAULT_RULE = MatchRule()


class _Normaliser:
    def __init__(self) -> None:
        self._is_word = np.strings.isalnum(
            np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
        )

    def __call__(self, folded: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the normalised code points of a case-folded text and a mask of the retained input characters."""
        codes = np.frombuffer(folded.encode("utf-32-le"), "<u4")
        in_word = self._is_word.take(codes)
        keep_mask = in_word.copy()
        keep_mask[1:] |= in_word[:-1]
        return np.maximum(codes * in_word, ord(" ")).compress(keep_mask), keep_mask


def _split_passages(batches: Batches, rule: MatchRule) -> Batches:
    """Normalise items and split long ones into passages, with enough overlap to keep each quote's core intact."""
    overlap = 2 * rule.quote_length
    normalise = _Normaliser()
    for block in split_batches(batches, "text", _BLOCK_BYTES):
        row_indices, passages = [], []
        for row_index, text in enumerate(block["text"].to_pylist()):
            item = (
                normalise(text.casefold())[0].tobytes().decode("utf-32-le").rstrip(" ")
            )
            for start in (
                range(0, max(len(item) - overlap, 1), _PASSAGE_STRIDE)
                if len(item) >= rule.min_length
                else []
            ):
                row_indices.append(row_index)
                passages.append(item[start : start + _PASSAGE_STRIDE + overlap])
        if passages:
            yield pa.record_batch(
                {"item_id": block["item_id"].take(row_indices), "passage": passages}
            )


def _search_block(
    block: pa.RecordBatch,
    index: PassageIndex,
    item_ids: pa.Array,
    normalise: _Normaliser,
) -> Iterator[pa.RecordBatch]:
    texts = block["text"].to_pylist()
    folded = [text.casefold() for text in texts]
    separator = _SENTINEL_CHAR * index.bin_width
    codes, keep_mask = normalise(separator.join(["", *folded, ""]))
    passage_indices, starts, ends, edits = index.search(codes).T
    if not len(passage_indices):
        return
    source_positions = np.flatnonzero(keep_mask)
    lengths = np.array([len(text) for text in folded])
    text_starts = sizes_to_offsets(lengths + len(separator))[:-1] + len(separator)
    doc_indices = (
        np.searchsorted(text_starts, source_positions[(starts + ends) // 2], "right")
        - 1
    )
    spans = np.stack(
        [
            source_positions.take(starts, mode="clip"),
            source_positions.take(ends - 1, mode="clip") + 1,
        ]
    )
    spans = np.clip(spans - text_starts[doc_indices], 0, lengths[doc_indices])
    for doc_index in np.unique(doc_indices):
        if len(folded[doc_index]) != len(texts[doc_index]):
            folded_offsets = sizes_to_offsets(
                np.fromiter(map(len, map(str.casefold, texts[doc_index])), np.int64)
            )
            spans[:, doc_indices == doc_index] = np.searchsorted(
                folded_offsets, spans[:, doc_indices == doc_index]
            )
    columns = [
        *block.select(ROW_KEY).take(doc_indices).columns,
        item_ids.take(passage_indices),
        *spans,
        edits,
    ]
    yield pa.record_batch(columns, [*ROW_KEY, "item_id", "start", "end", "edits"])


def _search_passages(
    texts: DataFrame, passages: pa.Table, rule: MatchRule
) -> DataFrame:
    index = PassageIndex.of(
        passages["passage"].to_pylist(), rule.gram, rule.error_rate, rule.quote_length
    )
    broadcast_index = texts.sparkSession.sparkContext.broadcast(
        (tuple(index), passages["item_id"].combine_chunks())
    )

    def search_partition(batches: Batches) -> Batches:
        (index_fields, item_ids), normalise = broadcast_index.value, _Normaliser()
        for block in split_batches(batches, "text", _BLOCK_BYTES):
            yield from _search_block(
                block, PassageIndex(*index_fields), item_ids, normalise
            )

    matches = materialize(texts.mapInArrow(search_partition, _MATCH_SCHEMA))
    broadcast_index.unpersist()
    return matches


def _find_all_matches(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule, index_characters: int
) -> DataFrame:
    items = benchmark.select(
        F.col("item_id").cast("long").alias("item_id"), valid_utf8_text()
    )
    passages = materialize(
        items.mapInArrow(
            partial(_split_passages, rule=rule), "item_id long, passage string"
        ).distinct()
    )
    [total_chars] = passages.agg(F.sum(F.length("passage"))).first()
    num_shards = math.ceil((total_chars or 0) / index_characters)
    texts = repartition_small_scan(select_id_and_text(docs)).select(
        *row_key(), valid_utf8_text()
    )
    matches = [create_small_dataframe(docs.sparkSession, [], _MATCH_SCHEMA)]
    for shard_id in range(num_shards):
        shard = passages.filter(
            F.pmod(F.xxhash64("item_id", "passage"), F.lit(num_shards)) == shard_id
        ).toArrow()
        if len(shard):
            matches.append(_search_passages(texts, shard, rule))
    return reduce(DataFrame.union, matches)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = DEFAULT_RULE,
    index_characters: int = 2_000_000,
) -> DataFrame:
    """Return each row's ``doc_id`` and its ``matches`` against ``benchmark`` (``item_id``, ``text``); empty if clean.

    There is one match per item, sorted by item id: ``start`` and ``end`` (code points, end exclusive) span all of the
    item's quotes in the document, and ``edits`` is their minimum edit distance. The benchmark is broadcast in shards
    of about ``index_characters`` characters, and each shard requires one scan of the documents.

    Null and empty texts match nothing on either side, long texts are searched in full, and matches never cross
    document boundaries. Duplicate rows get the same result, and items that share an id are treated as one.
    """
    item_matches = (
        _find_all_matches(docs, benchmark, rule, index_characters)
        .groupBy(*ROW_KEY, "item_id")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.min("edits").alias("edits"),
        )
    )
    sorted_matches = F.sort_array(
        F.collect_list(F.struct("item_id", "start", "end", "edits"))
    )
    doc_keys = select_id_and_text(docs).select("doc_id", *row_key())
    joined = doc_keys.join(
        item_matches.groupBy(*ROW_KEY).agg(sorted_matches.alias("matches")),
        ROW_KEY,
        "left",
    )
    return joined.select("doc_id", F.coalesce("matches", F.array()).alias("matches"))


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = DEFAULT_RULE,
    index_characters: int = 2_000_000,
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, for which :func:`find_contamination` finds no match."""
    contaminated = materialize(
        _find_all_matches(docs, benchmark, rule, index_characters)
        .select(*ROW_KEY)
        .distinct()
    )
    return wrap_with_row_key(docs).join(contaminated, ROW_KEY, "anti").select("row.*")
