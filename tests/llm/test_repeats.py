"""Tests for suffix array construction and repeated substring removal, checked against brute force."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from hostpulse.llm import repeats
from hostpulse.llm.repeats import _find_candidate_segments, remove_repeats
from hostpulse.llm.suffixes import build_suffix_array
from tests.llm.corpus import (
    make_edge_case_rows,
    documents,
    generate_text,
    deterministic_settings,
)


def assert_sorted(data, depth):
    suffix_array = build_suffix_array(np.frombuffer(data, np.uint8), depth).tolist()
    prefixes = [
        data[start : start + depth].ljust(depth, b"\0") for start in suffix_array
    ]
    assert sorted(suffix_array) == list(range(len(data))) and prefixes == sorted(
        prefixes
    )


@given(
    st.lists(
        st.sampled_from([b"a", b"\0", b"\xff", b"ab" * 9, b"a" * 30]), max_size=30
    ),
    st.integers(1, 99),
)
@deterministic_settings
def test_suffixes_are_sorted(parts, depth):
    assert_sorted(b"".join(parts), depth)


def test_suffixes_are_sorted_for_large_repetitive_input():
    text = generate_text(1, 3_000).encode()
    assert_sorted(
        text + text[:9_000] + b"!" + text[9_001:] + b"ab" * 20_000 + text[::-1], 400
    )


def assert_matches_brute_force(spark, rows, length, **options):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    substring_counts = Counter(
        text[i : i + length] for _, text in texts for i in range(len(text) - length + 1)
    )
    expected = []
    for doc_id, text in texts:
        mask = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if substring_counts[text[i : i + length]] > 1:
                mask[i : i + length] = b"\1" * length
        spans = tuple(match.span() for match in re.finditer(b"\1+", mask))
        expected.append(
            (
                doc_id,
                len(text),
                spans,
                bytes(b for b, removed in zip(text, mask, strict=True) if not removed),
            )
        )
    result = remove_repeats(documents(spark, rows), length, **options).collect()
    assert Counter(
        (r.doc_id, r.n_bytes, tuple(map(tuple, r.removed)), r.kept) for r in result
    ) == Counter(expected)


def test_repeat_removal_boundary_cases(spark):
    rows = make_edge_case_rows()
    passage = generate_text("passage", 400)
    long_text = rows[-1][1]
    rows += [
        (1, "<" + passage[:400] + ">"),
        (2, "[" + passage[:400] + "]"),
        (3, "<" + passage[500:899] + ">"),
        (4, "[" + passage[500:899] + "]"),
        (5, passage[1000:1200]),
        (6, passage[1200:1400]),
        (7, passage[1000:1400]),
        (8, "x" * 400),
        (9, "y" * 401),
        (10, "start " + "abcdefg" * 59 + " end"),
        (
            11,
            generate_text("inner", 100, "west")
            + "|"
            + generate_text("inner", 100, "west"),
        ),
        (12, long_text[59_000:64_000]),
        (13, "é" * 3_000),
    ]
    assert_matches_brute_force(spark, rows, 400)


@pytest.mark.parametrize("length", [2, 48])
def test_finds_all_matches_in_skewed_buckets(spark, length):
    rng = random.Random(length)
    common = [generate_text(n, 3 + 3 * n) for n in range(5)]
    rare = [generate_text(f"rare {n}", 3, "south") for n in range(150)]
    rows = [
        (n, "".join(rng.choice(rare) + rng.choice(common) for _ in range(3)))
        for n in range(120)
    ]
    rows += [(7, common[4])] * 60 + [(8, generate_text("a pair", 20, "east"))] * 2
    assert_matches_brute_force(
        spark, rows, length, lane_segments=12 if length > 2 else 200
    )


def test_heavily_duplicated_row_yields_only_two_candidates_per_segment(spark):
    data_expr = f"binary('{generate_text('hot', 30)}') AS data"
    pieces_df = spark.range(500).selectExpr(
        "0L AS id_hash", "0L AS text_hash", "0L AS start", data_expr
    )
    candidate_counts = (
        _find_candidate_segments(pieces_df, 48, level=0, lane_segments=12)
        .groupBy("start")
        .count()
        .collect()
    )
    assert {row["count"] for row in candidate_counts} == {2}


def test_input_batches_are_limited_to_about_one_megabyte(spark, monkeypatch):
    list_segments = repeats._list_segments
    small_batch_rows, large_batch_rows = (
        spark.sparkContext.accumulator(0) for _ in range(2)
    )

    def list_segments_spy(batches, **options):
        for batch in batches:
            (small_batch_rows if batch.nbytes < 1_200_000 else large_batch_rows).add(
                len(batch)
            )
            yield from list_segments([batch], **options)

    monkeypatch.setattr(repeats, "_list_segments", list_segments_spy)
    text_expr = "array_join(transform(sequence(1, 64), n -> sha2(concat(id, ' ', n), 256)), ' ') AS text"
    original_conf = spark.conf.getAll
    remove_repeats(
        spark.range(1_000, numPartitions=1).selectExpr("id AS doc_id", text_expr)
    )
    assert (small_batch_rows.value, large_batch_rows.value) == (1_000, 0)
    assert spark.conf.getAll == original_conf


def test_handles_empty_input(spark):
    assert_matches_brute_force(spark, [], 400)
