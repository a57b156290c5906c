"""Test counting quotient filters and exact deduplication against pure-Python reference counts."""

import hashlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from hostpulse.llm.exact_dedup import drop_exact_duplicates, exact_duplicate_groups
from hostpulse.llm.quotient_filter import CountingQuotientFilter
from tests.llm.corpus import (
    assert_rows_kept,
    make_edge_case_rows,
    documents,
    generate_text,
    deterministic_settings,
)

ROWS = [
    *make_edge_case_rows(),
    *((n, generate_text(n % 70, 8)) for n in range(100)),
    *((n, "a hot copy") for n in range(100, 700)),
    *enumerate(["A hot copy", "a hot copy ", "é", "é"], 700),
    (None, "only null ids"),
    (None, "only null ids"),
]


def groups():
    rows_by_text = defaultdict(list)
    for row in ROWS:
        rows_by_text[row[1] or ""].append(row)
    return {
        text: sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0))
        for text, rows in rows_by_text.items()
    }


@given(data=st.data(), bits=st.sampled_from([0, 3, 9, 20, 56]))
@deterministic_settings
def test_filters_of_any_size_merge_losslessly(data, bits):
    counts = st.sampled_from([1, 1, 2, 256, 257, 2**40])
    count_maps = data.draw(
        st.lists(
            st.dictionaries(st.integers(0, 2**bits - 1), counts), min_size=1, max_size=4
        )
    )
    arrays = [
        np.array(sorted(count_map.items()), np.int64).reshape(-1, 2).T
        for count_map in count_maps
    ]
    filters = [
        CountingQuotientFilter.from_bytes(
            CountingQuotientFilter.of(*array, bits).to_bytes()
        )
        for array in arrays
    ]
    merged = zip(*CountingQuotientFilter.merge(filters).items(), strict=True)
    assert list(merged) == sorted(sum(map(Counter, count_maps), Counter()).items())


def test_serialized_filter_is_smaller_than_raw_fingerprints():
    fingerprints = np.unique(np.random.default_rng(0).integers(0, 2**32, 60_000))
    assert (
        len(
            CountingQuotientFilter.of(
                fingerprints, np.ones_like(fingerprints), 32
            ).to_bytes()
        )
        < 3 * 60_000
    )


@pytest.mark.parametrize("fingerprint_bits", [None, 3])
def test_groups_by_exact_bytes_despite_fingerprint_collisions(spark, fingerprint_bits):
    expected = [
        (
            doc_id,
            rows[-1][0],
            len(rows),
            doc_id == rows[-1][0],
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, rows in groups().items()
        for doc_id, _ in rows
    ]
    result_df = exact_duplicate_groups(documents(spark, ROWS), fingerprint_bits)
    assert Counter(map(tuple, result_df.collect())) == Counter(expected)


def test_keeps_one_row_per_duplicate_group(spark):
    docs_df = documents(spark, ROWS)
    assert_rows_kept(
        drop_exact_duplicates(docs_df),
        docs_df,
        [rows[-1] for rows in groups().values()],
    )


def test_no_documents(spark):
    assert exact_duplicate_groups(documents(spark, [])).collect() == []
