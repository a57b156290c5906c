"""Test the q-gram filter against brute-force edit distances, and decontamination on synthetic benchmark items."""

import random

import numpy as np
import pytest

from hostpulse.llm.decontamination import (
    MatchRule,
    drop_contaminated,
    find_contamination,
)
from hostpulse.llm.qgram_filter import PassageIndex
from tests.llm.corpus import (
    assert_rows_kept,
    make_edge_case_rows,
    documents,
    generate_text,
)
from tests.support import make_df


def min_substring_edit_distance(passage, text):
    """Return the minimum edit distance between ``passage`` and any substring of ``text``."""
    row = [0] * (len(text) + 1)
    for i, passage_char in enumerate(passage, 1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (passage_char != text_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def apply_random_edits(rng, text, num_edits):
    removed, inserted = rng.choice([(0, 1), (1, 0), (1, 1), (None, None)])
    for _ in range(num_edits):
        position = rng.randrange(len(text))
        delete_len, insert_len = (
            (rng.randint(0, 1), rng.randint(0, 1))
            if removed is None
            else (removed, inserted)
        )
        text = (
            text[:position]
            + rng.choice("abcd") * insert_len
            + text[position + delete_len :]
        )
    return text


def to_code_points(text):
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def make_benchmark_df(spark, items):
    return make_df(
        spark,
        "item_id long, text string",
        [{"item_id": n, "text": text} for n, text in items],
    )


@pytest.mark.parametrize("seed", range(12))
def test_filter_finds_exactly_the_passages_within_edit_budget(seed):
    rng = random.Random(seed)
    passages = ["".join(rng.choices("abcd", k=rng.randint(8, 44))) for _ in range(12)]
    text = (
        "#" * 9
        + "".join(
            apply_random_edits(rng, passage, rng.randint(0, 7)) for passage in passages
        )
        + "#" * 9
    )
    index = PassageIndex.of(passages, gram=4, error_rate=0.16)
    min_edits = {}
    for passage_id, start, end, edits in index.search(to_code_points(text)).tolist():
        assert (
            min_substring_edit_distance(passages[passage_id], text[start:end]) <= edits
        )
        min_edits[passage_id] = min(edits, min_edits.get(passage_id, edits))
    distances = {
        passage_id: min_substring_edit_distance(passage, text)
        for passage_id, passage in enumerate(passages)
    }
    assert min_edits == {
        passage_id: edits
        for passage_id, edits in distances.items()
        if edits <= index.budgets[passage_id]
    }


def test_repetitive_text_is_fully_searched():
    matches = PassageIndex.of(["a" * 64], gram=8, error_rate=0.1).search(
        to_code_points("#" * 9 + "a" * 40_000 + "#" * 9)
    )
    assert np.diff(np.unique([9, *matches[:, 1], 40_009 - 64])).max() < 64


def test_detects_contaminated_documents_and_keeps_clean_ones(spark):
    items = [
        (n, generate_text(f"item {n}", 18 + 15 * n, "east").capitalize() + ".")
        for n in range(6)
    ]
    texts = [text for _, text in items]
    contaminated = {
        0: "Straße 😀, " * 3 + texts[0] + " And more.",
        1: generate_text(1, 50) + " " + texts[1].upper().replace(" ", "!!\n"),
        2: apply_random_edits(random.Random(2), texts[2], len(texts[2]) // 20),
        3: generate_text(3, 43_700)[: (1 << 18) - 150]
        + " "
        + texts[3]
        + generate_text(3, 20_000),
        4: texts[4][100:330],
    }
    clean = [
        *make_edge_case_rows(),
        (10, texts[0][:60]),
        (11, texts[0][60:]),
        (12, "Yes. " + generate_text(12, 500, "east")),
    ]
    docs_df = documents(
        spark,
        [*contaminated.items(), (1, contaminated[1]), *clean, (4, "a reused id")],
        partitions=1,
    )
    benchmark_df = make_benchmark_df(
        spark, [*items, items[0], (7, None), (8, ""), (None, "Yes.")]
    )
    rows = find_contamination(docs_df, benchmark_df, index_characters=2_000).collect()
    assert len(rows) == docs_df.count()
    assert sorted(
        (row.doc_id, match.item_id) for row in rows for match in row.matches
    ) == sorted((n, n) for n in [*contaminated, 1])
    [match] = next(row.matches for row in rows if row.doc_id == 0)
    assert match.edits == 0 and contaminated[0][match.start : match.end] == texts[
        0
    ].rstrip(".")
    assert_rows_kept(
        drop_contaminated(docs_df, benchmark_df), docs_df, [*clean, (4, "a reused id")]
    )


def min_partial_match_edit_distance(passage, text, min_length, error_rate):
    """Return the minimum edit distance between a substring of ``passage`` and a substring of ``text``.

    Only passage substrings of at least ``min_length`` that match within ``error_rate`` count. Return None if none do.
    """
    code_points = to_code_points(text)
    positions = np.arange(len(text) + 1)
    distances = []
    for start in range(len(passage) - min_length + 1):
        row = np.zeros(len(positions), int)
        for length, passage_char in enumerate(passage[start:], 1):
            row = np.append(
                length,
                np.minimum(row[:-1] + (code_points != ord(passage_char)), row[1:] + 1),
            )
            row = np.minimum.accumulate(row - positions) + positions
            if length >= min_length and row.min() <= length * error_rate:
                distances.append(row.min())
    return min(distances, default=None)


@pytest.mark.parametrize("seed", range(12))
def test_filter_finds_exactly_the_partial_matches_within_error_rate(seed):
    rng = random.Random(seed)
    passages = ["".join(rng.choices("abcd", k=rng.randint(30, 90))) for _ in range(10)]
    # Build synthetic text from random excerpts with random edits.
    excerpts = [
        passage[rng.randrange(len(passage) - 25) :][: rng.randint(22, 70)]
        for passage in passages
    ]
    text = (
        "#" * 12
        + "".join(
            apply_random_edits(rng, excerpt, rng.randint(0, 10)) for excerpt in excerpts
        )
        + "#" * 12
    )
    matches = PassageIndex.of(passages, gram=4, error_rate=0.16, stretch=28).search(
        to_code_points(text)
    )
    for passage_id, passage in enumerate(passages):
        assert min(
            matches[matches[:, 0] == passage_id, 3], default=None
        ) == min_partial_match_edit_distance(passage, text, 28, 0.16)


def test_detects_quote_at_every_offset(spark):
    items = [generate_text("short item", 60), generate_text("long item", 800)]
    quotes = [
        (item_id, item[start : start + length])
        for item_id, item in enumerate(items)
        for length in (80, 128)
        for start in range(len(item) - length + 1)
    ]
    padding = generate_text("around", 8, "west")
    texts = dict(enumerate(f"{padding} {quote} {padding}" for _, quote in quotes))
    clean = [
        (-1, f"{padding} {items[0][100:140]} {padding}"),
        (-2, generate_text("unrelated", 2_000)),
    ]
    docs_df = documents(spark, [*texts.items(), *clean])
    benchmark_df = make_benchmark_df(spark, enumerate(items))
    matches_by_doc = {
        row.doc_id: [
            (match.item_id, texts[row.doc_id][match.start : match.end].strip())
            for match in row.matches
        ]
        for row in find_contamination(docs_df, benchmark_df)
        .filter("doc_id >= 0")
        .collect()
    }
    assert [
        n
        for n, (item_id, quote) in enumerate(quotes)
        if matches_by_doc[n] != [(item_id, quote.strip())]
    ] == []
    assert_rows_kept(drop_contaminated(docs_df, benchmark_df), docs_df, clean)


def test_empty_tables(spark):
    rows = [(1, generate_text(1, 30))]
    assert (
        find_contamination(
            documents(spark, []), make_benchmark_df(spark, rows)
        ).collect()
        == []
    )
    assert find_contamination(
        documents(spark, rows), make_benchmark_df(spark, [])
    ).collect() == [(1, [])]


def test_rejects_error_rate_too_high_for_qgram_lemma():
    with pytest.raises(ValueError, match="error_rate"):
        MatchRule(error_rate=0.2)
