"""Tests for language identification, using synthetic languages."""

import numpy as np
import pytest

from hostpulse.llm.language import (
    codeword_distances,
    design_codewords,
    drop_unidentified,
    fit_language_model,
    identify_languages,
)
from tests.llm.corpus import (
    SYLLABLES,
    assert_rows_kept,
    make_edge_case_rows,
    documents,
    generate_text,
)


@pytest.fixture(scope="module")
def model(spark):
    labelled = [
        (n, generate_text(n, 60, language), language)
        for language in SYLLABLES
        for n in range(60)
    ]
    noise = [
        (1, None, "north"),
        (None, generate_text(0, 50), "north"),
        (2, "123", "digits"),
        *make_edge_case_rows(10),
    ]
    return fit_language_model(
        documents(spark, labelled + labelled[:1] * 40 + noise), samples_per_language=40
    )


@pytest.mark.parametrize("languages", [4, 6, 7, 40])
def test_decoding_corrects_single_bit_error(languages):
    codewords = design_codewords(languages)
    for bit in range(codewords.shape[1]):
        margins = 5.0 * codewords
        margins[:, bit] *= -1
        assert codeword_distances(margins, codewords, np.ones(codewords.shape)).argmin(
            axis=1
        ).tolist() == list(range(languages))


def test_unreliable_bits_are_downweighted():
    codewords = np.array([[1, 1], [-1, -1]])
    margins = np.array([[3.0, -4.0]])
    assert codeword_distances(margins, codewords, np.full((2, 2), 0.5)).argmin() == 1
    assert (
        codeword_distances(
            margins, codewords, np.array([[0.9, 0.1], [0.9, 0.1]])
        ).argmin()
        == 0
    )


def test_held_out_texts_are_identified(spark, model):
    rows = [
        (n, generate_text(f"new {n}", 3 + n, language).upper(), language)
        for language in SYLLABLES
        for n in range(50)
    ]
    rows.append(
        (
            None,
            generate_text(1, 200, "south")
            + " "
            + generate_text(2, 100_000, "east") * 5,
            "east",
        )
    )
    result = identify_languages(
        documents(spark, rows * 2).selectExpr("*", "'mine' AS score"), model
    ).collect()
    assert model.languages == tuple(sorted(SYLLABLES)) and len(result) == 2 * len(rows)
    assert np.mean([row.lang == row.lang_pred for row in result]) > 0.99
    assert all(0 < row.score <= 1 for row in result)
    assert {row.lang_pred for row in result if row.doc_id is None} == {"east"}


def test_rejects_non_alphabetic_and_ambiguous_texts(spark):
    ambiguous_rows = [
        (n, generate_text(n, 50), label)
        for label in ("left", "right")
        for n in range(20)
    ]
    model = fit_language_model(
        documents(
            spark,
            ambiguous_rows
            + [(n, generate_text(n, 50, "west"), "west") for n in range(20)],
        )
    )
    valid_row = (6, generate_text("x", 40, "west"))
    docs_df = documents(
        spark,
        [
            (1, None),
            (2, ""),
            (3, "12 – 😀 !"),
            (5, generate_text("x", 40)),
            valid_row,
            valid_row,
        ],
    )
    predictions = {
        row.doc_id: row for row in identify_languages(docs_df, model).collect()
    }
    assert {
        (predictions[n].lang_pred, predictions[n].score, predictions[n].ambiguous)
        for n in (1, 2, 3)
    } == {("und", 0, False)}
    assert predictions[5].ambiguous and predictions[5].score == pytest.approx(
        0.5, abs=0.01
    )
    assert_rows_kept(drop_unidentified(docs_df, model), docs_df, [valid_row, valid_row])


@pytest.mark.parametrize(
    ("label", "expected"), [(None, ("und", 0)), ("only", ("only", 1))]
)
def test_model_with_zero_or_one_language(spark, label, expected):
    docs_df = documents(spark, [(1, "some words", label), (2, "42", label)])
    model = fit_language_model(docs_df)
    assert identify_languages(docs_df, model).orderBy("doc_id")[
        "lang_pred", "score"
    ].collect() == [expected, ("und", 0)]
    assert_rows_kept(drop_unidentified(docs_df, model), docs_df, [(1, "some words")])


def test_handles_empty_input(spark, model):
    assert fit_language_model(documents(spark, [])).languages == ()
    assert identify_languages(documents(spark, []), model).collect() == []
