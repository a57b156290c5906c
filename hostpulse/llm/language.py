"""Language identification by error-correcting output codes with loss-weighted decoding (Escalera et al., 2008).

Each language has a codeword. Each bit splits the languages into two classes and has a binary naive Bayes classifier
over hashed byte n-grams. The predicted language is the one whose codeword is nearest to the classifiers' margins,
with each bit weighted by its accuracy on that language's training texts.
"""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostpulse.llm.arrays import (
    Batches,
    to_binary_array,
    byte_view,
    ngram_hashes,
    runs,
    split_words,
    iter_text_chunks,
)
from hostpulse.llm.tables import valid_utf8_text, materialize
from hostpulse.session import create_small_dataframe

UNDETERMINED = "und"
MAX_LANGUAGES = 512

_NGRAM_LENGTHS = (1, 2, 3, 4, 5)
_BUCKET_BITS = 17
# Extra zero-weight bucket for n-grams that would cross a word boundary.
_NO_NGRAM = 1 << _BUCKET_BITS
_BLOCK_BYTES = 2 << 20
_MAX_EXHAUSTIVE_LANGUAGES = 6
# Fraction of an n-gram's overall frequency added to every language, to limit the influence of any single n-gram.
_SMOOTHING = 0.01


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """``codewords`` (+1 or -1) and ``reliability`` have shape (languages, bits); ``weights`` is (bits, buckets)."""

    languages: tuple[str, ...]
    codewords: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray


def design_codewords(num_languages: int) -> np.ndarray:
    """Build an exhaustive code for a few languages; otherwise pick the best-separated of several random codes."""
    if num_languages <= _MAX_EXHAUSTIVE_LANGUAGES:
        split_masks = np.arange(1, 1 << max(num_languages - 1, 0))
        return (split_masks >> np.arange(num_languages)[:, None] & 1) * 2 - 1
    balanced_code = np.tile(
        np.arange(num_languages)[:, None] % 2 * 2 - 1,
        math.ceil(10 * math.log2(num_languages)),
    )
    rng = np.random.default_rng(0)
    candidates = (rng.permuted(balanced_code, axis=0) for _ in range(100))
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(num_languages, 1)].max(),
    )


def codeword_distances(
    margins: np.ndarray, codewords: np.ndarray, reliability: np.ndarray
) -> np.ndarray:
    """Return the reliability-weighted logistic loss against each codeword, with shape (texts, languages)."""
    positive_loss = np.logaddexp(0, -margins)
    negative_loss = np.logaddexp(0, margins)
    return (
        positive_loss @ (reliability * (codewords > 0)).T
        + negative_loss @ (reliability * (codewords < 0)).T
    )


class _HashedNgrams:
    """N-gram features for a block of texts, extracted within lowercased words and hashed once per distinct word."""

    def __init__(self, texts: pa.Array) -> None:
        data, bounds = byte_view(pc.utf8_lower(texts))
        is_word_byte = (data >= 0x80) | ((data >= ord("a")) & (data <= ord("z")))
        normalized = to_binary_array(
            np.where(is_word_byte, data, np.uint8(ord(" "))), bounds
        ).view(pa.string())
        words, self._text_of_word = split_words(normalized)
        encoded = words.dictionary_encode()
        vocab_bytes, self._bounds = byte_view(
            pc.binary_join_element_wise(" ", encoded.dictionary, " ", "")
        )
        self._text_count = len(texts)
        self._words = encoded.indices.to_numpy().astype(np.intp)
        remaining_bytes = np.repeat(
            self._bounds[1:], np.diff(self._bounds)
        ) - np.arange(len(vocab_bytes))
        self._buckets = np.full(
            (len(_NGRAM_LENGTHS), len(vocab_bytes)), _NO_NGRAM, np.intp
        )
        for buckets, length in zip(self._buckets, _NGRAM_LENGTHS, strict=True):
            hashes = ngram_hashes(vocab_bytes, length) >> np.uint64(64 - _BUCKET_BITS)
            buckets[: len(hashes)] = hashes
            buckets[remaining_bytes < length] = _NO_NGRAM

    def counts(self) -> np.ndarray:
        """Return the n-gram count per bucket across all texts."""
        occurrences = np.repeat(np.bincount(self._words), np.diff(self._bounds))
        return sum(
            np.bincount(buckets, occurrences, _NO_NGRAM + 1)
            for buckets in self._buckets
        )[:_NO_NGRAM]

    def margins(self, weights: np.ndarray) -> np.ndarray:
        """Return log odds with shape (texts, bits), scaled down because n-grams of different lengths overlap."""
        margins = np.zeros((self._text_count, len(weights)))
        text_starts, _ = runs(self._text_of_word)
        for bit, bit_weights in enumerate(weights):
            word_scores = np.add.reduceat(
                bit_weights.take(self._buckets).sum(axis=0),
                self._bounds[:-1],
                dtype=float,
            )
            margins[self._text_of_word[text_starts], bit] = np.add.reduceat(
                word_scores.take(self._words), text_starts
            )
        return margins / len(_NGRAM_LENGTHS)


def _compute_margins(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    margins = np.zeros((len(texts), len(weights)))
    for rows, chunk in iter_text_chunks(texts, _BLOCK_BYTES):
        margins[rows] += _HashedNgrams(chunk).margins(weights)
    return margins


def _sample_training_docs(docs: DataFrame, samples_per_language: int) -> DataFrame:
    labelled = docs.select(
        "doc_id", F.col("lang").cast("string").alias("lang"), valid_utf8_text()
    )
    language_counts = (
        labelled.filter("lang IS NOT NULL")
        .groupBy("lang")
        .count()
        .take(MAX_LANGUAGES + 1)
    )
    if len(language_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    fractions = [
        (language, samples_per_language / count) for language, count in language_counts
    ]
    uniform_hash = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 52)) / (1 << 52)
    return (
        labelled.join(
            F.broadcast(
                create_small_dataframe(
                    docs.sparkSession, fractions, "lang string, share double"
                )
            ),
            "lang",
        )
        .filter((uniform_hash < F.col("share")) & (F.col("text") != ""))
        .select("lang", "text")
        .distinct()
    )


def _count_ngrams(batches: Batches) -> Batches:
    totals: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(_NO_NGRAM))
    for batch in batches:
        for language in batch["lang"].unique():
            for _, chunk in iter_text_chunks(
                batch["text"].filter(pc.equal(batch["lang"], language)), _BLOCK_BYTES
            ):
                totals[language.as_py()] += _HashedNgrams(chunk).counts()
    for language, counts in totals.items():
        buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(buckets)),
                "bucket": buckets,
                "n": counts[buckets],
            }
        )


def _fit_bit_classifier(frequencies: np.ndarray, is_positive: np.ndarray) -> np.ndarray:
    """Return log ratios of n-gram frequencies for a bit's two classes, centred between the two closest languages."""
    mean_freq = frequencies.mean(axis=0)
    floor = _SMOOTHING * mean_freq + mean_freq[mean_freq > 0].min()
    weights = np.log(frequencies[is_positive].mean(axis=0) + floor) - np.log(
        frequencies[~is_positive].mean(axis=0) + floor
    )
    mean_scores = frequencies @ weights
    return (
        weights
        - (mean_freq > 0)
        * (mean_scores[is_positive].min() + mean_scores[~is_positive].max())
        / 2
    )


def _measure_reliability(sample: DataFrame, model: LanguageModel) -> np.ndarray:
    """Compute each bit's accuracy on each language's texts, normalized to sum to 1 per language."""
    languages = pa.array(model.languages)
    codewords = model.codewords
    weights_bc = sample.sparkSession.sparkContext.broadcast(model.weights)

    def count_correct_bits(batches: Batches) -> Batches:
        correct_counts = np.zeros(codewords.shape, np.int64)
        for batch in batches:
            labels = pc.index_in(batch["lang"], languages).to_numpy()
            np.add.at(
                correct_counts,
                labels,
                _compute_margins(batch["text"], weights_bc.value) * codewords[labels]
                > 0,
            )
        yield pa.record_batch(
            {"cell": np.arange(correct_counts.size), "n": correct_counts.ravel()}
        )

    train_docs = sample.filter(F.col("lang").isin(*model.languages))
    correct_counts = np.ones(codewords.shape)
    for cell, count in (
        train_docs.mapInArrow(count_correct_bits, "cell long, n long")
        .groupBy("cell")
        .sum("n")
        .collect()
    ):
        correct_counts.flat[cell] += count
    return correct_counts / correct_counts.sum(axis=1, keepdims=True)


def fit_language_model(
    docs: DataFrame, samples_per_language: int = 5_000
) -> LanguageModel:
    """Train a ``lang`` classifier on a hash-based sample of about ``samples_per_language`` full texts per language.

    Rows without ``lang`` or text are skipped, and texts are deduplicated. Only n-gram counts reach the driver: at
    most 2^17 for each of up to ``MAX_LANGUAGES`` languages. If no row is usable, the model has no languages.
    """
    sample = materialize(_sample_training_docs(docs, samples_per_language))
    partial_counts = sample.mapInArrow(
        _count_ngrams, "lang string, bucket long, n double"
    )
    counts = (
        partial_counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    )
    languages = counts["lang"].unique().sort()
    frequencies = np.zeros((len(languages), _NO_NGRAM + 1), np.float32)
    frequencies[
        pc.index_in(counts["lang"], languages).to_numpy(), counts["bucket"].to_numpy()
    ] = counts["n"].to_numpy()
    frequencies /= frequencies.sum(axis=1, keepdims=True)
    codewords = design_codewords(len(languages))
    weights = np.array(
        [_fit_bit_classifier(frequencies, bit > 0) for bit in codewords.T], np.float32
    )
    model = LanguageModel(
        tuple(languages.to_pylist()), codewords, weights, np.ones(codewords.shape)
    )
    return (
        replace(model, reliability=_measure_reliability(sample, model))
        if len(weights)
        else model
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_odds: float = 1.5
) -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` to each row, based only on its full ``text``.

    A text is ambiguous if the nearest codeword is less than ``min_odds`` times as likely as the next; ties go to
    the first language in sort order. Null texts and texts without letters get ``und`` with score 0, as do all texts
    if the model has no languages. Input columns with these three names are replaced. No shuffle is required.
    """
    labels = pa.array([*model.languages, UNDETERMINED])
    codewords = model.codewords
    reliability = model.reliability
    weights_bc = docs.sparkSession.sparkContext.broadcast(model.weights)

    @F.arrow_udf("struct<lang_pred: string, score: double, ambiguous: boolean>")
    def predict(texts: pa.Array) -> pa.Array:
        distances = codeword_distances(
            _compute_margins(texts, weights_bc.value), codewords, reliability
        )
        # Codewords differ in about half their bits, so twice the difference in distance estimates the log odds.
        likelihoods = np.exp(2 * (distances.min(axis=1, keepdims=True) - distances))
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        predictions = {
            "lang_pred": labels.take(
                np.where(has_letter, distances.argmin(axis=1), len(codewords))
            ),
            "score": has_letter / likelihoods.sum(axis=1),
            "ambiguous": has_letter & ((likelihoods * min_odds > 1).sum(axis=1) > 1),
        }
        return pa.record_batch(predictions).to_struct_array()

    defaults = {
        "lang_pred": F.lit(UNDETERMINED),
        "score": F.lit(0.0),
        "ambiguous": F.lit(False),
    }
    if not model.languages:
        return docs.withColumns(defaults)
    # Marked non-deterministic only so that a downstream filter reuses the prediction instead of re-evaluating the UDF.
    scored = docs.select(
        F.struct("*").alias("row"),
        predict.asNondeterministic()(valid_utf8_text()).alias("verdict"),
    )
    passthrough_columns = [
        F.col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in defaults
    ]
    return scored.select(*passthrough_columns, "verdict.*")


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_odds: float = 1.5
) -> DataFrame:
    """Drop rows whose language is undetermined or ambiguous, leaving the remaining rows unchanged.

    If the model has no languages, only null texts and texts without letters are dropped.
    """
    if not model.languages:
        return docs.filter(valid_utf8_text().rlike(r"\p{L}"))
    scored = identify_languages(
        docs.select(F.struct("*").alias("document"), "text"), model, min_odds
    )
    return scored.filter("score > 0 AND NOT ambiguous").select("document.*")
