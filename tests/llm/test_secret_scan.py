"""Tests for secret scanning. All credentials in this file are fake test data."""

import random
import re
import string

import pytest

from hostpulse.llm.markov import bootstrap_samples, fit_randomness_model
from tests.llm.corpus import documents, generate_text
from tests.support import make_df

REFERENCE_RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
]

IDENTIFIERS = """
    getElementsByTagName AbstractSingletonProxyFactoryBean internationalization MAX_UPLOAD_CHUNK_BYTES
    /usr/share/zoneinfo/Europe/Berlin compute_monthly_invoice_totals XMLHttpRequestUpload 4111111111111111
    quarterly-sales-report-2024 responsibilities Donaudampfschifffahrtsgesellschaft ------------------------
    kubernetes-dashboard-metrics UnsupportedEncodingException backup_20240131_final shouldRenderEmptyBasket
""".split()


@pytest.fixture(scope="module")
def model(spark):
    return fit_randomness_model(
        bootstrap_samples(
            documents(spark, [(n, generate_text(n, 200)) for n in range(20)])
        )
    )


def find_reference_spans(text):
    spans = [
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, pattern, group, min_length) in enumerate(REFERENCE_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return tuple((kind, start, end) for start, _, kind, end in sorted(spans))


def test_randomness_scores_reflect_training_labels(spark):
    labelled = [("abab", True), ("aabb", False), (None, True), ("bbbb", None)] * 50
    samples_df = make_df(
        spark,
        "value string, is_random boolean",
        [{"value": v, "is_random": r} for v, r in labelled],
    )
    model = fit_randomness_model(samples_df)
    random_score, non_random_score = (
        spark.range(1)
        .selectExpr(model.score("'ababab'"), model.score("'aaabbb'"))
        .first()
    )
    assert random_score > 0 > non_random_score and not any(
        fit_randomness_model(samples_df.limit(0)).log_ratios
    )
