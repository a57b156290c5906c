"""Tests for the built-in corpus jobs and the pipeline, using the sample tables and edge cases."""

import hashlib
import html
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from hostpulse.llm import jobs, jobs_sql
from hostpulse.llm.__main__ import main
from hostpulse.llm.tokens import load_tokenizer
from tests.llm.corpus import (
    SYLLABLES,
    assert_rows_kept,
    make_edge_case_rows,
    documents,
    generate_text,
)
from tests.llm.test_decontamination import make_benchmark_df
from tests.llm.test_secret_scan import find_reference_spans
from tests.llm.test_simhash import simhash
from tests.support import assert_same_rows, run_sql


def table(data_dir, name, key_col, value_col):
    return {
        row[key_col]: row[value_col]
        for row in pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
    }


@pytest.fixture(scope="module")
def texts(tiny_data):
    return table(tiny_data, "documents", "doc_id", "text")


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (jobs.exact_duplicates, jobs_sql.EXACT_DUPLICATES),
        (jobs.archived_pages, jobs_sql.ARCHIVED_PAGES),
    ],
    ids=["exact duplicates", "archived pages"],
)
def test_job_matches_reference_sql(spark, small_data, job, sql):
    assert_same_rows(job(spark, small_data), run_sql(sql, small_data))


def test_packed_piece_checksums_match_token_ids(spark, tiny_data, texts):
    tokenizer = load_tokenizer()
    ids = {
        n: np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4")
        for n, text in texts.items()
    }
    pieces = jobs.packed_pieces(spark, tiny_data).collect()
    assert all(
        p.ids_crc32 == zlib.crc32(ids[p.doc_id][p.start : p.start + p.length])
        for p in pieces
    )
    assert sum(p.length for p in pieces) == sum(map(len, ids.values()))
    assert max(p.offset + p.length for p in pieces) == 1024


def test_held_out_language_accuracy(spark, small_data):
    labels = table(small_data, "documents", "doc_id", "lang")
    rows = jobs.predicted_languages(spark, small_data).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        n: zlib.crc32(b"%d" % n) % 3 == 1 for n in labels
    }
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.98
    )


def test_repeat_removal_strips_all_bytes_from_duplicate_documents(
    spark, tiny_data, texts
):
    text_counts = Counter(texts.values())
    for row in jobs.repeats_removed(spark, tiny_data).collect():
        data = texts[row.doc_id].encode()
        assert (row.n_removed == 0) == (
            row.kept_sha256 == hashlib.sha256(data).hexdigest()
        )
        if text_counts[texts[row.doc_id]] > 1 and len(data) >= 400:
            assert (row.n_bytes, row.n_removed, row.n_spans) == (
                len(data),
                len(data),
                1,
            )


def test_fingerprints_are_hex_encoded(spark, tiny_data, texts):
    actual = {
        row.doc_id: row.fingerprint
        for row in jobs.near_duplicates(spark, tiny_data).collect()
    }
    assert actual == {doc_id: f"{simhash(text):016x}" for doc_id, text in texts.items()}


def test_secret_scan_reports_only_pattern_matches_in_prose(spark, small_data):
    texts = table(small_data, "documents", "doc_id", "text")
    for row in jobs.secret_spans(spark, small_data).collect():
        spans = find_reference_spans(texts[row.doc_id])
        serialized = ",".join("{}:{}:{}".format(*span) for span in spans)
        assert (row.spans, row.base_sha256) == (
            serialized,
            hashlib.sha256(serialized.encode()).hexdigest(),
        )
        assert row.n_assign + row.n_access + row.n_hex == len(spans)


def test_flags_only_documents_containing_a_benchmark_item(spark, small_data):
    items = [
        text.casefold()
        for text in table(small_data, "benchmark", "item_id", "text").values()
    ]
    texts = table(small_data, "documents", "doc_id", "text")
    expected = {
        doc_id: any(item in text.casefold() for item in items)
        for doc_id, text in texts.items()
    }
    actual = {
        row.doc_id: row.contaminated
        for row in jobs.benchmark_overlap(spark, small_data).collect()
    }
    assert actual == expected and any(expected.values())


def test_cli_writes_shard_manifest(spark, tiny_data, texts, folder):
    main(["balanced_shards", "--data", tiny_data, "--output", folder], spark)
    rows = spark.read.parquet(folder).collect()
    assert {row.doc_id: row.text_crc32 for row in rows} == {
        n: zlib.crc32(text.encode()) for n, text in texts.items()
    }
    assert {(row.law, row.shard, row.grown_shard) for row in rows} == {
        ("bytes", n, None) for n in range(16)
    }


def test_main_texts_extracts_article_content(spark, small_data):
    def extract_article(page):
        parts = re.split(
            r"</?(?:p|h1)>",
            re.sub("<b>|<br>", "", re.search("(?s)<article>(.*)</article>", page)[1]),
        )
        return "\n\n".join(
            " ".join(html.unescape(part).split()) for part in parts if part.strip()
        )

    expected = {
        n: extract_article(page)
        for n, page in table(small_data, "pages", "page_id", "html").items()
    }
    actual = {
        row.page_id: (row.text, row.n_chars)
        for row in jobs.main_texts(spark, small_data).collect()
    }
    assert actual == {n: (text, len(text)) for n, text in expected.items()}


def test_each_pipeline_stage_drops_expected_rows(spark, folder):
    item = generate_text("item", 40)
    original = generate_text("original", 700)
    clean = [
        (100 * k + n, generate_text(n, 80, language), language)
        for k, language in enumerate(SYLLABLES)
        for n in range(12)
    ]
    edge_cases = make_edge_case_rows(3_000)
    blank_rows = [row for row in edge_cases if not (row[1] or "").strip()]
    edge_cases = [row for row in edge_cases if row[0] != 2**63 - 1]
    dropped = {
        "language_id": blank_rows,
        "exact_dedup": [(1_000, original), edge_cases[5]],
        "simhash_dedup": [(1_002, original.upper())],
        "decontamination": [(1_003, f"{generate_text('before', 60)} {item}")],
    }
    rows = [
        *clean,
        *edge_cases,
        (1_000, original),
        (1_001, original),
        *dropped["simhash_dedup"],
        *dropped["decontamination"],
    ]
    docs_df = documents(spark, rows)
    docs_df.write.parquet(f"{folder}/documents.parquet")
    make_benchmark_df(spark, [(1, item)]).write.parquet(f"{folder}/benchmark.parquet")
    pieces = corpus_pipeline.run(spark, folder, f"{folder}/work").collect()
    remaining = Counter(row[:2] for row in rows)
    for stage_name, _ in corpus_pipeline.STAGES[:-1]:
        remaining -= Counter(dropped[stage_name])
        assert_rows_kept(
            spark.read.parquet(f"{folder}/work/{stage_name}"),
            docs_df,
            list(remaining.elements()),
        )
    assert Counter(p.doc_id for p in pieces if p.start == 0) == Counter(
        doc_id for doc_id, _ in remaining.elements()
    )


def test_pipeline_stages_tolerate_invalid_utf8(spark, folder):
    # Deliberately corrupted text.
    docs_df = documents(spark, [(1, "some words", "north")]).withColumn(
        "text", F.expr("text || string(X'FFC3')")
    )
    make_benchmark_df(spark, [(1, generate_text("item", 40))]).write.parquet(
        f"{folder}/benchmark.parquet"
    )
    for stage in (
        corpus_pipeline.keep_identified_languages,
        corpus_pipeline.keep_uncontaminated,
    ):
        assert (
            stage(spark, docs_df, folder)
            .filter("endswith(binary(text), X'FFC3')")
            .count()
            == 1
        )
    assert corpus_pipeline.pack_sequences(spark, docs_df, folder).count() == 1


def test_pipeline_handles_empty_tables(spark, folder):
    documents(spark, []).write.parquet(f"{folder}/documents.parquet")
    make_benchmark_df(spark, []).write.parquet(f"{folder}/benchmark.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []
