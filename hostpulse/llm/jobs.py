"""Predefined corpus jobs. Each runs one operator on a full table in a data directory and returns row-level results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hostpulse.llm.decontamination import find_contamination
from hostpulse.llm.exact_dedup import exact_duplicate_groups
from hostpulse.llm.html_text import extract_main_text
from hostpulse.llm.language import fit_language_model, identify_languages
from hostpulse.llm.markov import bootstrap_samples, fit_randomness_model
from hostpulse.llm.packing import pack_documents
from hostpulse.llm.repeats import remove_repeats
from hostpulse.llm.secret_scan import PATTERN_RULES, RANDOM_KIND, scan_secrets
from hostpulse.llm.sharding import shard_documents
from hostpulse.llm.simhash import near_duplicate_groups
from hostpulse.llm.warc import read_warc, write_warc
from hostpulse.session import repartition_small_scan
from hostpulse.sources.tables import table_path
from hostpulse.storage import make_scratch_folder


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``pages`` or ``benchmark`` table from ``data_dir``, including any extra columns."""
    return spark.read.parquet(table_path(data_dir, name))


def with_ids_checksum(pieces: DataFrame) -> DataFrame:
    """Add a CRC-32 checksum of each packed piece's token ids so that a trainer can verify the data it loads."""
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token training sequences and return the position of each piece."""
    return with_ids_checksum(pack_documents(read_corpus_table(spark, data_dir))).drop(
        "ids"
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding a third of them (``held_out``) from training for evaluation."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = read_corpus_table(spark, data_dir).select(
        "doc_id", "text", "lang", held_out.eqNullSafe(True).alias("held_out")
    )
    model = fit_language_model(docs.filter("NOT held_out"))
    return identify_languages(repartition_small_scan(docs), model).select(
        "doc_id", "held_out", "lang_pred", "score", "ambiguous"
    )


def archived_pages(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all pages to WARC files in ``folder``, deduplicating payloads, and read back the record metadata."""
    folder = folder or make_scratch_folder(spark)
    write_warc(read_corpus_table(spark, data_dir, "pages"), folder)
    return read_warc(spark, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def repeats_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 400-byte substrings and return per-document removal counts and a hash of the remaining text."""
    return remove_repeats(read_corpus_table(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash of 3-word shingles and its near-duplicate group (Hamming distance <= 2)."""
    groups = near_duplicate_groups(read_corpus_table(spark, data_dir))
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts by kind and ``kind:start:end`` spans, without exposing secret values.

    ``base_sha256`` covers only pattern matches, so it does not change when the Markov models are retrained.
    """

    def count_secrets(kind: str) -> Column:
        return (
            F.size(F.filter("secrets", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    return scan_secrets(
        repartition_small_scan(docs), fit_randomness_model(bootstrap_samples(docs))
    ).select(
        "doc_id",
        *(count_secrets(rule.kind) for rule in PATTERN_RULES),
        F.sha2(
            format_spans(F.filter("secrets", lambda span: span.kind != RANDOM_KIND)),
            256,
        ).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        count_secrets(RANDOM_KIND),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of matched benchmark items, and matches with positions."""
    contamination = find_contamination(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    item_count = F.size("matches").cast("long")
    return contamination.select(
        "doc_id",
        (item_count > 0).alias("contaminated"),
        item_count.alias("n_items"),
        "matches",
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a document manifest for 16 byte-balanced shards. This strategy defines no reassignment for a 17th."""
    return shard_documents(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    ).selectExpr(
        "doc_id",
        "size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as plain text, along with its length in code points."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages")).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and whether deduplication keeps the document."""
    return exact_duplicate_groups(read_corpus_table(spark, data_dir))


JOBS = (
    archived_pages,
    main_texts,
    predicted_languages,
    exact_duplicates,
    near_duplicates,
    repeats_removed,
    secret_spans,
    benchmark_overlap,
    balanced_shards,
    packed_pieces,
)
