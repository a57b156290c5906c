"""Five-stage pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes the full output of
the previous stage. The first four filter ``docs`` without modifying rows; the last returns packed segments. See each
operator's documentation for how it handles nulls, duplicate rows and empty tables.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from hostpulse.llm.decontamination import drop_contaminated
from hostpulse.llm.exact_dedup import drop_exact_duplicates
from hostpulse.llm.jobs import read_corpus_table, with_ids_checksum
from hostpulse.llm.language import drop_unidentified, fit_language_model
from hostpulse.llm.packing import pack_documents
from hostpulse.llm.simhash import drop_near_duplicates
from hostpulse.session import build_session
from hostpulse.storage import make_scratch_folder


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters or has an ambiguous language. Null labels are allowed."""
    return drop_unidentified(docs, fit_language_model(docs))


def keep_one_of_equal_texts(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate on exact text, including fully duplicate rows, keeping one row with the largest id."""
    return drop_exact_duplicates(docs)


def keep_one_of_similar_texts(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates, keeping one row with the smallest id per cluster of SimHash fingerprints."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table in ``sf_dir``."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack them into 1,024-token sequences, returning one row per segment with its ids."""
    return with_ids_checksum(pack_documents(docs))


STAGES = [
    ("language_id", keep_identified_languages),
    ("exact_dedup", keep_one_of_equal_texts),
    ("simhash_dedup", keep_one_of_similar_texts),
    ("decontamination", keep_uncontaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Apply ``STAGES`` to the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet.

    Each stage writes to a new subdirectory of ``work_dir``, which defaults to a temporary directory that lasts until
    the application ends.
    """
    work_dir = work_dir or make_scratch_folder(spark)
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{work_dir}/{name}")
        docs = spark.read.parquet(f"{work_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and pack a corpus."
    )
    parser.add_argument(
        "--data",
        required=True,
        help="folder that holds the documents and benchmark tables",
    )
    parser.add_argument(
        "--output", required=True, help="folder for the result of each stage"
    )
    arguments = parser.parse_args()
    run(build_session(), arguments.data, arguments.output)
