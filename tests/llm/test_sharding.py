"""Tests for sharding documents by byte size."""

import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from hostpulse.llm.sharding import shard_documents, write_shards
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    make_edge_case_rows,
    documents,
    generate_text,
)
from tests.support import group_rows, get_physical_plan


def shard_and_validate(spark, rows, partitions=3, **options):
    """Return the sharded rows after checking that each input row appears once and slots are contiguous."""
    sharded_df = shard_documents(
        documents(spark, rows, partitions).withColumn("Shard", F.lit("mine")), **options
    )
    assert not re.search("Python|Arrow", get_physical_plan(sharded_df))
    assert len(re.findall(r"\(\d+\) Exchange", get_physical_plan(sharded_df))) <= 1
    sharded_rows = sharded_df.withColumn("task", F.spark_partition_id()).collect()
    assert Counter((row.doc_id, row.text) for row in sharded_rows) == Counter(rows)
    assert all(
        row.size == len((row.text or "").encode()) + 1
        and row[CONFLICTING_COLUMNS[-1]] == "mine"
        for row in sharded_rows
    )
    for group in group_rows(sharded_rows, "shard").values():
        assert [row.slot for row in group] == list(range(len(group)))
    return sharded_rows


def sum_sizes_by(rows, column):
    return [
        sum(row.size for row in group) for group in group_rows(rows, column).values()
    ]


def test_shards_are_balanced_and_colocate_duplicate_texts(spark):
    rows = [
        (n, generate_text(n % 2_500, 1 + n % 2_500 % 40)) for n in range(3_000)
    ] + make_edge_case_rows(20)
    sharded_rows = shard_and_validate(spark, rows, shards=7, slice_bytes=15_000)
    sizes = sum_sizes_by(sharded_rows, "shard")
    max_group_size = max(sum_sizes_by(sharded_rows, "text"))
    assert (
        len(sizes) == 7
        and max(abs(size - sum(sizes) / 7) for size in sizes) <= max_group_size
    )
    assert all(
        len({row.shard for row in duplicates}) == 1
        for duplicates in group_rows(sharded_rows, "text").values()
    )
    assert max(sum_sizes_by(sharded_rows, "task")) < 1.5 * 15_000
    resharded_rows = shard_and_validate(spark, rows[::-1], partitions=1, shards=7)
    assert Counter(row[:-1] for row in resharded_rows) == Counter(
        row[:-1] for row in sharded_rows
    )


def test_duplicate_rows_exceeding_shard_size_are_split_across_shards(spark):
    rows = [
        (None, "a hot copy") if n % 3 else (n, f"text {n:05}") for n in range(2_400)
    ]
    assert (
        sum_sizes_by(shard_and_validate(spark, rows, tolerance=0), "shard")
        == [2_400 * 11 // 16] * 16
    )


def test_duplicate_texts_exceeding_shard_size_are_split_across_shards(spark):
    rows = [(n, "a hot copy" if n % 3 else f"text {n:05}") for n in range(6_000)]
    sizes = sum_sizes_by(shard_and_validate(spark, rows, tolerance=0), "shard")
    assert sizes == [6_000 * 11 // 16] * 16


@pytest.mark.parametrize(
    "rows", [[], [(1, None)], [(1, "same")] * 40, make_edge_case_rows()], ids=len
)
def test_fewer_texts_than_shards(spark, rows):
    assert all(0 <= row.shard < 16 for row in shard_and_validate(spark, rows))


@pytest.mark.parametrize(
    "rows",
    [[], [(n, generate_text(n, 10)) for n in range(300)] + make_edge_case_rows(20)],
    ids=len,
)
def test_manifest_covers_every_slot(spark, folder, rows):
    manifest_df = write_shards(
        shard_documents(documents(spark, rows), shards=2, slice_bytes=5_000),
        f"{folder}/shards",
    )
    actual, next_slot = [], Counter()
    for file in sorted(manifest_df.collect(), key=lambda file: file.first_slot):
        content = pq.read_table(file.path.removeprefix("file:")).to_pydict()
        assert file.first_slot == next_slot[file.shard] and file.size == sum(
            content["size"]
        )
        next_slot[file.shard] += file.rows
        assert content["slot"] == list(range(file.first_slot, next_slot[file.shard]))
        actual += zip(content["doc_id"], content["text"], strict=True)
    assert Counter(actual) == Counter(rows)
