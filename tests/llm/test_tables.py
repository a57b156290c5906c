"""Tests for materialized intermediate tables and salted joins."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from hostpulse.llm.tables import salted_join, materialize
from hostpulse.storage import get_shared_folder
from tests.support import settings

NO_BROADCAST_OR_AQE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.enabled": "false",
}


def test_materialize_writes_to_shared_folder(spark):
    materialized_df = materialize(spark.range(5))
    assert materialized_df.count() == 5
    assert all(
        get_shared_folder(spark).removeprefix("file:") in file
        for file in materialized_df.inputFiles()
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi"])
def test_salted_join_matches_plain_join_and_spreads_hot_key(spark, how):
    df = spark.range(30_000).selectExpr("id", "if(id % 3 = 0, -1, id div 2) AS word")
    counts_df = materialize(df.groupBy("word").count().filter("count > 1"))
    with settings(spark, NO_BROADCAST_OR_AQE_CONF):
        joined_df = salted_join(
            df, counts_df, ["word"], "count", ["id"], how
        ).withColumn("task", F.spark_partition_id())
        result = joined_df.collect()
    assert sorted(row[:-1] for row in result) == sorted(
        df.join(counts_df, "word", how).collect()
    )
    assert max(Counter(row.task for row in result if row.word == -1).values()) < 3_500


def test_salted_join_spreads_identical_rows_across_partitions(spark):
    df = spark.range(0, 30_000, numPartitions=30).selectExpr("7L AS id", "-1L AS word")
    counts_df = materialize(df.groupBy("word").count())
    with settings(spark, NO_BROADCAST_OR_AQE_CONF):
        partition_sizes = Counter(
            salted_join(df, counts_df, ["word"], "count", ["id"])
            .select(F.spark_partition_id())
            .collect()
        )
    assert partition_sizes.total() == 30_000 and max(partition_sizes.values()) <= 10_000
