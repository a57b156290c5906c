"""Labelled unions and null-safe joins on grouping keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostpulse.functions.sql import aliased_columns
from hostpulse.storage import materialize_with_aggregates

BROADCAST_BYTES_SETTING = "spark.hostpulse.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 << 20


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, of a table that may be broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def union_with_label(
    dfs_by_label: Mapping[str | int, DataFrame], label_column: str
) -> DataFrame:
    """Union batch or streaming DataFrames by name, prepending each input's label (a batch number, for example)."""
    return reduce(
        DataFrame.unionByName,
        (
            df.select(F.lit(label).alias(label_column), "*")
            for label, df in dfs_by_label.items()
        ),
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping only the left side's key columns."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        f"{key} <=> {right_key}" for key, right_key in right_keys.items()
    )
    return left.join(right.withColumnsRenamed(right_keys), F.expr(condition), how).drop(
        *right_keys.values()
    )


@dataclass(frozen=True, eq=False)
class GroupStats:
    """A materialized table with one row per group, plus size statistics for choosing a skew-safe join strategy.

    A group's ``weight`` is the number of rows that it will be joined to.
    """

    table: DataFrame
    keys: Sequence[str]
    group_count: int
    widest_row_bytes: int
    total_weight: int
    largest_weight: int

    @classmethod
    def of(cls, table: DataFrame, keys: Sequence[str], weight: str) -> GroupStats:
        materialized_df, stats = materialize_with_aggregates(
            table.selectExpr("*", f"{weight} AS _weight"),
            group_count="count(*)",
            widest_row_bytes=f"coalesce(max(octet_length(to_json(struct({', '.join(table.columns)})))), 1)",
            total_weight="coalesce(sum(_weight), 0)",
            largest_weight="coalesce(max(_weight), 0)",
        )
        return cls(materialized_df, keys, **stats)

    def join(self, df: DataFrame) -> DataFrame:
        """Join the per-group columns onto ``df`` without shuffling a hot key into a single task.

        The table is broadcast if it fits within ``spark.hostpulse.broadcastBytes``. Otherwise only the hot keys,
        which fit within that limit, are broadcast, and the remaining keys use a sort-merge join.
        """
        max_broadcast_rows = max(
            get_broadcast_threshold(df.sparkSession) // self.widest_row_bytes, 1
        )
        if self.group_count <= max_broadcast_rows:
            return null_safe_join(
                df, F.broadcast(self.table.drop("_weight")), self.keys
            )
        is_hot = f"_weight > {self.total_weight // max_broadcast_rows}"
        hot_stats_df = F.broadcast(self.table.filter(is_hot).drop("_weight"))
        cold_stats_df = self.table.filter(f"NOT {is_hot}").drop("_weight").hint("merge")
        cold_rows_df = null_safe_join(df, hot_stats_df, self.keys, "anti")
        return null_safe_join(df, hot_stats_df, self.keys).unionByName(
            null_safe_join(cold_rows_df, cold_stats_df, self.keys)
        )


def with_group_stats(
    df: DataFrame, keys: Sequence[str], **aggregates: str
) -> DataFrame:
    """Add per-group SQL aggregates to each row. Equivalent to a window aggregate, but scales to any group size."""
    stats_df = df.groupBy(*keys).agg(
        *aliased_columns(**aggregates, _group_rows="count(*)")
    )
    return (
        GroupStats.of(stats_df, keys, weight="_group_rows").join(df).drop("_group_rows")
    )
