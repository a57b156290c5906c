"""Parquet streaming sinks with exactly-once semantics.

Writes are idempotent: each micro-batch overwrites its own subdirectory. When Spark retries a micro-batch after a
failure, it replays the same rows with the same batch ID, so no rows are lost or duplicated.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from hostpulse.storage import list_folder, exists, make_folder
from hostpulse.streaming.runner import (
    StreamOutput,
    compute_partition_count,
    run_outputs,
)

SNAPSHOT_INTERVAL = 64


class AppendTable:
    """An append-only table containing the rows of all micro-batches."""

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df.write.parquet(f"{self._path}/micro_batch={batch_id}", mode="overwrite")

    def read(self) -> DataFrame:
        make_folder(self._spark, self._path)
        return self._spark.read.schema(self._schema).parquet(
            self._path, recursiveFileLookup=True
        )


class UpsertTable:
    """A merge-on-read table holding the latest row per key. Supports only one writer at a time.

    Each micro-batch writes only changed rows. Every ``snapshot_interval`` micro-batches, the partitions that changed
    are compacted into a snapshot, so that interval bounds the number of versions a reader merges per key.
    ``part`` is an integer SQL partition expression that must depend only on the keys, such as their day.

    Set ``distinct_keys`` if keys are unique within each micro-batch, as they are for an aggregation. A table that
    holds a single micro-batch is then read without a merge.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        keys: Sequence[str],
        part: str = "0",
        snapshot_interval: int = SNAPSHOT_INTERVAL,
        distinct_keys: bool = False,
    ) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema
        self._keys = keys
        self._part = part
        self._snapshot_interval = snapshot_interval
        self._distinct_keys = distinct_keys
        self._snapshot_parts: dict[int, list[int]] = {}

    def writer(self, updates_df: DataFrame) -> DataStreamWriter:
        """Return a writer that upserts a streaming aggregation into this table."""
        return updates_df.writeStream.outputMode("update").foreachBatch(self.write)

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df.write.parquet(self._folder("changes", batch_id), mode="overwrite")
        if (batch_id + 1) % self._snapshot_interval == 0 and not self._is_whole(
            "snapshots", batch_id
        ):
            changes_df = self._scan(
                self._change_folders(batch_id - self._snapshot_interval, batch_id + 1)
            )
            partitions = [
                part
                for [part] in changes_df.selectExpr(self._part).distinct().collect()
            ]
            merged_df = self.latest(self.versions(partitions, batch_id + 1)).selectExpr(
                "*", f"{self._part} AS part"
            )
            snapshot_writer = merged_df.hint("rebalance", "part").write.partitionBy(
                "part"
            )
            snapshot_writer.parquet(
                self._folder("snapshots", batch_id), mode="overwrite"
            )

    def read(self, expected_keys: int = 0) -> DataFrame:
        """Return the latest row per key. If a merge is needed, its parallelism scales up with ``expected_keys``."""
        versions_df = self.versions()
        num_partitions = compute_partition_count(expected_keys)
        if self._distinct_keys and self._holds_one_batch():
            return versions_df.drop("_version")
        if num_partitions > int(self._spark.conf.get("spark.sql.shuffle.partitions")):
            versions_df = versions_df.repartition(num_partitions, *self._keys)
        return self.latest(versions_df)

    def last_batch(self) -> int | None:
        """Return the ID of the last fully written micro-batch, if any."""
        return next(
            (
                batch_id
                for batch_id in self._numbers("changes")[::-1]
                if self._is_whole("changes", batch_id)
            ),
            None,
        )

    def versions(
        self, partitions: Collection[int] | None = None, before: float = math.inf
    ) -> DataFrame:
        """Return unmerged rows with their ``_version``.

        The result includes at least the rows that were current in ``partitions`` prior to batch ID ``before``.
        """
        latest_snapshot_ids: dict[int, int] = {}
        for batch_id in self._numbers("snapshots"):
            if batch_id < before:
                latest_snapshot_ids |= dict.fromkeys(
                    self._parts_of_snapshot(batch_id), batch_id
                )
        selected = (
            latest_snapshot_ids
            if partitions is None
            else latest_snapshot_ids.keys() & set(partitions)
        )
        snapshot_paths = [
            f"{self._folder('snapshots', latest_snapshot_ids[part])}/part={part}"
            for part in selected
        ]
        return self._scan(
            [
                *snapshot_paths,
                *self._change_folders(
                    max(latest_snapshot_ids.values(), default=-1), before
                ),
            ]
        )

    def latest(self, versions_df: DataFrame) -> DataFrame:
        """Deduplicate the output of :meth:`versions`, keeping the latest row per key."""
        rank_expr = f"row_number() OVER (PARTITION BY {', '.join(self._keys)} ORDER BY _version DESC)"
        return (
            versions_df.selectExpr("*", f"{rank_expr} AS _age")
            .filter("_age = 1")
            .drop("_version", "_age")
        )

    def _holds_one_batch(self) -> bool:
        """Return whether only the first micro-batch wrote rows.

        Later batches may exist but be empty: after a backlog, Spark runs a no-data micro-batch to close windows.
        """
        later_folders = self._change_folders(-1, math.inf)[1:]
        return not self._numbers("snapshots") and (
            not later_folders or self._scan(later_folders).isEmpty()
        )

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        df = self._spark.read.schema(self._schema).parquet(
            *folders, recursiveFileLookup=True
        )
        # Snapshot files are in non-numeric directories and get version -1, as they predate all changes read with them.
        version_expr = (
            "coalesce(try_cast(split_part(_metadata.file_path, '/', -2) AS bigint), -1)"
        )
        return df.selectExpr("*", f"{version_expr} AS _version")

    def _folder(self, kind: str, batch_id: int) -> str:
        return f"{self._path}/{kind}/{batch_id}"

    def _change_folders(self, after: int, before: float) -> list[str]:
        if before == math.inf:
            return [
                self._folder("changes", batch_id)
                for batch_id in self._numbers("changes")
                if batch_id > after
            ]
        folders = (
            self._folder("changes", batch_id)
            for batch_id in range(after + 1, int(before))
        )
        return [folder for folder in folders if exists(self._spark, folder)]

    def _numbers(self, kind: str) -> list[int]:
        return sorted(map(int, list_folder(self._spark, f"{self._path}/{kind}")))

    def _is_whole(self, kind: str, batch_id: int) -> bool:
        return exists(self._spark, f"{self._folder(kind, batch_id)}/_SUCCESS")

    def _parts_of_snapshot(self, batch_id: int) -> list[int]:
        if batch_id not in self._snapshot_parts and self._is_whole(
            "snapshots", batch_id
        ):
            names = list_folder(self._spark, self._folder("snapshots", batch_id))
            self._snapshot_parts[batch_id] = [
                int(name[5:]) for name in names if name.startswith("part=")
            ]
        return self._snapshot_parts.get(batch_id, [])


class LiveTable:
    """A streaming aggregation incrementally materialized in an :class:`UpsertTable`."""

    def __init__(
        self, aggregation_df: DataFrame, keys: Sequence[str], folder: str
    ) -> None:
        self._aggregation = aggregation_df
        self._folder = folder
        self._table = UpsertTable(
            aggregation_df.sparkSession, f"{folder}/table", aggregation_df.schema, keys
        )

    def run(self, run_seconds: float | None = None) -> None:
        """Resume from the checkpoint and either consume the backlog or run for ``run_seconds``."""
        outputs = {"table": StreamOutput(self._table.writer(self._aggregation))}
        run_outputs(self._aggregation.sparkSession, self._folder, outputs, run_seconds)

    def read(self) -> DataFrame:
        return self._table.read()


def build_console_writer(updates_df: DataFrame, num_rows: int = 20) -> DataStreamWriter:
    """Return a writer that prints the first ``num_rows`` changed rows of each micro-batch, for manual inspection."""
    return (
        updates_df.writeStream.outputMode("update")
        .format("console")
        .options(truncate=False, numRows=num_rows)
    )
