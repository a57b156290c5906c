"""Replay a stored table as a stream, one segment at a time, to backtest or backfill a streaming job."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame

from hostpulse.storage import list_folder, exists, make_folder, move

log = logging.getLogger(__name__)

_MIN_FILE_ROWS = 4096


class TableReplayer:
    """Stages a table's rows, unchanged, in segments and releases them in order to a streaming source directory.

    A segment may contain any number of files. It is released atomically, so no micro-batch reads a partial segment.
    """

    def __init__(
        self, df: DataFrame, segment_expr: str, folder: str, max_rows_per_file: int = 0
    ) -> None:
        """Stage ``df`` in ``folder``, or resume the replay that already exists there.

        ``segment_expr`` is a SQL expression for a row's segment number. ``max_rows_per_file`` of 0 means no limit.
        """
        self._spark = df.sparkSession
        self._schema = df.schema
        self._pending = f"{folder}/pending"
        self._released = f"{folder}/released"
        if exists(self._spark, self._released):
            log.info("resuming the replay in %s", folder)
        else:
            writer = df.selectExpr("*", f"{segment_expr} AS segment").write.option(
                "maxRecordsPerFile", max_rows_per_file
            )
            writer.parquet(self._pending, mode="overwrite", partitionBy="segment")
            make_folder(self._spark, self._released)

    @classmethod
    def by_time(
        cls, df: DataFrame, timestamp_col: str, num_segments: int, folder: str
    ) -> TableReplayer:
        """Segment the table into equal time ranges. A row exactly on a boundary belongs to the earlier range."""
        micros = f"unix_micros({timestamp_col})"
        row_count, min_ts, max_ts = df.selectExpr(
            "count(*)", f"ifnull(min({micros}), 0)", f"ifnull(max({micros}), 0)"
        ).first()
        segment_expr = f"greatest((({micros} - {min_ts}BD) * {num_segments} - 1) div {max(max_ts - min_ts, 1)}, 0)"
        # Write enough files per segment to use every core.
        rows_per_file = row_count // (
            num_segments * df.sparkSession.sparkContext.defaultParallelism
        )
        return cls(df, segment_expr, folder, max(rows_per_file, _MIN_FILE_ROWS))

    @classmethod
    def shuffled(
        cls, df: DataFrame, id_col: str, num_segments: int, folder: str
    ) -> TableReplayer:
        """Hash-partition the table into evenly sized segments to simulate out-of-order arrival."""
        return cls(df, f"pmod(xxhash64({id_col}), {num_segments})", folder)

    def stream(self) -> DataFrame:
        """Return the released rows as a streaming DataFrame."""
        return self._spark.readStream.schema(self._schema).parquet(
            self._released, recursiveFileLookup=True
        )

    def pending_sizes(self) -> dict[int, int]:
        """Return the row count of each pending segment."""
        return dict(
            self._spark.read.schema("segment int")
            .parquet(self._pending)
            .groupBy("segment")
            .count()
            .collect()
        )

    def releases(self) -> Iterator[int]:
        """Release the next segment on each iteration and yield its number."""
        partition_dirs = (
            name
            for name in list_folder(self._spark, self._pending)
            if name.startswith("segment=")
        )
        for segment_id in sorted(
            int(name.removeprefix("segment=")) for name in partition_dirs
        ):
            move(
                self._spark,
                f"{self._pending}/segment={segment_id}",
                f"{self._released}/segment-{segment_id}",
            )
            yield segment_id

    def through(self, run_job: Callable[[], object]) -> None:
        """Call ``run_job`` after each release, so each segment is processed as one micro-batch after a full restart."""
        if list_folder(self._spark, self._released):
            run_job()
        for _ in self.releases():
            run_job()
