"""Consume a topic in bounded batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from hostpulse.functions.sql import aliased_columns
from hostpulse.schemas import ARRIVAL_ORDER, ENVELOPE_SCHEMA
from hostpulse.session import create_small_dataframe
from hostpulse.sources.topics import Topic
from hostpulse.storage import list_folder, exists, make_folder

_POSITION = (
    "struct(unix_micros(broker_timestamp) AS micros, topic_partition, topic_offset)"
)
# Per partition: the latest position and highest offset consumed, and the next offset to fetch.
_CHECKPOINT_SCHEMA = (
    "topic_partition int, last_place struct<micros: bigint, topic_partition: int, topic_offset: bigint>, "
    "last_offset bigint, next_offset bigint"
)
_MAX_POLL_ROWS = 1_000_000


def _position_predicate(operator: str, position: Row) -> str:
    """Build SQL comparing a message's position with ``position``. The extra timestamp bound enables file skipping."""
    position_literal = (
        f"({position.micros}L, {position.topic_partition}, {position.topic_offset}L)"
    )
    return f"broker_timestamp {operator[0]}= timestamp_micros({position.micros}) AND {_POSITION} {operator} {position_literal}"


def _filter_after_position(messages: DataFrame, position: Row | None) -> DataFrame:
    return (
        messages
        if position is None
        else messages.filter(_position_predicate(">", position))
    )


def _find_end_position(messages: DataFrame, count: int) -> Row | None:
    """Return the position of the ``count``-th distinct message, or of the last one if there are fewer.

    Each poll is a top-k scan, which avoids a shuffle. Extra polls are needed only if most rows are redeliveries.
    """
    position, poll_size = None, count
    while count > 0:
        poll_size = min(2 * poll_size, _MAX_POLL_ROWS)
        polled_df = (
            _filter_after_position(messages, position)
            .select(*ARRIVAL_ORDER)
            .orderBy(*ARRIVAL_ORDER)
            .limit(poll_size)
        )
        deduplicated_df = (
            polled_df.groupBy(*ARRIVAL_ORDER)
            .count()
            .orderBy(*ARRIVAL_ORDER)
            .limit(min(count, poll_size))
        )
        distinct_count, delivery_count, last_position = deduplicated_df.selectExpr(
            "count(*)", "sum(`count`)", f"max({_POSITION})"
        ).first()
        position = last_position or position
        count = count - distinct_count
        if not distinct_count or delivery_count < poll_size:
            break
    return position


def _advance_checkpoints(
    checkpoints: DataFrame, consumed_df: DataFrame, remaining_df: DataFrame
) -> DataFrame:
    consumed_positions = consumed_df.selectExpr(
        "topic_partition", f"{_POSITION} AS last_place", "topic_offset AS last_offset"
    )
    pending_offsets = remaining_df.selectExpr(
        "topic_partition", "topic_offset AS next_offset"
    )
    aggregates = aliased_columns(
        last_place="max(last_place)",
        last_offset="max(last_offset)",
        next_offset="least(min(next_offset), coalesce(max(last_offset) + 1, 0))",
    )
    combined_df = (
        checkpoints.drop("next_offset")
        .unionByName(consumed_positions)
        .unionByName(pending_offsets, allowMissingColumns=True)
    )
    return combined_df.groupBy("topic_partition").agg(*aggregates)


class BoundedConsumer:
    """Consumes one batch of messages per run in arrival order, persisting messages and checkpoints in ``folder``.

    Each partition is checkpointed separately, so late messages from a lagging partition are still consumed.
    Checkpoints are written after the messages, so an interrupted run is repeated rather than skipped.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder

    def poll(self, topic: Topic, max_records: int = 1000) -> int:
        """Read ``topic`` starting from the checkpointed offsets and pass the messages to :meth:`run`."""
        offsets = dict(
            self._marks(self._completed_runs())
            .select("topic_partition", "next_offset")
            .collect()
        )
        return self.run(topic.read(offsets), max_records)

    def run(self, messages: DataFrame, max_records: int = 1000) -> int:
        """Consume up to ``max_records`` distinct messages, earliest pending first, and return the run number."""
        last_run = self._completed_runs()
        checkpoints = self._marks(last_run)
        is_consumed = f"{_POSITION} <= last_place AND topic_offset <= last_offset"
        joined_df = messages.join(F.broadcast(checkpoints), "topic_partition", "left")
        pending_df = joined_df.filter(f"({is_consumed}) IS NOT TRUE").select(
            *messages.columns
        )
        end_position = _find_end_position(pending_df, max_records)
        is_in_batch = (
            _position_predicate("<=", end_position) if end_position else "false"
        )
        path = f"{self._folder}/messages/run_no={last_run + 1}"
        pending_df.filter(is_in_batch).distinct().write.parquet(path, mode="overwrite")
        consumed_df = self._spark.read.schema(ENVELOPE_SCHEMA).parquet(path)
        updated_checkpoints = _advance_checkpoints(
            checkpoints, consumed_df, pending_df.filter(f"NOT ({is_in_batch})")
        )
        updated_checkpoints.write.parquet(
            self._position_path(last_run + 1), mode="overwrite"
        )
        return last_run + 1

    def stream(self) -> DataFrame:
        """Return the consumed messages as a stream, limiting downstream jobs to the records consumed so far."""
        make_folder(self._spark, path := f"{self._folder}/messages")
        return self._spark.readStream.schema(ENVELOPE_SCHEMA).parquet(
            path, recursiveFileLookup=True
        )

    def consumed(self) -> DataFrame:
        """Return the messages from all completed runs, with their ``run_no``."""
        schema = f"{ENVELOPE_SCHEMA}, run_no int"
        last_run = self._completed_runs()
        if not last_run:
            return create_small_dataframe(self._spark, [], schema)
        return (
            self._spark.read.schema(schema)
            .parquet(f"{self._folder}/messages")
            .filter(f"run_no <= {last_run}")
        )

    def _marks(self, run_no: int) -> DataFrame:
        """Read the checkpoints for ``run_no``, one row per topic partition."""
        if not run_no:
            return create_small_dataframe(self._spark, [], _CHECKPOINT_SCHEMA)
        return self._spark.read.schema(_CHECKPOINT_SCHEMA).parquet(
            self._position_path(run_no)
        )

    def _position_path(self, run_no: int) -> str:
        return f"{self._folder}/positions/{run_no}"

    def _completed_runs(self) -> int:
        last_run = max(
            map(int, list_folder(self._spark, f"{self._folder}/positions")), default=0
        )
        return (
            last_run
            if not last_run
            or exists(self._spark, f"{self._position_path(last_run)}/_SUCCESS")
            else last_run - 1
        )
