"""Data quality checks for topic messages: validation, quarantine and lateness metrics."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation

from hostpulse.functions.rules import first_matching_rule
from hostpulse.functions.sql import aliased_columns
from hostpulse.functions.times import MICROS_PER_SECOND
from hostpulse.operators.running import RunningAggregate, with_running_aggregates
from hostpulse.operators.slicing import Ordering, Slicing
from hostpulse.schemas import ARRIVAL_ORDER, METRICS
from hostpulse.sources.messages import LOG_FIELDS, parse_messages
from hostpulse.storage import materialize_with_aggregates, validate_overwrite_path

log = logging.getLogger(__name__)

# Rejection reason -> SQL condition. The first matching rule determines the reason.
REJECTION_RULES = {
    "EMPTY": "value_bytes = 0",
    "UNREADABLE": "NOT is_readable",
    "MISSING_METRIC": "missing_metrics > 0",
    "BAD_TIMESTAMP": "log_timestamp IS NULL",
}

# Candidate allowed-lateness thresholds in seconds, keyed by the column that counts the messages exceeding each.
LATENESS_THRESHOLDS = {"over_30_seconds": 30, "over_2_minutes": 120}


def validate_messages(messages: DataFrame) -> DataFrame:
    """Parse and deduplicate messages, adding ``delivery_count``. Invalid ones get a ``reason`` and ``raw_value``."""
    missing_metrics = " + ".join(f"int({name} IS NULL)" for name in METRICS)
    value_bytes = "bigint(coalesce(octet_length(message_value), 0))"
    return (
        parse_messages(messages)
        .selectExpr(
            "*",
            f"{missing_metrics} AS missing_metrics",
            f"{value_bytes} AS value_bytes",
        )
        .selectExpr("*", f"{first_matching_rule(REJECTION_RULES)} AS reason")
        .selectExpr("*", "if(reason IS NULL, NULL, message_value) AS raw_value")
        .groupBy(
            *ARRIVAL_ORDER,
            "message_key",
            *LOG_FIELDS,
            "reason",
            "missing_metrics",
            "value_bytes",
            "raw_value",
        )
        .agg(*aliased_columns(delivery_count="count(*)"))
    )


@dataclass(frozen=True, eq=False)
class QuarantineResult:
    """The stored valid and quarantined messages, with a count per rejection reason."""

    good: DataFrame
    quarantined: DataFrame
    reason_counts: dict[str, int]


def quarantine_messages(messages: DataFrame, folder: str) -> QuarantineResult:
    """Write valid and quarantined messages to separate partitions in one pass, overwriting existing output."""
    validate_overwrite_path(messages.sparkSession, folder)
    observation = Observation()
    validated_df = validate_messages(messages).selectExpr(
        "*", "if(reason IS NULL, 'good', 'quarantine') AS outcome"
    )
    count_columns = aliased_columns(
        **{reason: f"count_if(reason = '{reason}')" for reason in REJECTION_RULES}
    )
    validated_df.observe(observation, *count_columns).write.parquet(
        folder, mode="overwrite", partitionBy="outcome"
    )
    log.info("quarantined messages by reason: %s", observation.get)
    stored_df = messages.sparkSession.read.schema(validated_df.schema).parquet(folder)
    valid_df, quarantined_df = (
        stored_df.filter(f"outcome = '{outcome}'").drop("outcome")
        for outcome in ("good", "quarantine")
    )
    return QuarantineResult(valid_df, quarantined_df, observation.get)


def lateness_by_source(messages: DataFrame) -> DataFrame:
    """Summarize lateness per source, relative to the topic's maximum event time when each message arrived."""
    event_times_df, stats = materialize_with_aggregates(
        parse_messages(messages)
        .filter("log_timestamp IS NOT NULL")
        .selectExpr(*ARRIVAL_ORDER, "source", "unix_micros(log_timestamp) AS logged")
        .distinct(),
        count="count(*)",
    )
    arrival_slicing = Slicing.plan(
        event_times_df, Ordering((), ARRIVAL_ORDER), row_count=stats["count"]
    )
    late_count_exprs = {
        name: f"count_if(lag > {seconds * MICROS_PER_SECOND})"
        for name, seconds in LATENESS_THRESHOLDS.items()
    }
    return (
        with_running_aggregates(
            event_times_df, arrival_slicing, newest=RunningAggregate("max", "logged")
        )
        .selectExpr("source", "newest - logged AS lag")
        .groupBy("source")
        .agg(
            *aliased_columns(
                message_count="count(*)",
                **late_count_exprs,
                max_lateness_seconds=f"max(lag) / {MICROS_PER_SECOND}",
            )
        )
    )
