"""Match incidents to log rows by source and time interval.

A range join would pair every row of a high-volume source with every incident open at that time. Both operators
use as-of joins instead, so their cost scales with the sum of the table sizes rather than their product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from hostpulse.functions.sql import aliased_columns
from hostpulse.functions.times import MICROS_PER_MINUTE, MICROS_PER_SECOND
from hostpulse.operators.running import TotalAggregate, asof_join, with_row_index
from hostpulse.operators.slicing import Ordering
from hostpulse.storage import materialize

# A top-level block spans 2 ** 21 segments, which bounds the number of rows per join key.
TOP_LEVEL = 21


def get_incident_intervals(incidents: DataFrame) -> DataFrame:
    """Return deduplicated incidents with a source and a non-empty ``[opens, closes)`` interval in microseconds."""
    return (
        incidents.filter(
            "source IS NOT NULL AND start_timestamp IS NOT NULL AND duration_minutes > 0"
        )
        .distinct()
        .selectExpr(
            "*",
            "unix_micros(start_timestamp) AS opens",
            f"unix_micros(start_timestamp) + duration_minutes * {MICROS_PER_MINUTE}L AS closes",
        )
    )


def count_open_incidents(incidents: DataFrame) -> DataFrame:
    """Return the count and lowest id of the incidents open from each interval boundary (``moment``), per source.

    The boundaries split a source's timeline into numbered segments. As in a segment tree, each incident's range
    decomposes into at most two aligned blocks per power of two, and each segment belongs to one block per level.
    """
    intervals_df = get_incident_intervals(incidents)
    boundaries_df = intervals_df.selectExpr(
        "source", "incident_id", "explode(array(opens, closes)) AS moment"
    )
    ordering = Ordering(("source",), ("moment", "incident_id"))
    segments_df = materialize(
        with_row_index(
            boundaries_df, ordering, "stretch", stretch_count=TotalAggregate("sum", "1")
        )
    )

    def explode_levels_sql(length: str) -> str:
        return f"explode(sequence(0, least(int(ceil(log2({length}))), {TOP_LEVEL}))) AS level"

    unpaired_blocks = "array_compact(array(if(low % 2 = 1, low, NULL), if(high % 2 = 1, high - 1, NULL)))"
    blocks_df = (
        segments_df.groupBy("source", "incident_id")
        .agg(*aliased_columns(start="min(stretch)", stop="max(stretch)"))
        .selectExpr("*", explode_levels_sql("stop - start"))
        .selectExpr(
            "*",
            "shiftright(start - 1, level) + 1 AS low",
            "shiftright(stop, level) AS high",
        )
        .filter("low < high")
        .selectExpr(
            "*",
            f"explode(if(level = {TOP_LEVEL}, sequence(low, high - 1), {unpaired_blocks})) AS block",
        )
        .groupBy("source", "level", "block")
        .agg(*aliased_columns(tickets="count(*)", first_id="min(incident_id)"))
    )
    return (
        segments_df.selectExpr(
            "source",
            "moment",
            "stretch AS fact_no",
            explode_levels_sql("stretch_count"),
        )
        .selectExpr("*", "shiftright(fact_no, level) AS block")
        .join(blocks_df, ["source", "level", "block"], "left")
        .groupBy("source", "moment", "fact_no")
        .agg(
            *aliased_columns(
                incident_count="coalesce(sum(tickets), 0)",
                first_incident_id="min(first_id)",
            )
        )
    )


def with_incident_labels(logs: DataFrame, incidents: DataFrame) -> DataFrame:
    """Add ``incident_label``, ``incident_count`` and ``first_incident_id`` from the incidents that cover each row."""
    joined_df = asof_join(
        logs,
        count_open_incidents(incidents),
        ("source",),
        "unix_micros(log_timestamp)",
        "row_id",
    )
    return joined_df.selectExpr(
        *logs.columns,
        "if(fact.incident_count > 0, 1, 0) AS incident_label",
        "coalesce(fact.incident_count, 0) AS incident_count",
        "fact.first_incident_id",
    )


def compute_incident_coverage(incidents: DataFrame, alerts: DataFrame) -> DataFrame:
    """Compute the detection rate and mean detection delay per fault type and severity.

    An incident counts as detected if its source raised an alert while it was open.
    """
    # Negate the timestamps so the backward as-of join finds the first alert at or after the incident start.
    reversed_alerts_df = alerts.filter(
        "source IS NOT NULL AND log_timestamp IS NOT NULL"
    ).selectExpr("source", "-unix_micros(log_timestamp) AS moment", "row_id AS fact_no")
    delay_expr = f"if(-fact.moment < closes, (-fact.moment - opens) / {MICROS_PER_SECOND}, NULL) AS delay"
    return (
        asof_join(
            get_incident_intervals(incidents),
            reversed_alerts_df,
            ("source",),
            "-opens",
            "incident_id",
        )
        .selectExpr("fault_type", "severity", delay_expr)
        .groupBy("fault_type", "severity")
        .agg(
            *aliased_columns(
                incident_count="count(*)",
                detected_count="count(delay)",
                detection_rate="count(delay) / count(*)",
                avg_delay_seconds="avg(delay)",
            )
        )
    )
