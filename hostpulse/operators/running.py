"""Row numbers, running aggregates and group totals over series of any length."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostpulse.functions.sql import aliased_columns
from hostpulse.operators.joins import get_broadcast_threshold, null_safe_join
from hostpulse.operators.slicing import OVERLAP, SLICE, Ordering, Slicing
from hostpulse.storage import materialize_with_aggregates

# SQL templates that merge a slice's partial aggregate with that of other slices; either may be null.
_MERGE_TEMPLATES = {
    "sum": "coalesce({0} + {1}, {0}, {1})",
    "min": "least({0}, {1})",
    "max": "greatest({0}, {1})",
}

_CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


@dataclass(frozen=True)
class RunningAggregate:
    """``sum``, ``min`` or ``max`` of a SQL expression over the series up to and including the current row."""

    function: str
    value: str


@dataclass(frozen=True)
class TotalAggregate:
    """``sum``, ``min`` or ``max`` of a SQL expression over the row's whole series."""

    function: str
    value: str


Aggregates = Mapping[str, RunningAggregate | TotalAggregate]


def _slice_aggregate_sql(aggregate: RunningAggregate | TotalAggregate) -> str:
    return f"{aggregate.function}(if({OVERLAP} = 0, {aggregate.value}, NULL))"


def _compute_cross_slice_aggregates(
    df: DataFrame, slicing: Slicing, aggregates: Aggregates
) -> DataFrame:
    """Compute the cross-slice aggregates (``_beyond_<name>``) per slice for groups that span a slice boundary.

    The result has at most two rows per slice (``2 * MAX_SLICES`` in total), small enough for a single window
    and a broadcast.
    """
    # Without group keys, partition by an always-true condition to avoid Spark's unpartitioned window warning.
    partition_by = ", ".join(slicing.ordering.groups) or f"{SLICE} >= 0"
    partial_exprs, cross_slice_exprs = {}, {}
    for name, aggregate in aggregates.items():
        frame = (
            _UNBOUNDED_FRAME
            if isinstance(aggregate, TotalAggregate)
            else _PRECEDING_FRAME
        )
        partial_exprs[name] = _slice_aggregate_sql(aggregate)
        cross_slice_exprs[f"_beyond_{name}"] = (
            f"{aggregate.function}({name}) OVER (PARTITION BY {partition_by} ORDER BY {SLICE} {frame})"
        )
    # A (group, slice) pair with no input rows still needs the aggregate of the preceding slices.
    return (
        slicing.straddling(slicing.assign(df))
        .unionByName(slicing.openings(df.sparkSession), allowMissingColumns=True)
        .groupBy(*slicing.piece)
        .agg(*aliased_columns(**partial_exprs))
        .select(*slicing.piece, *aliased_columns(**cross_slice_exprs))
    )


def with_sliced_aggregates(
    df: DataFrame,
    slicing: Slicing,
    aggregates: Aggregates,
    contributions: DataFrame | None = None,
) -> DataFrame:
    """Repartition ``df`` by slice and add one column per aggregate, keeping the slice columns.

    Cross-slice aggregates require a second scan. Pass ``contributions`` to scan a cheaper DataFrame that yields
    the same aggregates as ``df``.
    """
    window_exprs, merged_exprs = {}, {}
    for name, aggregate in aggregates.items():
        if isinstance(aggregate, TotalAggregate):
            window_exprs[name] = (
                f"{_slice_aggregate_sql(aggregate)} {slicing.over(_UNBOUNDED_FRAME)}"
            )
            merged_exprs[name] = f"coalesce(_beyond_{name}, {name})"
        else:
            window_exprs[name] = (
                f"{_slice_aggregate_sql(aggregate)} {slicing.over(_CUMULATIVE_FRAME)}"
            )
            merged_exprs[name] = _MERGE_TEMPLATES[aggregate.function].format(
                name, f"_beyond_{name}"
            )
    sliced_df = slicing.shuffle(slicing.assign(df)).select(
        "*", *aliased_columns(**window_exprs)
    )
    if not aggregates or slicing.count == 1:
        return sliced_df
    cross_slice_df = _compute_cross_slice_aggregates(
        df if contributions is None else contributions, slicing, aggregates
    )
    joined_df = null_safe_join(
        sliced_df, F.broadcast(cross_slice_df), slicing.piece, "left"
    )
    return joined_df.selectExpr(
        *(f"{merged_exprs.get(name, name)} AS {name}" for name in sliced_df.columns)
    )


def with_running_aggregates(
    df: DataFrame,
    order: Ordering | Slicing,
    **aggregates: RunningAggregate | TotalAggregate,
) -> DataFrame:
    """Add running aggregates and series totals. Pass a :class:`Slicing` if its boundaries are cheaper to precompute."""
    slicing = order if isinstance(order, Slicing) else Slicing.plan(df, order)
    return with_sliced_aggregates(df, slicing, aggregates).drop(SLICE, OVERLAP)


def with_row_index(
    df: DataFrame,
    order: Ordering | Slicing,
    name: str = "row_index",
    **aggregates: RunningAggregate | TotalAggregate,
) -> DataFrame:
    """Add a 0-based row index within each series, computing any additional ``aggregates`` in the same pass."""
    numbered_df = with_running_aggregates(
        df, order, **{name: RunningAggregate("sum", "1")}, **aggregates
    )
    return numbered_df.withColumn(name, F.expr(f"{name} - 1"))


def with_batches(df: DataFrame, ordering: Ordering, size: int) -> DataFrame:
    """Split each series into batches of ``size`` rows, adding ``row_index``, ``batch_no`` and the actual ``batch_size``."""
    return (
        with_row_index(df, ordering, _series_rows=TotalAggregate("sum", "1"))
        .withColumn("batch_no", F.expr(f"row_index div {size}"))
        .withColumn(
            "batch_size", F.expr(f"least({size}, _series_rows - batch_no * {size})")
        )
        .drop("_series_rows")
    )


def asof_join(
    df: DataFrame, facts: DataFrame, keys: Sequence[str], time_expr: str, row_id: str
) -> DataFrame:
    """Add a ``fact`` struct with the latest row of ``facts`` at or before ``time_expr`` that matches on ``keys``.

    ``facts`` must contain the join keys, ``moment`` and a ``fact_no`` tiebreaker, and may have other columns.
    Both sides are unioned into one timeline, which avoids a many-to-many join regardless of group size.
    Rows whose key has no facts skip the sort if the fact keys are small enough to broadcast.
    """
    payload_columns = [
        name for name in facts.columns if name not in (*keys, "moment", "fact_no")
    ]
    fact_expr = f"struct({', '.join(['moment', 'fact_no', *payload_columns])}) AS fact"
    fact_events_df, stats = materialize_with_aggregates(
        facts.selectExpr(
            *keys, "moment AS _moment", "false AS _is_row", "fact_no AS _tie", fact_expr
        ),
        count="count(*)",
        group_bytes=f"coalesce(sum(octet_length(to_json(struct({', '.join(keys)})))), 0)",
    )
    candidate_df, unmatched_df = df, df.limit(0)
    if keys and stats["group_bytes"] <= get_broadcast_threshold(df.sparkSession):
        fact_keys_df = F.broadcast(fact_events_df.select(*keys))
        candidate_df, unmatched_df = (
            null_safe_join(df, fact_keys_df, keys, how) for how in ("semi", "anti")
        )
    row_events_df = candidate_df.selectExpr(
        "*", f"{time_expr} AS _moment", "true AS _is_row", f"{row_id} AS _tie"
    )
    timeline_df = row_events_df.unionByName(fact_events_df, allowMissingColumns=True)
    ordering = Ordering(tuple(keys), ("_moment", "_is_row", "_tie"))
    slicing = Slicing.plan(timeline_df, ordering, row_count=df.count() + stats["count"])
    filled_df = with_sliced_aggregates(
        timeline_df,
        slicing,
        {"_fact": RunningAggregate("max", "fact")},
        contributions=fact_events_df,
    )
    joined_df = filled_df.filter("_is_row").selectExpr(*df.columns, "_fact AS fact")
    return joined_df.unionByName(unmatched_df, allowMissingColumns=True)
