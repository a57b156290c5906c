"""Fault injection: sample a plan of synthetic faults and apply it to real logs to build a labelled evaluation set."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame

from hostpulse.functions.numeric import finite_or_null, uniform
from hostpulse.functions.sql import array, column_map, double, aliased_columns, text
from hostpulse.operators.joins import null_safe_join
from hostpulse.operators.readings import TIME_ORDER_NULLS_LAST, nullify_non_finite
from hostpulse.operators.running import TotalAggregate, with_row_index
from hostpulse.operators.selection import find_split_predicate
from hostpulse.operators.slicing import SLICE, Ordering, Slicing
from hostpulse.schemas import METRICS
from hostpulse.storage import materialize


@dataclass(frozen=True)
class FaultEffect:
    """A fault's effect on one metric: multiply by ``factor + ramp * progress``, then limit to ``cap``."""

    factor: float = 1
    cap: float = math.inf
    ramp: float = 0


LEAK = "memory_leak"

# Metric effects by fault type. A leak spans several rows, over which progress increases from 0 towards 1.
FAULT_EFFECTS = {
    "cpu_spike": {
        "cpu_usage": FaultEffect(2.5, cap=98),
        "response_time": FaultEffect(2.5),
    },
    LEAK: {
        "memory_usage": FaultEffect(ramp=0.8, cap=95),
        "response_time": FaultEffect(ramp=0.5),
    },
    "network_drop": {"network_io": FaultEffect(0.1), "response_time": FaultEffect(4)},
    "disk_thrashing": {
        "disk_io": FaultEffect(5),
        "cpu_usage": FaultEffect(1.5, cap=90),
        "response_time": FaultEffect(2),
    },
    "response_degradation": {"response_time": FaultEffect(5)},
    "cascade_failure": {
        "cpu_usage": FaultEffect(2, cap=95),
        "memory_usage": FaultEffect(1.8, cap=90),
        "network_io": FaultEffect(0.3),
        "response_time": FaultEffect(6),
    },
}
IS_POINT_FAULT = (
    f"fault_type IN ({', '.join(text(name) for name in FAULT_EFFECTS if name != LEAK)})"
)

# Sampling parameters: the minimum and maximum leak duration in rows, and the probability of each severity.
LEAK_ROWS = (5, 14)
SEVERITY_CHANCES = {"low": 0.3, "medium": 0.5, "high": 0.2}

# Long leaks are exploded in chunks of this many rows to spread the work across tasks.
RUN_ROWS = 65_536

_EFFECT_TYPE = "struct<fault_id: bigint, factors: array<double>, caps: array<double>>"


def _effect_expr(metric: str, part: Callable[[FaultEffect], str]) -> str:
    """Build a CASE expression on ``fault_type`` that returns the given ``part`` of its effect on ``metric``."""
    metric_effects = {
        name: effects[metric]
        for name, effects in FAULT_EFFECTS.items()
        if metric in effects
    }
    cases = " ".join(
        f"WHEN '{name}' THEN {part(effect)}" for name, effect in metric_effects.items()
    )
    return f"CASE fault_type {cases} ELSE {part(FaultEffect())} END"


def _factor_expr(metric: str, progress: str = "progress") -> str:
    return _effect_expr(
        metric,
        lambda effect: f"{double(effect.factor)} + {double(effect.ramp)} * {progress}",
    )


def _fault_cap_sql(metric: str) -> str:
    return _effect_expr(metric, lambda effect: double(effect.cap))


def _scale_and_cap_sql(metric: str, factor: str, cap: str) -> str:
    return f"if({metric} <> 0, least({metric} * {factor}, {cap}), {metric})"


def apply_point_fault(df: DataFrame) -> DataFrame:
    """Apply the single fault in each row's ``fault_type`` column to its metrics."""
    return df.withColumns(
        column_map(
            **{
                name: _scale_and_cap_sql(
                    name, _factor_expr(name, "0"), _fault_cap_sql(name)
                )
                for name in METRICS
            }
        )
    )


def _join_leaks_to_logs(logs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return one row per leak and affected log row, with the leak's ``progress`` at that row."""
    ordering = Ordering(("source",), TIME_ORDER_NULLS_LAST)
    indexed_df = with_row_index(logs, ordering, source_rows=TotalAggregate("sum", "1"))
    positions_df = materialize(
        indexed_df.select("row_id", "source", "row_index", "source_rows")
    )
    leak_steps_df = (
        plan.filter(f"fault_type = '{LEAK}' AND duration_rows > 0")
        .join(positions_df, "row_id")
        .selectExpr(
            "*", "least(duration_rows, source_rows - row_index) - 1 AS last_step"
        )
        .selectExpr("*", f"explode(sequence(0, last_step, {RUN_ROWS})) AS run")
        .repartition("fault_id", "run")
        .selectExpr(
            "*",
            f"explode(sequence(run, least(run + {RUN_ROWS - 1}, last_step))) AS step",
        )
        .selectExpr("*", "step / duration_rows AS progress")
        .selectExpr(
            "fault_id",
            "fault_type",
            "progress",
            "source",
            "row_index + step AS row_index",
        )
    )
    return null_safe_join(leak_steps_df, positions_df, ("source", "row_index")).select(
        "row_id", "fault_id", "fault_type", "progress"
    )


def _compose_effects(effects_df: DataFrame, *keys: str) -> DataFrame:
    """Compose each group's effects into a single effect, in ``fault_id`` order.

    Two multiply-and-cap operations compose into another multiply-and-cap, so groups can be aggregated in stages.
    """
    merge_lambda = (
        "(a, b) -> named_struct('fault_id', a.fault_id, 'factors', zip_with(a.factors, b.factors, (x, y) -> x * y), "
        "'caps', transform(a.caps, (cap, i) -> least(cap * b.factors[i], b.caps[i])))"
    )
    return (
        effects_df.groupBy(*keys)
        .agg(
            *aliased_columns(
                fault_count="sum(fault_count)", chain="sort_array(collect_list(effect))"
            )
        )
        .selectExpr(
            *keys,
            "fault_count",
            f"reduce(slice(chain, 2, size(chain)), chain[0], {merge_lambda}) AS effect",
        )
    )


def overlay_faults(logs: DataFrame, plan: DataFrame) -> DataFrame:
    """Apply a fault plan in ``fault_id`` order. Effects compound; affected rows get label 1 and a ``fault_count``."""
    point_faults_df = plan.filter(IS_POINT_FAULT).selectExpr(
        "row_id", "fault_id", "fault_type", "0D AS progress"
    )
    factors = array(map(_factor_expr, METRICS))
    caps = array(map(_fault_cap_sql, METRICS))
    effect_expr = (
        f"cast(struct(fault_id, {factors}, {caps}) AS {_EFFECT_TYPE}) AS effect"
    )
    row_faults_df = point_faults_df.unionByName(
        _join_leaks_to_logs(logs, plan)
    ).selectExpr("*", "1L AS fault_count", effect_expr)
    # Compose within plan slices first, then across them, to avoid skew when many faults target the same row.
    sliced_df = Slicing.plan(plan, Ordering((), ("fault_id",))).assign(row_faults_df)
    effects_df = _compose_effects(
        _compose_effects(sliced_df, "row_id", SLICE), "row_id"
    )
    metric_exprs = {
        name: finite_or_null(
            _scale_and_cap_sql(
                name, f"coalesce(effect.factors[{index}], 1D)", f"effect.caps[{index}]"
            )
        )
        for index, name in enumerate(METRICS)
    }
    label_exprs = {
        "is_anomaly": "if(fault_count > 0, 1, is_anomaly)",
        "fault_count": "coalesce(fault_count, 0)",
    }
    return (
        nullify_non_finite(logs)
        .join(effects_df, "row_id", "left")
        .withColumns(column_map(**metric_exprs, **label_exprs))
        .drop("effect")
    )


def sample_faults(
    logs: DataFrame,
    rate: float = 0.05,
    seed: int = 42,
    fault_types: Sequence[str] = tuple(FAULT_EFFECTS),
) -> DataFrame:
    """Sample exactly ``floor(rate * n)`` rows and assign each a ``fault_type``, ``duration_rows`` and ``severity``."""
    if not fault_types or not set(fault_types) <= set(FAULT_EFFECTS):
        raise ValueError(f"fault_types must be some of {', '.join(FAULT_EFFECTS)}")

    def random_index_sql(salt: str, option_count: int) -> str:
        return f"int({uniform(seed, salt, 'row_id')} * {option_count})"

    min_duration, max_duration = LEAK_ROWS
    severity_cases = " ".join(
        f"WHEN {uniform(seed, 'severity', 'row_id')} < {double(cumulative_prob)} THEN '{name}'"
        for name, cumulative_prob in zip(
            SEVERITY_CHANCES, accumulate(SEVERITY_CHANCES.values()), strict=True
        )
    )
    sample_predicate = find_split_predicate(
        logs, (f"xxhash64({seed}, 'pick', row_id)", "row_id"), rate
    )
    return (
        logs.filter(sample_predicate.condition)
        .selectExpr(
            "*",
            f"{array(map(text, fault_types))}[{random_index_sql('type', len(fault_types))}] AS fault_type",
        )
        .selectExpr(
            "*",
            f"if(fault_type = '{LEAK}', {min_duration} + {random_index_sql('duration', max_duration - min_duration + 1)}, 1) AS duration_rows",
            f"CASE {severity_cases} END AS severity",
        )
    )
