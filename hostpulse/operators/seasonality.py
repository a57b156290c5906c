"""Business load seasonality: apply it to metrics to test detectors, or remove it before detection."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hostpulse.functions.sql import column_map, double
from hostpulse.operators.readings import nullify_non_finite

CYCLE_STEPS = 480

# Metric -> (factor at minimum load, increase in that factor at peak load).
LOAD_FACTORS = {
    "cpu_usage": (0.7, 0.6),
    "memory_usage": (0.8, 0.4),
    "network_io": (0.7, 0.6),
    "response_time": (0.7, 0.6),
}


def _apply_load_factors(
    logs: DataFrame, step: str, cycle_steps: int, operator: str
) -> DataFrame:
    load_expr = (
        f"(0.5D + 0.5D * sin(2 * pi() * pmod({step}, {cycle_steps}) / {cycle_steps}))"
    )
    metric_exprs = {
        metric: f"{metric} {operator} ({double(min_factor)} + {double(slope)} * {load_expr})"
        for metric, (min_factor, slope) in LOAD_FACTORS.items()
    }
    return nullify_non_finite(logs).withColumns(column_map(**metric_exprs))


def add_load_cycle(
    logs: DataFrame, step: str, cycle_steps: int = CYCLE_STEPS
) -> DataFrame:
    """Multiply the load-dependent metrics by a sinusoidal load factor evaluated at the SQL expression ``step``."""
    return _apply_load_factors(logs, step, cycle_steps, "*")


def remove_load_cycle(
    logs: DataFrame, step: str, cycle_steps: int = CYCLE_STEPS
) -> DataFrame:
    """Undo :func:`add_load_cycle`."""
    return _apply_load_factors(logs, step, cycle_steps, "/")
