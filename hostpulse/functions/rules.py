"""Alert rules."""

from __future__ import annotations

from collections.abc import Mapping

from hostpulse.config import DEFAULTS, AlertLimits
from hostpulse.functions.sql import double

MODEL_ALERT = "ML_DETECTED_ANOMALY"


def limit_rules(limits: AlertLimits = DEFAULTS.limits) -> dict[str, str]:
    """Return the predicate for each static-threshold alert type, in priority order. Only finite metrics can match."""

    def exceeds_limit(metric: str) -> str:
        return f"({metric} > {double(getattr(limits, metric))} AND {metric} < double('inf'))"

    return {
        "HIGH_CPU": exceeds_limit("cpu_usage"),
        "HIGH_MEMORY": exceeds_limit("memory_usage"),
        "SLOW_RESPONSE": exceeds_limit("response_time"),
    }


def any_rule_matches(rules: Mapping[str, str]) -> str:
    """True if at least one rule matches."""
    return f"({' OR '.join(rules.values())})"


def first_matching_rule(rules: Mapping[str, str]) -> str:
    """Return the name of the first matching rule, or null if none matches."""
    return (
        "CASE "
        + " ".join(
            f"WHEN {condition} THEN '{name}'" for name, condition in rules.items()
        )
        + " END"
    )
