"""Numeric expressions that safely handle invalid metric values and division by zero."""

from __future__ import annotations

from hostpulse.functions.sql import double

# A range or standard deviation below this is treated as zero.
MIN_RANGE = 1e-9


def is_finite(*values: str) -> str:
    """True if none of ``values`` is null, NaN or infinite. Uses plain comparisons for Parquet predicate pushdown."""
    return (
        "("
        + " AND ".join(
            f"{value} > double('-inf') AND {value} < double('inf')" for value in values
        )
        + ")"
    )


def finite_or_null(value: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"if({is_finite(value)}, {value}, NULL)"


def safe_divide(numerator: str, denominator: str) -> str:
    """Return the quotient, or 0 if the denominator is 0."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def min_max_scale(value: str, low: str, high: str) -> str:
    """Map ``low`` to 0 and ``high`` to 1, without clipping. A range below ``MIN_RANGE`` maps everything to 0."""
    return f"if({high} - {low} < {double(MIN_RANGE)}, 0D, ({value} - {low}) / ({high} - {low}))"


def uniform(seed: int, salt: str, *keys: str) -> str:
    """Generate a deterministic pseudo-random number in [0, 1) by hashing the arguments.

    Unlike ``rand``, the result is stable across repartitioning and task retries.
    Different salts give independent draws.
    """
    return f"(shiftrightunsigned(xxhash64({seed}, '{salt}', {', '.join(keys)}), 11) / {double(2**53)})"
