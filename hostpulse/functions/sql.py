"""Helpers for SQL literals and aliased columns."""

from __future__ import annotations

import math
from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def double(value: float | None) -> str:
    """Build a full-precision double literal; Spark would parse a bare ``0.6`` as a decimal."""
    if value is None:
        return "double(NULL)"
    value = float(value)
    return f"({value!r}D)" if math.isfinite(value) else f"double('{value}')"


def text(value: str) -> str:
    """Build an escaped string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def timestamp(value: datetime) -> str:
    """Build a timestamp literal from a timezone-aware datetime."""
    return f"TIMESTAMP_LTZ'{value.isoformat()}'"


def array(items: Iterable[str]) -> str:
    """Build an array from SQL expressions."""
    return f"array({', '.join(items)})"


def aliased_columns(**expressions: str) -> list[Column]:
    """Return one aliased column per keyword argument, for ``agg`` and ``observe``."""
    return [
        F.expr(f"{expression} AS {name}") for name, expression in expressions.items()
    ]


def column_map(**expressions: str) -> dict[str, Column]:
    """Map each keyword argument to a column, for ``withColumns``."""
    return {name: F.expr(expression) for name, expression in expressions.items()}
