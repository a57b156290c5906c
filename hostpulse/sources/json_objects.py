"""JSON parser for messages and uploaded files that rejects invalid syntax but tolerates field type mismatches."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

# The sentinel field name is random so that input data cannot spoof it.
_SENTINEL = f"mark_{uuid.uuid4().hex[:16]}"
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'columnNameOfCorruptRecord', 'skipped')"
)


def variant_to_string(field: str) -> str:
    """Build SQL that extracts a string from a ``variant`` field, or null if the field holds any other type."""
    return f"if(schema_of_variant({field}) = 'STRING', cast({field} AS string), NULL)"


def _parsed(wrapped_json: str, *fields: str) -> str:
    element_schema = ", ".join([*fields, f"{_SENTINEL} boolean"])
    return f"from_json({wrapped_json}, '{_SENTINEL} array<struct<{element_schema}>>, skipped string', {_STRICT_JSON_OPTIONS})"


def with_json_objects(df: DataFrame, json_expr: str, fields: str) -> DataFrame:
    """Parse comma-separated JSON objects from ``json_expr`` into a new ``objects`` array of structs with ``fields``.

    A field of the wrong type becomes null without affecting the others. ``objects`` is null unless the input
    consists solely of one or more well-formed objects.

    ``from_json`` alone cannot validate this: it ignores content after the first value and returns partial results
    on error. The input is therefore wrapped in an array with a trailing sentinel object, which remains the last
    element only if the input's delimiters are balanced. The few records flagged as corrupt are parsed again with no
    declared fields, so that only syntax errors can flag them a second time.
    """
    wrapped_json = (
        f"""concat('{{"{_SENTINEL}":[', {json_expr}, ',{{"{_SENTINEL}":true}}]}}')"""
    )
    is_well_formed = (
        f"try_element_at({_SENTINEL}, -1).{_SENTINEL} AND size(array_compact({_SENTINEL})) = size({_SENTINEL}) "
        f"AND (skipped IS NULL OR {_parsed('skipped')}.skipped IS NULL)"
    )
    # Use the inline() generator so the JSON is parsed once, however many filters and columns reference the result.
    parsed_df = df.selectExpr("*", f"inline(array({_parsed(wrapped_json, fields)}))")
    return parsed_df.selectExpr(
        *df.columns,
        f"if({is_well_formed}, slice({_SENTINEL}, 1, size({_SENTINEL}) - 1), NULL) AS objects",
    )
