"""UTC timestamp expressions that are independent of the session time zone."""

from __future__ import annotations

from hostpulse.functions.sql import text

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * 60 * MICROS_PER_MINUTE

# CSV and JSON options for ISO 8601 timestamps with microsecond precision, with and without a zone offset.
ISO_UTC = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"}
ISO_UTC_WITHOUT_ZONE = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}

_ZONE = r"(Z|[+-]\d\d(:?\d\d)?)"


def parse_iso_time(value: str, separators: str = "T") -> str:
    """Parse an ISO 8601 timestamp with optional seconds, fraction and offset (UTC by default); null if invalid.

    A plain cast would also accept date-only values, year-only values and zone names, and would apply the session
    time zone.
    """
    minute_pattern = rf"^\d{{4}}-\d\d-\d\d[{separators}]\d\d:\d\d"
    second_pattern = minute_pattern + r":\d\d(\.\d+)?"
    normalizations = {
        second_pattern: f"concat({value}, 'Z')",
        second_pattern + _ZONE: value,
        minute_pattern: f"concat({value}, ':00Z')",
        minute_pattern
        + _ZONE: f"concat(left({value}, 16), ':00', substr({value}, 17))",
    }
    end_anchor = r"\z"
    cases = " ".join(
        f"WHEN {value} RLIKE {text(pattern + end_anchor)} THEN {expr}"
        for pattern, expr in normalizations.items()
    )
    return f"try_cast(CASE {cases} END AS timestamp)"


def _micros_of_day(timestamp: str) -> str:
    return f"pmod(unix_micros({timestamp}), {MICROS_PER_DAY})"


def utc_date(timestamp: str) -> str:
    """Return the UTC calendar date."""
    return f"date_from_unix_date(int((unix_micros({timestamp}) - {_micros_of_day(timestamp)}) div {MICROS_PER_DAY}))"


def utc_minute_of_day(timestamp: str) -> str:
    """Return the number of whole minutes since UTC midnight."""
    return f"int({_micros_of_day(timestamp)} div {MICROS_PER_MINUTE})"


def add_seconds(timestamp: str, seconds: int) -> str:
    """Add an exact number of seconds to ``timestamp``."""
    return (
        f"timestamp_micros(unix_micros({timestamp}) + ({seconds * MICROS_PER_SECOND}))"
        if seconds
        else timestamp
    )
