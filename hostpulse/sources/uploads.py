"""Parse uploaded log files, stored as text with one file per row, into typed records."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation

from hostpulse.functions.numeric import finite_or_null
from hostpulse.functions.sql import aliased_columns, text
from hostpulse.functions.times import parse_iso_time
from hostpulse.operators.running import with_row_index
from hostpulse.operators.slicing import Ordering
from hostpulse.schemas import METRIC_FIELDS, METRICS
from hostpulse.session import repartition_small_scan
from hostpulse.sources.files import store_table
from hostpulse.sources.json_objects import variant_to_string, with_json_objects

log = logging.getLogger(__name__)

RECORD_FIELDS = ("timestamp", *METRICS, "is_anomaly", "source")

_LINE_BREAK = text(r"\r?\n|\r\z|\A\ufeff")
_NOT_BLANK = text(r"\S")
_QUOTED_FIELD = r'"((?:[^"]++|"")*+)'
# Matches a field and its leading comma. An unterminated quote in a truncated line extends to the end of the line.
_CSV_FIELD = text(rf",((?:{_QUOTED_FIELD})?[^,]*)")
_DECIMAL_NUMBER = text(r"^[-+.\deE\s]+$")
_JSON_ARRAY = text(r"(?s)\A[ \t\r]*\[(.*)\][ \t\r]*\z")
_EMPTY_JSON_ARRAY = text(r"\A[ \t\r]*\[[ \t\r]*\][ \t\r]*\z")


def _has_format(*formats: str) -> str:
    return "file_format RLIKE " + text(rf"(?i)\A({'|'.join(formats)})\z")


IS_SUPPORTED = _has_format("csv", "json")


def get_rejected_files(files: DataFrame) -> DataFrame:
    """Return the ID, format and size of every file that is neither CSV nor JSON."""
    size_expr = "bigint(coalesce(octet_length(file_text), 0)) AS file_bytes"
    return files.filter(f"({IS_SUPPORTED}) IS NOT TRUE").selectExpr(
        "file_id", "file_format", size_expr
    )


def report_rejected_files(files: DataFrame, path: str) -> int:
    """Write the list of unsupported files to ``path`` and return their count, logging a warning if there are any."""
    observation = Observation()
    store_table(
        get_rejected_files(files).observe(
            observation, *aliased_columns(count="count(*)")
        ),
        path,
    )
    if count := observation.get["count"]:
        log.warning(
            "rejected %d uploaded files that are neither CSV nor JSON; they are listed in %s",
            count,
            path,
        )
    return count


def _csv_fields(line: str) -> str:
    unquoted = f"""if(startswith(f, '"'), replace(regexp_extract(f, {text(_QUOTED_FIELD)}, 1), '""', '"'), f)"""
    return f"transform(regexp_extract_all(concat(',', {line}), {_CSV_FIELD}, 1), f -> {unquoted})"


def _parse_csv_records(files: DataFrame, passthrough_cols: list[str]) -> DataFrame:
    """Parse CSV lines using each file's own header, which ``from_csv`` cannot do with its fixed schema."""

    def extract_field(name: str) -> str:
        return f"nullif(get(fields, int(array_position(header, '{name}')) - 1), '') AS {name}"

    return (
        files.selectExpr("*", f"{_csv_fields('get(lines, 0)')} AS header")
        .selectExpr(
            *passthrough_cols,
            "header",
            "posexplode(slice(lines, 2, size(lines))) AS (line_no, line)",
        )
        .selectExpr("*", f"{_csv_fields('line')} AS fields")
        .selectExpr(*passthrough_cols, "line_no", *map(extract_field, RECORD_FIELDS))
        .selectExpr(
            *passthrough_cols,
            "line_no",
            "0 AS item_no",
            "timestamp",
            *(
                f"if({name} RLIKE {_DECIMAL_NUMBER}, try_cast({name} AS double), NULL) AS {name}"
                for name in METRICS
            ),
            "try_cast(is_anomaly AS int) AS is_anomaly",
            "source",
        )
    )


def _parse_json_records(files: DataFrame, passthrough_cols: list[str]) -> DataFrame:
    is_array = f"line RLIKE {_JSON_ARRAY}"
    lines = files.selectExpr(
        *passthrough_cols, "posexplode(lines) AS (line_no, line)"
    ).filter(f"line NOT RLIKE {_EMPTY_JSON_ARRAY}")
    schema = f"timestamp string, {METRIC_FIELDS}, is_anomaly int, source variant"
    records_expr = (
        f"coalesce(if({is_array} OR size(objects) = 1, objects, NULL), array(NULL))"
    )
    return (
        with_json_objects(
            lines,
            f"if({is_array}, regexp_extract(line, {_JSON_ARRAY}, 1), line)",
            schema,
        )
        .selectExpr(
            *passthrough_cols,
            "line_no",
            f"posexplode({records_expr}) AS (item_no, record)",
        )
        .selectExpr(
            *passthrough_cols,
            "line_no",
            "item_no",
            *(f"record.{name}" for name in RECORD_FIELDS if name != "source"),
            f"{variant_to_string('record.source')} AS source",
        )
    )


def parse_file_records(files: DataFrame) -> DataFrame:
    """Parse CSV and JSON files into one row per record, adding a per-file ``record_no``.

    Input columns other than ``file_format`` and ``file_text`` are passed through. Fields are matched by name;
    missing, invalid or non-finite values become null. A JSON line that is neither an object nor an array of
    objects yields a single record with null fields.
    """
    passthrough_cols = [
        name for name in files.columns if name not in ("file_format", "file_text")
    ]
    lines_expr = f"filter(split(file_text, {_LINE_BREAK}), line -> line RLIKE {_NOT_BLANK}) AS lines"
    csv_files, json_files = (
        repartition_small_scan(files.filter(_has_format(name))).selectExpr(
            *passthrough_cols, lines_expr
        )
        for name in ("csv", "json")
    )
    return (
        _parse_csv_records(csv_files, passthrough_cols)
        .unionByName(_parse_json_records(json_files, passthrough_cols))
        .selectExpr(
            *passthrough_cols,
            "row_number() OVER (PARTITION BY file_id ORDER BY line_no, item_no) - 1L AS record_no",
            f"{parse_iso_time('timestamp', 'T ')} AS log_timestamp",
            *(f"{finite_or_null(name)} AS {name}" for name in METRICS),
            "is_anomaly",
            "source",
        )
    )


def parse_records_with_batch_id(files: DataFrame) -> DataFrame:
    """Run :func:`parse_file_records` and add ``batch_id``, the file's zero-based index among supported files by ID."""
    batch_ids = with_row_index(
        files.filter(IS_SUPPORTED).select("file_id"),
        Ordering((), ("file_id",)),
        "batch_id",
    )
    return parse_file_records(files).join(batch_ids, "file_id")
