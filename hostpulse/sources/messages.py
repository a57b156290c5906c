"""JSON serialization and deserialization for the log and alert topics."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostpulse.functions.numeric import finite_or_null
from hostpulse.functions.sql import timestamp
from hostpulse.functions.times import ISO_UTC, ISO_UTC_WITHOUT_ZONE, parse_iso_time
from hostpulse.schemas import METRIC_FIELDS, METRICS
from hostpulse.sources.json_objects import variant_to_string, with_json_objects

LOG_FIELDS = ("log_timestamp", *METRICS, "is_anomaly", "source", "batch_id")

# Covers both log message layouts: label and source are either nested in ``metadata`` or at the top level.
MESSAGE_SCHEMA = (
    f"timestamp string, metrics struct<{METRIC_FIELDS}>, "
    "metadata struct<is_anomaly int, source variant, batch_id bigint>, is_anomaly int, source variant"
)

# Fallback used when publishing rows with a null source.
DEFAULT_SOURCE = "log_generator"


def parse_messages(messages: DataFrame, batch_id_type: str = "int") -> DataFrame:
    """Parse batch or streaming messages, adding ``LOG_FIELDS`` and ``is_readable`` and decoding the key.

    Malformed messages are never dropped and never fail the job. If the value is not a single complete UTF-8 JSON
    object, ``is_readable`` is false and all parsed fields are null. Otherwise, only missing or invalid fields are null.
    """
    envelope_exprs = [
        (
            "make_valid_utf8(string(message_key)) AS message_key"
            if name == "message_key"
            else name
        )
        for name in messages.columns
    ]
    parsed = with_json_objects(
        messages, "try_validate_utf8(string(message_value))", MESSAGE_SCHEMA
    )
    return parsed.selectExpr(
        *envelope_exprs,
        "explode(array(if(size(objects) = 1, objects[0], NULL))) AS body",
    ).selectExpr(
        *messages.columns,
        "body IS NOT NULL AS is_readable",
        f"explode(array({parse_iso_time('body.timestamp')})) AS log_timestamp",
        *(f"{finite_or_null(f'body.metrics.{name}')} AS {name}" for name in METRICS),
        "coalesce(body.metadata.is_anomaly, body.is_anomaly) AS is_anomaly",
        f"coalesce({variant_to_string('body.metadata.source')}, {variant_to_string('body.source')}) AS source",
        f"try_cast(body.metadata.batch_id AS {batch_id_type}) AS batch_id",
    )


def encode_logs(
    logs: DataFrame, key_column: str | None = "source", sent_at: datetime | None = None
) -> DataFrame:
    """Serialize each log row as a nested JSON message, using ``row_id`` as the ``message_id``.

    Missing metrics and labels default to 0. A missing timestamp defaults to ``sent_at``, or the current time if unset.
    If ``key_column`` is None or its value is empty, the key is null, which distributes messages across partitions.
    """
    metrics = ", ".join(
        f"coalesce({finite_or_null(name)}, 0D) AS {name}" for name in METRICS
    )
    metadata = f"coalesce(is_anomaly, 0) AS is_anomaly, coalesce(source, '{DEFAULT_SOURCE}') AS source, batch_id"
    event_time = (
        f"coalesce(log_timestamp, {timestamp(sent_at) if sent_at else 'now()'})"
    )
    body = f"struct({event_time} AS timestamp, struct({metrics}) AS metrics, struct({metadata}) AS metadata)"
    return logs.select(
        F.expr("row_id AS message_id"),
        F.expr(f"binary(nullif(string({key_column or 'NULL'}), '')) AS message_key"),
        F.to_json(F.expr(body), ISO_UTC_WITHOUT_ZONE)
        .cast("binary")
        .alias("message_value"),
    )


def encode_records(
    df: DataFrame, columns: Sequence[str], key_column: str = "source"
) -> DataFrame:
    """Serialize each row (e.g. an alert) as a flat JSON message."""
    return df.select(
        F.expr(f"binary({key_column}) AS message_key"),
        F.to_json(F.expr(f"struct({', '.join(columns)})"), ISO_UTC)
        .cast("binary")
        .alias("message_value"),
    )


def decode_records(messages: DataFrame, schema: str) -> DataFrame:
    """Deserialize messages produced by :func:`encode_records` into a string key and the record fields."""
    record = F.from_json(F.expr("string(message_value)"), schema, ISO_UTC)
    return messages.select(
        F.expr("string(message_key) AS message_key"), F.inline(F.array(record))
    )
