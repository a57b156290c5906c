"""Read and write directories of CSV, JSON or Parquet files with lossless round trips."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hostpulse.functions.times import ISO_UTC, parse_iso_time
from hostpulse.operators.readings import nullify_non_finite
from hostpulse.operators.summaries import source_summary
from hostpulse.schemas import LOG_SCHEMA
from hostpulse.storage import validate_overwrite_path

FORMATS = ("csv", "json", "parquet")

# RFC 4180 quoting with whitespace preserved. A null is an empty field; an empty string is a pair of quotes.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_FORMAT_OPTIONS = {
    "csv": {**_CSV_OPTIONS, **ISO_UTC, "multiLine": "true", "lineSep": "\n"},
    "json": ISO_UTC,
    "parquet": {},
}
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


def validate_format(
    file_format: str, supported_formats: Sequence[str] = FORMATS
) -> str:
    """Return the lowercase format name, or raise ``ValueError`` if the format is unsupported."""
    format_name = str(file_format).lower()
    if format_name not in supported_formats:
        raise ValueError(
            f"cannot handle the format {file_format!r}; choose one of {', '.join(supported_formats)}"
        )
    return format_name


def _unique_null_value_option() -> dict[str, str]:
    """Return a unique CSV ``nullValue``. Spark reads matching fields as null, by default even quoted empty strings."""
    return {"nullValue": uuid.uuid4().hex}


def write_folder(
    rows: DataFrame, path: str, file_format: str = "parquet", gzip: bool = False
) -> None:
    """Write ``rows`` to ``path``, overwriting any previous export. NaN and infinite values are written as null.

    ``gzip`` compresses CSV and JSON files; Parquet files are compressed regardless.
    """
    format_name = validate_format(file_format)
    validate_overwrite_path(rows.sparkSession, path)
    cleaned_df = nullify_non_finite(
        rows, [column for column, dtype in rows.dtypes if dtype == "double"]
    )
    compression_options = _GZIP_OPTIONS if gzip and format_name != "parquet" else {}
    cleaned_df.write.options(
        **_FORMAT_OPTIONS[format_name], **compression_options
    ).save(path, format=format_name, mode="overwrite")


def read_folder(
    spark: SparkSession, path: str, file_format: str, schema: str | StructType
) -> DataFrame:
    """Read a directory written by :func:`write_folder`."""
    format_name = validate_format(file_format)
    return spark.read.options(
        **_FORMAT_OPTIONS[format_name], **_unique_null_value_option()
    ).load(path, format=format_name, schema=schema)


def _read_raw_logs(
    spark: SparkSession, path: str, format_name: str, multiline: bool
) -> DataFrame:
    if format_name == "csv":
        return spark.read.options(
            **_CSV_OPTIONS, **_unique_null_value_option(), enforceSchema="false"
        ).csv(path, multiLine=multiline)
    if format_name == "json":
        json_schema = LOG_SCHEMA.replace(
            "log_timestamp timestamp", "log_timestamp string, timestamp string"
        )
        return spark.read.schema(json_schema).json(path)
    # Read TIMESTAMP_NTZ as TIMESTAMP so values are interpreted as UTC; a cast would apply the session time zone.
    parquet_schema = (
        spark.read.parquet(path).schema.toDDL().replace(" TIMESTAMP_NTZ", " TIMESTAMP")
    )
    return spark.read.schema(parquet_schema).parquet(path)


def read_logs(
    spark: SparkSession,
    path: str,
    file_format: str = "parquet",
    multiline: bool = False,
) -> DataFrame:
    """Read log files from any source and conform them to the log schema.

    Columns are matched by name, and ``timestamp`` is an alias for ``log_timestamp``. Missing and invalid values
    become null. CSV files must share the same header; each JSON line holds a record or an array of records.
    Large CSV files are split across tasks unless ``multiline`` is set to allow line breaks in quoted fields.
    """
    raw_df = _read_raw_logs(spark, path, validate_format(file_format), multiline)
    source_types = dict(raw_df.dtypes)

    def build_cast_expr(column: str, dtype: str) -> str:
        if column not in source_types:
            return f"cast(NULL AS {dtype})"
        if dtype == "timestamp" and source_types[column] == "string":
            return parse_iso_time(f"`{column}`", separators="T ")
        return f"try_cast(`{column}` AS {dtype})"

    target_schema = StructType.fromDDL(LOG_SCHEMA)
    columns = {
        field.name: build_cast_expr(field.name, field.dataType.simpleString())
        for field in target_schema
    }
    columns["log_timestamp"] = (
        f"coalesce({columns['log_timestamp']}, {build_cast_expr('timestamp', 'timestamp')})"
    )
    return raw_df.selectExpr(
        *(f"{expr} AS {column}" for column, expr in columns.items())
    )


def store_table(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as Parquet, overwriting any previous output, and return the stored table."""
    validate_overwrite_path(rows.sparkSession, path)
    rows.write.parquet(path, mode="overwrite")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def summarize_log_files(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    file_format: str = "parquet",
    multiline: bool = False,
) -> DataFrame:
    """Run the historical batch job: read log files, then write and return their per-source summary."""
    return store_table(
        source_summary(read_logs(spark, input_path, file_format, multiline)),
        output_path,
    )
