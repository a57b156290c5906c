"""Batch and streaming readers that load Parquet tables from a data directory with their declared schemas."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from hostpulse.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Return the table's path, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a batch DataFrame."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a stream, with its existing files as the backlog."""
    # The file source rejects a path to a single file, but accepts a glob that matches it.
    escaped_dir = re.sub(r"([{}\[\]*?\\])", r"\\\1", str(data_dir))
    return spark.readStream.schema(TABLE_SCHEMAS[name]).parquet(
        table_path(escaped_dir, f"{{{name}}}")
    )
