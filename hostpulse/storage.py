"""Shared storage utilities: working folders, reliable checkpoints and Hadoop file system helpers."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession

from hostpulse.functions.sql import aliased_columns

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Matches Spark part files, marker files and partition folders.
_SPARK_OUTPUT_PATTERN = re.compile(r"\.?(part-|_)|\w+=")


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
        if not configured_dir and sc.master.split("[")[0] != "local":
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="hostpulse-"))
    return sc.getCheckpointDir()


def job_folder(spark: SparkSession, output_folder: str | None = None) -> str:
    """Return ``output_folder`` if given, otherwise a unique job path under the shared folder."""
    return output_folder or f"{get_shared_folder(spark)}/job-{uuid.uuid4().hex}"


def make_scratch_folder(spark: SparkSession) -> str:
    """Create a temporary folder in shared storage that is deleted when the application exits."""
    folder = job_folder(spark)
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder, so the result can be reused even after executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_aggregates(
    rows: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``rows`` with :func:`materialize` and collect SQL aggregates in the same pass."""
    observation = Observation()
    checkpointed = materialize(
        rows.observe(observation, *aliased_columns(**aggregates))
    )
    return checkpointed, observation.get


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block. Intended for recomputable data, such as a micro-batch."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` fully qualified (absolute, with a scheme), so it resolves identically on every node."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path`` on the file system it resolves to."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def file_bytes(spark: SparkSession, uri: str) -> int:
    """Return a file's size in bytes, given its URI as returned by ``DataFrame.inputFiles``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, unquote(uri))
    return fs.getFileStatus(hadoop_path).getLen()


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def validate_overwrite_path(spark: SparkSession, folder: str) -> None:
    """Raise ``FileExistsError`` if ``folder`` contains anything but Spark output, to prevent accidental data loss."""
    unexpected_entries = [
        name
        for name in list_folder(spark, folder)
        if not _SPARK_OUTPUT_PATTERN.match(name)
    ]
    if unexpected_entries:
        raise FileExistsError(
            f"{folder} holds {unexpected_entries[0]!r}, which is not the output of an earlier run"
        )


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create ``folder`` and its parents if they do not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, destination: str) -> None:
    """Rename a file or folder within one file system."""
    fs, hadoop_path = _resolve_hadoop_path(spark, source)
    if not fs.rename(hadoop_path, _resolve_hadoop_path(spark, destination)[1]):
        raise OSError(f"cannot move {source} to {destination}")
