"""Conversion and aggregation of numeric vectors across Spark, Arrow and NumPy."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hostpulse.functions.sql import aliased_columns

VECTOR_SCHEMA = "vector array<double>"


def to_matrix(batch: pa.RecordBatch | pa.Table, columns: Sequence[str]) -> np.ndarray:
    """Convert numeric columns, which must not contain nulls, to an array of shape (rows, columns)."""
    return np.column_stack([batch[name].to_numpy() for name in columns])


def sliding_windows(readings: np.ndarray, length: int) -> np.ndarray:
    """Return a view of all windows of ``length`` consecutive readings, with shape (windows, length, features)."""
    if len(readings) < length:
        return np.empty((0, length, readings.shape[1]))
    return np.lib.stride_tricks.sliding_window_view(readings, length, axis=0).swapaxes(
        1, 2
    )


def to_list_array(values: np.ndarray) -> pa.ListArray:
    """Convert ``values`` to an Arrow list array with one flattened list per entry along the first axis."""
    offsets = np.arange(len(values) + 1, dtype=np.int32) * math.prod(values.shape[1:])
    return pa.ListArray.from_arrays(offsets, values.ravel())


def to_vector_batch(values: np.ndarray) -> pa.RecordBatch:
    """Flatten ``values`` into a single-row record batch matching ``VECTOR_SCHEMA``."""
    return pa.record_batch({"vector": to_list_array(values[None])})


def sum_vectors(partials_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Sum the ``vector`` column element-wise per group.

    Grouping by element index distributes the work across the cluster, however many tasks contribute a vector.
    """
    return (
        partials_df.selectExpr(*group_cols, "posexplode(vector) AS (place, value)")
        .groupBy(*group_cols, "place")
        .agg(*aliased_columns(total="sum(value)"))
        .groupBy(*group_cols)
        .agg(
            *aliased_columns(
                vector="sort_array(collect_list(struct(place, total))).total"
            )
        )
    )


def collect_sum(partials_df: DataFrame) -> np.ndarray:
    """Sum the ``vector`` column element-wise over all rows. Only the result is collected to the driver."""
    return np.array(sum_vectors(partials_df).first().vector)
