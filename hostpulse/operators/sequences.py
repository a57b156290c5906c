"""Sliding windows over consecutive rows of a series. Each window is identified by its last row."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hostpulse.functions.sql import array, column_map
from hostpulse.operators.running import (
    RunningAggregate,
    TotalAggregate,
    with_sliced_aggregates,
)
from hostpulse.operators.slicing import (
    OVERLAP,
    MIN_SLICE_ROWS,
    SLICE,
    Ordering,
    Slicing,
)
from hostpulse.operators.vectors import sliding_windows, to_matrix

_IS_WINDOW_END = "_ends_window"

# Takes windows of shape (count, length, features) and returns one array of ``count`` values per output column.
WindowFunction = Callable[[np.ndarray], Sequence[np.ndarray]]


def _iter_batch_windows(
    batches: Iterable[pa.RecordBatch], features: Sequence[str], length: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield each Arrow batch of a sorted partition with the windows that end in it."""
    lookback_rows = np.zeros((length - 1, len(features)))
    for batch in batches:
        readings = np.concatenate([lookback_rows, to_matrix(batch, features)])
        lookback_rows = readings[batch.num_rows :]
        yield batch, sliding_windows(readings, length)[
            batch[_IS_WINDOW_END].to_numpy(zero_copy_only=False)
        ]


@dataclass(frozen=True, eq=False)
class SequenceWindows:
    """Sliding windows backed by a single shuffle that co-locates each row with its preceding rows.

    Rows are shuffled once rather than once per window, and a series of any length is spread evenly across tasks.
    """

    laid_out: DataFrame
    slicing: Slicing
    length: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        ordering: Ordering,
        length: int,
        row_count: int | None = None,
        min_rows: int = MIN_SLICE_ROWS,
        max_rows: float = math.inf,
        **aggregates: RunningAggregate | TotalAggregate,
    ) -> SequenceWindows:
        """Build windows over ``df``, adding any ``aggregates`` in the same pass. ``ordering`` must have no ties."""
        slicing = Slicing.plan(df, ordering, length - 1, row_count, min_rows, max_rows)
        is_window_end = f"{OVERLAP} = 0 AND row_number() {slicing.over()} >= {length}"
        sliced_df = with_sliced_aggregates(df, slicing, aggregates)
        return cls(
            sliced_df.withColumn(_IS_WINDOW_END, F.expr(is_window_end)), slicing, length
        )

    def last_rows(self) -> DataFrame:
        """Return the last row of each window."""
        return self.laid_out.filter(_IS_WINDOW_END).drop(SLICE, OVERLAP, _IS_WINDOW_END)

    def with_columns(self, **expressions: str) -> SequenceWindows:
        """Add columns from SQL expressions, which may use :meth:`earlier`, :meth:`across` and :meth:`flattened`."""
        return replace(
            self, laid_out=self.laid_out.withColumns(column_map(**expressions))
        )

    def ending_where(self, condition: str) -> SequenceWindows:
        """Keep the windows whose last row meets ``condition``."""
        return self.with_columns(
            **{_IS_WINDOW_END: f"{_IS_WINDOW_END} AND ({condition}) IS TRUE"}
        )

    def earlier(self, expression: str, offset: int) -> str:
        """Return SQL for ``expression`` lagged by ``offset`` rows within the window."""
        return (
            f"lag({expression}, {offset}) {self.slicing.over()}"
            if offset
            else expression
        )

    def across(self, aggregate: str) -> str:
        """Return SQL for an aggregate over the rows of the window."""
        return f"{aggregate} {self.slicing.over(f'ROWS BETWEEN {self.length - 1} PRECEDING AND CURRENT ROW')}"

    def flattened(self, features: Sequence[str]) -> str:
        """Return SQL that flattens the window into a row-major array, oldest row first."""
        return f"flatten({self.across(f'collect_list({array(features)})')})"

    def score(
        self,
        features: Sequence[str],
        score_fn: WindowFunction,
        result_schema: str,
        keep: Sequence[str],
        keep_unscored: bool = False,
    ) -> DataFrame:
        """Score each window with the NumPy function ``score_fn``.

        The output has the ``keep`` columns of the window's last row, followed by the ``result_schema`` columns.
        With ``keep_unscored``, rows that do not end a window are also returned, with null results.
        """
        length, keep = self.length, list(keep)
        schema = StructType(
            [
                *(self.laid_out.schema[name] for name in keep),
                *StructType.fromDDL(result_schema),
            ]
        )
        output_cols = schema.names

        def score_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch, windows in _iter_batch_windows(batches, features, length):
                is_window_end = batch[_IS_WINDOW_END].to_numpy(zero_copy_only=False)
                output_mask = (
                    batch[OVERLAP].to_numpy() == 0 if keep_unscored else is_window_end
                )
                window_indices = pa.array(
                    (np.cumsum(is_window_end) - 1)[output_mask],
                    mask=~is_window_end[output_mask],
                )
                results = [
                    pa.array(values).take(window_indices)
                    for values in score_fn(windows)
                ]
                yield pa.record_batch(
                    [*batch.select(keep).filter(output_mask).columns, *results],
                    names=output_cols,
                )

        return self._sorted([*keep, *features, OVERLAP]).mapInArrow(
            score_partition, schema
        )

    def summarize(
        self,
        features: Sequence[str],
        reduce_fn: Callable[[Iterator[np.ndarray]], Iterable[pa.RecordBatch]],
        result_schema: str,
    ) -> DataFrame:
        """Reduce each partition's windows to a few rows with ``reduce_fn``, which receives them in batches."""
        length = self.length

        def summarize_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield from reduce_fn(
                windows for _, windows in _iter_batch_windows(batches, features, length)
            )

        return self._sorted(features).mapInArrow(summarize_partition, result_schema)

    def _sorted(self, columns: Sequence[str]) -> DataFrame:
        # The window functions already sorted the rows, so this explicit sort guarantees the order at no extra cost.
        sort_cols = [
            F.expr(term) for term in (*self.slicing.piece, *self.slicing.ordering.by)
        ]
        return self.laid_out.sortWithinPartitions(*sort_cols).selectExpr(
            *dict.fromkeys(columns), _IS_WINDOW_END
        )


def with_window_variance(
    windows: SequenceWindows, features: Sequence[str], output_col: str = "residual"
) -> DataFrame:
    """Return each window's last row with the mean of the window's per-feature population variances.

    This equals the mean squared error of reconstructing the window from its own per-feature means.
    """
    variance_sum = " + ".join(
        windows.across(f"var_pop({feature})") for feature in features
    )
    return windows.with_columns(
        **{output_col: f"({variance_sum}) / {len(features)}"}
    ).last_rows()
