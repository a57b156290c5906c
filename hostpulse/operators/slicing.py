"""Range partitioning of ordered groups into balanced slices, used by every order-dependent operator.

``Window.partitionBy("source")`` is prone to skew: it sends a whole source to one task, and one source may hold
a third of the table. This module instead splits rows in (group, order) order at sampled boundaries (cuts).
Small groups share a slice, a hot group spans many, and ordinary window functions run within (slice, group).

Little data has to cross a boundary. At most one group spans each one, so running totals need one extra value
per slice, and trailing windows need the few rows just before the boundary, which are replicated to both slices.
The boundaries are constants in the query plan, so a retried task assigns every row to the same slice.
Inputs are scanned more than once, so they must be deterministic, and expensive ones should be materialized.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

SLICE = "_slice"
# 1 on the copy of a row that is replicated into the next slice only as lookback; otherwise 0.
OVERLAP = "_borrowed"

SLICE_ROWS_SETTING = "spark.hostpulse.sliceRows"
DEFAULT_SLICE_ROWS = 2_000_000
MIN_SLICE_ROWS = 2_048
MAX_SLICES = 65_536
SAMPLES_PER_SLICE = 256
MAX_SAMPLES = 32 * MAX_SLICES

Key = dict[str, object]


@dataclass(frozen=True)
class Ordering:
    """A sort specification: one series per value of the ``groups`` columns, ascending by the SQL expressions ``by``."""

    groups: tuple[str, ...]
    by: tuple[str, ...]

    @property
    def terms(self) -> tuple[str, ...]:
        return (*self.groups, *self.by)


def compute_slice_count(
    spark: SparkSession,
    row_count: int,
    min_rows: int = MIN_SLICE_ROWS,
    max_rows: float = math.inf,
) -> int:
    """Return the slice count that keeps slices within ``spark.hostpulse.sliceRows`` and, for costly work, ``max_rows``.

    The count is rounded up toward a multiple of the core count, as long as each slice still gets ``min_rows``,
    so that the last wave of tasks leaves no core idle.
    """
    min_slices = math.ceil(
        row_count
        / min(
            int(spark.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS))), max_rows
        )
    )
    num_cores = spark.sparkContext.defaultParallelism
    rounded_slices = math.ceil(min_slices / num_cores) * num_cores
    return min(
        max(min_slices, min(rounded_slices, row_count // min_rows), 1), MAX_SLICES
    )


def with_sorted_position(
    df: DataFrame, output_col: str, size: int, can_advance: Callable[[str, int], str]
) -> DataFrame:
    """Add each row's insertion index among up to ``size`` sorted entries, using a binary search in generated code.

    ``can_advance(position, step)`` returns the SQL predicate for whether a row that sorts after ``position`` entries
    also sorts after the next ``step``. The predicate may evaluate to null if fewer entries remain.
    """
    columns, position = df.columns, "0"
    for bit in reversed(range(size.bit_length())):
        step = 1 << bit
        next_position = (
            f"if({can_advance(position, step)}, {position} + {step}, {position})"
        )
        position = f"_position{bit}"
        df = df.selectExpr("*", f"{next_position} AS {position}")
    return df.selectExpr(*columns, f"{position} AS {output_col}")


@dataclass(frozen=True)
class _SortKey:
    """A composite sort key as a struct. On the driver, a key is a dict of its non-null fields k0, k1 and so on."""

    terms: tuple[str, ...]
    types: tuple[str, ...]

    @classmethod
    def of(cls, df: DataFrame, terms: Sequence[str]) -> _SortKey:
        dtypes = [dtype for _, dtype in df.selectExpr(*terms).dtypes]
        typed_terms = [
            (
                (f"unix_micros({term})", "bigint")
                if dtype == "timestamp"
                else (term, dtype)
            )
            for term, dtype in zip(terms, dtypes, strict=True)
        ]
        return cls(*zip(*typed_terms, strict=True))

    @property
    def fields(self) -> list[str]:
        return [f"k{index}" for index in range(len(self.terms))]

    @property
    def sql(self) -> str:
        return f"struct({', '.join(map('{} AS {}'.format, self.terms, self.fields))})"

    def prefix(self, length: int) -> _SortKey:
        return _SortKey(self.terms[:length], self.types[:length])

    def project(self, key: Key) -> Key:
        return {field: key[field] for field in self.fields if field in key}

    def look_up(self, keys: Sequence[Key], index: str) -> str:
        """Return SQL for ``keys[index]``, or null if out of bounds. Spark constant-folds the array."""
        keys_hex = json.dumps([self.project(key) for key in keys]).encode().hex()
        struct_type = (
            f"struct<{', '.join(map('{}: {}'.format, self.fields, self.types))}>"
        )
        return f"get(from_json(string(X'{keys_hex}'), 'array<{struct_type}>'), {index})"


@dataclass(frozen=True, eq=False)
class Slicing:
    """Slice boundaries for an ordering. Slice ``s + 1`` starts at ``cuts[s]``; its overlap starts at ``leads[s]``."""

    ordering: Ordering
    key: _SortKey | None = None
    cuts: Sequence[Key] = ()
    leads: Sequence[Key] = ()

    @classmethod
    def plan(
        cls,
        df: DataFrame,
        ordering: Ordering,
        lookback: int = 0,
        row_count: int | None = None,
        min_rows: int = MIN_SLICE_ROWS,
        max_rows: float = math.inf,
    ) -> Slicing:
        """Choose boundaries from a sample of up to about ``MAX_SAMPLES`` sort keys. Only the boundaries are collected.

        A ``lookback`` requires an ordering without ties. Each overlap starts that many sampled keys before its
        boundary. The sample is a subset of the input, so at least ``lookback`` rows lie in between.
        Passing ``row_count`` saves a scan. An upper bound is enough, such as the count in a Parquet table's footers.
        """
        row_count = df.count() if row_count is None else row_count
        num_slices = compute_slice_count(df.sparkSession, row_count, min_rows, max_rows)
        if num_slices == 1:
            return cls(ordering)
        key = _SortKey.of(df, ordering.terms)
        stride = f"greatest(size(keys) / {num_slices}, {lookback + 1})"
        cut_indices = f"filter(transform(sequence(1, {num_slices - 1}), n -> int(n * {stride})), i -> i < size(keys))"
        [bounds_json] = (
            df.sample(
                fraction=min(num_slices * SAMPLES_PER_SLICE, MAX_SAMPLES, row_count)
                / row_count,
                seed=0,
            )
            .selectExpr(f"sort_array(collect_list({key.sql})) AS keys")
            .selectExpr(
                f"to_json(transform({cut_indices}, i -> array(keys[i - {lookback}], keys[i])))"
            )
            .first()
        )
        bounds = json.loads(bounds_json)
        get_group = key.prefix(len(ordering.groups)).project
        # The overlap needs no rows from other groups. A key with only the group's fields sorts before all its rows.
        overlap_starts = [
            start if get_group(start) == get_group(cut) else get_group(cut)
            for start, cut in bounds
        ]
        return cls(
            ordering,
            key,
            [cut for _, cut in bounds],
            overlap_starts if lookback else (),
        )

    @property
    def count(self) -> int:
        """The number of slices."""
        return len(self.cuts) + 1

    @property
    def piece(self) -> tuple[str, ...]:
        """The window partition key: the group columns and the slice ID."""
        return (*self.ordering.groups, SLICE)

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the ``SLICE`` and ``OVERLAP`` columns, replicating overlap rows into the next slice."""
        columns, slice_ids = df.columns, "array(0)"
        if self.cuts:
            keyed_df = df.selectExpr("*", f"{self.key.sql} AS _key")
            df = with_sorted_position(keyed_df, "_home", len(self.cuts), self._passes)
            slice_ids = "array(_home)"
        if self.leads:
            slice_ids = f"if(_key >= {self.key.look_up(self.leads, '_home')}, array(_home, _home + 1), {slice_ids})"
        # The generator also blocks predicate pushdown, which would inline the binary search into filters on the slice.
        return df.selectExpr(
            *columns, f"posexplode({slice_ids}) AS ({OVERLAP}, {SLICE})"
        )

    def straddling(self, assigned_df: DataFrame) -> DataFrame:
        """Return the rows whose group may continue in an adjacent slice: at most two groups per slice."""
        if not self.ordering.groups:
            return assigned_df
        group_key = self.key.prefix(len(self.ordering.groups))
        lower_group, upper_group = (
            group_key.look_up(self.cuts, index) for index in (f"{SLICE} - 1", SLICE)
        )
        return assigned_df.filter(
            f"{group_key.sql} <=> {lower_group} OR {group_key.sql} <=> {upper_group}"
        )

    def openings(self, spark: SparkSession) -> DataFrame:
        """Return one row of ``piece`` columns per boundary: the first group and ID of the slice that starts there."""
        cuts_df = spark.range(len(self.cuts), numPartitions=1)
        group_key = self.key.prefix(len(self.ordering.groups))
        group_exprs = [
            f"{group_key.look_up(self.cuts, 'int(id)')}.{field}"
            for field in group_key.fields
        ]
        return cuts_df.selectExpr(*group_exprs, "int(id + 1)").toDF(*self.piece)

    def shuffle(self, assigned_df: DataFrame) -> DataFrame:
        """Repartition to one partition per slice. With a single slice, any shuffle is left to the window functions."""
        return (
            assigned_df.repartitionById(self.count, SLICE) if self.cuts else assigned_df
        )

    def over(self, frame: str = "") -> str:
        """Return the ordered ``OVER`` clause, partitioned by group and slice."""
        return f"OVER (PARTITION BY {', '.join(self.piece)} ORDER BY {', '.join(self.ordering.by)} {frame})"

    def _passes(self, position: str, step: int) -> str:
        # Each binary search step embeds only the boundaries it can reach, so each appears in the query plan once.
        return f"{self.key.look_up(self.cuts[step - 1 :: 2 * step], f'int({position} div {2 * step})')} <= _key"
