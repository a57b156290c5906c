"""Per-source detectors, each fitted on a source's earlier rows and used to score its later rows.

A typical source is fitted and scored in a single task, so its model, which is larger than its data, is never shuffled.
A source with more than ``block_rows`` rows is split into blocks of that size: Spark reduces the training blocks to
the inputs needed for fitting (moments and the rows sampled by the trees), and each test block is scored in its own
task. Both paths produce the same scores.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hostpulse.config import DEFAULTS, Config, ModelConfig
from hostpulse.functions.sql import aliased_columns
from hostpulse.models.detector import RAW_SCORES_SCHEMA, Detector
from hostpulse.models.linear import solve_linear_autoencoder, window_moments
from hostpulse.models.scaler import Scaler, moment_aggregates
from hostpulse.models.trees import Forest, grow_trees
from hostpulse.operators.joins import GroupStats, null_safe_join, with_group_stats
from hostpulse.operators.readings import SOURCE_SERIES, TIME_ORDER
from hostpulse.operators.running import with_row_index
from hostpulse.operators.slicing import compute_slice_count
from hostpulse.operators.vectors import (
    VECTOR_SCHEMA,
    sliding_windows,
    sum_vectors,
    to_list_array,
    to_matrix,
)
from hostpulse.storage import materialize

MIN_SOURCE_ROWS = 100
BLOCK_ROWS = 25_000

_PASSTHROUGH_COLUMNS = ["row_id", "source", "train_count", "is_anomaly"]
_SCORE_SCHEMA = f"row_id bigint, source string, train_count bigint, is_anomaly int, {RAW_SCORES_SCHEMA}"
_TIME_SORT_KEYS = [(name, "ascending") for name in TIME_ORDER]
# Fitting a forest is expensive enough to justify a task for even a few small sources.
_MIN_ROWS_PER_TASK = 1_000


def _sample_row_indices(train_count: int, config: ModelConfig) -> np.ndarray:
    """Sample training row indices without replacement, independently for each tree."""
    rng = np.random.default_rng([config.seed, 0])
    sample_size = min(config.rows_per_tree, train_count)
    return np.array(
        [
            rng.choice(train_count, sample_size, replace=False)
            for _ in range(config.trees)
        ]
    )


def _fit(
    scaler: Scaler, moments: np.ndarray, samples: np.ndarray, config: ModelConfig
) -> Detector:
    forest = Forest(
        grow_trees(scaler.apply(samples), np.random.default_rng([config.seed, 1]))
    )
    autoencoder = solve_linear_autoencoder(moments, config.components).model
    return Detector(scaler, forest, autoencoder, window_length=config.window_length)


def _score(detector: Detector, table: pa.Table) -> pa.Table:
    readings = to_matrix(table, detector.scaler.features)
    scores = detector.score_array(sliding_windows(readings, detector.window_length))
    window_ends = table.select(_PASSTHROUGH_COLUMNS).slice(detector.window_length - 1)
    return pa.table(
        [*window_ends.columns, *scores],
        names=[*_PASSTHROUGH_COLUMNS, "sequence_raw", "isolation_raw"],
    )


def _score_whole_sources(
    df: DataFrame, num_partitions: int, config: ModelConfig
) -> DataFrame:
    def fit_and_score(table: pa.Table) -> pa.Table:
        table = table.sort_by(_TIME_SORT_KEYS)
        train_count = table["train_count"][0].as_py()
        readings = to_matrix(table, config.features)[:train_count]
        scaler = Scaler.from_moments(
            readings.mean(axis=0), (readings - readings[0]).std(axis=0), config.features
        )
        moments = window_moments(
            sliding_windows(scaler.apply(readings), config.window_length)
        )
        return _score(
            _fit(
                scaler,
                moments,
                readings[_sample_row_indices(train_count, config)],
                config,
            ),
            table.slice(train_count),
        )

    return (
        df.repartition(num_partitions, "source")
        .groupBy("source")
        .applyInArrow(fit_and_score, _SCORE_SCHEMA)
    )


def _blocks(
    df: DataFrame, index_expr: str, block_rows: int, window_length: int
) -> DataFrame:
    """Add a ``block`` column, copying each block's leading rows into the previous block to complete its windows."""
    first_block = f"greatest({index_expr} - {window_length - 1}, 0) div {block_rows}"
    return df.selectExpr(
        "*",
        f"explode(sequence({first_block}, ({index_expr}) div {block_rows})) AS block",
    )


def _scaler_from_block(block: pa.Table, config: ModelConfig) -> Scaler:
    return Scaler.from_moments(
        block["means"][0].as_py(), block["deviations"][0].as_py(), config.features
    )


def _prepare_training_inputs(
    train_df: DataFrame, block_rows: int, config: ModelConfig
) -> DataFrame:
    """Return each source's training window ``moments`` and the readings any tree sampled (``drawn``), in row order."""

    def reduce_block(block: pa.Table) -> pa.Table:
        readings = to_matrix(block.sort_by("row_index"), config.features)
        moments = window_moments(
            sliding_windows(
                _scaler_from_block(block, config).apply(readings), config.window_length
            )
        )
        block_ids, offsets = np.divmod(
            np.unique(_sample_row_indices(block["train_count"][0].as_py(), config)),
            block_rows,
        )
        samples = readings[offsets[block_ids == block["block"][0].as_py()]]
        metadata = block.select(["source", "block", "source_rows", "train_count"])[:1]
        return metadata.append_column(
            "vector", to_list_array(moments[None])
        ).append_column("drawn", to_list_array(samples[None]))

    schema = f"source string, block long, source_rows long, train_count long, {VECTOR_SCHEMA}, drawn array<double>"
    grouped_blocks = _blocks(
        train_df, "row_index", block_rows, config.window_length
    ).groupBy("source", "block")
    reduced_df = materialize(grouped_blocks.applyInArrow(reduce_block, schema))
    aggregates = aliased_columns(
        drawn="flatten(sort_array(collect_list(struct(block, drawn))).drawn)",
        test_blocks=f"ceil(max(source_rows - train_count) / {block_rows})",
    )
    samples_df = reduced_df.filter("size(drawn) > 0").groupBy("source").agg(*aggregates)
    return null_safe_join(
        sum_vectors(reduced_df, ["source"]).withColumnRenamed("vector", "moments"),
        samples_df,
        ["source"],
    )


def _score_sources_in_blocks(
    df: DataFrame, block_rows: int, config: ModelConfig
) -> DataFrame:
    def score_block(block: pa.Table, training_inputs: pa.Table) -> pa.Table:
        moments, samples = (
            training_inputs[name][0].values.to_numpy() for name in ("moments", "drawn")
        )
        _, indices = np.unique(
            _sample_row_indices(block["train_count"][0].as_py(), config),
            return_inverse=True,
        )
        detector = _fit(
            _scaler_from_block(block, config),
            moments,
            samples.reshape(-1, len(config.features))[indices],
            config,
        )
        return _score(detector, block.sort_by("row_index"))

    is_train = "row_index < train_count"
    indexed_df = materialize(with_row_index(df, SOURCE_SERIES).drop("log_timestamp"))
    indexed_df = with_group_stats(
        indexed_df, ["source"], **moment_aggregates(config.features, is_train)
    )
    training_inputs_df = _prepare_training_inputs(
        indexed_df.filter(is_train), block_rows, config
    )
    test_df = _blocks(
        indexed_df.filter(f"NOT {is_train}"),
        "row_index - train_count",
        block_rows,
        config.window_length,
    )
    # Replicate each source's training inputs once per test block, so every block fits the same model.
    replicated_df = (
        GroupStats.of(training_inputs_df, ["source"], weight="test_blocks")
        .join(test_df.select("source", "block").distinct())
        .selectExpr("source AS for_source", "block AS for_block", "moments", "drawn")
    )
    cogrouped = test_df.groupBy("source", "block").cogroup(
        replicated_df.groupBy("for_source", "for_block")
    )
    return cogrouped.applyInArrow(score_block, _SCORE_SCHEMA)


def score_with_own_detectors(
    readings: DataFrame,
    config: Config = DEFAULTS,
    min_rows: int = MIN_SOURCE_ROWS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return raw scores for the test windows of every source with at least ``min_rows`` usable rows."""
    model_config = config.model
    train_ratio = Fraction(str(config.training.train_ratio))
    if model_config.autoencoder != "linear":
        raise ValueError("per-source detectors use the linear autoencoder")
    if (
        min(int(min_rows * train_ratio), min_rows - int(min_rows * train_ratio))
        < model_config.window_length
    ):
        raise ValueError(
            f"{min_rows} rows do not give a source one training window and one test window"
        )
    readings = readings.select(
        "row_id", "source", "log_timestamp", *model_config.features, "is_anomaly"
    )
    counts = aliased_columns(
        source_rows="count(*)",
        train_count=f"count(*) * {train_ratio.numerator}BD div {train_ratio.denominator}",
    )
    source_stats = GroupStats.of(
        readings.groupBy("source").agg(*counts), ["source"], weight="source_rows"
    )
    eligible_df = source_stats.join(readings).filter(f"source_rows >= {min_rows}")
    num_partitions = compute_slice_count(
        readings.sparkSession, source_stats.total_weight, _MIN_ROWS_PER_TASK
    )
    scores_df = _score_whole_sources(
        eligible_df.filter(f"source_rows <= {block_rows}"), num_partitions, model_config
    )
    if source_stats.largest_weight <= block_rows:
        return scores_df
    return scores_df.unionByName(
        _score_sources_in_blocks(
            eligible_df.filter(f"source_rows > {block_rows}"), block_rows, model_config
        )
    )
