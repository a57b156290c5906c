"""Isolation forest training and scoring on DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostpulse.config import ModelConfig
from hostpulse.errors import NotEnoughDataError
from hostpulse.functions.numeric import safe_divide, uniform
from hostpulse.functions.sql import array, double, text
from hostpulse.models.scaler import Scaler
from hostpulse.models.trees import LEAF, Forest, Tree, grow_trees
from hostpulse.operators.vectors import to_matrix
from hostpulse.session import ddl_to_arrow_schema

TREE_SCHEMA = (
    "tree_id bigint, split_features array<int>, split_values array<double>, "
    "left_nodes array<int>, right_nodes array<int>, node_sizes array<int>"
)

TREES_PER_GROUP = 10


def sample_candidate_rows(
    readings: DataFrame, row_count: int, config: ModelConfig
) -> DataFrame:
    """Oversample training rows for each tree, with a random per-tree sort key in the ``lot`` column.

    Uses Bernoulli sampling: every tree selects every row independently with the same probability. One hash per row
    draws the first tree to select it from a geometric distribution, so only selected rows are hashed again for the
    remaining trees. The oversampling margin is more than ten standard deviations.
    """
    fraction = min((2 * config.rows_per_tree + 128) / row_count, 1)
    first_tree = f"floor(log1p(-{uniform(config.seed, 'first', 'row_id')}) / log1p(-{double(fraction)}))"
    sort_key = f"{uniform(config.seed, 'lot', 'row_id', 'tree_id')} * if(tree_id = first_tree, {double(fraction)}, 1)"
    return (
        readings.selectExpr(
            "row_id",
            *config.features,
            f"{first_tree if fraction < 1 else '0L'} AS first_tree",
        )
        .filter(f"first_tree < {config.trees}")
        .selectExpr(
            "*", f"explode(sequence(first_tree, {config.trees - 1})) AS tree_id"
        )
        .selectExpr("row_id", *config.features, "tree_id", f"{sort_key} AS lot")
        .filter(f"lot < {double(fraction)}")
    )


def grow_forest(
    readings: DataFrame, row_count: int, scaler: Scaler, config: ModelConfig
) -> DataFrame:
    """Grow each tree on its own uniform sample and return one row per tree: ``TREE_SCHEMA`` plus ``node_depths``.

    ``row_count`` is the number of ``readings``. The trees depend on the rows and the seed, not on partitioning.
    """
    schema = f"{TREE_SCHEMA}, node_depths array<int>"
    arrow_schema = ddl_to_arrow_schema(schema)
    sample_size = min(config.rows_per_tree, row_count)
    seed = config.seed

    def grow_tree_group(candidates: pa.Table) -> pa.Table:
        candidates = candidates.sort_by(
            [(name, "ascending") for name in ("tree_id", "lot", "row_id")]
        )
        tree_ids, starts = np.unique(
            candidates["tree_id"].to_numpy(), return_index=True
        )
        samples = scaler.apply(to_matrix(candidates, config.features))[
            starts[:, None] + np.arange(sample_size)
        ]
        trees = grow_trees(samples, np.random.default_rng([seed, tree_ids[0]]))
        columns = [
            tree_ids,
            *map(list, zip(*trees, strict=True)),
            [tree.depths() for tree in trees],
        ]
        return pa.table(columns, schema=arrow_schema)

    candidates = sample_candidate_rows(readings, row_count, config).selectExpr(
        "*", f"tree_id div {TREES_PER_GROUP} AS grove"
    )
    return candidates.groupBy("grove").applyInArrow(grow_tree_group, schema)


def collect_forest(trees: DataFrame) -> Forest:
    """Collect ``TREE_SCHEMA`` rows into a model on the driver. Its size is bounded by the config, not the data."""
    rows = sorted(trees.select("tree_id", *Tree._fields).collect())
    if not rows:
        raise NotEnoughDataError("the forest has no trees")
    return Forest([Tree(*map(np.array, row[1:])) for row in rows])


def fit_forest(
    readings: DataFrame, row_count: int, scaler: Scaler, config: ModelConfig
) -> Forest:
    """Fit an isolation forest on the cluster and return the collected model."""
    return collect_forest(grow_forest(readings, row_count, scaler, config))


def node_table(trees: DataFrame, features: Sequence[str]) -> DataFrame:
    """Explode the output of :func:`grow_forest` to one row per node. Leaves have null feature, split and children."""

    def null_if_leaf(expr: str) -> str:
        return f"if(node.split_features = {LEAF}, NULL, {expr})"

    nodes_expr = f"posexplode(arrays_zip({', '.join(Tree._fields)}, node_depths)) AS (node_no, node)"
    return trees.selectExpr("int(tree_id) AS tree_no", nodes_expr).selectExpr(
        "tree_no",
        "node_no",
        "node.node_depths AS depth",
        f"get({array(map(text, features))}, node.split_features) AS feature",
        f"{null_if_leaf('node.split_values')} AS split_value",
        f"{null_if_leaf('node.left_nodes')} AS left_no",
        f"{null_if_leaf('node.right_nodes')} AS right_no",
        "bigint(node.node_sizes) AS sample_count",
    )


def with_isolation_score(
    readings: DataFrame, scaler: Scaler, forest: Forest
) -> DataFrame:
    """Add ``mean_path_length`` and ``isolation_score`` to batch or streaming rows. All five metrics must be finite."""

    @F.arrow_udf("double")
    def mean_path_length(*metrics: pa.Array) -> pa.Array:
        values = np.column_stack(
            [metric.to_numpy(zero_copy_only=False) for metric in metrics]
        )
        return pa.array(forest.mean_path_lengths(scaler.apply(values)))

    score_expr = f"pow(2, -mean_path_length / {double(forest.usual_path_length)})"
    with_path_lengths = readings.withColumn(
        "mean_path_length", mean_path_length(*scaler.features)
    )
    return with_path_lengths.withColumn("isolation_score", F.expr(score_expr))


def compute_feature_importance(
    readings: DataFrame, scaler: Scaler, forest: Forest
) -> DataFrame:
    """Return each feature's share of splits, share of split visits by ``readings``, and rank by split count."""
    features = scaler.features

    def count_visits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            visit_counts = forest.visit_counts(scaler.apply(to_matrix(batch, features)))
            yield pa.record_batch([[count] for count in visit_counts], names=features)

    split_counts = forest.split_counts(len(features))
    ranks = np.argsort(np.argsort(-split_counts, kind="stable")) + 1
    feature_structs = (
        f"struct('{name}' AS feature, {count}L AS split_count, {safe_divide(str(count), str(split_counts.sum()))} AS split_share, "
        f"{name} AS visit_count, {safe_divide(name, ' + '.join(features))} AS visit_share, {rank} AS importance_rank)"
        for name, count, rank in zip(features, split_counts, ranks, strict=True)
    )
    return (
        readings.select(*features)
        .mapInArrow(count_visits, ", ".join(f"{name} bigint" for name in features))
        .selectExpr(*(f"coalesce(sum({name}), 0) AS {name}" for name in features))
        .selectExpr(f"inline({array(feature_structs)})")
    )
