"""Feature engineering jobs: ordering, batching, scaling, sequences, seasonality, labelling and fault injection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hostpulse.config import DEFAULTS, Config
from hostpulse.functions.sql import array
from hostpulse.functions.times import utc_minute_of_day
from hostpulse.models.scaler import fit_scaler, scaler_drift
from hostpulse.operators.faults import sample_faults, overlay_faults
from hostpulse.operators.incidents import with_incident_labels
from hostpulse.operators.readings import (
    SOURCE_SERIES,
    TIME_ORDER_NULLS_LAST,
    build_source_windows,
)
from hostpulse.operators.running import with_batches, with_row_index
from hostpulse.operators.seasonality import (
    CYCLE_STEPS,
    add_load_cycle,
    remove_load_cycle,
)
from hostpulse.operators.slicing import Ordering
from hostpulse.plans.inputs import read_archive, split_archive, empty_if_nothing_to_fit
from hostpulse.schemas import METRICS
from hostpulse.sources.tables import read_table


def assign_row_batches(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Index rows in timestamp order across all sources and assign them to batches for replay or publishing."""
    batched_df = with_batches(
        read_archive(spark, data_dir),
        Ordering((), TIME_ORDER_NULLS_LAST),
        config.detection.replay_batch_size,
    )
    return batched_df.selectExpr("row_id", "row_index", "batch_no", "batch_size")


def chronological_split(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Assign each usable row to the train or test split in chronological order."""
    split = split_archive(spark, data_dir, config)
    return split.rows.selectExpr(
        "row_id", "log_timestamp", "if(is_train, 'train', 'test') AS split_name"
    )


def fit_feature_scaler(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Fit the scaler on the training split and return its parameters with the test split's drift."""
    return scaler_drift(split_archive(spark, data_dir, config), config.model.features)


@empty_if_nothing_to_fit("row_id bigint, is_train boolean, features array<double>")
def scaled_feature_vectors(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Build a feature vector from each usable row's five metrics, standardised using training statistics only."""
    split = split_archive(spark, data_dir, config)
    scaler = fit_scaler(split.train, config.model.features)
    return split.rows.selectExpr(
        "row_id", "is_train", f"{array(scaler.expressions())} AS features"
    )


def build_sequences(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Flatten each sliding window of a source's readings into an array, using the label of its last row."""
    windows = build_source_windows(
        read_archive(spark, data_dir), config.model.window_length
    )
    columns = {
        "first_row_id": windows.earlier("row_id", windows.length - 1),
        "sequence_values": windows.flattened(METRICS),
    }
    sequences_df = windows.with_columns(**columns).last_rows()
    return sequences_df.selectExpr(
        "row_id",
        "source",
        "log_timestamp",
        "first_row_id",
        "is_anomaly",
        "sequence_values",
    )


def apply_seasonal_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the seasonal load cycle to each source's readings, advancing one step per reading."""
    indexed_df = with_row_index(
        read_archive(spark, data_dir).filter("log_timestamp IS NOT NULL"),
        SOURCE_SERIES,
        "step_no",
    )
    return add_load_cycle(indexed_df, "step_no").selectExpr(
        "row_id", "source", "step_no", *METRICS
    )


def remove_seasonal_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove seasonality by dividing the metrics by the eight-hour load cycle, indexed by UTC minute of day."""
    cycle_minute_expr = (
        f"{utc_minute_of_day('log_timestamp')} % {CYCLE_STEPS} AS cycle_minute"
    )
    readings_df = (
        read_archive(spark, data_dir)
        .filter("log_timestamp IS NOT NULL")
        .selectExpr("row_id", cycle_minute_expr, *METRICS)
    )
    return remove_load_cycle(readings_df, "cycle_minute")


def label_from_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each row using the incidents that match its source and cover its timestamp."""
    labelled_df = with_incident_labels(
        read_archive(spark, data_dir), read_table(spark, data_dir, "incidents")
    )
    return labelled_df.selectExpr(
        "row_id", "is_anomaly", "incident_label", "incident_count", "first_incident_id"
    )


def overlay_planned_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a labelled evaluation set by injecting the planned faults into the archived rows."""
    injected_df = overlay_faults(
        read_archive(spark, data_dir), read_table(spark, data_dir, "fault_plan")
    )
    return injected_df.selectExpr("row_id", *METRICS, "is_anomaly", "fault_count")


def pick_fault_rows(
    spark: SparkSession, data_dir: str, rate: float = 0.05, seed: int = 42
) -> DataFrame:
    """Generate a reproducible fault plan by sampling a fraction of the archived rows."""
    fault_plan_df = sample_faults(read_archive(spark, data_dir), rate, seed)
    return fault_plan_df.selectExpr(
        "row_id", "source", "log_timestamp", "fault_type", "duration_rows", "severity"
    )
