"""Persist detectors as Parquet tables in a folder: ``saved_detector``, ``saved_trees`` and ``saved_network``.

Each save writes a new version under ``versions/``. The settings table is written last and commits the version, so an
interrupted save leaves the previous detector active. If no version is committed, tables are read from the folder root.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, fields

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession

from hostpulse.config import EnsembleWeights
from hostpulse.models.detector import Autoencoder, Calibration, Detector
from hostpulse.models.forest import TREE_SCHEMA, collect_forest
from hostpulse.models.linear import LinearAutoencoder
from hostpulse.models.lstm import Layer, RecurrentAutoencoder
from hostpulse.models.scaler import Scaler
from hostpulse.models.trees import Forest
from hostpulse.operators.ensemble import ScoreRanges
from hostpulse.schemas import METRICS
from hostpulse.session import (
    ddl_to_arrow_schema,
    run_concurrently,
    create_small_dataframe,
)
from hostpulse.sources.tables import table_path
from hostpulse.storage import list_folder, exists

# The last four settings are optional. The default is a linear autoencoder over all five metrics.
_SCHEMAS = {
    "saved_detector": (
        "model_name string, feature_means array<double>, feature_stds array<double>, "
        "window_mean array<double>, basis array<double>, sequence_weight double, isolation_weight double, "
        "sequence_low double, sequence_high double, isolation_low double, isolation_high double, "
        "alert_threshold double, "
        "autoencoder string, features array<string>, window_length int, training_losses array<double>"
    ),
    "saved_trees": TREE_SCHEMA,
    "saved_network": "layer_no bigint, input_weights array<double>, state_weights array<double>, biases array<double>",
}


def _get_settings(detector: Detector) -> dict[str, object]:
    settings = {
        "model_name": detector.name,
        "features": detector.scaler.features,
        "feature_means": detector.scaler.means,
        "feature_stds": detector.scaler.stds,
        "sequence_weight": detector.weights.sequence,
        "isolation_weight": detector.weights.isolation,
        "autoencoder": "recurrent",
        "window_length": detector.window_length,
        "training_losses": detector.training_losses,
    }
    if isinstance(linear := detector.autoencoder, LinearAutoencoder):
        settings |= {
            "autoencoder": "linear",
            "window_mean": linear.mean,
            "basis": linear.basis.ravel(),
        }
    if calibration := detector.calibration:
        settings |= {
            **asdict(calibration.ranges),
            "alert_threshold": calibration.threshold,
        }
    return settings


class DetectorStore:
    """Versioned detector storage in ``folder``. Reads use the version this instance found on creation or last saved."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder
        self._tables = self._latest_version()
        self._loaded_settings: Row | None = None

    def save(self, detector: Detector) -> None:
        """Atomically replace the stored detector."""
        detector.require_fitted()
        self._write_version(detector)

    def save_autoencoder(
        self,
        scaler: Scaler,
        autoencoder: Autoencoder,
        window_length: int,
        losses: Sequence[float],
    ) -> None:
        """Save a standalone autoencoder with its scaler and loss curve. Use a dedicated folder for it."""
        partial_detector = Detector(
            scaler,
            None,
            autoencoder,
            window_length=window_length,
            training_losses=tuple(losses),
            name="autoencoder",
        )
        self._write_version(partial_detector)

    def load(self) -> Detector:
        """Load the detector. Raise ``FileNotFoundError`` for a missing table or ``ValueError`` for invalid weights."""
        settings, forest = run_concurrently(self._spark, self._settings, self.forest)
        ranges = ScoreRanges(*(settings[field.name] for field in fields(ScoreRanges)))
        return Detector(
            scaler=self.scaler(),
            forest=forest,
            autoencoder=(
                self.network()
                if settings.autoencoder == "recurrent"
                else self.linear_autoencoder()
            ),
            weights=EnsembleWeights(
                settings.sequence_weight, settings.isolation_weight
            ),
            window_length=self.window_length(),
            calibration=(
                None
                if settings.alert_threshold is None
                else Calibration(ranges, settings.alert_threshold)
            ),
            training_losses=tuple(settings.training_losses or ()),
            name=settings.model_name,
        )

    def scaler(self) -> Scaler:
        """Load the stored scaler."""
        settings = self._settings()
        features = tuple(settings.features or METRICS)
        return Scaler(
            np.array(settings.feature_means), np.array(settings.feature_stds), features
        )

    def window_length(self) -> int:
        """Return the number of readings in a window."""
        settings = self._settings()
        return settings.window_length or len(settings.window_mean) // len(
            settings.feature_means
        )

    def linear_autoencoder(self) -> LinearAutoencoder:
        """Load the linear autoencoder from the stored window mean and basis."""
        mean = np.array(self._settings().window_mean)
        return LinearAutoencoder(
            mean, np.array(self._settings().basis).reshape(-1, len(mean))
        )

    def forest(self) -> Forest:
        """Load the stored isolation forest."""
        return collect_forest(self._read("saved_trees"))

    def network(self) -> RecurrentAutoencoder:
        """Load the stored LSTM autoencoder."""
        layers = []
        for _, *matrices, biases in sorted(self._read("saved_network").collect()):
            layers.append(
                Layer(
                    *(np.reshape(flat, (len(biases), -1)) for flat in matrices),
                    np.array(biases),
                )
            )
        return RecurrentAutoencoder(tuple(layers))

    def _settings(self) -> Row:
        if self._loaded_settings is None:
            rows = self._read("saved_detector").take(2)
            if not rows:
                raise FileNotFoundError(
                    f"no trained detector in {self._folder}: saved_detector is empty"
                )
            if len(rows) > 1:
                raise ValueError(f"{self._folder} holds more than one detector")
            self._loaded_settings = rows[0]
        return self._loaded_settings

    def _version_numbers(self) -> list[int]:
        return sorted(
            map(int, list_folder(self._spark, f"{self._folder}/versions")), reverse=True
        )

    def _latest_version(self) -> str:
        paths = (
            f"{self._folder}/versions/{version}" for version in self._version_numbers()
        )
        committed = (
            path
            for path in paths
            if exists(self._spark, f"{table_path(path, 'saved_detector')}/_SUCCESS")
        )
        return next(committed, self._folder)

    def _write_version(self, detector: Detector) -> None:
        version_dir = (
            f"{self._folder}/versions/{max(self._version_numbers(), default=0) + 1}"
        )
        if detector.forest is not None:
            self._write(
                version_dir,
                "saved_trees",
                [(idx, *tree) for idx, tree in enumerate(detector.forest.trees)],
            )
        if isinstance(network := detector.autoencoder, RecurrentAutoencoder):
            layers = [
                (idx, *map(np.ravel, layer)) for idx, layer in enumerate(network.layers)
            ]
            self._write(version_dir, "saved_network", layers)
        settings = _get_settings(detector)
        columns = ddl_to_arrow_schema(_SCHEMAS["saved_detector"]).names
        self._write(
            version_dir, "saved_detector", [[settings.get(name) for name in columns]]
        )
        self._tables, self._loaded_settings = version_dir, None

    def _read(self, table: str) -> DataFrame:
        path = table_path(self._tables, table)
        if not exists(self._spark, path):
            raise FileNotFoundError(
                f"no trained detector in {self._folder}: {table} is missing"
            )
        return self._spark.read.schema(_SCHEMAS[table]).parquet(path)

    def _write(
        self, version_dir: str, table: str, rows: Sequence[Sequence[object]]
    ) -> None:
        create_small_dataframe(self._spark, rows, _SCHEMAS[table]).coalesce(
            1
        ).write.parquet(table_path(version_dir, table))
