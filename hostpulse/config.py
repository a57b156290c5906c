"""Job configuration, default values and a YAML loader."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, fields

from hostpulse.schemas import METRICS

WEIGHT_TOLERANCE = 1e-6
AUTOENCODERS = ("linear", "recurrent")


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise ValueError(message)


@dataclass(frozen=True)
class EnsembleWeights:
    """Weights of the sequence autoencoder and the isolation forest in the ensemble score."""

    sequence: float = 0.6
    isolation: float = 0.4

    def __post_init__(self) -> None:
        total = self.sequence + self.isolation
        _require(
            abs(total - 1) <= WEIGHT_TOLERANCE,
            f"the two weights must add up to 1, not {total}",
        )


@dataclass(frozen=True)
class ModelConfig:
    """Detector hyperparameters.

    ``components`` applies to the linear autoencoder; ``hidden_units``, ``layers`` and ``dropout`` to the recurrent one.
    """

    features: tuple[str, ...] = METRICS
    window_length: int = 10
    autoencoder: str = "linear"
    components: int = 8
    hidden_units: int = 64
    layers: int = 2
    dropout: float = 0.2
    trees: int = 100
    rows_per_tree: int = 256
    contamination: float = 0.1
    seed: int = 42

    def __post_init__(self) -> None:
        _require(
            0 < len(self.features) == len(set(self.features) & set(METRICS)),
            f"features must be some of {METRICS}",
        )
        _require(
            self.autoencoder in AUTOENCODERS,
            f"autoencoder must be one of {AUTOENCODERS}",
        )
        sizes = (
            self.window_length,
            self.components,
            self.hidden_units,
            self.layers,
            self.trees,
            self.rows_per_tree,
        )
        _require(min(sizes) >= 1, "model sizes must be at least 1")
        _require(0 <= self.dropout < 1, "dropout must lie in [0, 1)")
        _require(0 < self.contamination <= 0.5, "contamination must lie in (0, 0.5]")

    @property
    def cutoff_percentile(self) -> float:
        """The isolation score percentile exceeded by the expected fraction of outliers."""
        return 100 - 100 * self.contamination


@dataclass(frozen=True)
class TrainingConfig:
    """Detector training settings.

    The recurrent autoencoder trains for all ``epochs`` unless ``stop_loss_share`` is set, in which case it stops early
    once its loss falls below that fraction of the loss of predicting zeros. Each epoch is split across ``shards`` model
    replicas: fewer if each would get too few training windows, and more if the replicas would diverge.
    """

    train_ratio: float = 0.7
    epochs: int = 50
    batch_size: int = 32
    learning_rate: float = 0.001
    stop_loss_share: float = 0
    shards: int = 8

    def __post_init__(self) -> None:
        _require(0 < self.train_ratio <= 1, "train_ratio must lie in (0, 1]")
        _require(
            min(self.epochs, self.batch_size, self.shards) >= 1,
            "training sizes must be at least 1",
        )
        _require(self.learning_rate > 0, "learning_rate must be positive")


@dataclass(frozen=True)
class DetectionConfig:
    """Alert threshold percentile, and the replay batch and stream buffer sizes in rows."""

    percentile: float = 95
    replay_batch_size: int = 100
    buffer_size: int = 50

    def __post_init__(self) -> None:
        _require(0 <= self.percentile <= 100, "percentile must lie in [0, 100]")
        _require(
            min(self.replay_batch_size, self.buffer_size) >= 1,
            "batches and buffers hold at least one row",
        )


@dataclass(frozen=True)
class AlertLimits:
    """Static alert thresholds. A metric strictly above its limit raises an alert."""

    cpu_usage: float = 90
    memory_usage: float = 85
    response_time: float = 1000


@dataclass(frozen=True)
class MonitorConfig:
    """Event-time window and trigger interval settings for the streaming monitor."""

    window_seconds: int = 60
    slide_seconds: int = 30
    lateness_seconds: int = 120
    trigger_seconds: float = 30

    def __post_init__(self) -> None:
        _require(
            0 < self.slide_seconds <= self.window_seconds,
            "slide_seconds must lie in (0, window_seconds]",
        )
        _require(
            min(self.lateness_seconds, self.trigger_seconds) >= 0,
            "durations cannot be negative",
        )


@dataclass(frozen=True)
class TopicConfig:
    """Log and alert topic settings. Without ``bootstrap_servers``, topics are backed by directories.

    Options such as ``maxOffsetsPerTrigger`` or ``kafka.security.protocol`` are passed through to the Kafka connector.
    If ``log_partitions`` (the log topic's partition count) is set, a bounded read fetches only the messages past its
    stored offsets.
    """

    bootstrap_servers: str | None = None
    logs: str = "log_stream"
    alerts: str = "anomaly_alerts"
    log_partitions: int | None = None
    max_message_bytes: int = 1_000_000
    consumer_options: Mapping[str, str] = field(default_factory=dict)
    producer_options: Mapping[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class Config:
    """Top-level configuration, grouped into sections."""

    model: ModelConfig = field(default_factory=ModelConfig)
    weights: EnsembleWeights = field(default_factory=EnsembleWeights)
    training: TrainingConfig = field(default_factory=TrainingConfig)
    detection: DetectionConfig = field(default_factory=DetectionConfig)
    limits: AlertLimits = field(default_factory=AlertLimits)
    monitor: MonitorConfig = field(default_factory=MonitorConfig)
    topics: TopicConfig = field(default_factory=TopicConfig)


DEFAULTS = Config()


def load_config(path: str) -> Config:
    """Load a :class:`Config` from a YAML file with matching sections and keys, using defaults for missing ones."""
    import yaml

    with open(path, encoding="utf-8") as file:
        raw_config = yaml.safe_load(file) or {}
    section_types = {
        section.name: section.default_factory for section in fields(Config)
    }
    sections = {}
    for name, values in raw_config.items():
        _require(name in section_types, f"unknown section {name!r} in {path}")
        values = {
            key: tuple(value) if isinstance(value, list) else value
            for key, value in (values or {}).items()
        }
        unknown_keys = set(values) - {
            setting.name for setting in fields(section_types[name])
        }
        _require(
            not unknown_keys,
            f"unknown settings {sorted(unknown_keys)} in section {name!r} of {path}",
        )
        sections[name] = section_types[name](**values)
    return Config(**sections)
