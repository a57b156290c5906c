"""Inputs that several groups of jobs share."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import replace
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from hostpulse.config import DEFAULTS, Config
from hostpulse.errors import NotEnoughDataError
from hostpulse.operators.readings import (
    TimeSplit,
    split_by_time,
    filter_usable_readings,
)
from hostpulse.session import create_small_dataframe
from hostpulse.sources.tables import read_table

log = logging.getLogger(__name__)

Job = Callable[..., DataFrame]


def with_recurrent_autoencoder(config: Config) -> Config:
    """The same settings with the LSTM as the detector's autoencoder."""
    return replace(config, model=replace(config.model, autoencoder="recurrent"))


def read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """All archived log rows."""
    return read_table(spark, data_dir, "metric_logs")


def read_usable_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archived rows that have a time and five finite metrics."""
    return filter_usable_readings(read_archive(spark, data_dir))


def split_archive(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> TimeSplit:
    """Those rows, divided into a training and a test period."""
    return split_by_time(read_archive(spark, data_dir), config.training.train_ratio)


def empty_if_nothing_to_fit(schema: str) -> Callable[[Job], Job]:
    """Let a job that fits a model return no rows, in its usual ``schema``, if its input is too small for a fit."""

    def decorate(job: Job) -> Job:
        @wraps(job)
        def run(spark: SparkSession, *args: object, **kwargs: object) -> DataFrame:
            try:
                return job(spark, *args, **kwargs)
            except NotEnoughDataError as reason:
                log.warning("%s has no result: %s", job.__name__, reason)
                return create_small_dataframe(spark, [], schema)

        return run

    return decorate
