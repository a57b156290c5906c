import shutil
from dataclasses import replace
from dataclasses import replace

import numpy as np
import pytest
from hostpulse.config import EnsembleWeights
from hostpulse.errors import NotFittedError
from hostpulse.models.detector import Detector
from hostpulse.models.store import DetectorStore
from hostpulse.models.trees import Forest
from hostpulse.plans import detection
from tests import naive
from tests.support import (
    assert_same_rows,
    assert_top_fraction_flagged,
    generate_fleet_logs,
    make_df,
    to_metric_matrix,
    records,
    runs,
    write_tables,
    get_valid_logs,
)

LOGS = generate_fleet_logs({"hot": 90, None: 25, "": 9})


@pytest.fixture(scope="module")
def data(spark, tiny_data, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("stored")
    for table in ("saved_detector", "saved_trees", "saved_network"):
        shutil.copyfile(f"{tiny_data}/{table}.parquet", data_dir / f"{table}.parquet")
    return write_tables(data_dir, metric_logs=LOGS)


@pytest.fixture(scope="module")
def naive_scores(spark, data):
    """Compute each window's reference reconstruction error and isolation score directly from the saved tables."""
    detector_row = spark.read.parquet(f"{data}/saved_detector.parquet").first()
    trees = spark.read.parquet(f"{data}/saved_trees.parquet").collect()
    layers = [
        (
            np.reshape(row.input_weights, (len(row.biases), -1)),
            np.reshape(row.state_weights, (len(row.biases), -1)),
            row.biases,
        )
        for row in spark.read.parquet(f"{data}/saved_network.parquet")
        .orderBy("layer_no")
        .collect()
    ]
    windows = {
        window_rows[-1]["row_id"]: (
            to_metric_matrix(window_rows) - detector_row.feature_means
        )
        / detector_row.feature_stds
        for window_rows in runs(get_valid_logs(LOGS))
    }
    return {
        row_id: (
            naive.network_error(layers, window),
            naive.isolation_score(trees, window[-1]),
        )
        for row_id, window in windows.items()
    }


def test_saved_network_detection_matches_reference(
    spark, data, naive_scores, many_slices
):
    result = detection.saved_network_detection(spark, data)
    expected = [
        {"row_id": row_id, "network_error": error}
        for row_id, (error, _) in naive_scores.items()
    ]
    assert_same_rows(result.select("row_id", "network_error"), expected)
    assert_top_fraction_flagged(records(result), "network_error")


@pytest.mark.parametrize("logs", [LOGS + LOGS[::3], []], ids=["repeated", "empty"])
def test_saved_network_handles_duplicate_rows_and_empty_input(
    spark, data, folder, logs
):
    shutil.copytree(data, folder, dirs_exist_ok=True)
    store = DetectorStore(spark, write_tables(folder, metric_logs=logs))
    layers = store.network().layers
    scaler = store.scaler()
    errors = [
        (
            window[-1],
            naive.network_error(layers, scaler.apply(to_metric_matrix(window))),
        )
        for window in runs(get_valid_logs(logs))
    ]
    expected = [
        {"row_id": row["row_id"], "source": row["source"], "network_error": error}
        for row, error in errors
    ]
    assert_same_rows(
        detection.saved_network_detection(spark, folder).drop(
            "threshold", "prediction"
        ),
        expected,
    )


def test_saved_network_and_forest_ensemble_matches_reference(spark, data, naive_scores):
    result = detection.detect_with_recurrent_ensemble(spark, data)
    sequence_scores, isolation_scores = map(
        naive.min_max, zip(*naive_scores.values(), strict=True)
    )
    scores = zip(
        naive_scores,
        (0.6 * sequence_scores + 0.4 * isolation_scores).tolist(),
        strict=True,
    )
    assert_same_rows(
        result.select("row_id", "ensemble_score"),
        [{"row_id": row_id, "ensemble_score": score} for row_id, score in scores],
    )
    assert_top_fraction_flagged(records(result), "ensemble_score")


def test_save_round_trips_and_overwrites_previous_detector(spark, data, folder):
    detector = replace(DetectorStore(spark, data).load(), training_losses=(0.9, 0.5))
    store = DetectorStore(spark, folder)
    windows = np.array(
        [to_metric_matrix(window) for window in runs(get_valid_logs(LOGS))]
    )
    store.save(detector)
    loaded = store.load()
    assert np.array_equal(loaded.score_array(windows), detector.score_array(windows))
    assert (loaded.calibration, loaded.training_losses, loaded.name) == (
        detector.calibration,
        (0.9, 0.5),
        detector.name,
    )
    store.save(detector.with_weights(EnsembleWeights(0.3, 0.7)))
    assert store.load().weights == EnsembleWeights(0.3, 0.7)
    with pytest.raises(NotFittedError, match="calibrate"):
        store.load().require_calibrated()


def test_unfitted_detector_raises_on_save_and_score(spark, folder):
    unfitted = Detector()
    with pytest.raises(NotFittedError):
        DetectorStore(spark, folder).save(unfitted)
    with pytest.raises(NotFittedError):
        unfitted.raw_scores(
            unfitted.windows(make_df(spark, "metric_logs", [])), ["row_id"]
        )


def test_load_raises_for_missing_detector(spark, folder):
    with pytest.raises(FileNotFoundError):
        DetectorStore(spark, f"{folder}/nowhere").load()


def test_saved_weights_must_sum_to_one(spark, data, folder):
    shutil.copyfile(f"{data}/saved_trees.parquet", f"{folder}/saved_trees.parquet")
    detector_df = spark.read.parquet(f"{data}/saved_detector.parquet")
    detector_df.selectExpr(
        "* EXCEPT (sequence_weight)", "0.61D AS sequence_weight"
    ).write.parquet(f"{folder}/saved_detector.parquet")
    with pytest.raises(ValueError, match="add up to 1"):
        DetectorStore(spark, folder).load()


def test_failed_save_preserves_previous_detector(spark, data, folder, monkeypatch):
    previous = DetectorStore(spark, data).load()
    updated = replace(previous, forest=Forest(previous.forest.trees[:3]), name="later")
    original_write = DetectorStore._write

    def fail_on_detector_table(store, version, table, rows):
        if table == "saved_detector":
            raise OSError("disk full")
        original_write(store, version, table, rows)

    def load_name_and_tree_count():
        detector = DetectorStore(spark, folder).load()
        return detector.name, len(detector.forest.trees)

    DetectorStore(spark, folder).save(previous)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        patch.setattr(DetectorStore, "_write", fail_on_detector_table)
        DetectorStore(spark, folder).save(updated)
    assert load_name_and_tree_count() == (previous.name, 100)
    DetectorStore(spark, folder).save(updated)
    assert load_name_and_tree_count() == ("later", 3)
