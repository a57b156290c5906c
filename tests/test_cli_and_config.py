from pathlib import Path
from types import SimpleNamespace

import pytest

from hostpulse.cli import main
from hostpulse.config import DEFAULTS, EnsembleWeights, load_config
from hostpulse.sources.files import write_folder
from hostpulse.storage import get_shared_folder
from tests.support import generate_fleet_logs, make_df


def test_example_config_matches_defaults():
    assert load_config(Path(__file__).parent.parent / "config.example.yaml") == DEFAULTS


@pytest.mark.parametrize(
    "text",
    [
        "modle: {}",
        "model: {tres: 5}",
        "weights: {sequence: 0.7}",
        "model: {autoencoder: deep}",
        "model: {features: [cpu_usage, is_anomaly]}",
        "training: {train_ratio: 0}",
    ],
)
def test_invalid_config_is_rejected(tmp_path, text):
    (tmp_path / "config.yaml").write_text(text)
    with pytest.raises(ValueError):
        load_config(tmp_path / "config.yaml")


def test_weights_must_sum_to_one_within_tolerance():
    EnsembleWeights(0.6, 0.4000009)
    for isolation_weight in (0.400002, float("nan")):
        with pytest.raises(ValueError):
            EnsembleWeights(0.6, isolation_weight)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    stub_spark = SimpleNamespace(
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
        conf={},
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(stub_spark)


def test_cli_end_to_end_from_csv_to_streaming_scores(spark, tmp_path, capsys):
    rows = generate_fleet_logs({"a": 200})
    raw_df = (
        make_df(spark, "metric_logs", rows)
        .drop("row_id", "source")
        .withColumnRenamed("log_timestamp", "timestamp")
    )
    write_folder(raw_df, f"{tmp_path}/logs", "csv")
    (tmp_path / "config.yaml").write_text(
        "model: {window_length: 5, trees: 10}\ndetection: {replay_batch_size: 50}"
    )
    common_args = ["--output", f"{tmp_path}/out", "--config", f"{tmp_path}/config.yaml"]
    log_args = ["--logs", f"{tmp_path}/logs", "--format", "CSV", *common_args]
    with pytest.raises(SystemExit):
        main(["detect", "--mode", "stream", *log_args], spark)
    assert "train one first" in capsys.readouterr().err
    for command in (
        ["detect", "--mode", "train"],
        ["detect", "--mode", "stream"],
        ["calibrate"],
        ["publish"],
    ):
        main([*command, *log_args], spark)
    main(["follow", "scores", *common_args], spark)
    assert (
        spark.read.parquet(f"{tmp_path}/out/replay").filter("scored_count = 46").count()
        == 4
    )
    assert spark.read.parquet(f"{tmp_path}/out/scores/scores").count() == len(rows) - 4
    for expected_count in (30 - 4, 60 - 4):
        main(["follow", "scores", "--max-records", "30", *common_args], spark)
        assert (
            spark.read.parquet(f"{tmp_path}/out/scores-bounded/scores").count()
            == expected_count
        )


def test_cli_runs_job_by_name(spark, tiny_data, folder):
    main(["job", "alert_rule_quality", "--data", tiny_data, "--output", folder], spark)
    assert spark.read.parquet(f"{folder}/alert_rule_quality/result").count() == 4
