import math

import numpy as np
import pytest

from hostpulse.config import EnsembleWeights
from hostpulse.evaluation.dashboard import flag_rate_by_count, histogram
from hostpulse.evaluation.thresholds import (
    best_thresholds,
    budget_efficiency,
    sweep_thresholds,
)
from hostpulse.evaluation.tuning import WeightTuner, best_trial
from hostpulse.plans.evaluation import (
    approx_percentile_threshold,
    approx_ranking_quality,
)
from hostpulse.plans.streams import stream_running_threshold
from hostpulse.plans.tuning import ensemble_weight_search
from tests import naive
from tests.support import (
    timestamp_at,
    column,
    make_df,
    group_rows,
    records,
    compute_roc_auc,
    write_tables,
)


def make_prediction_rows(**models):
    """Build prediction rows from a (labels, scores) pair per model, with y_pred = 1 where score > 0.5."""
    rows = [
        {
            "model": None if model == "unnamed" else model,
            "y_true": int(label),
            "y_pred": int(score > 0.5),
            "score": float(score),
        }
        for model, (labels, scores) in models.items()
        for label, score in zip(labels, scores, strict=True)
    ]
    return [
        row | {"sample_id": id_, "log_timestamp": timestamp_at(10 * id_)}
        for id_, row in enumerate(rows)
    ]


def samples(spark, **models):
    return make_df(spark, "eval_samples", make_prediction_rows(**models))


def average_precision(labels, scores):
    labels, scores = np.array(labels), np.array(scores)
    return (
        float(
            np.mean([labels[scores >= score].mean() for score in scores[labels == 1]])
        )
        if len(set(labels)) == 2
        else 0.0
    )


def make_edge_case_models(size):
    rng = np.random.default_rng(2)
    labels = rng.random(size) < 0.3
    imbalanced_labels = np.arange(size) < 3
    signal = rng.normal(size=size) + labels
    return {
        "unnamed": (labels, signal),
        "narrow": (labels, 1e9 + signal * 1e-3),
        "heavy": (labels, np.exp(signal * 30)),
        "coarse": (labels, signal.round()),
        "half_tied": (labels, np.maximum(signal, 1)),
        "rare": (imbalanced_labels, signal + 3 * imbalanced_labels),
        "constant": (labels[:50], np.full(50, 0.5)),
        "all_normal": ([0, 0], [0.2, 0.7]),
        "all_anomalous": ([1], [-3]),
    }


INVALID_SAMPLES = [
    {"sample_id": -id_, "y_true": 1, "y_pred": 1, "score": x}
    for id_, x in enumerate([None, math.nan, math.inf], 1)
]


@pytest.fixture(scope="module")
def large_samples(spark, tmp_path_factory):
    rows = make_prediction_rows(**make_edge_case_models(12_000))
    return rows, write_tables(
        tmp_path_factory.mktemp("samples"), eval_samples=rows + INVALID_SAMPLES
    )


def test_approx_auc_is_within_error_bounds(spark, large_samples):
    rows, data_dir = large_samples
    results = records(approx_ranking_quality(spark, data_dir))
    rows_by_model = group_rows(rows, "model")
    assert len(results) == len(rows_by_model)
    for result in results:
        labels, scores = (
            column(rows_by_model[result["model"]], name) for name in ("y_true", "score")
        )
        assert (result["positive_count"], result["negative_count"]) == (
            labels.count(1),
            labels.count(0),
        )
        assert result["auc_roc"] == pytest.approx(
            compute_roc_auc(labels, scores), abs=0.0004
        )
        assert result["auc_pr"] == pytest.approx(
            average_precision(labels, scores), abs=0.002
        )


def assert_rank_error_within(result, scores, tolerance):
    count, scores = len(scores), np.array(scores)
    assert (
        result["sample_count"] == count
        and scores.min() <= result["threshold"] <= scores.max()
    )
    assert (scores < result["threshold"]).sum() <= (0.95 + tolerance) * count + 1
    assert (scores > result["threshold"]).sum() <= (0.05 + tolerance) * count + 1


def test_approx_thresholds_per_day_and_overall(spark, large_samples):
    rows, data_dir = large_samples
    groups = group_rows(
        [
            row | {"key": (row["model"], day)}
            for row in rows
            for day in (row["log_timestamp"].date(), None)
        ],
        "key",
    )
    results = records(approx_percentile_threshold(spark, data_dir))
    assert len(results) == len(groups)
    for result in results:
        assert_rank_error_within(
            result, column(groups[result["model"], result["log_date"]], "score"), 0.001
        )


def test_running_threshold_covers_all_micro_batches(spark, large_samples):
    rows, data_dir = large_samples
    results = records(stream_running_threshold(spark, data_dir))
    rows_by_model = group_rows(rows, "model")
    assert len(results) == len(rows_by_model)
    for result in results:
        assert_rank_error_within(
            result, column(rows_by_model[result["model"]], "score"), 0.001
        )


def test_threshold_sweep_handles_boundary_scores(spark):
    thresholds = np.arange(100) / 99
    scores = np.concatenate(
        [
            thresholds,
            np.nextafter(thresholds, -1),
            np.nextafter(thresholds, 2),
            [-1e300, 1e300],
        ]
    )
    sweep = records(
        sweep_thresholds(
            samples(spark, a=([1] * len(scores) + [0], [*scores, 0.5]))
        ).orderBy("threshold_no")
    )
    assert column(sweep, "tp") == [
        (scores >= threshold).sum() for threshold in thresholds
    ]


def test_best_thresholds(spark):
    samples_df = samples(spark, a=([0, 1], [0.5, 0.9]), one_class=([0], [0.3]))
    best = {
        (row.model, row.objective): row[2:]
        for row in best_thresholds(samples_df, ["f1", "recall"]).collect()
    }
    assert (best["a", "f1"], best["a", "recall"], best["one_class", "f1"]) == (
        (50 / 99, 1),
        (0, 1),
        (0.5, None),
    )
    with pytest.raises(ValueError, match="accuracy"):
        best_thresholds(samples_df, ["f1", "accuracy"])


def test_budget_efficiency_breaks_ties_by_id_and_skips_budgets_above_sample_count(
    spark,
):
    result = budget_efficiency(
        samples(spark, a=([0, 1, 1, 1], [0.5, 0.5, 0.5, 0.9])), budgets=(2, 4, 5)
    )
    assert [row[1:] for row in result.orderBy("alert_budget").collect()] == [
        (2, 1, 3, 1 / 3, 0.5),
        (4, 3, 3, 1, 0.75),
    ]


def test_histogram_assigns_constant_score_to_middle_bin(spark):
    bins = records(
        histogram(samples(spark, a=([0, 1], [2, 2])), bins=4).orderBy("bin_no")
    )
    assert [
        (row["bin_start"], row["sample_count"], row["density"]) for row in bins
    ] == [
        (1.5, 0, 0),
        (1.75, 0, 0),
        (2, 2, 4),
        (2.25, 0, 0),
    ]


def test_count_windows_with_size_not_divisible_by_stride(spark, many_slices):
    flags = np.random.default_rng(0).random(75) < 0.4
    rates = records(
        flag_rate_by_count(samples(spark, a=(flags, flags)), size=10, stride=4).orderBy(
            "start_index"
        )
    )
    assert column(rates, "anomaly_rate") == [
        10 * flags[start : start + 10].sum() for start in range(0, 66, 4)
    ]


def test_weight_search_against_brute_force(spark, folder):
    rng = np.random.default_rng(4)
    labels = rng.random(3000) < 0.06
    sequence = np.exp(rng.normal(size=3000) / 2 + labels)
    isolation = rng.normal(size=3000) + 1.5 * labels - 4
    rows = [
        {"sequence_raw": s, "isolation_raw": i, "y_true": int(y)}
        for s, i, y in zip(sequence, isolation, labels, strict=True)
    ]
    rows += [
        {"sequence_raw": 1e6, "isolation_raw": math.nan, "y_true": 1},
        {"sequence_raw": 1e6, "isolation_raw": 9.0},
    ]
    data_dir = write_tables(
        folder,
        tuning_samples=[row | {"tuning_id": id_} for id_, row in enumerate(rows)],
    )

    def evaluate(weight):
        scores = weight * naive.min_max(sequence) + (1 - weight) * naive.min_max(
            isolation
        )
        flags = scores > np.percentile(scores, 95)
        return (
            np.percentile(scores, 95),
            2 * (flags & labels).sum() / (flags.sum() + labels.sum()),
            flags[~labels].mean(),
        )

    trials = records(ensemble_weight_search(spark, data_dir).orderBy("trial_no"))
    assert column(trials, "trial_no") == list(range(1, 101))
    assert (
        len(set(column(trials, "sequence_weight"))) == 100
        and trials[0]["sequence_weight"] == 0.6
    )
    for trial in trials:
        assert (trial["threshold"], trial["f1_score"], trial["fpr"]) == pytest.approx(
            evaluate(trial["sequence_weight"])
        )
    [best] = [trial for trial in trials if trial["is_best"]]
    assert (
        best["f1_score"]
        == max(column(trials, "f1_score"))
        >= max(evaluate(step / 100)[1] for step in range(101))
    )


def test_tuner_returns_ensemble_weights(spark):
    rows = [
        {"sequence_raw": -float(n), "isolation_raw": float(n), "y_true": int(n >= 95)}
        for n in range(100)
    ]
    assert best_trial(
        WeightTuner(make_df(spark, "tuning_samples", rows)).sweep(steps=4)
    ).weights == EnsembleWeights(0, 1)
    assert WeightTuner(make_df(spark, "tuning_samples", [])).search() == []
