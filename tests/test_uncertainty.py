from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from riskloom.frames import create_local_dataframe
from riskloom.operators import bootstrap, conformal
from riskloom.operators.sketches import sketch_calibration
from riskloom.plans import evaluation
from tests import brute_force
from tests.support import assert_same_rows, to_sorted_pandas, collect_rows


def load_scored_cases(tables, split):
    cases = tables.arrow("holdout_scores").to_pandas()
    return cases[(cases.split == split) & cases.probability.notna()]


def assert_intervals_match(intervals, test_pdf, calibration):
    folds = calibration.fold.to_numpy(int)
    residuals = np.abs(calibration.target - calibration.probability).to_numpy()
    bounds = np.array(
        [
            brute_force.cv_plus_interval(probs, folds, residuals)
            for probs in test_pdf.fold_probabilities
        ]
    )
    assert intervals.has_negative.tolist() == (bounds[:, 0] <= 0).tolist()
    assert intervals.has_positive.tolist() == (bounds[:, 1] >= 1).tolist()
    assert intervals[["interval_low", "interval_high"]].to_numpy() == approx(
        bounds.clip(0, 1), abs=1e-3
    )


def test_cv_plus_matches_brute_force(spark, odd):
    calibration = load_scored_cases(odd, "oof")
    test_pdf = load_scored_cases(odd, "test").sort_values("case_id")
    fold_probs = test_pdf.fold_probabilities
    test_pdf = test_pdf[
        [
            probs is not None and np.isfinite(probs).sum() == len(probs) == 5
            for probs in fold_probs
        ]
    ]
    result = to_sorted_pandas(evaluation.cv_plus_intervals(spark, odd.path), "case_id")
    assert len(result) == len(test_pdf)
    for (cohort, model), intervals in result.groupby(["cohort", "model"]):
        predicate = f"cohort == {cohort!r} and model == {model!r}"
        assert_intervals_match(
            intervals,
            test_pdf.query(predicate),
            calibration.query(f"{predicate} and 0 <= fold <= 4"),
        )


def compute_and_check_intervals(spark, errors, probs):
    """Compute three-fold CV+ intervals, assert that they match the brute-force reference, and return them."""
    calibration = pd.DataFrame(
        {
            "model": "m",
            "fold": np.arange(len(errors)) % 3,
            "target": 0,
            "probability": errors,
        }
    )
    test_pdf = pd.DataFrame(
        {
            "model": "m",
            "case_id": range(len(probs)),
            "target": 1,
            "fold_probabilities": list(probs),
        }
    )
    schemas = (
        "model string, fold int, target int, probability double",
        "model string, case_id bigint, target int, fold_probabilities array<double>",
    )
    inputs = zip((calibration, test_pdf), schemas)
    dfs = [
        create_local_dataframe(spark, pdf.itertuples(index=False), ddl)
        for pdf, ddl in inputs
    ]
    intervals = to_sorted_pandas(conformal.cv_plus(*dfs, ["model"]), "case_id")
    assert_intervals_match(intervals, test_pdf, calibration)
    return intervals


def test_cv_plus_label_sets_are_exact_at_boundaries(spark, small_tasks):
    rng = np.random.default_rng(5)
    errors = 0.25 + rng.integers(-50, 50, 400) / 2**30
    boundaries = np.repeat([[0.25 + 40 / 2**30], [0.75 - 40 / 2**30]], 100, axis=0)
    intervals = compute_and_check_intervals(
        spark, errors, boundaries + rng.integers(-4, 5, (200, 3)) / 2**30
    )
    assert (
        0 < intervals.has_negative[:100].mean() < 1
        and 0 < intervals.has_positive[100:].mean() < 1
    )


@pytest.mark.parametrize("error", [0.3, 0.82])
def test_cv_plus_includes_positive_label_when_upper_bound_rounds_to_one(spark, error):
    probs = round(1 - error, 2) + np.arange(-8, 9) / 2**55
    assert (
        0
        < compute_and_check_intervals(
            spark, np.full(30, error), np.column_stack([probs] * 3)
        ).has_positive.mean()
        < 1
    )


def assert_sketch_is_close(row, scores, targets):
    n = len(scores)
    residuals = np.sort(np.abs(targets - scores))
    rank = min(n, math.ceil(0.9 * (n + 1)))
    assert row["n_cases"] == n
    assert (
        residuals[rank - 1]
        <= row["half_width"]
        <= residuals[min(n, rank + math.ceil(0.002 * n)) - 1]
    )
    if len(set(targets)) == 1:
        assert (row["roc_auc"], row["decision_threshold"]) == (None, 0.5)
        return
    assert row["roc_auc"] == approx(brute_force.roc_auc(scores, targets), abs=0.002)
    assert 0.01 <= row["decision_threshold"] <= 0.99
    j_values = brute_force.youden_j(scores, targets, scores)
    exact_threshold = (
        np.clip(scores[j_values.argmax()], 0.01, 0.99) if j_values.max() > 0 else 0.5
    )
    j_at_thresholds = brute_force.youden_j(
        scores, targets, np.array([row["decision_threshold"], exact_threshold])
    )
    assert j_at_thresholds[0] >= j_at_thresholds[1] - 0.005


def test_approx_calibration_is_within_tolerance_for_every_model(spark, odd):
    groups = load_scored_cases(odd, "oof").groupby(["cohort", "model"])
    rows = collect_rows(evaluation.approx_calibration(spark, odd.path))
    assert len(rows) == len(groups)
    for row in rows:
        cases = groups.get_group((row["cohort"], row["model"]))
        assert_sketch_is_close(
            row, cases.probability.to_numpy(), cases.target.to_numpy()
        )


def test_sketches_are_accurate_for_narrow_score_range(spark):
    cases_df = spark.range(150_000).selectExpr(
        "'m' AS model",
        "int(id % 3 = 0) AS target",
        "0.4D + (randn(1) + int(id % 3 = 0)) * 1e-9 AS probability",
    )
    (row,), cases_pdf = collect_rows(
        sketch_calibration(cases_df, ["model"])
    ), to_sorted_pandas(cases_df, "probability")
    assert_sketch_is_close(
        row, cases_pdf.probability.to_numpy(), cases_pdf.target.to_numpy()
    )


def bootstrap_statistic(statistic, targets):
    rng = np.random.default_rng(7)
    replicates = defaultdict(list)
    for _ in range(1_000):
        indices = rng.integers(len(targets), size=len(targets))
        if 0 < targets[indices].mean() < 1:
            for name, value in statistic(indices).items():
                replicates[name].append(value)
    return replicates


def assert_ci_matches_bootstrap(row, replicates):
    tolerance = 0.1 * (row.ci_high - row.ci_low) + 1e-12
    p1, p5, p95, p99 = np.percentile(replicates, [1, 5, 95, 99])
    assert p1 - tolerance <= row.ci_low <= p5 + tolerance
    assert p95 - tolerance <= row.ci_high <= p99 + tolerance


def test_metric_intervals_match_reference_bootstrap(spark, medium):
    result = to_sorted_pandas(
        evaluation.bootstrap_metric_intervals(spark, medium.path), "metric"
    )
    thresholds = {
        (row["cohort"], row["model"]): row["decision_threshold"]
        for row in medium.stated("evaluate_models")
    }
    groups = load_scored_cases(medium, "test").groupby(["cohort", "model"])
    assert len(result) == 7 * (groups.target.nunique() == 2).sum()
    for key, intervals in result.groupby(["cohort", "model"]):
        scores, targets = groups.get_group(key)[["probability", "target"]].to_numpy().T

        def compute_metrics(indices):
            predictions = (
                scores[indices] >= threshold for threshold in (0.5, thresholds[key])
            )
            default, served = (
                brute_force.classification_metrics(y_pred, targets[indices])
                for y_pred in predictions
            )
            served = {f"served_{name}": value for name, value in served.items()}
            return {
                "auc": brute_force.roc_auc(scores[indices], targets[indices]),
                **default,
                **served,
            }

        estimates = compute_metrics(slice(None))
        replicates = bootstrap_statistic(compute_metrics, targets)
        for row in intervals.itertuples():
            assert (row.n_test, row.estimate) == (
                len(scores),
                approx(estimates[row.metric]),
            )
            assert_ci_matches_bootstrap(row, replicates[row.metric])


def assert_difference_matches_bootstrap(row, main_scores, other_scores, targets):
    def compute_auc_diff(indices):
        aucs = [
            brute_force.roc_auc(scores[indices], targets[indices])
            for scores in (main_scores, other_scores)
        ]
        return {"gain": aucs[0] - aucs[1]}

    assert (row.n_pairs, row.auc_diff) == (
        len(targets),
        approx(compute_auc_diff(slice(None))["gain"], abs=1e-10),
    )
    assert_ci_matches_bootstrap(
        row, bootstrap_statistic(compute_auc_diff, targets)["gain"]
    )
    assert row.excludes_zero == (row.ci_low > 0 or row.ci_high < 0)


def test_paired_intervals_match_reference_bootstrap_and_are_deterministic(
    spark, medium
):
    result = evaluation.bootstrap_auc_difference(spark, medium.path)
    test_pdf = load_scored_cases(medium, "test")
    is_main = test_pdf.model == "transformer"
    pairs = test_pdf[~is_main].merge(
        test_pdf[is_main], on=["cohort", "case_id", "target"], suffixes=("", "_main")
    )
    groups = pairs.groupby(["cohort", "model"])
    rows = to_sorted_pandas(result, "model")
    assert len(rows) == (groups.target.nunique() == 2).sum()
    for row in rows.itertuples():
        group = groups.get_group((row.cohort, row.model))
        assert_difference_matches_bootstrap(
            row, *group[["probability_main", "probability", "target"]].to_numpy().T
        )
    assert_same_rows(
        result, evaluation.bootstrap_auc_difference(spark, medium.path), tolerance=0
    )


@pytest.mark.parametrize(
    ("n_pairs", "noise"),
    [(50, 1.0), (300, 0.02), (3_000, 0.02), (3_000, 1.0), (20_000, 0.3)],
)
def test_paired_intervals_match_reference_bootstrap_across_sample_sizes(
    spark, n_pairs, noise
):
    rng = np.random.default_rng(2)
    targets = rng.integers(0, 2, n_pairs)
    main_scores = rng.normal(2.0 * targets)
    other_scores = np.round(main_scores + rng.normal(0, noise, n_pairs), 2)
    rows = [
        ("m", *case)
        for case in zip(range(n_pairs), targets.tolist(), main_scores, other_scores)
    ]
    pairs_df = create_local_dataframe(
        spark, rows, "model string, case_id int, target int, main double, other double"
    )
    (row,) = bootstrap.paired_auc_intervals(pairs_df, ["model"]).collect()
    assert_difference_matches_bootstrap(row, main_scores, other_scores, targets)
