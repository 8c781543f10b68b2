from __future__ import annotations

import json
import math
from unittest.mock import Mock

import numpy as np
import pytest
from pytest import approx

from riskloom.models import calibration
from riskloom.models.trees import Forest
from riskloom.operators.serving import encode_logged_inputs
from riskloom.plans import evaluation, explanation, history, trained, training
from riskloom.sources.store import Store
from tests import brute_force
from tests.support import assert_same_rows, to_sorted_pandas, read_json, collect_rows


@pytest.fixture(scope="module")
def served(spark, odd, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("trained")
    return (
        collect_rows(trained.serve_trained_models(spark, odd.path, output_dir)),
        output_dir,
    )


def test_served_scores_and_explanations_match_reference(spark, odd, served):
    rows, output_dir = served
    assert sorted(row["request_id"] for row in rows) == sorted(
        row["request_id"] for row in odd.stated("score_form_requests")
    )
    bundles = training.load_bundles(Store.at(spark, output_dir))
    log_df = history.open_history(spark, output_dir).read()
    features_by_id = {
        row.prediction_id: row.features
        for row in encode_logged_inputs(log_df, bundles).collect()
    }
    backgrounds = to_sorted_pandas(
        explanation.kmeans_background(spark, odd.path, prototypes=10), "center_no"
    )
    for cohort, bundle in bundles.items():
        dataset, train, features = brute_force.load_default_split(odd, cohort)
        predictions = sorted(
            (row for row in rows if row["cohort"] == cohort),
            key=lambda row: row["request_id"],
        )
        inputs = np.array([features_by_id[row["request_id"]] for row in predictions])
        combined = np.vstack([features[train], inputs])
        is_train = np.arange(train.sum() + len(inputs)) < train.sum()
        expected = brute_force.logistic(
            combined, np.resize(dataset.targets[train], len(combined)), is_train
        )[~is_train]
        train_distances, distances = np.split(
            brute_force.mahalanobis(combined, is_train), [train.sum()]
        )
        background = np.stack(
            backgrounds[backgrounds.cohort == cohort].snapped
        ).tolist()
        assert [row["background"] for row in predictions] == [background] + [None] * (
            len(predictions) - 1
        )
        for row, probability, distance in zip(predictions, expected, distances):
            assert row["probability"] == approx(probability, abs=2e-3)
            assert row["predicted"] == (row["probability"] >= bundle.decision_threshold)
            assert row["novelty_score"] == np.mean(train_distances < distance)
            assert row["out_of_distribution"] == (
                distance > np.quantile(train_distances, 0.975)
            )
            assert row["base_value"] + sum(row["shapley_values"]) == approx(
                row["probability"], abs=1e-6
            )
            top_indices = np.argsort(-np.abs(row["shapley_values"]), kind="stable")[:5]
            assert row["top_features"] == [
                bundle.preparation.feature_names[index] for index in top_indices
            ]


def test_serving_from_saved_bundles_is_idempotent(spark, odd, served):
    rows, output_dir = served
    assert_same_rows(
        trained.serve_trained_models(spark, odd.path, output_dir, retrain=False),
        rows,
        tolerance=0,
    )
    assert history.open_history(spark, output_dir).read().count() == len(rows)


def test_serves_and_explains_random_forest(spark, small, tmp_path):
    rows = trained.serve_trained_models(
        spark, small.path, tmp_path, "heart", Forest(trees=5)
    ).collect()
    assert rows and all(
        row.base_value + sum(row.shapley_values) == approx(row.probability)
        for row in rows
    )
    assert (
        spark.read.parquet(f"{tmp_path}/refused_requests")
        .where("reason = 'no_model'")
        .count()
        > 0
    )


def test_conformal_bands_at_three_levels_use_only_saved_bundles(spark, odd, served):
    def read_bundle_files():
        return {
            file: file.read_bytes()
            for file in (served[1] / "bundles").rglob("*")
            if file.is_file()
        }

    before = read_bundle_files()
    result = to_sorted_pandas(
        trained.saved_bundle_bands(spark, "/nowhere", served[1], retrain=False), "level"
    )
    assert (
        read_bundle_files() == before
        and spark.read.parquet(f"{served[1]}/bands").count() == result.n_test.sum()
    )
    for cohort, levels in result.groupby("cohort"):
        dataset, train, features = brute_force.load_default_split(odd, cohort)
        residuals = np.sort(
            np.abs(
                brute_force.fold_models(dataset, features, train)[1]
                - dataset.targets[train]
            )
        )
        scores = brute_force.logistic(features, dataset.targets, train)[~train]
        assert levels.level.tolist() == [80, 90, 95]
        for row in levels.itertuples():
            width = residuals[math.ceil((len(residuals) + 1) * (1 - row.alpha)) - 1]
            assert (row.n_residuals, row.n_test, row.half_width) == (
                train.sum(),
                len(scores),
                approx(width, abs=2e-4),
            )
            assert row.n_covered == approx(
                np.sum(np.abs(scores - dataset.targets[~train]) <= width), abs=1
            )
            lengths = (scores + width).clip(0, 1) - (scores - width).clip(0, 1)
            assert row.mean_width == approx(lengths.mean(), abs=1e-3)


def test_evaluation_produces_curves_and_intervals_and_rerun_preserves_other_models(
    spark, small, tmp_path
):
    points_df = trained.evaluate_trained_models(spark, small.path, tmp_path)
    by_model = to_sorted_pandas(points_df, "point_no").groupby("model")
    dataset, train, features = brute_force.load_default_split(small, "heart")
    scores = brute_force.logistic(features, dataset.targets, train)[~train]
    targets = dataset.targets[~train]
    for _, curve in by_model:
        first, last = curve.iloc[0], curve.iloc[-1]
        assert (first.precision, last.precision, last.tp + last.fp) == approx(
            (1, targets.mean(), len(targets))
        )
        assert (
            first.auc_low < first.auc == approx(np.trapezoid(curve.tpr, curve.fpr))
            and first.auc < first.auc_high
        )
    logistic = by_model.get_group("logreg").iloc[0]
    served_f1 = brute_force.classification_metrics(
        scores >= logistic.decision_threshold, targets
    )["f1"]
    assert (logistic.auc, logistic.served_f1) == approx(
        (brute_force.roc_auc(scores, targets), served_f1)
    )

    rerun_df = trained.evaluate_trained_models(
        spark, "/nowhere", tmp_path, models="rf", retrain=False
    )
    assert_same_rows(rerun_df, points_df.where("model = 'rf'"))
    thresholds = to_sorted_pandas(evaluation.youden_threshold(spark, tmp_path), "model")
    assert (
        thresholds.decision_threshold.tolist()
        == by_model.decision_threshold.first().tolist()
    )
    assert spark.read.parquet(f"{tmp_path}/intervals").count() == 14
    assert read_json(tmp_path / "evaluations/heart_logreg.json")["roc_auc"] == approx(
        logistic.auc
    )


def test_multi_model_training_fits_detector_once_and_writes_complete_bundles(
    spark, small, tmp_path, monkeypatch
):
    steps = [
        (training, "with_inner_folds"),
        (training, "fit_prototypes"),
        (calibration, "fit_scatter"),
    ]
    for module, name in steps:
        monkeypatch.setattr(module, name, Mock(wraps=getattr(module, name)))
    trained.evaluate_trained_models(
        spark, small.path, tmp_path, models=("logreg", "svm")
    )
    assert [getattr(module, name).call_count for module, name in steps] == [1, 1, 1]

    store = Store.at(spark, tmp_path)
    training.write_bundles(store, "heart", trained.FIXED_MODELS["svm"], calibrated=True)
    baseline, svm, logreg = (
        training.load_bundles(store, "heart", model=m)["heart"]
        for m in (None, "svm", "logreg")
    )
    assert (svm.half_width, svm.decision_threshold) == approx(
        (baseline.half_width, baseline.decision_threshold)
    )
    assert svm.tables != logreg.tables and svm.half_width != logreg.half_width
    for bundle in (svm, logreg):
        assert bundle.detector.cutoff == approx(baseline.detector.cutoff)
        assert bundle.background.tolist() == baseline.background.tolist()
        distances = [
            calibration.read_bundle_table(spark, {"heart": b}, "distances")
            for b in (bundle, baseline)
        ]
        assert_same_rows(*distances)


def test_monitors_both_request_and_logged_prediction_with_same_id_and_timestamp(
    spark, small, tmp_path
):
    results = small.stated("score_form_requests")
    collision = {
        "prediction_id": results[0]["request_id"],
        "logged_at": results[0]["submitted_at"],
        "probability": 1.0,
    }
    log = [
        small.rows("prediction_log")[0] | collision | {"cohort": results[0]["cohort"]}
    ]
    tables = small.copy_to(tmp_path / "input", prediction_log=log)
    output_dir = tmp_path / "output"
    history.append_to_history(spark, tables.path, output_dir)
    history.serve_and_monitor(spark, tables.path, output_dir)
    daily_stats = history.serve_and_monitor(spark, tables.path, output_dir).collect()
    assert sum(day.n_predictions for day in daily_stats) == len(results) + 1
    for day in daily_stats:
        scores = [
            row["probability"]
            for row in results
            if (row["cohort"], row["submitted_at"].date()) == day[:2]
        ]
        assert (day.n_served, day.served_mean_probability) == approx(
            (len(scores), np.mean(scores))
        )
        assert day.mean_probability == approx(
            np.mean(scores + [1.0] * (day.n_predictions - len(scores)))
        )
    assert (
        spark.read.csv(f"{output_dir}/export", header=True).count() == len(results) + 1
    )
