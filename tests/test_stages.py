from __future__ import annotations

import csv
import math
import shutil

import numpy as np
import pyarrow.parquet as pq
import pytest
from pytest import approx

from riskloom.models.linear import Logistic
from riskloom.operators import preparation as preparation_steps
from riskloom.operators.cleaning import clean
from riskloom.operators.encoding import encode
from riskloom.operators.serving import with_individual_predictions
from riskloom.plans import (
    cleaning,
    evaluation,
    explanation,
    history,
    ingestion,
    preparation,
    serving,
    stages,
    training,
)
from riskloom.sources.records import read_raw_cohorts
from riskloom.sources.store import MissingInputError, Store
from tests import brute_force
from tests.support import assert_same_rows, to_sorted_pandas, read_json, collect_rows


@pytest.fixture(scope="module")
def finished(spark, small, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("stages")
    return collect_rows(stages.run_all_stages(spark, small.path, output_dir)), Store.at(
        spark, output_dir
    )


def test_pipeline_summary_matches_exact_fits(small, finished):
    rows, store = finished
    assert len(rows) == 4
    for row in rows:
        data, train, features = brute_force.load_default_split(small, row["cohort"])
        scores = brute_force.logistic(features, data.targets, train)[~train]
        targets = data.targets[~train]
        metrics = brute_force.classification_metrics(scores > 0.5, targets)
        split_stats = (
            train.sum(),
            len(targets),
            features.shape[1],
            data.targets[train].mean(),
            targets.mean(),
        )
        expected = (
            *split_stats,
            brute_force.roc_auc(scores, targets),
            metrics["accuracy"],
            metrics["f1"],
        )
        assert tuple(row.values())[1:-1] == approx(expected, abs=1e-3)

        bundle = training.load_bundles(store)[row["cohort"]]
        linear_model = {
            "features": [{"weight": weight} for weight in bundle.model.weights],
            "intercept": bundle.model.intercept,
            "background": store.load(f"explanations/{row['cohort']}")["background"],
        }
        importance = np.abs(
            [
                brute_force.linear_shapley(linear_model, patient)
                for patient in features[~train]
            ]
        ).mean(axis=0)
        assert (
            importance[bundle.preparation.feature_names.index(row["top_feature"])]
            >= importance.max() - 0.002
        )


def test_loaded_bundles_include_calibration(small, finished):
    for cohort, bundle in training.load_bundles(finished[1]).items():
        data, train, features = brute_force.load_default_split(small, cohort)
        out_of_fold = brute_force.fold_models(data, features, train)[1]
        targets = data.targets[train]
        distances = brute_force.mahalanobis(features, train)
        assert bundle.model.predict(features) == approx(
            brute_force.logistic(features, data.targets, train), abs=2e-4
        )
        assert bundle.half_width == approx(
            brute_force.half_width(out_of_fold, targets), abs=2e-4
        )
        best_j = brute_force.youden_j(out_of_fold, targets, out_of_fold).max()
        assert brute_force.youden_j(
            out_of_fold, targets, bundle.decision_threshold - 2e-5
        ) == approx(best_j)
        assert bundle.detector.cutoff == approx(np.quantile(distances[train], 0.975))


def test_copied_large_bundle_gives_exact_novelty_scores_and_supports_custom_alpha(
    spark, medium, tmp_path
):
    training.train_calibrated_models(
        spark, medium.path, tmp_path / "trained", "diabetes"
    )
    store = Store.at(spark, shutil.copytree(tmp_path / "trained", tmp_path / "copy"))
    training.out_of_fold_probabilities(
        spark, medium.path, store.root, "diabetes", Logistic(1e-5)
    )
    data, train, features = brute_force.load_default_split(medium, "diabetes")
    distances = brute_force.mahalanobis(features, train)
    bundles = training.load_bundles(store, alpha=0.25)

    test_df = preparation.read_processed(store, "diabetes")[0].test_rows
    scores = to_sorted_pandas(
        with_individual_predictions(test_df, bundles, "record_id"), "record_id"
    ).novelty_score
    assert train.sum() > 3000 and bundles["diabetes"].tables.startswith(store.root)
    assert scores.tolist() == [
        np.mean(distances[train] < distance) for distance in distances[~train]
    ]
    residuals = np.sort(
        np.abs(brute_force.fold_models(data, features, train)[1] - data.targets[train])
    )
    assert bundles["diabetes"].half_width == approx(
        residuals[math.ceil(0.75 * (train.sum() + 1)) - 1], abs=2e-4
    )


def test_trained_bundles_support_serving_explanation_evaluation_and_monitoring(
    spark, small, finished, tmp_path
):
    summaries, store = finished
    bundles = training.load_bundles(store, "liver")
    scored = to_sorted_pandas(
        serving.score_form_requests(spark, small.path, tmp_path, bundles), "request_id"
    )
    assert set(scored.cohort) == {"liver"} and set(scored.decision_threshold) == {
        bundles["liver"].decision_threshold
    }
    assert (
        scored.probability_low < scored.probability_high
    ).all() and scored.novelty_score.nunique() > 5

    attributions = explanation.explain_form_requests(
        spark, small.path, count=99, bundles=bundles
    )
    by_request = to_sorted_pandas(attributions, "request_id").groupby("request_id")
    reconstructed = by_request.base_value.first() + by_request.shapley_value.sum()
    assert reconstructed.tolist() == approx(scored.probability.tolist(), abs=1e-3)

    curve = to_sorted_pandas(
        evaluation.roc_curve_points(spark, store.root).where("cohort = 'liver'"),
        "point_no",
    )
    (summary,) = (row for row in summaries if row["cohort"] == "liver")
    assert np.trapezoid(curve.tpr, curve.fpr) == approx(summary["roc_auc"])
    assert evaluation.cv_plus_intervals(spark, store.root).count() == sum(
        row["n_test"] for row in summaries
    )

    total = (
        history.history_dashboard(spark, small.path, history_dir=tmp_path)
        .where("is_total")
        .first()
    )
    assert (total.n_predictions, total.mean_probability) == approx(
        (len(scored), scored.probability.mean())
    )
    exported = history.history_export(
        spark, small.path, cohorts=["liver"], history_dir=tmp_path
    )
    assert (
        to_sorted_pandas(exported, "prediction_id").prediction_id.tolist()
        == scored.request_id.tolist()
    )


def test_uncalibrated_run_includes_evaluation_and_explanation(spark, small, finished):
    summary = stages.run_all_stages(
        spark, small.path, cohorts="liver", calibrated=False
    )
    assert_same_rows(
        summary,
        [row for row in finished[0] if row["cohort"] == "liver"],
        tolerance=1e-3,
    )


def test_saved_preprocessing_reproduces_processed_rows(spark, small, finished):
    stored, fits = preparation.read_processed(finished[1], None)
    encoded = encode(preparation.split_cohorts(spark, small.path).rows, "trial", fits)
    assert_same_rows(encoded.select(*stored.rows.columns), stored.rows, tolerance=0)
    assert finished[1].load("preparation/liver")["categorical_positions"] == (11,)


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, small, finished, tmp_path, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(stages, "evaluate", interrupt)
        stages.run_all_stages(spark, small.path, tmp_path, "liver")
    monkeypatch.setattr(stages, "write_processed", interrupt)
    monkeypatch.setattr(stages, "write_bundles", interrupt)
    resumed = stages.run_all_stages(spark, "/nowhere", tmp_path, "liver", resume=True)
    assert_same_rows(resumed, [row for row in finished[0] if row["cohort"] == "liver"])


def test_invalid_arguments_and_missing_inputs_raise_clear_errors(spark, tmp_path):
    with pytest.raises(ValueError, match="Unknown stage: deploy"):
        stages.run_all_stages(
            spark, "/nowhere", tmp_path, stages=["preprocess", "deploy"]
        )
    with pytest.raises(ValueError, match="Unknown cohort: spleen"):
        stages.run_all_stages(spark, "/nowhere", tmp_path, "spleen")
    assert not list(tmp_path.iterdir())
    with pytest.raises(MissingInputError, match="Run the preprocess stage first"):
        stages.run_all_stages(spark, "/nowhere", tmp_path, stages="train")
    with pytest.raises(MissingInputError, match="Run the ingest stage first"):
        stages.run_all_stages(
            spark, "/nowhere", tmp_path, stages="preprocess", skip_ingestion=False
        )


def test_ingestion_feeds_preprocessing_and_is_idempotent(spark, odd, tmp_path):
    ingestion.ingest_paired_files(spark, odd.path, tmp_path)
    summary = stages.run_all_stages(
        spark, odd.path, tmp_path, stages=["preprocess", "ingest"], skip_ingestion=False
    )
    ingestion.ingest_paired_files(spark, odd.path, tmp_path, "liver")
    lines = odd.stated("ingest_paired_files") + odd.stated("ingest_headerless_files")
    for row in summary.collect():
        n_valid = sum(
            line["status"] == "ok" and line.get("cohort", "diabetes") == row.cohort
            for line in lines
        )
        raw_df = spark.read.parquet(f"{tmp_path}/raw/{row.cohort}_records.parquet")
        assert (
            raw_df.count() == raw_df.select("record_id").distinct().count() == n_valid
        )
        assert (
            0.8 * n_valid < row.n_train + row.n_test <= n_valid and row.roc_auc is None
        )
    assert spark.read.parquet(f"{tmp_path}/quarantine").count() == sum(
        line["status"] != "ok" for line in lines
    )
    assert read_json(tmp_path / "reports/ingest_paired_liver.json")["n_columns"] == 14


def test_csv_ingestion_matches_source_table_after_cleaning(spark, small, tmp_path):
    with (tmp_path / "ckd.csv").open("w", newline="") as file:
        records = [
            [cell if cell == cell else "NaN" for cell in row.values()][1:]
            for row in small.rows("ckd_records")
        ]
        # The last two lines are intentionally malformed.
        malformed = [records[0][:5], ["old", *records[0][1:]]]
        csv.writer(file, quoting=csv.QUOTE_STRINGS).writerows(
            [["name"] * 25, *records, [], *malformed]
        )
    lines = to_sorted_pandas(
        ingestion.ingest_csv_files(
            spark, small.path, f"{tmp_path}/ckd.csv", "ckd", tmp_path
        ),
        "status",
    )
    assert lines.status.value_counts().to_dict() == {
        "ok": len(records),
        "bad_number": 2,
        "bad_width": 1,
    }
    ingested, expected = (
        clean(read_raw_cohorts(spark, small.path, "ckd", raw_dir))
        .rows.orderBy("record_id")
        .drop("record_id")
        for raw_dir in (f"{tmp_path}/raw", None)
    )
    assert ingested.collect() == expected.collect()


def test_retraining_overwrites_only_selected_cohort_and_can_skip_calibration(
    spark, small, tmp_path
):
    (calibrated,) = training.train_calibrated_models(
        spark, small.path, tmp_path, "heart"
    ).collect()
    assert 0 < calibrated.half_width < 1 and calibrated.distance_cutoff > 0
    preparation.preprocess_cohorts(spark, small.path, tmp_path, "liver")
    subset = small.copy_to(
        tmp_path / "fewer", heart_records=small.rows("heart_records")[:100]
    )
    (uncalibrated,) = training.train_calibrated_models(
        spark, subset.path, tmp_path, "heart", calibrated=False
    ).collect()
    assert (
        uncalibrated.half_width,
        uncalibrated.decision_threshold,
        uncalibrated.distance_cutoff,
    ) == (None, 0.5, None)
    stored = spark.read.parquet(f"{tmp_path}/processed").select(
        "cohort", "record_id", "split", "target", "features"
    )
    assert_same_rows(
        stored,
        [
            row
            for row in subset.stated("preprocess_cohorts")
            if row["cohort"] in ("heart", "liver")
        ],
    )


def test_rejects_table_missing_declared_columns(spark, small, tmp_path):
    small.copy_to(tmp_path)
    pq.write_table(
        small.arrow("heart_records").drop_columns(["chol", "num"]),
        tmp_path / "heart_records.parquet",
    )
    with pytest.raises(
        ValueError, match="heart_records lacks declared columns: chol, num"
    ):
        preparation.preprocess_cohorts(spark, tmp_path)


def test_cleaning_reports_zero_sentinels_and_dropped_rows(spark, odd, tmp_path):
    cleaning.clean_cohorts(spark, odd.path, tmp_path, "diabetes")
    report = read_json(tmp_path / "reports/cleaning_diabetes.json")
    sentinel_counts = {
        row["field_name"]: row["n_zero_marks"]
        for row in odd.stated("range_violations")
        if row["n_zero_marks"]
    }
    assert report.pop("zero_marks") == sentinel_counts
    assert any(report.items() <= row.items() for row in odd.stated("cleaning_summary"))


def test_selfcheck_reports_cohort_with_mismatched_standard_variant(
    spark, small, monkeypatch
):
    monkeypatch.setitem(
        preparation_steps.VARIANTS,
        "standard",
        preparation_steps.PreprocessingConfig(clips=False),
    )
    with pytest.raises(RuntimeError, match="for: liver"):
        preparation.preparation_selfcheck(spark, small.path, "liver")
