from __future__ import annotations

import json
from itertools import permutations

import numpy as np
import pytest
from pytest import approx

from riskloom.functions.shapley import PermutationExplainer, KernelShapExplainer
from riskloom.models.linear import LinearModel
from riskloom.plans import explanation
from tests import brute_force
from tests.support import to_sorted_pandas, collect_rows


@pytest.fixture(scope="module")
def bundles(odd):
    return {row["cohort"]: row for row in odd.rows("model_bundles")}


def load_served_test_patients(tables, bundle):
    """Return the record IDs, targets and serving features for a cohort's test split."""
    patients = brute_force.patients(tables, bundle["cohort"])
    test_mask = ~patients.train_mask()
    records = patients.numeric.join(patients.categorical)[test_mask].to_dict("records")
    return (
        patients.ids[test_mask],
        patients.targets[test_mask],
        np.array([brute_force.served_features(bundle, row) for row in records]),
    )


@pytest.fixture(scope="module")
def exact_values(odd, bundles):
    return {
        cohort: np.array(
            [
                brute_force.linear_shapley(bundle, row)
                for row in load_served_test_patients(odd, bundle)[2]
            ]
        )
        for cohort, bundle in bundles.items()
    }


def brute_force_shapley(predict, background, patient):
    values = np.zeros(len(patient))
    orderings = list(permutations(range(len(patient))))
    for ordering in orderings:
        samples = background.copy()
        for feature in ordering:
            previous_mean, samples[:, feature] = (
                predict(samples).mean(),
                patient[feature],
            )
            values[feature] += predict(samples).mean() - previous_mean
    return values / len(orderings)


def test_reference_shapley_values_match_definition():
    rng = np.random.default_rng(0)
    weights = rng.normal(size=5)
    patient = rng.normal(size=5)
    background = rng.normal(size=(3, 5))
    bundle = {
        "features": [{"weight": weight} for weight in weights],
        "intercept": 0.3,
        "background": background,
    }
    expected = brute_force_shapley(
        LinearModel(weights, 0.3).predict, background, patient
    )
    assert brute_force.linear_shapley(bundle, patient) == approx(expected, abs=1e-7)


@pytest.mark.parametrize("estimator", [PermutationExplainer, KernelShapExplainer])
def test_explainers_are_model_agnostic(estimator):
    def predict(rows):
        return (
            0.5 * (rows[:, 0] > 0) * (rows[:, 1] > 0)
            + 0.2 * np.tanh(rows[:, 2] * rows[:, 0] + rows[:, 3])
            + 0.2
        )

    rng = np.random.default_rng(1)
    background = rng.normal(size=(7, 5))
    patients = rng.normal(size=(40, 5))
    explainer = estimator.against(background, predict)
    values = explainer(patients)
    assert values[:3] == approx(
        np.array(
            [brute_force_shapley(predict, background, row) for row in patients[:3]]
        ),
        abs=0.01,
    )
    assert values.sum(axis=1) == approx(predict(patients) - predict(background).mean())
    assert np.array_equal(explainer(patients[17:18])[0], values[17])


def test_linear_explainer_matches_model_agnostic_explainer():
    rng = np.random.default_rng(2)
    model = LinearModel(rng.normal(size=6), -0.4)
    patients = rng.normal(size=(70, 6))
    patients[0] *= 1e6
    generic_explainer = PermutationExplainer.against(
        rng.normal(size=(10, 6)), model.predict
    )
    linear_explainer = generic_explainer.knowing(model.weights, model.intercept)
    assert linear_explainer(patients) == approx(generic_explainer(patients), abs=1e-9)
    assert np.array_equal(
        linear_explainer(patients[17:18])[0], linear_explainer(patients)[17]
    )


def test_attributions_are_accurate_and_additive(spark, odd, bundles, exact_values):
    result = to_sorted_pandas(
        explanation.shapley_attributions(spark, odd.path), "record_id"
    )
    for cohort, bundle in bundles.items():
        cohort_pdf = result[result.cohort == cohort]
        feature_names = [rule["feature"] for rule in bundle["features"]]
        wide_pdf = cohort_pdf.pivot(index="record_id", columns="feature")
        ids, _, features = load_served_test_patients(odd, bundle)
        assert wide_pdf.index.tolist() == ids.tolist()
        assert wide_pdf.feature_value[feature_names].to_numpy() == approx(features)
        errors = np.abs(
            wide_pdf.shapley_value[feature_names].to_numpy() - exact_values[cohort]
        )
        assert np.mean(errors <= 0.015) >= 0.995 and errors.max() <= 0.05
        assert wide_pdf.shapley_value.sum(axis=1).to_numpy() == approx(
            (wide_pdf.probability - wide_pdf.base_value)[feature_names[0]]
        )


def test_global_importance_is_mean_absolute_shapley_value(
    spark, odd, bundles, exact_values, tmp_path
):
    result = to_sorted_pandas(
        explanation.explain_global_importance(spark, odd.path, tmp_path),
        "importance_rank",
    )
    for cohort, bundle in bundles.items():
        cohort_pdf = result[result.cohort == cohort].set_index("feature")
        importances = cohort_pdf.importance[
            [rule["feature"] for rule in bundle["features"]]
        ]
        assert importances.to_numpy() == approx(
            np.abs(exact_values[cohort]).mean(axis=0), abs=0.002
        )
        assert (
            cohort_pdf.importance.is_monotonic_decreasing
            and cohort_pdf.shown.sum() == min(12, len(cohort_pdf))
        )
        assert spark.read.parquet(
            f"{tmp_path}/importance/cohort={cohort}"
        ).count() == len(cohort_pdf)


def test_shapley_distribution_summarizes_all_test_patients(
    spark, odd, bundles, exact_values
):
    result = to_sorted_pandas(
        explanation.shapley_distribution(spark, odd.path), "cohort"
    )
    for cohort, bundle in bundles.items():
        cohort_pdf = (
            result[result.cohort == cohort]
            .set_index("feature")
            .loc[[rule["feature"] for rule in bundle["features"]]]
        )
        expected = np.quantile(exact_values[cohort], [0, 0.25, 0.5, 0.75, 1], axis=0).T
        assert cohort_pdf[
            ["min_value", "q1", "median", "q3", "max_value"]
        ].to_numpy() == approx(expected, abs=0.02)
        assert set(cohort_pdf.n_rows) == {len(exact_values[cohort])}


def test_waterfalls_accumulate_from_base_value_to_probability(
    spark, odd, bundles, exact_values
):
    result = to_sorted_pandas(
        explanation.shapley_waterfalls(spark, odd.path), "record_id", "bar_no"
    )
    for cohort, bundle in bundles.items():
        feature_names, patients = [
            rule["feature"] for rule in bundle["features"]
        ], load_served_test_patients(odd, bundle)[2]
        base_value = np.mean(
            [
                brute_force.compute_served_scores(bundle, np.array(row))[0]
                for row in bundle["background"]
            ]
        )
        charts = result[result.cohort == cohort].groupby("record_id")
        for (_, bars), features, exact in zip(
            charts, patients, exact_values[cohort], strict=True
        ):
            probability, feature_bars = (
                brute_force.compute_served_scores(bundle, features)[0],
                bars.dropna(),
            )
            assert [*bars.start_value, probability] == approx(
                [base_value, *bars.end_value]
            )
            assert (len(bars), len(feature_bars), bars.n_features.sum()) == (
                10,
                9 + (len(feature_names) == 10),
                len(feature_names),
            )
            indices = [feature_names.index(name) for name in feature_bars.feature]
            contributions = feature_bars.end_value - feature_bars.start_value
            assert feature_bars.feature_value.tolist() == approx(features[indices])
            assert (
                contributions.tolist() == approx(exact[indices], abs=0.05)
                and (np.diff(contributions.abs()) < 1e-12).all()
            )


def test_patient_report_formats_each_contributor(spark, odd):
    report_pdf, attributions_pdf = (
        to_sorted_pandas(job(spark, odd.path), "request_id", "contributor_no")
        for job in (
            explanation.patient_report_contributors,
            explanation.explain_form_requests,
        )
    )
    labels = {
        (spec["cohort"], spec["field_name"]): spec["field_label"]
        for spec in odd.rows("field_specs")
    }
    for report_row, row in zip(
        report_pdf.itertuples(), attributions_pdf.itertuples(), strict=True
    ):
        assert report_row.feature_label == labels.get(
            (row.cohort, row.feature), row.feature.replace("_", " ").title()
        )
        assert report_row.value_text in {
            f"{row.feature_value * factor:.3g}" for factor in (1, 1 + 1e-12)
        }
        assert report_row.effect_text == (
            "Increases Risk" if row.shapley_value > 0 else "Decreases Risk"
        )
        assert report_row.contribution_text == f"{row.shapley_value:+.3f}"


def test_returns_top_five_features_per_served_request(spark, odd, bundles):
    features_by_request = {}
    for row in sorted(odd.stated("served_features"), key=lambda row: row["place"]):
        if row["source"] == "form":
            features_by_request.setdefault(row["id"], {})[row["feature"]] = row["value"]
    result = to_sorted_pandas(
        explanation.explain_form_requests(spark, odd.path), "contributor_no"
    )
    assert len(result) == 5 * len(features_by_request)
    errors = []
    for (request_id, cohort), contributors in result.groupby(["request_id", "cohort"]):
        features = features_by_request[request_id]
        exact = dict(
            zip(
                features,
                brute_force.linear_shapley(
                    bundles[cohort], np.array(list(features.values()))
                ),
            )
        )
        assert contributors.feature_value.tolist() == approx(
            [features[name] for name in contributors.feature]
        )
        assert contributors.shapley_value.abs().is_monotonic_decreasing
        assert (
            (contributors.direction == "increases_risk")
            == (contributors.shapley_value > 0)
        ).all()
        expected = np.array([exact.pop(name) for name in contributors.feature])
        assert max(map(abs, exact.values())) <= np.abs(expected).min() + 0.03
        errors.extend(np.abs(contributors.shapley_value - expected))
    assert np.mean(np.array(errors) <= 0.015) >= 0.985 and max(errors) <= 0.05


def test_kmeans_centers_converge_and_snap_to_observed_values(spark, medium):
    result = to_sorted_pandas(
        explanation.kmeans_background(spark, medium.path), "center_no"
    )
    assert len(result) == 100
    for cohort, prototypes in result.groupby("cohort"):
        _, train_mask, features = brute_force.load_default_split(medium, cohort)
        points, centers = features[train_mask], np.stack(prototypes.center)

        def assign_clusters(centroids):
            distances = np.square(points[:, np.newaxis] - centroids).sum(axis=2)
            return distances.argmin(axis=1), distances.min(axis=1).sum()

        def compute_centers(assignments):
            return np.array(
                [
                    points[assignments == cluster_id].mean(axis=0)
                    for cluster_id in np.unique(assignments)
                ]
            )

        assignments, cost = assign_clusters(centers)
        assert (
            prototypes.n_rows.tolist()
            == np.bincount(assignments).tolist()
            == sorted(prototypes.n_rows, reverse=True)
        )
        assert (
            np.square(points - compute_centers(assignments)[assignments]).sum()
            > 0.99 * cost
        )
        reference_centers = points[:25]
        for _ in range(30):
            reference_centers = compute_centers(assign_clusters(reference_centers)[0])
        assert cost < 1.1 * assign_clusters(reference_centers)[1]
        min_distances = np.abs(points[:, np.newaxis] - centers).min(axis=0)
        assert np.abs(np.stack(prototypes.snapped) - centers) == approx(
            min_distances, abs=1e-9
        )


def test_worked_examples_follow_selection_rules(spark, odd, bundles, tmp_path):
    rows = collect_rows(explanation.worked_examples(spark, odd.path, tmp_path))
    examples = {(row["cohort"], row["pick"]): row for row in rows}
    assert len(examples) == 12
    for cohort, bundle in bundles.items():
        ids, targets, features = load_served_test_patients(odd, bundle)
        probabilities, distances = zip(
            *(brute_force.compute_served_scores(bundle, row) for row in features)
        )
        expected_indices = {
            "first_positive": targets.argmax(),
            "first_negative": targets.argmin(),
            "most_novel": np.argmax([distance or 0 for distance in distances]),
        }
        for rule, index in expected_indices.items():
            assert examples[cohort, rule]["record_id"] == ids[index]
            assert examples[cohort, rule]["probability"] == approx(probabilities[index])
    lines = [
        line
        for path in tmp_path.glob("worked_examples/*.json")
        for line in path.read_text().splitlines()
    ]
    assert [len(json.loads(line)["contributors"]) for line in lines] == [3] * 12


def test_kmeans_raises_when_not_converged(spark, small, monkeypatch):
    monkeypatch.setattr("riskloom.operators.prototypes.MAX_PASSES", 1)
    monkeypatch.setattr("riskloom.operators.prototypes.SETTLED_GAIN", -1)
    with pytest.raises(RuntimeError, match="liver did not settle"):
        explanation.kmeans_background(spark, small.path, "liver")
