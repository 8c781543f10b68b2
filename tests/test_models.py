from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression, NaiveBayes, NaiveBayesModel
from pytest import approx

from riskloom.frames import create_local_dataframe
from riskloom.models import trees
from riskloom.models.base import FitRequest
from riskloom.models.in_context import InContext
from riskloom.models.linear import Logistic
from riskloom.models.scoring import with_probabilities
from riskloom.models.spark_ml import SparkLearner, SparkModel
from riskloom.models.training import train as train_models
from riskloom.models.trees import Boosting, Forest
from riskloom.operators.preparation import prepare_with_folds
from riskloom.plans import training
from riskloom.plans.preparation import prepare_cohorts, split_cohorts
from riskloom.sources.store import Store
from tests import brute_force
from tests.support import to_sorted_pandas


def test_logistic_scores_match_exact_fit(spark, odd):
    for cohort, scored in to_sorted_pandas(
        training.logistic_scores(spark, odd.path), "record_id"
    ).groupby("cohort"):
        data, train, features = brute_force.load_default_split(odd, cohort)
        assert scored.record_id.tolist() == data.ids.tolist()
        assert scored.probability.to_numpy() == approx(
            brute_force.logistic(features, data.targets, train), abs=2e-4
        )
        assert (scored.predicted == (scored.probability > 0.5)).all()


def test_out_of_fold_probabilities_match_saved_fold_models(spark, odd, tmp_path):
    result = to_sorted_pandas(
        training.out_of_fold_probabilities(spark, odd.path, tmp_path), "record_id"
    )
    assert result.cohort.nunique() == 4
    for cohort, scored in result.groupby("cohort"):
        data, train, features = brute_force.load_default_split(odd, cohort)
        folds, out_of_fold, scores_by_model = brute_force.fold_models(
            data, features, train
        )
        assert scored.fold.tolist() == folds.tolist()
        assert scored.probability.to_numpy() == approx(out_of_fold, abs=2e-4)
        saved_models = Store.at(spark, tmp_path).load(f"fold_models/{cohort}")
        assert np.column_stack(
            [model.predict(features) for model in saved_models]
        ) == approx(scores_by_model, abs=2e-4)


def test_grid_search_refits_model_with_best_mean_auc(spark, odd, tmp_path):
    result = to_sorted_pandas(
        training.logistic_grid_search(spark, odd.path, tmp_path), "grid_no"
    )
    assert len(result) == 20
    for cohort, grid in result.groupby("cohort"):
        data, train, features = brute_force.load_default_split(odd, cohort)
        for candidate in grid.itertuples():
            folds, scores, _ = brute_force.fold_models(
                data, features, train, candidate.c_value
            )
            fold_aucs = [
                brute_force.roc_auc(scores[folds == k], data.targets[train][folds == k])
                for k in range(5)
            ]
            assert candidate.mean_auc == approx(np.mean(fold_aucs), abs=1e-3)
        (best_c,) = grid[grid.chosen].c_value
        assert best_c == grid.c_value[grid.mean_auc.idxmax()]
        saved = Store.at(spark, tmp_path).load(f"tuned_models/{cohort}")
        assert saved["setting"] == Logistic(best_c)
        expected = brute_force.logistic(features, data.targets, train, best_c)
        assert saved["model"].predict(features) == approx(expected, abs=2e-4)


def test_grid_search_is_independent_of_task_size(spark, medium, request):
    baseline = to_sorted_pandas(
        training.logistic_grid_search(spark, medium.path, cohorts="diabetes"), "grid_no"
    )
    request.getfixturevalue("small_tasks")
    result = to_sorted_pandas(
        training.logistic_grid_search(spark, medium.path, cohorts="diabetes"), "grid_no"
    )
    assert result.mean_auc.tolist() == approx(baseline.mean_auc.tolist(), abs=1e-12)
    assert result.chosen.tolist() == baseline.chosen.tolist()


def test_cross_fitted_spark_ml_classifier_matches_custom_solver(spark, medium):
    design = prepare_with_folds(split_cohorts(spark, medium.path, "liver"))

    def compute_held_out_scores(learner):
        trained = train_models(design, [learner], cross_fit=True)
        scored = to_sorted_pandas(
            trained.score_by_fold_models(trained.score_unseen(design.rows)), "record_id"
        )
        return np.column_stack(
            [scored.probability, np.stack(scored.fold_probabilities)]
        )

    assert compute_held_out_scores(
        SparkLearner(LogisticRegression(tol=1e-9))
    ) == approx(compute_held_out_scores(Logistic(1e9)), abs=1e-3)


def test_spark_ml_fold_models_are_saved_in_native_format_but_cannot_be_bundled(
    spark, small, tmp_path
):
    learner = SparkLearner(NaiveBayes(modelType="gaussian"))
    store = Store.at(spark, tmp_path)
    training.out_of_fold_probabilities(spark, small.path, tmp_path, "liver", learner)
    saved = store.load("fold_models/liver")
    assert (
        len(saved) == 5
        and NaiveBayesModel.load(
            store.path(f"fold_models/{saved[4]['folder']}")
        ).numFeatures
        == 12
    )
    with pytest.raises(ValueError, match="inside tasks"):
        training.write_bundles(store, "liver", learner, calibrated=True)


def assert_brier_close_to_logistic(scored, tables, cohort):
    data, train, features = brute_force.load_default_split(tables, cohort)
    assert scored.record_id.tolist() == data.ids.tolist()
    assert scored.probability.between(0, 1).all()
    targets = data.targets[~train]
    scores = scored.probability.to_numpy()[~train]
    baseline = brute_force.logistic(features, data.targets, train)[~train]
    assert brute_force.roc_auc(scores, targets) == approx(
        brute_force.roc_auc(baseline, targets), abs=0.04
    )
    assert (
        np.mean((scores - targets) ** 2) <= np.mean((baseline - targets) ** 2) + 0.025
    )


def test_boosted_trees_perform_close_to_logistic_baseline(spark, medium):
    scored = to_sorted_pandas(
        training.boosted_tree_scores(spark, medium.path), "record_id"
    )
    assert_brier_close_to_logistic(scored, medium, "diabetes")


def test_random_forest_performs_close_to_logistic_baseline(spark, medium):
    scored = to_sorted_pandas(
        training.random_forest_scores(spark, medium.path), "record_id"
    )
    assert_brier_close_to_logistic(scored, medium, "ckd")


def test_margin_classifier_is_accurate_and_probability_is_monotonic_in_margin(
    spark, medium
):
    scored = to_sorted_pandas(
        training.margin_classifier_scores(spark, medium.path), "record_id"
    )
    assert_brier_close_to_logistic(scored, medium, "heart")
    assert scored.sort_values("margin").probability.is_monotonic_increasing
    assert np.mean((scored.margin > 0) == scored.target) > 0.7


def test_in_context_model_performs_close_to_logistic_baseline(spark, medium):
    result = to_sorted_pandas(
        training.pretrained_model_scoring(spark, medium.path), "record_id"
    )
    assert result.cohort.nunique() == 4
    for cohort, scored in result.groupby("cohort"):
        assert_brier_close_to_logistic(scored, medium, cohort)


EXTERNAL_CLASSIFIER_SOURCE = """
class ContextSize:
    def fit(self, features, targets):
        self.share = len(features) / 1000

    def predict_proba(self, features):
        return [[1 - self.share, self.share]] * len(features)


class ContextSum(ContextSize):
    def fit(self, features, targets):
        self.share = features.sum() % 1
"""


@pytest.fixture(scope="module")
def outside_classifier(spark, tmp_path_factory):
    module_path = tmp_path_factory.mktemp("outside") / "outside_model.py"
    module_path.write_text(EXTERNAL_CLASSIFIER_SOURCE)
    spark.sparkContext.addPyFile(str(module_path))
    return "outside_model:ContextSize"


def test_external_classifier_receives_requested_context_size(
    spark, small, outside_classifier
):
    design = prepare_cohorts(spark, small.path, "liver")
    scored = train_models(
        design, [InContext(outside_classifier, context_rows=50)]
    ).score(design.rows)
    assert set(to_sorted_pandas(scored, "record_id").probability) == {0.05}


def test_all_patients_in_cohort_are_scored_with_same_context(
    spark, small, outside_classifier
):
    scored = training.pretrained_model_scoring(
        spark, small.path, "liver", "outside_model:ContextSum", context_rows=50
    )
    assert to_sorted_pandas(scored, "record_id").probability.nunique() == 1


@pytest.fixture(scope="module")
def examples(spark):
    """Return a feature matrix and labelled DataFrame with three numeric features and one categorical feature.

    The numeric features differ widely in scale, and odd category codes predict the positive class.
    The last 20 rows have the unknown category code -1.
    """
    rng = np.random.default_rng(0)
    features = np.column_stack(
        [rng.normal(size=(300, 3)) * [1e-5, 1, 1e9], np.arange(300) % 5]
    )
    labels = features[:, 0] * 1e5 + features[:, 2] / 1e9 + 6 * (
        features[:, 3] % 2
    ) > rng.normal(3, size=300)
    features[-20:, 3] = -1
    return features, create_local_dataframe(
        spark,
        zip(features.tolist(), labels * 1.0),
        "features array<double>, label double",
    )


@pytest.mark.parametrize(
    "learner",
    [Boosting(trees=4), Forest(trees=5, depth=12)],
    ids=["boosting", "forest"],
)
def test_exported_trees_preserve_categorical_splits_and_match_spark_predictions(
    spark, examples, tmp_path, learner
):
    (features, df), store = examples, Store.at(spark, tmp_path)
    spark_model = SparkModel.fit(
        learner.estimator, df.where("features[3] >= 0"), (0, 0, 0, 5)
    )
    store.save("model", learner.adopt(spark_model))
    expected = [
        row.probability for row in spark_model.score(df, "probability").collect()
    ]
    assert store.load("model").predict(features) == approx(expected, abs=1e-12)
    assert 0b101010 in store.load("model").trees.left_codes


def test_forest_uses_cohort_categorical_features(spark, small, tmp_path):
    training.train_calibrated_models(
        spark, small.path, tmp_path, "heart", Forest(trees=10), calibrated=False
    )
    bundle = training.load_bundles(Store.at(spark, tmp_path))["heart"]
    categorical_features = set(
        bundle.model.trees.feature[bundle.model.trees.left_codes != 0]
    )
    assert categorical_features and categorical_features <= set(
        bundle.preparation.categorical_positions
    )


def test_boosting_models_share_trees_and_match_jvm_scoring(spark, small, monkeypatch):
    design = prepare_cohorts(spark, small.path, "heart")
    requests = [FitRequest("heart", Boosting(trees=n_trees)) for n_trees in (3, 6)]
    local_models = Boosting.fit_all(design, requests)
    assert local_models[0].trees.value is local_models[1].trees.value
    monkeypatch.setattr(trees, "MAX_COPIED_NODES", 0)
    jvm_models = Boosting.fit_all(design, requests)
    scored = with_probabilities(
        design.rows, "trial", {"heart": [*local_models, *jvm_models]}, "all"
    )
    scores = np.stack(to_sorted_pandas(scored, "record_id")["all"])
    assert isinstance(jvm_models[0], SparkModel) and scores[:, :2] == approx(
        scores[:, 2:], abs=1e-12
    )


def test_large_forest_is_bundled_with_categorical_splits_without_per_fold_fits(
    spark, small, tmp_path, small_tasks, monkeypatch
):
    monkeypatch.setattr(
        SparkModel, "fit", lambda *_: pytest.fail("Large fits must share their passes.")
    )
    training.train_calibrated_models(
        spark, small.path, tmp_path, "heart", Forest(trees=20)
    )
    bundle = training.load_bundles(Store.at(spark, tmp_path))["heart"]
    categorical_features = set(
        bundle.model.trees.feature[bundle.model.trees.left_codes != 0]
    )
    assert categorical_features and categorical_features <= set(
        bundle.preparation.categorical_positions
    )
    data, train, features = brute_force.load_default_split(small, "heart")
    assert (
        brute_force.roc_auc(bundle.model.predict(features[train]), data.targets[train])
        > 0.85
    )
    features[:, bundle.preparation.categorical_positions] = -1
    assert (
        0
        < bundle.model.predict(features).min()
        < bundle.model.predict(features).max()
        < 1
    )
