from __future__ import annotations

import numpy as np
import pytest
from pytest import approx

from riskloom.plans import novelty
from tests import brute_force
from tests.support import to_sorted_pandas


def assert_flags_follow_train_scores(scores, cutoffs, flagged, train):
    assert cutoffs.to_numpy() == approx(np.quantile(scores[train], 0.975))
    assert (flagged == (scores > cutoffs)).all()


def test_shrunk_gaussian_fit_matches_ledoit_wolf(spark, odd):
    fits = to_sorted_pandas(
        novelty.shrunk_gaussian_fit(spark, odd.path), "row_no", "column_no"
    )
    assert fits.cohort.nunique() == 4
    for cohort, fit in fits.groupby("cohort"):
        _, train, features = brute_force.load_default_split(odd, cohort)
        shrinkage, covariance = brute_force.shrunk_covariance(features[train])
        assert fit.shrinkage.to_numpy() == approx(shrinkage)
        assert fit[fit.column_no == 1].feature_mean.to_numpy() == approx(
            features[train].mean(axis=0)
        )
        assert fit.covariance.to_numpy() == approx(covariance.ravel(), abs=1e-8)
        assert fit.inverse_covariance.to_numpy() == approx(
            np.linalg.inv(covariance).ravel(), abs=1e-8
        )


def test_mahalanobis_distances_ranks_and_flags(spark, odd):
    for cohort, scored in to_sorted_pandas(
        novelty.mahalanobis_novelty(spark, odd.path), "record_id"
    ).groupby("cohort"):
        _, train, features = brute_force.load_default_split(odd, cohort)
        distances = scored.distance.to_numpy()
        assert distances == approx(brute_force.mahalanobis(features, train))
        assert scored.novelty_score.to_numpy() == approx(
            [np.mean(distances[train] < distance) for distance in distances]
        )
        assert_flags_follow_train_scores(
            distances, scored.distance_cutoff, scored.flagged, train
        )


def test_empirical_mahalanobis_handles_singular_covariance(spark, odd):
    result = to_sorted_pandas(
        novelty.empirical_mahalanobis_novelty(spark, odd.path), "record_id"
    )
    for cohort, scored in result.groupby("cohort"):
        _, train, features = brute_force.load_default_split(odd, cohort)
        assert scored.distance.to_numpy() == approx(
            brute_force.mahalanobis(features, train, shrunk=False)
        )
        assert_flags_follow_train_scores(
            scored.distance, scored.distance_cutoff, scored.flagged, train
        )


def test_knn_distances_are_exact_with_zero_slack(spark, medium):
    scored = to_sorted_pandas(
        novelty.knn_distance_novelty(spark, medium.path, slack=0), "record_id"
    )
    _, train, features = brute_force.load_default_split(medium, "liver")
    assert scored.score.to_numpy() == approx(
        brute_force.neighbour_distance(features, train)
    )
    assert_flags_follow_train_scores(scored.score, scored.cutoff, scored.flagged, train)


def test_local_outlier_factors_are_exact_with_zero_slack(spark, medium):
    scored = to_sorted_pandas(
        novelty.local_outlier_novelty(spark, medium.path, slack=0), "record_id"
    )
    _, train, features = brute_force.load_default_split(medium, "diabetes")
    assert scored.score.to_numpy() == approx(
        brute_force.local_outlier_factor(features, train)
    )
    assert_flags_follow_train_scores(scored.score, scored.cutoff, scored.flagged, train)


def test_isolation_scores_match_larger_reference_forest(spark, medium):
    scored = to_sorted_pandas(
        novelty.isolation_forest_novelty(spark, medium.path), "record_id"
    )
    _, train, features = brute_force.load_default_split(medium, "heart")
    assert (
        np.mean(
            np.abs(scored.score - brute_force.isolation_scores(features, train)) <= 0.04
        )
        >= 0.97
    )
    assert_flags_follow_train_scores(scored.score, scored.cutoff, scored.flagged, train)


def test_one_class_svm_flags_outliers_at_nominal_rate(spark, medium):
    scored = to_sorted_pandas(
        novelty.one_class_boundary_novelty(spark, medium.path), "record_id"
    )
    _, train, features = brute_force.load_default_split(medium, "heart")
    assert_flags_follow_train_scores(scored.score, scored.cutoff, scored.flagged, train)
    assert np.mean(scored.score[train] > 0) == approx(0.025, abs=0.015)
    assert scored.flagged[~train].mean() < 0.07
    assert (
        brute_force.roc_auc(
            brute_force.neighbour_distance(features, train), scored.flagged
        )
        > 0.85
    )


def exact_one_class_svm_scores(features, train, nu=0.025):
    """Return one-class SVM scores (positive outside the boundary), solving the dual with pairwise SMO updates."""
    scaled = (features - features[train].mean(axis=0)) / features[train].std(axis=0)
    kernel = np.exp(-np.square(scaled[:, None] - scaled[train]).mean(axis=2))
    gram = kernel[train]
    max_weight = 1 / (nu * train.sum())
    weights = np.full(train.sum(), 1 / train.sum())
    for _ in range(20_000):
        gradient = gram @ weights
        i = np.where(weights < max_weight, gradient, np.inf).argmin()
        j = np.where(weights > 0, gradient, -np.inf).argmax()
        step = min(
            (gradient[j] - gradient[i]) / (2 - 2 * gram[i, j] + 1e-12),
            max_weight - weights[i],
            weights[j],
        )
        weights[[i, j]] += step, -step
    return gradient[i] - kernel @ weights


@pytest.mark.parametrize("landmarks", [128, 1000])
def test_landmark_approximation_correlates_with_full_kernel_scores(
    spark, small, landmarks
):
    scored = to_sorted_pandas(
        novelty.one_class_boundary_novelty(spark, small.path, landmarks=landmarks),
        "record_id",
    )
    _, train, features = brute_force.load_default_split(small, "heart")
    assert (
        np.corrcoef(scored.score, exact_one_class_svm_scores(features, train))[0, 1]
        > 0.98
    )
