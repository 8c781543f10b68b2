from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pytest import approx
from riskloom.plans import novelty
from riskloom.plans.preparation import knn_imputation
from tests import brute_force
from tests.support import to_sorted_pandas, collect_rows


def make_edge_case_points(with_missing: bool) -> np.ndarray:
    """Generate points with a binary feature, a constant feature and an extreme outlier. A third are identical."""
    rng = np.random.default_rng(3)
    points = np.column_stack(
        [rng.normal(size=(900, 3)), rng.integers(0, 2, 900), np.ones(900)]
    )
    if with_missing:
        points[:, :4][rng.random((900, 4)) < 0.2] = np.nan
    points[::3], points[1] = points[0], 1e4
    return points


def test_knn_imputation_uses_nearest_training_donors(spark, odd):
    data, train, _ = brute_force.load_default_split(odd, "diabetes")
    values = data.numeric.to_numpy()
    index_by_id = {record_id: index for index, record_id in enumerate(data.ids)}
    imputations = collect_rows(knn_imputation(spark, odd.path))
    assert len(imputations) == np.isnan(values).sum()
    for imputation in imputations:
        row = index_by_id[imputation["record_id"]]
        column = data.numeric.columns.get_loc(imputation["field_name"])
        is_candidate = train & ~np.isnan(values[:, column])
        distances = np.where(
            is_candidate,
            brute_force.nan_euclidean_distances(values[row], values),
            np.inf,
        )
        donors = [index_by_id[record_id] for record_id in imputation["donor_ids"]]
        assert np.sort(distances[donors]) == approx(
            np.sort(distances[np.isfinite(distances)])[:5], abs=1e-9
        )
        assert imputation["donor_ids"] == sorted(set(imputation["donor_ids"]))
        assert imputation["filled_value"] == approx(
            values[donors or is_candidate, column].mean()
        )


def find_nearest_train_rows(tables, cohort, k):
    _, train, features = brute_force.load_default_split(tables, cohort)
    scaled = (features - features[train].mean(axis=0)) / features[train].std(axis=0)
    distances = np.array(
        [
            np.where(train, np.linalg.norm(scaled - row, axis=1), np.inf)
            for row in scaled
        ]
    )
    np.fill_diagonal(distances, np.inf)
    nearest = np.argpartition(distances, k, axis=1)[:, :k]
    return nearest, np.take_along_axis(distances, nearest, axis=1)


def test_partitioned_local_outlier_factors_are_close_to_exact(
    spark, medium, small_tasks
):
    nearest, distances = find_nearest_train_rows(medium, "diabetes", 20)
    densities = 1 / (
        np.maximum(distances, distances.max(axis=1)[nearest]).mean(axis=1) + 1e-10
    )
    scores = to_sorted_pandas(
        novelty.local_outlier_novelty(spark, medium.path), "record_id"
    ).score
    assert (
        np.mean(
            np.abs(scores * densities / densities[nearest].mean(axis=1) - 1) <= 0.03
        )
        >= 0.95
    )


def test_partitioned_knn_imputation_has_high_neighbour_recall(
    spark, medium, small_tasks
):
    data, train, _ = brute_force.load_default_split(medium, "diabetes")
    values, in_top_k = data.numeric.to_numpy(), []
    for imputation in collect_rows(knn_imputation(spark, medium.path)):
        distances = brute_force.nan_euclidean_distances(
            values[data.ids.searchsorted(imputation["record_id"])], values
        )
        kth_distance = np.sort(
            distances[train & data.numeric[imputation["field_name"]].notna()]
        )[4]
        in_top_k.extend(
            distances[data.ids.searchsorted(imputation["donor_ids"])]
            <= kth_distance + 1e-9
        )
    assert np.mean(in_top_k) >= 0.9
