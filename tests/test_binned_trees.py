from __future__ import annotations

from dataclasses import replace

import numpy as np
import pytest
from pytest import approx

from riskloom.frames import create_local_dataframe
from riskloom.functions.vectors import unpack
from riskloom.models import binned_trees, trees
from riskloom.models.base import ConstantModel, FitRequest
from riskloom.models.trees import Boosting, Forest, Trees
from riskloom.operators.designs import Design, Trial
from riskloom.workspace import materialize
from tests import brute_force


@pytest.fixture(scope="module")
def patients(spark):
    """Generate three discrete numeric features and a categorical feature whose odd codes increase risk."""
    rng = np.random.default_rng(0)
    features = np.column_stack(
        [rng.integers(0, 12, (3000, 3)), rng.integers(0, 5, 3000)]
    ).astype(float)
    risk = (features[:, 0] - features[:, 1]) / 3 + 2 * (features[:, 3] % 2)
    targets = (risk > rng.logistic(1, size=3000)) * 1
    rows = [
        ("t", n, "train", n % 3, int(targets[n]), features[n].tolist())
        for n in range(3000)
    ]
    schema = "trial string, record_id bigint, split string, fold int, target int, features array<double>"
    trial = Trial(
        "t",
        None,
        tuple(np.bincount(targets).tolist()),
        (0, 0),
        n_categories=(0, 0, 0, 5),
    )
    return (
        features,
        targets,
        Design(create_local_dataframe(spark, rows, schema), (trial,)),
    )


@pytest.fixture
def as_large(small_tasks, monkeypatch):
    """Force the large-dataset code path with multiple blocks, and fail if ensembles are fitted individually."""
    monkeypatch.setattr(binned_trees, "BLOCK_ROWS", 300)
    monkeypatch.setattr(
        trees, "fit_each", lambda *_: pytest.fail("Large fits must share their passes.")
    )


def test_large_boosted_fits_share_passes_and_match_spark_ml(
    patients, request, monkeypatch
):
    features, _, design = patients
    fit_requests = [
        FitRequest("t", Boosting(4, 2, 0.3), 1),
        FitRequest("t", Boosting(3, 3, 0.1), 1),
    ]
    expected_models = Boosting.fit_all(design, fit_requests)
    request.getfixturevalue("as_large")
    monkeypatch.setattr(binned_trees, "TREES_PER_REWRITE", 2)
    train_features = features[np.arange(3000) % 3 != 1]
    for model, expected_model in zip(
        Boosting.fit_all(design, fit_requests), expected_models
    ):
        assert model.predict(train_features) == approx(
            expected_model.predict(train_features), abs=1e-4
        )


def test_large_forests_match_spark_ml_and_depend_only_on_training_rows(
    patients, request
):
    features, targets, design = patients
    fit_requests = [FitRequest("t", Forest(), 1)]
    expected = Forest.fit_all(design, fit_requests)[0].predict(features)
    request.getfixturevalue("as_large")
    model = Forest.fit_all(
        design, [*fit_requests, FitRequest("t", Forest(trees=3, depth=2))]
    )[0]
    scores = model.predict(features)
    assert len(model.trees.roots) == 200 and np.abs(scores - expected).mean() < 0.02
    assert brute_force.roc_auc(scores, targets) == approx(
        brute_force.roc_auc(expected, targets), abs=0.005
    )

    flipped_df = design.rows.selectExpr(
        "* EXCEPT (target)", "if(fold = 1, 1 - target, target) AS target"
    ).repartition(3)
    assert (
        Forest.fit_all(design.with_rows(flipped_df), fit_requests)[0]
        .predict(features)
        .tolist()
        == scores.tolist()
    )


def test_large_single_class_fit_returns_constant_model(patients, as_large):
    design = patients[2].with_rows(patients[2].rows.where("target = 1 OR fold = 0"))
    assert Forest.fit_all(design, [FitRequest("t", Forest(), 0)]) == [
        ConstantModel(1.0)
    ]


def fit_trees_locally(binning, learner, features, targets, hashes):
    ensemble = binned_trees.Ensemble(binning, False, **vars(learner))
    bins = binning.bins(features)
    for tree in range(learner.trees):
        packed_counts = ensemble.bootstrap_counts(tree, hashes) * (
            targets + binned_trees._COUNT_UNIT
        )
        for level in range(learner.depth):
            ensemble.split(
                tree,
                *ensemble.best_splits(
                    tree, level, ensemble.histograms(tree, level, bins, packed_counts)
                ),
            )
    return ensemble


@pytest.mark.parametrize(("n_folds", "copies"), [(5, 1), (7, 2)])
def test_fold_forests_share_rows_and_match_independent_fits(
    patients, as_large, monkeypatch, n_folds, copies
):
    jittered_expr = "array(features[0] + sin(record_id), features[1] + cos(3 * record_id), features[2], features[3])"
    df = patients[2].rows.selectExpr(
        "* EXCEPT (features, fold)",
        f"{jittered_expr} AS features",
        f"int(record_id % {n_folds}) AS fold",
    )
    learners = [Forest(trees=8, min_leaf=60), Forest(trees=3, depth=2, seed=7)]
    fit_requests = [
        FitRequest("t", learner, fold)
        for learner in learners
        for fold in (*range(n_folds), None)
    ]
    materialized_dfs = []
    monkeypatch.setattr(
        binned_trees,
        "materialize",
        lambda input_df: materialized_dfs.append(materialize(input_df))
        or materialized_dfs[-1],
    )
    ensembles = binned_trees.fit_ensembles(
        patients[2].with_rows(df), fit_requests, is_boosted=False
    )

    examples = df.selectExpr(
        "fold", "features", "target", "xxhash64(record_id)"
    ).collect()
    folds, *columns = map(np.array, zip(*examples))
    for fit_request, ensemble in zip(fit_requests, ensembles, strict=True):
        expected = fit_trees_locally(
            ensemble.binning,
            fit_request.learner,
            *(column[folds != fit_request.held_out] for column in columns),
        )
        for attribute in ("feature", "left_bins", "value"):
            assert (
                getattr(ensemble, attribute).tolist()
                == getattr(expected, attribute).tolist()
            )
    assert (
        sum(len(unpack(block)[1]) for block in materialized_dfs[-1].toArrow()["block"])
        == 3000 * len(learners) * copies
    )


@pytest.mark.parametrize("depth", [0, 1, 3, binned_trees.MAX_DEPTH])
@pytest.mark.parametrize("has_categories", [True, False])
def test_shallow_trees_skip_traversal_and_return_identical_scores(
    monkeypatch, depth, has_categories
):
    rng = np.random.default_rng(depth)
    tree_size = 2 ** (depth + 1)
    nodes = np.arange(150 * tree_size)
    is_split = (nodes % tree_size < tree_size // 2) & (rng.random(len(nodes)) < 0.85)
    children = np.where(
        is_split[:, np.newaxis],
        np.add.outer(nodes + nodes % tree_size, [0, 1]),
        nodes[:, np.newaxis],
    )
    split_features = rng.integers(0, 3, len(nodes))
    thresholds = rng.integers(-2, 12, len(nodes)) / 2
    ensemble = Trees(
        nodes[1::tree_size],
        split_features,
        thresholds,
        children,
        rng.normal(size=len(nodes)),
    )
    if has_categories:
        ensemble = replace(
            ensemble, left_codes=(split_features == 2) * rng.integers(0, 64, len(nodes))
        )
    features = rng.integers(-1, 7, (1029, 3)).astype(float)
    features[:3, 0] = np.nan, np.inf, -np.inf
    expected = ensemble._total_of_block(features).tolist()

    monkeypatch.setattr(
        Trees,
        "_total_of_block",
        lambda *_: pytest.fail("Shallow trees must not be walked."),
    )
    assert ensemble.total(features).tolist() == expected
    assert ensemble.total(features[7:8]).tolist() == expected[7:8]
