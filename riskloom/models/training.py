"""Fitting, cross-fitting and tuning any learner on all trials of a design."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from riskloom.models.base import FitRequest, Learner, Model
from riskloom.models.in_context import InContext
from riskloom.models.linear import Logistic, SupportVectors
from riskloom.models.scoring import with_probabilities, with_probability
from riskloom.models.trees import UNLIMITED_DEPTH, Boosting, Forest
from riskloom.operators.areas import compute_roc_aucs
from riskloom.operators.designs import Design, Trial

Grid = Sequence[Learner]

# Default hyperparameters and tuning grids by model family.
FIXED_MODELS: dict[str, Learner] = {
    "logreg": Logistic(),
    "hgb": Boosting(),
    "rf": Forest(),
    "svm": SupportVectors(),
    "in_context": InContext(),
}
TUNING_GRIDS: dict[str, Grid] = {
    "logreg": [Logistic(c) for c in (0.01, 0.1, 1.0, 10.0, 100.0)],
    "hgb": [
        Boosting(n_trees, depth, learning_rate)
        for learning_rate in (0.03, 0.1)
        for depth in (2, 3, UNLIMITED_DEPTH)
        for n_trees in (100, 300)
    ],
    "rf": [
        Forest(depth=depth, min_leaf=min_leaf)
        for depth in (5, UNLIMITED_DEPTH)
        for min_leaf in (1, 3)
    ],
    "svm": [SupportVectors(c) for c in (0.1, 1.0, 10.0)],
}

# Composite key of a row's trial and, for training rows, its inner fold.
_FOLD_KEY = "concat_ws('#', trial, fold)"


def fit_models(
    design: Design, requests: Iterable[FitRequest]
) -> dict[FitRequest, Model]:
    """Fit the requests in one batch per model family."""
    by_family = defaultdict(list)
    for request in requests:
        by_family[type(request.learner)].append(request)
    return {
        request: model
        for family, family_requests in by_family.items()
        for request, model in zip(
            family_requests, family.fit_all(design, family_requests), strict=True
        )
    }


@dataclass(frozen=True)
class TrainedModels:
    """Each trial's selected learner, its model of all training rows and, if cross-fitted, one model per held-out fold.

    `mean_areas` holds each grid candidate's mean ROC AUC over the inner folds, if tuning was performed.
    """

    learners: dict[str, Learner]
    full: dict[str, Model]
    by_fold: dict[str, list[Model]]
    mean_areas: dict[str, list[float | None]]

    def score(self, df: DataFrame) -> DataFrame:
        """Add a `probability` column from the model fitted on all training rows."""
        return with_probability(df, "trial", self.full)

    def score_unseen(self, df: DataFrame) -> DataFrame:
        """Add an out-of-sample `probability` column, using out-of-fold predictions for training rows."""
        fold_models = {
            f"{name}#{fold}": model
            for name, models in self.by_fold.items()
            for fold, model in enumerate(models)
        }
        return with_probability(df, _FOLD_KEY, self.full | fold_models)

    def score_by_fold_models(self, df: DataFrame) -> DataFrame:
        """Add a `fold_probabilities` array with one probability from each fold's model."""
        return with_probabilities(df, "trial", self.by_fold, "fold_probabilities")


def _build_fold_requests(trials: Iterable[Trial], grid: Grid) -> list[FitRequest]:
    return [
        FitRequest(trial.name, learner, fold)
        for trial in trials
        for learner in grid
        for fold in range(trial.n_inner_folds)
    ]


def _mean_cv_aucs(
    design: Design, grid: Grid, models: Mapping[FitRequest, Model]
) -> dict[str, list[float | None]]:
    candidate_models = defaultdict(list)
    trials_by_key = {}
    for trial in design.trials:
        for request in _build_fold_requests([trial], grid):
            candidate_models[key := f"{trial.name}#{request.held_out}"].append(
                models[request]
            )
            trials_by_key[key] = trial
    scored_df = with_probabilities(
        design.train_rows, _FOLD_KEY, candidate_models, "candidates"
    )
    fold_sizes = {
        key: trial.n_train // trial.n_inner_folds
        for key, trial in trials_by_key.items()
    }
    fold_aucs = defaultdict(list)
    for row in sorted(
        compute_roc_aucs(scored_df, _FOLD_KEY, "candidates", fold_sizes)
        .where("area IS NOT NULL")
        .collect()
    ):
        fold_aucs[trials_by_key[row.key].name, row.place].append(row.area)
    mean_aucs = {key: float(np.mean(aucs)) for key, aucs in fold_aucs.items()}
    return {
        trial.name: [mean_aucs.get((trial.name, index)) for index in range(len(grid))]
        for trial in design.trials
    }


def train(design: Design, grid: Grid, cross_fit: bool = False) -> TrainedModels:
    """Train one model per trial on materialised features.

    If the grid has several candidates, each trial selects the one with the highest mean ROC AUC over its inner
    folds, with ties going to the first. Tuning and `cross_fit` require a design with inner folds.
    """
    should_tune = len(grid) > 1
    cv_trials = design.trials if should_tune or cross_fit else ()
    pending, models, mean_aucs = _build_fold_requests(cv_trials, grid), {}, {}
    best_learners = {trial.name: grid[0] for trial in design.trials}
    if should_tune:
        pending, models = [], fit_models(design, pending)
        mean_aucs = _mean_cv_aucs(design, grid, models)
        best_learners = {
            name: grid[np.argmax([auc or 0.0 for auc in aucs])]
            for name, aucs in mean_aucs.items()
        }
    models |= fit_models(
        design,
        [
            *pending,
            *(FitRequest(name, learner) for name, learner in best_learners.items()),
        ],
    )
    return TrainedModels(
        learners=best_learners,
        full={
            name: models[FitRequest(name, learner)]
            for name, learner in best_learners.items()
        },
        by_fold={
            trial.name: [
                models[request]
                for request in _build_fold_requests(
                    [trial], [best_learners[trial.name]]
                )
            ]
            for trial in cv_trials
        },
        mean_areas=mean_aucs,
    )
