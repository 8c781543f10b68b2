"""Logistic regression and a linear support vector classifier. Each fit standardises features on its training rows."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np

from riskloom.functions.vectors import KeyedAggregator, deterministic_matmul
from riskloom.models.base import ConstantModel, FitRequest, Model, fold_column, sigmoid
from riskloom.models.newton import OptimizationProblem, solve
from riskloom.operators.designs import Design
from riskloom.settings import FOLDS
from riskloom.workspace import get_rows_per_task

# Approximate ratio of log-odds to SVM margins. Only used to initialise the solver.
LOG_ODDS_PER_MARGIN = 2.5


@dataclass(frozen=True)
class LinearModel:
    weights: np.ndarray
    intercept: float

    @classmethod
    def solving(cls, problem: OptimizationProblem) -> LinearModel:
        return cls(problem.coefficients[1:], float(problem.coefficients[0]))

    def margins(self, features: np.ndarray) -> np.ndarray:
        return deterministic_matmul(features, self.weights) + self.intercept

    def predict(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(self.margins(features))


@dataclass(frozen=True)
class MarginModel:
    """A linear decision boundary with an increasing sigmoid calibration that maps its margins to probabilities."""

    boundary: LinearModel
    offset: float
    slope: float

    def margins(self, features: np.ndarray) -> np.ndarray:
        return self.boundary.margins(features)

    def predict(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(self.offset + self.slope * self.margins(features))


def log_loss(
    scores: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    exp_neg_abs = np.exp(-np.abs(scores))
    max_proba = 1 / (1 + exp_neg_abs)
    losses = np.maximum(scores, 0) - scores * targets - np.log(max_proba)
    return (
        losses,
        np.copysign(max_proba - 0.5, scores) + (0.5 - targets),
        exp_neg_abs * max_proba * max_proba,
    )


def squared_hinge_loss(
    scores: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    signs = 2.0 * targets - 1
    hinge = np.maximum(1 - signs * scores, 0)
    return hinge**2, -2 * signs * hinge, 2.0 * (hinge > 0)


def _fold_gram_matrices(
    _: str, features: np.ndarray, targets: np.ndarray, folds: np.ndarray
) -> np.ndarray:
    """Compute the Gram matrix of the intercept, feature and target columns for each inner fold."""
    augmented = np.column_stack([np.ones(len(features)), features, targets])
    return np.array(
        [(fold_rows := augmented[folds == fold]).T @ fold_rows for fold in range(FOLDS)]
    )


def _build_standardized_problem(
    request: FitRequest, gram: np.ndarray
) -> OptimizationProblem:
    """Build a problem standardised on the request's training rows and initialised by linear discriminant analysis."""
    n_rows, n_coefficients = gram[0, 0], len(gram) - 1
    moments = gram / n_rows
    means = moments[0, 1:-1]
    prevalence = moments[0, -1]
    variances = np.diag(moments)[1:-1] - means**2
    has_variance = variances > 1e-12 * means**2
    inverse_scale = has_variance / np.sqrt(np.where(has_variance, variances, 1))
    basis = np.diag(np.append(1, inverse_scale))
    basis[0, 1:] = -means * inverse_scale
    metric = basis.T @ moments[:-1, :-1] @ basis
    penalty = np.append(0, np.full(n_coefficients - 1, 1 / request.learner.c))

    cross_moments = basis.T @ moments[:-1, -1]
    least_squares = np.linalg.solve(
        metric + np.diag(4 * penalty / n_rows + 1e-9), cross_moments
    )
    initial_position = least_squares / max(
        prevalence - least_squares @ cross_moments, 0.05
    )
    initial_position[0] = np.log(prevalence / (1 - prevalence))
    return OptimizationProblem(
        request.trial, request.held_out, basis, penalty, metric, initial_position
    )


def should_pack_rows(design: Design) -> bool:
    """Return whether the training set is large enough for a linear fit to run all passes on its own packed copy."""
    return sum(trial.n_train for trial in design.trials) > get_rows_per_task(
        design.rows.sparkSession
    )


def _build_problems(
    design: Design, requests: Sequence[FitRequest]
) -> tuple[KeyedAggregator, list[OptimizationProblem | ConstantModel]]:
    """In one pass, build each request's standardised problem, or a constant model if it has fewer than two classes."""
    aggregator = KeyedAggregator(
        design.train_rows, "trial", ["features", "target", fold_column(design)]
    )
    if should_pack_rows(design):
        aggregator = aggregator.packed()
    grams_by_trial = aggregator.add_up(_fold_gram_matrices)
    problems = []
    for request in requests:
        fold_grams = grams_by_trial.get(request.trial, np.zeros(FOLDS)).reshape(
            FOLDS, -1
        )
        gram = fold_grams[np.arange(FOLDS) != request.held_out].sum(axis=0)
        gram = gram.reshape(-1, math.isqrt(len(gram)))
        problems.append(
            ConstantModel.for_counts(gram[0, 0], gram[0, -1])
            or _build_standardized_problem(request, gram)
        )
    return aggregator, problems


@dataclass(frozen=True)
class Logistic:
    """Minimises the summed log loss plus |w|^2 / (2c); the intercept is not penalised."""

    c: float = 1.0

    @staticmethod
    def fit_all(design: Design, requests: Sequence[FitRequest]) -> list[Model]:
        aggregator, problems = _build_problems(design, requests)
        solve(
            aggregator,
            (
                problem
                for problem in problems
                if isinstance(problem, OptimizationProblem)
            ),
            log_loss,
        )
        return [
            (
                LinearModel.solving(problem)
                if isinstance(problem, OptimizationProblem)
                else problem
            )
            for problem in problems
        ]


def _build_platt_problem(svm_problem: OptimizationProblem) -> OptimizationProblem:
    """Build the Platt scaling problem: a logistic regression with the SVM margin as its only feature."""
    subspace = np.column_stack(
        [np.eye(len(svm_problem.position))[0], svm_problem.position]
    )
    return replace(
        svm_problem,
        basis=svm_problem.basis @ subspace,
        penalty=np.array([0.0, 0.1]),
        metric=subspace.T @ svm_problem.metric @ subspace,
        position=np.array([0.0, LOG_ODDS_PER_MARGIN]),
    )


@dataclass(frozen=True)
class SupportVectors:
    """Soft-margin linear SVM. Minimises c times the summed squared hinge loss plus |w|^2 / 2."""

    c: float = 1.0

    @staticmethod
    def fit_all(design: Design, requests: Sequence[FitRequest]) -> list[Model]:
        aggregator, models = _build_problems(design, requests)
        svm_problems = {
            index: replace(problem, position=problem.position / LOG_ODDS_PER_MARGIN)
            for index, problem in enumerate(models)
            if isinstance(problem, OptimizationProblem)
        }
        solve(aggregator, svm_problems.values(), squared_hinge_loss)
        platt_problems = {
            index: _build_platt_problem(svm_problem)
            for index, svm_problem in svm_problems.items()
        }
        solve(aggregator, platt_problems.values(), log_loss)
        for index, platt_problem in platt_problems.items():
            offset, slope = platt_problem.position.tolist()
            models[index] = MarginModel(
                LinearModel.solving(svm_problems[index]), offset, max(slope, 1e-6)
            )
        return models
