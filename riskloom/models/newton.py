"""Batched Newton's method for fitting many regularised linear models at once.

Each iteration is one pass over the materialised rows, in which tasks aggregate the loss, gradient and Hessian of
every unconverged fit. Tasks return only those small aggregates. A nested cross-validation with hundreds of fits
therefore takes the same few passes as a single fit.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field

import numpy as np

from riskloom.functions.vectors import KeyedAggregator

MAX_PASSES = 100
BLOCK_ROWS = 2_048

# Maps scores and targets to the per-row loss and its first two derivatives with respect to the score.
Loss = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]
# Maps a trial's name and feature matrix to the design matrix of the linear model.
FeatureExpansion = Callable[[str, np.ndarray], np.ndarray]


def with_intercept(_: str, features: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(features)), features])


@dataclass
class OptimizationProblem:
    """Minimise summed loss + penalty . position^2 / 2 + tilt . position over a trial, excluding the held-out fold.

    `basis` maps a position to coefficients of the original columns, so a fit can use scaled coordinates
    without rewriting the rows. `metric` is the mean outer product of the columns in those coordinates;
    the fit has converged once the root mean square change in the scores from a step is below `tolerance`.
    """

    trial: str
    held_out: int | None
    basis: np.ndarray
    penalty: np.ndarray
    metric: np.ndarray
    position: np.ndarray
    tilt: np.ndarray | float = 0.0
    tolerance: float = 5e-3
    is_solved: bool = field(default=False, init=False)
    _accepted: tuple[float, np.ndarray] | None = field(default=None, init=False)

    @property
    def coefficients(self) -> np.ndarray:
        return self.basis @ self.position

    def advance(self, sums: np.ndarray) -> None:
        """Take a Newton step using the sums at the current position, or backtrack if the last step overshot."""
        n_coefficients = len(self.basis)
        objective = sums[0] + np.sum(
            self.position * (self.penalty * self.position / 2 + self.tilt)
        )
        if self._accepted is not None and not objective <= self._accepted[
            0
        ] + 1e-12 * abs(objective):
            self.position = self._accepted[1] + (self.position - self._accepted[1]) / 4
            return
        gradient = (
            self.basis.T @ sums[1 : 1 + n_coefficients]
            + self.penalty * self.position
            + self.tilt
        )
        hessian = (
            self.basis.T
            @ sums[1 + n_coefficients :].reshape(n_coefficients, n_coefficients)
            @ self.basis
        )
        step = np.linalg.solve(
            hessian + np.diag(self.penalty + 1e-11 * (1 + np.trace(hessian))), -gradient
        )
        self._accepted, self.position = (objective, self.position), self.position + step
        self.is_solved = step @ self.metric @ step < self.tolerance**2


def _make_loss_aggregator(
    coefficients: dict[str, np.ndarray],
    held_out: dict[str, np.ndarray],
    loss: Loss,
    expand: FeatureExpansion,
) -> Callable[..., np.ndarray]:
    def sum_loss_terms(
        trial: str, features: np.ndarray, targets: np.ndarray, folds: np.ndarray
    ) -> np.ndarray:
        n_fits, n_coefficients = coefficients[trial].shape
        sums = np.zeros((n_fits, 1 + n_coefficients + n_coefficients * n_coefficients))
        for start in range(0, len(features), BLOCK_ROWS):
            block = slice(start, start + BLOCK_ROWS)
            columns = np.ascontiguousarray(expand(trial, features[block]).T)
            train_mask = folds[block] != held_out[trial][:, np.newaxis]
            losses, gradients, hessians = (
                term * train_mask
                for term in loss(coefficients[trial] @ columns, targets[block])
            )
            sums[:, 0] += losses.sum(axis=1)
            sums[:, 1 : 1 + n_coefficients] += gradients @ columns.T
            for fit_index, hessian_weights in enumerate(hessians):
                sums[fit_index, 1 + n_coefficients :] += (
                    (columns * hessian_weights) @ columns.T
                ).ravel()
        return sums

    return sum_loss_terms


def solve(
    aggregator: KeyedAggregator,
    problems: Iterable[OptimizationProblem],
    loss: Loss,
    expand: FeatureExpansion = with_intercept,
) -> None:
    """Minimise every problem in place. `aggregator` provides features, target and fold, keyed by trial."""
    unsolved = list(problems)
    for _ in range(MAX_PASSES):
        if not unsolved:
            return
        by_trial = defaultdict(list)
        for problem in unsolved:
            by_trial[problem.trial].append(problem)
        coefficients = {
            name: np.array([fit.coefficients for fit in fits])
            for name, fits in by_trial.items()
        }
        held_out = {
            name: np.array([fit.held_out for fit in fits], dtype=float)
            for name, fits in by_trial.items()
        }
        totals = aggregator.only(by_trial).add_up(
            _make_loss_aggregator(coefficients, held_out, loss, expand)
        )
        for name, fits in by_trial.items():
            for problem, sums in zip(fits, totals[name].reshape(len(fits), -1)):
                problem.advance(sums)
        unsolved = [problem for problem in unsolved if not problem.is_solved]
    raise RuntimeError(
        f"Fits of {sorted({problem.trial for problem in unsolved})} did not converge."
    )
