"""Common classifier interfaces. Calibration, explanation and serving depend only on these."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

import numpy as np

from riskloom.operators.designs import Design


class Model(Protocol):
    """A fitted classifier, small enough to broadcast."""

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row of the feature matrix."""


class Learner(Protocol):
    """A model family with its hyperparameters. Instances must be hashable."""

    @staticmethod
    def fit_all(design: Design, requests: Sequence[FitRequest]) -> list[Model]:
        """Fit all requests for this family on materialized rows with `features`, `target` and optionally `fold`."""


@dataclass(frozen=True)
class FitRequest:
    """A request to fit one model on a trial's training rows, excluding the inner fold `held_out` if set."""

    trial: str
    learner: Learner
    held_out: int | None = None


@dataclass(frozen=True)
class ConstantModel:
    """A fallback model that predicts a constant when the training data has fewer than two classes."""

    probability: float

    @classmethod
    def for_counts(cls, n_rows: float, n_positive: float) -> ConstantModel | None:
        """Return a model that predicts the only observed class (0.5 with no rows), or None if both are present."""
        if 0 < n_positive < n_rows:
            return None
        return cls(float(n_positive / n_rows) if n_rows else 0.5)

    def predict(self, features: np.ndarray) -> np.ndarray:
        return np.full(len(features), self.probability)

    def margins(self, features: np.ndarray) -> np.ndarray:
        return 2 * self.predict(features) - 1


def sigmoid(scores: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-scores))


def fold_column(design: Design) -> str:
    """Return the SQL expression for a training row's inner fold. Without inner folds, every row is in fold 0."""
    return "fold" if "fold" in design.rows.columns else "0"
