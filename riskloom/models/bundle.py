"""Model bundles: the artifacts needed to serve and explain one cohort's predictions."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from riskloom.models.base import Model
from riskloom.novelty.gaussian import Gaussian
from riskloom.operators.encoding import Preparation
from riskloom.settings import CONFORMAL_ALPHA, DEFAULT_THRESHOLD


@dataclass(frozen=True)
class NoveltyDetector:
    """A fitted Gaussian and the distance cutoff above which a row is flagged as novel.

    `train_distances` is sorted in ascending order and is set only when the bundle has no tables to store it in.
    """

    gaussian: Gaussian
    cutoff: float
    train_distances: np.ndarray | None = None


@dataclass(frozen=True)
class Bundle:
    """A cohort's serving artifacts. An uncalibrated bundle has the default threshold, no half-width and no detector.

    Data that scales with the training set is stored in the `tables` directory, which is immutable once written.
    """

    cohort: str
    display_name: str
    positive_label: str
    negative_label: str
    preparation: Preparation
    model: Model
    decision_threshold: float = DEFAULT_THRESHOLD
    conformal_alpha: float = CONFORMAL_ALPHA
    half_width: float | None = None
    detector: NoveltyDetector | None = None
    background: np.ndarray | None = None
    n_train: int | None = None
    fit_seconds: float | None = None
    tables: str | None = None

    def distances(self, features: np.ndarray) -> np.ndarray:
        """Return each patient's novelty distance, or 0 if there is no detector."""
        return (
            self.detector.gaussian.distances(features)
            if self.detector
            else np.zeros(len(features))
        )

    def novelty(self, features: np.ndarray) -> np.ndarray:
        """Return each patient's novelty distance and the fraction of `train_distances` below it (0 if unavailable)."""
        distances = self.distances(features)
        reference = self.detector and self.detector.train_distances
        pct_ranks = (
            np.zeros(len(features))
            if reference is None
            else reference.searchsorted(distances) / len(reference)
        )
        return np.column_stack([distances, pct_ranks])


Bundles = dict[str, Bundle]


def get_preparations(bundles: Bundles) -> dict[str, Preparation]:
    return {cohort: bundle.preparation for cohort, bundle in bundles.items()}
