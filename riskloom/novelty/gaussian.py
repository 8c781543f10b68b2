"""Novelty detection using Mahalanobis distance from the training population."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from riskloom.functions.vectors import (
    KeyedAggregator,
    apply_by_key,
    apply_in_blocks,
    deterministic_matmul,
)
from riskloom.operators.designs import Design
from riskloom.operators.scaling import fit_scaling

# Eigenvalues below this fraction of the largest are treated as zero. Some derived features are exact sums of others.
SINGULARITY_TOLERANCE = 1e-12
# A shrunk covariance is singular only in degenerate cases, so its tolerance only discards rounding noise.
NOISE_TOLERANCE = 1e-14


@dataclass(frozen=True)
class Gaussian:
    center: np.ndarray
    inverse_covariance: np.ndarray

    def distances(self, features: np.ndarray) -> np.ndarray:
        return apply_in_blocks(self._distances_of_block, features, 2_048)

    def _distances_of_block(self, features: np.ndarray) -> np.ndarray:
        centered = np.asfortranarray(features - self.center)
        terms = deterministic_matmul(centered, self.inverse_covariance) * centered
        return np.sqrt(
            np.maximum(deterministic_matmul(terms, np.ones(len(self.center))), 0)
        )


@dataclass(frozen=True)
class CovarianceStatistics:
    """Summary statistics of a trial's training rows: count, means, covariance (divisor n) and mean of |x - means|^4."""

    n_rows: int
    means: np.ndarray
    covariance: np.ndarray
    fourth_moment: float

    @property
    def _sphere(self) -> np.ndarray:
        return np.eye(len(self.means)) * np.diag(self.covariance).mean()

    @property
    def shrinkage(self) -> float:
        """The Ledoit-Wolf (2004) shrinkage intensity towards a scaled identity matrix with the same total variance."""
        dispersion = np.square(self.covariance - self._sphere).sum()
        estimation_error = (
            self.fourth_moment - np.square(self.covariance).sum()
        ) / self.n_rows
        return (
            float(np.clip(estimation_error / dispersion, 0, 1))
            if dispersion > 0
            else 0.0
        )

    @property
    def shrunk_covariance(self) -> np.ndarray:
        return (1 - self.shrinkage) * self.covariance + self.shrinkage * self._sphere

    def shrunk(self) -> Gaussian:
        return Gaussian(
            self.means, _symmetric_inverse(self.shrunk_covariance, NOISE_TOLERANCE)
        )

    def empirical(self) -> Gaussian:
        sample_covariance = self.covariance * self.n_rows / (self.n_rows - 1)
        return Gaussian(
            self.means, _symmetric_inverse(sample_covariance, SINGULARITY_TOLERANCE)
        )


def _symmetric_inverse(matrix: np.ndarray, rcond: float) -> np.ndarray:
    inverse = np.linalg.pinv(matrix, rcond=rcond, hermitian=True)
    return (inverse + inverse.T) / 2


def fit_scatter(design: Design) -> dict[str, CovarianceStatistics]:
    """Compute covariance statistics for every trial with at least two training rows.

    Takes two passes over the materialised features: one for the means and one for the central moments.
    """
    design = design.keep(lambda trial: trial.n_train >= 2)
    means = {name: scaling.means for name, scaling in fit_scaling(design).items()}

    def compute_centered_sums(trial: str, features: np.ndarray) -> np.ndarray:
        centered = features - means[trial]
        return np.append(
            centered.T @ centered, np.square(np.square(centered).sum(axis=1)).sum()
        )

    totals = KeyedAggregator(design.train_rows, "trial", ["features"]).add_up(
        compute_centered_sums
    )
    stats_by_trial = {}
    for trial in design.trials:
        moments = totals[trial.name] / trial.n_train
        center = means[trial.name]
        stats_by_trial[trial.name] = CovarianceStatistics(
            trial.n_train, center, moments[:-1].reshape(len(center), -1), moments[-1]
        )
    return stats_by_trial


def score_distances(design: Design, gaussians: Mapping[str, Gaussian]) -> DataFrame:
    """Return the rows of trials that have a fitted Gaussian, with their Mahalanobis distance as `score`."""
    df = design.keep(lambda trial: trial.name in gaussians).rows
    return df.withColumn(
        "score",
        apply_by_key(
            {name: model.distances for name, model in gaussians.items()}, "trial"
        ),
    )


def shrunk_mahalanobis(design: Design) -> DataFrame:
    """Compute Mahalanobis distances using the shrunk covariance, which stays invertible with collinear features."""
    return score_distances(
        design, {name: stats.shrunk() for name, stats in fit_scatter(design).items()}
    )


def empirical_mahalanobis(design: Design) -> DataFrame:
    """Compute Mahalanobis distances using the pseudo-inverse of the sample covariance."""
    return score_distances(
        design, {name: stats.empirical() for name, stats in fit_scatter(design).items()}
    )
