"""Model-agnostic Shapley value estimators for a batch of patients.

The value of a feature coalition is the model's mean probability over the background rows when those features
are set to the patient's values. These masked rows are only materialized inside a task. Both estimators use
the same seeded samples for every patient, so identical inputs get identical explanations, and both return values
that sum exactly to the patient's probability minus the mean background probability.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np

from riskloom.functions.vectors import apply_in_blocks, deterministic_matmul
from riskloom.settings import SEED

N_PERMUTATIONS = 320
COALITION_PAIRS = 128
MASKED_ROWS_PER_BATCH = 8_192

Predict = Callable[[np.ndarray], np.ndarray]


def _explain_deduplicated(
    explain: Callable[[np.ndarray], np.ndarray], features: np.ndarray, n_masks: int
) -> np.ndarray:
    """Explain duplicate inputs, such as forms left at their defaults, only once per batch."""
    unique_rows, inverse_indices = np.unique(features, axis=0, return_inverse=True)
    return apply_in_blocks(
        explain, unique_rows, max(1, MASKED_ROWS_PER_BATCH // n_masks)
    )[inverse_indices]


@dataclass(frozen=True)
class PermutationExplainer:
    """Averages marginal contributions, replacing background values with the patient's one feature at a time.

    Each background row has its own random feature permutations. Each is also rotated by half its length, and both
    versions are reversed (antithetic sampling), so that small and large coalitions are balanced for every feature.
    """

    predict: Predict
    starts: np.ndarray
    orders: np.ndarray

    @classmethod
    def against(
        cls,
        background: np.ndarray,
        predict: Predict,
        n_permutations: int = N_PERMUTATIONS,
    ) -> PermutationExplainer:
        rng = np.random.default_rng(SEED)
        n_rows, n_features = background.shape
        draws_per_row = math.ceil(n_permutations / (4 * n_rows))
        permutations = []
        for _ in range(n_rows * draws_per_row):
            permutation = rng.permutation(n_features)
            rotated = np.roll(permutation, n_features // 2)
            permutations += [permutation, permutation[::-1], rotated, rotated[::-1]]
        return cls(
            predict,
            np.repeat(background, 4 * draws_per_row, axis=0),
            np.array(permutations),
        )

    def __call__(self, features: np.ndarray) -> np.ndarray:
        return _explain_deduplicated(self._walk, features, len(self.orders))

    def _walk(self, patients: np.ndarray) -> np.ndarray:
        permutation_indices = np.arange(len(self.orders))
        contributions = np.empty((*self.orders.shape, len(patients)))
        probs = self.predict(self.starts)[:, np.newaxis]
        for feature_indices, next_probs in zip(self.orders.T, self._worths(patients)):
            contributions[permutation_indices, feature_indices], probs = (
                next_probs - probs,
                next_probs,
            )
        return contributions.sum(axis=0).T / len(self.orders)

    def _worths(self, patients: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the predicted probabilities after each step, with shape (n_permutations, n_patients)."""
        n_permutations, n_features = self.orders.shape
        masked = np.repeat(self.starts.T[:, :, np.newaxis], len(patients), axis=2)
        for feature_indices in self.orders.T:
            masked[feature_indices, np.arange(n_permutations)] = patients.T[
                feature_indices
            ]
            yield self.predict(masked.reshape(n_features, -1).T).reshape(
                n_permutations, -1
            )

    def knowing(self, weights: np.ndarray, intercept: float) -> PermutationExplainer:
        """Return an equivalent explainer that is several times faster for a logistic model with these coefficients."""
        return _LogisticPermutationExplainer(
            self.predict, self.starts, self.orders, weights, intercept
        )


@dataclass(frozen=True)
class _LogisticPermutationExplainer(PermutationExplainer):
    """Fast path for logistic models: each step updates one log-odds term, so masked rows are never materialized."""

    weights: np.ndarray
    intercept: float

    def _worths(self, patients: np.ndarray) -> Iterator[np.ndarray]:
        patient_terms = np.ascontiguousarray((patients * self.weights).T)
        background_terms = self.starts * self.weights
        neg_logits = -(background_terms.sum(axis=1, keepdims=True) + self.intercept)
        for feature_indices, replaced_terms in zip(
            self.orders.T, np.take_along_axis(background_terms, self.orders, axis=1).T
        ):
            neg_logits = neg_logits + (
                replaced_terms[:, np.newaxis] - patient_terms[feature_indices]
            )
            with np.errstate(over="ignore"):
                probs = 1 / (1 + np.exp(neg_logits))
            yield probs


@dataclass(frozen=True)
class KernelShapExplainer:
    """Kernel SHAP: fits an additive model to the values of sampled coalitions (Lundberg and Lee, 2017).

    All patients share the same coalitions, so the constrained least-squares solution is one fixed
    linear map from coalition values to Shapley values. The last coalition contains all features.
    """

    predict: Predict
    background: np.ndarray
    coalitions: np.ndarray
    solution: np.ndarray

    @classmethod
    def against(
        cls, background: np.ndarray, predict: Predict, n_pairs: int = COALITION_PAIRS
    ) -> KernelShapExplainer:
        rng = np.random.default_rng(SEED)
        n_features = background.shape[1]
        sizes = np.arange(1, n_features)
        size_weights = 1 / (sizes * (n_features - sizes))
        sampled_sizes = rng.choice(sizes, n_pairs, p=size_weights / size_weights.sum())
        masks = (
            rng.random((n_pairs, n_features)).argsort(axis=1)
            < sampled_sizes[:, np.newaxis]
        )
        design_matrix = np.vstack([masks, ~masks]).astype(float)
        kkt_matrix = np.block(
            [
                [design_matrix.T @ design_matrix, np.ones((n_features, 1))],
                [np.ones(n_features), 0],
            ]
        )
        rhs = np.block(
            [
                [design_matrix.T, np.zeros((n_features, 1))],
                [np.zeros(len(design_matrix)), 1],
            ]
        )
        solution = np.linalg.lstsq(kkt_matrix, rhs)[0][:n_features].T
        return cls(
            predict,
            background,
            np.vstack([design_matrix, np.ones(n_features)]) > 0,
            solution,
        )

    def __call__(self, features: np.ndarray) -> np.ndarray:
        return _explain_deduplicated(self._regress, features, len(self.coalitions))

    def _regress(self, patients: np.ndarray) -> np.ndarray:
        in_coalition = np.ascontiguousarray(self.coalitions.T)[:, np.newaxis, :]
        patient_values = (
            in_coalition * np.ascontiguousarray(patients.T)[:, :, np.newaxis]
        )
        prob_sums = 0
        for row in self.background:
            masked = patient_values + ~in_coalition * row[:, np.newaxis, np.newaxis]
            prob_sums += self.predict(masked.reshape(len(row), -1).T)
        centred_values = (
            prob_sums.reshape(len(patients), -1) / len(self.background)
            - self.predict(self.background).mean()
        )
        return deterministic_matmul(centred_values, self.solution)


def _centred_ranks(importances: np.ndarray) -> np.ndarray:
    """Return twice the mean-centred rank of each entry within its row. Ties get their average rank."""
    return np.sign(importances[:, :, np.newaxis] - importances[:, np.newaxis, :]).sum(
        axis=2
    )


def rank_agreement(first: np.ndarray, second: np.ndarray, top_k: int = 3) -> np.ndarray:
    """Return the row-wise Spearman correlation and top-k overlap count of two feature importance matrices.

    The correlation is NaN where either row is constant. Top-k ties are broken by feature order.
    """
    ranks = [_centred_ranks(importances) for importances in (first, second)]
    with np.errstate(invalid="ignore"):
        spearman = np.sum(ranks[0] * ranks[1], axis=1) / np.sqrt(
            np.prod(np.square(ranks).sum(axis=2), axis=0)
        )
    in_top_k = [
        np.argsort(-importances, axis=1, kind="stable").argsort(axis=1) < top_k
        for importances in (first, second)
    ]
    return np.column_stack([spearman, np.sum(in_top_k[0] & in_top_k[1], axis=1)])
