"""Scoring with an external in-context classifier, which conditions on training rows instead of being trained.

Pretrained tabular transformers work this way and have a limited context size. Any class that implements
scikit-learn's `fit` and `predict_proba` can be used; it must be installed on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from pkgutil import resolve_name
from typing import Any

import numpy as np

from riskloom.functions.vectors import apply_in_blocks, deterministic_matmul
from riskloom.models.base import ConstantModel, FitRequest, Model, fold_column
from riskloom.operators.designs import Design
from riskloom.operators.sampling import sample_vectors


class KernelAttention:
    """Built-in in-context classifier for when no pretrained one is installed. It has no pretrained weights.

    Projects each patient onto Fisher's discriminant of the context and returns the positive rate of the context
    rows weighted by a Gaussian kernel, interpolated between evenly spaced anchor points.
    """

    ANCHORS = 200

    def fit(self, features: np.ndarray, targets: np.ndarray) -> KernelAttention:
        self.direction = np.linalg.lstsq(
            features - features.mean(axis=0), targets, rcond=1e-10
        )[0]
        projections = deterministic_matmul(features, self.direction)
        self.anchors = np.linspace(projections.min(), projections.max(), self.ANCHORS)
        bandwidth = projections.std() * len(features) ** -0.2 or 1.0

        def estimate_positive_rates(anchors: np.ndarray) -> np.ndarray:
            scaled_sq_distances = np.square(np.subtract.outer(anchors, projections)) * (
                0.5 / bandwidth**2
            )
            attention = np.exp(
                scaled_sq_distances.min(axis=1, keepdims=True) - scaled_sq_distances
            )
            return np.minimum(attention @ targets / attention.sum(axis=1), 1)

        self.shares = apply_in_blocks(estimate_positive_rates, self.anchors, 8)
        return self

    def predict_proba(self, features: np.ndarray) -> np.ndarray:
        positive_proba = np.interp(
            deterministic_matmul(features, self.direction), self.anchors, self.shares
        )
        return np.column_stack([1 - positive_proba, positive_proba])


@dataclass(frozen=True)
class ContextModel:
    """Context rows and a classifier name. Each task initialises the classifier once, then scores whole batches."""

    classifier: str | None
    features: np.ndarray
    targets: np.ndarray

    @classmethod
    def over(
        cls, classifier: str | None, features: np.ndarray, targets: np.ndarray
    ) -> Model:
        return ConstantModel.for_counts(len(targets), targets.sum()) or cls(
            classifier, features, targets
        )

    @cached_property
    def _loaded(self) -> Any:
        classifier = (
            resolve_name(self.classifier)() if self.classifier else KernelAttention()
        )
        classifier.fit(self.features, self.targets)
        return classifier

    def predict(self, features: np.ndarray) -> np.ndarray:
        return np.asarray(self._loaded.predict_proba(features), dtype=float)[:, 1]


@dataclass(frozen=True)
class InContext:
    """In-context learner. `classifier` has the form 'package.module:Class'; `context_rows` is its maximum context size.

    All patients are scored against the same context: a seeded, uniform sample of the training rows.
    """

    classifier: str | None = None
    context_rows: int = 2_000

    @staticmethod
    def fit_all(design: Design, requests: Sequence[FitRequest]) -> list[Model]:
        # Sample twice the context size so that enough rows remain after any fold is held out.
        sample_size = 2 * max(request.learner.context_rows for request in requests)
        train_counts = {trial.name: trial.n_train for trial in design.trials}
        vector_expr = (
            f"concat(features, array(double(target), double({fold_column(design)})))"
        )
        samples = sample_vectors(
            design.train_rows,
            "trial",
            vector_expr,
            train_counts,
            dict.fromkeys(train_counts, sample_size),
        )
        models = []
        for request in requests:
            sample = samples.get(request.trial, np.empty((0, 2)))
            context = sample[sample[:, -1] != request.held_out][
                : request.learner.context_rows
            ]
            models.append(
                ContextModel.over(
                    request.learner.classifier,
                    context[:, :-2],
                    context[:, -2].astype(int),
                )
            )
        return models
