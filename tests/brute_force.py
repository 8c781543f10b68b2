"""Brute-force reference implementations of the library's computations, run in memory in a single process."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd

from tests.support import Tables

DERIVED_FEATURES = {
    "heart": lambda x: [
        x.thalach * x.trestbps / 100,
        220 - x.age - x.thalach,
        x.chol / x.age.replace(0, 0.001),
    ],
    "diabetes": lambda x: [
        x.glucose * x.bmi / 100,
        x.insulin / (x.glucose + 0.001).replace(0, np.inf),
    ],
    "ckd": lambda x: [x.htn + x.dm + x.cad],
    "liver": lambda x: [
        x.sgot / (x.sgpt + 0.001).replace(0, np.inf),
        x.db / (x.tb + 0.001).replace(0, np.inf),
    ],
}


@dataclass(frozen=True)
class Patients:
    """A cleaned cohort, sorted by record_id."""

    cohort: str
    ids: np.ndarray
    targets: np.ndarray
    numeric: pd.DataFrame
    categorical: pd.DataFrame

    def _places(self, subset: np.ndarray, prefix: str) -> tuple[np.ndarray, np.ndarray]:
        digests = pd.Series(
            [
                hashlib.md5(f"{prefix}{row_id}".encode()).hexdigest()
                for row_id in self.ids[subset]
            ]
        )
        by_class = digests.rank().groupby(self.targets[subset])
        return by_class.rank().to_numpy(int) - 1, by_class.transform("size").to_numpy()

    def train_mask(self, subset: np.ndarray | None = None) -> np.ndarray:
        mask = np.ones(len(self.ids), bool) if subset is None else subset.copy()
        ranks, class_sizes = self._places(mask, "42:")
        mask[mask] = ranks >= np.ceil(class_sizes / 5)
        return mask

    def folds(self, subset: np.ndarray | None = None, repeat_no: int = 0) -> np.ndarray:
        subset = np.ones(len(self.ids), bool) if subset is None else subset
        ranks, class_sizes = self._places(subset, f"42:{repeat_no}:")
        return (
            np.clip(np.bincount(self.targets[subset], minlength=2).min(), 2, 5)
            * ranks
            // class_sizes
        )

    def outer_train_masks(self, repeat_no: int = 0) -> Iterator[np.ndarray]:
        folds = self.folds(repeat_no=repeat_no)
        return (folds != fold for fold in np.unique(folds))

    def features(self, train: np.ndarray, variant: str = "standard") -> np.ndarray:
        fit_mask = np.ones_like(train) if variant == "leaky" else train
        numeric = self.numeric.copy()
        if variant == "knn_fill":
            numeric[:] = knn_impute(numeric.to_numpy(), train)
        numeric = numeric.fillna(
            numeric[fit_mask].mean()
            if variant == "mean_fill"
            else numeric[fit_mask].median()
        )
        q1 = numeric[fit_mask].quantile(0.25)
        q3 = numeric[fit_mask].quantile(0.75)
        if variant != "no_clipping":
            numeric = numeric.clip(q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1), axis=1)
        codes = pd.DataFrame(index=numeric.index)
        for name, column in self.categorical.items():
            observed = column[fit_mask].dropna()
            codes[name] = pd.Index(sorted(set(observed))).get_indexer(
                column.fillna(observed.mode()[0])
            )
        derived = (
            []
            if variant == "no_derived"
            else DERIVED_FEATURES[self.cohort](numeric.join(codes))
        )
        return np.column_stack([numeric, *derived, codes]).astype(float)


@cache
def patients(tables: Tables, cohort: str) -> Patients:
    cells = pd.DataFrame(
        [row for row in tables.stated("clean_cells") if row["cohort"] == cohort]
    )
    columns_by_kind = {"numeric": {}, "categorical": {}}
    for _, field in cells.sort_values("record_id").groupby("field_no"):
        first = field.iloc[0]
        columns_by_kind[first.kind][first.field_name] = field[
            "text" if first.is_text else "number"
        ].to_numpy()
    frames = [
        pd.DataFrame(columns, index=range(len(field)))
        for columns in columns_by_kind.values()
    ]
    return Patients(
        cohort, field.record_id.to_numpy(), field.target.to_numpy(), *frames
    )


def load_default_split(
    tables: Tables, cohort: str
) -> tuple[Patients, np.ndarray, np.ndarray]:
    """Return the cohort, its train mask and its features for the default train/test split."""
    dataset = patients(tables, cohort)
    return dataset, dataset.train_mask(), dataset.features(dataset.train_mask())


def standardize(features: np.ndarray, train: np.ndarray) -> np.ndarray:
    stds = np.where(np.ptp(features[train], axis=0) > 0, features[train].std(axis=0), 1)
    return (features - features[train].mean(axis=0)) / stds


def logistic(
    features: np.ndarray, targets: np.ndarray, train: np.ndarray, c: float = 1.0
) -> np.ndarray:
    """Fit logistic regression on the training rows with Newton's method and return probabilities for all rows."""
    design = np.column_stack([np.ones(len(features)), standardize(features, train)])
    train_design = design[train]
    penalty = np.diag([0.0] + [1 / c] * features.shape[1])
    weights = np.zeros(design.shape[1])
    for _ in range(30):
        probs = 1 / (1 + np.exp(-train_design @ weights))
        gradient = train_design.T @ (probs - targets[train]) + penalty @ weights
        if np.abs(gradient).max() < 1e-8:
            break
        weights -= np.linalg.solve(
            train_design.T * (probs * (1 - probs)) @ train_design + penalty, gradient
        )
    return 1 / (1 + np.exp(-design @ weights))


def fold_models(
    dataset: Patients, features: np.ndarray, train: np.ndarray, c: float = 1.0
) -> tuple[np.ndarray, ...]:
    """Return the training rows' folds and out-of-fold probabilities, and all rows' probabilities per fold model."""
    folds = np.full(len(train), -1)
    folds[train] = dataset.folds(train)
    predictions = [
        logistic(features, dataset.targets, train & (folds != k), c)
        for k in range(max(folds) + 1)
    ]
    fold_probs = np.column_stack(predictions)
    return folds[train], fold_probs[train, folds[train]], fold_probs


def roc_auc(scores: np.ndarray, targets: np.ndarray) -> float:
    pos = np.asarray(scores)[np.asarray(targets) == 1]
    neg = np.sort(np.asarray(scores)[np.asarray(targets) == 0])
    return float(
        np.mean(neg.searchsorted(pos, "left") + neg.searchsorted(pos, "right"))
        / (2 * len(neg))
    )


def classification_metrics(
    predicted: np.ndarray, targets: np.ndarray
) -> dict[str, float]:
    is_positive = targets == 1
    true_positives = np.sum(predicted & (targets == 1))
    return {
        "accuracy": np.mean(predicted == is_positive),
        "precision": true_positives / max(predicted.sum(), 1),
        "recall": true_positives / max(is_positive.sum(), 1),
        "f1": 2 * true_positives / max(predicted.sum() + is_positive.sum(), 1),
    }


def youden_j(
    scores: np.ndarray, targets: np.ndarray, thresholds: np.ndarray | float
) -> np.ndarray:
    pos = np.sort(scores[targets == 1])
    neg = np.sort(scores[targets == 0])
    return neg.searchsorted(thresholds) / len(neg) - pos.searchsorted(thresholds) / len(
        pos
    )


def half_width(scores: np.ndarray, targets: np.ndarray) -> float:
    return np.sort(np.abs(targets - scores))[
        min(len(scores), math.ceil(0.9 * (len(scores) + 1))) - 1
    ]


def cv_plus_interval(
    fold_predictions: np.ndarray, folds: np.ndarray, residuals: np.ndarray
) -> tuple[float, float]:
    n = len(residuals)
    lower_bounds = np.concatenate(
        [[-np.inf], np.sort(fold_predictions[folds] - residuals)]
    )
    upper_bounds = np.concatenate(
        [np.sort(fold_predictions[folds] + residuals), [np.inf]]
    )
    return lower_bounds[(n + 1) // 10], upper_bounds[math.ceil(0.9 * (n + 1)) - 1]


def shrunk_covariance(points: np.ndarray) -> tuple[float, np.ndarray]:
    centred = points - points.mean(axis=0)
    covariance = np.cov(points.T, ddof=0)
    scaled_identity = np.eye(len(covariance)) * np.trace(covariance) / len(covariance)
    sampling_variance = (
        sum(np.sum((np.outer(row, row) - covariance) ** 2) for row in centred)
        / len(points) ** 2
    )
    shrinkage = min(
        1.0, sampling_variance / np.sum((covariance - scaled_identity) ** 2)
    )
    return shrinkage, (1 - shrinkage) * covariance + shrinkage * scaled_identity


def mahalanobis(
    features: np.ndarray, train: np.ndarray, shrunk: bool = True
) -> np.ndarray:
    covariance = (
        shrunk_covariance(features[train])[1] if shrunk else np.cov(features[train].T)
    )
    inverse_covariance = np.linalg.pinv(covariance, rcond=1e-12)
    centred = features - features[train].mean(axis=0)
    return np.sqrt([max(0.0, row @ inverse_covariance @ row) for row in centred])


def nan_euclidean_distances(point: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Return Euclidean distances ignoring NaNs, rescaled to all dimensions, or inf if no coordinates are shared."""
    sq_diffs = (others - point) ** 2
    n_valid = np.sum(~np.isnan(sq_diffs), axis=1)
    return np.where(
        n_valid > 0,
        np.sqrt(np.nansum(sq_diffs, axis=1) * len(point) / np.maximum(n_valid, 1)),
        np.inf,
    )


def knn_impute(values: np.ndarray, train: np.ndarray) -> np.ndarray:
    imputed = values.copy()
    for row, column in np.argwhere(np.isnan(values)):
        donors = values[train & ~np.isnan(values[:, column])]
        imputed[row, column] = donors[
            np.argsort(nan_euclidean_distances(values[row], donors))[:5], column
        ].mean()
    return imputed


def find_nearest_train_rows(
    features: np.ndarray, train: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    points = standardize(features, train)
    neighbours = []
    for row, point in enumerate(points):
        distances = np.where(
            train & (np.arange(len(points)) != row),
            np.linalg.norm(points - point, axis=1),
            np.inf,
        )
        nearest = np.argpartition(distances, k)[:k]
        neighbours.append((nearest, distances[nearest]))
    return tuple(map(np.array, zip(*neighbours)))


def neighbour_distance(features: np.ndarray, train: np.ndarray) -> np.ndarray:
    return find_nearest_train_rows(features, train, 5)[1].mean(axis=1)


def local_outlier_factor(features: np.ndarray, train: np.ndarray) -> np.ndarray:
    neighbours, distances = find_nearest_train_rows(features, train, 20)
    densities = 1 / (
        np.maximum(distances, distances.max(axis=1)[neighbours]).mean(axis=1) + 1e-10
    )
    return densities[neighbours].mean(axis=1) / densities


def isolation_scores(
    features: np.ndarray, train: np.ndarray, n_trees: int = 400
) -> np.ndarray:
    rng = np.random.default_rng(1)
    path_lengths = np.zeros(len(features))
    sample_size = min(256, train.sum())

    def average_path_length(n: int) -> float:
        return 2 * (math.log(n - 1) + 0.5772) - 2 * (n - 1) / n if n > 2 else n - 1

    def grow_tree(sample: np.ndarray, rows: np.ndarray, depth: int) -> None:
        splittable = np.flatnonzero(np.ptp(sample, axis=0))
        if depth == 8 or not len(splittable):
            path_lengths[rows] += depth + average_path_length(len(sample))
            return
        col = splittable[rng.integers(len(splittable))]
        split = rng.uniform(sample[:, col].min(), sample[:, col].max())
        for side in (True, False):
            grow_tree(
                sample[(sample[:, col] <= split) == side],
                rows[(features[rows, col] <= split) == side],
                depth + 1,
            )

    for _ in range(n_trees):
        grow_tree(
            rng.choice(features[train], sample_size, replace=False),
            np.arange(len(features)),
            0,
        )
    return 2 ** (-path_lengths / n_trees / average_path_length(sample_size))


def linear_shapley(bundle: dict, features: np.ndarray) -> np.ndarray:
    """Compute exact Shapley values for one patient using a served model bundle.

    A Shapley value is a feature's expected marginal contribution when every other feature is included with
    probability q, integrated over q. The log-odds are then a sum of independent terms, so the expected
    probability follows from their characteristic function, without sampling or enumerating coalitions.
    """
    weights = np.array([spec["weight"] for spec in bundle["features"]])
    background = np.array(bundle["background"])
    nodes, node_weights = np.polynomial.legendre.leggauss(len(weights) // 2 + 1)
    step, inclusion_probs = 0.1, (nodes + 1) / 2
    freqs = np.arange(step / 2, 7, step)
    cf_deltas = (
        np.exp(1j * np.multiply.outer(weights * (features - background), freqs)) - 1
    )
    factors = 1 + np.multiply.outer(inclusion_probs, cf_deltas)
    base_cf = np.exp(
        1j * np.multiply.outer(background @ weights + bundle["intercept"], freqs)
    )[:, np.newaxis]
    gains = (
        base_cf * cf_deltas * factors.prod(axis=2, keepdims=True) / factors
    ).imag @ (step / np.sinh(np.pi * freqs))
    return node_weights / 2 @ gains.mean(axis=1)


def served_features(bundle: dict, values: dict) -> np.ndarray:
    """Build one patient's feature vector using a served model bundle. Values may be numbers, strings or None."""

    def normalise_category(value: float | str) -> float | str:
        try:
            return float(value)
        except ValueError:
            return value

    encoded = {}
    for spec in bundle["features"]:
        raw_value = values.get(spec["feature"])
        value = spec["fill_value"] if pd.isna(raw_value) else raw_value
        if spec["kind"] == "numeric":
            encoded[spec["feature"]] = min(
                max(float(value), spec["lower_bound"]), spec["upper_bound"]
            )
        elif spec["kind"] == "categorical":
            codes = {
                normalise_category(category): code
                for code, category in enumerate(spec["categories"])
            }
            encoded[spec["feature"]] = codes.get(normalise_category(value), -1)
    derived = iter(DERIVED_FEATURES[bundle["cohort"]](pd.DataFrame([encoded])))
    names = [spec["feature"] for spec in bundle["features"]]
    return np.array(
        [encoded[name] if name in encoded else next(derived)[0] for name in names]
    )


def compute_served_scores(
    bundle: dict, features: np.ndarray
) -> tuple[float, float | None]:
    """Return the predicted probability and the novelty distance (None if the bundle has no novelty model)."""
    log_odds = bundle["intercept"] + features @ [
        spec["weight"] for spec in bundle["features"]
    ]
    distance = None
    if novelty := bundle["novelty"]:
        centred = features - novelty["center"]
        distance = math.sqrt(
            max(0.0, centred @ novelty["inverse_covariance"] @ centred)
        )
    return 1 / (1 + math.exp(-log_odds)), distance
