"""Summarise training rows as k-means prototypes, used as background data for prediction explanations.

Centres are initialised on a small weighted sample, then refined by Lloyd iterations over all rows. All trials
share the same passes over the data, no rows are shuffled, and the result is independent of partitioning.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from riskloom.frames import aggregate, with_columns
from riskloom.functions.arrays import array_sum
from riskloom.functions.literals import lookup, is_in
from riskloom.functions.vectors import (
    KeyedAggregator,
    group_indices_by_key,
    squared_distances,
    to_numpy,
)
from riskloom.operators.designs import Design
from riskloom.operators.sampling import uniform_draw
from riskloom.operators.scaling import fit_scaling
from riskloom.settings import SEED

N_PROTOTYPES = 25

SEEDING_ROWS = 4_000
RESTARTS = 3
SEEDING_ITERATIONS = 25
MAX_PASSES = 100
# Convergence tolerance: stop when updating the centres would reduce the cost by less than this fraction.
SETTLED_GAIN = 0.005

WeightedPoints = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Prototypes:
    """Cluster centres by descending cluster size, their row counts, and the centres snapped to observed values."""

    centers: np.ndarray
    sizes: np.ndarray
    snapped: np.ndarray


def _collect_points(points: DataFrame) -> dict[str, WeightedPoints]:
    table = (
        points.select("trial", "features", "weight", "draw").toArrow().sort_by("draw")
    )
    trials, vectors, weights = (
        table[name].combine_chunks() for name in ("trial", "features", "weight")
    )
    return {
        name: (to_numpy(vectors.take(indices)), to_numpy(weights)[indices])
        for name, indices in group_indices_by_key(trials)
    }


def _weighted_samples(design: Design) -> dict[str, WeightedPoints]:
    """Sample a weighted coreset of about `SEEDING_ROWS` rows per trial (Bachem et al., 2018).

    Sampling probability increases with distance from the mean, so a single outlier that may dominate the cost
    is not missed.
    """
    scalings = fit_scaling(design)
    means = lookup(
        "trial",
        {name: scaling.means for name, scaling in scalings.items()},
        "array<double>",
    )
    total_variances = {
        name: float(np.square(scaling.deviations).sum()) or 1.0
        for name, scaling in scalings.items()
    }
    sq_distance = array_sum(
        f"zip_with(features, {means}, (value, mean) -> (value - mean) * (value - mean))"
    )
    importance = (
        f"(1 + {sq_distance} / {lookup('trial', total_variances, 'double')}) / 2"
    )
    weighted = with_columns(
        design.describe(design.train_rows, "n_train"),
        weight=f"greatest(1D, n_train / {SEEDING_ROWS} / ({importance}))",
        draw=uniform_draw("record_id"),
    )
    return _collect_points(weighted.where("draw * weight <= 1"))


def _top_distinct_points(
    design: Design, trials: list[str], k: int
) -> dict[str, WeightedPoints]:
    """Return up to k distinct points for each given trial, most frequent first."""
    train_df = design.train_rows.where(is_in("trial", trials))
    points = aggregate(train_df, ["trial", "features"], weight="double(count(*))")
    frequency_rank = (
        "row_number() OVER (PARTITION BY trial ORDER BY weight DESC, features)"
    )
    return _collect_points(
        with_columns(points, draw=frequency_rank).where(f"draw <= {k}")
    )


def _cluster_sums(
    centers: np.ndarray, points: np.ndarray, weights: np.ndarray | float = 1.0
) -> np.ndarray:
    """Assign points to their nearest centre and sum the weights, costs and offsets from the centre per cluster."""
    origin = np.median(centers, axis=0)
    labels = squared_distances(points - origin, centers - origin).argmin(axis=1)
    offsets = points - centers[labels]
    columns = [
        np.ones(len(points)),
        np.einsum("ij,ij->i", offsets, offsets),
        *offsets.T,
    ]
    return np.column_stack(
        [np.bincount(labels, column * weights, len(centers)) for column in columns]
    )


def _lloyd_step(centers: np.ndarray, sums: np.ndarray) -> tuple[np.ndarray, float]:
    """Return the centres updated to their cluster means, and the relative cost reduction."""
    sizes, cost = sums[:, :1], sums[:, 1].sum()
    shifts = sums[:, 2:] / np.where(sizes > 0, sizes, 1)
    return centers + shifts, np.sum(sizes * shifts**2) / cost if cost > 0 else 0.0


def _seed(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Initialise centres with greedy k-means++ (Arthur and Vassilvitskii, 2007) and refine them on the sample."""
    centers = [points[rng.choice(len(points), p=weights / weights.sum())]]
    min_sq_distances = np.square(points - centers[0]).sum(axis=1)
    while len(centers) < k and min_sq_distances.any():
        candidates = points[
            rng.choice(
                len(points),
                5,
                p=weights * min_sq_distances / (weights @ min_sq_distances),
            )
        ]
        costs = weights @ np.minimum(
            min_sq_distances[:, np.newaxis], squared_distances(points, candidates)
        )
        centers.append(candidates[costs.argmin()])
        min_sq_distances = np.minimum(
            min_sq_distances, np.square(points - centers[-1]).sum(axis=1)
        )
    centers = np.array(centers)
    for _ in range(SEEDING_ITERATIONS):
        centers, gain = _lloyd_step(centers, _cluster_sums(centers, points, weights))
        if gain < SETTLED_GAIN / 10:
            break
    return centers


def _best_initial_centers(
    points: np.ndarray, weights: np.ndarray, k: int
) -> np.ndarray:
    rng = np.random.default_rng(SEED)
    candidates = [_seed(points, weights, k, rng) for _ in range(RESTARTS)]
    return min(
        candidates,
        key=lambda centers: _cluster_sums(centers, points, weights)[:, 1].sum(),
    )


def _sums_by_trial(
    centers: dict[str, np.ndarray], trial: str, features: np.ndarray
) -> np.ndarray:
    return _cluster_sums(centers[trial], features)


def _bracketing_values(centers: np.ndarray, features: np.ndarray) -> np.ndarray:
    """For each centre coordinate, return the nearest feature value at or above it and the negated nearest below."""
    bounds = np.empty((2, *centers.shape))
    for feature_index, column in enumerate(features.T):
        values = np.concatenate([[-np.inf], np.sort(column), [np.inf]])
        upper_indices = values.searchsorted(centers[:, feature_index])
        bounds[:, :, feature_index] = values[upper_indices], -values[upper_indices - 1]
    return bounds


def _snap_to_observed_values(
    aggregator: KeyedAggregator, centers: dict[str, np.ndarray]
) -> dict[str, np.ndarray]:
    """Replace each coordinate with the nearest observed value of its feature, so category codes stay valid."""
    snapped = {}
    for name, bounds in aggregator.take_least(
        lambda trial, features: _bracketing_values(centers[trial], features)
    ).items():
        upper, negated_lower = bounds.reshape(2, *centers[name].shape)
        snapped[name] = np.where(
            centers[name] + negated_lower <= upper - centers[name],
            -negated_lower,
            upper,
        )
    return snapped


def fit_prototypes(design: Design, k: int = N_PROTOTYPES) -> dict[str, Prototypes]:
    """Cluster each trial's stored, unscaled training features.

    A trial with fewer than k distinct points uses those points as its centres.
    """
    samples = _weighted_samples(design)
    if low_cardinality_trials := [
        name
        for name, (points, _) in samples.items()
        if len(np.unique(points, axis=0)) < k
    ]:
        for name, extra_points in _top_distinct_points(
            design, low_cardinality_trials, k
        ).items():
            samples[name] = tuple(map(np.concatenate, zip(samples[name], extra_points)))
    unconverged = {
        name: _best_initial_centers(points, weights, k)
        for name, (points, weights) in samples.items()
    }
    aggregator = KeyedAggregator(design.train_rows, "trial", ["features"])
    centers, sizes = {}, {}
    for _ in range(MAX_PASSES):
        if not unconverged:
            break
        totals = aggregator.only(unconverged).add_up(
            partial(_sums_by_trial, unconverged)
        )
        evaluated, unconverged = unconverged, {}
        for name, current_centers in evaluated.items():
            sums = totals[name].reshape(len(current_centers), -1)
            order = np.argsort(-sums[:, 0], kind="stable")
            centers[name], sizes[name] = current_centers[order], sums[order, 0].astype(
                np.int64
            )
            updated_centers, gain = _lloyd_step(current_centers, sums)
            if gain >= SETTLED_GAIN:
                unconverged[name] = updated_centers
    if unconverged:
        raise RuntimeError(
            f"The centres of {', '.join(sorted(unconverged))} did not settle in {MAX_PASSES} passes."
        )
    snapped = _snap_to_observed_values(aggregator, centers)
    return {
        name: Prototypes(centers[name], sizes[name], snapped[name]) for name in centers
    }
