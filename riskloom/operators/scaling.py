"""Standardise features to zero mean and unit variance using training set statistics."""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

import numpy as np

from riskloom.frames import aggregate, with_columns
from riskloom.functions.literals import lookup
from riskloom.operators.designs import Design


@dataclass(frozen=True)
class Scaling:
    """Feature means and population standard deviations.

    For a constant feature, the mean is exactly its value and the standard deviation is exactly 0.
    """

    means: np.ndarray
    deviations: np.ndarray

    @property
    def divisors(self) -> np.ndarray:
        return np.where(self.deviations > 0, self.deviations, 1.0)


def fit_scaling(design: Design) -> dict[str, Scaling]:
    """Compute scaling statistics for every trial that has training rows."""
    moments = aggregate(
        design.train_rows.selectExpr(
            "trial", "posexplode_outer(features) AS (place, value)"
        ),
        ["trial", "place"],
        mean="if(min(value) = max(value), min(value), avg(value))",
        deviation="if(min(value) = max(value), 0D, stddev_pop(value))",
    )
    stats_by_trial = defaultdict(list)
    for row in sorted(moments.collect()):
        stats_by_trial[row.trial].append((row.mean, row.deviation))
    return {
        trial: Scaling(*np.array(stats, dtype=float).T)
        for trial, stats in stats_by_trial.items()
    }


def standardize(design: Design) -> Design:
    """Replace `features` with their z-scores. Trials without training rows are dropped."""
    design = design.keep(lambda trial: trial.n_train > 0)
    scalings = fit_scaling(design)
    means = lookup(
        "trial",
        {name: scaling.means for name, scaling in scalings.items()},
        "array<double>",
    )
    divisors = lookup(
        "trial",
        {name: scaling.divisors for name, scaling in scalings.items()},
        "array<double>",
    )
    centered = f"zip_with(features, {means}, (value, mean) -> value - mean)"
    scaled = f"zip_with({centered}, {divisors}, (value, divisor) -> value / divisor)"
    return design.with_rows(with_columns(design.rows, features=scaled))
