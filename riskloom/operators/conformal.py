"""Conformal prediction: probability bands, CV+ intervals and the label sets that they imply."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskloom.frames import (
    aggregate,
    with_columns,
    salt_for_cogroup,
    join_summary,
    project,
    union,
)
from riskloom.functions.literals import literal
from riskloom.functions.vectors import to_numpy
from riskloom.operators.ranking import (
    count_below,
    nth_smallest,
    rank_values_near_quantile,
)
from riskloom.settings import CONFORMAL_ALPHA
from riskloom.workspace import materialize

RESIDUAL = "abs(target - probability)"

# CV+ interval bounds are accurate to one step of this grid over [0, 1].
GRID_STEPS = 2_048


def conformal_rank(count: str, alpha: str) -> str:
    """Return SQL for the rank, among `count` residuals, that gives coverage of at least 1 - alpha."""
    return f"greatest(1, least({count}, ceil(({count} + 1) * (1 - {alpha}))))"


def compute_half_widths(
    calibration: DataFrame, group_cols: Sequence[str], alpha: float = CONFORMAL_ALPHA
) -> DataFrame:
    """Compute each group's band `half_width` as an exact order statistic of its absolute out-of-fold residuals."""
    ranked = rank_values_near_quantile(calibration, group_cols, RESIDUAL, 1 - alpha)
    return aggregate(
        ranked,
        group_cols,
        half_width=nth_smallest(conformal_rank("copies_total", literal(alpha))),
    )


def band_bounds(half_width: str) -> dict[str, str]:
    """Return SQL for the band bounds around `probability`, clipped to [0, 1]. Both are null if `half_width` is null."""
    return {
        "probability_low": f"if({half_width} IS NULL, NULL, greatest(0D, probability - {half_width}))",
        "probability_high": f"if({half_width} IS NULL, NULL, least(1D, probability + {half_width}))",
    }


def with_bands(
    calibration: DataFrame,
    cases: DataFrame,
    group_cols: Sequence[str],
    alpha: float = CONFORMAL_ALPHA,
) -> DataFrame:
    """Add each case's band and flag the labels that it covers. Without calibration data the band has zero width."""
    calibrated = join_summary(
        cases, compute_half_widths(calibration, group_cols, alpha), group_cols, "left"
    )
    return with_columns(
        with_columns(calibrated, **band_bounds("coalesce(half_width, 0D)")),
        has_negative="probability_low = 0",
        has_positive="probability_high = 1",
        covered="if(target = 1, probability_high = 1, probability_low = 0)",
    )


def _grid_order_statistic(
    cumulative_counts: np.ndarray, shifts: np.ndarray, rank: int
) -> np.ndarray:
    """For each row of per-fold shifts, return the rank-th smallest residual after adding each fold's shift.

    `cumulative_counts[fold, step + 1]` counts the fold's residuals up to and including a grid step. Binary search
    over those counts avoids a cross join between cases and individual residuals.
    """
    folds = np.arange(shifts.shape[1])
    low = shifts.min(axis=1) - 1
    high = shifts.max(axis=1) + GRID_STEPS
    while np.any(high - low > 1):
        middle = (low + high) // 2
        steps = np.clip(middle[:, np.newaxis] - shifts, -1, GRID_STEPS)
        reaches_rank = cumulative_counts[folds, steps + 1].sum(axis=1) >= rank
        low = np.where(reaches_rank, low, middle)
        high = np.where(reaches_rank, middle, high)
    return high / GRID_STEPS


def _with_estimated_bounds(
    cases: DataFrame, residuals: DataFrame, group_cols: Sequence[str], alpha: float
) -> DataFrame:
    """Add `n_calibration` and the unclipped bounds `low_end` and `high_end`, each accurate to one grid step."""

    def estimate_bounds(case_table: pa.Table, histogram: pa.Table) -> pa.Table:
        if not case_table.num_rows:
            return pa.table({})
        shifts = np.rint(
            to_numpy(case_table["fold_probabilities"].combine_chunks()) * GRID_STEPS
        ).astype(np.int64)
        counts = np.zeros((shifts.shape[1], GRID_STEPS + 2), dtype=np.int64)
        fold, step, size = map(
            to_numpy, histogram["bins"].combine_chunks().flatten().flatten()
        )
        counts[fold, step + 1] = size
        cumulative_counts = counts.cumsum(axis=1)
        n = int(counts.sum())
        low_rank = math.floor(alpha * (n + 1))
        high_rank = math.ceil((1 - alpha) * (n + 1))
        unbounded = np.full(len(shifts), np.inf)
        bounds = {
            "low_end": -(
                _grid_order_statistic(cumulative_counts, -shifts, n + 1 - low_rank)
                if low_rank >= 1
                else unbounded
            ),
            "high_end": (
                _grid_order_statistic(cumulative_counts, shifts, high_rank)
                if high_rank <= n
                else unbounded
            ),
            "n_calibration": np.full(len(shifts), n),
        }
        return pa.table({name: case_table[name] for name in input_cols} | bounds)

    input_cols = cases.columns
    quantized = with_columns(
        residuals, step=f"int(rint(least(residual, 1D) * {GRID_STEPS}))"
    )
    bins = aggregate(quantized, [*group_cols, "fold", "step"], size="count(*)")
    histograms = aggregate(bins, group_cols, bins="collect_list((fold, step, size))")
    salted_cases, histograms = salt_for_cogroup(
        cases, histograms, group_cols, "case_id"
    )
    cogrouped = salted_cases.groupBy(*group_cols, "lane").cogroup(
        histograms.groupBy(*group_cols, "lane")
    )
    schema = f"{cases.schema.toNullable().toDDL()}, low_end double, high_end double, n_calibration bigint"
    return cogrouped.applyInArrow(estimate_bounds, schema)


def _min_residual_reaching_one(mean: str) -> str:
    """Return SQL for the smallest residual r with mean + r >= 1.

    Floating-point rounding can put it just below 1 - mean, as with 0.7 + 0.3.
    """
    candidates = [f"1 - {mean} - {literal(2.0**exponent)}" for exponent in (-53, -54)]
    return f"CASE {' '.join(f'WHEN {mean} + ({r}) >= 1 THEN {r}' for r in candidates)} ELSE 1 - {mean} END"


def cv_plus(
    calibration: DataFrame,
    cases: DataFrame,
    group_cols: Sequence[str],
    alpha: float = CONFORMAL_ALPHA,
) -> DataFrame:
    """Compute CV+ intervals (Barber et al., 2021) for cases with `case_id` and `fold_probabilities` columns.

    Bounds are estimated from per-fold residual histograms. Label coverage is exact: if a bound is too close to
    0 or 1 for the grid to resolve, the case is ranked against the individual residuals.
    """
    residuals = project(calibration, *group_cols, "fold", residual=RESIDUAL)
    case_keys = [*group_cols, "case_id"]
    cases = cases.select(*case_keys, "target", "fold_probabilities")
    estimated = materialize(_with_estimated_bounds(cases, residuals, group_cols, alpha))

    borderline_cases = estimated.where(
        f"least(abs(low_end), abs(high_end - 1)) <= 2 / {GRID_STEPS}"
    )
    fold_predictions = project(
        borderline_cases, *case_keys, "posexplode(fold_probabilities) AS (fold, mean)"
    )
    required_residuals_expr = f"posexplode(array(mean, {_min_residual_reaching_one('mean')})) AS (label, residual)"
    probes = project(fold_predictions, *case_keys, "fold", required_residuals_expr)
    ranked = count_below(
        probes, residuals, [*group_cols, "fold"], "residual", ["case_id", "label"]
    )
    n = "sum(if(label = 0, n_population, 0))"
    exact_coverage = aggregate(
        ranked,
        case_keys,
        reaches_zero=f"sum(if(label = 0, n_population - n_below, 0)) >= floor({literal(alpha)} * ({n} + 1))",
        reaches_one=f"sum(if(label = 1, n_below, 0)) < ceil({literal(1 - alpha)} * ({n} + 1))",
    )
    labelled = with_columns(
        estimated.join(exact_coverage, case_keys, "left"),
        has_negative="coalesce(reaches_zero, low_end <= 0)",
        has_positive="coalesce(reaches_one, high_end >= 1)",
    )
    return with_columns(
        labelled,
        interval_low="if(has_negative, 0D, least(greatest(low_end, 0D), 1D) + 0D)",
        interval_high="if(has_positive, 1D, least(greatest(high_end, 0D), 1D))",
    ).select(
        *case_keys,
        "target",
        "n_calibration",
        "has_negative",
        "has_positive",
        "interval_low",
        "interval_high",
    )


def compare_label_sets(
    bands: DataFrame, intervals: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compare the coverage and set sizes of bands, CV+ intervals and standard conformal label sets.

    Only groups with a calibrated band are compared.
    """
    unpivot_expr = """stack(2,
        'band', has_negative, has_positive, probability_high - probability_low,
        'label_set', probability <= half_width, 1 - probability <= half_width, NULL
    ) AS (method, has_negative, has_positive, width)"""
    label_sets = union(
        [
            project(
                bands.where("half_width IS NOT NULL"),
                *group_cols,
                "target",
                unpivot_expr,
            ),
            with_columns(
                intervals, method="'cv_plus'", width="interval_high - interval_low"
            ),
        ]
    )
    statistics = aggregate(
        with_columns(label_sets, n_labels="int(has_negative) + int(has_positive)"),
        [*group_cols, "method"],
        n_test="count(*)",
        coverage="avg(int(if(target = 1, has_positive, has_negative)))",
        mean_set_size="avg(n_labels)",
        singleton_rate="avg(int(n_labels = 1))",
        both_labels_rate="avg(int(n_labels = 2))",
        empty_rate="avg(int(n_labels = 0))",
        mean_width="avg(width)",
    )
    has_band = f"bool_or(method = 'band') OVER (PARTITION BY {', '.join(group_cols)})"
    return (
        with_columns(statistics, has_band=has_band).where("has_band").drop("has_band")
    )
