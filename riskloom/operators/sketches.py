"""Calibration metrics from mergeable quantile sketches, computed in a single pass without sorting."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.frames import aggregate, project
from riskloom.functions.literals import double_array, literal
from riskloom.operators.conformal import RESIDUAL, conformal_rank
from riskloom.settings import CONFORMAL_ALPHA, DEFAULT_THRESHOLD, THRESHOLD_RANGE

SKETCH_ACCURACY = 10_000
N_QUANTILES = 4_000


def _auc_and_threshold(
    positives: np.ndarray, negatives: np.ndarray
) -> dict[str, float]:
    """Estimate ROC AUC and the Youden threshold, treating each class's evenly spaced quantiles as a sample."""
    ranks = np.searchsorted(negatives, positives, "left") + np.searchsorted(
        negatives, positives, "right"
    )
    cutoffs = np.unique(
        np.clip(np.append(positives, DEFAULT_THRESHOLD), *THRESHOLD_RANGE)
    )[::-1]
    scaled_j = np.searchsorted(negatives, cutoffs) - np.searchsorted(positives, cutoffs)
    beats_default = scaled_j.max() > min(0, scaled_j[cutoffs == DEFAULT_THRESHOLD][0])
    return {
        "roc_auc": ranks.mean() / (2 * len(negatives)),
        "decision_threshold": (
            cutoffs[scaled_j.argmax()] if beats_default else DEFAULT_THRESHOLD
        ),
    }


def sketch_calibration(
    calibration_df: DataFrame, group_cols: Sequence[str], alpha: float = CONFORMAL_ALPHA
) -> DataFrame:
    """Estimate each group's ROC AUC, conformal interval half-width and Youden threshold.

    The rank error is below 0.1% of the cases for any probability distribution. The half-width is
    conservative, so the interval keeps its coverage.
    """

    @F.arrow_udf("roc_auc double, decision_threshold double")
    def estimate_roc_metrics(positives: pa.Array, negatives: pa.Array) -> pa.Array:
        metrics = [
            (
                _auc_and_threshold(
                    positive_quantiles.values.to_numpy(),
                    negative_quantiles.values.to_numpy(),
                )
                if positive_quantiles.is_valid and negative_quantiles.is_valid
                else {"decision_threshold": DEFAULT_THRESHOLD}
            )
            for positive_quantiles, negative_quantiles in zip(positives, negatives)
        ]
        return pa.array(
            metrics,
            pa.struct({"roc_auc": pa.float64(), "decision_threshold": pa.float64()}),
        )

    midpoints, edges = (
        double_array((np.arange(N_QUANTILES) + offset) / N_QUANTILES)
        for offset in (0.5, 1)
    )
    sketches_df = aggregate(
        calibration_df,
        group_cols,
        n_cases="count(*)",
        positives=f"percentile_approx(if(target = 1, probability, NULL), {midpoints}, {SKETCH_ACCURACY})",
        negatives=f"percentile_approx(if(target = 0, probability, NULL), {midpoints}, {SKETCH_ACCURACY})",
        residuals=f"percentile_approx({RESIDUAL}, {edges}, {SKETCH_ACCURACY})",
    )
    conservative_level = f"({conformal_rank('n_cases', literal(alpha))} - 0.5D) / n_cases + 3 / {SKETCH_ACCURACY}"
    return project(
        sketches_df.withColumn(
            "figures", estimate_roc_metrics("positives", "negatives")
        ),
        *group_cols,
        "n_cases",
        roc_auc="figures.roc_auc",
        half_width=f"element_at(residuals, int(least({N_QUANTILES}, ceil(({conservative_level}) * {N_QUANTILES}))))",
        decision_threshold="figures.decision_threshold",
    )
