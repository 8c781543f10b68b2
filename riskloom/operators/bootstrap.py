"""Bootstrap confidence intervals whose resampling cost does not grow with the number of cases.

Cases that contribute equally to a metric are interchangeable, so Spark first aggregates each model's cases into a
bounded number of histogram cells. Resampling the cases is then a multinomial draw over the cells.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from riskloom.frames import aggregate, with_columns, look_up, project
from riskloom.functions.literals import literal
from riskloom.operators.metrics import score_curve
from riskloom.settings import BOOTSTRAP_RESAMPLES, DEFAULT_THRESHOLD, SEED
from riskloom.workspace import materialize

INTERVAL_PERCENTILES = (2.5, 97.5)

# Number of rank bins for each class's scores. The bins are narrower in both tails.
RANK_BINS = 256
# Number of rank bins for each model's scores in a paired comparison.
PAIRED_BINS = 64

# SQL over a score curve: the fraction of each class ranked above a score, with ties counted as half.
_POSITIVE_SHARE_ABOVE = "(tp - positives / 2) / n_positive"
_NEGATIVE_SHARE_ABOVE = "(fp - negatives / 2) / n_negative"
_HAS_BOTH_CLASSES = "n_positive > 0 AND n_negative > 0"


def _make_rng(key: tuple) -> np.random.Generator:
    return np.random.default_rng([SEED, zlib.crc32(repr(key).encode())])


def _resample(
    rng: np.random.Generator, cells: pd.DataFrame, n_resamples: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return positive and negative counts per cell: the observed row, then one row per resample with both classes."""
    observed = np.concatenate([cells["positives"], cells["negatives"]])
    total, is_nonempty = observed.sum(), observed > 0
    counts = np.tile(observed.astype(float), (n_resamples + 1, 1))
    counts[1:, is_nonempty] = rng.multinomial(
        total, observed[is_nonempty] / total, n_resamples
    )
    positives, negatives = np.hsplit(counts, 2)
    has_both_classes = positives.any(axis=1) & negatives.any(axis=1)
    return positives[has_both_classes], negatives[has_both_classes]


def _roc_aucs(
    positives: np.ndarray, negatives: np.ndarray, scores: np.ndarray
) -> np.ndarray:
    order = np.argsort(scores, kind="stable")
    tie_starts = np.unique(scores[order], return_index=True)[1]
    positives, negatives = (
        np.add.reduceat(counts[:, order], tie_starts, axis=1)
        for counts in (positives, negatives)
    )
    concordant_pairs = np.sum(
        positives * (negatives.cumsum(axis=1) - negatives / 2), axis=1
    )
    return concordant_pairs / (positives.sum(axis=1) * negatives.sum(axis=1))


def _classification_metrics(
    positives: np.ndarray, negatives: np.ndarray, is_predicted_positive: np.ndarray
) -> dict[str, np.ndarray]:
    tp = positives @ is_predicted_positive
    fp = negatives @ is_predicted_positive
    n_positive = positives.sum(axis=1)
    n_negative = negatives.sum(axis=1)
    return {
        "accuracy": (tp + n_negative - fp) / (n_positive + n_negative),
        "precision": tp / np.maximum(tp + fp, 1),
        "recall": tp / n_positive,
        "f1": 2 * tp / (tp + fp + n_positive),
    }


def _apply_per_group(
    cells: DataFrame, group_cols: Sequence[str], summarize: Callable, result_schema: str
) -> DataFrame:
    schema = f"{cells.select(*group_cols).schema.toNullable().toDDL()}, {result_schema}"
    # Cells are small but expensive to resample, so AQE must not coalesce them into a single partition.
    n_partitions = 2 * cells.sparkSession.sparkContext.defaultParallelism
    return (
        cells.repartition(n_partitions, *reversed(group_cols))
        .groupBy(*group_cols)
        .applyInPandas(summarize, schema)
    )


def metric_intervals(
    curve: DataFrame, group_cols: Sequence[str], n_resamples: int = BOOTSTRAP_RESAMPLES
) -> DataFrame:
    """Exact metrics with percentile intervals, from a test curve that has a `decision_threshold` column.

    Groups with one class are left out. Cells never straddle a threshold, so the threshold metrics lose nothing.
    The resampled ROC areas treat a cell as tied and are shifted by what that changes on the observed cases.
    """

    def summarize(key: tuple, cells: pd.DataFrame) -> pd.DataFrame:
        cells = cells.sort_values("score")
        scores = cells["score"].to_numpy()
        positives, negatives = _resample(_make_rng(key), cells, n_resamples)
        aucs = _roc_aucs(positives, negatives, scores)
        exact_auc = cells["wins"].sum() / (positives[0].sum() * negatives[0].sum())
        default_metrics = _classification_metrics(
            positives, negatives, cells["is_default_positive"].to_numpy()
        )
        served_metrics = _classification_metrics(
            positives, negatives, cells["is_served_positive"].to_numpy()
        )
        metrics = {
            "auc": np.clip(aucs - aucs[0] + exact_auc, 0, 1),
            "accuracy": default_metrics["accuracy"],
            "f1": default_metrics["f1"],
            **{f"served_{name}": values for name, values in served_metrics.items()},
        }
        n_test = int(positives[0].sum() + negatives[0].sum())
        return pd.DataFrame(
            (
                *key,
                name,
                n_test,
                values[0],
                *np.percentile(values[1:], INTERVAL_PERCENTILES),
            )
            for name, values in metrics.items()
        )

    shares = (_POSITIVE_SHARE_ABOVE, _NEGATIVE_SHARE_ABOVE)
    binned = with_columns(
        curve.where(_HAS_BOTH_CLASSES),
        rank_bin=" + ".join(
            f"floor(asin(sqrt({share})) / asin(1) * {RANK_BINS})" for share in shares
        ),
        is_default_positive=f"score >= {literal(DEFAULT_THRESHOLD)}",
        is_served_positive="score >= decision_threshold",
    )
    cells = aggregate(
        binned,
        [*group_cols, "rank_bin", "is_default_positive", "is_served_positive"],
        score="min(score)",
        positives="sum(positives)",
        negatives="sum(negatives)",
        wins="sum(negatives * (tp - positives / 2))",
    )
    result_schema = (
        "metric string, n_test bigint, estimate double, ci_low double, ci_high double"
    )
    return _apply_per_group(cells, group_cols, summarize, result_schema)


def _bin_paired_cases(pairs: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Aggregate paired cases by both models' rank bins, with the mean and standard deviation of each class's gains.

    A case's placement value is the fraction of the opposite class that a model ranks correctly against it. Its gain
    is its placement value under the main model minus that under the other model.
    """
    unpivoted = project(
        pairs,
        *group_cols,
        "target",
        "stack(2, 'main', main, 'other', other) AS (side, probability)",
    )
    curves = materialize(
        score_curve(unpivoted, [*group_cols, "side"]).where(_HAS_BOTH_CLASSES)
    )
    rank_bin = f"int({PAIRED_BINS} * (1 - (tp + fp - (positives + negatives) / 2) / (n_positive + n_negative)))"
    for side in ("main", "other"):
        placement_exprs = {
            f"{side}_placed": f"array({_POSITIVE_SHARE_ABOVE}, 1 - {_NEGATIVE_SHARE_ABOVE})",
            f"{side}_bin": rank_bin,
        }
        placements = project(
            curves.where(f"side = '{side}'"),
            *group_cols,
            f"score AS {side}",
            **placement_exprs,
        )
        pairs = look_up(pairs, placements, [*group_cols, side], "case_id")
    return aggregate(
        with_columns(pairs, gain="main_placed[target] - other_placed[target]"),
        [*group_cols, "main_bin", "other_bin"],
        positives="count_if(target = 1)",
        negatives="count_if(target = 0)",
        **{
            f"{class_col}_{suffix}": f"coalesce({agg_func}(gain) FILTER (WHERE target = {target}), 0)"
            for target, class_col in enumerate(("negatives", "positives"))
            for suffix, agg_func in (("gain", "avg"), ("spread", "stddev_pop"))
        },
    )


def _binned_gains(cells: pd.DataFrame, opposite_class_col: str) -> np.ndarray:
    """Return the fraction of the opposite class in lower bins, main model minus other model. Ties count as half."""
    shares = []
    for bins in (cells["main_bin"].to_numpy(), cells["other_bin"].to_numpy()):
        counts = np.bincount(bins, cells[opposite_class_col])
        shares.append((counts.cumsum() - counts / 2)[bins] / counts.sum())
    return shares[0] - shares[1]


def paired_auc_intervals(
    pairs: DataFrame, group_cols: Sequence[str], n_resamples: int = BOOTSTRAP_RESAMPLES
) -> DataFrame:
    """Compute the exact ROC AUC difference between the `main` and `other` scores, with a paired bootstrap interval.

    Every resample recomputes both AUCs from the bins. The within-bin ordering contributes a sum of small per-case
    terms (DeLong et al., 1988), which is added back as a normal draw with the resample's mean and variance.
    """

    def summarize(key: tuple, cells: pd.DataFrame) -> pd.DataFrame:
        cells, rng = cells.sort_values(["main_bin", "other_bin"]), _make_rng(key)
        positives, negatives = _resample(rng, cells, n_resamples)
        main_aucs, other_aucs = (
            _roc_aucs(positives, negatives, cells[bin_col].to_numpy())
            for bin_col in ("main_bin", "other_bin")
        )

        def sample_within_bin_correction(
            counts: np.ndarray, class_col: str, binned_gains: np.ndarray
        ) -> np.ndarray:
            means = counts @ (cells[f"{class_col}_gain"].to_numpy() - binned_gains)
            variances = np.append(
                0, counts[1:] @ np.square(cells[f"{class_col}_spread"].to_numpy())
            )
            return rng.normal(means, np.sqrt(variances)) / counts.sum(axis=1)

        positive_correction = sample_within_bin_correction(
            positives, "positives", _binned_gains(cells, "negatives")
        )
        negative_correction = sample_within_bin_correction(
            negatives, "negatives", -_binned_gains(cells, "positives")
        )
        differences = np.round(
            main_aucs
            - other_aucs
            + positive_correction
            + negative_correction
            - negative_correction[0],
            12,
        )
        low, high = np.percentile(differences[1:], INTERVAL_PERCENTILES)
        n_pairs = int(positives[0].sum() + negatives[0].sum())
        return pd.DataFrame(
            [(*key, n_pairs, differences[0], low, high, low > 0 or high < 0)]
        )

    result_schema = "n_pairs bigint, auc_diff double, ci_low double, ci_high double, excludes_zero boolean"
    return _apply_per_group(
        _bin_paired_cases(materialize(pairs), group_cols),
        group_cols,
        summarize,
        result_schema,
    )
