"""Exact classification metrics for any number of models at once.

Scored cases are reduced to a curve with one row per distinct score. ROC AUC, thresholds and confusion
matrix counts are all aggregates over that curve.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskloom.frames import aggregate, with_columns, project
from riskloom.functions.rates import classification_metrics, safe_rate
from riskloom.operators.ranking import running_totals

# ROC AUC over a score curve: the fraction of positive-negative pairs ranked correctly, with ties counting as half.
ROC_AREA = "try_divide(sum(negatives * (tp - positives / 2)), double(max(n_positive)) * max(n_negative))"


def score_curve(
    cases: DataFrame,
    groups: Sequence[str],
    score: str = "probability",
    is_positive: str = "target = 1",
) -> DataFrame:
    """Return one row per group and distinct `score`, with counts of `positives` and `negatives`.

    `tp` and `fp` count the cases at or above the score; `n_positive` and `n_negative` are the group totals.
    `point_no` ranks the group's `n_points` scores in descending order.
    """
    counts_df = aggregate(
        with_columns(cases, score=score),
        [*groups, "score"],
        positives=f"count_if({is_positive})",
        negatives=f"count_if(NOT ({is_positive}))",
        points="1L",
    )
    return project(
        running_totals(
            counts_df,
            groups,
            ["score"],
            ["positives", "negatives", "points"],
            descending=True,
        ),
        *groups,
        "score",
        "positives",
        "negatives",
        tp="positives_through",
        fp="negatives_through",
        n_positive="positives_total",
        n_negative="negatives_total",
        point_no="points_through",
        n_points="points_total",
    )


def curve_confusion(predicted_positive: str, prefix: str = "") -> dict[str, str]:
    """Return SQL aggregates over a score curve for the confusion matrix of a predicate on `score`."""
    return {
        f"{prefix}tn": f"sum(if({predicted_positive}, 0, negatives))",
        f"{prefix}fp": f"sum(if({predicted_positive}, negatives, 0))",
        f"{prefix}fn": f"sum(if({predicted_positive}, 0, positives))",
        f"{prefix}tp": f"sum(if({predicted_positive}, positives, 0))",
    }


def case_confusion(predicted_positive: str) -> dict[str, str]:
    """Return SQL aggregates over cases for the confusion matrix of a predicate against `target`."""
    return {
        "tn": f"count_if(target = 0 AND NOT ({predicted_positive}))",
        "fp": f"count_if(target = 0 AND {predicted_positive})",
        "fn": f"count_if(target = 1 AND NOT ({predicted_positive}))",
        "tp": f"count_if(target = 1 AND {predicted_positive})",
    }


def _with_endpoint(curve_df: DataFrame) -> DataFrame:
    """Duplicate each group's highest-score row as the endpoint where no case is predicted positive."""
    return with_columns(
        curve_df, is_end="explode(if(point_no = 1, array(false, true), array(false)))"
    )


def roc_points(curve_df: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Return every point of the ROC curve, numbered from the origin (point 0) by descending score."""
    return project(
        with_columns(
            _with_endpoint(curve_df), tp="if(is_end, 0, tp)", fp="if(is_end, 0, fp)"
        ),
        *groups,
        point_no="if(is_end, 0, point_no)",
        threshold="if(is_end, NULL, score)",
        tp="tp",
        fp="fp",
        tpr="try_divide(tp, n_positive)",
        fpr="try_divide(fp, n_negative)",
    )


def precision_recall(curve_df: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Return every point of the precision-recall curve, from the lowest score up to precision 1 at recall 0."""
    return project(
        _with_endpoint(curve_df),
        *groups,
        point_no="n_points - point_no + if(is_end, 2, 1)",
        threshold="if(is_end, NULL, score)",
        precision="if(is_end, 1D, tp / (tp + fp))",
        recall="if(is_end, 0D, coalesce(try_divide(tp, n_positive), 1D))",
        prevalence="n_positive / (n_positive + n_negative)",
    )


def classification_report_entries() -> str:
    """Return SQL over confusion matrix counts for per-class metrics and their macro and weighted averages."""
    negative_metrics = (
        safe_rate("tn", "tn + fn"),
        safe_rate("tn", "tn + fp"),
        safe_rate("2 * tn", "2 * tn + fp + fn"),
    )
    positive_metrics = tuple(
        classification_metrics()[name] for name in ("precision", "recall", "f1")
    )
    metric_pairs = list(zip(negative_metrics, positive_metrics))
    total = "tn + fp + fn + tp"
    entries = [
        ("negative", "tn + fp", *negative_metrics),
        ("positive", "fn + tp", *positive_metrics),
        ("macro", total, *(f"({neg} + {pos}) / 2" for neg, pos in metric_pairs)),
        (
            "weighted",
            total,
            *(
                safe_rate(f"{neg} * (tn + fp) + {pos} * (fn + tp)", total)
                for neg, pos in metric_pairs
            ),
        ),
    ]
    struct_template = "named_struct('entry', '{}', 'support', {}, 'precision', {}, 'recall', {}, 'f1', {})"
    return f"array({', '.join(struct_template.format(*entry) for entry in entries)})"


def class_report(cases: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Compute precision, recall and F1 per class at a 0.5 threshold; exactly 0.5 counts as negative."""
    counts_df = aggregate(cases, groups, **case_confusion("probability > 0.5D"))
    return project(
        counts_df,
        *groups,
        f"inline({classification_report_entries()})",
        accuracy=classification_metrics()["accuracy"],
    )
