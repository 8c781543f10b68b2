"""Learn decision thresholds from out-of-fold probabilities and evaluate them on test cases."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskloom.frames import aggregate, with_columns, join_summary, project
from riskloom.functions.literals import literal
from riskloom.functions.rates import classification_metrics, screening_metrics
from riskloom.operators.metrics import (
    ROC_AREA,
    case_confusion,
    curve_confusion,
    score_curve,
)
from riskloom.settings import DEFAULT_THRESHOLD, THRESHOLD_RANGE

# The F1 threshold search covers the integer percentages in this range.
F1_THRESHOLD_PERCENT_RANGE = (5, 95)


def _exact_product(left: str, right: str) -> str:
    """Return SQL that multiplies counts as decimals, avoiding bigint overflow and double precision loss."""
    return f"CAST({left} AS decimal(18, 0)) * CAST({right} AS decimal(18, 0))"


_SCALED_YOUDEN_J = (
    f"{_exact_product('tp', 'n_negative')} - {_exact_product('fp', 'n_positive')}"
)


def youden_thresholds(curve_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Find each group's highest score that maximises Youden's J (sensitivity + specificity - 1).

    Candidates are compared as exact fractions. J only increases at the score of a positive case, and is 0 at the
    lowest score. A model that is no better than chance falls back to the default threshold.
    """
    min_threshold, max_threshold = map(literal, THRESHOLD_RANGE)
    best_df = aggregate(
        with_columns(
            curve_df.where("positives > 0 OR point_no = 1"), scaled_j=_SCALED_YOUDEN_J
        ),
        group_cols,
        n_positive="max(n_positive)",
        n_negative="max(n_negative)",
        best="max((scaled_j, score))",
    )
    clamped_score = f"least(greatest(best.score, {min_threshold}), {max_threshold})"
    return with_columns(
        best_df,
        best_j="try_divide(greatest(double(best.scaled_j), 0D), double(n_positive) * n_negative)",
        decision_threshold=f"if(best.scaled_j > 0, {clamped_score}, {literal(DEFAULT_THRESHOLD)})",
    ).drop("best")


def f1_thresholds(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Find each group's lowest whole-percent threshold that maximises F1, using a histogram of about 100 bins."""
    min_percent, max_percent = F1_THRESHOLD_PERCENT_RANGE
    rounded_percent = "rint(probability * 100)"
    bin_expr = f"least({max_percent}, greatest(0, {rounded_percent} - if({rounded_percent} / 100 <= probability, 0, 1)))"
    bins_df = aggregate(
        with_columns(df, level=bin_expr),
        [*group_cols, "level"],
        cases="count(*)",
        hits="count_if(target = 1)",
    )
    histogram_df = aggregate(
        bins_df,
        group_cols,
        bins="collect_list((level, cases, hits))",
        n_positive="sum(hits)",
    )

    def sum_at_or_above_level(count_field: str) -> str:
        return f"aggregate(bins, 0L, (total, bin) -> total + if(bin.level >= level, bin.{count_field}, 0))"

    candidates = f"""transform(sequence({min_percent}, {max_percent}), level -> named_struct(
        'level', level, 'hits', {sum_at_or_above_level("hits")}, 'scale', n_positive + {sum_at_or_above_level("cases")}))"""
    is_better = f"{_exact_product('other.hits', 'best.scale')} > {_exact_product('best.hits', 'other.scale')}"
    initial_value = f"named_struct('level', {min_percent}, 'hits', 0L, 'scale', 1L)"
    best_candidate = f"aggregate({candidates}, {initial_value}, (best, other) -> if({is_better}, other, best))"
    return project(
        histogram_df, *group_cols, f1_threshold=f"{best_candidate}.level / 100"
    )


def compare_threshold_rules(
    calibration_df: DataFrame, test_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Select fixed, Youden, F1 and prevalence thresholds on the calibration set and evaluate them on the test set."""
    youden_df = youden_thresholds(score_curve(calibration_df, group_cols), group_cols)
    thresholds_df = youden_df.join(
        f1_thresholds(calibration_df, group_cols), list(group_cols)
    )
    rules_expr = f"""stack(4,
        'fixed', {literal(DEFAULT_THRESHOLD)},
        'youden', decision_threshold,
        'f1', f1_threshold,
        'prevalence', n_positive / (n_positive + n_negative)) AS (rule, threshold)"""
    counts_df = aggregate(
        join_summary(
            test_df, project(thresholds_df, *group_cols, rules_expr), group_cols
        ),
        [*group_cols, "rule", "threshold"],
        **case_confusion("probability >= threshold"),
    )
    return project(counts_df, *group_cols, "rule", "threshold", **screening_metrics())


def evaluate(curve_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """ROC area, confusion counts and scores of a test curve that has a `decision_threshold` column.

    The default rule predicts the likelier class, so exactly 0.5 is negative. The served rule, whose columns
    start with `served_`, includes its threshold.
    """
    default = curve_confusion("score > 0.5D")
    served = curve_confusion("score >= decision_threshold", "served_")
    overall = {"n_test": "sum(positives + negatives)", "roc_auc": ROC_AREA}
    counts_df = aggregate(
        curve_df, [*group_cols, "decision_threshold"], **overall, **default, **served
    )
    return with_columns(
        counts_df, **classification_metrics(), **classification_metrics("served_")
    ).select(
        *group_cols,
        *overall,
        *default,
        *classification_metrics(),
        "decision_threshold",
        *served,
        *classification_metrics("served_"),
    )
