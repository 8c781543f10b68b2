"""Evaluate models on their predicted probabilities for labelled holdout cases.

Thresholds and conformal intervals are fit on the out-of-fold cases only and evaluated on the test cases. Cases
whose scoring failed are ignored throughout.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from riskloom.frames import run_concurrently, join_summary, project
from riskloom.functions.literals import literal
from riskloom.functions.rates import classification_metrics
from riskloom.operators import bootstrap, conformal, metrics, thresholds
from riskloom.operators.sketches import sketch_calibration
from riskloom.settings import (
    BOOTSTRAP_RESAMPLES,
    CONFORMAL_ALPHA,
    DEFAULT_THRESHOLD,
    FOLDS,
    MAIN_MODEL,
)
from riskloom.sources.outputs import overwrite_csv, overwrite_json
from riskloom.sources.store import Store
from riskloom.sources.tables import read_table
from riskloom.workspace import materialize

MODEL_KEYS = ["cohort", "model"]


def _read_cases(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the out-of-fold cases and the test cases."""
    scored_df = read_table(spark, data_dir, "holdout_scores").where(
        "probability IS NOT NULL"
    )
    return scored_df.where("split = 'oof'"), scored_df.where("split = 'test'")


def _test_curve_with_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model's test curve with its learned `decision_threshold`, or the default if it has none."""
    actions = [
        partial(metrics.score_curve, cases_df, MODEL_KEYS)
        for cases_df in _read_cases(spark, data_dir)
    ]
    calibration_curve_df, test_curve_df = run_concurrently(spark, actions)
    thresholds_df = thresholds.youden_thresholds(
        calibration_curve_df, MODEL_KEYS
    ).select(*MODEL_KEYS, "decision_threshold")
    return join_summary(test_curve_df, thresholds_df, MODEL_KEYS, "left").fillna(
        DEFAULT_THRESHOLD, ["decision_threshold"]
    )


def build_metrics_documents(metrics_df: DataFrame, *key_cols: str) -> DataFrame:
    """Nest each row's metrics by decision rule, with confusion matrices and the classification report."""

    def build_rule_struct(prefix: str) -> str:
        metric_fields = ", ".join(
            f"'{name}', {prefix}{name}" for name in classification_metrics()
        )
        confusion_matrix = (
            f"array(array({prefix}tn, {prefix}fp), array({prefix}fn, {prefix}tp))"
        )
        return f"named_struct({metric_fields}, 'confusion_matrix', {confusion_matrix})"

    return project(
        metrics_df,
        *key_cols,
        "n_test",
        "roc_auc",
        "decision_threshold",
        default_rule=build_rule_struct(""),
        served_rule=build_rule_struct("served_"),
        class_report=metrics.classification_report_entries(),
    )


def evaluate_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate every model on its test cases, under the default rule and at its served threshold.

    Writes one nested JSON document per cohort and model to `metrics`, and the returned table to `comparison`
    as CSV.
    """
    metrics_df = materialize(
        thresholds.evaluate(_test_curve_with_threshold(spark, data_dir), MODEL_KEYS)
    )
    store = Store.at(spark, output_dir)
    run_concurrently(
        spark,
        [
            lambda: overwrite_json(
                build_metrics_documents(metrics_df, *MODEL_KEYS), store.path("metrics")
            ),
            lambda: overwrite_csv(
                metrics_df.sortWithinPartitions(*MODEL_KEYS), store.path("comparison")
            ),
        ],
    )
    return metrics_df


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every model's precision, recall and F1 for each class, with their macro and weighted averages."""
    return metrics.class_report(_read_cases(spark, data_dir)[1], MODEL_KEYS)


def roc_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every point of each model's ROC curve on its test cases."""
    return metrics.roc_points(
        metrics.score_curve(_read_cases(spark, data_dir)[1], MODEL_KEYS), MODEL_KEYS
    )


def precision_recall_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every point of each model's precision-recall curve, with the prevalence as its baseline."""
    return metrics.precision_recall(
        metrics.score_curve(_read_cases(spark, data_dir)[1], MODEL_KEYS), MODEL_KEYS
    )


def youden_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn each model's decision threshold as the cutoff that maximises sensitivity plus specificity."""
    return thresholds.youden_thresholds(
        metrics.score_curve(_read_cases(spark, data_dir)[0], MODEL_KEYS), MODEL_KEYS
    )


def threshold_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a fixed threshold with those chosen by Youden's J, by F1 and by prevalence."""
    return thresholds.compare_threshold_rules(*_read_cases(spark, data_dir), MODEL_KEYS)


def conformal_label_sets(
    spark: SparkSession, data_dir: str, alpha: float = CONFORMAL_ALPHA
) -> DataFrame:
    """Compute a conformal interval around every test probability and derive the set of labels it covers."""
    return conformal.with_bands(
        *_read_cases(spark, data_dir), MODEL_KEYS, alpha
    ).select(
        *("case_id", "model", "cohort", "target", "probability", "half_width"),
        *(
            "probability_low",
            "probability_high",
            "has_negative",
            "has_positive",
            "covered",
        ),
    )


def _cv_plus(calibration_df: DataFrame, test_df: DataFrame, alpha: float) -> DataFrame:
    has_all_folds = f"array_size(fold_probabilities) = {FOLDS} AND array_size(array_compact(fold_probabilities)) = {FOLDS}"
    return conformal.cv_plus(
        calibration_df.where(f"fold BETWEEN 0 AND {FOLDS - 1}"),
        test_df.where(has_all_folds),
        MODEL_KEYS,
        alpha,
    )


def cv_plus_intervals(
    spark: SparkSession, data_dir: str, alpha: float = CONFORMAL_ALPHA
) -> DataFrame:
    """Compute the CV+ interval and the labels it covers for every test case scored by all fold models."""
    return _cv_plus(*_read_cases(spark, data_dir), alpha).select(
        "case_id",
        "model",
        "cohort",
        "target",
        "has_negative",
        "has_positive",
        "interval_low",
        "interval_high",
    )


def label_set_statistics(
    spark: SparkSession, data_dir: str, alpha: float = CONFORMAL_ALPHA
) -> DataFrame:
    """Compare conformal intervals, CV+ intervals and conformal label sets on coverage and singleton rate."""
    cases = _read_cases(spark, data_dir)
    label_sets = run_concurrently(
        spark,
        [
            lambda: conformal.with_bands(*cases, MODEL_KEYS, alpha),
            lambda: _cv_plus(*cases, alpha),
        ],
    )
    return conformal.compare_label_sets(*label_sets, MODEL_KEYS).drop("mean_width")


def approx_calibration(
    spark: SparkSession, data_dir: str, alpha: float = CONFORMAL_ALPHA
) -> DataFrame:
    """Estimate each model's ROC AUC, interval half-width and threshold in one pass, when a full sort is too expensive."""
    return sketch_calibration(_read_cases(spark, data_dir)[0], MODEL_KEYS, alpha)


def bootstrap_metric_intervals(
    spark: SparkSession, data_dir: str, resamples: int = BOOTSTRAP_RESAMPLES
) -> DataFrame:
    """Compute 95% bootstrap confidence intervals for every model's test metrics."""
    return bootstrap.metric_intervals(
        _test_curve_with_threshold(spark, data_dir), MODEL_KEYS, resamples
    )


def bootstrap_auc_difference(
    spark: SparkSession,
    data_dir: str,
    main_model: str = MAIN_MODEL,
    resamples: int = BOOTSTRAP_RESAMPLES,
) -> DataFrame:
    """Use a paired bootstrap to test whether the main model's ROC AUC differs from each other model's."""
    test_df = _read_cases(spark, data_dir)[1]
    join_keys = ["cohort", "case_id", "target"]
    main_model_df = project(
        test_df.where(f"model = {literal(main_model)}"), *join_keys, main="probability"
    )
    other_models_df = project(
        test_df.where(f"model != {literal(main_model)}"),
        *join_keys,
        "model",
        other="probability",
    )
    return bootstrap.paired_auc_intervals(
        other_models_df.join(main_model_df, join_keys), MODEL_KEYS, resamples
    )
