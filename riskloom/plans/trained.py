"""Jobs that use trained bundles for serving, explanation, evaluation and conformal band recalibration.

Each job trains and saves its bundles, then uses only the persisted copies. If `retrain` is false, it loads the
bundles that a previous run wrote to `output_dir`.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from riskloom.cohorts import CohortNames, choose
from riskloom.frames import (
    aggregate,
    run_concurrently,
    with_columns,
    join_summary,
    create_local_dataframe,
    project,
    ensure_parallelism,
    union,
)
from riskloom.functions.literals import lookup, is_in
from riskloom.models.base import Learner
from riskloom.models.bundle import Bundles
from riskloom.models.calibration import with_alpha
from riskloom.models.linear import Logistic
from riskloom.models.training import FIXED_MODELS
from riskloom.operators import bootstrap, explanations, metrics, thresholds
from riskloom.operators.conformal import band_bounds
from riskloom.operators.serving import bundle_attribute, with_served_probability
from riskloom.plans.cleaning import load_clean_cohorts
from riskloom.plans.evaluation import MODEL_KEYS, build_metrics_documents
from riskloom.plans.experiments import ModelNames
from riskloom.plans.explanation import N_CONTRIBUTORS
from riskloom.plans.preparation import read_processed, write_processed
from riskloom.plans.serving import serve_forms
from riskloom.plans.training import (
    holdout_cases,
    load_bundles,
    write_bundles,
    write_holdout_scores,
)
from riskloom.settings import BOOTSTRAP_RESAMPLES
from riskloom.sources.outputs import replace_partitions
from riskloom.sources.store import Store
from riskloom.workspace import materialize


def _load_or_train_bundles(
    store: Store, data_dir: str, cohorts: CohortNames, learner: Learner, retrain: bool
) -> Bundles:
    if retrain:
        write_processed(store, load_clean_cohorts(store.spark, data_dir, cohorts))
        write_bundles(store, cohorts, learner, calibrated=True)
    return load_bundles(store, cohorts)


def _read_test_rows(store: Store, cohorts: CohortNames, bundles: Bundles) -> DataFrame:
    return read_processed(store, list(bundles) or cohorts)[0].test_rows.where(
        is_in("cohort", bundles)
    )


def serve_trained_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cohorts: CohortNames = None,
    learner: Learner = Logistic(),
    retrain: bool = True,
) -> DataFrame:
    """Train a bundle per cohort and return the prediction and Shapley values for each valid form submission.

    Appends the predictions to `history` and writes `refused_requests`. The Shapley background data is included
    only on the first request of each cohort.
    """
    store = Store.at(spark, output_dir)
    bundles = _load_or_train_bundles(store, data_dir, cohorts, learner, retrain)
    predictions_df = serve_forms(store, data_dir, bundles, with_features=True)
    first_requests_df = aggregate(
        predictions_df, ["cohort"], first_id="min(request_id)"
    )
    return project(
        explanations.with_shapley_values(
            join_summary(
                ensure_parallelism(predictions_df, "request_id"),
                first_requests_df,
                ["cohort"],
            ),
            bundles,
        ),
        *(
            "request_id",
            "cohort",
            "probability",
            "probability_low",
            "probability_high",
            "decision_threshold",
        ),
        *(
            "int(probability >= decision_threshold) AS predicted",
            "out_of_distribution",
            "novelty_score",
            "base_value",
        ),
        shapley_values="contributions",
        top_features=explanations.top_feature_names(bundles, N_CONTRIBUTORS),
        background=f"if(request_id = first_id, {bundle_attribute(bundles, 'background', 'array<array<double>>')}, NULL)",
    )


def saved_bundle_bands(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cohorts: CohortNames = None,
    alphas: Sequence[float] = (0.05, 0.1, 0.2),
    learner: Learner = Logistic(),
    retrain: bool = True,
) -> DataFrame:
    """Compute each saved bundle's conformal bands at several alphas and measure test-split coverage and width.

    Writes one band per test patient and confidence level to `bands`. Applying an alpha does not modify the bundles.
    """
    store, alphas = Store.at(spark, output_dir), sorted(set(alphas))
    bundles = _load_or_train_bundles(store, data_dir, cohorts, learner, retrain)
    if uncalibrated := [
        cohort for cohort, bundle in bundles.items() if not bundle.tables
    ]:
        raise ValueError(
            f"The bundles of {', '.join(uncalibrated)} were saved without calibration."
        )
    levels = [
        (
            cohort,
            round(100 * (1 - bundle.conformal_alpha)),
            bundle.conformal_alpha,
            bundle.n_train,
            bundle.half_width,
        )
        for recalibrated_bundles in run_concurrently(
            spark, [partial(with_alpha, spark, bundles, alpha) for alpha in alphas]
        )
        for cohort, bundle in recalibrated_bundles.items()
    ]
    levels_df = create_local_dataframe(
        spark,
        levels,
        "cohort string, level int, alpha double, n_residuals bigint, half_width double",
    )
    scored_df = with_served_probability(
        _read_test_rows(store, cohorts, bundles), bundles
    )
    patient_columns = ("record_id", "target", "probability", "level", "alpha", "cohort")
    bands_df = project(
        scored_df.join(levels_df.hint("broadcast"), "cohort"),
        *patient_columns,
        **band_bounds("half_width"),
    )
    coverage_df = aggregate(
        replace_partitions(bands_df, store.path("bands"), ["cohort"]),
        ["cohort", "alpha"],
        n_test="count(*)",
        n_covered="count_if(target BETWEEN probability_low AND probability_high)",
        mean_width="avg(probability_high - probability_low)",
    )
    summary_df = levels_df.join(coverage_df, ["cohort", "alpha"], "left").fillna(
        0, ["n_test", "n_covered"]
    )
    return summary_df.select(*levels_df.columns, "n_test", "n_covered", "mean_width")


def _publish_evaluation(store: Store, curve_df: DataFrame, resamples: int) -> DataFrame:
    """Write each model's metrics, curves and confidence intervals, and return the intervals."""
    intervals_df = materialize(
        bootstrap.metric_intervals(curve_df, MODEL_KEYS, resamples)
    )
    tables = {
        "roc_curves": metrics.roc_points(curve_df, MODEL_KEYS),
        "precision_recall_curves": metrics.precision_recall(curve_df, MODEL_KEYS),
        "intervals": intervals_df,
    }
    writers = [
        partial(replace_partitions, df, store.path(name), MODEL_KEYS)
        for name, df in tables.items()
    ]
    run_concurrently(store.spark, writers)
    for row in build_metrics_documents(
        thresholds.evaluate(curve_df, MODEL_KEYS), *MODEL_KEYS
    ).collect():
        store.save(f"evaluations/{row.cohort}_{row.model}", row.asDict(recursive=True))
    return intervals_df


def evaluate_trained_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cohorts: CohortNames = "heart",
    models: ModelNames = ("logreg", "rf"),
    resamples: int = BOOTSTRAP_RESAMPLES,
    retrain: bool = True,
) -> DataFrame:
    """Train a bundle per model family and return its test curve points with bootstrap confidence intervals.

    Writes the bundles to `bundles/MODEL` and overwrites these models' data in `holdout_scores`, `evaluations`,
    `roc_curves`, `precision_recall_curves` and `intervals`. The `cohort` column is omitted if `cohorts` is a string.
    """
    model_names = choose("model", models, FIXED_MODELS)
    store = Store.at(spark, output_dir)
    if retrain:
        write_processed(store, load_clean_cohorts(spark, data_dir, cohorts))
        write_bundles(
            store,
            cohorts,
            {name: FIXED_MODELS[name] for name in model_names},
            calibrated=True,
        )
    bundles_by_model = {
        name: load_bundles(store, cohorts, model=name) for name in model_names
    }
    holdout_df = materialize(
        union(
            holdout_cases(_read_test_rows(store, cohorts, bundles), bundles, name)
            for name, bundles in bundles_by_model.items()
        )
    )
    write_holdout_scores(store, holdout_df)

    decision_thresholds = {
        f"{cohort}/{name}": bundles[cohort].decision_threshold
        for name, bundles in bundles_by_model.items()
        for cohort in bundles
    }
    threshold_expr = lookup("concat(cohort, '/', model)", decision_thresholds, "double")
    curve_df = materialize(
        with_columns(
            metrics.score_curve(holdout_df.where("split = 'test'"), MODEL_KEYS),
            decision_threshold=threshold_expr,
        )
    )
    metric_exprs = {
        f"{metric}{suffix}": f"max({column}) FILTER (WHERE metric = '{metric}')"
        for metric in ("auc", "served_f1")
        for suffix, column in (
            ("", "estimate"),
            ("_low", "ci_low"),
            ("_high", "ci_high"),
        )
    }
    summary_df = aggregate(
        _publish_evaluation(store, curve_df, resamples), MODEL_KEYS, **metric_exprs
    )
    precision_expr = "coalesce(try_divide(tp, tp + fp), 1D)"
    points_df = with_columns(
        metrics.roc_points(curve_df, MODEL_KEYS),
        precision=precision_expr,
        decision_threshold=threshold_expr,
    )
    result_df = join_summary(points_df, summary_df, MODEL_KEYS, "left")
    return result_df.drop("cohort") if isinstance(cohorts, str) else result_df
