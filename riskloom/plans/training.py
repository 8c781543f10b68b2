"""Train classifiers on the preprocessed cohorts and bundle them for serving."""

from __future__ import annotations

import time
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial
from itertools import chain
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from riskloom.cohorts import COHORTS, CohortNames, select_cohorts
from riskloom.frames import (
    run_concurrently,
    with_columns,
    create_local_dataframe,
    project,
    ensure_parallelism,
    union,
)
from riskloom.functions.literals import literal, is_in
from riskloom.functions.vectors import apply_by_key
from riskloom.models.base import Learner, Model
from riskloom.models.bundle import Bundle, Bundles, NoveltyDetector
from riskloom.models.calibration import (
    calibrate,
    fit_detectors,
    read_bundle_table,
    with_alpha,
)
from riskloom.models.in_context import InContext
from riskloom.models.linear import Logistic, SupportVectors
from riskloom.models.scoring import with_probabilities
from riskloom.models.spark_ml import SparkLearner, SparkModel
from riskloom.models.training import TUNING_GRIDS, TrainedModels, train
from riskloom.models.trees import Boosting, Forest
from riskloom.operators.conformal import RESIDUAL
from riskloom.operators.designs import Design, Trial, with_inner_folds
from riskloom.operators.encoding import Preparation
from riskloom.operators.preparation import prepare_with_folds, materialize_features
from riskloom.operators.prototypes import fit_prototypes
from riskloom.operators.serving import with_served_probability
from riskloom.plans.cleaning import load_clean_cohorts
from riskloom.plans.preparation import (
    load_fit,
    prepare_cohorts,
    read_processed,
    split_cohorts,
    write_processed,
)
from riskloom.settings import CONFORMAL_ALPHA, FOLDS
from riskloom.sources.outputs import replace_partitions
from riskloom.sources.store import Store
from riskloom.sources.tables import table_path

# Number of training-set prototypes that a bundle uses as background data for per-patient explanations.
BACKGROUND_ROWS = 10

_SCORED_COLUMNS = ("record_id", "split", "target", "probability")


def _prepare_trainable_cohorts(
    spark: SparkSession, data_dir: str, cohorts: CohortNames
) -> Design:
    return prepare_cohorts(spark, data_dir, cohorts).keep(
        lambda trial: trial.n_train > 0
    )


def _train_and_score_trees(design: Design, learner: Boosting | Forest) -> DataFrame:
    return (
        train(design, [SparkLearner(learner.estimator)])
        .score(ensure_parallelism(design.rows, "record_id"))
        .select(*_SCORED_COLUMNS)
    )


def logistic_scores(
    spark: SparkSession, data_dir: str, cohorts: CohortNames = None, c: float = 1.0
) -> DataFrame:
    """Fit a regularised logistic regression per cohort on its train split, and score every patient."""
    design = _prepare_trainable_cohorts(spark, data_dir, cohorts)
    scored_df = train(design, [Logistic(c)]).score(design.rows)
    return project(
        scored_df, "cohort", *_SCORED_COLUMNS, predicted="int(probability > 0.5D)"
    )


def boosted_tree_scores(
    spark: SparkSession,
    data_dir: str,
    cohort: str = "diabetes",
    learner: Boosting = Boosting(),
) -> DataFrame:
    """Fit gradient-boosted trees on a cohort's train split, and score every patient."""
    return _train_and_score_trees(
        _prepare_trainable_cohorts(spark, data_dir, cohort), learner
    )


def random_forest_scores(
    spark: SparkSession, data_dir: str, cohort: str = "ckd", learner: Forest = Forest()
) -> DataFrame:
    """Fit a random forest on a cohort's train split, and score every patient."""
    return _train_and_score_trees(
        _prepare_trainable_cohorts(spark, data_dir, cohort), learner
    )


def margin_classifier_scores(
    spark: SparkSession, data_dir: str, cohort: str = "heart", c: float = 1.0
) -> DataFrame:
    """Fit a linear SVM on a cohort's train split, and return each patient's margin and probability."""
    design = _prepare_trainable_cohorts(spark, data_dir, cohort)
    trained = train(design, [SupportVectors(c)])
    margin = apply_by_key(
        {name: model.margins for name, model in trained.full.items()}, "trial"
    )
    return trained.score(design.rows).select(*_SCORED_COLUMNS, margin.alias("margin"))


def pretrained_model_scoring(
    spark: SparkSession,
    data_dir: str,
    cohorts: CohortNames = None,
    classifier: str | None = None,
    context_rows: int = InContext.context_rows,
) -> DataFrame:
    """Batch-score entire cohorts with an in-context classifier conditioned on training rows.

    `classifier` specifies an installed pretrained model as 'package.module:Class'. The default is the built-in
    kernel attention classifier, which has no pretrained weights. All patients in a cohort are scored with the
    same context: a seeded sample of at most `context_rows` training rows.
    """
    design = _prepare_trainable_cohorts(spark, data_dir, cohorts)
    return (
        train(design, [InContext(classifier, context_rows)])
        .score(design.rows)
        .select("cohort", *_SCORED_COLUMNS)
    )


def logistic_grid_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cohorts: CohortNames = None,
    grid: Sequence[Logistic] = tuple(TUNING_GRIDS["logreg"]),
) -> DataFrame:
    """Tune each cohort's regularisation strength by mean ROC AUC over inner folds of the train split.

    Writes the best model, refitted on all training rows, to `tuned_models/COHORT.json`. Skips cohorts in which
    a class has fewer rows than there are folds.
    """
    design = split_cohorts(spark, data_dir, cohorts).keep(
        lambda trial: min(trial.train_classes) >= FOLDS
    )
    trained = train(prepare_with_folds(design), grid)
    store = Store.at(spark, output_dir)
    rows = []
    for cohort, best_learner in trained.learners.items():
        store.save(
            f"tuned_models/{cohort}",
            {"setting": best_learner, "model": trained.full[cohort]},
        )
        for index, (learner, mean_auc) in enumerate(
            zip(grid, trained.mean_areas[cohort])
        ):
            rows.append(
                (
                    cohort,
                    index + 1,
                    learner.c,
                    mean_auc,
                    index == grid.index(best_learner),
                )
            )
    return create_local_dataframe(
        spark,
        rows,
        "cohort string, grid_no int, c_value double, mean_auc double, chosen boolean",
    )


def _save_out_of_fold(
    store: Store, design: Design, trained: TrainedModels
) -> DataFrame:
    """Save the fold models and the training rows' out-of-fold probabilities and residuals."""

    def to_serializable(name: str, model: Model | SparkModel) -> Model | dict[str, str]:
        if not isinstance(model, SparkModel):
            return model
        model.fitted.write().overwrite().save(store.path(f"fold_models/{name}"))
        return {"spark_ml_class": type(model.fitted).__name__, "folder": name}

    for cohort, models in trained.by_fold.items():
        store.save(
            f"fold_models/{cohort}",
            [
                to_serializable(f"{cohort}/{fold}", fold_model)
                for fold, fold_model in enumerate(models)
            ],
        )
    scored_df = trained.score_unseen(design.train_rows)
    oof_df = project(
        scored_df,
        "record_id",
        "fold",
        "target",
        "probability",
        residual=RESIDUAL,
        cohort="cohort",
    )
    return replace_partitions(oof_df, store.path("out_of_fold"), ["cohort"]).where(
        is_in("cohort", trained.by_fold)
    )


def out_of_fold_probabilities(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cohorts: CohortNames = None,
    learner: Learner = Logistic(),
) -> DataFrame:
    """Compute an out-of-fold probability for each patient in the train split, for use in calibration.

    Writes the `out_of_fold` table and saves the fold models to `fold_models/COHORT.json`.
    """
    design = prepare_with_folds(
        split_cohorts(spark, data_dir, cohorts).keep(lambda trial: trial.n_train > 0)
    )
    oof_df = _save_out_of_fold(
        Store.at(spark, output_dir), design, train(design, [learner], cross_fit=True)
    )
    return oof_df.select("cohort", "record_id", "fold", "target", "probability")


def _build_base_bundle(
    trial: Trial, preparation: Preparation, model: Model, **bundle_kwargs: Any
) -> Bundle:
    title = trial.layout.cohort.title
    labels = (f"{title} likely", f"{title} unlikely")
    return Bundle(
        trial.cohort,
        title,
        *labels,
        preparation,
        model,
        n_train=trial.n_train,
        **bundle_kwargs,
    )


def _bundle_name(model: str | None, name: str) -> str:
    return f"bundles/{model}/{name}" if model else f"bundles/{name}"


def write_bundles(
    store: Store,
    cohorts: CohortNames,
    learner: Learner | Mapping[str, Learner],
    calibrated: bool,
    model: str | None = None,
) -> None:
    """Run the train stage, overwriting the bundle of each cohort that has stored training rows.

    Bundles with different `model` names are stored separately. If `learner` maps model names to learners, the folds,
    novelty detector and background data are computed once and shared, since they depend only on the data.
    """
    learners = learner if isinstance(learner, Mapping) else {model: learner}
    if any(isinstance(candidate, SparkLearner) for candidate in learners.values()):
        raise ValueError(
            "A bundle is served and explained inside tasks, which a Spark ML model cannot be."
        )
    design, preprocessors = read_processed(store, cohorts)
    design = design.with_rows(design.train_rows).keep(lambda trial: trial.n_train > 0)
    table_dirs = {
        name: _bundle_name(name, f"tables-{uuid.uuid4().hex}") if calibrated else None
        for name in learners
    }

    def fit_bundles(name: str | None, train_design: Design) -> Bundles:
        start_time = time.perf_counter()
        trained = train(train_design, [learners[name]], cross_fit=calibrated)
        fit_seconds = time.perf_counter() - start_time
        if any(
            isinstance(fitted_model, SparkModel)
            for fitted_model in chain(trained.full.values(), *trained.by_fold.values())
        ):
            raise ValueError(
                "These trees are too large for a bundle. Limit their depth or their number."
            )
        bundles = {
            trial.name: _build_base_bundle(
                trial,
                preprocessors[trial.name],
                trained.full[trial.name],
                fit_seconds=fit_seconds,
            )
            for trial in design.trials
        }
        if not calibrated:
            return bundles
        store.save(f"{table_dirs[name]}/fold_models", trained.by_fold)
        return calibrate(
            bundles,
            trained.score_unseen(train_design.rows),
            CONFORMAL_ALPHA,
            store.path(table_dirs[name]),
        )

    def fit_all_bundles() -> list[Bundles]:
        train_design = (
            materialize_features(with_inner_folds(design)) if calibrated else design
        )

        def fit_novelty_detectors() -> dict[str, NoveltyDetector]:
            return (
                fit_detectors(
                    train_design,
                    [store.path(table_dir) for table_dir in table_dirs.values()],
                )
                if calibrated
                else {}
            )

        *fit_results, detectors = run_concurrently(
            store.spark,
            [
                *(partial(fit_bundles, name, train_design) for name in learners),
                fit_novelty_detectors,
            ],
        )
        return [
            {
                cohort: replace(bundles[cohort], detector=detectors.get(cohort))
                for cohort in bundles
            }
            for bundles in fit_results
        ]

    bundles_per_model, prototypes = run_concurrently(
        store.spark, [fit_all_bundles, lambda: fit_prototypes(design, BACKGROUND_ROWS)]
    )
    for name, cohort_bundles in zip(learners, bundles_per_model):
        for cohort, bundle in cohort_bundles.items():
            # Save the table directory relative to the store root so that a copy of the store is self-contained.
            final_bundle = replace(
                bundle, background=prototypes[cohort].snapped, tables=table_dirs[name]
            )
            store.save(_bundle_name(name, cohort), final_bundle)


def load_bundles(
    store: Store,
    cohorts: CohortNames = None,
    alpha: float | None = None,
    model: str | None = None,
) -> Bundles:
    """Load trained bundles for use in any serving or explanation job, skipping cohorts with no training rows.

    `cohorts` defaults to those with a bundle in the store. If `alpha` is given, the conformal bands are
    recalibrated for 1 - alpha coverage.
    """
    if cohorts is None:
        cohorts = [
            name for name in COHORTS if store.holds(_bundle_name(model, f"{name}.json"))
        ] or None
    bundles = {}
    for cohort in select_cohorts(cohorts):
        if load_fit(store, cohort.name)[0].n_train > 0:
            store.require(_bundle_name(model, f"{cohort.name}.json"), made_by="train")
            bundle = store.load(_bundle_name(model, cohort.name))
            bundles[cohort.name] = replace(
                bundle, tables=bundle.tables and store.path(bundle.tables)
            )
    return bundles if alpha is None else with_alpha(store.spark, bundles, alpha)


def holdout_cases(
    test_df: DataFrame, bundles: Bundles, model_name: str = "served"
) -> DataFrame:
    """Return the bundles' out-of-fold and test probabilities in the `holdout_scores` schema."""
    spark = test_df.sparkSession
    fold_models = {
        cohort: Store(spark, bundle.tables).load("fold_models")[cohort]
        for cohort, bundle in bundles.items()
        if bundle.tables
    }
    scored_df = with_served_probability(test_df, bundles)
    has_fold_models = is_in("cohort", fold_models)
    holdout_df = union(
        [
            with_columns(read_bundle_table(spark, bundles, "residuals"), split="'oof'"),
            with_probabilities(
                scored_df.where(has_fold_models),
                "cohort",
                fold_models,
                "fold_probabilities",
            ),
            scored_df.where(f"NOT {has_fold_models}"),
        ]
    )
    columns = ("split", "fold", "target", "probability", "fold_probabilities", "cohort")
    return project(holdout_df, *columns, case_id="record_id", model=literal(model_name))


def write_holdout_scores(store: Store, cases: DataFrame) -> None:
    """Overwrite the `holdout_scores` partitions for the (cohort, model) pairs in `cases`."""
    replace_partitions(
        cases, table_path(store.root, "holdout_scores"), ["cohort", "model"]
    )


def train_calibrated_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cohorts: CohortNames = None,
    learner: Learner = Logistic(),
    calibrated: bool = True,
) -> DataFrame:
    """Train each cohort's classifier and bundle it with its conformal band, decision threshold and novelty detector.

    Preprocesses the cohorts, trains on the stored training tables, writes `bundles/COHORT.json`, and returns one
    row per reloaded bundle. Residuals and training distances grow with cohort size, so they are stored as Parquet
    tables in a directory referenced by the bundle. If `calibrated` is false, the threshold is 0.5 and there is no
    band or detector.
    """
    store = Store.at(spark, output_dir)
    write_processed(store, load_clean_cohorts(spark, data_dir, cohorts))
    write_bundles(store, cohorts, learner, calibrated)
    rows = [
        (
            cohort,
            bundle.n_train,
            len(bundle.preparation.rules),
            bundle.conformal_alpha,
            bundle.half_width,
            bundle.decision_threshold,
            bundle.detector.cutoff if bundle.detector else None,
        )
        for cohort, bundle in load_bundles(store, cohorts).items()
    ]
    schema = """cohort string, n_train bigint, n_features int, conformal_alpha double, half_width double,
        decision_threshold double, distance_cutoff double"""
    return create_local_dataframe(spark, rows, schema)
