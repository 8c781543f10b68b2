"""Train/test splitting and feature preprocessing jobs. All statistics are fitted on the train split only."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from riskloom.cohorts import CohortNames, choose, select_cohorts
from riskloom.frames import aggregate, with_columns, create_local_dataframe
from riskloom.functions.literals import literal
from riskloom.operators.cleaning import CleanCohorts
from riskloom.operators.designs import Design, Trial, assign_folds, holdout
from riskloom.operators.encoding import Preparation, encode
from riskloom.operators.field_statistics import (
    NumericStatistics,
    iqr_fence_columns,
    field_statistics,
    approximate_statistics,
)
from riskloom.operators.imputation import neighbour_fills
from riskloom.operators.preparation import (
    VARIANTS,
    build_preprocessor,
    compare_variants,
    fit_preprocessors,
    prepare,
    prepare_variants,
    materialize_features,
)
from riskloom.operators.scaling import standardize
from riskloom.plans.cleaning import load_clean_cohorts
from riskloom.settings import REPEATS, SEED, TEST_FRACTION
from riskloom.sources.outputs import clear_partition, replace_partitions
from riskloom.sources.store import Store
from riskloom.workspace import materialize

COMPARISON_VARIANTS = (
    "standard",
    "no_clipping",
    "no_derived",
    "mean_fill",
    "keep_missing",
    "leaky",
)

_PROCESSED_COLUMNS = ("cohort", "record_id", "split", "target", "features")
_PROCESSED_SCHEMA = (
    "record_id bigint, target int, features array<double>, cohort string, split string"
)


def split_cohorts(
    spark: SparkSession, data_dir: str, cohorts: CohortNames = None
) -> Design:
    """Load the cleaned cohorts and apply the default train/test split."""
    return holdout(load_clean_cohorts(spark, data_dir, cohorts))


def prepare_cohorts(
    spark: SparkSession, data_dir: str, cohorts: CohortNames = None
) -> Design:
    """Build and materialize features for the default train/test split."""
    return materialize_features(prepare(split_cohorts(spark, data_dir, cohorts)))


def stratified_split(
    spark: SparkSession,
    data_dir: str,
    cohorts: CohortNames = None,
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Split each cleaned cohort into train and test sets, stratified by class and independent of row order."""
    design = holdout(load_clean_cohorts(spark, data_dir, cohorts), test_share, seed)
    return design.rows.select("cohort", "record_id", "target", "split")


def split_summary(
    spark: SparkSession, data_dir: str, cohorts: CohortNames = None
) -> DataFrame:
    """Return the row count, positive count and positive rate per cohort and split, for checking stratification."""
    agg_exprs = {
        "n_rows": "count(*)",
        "n_positive": "sum(target)",
        "positive_rate": "avg(target)",
    }
    return aggregate(
        split_cohorts(spark, data_dir, cohorts).rows, ["cohort", "split"], **agg_exprs
    )


def stratified_folds(
    spark: SparkSession,
    data_dir: str,
    cohorts: CohortNames = None,
    repeats: int = REPEATS,
) -> DataFrame:
    """Assign every cleaned record to a balanced, stratified fold for each cross-validation repeat."""
    folds_df = assign_folds(load_clean_cohorts(spark, data_dir, cohorts), repeats)
    return folds_df.select(
        "cohort", "record_id", "repeat_no", "target", "n_folds", "fold"
    )


def _save_fit(store: Store, trial: Trial, preprocessor: Preparation) -> None:
    artifact = {
        "feature_order": preprocessor.feature_names,
        "categorical_positions": preprocessor.categorical_positions,
        "preparation": preprocessor,
        "trial": trial,
    }
    store.save(f"preparation/{trial.cohort}", artifact)


def load_fit(store: Store, cohort: str) -> tuple[Trial, Preparation]:
    store.require(f"preparation/{cohort}.json", made_by="preprocess")
    artifact = store.load(f"preparation/{cohort}")
    return artifact["trial"], artifact["preparation"]


def fit_preparation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cohorts: CohortNames = None,
) -> DataFrame:
    """Fit each field's imputation value and its clipping bounds or categories on the train split.

    Writes `preparation/COHORT.json` and returns one row per field, read back from the saved preprocessors.
    """
    design = split_cohorts(spark, data_dir, cohorts)
    store = Store.at(spark, output_dir)
    statistics = field_statistics(design.train_rows)
    rows = []
    for trial in design.trials:
        _save_fit(
            store, trial, build_preprocessor(trial.layout, statistics, trial.name)
        )
        _, preprocessor = load_fit(store, trial.cohort)
        for index, rule in enumerate(preprocessor.of_kind("numeric")):
            n_missing = statistics.numeric.get(
                (trial.name, index), NumericStatistics()
            ).n_missing
            bounds = (rule.lower_bound, rule.upper_bound)
            rows.append(
                (
                    trial.cohort,
                    rule.name,
                    n_missing,
                    float(rule.fill),
                    *bounds,
                    None,
                    None,
                )
            )
        for index, rule in enumerate(preprocessor.of_kind("categorical")):
            n_missing = statistics.category_counts.get((trial.name, index), {}).get(
                None, 0
            )
            rows.append(
                (
                    trial.cohort,
                    rule.name,
                    n_missing,
                    None,
                    None,
                    None,
                    rule.fill,
                    rule.categories,
                )
            )
    schema = """cohort string, field_name string, n_missing bigint, median double, lower_bound double,
        upper_bound double, mode_value string, categories array<string>"""
    return create_local_dataframe(spark, rows, schema)


def approx_preparation_fit(
    spark: SparkSession, data_dir: str, cohorts: CohortNames = None
) -> DataFrame:
    """Fit imputation values and clipping bounds from quantile sketches, for when exact quantiles are too expensive."""
    design = split_cohorts(spark, data_dir, cohorts)
    field_rows = [
        (trial.name, index, trial.cohort, field.name)
        for trial in design.trials
        for index, field in enumerate(trial.layout.numeric_fields)
    ]
    fields_df = create_local_dataframe(
        spark, field_rows, "trial string, place int, cohort string, field_name string"
    )
    stats_df = fields_df.join(
        approximate_statistics(design.train_rows), ["trial", "place"], "left"
    )
    return with_columns(
        stats_df.drop("trial", "place").fillna(0), **iqr_fence_columns()
    )


def split_statistics(
    trial: Trial, preprocessor: Preparation
) -> dict[str, int | float | None]:
    return {
        "n_train": trial.n_train,
        "n_test": trial.n_test,
        "n_features": len(preprocessor.rules),
        "train_positive_rate": (
            trial.train_classes[1] / trial.n_train if trial.n_train else None
        ),
        "test_positive_rate": (
            trial.test_classes[1] / trial.n_test if trial.n_test else None
        ),
    }


def write_processed(store: Store, cohorts: CleanCohorts) -> None:
    """Run the preprocess stage, overwriting the given cohorts' train/test partitions and saved preprocessors."""
    design = holdout(cohorts)
    preprocessors = fit_preprocessors(design)
    processed_df = encode(design.rows, "trial", preprocessors).select(
        *_PROCESSED_COLUMNS
    )
    replace_partitions(processed_df, store.path("processed"), ["cohort", "split"])
    for trial in design.trials:
        for split, n_rows in (("train", trial.n_train), ("test", trial.n_test)):
            if n_rows == 0:
                clear_partition(
                    processed_df,
                    store.path("processed"),
                    cohort=trial.cohort,
                    split=split,
                )
        _save_fit(store, trial, preprocessors[trial.name])
        store.report(
            f"preprocess_{trial.cohort}",
            split_statistics(trial, preprocessors[trial.name]),
        )


def read_processed(
    store: Store, cohorts: CohortNames
) -> tuple[Design, dict[str, Preparation]]:
    """Load the data and preprocessors that `write_processed` saved for the given cohorts."""
    preprocessor_by_trial = dict(
        load_fit(store, cohort.name) for cohort in select_cohorts(cohorts)
    )
    paths = [
        store.require(f"processed/cohort={trial.cohort}", made_by="preprocess")
        for trial in preprocessor_by_trial
    ]
    df = (
        store.spark.read.schema(_PROCESSED_SCHEMA)
        .option("basePath", store.path("processed"))
        .parquet(*paths)
    )
    preprocessors = {
        trial.name: preprocessor
        for trial, preprocessor in preprocessor_by_trial.items()
    }
    return (
        Design(
            with_columns(df, trial="cohort"), tuple(preprocessor_by_trial)
        ).prepared_by(preprocessors),
        preprocessors,
    )


def preprocess_cohorts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cohorts: CohortNames = None,
) -> DataFrame:
    """Build model-ready train and test tables: clean, split, impute, clip, encode and add derived features.

    Writes `processed` and `preparation/COHORT.json`, leaving other cohorts' outputs unchanged, and returns
    the written rows. Features are ordered as numeric fields, derived features, then category codes.
    """
    store = Store.at(spark, output_dir)
    write_processed(store, load_clean_cohorts(spark, data_dir, cohorts))
    return read_processed(store, cohorts)[0].rows.select(*_PROCESSED_COLUMNS)


def standardize_features(
    spark: SparkSession, data_dir: str, cohorts: CohortNames = None
) -> DataFrame:
    """Scale the preprocessed features to zero mean and unit variance over the train split."""
    return standardize(prepare_cohorts(spark, data_dir, cohorts)).rows.select(
        *_PROCESSED_COLUMNS
    )


def preparation_variants(
    spark: SparkSession,
    data_dir: str,
    cohorts: CohortNames = None,
    variants: Sequence[str] = COMPARISON_VARIANTS,
) -> DataFrame:
    """Preprocess every record once per variant. Each variant changes one setting of the standard preprocessing."""
    variant_design = prepare_variants(
        split_cohorts(spark, data_dir, cohorts), choose("variant", variants, VARIANTS)
    )
    return variant_design.rows.select(
        "cohort", "record_id", "variant", "split", "features"
    )


def preparation_selfcheck(
    spark: SparkSession, data_dir: str, cohorts: CohortNames = None
) -> DataFrame:
    """Compare each variant's features with the production features, and raise if the standard variant differs."""
    comparison_df = materialize(
        compare_variants(split_cohorts(spark, data_dir, cohorts), COMPARISON_VARIANTS)
    )
    if mismatched := sorted(
        row.cohort
        for row in comparison_df.where(
            "variant = 'standard' AND NOT identical"
        ).collect()
    ):
        raise RuntimeError(
            f"The standard variant differs from the shipped preparation for: {', '.join(mismatched)}."
        )
    return comparison_df


def knn_imputation(
    spark: SparkSession, data_dir: str, cohort: str = "diabetes"
) -> DataFrame:
    """Impute each missing numeric value with the mean of the five nearest train rows where that field is present."""
    design = split_cohorts(spark, data_dir, cohort)
    field_names_sql = literal(
        [field.name for field in design.trials[0].layout.numeric_fields]
    )
    imputed_df = with_columns(
        neighbour_fills(design), field_name=f"{field_names_sql}[place]"
    )
    return imputed_df.select(
        "record_id", "field_name", "split", "donor_ids", "filled_value"
    )
