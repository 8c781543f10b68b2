"""Compute per-patient and population-level explanations for the served models.

Pass `bundles` to a job to explain those models (e.g. newly trained ones) instead of the `model_bundles` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.cohorts import CohortNames, Registry
from riskloom.frames import (
    aggregate,
    run_concurrently,
    with_columns,
    create_local_dataframe,
    project,
    ensure_parallelism,
)
from riskloom.functions.vectors import apply_by_key
from riskloom.models.bundle import Bundles
from riskloom.operators import explanations, forms
from riskloom.operators.cleaning import repack_by_storage_type
from riskloom.operators.designs import Design
from riskloom.operators.prototypes import N_PROTOTYPES, fit_prototypes
from riskloom.operators.reports import format_contributors, feature_label
from riskloom.operators.serving import (
    with_individual_predictions,
    encode_logged_inputs,
    encode_records,
    with_served_probability,
)
from riskloom.plans.preparation import prepare_cohorts, split_cohorts
from riskloom.plans.serving import (
    read_logged_inputs,
    read_requests,
    read_registry_and_bundles,
)
from riskloom.sources.bundles import read_bundles
from riskloom.sources.outputs import overwrite_json, replace_partitions
from riskloom.sources.store import Store
from riskloom.workspace import materialize

N_CONTRIBUTORS = 5
N_EXAMPLE_CONTRIBUTORS = 3
N_CHARTED_FEATURES = 12
WATERFALL_BARS = 10
# Patients whose features match to this many decimal places get the same explanation.
FEATURE_ROUNDING_DECIMALS = 4


def load_split_and_bundles(
    spark: SparkSession,
    data_dir: str,
    cohorts: CohortNames,
    bundles: Bundles | None = None,
) -> tuple[Design, Bundles]:
    actions = [
        lambda: split_cohorts(spark, data_dir, cohorts),
        lambda: bundles or read_bundles(spark, data_dir),
    ]
    return tuple(run_concurrently(spark, actions))


def _load_encoded_test_split(
    spark: SparkSession, data_dir: str, cohorts: CohortNames, bundles: Bundles | None
) -> tuple[Design, Bundles]:
    design, bundles = load_split_and_bundles(spark, data_dir, cohorts, bundles)
    return (
        encode_records(
            design.with_rows(ensure_parallelism(design.test_rows, "record_id")), bundles
        ),
        bundles,
    )


def kmeans_background(
    spark: SparkSession,
    data_dir: str,
    cohorts: CohortNames = None,
    prototypes: int = N_PROTOTYPES,
) -> DataFrame:
    """Summarise each cohort's training rows as k-means centroids, both raw and snapped to observed values."""
    rows = [
        (cohort, center_no, int(size), center.tolist(), snapped.tolist())
        for cohort, fit in fit_prototypes(
            prepare_cohorts(spark, data_dir, cohorts), prototypes
        ).items()
        for center_no, (size, center, snapped) in enumerate(
            zip(fit.sizes, fit.centers, fit.snapped), 1
        )
    ]
    schema = "cohort string, center_no int, n_rows bigint, center array<double>, snapped array<double>"
    return create_local_dataframe(spark, rows, schema)


def shapley_attributions(
    spark: SparkSession,
    data_dir: str,
    cohorts: CohortNames = None,
    bundles: Bundles | None = None,
) -> DataFrame:
    """Decompose every test patient's served probability into additive per-feature Shapley values."""
    test_split, bundles = _load_encoded_test_split(spark, data_dir, cohorts, bundles)
    explained_df = explanations.with_shapley_values(
        with_served_probability(test_split.rows, bundles), bundles
    )
    return project(
        project(
            explained_df,
            "*",
            "posexplode_outer(contributions) AS (place, shapley_value)",
        ),
        "cohort",
        "record_id",
        feature=explanations.feature_name(bundles),
        feature_value="features[place]",
        base_value="base_value",
        probability="probability",
        shapley_value="shapley_value",
    )


def shapley_distribution(
    spark: SparkSession,
    data_dir: str,
    cohorts: CohortNames = None,
    bundles: Bundles | None = None,
) -> DataFrame:
    """Summarise each feature's Shapley value distribution over the whole test split, e.g. for a beeswarm plot."""
    test_split, bundles = _load_encoded_test_split(spark, data_dir, cohorts, bundles)
    return explanations.summarise_contributions(
        explanations.with_shapley_values(test_split.rows, bundles), bundles
    )


def shapley_waterfalls(
    spark: SparkSession,
    data_dir: str,
    cohorts: CohortNames = None,
    bars: int = WATERFALL_BARS,
    bundles: Bundles | None = None,
) -> DataFrame:
    """Compute waterfall chart bars for every test patient, from the base value to their predicted probability."""
    test_split, bundles = _load_encoded_test_split(spark, data_dir, cohorts, bundles)
    explained_df = explanations.with_shapley_values(
        test_split.rows.select("cohort", "record_id", "features"), bundles
    )
    return explanations.waterfall_steps(explained_df, bundles, bars).select(
        "cohort",
        "record_id",
        "bar_no",
        "feature",
        "feature_value",
        "n_features",
        "start_value",
        "end_value",
    )


def write_importance(store: Store, df: DataFrame, bundles: Bundles) -> DataFrame:
    """Compute and return feature importance over all rows, overwriting their cohorts' partitions of `importance`."""
    importance_df = explanations.global_importance(
        explanations.with_shapley_values(df, bundles), bundles
    )
    ranking_df = materialize(
        with_columns(importance_df, shown=f"importance_rank <= {N_CHARTED_FEATURES}")
    )
    replace_partitions(ranking_df, store.path("importance"), ["cohort"])
    return ranking_df


def explain_global_importance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cohorts: CohortNames = None,
    bundles: Bundles | None = None,
) -> DataFrame:
    """Rank each served model's features by importance over the whole test split. Writes `importance`."""
    test_split, bundles = _load_encoded_test_split(spark, data_dir, cohorts, bundles)
    return write_importance(Store.at(spark, output_dir), test_split.rows, bundles)


def _request_contributors(
    requests_df: DataFrame, registry: Registry, bundles: Bundles, count: int
) -> DataFrame:
    validated_df = forms.validate_requests(forms.decode(requests_df, registry), bundles)
    encoded_df = forms.encode_requests(validated_df, registry, bundles).select(
        "request_id", "cohort", "features"
    )
    explained_df = explanations.with_shapley_values(
        encoded_df, bundles, FEATURE_ROUNDING_DECIMALS
    )
    return explanations.top_contributors(explained_df, bundles, count)


def patient_report_contributors(
    spark: SparkSession,
    data_dir: str,
    count: int = N_CONTRIBUTORS,
    bundles: Bundles | None = None,
) -> DataFrame:
    """Format the explanation section of the patient report for every served form submission."""
    registry, bundles = read_registry_and_bundles(spark, data_dir, bundles)
    contributors_df = _request_contributors(
        read_requests(spark, data_dir), registry, bundles, count
    )
    return format_contributors(contributors_df, bundles, registry)


def explain_form_requests(
    spark: SparkSession,
    data_dir: str,
    count: int = N_CONTRIBUTORS,
    bundles: Bundles | None = None,
) -> DataFrame:
    """Return the top contributing features and their direction of effect for each served form request."""
    registry, bundles = read_registry_and_bundles(spark, data_dir, bundles)
    return _request_contributors(
        read_requests(spark, data_dir), registry, bundles, count
    ).selectExpr(
        *("request_id", "contributor_no", "cohort", "feature", "feature_value"),
        *("contribution AS shapley_value", "direction", "base_value"),
    )


def _linear_contributions(
    spark: SparkSession, data_dir: str, bundles: Bundles
) -> DataFrame:
    encoded_df = encode_logged_inputs(read_logged_inputs(spark, data_dir), bundles)
    return explanations.with_linear_contributions(encoded_df, bundles)


def linear_top_contributors(
    spark: SparkSession, data_dir: str, count: int = N_CONTRIBUTORS
) -> DataFrame:
    """List the top contributors to the served log-odds of every logged input, with human-readable feature labels."""
    registry, bundles = read_registry_and_bundles(spark, data_dir)
    contributors_df = explanations.top_contributors(
        _linear_contributions(spark, data_dir, bundles), bundles, count
    )
    return with_columns(
        contributors_df, feature_label=feature_label(bundles, registry)
    ).select(
        "prediction_id",
        "contributor_no",
        "feature",
        "feature_label",
        "feature_value",
        "contribution",
        "direction",
    )


def attribution_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each feature's contribution distribution over all logged inputs, e.g. for a beeswarm plot."""
    bundles = read_bundles(spark, data_dir)
    return explanations.summarise_contributions(
        _linear_contributions(spark, data_dir, bundles), bundles
    )


def attribution_rank_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how each logged input's explanation changes when the whole population replaces the background data."""
    bundles = read_bundles(spark, data_dir)
    encoded_df = materialize(
        encode_logged_inputs(read_logged_inputs(spark, data_dir), bundles)
    )
    return explanations.baseline_agreement(encoded_df, bundles).drop("features")


def worked_examples(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cohorts: CohortNames = None,
    bundles: Bundles | None = None,
) -> DataFrame:
    """Score three test patients per served model: the first positive, first negative and most out-of-distribution.

    The fixed selection rule prevents cherry-picking. Writes the examples to `worked_examples` as JSON, with
    their top contributors.
    """
    test_split, bundles = _load_encoded_test_split(spark, data_dir, cohorts, bundles)
    distance = apply_by_key(
        {cohort: bundle.distances for cohort, bundle in bundles.items()}, "cohort"
    )
    patient_struct = "struct(record_id, target, measurements, choices, features)"
    selection_exprs = {
        "first_positive": f"min_by({patient_struct}, record_id) FILTER (WHERE target = 1)",
        "first_negative": f"min_by({patient_struct}, record_id) FILTER (WHERE target = 0)",
        "most_novel": f"min_by({patient_struct}, (-distance, record_id))",
    }
    selected_df = aggregate(
        test_split.rows.withColumn("distance", distance), ["cohort"], **selection_exprs
    )
    examples_df = selected_df.unpivot(
        "cohort", list(selection_exprs), "pick", "patient"
    ).where("patient IS NOT NULL")
    scored_df = with_individual_predictions(
        examples_df.select("cohort", "pick", "patient.*"), bundles, "record_id"
    )
    repack_exprs = repack_by_storage_type(trial.layout for trial in test_split.trials)
    explained_df = materialize(
        with_columns(
            explanations.with_shapley_values(scored_df, bundles), **repack_exprs
        )
    )

    output_cols = [
        *(
            "cohort",
            "pick",
            "record_id",
            "target",
            "numbers",
            "texts",
            "probability",
            "probability_low",
        ),
        *(
            "probability_high",
            "decision_threshold",
            "predicted_label",
            "out_of_distribution",
        ),
    ]
    contributors_expr = "sort_array(collect_list((contributor_no, feature, feature_value, contribution, direction)))"
    contributors_df = explanations.top_contributors(
        explained_df, bundles, N_EXAMPLE_CONTRIBUTORS
    )
    documents_df = aggregate(
        contributors_df, output_cols, contributors=contributors_expr
    )
    overwrite_json(documents_df, Store.at(spark, output_dir).path("worked_examples"))
    return explained_df.select(*output_cols)
