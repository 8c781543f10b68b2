"""Scoring jobs for the CSV uploads and single-patient forms submitted by sites.

Jobs load bundles from the `model_bundles` table by default. Pass `bundles` to use others, such as newly trained ones.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from riskloom.cohorts import COHORTS, Registry, choose
from riskloom.frames import run_concurrently, ensure_parallelism
from riskloom.models.bundle import Bundles
from riskloom.operators import forms, uploads
from riskloom.operators.serving import encode_logged_inputs, score_table
from riskloom.sources.bundles import read_bundles
from riskloom.sources.history import PredictionHistory
from riskloom.sources.outputs import replace_table
from riskloom.sources.store import Store
from riskloom.sources.tables import read_registry, read_table, table_path
from riskloom.workspace import materialize

PREDICTION_COLUMNS = (
    "probability",
    "probability_low",
    "probability_high",
    "predicted_label",
    "risk_level",
    "confidence",
    "decision_threshold",
    "out_of_distribution",
    "novelty_score",
)


def read_registry_and_bundles(
    spark: SparkSession, data_dir: str, bundles: Bundles | None = None
) -> tuple[Registry, Bundles]:
    if bundles is not None:
        return read_registry(spark, data_dir), bundles
    return tuple(
        run_concurrently(
            spark,
            [
                lambda: read_registry(spark, data_dir),
                lambda: read_bundles(spark, data_dir),
            ],
        )
    )


def read_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(read_table(spark, data_dir, "batch_uploads"), "upload_id")


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(
        read_table(spark, data_dir, "form_requests"), "request_id"
    )


def read_logged_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    log_df = read_table(spark, data_dir, "prediction_log")
    return ensure_parallelism(
        log_df.select("prediction_id", "cohort", "patient_input"), "prediction_id"
    )


def validate_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each uploaded CSV file and report the reason for any that cannot be scored."""
    validated_df = uploads.validate(
        read_uploads(spark, data_dir), read_registry(spark, data_dir)
    )
    return validated_df.select("upload_id", "status", "missing_columns", "n_rows")


def score_batch_uploads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    bundles: Bundles | None = None,
) -> DataFrame:
    """Score each patient in the valid uploads, returning probability, interval, label, risk level and novelty flag.

    Writes `exports` (each file with its scores appended), `receipts` (counts per upload) and `refused_uploads`.
    """
    (registry, bundles), store = read_registry_and_bundles(
        spark, data_dir, bundles
    ), Store.at(spark, output_dir)
    validated_df = materialize(
        uploads.validate(read_uploads(spark, data_dir), registry)
    )
    scored_df = materialize(uploads.score_rows(validated_df, bundles))
    run_concurrently(
        spark,
        [
            lambda: replace_table(
                uploads.build_csv_exports(validated_df, scored_df),
                store.path("exports"),
            ),
            lambda: replace_table(
                uploads.summarise_uploads(validated_df, scored_df),
                store.path("receipts"),
            ),
            lambda: replace_table(
                uploads.get_rejected_uploads(validated_df, bundles),
                store.path("refused_uploads"),
            ),
        ],
    )
    return scored_df.drop("record")


def score_patient_table(
    spark: SparkSession,
    data_dir: str,
    cohort: str = "heart",
    patients: DataFrame | None = None,
    bundles: Bundles | None = None,
) -> DataFrame:
    """Add prediction columns to one cohort's patient table without a shuffle, regardless of table size.

    `patients` defaults to the cohort's raw records. The table is rejected if a model input column is missing.
    """
    bundles = read_bundles(spark, data_dir) if bundles is None else bundles
    choose("served cohort", cohort, bundles)
    if patients is None:
        patients = spark.read.parquet(table_path(data_dir, COHORTS[cohort].table))
    return score_table(patients, bundles[cohort])


def decode_form_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode form answers into raw patient values, validating each answer and using defaults for unanswered fields."""
    return forms.decoded_fields(
        forms.decode(read_requests(spark, data_dir), read_registry(spark, data_dir))
    )


def serve_and_log(
    requests_df: DataFrame,
    registry: Registry,
    bundles: Bundles,
    history: PredictionHistory,
    write_rejected: Callable[[DataFrame], object],
    with_features: bool = False,
) -> DataFrame:
    """Score valid requests, append new predictions to the history, and pass rejected requests to `write_rejected`."""
    validated_df = materialize(
        forms.validate_requests(forms.decode(requests_df, registry), bundles)
    )

    def score_and_append() -> DataFrame:
        scored_df = forms.serve(validated_df, registry, bundles)
        scored_df = materialize(
            scored_df if with_features else scored_df.drop("features")
        )
        history.append(forms.as_history_rows(scored_df))
        return scored_df

    return run_concurrently(
        requests_df.sparkSession,
        [
            score_and_append,
            lambda: write_rejected(forms.get_rejected_requests(validated_df)),
        ],
    )[0]


def serve_forms(
    store: Store, data_dir: str, bundles: Bundles | None, with_features: bool = False
) -> DataFrame:
    """Score the `form_requests` table, writing to the store's `history` and `refused_requests` tables."""
    history = PredictionHistory(store.spark, store.path("history"))
    history.migrate()
    registry_and_bundles = read_registry_and_bundles(store.spark, data_dir, bundles)
    write_rejected = partial(replace_table, path=store.path("refused_requests"))
    return serve_and_log(
        read_requests(store.spark, data_dir),
        *registry_and_bundles,
        history,
        write_rejected,
        with_features,
    )


def score_form_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    bundles: Bundles | None = None,
) -> DataFrame:
    """Score each valid form submission and return all prediction columns.

    Appends the predictions to `history` idempotently and writes `refused_requests`.
    """
    scored_df = serve_forms(Store.at(spark, output_dir), data_dir, bundles)
    return scored_df.select(
        "request_id", "site_id", "cohort", "submitted_at", *PREDICTION_COLUMNS
    )


def replay_preparation(
    spark: SparkSession, data_dir: str, bundles: Bundles | None = None
) -> DataFrame:
    """Encode each logged patient input with the same preprocessing used to train the served model."""
    return encode_logged_inputs(
        read_logged_inputs(spark, data_dir), bundles or read_bundles(spark, data_dir)
    )
