"""Paths, schemas and readers for the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.cohorts import Choice, Field, Registry
from riskloom.frames import collect_bounded

MAX_REGISTRY_FIELDS = 10_000

# The original prediction history schema, followed by the columns added in later releases.
BASE_LOG_COLUMNS = {
    "prediction_id": "bigint",
    "site_id": "bigint",
    "logged_at": "timestamp_ntz",
    "cohort": "string",
    "display_name": "string",
    "probability": "double",
    "predicted_label": "string",
    "risk_level": "string",
    "confidence": "double",
    "patient_input": "string",
}
ADDED_LOG_COLUMNS = {
    "probability_low": "double",
    "probability_high": "double",
    "decision_threshold": "double",
    "out_of_distribution": "int",
    "novelty_score": "double",
}
LOG_COLUMNS = BASE_LOG_COLUMNS | ADDED_LOG_COLUMNS


def to_ddl(columns: dict[str, str]) -> str:
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


SCHEMAS = {
    "field_specs": """
        cohort string, field_name string, field_no int, field_label string, kind string,
        min_value double, max_value double, default_value double, unit string, zero_is_missing boolean,
        categories array<struct<caption string, raw_value string>>""",
    "model_bundles": """
        cohort string, display_name string, positive_label string, negative_label string,
        features array<struct<feature string, kind string, fill_value string, lower_bound double,
            upper_bound double, categories array<string>, weight double>>,
        intercept double, decision_threshold double, conformal_alpha double, residuals array<double>,
        novelty struct<center array<double>, inverse_covariance array<array<double>>, distances array<double>>,
        background array<array<double>>""",
    "source_lines": "delivery_id bigint, cohort string, file_kind string, line_no int, line_text string",
    "batch_uploads": """
        upload_id bigint, site_id bigint, cohort string, uploaded_at timestamp_ntz, csv_text string""",
    "form_requests": """
        request_id bigint, site_id bigint, cohort string, submitted_at timestamp_ntz,
        answers array<struct<field_name string, answer string>>""",
    "prediction_log": to_ddl(LOG_COLUMNS),
    "holdout_scores": """
        case_id bigint, cohort string, model string, split string, fold int, target int,
        probability double, fold_probabilities array<double>""",
    "result_files": "file_id bigint, study_id bigint, file_name string, saved_at timestamp_ntz, body string",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path to `<name>.parquet`, which may be a single Parquet file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_registry(spark: SparkSession, data_dir: str) -> Registry:
    """Load the manually maintained field registry, with each cohort's fields in declared order."""
    specs = collect_bounded(
        read_table(spark, data_dir, "field_specs"),
        MAX_REGISTRY_FIELDS,
        "registry fields",
    )
    registry: Registry = {}
    for spec in sorted(
        specs, key=lambda row: (row.cohort, row.field_no, row.field_name)
    ):
        field = Field(
            name=spec.field_name,
            field_no=spec.field_no,
            label=spec.field_label,
            is_numeric=spec.kind == "numeric",
            min_value=spec.min_value,
            max_value=spec.max_value,
            default_value=spec.default_value,
            unit=spec.unit,
            zero_is_missing=spec.zero_is_missing,
            choices=tuple(
                Choice(*choice)
                for choice in spec.categories or ()
                if choice is not None
            ),
        )
        registry[spec.cohort] = (*registry.get(spec.cohort, ()), field)
    return registry
