"""Decode single-patient form submissions into raw values, then validate and score them."""

from __future__ import annotations

import sys
from typing import Any

from pyspark.sql import DataFrame

from riskloom.cohorts import Field, Registry
from riskloom.frames import with_columns, with_columns_no_inline, project
from riskloom.functions.arrays import array_lookup
from riskloom.functions.literals import literal, lookup, is_in, case_when
from riskloom.functions.text import NUMBER_PATTERN
from riskloom.models.bundle import Bundles, get_preparations
from riskloom.operators.encoding import INPUT_KINDS, encode_texts, fixed_input_positions
from riskloom.operators.serving import with_individual_predictions

_DECODED_TYPE = "struct<name string, is_numeric boolean, origin string, value string>"
_FORM_TYPE = f"""array<struct<name string, is_numeric boolean, low double, high double,
    untouched {_DECODED_TYPE}, invalid {_DECODED_TYPE}, by_caption map<string, {_DECODED_TYPE}>>>"""


def _form_entry(field: Field) -> dict[str, Any]:
    """Return a field's bounds and its decoded struct for every case except a valid numeric answer."""

    def build_decoded(origin: str, value: str | None) -> dict[str, Any]:
        return {
            "name": field.name,
            "is_numeric": field.is_numeric,
            "origin": origin,
            "value": value,
        }

    if field.is_numeric:
        default_value = (
            None if field.default_value is None else repr(field.default_value)
        )
    else:
        default_value = next((choice.raw_value for choice in field.choices), None)
    captioned_choices = [
        choice for choice in reversed(field.choices) if choice.caption is not None
    ]
    return {
        "name": field.name,
        "is_numeric": field.is_numeric,
        "low": -sys.float_info.max if field.min_value is None else field.min_value,
        "high": sys.float_info.max if field.max_value is None else field.max_value,
        "untouched": build_decoded("default", default_value),
        "invalid": build_decoded("invalid", None),
        "by_caption": {
            choice.caption: build_decoded("answer", choice.raw_value)
            for choice in captioned_choices
        },
    }


def decode(requests_df: DataFrame, registry: Registry) -> DataFrame:
    """Deduplicate requests and decode their answers into `fields`, which is null for an unknown cohort.

    Each field has a `name`, `is_numeric`, a raw string `value` and an `origin`: 'answer' for the last answer given,
    'default' if unanswered, or 'invalid' for a malformed or out-of-range number or an unknown caption.
    """
    forms = {
        cohort: [_form_entry(field) for field in fields]
        for cohort, fields in registry.items()
    }
    form_expr = lookup("cohort", forms, _FORM_TYPE)
    answers_df = with_columns(
        requests_df.distinct(),
        answers="reverse(filter(answers, entry -> entry.answer IS NOT NULL))",
    )
    answers_df = with_columns_no_inline(
        answers_df, touched="answers.field_name", typed="answers.answer"
    )
    answers_expr = f"transform({form_expr}, field -> {array_lookup('field.name', 'touched', 'typed')})"
    fields_expr = f"""zip_with({form_expr}, {answers_expr}, (field, answer) -> CASE
        WHEN answer IS NULL THEN field.untouched
        WHEN NOT field.is_numeric THEN coalesce(field.by_caption[answer], field.invalid)
        WHEN answer RLIKE {literal(NUMBER_PATTERN)} AND try_cast(answer AS double) BETWEEN field.low AND field.high
            THEN named_struct('name', field.name, 'is_numeric', true, 'origin', 'answer', 'value', answer)
        ELSE field.invalid
    END)"""
    return project(
        answers_df,
        "request_id",
        "site_id",
        "cohort",
        "submitted_at",
        fields=fields_expr,
    )


def decoded_fields(decoded_df: DataFrame) -> DataFrame:
    """Return one row per request and field."""
    return project(
        decoded_df.selectExpr("request_id", "cohort", "inline_outer(fields)").where(
            "name IS NOT NULL"
        ),
        "request_id",
        "cohort",
        field_name="name",
        origin="origin",
        number_value="if(is_numeric, double(value), NULL)",
        raw_value="if(is_numeric, NULL, value)",
    )


def validate_requests(decoded_df: DataFrame, bundles: Bundles) -> DataFrame:
    """Add a rejection `reason` to each decoded request, or null if the request is valid."""
    reason_expr = f"""CASE
        WHEN fields IS NULL THEN 'unknown_cohort'
        WHEN NOT {is_in("cohort", bundles)} THEN 'no_model'
        WHEN array_contains(fields.origin, 'invalid') THEN 'invalid_answer'
    END"""
    return with_columns_no_inline(decoded_df, reason=reason_expr)


def get_rejected_requests(validated_df: DataFrame) -> DataFrame:
    return project(
        validated_df.where("reason IS NOT NULL"),
        *("request_id", "site_id", "cohort", "submitted_at", "reason"),
        invalid_fields="filter(fields, field -> field.origin = 'invalid').name",
    )


def encode_requests(
    validated_df: DataFrame, registry: Registry, bundles: Bundles
) -> DataFrame:
    """Return the valid requests with encoded `features`, and `raw_values` in registry order."""
    field_names = {
        cohort: [field.name for field in fields] for cohort, fields in registry.items()
    }
    positions = {
        f"{kind}_places": fixed_input_positions(
            field_names, get_preparations(bundles), kind
        )
        for kind in INPUT_KINDS
    }
    accepted_df = with_columns_no_inline(
        validated_df.where("reason IS NULL"), raw_values="fields.value"
    ).drop("fields", "reason")
    return encode_texts(
        with_columns(accepted_df, **positions), "raw_values", get_preparations(bundles)
    )


def _as_json(fields: tuple[Field, ...]) -> str:
    struct_args = ", ".join(
        f"{literal(field.name)}, try_cast(raw_values[{index}] AS {'double' if field.holds_numbers else 'string'})"
        for index, field in enumerate(fields)
    )
    return f"to_json(named_struct({struct_args}), map('ignoreNullFields', 'false'))"


def serve(validated_df: DataFrame, registry: Registry, bundles: Bundles) -> DataFrame:
    """Return the full prediction for each valid request, with its raw values as JSON in `patient_input`."""
    json_expr = case_when(
        "cohort", {cohort: _as_json(fields) for cohort, fields in registry.items()}
    )
    encoded_df = with_columns(
        encode_requests(validated_df, registry, bundles),
        patient_input=f"string({json_expr})",
    )
    return with_individual_predictions(
        encoded_df.drop("raw_values"), bundles, "request_id"
    )


def as_history_rows(predictions_df: DataFrame) -> DataFrame:
    """Convert predictions to history rows, reusing the request's ID and UTC timestamp so that replays are idempotent."""
    history_df = with_columns(
        predictions_df,
        prediction_id="request_id",
        logged_at="submitted_at",
        is_served="true",
    )
    return with_columns(history_df, out_of_distribution="int(out_of_distribution)")
