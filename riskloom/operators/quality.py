"""Data quality checks that validate raw cohort tables against the field registry."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskloom.frames import (
    aggregate,
    with_columns,
    broadcast_join_parameters,
    create_local_dataframe,
    project,
    union,
)
from riskloom.functions.literals import array, literal
from riskloom.functions.text import try_cast_number, format_plain_decimal_column
from riskloom.operators.cleaning import normalize_value
from riskloom.sources.records import RawCohort

VALUE_STATUSES = ("missing", "zero_marks", "below", "above", "valid")


def check_ranges(raw_cohorts: Sequence[RawCohort]) -> DataFrame:
    """Count each numeric field's values by status: missing, zero used as missing, below or above range, or valid."""

    def explode_numeric_values(raw_cohort: RawCohort) -> DataFrame:
        values = [
            normalize_value(raw_cohort.layout, field.name)
            for field in raw_cohort.layout.numeric_fields
        ]
        explode_expr = f"posexplode({array(values, 'double')}) AS (place, value)"
        return project(
            raw_cohort.rows, explode_expr, cohort=literal(raw_cohort.layout.name)
        )

    limits = [
        (
            raw_cohort.layout.name,
            position,
            field.name,
            field.min_value,
            field.max_value,
            field.zero_is_missing,
        )
        for raw_cohort in raw_cohorts
        for position, field in enumerate(raw_cohort.layout.numeric_fields)
    ]
    schema = "cohort string, place int, field_name string, low double, high double, zero_is_missing boolean"
    classified = with_columns(
        broadcast_join_parameters(
            union(map(explode_numeric_values, raw_cohorts)),
            ["cohort", "place"],
            limits,
            schema,
        ),
        value_class="""CASE
            WHEN value IS NULL THEN 'missing'
            WHEN zero_is_missing AND value = 0 THEN 'zero_marks'
            WHEN value < low THEN 'below'
            WHEN value > high THEN 'above'
            ELSE 'valid'
        END""",
    )
    all_fields = create_local_dataframe(classified.sparkSession, limits, schema)
    return aggregate(
        union([classified, all_fields]),
        ["cohort", "field_name"],
        n_rows="count(value_class)",
        **{
            f"n_{status}": f"count_if(value_class = '{status}')"
            for status in VALUE_STATUSES
        },
        observed_min="min(value) FILTER (WHERE value_class != 'zero_marks')",
        observed_max="max(value) FILTER (WHERE value_class != 'zero_marks')",
    )


def check_categories(raw_cohorts: Sequence[RawCohort]) -> DataFrame:
    """List every declared or observed category. Categories in number columns are compared numerically."""

    def explode_observed_categories(raw_cohort: RawCohort) -> DataFrame:
        entries = []
        for field in raw_cohort.layout.categorical_fields:
            value = normalize_value(raw_cohort.layout, field.name)
            code, text = (
                ("NULL", value)
                if field.name in raw_cohort.layout.text_columns
                else (value, "NULL")
            )
            entries.append(
                f"named_struct('field_name', {literal(field.name)}, 'code', {code}, 'text', {text})"
            )
        explode_expr = f"inline({array(entries, 'struct<field_name string, code double, text string>')})"
        return project(
            raw_cohort.rows,
            explode_expr,
            cohort=literal(raw_cohort.layout.name),
            is_declared="false",
        )

    choices = [
        (
            raw_cohort.layout.name,
            field.name,
            field.name in raw_cohort.layout.text_columns,
            choice.raw_value,
        )
        for raw_cohort in raw_cohorts
        for field in raw_cohort.layout.categorical_fields
        for choice in field.choices
    ]
    schema = "cohort string, field_name string, is_text boolean, raw string"
    declared = project(
        create_local_dataframe(raw_cohorts[0].rows.sparkSession, choices, schema),
        "cohort",
        "field_name",
        code=f"if(is_text, NULL, {try_cast_number('raw')})",
        text=f"if(is_text OR {try_cast_number('raw')} IS NULL, raw, NULL)",
        is_declared="true",
    )
    counts = aggregate(
        union([*map(explode_observed_categories, raw_cohorts), declared]).where(
            "code IS NOT NULL OR text IS NOT NULL"
        ),
        ["cohort", "field_name", "code", "text"],
        n_rows="count_if(NOT is_declared)",
        is_declared="bool_or(is_declared)",
    )
    return project(
        counts.withColumn("code_text", format_plain_decimal_column("code")),
        "cohort",
        "field_name",
        category="coalesce(text, code_text)",
        n_rows="n_rows",
        status="CASE WHEN NOT is_declared THEN 'undeclared' WHEN n_rows = 0 THEN 'never_seen' ELSE 'ok' END",
    )
