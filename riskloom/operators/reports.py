"""Renderer-independent text formatting for patient reports."""

from __future__ import annotations

from pyspark.sql import DataFrame

from riskloom.cohorts import Registry
from riskloom.frames import broadcast_join_parameters, project
from riskloom.functions import categories
from riskloom.functions.json_objects import try_parse_object, quote_number_values
from riskloom.functions.literals import literal, lookup
from riskloom.functions.text import (
    format_percent_one_decimal,
    format_three_significant_digits,
    title_case,
    format_whole_percent,
)
from riskloom.models.bundle import Bundles
from riskloom.settings import DEFAULT_THRESHOLD

RANGE_DASH = " \N{EN DASH} "


def format_summaries(log_df: DataFrame) -> DataFrame:
    """Format the title, timestamp and figures of each prediction. Legacy-schema rows fall back to defaults."""
    low, high = (
        format_percent_one_decimal(f"coalesce(probability_{bound}, probability)")
        for bound in ("low", "high")
    )
    return project(
        log_df,
        "prediction_id",
        title="concat(display_name, ' Risk Assessment')",
        generated_text="concat(substring_index(string(logged_at), '.', 1), ' UTC')",
        predicted_label="predicted_label",
        risk_level="risk_level",
        probability_text=format_percent_one_decimal("probability"),
        band_text=f"concat({low}, {literal(RANGE_DASH)}, {high})",
        threshold_text=format_whole_percent(
            f"coalesce(decision_threshold, {literal(DEFAULT_THRESHOLD)})"
        ),
        novelty_text=f"if(out_of_distribution = 1, {format_whole_percent('coalesce(novelty_score, 0D)')}, NULL)",
    )


def format_inputs(log_df: DataFrame, registry: Registry) -> DataFrame:
    """Return one row per prediction and input, with the field label and the value formatted by caption or unit.

    Inputs that are not in the registry pass through as logged.
    """
    parse_expr = try_parse_object(quote_number_values("patient_input"))
    parsed = project(log_df, "prediction_id", "cohort", inputs=f"explode({parse_expr})")
    deduplicated_entries = """if(
        size(array_distinct(map_keys(inputs))) = size(inputs),
        map_entries(inputs),
        filter(reverse(map_entries(inputs)), (entry, i) -> array_position(reverse(map_keys(inputs)), entry.key) > i))"""
    entries = project(
        parsed,
        "prediction_id",
        "cohort",
        f"inline({deduplicated_entries}) AS (field_name, raw_text)",
    )

    field_specs = [
        (
            cohort,
            field.name,
            field.label,
            field.is_numeric,
            field.unit or None,
            vars(
                categories.CategoryIndex.of(
                    [choice.raw_value for choice in field.choices]
                )
            ),
            [choice.caption for choice in field.choices],
        )
        for cohort, fields in registry.items()
        for field in fields
    ]
    schema = f"""cohort string, field_name string, label string, is_numeric boolean, unit string,
        choices {categories.INDEX_TYPE}, captions array<string>"""
    caption = f"get(captions, {categories.position('raw_text', 'choices')})"
    return project(
        broadcast_join_parameters(
            entries.fillna("None", ["raw_text"]),
            ["cohort", "field_name"],
            field_specs,
            schema,
            "left",
        ),
        "prediction_id",
        "field_name",
        field_label="coalesce(label, field_name)",
        display_value=f"if(is_numeric, concat_ws(' ', raw_text, unit), coalesce({caption}, raw_text))",
    )


def feature_label(bundles: Bundles, registry: Registry) -> str:
    """Return SQL for the field label of the feature at index `place`, falling back to its title-cased name."""
    labels = {}
    for cohort, bundle in bundles.items():
        field_labels = {field.name: field.label for field in registry.get(cohort, ())}
        labels[cohort] = [
            field_labels.get(name, title_case(name))
            for name in bundle.preparation.feature_names
        ]
    return lookup("cohort", labels, "array<string>") + "[place]"


def format_contributors(
    contributors: DataFrame, bundles: Bundles, registry: Registry
) -> DataFrame:
    """Format the contributing factors: label, value to three significant digits, effect and signed contribution."""
    return project(
        contributors,
        "request_id",
        "contributor_no",
        feature_label=feature_label(bundles, registry),
        value_text=format_three_significant_digits("feature_value"),
        effect_text="if(contribution > 0, 'Increases Risk', 'Decreases Risk')",
        contribution_text="format_string('%+.3f', contribution)",
    )
