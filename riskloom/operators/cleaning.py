"""Clean raw cohort tables into a single DataFrame of deduplicated, labelled patients.

A record's fields are packed into two arrays, each in registry order, so that one Spark job handles every cohort.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from riskloom.cohorts import Field, Layout
from riskloom.frames import aggregate, create_local_dataframe, project, union
from riskloom.functions.literals import array, literal, quote_identifier, case_when
from riskloom.functions.text import finite_or_null, strip
from riskloom.sources.records import RawCohort
from riskloom.workspace import materialize_and_count

# Maps a layout and the SQL for each field's value to the two array columns.
Packing = Callable[[Layout, Callable[[Field], str]], dict[str, str]]


def by_kind(layout: Layout, value: Callable[[Field], str]) -> dict[str, str]:
    """Pack fields as model input: numeric fields in `measurements`, categorical fields as strings in `choices`."""
    return {
        "measurements": array(map(value, layout.numeric_fields), "double"),
        "choices": array(
            (f"string({value(field)})" for field in layout.categorical_fields), "string"
        ),
    }


def by_storage(layout: Layout, value: Callable[[Field], str]) -> dict[str, str]:
    """Pack fields by raw storage type into `numbers` (including numeric category codes) and `texts`."""
    return {
        "numbers": array(map(value, layout.number_fields), "double"),
        "texts": array(map(value, layout.text_fields), "string"),
    }


def repack_by_storage_type(layouts: Iterable[Layout]) -> dict[str, str]:
    """Return SQL for the `numbers` and `texts` columns of records packed with `by_kind`."""
    packed = {
        layout.name: by_storage(layout, lambda field: layout.slot(field.name))
        for layout in layouts
    }
    numbers, texts = (
        case_when("cohort", {cohort: exprs[column] for cohort, exprs in packed.items()})
        for column in ("numbers", "texts")
    )
    return {
        "numbers": f"CAST({numbers} AS array<double>)",
        "texts": f"CAST({texts} AS array<string>)",
    }


@dataclass(frozen=True)
class CleanCohorts:
    """Cleaned records, materialized once because most jobs scan them several times."""

    rows: DataFrame
    layouts: tuple[Layout, ...]
    n_rows: int

    def by_cohort(self, build_expr: Callable[[Layout], str]) -> str:
        """Build an expression for each cohort's layout and combine them into one CASE expression on `cohort`."""
        return case_when(
            "cohort", {layout.name: build_expr(layout) for layout in self.layouts}
        )


def normalize_value(layout: Layout, column: str) -> str:
    """Return SQL that normalizes a raw column by trimming strings and replacing NaN and infinities with null."""
    if column in layout.text_columns:
        declared_values = [
            choice.raw_value
            for field in layout.fields
            if field.name == column
            for choice in field.choices
        ]
        return strip(quote_identifier(column), declared_values)
    return (
        f"double({quote_identifier(column)})"
        if column in layout.integer_columns
        else finite_or_null(quote_identifier(column))
    )


def _nullify_sentinel_zero(layout: Layout, field: Field) -> str:
    value = normalize_value(layout, field.name)
    has_sentinel_zero = field.zero_is_missing and field.name not in layout.text_columns
    return (
        f"if({quote_identifier(field.name)} = 0, NULL, {value})"
        if has_sentinel_zero
        else value
    )


def _deduplicate_patients(
    raw_cohorts: Sequence[RawCohort], packing: Packing, **aggregations: str
) -> DataFrame:
    """Aggregate rows with identical normalized values and `target`, which is null if the diagnosis is missing.

    Duplicates are combined map-side first, so a heavily duplicated patient does not cause task skew.
    """

    def normalize_cohort(raw_cohort: RawCohort) -> DataFrame:
        layout = raw_cohort.layout
        return project(
            raw_cohort.rows,
            record_id="bigint(record_id)",
            cohort=literal(layout.name),
            target=f"int({normalize_value(layout, layout.cohort.diagnosis)} {layout.cohort.ill_when})",
            **packing(layout, partial(_nullify_sentinel_zero, layout)),
        )

    records = union(map(normalize_cohort, raw_cohorts))
    return aggregate(records, records.columns[1:], **aggregations)


def clean(raw_cohorts: Sequence[RawCohort], packing: Packing = by_kind) -> CleanCohorts:
    """Normalize values, drop unlabelled rows and deduplicate patients, keeping the lowest `record_id`."""
    patients = _deduplicate_patients(raw_cohorts, packing, record_id="min(record_id)")
    rows, n_rows = materialize_and_count(patients.where("target IS NOT NULL"))
    return CleanCohorts(
        rows, tuple(raw_cohort.layout for raw_cohort in raw_cohorts), n_rows
    )


def reconcile_row_counts(raw_cohorts: Sequence[RawCohort]) -> DataFrame:
    """Count raw, unlabelled, duplicate and clean rows per cohort, with the class distribution of the clean rows."""
    patients = _deduplicate_patients(raw_cohorts, by_storage, copies="count(*)")
    all_cohorts = create_local_dataframe(
        patients.sparkSession,
        [(raw_cohort.layout.name, 0) for raw_cohort in raw_cohorts],
        "cohort string, copies bigint",
    )
    return aggregate(
        union([patients, all_cohorts]),
        ["cohort"],
        n_raw="sum(copies)",
        n_unlabelled="sum(if(target IS NULL, copies, 0))",
        n_duplicates="sum(if(target IS NULL, 0, copies - 1))",
        n_clean="count(target)",
        n_positive="count_if(target = 1)",
        n_negative="count_if(target = 0)",
        prevalence="avg(target)",
    )


def count_sentinel_zeros(raw_cohorts: Sequence[RawCohort]) -> DataFrame:
    """Count each cohort's raw rows, unlabelled rows and, per field, the sentinel zeros that mean "not measured"."""

    def summarize_cohort(raw_cohort: RawCohort) -> DataFrame:
        layout = raw_cohort.layout
        sentinel_cols = [
            field.name for field in layout.number_fields if field.zero_is_missing
        ]
        zero_counts = array(
            (f"count_if({quote_identifier(name)} = 0)" for name in sentinel_cols),
            "bigint",
        )
        return project(
            raw_cohort.rows,
            cohort=literal(layout.name),
            n_raw="count(*)",
            n_unlabelled=f"count_if({normalize_value(layout, layout.cohort.diagnosis)} IS NULL)",
            zero_marks=f"map_from_arrays({array(map(literal, sentinel_cols), 'string')}, {zero_counts})",
        )

    return union(map(summarize_cohort, raw_cohorts))
