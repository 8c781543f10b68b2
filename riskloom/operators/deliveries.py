"""Validate the lines of delivered source files and convert the valid ones to typed raw records."""

from __future__ import annotations

from pyspark.sql import DataFrame

from riskloom.cohorts import Cohort, Field, Registry
from riskloom.frames import aggregate, with_columns, project
from riskloom.functions import delimited
from riskloom.functions.literals import literal, lookup, is_in
from riskloom.functions.text import try_cast_number

_LINE_KEYS = ["delivery_id", "cohort", "line_no"]

# Record IDs bit-pack the delivery ID and line number. Out-of-range values fall back to a negative hash.
_RECORD_ID = f"""if(
    delivery_id BETWEEN 0 AND {2**39 - 1} AND line_no BETWEEN 0 AND {2**24 - 1},
    shiftleft(delivery_id, 24) | line_no,
    xxhash64(delivery_id, line_no) | shiftleft(1L, 63))"""


def _parse_with_status(
    lines: DataFrame, status_expr: str, diagnosis_expr: str, *text_cols: str
) -> DataFrame:
    return project(
        with_columns(lines, status=status_expr),
        *_LINE_KEYS,
        *text_cols,
        "status",
        cells=f"if(status = 'ok', transform(written, cell -> {delimited.value('cell')}), NULL)",
        diagnosis=f"if(status = 'ok', {diagnosis_expr}, NULL)",
    )


def validate_paired_lines(source_lines: DataFrame, registry: Registry) -> DataFrame:
    """Pair feature and target lines by line number and add a validation `status` to each pair.

    Pairing by line number means that a missing line never misaligns the remaining diagnoses. A single aggregation
    both pairs the lines and deduplicates those that were fetched twice. Valid pairs get `cells` and `diagnosis`.
    """
    predicate = f"file_kind IN ('features', 'targets') AND line_no >= 1 AND {is_in('cohort', registry)}"
    pairs = aggregate(
        source_lines.where(predicate),
        _LINE_KEYS,
        line_text="max(if(file_kind = 'features', line_text, NULL))",
        target_text="max(if(file_kind = 'targets', line_text, NULL))",
    )
    numeric_flags = {
        cohort: [field.is_numeric for field in fields]
        for cohort, fields in registry.items()
    }
    tokenized = with_columns(
        pairs,
        written="split(line_text, ',')",
        kinds=lookup("cohort", numeric_flags, "array<boolean>"),
    )
    invalid_number_flags = f"zip_with(written, kinds, (cell, is_numeric) -> is_numeric AND {delimited.is_invalid_number('cell')})"
    status_expr = f"""CASE
        WHEN coalesce(line_text, '') = '' THEN 'no_features'
        WHEN {delimited.value("target_text")} IS NULL THEN 'no_target'
        WHEN size(written) != size(kinds) THEN 'bad_width'
        WHEN array_contains({invalid_number_flags}, true) THEN 'bad_number'
        ELSE 'ok'
    END"""
    return _parse_with_status(
        tokenized, status_expr, "target_text", "line_text", "target_text"
    )


def validate_headerless_lines(
    source_lines: DataFrame, cohort: str, n_fields: int
) -> DataFrame:
    """Add a validation `status` to each non-empty line of numeric-only files. Expects the fields, then the diagnosis."""
    predicate = (
        f"file_kind = 'headerless' AND cohort = {literal(cohort)} AND line_text != ''"
    )
    lines = with_columns(
        source_lines.where(predicate).select(*_LINE_KEYS, "line_text").distinct(),
        written="split(line_text, ',')",
    )
    status_expr = f"""CASE
        WHEN size(written) != {n_fields + 1} THEN 'bad_width'
        WHEN exists(written, cell -> {delimited.is_invalid_number("cell")}) THEN 'bad_number'
        ELSE 'ok'
    END"""
    return _parse_with_status(lines, status_expr, f"written[{n_fields}]", "line_text")


def validate_csv_lines(lines: DataFrame, fields: tuple[Field, ...]) -> DataFrame:
    """Add a validation `status` to each CSV line. Expects the fields in order, then the diagnosis; cells may be quoted."""
    numeric_indices = literal(
        [index for index, field in enumerate(fields) if field.is_numeric]
    )
    status_expr = f"""CASE
        WHEN size(written) != {len(fields) + 1} THEN 'bad_width'
        WHEN exists({numeric_indices}, place -> {delimited.is_invalid_number("written[place]")}) THEN 'bad_number'
        ELSE 'ok'
    END"""
    tokenized = with_columns(lines, written=delimited.cells("line_text"))
    return _parse_with_status(
        tokenized, status_expr, delimited.value(f"written[{len(fields)}]"), "line_text"
    )


def to_typed_records(
    validated_lines: DataFrame, cohort: Cohort, fields: tuple[Field, ...]
) -> DataFrame:
    """Convert one cohort's valid lines to a raw table with named, typed columns. No cleaning is applied."""
    columns = {
        field.name: (
            try_cast_number(f"cells[{index}]")
            if field.holds_numbers
            else f"cells[{index}]"
        )
        for index, field in enumerate(fields)
    }
    diagnosis_expr = (
        "diagnosis"
        if cohort.diagnosis_type == "string"
        else try_cast_number("diagnosis")
    )
    columns[cohort.diagnosis] = f"try_cast({diagnosis_expr} AS {cohort.diagnosis_type})"
    valid_lines = validated_lines.where(
        f"status = 'ok' AND cohort = {literal(cohort.name)}"
    )
    return project(
        valid_lines, f"{_RECORD_ID} AS record_id", "delivery_id", "line_no", **columns
    )
