"""Validate, score and export uploaded CSV files, each of which has its own header."""

from __future__ import annotations

from pyspark.sql import DataFrame

from riskloom.cohorts import Registry
from riskloom.frames import aggregate, with_columns, with_columns_no_inline, project
from riskloom.functions import delimited
from riskloom.functions.literals import array, literal, lookup, is_in
from riskloom.functions.rates import risk_counts
from riskloom.models.bundle import Bundles, get_preparations
from riskloom.operators.encoding import encode_texts, input_positions
from riskloom.operators.serving import with_predictions

SCORE_COLUMNS = (
    "probability",
    "probability_low",
    "probability_high",
    "predicted_label",
    "risk_level",
    "out_of_distribution",
)

# Row-level error codes, in increasing severity. The most severe error in a file determines its status.
_NO_FAULT, _BAD_NUMBER, _TOO_WIDE = range(3)


def validate(uploads_df: DataFrame, registry: Registry) -> DataFrame:
    """Validate each upload, adding `status`, `missing_columns`, `n_rows`, `header` and the data `records`.

    A file is accepted or rejected as a whole. All transformations are row-wise, so no shuffle is needed.
    """
    required_cols = {
        cohort: [field.name for field in fields] for cohort, fields in registry.items()
    }
    numeric_cols = {
        cohort: [field.name for field in fields if field.is_numeric]
        for cohort, fields in registry.items()
    }
    df = with_columns(
        uploads_df,
        csv_text=delimited.strip_byte_order_mark("csv_text"),
        required=lookup("cohort", required_cols, "array<string>"),
    )
    df = with_columns(df, written=delimited.split_records("csv_text")).drop("csv_text")
    df = with_columns(
        df,
        header=delimited.cells("get(written, 0)"),
        records="slice(written, 2, array_size(written))",
    )
    positions = f"transform({lookup('cohort', numeric_cols, 'array<string>')}, name -> int(array_position(header, name)) - 1)"
    df = with_columns(
        df,
        lacking="sort_array(array_except(required, header))",
        number_places=positions,
    )
    row_error = f"""CASE
        WHEN size(cells) > size(header) THEN {_TOO_WIDE}
        WHEN exists(number_places, place -> {delimited.is_invalid_number("get(cells, place)")}) THEN {_BAD_NUMBER}
        ELSE {_NO_FAULT}
    END"""
    parsed_rows = f"transform(records, record -> {delimited.cells('record')})"
    df = with_columns(
        df,
        fault=f"if(number_places IS NULL, NULL, array_max(transform({parsed_rows}, cells -> {row_error})))",
    )
    status = f"""CASE
        WHEN required IS NULL THEN 'unknown_cohort'
        WHEN header IS NULL OR fault = {_TOO_WIDE} THEN 'unreadable'
        WHEN size(lacking) > 0 THEN 'missing_columns'
        WHEN size(records) = 0 THEN 'no_rows'
        WHEN fault = {_BAD_NUMBER} THEN 'bad_number'
        ELSE 'ok'
    END"""
    return project(
        with_columns_no_inline(df, status=status),
        *("upload_id", "site_id", "cohort", "header", "records", "status"),
        missing_columns="if(status = 'missing_columns', lacking, array())",
        n_rows="if(status IN ('unknown_cohort', 'unreadable'), NULL, bigint(size(records)))",
    )


def score_rows(validated_df: DataFrame, bundles: Bundles) -> DataFrame:
    """Score every data row of the accepted uploads. `record` is the original row, padded to the header width."""
    accepted_df = validated_df.where(f"status = 'ok' AND {is_in('cohort', bundles)}")
    positions = input_positions("header", get_preparations(bundles))
    files_df = project(
        accepted_df, "upload_id", "cohort", "records", width="size(header)", **positions
    )
    rows_df = project(
        files_df,
        "upload_id",
        "cohort",
        "width",
        *positions,
        "posexplode(records) AS (row_index, record)",
    )
    rows_df = with_columns(
        rows_df,
        cells=f"transform({delimited.cells('record')}, cell -> {delimited.value('cell')})",
    )
    patients_df = project(
        encode_texts(rows_df, "cells", get_preparations(bundles)),
        "upload_id",
        "cohort",
        "features",
        row_no="row_index + 1",
        record="concat(record, repeat(',', width - size(cells)))",
    )
    return with_predictions(patients_df, bundles).select(
        "upload_id", "row_no", "cohort", *SCORE_COLUMNS, "record"
    )


def get_rejected_uploads(validated_df: DataFrame, bundles: Bundles) -> DataFrame:
    """Return the uploads that cannot be scored, with the rejection reason."""
    return project(
        validated_df.where(f"status != 'ok' OR NOT {is_in('cohort', bundles)}"),
        *("upload_id", "site_id", "cohort", "missing_columns"),
        reason="if(status = 'ok', 'no_model', status)",
    )


def summarise_uploads(validated_df: DataFrame, scored_df: DataFrame) -> DataFrame:
    """Return one row per upload with its status and its scored, per-risk-level and out-of-distribution row counts."""
    counts = {"n_scored": "count(*)", **risk_counts()}
    counts_df = aggregate(
        scored_df,
        ["upload_id"],
        **counts,
        n_out_of_distribution="sum(int(out_of_distribution))",
    )
    return (
        validated_df.select("upload_id", "site_id", "status")
        .join(counts_df, "upload_id", "left")
        .fillna(0, list(counts))
    )


def build_csv_exports(validated_df: DataFrame, scored_df: DataFrame) -> DataFrame:
    """Serialise each scored upload back to `csv_text`, appending the scores to its original columns.

    Score columns that an uncalibrated model cannot produce are omitted. Each group collects the rows of only
    one file, which already fit in a single value on input.
    """
    score_values = array(
        delimited.format_csv_cell(f"string({name})") for name in SCORE_COLUMNS
    )
    score_names = array(
        f"if(count({name}) > 0, {literal(name)}, NULL)" for name in SCORE_COLUMNS
    )
    bodies_df = aggregate(
        with_columns(scored_df, line=f"concat_ws(',', record, {score_values})"),
        ["upload_id"],
        score_names=score_names,
        lines="sort_array(collect_list((row_no, line))).line",
    )
    header = f"concat_ws(',', transform(header, name -> {delimited.format_csv_cell('name')}), score_names)"
    return project(
        validated_df.select("upload_id", "site_id", "header").join(
            bodies_df, "upload_id"
        ),
        "upload_id",
        "site_id",
        csv_text=f"concat_ws(char(10), {header}, lines, '')",
    )
