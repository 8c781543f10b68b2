"""Jobs that ingest source files into raw cohort tables and quarantine invalid lines."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from riskloom.cohorts import COHORTS, CohortNames, Field, Registry, choose
from riskloom.frames import aggregate, run_concurrently, project, ensure_parallelism
from riskloom.operators.deliveries import (
    validate_csv_lines,
    validate_headerless_lines,
    validate_paired_lines,
    to_typed_records,
)
from riskloom.sources.outputs import clear_partition, replace_partitions, replace_table
from riskloom.sources.records import read_file_lines
from riskloom.sources.store import Store
from riskloom.sources.tables import read_registry, read_table, table_path
from riskloom.workspace import materialize

# The cohort whose files have no header, and its fields in file order. The diagnosis column follows these fields.
HEADERLESS_COHORT = "diabetes"
HEADERLESS_FIELDS = (
    "pregnancies",
    "glucose",
    "blood_pressure",
    "skin_thickness",
    "insulin",
    "bmi",
    "diabetes_pedigree_function",
    "age",
)


def _read_source_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(
        read_table(spark, data_dir, "source_lines"), "delivery_id", "line_no"
    )


def _publish(
    store: Store, source: str, validated_df: DataFrame, registry: Registry
) -> None:
    """Overwrite this source's raw and quarantine partitions for the cohorts in `registry`, and report metrics."""
    tables = {
        name: to_typed_records(validated_df, COHORTS[name], registry[name])
        for name in registry
        if name in COHORTS
    }
    invalid_df = validated_df.where("status != 'ok'").drop("cells", "diagnosis")
    quarantine_path = store.path(f"quarantine/source={source}")
    write_tasks = [partial(replace_partitions, invalid_df, quarantine_path, ["cohort"])]
    for name, records_df in tables.items():
        path = table_path(store.path("raw"), COHORTS[name].table)
        write_tasks.append(
            partial(replace_table, records_df, f"{path}/source={source}")
        )
    counts = run_concurrently(
        store.spark,
        [
            aggregate(validated_df, ["cohort", "status"], n="count(*)").collect,
            *write_tasks,
        ],
    )[0]
    for name, records_df in tables.items():
        status_counts = {row.status: row.n for row in counts if row.cohort == name}
        metrics = {
            "n_rows": status_counts.pop("ok", 0),
            "n_columns": len(records_df.columns),
            "set_aside": status_counts,
        }
        if not status_counts:
            clear_partition(invalid_df, quarantine_path, cohort=COHORTS[name].name)
        store.report(f"ingest_{source}_{name}", metrics)


def ingest_paired_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cohorts: CohortNames = None,
) -> DataFrame:
    """Join feature files to their diagnosis files by line number.

    Writes `raw/COHORT_records.parquet` and `quarantine`. Returns every line with its validation status, plus
    the raw cells and diagnosis for valid lines.
    """
    registry = read_registry(spark, data_dir)
    registry = {name: registry[name] for name in choose("cohort", cohorts, registry)}
    validated_df = materialize(
        validate_paired_lines(_read_source_lines(spark, data_dir), registry)
    )
    _publish(Store.at(spark, output_dir), "paired", validated_df, registry)
    return validated_df.select(
        "delivery_id", "cohort", "line_no", "status", "cells", "diagnosis"
    )


def ingest_headerless_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the headerless diabetes files using predefined column names.

    Writes `raw/diabetes_records.parquet` and `quarantine`. Returns every non-empty line with its validation
    status, plus the parsed values for valid lines.
    """
    lines_df = _read_source_lines(spark, data_dir)
    validated_df = materialize(
        validate_headerless_lines(lines_df, HEADERLESS_COHORT, len(HEADERLESS_FIELDS))
    )
    fields = tuple(
        Field(name, position, name, is_numeric=True)
        for position, name in enumerate(HEADERLESS_FIELDS, 1)
    )
    _publish(
        Store.at(spark, output_dir),
        "headerless",
        validated_df,
        {HEADERLESS_COHORT: fields},
    )
    column_names = [*HEADERLESS_FIELDS, COHORTS[HEADERLESS_COHORT].diagnosis]
    column_exprs = {
        name: f"double(cells[{index}])" for index, name in enumerate(column_names)
    }
    return project(validated_df, "delivery_id", "line_no", "status", **column_exprs)


def ingest_csv_files(
    spark: SparkSession,
    data_dir: str,
    path: str,
    cohort: str,
    output_dir: str | None = None,
) -> DataFrame:
    """Ingest one cohort's CSV files. Columns must be its fields in registry order, followed by the diagnosis.

    Writes `raw/COHORT_records.parquet` and `quarantine`; header lines are also quarantined. Returns every non-empty
    line with its validation status, plus the raw cells and diagnosis for valid lines.
    """
    registry = read_registry(spark, data_dir)
    fields = registry[choose("cohort", cohort, registry)[0]]
    validated_df = materialize(
        validate_csv_lines(read_file_lines(spark, path, cohort), fields)
    )
    _publish(Store.at(spark, output_dir), "csv", validated_df, {cohort: fields})
    return validated_df.select("line_text", "status", "cells", "diagnosis")
