"""Readers for the raw, labelled patient tables."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from riskloom.cohorts import Cohort, CohortNames, Field, Layout, select_cohorts
from riskloom.frames import run_concurrently, project
from riskloom.functions.literals import literal
from riskloom.sources.tables import read_registry, table_path

# Offset well above real delivery IDs, so that records from both sources can share a table without collisions.
FIRST_FILE_DELIVERY_ID = 2**38


@dataclass(frozen=True)
class RawCohort:
    layout: Layout
    rows: DataFrame


def build_raw_cohort(
    cohort: Cohort, fields: tuple[Field, ...], df: DataFrame
) -> RawCohort:
    """Pair a table with its registry fields, raising ValueError if a declared column is missing or mistyped."""
    if not fields:
        raise ValueError(
            f"The registry declares no fields for the cohort {cohort.name}."
        )
    column_types = dict(df.dtypes)
    required_columns = {
        "record_id",
        cohort.diagnosis,
        *(field.name for field in fields),
    }
    if missing_columns := sorted(required_columns.difference(column_types)):
        raise ValueError(
            f"The table {cohort.table} lacks declared columns: {', '.join(missing_columns)}."
        )
    text_columns = tuple(
        name for name, data_type in column_types.items() if data_type == "string"
    )
    if mistyped_columns := [
        field.name
        for field in fields
        if field.is_numeric and field.name in text_columns
    ]:
        raise ValueError(
            f"The table {cohort.table} stores numeric fields as text: {', '.join(mistyped_columns)}."
        )
    integer_columns = tuple(
        name for name, data_type in column_types.items() if data_type.endswith("int")
    )
    return RawCohort(Layout(cohort, fields, text_columns, integer_columns), df)


def read_raw_cohorts(
    spark: SparkSession,
    data_dir: str,
    cohorts: CohortNames = None,
    records_dir: str | None = None,
) -> list[RawCohort]:
    """Read the selected cohorts' tables from `records_dir`, which defaults to the registry's `data_dir`."""
    selected_cohorts = select_cohorts(cohorts)

    def read_cohort_table(cohort: Cohort) -> DataFrame:
        return spark.read.parquet(table_path(records_dir or data_dir, cohort.table))

    readers = [
        partial(read_registry, spark, data_dir),
        *(partial(read_cohort_table, cohort) for cohort in selected_cohorts),
    ]
    registry, *tables = run_concurrently(spark, readers)
    return [
        build_raw_cohort(cohort, registry.get(cohort.name, ()), df)
        for cohort, df in zip(selected_cohorts, tables)
    ]


def read_file_lines(spark: SparkSession, path: str, cohort: str) -> DataFrame:
    """Read non-empty lines from text files, assigning line numbers and one delivery ID per input partition."""
    return project(
        spark.read.text(path).where("value != ''"),
        delivery_id=f"{FIRST_FILE_DELIVERY_ID} + spark_partition_id()",
        cohort=literal(cohort),
        line_no=f"int(monotonically_increasing_id() % {2**31})",
        line_text="value",
    )
