"""Idempotent writers for job outputs: a rerun overwrites previous results instead of appending."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from riskloom.frames import create_local_dataframe
from riskloom.sources.files import exists

# RFC 4180 quoting with whitespace trimming disabled, so that any string round-trips unchanged.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def replace_table(frame: DataFrame, path: str) -> DataFrame:
    """Overwrite a Parquet table with the DataFrame and read it back."""
    frame.write.mode("overwrite").parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def replace_partitions(frame: DataFrame, path: str, by: Sequence[str]) -> DataFrame:
    """Dynamically overwrite the partitions present in the DataFrame and read back the full table."""
    frame.write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy(*by).parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def clear_partition(frame: DataFrame, path: str, **partition_values: str) -> None:
    """Truncate a partition that a run covers but produced no rows for, so that no stale rows remain."""
    partition_dir = "/".join(
        f"{column}={value}" for column, value in partition_values.items()
    )
    frame.drop(*partition_values).limit(0).write.mode("overwrite").parquet(
        f"{path}/{partition_dir}"
    )


def overwrite_csv(frame: DataFrame, path: str) -> DataFrame:
    """Write the DataFrame as CSV files with a header and read them back."""
    frame.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
    return frame.sparkSession.read.schema(frame.schema).options(**CSV_OPTIONS).csv(path)


def overwrite_json(frame: DataFrame, path: str) -> None:
    """Write the DataFrame as JSON Lines, including null fields."""
    frame.write.mode("overwrite").json(path, ignoreNullFields=False)


def read_table_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the columns in `schema` from a Parquet table, or return an empty DataFrame if it does not exist."""
    empty_df = create_local_dataframe(spark, [], schema)
    return (
        spark.read.schema(schema).parquet(path).select(*empty_df.columns)
        if exists(spark, path)
        else empty_df
    )
