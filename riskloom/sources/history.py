"""History of served predictions, stored as a partitioned Parquet table in the session catalog."""

from __future__ import annotations

import hashlib
from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.frames import aggregate, with_columns, project
from riskloom.functions.literals import literal, is_in
from riskloom.sources.files import (
    exists,
    qualify_path,
    read_json_document,
    write_json_document,
)
from riskloom.sources.tables import LOG_COLUMNS, to_ddl

_PARTITION_COLUMNS = {"cohort_key": "string", "log_month": "int"}
# Served requests and ingested logs have independent ID sequences, so `is_served` records each row's origin.
HISTORY_COLUMNS = LOG_COLUMNS | {"is_served": "boolean"}
# Rows that predate `is_served` may have either origin, so they are matched on ID and timestamp alone.
_ALREADY_STORED_CONDITION = "prediction_id = known_id AND logged_at = known_at AND coalesce(is_served = known_served, true)"


def _cohort_key_sql(cohort: str) -> str:
    """Return a SQL expression that maps any cohort name to a partition value that is safe on any file system."""
    return f"if({cohort} RLIKE {literal(r'^[a-z][a-z0-9_]{0,39}\z')}, {cohort}, concat('0', md5({cohort})))"


class PredictionHistory:
    """Prediction history table at a given location, partitioned by cohort and month. Assumes a single writer.

    The schema is also stored in a sidecar file, so a session whose catalog does not contain the table can
    register it without scanning every data file.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        columns: Mapping[str, str] = HISTORY_COLUMNS,
    ):
        """Open the history table, creating it with the given columns if it does not exist."""
        location = qualify_path(spark, location)
        self._spark = spark
        self._layout_path = f"{location}/_columns.json"
        self.table = (
            f"prediction_history_{hashlib.sha256(location.encode()).hexdigest()[:16]}"
        )
        is_new = not exists(spark, self._layout_path)
        if is_new:
            write_json_document(spark, self._layout_path, dict(columns))
        self.columns: dict[str, str] = read_json_document(spark, self._layout_path)
        spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {self.table} ({to_ddl(self.columns | _PARTITION_COLUMNS)})
            USING parquet OPTIONS (partitionOverwriteMode 'static')
            PARTITIONED BY (cohort_key, log_month) LOCATION {literal(location)}"""
        )
        if not is_new:
            spark.catalog.recoverPartitions(self.table)

    def migrate(self) -> list[str]:
        """Add any missing columns from the current schema and return their names. No data files are rewritten."""
        catalog_columns = self._spark.table(self.table).columns
        if unregistered_columns := {
            name: data_type
            for name, data_type in HISTORY_COLUMNS.items()
            if name not in catalog_columns
        }:
            self._spark.sql(
                f"ALTER TABLE {self.table} ADD COLUMNS ({to_ddl(unregistered_columns)})"
            )
        added_columns = {
            name: data_type
            for name, data_type in HISTORY_COLUMNS.items()
            if name not in self.columns
        }
        if added_columns:
            self.columns |= added_columns
            write_json_document(self._spark, self._layout_path, self.columns)
        return list(added_columns)

    def append(self, predictions_df: DataFrame) -> None:
        """Append predictions that are not already stored, so retries are idempotent. The input must be deduplicated.

        A replayed prediction keeps its cohort and timestamp, so the duplicate check scans only the cohorts, months
        and ID range of the incoming rows.
        """
        if missing_columns := [
            name
            for name in LOG_COLUMNS
            if name in predictions_df.columns and name not in self.columns
        ]:
            raise ValueError(
                f"The history lacks the columns {', '.join(missing_columns)}. Migrate it first."
            )
        incoming_df = with_columns(
            predictions_df,
            cohort_key=_cohort_key_sql("cohort"),
            log_month="year(logged_at) * 100 + month(logged_at)",
        )
        incoming_df = (
            incoming_df
            if "is_served" in incoming_df.columns
            else with_columns(incoming_df, is_served="false")
        )
        if self._spark.sql(f"SHOW PARTITIONS {self.table}").take(1):
            origin_expr = "is_served" if "is_served" in self.columns else "NULL"
            existing_keys_df = project(
                self._near(incoming_df),
                known_id="prediction_id",
                known_at="logged_at",
                known_served=origin_expr,
            )
            incoming_df = incoming_df.join(
                existing_keys_df, F.expr(_ALREADY_STORED_CONDITION), "left_anti"
            )
        insert_df = incoming_df.select(*self.columns, *_PARTITION_COLUMNS)
        insert_df.hint("rebalance", *_PARTITION_COLUMNS).write.insertInto(self.table)

    def _near(self, incoming_df: DataFrame) -> DataFrame:
        id_ranges = aggregate(
            incoming_df,
            _PARTITION_COLUMNS,
            low="min(prediction_id)",
            high="max(prediction_id)",
        ).collect()
        min_id = min((row.low for row in id_ranges), default=0)
        max_id = max((row.high for row in id_ranges), default=0)
        partition_filter = " AND ".join(
            is_in(column, {row[column] for row in id_ranges})
            for column in _PARTITION_COLUMNS
        )
        return self._stored().where(
            f"{partition_filter} AND prediction_id BETWEEN {min_id} AND {max_id}"
        )

    def _stored(self) -> DataFrame:
        self._spark.catalog.refreshTable(self.table)
        return self._spark.table(self.table)

    def read(
        self, cohorts: Collection[str] = (), with_origin: bool = False
    ) -> DataFrame:
        """Read predictions for the given cohorts (all by default). Partition pruning skips other cohorts' files."""
        df = self._stored()
        if cohorts:
            df = df.where(
                f"cohort_key IN ({', '.join(_cohort_key_sql(literal(name)) for name in cohorts)})"
            )
        return df.select(
            [name for name in self.columns if with_origin or name != "is_served"]
        )

    def clear(self, cohort: str | None = None) -> None:
        """Delete predictions for one cohort (all by default) by overwriting their partitions with an empty result."""
        partition_spec = "cohort_key"
        if cohort is not None:
            partition_spec += " = " + literal(
                self._spark.sql(f"VALUES ({_cohort_key_sql(literal(cohort))})").first()[
                    0
                ]
            )
        placeholder_exprs = (
            [f"CAST(NULL AS {data_type})" for data_type in self.columns.values()]
            + ["''"] * (cohort is None)
            + ["0"]
        )
        self._spark.sql(
            f"INSERT OVERWRITE {self.table} PARTITION ({partition_spec}, log_month) SELECT {', '.join(placeholder_exprs)} WHERE false"
        )
