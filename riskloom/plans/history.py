"""Jobs that store, export, monitor and report on the prediction history.

Jobs read the consolidated `prediction_log` table by default. If `history_dir` is set to a serving job's output
directory, they read that job's history instead.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from riskloom.frames import (
    aggregate,
    run_concurrently,
    with_columns,
    project,
    ensure_parallelism,
)
from riskloom.functions.literals import is_in
from riskloom.models.bundle import Bundles
from riskloom.operators import monitoring, reports
from riskloom.plans.serving import serve_forms
from riskloom.sources.history import PredictionHistory
from riskloom.sources.outputs import overwrite_csv, replace_table
from riskloom.sources.store import Store
from riskloom.sources.tables import ADDED_LOG_COLUMNS, read_registry, read_table
from riskloom.workspace import materialize

# Avoid timestamp formatting functions: they convert through the session time zone, which can have DST gaps.
_ISO_TIME = """concat(
    replace(substring_index(string(logged_at), '.', 1), ' ', 'T'),
    '.', rpad(split_part(string(logged_at), '.', 2), 6, '0'), '+00:00')"""
HAS_LEGACY_SCHEMA = " AND ".join(f"{name} IS NULL" for name in ADDED_LOG_COLUMNS)


def _read_log(
    spark: SparkSession,
    data_dir: str,
    history_dir: str | None,
    cohorts: Collection[str] = (),
) -> DataFrame:
    if history_dir is None:
        log_df = read_table(spark, data_dir, "prediction_log")
        return log_df.where(is_in("cohort", cohorts)) if cohorts else log_df
    Store.at(spark, history_dir).require("history", made_by="serving")
    history_df = open_history(spark, history_dir).read(cohorts)
    missing_columns = {
        name: f"CAST(NULL AS {dtype})"
        for name, dtype in ADDED_LOG_COLUMNS.items()
        if name not in history_df.columns
    }
    return project(history_df, "*", **missing_columns)


def open_history(spark: SparkSession, output_dir: str | None) -> PredictionHistory:
    """Open the prediction history that serving jobs write under `output_dir`."""
    return PredictionHistory(spark, Store.at(spark, output_dir).path("history"))


def migrate_and_append(
    history: PredictionHistory, predictions_df: DataFrame
) -> DataFrame:
    """Migrate the history to the current schema and append any new predictions. This operation is idempotent.

    Returns summary statistics for the updated history, grouped by cohort and schema version (old or new).
    """
    history.migrate()
    history.append(predictions_df)
    return aggregate(
        with_columns(history.read(), layout=f"if({HAS_LEGACY_SCHEMA}, 'old', 'new')"),
        ["cohort", "layout"],
        n_rows="count(*)",
        n_ids="count(DISTINCT prediction_id)",
        n_banded="count(probability_low, probability_high)",
        n_flagged="count_if(out_of_distribution = 1)",
        mean_probability="avg(probability)",
        mean_threshold="avg(decision_threshold)",
        mean_novelty="avg(novelty_score)",
        input_bytes="sum(octet_length(patient_input))",
    )


def append_to_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the prediction log to `history`, creating or migrating the table as needed, and return a summary."""
    return migrate_and_append(
        open_history(spark, output_dir), read_table(spark, data_dir, "prediction_log")
    )


def clear_cohort(history: PredictionHistory, cohort: str | None) -> DataFrame:
    """Delete one cohort's predictions from the history, or all predictions if `cohort` is None.

    Returns each cohort's row count before the delete, and its row count, site count and latest timestamp after.
    """
    before_df = materialize(aggregate(history.read(), ["cohort"], n_before="count(*)"))
    history.clear(cohort)
    after_df = aggregate(
        history.read(),
        ["cohort"],
        n_after="count(*)",
        n_sites_after="count(DISTINCT site_id)",
        newest_after="max(logged_at)",
    )
    return before_df.join(after_df, "cohort", "left").fillna(0)


def _export(log_df: DataFrame, store: Store) -> DataFrame:
    return overwrite_csv(
        with_columns(monitoring.rank_by_recency(log_df), logged_at=_ISO_TIME),
        store.path("export"),
    )


def history_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cohorts: Collection[str] = ("heart", "ckd"),
    with_inputs: bool = True,
    history_dir: str | None = None,
) -> DataFrame:
    """Export predictions for `cohorts` (all cohorts if empty) as CSV, by site and newest first.

    Writes all log columns to `export`, omitting `patient_input` for display if `with_inputs` is False. Returns
    the main columns, read back from the CSV.
    """
    log_df = _read_log(spark, data_dir, history_dir, cohorts)
    exported_df = _export(
        log_df if with_inputs else log_df.drop("patient_input"),
        Store.at(spark, output_dir),
    )
    # The log's string columns are never null, but the CSV reader parses empty strings as null.
    return exported_df.fillna("").selectExpr(
        *("prediction_id", "site_id", "row_no", "logged_at AS logged_at_text"),
        *("cohort", "probability", "risk_level", "out_of_distribution"),
        *(["patient_input"] if with_inputs else []),
    )


def history_dashboard(
    spark: SparkSession, data_dir: str, history_dir: str | None = None
) -> DataFrame:
    """Compute the monitoring dashboard's summary metrics and risk distribution, per cohort and overall."""
    return monitoring.summary_metrics(_read_log(spark, data_dir, history_dir))


def history_daily_trend(
    spark: SparkSession, data_dir: str, history_dir: str | None = None
) -> DataFrame:
    """Compute daily trends in predicted probability and out-of-distribution rate for each site."""
    return monitoring.daily_site_trend(_read_log(spark, data_dir, history_dir))


def serve_and_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cohorts: Collection[str] = (),
    bundles: Bundles | None = None,
) -> DataFrame:
    """Score form submissions, append them to `history`, and summarise the full history by cohort and day.

    Also writes `dashboard` and `daily_trend` for the full history, and `export` for `cohorts` (all if empty).
    """
    store = Store.at(spark, output_dir)
    serve_forms(store, data_dir, bundles)
    history = open_history(spark, store.root)
    history_df = history.read(with_origin=True)
    export_df = history.read(cohorts)
    run_concurrently(
        spark,
        [
            lambda: replace_table(
                monitoring.summary_metrics(history_df), store.path("dashboard")
            ),
            lambda: replace_table(
                monitoring.daily_site_trend(history_df), store.path("daily_trend")
            ),
            lambda: _export(export_df, store),
        ],
    )
    return monitoring.daily_summary_metrics(history_df)


def patient_report_summary(
    spark: SparkSession, data_dir: str, history_dir: str | None = None
) -> DataFrame:
    """Generate the patient report's summary text for each logged prediction."""
    return reports.format_summaries(
        ensure_parallelism(_read_log(spark, data_dir, history_dir), "prediction_id")
    )


def patient_report_inputs(
    spark: SparkSession, data_dir: str, history_dir: str | None = None
) -> DataFrame:
    """Format each logged patient input as report rows with labels, captions and units."""
    inputs_df = _read_log(spark, data_dir, history_dir).select(
        "prediction_id", "cohort", "patient_input"
    )
    return reports.format_inputs(
        ensure_parallelism(inputs_df, "prediction_id"), read_registry(spark, data_dir)
    )
