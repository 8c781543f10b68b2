"""Streaming jobs that update the monitoring tables as predictions arrive.

No watermark is set, because a late prediction must still update the totals for its day. The state holds one
small row per table key, regardless of the number of predictions. Each micro-batch upserts the new totals for
the keys that changed, so replaying a batch does not double count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.monitoring import daily_cohort_metrics, site_totals
from riskloom.sources.keyed import KeyedTable
from riskloom.sources.store import Store
from riskloom.streaming.runner import Pace, read_stream, run_stream


def _upsert_totals(
    totals: DataFrame, store: Store, name: str, keys: Sequence[str], pace: Pace
) -> DataFrame:
    table = KeyedTable(store.spark, store.path(name), keys, version="n_predictions")
    run_stream(totals, store, name, lambda batch_df, _: table.upsert(batch_df), pace)
    return table.read(totals.schema.toNullable().toDDL())


def stream_daily_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Upsert each cohort's daily volume, mean probability, high-risk count and novelty rate into `daily_monitor`."""
    totals = daily_cohort_metrics(read_stream(spark, data_dir, "prediction_log", pace))
    return _upsert_totals(
        totals,
        Store.at(spark, output_dir),
        "daily_monitor",
        ["cohort", "log_date"],
        pace,
    )


def stream_site_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Upsert the running totals and latest prediction for each site and cohort into `site_totals`."""
    totals = site_totals(read_stream(spark, data_dir, "prediction_log", pace))
    return _upsert_totals(
        totals, Store.at(spark, output_dir), "site_totals", ["site_id", "cohort"], pace
    )
