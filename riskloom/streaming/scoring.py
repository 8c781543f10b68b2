"""Streaming jobs that score forms and uploads. Both are stateless, so late data is never dropped."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from riskloom.frames import aggregate, with_columns, ensure_parallelism, union
from riskloom.models.bundle import Bundles
from riskloom.operators import uploads
from riskloom.plans.serving import serve_and_log, read_registry_and_bundles
from riskloom.sources.files import exists
from riskloom.sources.history import PredictionHistory
from riskloom.sources.outputs import read_table_or_empty, replace_table
from riskloom.sources.store import Store
from riskloom.streaming.runner import Pace, read_stream, run_stream
from riskloom.workspace import materialize

_RECEIPT_SCHEMA = """upload_id bigint, site_id bigint, status string, n_scored bigint,
    n_low bigint, n_moderate bigint, n_high bigint, n_out_of_distribution bigint"""


def _append_rejections(refused: DataFrame, path: str) -> None:
    """Append rejections not yet stored. Duplicates share a timestamp, so only the batch's months are scanned."""
    spark = refused.sparkSession
    refused = with_columns(
        refused, month="year(submitted_at) * 100 + month(submitted_at)"
    )
    id_ranges = aggregate(
        refused, ["month"], lowest="min(request_id)", highest="max(request_id)"
    ).collect()
    existing_ids = [
        spark.read.schema("request_id bigint")
        .parquet(month_dir)
        .where(f"request_id BETWEEN {min_id} AND {max_id}")
        for month, min_id, max_id in id_ranges
        if exists(spark, month_dir := f"{path}/month={month}")
    ]
    new_rejections = (
        refused.join(union(existing_ids), "request_id", "left_anti")
        if existing_ids
        else refused
    )
    new_rejections.hint("rebalance", "month").write.mode("append").partitionBy(
        "month"
    ).parquet(path)


def stream_score_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    bundles: Bundles | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Score incoming form submissions, log each to `history` exactly once, and return that table.

    Requests are deduplicated against the history itself, so duplicates are detected however late they arrive.
    Rejected requests are written to `refused_requests` with the rejection reason, also exactly once.
    """
    store = Store.at(spark, output_dir)
    registry_and_bundles = read_registry_and_bundles(spark, data_dir, bundles)
    history = PredictionHistory(spark, store.path("history"))
    history.migrate()
    write_rejections = partial(_append_rejections, path=store.path("refused_requests"))

    def serve_batch(batch_df: DataFrame, _: int) -> None:
        serve_and_log(
            ensure_parallelism(batch_df, "request_id"),
            *registry_and_bundles,
            history,
            write_rejections,
        )

    run_stream(
        read_stream(spark, data_dir, "form_requests", pace),
        store,
        "requests",
        serve_batch,
        pace,
    )
    return history.read().selectExpr(
        *(
            "prediction_id AS request_id",
            "site_id",
            "logged_at",
            "cohort",
            "probability",
            "probability_low",
        ),
        *(
            "probability_high",
            "predicted_label",
            "risk_level",
            "out_of_distribution",
            "novelty_score",
        ),
    )


def stream_upload_summaries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    bundles: Bundles | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Validate and score incoming uploads, and return `receipts`, which has one summary row per upload.

    Scored rows are written to `upload_scores`. Each micro-batch writes its own partition of both tables and
    overwrites it on retry.
    """
    store, (registry, bundles) = Store.at(spark, output_dir), read_registry_and_bundles(
        spark, data_dir, bundles
    )

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        validated = materialize(
            uploads.validate(ensure_parallelism(batch_df, "upload_id"), registry)
        )
        scored = replace_table(
            uploads.score_rows(validated, bundles),
            store.path(f"upload_scores/batch_id={batch_id}"),
        )
        replace_table(
            uploads.summarise_uploads(validated, scored),
            store.path(f"receipts/batch_id={batch_id}"),
        )

    run_stream(
        read_stream(spark, data_dir, "batch_uploads", pace),
        store,
        "uploads",
        score_batch,
        pace,
    )
    return read_table_or_empty(spark, store.path("receipts"), _RECEIPT_SCHEMA)
