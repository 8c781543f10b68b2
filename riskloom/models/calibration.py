"""Fit a bundle's conformal interval, threshold and novelty detector on training rows, and persist their tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from riskloom.frames import (
    aggregate,
    run_concurrently,
    with_columns,
    create_local_dataframe,
    project,
    union,
)
from riskloom.functions.literals import literal
from riskloom.models.bundle import Bundles, NoveltyDetector
from riskloom.novelty.gaussian import fit_scatter, score_distances
from riskloom.operators.conformal import RESIDUAL, compute_half_widths
from riskloom.operators.designs import Design
from riskloom.operators.metrics import score_curve
from riskloom.operators.ranking import quantile, rank_values
from riskloom.operators.thresholds import youden_thresholds
from riskloom.settings import NOVELTY_QUANTILE

# Schemas for each training row's out-of-fold residual, and each distinct training distance with its count and rank.
BUNDLE_TABLES = {
    "residuals": "record_id bigint, fold int, target int, probability double, residual double, cohort string",
    "distances": "value double, copies bigint, copies_through bigint, copies_total bigint, cohort string",
}


def read_bundle_table(spark: SparkSession, bundles: Bundles, name: str) -> DataFrame:
    """Read one of the `BUNDLE_TABLES` as a union over the bundles, skipping those without tables."""
    cohort_dfs = [
        spark.read.schema(BUNDLE_TABLES[name])
        .parquet(f"{bundle.tables}/{name}")
        .where(f"cohort = {literal(cohort)}")
        for cohort, bundle in bundles.items()
        if bundle.tables
    ]
    return union(cohort_dfs or [create_local_dataframe(spark, [], BUNDLE_TABLES[name])])


def _write_table(rows: DataFrame, folder: str, name: str) -> DataFrame:
    fields = [field.split() for field in BUNDLE_TABLES[name].split(", ")]
    typed_df = project(
        rows,
        **{column: f"CAST({column} AS {data_type})" for column, data_type in fields},
    )
    typed_df.write.partitionBy("cohort").parquet(f"{folder}/{name}")
    return rows.sparkSession.read.schema(BUNDLE_TABLES[name]).parquet(
        f"{folder}/{name}"
    )


def fit_detectors(design: Design, folders: Sequence[str]) -> dict[str, NoveltyDetector]:
    """Fit a classifier-independent novelty detector per cohort, and write the training distances to each folder."""
    gaussians = {
        name: scatter.shrunk() for name, scatter in fit_scatter(design).items()
    }
    ranked_df = rank_values(
        score_distances(design.with_rows(design.train_rows), gaussians),
        ["cohort"],
        "score",
    )
    for folder in folders:
        ranked_df = _write_table(ranked_df, folder, "distances")
    cutoffs_df = aggregate(ranked_df, ["cohort"], cutoff=quantile(NOVELTY_QUANTILE))
    return {
        cohort: NoveltyDetector(gaussians[cohort], cutoff)
        for cohort, cutoff in cutoffs_df.collect()
    }


def with_alpha(spark: SparkSession, bundles: Bundles, alpha: float) -> Bundles:
    """Return the bundles with 1 - alpha conformal intervals. Bundles without stored residuals are unchanged."""
    if not 0 < alpha < 1:
        raise ValueError("alpha must lie between 0 and 1.")
    widths = compute_half_widths(
        read_bundle_table(spark, bundles, "residuals"), ["cohort"], alpha
    ).collect()
    return bundles | {
        name: replace(bundles[name], conformal_alpha=alpha, half_width=width)
        for name, width in widths
    }


def calibrate(
    bundles: Bundles, oof_df: DataFrame, alpha: float, folder: str
) -> Bundles:
    """Set conformal intervals and thresholds from out-of-fold predictions, and write the residuals to a new folder."""
    spark, bundles = oof_df.sparkSession, {
        name: replace(bundle, tables=folder) for name, bundle in bundles.items()
    }
    residuals_df = _write_table(
        with_columns(oof_df, residual=RESIDUAL), folder, "residuals"
    )
    conformalized, thresholds = run_concurrently(
        spark,
        [
            lambda: with_alpha(spark, bundles, alpha),
            lambda: youden_thresholds(
                score_curve(residuals_df, ["cohort"]), ["cohort"]
            ).collect(),
        ],
    )
    calibrated = {
        row.cohort: replace(
            conformalized[row.cohort], decision_threshold=row.decision_threshold
        )
        for row in thresholds
    }
    return bundles | calibrated
