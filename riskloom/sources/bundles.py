"""Read the deployed linear models from the `model_bundles` table."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Row, SparkSession

from riskloom.frames import collect_bounded, with_columns
from riskloom.functions.literals import literal
from riskloom.models.bundle import Bundle, Bundles, NoveltyDetector
from riskloom.models.linear import LinearModel
from riskloom.novelty.gaussian import Gaussian
from riskloom.operators.conformal import conformal_rank
from riskloom.operators.encoding import FeatureRule, Preparation
from riskloom.settings import CONFORMAL_ALPHA, DEFAULT_THRESHOLD, NOVELTY_QUANTILE
from riskloom.sources.tables import read_table

# Bundles are sent to every task, so their count and the size of their only large array are validated on read.
MAX_BUNDLES = 100
MAX_DISTANCES = 1_000_000


def read_bundles(spark: SparkSession, data_dir: str) -> Bundles:
    """Read each cohort's deployed bundle, using defaults for fields missing from older or uncalibrated bundles."""
    alpha_expr = f"coalesce(conformal_alpha, {literal(CONFORMAL_ALPHA)})"
    error_message = literal(
        f"A bundle holds more than {MAX_DISTANCES:,} novelty distances."
    )
    bundles_df = with_columns(
        read_table(spark, data_dir, "model_bundles"),
        conformal_alpha=alpha_expr,
        half_width=f"get(sort_array(residuals), int({conformal_rank('array_size(residuals)', alpha_expr)}) - 1)",
        novelty=f"if(array_size(novelty.distances) > {MAX_DISTANCES}, raise_error({error_message}), novelty)",
    )
    return {
        row.cohort: _row_to_bundle(row)
        for row in collect_bounded(bundles_df.drop("residuals"), MAX_BUNDLES, "bundles")
    }


def _row_to_bundle(row: Row) -> Bundle:
    rules = tuple(
        FeatureRule(
            feature.feature,
            feature.kind,
            feature.fill_value,
            feature.lower_bound,
            feature.upper_bound,
            tuple(feature.categories or ()),
        )
        for feature in row.features
    )
    return Bundle(
        cohort=row.cohort,
        display_name=row.display_name,
        positive_label=row.positive_label,
        negative_label=row.negative_label,
        preparation=Preparation(rules),
        model=LinearModel(
            np.array([feature.weight for feature in row.features]), row.intercept
        ),
        decision_threshold=row.decision_threshold or DEFAULT_THRESHOLD,
        conformal_alpha=row.conformal_alpha,
        half_width=row.half_width,
        detector=_build_novelty_detector(row.novelty) if row.novelty else None,
        background=np.array(row.background),
    )


def _build_novelty_detector(novelty: Row) -> NoveltyDetector:
    distances = np.sort(novelty.distances)
    gaussian = Gaussian(np.array(novelty.center), np.array(novelty.inverse_covariance))
    return NoveltyDetector(
        gaussian, float(np.quantile(distances, NOVELTY_QUANTILE)), distances
    )
