"""Novelty detection jobs. Detectors and their cutoffs are fitted on the train split only, never on test rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from riskloom.cohorts import CohortNames
from riskloom.frames import create_local_dataframe
from riskloom.novelty import proximity
from riskloom.novelty.boundary import LANDMARKS, POOL_ROWS, one_class_boundary
from riskloom.novelty.flags import flag_novel, rank_and_flag
from riskloom.novelty.gaussian import (
    empirical_mahalanobis,
    fit_scatter,
    shrunk_mahalanobis,
)
from riskloom.novelty.isolation import isolation_forest
from riskloom.operators.neighbours import SLACK
from riskloom.plans.preparation import prepare_cohorts
from riskloom.workspace import materialize

_DISTANCE_COLUMNS = (
    "trial AS cohort",
    "record_id",
    "split",
    "score AS distance",
    "cutoff AS distance_cutoff",
    "flagged",
)
_SCORE_COLUMNS = ("record_id", "split", "score", "cutoff", "flagged")


def shrunk_gaussian_fit(
    spark: SparkSession, data_dir: str, cohorts: CohortNames = None
) -> DataFrame:
    """Fit a Gaussian per cohort and return its means, shrunk covariance and precision, one row per matrix entry."""
    entries = []
    for cohort, estimate in fit_scatter(
        prepare_cohorts(spark, data_dir, cohorts)
    ).items():
        shrinkage, precision = estimate.shrinkage, estimate.shrunk().inverse_covariance
        entries += [
            (
                cohort,
                row + 1,
                column + 1,
                estimate.means[row],
                shrinkage,
                covariance,
                precision[row, column],
            )
            for (row, column), covariance in np.ndenumerate(estimate.shrunk_covariance)
        ]
    schema = """cohort string, row_no int, column_no int, feature_mean double, shrinkage double,
        covariance double, inverse_covariance double"""
    return create_local_dataframe(spark, entries, schema)


def mahalanobis_novelty(
    spark: SparkSession, data_dir: str, cohorts: CohortNames = None
) -> DataFrame:
    """Flag patients by Mahalanobis distance under the shrunk covariance, and rank them against the train split."""
    scored_df = rank_and_flag(
        shrunk_mahalanobis(prepare_cohorts(spark, data_dir, cohorts))
    )
    return scored_df.selectExpr(*_DISTANCE_COLUMNS, "novelty_score")


def empirical_mahalanobis_novelty(
    spark: SparkSession, data_dir: str, cohorts: CohortNames = None
) -> DataFrame:
    """Flag patients by Mahalanobis distance under the empirical covariance, even though that matrix is singular."""
    return flag_novel(
        empirical_mahalanobis(prepare_cohorts(spark, data_dir, cohorts))
    ).selectExpr(*_DISTANCE_COLUMNS)


def knn_distance_novelty(
    spark: SparkSession,
    data_dir: str,
    cohort: str = "liver",
    k: int = proximity.DISTANCE_NEIGHBOURS,
    slack: float = SLACK,
) -> DataFrame:
    """Flag patients by mean distance to their `k` nearest neighbours in the train split.

    Neighbour distances are at most 1 + `slack` times the exact ones. Use `slack=0` for an exact but slower search.
    """
    graph = proximity.neighbour_graph(
        prepare_cohorts(spark, data_dir, cohort), k, slack
    )
    return flag_novel(proximity.neighbour_distance(graph, k)).select(*_SCORE_COLUMNS)


def local_outlier_novelty(
    spark: SparkSession,
    data_dir: str,
    cohort: str = "diabetes",
    k: int = proximity.DENSITY_NEIGHBOURS,
    slack: float = SLACK,
) -> DataFrame:
    """Flag patients by local outlier factor (LOF), relative to their `k` nearest neighbours in the train split.

    Neighbour distances are at most 1 + `slack` times the exact ones. Use `slack=0` for an exact but slower search.
    """
    graph = materialize(
        proximity.neighbour_graph(prepare_cohorts(spark, data_dir, cohort), k, slack)
    )
    return flag_novel(proximity.local_outlier_factor(graph)).select(*_SCORE_COLUMNS)


def isolation_forest_novelty(
    spark: SparkSession, data_dir: str, cohort: str = "heart"
) -> DataFrame:
    """Flag patients using an isolation forest fitted on the train split."""
    return flag_novel(
        isolation_forest(prepare_cohorts(spark, data_dir, cohort))
    ).select(*_SCORE_COLUMNS)


def one_class_boundary_novelty(
    spark: SparkSession,
    data_dir: str,
    cohort: str = "heart",
    landmarks: int = LANDMARKS,
    pool_rows: int = POOL_ROWS,
) -> DataFrame:
    """Flag patients using an RBF-kernel one-class SVM whose boundary excludes 2.5% of the train rows.

    Fits on all train rows. The kernel is approximated with `landmarks` points selected from `pool_rows` train rows.
    """
    scored_df = one_class_boundary(
        prepare_cohorts(spark, data_dir, cohort),
        landmarks=landmarks,
        pool_rows=pool_rows,
    )
    return flag_novel(scored_df).select(*_SCORE_COLUMNS)
