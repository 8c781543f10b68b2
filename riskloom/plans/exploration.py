"""Exploratory analysis of the cleaned cohorts, before imputation or clipping."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.cohorts import CohortNames
from riskloom.operators import profiling
from riskloom.operators.cleaning import by_storage
from riskloom.plans.cleaning import load_clean_cohorts


def column_profile(
    spark: SparkSession, data_dir: str, cohorts: CohortNames = None
) -> DataFrame:
    """Profile every column: exact counts, moments and quartiles for numeric columns, and the mode for text columns."""
    return profiling.profile_columns(
        load_clean_cohorts(spark, data_dir, cohorts, by_storage)
    )


def missing_value_report(
    spark: SparkSession, data_dir: str, cohorts: CohortNames = None
) -> DataFrame:
    """List each cohort's fields with missing values, ranked from most to least missing."""
    return profiling.missing_values(
        load_clean_cohorts(spark, data_dir, cohorts, by_storage)
    )


def class_histograms(
    spark: SparkSession, data_dir: str, cohorts: CohortNames = None, bins: int = 100
) -> DataFrame:
    """Compute per-class histograms for every measurement, using shared bins."""
    return profiling.histograms(load_clean_cohorts(spark, data_dir, cohorts), bins)


def class_density_curves(
    spark: SparkSession, data_dir: str, cohorts: CohortNames = None, points: int = 200
) -> DataFrame:
    """Estimate smoothed per-class density curves for every measurement, on a shared grid."""
    return profiling.density_curves(
        load_clean_cohorts(spark, data_dir, cohorts), points
    )


def class_box_statistics(
    spark: SparkSession, data_dir: str, cohorts: CohortNames = None
) -> DataFrame:
    """Compute per-class box plot statistics and outlier counts for every measurement."""
    return profiling.box_plot_statistics(load_clean_cohorts(spark, data_dir, cohorts))


def correlation_matrix(
    spark: SparkSession, data_dir: str, cohorts: CohortNames = None
) -> DataFrame:
    """Compute the upper triangle of each cohort's Pearson correlation matrix, including the target."""
    return profiling.correlations(
        load_clean_cohorts(spark, data_dir, cohorts, by_storage)
    )


def target_correlation_ranking(
    spark: SparkSession, data_dir: str, cohorts: CohortNames = None
) -> DataFrame:
    """Rank each cohort's numeric fields by the strength of their correlation with the target."""
    return profiling.target_correlations(
        load_clean_cohorts(spark, data_dir, cohorts, by_storage)
    )


def pair_plot_sample(
    spark: SparkSession, data_dir: str, cohorts: CohortNames = None, size: int = 500
) -> DataFrame:
    """Draw a reproducible sample of each class for a scatter plot. Smaller samples are subsets of larger ones."""
    return profiling.sample_by_class(load_clean_cohorts(spark, data_dir, cohorts), size)
