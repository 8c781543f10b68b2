"""Clean the raw cohorts and validate them against the field registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.cohorts import CohortNames
from riskloom.frames import aggregate, run_concurrently
from riskloom.operators.cleaning import (
    CleanCohorts,
    Packing,
    reconcile_row_counts,
    by_kind,
    by_storage,
    clean,
    count_sentinel_zeros,
)
from riskloom.operators.quality import check_categories, check_ranges
from riskloom.sources.records import read_raw_cohorts
from riskloom.sources.store import Store


def load_clean_cohorts(
    spark: SparkSession,
    data_dir: str,
    cohorts: CohortNames = None,
    packing: Packing = by_kind,
) -> CleanCohorts:
    """Load the selected cohorts' deduplicated, labelled patient records, the input to most other jobs."""
    return clean(read_raw_cohorts(spark, data_dir, cohorts), packing)


def clean_cohorts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cohorts: CohortNames = None,
) -> DataFrame:
    """Trim strings, replace missing-value sentinels with nulls, map the diagnosis to 0 or 1 and deduplicate patients.

    Returns one row per retained record, with numeric and text fields in registry order. Reports each cohort's
    sentinel zero and dropped row counts.
    """
    raw = read_raw_cohorts(spark, data_dir, cohorts)
    clean_df, stats = run_concurrently(
        spark,
        [
            lambda: clean(raw, by_storage).rows,
            lambda: count_sentinel_zeros(raw).collect(),
        ],
    )
    clean_counts = dict(aggregate(clean_df, ["cohort"], n_rows="count(*)").collect())
    store = Store.at(spark, output_dir)
    for row in stats:
        n_clean = clean_counts.get(row.cohort, 0)
        row_counts = {
            "n_duplicates": row.n_raw - row.n_unlabelled - n_clean,
            "n_clean": n_clean,
        }
        store.report(f"cleaning_{row.cohort}", row.asDict() | row_counts)
    return clean_df.select("cohort", "record_id", "target", "numbers", "texts")


def cleaning_summary(
    spark: SparkSession, data_dir: str, cohorts: CohortNames = None
) -> DataFrame:
    """Reconcile raw row counts as unlabelled, duplicate or retained, and compute each cohort's disease prevalence."""
    return reconcile_row_counts(read_raw_cohorts(spark, data_dir, cohorts))


def range_violations(
    spark: SparkSession, data_dir: str, cohorts: CohortNames = None
) -> DataFrame:
    """Count missing values, sentinel zeros and out-of-range values in every numeric field of the raw data."""
    return check_ranges(read_raw_cohorts(spark, data_dir, cohorts))


def category_domain_check(
    spark: SparkSession, data_dir: str, cohorts: CohortNames = None
) -> DataFrame:
    """Compare declared and observed categories, so that form options match the categories the encoders were fit on."""
    return check_categories(read_raw_cohorts(spark, data_dir, cohorts))
