"""Monitoring metrics for served predictions. The simple aggregations also support streaming DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame

from riskloom.frames import aggregate, with_columns, project, aggregate_with_total
from riskloom.functions.rates import risk_counts
from riskloom.operators.ranking import (
    quantile,
    rank_values,
    running_totals,
    weighted_mean,
)

_LOG_DATE = "CAST(logged_at AS date)"
_FLAGGED_COUNT = "count_if(out_of_distribution = 1)"
_CHECKED_COUNT = "count(out_of_distribution)"
_COUNTS = {**risk_counts(), "n_out_of_distribution": _FLAGGED_COUNT}

# Pre-aggregating by site gives an exact distinct site count without a second shuffle of the log.
_SITE_AGGREGATES = {
    "n_predictions": "count(*)",
    "probability_sum": "sum(probability)",
    **_COUNTS,
    "first_at": "min(logged_at)",
    "last_at": "max(logged_at)",
}
_ROLLUP_AGGREGATES = {
    "n_predictions": "coalesce(sum(n_predictions), 0)",
    "n_sites": "count(DISTINCT site_id)",
    "mean_probability": "sum(probability_sum) / sum(n_predictions)",
    **{name: f"coalesce(sum({name}), 0)" for name in _COUNTS},
    "first_at": "min(first_at)",
    "last_at": "max(last_at)",
}


def summary_metrics(log_df: DataFrame) -> DataFrame:
    """Compute mean probability and prediction, site, risk-level and out-of-distribution counts, per cohort and overall."""
    return aggregate_with_total(
        aggregate(log_df, ["cohort", "site_id"], **_SITE_AGGREGATES),
        "cohort",
        **_ROLLUP_AGGREGATES,
    )


def daily_summary_metrics(history_df: DataFrame) -> DataFrame:
    """Compute summary metrics per cohort and day, plus the count and mean probability of `is_served` rows."""
    group_cols = ["cohort", "log_date"]
    served_sum = "sum(probability) FILTER (WHERE is_served)"
    dated_df = with_columns(history_df, log_date="date(logged_at)")
    sites_df = aggregate(
        dated_df,
        [*group_cols, "site_id"],
        **_SITE_AGGREGATES,
        served_count="count_if(is_served)",
        served_sum=served_sum,
    )
    served_mean = "try_divide(sum(served_sum), sum(served_count))"
    return aggregate(
        sites_df,
        group_cols,
        **_ROLLUP_AGGREGATES,
        n_served="sum(served_count)",
        served_mean_probability=served_mean,
    )


def daily_site_trend(log_df: DataFrame) -> DataFrame:
    """Compute probability statistics, including an exact median, and the out-of-distribution rate per site and day."""
    group_cols = ["site_id", "log_date"]
    return aggregate(
        rank_values(
            with_columns(log_df, log_date=_LOG_DATE),
            group_cols,
            "probability",
            checked=_CHECKED_COUNT,
            flagged=_FLAGGED_COUNT,
        ),
        group_cols,
        n_predictions="sum(copies)",
        min_probability="min(value)",
        mean_probability=weighted_mean(),
        median_probability=quantile(0.5),
        max_probability="max(value)",
        n_checked="sum(checked)",
        out_of_distribution_rate="try_divide(sum(flagged), sum(checked))",
    )


def daily_cohort_metrics(log_df: DataFrame) -> DataFrame:
    return aggregate(
        with_columns(log_df, log_date=_LOG_DATE),
        ["cohort", "log_date"],
        n_predictions="count(*)",
        mean_probability="avg(probability)",
        n_high=risk_counts()["n_high"],
        n_checked=_CHECKED_COUNT,
        out_of_distribution_rate=f"try_divide({_FLAGGED_COUNT}, {_CHECKED_COUNT})",
    )


def site_totals(log_df: DataFrame) -> DataFrame:
    """Return running totals and the latest prediction per site and cohort, breaking timestamp ties by prediction ID."""
    totals_df = aggregate(
        log_df,
        ["site_id", "cohort"],
        n_predictions="count(*)",
        mean_probability="avg(probability)",
        n_high=risk_counts()["n_high"],
        n_out_of_distribution=_FLAGGED_COUNT,
        newest="max((logged_at, prediction_id, probability))",
    )
    return with_columns(
        totals_df,
        newest_id="newest.prediction_id",
        newest_at="newest.logged_at",
        newest_probability="newest.probability",
    ).drop("newest")


def rank_by_recency(log_df: DataFrame) -> DataFrame:
    """Add a per-site `row_no` to a materialized log, newest first. Large sites are split across tasks to limit skew."""
    order_cols = ["logged_at", "prediction_id"]
    counted_df = with_columns(log_df, rows="1L")
    ranked_df = running_totals(
        counted_df,
        ["site_id"],
        order_cols,
        ["rows"],
        descending=True,
        in_ranges=True,
        is_stored=True,
    )
    return project(
        ranked_df, *log_df.columns, row_no="rows_through"
    ).sortWithinPartitions("site_id", "row_no")
