"""Descriptive statistics of cleaned cohorts, used for exploratory charts.

All statistics use map-side aggregation, so only distinct values or bins are shuffled, never patient rows.
Functions that cover all columns expect records packed by storage type; those that cover measurements expect
records packed by field kind.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
from pyspark.sql import DataFrame

from riskloom.cohorts import Field, Layout
from riskloom.frames import (
    aggregate,
    with_columns,
    broadcast_join_parameters,
    join_summary,
    create_local_dataframe,
    project,
    union,
)
from riskloom.functions.literals import lookup
from riskloom.functions.vectors import KeyedAggregator
from riskloom.operators.cleaning import CleanCohorts
from riskloom.operators.field_statistics import iqr_fence_columns
from riskloom.operators.ranking import quantile, rank_values, weighted_mean
from riskloom.operators.stratify import partition_classes, seeded_order
from riskloom.workspace import materialize

# Bins per bandwidth in density estimation. Values in the same bin are merged into one weighted value.
KERNEL_RESOLUTION = 256
# Beyond this many bandwidths a Gaussian kernel underflows to zero.
KERNEL_RADIUS = 39

_FIELD_KEYS = ["cohort", "place"]
_CLASS_KEYS = ["cohort", "place", "target"]
_NUMBERS_AND_TARGET = "concat(numbers, array(double(target)))"


def _field_names(fields: Iterable[Field]) -> list[str]:
    return [field.name for field in fields]


def _name_at_position(
    cohorts: CleanCohorts, get_names: Callable[[Layout], list[str]]
) -> str:
    return (
        lookup(
            "cohort",
            {layout.name: get_names(layout) for layout in cohorts.layouts},
            "array<string>",
        )
        + "[place]"
    )


def _number_columns(layout: Layout) -> list[str]:
    return [*_field_names(layout.number_fields), "target"]


def _field_positions(cohorts: CleanCohorts) -> tuple[list[tuple], str]:
    """Return the rows and schema of a position-to-field lookup table, with number fields before text fields."""
    positions = [
        (
            layout.name,
            position,
            field.name,
            field.field_no,
            field.name in layout.text_columns,
        )
        for layout in cohorts.layouts
        for position, field in enumerate(layout.number_fields + layout.text_fields)
    ]
    return (
        positions,
        "cohort string, place int, field_name string, field_no int, is_text boolean",
    )


def _values(cohorts: CleanCohorts, array_expr: str) -> DataFrame:
    exploded = cohorts.rows.selectExpr(
        "cohort", "target", f"posexplode_outer({array_expr}) AS (place, value)"
    )
    return exploded.where("place IS NOT NULL")


def _measurements(cohorts: CleanCohorts) -> DataFrame:
    return _values(cohorts, "measurements").where("value IS NOT NULL")


def _measurement_name(cohorts: CleanCohorts) -> str:
    return _name_at_position(
        cohorts, lambda layout: _field_names(layout.numeric_fields)
    )


def profile_columns(cohorts: CleanCohorts) -> DataFrame:
    """Compute counts for every column, moments and quartiles for number columns, and the mode for text columns."""
    count_aggs = {
        "n_present": "sum(copies)",
        "n_missing": "sum(gaps)",
        "n_distinct": "count(value)",
    }
    quantile_aggs = {
        "min_value": "min(value)",
        "q1": quantile(0.25),
        "median": quantile(0.5),
        "q3": quantile(0.75),
        "max_value": "max(value)",
    }
    mode_aggs = {
        "top_value": "min((-copies, value)).value",
        "top_count": "nullif(max(copies), 0)",
    }

    values = _values(cohorts, _NUMBERS_AND_TARGET)
    quartiles = aggregate(
        rank_values(values, _FIELD_KEYS),
        _FIELD_KEYS,
        **count_aggs,
        mean_value=weighted_mean(),
        **quantile_aggs,
    )
    stddevs = aggregate(values, _FIELD_KEYS, sd_value="stddev_samp(value)")
    number_stats = with_columns(
        quartiles.join(stddevs, _FIELD_KEYS),
        column_name=_name_at_position(cohorts, _number_columns),
    )

    text_counts = aggregate(
        _values(cohorts, "texts"),
        [*_FIELD_KEYS, "value"],
        copies="count(value)",
        gaps="count_if(value IS NULL)",
    )
    text_name = _name_at_position(
        cohorts, lambda layout: _field_names(layout.text_fields)
    )
    text_stats = with_columns(
        aggregate(text_counts, _FIELD_KEYS, **count_aggs, **mode_aggs),
        column_name=text_name,
    )

    columns = [
        (layout.name, name, "text" if name in layout.text_columns else "number")
        for layout in cohorts.layouts
        for name in [*_field_names(layout.fields), "target"]
    ]
    all_columns = create_local_dataframe(
        values.sparkSession,
        columns,
        "cohort string, column_name string, data_type string",
    )
    profile = all_columns.join(
        union([number_stats, text_stats]), ["cohort", "column_name"], "left"
    ).fillna(0, list(count_aggs))
    return profile.select(
        *all_columns.columns,
        *count_aggs,
        "mean_value",
        "sd_value",
        *quantile_aggs,
        *mode_aggs,
    )


def missing_values(cohorts: CleanCohorts) -> DataFrame:
    """Return the fields with missing values, ranked within each cohort by descending missing count."""
    is_missing = "concat(transform(numbers, item -> item IS NULL), transform(texts, item -> item IS NULL))"
    counts = aggregate(
        _values(cohorts, is_missing),
        _FIELD_KEYS,
        n_missing="count_if(value)",
        n_rows="count(*)",
    )
    return project(
        broadcast_join_parameters(
            counts.where("n_missing > 0"), _FIELD_KEYS, *_field_positions(cohorts)
        ),
        "cohort",
        "field_name",
        "n_missing",
        missing_percent="100 * n_missing / n_rows",
        missing_rank="row_number() OVER (PARTITION BY cohort ORDER BY n_missing DESC, field_no)",
    )


def histograms(cohorts: CleanCohorts, n_bins: int) -> DataFrame:
    """Compute equal-width histograms over each numeric field's range. Densities integrate to 1 within a class."""
    margin = "if(min(value) = max(value), 0.5D, 0D)"
    low = f"(min(value) - {margin})"
    high = f"(max(value) + {margin})"
    ranges = aggregate(
        _measurements(cohorts),
        _FIELD_KEYS,
        low=low,
        width=f"({high} - {low}) / {n_bins}",
    )
    bin_no = f"int(least({n_bins - 1}, floor(try_divide(value - low, width) + 1e-9)))"
    binned = with_columns(
        join_summary(_measurements(cohorts), ranges, _FIELD_KEYS), bin_no=bin_no
    )
    return project(
        aggregate(binned, [*_CLASS_KEYS, "bin_no", "low", "width"], n_rows="count(*)"),
        cohort="cohort",
        field_name=_measurement_name(cohorts),
        target="target",
        bin_no="bin_no",
        bin_low="low + bin_no * width",
        bin_high="low + bin_no * width + width",
        n_rows="n_rows",
        density="try_divide(n_rows, width * sum(n_rows) OVER (PARTITION BY cohort, place, target))",
    )


def density_curves(cohorts: CleanCohorts, n_points: int) -> DataFrame:
    """Estimate Gaussian kernel densities with Scott's bandwidth on a uniform grid over each numeric field's range.

    Values are pre-aggregated to their mean in bins far narrower than the kernel, so the number of kernel
    evaluations depends on the bandwidth and not on the number of patients.
    """
    values = _measurements(cohorts)
    class_stats = aggregate(
        values,
        _CLASS_KEYS,
        n="count(*)",
        low="min(value)",
        high="max(value)",
        sd="stddev_samp(value)",
    )
    field_window = "OVER (PARTITION BY cohort, place)"
    kde_params = project(
        class_stats,
        *_CLASS_KEYS,
        "n",
        origin=f"min(low) {field_window}",
        step=f"(max(high) {field_window} - min(low) {field_window}) / {n_points - 1}",
        bandwidth="if(low < high, sd * pow(n, -0.2D), NULL)",
    )
    kde_params = materialize(kde_params.where("bandwidth > 0"))
    bin_expr = f"rint((value - origin) / bandwidth * {KERNEL_RESOLUTION})"
    binned = with_columns(join_summary(values, kde_params, _CLASS_KEYS), bin=bin_expr)
    bin_stats = aggregate(
        binned, [*kde_params.columns, "bin"], copies="count(*)", centre="avg(value)"
    )
    first_point, last_point = (
        f"int(least({n_points - 1}, greatest(0, {round_fn}((centre {sign} {KERNEL_RADIUS} * bandwidth - origin) / step))))"
        for round_fn, sign in (("floor", "-"), ("ceil", "+"))
    )
    kernels = with_columns(
        with_columns(
            bin_stats, point_no=f"explode(sequence({first_point}, {last_point}))"
        ),
        mass="copies * exp(-0.5D * pow((origin + point_no * step - centre) / bandwidth, 2))",
    )
    full_grid = with_columns(
        kde_params, point_no=f"explode(sequence(0, {n_points - 1}))"
    )
    kernel_sums = aggregate(kernels, [*_CLASS_KEYS, "point_no"], mass="sum(mass)")
    return project(
        full_grid.join(kernel_sums, [*_CLASS_KEYS, "point_no"], "left"),
        cohort="cohort",
        field_name=_measurement_name(cohorts),
        target="target",
        point_no="point_no",
        x="origin + point_no * step",
        bandwidth="bandwidth",
        density="coalesce(mass, 0D) / (n * bandwidth * sqrt(2 * pi()))",
    )


def box_plot_statistics(cohorts: CleanCohorts) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts for each numeric field and class."""
    ranked = rank_values(_measurements(cohorts), _CLASS_KEYS)
    quartiles = aggregate(
        ranked, _CLASS_KEYS, q1=quantile(0.25), median=quantile(0.5), q3=quantile(0.75)
    )
    is_low = "value < lower_bound - 1e-9"
    is_high = "value > upper_bound + 1e-9"
    inlier_value = f"if({is_low} OR {is_high}, NULL, value)"
    ranked_with_bounds = join_summary(
        ranked, with_columns(quartiles, **iqr_fence_columns()), _CLASS_KEYS
    )
    return aggregate(
        with_columns(ranked_with_bounds, field_name=_measurement_name(cohorts)),
        ["cohort", "field_name", "target"],
        n_rows="sum(copies)",
        q1="max(q1)",
        median="max(median)",
        q3="max(q3)",
        whisker_low=f"least(min({inlier_value}), max(q1))",
        whisker_high=f"greatest(max({inlier_value}), max(q3))",
        n_outliers_low=f"sum(if({is_low}, copies, 0))",
        n_outliers_high=f"sum(if({is_high}, copies, 0))",
    )


def _pairwise_pearson(
    counts: np.ndarray,
    sums: np.ndarray,
    sum_squares: np.ndarray,
    sum_products: np.ndarray,
) -> np.ndarray:
    """Compute correlations from sums over pairwise-complete rows; NaN where either column is constant on them."""
    variation = sum_squares - sums**2 / np.maximum(counts, 1)
    variation[variation <= 1e-12 * sum_squares] = np.nan
    covariation = sum_products - sums * sums.T / np.maximum(counts, 1)
    np.fill_diagonal(covariation, np.diag(variation))
    return np.clip(covariation / np.sqrt(variation * variation.T), -1, 1)


def correlations(cohorts: CleanCohorts) -> DataFrame:
    """Compute Pearson correlations between all number columns, using pairwise-complete rows.

    Tasks accumulate the sums for all pairs as four matrix products. Columns are first centred on an approximate
    median, which keeps those sums numerically stable in the presence of extreme outliers.
    """
    medians = aggregate(
        _values(cohorts, _NUMBERS_AND_TARGET),
        _FIELD_KEYS,
        centre="percentile_approx(value, 0.5, 100)",
    )
    centers = {
        layout.name: np.zeros(len(_number_columns(layout)))
        for layout in cohorts.layouts
    }
    for row in medians.collect():
        centers[row.cohort][row.place] = row.centre or 0.0

    def compute_pairwise_sums(cohort: str, values: np.ndarray) -> np.ndarray:
        present = 1.0 - np.isnan(values)
        centered = np.nan_to_num(values - centers[cohort])
        return np.array(
            [
                present.T @ present,
                centered.T @ present,
                (centered**2).T @ present,
                centered.T @ centered,
            ]
        )

    totals = KeyedAggregator(cohorts.rows, "cohort", [_NUMBERS_AND_TARGET]).add_up(
        compute_pairwise_sums
    )
    entries = []
    for layout in cohorts.layouts:
        names = _number_columns(layout)
        shape = (4, len(names), len(names))
        sums = totals.get(layout.name, np.zeros(shape)).reshape(shape)
        pearson = _pairwise_pearson(*sums)
        pairs = zip(*np.triu_indices(len(names)))
        entries += [
            (layout.name, names[a], names[b], int(sums[0, a, b]), pearson[a, b])
            for a, b in pairs
        ]
    schema = "cohort string, column_a string, column_b string, n_pairs bigint, correlation double"
    return with_columns(
        create_local_dataframe(cohorts.rows.sparkSession, entries, schema),
        correlation="nanvl(correlation, NULL)",
    )


def target_correlations(cohorts: CleanCohorts) -> DataFrame:
    """Compute each number field's correlation with the target, ranked by absolute value within its cohort."""
    paired_target = "if(value IS NULL, NULL, target)"
    pearson = f"try_divide(covar_pop(value, target), stddev_pop(value) * stddev_pop({paired_target}))"
    field_correlations = aggregate(
        _values(cohorts, "numbers"),
        _FIELD_KEYS,
        n_pairs="count(value)",
        correlation=pearson,
    )
    fields = create_local_dataframe(
        field_correlations.sparkSession, *_field_positions(cohorts)
    ).where("NOT is_text")
    strength_order = "round(abs(correlation), 9) DESC NULLS LAST"
    return project(
        fields.join(field_correlations, _FIELD_KEYS, "left").fillna(0, ["n_pairs"]),
        "cohort",
        "field_name",
        "n_pairs",
        "correlation",
        strength_rank=f"row_number() OVER (PARTITION BY cohort ORDER BY {strength_order}, field_no)",
    )


def sample_by_class(cohorts: CleanCohorts, size: int) -> DataFrame:
    """Return the first `size` records of each class in seeded order, with their cohort's four key measurements."""
    partition = partition_classes(
        cohorts.rows, cohorts.n_rows, "cohort", seeded_order(), lambda *_: [size]
    )

    def key_measurement_expr(index: int) -> str:
        return cohorts.by_cohort(
            lambda layout: layout.slot(layout.cohort.key_measurements[index])
        )

    values = {f"value_{index + 1}": key_measurement_expr(index) for index in range(4)}
    return project(
        partition.assign(cohorts.rows, "part").where("part = 0"),
        "cohort",
        "record_id",
        "target",
        **values,
    )
