"""Test that approximate jobs match exact results within their documented error bounds."""

from __future__ import annotations

import numpy as np
from pytest import approx

from riskloom.operators.field_statistics import approximate_statistics
from riskloom.plans.exploration import class_density_curves
from riskloom.plans.preparation import approx_preparation_fit
from tests import brute_force
from tests.support import to_sorted_pandas


def assert_quantiles_are_close(row, values):
    non_missing = values[~np.isnan(values)]
    imputed = np.nan_to_num(values, nan=row.median)
    assert (row.n_present, row.n_missing) == (
        len(non_missing),
        len(values) - len(non_missing),
    )
    for estimate, quantile, sample in (
        (row.median, 0.5, non_missing),
        (row.q1, 0.25, imputed),
        (row.q3, 0.75, imputed),
    ):
        rank_error = 0.001 + 2 / len(sample)
        low, high = np.quantile(
            sample, np.clip([quantile - rank_error, quantile + rank_error], 0, 1)
        )
        assert low <= estimate <= high


def test_approximate_fit_covers_all_numeric_fields(spark, odd):
    rows = approx_preparation_fit(spark, odd.path).collect()
    assert len(rows) == sum(
        spec["kind"] == "numeric" for spec in odd.rows("field_specs")
    )
    for row in rows:
        patients = brute_force.patients(odd, row.cohort)
        assert_quantiles_are_close(
            row, patients.numeric[row.field_name][patients.train_mask()].to_numpy()
        )
        iqr_margin = 1.5 * (row.q3 - row.q1)
        assert (row.lower_bound, row.upper_bound) == (
            row.q1 - iqr_margin,
            row.q3 + iqr_margin,
        )


def test_quantile_sketches_stay_accurate_after_compression(spark):
    values_expr = "array(exp(randn(1)), if(id % 5 < 2, NULL, rand(2)), if(id % 1000 = 0, id, NULL))"
    df = spark.range(200_000).selectExpr(
        "'t' AS trial", f"{values_expr} AS measurements"
    )
    measurements = np.stack(to_sorted_pandas(df, "trial").measurements)
    for row in approximate_statistics(df).collect():
        assert_quantiles_are_close(row, measurements[:, row.place])


def test_density_curves_match_exact_kde(spark, odd):
    curves = to_sorted_pandas(
        class_density_curves(spark, odd.path), "point_no"
    ).groupby(["cohort", "field_name", "target"])
    assert len(curves) == 2 * sum(
        spec["kind"] == "numeric" for spec in odd.rows("field_specs")
    )
    for (cohort, field_name, target), curve in curves:
        patients = brute_force.patients(odd, cohort)
        values = (
            patients.numeric[field_name][patients.targets == target].dropna().to_numpy()
        )
        grid = np.linspace(
            patients.numeric[field_name].min(), patients.numeric[field_name].max(), 200
        )
        bandwidth = values.std(ddof=1) * len(values) ** -0.2
        kernels = np.exp(-0.5 * ((grid[:, np.newaxis] - values) / bandwidth) ** 2)
        exact_density = kernels.mean(axis=1) / (bandwidth * np.sqrt(2 * np.pi))
        assert curve.x.to_numpy() == approx(
            grid
        ) and curve.bandwidth.to_numpy() == approx(bandwidth)
        assert curve.density.to_numpy() == approx(
            exact_density, abs=0.001 * exact_density.max()
        )
