"""Training data statistics used to fit a preprocessor."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from riskloom.frames import (
    aggregate,
    collect_bounded,
    run_concurrently,
    with_columns,
    project,
)
from riskloom.functions.literals import double_array, literal
from riskloom.operators.ranking import (
    nth_smallest,
    quantile,
    rank_values,
    weighted_mean,
)
from riskloom.settings import IQR_MULTIPLIER

# A total cardinality above this limit means that a measurement or an identifier was declared categorical.
MAX_CATEGORIES = 1_000_000

SKETCH_ACCURACY = 10_000
SKETCH_STEPS = 4_000

Quartiles = tuple[float, float]


@dataclass(frozen=True)
class NumericStatistics:
    """Summary statistics of a numeric field, with quartiles by imputation strategy: 'median', 'mean' or 'none'."""

    n_missing: int = 0
    median: float | None = None
    mean: float | None = None
    quartiles: dict[str, Quartiles] = field(default_factory=dict)


@dataclass(frozen=True)
class FieldStatistics:
    """Statistics keyed by trial and by the field's position among fields of the same kind."""

    numeric: dict[tuple[str, int], NumericStatistics]
    category_counts: dict[tuple[str, int], dict[str | None, int]]


def iqr_fences(q1: float, q3: float) -> tuple[float, float]:
    return q1 - IQR_MULTIPLIER * (q3 - q1), q3 + IQR_MULTIPLIER * (q3 - q1)


def iqr_fence_columns() -> dict[str, str]:
    """Return `iqr_fences` as SQL expressions over the `q1` and `q3` columns."""
    margin = f"{literal(IQR_MULTIPLIER)} * (q3 - q1)"
    return {"lower_bound": f"q1 - {margin}", "upper_bound": f"q3 + {margin}"}


def _imputed_quantile(level: float, fill_expr: str) -> str:
    """Return a SQL aggregate over ranked values for the column's quantile after imputing nulls.

    Imputing g nulls inserts a run of g equal values into the sorted column. The value at rank r is therefore
    the fill value, clamped between the non-null values at ranks r - g and r. This avoids a second pass.
    """
    position = f"(copies_total + gaps_total - 1) * {literal(level)}"
    lower, upper = (
        f"greatest({nth_smallest(f'{rank} - gaps_total')}, least({fill_expr}, {nth_smallest(rank)}))"
        for rank in (f"floor({position}) + 1", f"ceil({position}) + 1")
    )
    return f"{lower} + ({upper} - {lower}) * max({position} - floor({position}))"


def _explode_measurements(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "trial", "posexplode_outer(measurements) AS (place, value)"
    ).where("place IS NOT NULL")


def _quartiles(strategy: str) -> str:
    if strategy == "none":
        return f"array({quantile(0.25)}, {quantile(0.75)})"
    fill_expr = {"median": quantile(0.5), "mean": weighted_mean()}[strategy]
    return f"array({_imputed_quantile(0.25, fill_expr)}, {_imputed_quantile(0.75, fill_expr)})"


def _numeric_statistics(
    df: DataFrame, fill_strategies: Collection[str]
) -> dict[tuple[str, int], NumericStatistics]:
    summary_df = aggregate(
        rank_values(_explode_measurements(df), ["trial", "place"]),
        ["trial", "place"],
        n_missing="sum(gaps)",
        median=quantile(0.5),
        mean=weighted_mean(),
        quartiles=f"map({', '.join(f'{literal(strategy)}, {_quartiles(strategy)}' for strategy in fill_strategies)})",
    )
    return {
        (row.trial, row.place): NumericStatistics(*row[2:])
        for row in summary_df.collect()
    }


def _category_counts(df: DataFrame) -> dict[tuple[str, int], dict[str | None, int]]:
    choices_df = df.selectExpr("trial", "posexplode_outer(choices) AS (place, choice)")
    summary_df = aggregate(choices_df, ["trial", "place", "choice"], n_rows="count(*)")
    counts = defaultdict(dict)
    for row in collect_bounded(
        summary_df, MAX_CATEGORIES, "distinct values in categorical fields"
    ):
        counts[row.trial, row.place][row.choice] = row.n_rows
    return dict(counts)


def field_statistics(
    df: DataFrame, fill_strategies: Collection[str] = ("median",)
) -> FieldStatistics:
    """Compute exact statistics for every trial and field. Only value counts are shuffled."""
    actions = [
        lambda: _numeric_statistics(df, fill_strategies),
        lambda: _category_counts(df),
    ]
    return FieldStatistics(*run_concurrently(df.sparkSession, actions))


def approximate_statistics(df: DataFrame) -> DataFrame:
    """Estimate each numeric field's median and post-imputation quartiles in one pass with a fixed-size sketch.

    The rank error of each estimate is less than 0.05% of the row count, plus one row.
    """
    levels = double_array(step / SKETCH_STEPS for step in range(SKETCH_STEPS + 1))
    sketches_df = aggregate(
        _explode_measurements(df),
        ["trial", "place"],
        n_present="count(value)",
        n_missing="count_if(value IS NULL)",
        sketch=f"percentile_approx(value, {levels}, {SKETCH_ACCURACY})",
    )

    def value_at_rank_sql(rank: str) -> str:
        level = f"least(1D, greatest(0D, try_divide({rank}, n_present)))"
        return f"coalesce(sketch[int(rint({level} * {SKETCH_STEPS}))], 0D)"

    def imputed_quartile_sql(level: float) -> str:
        rank = f"(n_present + n_missing) * {literal(level)}"
        return f"greatest({value_at_rank_sql(f'{rank} - n_missing')}, least(median, {value_at_rank_sql(rank)}))"

    return project(
        with_columns(sketches_df, median=value_at_rank_sql("n_present / 2")),
        *("trial", "place", "n_present", "n_missing", "median"),
        q1=imputed_quartile_sql(0.25),
        q3=imputed_quartile_sql(0.75),
    )
