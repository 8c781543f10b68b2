"""Exact running totals, ranks and quantiles within groups of any size.

A window over a whole group sorts it in a single task. To avoid this, large groups are range-partitioned into
slices at sampled boundary keys. Each slice is sorted independently and offset by the total of the preceding slices.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskloom.frames import (
    aggregate,
    collect_bounded,
    with_columns,
    join_summary,
    project,
    union,
)
from riskloom.functions.literals import literal, is_in, json_constant
from riskloom.settings import SEED
from riskloom.workspace import materialize_and_count, get_rows_per_task

# Sampling this many boundaries per task's worth of rows detects a group of that size with high probability.
BOUNDARIES_PER_TASK = 8
MAX_BOUNDARIES = 100_000
# Sorting narrow rows benefits from extra tasks well before size-based partitioning would allocate them.
MIN_SORTED_ROWS = 10_000

# At this accuracy, the sketch's rank error is at most a fifth of the margin. For groups of at least the given
# size, the rest of the margin also covers the neighbouring ranks needed for interpolation and rounding.
BRACKET_ACCURACY = 5_000
BRACKET_MARGIN = 0.001
BRACKETED_GROUP_ROWS = 5_000


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    weight_cols: Sequence[str],
    descending: bool = False,
    in_ranges: bool = False,
    is_stored: bool = False,
) -> DataFrame:
    """Add `W_through` (inclusive running sum) and `W_total` (group total) for each weight column W.

    `order_cols` should uniquely identify rows within a group. Pre-aggregate ties, or add an ID as a tiebreaker.
    With `in_ranges`, the result is range-partitioned in that order, so a sorted output needs no second shuffle.
    The input is read several times, so it is checkpointed first unless `is_stored` marks it as a stored table.
    """

    def repartition(input_df: DataFrame, *args: int | str) -> DataFrame:
        return (
            input_df.repartitionByRange(*args)
            if in_ranges
            else input_df.repartition(*args)
        )

    df, n_rows = (df, df.count()) if is_stored else materialize_and_count(df)
    direction = "DESC" if descending else "ASC"
    ordering = ", ".join(f"{column} {direction}" for column in order_cols)
    partition_by = f"PARTITION BY {', '.join(group_cols)}"
    totals = {
        f"{weight}_total": f"sum({weight}) OVER ({partition_by})"
        for weight in weight_cols
    }

    def running_sum_exprs(window: str) -> dict[str, str]:
        return {
            f"{weight}_through": f"sum({weight}) OVER ({window})"
            for weight in weight_cols
        }

    if n_rows <= get_rows_per_task(df.sparkSession):
        n_tasks = min(
            df.sparkSession.sparkContext.defaultParallelism,
            1 + n_rows // MIN_SORTED_ROWS,
        )
        df = repartition(df, n_tasks, *group_cols)
        return with_columns(
            df,
            **running_sum_exprs(
                f"{partition_by} ORDER BY {ordering} ROWS UNBOUNDED PRECEDING"
            ),
            **totals,
        )

    sliced = with_slices(df, n_rows, group_cols, order_cols)
    sliced = with_columns(
        sliced, slice_no="-slice_no" if descending else "slice_no", opens_slice="false"
    )
    slice_sums = aggregate(
        sliced,
        [*group_cols, "slice_no"],
        **{weight: f"sum({weight})" for weight in weight_cols},
    )
    preceding_window = f"{partition_by} ORDER BY slice_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    offsets = {
        weight: f"sum({weight}) OVER ({preceding_window})" for weight in weight_cols
    }
    # Prepend a header row with the offsets and group totals to each slice to avoid a join.
    header_rows = project(
        slice_sums, *group_cols, "slice_no", **offsets, **totals, opens_slice="true"
    )
    window = f"{partition_by}, slice_no ORDER BY opens_slice DESC, {ordering} ROWS UNBOUNDED PRECEDING"
    accumulated = with_columns(
        repartition(union([sliced, header_rows]), *group_cols, "slice_no"),
        **running_sum_exprs(window),
        **{total: f"first({total}) OVER ({window})" for total in totals},
    )
    return accumulated.where("NOT opens_slice").select(
        *df.columns, *running_sum_exprs(window), *totals
    )


def with_slices(
    df: DataFrame, n_rows: int, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Add `slice_no`: the number of sampled keys at or below the row's key; 0 in groups too small to need slicing.

    The sample only affects load balancing. It is embedded in the query plan, so recomputed tasks assign the
    same slices.
    """
    n_boundaries = min(
        MAX_BOUNDARIES,
        BOUNDARIES_PER_TASK * n_rows // get_rows_per_task(df.sparkSession),
    )
    keyed = with_columns(
        df,
        group_hash=f"xxhash64({', '.join(group_cols)})",
        key=f"struct({', '.join(order_cols)})",
        slice_no="0",
    )
    sample_df = keyed.sample(min(1.0, n_boundaries / n_rows), SEED).orderBy("key")
    sample = collect_bounded(
        project(sample_df, "group_hash", key="to_json(key)"),
        2 * MAX_BOUNDARIES,
        "sampled keys",
    )
    # Binary search with one projection per step, each embedding only the boundaries reachable at that step.
    boundaries_type = f"array<{df.select(*order_cols).schema.simpleString()}>"
    for bit in reversed(range(len(sample).bit_length())):
        boundaries = json_constant(
            f"[{','.join(row.key for row in sample[2**bit - 1 :: 2 ** (bit + 1)])}]",
            boundaries_type,
        )
        keyed = with_columns(
            keyed,
            slice_no=f"2 * slice_no + if(get({boundaries}, slice_no) <= key, 1, 0)",
        )
    large_groups = [
        group
        for group, count in Counter(row.group_hash for row in sample).items()
        if count > 1
    ]
    return with_columns(
        keyed, slice_no=f"if({is_in('group_hash', large_groups)}, slice_no, 0)"
    ).drop("group_hash", "key")


def rank_values(
    df: DataFrame,
    group_cols: Sequence[str],
    value_expr: str = "value",
    **extra_aggs: str,
) -> DataFrame:
    """Return one row per group and distinct value, with the counts required by `nth_smallest` and `quantile`.

    `copies` is the value's row count. Nulls are not ranked and are counted in `gaps` instead. `extra_aggs`
    defines additional aggregates to compute per value.
    """
    counts = aggregate(
        with_columns(df, value=value_expr),
        [*group_cols, "value"],
        copies="count(value)",
        gaps="count_if(value IS NULL)",
        **extra_aggs,
    )
    return running_totals(counts, group_cols, ["value"], ["copies", "gaps"])


def rank_values_near_quantile(
    df: DataFrame, group_cols: Sequence[str], value_expr: str, level: float
) -> DataFrame:
    """Apply `rank_values` for exact order statistics at a single quantile level, without shuffling all rows.

    A quantile sketch first brackets the level in each group. Clamping values to the bracket preserves the order
    statistics inside it, and lets map-side aggregation merge all but a few values per thousand.
    """
    values = project(df, *group_cols, value=value_expr).where("value IS NOT NULL")
    levels = literal(
        [max(level - BRACKET_MARGIN, 0.0), min(level + BRACKET_MARGIN, 1.0)]
    )
    bracket = f"if(count(*) >= {BRACKETED_GROUP_ROWS}, percentile_approx(value, {levels}, {BRACKET_ACCURACY}), NULL)"
    bracketed = join_summary(
        values, aggregate(values, group_cols, bracket=bracket), group_cols, "left"
    )
    return rank_values(
        bracketed, group_cols, "least(greatest(value, bracket[0]), bracket[1])"
    )


def nth_smallest(rank: str) -> str:
    """Return a SQL aggregate over `rank_values` output for the value at a 1-based rank; null past the last rank."""
    return f"min(if(copies_through >= {rank}, value, NULL))"


def quantile(level: float) -> str:
    """Return a SQL aggregate over `rank_values` output for the exact quantile, using linear interpolation."""
    position = f"(copies_total - 1) * {literal(level)}"
    lower = nth_smallest(f"floor({position}) + 1")
    upper = nth_smallest(f"ceil({position}) + 1")
    return f"({lower} + ({upper} - {lower}) * max({position} - floor({position})))"


def weighted_mean() -> str:
    """Return a SQL aggregate over `rank_values` output for the mean, which is exact when all values are equal."""
    return "least(greatest(try_divide(sum(value * copies), sum(copies)), min(value)), max(value))"


def count_below(
    probes: DataFrame,
    population: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    probe_keys: Sequence[str],
    weight_expr: str = "1",
) -> DataFrame:
    """Add to each probe row its group's population size and the count of strictly smaller population values.

    Probes are unioned with the population's distinct values and sorted with a weight of zero. This avoids a join
    and spreads even probes with the same value across tasks. `weight_expr` is the number of records that each
    population row represents. The output columns are `n_below` and `n_population`.
    """
    counts = aggregate(
        population, [*group_cols, value_col], members=f"sum({weight_expr})"
    )
    merged = union([with_columns(probes, members="0L"), counts])
    ranked = running_totals(
        merged, group_cols, [value_col, "members", *probe_keys], ["members"]
    )
    ranked_probes = ranked.where("members = 0")
    return project(
        ranked_probes,
        *probes.columns,
        n_below="members_through",
        n_population="members_total",
    )
