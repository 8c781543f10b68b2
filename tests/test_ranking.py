"""Tests that skew-handling operators, which split large groups across tasks, match the results of a full sort."""

from __future__ import annotations

import numpy as np
import pytest
from pytest import approx

from riskloom.frames import aggregate, join_summary
from riskloom.functions.vectors import KeyedAggregator
from riskloom.operators import ranking
from riskloom.plans import preparation
from tests.support import assert_same_rows, to_sorted_pandas


@pytest.fixture
def skewed(spark):
    """Return skewed data: a hot key with a narrow value range, a null key with many ties, and many small groups."""
    return spark.range(3_000).selectExpr(
        "id",
        "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN NULL ELSE string(id % 200) END AS grp",
        "CASE WHEN id % 50 = 0 THEN NULL WHEN id % 3 = 0 THEN 1e9 + rand(1) / 1e3 ELSE rint(randn(2)) END AS value",
    )


@pytest.mark.parametrize("descending", [False, True])
def test_sliced_running_totals_match_full_group_window(skewed, small_tasks, descending):
    direction = "DESC" if descending else "ASC"
    weighted = skewed.selectExpr("*", "id % 7 AS weight")
    expected = weighted.selectExpr(
        "*",
        f"sum(weight) OVER (PARTITION BY grp ORDER BY value {direction}, id {direction}) AS weight_through",
        "sum(weight) OVER (PARTITION BY grp) AS weight_total",
    )
    assert_same_rows(
        ranking.running_totals(
            weighted, ["grp"], ["value", "id"], ["weight"], descending
        ),
        expected,
    )


def test_slice_size_is_bounded_for_hot_keys(skewed, small_tasks):
    sizes = (
        ranking.with_slices(skewed, 3_000, ["grp"], ["value", "id"])
        .groupBy("grp", "slice_no")
        .count()
    )
    assert max(row["count"] for row in sizes.collect()) <= small_tasks


def test_quantiles_are_exact(skewed, small_tasks):
    levels = {"low": 0.0, "q1": 0.25, "median": 0.5, "tail": 0.975, "high": 1.0}
    ranked = ranking.rank_values(skewed.fillna("none"), ["grp"])
    actual = aggregate(
        ranked,
        ["grp"],
        **{name: ranking.quantile(level) for name, level in levels.items()},
    )
    expected = (
        to_sorted_pandas(skewed.fillna("none"), "id")
        .groupby("grp")
        .value.quantile(list(levels.values()))
        .unstack()
    )
    assert to_sorted_pandas(actual, "grp")[list(levels)].to_numpy() == approx(
        expected.to_numpy(), rel=1e-15, nan_ok=True
    )


@pytest.mark.parametrize("level", [0.0, 0.9, 0.975, 1.0])
def test_bracketed_quantile_is_exact_and_ranks_few_values(spark, level):
    df = spark.range(0, 60_000, 1, 7).selectExpr(
        "CASE WHEN id < 40 THEN 'tiny' WHEN id % 3 = 0 THEN 'tied' ELSE 'hot' END AS grp",
        "CASE WHEN id % 50 = 0 THEN NULL WHEN id % 3 = 0 THEN rint(randn(1)) ELSE exp(5 * randn(2)) END AS value",
    )
    ranked = ranking.rank_values_near_quantile(df, ["grp"], "value", level)
    actual = to_sorted_pandas(
        aggregate(ranked, ["grp"], value=ranking.quantile(level)), "grp"
    )
    expected = to_sorted_pandas(df, "grp").groupby("grp").value.quantile(level)
    assert actual.value.tolist() == approx(expected.tolist(), rel=1e-12)
    assert ranked.count() < 200


def test_count_below_counts_strictly_smaller_population_values(skewed, small_tasks):
    queries = skewed.fillna("none").where("value IS NOT NULL")
    result = to_sorted_pandas(
        ranking.count_below(
            queries, queries.where("id % 2 = 0"), ["grp"], "value", ["id"]
        ),
        "id",
    )
    assert len(result) == queries.count()
    for _, group in result.groupby("grp"):
        population = np.sort(group.value[group.id % 2 == 0])
        assert group.n_below.tolist() == population.searchsorted(group.value).tolist()
        assert set(group.n_population) == {len(population)}


@pytest.mark.parametrize(
    ("keys", "join"), [(10, "BroadcastHashJoin"), (1_000, "SortMergeJoin")]
)
def test_only_small_summaries_are_broadcast(spark, small_tasks, capsys, keys, join):
    joined = join_summary(spark.range(5_000), spark.range(keys), ["id"])
    joined.explain()
    assert join in capsys.readouterr().out and joined.count() == keys


@pytest.mark.parametrize("partitions", [3, 40])
def test_keyed_aggregates_are_independent_of_partition_count(spark, partitions):
    df = spark.range(0, 1_000, 1, partitions).selectExpr(
        "string(id % 2) AS key", "array(1D, id) AS vector"
    )
    aggregator = KeyedAggregator(df, "key", ["vector"])
    sums = aggregator.add_up(lambda _, vectors: vectors.sum(axis=0))
    assert {key: total.tolist() for key, total in sums.items()} == {
        "0": [500, 249_500],
        "1": [500, 250_000],
    }
    minima = aggregator.take_least(lambda _, vectors: -vectors.max(axis=0))
    assert {key: values.tolist() for key, values in minima.items()} == {
        "0": [-1, -998],
        "1": [-1, -999],
    }
