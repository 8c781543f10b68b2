"""Feature attributions for predictions. Input DataFrames must have `cohort` and encoded `features` columns."""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping, Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from riskloom.frames import aggregate, with_columns, with_columns_no_inline, project
from riskloom.functions.arrays import top_k_abs_indices, array_sum
from riskloom.functions.literals import literal, lookup
from riskloom.functions.rates import direction
from riskloom.functions.shapley import (
    PermutationExplainer,
    KernelShapExplainer,
    rank_agreement,
)
from riskloom.functions.vectors import KeyedAggregator, apply_by_key, apply_in_blocks
from riskloom.models.base import Model
from riskloom.models.bundle import Bundle, Bundles
from riskloom.models.linear import LinearModel
from riskloom.operators.ranking import quantile, rank_values

Explainer = Callable[[np.ndarray], np.ndarray]


def _lookup_by_cohort(
    bundles: Bundles, get_value: Callable[[Bundle], object], value_type: str
) -> str:
    return lookup(
        "cohort",
        {cohort: get_value(bundle) for cohort, bundle in bundles.items()},
        value_type,
    )


def feature_name(bundles: Bundles) -> str:
    """Return SQL for the name of the feature at index `place`."""
    return (
        _lookup_by_cohort(
            bundles, lambda bundle: bundle.preparation.feature_names, "array<string>"
        )
        + "[place]"
    )


def permutation_explainer(background: np.ndarray, model: Model) -> Explainer:
    explainer = PermutationExplainer.against(background, model.predict)
    return (
        explainer.knowing(model.weights, model.intercept)
        if isinstance(model, LinearModel)
        else explainer
    )


def regression_explainer(background: np.ndarray, model: Model) -> Explainer:
    return KernelShapExplainer.against(background, model.predict)


def _build_explainer(bundle: Bundle, decimals: int | None) -> Explainer:
    explainer = permutation_explainer(bundle.background, bundle.model)
    return (
        explainer
        if decimals is None
        else lambda features: explainer(np.round(features, decimals))
    )


def with_shapley_values(
    encoded_df: DataFrame, bundles: Bundles, decimals: int | None = None
) -> DataFrame:
    """Add `contributions` (Shapley values of the probability) and `base_value` (the mean background prediction).

    If `decimals` is set, patients whose features are equal after rounding share one explanation.
    """
    explainers = {
        cohort: _build_explainer(bundle, decimals) for cohort, bundle in bundles.items()
    }
    base_value = _lookup_by_cohort(
        bundles, lambda bundle: bundle.model.predict(bundle.background).mean(), "double"
    )
    explained_df = encoded_df.withColumn(
        "contributions", apply_by_key(explainers, "cohort", returns="array<double>")
    )
    return with_columns(explained_df, base_value=base_value)


def with_linear_contributions(encoded_df: DataFrame, bundles: Bundles) -> DataFrame:
    """Add log-odds `contributions` for linear models, computed as weight * (value - background mean)."""
    means = _lookup_by_cohort(
        bundles, lambda bundle: bundle.background.mean(axis=0), "array<double>"
    )
    weights = _lookup_by_cohort(
        bundles, lambda bundle: bundle.model.weights, "array<double>"
    )
    offsets = f"zip_with(features, {means}, (value, mean) -> value - mean)"
    return with_columns(
        encoded_df,
        contributions=f"zip_with({offsets}, {weights}, (excess, weight) -> weight * excess + 0D)",
    )


def top_feature_names(bundles: Bundles, k: int) -> str:
    """Return SQL for the top `k` feature names by absolute `contributions`, breaking ties by feature order."""
    return f"transform({top_k_abs_indices('contributions', k)}, place -> {feature_name(bundles)})"


def top_contributors(explained_df: DataFrame, bundles: Bundles, k: int) -> DataFrame:
    """Explode each row's top `k` contributions by magnitude, ranked by `contributor_no`; feature order breaks ties."""
    top_indices = top_k_abs_indices("contributions", k)
    return with_columns(
        project(
            explained_df, "*", f"posexplode({top_indices}) AS (strength_no, place)"
        ),
        contributor_no="strength_no + 1",
        feature=feature_name(bundles),
        feature_value="features[place]",
        contribution="contributions[place]",
        direction=direction("contributions[place]"),
    )


def waterfall_steps(
    explained_df: DataFrame, bundles: Bundles, max_bars: int
) -> DataFrame:
    """Explode each row into waterfall bars from its `base_value` to its probability, largest magnitude first.

    If there are more than `max_bars` features, the last bar sums the remaining ones and has a null `feature`.
    """
    ranked_df = with_columns(
        explained_df, places=top_k_abs_indices("contributions", "size(contributions)")
    )
    ranked_df = with_columns_no_inline(
        ranked_df, ordered="transform(places, place -> contributions[place])"
    )
    steps_df = with_columns(
        ranked_df, bar_no=f"explode(sequence(1, least(size(ordered), {max_bars})))"
    )
    steps_df = with_columns(
        steps_df,
        place="places[bar_no - 1]",
        n_features=f"if(bar_no < {max_bars}, 1, size(ordered) - bar_no + 1)",
    )
    return with_columns(
        steps_df,
        feature=f"if(n_features = 1, {feature_name(bundles)}, NULL)",
        feature_value="if(n_features = 1, features[place], NULL)",
        start_value=f"base_value + {array_sum('slice(ordered, 1, bar_no - 1)')}",
        end_value=f"base_value + {array_sum('slice(ordered, 1, bar_no - 1 + n_features)')}",
    )


def _explode_contributions(explained_df: DataFrame) -> DataFrame:
    return explained_df.selectExpr(
        "cohort", "posexplode_outer(contributions) AS (place, value)"
    )


def global_importance(explained_df: DataFrame, bundles: Bundles) -> DataFrame:
    """Rank each cohort's features by their mean absolute Shapley value."""
    # Summing decimals makes the mean independent of the order in which tasks finish.
    mean_abs_expr = "double(sum(CAST(abs(value) AS decimal(24, 14)))) / count(*)"
    exploded_df = _explode_contributions(explained_df)
    return project(
        aggregate(
            exploded_df,
            ["cohort", "place"],
            n_records="count(*)",
            importance=mean_abs_expr,
        ),
        cohort="cohort",
        feature=feature_name(bundles),
        n_records="n_records",
        importance="importance",
        importance_rank="row_number() OVER (PARTITION BY cohort ORDER BY importance DESC, place)",
    )


def summarise_contributions(explained_df: DataFrame, bundles: Bundles) -> DataFrame:
    """Compute the exact quartiles, min, max and mean absolute value of each feature's contributions."""
    agg_exprs = {
        "n_rows": "sum(copies)",
        "n_increasing": "sum(if(value > 1e-12, copies, 0))",
        "min_value": "min(value)",
        "q1": quantile(0.25),
        "median": quantile(0.5),
        "q3": quantile(0.75),
        "max_value": "max(value)",
        "mean_abs": "sum(abs(value) * copies) / sum(copies)",
    }
    group_cols = ["cohort", "place"]
    return project(
        aggregate(
            rank_values(_explode_contributions(explained_df), group_cols),
            group_cols,
            **agg_exprs,
        ),
        "cohort",
        f"{feature_name(bundles)} AS feature",
        *agg_exprs,
        importance_rank="row_number() OVER (PARTITION BY cohort ORDER BY mean_abs DESC, place)",
    )


def _agreement_of_baselines(
    weights: np.ndarray, baselines: Sequence[np.ndarray], features: np.ndarray
) -> np.ndarray:
    def compare_block(block: np.ndarray) -> np.ndarray:
        return rank_agreement(
            *(
                np.round(np.abs(weights * (block - baseline)), 9)
                for baseline in baselines
            )
        )

    return apply_in_blocks(compare_block, features, 256)


def baseline_agreement(materialized_df: DataFrame, bundles: Bundles) -> DataFrame:
    """Add `spearman` and `top3_overlap` between two linear explanations of each row.

    One uses the bundle's background mean as its baseline; the other uses the mean of all rows in the cohort.
    """
    sums = KeyedAggregator(materialized_df, "cohort", ["features"]).add_up(
        lambda _, x: np.append(len(x), x.sum(axis=0))
    )
    agreement_fns = {}
    for cohort, totals in sums.items():
        baselines = [bundles[cohort].background.mean(axis=0), totals[1:] / totals[0]]
        agreement_fns[cohort] = partial(
            _agreement_of_baselines, bundles[cohort].model.weights, baselines
        )
    metrics_df = materialized_df.withColumn(
        "agreement", apply_by_key(agreement_fns, "cohort", returns="array<double>")
    )
    return with_columns(
        metrics_df,
        spearman="nanvl(agreement[0], NULL)",
        top3_overlap="int(agreement[1])",
    ).drop("agreement")


def _timed_agreement(
    explainers: Sequence[Explainer], features: np.ndarray
) -> np.ndarray:
    """Return three columns per explainer: rank correlation and top-3 overlap with the first, and seconds per row."""
    columns, reference = [], None
    for explainer in explainers:
        start_time = time.perf_counter()
        magnitudes = np.round(np.abs(explainer(features)), 9)
        seconds_per_row = (time.perf_counter() - start_time) / len(features)
        reference = magnitudes if reference is None else reference
        columns += [
            rank_agreement(reference, magnitudes),
            np.full(len(features), seconds_per_row),
        ]
    return np.column_stack(columns)


def compare_explainers(
    encoded_df: DataFrame,
    explainer_names: Sequence[str],
    explainers: Mapping[str, Sequence[Explainer]],
) -> DataFrame:
    """Compute, per cohort, each explainer's runtime and its agreement with the cohort's first explainer."""
    agreement_fns = {
        cohort: partial(_timed_agreement, candidates)
        for cohort, candidates in explainers.items()
    }
    metrics_df = encoded_df.withColumn(
        "figures", apply_by_key(agreement_fns, "cohort", returns="array<double>")
    )
    exploded_df = with_columns(
        project(
            metrics_df,
            "cohort",
            "figures",
            f"posexplode({literal(explainer_names)}) AS (number, explainer)",
        ),
        spearman="nanvl(figures[3 * number], NULL)",
        overlap="int(figures[3 * number + 1])",
        seconds="figures[3 * number + 2]",
    )
    return aggregate(
        exploded_df,
        ["cohort", "explainer"],
        n_records="count(*)",
        mean_spearman="avg(spearman)",
        min_spearman="min(spearman)",
        mean_top3_overlap="avg(overlap)",
        min_top3_overlap="min(overlap)",
        seconds_per_record="avg(seconds)",
    )
