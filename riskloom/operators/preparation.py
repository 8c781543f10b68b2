"""Fit preprocessors on training rows: imputation values, clipping bounds and category lists."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from operator import add

from pyspark.sql import DataFrame

from riskloom.cohorts import Layout
from riskloom.frames import (
    aggregate,
    run_concurrently,
    with_columns,
    ensure_parallelism,
    union,
)
from riskloom.functions.literals import literal, lookup
from riskloom.functions.text import format_plain_decimal
from riskloom.operators.designs import Design, Trial, with_inner_folds
from riskloom.operators.encoding import FeatureRule, Preparation, encode
from riskloom.operators.field_statistics import (
    FieldStatistics,
    NumericStatistics,
    iqr_fences,
    field_statistics,
)
from riskloom.operators.imputation import fill_from_neighbours
from riskloom.workspace import materialize


@dataclass(frozen=True)
class PreprocessingConfig:
    """Options for fitting a preprocessor.

    `fill` is 'median', 'mean' or 'none'. `asks_neighbours` applies KNN imputation to missing measurements
    before fitting. `fitted_on` is 'train', or 'all', which includes test rows to show the effect of data leakage.
    """

    fill: str = "median"
    asks_neighbours: bool = False
    clips: bool = True
    derives: bool = True
    fitted_on: str = "train"


STANDARD_CONFIG = PreprocessingConfig()
VARIANTS = {
    "standard": STANDARD_CONFIG,
    "no_clipping": PreprocessingConfig(clips=False),
    "no_derived": PreprocessingConfig(derives=False),
    "mean_fill": PreprocessingConfig(fill="mean"),
    "knn_fill": PreprocessingConfig(asks_neighbours=True),
    "keep_missing": PreprocessingConfig(fill="none"),
    "leaky": PreprocessingConfig(fitted_on="all"),
}

FEATURE_COLUMNS = (
    "trial",
    "cohort",
    "record_id",
    "split",
    "target",
    "fold",
    "features",
)


def _numeric_rule(
    name: str, statistics: NumericStatistics, config: PreprocessingConfig
) -> FeatureRule:
    if statistics.median is None:
        fill, bounds = (
            (None, (None, None)) if config.fill == "none" else (0.0, (0.0, 0.0))
        )
    else:
        fill = {"median": statistics.median, "mean": statistics.mean, "none": None}[
            config.fill
        ]
        bounds = iqr_fences(*statistics.quartiles[config.fill])
    formatted_fill = None if fill is None else format_plain_decimal(fill)
    return FeatureRule(
        name, "numeric", formatted_fill, *(bounds if config.clips else ())
    )


def _categorical_rule(
    name: str, counts: dict[str | None, int], is_text: bool, config: PreprocessingConfig
) -> FeatureRule:
    categories = sorted(
        (value for value in counts if value is not None), key=str if is_text else float
    )
    formatted = {
        value: value if is_text else format_plain_decimal(float(value))
        for value in categories
    }
    most_frequent = formatted.get(max(categories, key=counts.get, default=None))
    fill = None if config.fill == "none" else most_frequent
    return FeatureRule(
        name,
        "categorical",
        fill,
        categories=tuple(formatted.values()),
        match_numbers=not is_text,
    )


def build_preprocessor(
    layout: Layout,
    statistics: FieldStatistics,
    trial: str,
    config: PreprocessingConfig = STANDARD_CONFIG,
) -> Preparation:
    """Build a preprocessor with numeric, derived and categorical feature rules, in that order."""
    numeric_rules = [
        _numeric_rule(
            field.name,
            statistics.numeric.get((trial, index), NumericStatistics()),
            config,
        )
        for index, field in enumerate(layout.numeric_fields)
    ]
    derived_rules = [
        FeatureRule(name, "derived") for name in layout.cohort.derived if config.derives
    ]
    categorical_rules = [
        _categorical_rule(
            field.name,
            statistics.category_counts.get((trial, index), {}),
            field.name in layout.text_columns,
            config,
        )
        for index, field in enumerate(layout.categorical_fields)
    ]
    return Preparation(
        (*numeric_rules, *derived_rules, *categorical_rules),
        keeps_gaps=config.fill == "none",
    )


def fit_preprocessors(design: Design) -> dict[str, Preparation]:
    """Fit the standard preprocessor for each trial, using only its training rows."""
    statistics = field_statistics(design.train_rows)
    return {
        trial.name: build_preprocessor(trial.layout, statistics, trial.name)
        for trial in design.trials
    }


def _encode_design(design: Design, preprocessors: dict[str, Preparation]) -> Design:
    return design.with_rows(encode(design.rows, "trial", preprocessors)).prepared_by(
        preprocessors
    )


def prepare(design: Design) -> Design:
    """Fit each trial's preprocessor on its training rows and add `features` to all its rows."""
    return _encode_design(design, fit_preprocessors(design))


def materialize_features(design: Design) -> Design:
    """Materialize only the columns that models need, for training that makes multiple passes over the data."""
    columns = [column for column in FEATURE_COLUMNS if column in design.rows.columns]
    return design.with_rows(materialize(design.rows.select(*columns)))


def prepare_with_folds(design: Design) -> Design:
    """Materialize features with inner folds. The preprocessor is fitted on all training rows, not per inner fold."""
    actions = [lambda: with_inner_folds(design), lambda: fit_preprocessors(design)]
    return materialize_features(
        _encode_design(*run_concurrently(design.rows.sparkSession, actions))
    )


def fit_variants(design: Design, variants: Sequence[str]) -> dict[str, Preparation]:
    """Fit a preprocessor for each TRIAL/VARIANT. Variants fitted on the same rows share their statistics."""
    configs = {variant: VARIANTS[variant] for variant in variants}
    split_dfs = {"train": design.train_rows, "all": design.rows}
    required_splits = sorted({config.fitted_on for config in configs.values()})
    fit_df = union(
        with_columns(split_dfs[split], trial=f"concat(trial, '/{split}')")
        for split in required_splits
    )
    statistics = field_statistics(
        fit_df, sorted({config.fill for config in configs.values()})
    )

    def fit(trial: Trial, config: PreprocessingConfig) -> Preparation:
        return build_preprocessor(
            trial.layout, statistics, f"{trial.name}/{config.fitted_on}", config
        )

    return {
        f"{trial.name}/{name}": fit(trial, config)
        for trial in design.trials
        for name, config in configs.items()
    }


def _explode_variants(df: DataFrame, variants: Sequence[str]) -> DataFrame:
    return with_columns(
        with_columns(df, variant=f"explode({literal(variants)})"),
        trial="concat(trial, '/', variant)",
    )


def prepare_variants(design: Design, variants: Sequence[str]) -> Design:
    """Expand each trial into one trial per variant, adding `variant` and `features` columns."""

    def encode_variants(names: Sequence[str], use_knn: bool) -> Design:
        source = (
            design.with_rows(materialize(fill_from_neighbours(design)))
            if use_knn
            else design
        )
        trials = (
            replace(trial, name=f"{trial.name}/{name}", variant=name)
            for trial in design.trials
            for name in names
        )
        return _encode_design(
            Design(_explode_variants(source.rows, names), tuple(trials)),
            fit_variants(source, names),
        )

    variant_groups = defaultdict(list)
    for variant in variants:
        variant_groups[VARIANTS[variant].asks_neighbours].append(variant)
    designs = run_concurrently(
        design.rows.sparkSession,
        [
            partial(encode_variants, names, use_knn)
            for use_knn, names in variant_groups.items()
        ],
    )
    return reduce(add, designs)


def compare_variants(design: Design, variants: Sequence[str]) -> DataFrame:
    """Measure how each variant's features differ from the standard preprocessor's, per cohort.

    Both encodings are computed on the same row to avoid a join. Features are matched by name.
    """
    actions = [
        lambda: fit_preprocessors(design),
        lambda: fit_variants(design, variants),
    ]
    standard_preprocessors, variant_preprocessors = run_concurrently(
        design.rows.sparkSession, actions
    )
    feature_positions = {}
    for trial in design.trials:
        standard_names = standard_preprocessors[trial.name].feature_names
        for variant in variants:
            names = variant_preprocessors[f"{trial.name}/{variant}"].feature_names
            feature_positions[f"{trial.name}/{variant}"] = (
                None
                if names == standard_names
                else [standard_names.index(name) for name in names]
            )
    standard_df = encode(
        ensure_parallelism(design.rows, "record_id"),
        "trial",
        standard_preprocessors,
        into="shipped",
    )
    paired_df = with_columns(
        encode(
            _explode_variants(standard_df, variants), "trial", variant_preprocessors
        ),
        places=lookup("trial", feature_positions, "array<int>"),
    )
    paired_df = with_columns(
        paired_df,
        shipped="coalesce(transform(places, place -> shipped[place]), shipped)",
    )
    abs_diff = "if(abs(own - standard) <= 1e-8 + 1e-5 * abs(standard), 0D, abs(own - standard))"
    nonzero_diffs = f"if(features = shipped, array(), array_remove(zip_with(features, shipped, (own, standard) -> {abs_diff}), 0D))"
    return aggregate(
        with_columns(paired_df, gaps=nonzero_diffs),
        ["cohort", "variant"],
        n_rows="count(*)",
        n_features="max(size(features))",
        n_cells_different="sum(size(gaps))",
        n_rows_different="count_if(size(gaps) > 0)",
        max_abs_diff="coalesce(max(array_max(gaps)), 0D)",
        identical="bool_and(places IS NULL AND size(gaps) = 0)",
    )
