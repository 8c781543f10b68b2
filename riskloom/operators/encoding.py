"""Fitted preprocessors and the encoding of patient values into model features.

Training and serving share this encoder, which prevents training-serving skew.
Encoding is a projection with the rules inlined as literals, so it needs no shuffle and supports streaming.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame

from riskloom.frames import with_columns, project
from riskloom.functions import categories
from riskloom.functions.derived import derived_feature_sql
from riskloom.functions.literals import array, lookup, case_when
from riskloom.functions.text import numbers, parse_number

KINDS = ("numeric", "derived", "categorical")
INPUT_KINDS = ("numeric", "categorical")

_CLIPPING_TYPE = "array<struct<fill double, low double, high double>>"
_ENCODING_TYPE = f"array<struct<fill double, categories {categories.INDEX_TYPE}>>"


@dataclass(frozen=True)
class FeatureRule:
    """The fitted transformation for one feature.

    Numeric features are imputed with `fill` and clipped to the bounds. Categorical features are imputed with
    `fill` and encoded as their index in `categories`, or -1 if unseen; with `match_numbers`, 3 matches 3.0.
    Derived features are computed from their formula. Without a fill value, missing values stay null, except
    that missing categories become -1 if the preprocessor does not preserve nulls.
    """

    name: str
    kind: str
    fill: str | None = None
    lower_bound: float | None = None
    upper_bound: float | None = None
    categories: tuple[str, ...] = ()
    match_numbers: bool = True

    def clipping(self) -> dict[str, float | None]:
        """Return a numeric rule's bounds and its fill value clipped to them."""
        low = -math.inf if self.lower_bound is None else self.lower_bound
        high = math.inf if self.upper_bound is None else self.upper_bound
        fill = parse_number(self.fill)
        return {
            "fill": None if fill is None else min(max(fill, low), high),
            "low": low,
            "high": high,
        }

    def coding(self, keep_nulls: bool) -> dict[str, Any]:
        """Return a categorical rule's category index and encoded fill value."""
        index = categories.CategoryIndex.of(self.categories, self.match_numbers)
        return {
            "fill": None if self.fill is None and keep_nulls else index.find(self.fill),
            "categories": vars(index),
        }


@dataclass(frozen=True)
class Preparation:
    """A model's fitted feature rules, in feature order."""

    rules: tuple[FeatureRule, ...]
    keeps_gaps: bool = False

    @property
    def feature_names(self) -> list[str]:
        return [rule.name for rule in self.rules]

    @property
    def input_names(self) -> list[str]:
        return [rule.name for rule in self.rules if rule.kind in INPUT_KINDS]

    @property
    def categorical_positions(self) -> list[int]:
        return [
            position
            for position, rule in enumerate(self.rules)
            if rule.kind == "categorical"
        ]

    def of_kind(self, kind: str) -> list[FeatureRule]:
        return [rule for rule in self.rules if rule.kind == kind]

    def derived_features(self) -> str:
        """Return SQL for the array of derived features, computed from `clipped` measurements and category `codes`."""
        field_exprs = {
            rule.name: f"clipped[{index}]"
            for index, rule in enumerate(self.of_kind("numeric"))
        }
        field_exprs |= {
            rule.name: f"codes[{index}]"
            for index, rule in enumerate(self.of_kind("categorical"))
        }
        return array(
            (
                derived_feature_sql(rule.name, field_exprs)
                for rule in self.of_kind("derived")
            ),
            "double",
        )

    def arrangement(self) -> list[int]:
        """Return each feature's position when the features are grouped by kind."""
        rules_by_kind = [rule for kind in KINDS for rule in self.of_kind(kind)]
        return [rules_by_kind.index(rule) for rule in self.rules]


def encode(
    df: DataFrame,
    key_col: str,
    preprocessors: Mapping[str, Preparation],
    into: str = "features",
) -> DataFrame:
    """Add features encoded from each row's `measurements` and `choices`, selecting the preprocessor by `key_col`."""
    clip_params = {
        name: [rule.clipping() for rule in prep.of_kind("numeric")]
        for name, prep in preprocessors.items()
    }
    encodings = {
        name: [rule.coding(prep.keeps_gaps) for rule in prep.of_kind("categorical")]
        for name, prep in preprocessors.items()
    }
    # Trials in a cohort share their formulas, so deduplicating them keeps the plan from growing with the trial count.
    formulas = sorted({prep.derived_features() for prep in preprocessors.values()})
    formula_set_ids = {
        name: str(formulas.index(prep.derived_features()))
        for name, prep in preprocessors.items()
    }
    encoded_df = with_columns(
        df,
        clipped=f"""zip_with(measurements, {lookup(key_col, clip_params, _CLIPPING_TYPE)}, (value, rule) ->
            if(value IS NULL, rule.fill, least(greatest(value, rule.low), rule.high)))""",
        codes=f"""zip_with(choices, {lookup(key_col, encodings, _ENCODING_TYPE)}, (choice, rule) ->
            if(choice IS NULL, rule.fill, {categories.position("choice", "rule.categories")}))""",
        formula_set=lookup(key_col, formula_set_ids, "string"),
    )
    derived_expr = case_when(
        "formula_set", {str(index): sql for index, sql in enumerate(formulas)}
    )
    features_expr = f"concat(clipped, CAST({derived_expr} AS array<double>), codes)"
    feature_orders = {name: prep.arrangement() for name, prep in preprocessors.items()}
    if any(order != sorted(order) for order in feature_orders.values()):
        features_expr = f"transform({lookup(key_col, feature_orders, 'array<int>')}, place -> {features_expr}[place])"
    return project(encoded_df, *df.columns, **{into: features_expr})


def input_positions(
    names_expr: str, preprocessors: Mapping[str, Preparation]
) -> dict[str, str]:
    """Return SQL for `numeric_places` and `categorical_places`: the indices of a `cohort`'s inputs in `names_expr`.

    Duplicate names resolve to the first occurrence, and missing names get index -1.
    """

    def positions_sql(kind: str) -> str:
        inputs = {
            cohort: [rule.name for rule in prep.of_kind(kind)]
            for cohort, prep in preprocessors.items()
        }
        return f"transform({lookup('cohort', inputs, 'array<string>')}, name -> int(array_position({names_expr}, name)) - 1)"

    return {f"{kind}_places": positions_sql(kind) for kind in INPUT_KINDS}


def fixed_input_positions(
    names: Mapping[str, Sequence[str]],
    preprocessors: Mapping[str, Preparation],
    kind: str,
) -> str:
    """Return SQL for the `input_positions` of one kind when all rows in a cohort have the same field names."""
    positions = {
        cohort: [
            names[cohort].index(rule.name) if rule.name in names[cohort] else -1
            for rule in prep.of_kind(kind)
        ]
        for cohort, prep in preprocessors.items()
        if cohort in names
    }
    return lookup("cohort", positions, "array<int>")


def encode_texts(
    df: DataFrame, values_expr: str, preprocessors: Mapping[str, Preparation]
) -> DataFrame:
    """Encode patient records by `cohort` from an array of strings and the `input_positions` columns.

    No cleaning is applied; non-numeric measurements are treated as missing.
    """
    inputs_df = with_columns(
        df,
        measurements=f"transform(numeric_places, place -> get({values_expr}, place))",
        choices=f"transform(categorical_places, place -> get({values_expr}, place))",
    )
    encoded_df = encode(
        with_columns(inputs_df, measurements=numbers("measurements")),
        "cohort",
        preprocessors,
    )
    return encoded_df.drop(
        "measurements", "choices", "numeric_places", "categorical_places"
    )
