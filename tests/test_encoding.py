"""Test the feature encoder and its underlying text functions against hand-computed values."""

from __future__ import annotations

import pytest
from pytest import approx

from riskloom.frames import with_columns, create_local_dataframe, project
from riskloom.functions import text
from riskloom.functions.literals import lookup
from riskloom.operators.encoding import (
    FeatureRule,
    Preparation,
    encode_texts,
    input_positions,
)

VALID_NUMBERS = {
    "12": 12.0,
    "-.5": -0.5,
    "3.": 3.0,
    " +1e2 ": 100.0,
    "0" * 400 + "7": 7.0,
}
INVALID_NUMBERS = [
    None,
    "",
    "-",
    ".",
    "1-2",
    "1.2.3",
    "\t1",
    "1e999",
    "9" * 400,
    "NaN",
    "Infinity",
    "12d",
    "0x1p3",
]


def collect_features(spark, rules, *patients):
    preprocessors = {"any": Preparation(tuple(rules))}
    rows = [("any", list(patient), list(patient.values())) for patient in patients]
    input_df = create_local_dataframe(
        spark, rows, "cohort string, names array<string>, texts array<string>"
    )
    encoded_df = encode_texts(
        with_columns(input_df, **input_positions("names", preprocessors)),
        "texts",
        preprocessors,
    )
    return [row.features for row in encoded_df.collect()]


def test_scalar_array_and_python_number_parsers_agree(spark):
    expected = VALID_NUMBERS | dict.fromkeys(INVALID_NUMBERS)
    input_df = create_local_dataframe(
        spark,
        [(raw_value, [raw_value, "1"]) for raw_value in expected],
        "text string, texts array<string>",
    )
    actual = project(
        input_df,
        alone=text.try_cast_number("text"),
        in_array=f"{text.numbers('texts')}[0]",
    ).collect()
    assert actual == [(value, value) for value in expected.values()]
    assert [text.parse_number(raw_value) for raw_value in expected] == list(
        expected.values()
    )


def test_lookup_preserves_special_characters_and_nulls(spark):
    mapping = {"it's": ["a \\ b", '"${spark.app.name}"'], "\N{EM DASH}\n": [None, ""]}
    keys_df = create_local_dataframe(
        spark, [(key,) for key in (*mapping, "other", None)], "key string"
    )
    actual = project(keys_df, found=lookup("key", mapping, "array<string>")).collect()
    assert [row.found for row in actual] == [*mapping.values(), None, None]


def test_numeric_features_are_imputed_then_clipped(spark):
    rules = [
        FeatureRule("a", "numeric", "50", 0.0, 10.0),
        FeatureRule("b", "numeric", "2", None, 5.0),
    ]
    patients = [
        {"a": "-3", "b": "-1e9"},
        {"b": "many"},
        {"b": "6", "other": "1", "a": "0"},
    ]
    assert collect_features(spark, rules, *patients) == [[0, -1e9], [10, 2], [0, 5]]


def test_category_encoding_uses_first_numeric_or_string_match(spark):
    rule = FeatureRule(
        "c", "categorical", "7.00", categories=("3.0", "3", "yes", "7", "")
    )
    codes = {
        "3": 0,
        "3.0": 0,
        " 3e0": 0,
        "yes": 2,
        "Yes": -1,
        "yes ": -1,
        "7.0": 3,
        "8": -1,
        "": 4,
        None: 3,
    }
    assert collect_features(spark, [rule], *({"c": value} for value in codes)) == [
        [code] for code in codes.values()
    ]


def test_long_and_unprintable_categories_match_exactly(spark):
    categories = ("x" * 200_000, "x" * 200_000 + "y", "\0\x7f\N{PILL}")
    rule = FeatureRule("c", "categorical", categories=categories)
    assert collect_features(
        spark, [rule], *({"c": value} for value in (*categories, "x"))
    ) == [[0], [1], [2], [-1]]


def test_derived_features_use_clipped_values_and_preserve_order(spark):
    rules = [
        FeatureRule("heart_rate_reserve", "derived"),
        FeatureRule("sex", "categorical", "1", categories=("0", "1")),
        FeatureRule("age", "numeric", "50", 0.0, 80.0),
        FeatureRule("chol_age_ratio", "derived"),
        FeatureRule("thalach", "numeric", "150"),
        FeatureRule("chol", "numeric", "200"),
    ]
    elderly, newborn = collect_features(
        spark, rules, {"age": "95", "sex": "0"}, {"age": "0"}
    )
    assert elderly == [-10, 0, 80, 2.5, 150, 200] and newborn == approx(
        [70, 1, 0, 200_000, 150, 200]
    )


@pytest.mark.parametrize(
    ("feature", "message"),
    [("luck", "No formula"), ("chol_age_ratio", "needs the field")],
)
def test_rejects_derived_feature_with_missing_formula_or_input(spark, feature, message):
    with pytest.raises(ValueError, match=message):
        collect_features(spark, [FeatureRule(feature, "derived")], {})
