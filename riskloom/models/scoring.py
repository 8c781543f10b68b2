"""Scoring DataFrames with fitted models. A string-valued key expression selects the model for each row."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from riskloom.frames import with_columns, union
from riskloom.functions.literals import array, literal, lookup
from riskloom.functions.vectors import apply_by_key
from riskloom.models.base import Model
from riskloom.models.linear import LinearModel
from riskloom.models.spark_ml import SparkModel


def _with_logistic_probability(
    df: DataFrame, key_expr: str, models: Mapping[str, LinearModel], output_col: str
) -> DataFrame:
    coefficients = {
        name: np.append(model.intercept, model.weights)
        for name, model in models.items()
    }
    n_features = max((len(model.weights) for model in models.values()), default=0)
    terms = [
        f"coalesce(get(features, {index}) * get(coefficients, {index + 1}), 0D)"
        for index in range(n_features)
    ]
    coefficients_df = with_columns(
        df, coefficients=lookup(key_expr, coefficients, "array<double>")
    )
    log_odds = " + ".join([*terms, "coefficients[0]"])
    return with_columns(
        coefficients_df, **{output_col: f"1 / (1 + exp(-({log_odds})))"}
    ).drop("coefficients")


def _score_single_model(
    df: DataFrame, model: Model | SparkModel, output_col: str
) -> DataFrame:
    if isinstance(model, SparkModel):
        return model.score(df, output_col)
    return with_probability(df, "'only'", {"only": model}, output_col)


def with_probability(
    df: DataFrame,
    key_expr: str,
    models: Mapping[str, Model | SparkModel],
    output_col: str = "probability",
) -> DataFrame:
    """Add a column with the probability predicted from each row's `features`.

    Logistic models are compiled to a SQL expression and Spark ML models transform the rows matching their key, so
    both run entirely in the JVM. All other models score Arrow batches.
    """
    if all(isinstance(model, LinearModel) for model in models.values()):
        return _with_logistic_probability(df, key_expr, models, output_col)
    if any(isinstance(model, SparkModel) for model in models.values()):
        return union(
            _score_single_model(
                df.where(f"{key_expr} = {literal(name)}"), model, output_col
            )
            for name, model in models.items()
        )
    return df.withColumn(
        output_col,
        apply_by_key({name: model.predict for name, model in models.items()}, key_expr),
    )


def _predict_stacked(models: Sequence[Model], features: np.ndarray) -> np.ndarray:
    return np.column_stack([model.predict(features) for model in models])


def _score_sequentially(
    df: DataFrame, models: Sequence[Model | SparkModel], output_col: str
) -> DataFrame:
    score_cols = [f"{output_col}_{index}" for index in range(len(models))]
    for score_col, model in zip(score_cols, models):
        df = _score_single_model(df, model, score_col)
    return with_columns(df, **{output_col: array(score_cols)}).drop(*score_cols)


def with_probabilities(
    df: DataFrame,
    key_expr: str,
    models: Mapping[str, Sequence[Model | SparkModel]],
    output_col: str,
) -> DataFrame:
    """Add an array column with one probability from each model for the row's key."""
    if any(
        isinstance(model, SparkModel)
        for key_models in models.values()
        for model in key_models
    ):
        groups = (
            (df.where(f"{key_expr} = {literal(name)}"), key_models)
            for name, key_models in models.items()
        )
        return union(
            _score_sequentially(group_df, key_models, output_col)
            for group_df, key_models in groups
        )
    predictors = {
        name: partial(_predict_stacked, key_models)
        for name, key_models in models.items()
    }
    return df.withColumn(
        output_col, apply_by_key(predictors, key_expr, returns="array<double>")
    )
