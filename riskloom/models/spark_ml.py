"""Adapters for using Spark ML estimators as learners."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml import PredictionModel, Predictor
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.frames import aggregate, run_concurrently, with_columns
from riskloom.functions.literals import literal
from riskloom.models.base import ConstantModel, FitRequest, Model, fold_column
from riskloom.operators.designs import Design
from riskloom.workspace import materialize, get_rows_per_task

# An iterative fit takes hundreds of short passes, in which smaller partitions cost more to schedule than to scan.
MIN_PARTITION_ROWS = 5_000
MIN_ITERATIVE_PARTITION_ROWS = 20_000


def _as_vector(n_categories: Sequence[int]) -> Column:
    """Convert `features` to a vector with metadata marking the categorical features.

    Spark ML rejects negative category codes, so unknown values (-1) are mapped to one extra category.
    """
    if not any(n_categories):
        return array_to_vector(F.col("features")).alias("features")
    unknown_code = f"{literal([count or -1 for count in n_categories])}[place]"
    encoded = F.expr(
        f"transform(features, (value, place) -> if(value = -1, {unknown_code}, value))"
    )
    nominal_attrs = [
        {"idx": index, "num_vals": count + 1}
        for index, count in enumerate(n_categories)
        if count
    ]
    metadata = {
        "ml_attr": {"attrs": {"nominal": nominal_attrs}, "num_attrs": len(n_categories)}
    }
    return array_to_vector(encoded).alias("features", metadata=metadata)


@dataclass(frozen=True)
class SparkModel:
    """A fitted Spark ML model. It scores DataFrames in the JVM, so it cannot be bundled or explained inside a task."""

    fitted: PredictionModel
    n_categories: tuple[int, ...] = ()

    @classmethod
    def fit(
        cls, estimator: Predictor, train_df: DataFrame, n_categories: Sequence[int]
    ) -> SparkModel:
        """Fit on `features` and `label`. Trees treat a feature as categorical if its categories fit in `maxBins`."""
        max_bins = estimator.getMaxBins() if estimator.hasParam("maxBins") else 0
        n_categories = tuple(count if count < max_bins else 0 for count in n_categories)
        return cls(
            estimator.copy().fit(train_df.select(_as_vector(n_categories), "label")),
            n_categories,
        )

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        vector_df = df.select(
            F.struct("*").alias("given"), _as_vector(self.n_categories)
        )
        is_classifier = self.fitted.hasParam("probabilityCol")
        probability = (
            vector_to_array(F.col("probability"))[1]
            if is_classifier
            else F.col("prediction")
        )
        return self.fitted.transform(vector_df).select(
            "given.*", probability.alias(output_col)
        )


def fit_each(design: Design, requests: Sequence[FitRequest]) -> list[Model]:
    """Run a distributed fit of each request's `estimator` concurrently and pass the result to its learner's `adopt`.

    Requests with the same trial and held-out fold share one materialised training set.
    """
    train_df = with_columns(design.train_rows, fold=fold_column(design))
    trials = {trial.name: trial for trial in design.trials}
    counts = aggregate(
        train_df, ["trial", "fold"], n_rows="count(*)", n_positive="sum(target)"
    ).collect()
    spark = train_df.sparkSession
    cores_per_fit = math.ceil(
        spark.sparkContext.defaultParallelism * min(1, 2 / len(requests))
    )
    min_partition_rows = (
        MIN_ITERATIVE_PARTITION_ROWS
        if requests[0].learner.estimator.hasParam("maxIter")
        else MIN_PARTITION_ROWS
    )

    def prepare_train_set(
        trial: str, held_out: int | None
    ) -> DataFrame | ConstantModel:
        fold_counts = [
            row for row in counts if row.trial == trial and row.fold != held_out
        ]
        n_rows = sum(row.n_rows for row in fold_counts)
        if constant_model := ConstantModel.for_counts(
            n_rows, sum(row.n_positive for row in fold_counts)
        ):
            return constant_model
        n_partitions = max(
            1,
            min(cores_per_fit, n_rows // min_partition_rows),
            n_rows // get_rows_per_task(spark),
        )
        subset_df = train_df.where(
            f"trial = {literal(trial)} AND NOT fold <=> {literal(held_out)}"
        )
        # Spark ML's random sampling depends on partitioning and row order, so derive both from record_id.
        sorted_df = subset_df.repartition(
            n_partitions, "record_id"
        ).sortWithinPartitions("record_id")
        return materialize(sorted_df.selectExpr("features", "target AS label"))

    subset_keys = list(
        dict.fromkeys((request.trial, request.held_out) for request in requests)
    )
    train_sets = dict(
        zip(
            subset_keys,
            run_concurrently(
                spark, [partial(prepare_train_set, *key) for key in subset_keys]
            ),
        )
    )

    def fit(request: FitRequest) -> Model:
        if isinstance(
            df_or_model := train_sets[request.trial, request.held_out], ConstantModel
        ):
            return df_or_model
        return request.learner.adopt(
            SparkModel.fit(
                request.learner.estimator,
                df_or_model,
                trials[request.trial].n_categories,
            )
        )

    return run_concurrently(spark, [partial(fit, request) for request in requests])


@dataclass(frozen=True)
class SparkLearner:
    """Wraps a probabilistic Spark ML classifier, or a regressor of the 0/1 target, that uses default column names."""

    estimator: Predictor

    fit_all = staticmethod(fit_each)

    @staticmethod
    def adopt(model: SparkModel) -> SparkModel:
        return model
