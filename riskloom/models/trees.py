"""Gradient-boosted trees and random forests.

Spark ML trains each ensemble separately and holds a count per row and tree during training. Shallow ensembles
whose training set exceeds the per-task row limit are therefore trained together by `binned_trees` instead.

Trained trees are copied into NumPy arrays. That gives them the same `predict` interface as every other model, so
they can be explained, bundled and scored alongside other folds' models in one pass. An ensemble that is too large
to copy stays in the JVM, where it produces the same scores.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import SparkSession

from riskloom.frames import aggregate, with_columns, project
from riskloom.functions.vectors import apply_in_blocks, to_numpy
from riskloom.models.base import ConstantModel, FitRequest, Model, fold_column, sigmoid
from riskloom.models.binned_trees import MAX_DEPTH, Ensemble, fit_ensembles
from riskloom.models.spark_ml import SparkModel, fit_each
from riskloom.operators.designs import Design
from riskloom.settings import SEED
from riskloom.sources.files import scratch_folder
from riskloom.workspace import get_rows_per_task

# The maximum tree depth that Spark ML supports.
UNLIMITED_DEPTH = 30
MAX_COPIED_NODES = 200_000

# Schema of the node table in a saved Spark ML ensemble.
_SAVED_NODES_SCHEMA = """treeID int, nodeData struct<id int, prediction double, leftChild int, rightChild int,
    split struct<featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int>>"""


@dataclass(frozen=True)
class Trees:
    """Binary trees stored as flat node arrays. Both `children` of a leaf point to the leaf itself.

    A row goes to the left child if its feature value is at most the threshold `cut`. Where the bitmask `left_codes`
    is nonzero, the feature is a category code c (-1 if unknown) and the row goes left if bit c + 1 is set.
    """

    roots: np.ndarray
    feature: np.ndarray
    cut: np.ndarray
    children: np.ndarray
    value: np.ndarray
    left_codes: np.ndarray | None = None

    def total(self, features: np.ndarray) -> np.ndarray:
        """Return the sum of each row's leaf values across all trees."""
        if self._shallow is not None:
            return apply_in_blocks(self._shallow.total, features, 1_024)
        return apply_in_blocks(self._total_of_block, features, 128)

    @cached_property
    def _shallow(self) -> _ShallowTrees | None:
        levels = [self.roots[np.newaxis]]
        for _ in range(MAX_DEPTH):
            levels.append(
                np.concatenate([self.children[levels[-1], side] for side in (0, 1)])
            )
            if np.array_equal(self.children[levels[-1], 0], levels[-1]):
                return _ShallowTrees(self, levels)
        return None

    def _total_of_block(self, features: np.ndarray) -> np.ndarray:
        flat_features = features.ravel()
        children = self.children.ravel()
        row_offsets = np.arange(len(features))[:, np.newaxis] * features.shape[1]
        nodes = np.tile(self.roots, (len(features), 1))
        previous_nodes = None
        while not np.array_equal(nodes, previous_nodes):
            values = flat_features.take(row_offsets + self.feature.take(nodes))
            goes_right = values > self.cut.take(nodes)
            if self.left_codes is not None:
                bitmasks = self.left_codes.take(nodes)
                cat_indices = np.flatnonzero(bitmasks)
                goes_right.put(
                    cat_indices,
                    (
                        bitmasks.take(cat_indices)
                        >> (values.take(cat_indices).astype(np.int64) + 1)
                    )
                    % 2
                    == 0,
                )
            nodes, previous_nodes = children.take(2 * nodes + goes_right), nodes
        return self.value.take(nodes).sum(axis=1)


class _ShallowTrees:
    """Trees padded to complete binary trees and evaluated with row bitsets, one level of all trees at a time.

    An ensemble's nodes share few distinct splits, so each split is evaluated once per row. `levels` holds the nodes
    indexed by position and tree; each level lists the left children of the previous level, then the right children.
    """

    def __init__(self, trees: Trees, levels: Sequence[np.ndarray]):
        nodes = np.unique(np.concatenate(levels[:-1]))
        bitmasks = (
            np.zeros(len(trees.cut), np.int64)
            if trees.left_codes is None
            else trees.left_codes
        )
        self._tests = []
        split_ids = np.zeros(len(trees.cut), np.intp)
        n_splits = 0
        group_keys = 2 * trees.feature[nodes] + (bitmasks[nodes] != 0)
        for group_key in np.unique(group_keys).tolist():
            group_nodes, (feature, is_categorical) = nodes[
                group_keys == group_key
            ], divmod(group_key, 2)
            operands, inverse = np.unique(
                (bitmasks if is_categorical else trees.cut)[group_nodes],
                return_inverse=True,
            )
            self._tests.append((feature, is_categorical, operands[:, np.newaxis]))
            split_ids[group_nodes], n_splits = n_splits + inverse, n_splits + len(
                operands
            )
        self._levels = [split_ids[level] for level in levels[:-1]]
        self._values = trees.value[levels[-1].T].ravel()
        self._first_leaves = np.arange(len(trees.roots)) * len(levels[-1])

    def total(self, features: np.ndarray) -> np.ndarray:
        columns = np.ascontiguousarray(features.T)
        split_results = (
            (
                operands & (1 << (columns[feature].astype(np.int64) + 1)) == 0
                if is_categorical
                else columns[feature] > operands
            )
            for feature, is_categorical, operands in self._tests
        )
        goes_right = np.concatenate(
            [np.packbits(result, axis=1) for result in split_results]
        )
        node_masks = np.full(
            (1, len(self._first_leaves), goes_right.shape[1]), 255, np.uint8
        )
        leaf_indices = np.zeros((len(self._first_leaves), len(features)), np.uint8)
        for split_ids in self._levels:
            right_masks = node_masks & goes_right.take(split_ids, axis=0)
            leaf_indices += np.unpackbits(
                np.bitwise_or.reduce(right_masks), axis=1, count=len(features)
            ) * len(split_ids)
            node_masks = np.concatenate([node_masks ^ right_masks, right_masks])
        return apply_in_blocks(
            self._sum_of_leaves, np.ascontiguousarray(leaf_indices.T), 128
        )

    def _sum_of_leaves(self, leaf_indices: np.ndarray) -> np.ndarray:
        return self._values.take(leaf_indices + self._first_leaves, mode="wrap").sum(
            axis=1
        )


def _extract_trees(model: SparkModel) -> Trees:
    """Convert a Spark ML ensemble to arrays by saving it and reading back its node table."""
    spark = SparkSession.active()
    with scratch_folder(spark) as temp_dir:
        model.fitted.save(temp_dir)
        saved_df = spark.read.schema(_SAVED_NODES_SCHEMA).parquet(f"{temp_dir}/data")
        set_bit_expr = (
            "(bits, code) -> bits | shiftleft(1L, int((code + 1) % numCategories))"
        )
        nodes = project(
            saved_df.selectExpr("treeID", "nodeData.*", "nodeData.split.*"),
            "treeID",
            "id",
            "prediction",
            feature="greatest(featureIndex, 0)",
            cut="coalesce(get(leftCategoriesOrThreshold, 0), 0)",
            left_codes=f"if(numCategories > 0, aggregate(leftCategoriesOrThreshold, 0L, {set_bit_expr}), 0)",
            children="if(leftChild < 0, array(id, id), array(leftChild, rightChild))",
        ).toArrow()
    sorted_nodes = nodes.sort_by([("treeID", "ascending"), ("id", "ascending")])
    columns = (to_numpy(column.combine_chunks()) for column in sorted_nodes.columns)
    tree_id, node_id, prediction, feature, threshold, left_codes, children = columns
    roots = np.flatnonzero(node_id == 0)
    weights = np.array(model.fitted.treeWeights)
    return Trees(
        roots,
        feature,
        threshold,
        children + roots[tree_id, np.newaxis],
        prediction * weights[tree_id],
        left_codes,
    )


@dataclass(frozen=True)
class BoostedModel:
    trees: Trees

    def predict(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(2 * self.trees.total(features))


@dataclass(frozen=True)
class ForestModel:
    trees: Trees

    def predict(self, features: np.ndarray) -> np.ndarray:
        return np.clip(self.trees.total(features) / len(self.trees.roots), 0, 1)


def _as_model(grown: Ensemble) -> Model:
    nodes = np.arange(grown.value.size)
    feature = grown.feature.ravel()
    left_codes = grown.left_bins.ravel().astype(np.int64)
    child_indices = np.add.outer(nodes + nodes % grown.value.shape[1], [0, 1])
    children = np.where(
        left_codes[:, np.newaxis] != 0, child_indices, nodes[:, np.newaxis]
    )
    threshold = np.zeros(len(nodes))
    for node in np.flatnonzero(left_codes):
        if (bin_edges := grown.binning.cuts[feature[node]]) is not None:
            threshold[node], left_codes[node] = (
                bin_edges[int(left_codes[node]).bit_length() - 1],
                0,
            )
    value = (grown.value * grown.weights[:, np.newaxis]).ravel()
    trees = Trees(
        nodes[1 :: grown.value.shape[1]],
        feature,
        threshold,
        children,
        value,
        left_codes,
    )
    return BoostedModel(trees) if grown.is_boosted else ForestModel(trees)


def _fit_ensembles(design: Design, requests: Sequence[FitRequest]) -> list[Model]:
    """Fit a batch of requests, which must be either all random forests or all boosted trees."""
    large_trials = {
        trial.name
        for trial in design.trials
        if trial.n_train > get_rows_per_task(design.rows.sparkSession)
    }
    models = {}
    if binned_requests := [
        request
        for request in requests
        if request.trial in large_trials and 0 < request.learner.depth <= MAX_DEPTH
    ]:
        train_df = with_columns(design.train_rows, fold=fold_column(design))
        counts = aggregate(
            train_df, ["trial", "fold"], n="count(*)", ill="sum(target)"
        ).collect()
        for request in binned_requests:
            fold_counts = [
                row
                for row in counts
                if row.trial == request.trial and row.fold != request.held_out
            ]
            models[request] = ConstantModel.for_counts(
                sum(row.n for row in fold_counts), sum(row.ill for row in fold_counts)
            )
    if pending := [
        request for request, constant_model in models.items() if constant_model is None
    ]:
        ensembles = fit_ensembles(
            design, pending, is_boosted=isinstance(pending[0].learner, Boosting)
        )
        models |= zip(pending, map(_as_model, ensembles))
    if remaining := [request for request in requests if request not in models]:
        models |= zip(remaining, fit_each(design, remaining))
    return [models[request] for request in requests]


@dataclass(frozen=True)
class Boosting:
    """Gradient-boosted trees with log loss."""

    trees: int = 150
    depth: int = 3
    rate: float = 0.05
    seed: int = SEED

    @staticmethod
    def fit_all(design: Design, requests: Sequence[FitRequest]) -> list[Model]:
        """For requests that differ only in tree count, fit the largest ensemble and truncate it for the others."""

        def without_tree_count(request: FitRequest) -> FitRequest:
            return replace(request, learner=replace(request.learner, trees=0))

        largest_requests = {
            without_tree_count(request): request
            for request in sorted(requests, key=lambda r: r.learner.trees)
        }
        models = dict(
            zip(
                largest_requests.values(),
                _fit_ensembles(design, list(largest_requests.values())),
            )
        )
        for request in requests:
            if isinstance(
                full_model := models[largest_requests[without_tree_count(request)]],
                BoostedModel,
            ):
                models[request] = BoostedModel(
                    replace(
                        full_model.trees,
                        roots=full_model.trees.roots[: request.learner.trees],
                    )
                )
        if remaining := [request for request in requests if request not in models]:
            models |= zip(remaining, fit_each(design, remaining))
        return [models[request] for request in requests]

    @property
    def estimator(self) -> GBTClassifier:
        return GBTClassifier(
            maxIter=self.trees, maxDepth=self.depth, stepSize=self.rate, seed=self.seed
        )

    @staticmethod
    def adopt(model: SparkModel) -> Model | SparkModel:
        return (
            model
            if model.fitted.totalNumNodes > MAX_COPIED_NODES
            else BoostedModel(_extract_trees(model))
        )


@dataclass(frozen=True)
class Forest:
    """A random forest. On a 0/1 target, regression trees match Gini splits and their leaves hold class proportions."""

    trees: int = 200
    depth: int = 5
    min_leaf: int = 3
    seed: int = SEED

    fit_all = staticmethod(_fit_ensembles)

    @property
    def estimator(self) -> RandomForestRegressor:
        return RandomForestRegressor(
            numTrees=self.trees,
            maxDepth=self.depth,
            minInstancesPerNode=self.min_leaf,
            featureSubsetStrategy="sqrt",
            seed=self.seed,
        )

    @staticmethod
    def adopt(model: SparkModel) -> Model | SparkModel:
        return (
            model
            if model.fitted.totalNumNodes > MAX_COPIED_NODES
            else ForestModel(_extract_trees(model))
        )
