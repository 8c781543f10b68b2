"""Exact ROC AUC for many candidate scores, without building their ROC curves.

Tuning scores every training row once per trial and hyperparameter setting. The scores are shuffled as arrays,
range-partitioned into slices that each fit in a task. Concordant pairs are counted within each slice, and pairs
across slices are derived from the slices' class counts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskloom.frames import aggregate, with_columns, project
from riskloom.functions.vectors import (
    coalesce_batches_by_rows,
    group_indices_by_key,
    to_list_array,
    to_numpy,
)
from riskloom.operators.sampling import sample_vectors
from riskloom.workspace import get_rows_per_task

SAMPLE_PER_SLICE = 32
MAX_SAMPLE = 1_000_000

_SLICE_KEYS = ["key", "place", "slice_no"]
_SLICE_SCHEMA = "key string, place bigint, slice_no bigint"
_COUNT_COLUMNS = ["scores", "positives", "negatives"]


def _sum_counts_by_score(scores: np.ndarray, *counts: np.ndarray) -> list[np.ndarray]:
    """Return the distinct scores in ascending order, followed by each count array summed by score."""
    distinct, inverse = np.unique(scores, return_inverse=True)
    return [distinct, *(np.bincount(inverse, weights) for weights in counts)]


def _count_pairs(parts: pa.Table) -> pa.Table:
    _, positives, negatives = _sum_counts_by_score(
        *(parts[name].combine_chunks().flatten().to_numpy() for name in _COUNT_COLUMNS)
    )
    concordant_pairs = np.sum(positives * (np.cumsum(negatives) - negatives / 2))
    totals = {
        "positives": [positives.sum()],
        "negatives": [negatives.sum()],
        "in_order": [concordant_pairs],
    }
    return pa.table({name: parts[name][:1] for name in _SLICE_KEYS} | totals)


def compute_roc_aucs(
    cases: DataFrame, key: str, scores: str, group_sizes: Mapping[str, int]
) -> DataFrame:
    """Compute the ROC AUC (`area`) for each `key` and score array index (`place`).

    Ties count as half, and the AUC is null if only one class is present. `cases` must have `record_id` and `target`
    columns. `group_sizes` gives the approximate row count per key and is only used for load balancing.
    """
    spark = cases.sparkSession
    rows_per_slice = max(
        get_rows_per_task(spark),
        sum(group_sizes.values()) * SAMPLE_PER_SLICE // MAX_SAMPLE,
    )
    sample_sizes = {
        name: SAMPLE_PER_SLICE * math.ceil(n / rows_per_slice)
        for name, n in group_sizes.items()
        if n > rows_per_slice
    }
    samples = (
        sample_vectors(cases, key, scores, group_sizes, sample_sizes)
        if sample_sizes
        else {}
    )
    boundaries = {
        name: np.sort(sample, axis=0)[SAMPLE_PER_SLICE::SAMPLE_PER_SLICE].T
        for name, sample in samples.items()
    }

    def split_into_slices(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in coalesce_batches_by_rows(batches):
            slices, counts = [], []
            for name, row_indices in group_indices_by_key(batch["key"]):
                is_positive = to_numpy(batch["target"].take(row_indices)) == 1
                for score_index, column in enumerate(
                    to_numpy(batch["scores"].take(row_indices)).T
                ):
                    counts.append(
                        score_counts := _sum_counts_by_score(
                            column, is_positive, ~is_positive
                        )
                    )
                    lengths = np.bincount(
                        np.searchsorted(
                            boundaries[name][score_index] if name in boundaries else [],
                            score_counts[0],
                        )
                    )
                    slices += [
                        (name, score_index, slice_no, n)
                        for slice_no, n in enumerate(lengths.tolist())
                        if n
                    ]
            *key_columns, lengths = map(list, zip(*slices))
            columns = zip(
                map(np.concatenate, zip(*counts)), (float, np.int32, np.int32)
            )
            arrays = [
                to_list_array(pa.array(column.astype(dtype)), lengths)
                for column, dtype in columns
            ]
            yield pa.record_batch(
                [*key_columns, *arrays], names=[*_SLICE_KEYS, *_COUNT_COLUMNS]
            )

    parts = project(cases, "target", key=key, scores=scores).mapInArrow(
        split_into_slices,
        f"{_SLICE_SCHEMA}, scores array<double>, positives array<int>, negatives array<int>",
    )
    totals = parts.groupBy(*_SLICE_KEYS).applyInArrow(
        _count_pairs,
        f"{_SLICE_SCHEMA}, positives double, negatives double, in_order double",
    )
    totals = with_columns(
        totals,
        below="sum(negatives) OVER (PARTITION BY key, place ORDER BY slice_no) - negatives",
    )
    auc_expr = (
        "try_divide(sum(in_order + positives * below), sum(positives) * sum(negatives))"
    )
    return aggregate(totals, ["key", "place"], area=auc_expr)
