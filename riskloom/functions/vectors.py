"""NumPy operations on feature vectors inside Spark tasks.

Each row has a string key identifying the fitted object that applies to it, so a single pass over the data
covers every cohort, fold and model.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from copy import copy

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.frames import aggregate
from riskloom.functions.literals import constant
from riskloom.shipping import broadcast_fitted
from riskloom.workspace import materialize

# Up to this many tasks send partial aggregates straight to the driver; beyond that, a shuffle merges them first.
MAX_DIRECT_SUM_TASKS = 32
AGGREGATION_BATCH_ROWS = 50_000
PACKED_ROWS = 4_096


def to_numpy(column: pa.Array) -> np.ndarray:
    """Convert a scalar column to a vector, or a column of equal-length arrays to a matrix. Nulls become NaN."""
    if pa.types.is_list(column.type):
        values = column.flatten().to_numpy(zero_copy_only=False)
        return values.reshape(len(column), len(values) // max(len(column), 1))
    return column.to_numpy(zero_copy_only=False)


def to_arrow(values: np.ndarray) -> pa.Array:
    """Convert a vector or matrix to an Arrow array. The inverse of `to_numpy`."""
    if values.ndim == 1:
        return pa.array(values)
    return to_list_array(
        pa.array(values.ravel()), np.full(len(values), values.shape[1])
    )


def to_list_array(values: pa.Array, lengths: np.ndarray) -> pa.Array:
    """Build a list array by splitting the values into consecutive slices of the given lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def pack(*arrays: np.ndarray) -> bytes:
    """Serialize arrays into one binary value, which Spark transfers without per-element conversion."""
    return pickle.dumps([np.ascontiguousarray(array) for array in arrays])


def unpack(block: pa.BinaryScalar) -> list[np.ndarray]:
    """Deserialize a block produced by `pack` in the same job."""
    return pickle.loads(block.as_buffer())


def group_indices_by_key(keys: pa.Array) -> Iterator[tuple[str, np.ndarray]]:
    """Return each distinct key in a batch with its row indices."""
    encoded = keys.dictionary_encode()
    codes = encoded.indices.to_numpy()
    index_groups = np.split(
        np.argsort(codes, kind="stable"), np.cumsum(np.bincount(codes))[:-1]
    )
    return zip(encoded.dictionary.to_pylist(), index_groups)


def apply_in_blocks(
    function: Callable[[np.ndarray], np.ndarray], points: np.ndarray, size: int
) -> np.ndarray:
    """Apply a row-wise function in blocks of `size` rows, so that its temporaries stay in the CPU cache."""
    return np.concatenate(
        [
            function(points[start : start + size])
            for start in range(0, len(points), size)
        ]
    )


def deterministic_matmul(points: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute `points @ weights` with a fixed summation order.

    BLAS may round a row differently depending on its position in the batch. Ranks and thresholds require
    equal rows to get bit-identical scores.
    """
    total = np.zeros(weights.shape[1:] + (len(points),))
    for column, weight in zip(points.T, weights):
        total += np.multiply.outer(weight, column)
    return total.T


def squared_distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    """Compute pairwise squared Euclidean distances between two small blocks of points with one matrix product."""
    left = np.column_stack(
        [points, np.square(points).sum(axis=1), np.ones(len(points))]
    )
    right = np.column_stack(
        [
            -2 * other_points,
            np.ones(len(other_points)),
            np.square(other_points).sum(axis=1),
        ]
    )
    return left @ right.T


def apply_by_key(
    functions: Mapping[str, Callable[[np.ndarray], np.ndarray]],
    key: str,
    vector: str = "features",
    returns: str = "double",
) -> Column:
    """Apply the function for each row's key to its vector. Each function maps a matrix to one result per row."""
    broadcast = broadcast_fitted(dict(functions))

    @F.arrow_udf(returns)
    def apply_fitted(keys: pa.Array, vectors: pa.Array) -> pa.Array:
        groups = list(group_indices_by_key(keys))
        results = [
            to_arrow(broadcast.value[name](to_numpy(vectors.take(indices))))
            for name, indices in groups
        ]
        return pa.concat_arrays(results).take(
            np.argsort(np.concatenate([indices for _, indices in groups]))
        )

    return apply_fitted(F.expr(key), F.expr(vector))


def coalesce_batches_by_rows(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Concatenate small batches into batches of about `AGGREGATION_BATCH_ROWS` rows."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= AGGREGATION_BATCH_ROWS:
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)


def _group_columns_by_key(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, list[np.ndarray]]]:
    for batch in coalesce_batches_by_rows(batches):
        for key, indices in group_indices_by_key(batch.column(0)):
            yield key, [to_numpy(column.take(indices)) for column in batch.columns[1:]]


def _pack_by_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for key, columns in _group_columns_by_key(batches):
        starts = range(0, len(columns[0]), PACKED_ROWS)
        blocks = [
            pack(*(column[start : start + PACKED_ROWS] for column in columns))
            for start in starts
        ]
        yield pa.record_batch({"key": [key] * len(blocks), "block": blocks})


def _unpack_by_key(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, list[np.ndarray]]]:
    for batch in batches:
        yield from zip(batch["key"].to_pylist(), map(unpack, batch["block"]))


class KeyedAggregator:
    """Runs repeated aggregations over a materialized DataFrame, each producing one fixed-size array per key.

    Used by iterative fits: each task reduces its partition to sufficient statistics and emits only
    those. Input rows are never shuffled, so key skew adds no cost.
    """

    def __init__(self, rows: DataFrame, key: str, columns: Sequence[str]):
        self._rows = rows.selectExpr(f"{key} AS key", *columns)
        self._direct = self._rows.rdd.getNumPartitions() <= MAX_DIRECT_SUM_TASKS
        self._read = _group_columns_by_key

    def packed(self) -> KeyedAggregator:
        """Return a copy backed by serialized blocks. Packing takes one pass; later passes skip row conversion."""
        aggregator = copy(self)
        aggregator._rows = materialize(
            self._rows.mapInArrow(_pack_by_key, "key string, block binary")
        )
        aggregator._read = _unpack_by_key
        return aggregator

    def only(self, keys: Iterable[str]) -> KeyedAggregator:
        """Return a copy filtered to the given keys, for use once the other keys' fits have finished."""
        filtered = copy(self)
        filtered._rows = self._rows.where(
            f"array_contains({constant(list(keys), 'array<string>')}, key)"
        )
        return filtered

    def add_up(self, summarise: Callable[..., np.ndarray]) -> dict[str, np.ndarray]:
        """Sum `summarise(key, *columns)` over batches of each key's rows, and return the sums flattened."""
        return self._reduce(summarise, np.add, "sum")

    def take_least(self, summarise: Callable[..., np.ndarray]) -> dict[str, np.ndarray]:
        """Like `add_up`, but compute the element-wise minimum."""
        return self._reduce(summarise, np.minimum, "min")

    def _reduce(
        self, summarise: Callable[..., np.ndarray], merge: np.ufunc, sql_merge: str
    ) -> dict[str, np.ndarray]:
        read = self._read

        def merge_by_key(
            summaries: Iterable[tuple[str, np.ndarray]],
        ) -> dict[str, np.ndarray]:
            totals: dict[str, np.ndarray] = {}
            for key, summary in summaries:
                totals[key] = merge(totals[key], summary) if key in totals else summary
            return totals

        def reduce_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            summaries = (
                (key, summarise(key, *columns)) for key, columns in read(batches)
            )
            for key, total in merge_by_key(summaries).items():
                yield pa.record_batch(
                    {
                        "key": [key],
                        "entries": to_arrow(total.astype(float).reshape(1, -1)),
                    }
                )

        partials = self._rows.mapInArrow(
            reduce_partition, "key string, entries array<double>"
        )
        if not self._direct:
            elements = partials.selectExpr(
                "key", "posexplode(entries) AS (place, part)"
            )
            elements = aggregate(elements, ["key", "place"], total=f"{sql_merge}(part)")
            partials = aggregate(
                elements,
                ["key"],
                entries="sort_array(collect_list(struct(place, total))).total",
            )
        table = partials.toArrow()
        return merge_by_key(
            zip(
                table["key"].to_pylist(),
                (entries.values.to_numpy() for entries in table["entries"]),
            )
        )
