"""Helpers for running NumPy code on bounded-size Arrow batches inside Spark tasks."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.frames import aggregate
from riskloom.llm.texts import chunk_slices, find_runs

# Temporary arrays are tens of times larger than the input text; at this chunk size they fit in the CPU cache.
CHUNK_SIZE = 1 << 19
LARGE_BATCH_BYTES = 16 << 20

# SQL expression that all operators use to read document text as non-null, valid UTF-8.
TEXT_SQL = "make_valid_utf8(coalesce(text, ''))"


def _prepare_allocators() -> None:
    """Release unused Arrow memory, then allocate and free a large block so that glibc starts reusing such blocks."""
    pa.default_memory_pool().release_unused()
    np.empty(LARGE_BATCH_BYTES, np.uint8)


def split_batches(
    batches: Iterable[pa.RecordBatch], chunk_size: int = CHUNK_SIZE
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries so that the first column holds about `chunk_size` bytes or array elements."""
    for batch in batches:
        first_column = batch.column(0)
        sizes = (
            first_column.value_lengths()
            if pa.types.is_list(first_column.type)
            else pc.binary_length(first_column)
        )
        for row_slice in chunk_slices(sizes.fill_null(0).to_numpy() + 1, chunk_size):
            yield batch[row_slice]


def coalesce_batches_by_bytes(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches until they reach about `LARGE_BATCH_BYTES`."""
    buffer, n_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        if (n_bytes := n_bytes + batch.nbytes) >= LARGE_BATCH_BYTES:
            combined = pa.concat_batches(buffer)
            buffer = []
            n_bytes = 0
            yield combined
    if buffer:
        yield pa.concat_batches(buffer)


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], key_col: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no run of equal keys spans two batches. Runs are buffered, so their size must be bounded."""
    buffer = None
    for batch in filter(len, batches):
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        last_run_start = find_runs(buffer[key_col].to_numpy())[0][-1]
        if last_run_start:
            yield buffer[:last_run_start]
            buffer = buffer[last_run_start:]
    if buffer is not None:
        yield buffer


def map_batches(
    df: DataFrame,
    batch_fn: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    """Apply `mapInArrow` with a function that yields plain sequences of columns in `schema` order."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply_and_cast(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _prepare_allocators()
        for columns in batch_fn(batches):
            yield pa.record_batch(list(columns), names=arrow_schema.names).cast(
                arrow_schema
            )
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(apply_and_cast, schema)


def with_arrow_columns(
    df: DataFrame,
    input_exprs: Sequence[str],
    chunk_fn: Callable[..., Sequence],
    schema: str,
    chunk_size: int = CHUNK_SIZE,
) -> DataFrame:
    """Add the columns in `schema` by applying `chunk_fn` to chunks of the SQL expressions `input_exprs`.

    Existing columns with the same names are replaced. All other columns stay in the JVM unchanged.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    @F.arrow_udf(spark_schema)
    def compute(*columns: pa.Array) -> pa.Array:
        _prepare_allocators()
        chunks = split_batches(
            [pa.record_batch(list(columns), names=list(input_exprs))], chunk_size
        )
        results = [
            pa.record_batch(
                list(chunk_fn(*chunk.columns)), names=arrow_schema.names
            ).cast(arrow_schema)
            for chunk in chunks
        ]
        return pa.concat_batches(results).to_struct_array()

    # The UDF is marked nondeterministic only to stop the optimizer from duplicating it in downstream filters.
    struct_col = f"computed_{uuid.uuid4().hex}"
    computed_df = df.withColumn(
        struct_col, compute.asNondeterministic()(*map(F.expr, input_exprs))
    )
    return computed_df.withColumns(
        {name: F.col(struct_col)[name] for name in spark_schema.names}
    ).drop(struct_col)


def bucket_counts(
    docs_df: DataFrame,
    predicate: str,
    bucket_fn: Callable[[pa.Array], np.ndarray],
    n_buckets: int,
) -> DataFrame:
    """Count hits per hash bucket over all texts (`n_all`) and over those matching the SQL `predicate` (`n_marked`).

    Counts are pre-aggregated map-side, so each task emits at most `n_buckets` rows regardless of its input size.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        histograms = np.zeros((2, n_buckets), np.int64)
        for chunk in split_batches(batches):
            for histogram, mask in zip(
                histograms, (pc.invert(chunk["marked"]), chunk["marked"])
            ):
                np.add.at(histogram, bucket_fn(chunk["text"].filter(mask)), 1)
        nonempty_buckets = np.flatnonzero(histograms.any(axis=0))
        yield nonempty_buckets, histograms[:, nonempty_buckets].sum(axis=0), histograms[
            1, nonempty_buckets
        ]

    texts_df = docs_df.selectExpr(
        f"{TEXT_SQL} AS text", f"coalesce({predicate}, false) AS marked"
    )
    partial_counts_df = map_batches(
        texts_df, count_partition, "bucket int, n_all bigint, n_marked bigint"
    )
    return aggregate(
        partial_counts_df, ["bucket"], n_all="sum(n_all)", n_marked="sum(n_marked)"
    )
