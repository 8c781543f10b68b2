"""Skew-resistant per-key counts that salt hot keys to keep partitions balanced."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.frames import with_columns
from riskloom.llm.tasks import (
    split_batches,
    coalesce_batches_by_bytes,
    align_batches_to_groups,
    map_batches,
)
from riskloom.llm.texts import RaggedArray, lengths_to_offsets, concat_ranges, find_runs

# Tasks count whole buckets in batches of about this many postings. A bucket is a small fraction of a shuffle partition.
COUNT_BATCH_ROWS = 1 << 16
BUCKETS_PER_PARTITION = 32
MIN_BUCKETS = 8_192


def salt_hot_keys(
    batches: Iterable[pa.RecordBatch], key_col: str, max_count: int
) -> Iterator[Sequence]:
    """Yield the columns of each coalesced batch, plus the salt column for `with_saturating_count`.

    The salt is 0 unless a key occurs at least `max_count` times in the batch. For such a hot key, one row gets -1
    and each remaining row gets a distinct positive salt.
    """
    for batch in coalesce_batches_by_bytes(batches):
        order = np.argsort(keys := batch[key_col].to_numpy())
        starts, counts = find_runs(keys[order])
        is_hot = counts >= max_count
        salt = np.zeros(len(keys), np.int32)
        salt[order[concat_ranges(starts[is_hot], counts[is_hot])]] = concat_ranges(
            0, counts[is_hot]
        )
        salt[order[starts[is_hot]]] = -1
        yield *batch.columns, salt


def with_saturating_count(
    df: DataFrame, key_col: str, max_count: int, order: Sequence[str] = ()
) -> DataFrame:
    """Add `n_rows`, the number of rows with the same key, capped at `max_count`.

    Expects the salt from `salt_hot_keys`. When a key reaches the cap within one batch, a marker row is grouped with
    the key's unsalted rows to saturate their count, and the rest are spread across partitions. This needs a single
    shuffle, in which every group receives fewer than `max_count` rows from any batch. Rows of a key below the cap
    are contiguous in the output and sorted by `order`.
    """
    partitioned_df = with_columns(
        df.repartition(key_col, F.expr("greatest(salt, 0)")), lane="greatest(salt, 0)"
    )
    count_sql = f"sum(if(salt = 0, 1, {max_count})) OVER (PARTITION BY {key_col}, lane)"
    return with_columns(
        partitioned_df.sortWithinPartitions(key_col, "lane", *order),
        n_rows=f"int(least({count_sql}, {max_count}))",
    )


def shared_postings(
    df: DataFrame,
    postings_fn: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    max_count: int,
) -> DataFrame:
    """Return the (`owner`, hashed `key`) postings from `postings_fn` whose key occurs more than once.

    `n_rows` and skew handling are the same as in `with_saturating_count`. Each document has hundreds of postings, so
    they are packed into one row of arrays per batch and key bucket, and Spark shuffles and sorts only those rows.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = max(MIN_BUCKETS, BUCKETS_PER_PARTITION * n_partitions)

    def bucket_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for owners, keys, salt in salt_hot_keys(
            (batch.select(["owner", "key"]) for batch in postings_fn(batches)),
            "key",
            max_count,
        ):
            owners, keys = owners.to_numpy(), keys.to_numpy()
            buckets = ((keys >> 16) + np.maximum(salt, 0)) % n_buckets
            order = np.argsort(
                buckets.astype(np.min_scalar_type(n_buckets)), kind="stable"
            )
            nonempty_buckets = np.flatnonzero(bucket_sizes := np.bincount(buckets))
            offsets = lengths_to_offsets(bucket_sizes[nonempty_buckets])
            yield nonempty_buckets, *(
                RaggedArray(column[order], offsets).to_arrow()
                for column in (owners, keys, salt != 0)
            )

    def count_shared_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for chunk in align_batches_to_groups(
            split_batches(
                (batch.select([1, 2, 3, 0]) for batch in batches), COUNT_BATCH_ROWS
            ),
            "bucket",
        ):
            owners, keys, is_hot = (
                column.flatten().to_numpy(zero_copy_only=False)
                for column in chunk.columns[:3]
            )
            order = np.argsort(keys)
            starts, counts = find_runs(keys[order])
            capped_counts = np.where(
                np.logical_or.reduceat(is_hot[order], starts),
                max_count,
                np.minimum(counts, max_count),
            )
            capped_counts = np.repeat(capped_counts, counts)
            shared_indices = order[capped_counts > 1]
            yield owners[shared_indices], keys[shared_indices], capped_counts[
                capped_counts > 1
            ]

    bucketed_df = map_batches(
        df,
        bucket_postings,
        "bucket bigint, owners array<bigint>, keys array<bigint>, is_full array<boolean>",
    )
    sorted_df = bucketed_df.repartition("bucket").sortWithinPartitions("bucket")
    return map_batches(
        sorted_df, count_shared_keys, "owner bigint, key bigint, n_rows int"
    )
