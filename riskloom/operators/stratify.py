"""Exact, reproducible stratified splits of specified sizes.

Records are ordered pseudo-randomly by the MD5 digest of a seed and their ID. Only the records at split
boundaries need to be located. Digests are uniformly distributed, so counting by digest prefix identifies
the small buckets that contain a boundary, and only those buckets are sorted. Each record is then assigned
to a split by comparing its digest with the boundaries, which avoids a shuffle.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import DataFrame

from riskloom.frames import aggregate, with_columns, project
from riskloom.functions.literals import lookup, is_in
from riskloom.settings import FOLDS, SEED
from riskloom.workspace import get_rows_per_task

# Limits the counts collected to the driver to 65,536 per class, regardless of the number of records.
MAX_PREFIX_DIGITS = 4

_SORT_KEY_TYPE = "struct<digest string, record_id bigint>"

ClassSizes = tuple[int, int]
SortKey = dict[str, str | int]
PartStarts = Callable[[int, ClassSizes], Sequence[int]]


def seeded_order(*salt: str, seed: int = SEED) -> str:
    """Return SQL for the digest of 'seed:salt:record_id' used to order records. The record ID breaks ties."""
    return f"md5(concat_ws(':', {', '.join([str(seed), *salt, 'record_id'])}))"


def held_out_count(class_size: int, fraction: float) -> int:
    return math.ceil(class_size * Fraction(str(fraction)))


def fold_count(class_sizes: ClassSizes, max_folds: int = FOLDS) -> int:
    """Return the number of folds, capped at the minority class size but at least two."""
    return max(2, min(max_folds, *class_sizes))


def fold_edges(class_size: int, n_folds: int) -> list[int]:
    """Return the start position of each fold, followed by the class size."""
    return [
        math.ceil(Fraction(fold * class_size, n_folds)) for fold in range(n_folds + 1)
    ]


@dataclass(frozen=True)
class StratifiedPartition:
    """Split boundaries for both classes of each stratum."""

    stratum: str
    order: str
    class_sizes: dict[str, ClassSizes]
    first_keys: dict[str, list[SortKey]]

    def sizes(self, stratum: str) -> ClassSizes:
        return self.class_sizes.get(stratum, (0, 0))

    def assign(self, df: DataFrame, column: str) -> DataFrame:
        """Add a column with each row's zero-based split index."""
        first_keys = lookup(
            f"concat({self.stratum}, '/', target)",
            self.first_keys,
            f"array<{_SORT_KEY_TYPE}>",
        )
        keyed_df = with_columns(
            df,
            sort_key=f"struct({self.order} AS digest, record_id)",
            first_keys=first_keys,
        )
        max_boundaries = max(map(len, self.first_keys.values()), default=0)
        split_index = " + ".join(
            f"if(sort_key >= get(first_keys, {index}), 1, 0)"
            for index in range(max_boundaries)
        )
        return with_columns(keyed_df, **{column: split_index or "0"}).drop(
            "sort_key", "first_keys"
        )


def partition_classes(
    df: DataFrame, n_rows: int, stratum: str, order: str, get_starts: PartStarts
) -> StratifiedPartition:
    """Split each class of each stratum at the zero-based positions `get_starts(class_size, class_sizes)`."""
    # A bucket must fit in a task. Beyond that, more buckets mean more counts to collect but fewer rows to sort.
    buckets_needed = max(
        2.0, n_rows / get_rows_per_task(df.sparkSession), math.sqrt(n_rows) / 8
    )
    prefix_digits = min(MAX_PREFIX_DIGITS, math.ceil(math.log(buckets_needed, 16)))
    bucket_expr = f"concat_ws('/', left({order}, {prefix_digits}), target, {stratum})"
    keyed_df = project(df, "record_id", digest=order, bucket=bucket_expr)

    buckets = defaultdict(dict)
    for row in (
        aggregate(keyed_df, ["bucket"], size="count(*)")
        .toArrow()
        .sort_by("bucket")
        .to_pylist()
    ):
        _, target, name = row["bucket"].split("/", 2)
        buckets[name, int(target)][row["bucket"]] = row["size"]
    class_sizes = {
        name: tuple(sum(buckets.get((name, label), {}).values()) for label in (0, 1))
        for name, _ in buckets
    }

    boundaries = defaultdict(list)
    for (name, target), bucket_sizes in buckets.items():
        bucket_ids = list(bucket_sizes)
        edges = [0, *accumulate(bucket_sizes.values())]
        for position in get_starts(edges[-1], class_sizes[name]):
            if position < edges[-1]:
                index = bisect_right(edges, position) - 1
                boundaries[f"{name}/{target}"].append(
                    (bucket_ids[index], position - edges[index])
                )

    sort_keys = _sort_keys_at_positions(
        keyed_df,
        {location for locations in boundaries.values() for location in locations},
    )
    first_keys = {
        name: [sort_keys[location] for location in locations]
        for name, locations in boundaries.items()
    }
    return StratifiedPartition(stratum, order, class_sizes, first_keys)


def _sort_keys_at_positions(
    keyed_df: DataFrame, locations: set[tuple[str, int]]
) -> dict[tuple[str, int], SortKey]:
    """Return the sort key at each (bucket, position) location."""
    ranked_df = with_columns(
        keyed_df.where(is_in("bucket", sorted({bucket for bucket, _ in locations}))),
        place="row_number() OVER (PARTITION BY bucket ORDER BY digest, record_id) - 1",
    )
    matched_df = ranked_df.where(
        is_in(
            "concat(bucket, '/', place)",
            sorted(f"{bucket}/{pos}" for bucket, pos in locations),
        )
    )
    return {
        (row.bucket, row.place): {"digest": row.digest, "record_id": row.record_id}
        for row in matched_df.collect()
    }
