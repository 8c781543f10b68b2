"""DataFrame utilities.

Column logic in this library is written as SQL expression strings. Cohorts have dozens of fields, and an
expression string needs a single JVM call where the equivalent tree of Column objects needs hundreds.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.workspace import materialize_and_count, get_rows_per_task

Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 10

# `look_up` salts at most this many of the most frequent keys. Any key past the limit has under 1/MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 10_000
ROWS_PER_SALT_BUCKET = 64


def with_columns(df: DataFrame, /, **columns: str) -> DataFrame:
    """Add or replace columns, each given as a SQL expression."""
    return df.withColumns({name: F.expr(sql) for name, sql in columns.items()})


def with_columns_no_inline(df: DataFrame, /, **columns: str) -> DataFrame:
    """Add expensive columns so that each is evaluated once per row.

    The optimizer inlines a plain derived column into the filters and lambdas that reference it. It does not inline
    generator output, so these columns are produced by a single-row generator.
    """
    struct_fields = ", ".join(f"'{name}', {sql}" for name, sql in columns.items())
    return df.selectExpr("*", f"inline(array(named_struct({struct_fields})))")


def project(df: DataFrame, /, *kept: str, **columns: str) -> DataFrame:
    """Select the `kept` expressions followed by the aliased expressions in `columns`."""
    return df.selectExpr(
        *kept, *(f"{sql} AS `{name}`" for name, sql in columns.items())
    )


def aggregate(df: DataFrame, keys: Sequence[str], /, **columns: str) -> DataFrame:
    """Group by the keys and compute the named SQL aggregates."""
    return df.groupBy(*keys).agg(
        *(F.expr(f"{sql} AS `{name}`") for name, sql in columns.items())
    )


def aggregate_with_total(df: DataFrame, key: str, /, **columns: str) -> DataFrame:
    """Aggregate by a string key and add a grand total row with the key 'all' and `is_total` set.

    Unlike a rollup, this returns the total row even for empty input: its aggregates include one extra row of nulls.
    """
    expanded = with_columns(
        with_columns(df, is_total="explode(array(false, true))"),
        **{key: f"if(is_total, 'all', {key})"},
    )
    placeholder = create_local_dataframe(
        df.sparkSession, [("all", True)], f"{key} string, is_total boolean"
    )
    return aggregate(union([expanded, placeholder]), [key, "is_total"], **columns)


def union(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from driver-side rows. Uses Arrow, so reading it does not start a Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def broadcast_join_parameters(
    df: DataFrame,
    keys: Sequence[str],
    rows: Iterable[Sequence[Any]],
    schema: str,
    how: str = "inner",
) -> DataFrame:
    """Broadcast join registry entries or fitted parameters, whose size was checked when they were collected."""
    return df.join(
        F.broadcast(create_local_dataframe(df.sparkSession, rows, schema)),
        list(keys),
        how,
    )


def _with_join_hint(summary: DataFrame) -> DataFrame:
    summary, n_rows = materialize_and_count(summary)
    return summary.hint(
        "broadcast" if n_rows <= get_rows_per_task(summary.sparkSession) else "merge"
    )


def join_summary(
    df: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a narrow per-group summary back to its source rows.

    The summary is counted first. A small one is broadcast to avoid shuffling large groups;
    a large one uses a sort-merge join, where adaptive query execution handles skewed keys.
    """
    return df.join(_with_join_hint(summary), list(keys), how)


def look_up(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join `rows` to `table` with a salted join that handles skewed keys without broadcasting either side.

    Rows with a hot key are salted by hashing the SQL expression `spread_by`, and matching `table` rows are replicated
    to each salt bucket. The keys of `rows` are scanned twice, so it should be cheap to compute.
    """
    spark = rows.sparkSession
    key_hash = f"xxhash64({', '.join(keys)})"
    rows = with_columns(rows, key_hash=key_hash)
    table = with_columns(table, key_hash=key_hash)
    frequent_keys = aggregate(rows, ["key_hash"], n_rows="count(*)").where(
        f"n_rows >= {2 * ROWS_PER_SALT_BUCKET}"
    )
    hot_keys = frequent_keys.orderBy(F.desc("n_rows")).limit(MAX_HOT_KEYS).collect()
    max_buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    bucket_counts = [
        (row.key_hash, min(row.n_rows // ROWS_PER_SALT_BUCKET, max_buckets))
        for row in hot_keys
    ]
    bucket_counts_df = F.broadcast(
        create_local_dataframe(spark, bucket_counts, "key_hash bigint, n_lanes int")
    )
    salted = with_columns(
        rows.join(bucket_counts_df, "key_hash", "left"),
        lane=f"pmod(hash({spread_by}), coalesce(n_lanes, 1))",
    )
    replicated = with_columns(
        table.join(bucket_counts_df, "key_hash", "left"),
        lane="explode(sequence(0, coalesce(n_lanes, 1) - 1))",
    )
    salted, replicated = (
        side.drop("key_hash", "n_lanes") for side in (salted, replicated)
    )
    return salted.join(replicated.hint("merge"), [*keys, "lane"], how).drop("lane")


def salt_for_cogroup(
    rows: DataFrame,
    shared: DataFrame,
    keys: Sequence[str],
    id_sql: str,
    group_size_sql: str = "count(*)",
) -> tuple[DataFrame, DataFrame]:
    """Add a salt column, `lane`, to both sides of a cogroup so that large groups are split across tasks.

    A large group's rows are hashed into as many salt buckets as needed, and its `shared` rows are replicated to each.
    `group_size_sql` is the aggregate expression for a group's effective row count.
    """
    n_buckets_sql = (
        f"int(ceil({group_size_sql} / {get_rows_per_task(rows.sparkSession)}))"
    )
    large_groups = _with_join_hint(
        aggregate(rows, keys, lanes=n_buckets_sql).where("lanes > 1")
    )
    salted = with_columns(
        rows.join(large_groups, list(keys), "left"),
        lane=f"pmod(hash({id_sql}), coalesce(lanes, 1))",
    )
    replicated = with_columns(
        shared.join(large_groups, list(keys), "left"),
        lane="explode(sequence(0, coalesce(lanes, 1) - 1))",
    )
    # Both sides may derive from the same DataFrame; re-alias the columns to avoid ambiguous references in the plan.
    return salted.toDF(*salted.columns).drop("lanes"), replicated.toDF(
        *replicated.columns
    ).drop("lanes")


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a DataFrame that is expected to be small. Raise rather than truncate if it exceeds `limit` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"Found more than {limit:,} {description}.")
    return rows


def ensure_parallelism(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a stored DataFrame across all cores before expensive row-wise work.

    A table that already has enough files or partitions is returned unchanged, so large inputs are not shuffled.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_partitions = df.rdd.getNumPartitions()
    if n_partitions > n_cores or (len(df.inputFiles()) or n_partitions) >= n_cores:
        return df
    return df.repartition(n_cores, *keys)


def run_concurrently(
    spark: SparkSession,
    actions: Iterable[Callable[[], Result]],
    max_workers: int = MAX_CONCURRENT_JOBS,
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
