"""Intermediate tables written to the shared directory so that they survive executor loss."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from riskloom.sources.files import scratch_folder

Store = Callable[[DataFrame], DataFrame]

# Makes Spark delete a query's shuffle files when it completes instead of waiting for garbage collection.
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Small row groups limit writer and reader buffer sizes even when individual values are large.
PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}


@contextmanager
def freed_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable eager shuffle file cleanup in this context. Concurrent contexts must be nested in a shared outer one."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a function that writes a DataFrame to a temporary table and reads it back. Tables are deleted on exit.

    Call `materialize` inside the context on any result that is needed afterwards.
    """
    table_ids = count()

    def write_scratch_table(df: DataFrame) -> DataFrame:
        path = f"{scratch_dir}/{next(table_ids)}"
        df.write.options(**PARQUET_OPTIONS).parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    with scratch_folder(spark) as scratch_dir, freed_shuffles(spark):
        yield write_scratch_table
