"""Helpers for reading input tables as streams and writing streams to output tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from riskloom.sources.store import Store
from riskloom.sources.tables import SCHEMAS, table_path


@dataclass(frozen=True)
class Pace:
    """Trigger and micro-batch size settings for a stream.

    By default the stream processes all available input and exits, which suits scheduled runs. With an
    `interval` such as '1 minute' it runs until stopped.
    """

    files_per_batch: int = 1_000
    interval: str | None = None


def read_stream(spark: SparkSession, data_dir: str, name: str, pace: Pace) -> DataFrame:
    """Stream the table's files in arrival order, using its declared schema."""
    # A glob pattern lets the path refer to either a single file or a directory.
    pattern = table_path(data_dir, "{" + name + "}")
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", pace.files_per_batch)
        .parquet(pattern)
    )


def run_stream(
    stream: DataFrame,
    store: Store,
    name: str,
    write_batch: Callable[[DataFrame, int], None],
    pace: Pace,
) -> None:
    """Call `write_batch` on each micro-batch of new or updated rows, resuming from the last checkpoint.

    An interrupted batch is replayed on restart, so `write_batch` must be idempotent.
    """
    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .trigger(**trigger)
    )
    writer.option(
        "checkpointLocation", store.path(f"stream_progress/{name}")
    ).start().awaitTermination()
