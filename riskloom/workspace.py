"""Helpers for the shared directory that holds checkpoints and, by default, job outputs."""

from __future__ import annotations

import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_SETTING = "spark.checkpoint.dir"
ROWS_PER_TASK_SETTING = "spark.riskloom.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 200_000

_setup_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    with _setup_lock:
        shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
        if shared_dir is None:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
                )
            shared_dir = tempfile.mkdtemp(prefix="riskloom-")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir` if given, otherwise a unique path under the shared directory."""
    if output_dir is not None:
        return str(output_dir).rstrip("/")
    return f"{get_shared_folder(spark)}/riskloom-output-{uuid.uuid4().hex}"


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the number of rows of one group that a task may process before operators split the group."""
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK)))


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame to the shared directory, truncating its lineage. The result survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_and_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize the DataFrame and count its rows in the same pass."""
    # In Spark 4.1 an Observation object makes the session unserialisable, which breaks Spark ML models that reference
    # it, and waits on a listener event that a busy cluster may drop. Read the count from the executed plan instead.
    observation_name = f"rows_{uuid.uuid4().hex}"
    observed = df.observe(observation_name, F.expr("count(*) AS n_rows"))
    checkpointed = materialize(observed)
    return checkpointed, observed._jdf.queryExecution().observedMetrics().apply(
        observation_name
    ).getLong(0)
