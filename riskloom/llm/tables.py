"""Helpers for reading corpus tables and for deduplicating and sampling documents."""

from __future__ import annotations

import os
import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.frames import with_columns
from riskloom.sources.tables import table_path


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table_name))


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path to a vocabulary file in `tokenizer_dir`, falling back to the TOKENIZER_DIR environment variable."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(
            f"Name the folder that holds {filename}, or set TOKENIZER_DIR."
        )
    return Path(tokenizer_dir, filename)


def deduplicate_by_id(
    df: DataFrame, id_col: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Drop rows with a null id and keep one row per id, choosing the greatest `content_col` value."""
    rank_col = f"place_{uuid.uuid4().hex}"
    rank_sql = f"row_number() OVER (PARTITION BY {id_col} ORDER BY {content_col} DESC)"
    return (
        with_columns(df.where(f"{id_col} IS NOT NULL"), **{rank_col: rank_sql})
        .where(f"{rank_col} = 1")
        .drop(rank_col)
    )


def sample_ids(df: DataFrame, limit: int, seed: int) -> DataFrame:
    """Return a seeded sample of at most `limit` distinct `doc_id` values, independent of partitioning."""
    ids_df = df.select("doc_id").dropna().distinct()
    return ids_df.orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id").limit(limit)


def with_sample_flag(
    docs_df: DataFrame, sampled_ids_df: DataFrame, flag_col: str
) -> DataFrame:
    """Add a boolean column that flags sampled documents. The bounded sample is broadcast to avoid shuffling texts."""
    flagged_df = docs_df.join(
        F.broadcast(with_columns(sampled_ids_df, **{flag_col: "true"})),
        "doc_id",
        "left",
    )
    return flagged_df.fillna(False, [flag_col])
