"""Store a corpus as a single stream of token ids in grammar-compressed shards that support random access.

A store is a directory of two Parquet tables, so it works on any file system that Spark can write to, and task
retries do not produce duplicates:

- `shards`: consecutive documents as a binary `grammar` (format in `re_pair`), with their `doc_ids` and `lengths`.
- `index`: each shard's `first_doc_id`, `last_doc_id`, `n_tokens` and `start` offset in the stream. Written last.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from riskloom.frames import collect_bounded, join_summary, project
from riskloom.llm.re_pair import Grammar
from riskloom.llm.scratch import PARQUET_OPTIONS
from riskloom.llm.tables import deduplicate_by_id
from riskloom.llm.tasks import TEXT_SQL, split_batches, map_batches
from riskloom.llm.texts import RaggedArray, lengths_to_offsets
from riskloom.llm.tokenizing import TextEncoder
from riskloom.operators.ranking import running_totals
from riskloom.shipping import broadcast_fitted

MAX_SHARDS_PER_RANGE = 64

_SHARD_STATS_SCHEMA = "first_doc_id bigint, last_doc_id bigint, n_tokens bigint"
_SHARD_SCHEMA = f"{_SHARD_STATS_SCHEMA}, doc_ids array<bigint>, lengths array<bigint>, grammar binary"


def _read_shards_and_index(
    spark: SparkSession, path: str
) -> tuple[DataFrame, DataFrame]:
    index_df = spark.read.schema(f"{_SHARD_STATS_SCHEMA}, start bigint").parquet(
        f"{path}/index"
    )
    return spark.read.schema(_SHARD_SCHEMA).parquet(f"{path}/shards"), index_df


def write_token_store(
    docs_df: DataFrame,
    path: str,
    tokenizer_path: str | Path,
    end_id: int,
    shard_bytes: int = 2 << 20,
) -> None:
    """Tokenize each text, append `end_id`, and write the token ids to a new directory in ascending `doc_id` order.

    Each shard holds whole documents totaling about `shard_bytes` of text; a larger document gets its own shard. Null
    and empty texts produce only `end_id`. Rows with a null `doc_id` are dropped, and the rest are deduplicated by
    `doc_id`, keeping the greatest text. Other columns are ignored. Empty input produces an empty store.
    """
    spark = docs_df.sparkSession
    encoder = broadcast_fitted(TextEncoder(tokenizer_path))

    def compress_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for shard in split_batches(batches, shard_bytes):
            encoded_chunks = [
                encoder.value.encode(chunk["text"]) for chunk in split_batches([shard])
            ]
            token_ids = np.concatenate(
                [
                    np.insert(chunk.values, chunk.bounds[1:], end_id)
                    for chunk in encoded_chunks
                ]
            )
            doc_ids = shard["doc_id"].to_numpy()
            lengths = np.concatenate([chunk.lengths + 1 for chunk in encoded_chunks])
            yield doc_ids[:1], doc_ids[-1:], [len(token_ids)], [doc_ids], [lengths], [
                Grammar.compress(token_ids).to_bytes()
            ]

    deduplicated_df = deduplicate_by_id(
        docs_df.select("doc_id", "text")
        .dropna(subset="doc_id")
        .repartitionByRange("doc_id")
    )
    texts_df = project(
        deduplicated_df.sortWithinPartitions("doc_id"), text=TEXT_SQL, doc_id="doc_id"
    )
    map_batches(texts_df, compress_shards, _SHARD_SCHEMA).write.options(
        **PARQUET_OPTIONS
    ).parquet(f"{path}/shards")

    shard_stats_df = spark.read.schema(_SHARD_STATS_SCHEMA).parquet(f"{path}/shards")
    cumulative_df = running_totals(
        project(shard_stats_df, "*", corpus="0"),
        ["corpus"],
        ["first_doc_id"],
        ["n_tokens"],
    )
    project(
        cumulative_df, *shard_stats_df.columns, start="n_tokens_through - n_tokens"
    ).write.parquet(f"{path}/index")


def read_token_store(spark: SparkSession, path: str, packed: bool = False) -> DataFrame:
    """Return one row per document with its `doc_id`, `start` offset in the stream, and token `ids`.

    If `packed` is true, `ids` is a binary column of little-endian uint32 values, which transfers faster than an array.
    """

    def decompress_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for batch in batches:
            for start, doc_ids, lengths, grammar in zip(*batch.columns):
                token_ids = RaggedArray(
                    Grammar.from_bytes(grammar.as_py()).read_all().view(np.int32),
                    lengths_to_offsets(lengths.values),
                )
                yield doc_ids.values, start.as_py() + token_ids.bounds[:-1], (
                    token_ids.to_binary() if packed else token_ids.to_arrow()
                )

    shards_df, index_df = _read_shards_and_index(spark, path)
    indexed_shards_df = join_summary(
        shards_df, index_df.select("first_doc_id", "start"), ["first_doc_id"]
    )
    indexed_shards_df = indexed_shards_df.select(
        "start", "doc_ids", "lengths", "grammar"
    )
    return map_batches(
        indexed_shards_df,
        decompress_shards,
        f"doc_id bigint, start bigint, ids {'binary' if packed else 'array<int>'}",
    )


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> np.ndarray:
    """Return the token ids in `[start, stop)`, such as one training window. Only overlapping shards are fetched."""
    shards_df, index_df = _read_shards_and_index(spark, path)
    overlapping_df = index_df.where(
        f"start < {stop} AND start + n_tokens > {start}"
    ).select("first_doc_id", "start")
    shard_offsets = dict(
        collect_bounded(overlapping_df, MAX_SHARDS_PER_RANGE, "shards in one range")
    )
    shard_rows = (
        shards_df.where(shards_df.first_doc_id.isin(list(shard_offsets)))
        .select("first_doc_id", "grammar")
        .collect()
    )
    token_chunks = [
        Grammar.from_bytes(grammar).read(
            max(start - shard_offsets[first_doc_id], 0),
            stop - shard_offsets[first_doc_id],
        )
        for first_doc_id, grammar in sorted(shard_rows)
    ]
    return np.concatenate([np.empty(0, np.uint32), *token_chunks])
