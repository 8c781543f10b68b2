"""Corpus preprocessing pipeline: quality filtering, deduplication, benchmark decontamination and tokenization.

Each stage consumes the full output of the previous one. Results are checkpointed to the shared folder and read back, so
losing an executor recomputes at most part of one stage. Null and empty texts pass through, empty input produces empty
output, and columns outside the `documents` schema are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.cli import run_cli
from riskloom.frames import with_columns
from riskloom.llm.decontamination import find_leaks
from riskloom.llm.importance_resampling import select_by_quality
from riskloom.llm.jaccard_join import drop_near_duplicates
from riskloom.llm.jobs import SENTENCEPIECE_MODEL
from riskloom.llm.repeated_spans import remove_repeated_spans
from riskloom.llm.sentence_pieces import encode_pieces
from riskloom.llm.tables import read_corpus_table, resolve_tokenizer_path
from riskloom.workspace import resolve_output_folder

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the rows selected by importance resampling. Duplicate rows are kept or dropped together."""
    sampled = select_by_quality(docs, read_corpus_table(spark, sf_dir, "labels"))
    return sampled.where("selected").select(DOCUMENT_COLUMNS)


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest `doc_id` in each group of near duplicates. `doc_id` is unique after this stage."""
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def cut_repeated_spans(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove 100-byte spans that occurred earlier, and drop documents that become empty as a result."""
    deduplicated = remove_repeated_spans(docs.select(DOCUMENT_COLUMNS)).where(
        "n_bytes = 0 OR text != ''"
    )
    return with_columns(
        deduplicated, n_chars="if(size(removed_spans) > 0, length(text), n_chars)"
    ).select(DOCUMENT_COLUMNS)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    flagged = find_leaks(docs, read_corpus_table(spark, sf_dir, "benchmark"))
    return flagged.where("NOT contaminated").select(DOCUMENT_COLUMNS)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece token ids."""
    encoded = encode_pieces(docs, resolve_tokenizer_path(SENTENCEPIECE_MODEL))
    return encoded.selectExpr(
        "doc_id", "lang", "source", "ids", "bigint(size(ids)) AS n_tokens"
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("ngram_jaccard_join", keep_one_of_near_duplicates),
    ("suffix_array_dedup", cut_repeated_spans),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("sentencepiece_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on `documents`, write each to a new folder named after the stage, and return the final result."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    folder = resolve_output_folder(spark, output_dir)
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{folder}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{folder}/{name}")
    return docs


if __name__ == "__main__":
    run_cli(
        "corpus_pipeline",
        "Turn raw documents into token ids on Spark.",
        {"Pipeline": [run]},
    )
