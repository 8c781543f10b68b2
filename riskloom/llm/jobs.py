"""Jobs that run each operator on its full input table with production parameters."""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from riskloom.frames import aggregate, project
from riskloom.llm.decontamination import find_leaks
from riskloom.llm.embedding_dedup import near_duplicate_vectors
from riskloom.llm.importance_resampling import select_by_quality
from riskloom.llm.jaccard_join import jaccard_components
from riskloom.llm.licenses import fit_license_model, scan_licenses
from riskloom.llm.preferences import format_preferences
from riskloom.llm.repeated_spans import remove_repeated_spans
from riskloom.llm.sentence_pieces import encode_pieces
from riskloom.llm.tables import read_corpus_table, resolve_tokenizer_path
from riskloom.llm.token_store import read_token_store, write_token_store
from riskloom.llm.toxicity import fit_toxicity_model, score_toxicity
from riskloom.workspace import resolve_output_folder

# Hold out the labels of a third of the documents from training, so they can be used to evaluate the scores.
HOLDOUT_CONDITION = "crc32(string(doc_id)) % 3 = 1"
TOXICITY_THRESHOLD = 0.7

WORD_VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2
SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
CHAT_VOCABULARY = "byte_bpe_50k.json"

# Plain SQL definitions of the deduplication jobs. They assume that ids are unique.
SQL_FOLDER = files("riskloom.llm") / "sql"


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity. Labels supply the positive examples and class prior, but no negative examples."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    train_labels = aggregate(
        labels.where(f"NOT {HOLDOUT_CONDITION} AND toxic IN (0, 1)"),
        ["doc_id"],
        toxic="max(toxic) = 1",
    )
    (prior,) = train_labels.selectExpr("(count_if(toxic) + 1) / (count(*) + 2)").first()
    scored = score_toxicity(
        docs, fit_toxicity_model(docs, train_labels.where("toxic"), prior)
    )
    return project(
        scored,
        "doc_id",
        held_out=HOLDOUT_CONDITION,
        score="score",
        predicted=f"int(score >= {TOXICITY_THRESHOLD})",
    )


def repeated_span_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 100-byte substrings that occurred earlier, and summarise each document's removed and remaining content."""
    return project(
        remove_repeated_spans(read_corpus_table(spark, data_dir, "documents")),
        "doc_id",
        "n_bytes",
        n_removed="n_bytes - length(kept_bytes)",
        n_spans="bigint(size(removed_spans))",
        kept_sha256="sha2(kept_bytes, 256)",
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licence families declared in each document, along with the matching paragraphs."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return scan_licenses(docs, fit_license_model(docs)).select(
        "doc_id", "licenses", "findings"
    )


def quality_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight documents by similarity to the high-quality examples, and sample the estimated high-quality fraction."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return project(
        select_by_quality(docs, labels),
        "doc_id",
        "log_weight",
        "sampling_key",
        kept="selected",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every document for benchmark contamination and list the matching items."""
    docs, items = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_leaks(docs, items).select("doc_id", "contaminated", "leaks")


def preference_examples(
    spark: SparkSession,
    chosen: DataFrame,
    rejected: DataFrame,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Format the chosen and rejected turns as one prompt and two masked completions per conversation."""
    return format_preferences(
        chosen, rejected, resolve_tokenizer_path(CHAT_VOCABULARY, tokenizer_dir)
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose sets of five-word shingles have a Jaccard similarity of at least 0.75."""
    return jaccard_components(read_corpus_table(spark, data_dir, "documents"))


def stored_token_checksums(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as compressed token ids to a new `tokens` folder, then read it back and checksum each document."""
    docs = read_corpus_table(spark, data_dir, "documents")
    path = f"{resolve_output_folder(spark, output_dir)}/tokens"
    write_token_store(
        docs,
        path,
        resolve_tokenizer_path(WORD_VOCABULARY, tokenizer_dir),
        END_OF_DOCUMENT_ID,
    )
    stored_tokens = read_token_store(spark, path, packed=True)
    return project(
        stored_tokens,
        "doc_id",
        "start",
        n_tokens="length(ids) div 4",
        ids_crc32="crc32(ids)",
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings with the same label and a cosine similarity of at least 0.93, and mark one per group as kept."""
    return near_duplicate_vectors(read_corpus_table(spark, data_dir, "embeddings"))


def piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode every document as SentencePiece ids, and report whether they decode to the original text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model_path = resolve_tokenizer_path(SENTENCEPIECE_MODEL, tokenizer_dir)
    return project(
        encode_pieces(docs, model_path, verify=True),
        "doc_id",
        "ids",
        "round_trip",
        n_tokens="bigint(size(ids))",
    )


TOPICS = {
    "Scoring and scanning": (
        quality_selection,
        toxicity_scores,
        license_findings,
        benchmark_leaks,
    ),
    "Deduplication": (
        near_duplicate_documents,
        repeated_span_report,
        near_duplicate_embeddings,
    ),
    "Formatting and tokens": (
        preference_examples,
        piece_round_trip,
        stored_token_checksums,
    ),
}
