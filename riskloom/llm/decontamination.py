"""Detect benchmark contamination in training text using BM25 retrieval per passage, then an n-gram overlap check.

The index is small relative to the corpus, so it is broadcast. Items are indexed as entries of at most
`WINDOW_STRIDE_WORDS` words. Passages are twice as long and overlap by half, so any copied entry is fully contained
in one passage.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.frames import aggregate, with_columns, look_up, project, union
from riskloom.llm.bm25 import Bm25Index
from riskloom.llm.tasks import TEXT_SQL, with_arrow_columns
from riskloom.llm.texts import (
    ALPHANUMERIC_CLASSES,
    RaggedArray,
    lengths_to_offsets,
    normalize_texts,
    hash_words,
    hash_ngrams,
    concat_ranges,
    find_runs,
)
from riskloom.shipping import broadcast_fitted
from riskloom.workspace import materialize

WINDOW_STRIDE_WORDS = 64
# A word in an item counts as matched if it is part of an n-gram of this length that also occurs in the document.
MATCH_WORDS = 5
# Items with fewer words are ignored because they can match by chance.
MIN_ITEM_WORDS = 8
# For text-only items, this trailing fraction is treated as the answer: the completion a model would be asked for.
ANSWER_SHARE = 0.25

LEAKS_TYPE = "array<struct<item_id bigint, score double, question_overlap double, answer_overlap double>>"
_DIGEST = f"sha2({TEXT_SQL}, 256)"
_SCORE_FIELDS = dict.fromkeys(
    ["score", "question_overlap", "answer_overlap"], pa.float64()
)
_LEAK_ARROW_TYPE = pa.struct({"item_id": pa.int64(), **_SCORE_FIELDS})


def _hash_normalized_words(texts: pa.Array) -> RaggedArray:
    return hash_words(normalize_texts(texts), ALPHANUMERIC_CLASSES)


def _sliding_windows(
    words: RaggedArray, window_size: int
) -> tuple[RaggedArray, np.ndarray]:
    """Return windows with stride `WINDOW_STRIDE_WORDS` and their row indices. A row's last window is right-aligned."""
    max_offsets = np.maximum(words.lengths - window_size, 0)
    counts = (-(-max_offsets // WINDOW_STRIDE_WORDS) + 1) * (words.lengths > 0)
    rows = np.repeat(np.arange(len(words)), counts)
    starts = words.bounds[rows] + np.minimum(
        WINDOW_STRIDE_WORDS * concat_ranges(0, counts), max_offsets[rows]
    )
    lengths = np.minimum(words.lengths, window_size)[rows]
    return (
        RaggedArray(
            words.values[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        ),
        rows,
    )


class BenchmarkIndex:
    """Search index for detecting benchmark items in texts."""

    def __init__(self, items: pa.Table, min_score: float, min_overlap: float):
        words, questions = (
            _hash_normalized_words(items[name].combine_chunks())
            for name in ("text", "question")
        )
        default_question_lengths = np.ceil((1 - ANSWER_SHARE) * words.lengths).astype(
            np.int64
        )
        eligible_rows = np.flatnonzero(words.lengths >= MIN_ITEM_WORDS)
        self._question_words = np.where(
            questions.lengths > 0, questions.lengths, default_question_lengths
        )[eligible_rows]
        self._item_ids = items["item_id"].take(eligible_rows).to_pylist()
        words = words.take(eligible_rows)
        self._grams = hash_ngrams(words, MATCH_WORDS)
        entries, self._item_of_entry = _sliding_windows(words, WINDOW_STRIDE_WORDS)
        self._index = Bm25Index(entries)
        self._min_score = min_score
        self._min_overlap = min_overlap

    def _retrieve(self, words: RaggedArray) -> Iterator[tuple[int, dict[int, float]]]:
        """For each text with BM25 hits, yield its row index and the highest score per candidate item."""
        terms = RaggedArray(self._index.vocabulary.numbers(words.values), words.bounds)
        passages, passage_rows = _sliding_windows(terms, 2 * WINDOW_STRIDE_WORDS)
        passage_ids, entries, scores = self._index.search(passages, self._min_score)
        order = np.lexsort(
            [scores, self._item_of_entry[entries], passage_rows[passage_ids]]
        )
        rows = passage_rows[passage_ids[order]]
        items = self._item_of_entry[entries[order]]
        scores = scores[order]
        for start, length in zip(*find_runs(rows)):
            yield rows[start], dict(
                zip(items[start : start + length], scores[start : start + length])
            )

    def _overlaps(
        self, item: int, sorted_ngrams: np.ndarray
    ) -> tuple[float, float | None]:
        item_ngrams = self._grams.take(np.array([item])).values
        is_match = np.searchsorted(
            sorted_ngrams, item_ngrams, "right"
        ) > np.searchsorted(sorted_ngrams, item_ngrams)
        question, answer = np.split(
            np.convolve(is_match, np.ones(MATCH_WORDS, bool)),
            [self._question_words[item]],
        )
        return question.mean(), answer.mean() if len(answer) else None

    def leaks(self, texts: pa.Array) -> list[list[tuple]]:
        words = _hash_normalized_words(texts)
        leaks = [[] for _ in range(len(texts))]
        for row, scores in self._retrieve(words):
            ngrams = np.sort(
                hash_ngrams(words.take(np.array([row])), MATCH_WORDS).values
            )
            for item, score in scores.items():
                question_overlap, answer_overlap = self._overlaps(item, ngrams)
                has_answer = (
                    answer_overlap is None or answer_overlap >= self._min_overlap
                )
                if question_overlap >= (
                    self._min_overlap if has_answer else (1 + self._min_overlap) / 2
                ):
                    leaks[row].append(
                        (
                            self._item_ids[item],
                            min(score, 1.0),
                            question_overlap,
                            answer_overlap,
                        )
                    )
        return leaks


def _iter_item_shards(items: DataFrame, shard_chars: int) -> Iterator[pa.Table]:
    """Yield deduplicated items as Arrow tables of about `shard_chars` characters each."""
    if {"question", "answer"} <= set(items.columns):
        items = project(
            items, "item_id", "question", text="concat_ws(' ', question, answer)"
        )
    else:
        items = project(items, "item_id", "text", question="''")
    items = project(
        items,
        item_id="bigint(item_id)",
        text=TEXT_SQL,
        question="make_valid_utf8(question)",
    ).distinct()
    (n_chars,) = items.selectExpr("coalesce(sum(length(text) + 1), 1)").first()
    n_shards = math.ceil(n_chars / shard_chars)
    for shard in range(n_shards):
        table = items.where(
            f"pmod(xxhash64(item_id, text), {n_shards}) = {shard}"
        ).toArrow()
        yield table.sort_by([("item_id", "ascending"), ("text", "ascending")])


def _with_leaks(docs: DataFrame, index: BenchmarkIndex) -> DataFrame:
    broadcast_index = broadcast_fitted(index)

    def search(texts: pa.Array) -> Sequence:
        return [
            pa.array(broadcast_index.value.leaks(texts), pa.list_(_LEAK_ARROW_TYPE))
        ]

    return with_arrow_columns(docs, [TEXT_SQL], search, f"leaks {LEAKS_TYPE}")


def _find_leaks_by_digest(docs: DataFrame, index: BenchmarkIndex) -> DataFrame:
    leaks = project(
        _with_leaks(docs.select("text"), index), digest=_DIGEST, leak="explode(leaks)"
    )
    return materialize(leaks.distinct())


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    min_score: float = 0.5,
    min_overlap: float = 0.6,
    shard_chars: int = 4_000_000,
) -> DataFrame:
    """Add or replace the `leaks` (benchmark items found in each document) and `contaminated` columns.

    Items have an `item_id` and either `question` and `answer` or a single `text`. Each passage retrieves all entries
    for which it scores at least `min_score` times the entry's BM25 score against itself. A retrieved item is a leak
    if the document contains at least `min_overlap` of both its question and its answer. If the answer does not match,
    the question threshold rises to `(1 + min_overlap) / 2`. Case, punctuation and whitespace are ignored. Benchmarks
    larger than `shard_chars` characters are indexed in multiple shards, each with its own term statistics.

    Null and empty texts are never flagged, and nothing is flagged if there are no items. Items are deduplicated, and
    those under eight words are ignored. Each row of `docs` is evaluated independently and keeps its other columns.
    """
    indexes = (
        BenchmarkIndex(shard, min_score, min_overlap)
        for shard in _iter_item_shards(items, shard_chars)
    )
    result = _with_leaks(docs, next(indexes))
    # Process each remaining shard in a separate pass so that a task never holds more than one index in memory.
    if shard_leaks := [_find_leaks_by_digest(docs, index) for index in indexes]:
        leaks_by_digest = aggregate(
            union(shard_leaks), ["digest"], more="collect_list(leak)"
        )
        keyed_docs = project(result, given="struct(*)", digest=_DIGEST)
        joined = look_up(
            keyed_docs, leaks_by_digest, ["digest"], "given.doc_id", "left"
        )
        leaks = F.expr("concat(given.leaks, coalesce(more, array()))")
        result = joined.select(
            joined.given.withField("leaks", leaks).alias("given")
        ).select("given.*")
    return with_columns(
        result, leaks="sort_array(leaks)", contaminated="size(leaks) > 0"
    )
