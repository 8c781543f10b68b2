from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from riskloom.frames import create_local_dataframe
from riskloom.llm.bm25 import Bm25Index
from riskloom.llm.decontamination import find_leaks
from riskloom.llm.jobs import benchmark_leaks
from riskloom.llm.texts import (
    NON_WHITE_SPACE_CLASSES,
    RaggedArray,
    hash_words,
    to_utf8_bytes,
)
from tests.llm.support import ZipfTextGenerator, collect_by_id, documents

TEXT_ITEMS_SCHEMA = "item_id bigint, text string"


def brute_force_scores(
    entries: list[str], queries: list[str]
) -> dict[tuple[int, int], float]:
    term_freqs = [Counter(entry.split()) for entry in entries]
    doc_freq = Counter(word for tf in term_freqs for word in tf)
    mean_len = np.mean([tf.total() for tf in term_freqs])
    scores = {}
    for entry_id, tf in enumerate(term_freqs):
        length_norm = 1.2 * (0.25 + 0.75 * tf.total() / mean_len)
        idf = {
            word: math.log(
                1 + (len(term_freqs) - doc_freq[word] + 0.5) / (doc_freq[word] + 0.5)
            )
            for word in tf
        }
        weights = {
            word: idf[word] * count * 2.2 / (count + length_norm)
            for word, count in tf.items()
        }
        for query_id, text in enumerate(queries):
            scores[query_id, entry_id] = sum(
                weights.get(word, 0) for word in set(text.split())
            ) / sum(weights.values())
    return scores


@pytest.mark.parametrize("threshold", [0.05, 0.3, 0.7])
def test_wand_search_matches_brute_force(threshold):
    gen = ZipfTextGenerator(1, n_words=300)
    entries = [gen.text(3 + n % 30) for n in range(150)]
    queries = ["", "unheard of", *entries[::7], *(gen.text(n) for n in range(120))]
    entry_words, query_words = (
        hash_words(to_utf8_bytes(pa.array(texts)), NON_WHITE_SPACE_CLASSES)
        for texts in (entries, queries)
    )
    index = Bm25Index(entry_words)
    *pairs, scores = index.search(
        RaggedArray(index.vocabulary.numbers(query_words.values), query_words.bounds),
        threshold,
    )
    actual = dict(zip(zip(*pairs), scores))
    expected = brute_force_scores(entries, queries)
    assert len(actual) == len(scores) and scores.min() >= threshold
    assert {pair for pair, score in expected.items() if score >= threshold} <= set(
        actual
    )
    assert actual == pytest.approx({pair: expected[pair] for pair in actual}, abs=0.002)


@pytest.mark.parametrize("shard_chars", [10**6, 8000])
def test_verifies_questions_and_answers_separately(spark, shard_chars):
    gen = ZipfTextGenerator(2)
    items = [(n, gen.text(300 if n == 5 else 40), gen.text(12)) for n in range(50)]
    injected = {
        0: f"{items[0][1]} {items[0][2]}",
        1: "«" + ", ".join(f"{items[1][1]} {items[1][2]}".upper().split()) + "»",
        2: f"{gen.edited(items[2][1], 2)} {gen.text(300)} {items[2][2]}",
        3: items[3][1],
        4: " ".join(sorted(items[4][1].split() + items[4][2].split())),
        5: f"{items[5][1]} {items[5][2]}",
        6: items[6][2],
    }
    texts = {
        n: f"{gen.text(50 + 7 * n)} {injected.get(n, '')} {gen.text(150)}"
        for n in range(200)
    }
    items_df = create_local_dataframe(
        spark, items, "item_id bigint, question string, answer string"
    )
    actual = collect_by_id(
        find_leaks(documents(spark, texts), items_df, shard_chars=shard_chars).where(
            "contaminated"
        )
    )
    assert {n: [leak.item_id for leak in row.leaks] for n, row in actual.items()} == {
        n: [n] for n in (0, 1, 2, 3, 5)
    }
    assert actual[1].leaks == [(1, 1, 1, 1)] and actual[3].leaks[0][2:] == (1, 0)


def test_detects_leaks_across_passage_boundaries(spark):
    gen = ZipfTextGenerator(3)
    item = gen.text(64)
    docs = documents(
        spark, {n: f"{gen.text(n)} {item} {gen.text(n % 3 * 40)}" for n in range(200)}
    )
    actual = find_leaks(
        docs,
        create_local_dataframe(spark, [(1, item)], TEXT_ITEMS_SCHEMA),
        min_score=1.0,
    )
    assert actual.where("contaminated").count() == 200


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    gen = ZipfTextGenerator(4)
    item = gen.text(30)
    rows = [
        (1, None),
        (2, ""),
        (None, item),
        (3, item),
        (3, item),
        (4, f"{gen.text(200_000)} {item}"),
        (5, "a b"),
    ]
    docs = documents(spark, rows, clashing=True)
    items = create_local_dataframe(
        spark,
        [(1, item), (1, item), (2, None), (3, ""), (4, "a b"), (None, item)],
        TEXT_ITEMS_SCHEMA,
    )
    actual = find_leaks(docs, items).collect()
    assert Counter(row.doc_id for row in actual if row.contaminated) == {
        None: 1,
        3: 2,
        4: 1,
    }
    assert (
        len(actual) == 7
        and {len(row.leaks) for row in actual} == {0, 2}
        and actual[0].score == "extra"
    )
    assert (
        find_leaks(docs, create_local_dataframe(spark, [], TEXT_ITEMS_SCHEMA))
        .where("NOT contaminated")
        .count()
        == 7
    )
    assert find_leaks(documents(spark, []), items).count() == 0


def test_detects_all_verbatim_leaks_in_sample_corpus(spark, medium):
    items = [row["text"].casefold() for row in medium.rows("benchmark")]
    expected = {
        row["doc_id"]
        for row in medium.rows("documents")
        if any(map(row["text"].casefold().count, items))
    }
    actual = set(
        collect_by_id(benchmark_leaks(spark, medium.path).where("contaminated"))
    )
    assert expected and actual == expected
