from __future__ import annotations

from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from riskloom.llm import jaccard_join
from riskloom.llm.jaccard_join import drop_near_duplicates, jaccard_components
from riskloom.llm.jobs import near_duplicate_documents
from riskloom.llm.shingles import Tile, intersection_sizes, shingle_sets
from tests.llm.support import (
    ZipfTextGenerator,
    collect_by_id,
    find_connected_components,
    documents,
)


def brute_force_clusters(
    texts: dict[int, str | None], threshold_pct: int = 75, shingle_words: int = 5
) -> dict[int, tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        words = (text or "").encode().lower().split()
        shingles[doc_id] = {
            tuple(words[i : i + shingle_words])
            for i in range(max(len(words) - shingle_words + 1, bool(words)))
        }
    edges = [
        (left, right)
        for left, right in combinations(shingles, 2)
        if shingles[left]
        and 100 * len(shingles[left] & shingles[right])
        >= threshold_pct * len(shingles[left] | shingles[right])
    ]
    roots = find_connected_components(shingles, edges)
    degrees = Counter(doc_id for edge in edges for doc_id in edge)
    return {
        doc_id: (doc_id, len(shingles[doc_id]), roots[doc_id], degrees[doc_id])
        for doc_id in shingles
    }


@pytest.fixture(scope="module")
def corpus() -> dict[int, str]:
    """Build a corpus in which a third of the documents are near-duplicates of one text, at varying edit distances.

    The rest form a chain of successive edits, share a template prefix, or share a final line.
    """
    generator = ZipfTextGenerator(4)
    base = generator.text(200)
    template = generator.text(60)
    shared_line = generator.text(14)
    edit_chain = [generator.text(120)]
    for _ in range(25):
        edit_chain.append(generator.edited(edit_chain[-1], 3))
    texts = [generator.edited(base, n % 9) for n in range(200)] + edit_chain
    texts += [f"{template} {generator.text(n % 30)}" for n in range(120)]
    texts += [f"{generator.text(n % 50)}\n{shared_line}" for n in range(250)]
    generator.random.shuffle(texts)
    return dict(enumerate([base, *texts]))


@pytest.mark.parametrize("tile_rows", [500, 16])
def test_link_counts_and_components_match_brute_force_for_any_tile_size(
    spark, corpus, tile_rows
):
    assert collect_by_id(
        jaccard_components(documents(spark, corpus), tile_rows=tile_rows)
    ) == brute_force_clusters(corpus)


def test_components_are_unchanged_without_link_counting(spark, corpus):
    actual = collect_by_id(
        jaccard_components(documents(spark, corpus), count_links=False, tile_rows=16)
    )
    assert actual == {
        doc_id: row[:3] for doc_id, row in brute_force_clusters(corpus).items()
    }


def test_short_texts_with_small_vocabulary_and_custom_threshold(spark):
    generator = ZipfTextGenerator(5, n_words=25)
    texts = {n: generator.text(1 + n % 14) for n in range(200)}
    components_df = jaccard_components(
        documents(spark, texts), threshold=0.6, shingle_words=1, n_orders=2, tile_rows=8
    )
    assert collect_by_id(components_df) == brute_force_clusters(texts, 60, 1)


def test_each_prefix_ordering_prunes_candidates_without_false_negatives():
    generator = ZipfTextGenerator(6, n_words=40)
    threshold = Fraction(3, 4)
    # Word frequencies are uniform, so no single ordering gives a selective prefix filter.
    shingles = shingle_sets(
        pa.array(
            [" ".join(generator.random.sample(generator.words, 12)) for _ in range(300)]
        ),
        1,
    )
    tile = Tile(
        np.arange(300), np.ones(300, int), shingles, np.empty(0, int), np.empty(0, int)
    )
    overlaps = intersection_sizes(shingles, shingles)
    is_match = 4 * overlaps >= 3 * (
        shingles.lengths[:, None] + shingles.lengths - overlaps
    )
    candidates = np.ones((300, 300), bool)
    for ordering in range(3):
        prefixes = tile.prefixes(ordering, threshold)
        remaining = candidates & (intersection_sizes(prefixes, prefixes) > 0)
        assert remaining.sum() < 0.9 * candidates.sum() and remaining[is_match].all()
        candidates = remaining


def test_handles_edge_case_rows_threshold_ties_and_conflicting_columns(spark):
    long_text = ZipfTextGenerator(7).text(250_000)
    texts = {
        1: None,
        2: "",
        3: " \n",
        4: "A b",
        5: "a\tB ",
        6: "a b c",
        7: "É",
        8: "é",
        9: "a b",
        -10: long_text,
    }
    texts |= {
        11: "1 2 3 4 5 6 7",
        12: "1 2 3 4 5 6 7 8",
        13: "1 2 3 4 5 6",
        2**63 - 1: long_text[:-5000],
        15: "x " * 500,
    }
    docs_df = documents(
        spark, [*texts.items(), (None, "a b"), (4, "A b"), (6, "a b")], clashing=True
    )
    assert collect_by_id(jaccard_components(docs_df)) == (
        expected := brute_force_clusters(texts)
    )
    assert expected[12][2] == 11 and expected[13][2] == 13
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns and set(
        collect_by_id(deduplicated_df)
    ) == set(texts) - {5, 12, 2**63 - 1}


def test_empty_input_returns_no_rows(spark):
    assert jaccard_components(documents(spark, [])).count() == 0


def test_sample_corpus_matches_brute_force(spark, small):
    texts = {row["doc_id"]: row["text"] for row in small.rows("documents")}
    assert collect_by_id(
        near_duplicate_documents(spark, small.path)
    ) == brute_force_clusters(texts)


def test_join_fanout_is_bounded_when_groups_share_many_shingles(spark, monkeypatch):
    generator = ZipfTextGenerator(6)
    fanouts = []
    original_look_up = jaccard_join.look_up
    passages = [generator.text(60) for _ in range(14)]
    texts = {n: " ".join(generator.random.sample(passages, 2)) for n in range(300)}

    def look_up_spy(df, lookup_df, join_keys, *args):
        joined_df = original_look_up(df, lookup_df, join_keys, *args)
        if "order_no" in join_keys:
            fanouts.append(joined_df.count() / df.count())
        return joined_df

    monkeypatch.setattr(jaccard_join, "look_up", look_up_spy)
    assert collect_by_id(
        jaccard_components(documents(spark, texts))
    ) == brute_force_clusters(texts)
    assert max(fanouts) <= 3
