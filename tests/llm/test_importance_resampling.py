from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from riskloom.frames import create_local_dataframe
from riskloom.llm.importance_resampling import (
    RESOLUTION,
    ImportanceModel,
    fit_importance_model,
    ngram_buckets,
    resample,
    select_by_quality,
)
from riskloom.llm.tables import read_corpus_table
from tests.llm.support import ZipfTextGenerator, collect_by_id, documents

LABELS_SCHEMA = "doc_id bigint, quality int"


def test_log_weights_match_ngram_log_likelihood_ratio(spark):
    texts = {1: "a b a", 2: "b c !!", 3: "c a b"}
    ngrams = {
        doc_id: [*words, *zip(words, words[1:])]
        for doc_id, words in zip(texts, map(str.split, texts.values()))
    }
    raw_counts = Counter(sum(ngrams.values(), []))
    target_counts = Counter(ngrams[1])
    n_buckets = 5000

    def log_ratio(ngram):
        raw_prob = (raw_counts[ngram] + 1) / (raw_counts.total() + n_buckets)
        return math.log(
            (target_counts[ngram] + n_buckets * raw_prob)
            / (target_counts.total() + n_buckets)
            / raw_prob
        )

    model = fit_importance_model(
        documents(spark, texts),
        create_local_dataframe(spark, [(1,)], "doc_id bigint"),
        n_buckets,
    )
    expected = [sum(map(log_ratio, ngrams[doc_id])) for doc_id in texts]
    assert model.log_weights(pa.array(texts.values())) == pytest.approx(
        expected, abs=1e-5
    )


def test_resample_selects_top_k_keys_in_proportion_to_weights(spark):
    log_ratios = np.zeros(1000, np.int64)
    log_ratios[ngram_buckets(pa.array(["heavy"]), 1000)[0].values] = (
        math.log(3) / RESOLUTION
    )
    docs_df = spark.range(60_000).selectExpr(
        "id AS doc_id", "if(id % 2 = 0, 'heavy', 'light') AS text"
    )
    rows = (
        resample(docs_df, ImportanceModel(log_ratios), k=2000)
        .orderBy("sampling_key")
        .collect()
    )
    assert [row.selected for row in rows] == [False] * 58_000 + [True] * 2000
    assert np.mean([row.text == "heavy" for row in rows[-2000:]]) == pytest.approx(
        0.75, abs=0.03
    )
    repartitioned_sample_df = resample(
        docs_df.repartition(5), ImportanceModel(log_ratios), k=2000
    ).where("selected")
    assert set(collect_by_id(repartitioned_sample_df)) == {
        row.doc_id for row in rows[-2000:]
    }


def test_selection_keeps_high_quality_and_drops_most_low_quality_held_out_documents(
    spark, data_root
):
    docs_df, labels_df = (
        read_corpus_table(spark, data_root / "sf0.1", name)
        for name in ("documents", "labels")
    )
    held_out_df = select_by_quality(docs_df, labels_df.where("doc_id % 4 > 0")).join(
        labels_df.where("doc_id % 4 = 0"), "doc_id"
    )
    selection_rates = dict(
        held_out_df.selectExpr("quality", "int(selected) AS kept")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert selection_rates[1] >= 0.99 and selection_rates[0] <= 0.2


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "a b"),
        (3, "a b"),
        (3, "a b"),
        (4, ZipfTextGenerator(1).text(200_000)),
    ]
    docs_df = documents(spark, rows, clashing=True)
    labels_df = create_local_dataframe(
        spark, [(3, 1), (3, 1), (4, None), (None, 0), (1, 0), (1, 1)], LABELS_SCHEMA
    )
    actual = select_by_quality(docs_df, labels_df).collect()
    assert len(actual) == 6 and {row.marked for row in actual} == {"extra"}
    assert [row.log_weight for row in actual if row.doc_id in (1, 2)] == [0, 0]
    assert len({row.sampling_key for row in actual if row.doc_id == 3}) == 1
    unlabelled_rows = select_by_quality(
        docs_df, create_local_dataframe(spark, [], LABELS_SCHEMA)
    ).collect()
    assert all(row.selected and row.log_weight == 0 for row in unlabelled_rows)
    assert select_by_quality(documents(spark, []), labels_df).count() == 0


def test_resample_includes_ties_at_cutoff(spark):
    docs_df = documents(spark, [(1, "a")] * 3)
    model = ImportanceModel(np.zeros(10, np.int64))
    assert [
        resample(docs_df, model, k=k).where("selected").count() for k in (0, 1, 9)
    ] == [0, 3, 3]
