from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from riskloom.frames import create_local_dataframe
from riskloom.llm.jobs import toxicity_scores
from riskloom.llm.texts import RaggedArray
from riskloom.llm.toxicity import FeatureRateMatrix, fit_toxicity_model, score_toxicity
from tests.llm.support import ZipfTextGenerator, collect_by_id, documents

# Nonsense words used as placeholders for real insults.
INSULTS = ["blorf", "snagglewump", "grix", "plonkety"]


def make_toxic_text(generator: ZipfTextGenerator, n_words: int) -> str:
    return f"{generator.text(n_words)} {' '.join(generator.random.choices(INSULTS, k=3 + n_words // 50))}"


def ids(spark, doc_ids):
    return create_local_dataframe(spark, zip(doc_ids), "doc_id bigint")


def test_gradient_matches_finite_differences():
    rates = FeatureRateMatrix(
        RaggedArray.of([[0, 2], [], [1]], int), np.array([1.0, 0.5, 2.0])
    )
    weights = np.array([0.3, 0.1, 0.7, -1.0])
    loss, gradient = rates.mean_score(weights)
    numerical_gradient = [
        (rates.mean_score(weights + step)[0] - loss) / 1e-6 for step in 1e-6 * np.eye(4)
    ]
    assert gradient == pytest.approx(numerical_gradient, abs=1e-5)


def test_detects_unlabelled_toxic_documents(spark):
    generator = ZipfTextGenerator(1)
    texts = {
        n: (
            make_toxic_text(generator, 20 + n % 200)
            if n % 5 == 0
            else generator.text(20 + n % 200)
        )
        for n in range(2000)
    }
    docs_df = documents(spark, texts)
    scored = collect_by_id(
        score_toxicity(
            docs_df,
            fit_toxicity_model(docs_df, ids(spark, range(0, 400, 5)), prior=0.2),
        )
    )
    # 80% of toxic documents are unlabelled. A model that treated them as negatives would score them near 0.2.
    assert (
        np.mean([scored[doc_id].score >= 0.7 for doc_id in range(400, 2000, 5)]) >= 0.97
    )
    assert not any(row.score >= 0.5 for doc_id, row in scored.items() if doc_id % 5)


def test_held_out_recall_and_false_positive_rate_on_sample_corpus(spark, data_root):
    scored = collect_by_id(toxicity_scores(spark, str(data_root / "sf0.1")))
    labels = pq.read_table(data_root / "sf0.1" / "labels.parquet").to_pylist()
    held_out = np.array(
        [
            (row["toxic"], scored[row["doc_id"]].predicted)
            for row in labels
            if scored[row["doc_id"]][1]
        ]
    )
    assert (
        held_out[held_out[:, 0] == 1, 1].mean() >= 0.9
        and held_out[held_out[:, 0] == 0, 1].mean() <= 0.005
    )


def test_held_out_labels_do_not_leak_into_training(spark, small, tmp_path):
    labels = small.rows("labels")
    for row in labels:
        row["toxic"] ^= zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    pq.write_table(small.arrow("documents"), tmp_path / "documents.parquet")
    assert collect_by_id(toxicity_scores(spark, str(tmp_path))) == collect_by_id(
        toxicity_scores(spark, small.path)
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    generator = ZipfTextGenerator(2)
    rows = [
        (n, make_toxic_text(generator, 30) if n < 30 else generator.text(30))
        for n in range(300)
    ]
    rows += [
        (300, None),
        (301, ""),
        (None, rows[0][1]),
        rows[1],
        (302, make_toxic_text(generator, 200_000)),
    ]
    docs_df = documents(spark, rows, clashing=True)
    toxic_ids_df = ids(spark, [*range(30), 1, None, 999])
    scored = score_toxicity(
        docs_df, model := fit_toxicity_model(docs_df, toxic_ids_df, 0.1)
    ).collect()
    scores = {row.doc_id: row.score for row in scored}
    assert len(scored) == len(rows) and {row.marked for row in scored} == {"extra"}
    assert (
        scores[300] == scores[301] == min(scores.values())
        and scores[None] == scores[0]
        and scores[302] > scores[99]
    )
    assert score_toxicity(empty_df := documents(spark, []), model).count() == 0
    for prior_only_model in (
        fit_toxicity_model(docs_df, ids(spark, []), 0.1),
        fit_toxicity_model(empty_df, toxic_ids_df, 0.1),
    ):
        assert prior_only_model.scores(pa.array([rows[0][1]])) == pytest.approx([0.1])
