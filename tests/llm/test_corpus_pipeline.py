from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from riskloom.llm.jobs import SENTENCEPIECE_MODEL
from riskloom.llm.tables import resolve_tokenizer_path
from tests.llm.support import ZipfTextGenerator, collect_by_id


def write_tables(data_dir, sample_tables, **tables):
    for name, rows in tables.items():
        table = pa.Table.from_pylist(rows, sample_tables.arrow(name).schema)
        extra_column = pa.array(["extra"] * len(rows), pa.string())
        pq.write_table(
            table.append_column("selected", extra_column), data_dir / f"{name}.parquet"
        )


def test_applies_all_stages_and_preserves_clean_documents(spark, small, tmp_path):
    gen = ZipfTextGenerator(1)
    item, passage = gen.text(30), gen.text(60)
    clean = {n: gen.text(150) for n in range(300)} | {
        900: None,
        901: "",
        902: gen.text(100_000),
    }
    # Synthetic text, deliberately corrupted for this test.
    low_quality = {
        n: "$$$ ".join(gen.text(150).upper().split()) for n in range(300, 400)
    }
    injected = {
        400: clean[1],
        401: gen.edited(clean[2], 2),
        402: f"{gen.text(90)} {item} {gen.text(90)}",
    }
    injected |= {
        403: f"{gen.text(100)}<{passage}>",
        404: f"{(unique_text := gen.text(100))}[{passage}]",
    }
    rows = [
        *(clean | low_quality | injected).items(),
        (None, gen.text(150)),
        (5, clean[5]),
    ]
    write_tables(
        tmp_path,
        small,
        documents=[
            {"doc_id": doc_id, "text": text, "n_chars": len(text or "")}
            for doc_id, text in rows
        ],
        labels=[{"doc_id": n, "quality": int(n < 300)} for n in range(400)],
        benchmark=[{"item_id": 1, "text": item}],
    )
    tokenizer = SentencePieceProcessor(
        model_file=str(resolve_tokenizer_path(SENTENCEPIECE_MODEL))
    )
    encoded = collect_by_id(
        corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))
    )
    texts = {doc_id: tokenizer.decode(row.ids) for doc_id, row in encoded.items()}

    assert sum(doc_id in texts for doc_id in low_quality) < 30
    expected = clean | {900: "", 403: injected[403], 404: f"{unique_text}[]"}
    assert {
        doc_id: text for doc_id, text in texts.items() if doc_id not in low_quality
    } == expected
    for name, _ in corpus_pipeline.STAGES[:-1]:
        stage_output = pq.read_table(tmp_path / "out" / name)
        assert stage_output.schema.types == small.arrow("documents").schema.types
        assert all(
            row["n_chars"] == len(row["text"] or "") for row in stage_output.to_pylist()
        )


def test_empty_tables(spark, small, tmp_path):
    write_tables(tmp_path, small, documents=[], labels=[], benchmark=[])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
