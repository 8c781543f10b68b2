from __future__ import annotations

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from riskloom.llm import jobs
from riskloom.llm.__main__ import main
from riskloom.statements import build_statement, list_statement_names
from tests.support import assert_same_rows


def stated(name: str, **tables: pa.Table) -> list[dict]:
    with duckdb.connect() as connection:
        for table_name, table in tables.items():
            connection.register(table_name, table)
        result = connection.sql(build_statement(name, [jobs.SQL_FOLDER])).order("1")
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


@pytest.mark.parametrize("name", list_statement_names([jobs.SQL_FOLDER]))
def test_jobs_match_reference_sql(spark, small, name):
    expected = stated(
        name, documents=small.arrow("documents"), embeddings=small.arrow("embeddings")
    )
    assert_same_rows(getattr(jobs, name)(spark, small.path), expected)


def test_reference_sql_matches_hand_computed_values():
    texts = [
        None,
        "a" * 101,
        "b" + "a" * 100,
        "A b",
        "a\tB",
        "1 2 3 4 5 6 7",
        "1 2 3 4 5 6 7 8",
    ]
    docs = pa.table({"doc_id": range(len(texts)), "text": texts})
    spans = [
        (row["n_removed"], row["n_spans"])
        for row in stated("repeated_span_report", documents=docs)
    ]
    assert spans[:4] == [(0, 0), (100, 1), (100, 1), (0, 0)]
    components = [
        (row["n_shingles"], row["component_id"])
        for row in stated("near_duplicate_documents", documents=docs)
    ]
    assert components == [(0, 0), (1, 1), (1, 2), (1, 3), (1, 3), (3, 5), (4, 5)]


def test_cli_lists_one_job_per_operator(capsys):
    main(["list"])
    assert (
        sum(line.startswith("  ") for line in capsys.readouterr().out.splitlines())
        == 10
    )


def test_cli_formats_preference_examples_from_turn_tables(spark, tmp_path):
    # Synthetic chat turns.
    for side, reply in (("chosen", "Four."), ("rejected", "Five.")):
        turns = {
            "conv_id": [1, 1],
            "turn": [0, 1],
            "role": ["user", "assistant"],
            "text": ["2 + 2?", reply],
        }
        pq.write_table(pa.table(turns), tmp_path / side)
    main(
        [
            "preference_examples",
            *(
                f"--{name}={tmp_path / name}"
                for name in ("chosen", "rejected", "save-to")
            ),
        ]
    )
    (pair,) = pq.read_table(tmp_path / "save-to").to_pylist()
    assert pair["prompt"] == "<|user|>\n2 + 2?<|endoftext|>"
    assert pair["rejected"] == "<|assistant|>\nFive.<|endoftext|>" and pair["usable"]
