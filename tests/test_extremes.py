"""Test jobs on empty tables, single-class data and heavily skewed keys."""

from __future__ import annotations

import pytest

from riskloom.jobs import JOBS
from tests.support import TABLE_NAMES, assert_same_rows, to_sorted_pandas

SETTINGS_TABLES = ("field_specs", "model_bundles")


@pytest.fixture(scope="module")
def empty(small, tmp_path_factory):
    empty_tables = {name: [] for name in TABLE_NAMES if name not in SETTINGS_TABLES}
    return small.copy_to(tmp_path_factory.mktemp("empty"), **empty_tables)


@pytest.fixture(scope="module")
def lopsided(small, tmp_path_factory):
    """Build skewed tables where half the rows are copies of one row, with new IDs where they must be unique."""

    def make_skewed_rows(
        table_name: str, id_column: str | None, **prefixes: str
    ) -> list[dict]:
        rows = small.rows(table_name)
        hot_row = next(
            row
            for row in rows
            if all(
                row[column].startswith(prefix) for column, prefix in prefixes.items()
            )
        )
        return rows + [
            hot_row | ({id_column: 10**9 + index} if id_column else {})
            for index in range(len(rows))
        ]

    return small.copy_to(
        tmp_path_factory.mktemp("lopsided"),
        liver_records=make_skewed_rows("liver_records", "record_id"),
        form_requests=make_skewed_rows("form_requests", None),
        prediction_log=make_skewed_rows("prediction_log", "prediction_id"),
        holdout_scores=make_skewed_rows("holdout_scores", "case_id", split="test"),
        result_files=make_skewed_rows("result_files", "file_id", file_name="cv_"),
    )


@pytest.mark.parametrize(
    ("job", "n_rows"),
    {
        "cleaning_summary": 4,
        "run_all_stages": 0,
        "serve_trained_models": 0,
        "saved_bundle_bands": 0,
        "evaluate_trained_models": 0,
        "serve_and_monitor": 0,
        "local_outlier_novelty": 0,
        "label_set_statistics": 0,
        "score_batch_uploads": 0,
        "stream_site_totals": 0,
        "history_dashboard": 1,
    }.items(),
)
def test_empty_input_returns_only_fixed_summary_rows(spark, empty, job, n_rows):
    assert len(JOBS[job](spark, empty.path).collect()) == n_rows


def test_small_single_class_cohort_yields_constant_scores_and_singleton_clusters(
    spark, small, tmp_path
):
    positive_rows = [
        row for row in small.rows("liver_records") if row["selector"] == 1
    ][:10]
    tables = small.copy_to(tmp_path, liver_records=positive_rows)
    scores_pdf = to_sorted_pandas(
        JOBS["logistic_scores"](spark, tables.path, "liver"), "record_id"
    )
    assert scores_pdf.probability.tolist() == [1.0] * 10
    assert [
        row.n_rows
        for row in JOBS["kmeans_background"](spark, tables.path, "liver").collect()
    ] == [1] * 8


@pytest.mark.parametrize(
    "job",
    [
        "cleaning_summary",
        "decode_form_requests",
        "history_export",
        "history_daily_trend",
        "label_set_statistics",
    ],
)
def test_results_match_reference_sql_with_skewed_keys(
    spark, lopsided, small_tasks, job
):
    assert_same_rows(JOBS[job](spark, lopsided.path), lopsided.stated(job))
