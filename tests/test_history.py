from __future__ import annotations

import csv
import os

import pytest

from riskloom.frames import create_local_dataframe
from riskloom.plans import history, serving
from riskloom.sources.history import PredictionHistory
from riskloom.sources.tables import (
    BASE_LOG_COLUMNS,
    ADDED_LOG_COLUMNS,
    LOG_COLUMNS,
    read_table,
)
from tests.support import assert_same_rows

COALESCE_PARTITIONS_SETTING = "spark.sql.adaptive.coalescePartitions.enabled"


@pytest.fixture
def log(spark, odd):
    return read_table(spark, odd.path, "prediction_log")


def test_migrated_history_reopens_without_catalog_entry_and_deduplicates_appends(
    spark, log, tmp_path
):
    legacy_df = log.where("prediction_id % 2 = 0").select(*BASE_LOG_COLUMNS)
    history_table = PredictionHistory(spark, str(tmp_path), BASE_LOG_COLUMNS)
    history_table.append(legacy_df)
    with pytest.raises(ValueError, match="Migrate it first"):
        history_table.append(log)
    assert history_table.migrate() == [*ADDED_LOG_COLUMNS, "is_served"]

    spark.sql(f"DROP TABLE {history_table.table}")
    reopened_table = PredictionHistory(spark, str(tmp_path))
    assert reopened_table.migrate() == []
    reopened_table.append(log)
    assert_same_rows(
        reopened_table.read(),
        legacy_df.unionByName(
            log.where("prediction_id % 2 != 0"), allowMissingColumns=True
        ),
    )


def test_relative_path_stores_both_served_and_appended_predictions(
    spark, odd, log, tmp_path
):
    output_dir = tmp_path / "my output"
    n_served = serving.score_form_requests(
        spark, odd.path, os.path.relpath(output_dir)
    ).count()
    summary = history.append_to_history(spark, odd.path, output_dir).collect()
    n_stored = spark.read.parquet(f"{output_dir}/history").count()
    assert n_stored == sum(row.n_rows for row in summary) == n_served + log.count()


def test_clear_deletes_files_and_leaves_table_usable(spark, log, tmp_path):
    history_table = PredictionHistory(spark, str(tmp_path))
    history_table.append(log)
    for cohort in ("../liver", "../liver", "spleen", "heart"):
        history_table.clear(cohort)
    on_disk_df = spark.read.parquet(str(tmp_path)).select(*LOG_COLUMNS)
    assert_same_rows(on_disk_df, log.where("cohort NOT IN ('../liver', 'heart')"))
    assert_same_rows(
        history_table.read(["liver", ""]), log.where("cohort IN ('liver', '')")
    )
    history_table.clear()
    assert history_table.read().count() == 0 and not list(tmp_path.rglob("*.parquet"))
    history_table.append(log.where("cohort = 'ckd'"))
    assert_same_rows(history_table.read(), log.where("cohort = 'ckd'"))


@pytest.mark.parametrize("in_slices", [False, True])
def test_export_writes_csv_sorted_by_site_then_newest_first(
    spark, odd, log, tmp_path, request, in_slices
):
    if in_slices:
        request.getfixturevalue("small_tasks")
        spark.conf.set(COALESCE_PARTITIONS_SETTING, "false")
        request.addfinalizer(lambda: spark.conf.unset(COALESCE_PARTITIONS_SETTING))
    export_df = history.history_export(
        spark, odd.path, tmp_path, cohorts=(), with_inputs=False
    )
    part_files = sorted(tmp_path.glob("export/*.csv"))
    rows = [
        row
        for path in part_files
        for row in csv.DictReader(path.read_text().splitlines())
    ]
    assert len(rows) == export_df.count() == log.count() and len(part_files) > in_slices
    assert set(rows[0]) == {*LOG_COLUMNS, "row_no"} - {"patient_input"}
    sort_keys = [(-int(row["site_id"]), row["logged_at"]) for row in rows]
    assert sort_keys == sorted(sort_keys, reverse=True)


def test_rerunning_scoring_does_not_log_duplicates(spark, odd, tmp_path):
    for _ in range(2):
        serving.score_form_requests(spark, odd.path, tmp_path)
    logged_df = PredictionHistory(spark, f"{tmp_path}/history").read()
    assert logged_df.count() == len(odd.stated("score_form_requests"))
    rejected_rows = spark.read.parquet(f"{tmp_path}/refused_requests").collect()
    assert {row.reason for row in rejected_rows} == {"unknown_cohort", "invalid_answer"}
    assert logged_df.count() + len(rejected_rows) == len(
        {row["request_id"] for row in odd.rows("form_requests")}
    )

    replay_tables = odd.copy_to(
        tmp_path / "replay", prediction_log=logged_df.toArrow().to_pylist()
    )
    features_by_source = {"log": [], "form": []}
    for row in replay_tables.stated("served_features"):
        features_by_source[row["source"]].append(
            {name: row[name] for name in ("id", "feature", "value")}
        )
    assert_same_rows(features_by_source["log"], features_by_source["form"])


def upsert(table, *rows):
    table.upsert(create_local_dataframe(table.spark, rows, "key int, version int"))
