"""Tests for the physical plan properties that determine whether jobs scale."""

from __future__ import annotations

import re

import pytest

from riskloom.operators.serving import with_predictions, encode_logged_inputs
from riskloom.plans import evaluation, history
from riskloom.sources.bundles import read_bundles
from riskloom.sources.tables import read_table


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_serving_avoids_shuffles_and_scores_logistic_model_without_python_udf(
    spark, small, plan_of
):
    bundles = read_bundles(spark, small.path)
    encoded = encode_logged_inputs(
        read_table(spark, small.path, "prediction_log"), bundles
    )
    assert not re.search(
        "Exchange|Python",
        plan_of(
            with_predictions(encoded, bundles).select("probability", "predicted_label")
        ),
    )
    full_plan = plan_of(with_predictions(encoded, bundles))
    assert not re.search("Exchange|BatchEvalPython", full_plan)
    assert (
        full_plan.count("from_json(") == 1
        and len(re.findall(r"\(\d+\) ArrowEvalPython", full_plan)) == 1
    )


@pytest.mark.parametrize(
    ("job", "pushed", "unread"),
    [
        (evaluation.classification_report, "EqualTo(split,test)", "fold_probabilities"),
        (evaluation.approx_calibration, "EqualTo(split,oof)", "case_id"),
        (history.history_dashboard, "", "patient_input"),
    ],
)
def test_scan_uses_predicate_pushdown_and_column_pruning(
    spark, small, plan_of, job, pushed, unread
):
    scan = " ".join(
        re.findall(
            "^(?:PushedFilters|ReadSchema).*",
            plan_of(job(spark, small.path)),
            re.MULTILINE,
        )
    )
    assert pushed in scan and unread not in scan


@pytest.mark.parametrize(
    "job", [evaluation.roc_curve_points, history.history_daily_trend]
)
def test_large_groups_are_sorted_only_within_slices(
    spark, small, small_tasks, plan_of, job
):
    plan = plan_of(job(spark, small.path))
    sorts = re.findall(r"\(\d+\) Sort\n.*\nArguments: (.*(?:score|value)#.*)", plan)
    assert sorts and all("slice_no" in arguments for arguments in sorts)
    assert "SinglePartition" not in plan
