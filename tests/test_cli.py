from __future__ import annotations

import pytest

from riskloom.cli import build_parser, main
from riskloom.jobs import JOBS
from tests.support import assert_same_rows


def test_list_command_prints_all_jobs(capsys):
    main(["list"])
    job_names = [
        line.partition(":")[0].strip()
        for line in capsys.readouterr().out.splitlines()
        if line.startswith(" ")
    ]
    assert job_names == list(JOBS)


def test_options_match_job_parameters():
    line = "run_all_stages --data-dir tables --cohorts heart ckd --stages train --no-calibrated --learner rf"
    parsed_args = {
        name: value
        for name, value in vars(build_parser().parse_args(line.split())).items()
        if value is not None
    }
    assert parsed_args == {
        "command": "run_all_stages",
        "show": 20,
        "data_dir": "tables",
        "cohorts": ["heart", "ckd"],
        "stages": ["train"],
        "calibrated": False,
        "learner": "rf",
    }


def test_saves_result_as_parquet(spark, small, tmp_path):
    main(
        [
            "classification_report",
            "--data-dir",
            small.path,
            "--save-to",
            f"{tmp_path}/report",
        ]
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/report"), small.stated("classification_report")
    )


def test_train_score_and_clear_history_end_to_end(spark, small, tmp_path):
    dir_args = ["--data-dir", small.path, "--output-dir", str(tmp_path)]
    main(
        [
            "train_calibrated_models",
            *dir_args,
            "--cohorts",
            "liver",
            "--learner",
            "svm",
            "--no-calibrated",
        ]
    )
    main(["score_form_requests", *dir_args, "--bundles", str(tmp_path)])
    main(
        [
            "clear_history",
            "--output-dir",
            str(tmp_path),
            "--cohort",
            "liver",
            "--save-to",
            f"{tmp_path}/cleared",
        ]
    )
    n_served = sum(
        row["cohort"] == "liver" for row in small.stated("score_form_requests")
    )
    assert spark.read.parquet(f"{tmp_path}/cleared").collect() == [
        ("liver", n_served, 0, 0, None)
    ]


@pytest.mark.parametrize(
    ("line", "message"),
    [
        (
            "cleaning_summary --data-dir /nowhere --cohorts spleen",
            "Unknown cohort: spleen",
        ),
        ("clear_history --output-dir /nowhere", "--cohort --all-cohorts is required"),
        (
            "clear_history --output-dir /nowhere --all-cohorts",
            "/nowhere/history is absent",
        ),
    ],
)
def test_invalid_arguments_exit_with_error_message(spark, capsys, line, message):
    with pytest.raises(SystemExit, match="2"):
        main(line.split())
    assert message in capsys.readouterr().err
