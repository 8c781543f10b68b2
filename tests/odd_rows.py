"""Edge-case rows for every input table. All patients, files and corrupt data here are synthetic."""

from __future__ import annotations

import json
from datetime import datetime
from itertools import count
from pathlib import Path

from tests.support import Tables

NAN, INFINITY = float("nan"), float("inf")
NO_BREAK_SPACE = chr(0xA0)
WIDE_SPACE = chr(0x3000)
BYTE_ORDER_MARK = chr(0xFEFF)

# This hour does not exist in the test session's time zone.
DST_GAP_TIMESTAMP = datetime(2025, 3, 9, 2, 30, 0, 120000)
MIDNIGHT = datetime(2025, 2, 1)

LIVER_HEADER = "age,gender,tb,db,alkphos,sgpt,sgot,tp,alb,ag_ratio"
LIVER_ROW = "45,Male,1.0,0.3,290,40,45,6.8,3.2,0.9"

UPLOADED_TEXTS = [
    None,
    "",
    BYTE_ORDER_MARK,
    "\n\r\n",
    LIVER_HEADER,
    f"{BYTE_ORDER_MARK}\n{LIVER_HEADER}\r\n\r\n{LIVER_ROW}\r\n{LIVER_ROW}",
    f"{LIVER_HEADER}\n45\n,\nNA,NaN,\n \t\n",
    f'{LIVER_HEADER}\n45\n,\nNA,NaN,\n""\n',
    f"{LIVER_HEADER}\n{LIVER_ROW},\n",
    f"{LIVER_HEADER},age\n{LIVER_ROW},old\n",
    f"{LIVER_HEADER.upper()}\n{LIVER_ROW}\n",
    f"{LIVER_HEADER.replace(',', ';')}\n{LIVER_ROW}\n",
    f'{LIVER_HEADER},"a, b"\n{LIVER_ROW},"one\r\n\r\ntwo ""2"", three"tail"\n{LIVER_ROW},5" tall\n',
    f'{LIVER_HEADER},note\n{LIVER_ROW},"never closed\n{LIVER_ROW},x\n',
    f'{LIVER_HEADER},note\n{LIVER_ROW},"ends on a doubled quote""\n',
    f'"age",gender,tb,db,alkphos,sgpt,sgot,tp,alb,ag_ratio\n"4"5,"Fe"male, 1e0 ,+.3,290.,-0.001,"NA"\n',
    f"{LIVER_HEADER}\n1e999\n",
    f"{LIVER_HEADER}\nInfinity\n",
    f"{LIVER_HEADER}\n12d\n",
    f'{LIVER_HEADER},note\n{LIVER_ROW},"{'long, ""remark"" ' * 20_000}"\n',
]

LOGGED_COHORTS = ("all", "", "Liver", "../liver", "h\N{EM DASH}t", "ckd")

LOGGED_INPUTS = [
    "{}",
    "",
    "null",
    '[{"age": 50}]',
    '{"age": 50} and more',
    '{"age": 50}, {"age": 51}',
    "{'age': 50}",
    '{"age": NaN}',
    '{"age": 050}',
    '{"age": 50,}',
    '{"age": 50, "sex',
    ' {"age":5e1,"chol":240.50,"oldpeak":-0,"age":61}\r\n',
    '{"age": "61", "chol": " 2e2 ", "thalach": "fast", "trestbps": true, "ca": null, "thal": "7.0", "cp": 4.0}',
    '{"age": 61, "age": null, "sex": " 1", "slope": "", "Age": 3}',
    r'{"note": "said \"x\": 12, then \\", "a\"b": 1, "age": 0, "line": "one\r\ntwo"}',
    json.dumps({"note": 'long, "remark" \\ ' * 20_000, "age": 70}),
]

FORM_ANSWERS = [
    None,
    [],
    [("age", "120"), ("tb", " 1e-1 "), ("gender", "Man")],
    [("age", "120.1")],
    [("age", "")],
    [("age", "old"), ("age", "50"), ("age", None), (None, "1"), ("Age", "x")],
    [("gender", "Male")],
    [("gender", "man")],
    [("tb", "NaN")],
]


def _records(tables: Tables) -> dict[str, list[dict]]:
    ids = count(9_000_000_000)
    overrides_by_table = {
        "heart_records": [
            {"num": 1},
            {"num": 4},
            {"num": None},
            {"num": -1, "oldpeak": NAN, "ca": INFINITY, "thal": -INFINITY},
            {"num": 0, "oldpeak": None, "ca": None, "thal": None},
            {"num": 0, "oldpeak": -0.0, "age": 0, "thal": 10.0},
            {"num": 0, "oldpeak": 0.0, "age": 0, "thal": 10.0},
        ],
        "diabetes_records": [
            {"outcome": 2, "glucose": 0, "bmi": 0.0},
            {"outcome": 0, "glucose": None, "bmi": NAN},
        ],
        "ckd_records": [
            {"ckd_class": "ckd", "dm": "yes"},
            {"ckd_class": f"\tckd{NO_BREAK_SPACE}", "dm": f"{WIDE_SPACE}yes\n"},
            {"ckd_class": "CKD", "dm": "Yes", "rbc": " "},
            {"ckd_class": "", "rbc": "it's \\ ${odd}", "pc": "1.0"},
            {"ckd_class": "", "pc": "1"},
        ],
        "liver_records": [
            {"selector": 1, "tb": -0.001},
            {"selector": 3, "alkphos": 2_000_000_000, "sgpt": None},
        ],
    }
    rows_by_table = {}
    for name, overrides in overrides_by_table.items():
        base_row = tables.rows(name)[0]
        label_only_row = dict.fromkeys(base_row) | dict(
            [next(iter(overrides[0].items()))]
        )
        rows_by_table[name] = [
            base_row | override | {"record_id": next(ids)}
            for override in [*overrides, label_only_row]
        ]
    return rows_by_table


def _make_source_lines() -> list[dict]:
    lines = [
        ("liver", "features", 0, LIVER_HEADER),
        ("liver", "features", 1, LIVER_ROW),
        ("liver", "features", 1, LIVER_ROW),
        ("liver", "targets", 1, " 1 "),
        ("liver", "targets", 2, "1"),
        ("liver", "features", 3, LIVER_ROW),
        ("liver", "features", 4, "NA,, 1e0 ,NaN,,,,,,"),
        ("liver", "targets", 4, "2"),
        ("liver", "features", 5, LIVER_ROW.replace("45", "\t45")),
        ("liver", "targets", 5, "2"),
        ("liver", "features", 6, LIVER_ROW + ","),
        ("liver", "targets", 6, "NaN"),
        ("spleen", "features", 1, "1"),
        ("diabetes", "headerless", 0, "1,2,3,4,5,6,7,8,1"),
        ("diabetes", "headerless", 1, ",,,,,,,,"),
        ("diabetes", "headerless", 2, " "),
        ("diabetes", "headerless", 3, None),
        ("diabetes", "headerless", 4, "1,2,3,4,5,6,7,0x8,1"),
    ]
    columns = ("cohort", "file_kind", "line_no", "line_text")
    return [dict(zip(columns, line), delivery_id=-len(line[0])) for line in lines]


def _make_holdout_scores() -> list[dict]:
    ids = count(9_000_000)
    cases_by_model = {
        "untrained": [
            ("test", None, 1, 0.5, [0.5] * 5),
            ("test", None, 0, 0.0, [0.0, None, 0.0, 0.0, 0.0]),
        ],
        "untested": [
            ("oof", 0, 1, 1.0, None),
            ("oof", 1, 0, 0.995, None),
            ("test", None, 1, None, None),
        ],
        "backwards": [
            ("oof", 0, 1, 0.1, None),
            ("oof", 7, 0, 0.9, None),
            ("test", None, 0, 0.3, [0.3] * 5),
        ],
        "foldless": [
            ("oof", None, 0, 0.05, None),
            ("test", None, 0, 0.05, [0.1] * 5),
            ("test", None, 1, 1.0, []),
        ],
    }
    columns = ("split", "fold", "target", "probability", "fold_probabilities")
    return [
        dict(zip(columns, case), case_id=next(ids), cohort="heart", model=model)
        for model, cases in cases_by_model.items()
        for case in cases
    ]


def _make_result_files() -> list[dict]:
    def make_cv_json(model: str, *aucs: float | str | None, n_train: int = 80) -> str:
        folds = [
            {"fold": fold, "auc": auc, "n_train": n_train, "n_test": 20}
            for fold, auc in enumerate(aucs)
        ]
        return json.dumps({"disease": "heart", "model": model, "folds": folds[::-1]})

    set_metrics = dict.fromkeys(
        [
            "coverage",
            "mean_set_size",
            "singleton_rate",
            "both_labels_rate",
            "empty_rate",
        ],
        0.5,
    )
    tied_metrics = {"shift_auroc": 1}
    documents = [
        ("cv_heart_transformer.json", '{"disease": "heart", "folds": [{"fo'),
        ("cv_heart_transformer.json", make_cv_json("transformer", 0.9, 0.8, None, 0.7)),
        ("cv_heart_hgb.json", make_cv_json("hgb", 0.8885, 0.8885)),
        ("cv_heart_hgb.json", make_cv_json("hgb", 0.8, 0.7, 0.9, 0.6)),
        ("cv_heart_hgb.json", make_cv_json("hgb", 0.1) + "}"),
        ("cv_heart_rf.json", make_cv_json("rf", 0.75, "failed")),
        ("cv_heart_svm.json", make_cv_json("svm", 0.5)),
        ("cv_heart_svm.json", make_cv_json("svm")),
        ("cv_heart_logreg.json", make_cv_json("logreg", 0.7, 0.75)),
        ("cv_.json", "{}"),
        ("cv.json", '{"provenance": {"git_head": null}}'),
        ("cv_list.json", "[{}]"),
        ("cv_empty.json", ""),
        (
            "coverage_a.json",
            '{"folds": [{"n_test": 10, "covered": 11, "h": 1}, {"n_test": 0, "covered": 0}, null]}',
        ),
        ("coverage_b.json", '{"folds": [{"n_test": 10, "covered": 10, "h": null}]}'),
        (
            "ablate_preproc_a.json",
            '{"aucs": {"standard": [0.5, null, 0.7, 0.1], "leaky": [0.6, 0.6, 0.9], "x": []}}',
        ),
        (
            "ablate_preproc_b.json",
            '{"n_train": 0, "n_test": 1, "aucs": {"leaky": [0.6]}}',
        ),
        (
            "ablate_threshold_a.json",
            '{"rules": {"fixed": [{"f1": 0.5}, null], "f1": []}}',
        ),
        (
            "ablate_conformal_a.json",
            json.dumps(
                {
                    "methods": {
                        "band": [set_metrics],
                        "cv_plus": [set_metrics, set_metrics],
                        "x": [{}],
                    }
                }
            ),
        ),
        (
            "ablate_conformal_b.json",
            json.dumps({"methods": {"label_set": [set_metrics]}}),
        ),
        (
            "ablate_novelty_a.json",
            json.dumps(
                {
                    "detectors": {
                        "a": tied_metrics,
                        "A": tied_metrics,
                        "b": {},
                        "c": None,
                    }
                }
            ),
        ),
        (
            "latency_a.json",
            '{"disease": "all", "single_call_ms": {"mean": 5}, "batched_call_ms_per_row": 0}',
        ),
        ("latency_b.json", '{"single_call_ms": {"mean": 5}}'),
    ]
    return [
        {
            "file_id": 9_000_000 + index,
            "study_id": -1,
            "file_name": name,
            "saved_at": MIDNIGHT,
            "body": body,
        }
        for index, (name, body) in enumerate(documents)
    ]


def _make_serving_rows(tables: Tables) -> dict[str, list[dict]]:
    ids = count(9_000_000)
    base_log_row = tables.rows("prediction_log")[0] | {"cohort": "heart", "site_id": -1}
    log_overrides = [
        *({"patient_input": text, "logged_at": MIDNIGHT} for text in LOGGED_INPUTS),
        *({"cohort": name, "logged_at": DST_GAP_TIMESTAMP} for name in LOGGED_COHORTS),
        *(
            {"probability": value, "decision_threshold": value}
            for value in (0.0, 1.0, 0.0625, 0.125, 0.0785, 0.0015)
        ),
        {"out_of_distribution": 2, "risk_level": "high"},
        {"out_of_distribution": 1, "risk_level": "", "probability_low": 0.0},
    ]
    uploads = [
        *(("liver", text) for text in UPLOADED_TEXTS),
        (None, LIVER_HEADER),
        ("Liver", None),
    ]
    requests = [
        *(("liver", answers) for answers in FORM_ANSWERS),
        (None, []),
        ("spleen", []),
    ]
    form_rows = [
        {
            "request_id": next(ids),
            "site_id": 1,
            "cohort": cohort,
            "submitted_at": DST_GAP_TIMESTAMP,
            "answers": answers
            and [{"field_name": name, "answer": answer} for name, answer in answers],
        }
        for cohort, answers in requests
    ]
    return {
        "prediction_log": [
            base_log_row | override | {"prediction_id": next(ids)}
            for override in log_overrides
        ],
        "batch_uploads": [
            {
                "upload_id": next(ids),
                "site_id": 1,
                "cohort": cohort,
                "uploaded_at": MIDNIGHT,
                "csv_text": text,
            }
            for cohort, text in uploads
        ],
        "form_requests": form_rows * 2,
    }


def write_edge_case_tables(source_dir: Path, output_dir: Path) -> Path:
    """Copy the source tables to the output directory and append the edge-case rows."""
    tables = Tables(source_dir)
    extra_rows = {
        "source_lines": _make_source_lines(),
        "holdout_scores": _make_holdout_scores(),
        "result_files": _make_result_files(),
    }
    extra_rows |= _records(tables) | _make_serving_rows(tables)
    return tables.copy_to(
        output_dir,
        **{name: tables.rows(name) + rows for name, rows in extra_rows.items()},
    ).folder
