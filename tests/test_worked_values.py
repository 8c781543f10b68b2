"""Test jobs on small synthetic inputs against hand-calculated expected values."""

from __future__ import annotations

import hashlib
import json
import math
from datetime import date, datetime

import pytest
from pytest import approx

from riskloom.plans import (
    cleaning,
    evaluation,
    explanation,
    exploration,
    history,
    ingestion,
    preparation,
    serving,
)

NOON = datetime(2025, 3, 4, 12)

# Deliberately invalid JSON objects. Most start like an object, and some would close or reopen an enclosing array.
MALFORMED_JSON_OBJECTS = [
    '{"age":55},{"age":1}]}',
    '{"age":55}, null]}',
    '{"age":55}{"age":1}',
    '{"age":55},{"age":1}',
    '{"age":55} and more',
    '{"age":55}], "other": [1',
    '{"age":55}], "items": [{"seal":"x"},{"age":1},{"seal":"x"}]}',
    '{"age":55}], "items": [{"seal":"x"},{"age":1}',
    '{"age":55',
    "[]",
    "null",
    "",
]

FIELDS = [
    {
        "field_name": "age",
        "field_no": 1,
        "field_label": "Age",
        "kind": "numeric",
        "unit": "years",
    }
    | {"cohort": "heart", "min_value": 18, "max_value": 90, "default_value": 50},
    {
        "field_name": "thal",
        "field_no": 2,
        "field_label": "Scan",
        "kind": "categorical",
        "cohort": "heart",
    }
    | {
        "categories": [
            {"caption": "Normal", "raw_value": "3"},
            {"caption": "Fixed", "raw_value": "6"},
        ]
    },
]
BUNDLE = {
    "cohort": "heart",
    "intercept": 0,
    "background": [[50, 0]],
    "features": [
        {
            "feature": "age",
            "kind": "numeric",
            "fill_value": "54",
            "lower_bound": 30,
            "upper_bound": 80,
            "weight": 1,
        },
        {
            "feature": "thal",
            "kind": "categorical",
            "fill_value": "6",
            "categories": ["3", "6"],
            "weight": 1,
        },
    ],
}


@pytest.fixture
def run(spark, small, tmp_path):
    """Return a helper that runs a job on the given tables and collects the selected columns as sorted tuples."""

    def run_job(job, columns: str, **tables):
        for name, records in tables.items():
            small.write_like(name, records, tmp_path / f"{name}.parquet")
        return [
            tuple(row)
            for row in job(spark, str(tmp_path))
            .select(columns.split())
            .sort(columns.split())
            .collect()
        ]

    return run_job


def make_cases(model: str, split: str, positives: list, negatives: list) -> list[dict]:
    scored = [(1, probability) for probability in positives] + [
        (0, probability) for probability in negatives
    ]
    common = {"cohort": "heart", "model": model, "split": split}
    return [
        common | {"case_id": n, "target": target, "probability": score}
        for n, (target, score) in enumerate(scored)
    ]


def make_log_rows(*overrides: dict) -> list[dict]:
    defaults = {
        "site_id": 1,
        "logged_at": NOON,
        "cohort": "heart",
        "display_name": "Heart",
        "probability": 0.5,
    }
    defaults |= {
        "predicted_label": "Ill",
        "risk_level": "Low",
        "confidence": 0.5,
        "patient_input": "{}",
    }
    return [
        defaults | {"prediction_id": prediction_id} | override
        for prediction_id, override in enumerate(overrides)
    ]


def make_result_files(*files: tuple[str, dict | str]) -> list[dict]:
    return [
        {
            "file_id": file_id,
            "study_id": 1,
            "file_name": f"{name}.json",
            "saved_at": NOON,
        }
        | {
            "body": (
                body
                if isinstance(body, str)
                else json.dumps({"disease": "heart"} | body)
            )
        }
        for file_id, (name, body) in enumerate(files)
    ]


def make_cv_run(model: str, *aucs: float | None) -> tuple[str, dict]:
    folds = [
        {"fold": n, "auc": auc, "n_train": 80, "n_test": 20, "seconds": 2**n}
        for n, auc in enumerate(aucs)
    ]
    return f"cv_heart_{model}", {"model": model, "folds": folds}


def approx_rows(*rows: tuple) -> list:
    return [approx(row, abs=1e-6) for row in rows]


def test_replay_imputes_clips_encodes_and_rejects_malformed_inputs(run):
    inputs = [
        " {} ",
        '{"age":0,"thal":3.0}',
        '{"age":"41","thal":"x"}',
        '{"age":1,"age":99,"Thal":3}',
        *MALFORMED_JSON_OBJECTS,
    ]
    log = make_log_rows(*({"patient_input": text} for text in inputs))
    actual = run(
        serving.replay_preparation,
        "prediction_id features",
        prediction_log=log,
        model_bundles=[BUNDLE],
    )
    assert actual == [(0, [54, 1]), (1, [30, 0]), (2, [41, -1]), (3, [80, 1])]


def test_report_inputs_preserve_formatting_and_skip_malformed_json(run):
    inputs = [
        '{"age":55.0,"thal":6.0,"note":null}',
        '{"thal":3,"thal":9}',
        *MALFORMED_JSON_OBJECTS,
    ]
    tables = {
        "prediction_log": make_log_rows(*({"patient_input": text} for text in inputs)),
        "field_specs": FIELDS,
    }
    actual = run(
        history.patient_report_inputs,
        "prediction_id field_label display_value",
        **tables,
    )
    assert actual == [
        (0, "Age", "55.0 years"),
        (0, "Scan", "Fixed"),
        (0, "note", "None"),
        (1, "Scan", "9"),
    ]


def test_report_percentages_round_half_to_even(run):
    ties = {
        "probability": 0.0625,
        "probability_high": 0.1875,
        "decision_threshold": 0.125,
        "novelty_score": 0.375,
    }
    log = make_log_rows(
        ties | {"out_of_distribution": 1},
        {"probability": 1, "logged_at": NOON.replace(microsecond=999999)},
    )
    columns = "prediction_id generated_text band_text threshold_text novelty_text"
    assert run(history.patient_report_summary, columns, prediction_log=log) == [
        (0, "2025-03-04 12:00:00 UTC", "6.2% – 18.8%", "12%", "38%"),
        (1, "2025-03-04 12:00:00 UTC", "100.0% – 100.0%", "50%", None),
    ]


def test_dashboard_and_daily_trend_aggregates(run):
    log = make_log_rows(
        {"probability": 0.1, "out_of_distribution": 1},
        {"probability": 0.2, "out_of_distribution": 0},
        {"probability": 0.4},
        {"probability": 0.9, "risk_level": "High"},
        {
            "probability": 0.4,
            "cohort": "liver",
            "site_id": 2,
            "logged_at": datetime(2025, 3, 5),
        },
    )
    columns = (
        "cohort n_predictions n_sites mean_probability n_high n_out_of_distribution"
    )
    expected = approx_rows(
        ("all", 5, 2, 0.4, 1, 1), ("heart", 4, 1, 0.4, 1, 1), ("liver", 1, 1, 0.4, 0, 0)
    )
    assert run(history.history_dashboard, columns, prediction_log=log) == expected
    trend = run(
        history.history_daily_trend,
        "log_date median_probability n_checked out_of_distribution_rate",
    )
    assert trend == [
        (date(2025, 3, 4), approx(0.3), 2, 0.5),
        (date(2025, 3, 5), 0.4, 0, None),
    ]


def test_form_decoding_uses_last_non_null_answer_and_inclusive_bounds(run):
    answers = [
        None,
        [("age", "20"), ("age", "90"), ("age", None), ("thal", "Fixed")],
        [("age", "91"), ("thal", "6")],
    ]
    requests = [
        {"request_id": index, "cohort": "heart", "answers": entries}
        for index, entries in enumerate(answers)
    ]
    columns = "request_id field_name origin number_value raw_value"
    assert run(
        serving.decode_form_requests,
        columns,
        form_requests=requests * 2,
        field_specs=FIELDS,
    ) == [
        (0, "age", "default", 50, None),
        (0, "thal", "default", None, "3"),
        (1, "age", "answer", 90, None),
        (1, "thal", "answer", None, "6"),
        (2, "age", "invalid", None, None),
        (2, "thal", "invalid", None, None),
    ]


def test_youden_threshold_handles_ties_clamping_and_degenerate_inputs(run):
    scores = make_cases("tied", "oof", [0.8, 0.4, None], [0.6, 0.2]) + make_cases(
        "sharp", "oof", [1.0], [0.995]
    )
    scores += make_cases("constant", "oof", [0.3], [0.3]) + make_cases(
        "one_class", "oof", [0.9], []
    )
    assert run(
        evaluation.youden_threshold,
        "model best_j decision_threshold",
        holdout_scores=scores,
    ) == [
        ("constant", 0, 0.5),
        ("one_class", None, 0.5),
        ("sharp", 1, 0.99),
        ("tied", 0.5, 0.8),
    ]


def test_curves_and_classification_report_with_tie_at_default_threshold(run):
    scores = make_cases("m", "test", [0.9, 0.5], [0.5, 0.1, 0.1])
    roc = run(
        evaluation.roc_curve_points, "point_no threshold tpr fpr", holdout_scores=scores
    )
    assert roc == approx_rows(
        (0, None, 0, 0), (1, 0.9, 0.5, 0), (2, 0.5, 1, 1 / 3), (3, 0.1, 1, 1)
    )
    pr_curve = run(evaluation.precision_recall_points, "point_no precision recall")
    assert pr_curve == approx_rows((1, 0.4, 1), (2, 2 / 3, 1), (3, 1, 0.5), (4, 1, 0))
    assert run(
        evaluation.classification_report, "entry support precision recall f1"
    ) == approx_rows(
        ("macro", 5, 7 / 8, 3 / 4, 16 / 21),
        ("negative", 3, 3 / 4, 1, 6 / 7),
        ("positive", 2, 1, 1 / 2, 2 / 3),
        ("weighted", 5, 17 / 20, 4 / 5, 82 / 105),
    )


def test_conformal_half_width_is_eighteenth_of_nineteen_residuals(run):
    scores = make_cases("m", "oof", [], [n / 64 for n in range(1, 20)]) + make_cases(
        "m", "test", [0.25, 0.5, 0.75], []
    )
    columns = "probability_low probability_high has_negative covered"
    expected = [
        (0, 34 / 64, True, False),
        (14 / 64, 50 / 64, False, False),
        (30 / 64, 1, False, True),
    ]
    assert (
        run(evaluation.conformal_label_sets, columns, holdout_scores=scores) == expected
    )


# Differences of 0.1, 0.2 and 0.3 have mean 0.2 and variance 0.01, so t = 0.2 / sqrt((1/3 + 1/4) * 0.01). With two
# degrees of freedom, the two-sided p-value is 1 - t / sqrt(2 + t^2).
T_VALUE = math.sqrt(48 / 7)
P_VALUE = 1 - math.sqrt(24 / 31)


def test_thresholds_are_tuned_out_of_fold_and_evaluated_on_test_split(run):
    scores = make_cases("m", "oof", [0.8, 0.4], [0.255, 0.1, 0.1, 0.1]) + make_cases(
        "m", "test", [0.9, 0.5], [0.5, 0.3]
    )
    columns = "roc_auc tp fp decision_threshold served_tp served_fp served_f1"
    assert run(
        evaluation.evaluate_models, columns, holdout_scores=scores
    ) == approx_rows((7 / 8, 1, 0, 0.4, 2, 1, 0.8))
    assert run(
        evaluation.threshold_rule_comparison,
        "rule threshold specificity balanced_accuracy",
    ) == approx_rows(
        ("f1", 0.26, 0, 0.5),
        ("fixed", 0.5, 0.5, 0.75),
        ("prevalence", 1 / 3, 0.5, 0.75),
        ("youden", 0.4, 0.5, 0.75),
    )


def test_linear_contributions_are_relative_to_background(run):
    inputs = ['{"age":40,"thal":6}', '{"age":50,"thal":3}', '{"age":60,"thal":6}']
    tables = {
        "prediction_log": make_log_rows(*({"patient_input": text} for text in inputs)),
        "model_bundles": [BUNDLE],
    }
    columns = "prediction_id contributor_no feature_label contribution direction"
    assert run(
        explanation.linear_top_contributors, columns, field_specs=FIELDS, **tables
    )[:4] == [
        (0, 1, "Age", -10, "decreases_risk"),
        (0, 2, "Scan", 1, "increases_risk"),
        (1, 1, "Age", 0, "decreases_risk"),
        (1, 2, "Scan", 0, "decreases_risk"),
    ]
    distribution = run(
        explanation.attribution_distribution,
        "importance_rank feature n_increasing q1 median mean_abs",
    )
    assert distribution == approx_rows(
        (1, "age", 1, -5, 0, 20 / 3), (2, "thal", 2, 0.5, 1, 2 / 3)
    )
    assert run(
        explanation.attribution_rank_agreement, "prediction_id spearman"
    ) == approx_rows((0, 1), (1, None), (2, 1))


@pytest.fixture
def on_liver(run, small):
    """Return a helper that runs a job on eight liver records, optionally filtering by leading column values.

    One record is a whitespace-padded duplicate and one is unlabelled.
    """
    patients = [
        (10, "Male", 1, 1),
        (20, "Male", 2, 1),
        (30, "Female", 3, 1),
        (40, "Female", math.nan, 1),
    ]
    patients += [
        (110, "male", None, 1),
        (60, None, 6, 2),
        (10, " Male\t", 1, 1),
        (50, "Male", 5, None),
    ]
    input_cols = ("record_id", "age", "gender", "tb", "selector")
    tables = dict.fromkeys(["heart_records", "diabetes_records", "ckd_records"], ())
    tables["liver_records"] = [
        dict(zip(input_cols, (record_id, *values)))
        for record_id, values in enumerate(patients)
    ]
    genders = [{"raw_value": "Male"}, {"raw_value": "Other"}]
    spec_overrides = {
        "age": {"min_value": 20, "max_value": 60},
        "gender": {"categories": genders},
    }
    tables["field_specs"] = [
        spec | spec_overrides.get(spec["field_name"], {})
        for spec in small.rows("field_specs")
    ]

    def run_job(job, columns: str, *key_prefix: str):
        rows = run(job, f"cohort {columns}", **tables)
        return [
            row[1 + len(key_prefix) :]
            for row in rows
            if row[: 1 + len(key_prefix)] == ("liver", *key_prefix)
        ]

    return run_job


def test_cleaning_summary_and_data_quality_checks(on_liver):
    assert on_liver(
        cleaning.cleaning_summary, "n_raw n_unlabelled n_duplicates n_positive"
    ) == [(8, 1, 1, 5)]
    assert on_liver(
        cleaning.range_violations, "field_name n_below n_valid n_above", "age"
    ) == [(2, 5, 1)]
    assert on_liver(
        cleaning.category_domain_check, "field_name category n_rows status", "gender"
    ) == [
        ("Female", 2, "undeclared"),
        ("Male", 4, "ok"),
        ("Other", 0, "never_seen"),
        ("male", 1, "undeclared"),
    ]


def test_profiles_use_cleaned_rows(on_liver):
    age_stats = on_liver(
        exploration.column_profile,
        "column_name mean_value sd_value q1 median q3",
        "age",
    )
    assert age_stats == approx_rows((45, math.sqrt(1310), 22.5, 35, 55))
    assert on_liver(
        exploration.column_profile, "column_name n_distinct top_value", "gender"
    ) == [(3, "Female")]
    missing_stats = on_liver(
        exploration.missing_value_report,
        "field_name missing_percent missing_rank",
        "tb",
    )
    assert missing_stats == approx_rows((100 / 3, 8))
    bins = on_liver(
        exploration.class_histograms, "field_name target bin_no density", "age"
    )
    assert bins == approx_rows(
        (0, 50, 1), *((1, bin_no, 0.2) for bin_no in (0, 10, 20, 30, 99))
    )
    box_stats = on_liver(
        exploration.class_box_statistics,
        "field_name target q1 q3 whisker_high n_outliers_high",
        "age",
    )
    assert box_stats == [(0, 60, 60, 60, 0), (1, 20, 40, 40, 1)]


def test_correlations_use_complete_pairs(on_liver):
    pair = on_liver(
        exploration.correlation_matrix,
        "column_a column_b n_pairs correlation",
        "age",
        "tb",
    )
    assert pair == approx_rows((4, 1))
    ranking = on_liver(
        exploration.target_correlation_ranking, "strength_rank field_name correlation"
    )[:3]
    assert ranking == approx_rows(
        (1, "tb", -3 / 10.5**0.5),
        (2, "age", -15 / (6550 * 5 / 6) ** 0.5),
        (3, "db", None),
    )


def make_source_lines(
    cohort: str, file_kind: str, lines: dict[int, str | None]
) -> list[dict]:
    common = {"delivery_id": 1, "cohort": cohort, "file_kind": file_kind}
    return [
        common | {"line_no": line_no, "line_text": text}
        for line_no, text in lines.items()
    ]


def test_missing_line_does_not_misalign_features_and_targets(run):
    features = {
        0: "age,thal",
        1: " 55 ,NA",
        3: "60,3",
        4: "60,3,1",
        5: "old,3",
        6: "6e1,any",
        7: "",
    }
    targets = {0: "num", 1: "2", 2: "0", 3: "NaN", 4: "1", 5: "1", 6: "0"}
    lines = make_source_lines("heart", "features", features) * 2 + make_source_lines(
        "heart", "targets", targets
    )
    actual = run(
        ingestion.ingest_paired_files,
        "line_no status cells diagnosis",
        source_lines=lines,
        field_specs=FIELDS,
    )
    assert actual == [
        (1, "ok", [" 55 ", None], "2"),
        (2, "no_features", None, None),
        (3, "no_target", None, None),
        (4, "bad_width", None, None),
        (5, "bad_number", None, None),
        (6, "ok", ["6e1", "any"], "0"),
        (7, "no_features", None, None),
    ]


def test_headerless_lines_are_typed_but_not_cleaned(run):
    texts = [
        "1,0,70,20,NA,-3.5,.5,30,1",
        "",
        None,
        "1,2,3",
        "1,Infinity,3,4,5,6,7,8,0",
        ",,,,,,,,",
    ]
    lines = make_source_lines("diabetes", "headerless", dict(enumerate(texts))) * 2
    assert run(
        ingestion.ingest_headerless_files,
        "line_no status glucose insulin bmi outcome",
        source_lines=lines,
    ) == [
        (0, "ok", 0, None, -3.5, 1),
        (3, "bad_width", None, None, None, None),
        (4, "bad_number", None, None, None, None),
        (5, "ok", None, None, None, None),
    ]


def sort_by_hash(prefix: str, record_ids) -> list[int]:
    return sorted(
        record_ids,
        key=lambda record_id: hashlib.md5(f"{prefix}:{record_id}".encode()).hexdigest(),
    )


HASH_ORDERED_IDS = sort_by_hash("42", range(8))


@pytest.fixture
def on_split_liver(run, small):
    """Return a helper that runs a job on six positive and two negative records, listed in the split's hash order.

    The first two positives and the first negative form the test set, leaving training ages 10, 20, 30, 100 and null.
    """
    patients = [
        (200, "Other", 1),
        (None, None, 1),
        (10, "Male", 1),
        (20, "Female", 1),
        (None, "Male", 1),
    ]
    patients += [(30, "Female", 1), (25, "Male", 2), (100, None, 2)]
    tables = dict.fromkeys(["heart_records", "diabetes_records", "ckd_records"], ())
    tables["field_specs"] = small.rows("field_specs")
    tables["liver_records"] = [
        {
            "record_id": record_id,
            "age": age,
            "gender": gender,
            "tb": 1.999,
            "db": 1,
            "selector": selector,
        }
        for record_id, (age, gender, selector) in zip(HASH_ORDERED_IDS, patients)
    ]
    return lambda job, columns: [
        row[1:] for row in run(job, f"cohort {columns}", **tables) if row[0] == "liver"
    ]


def test_split_holds_out_a_fifth_per_class_rounded_up_and_minority_class_limits_folds(
    on_split_liver,
):
    splits = dict(on_split_liver(preparation.stratified_split, "record_id split"))
    assert [splits[record_id] for record_id in HASH_ORDERED_IDS] == ["test"] * 2 + [
        "train"
    ] * 4 + ["test", "train"]
    assignments = on_split_liver(
        preparation.stratified_folds, "repeat_no record_id n_folds fold"
    )
    folds = {row[:2]: row[2:] for row in assignments}
    for repeat_no in range(3):
        positive_ids = sort_by_hash(f"42:{repeat_no}", HASH_ORDERED_IDS[:6])
        assert [folds[repeat_no, record_id] for record_id in positive_ids] == [
            (2, 0)
        ] * 3 + [(2, 1)] * 3


def test_preprocessing_is_fitted_on_training_rows_only(on_split_liver):
    columns = (
        "field_name n_missing median lower_bound upper_bound mode_value categories"
    )
    fitted_params = {
        row[0]: row[1:] for row in on_split_liver(preparation.fit_preparation, columns)
    }
    # After median imputation, the quartiles are 20 and 30.
    assert fitted_params["age"] == (1, 25, 5, 45, None, None) and fitted_params[
        "alb"
    ] == (5, 0, 0, 0, None, None)
    assert fitted_params["gender"] == (
        1,
        None,
        None,
        None,
        "Female",
        ["Female", "Male"],
    )
    features = dict(
        on_split_liver(preparation.preprocess_cohorts, "record_id features")
    )
    assert features[HASH_ORDERED_IDS[0]] == approx(
        [45, 1.999, 1, 0, 0, 0, 0, 0, 0, 0, 0.5, -1]
    )
    assert [features[record_id][0] for record_id in HASH_ORDERED_IDS] == [
        45,
        25,
        10,
        20,
        25,
        30,
        25,
        45,
    ]
    # The preprocessed training ages have mean 26 and variance 134; the gender codes have mean 0.4 and variance 0.24.
    scaled = dict(
        on_split_liver(preparation.standardize_features, "record_id features")
    )
    assert scaled[HASH_ORDERED_IDS[0]] == approx(
        [19 / math.sqrt(134), *[0] * 10, -1.4 / math.sqrt(0.24)], abs=1e-9
    )


def test_each_variant_changes_one_preprocessing_option(on_split_liver):
    actual = {
        row[:2]: row[2]
        for row in on_split_liver(
            preparation.preparation_variants, "variant record_id features"
        )
    }
    # Per variant: the oldest patient's age, the value for a missing age, an unseen gender's code and the feature count.
    expected = {
        "standard": (45, 25, -1, 12),
        "no_clipping": (200, 25, -1, 12),
        "no_derived": (45, 25, -1, 10),
        "mean_fill": (40 + 1.5 * 20, 40, -1, 12),
        "keep_missing": (47.5 + 1.5 * 30, None, -1, 12),
        "leaky": (47.5 + 1.5 * 23.75, 27.5, 2, 12),
    }
    for variant, values in expected.items():
        oldest, missing_age = (
            actual[variant, record_id] for record_id in HASH_ORDERED_IDS[:2]
        )
        assert (oldest[0], missing_age[0], oldest[-1], len(oldest)) == values
