from __future__ import annotations

import csv
import io
import math
import re
from collections import Counter

import numpy as np
import pytest

from riskloom.cohorts import COHORTS
from riskloom.plans import serving
from riskloom.streaming.scoring import stream_upload_summaries
from tests import brute_force
from tests.odd_rows import BYTE_ORDER_MARK
from tests.support import assert_same_rows, collect_rows

MISSING_TOKENS = ("", "NA", "NaN")
NULL_OR_NON_FINITE_TOKENS = ("None", "nan", "inf", "-inf")

csv.field_size_limit(10_000_000)


def parse_csv_rows(text: str) -> list[list[str]] | None:
    """Return the non-empty CSV rows, or None if an unclosed quote consumes the appended sentinel line."""
    rows = [
        row
        for row in csv.reader(
            io.StringIO(text.removeprefix(BYTE_ORDER_MARK) + "\nend", newline="")
        )
        if row
    ]
    return rows[:-1] if rows[-1] == ["end"] else None


def is_number(cell: str) -> bool:
    try:
        return bool(re.fullmatch(r"[-+.eE0-9 ]+", cell)) and math.isfinite(float(cell))
    except ValueError:
        return False


def validate_upload(
    upload: dict, specs: list[dict]
) -> tuple[str, list[str], list[dict] | None]:
    """Validate an upload and return its status, missing columns and parsed patient records."""
    field_kinds = {
        spec["field_name"]: spec["kind"]
        for spec in specs
        if spec["cohort"] == upload["cohort"]
    }
    if not field_kinds:
        return "unknown_cohort", [], None
    rows = parse_csv_rows(upload["csv_text"] or "")
    if not rows or max(map(len, rows)) > len(rows[0]):
        return "unreadable", [], None
    records = [
        dict(reversed(list(zip(rows[0], row + [""] * len(rows[0])))))
        for row in rows[1:]
    ]
    patients = [
        {name: cell for name, cell in record.items() if cell not in MISSING_TOKENS}
        for record in records
    ]
    if missing_cols := sorted(set(field_kinds) - set(rows[0])):
        return "missing_columns", missing_cols, patients
    numbers = [
        cell
        for patient in patients
        for name, cell in patient.items()
        if field_kinds.get(name) == "numeric"
    ]
    return (
        (
            "no_rows"
            if not patients
            else "ok" if all(map(is_number, numbers)) else "bad_number"
        ),
        [],
        patients,
    )


def compute_expected_prediction(bundle: dict, patient: dict) -> dict:
    probability, distance = brute_force.compute_served_scores(
        bundle, brute_force.served_features(bundle, patient)
    )
    residuals = bundle["residuals"]
    threshold = bundle["decision_threshold"] or 0.5
    half_width = residuals and float(
        brute_force.half_width(np.array(residuals), np.zeros(len(residuals)))
    )
    return {
        "probability": probability,
        "probability_low": half_width and max(0.0, probability - half_width),
        "probability_high": half_width and min(1.0, probability + half_width),
        "predicted_label": bundle[
            "positive_label" if probability >= threshold else "negative_label"
        ],
        "risk_level": ["Low", "Moderate", "High"][
            (probability >= 0.33) + (probability >= 0.66)
        ],
        "out_of_distribution": distance
        and bool(distance > np.quantile(bundle["novelty"]["distances"], 0.975)),
    }


@pytest.fixture(scope="module")
def judged(odd):
    specs = odd.rows("field_specs")
    return [
        (upload, *validate_upload(upload, specs))
        for upload in odd.rows("batch_uploads")
    ]


@pytest.fixture(scope="module")
def expected_scores(odd, judged):
    bundles = {row["cohort"]: row for row in odd.rows("model_bundles")}
    return [
        {"upload_id": upload["upload_id"], "row_no": row_no, "cohort": upload["cohort"]}
        | compute_expected_prediction(bundles[upload["cohort"]], patient)
        for upload, status, _, patients in judged
        if status == "ok"
        for row_no, patient in enumerate(patients, 1)
    ]


@pytest.fixture(scope="module")
def expected_receipts(judged, expected_scores):
    receipts = []
    for upload, status, _, _ in judged:
        scores = [
            row for row in expected_scores if row["upload_id"] == upload["upload_id"]
        ]
        risk_counts, flags = Counter(row["risk_level"] for row in scores), [
            row["out_of_distribution"] for row in scores
        ]
        receipts.append(
            {
                "upload_id": upload["upload_id"],
                "site_id": upload["site_id"],
                "status": status,
                "n_scored": len(scores),
            }
            | {
                f"n_{level.lower()}": risk_counts[level]
                for level in ("Low", "Moderate", "High")
            }
            | {
                "n_out_of_distribution": (
                    sum(flags) if scores and None not in flags else None
                )
            }
        )
    return receipts


@pytest.fixture(scope="module")
def scored(spark, odd, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("uploads")
    return serving.score_batch_uploads(spark, odd.path, output_dir), output_dir


def test_validation_matches_reference_csv_reader(spark, odd, judged):
    expected = [
        {
            "upload_id": upload["upload_id"],
            "status": status,
            "missing_columns": missing_cols,
        }
        | {"n_rows": None if patients is None else len(patients)}
        for upload, status, missing_cols, patients in judged
    ]
    assert len({row["status"] for row in expected}) == 6
    assert_same_rows(serving.validate_uploads(spark, odd.path), expected)


def test_scores_every_patient_in_accepted_uploads(scored, expected_scores):
    assert_same_rows(scored[0], expected_scores)


def test_writes_upload_receipts_and_rejection_reasons(
    spark, scored, judged, expected_receipts
):
    assert_same_rows(spark.read.parquet(f"{scored[1]}/receipts"), expected_receipts)
    rejected = spark.read.parquet(f"{scored[1]}/refused_uploads").collect()
    expected = {
        upload["upload_id"]: (status, missing)
        for upload, status, missing, _ in judged
        if status != "ok"
    }
    assert {
        row.upload_id: (row.reason, row.missing_columns) for row in rejected
    } == expected


def test_exports_append_available_scores_to_uploaded_rows(
    spark, scored, judged, expected_scores
):
    exports = {
        row["upload_id"]: row["csv_text"]
        for row in collect_rows(spark.read.parquet(f"{scored[1]}/exports"))
    }
    accepted = {
        upload["upload_id"]: upload for upload, status, _, _ in judged if status == "ok"
    }
    assert set(exports) == set(accepted)
    files = {
        key: (parse_csv_rows(accepted[key]["csv_text"]), parse_csv_rows(text))
        for key, text in exports.items()
    }
    for expected in expected_scores:
        uploaded, exported = files[expected["upload_id"]]
        n_cols, row = len(uploaded[0]), exported[expected["row_no"]]
        score_cols = [
            name for name, value in list(expected.items())[3:] if value is not None
        ]
        assert exported[0] == uploaded[0] + score_cols and len(row) == len(exported[0])
        assert row[:n_cols] == (uploaded[expected["row_no"]] + [""] * n_cols)[:n_cols]
        assert float(row[n_cols]) == pytest.approx(expected["probability"])


def test_streaming_receipts_and_scores_match_batch(
    spark, odd, expected_receipts, expected_scores, tmp_path
):
    assert_same_rows(
        stream_upload_summaries(spark, odd.path, tmp_path), expected_receipts
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/upload_scores").drop("record", "batch_id"),
        expected_scores,
    )


@pytest.mark.parametrize("cohort", COHORTS)
def test_table_scoring_preserves_columns_and_appends_available_scores(
    spark, odd, cohort
):
    (bundle,) = (row for row in odd.rows("model_bundles") if row["cohort"] == cohort)
    expected = []
    for record in odd.rows(f"{cohort}_records"):
        patient = {
            name: str(value)
            for name, value in record.items()
            if repr(value) not in NULL_OR_NON_FINITE_TOKENS
        }
        scores = {
            name: score
            for name, score in compute_expected_prediction(bundle, patient).items()
            if score is not None
        }
        expected.append({"record_id": record["record_id"]} | scores)
    scored_df = serving.score_patient_table(spark, odd.path, cohort)
    assert scored_df.columns == [*record, *scores]
    assert_same_rows(scored_df.select("record_id", *scores), expected)


def test_table_scoring_raises_on_missing_required_columns(spark, odd):
    patients_df = spark.read.parquet(f"{odd.path}/heart_records.parquet").drop(
        "thal", "chol", "num"
    )
    with pytest.raises(
        ValueError, match="Missing required columns for heart: chol, thal"
    ):
        serving.score_patient_table(spark, odd.path, "heart", patients_df)
