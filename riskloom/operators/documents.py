"""Validate saved experiment documents, select the latest save of each file and parse its metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame

from riskloom.frames import aggregate, with_columns, project
from riskloom.functions.json_objects import parse_valid_json, try_parse_object

FILE_KEYS = ["study_id", "file_name"]
SAVE_ORDER = "(saved_at, file_id)"

CV_METRICS = ("auc", "accuracy", "precision", "recall", "f1")
RULE_METRICS = (
    "threshold",
    "balanced_accuracy",
    "sensitivity",
    "specificity",
    "precision",
    "f1",
)
SET_METRICS = (
    "coverage",
    "mean_set_size",
    "singleton_rate",
    "both_labels_rate",
    "empty_rate",
)
DETECTOR_METRICS = (
    "cv_flag_rate",
    "flag_young",
    "flag_old",
    "shift_auroc",
    "fit_ms",
    "query_us",
)


def _double_struct_type(*names: str) -> str:
    return f"struct<{', '.join(f'{name} double' for name in names)}>"


# Metrics schema for each document kind. File names are prefixed with the kind and an underscore.
SCHEMAS = {
    "cv": f"folds array<{_double_struct_type('fold', 'n_train', 'n_test', *CV_METRICS, 'seconds')}>",
    "coverage": f"folds array<{_double_struct_type('fold', 'h', 'n_test', 'covered', 'band_contains_half', 'mean_width')}>",
    "ablate_preproc": "n_train double, n_test double, aucs map<string, array<double>>",
    "ablate_threshold": f"rules map<string, array<{_double_struct_type(*RULE_METRICS)}>>",
    "ablate_conformal": f"methods map<string, array<{_double_struct_type(*SET_METRICS, 'mean_width')}>>",
    "ablate_novelty": f"detectors map<string, {_double_struct_type(*DETECTOR_METRICS)}>",
    "latency": f"single_call_ms {_double_struct_type('mean', 'median')}, batched_call_ms_per_row double",
}


def is_of_kind(kind: str) -> str:
    return f"startswith(file_name, '{kind}_')"


def with_save_metadata(saves: DataFrame) -> DataFrame:
    """Add each save's `kind` and `is_readable` flag, plus the `cohort`, `model` and `git_head` parsed from its body."""
    header_expr = try_parse_object("body", ["disease", "model", "provenance"])
    return project(
        with_columns(saves, heading=f"explode_outer({header_expr})"),
        *saves.columns,
        kind=f"CASE {' '.join(f'WHEN {is_of_kind(kind)} THEN {kind!r}' for kind in SCHEMAS)} ELSE 'other' END",
        is_readable="heading IS NOT NULL",
        cohort="heading.disease",
        model="heading.model",
        git_head="get_json_object(heading.provenance, '$.git_head')",
    )


def latest_readable_save(*columns: str) -> str:
    """Return a SQL aggregate that selects `columns` from a file's latest readable save.

    A malformed save from a rerun never supersedes an earlier readable one.
    """
    return (
        f"max_by(struct({', '.join(columns)}), {SAVE_ORDER}) FILTER (WHERE is_readable)"
    )


def get_latest_saves(saves_with_metadata: DataFrame) -> DataFrame:
    latest_expr = latest_readable_save(
        "kind", "file_id", "saved_at", "cohort", "model", "git_head", "body"
    )
    return aggregate(
        saves_with_metadata.where("is_readable"), FILE_KEYS, newest=latest_expr
    ).select(*FILE_KEYS, "newest.*")


def get_latest_documents(saves: DataFrame, kind: str) -> DataFrame:
    """Return each file's latest readable save with its metrics as columns. All `saves` must be of the given `kind`."""
    metrics_expr = f"inline(array({parse_valid_json('body', SCHEMAS[kind])}))"
    return project(
        get_latest_saves(with_save_metadata(saves)),
        *FILE_KEYS,
        "file_id",
        "cohort",
        "model",
        metrics_expr,
    )


def with_typed_metrics(files: DataFrame) -> DataFrame:
    """Add one column per kind, holding the parsed metrics for files of that kind and null otherwise."""
    return with_columns(
        files,
        **{
            kind: f"if(kind = '{kind}', {parse_valid_json('body', ddl)}, NULL)"
            for kind, ddl in SCHEMAS.items()
        },
    )


def file_inventory(saves_with_metadata: DataFrame) -> DataFrame:
    """Return one row per file with its total and unreadable save counts and its latest readable save."""
    files = aggregate(
        saves_with_metadata,
        [*FILE_KEYS, "kind"],
        n_saves="count(*)",
        n_unreadable="count_if(NOT is_readable)",
        newest=latest_readable_save(
            "file_id", "saved_at", "cohort", "model", "git_head"
        ),
    )
    return files.select(*FILE_KEYS, "kind", "n_saves", "n_unreadable", "newest.*")
