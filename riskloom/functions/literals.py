"""Helpers for rendering Python values as SQL literals."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Mapping
from typing import Any

import numpy as np


def literal(value: Any) -> str:
    """Return the SQL literal for a null, boolean, number, string or nested sequence of them."""
    if isinstance(value, (np.ndarray, np.generic)):
        value = value.tolist()
    if value is None:
        return "NULL"
    if isinstance(value, str):
        escaped = (
            value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\u007B")
        )
        return f"'{escaped}'"
    if isinstance(value, float):
        return f"{value!r}D" if math.isfinite(value) else f"double('{value}')"
    if isinstance(value, int):
        return str(value).lower()
    return array(map(literal, value))


def quote_identifier(name: str) -> str:
    """Quote and escape a column name for use in SQL."""
    return "`" + name.replace("`", "``") + "`"


def array(items: Iterable[str], element_type: str | None = None) -> str:
    """Build an array from SQL expressions. Pass `element_type` if the array may be empty."""
    sql = f"array({', '.join(items)})"
    return f"CAST({sql} AS array<{element_type}>)" if element_type else sql


def json_constant(document: str, data_type: str) -> str:
    """Build a constant from a JSON document. Spark constant-folds it before reading any rows."""
    return (
        f"from_json({literal(document)}, {literal(data_type)}, map('mode', 'FAILFAST'))"
    )


def constant(value: Any, data_type: str) -> str:
    """Build a constant array, map or struct. Spark analyses one JSON string much faster than individual literals."""
    return json_constant(json.dumps(value, default=lambda obj: obj.tolist()), data_type)


def double_array(values: Iterable[float]) -> str:
    return constant(list(values), "array<double>")


def lookup(key: str, mapping: Mapping[str, Any], value_type: str) -> str:
    """Look up the key in a small constant map of settings or fitted values. Missing keys give null."""
    return f"try_element_at({constant(dict(mapping), f'map<string, {value_type}>')}, {key})"


def case_when(key: str, branches: Mapping[str, str]) -> str:
    """Build a CASE expression that selects the branch matching the key, or null if none matches."""
    when_clauses = " ".join(
        f"WHEN {literal(name)} THEN {sql}" for name, sql in branches.items()
    )
    return f"CASE {key} {when_clauses} END" if branches else "NULL"


def is_in(key: str, values: Iterable[Any]) -> str:
    in_list = ", ".join(map(literal, values))
    return f"{key} IN ({in_list})" if in_list else "false"
