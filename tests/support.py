"""Helpers for reading and writing test tables without Spark, and for comparing results."""

from __future__ import annotations

import json
import math
import shutil
from collections.abc import Iterable
from functools import cached_property
from pathlib import Path
from typing import Any

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from riskloom.cohorts import COHORTS
from riskloom.sources.tables import SCHEMAS
from riskloom.statements import build_statement

TABLE_NAMES = [*SCHEMAS, *(cohort.table for cohort in COHORTS.values())]


class Tables:
    """A directory of Parquet input tables."""

    def __init__(self, folder: Path):
        self.folder, self.path = folder, str(folder)
        self._stated: dict[str, list[dict]] = {}

    def arrow(self, name: str) -> pa.Table:
        return pq.read_table(self.folder / f"{name}.parquet")

    def rows(self, name: str) -> list[dict]:
        return self.arrow(name).to_pylist()

    @cached_property
    def _database(self) -> Any:
        connection = duckdb.connect()
        for name in TABLE_NAMES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{self.folder}/{name}.parquet'"
            )
        return connection

    def query(self, sql: str) -> list[dict]:
        result = self._database.sql(sql)
        columns = result.columns
        return [dict(zip(columns, row)) for row in result.fetchall()]

    def stated(self, name: str) -> list[dict]:
        """Run the library's named SQL statement in DuckDB and return its rows, caching the result."""
        if name not in self._stated:
            self._stated[name] = self.query(build_statement(name))
        return self._stated[name]

    def copy_to(self, folder: Path, **overrides: Iterable[dict] | None) -> Tables:
        """Copy the tables, replacing the rows of those named in overrides. Pass None to omit a table."""
        folder.mkdir(parents=True, exist_ok=True)
        for name in TABLE_NAMES:
            if name not in overrides:
                shutil.copyfile(
                    self.folder / f"{name}.parquet", folder / f"{name}.parquet"
                )
            elif overrides[name] is not None:
                self.write_like(name, overrides[name], folder / f"{name}.parquet")
        return Tables(folder)

    def write_like(self, name: str, rows: Iterable[dict], path: Path) -> None:
        path.parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(pa.Table.from_pylist(list(rows), self.arrow(name).schema), path)


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def to_sorted_pandas(df: DataFrame, *sort_columns: str) -> pd.DataFrame:
    return df.toArrow().to_pandas().sort_values(list(sort_columns), ignore_index=True)


def read_json(path: Path) -> Any:
    return json.loads(path.read_text())


def _exact_sort_key(value: Any) -> Any:
    if isinstance(value, dict):
        return [_exact_sort_key(item) for item in value.values()]
    return "" if value is None or isinstance(value, (float, list)) else repr(value)


def _values_match(actual: Any, expected: Any, tolerance: float) -> bool:
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            _values_match(*pair, tolerance) for pair in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return type(actual) is type(expected) and actual == expected


def assert_same_rows(
    actual: DataFrame | list[dict],
    expected: DataFrame | list[dict],
    tolerance: float = 1e-9,
) -> None:
    """Assert that columns and rows match, ignoring row order. The tolerance applies only to floats."""
    actual, expected = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else rows,
            key=_exact_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert list(actual_row) == list(expected_row)
        assert _values_match(
            list(actual_row.values()), list(expected_row.values()), tolerance
        ), f"\n     got {actual_row}\nexpected {expected_row}"
    assert len(actual) == len(expected)
