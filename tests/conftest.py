from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from riskloom.session import build_session
from riskloom.workspace import CHECKPOINT_SETTING, ROWS_PER_TASK_SETTING
from tests.odd_rows import write_edge_case_tables
from tests.support import Tables


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--tables",
        help="run the table-driven tests on this folder under TEST_DATA_DIR instead",
    )
    parser.addoption(
        "--rows-per-task",
        help="split groups from this size on, as happens on large tables",
    )


@pytest.fixture(scope="session")
def spark(
    tmp_path_factory: pytest.TempPathFactory, pytestconfig: pytest.Config
) -> Iterator[SparkSession]:
    tmp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        CHECKPOINT_SETTING: str(tmp_dir / "shared"),
        "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the session time zone, so the tests use one with daylight saving time.
        "spark.sql.session.timeZone": "America/New_York",
    }
    if rows_per_task := pytestconfig.getoption("--rows-per-task", None):
        settings[ROWS_PER_TASK_SETTING] = rows_per_task
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def small_tasks(spark: SparkSession) -> Iterator[int]:
    """Lower the rows-per-task threshold so that a few hundred rows exercise the large-group code paths."""
    previous_value = spark.conf.get(ROWS_PER_TASK_SETTING, None)
    spark.conf.set(ROWS_PER_TASK_SETTING, "100")
    yield 100
    if previous_value is None:
        spark.conf.unset(ROWS_PER_TASK_SETTING)
    else:
        spark.conf.set(ROWS_PER_TASK_SETTING, previous_value)


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small(data_root: Path) -> Tables:
    return Tables(data_root / "sf0.001")


@pytest.fixture(scope="session")
def odd(
    data_root: Path,
    tmp_path_factory: pytest.TempPathFactory,
    pytestconfig: pytest.Config,
) -> Tables:
    """Return the small tables with handwritten edge-case rows added."""
    if tables_dir := pytestconfig.getoption("--tables", None):
        return Tables(data_root / tables_dir)
    return Tables(
        write_edge_case_tables(data_root / "sf0.001", tmp_path_factory.mktemp("odd"))
    )


@pytest.fixture(scope="session")
def medium(data_root: Path, pytestconfig: pytest.Config) -> Tables:
    """Return tables large enough to test statistical accuracy."""
    return Tables(data_root / (pytestconfig.getoption("--tables", None) or "sf0.01"))
