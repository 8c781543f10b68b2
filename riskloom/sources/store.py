"""A job's output directory, which is the only way stages exchange results."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from riskloom.sources.artifacts import from_document, to_document
from riskloom.sources.files import exists, read_json_document, write_json_document
from riskloom.workspace import resolve_output_folder

logger = logging.getLogger("riskloom")


class MissingInputError(FileNotFoundError):
    """Raised when a stage runs before the upstream stage that produces its input."""


@dataclass(frozen=True)
class Store:
    spark: SparkSession
    root: str

    @classmethod
    def at(cls, spark: SparkSession, output_dir: str | None) -> Store:
        """Return a store rooted at `output_dir`, or at a new subdirectory of the shared directory if it is None."""
        return cls(spark, resolve_output_folder(spark, output_dir))

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def holds(self, name: str) -> bool:
        return exists(self.spark, self.path(name))

    def require(self, name: str, made_by: str) -> str:
        """Return the path of an upstream stage's output, raising MissingInputError if it does not exist."""
        if not self.holds(name):
            raise MissingInputError(
                f"{self.path(name)} is absent. Run the {made_by} stage first."
            )
        return self.path(name)

    def save(self, name: str, content: Any) -> None:
        """Write plain values and fitted objects to NAME.json."""
        write_json_document(self.spark, self.path(f"{name}.json"), to_document(content))

    def load(self, name: str) -> Any:
        return from_document(read_json_document(self.spark, self.path(f"{name}.json")))

    def report(self, name: str, metrics: Any) -> None:
        """Log a job's metrics and save them under `reports`."""
        logger.info("%s: %s", name, metrics)
        self.save(f"reports/{name}", metrics)
