"""CLI entry point for the corpus jobs: `python -m riskloom.llm list`."""

from __future__ import annotations

from collections.abc import Sequence

from riskloom.cli import run_cli
from riskloom.llm.jobs import TOPICS


def main(argv: Sequence[str] | None = None) -> None:
    run_cli(
        "riskloom.llm",
        "Prepare text corpora for language models on Spark.",
        TOPICS,
        argv,
    )


if __name__ == "__main__":
    main()
