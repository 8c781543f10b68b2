"""Command-line interface. Each job is a subcommand, with an option for every parameter that can be parsed from text."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from riskloom.jobs import TOPICS, Job
from riskloom.models.training import FIXED_MODELS
from riskloom.plans.history import clear_cohort, open_history
from riskloom.plans.training import load_bundles
from riskloom.session import build_session
from riskloom.sources.store import MissingInputError, Store, logger
from riskloom.streaming.runner import Pace

Topics = Mapping[str, Sequence[Job]]

# Keyword arguments for `add_argument`, keyed by the job parameter's type annotation.
_ARGPARSE_KWARGS_BY_TYPE: dict[str, dict[str, Any]] = {
    "str": {},
    "int": {"type": int},
    "float": {"type": float},
    "Sequence[float]": {"type": float, "nargs": "+"},
    "bool": {"action": argparse.BooleanOptionalAction},
    "Learner": {"choices": list(FIXED_MODELS), "help": "the model family"},
    "DataFrame": {
        "metavar": "PATH",
        "help": "a Parquet table, or CSV with a header if it ends in .csv",
    },
    "Bundles": {
        "metavar": "OUTPUT_DIR",
        "help": "serve the bundles that were trained into this folder",
    },
    "Pace": {
        "metavar": "INTERVAL",
        "help": "keep running and look for input this often, such as '1 minute'",
    },
}
_STRING_LIST_SUFFIXES = ("Names", "[str]")


def _get_job_summary(job: Job) -> str:
    return inspect.getdoc(job).partition("\n")[0]


def _get_type_name(parameter: inspect.Parameter) -> str:
    return parameter.annotation.removesuffix(" | None")


def _read_frame(spark: SparkSession, path: str) -> DataFrame:
    return (
        spark.read.csv(path, header=True, escape='"')
        if path.endswith(".csv")
        else spark.read.parquet(path)
    )


def _add_options(subparser: argparse.ArgumentParser, job: Job) -> None:
    for name, parameter in inspect.signature(job).parameters.items():
        type_name = _get_type_name(parameter)
        option_kwargs = (
            {"nargs": "+"}
            if type_name.endswith(_STRING_LIST_SUFFIXES)
            else _ARGPARSE_KWARGS_BY_TYPE.get(type_name)
        )
        if option_kwargs is not None:
            required = parameter.default is parameter.empty
            default_help = (
                {}
                if required or parameter.default is None
                else {"help": f"default: {parameter.default}"}
            )
            flag = f"--{name.replace('_', '-')}"
            subparser.add_argument(
                flag,
                required=required,
                default=argparse.SUPPRESS,
                **default_help | option_kwargs,
            )


def _index_jobs_by_name(topics: Topics) -> dict[str, Job]:
    return {job.__name__: job for jobs in topics.values() for job in jobs}


def _build_parent_parsers() -> list[argparse.ArgumentParser]:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--master", help="the Spark master, unless spark-submit names one"
    )
    common.add_argument(
        "--save-to", metavar="PATH", help="write the result as a new Parquet table"
    )
    common.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="otherwise, print this many of its rows",
    )
    return [common]


def _add_job_subcommands(parser: argparse.ArgumentParser, topics: Topics) -> Any:
    """Add one subcommand per job and return the subparsers object."""
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="JOB")
    subparsers.add_parser("list", help="name and describe every job")
    for name, job in _index_jobs_by_name(topics).items():
        _add_options(
            subparsers.add_parser(
                name, parents=_build_parent_parsers(), description=inspect.getdoc(job)
            ),
            job,
        )
    return subparsers


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="riskloom", description="Risk scoring for patient cohorts on Spark."
    )
    clear_parser = _add_job_subcommands(parser, TOPICS).add_parser(
        "clear_history",
        parents=_build_parent_parsers(),
        help="delete predictions from a stored history",
    )
    clear_parser.add_argument(
        "--output-dir", required=True, help="the folder that holds the history"
    )
    scope = clear_parser.add_mutually_exclusive_group(required=True)
    scope.add_argument("--cohort")
    scope.add_argument("--all-cohorts", action="store_true")
    return parser


def _run_job(
    spark: SparkSession, jobs: Mapping[str, Job], command: str, options: dict[str, Any]
) -> DataFrame:
    if command == "clear_history":
        Store.at(spark, options["output_dir"]).require("history", made_by="serving")
        return clear_cohort(
            open_history(spark, options["output_dir"]), options["cohort"]
        )
    converters = {
        "Learner": FIXED_MODELS.get,
        "DataFrame": lambda path: _read_frame(spark, path),
        "Bundles": lambda folder: load_bundles(Store.at(spark, folder)),
        "Pace": lambda interval: Pace(interval=interval),
    }
    parameters = inspect.signature(jobs[command]).parameters
    for name, raw_value in options.items():
        if convert := converters.get(_get_type_name(parameters[name])):
            options[name] = convert(raw_value)
    return jobs[command](spark, **options)


def _dispatch(
    parser: argparse.ArgumentParser, topics: Topics, argv: Sequence[str] | None
) -> None:
    options = vars(parser.parse_args(argv))
    command = options.pop("command")
    if command == "list":
        for topic, jobs in topics.items():
            print(
                topic,
                *(f"  {job.__name__}: {_get_job_summary(job)}" for job in jobs),
                sep="\n",
            )
        return

    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logger.setLevel(logging.INFO)
    master, save_to, rows_to_show = (
        options.pop(name) for name in ("master", "save_to", "show")
    )
    try:
        result = _run_job(
            SparkSession.getActiveSession() or build_session(master),
            _index_jobs_by_name(topics),
            command,
            options,
        )
    except (ValueError, MissingInputError) as error:
        parser.exit(2, f"{parser.prog}: {error}\n")
    if save_to:
        result.write.parquet(save_to)
    else:
        result.show(rows_to_show, truncate=60)


def run_cli(
    name: str, description: str, topics: Topics, argv: Sequence[str] | None = None
) -> None:
    """Build and run a CLI for a custom set of jobs."""
    _add_job_subcommands(
        parser := argparse.ArgumentParser(prog=name, description=description), topics
    )
    _dispatch(parser, topics, argv)


def main(argv: Sequence[str] | None = None) -> None:
    _dispatch(build_parser(), TOPICS, argv)
