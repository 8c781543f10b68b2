"""End-to-end pipeline from raw tables to model evaluation and explanation, with stages that can run separately."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from riskloom.cohorts import COHORTS, CohortNames, choose
from riskloom.frames import with_columns, create_local_dataframe, ensure_parallelism
from riskloom.models.base import Learner
from riskloom.models.bundle import Bundles
from riskloom.models.linear import Logistic
from riskloom.operators.cleaning import clean
from riskloom.operators.designs import Design
from riskloom.operators.metrics import score_curve
from riskloom.operators.prototypes import fit_prototypes
from riskloom.operators.serving import bundle_attribute
from riskloom.operators.thresholds import evaluate
from riskloom.plans.evaluation import build_metrics_documents
from riskloom.plans.explanation import write_importance
from riskloom.plans.ingestion import (
    HEADERLESS_COHORT,
    ingest_headerless_files,
    ingest_paired_files,
)
from riskloom.plans.preparation import (
    load_fit,
    read_processed,
    split_statistics,
    write_processed,
)
from riskloom.plans.training import (
    holdout_cases,
    load_bundles,
    write_bundles,
    write_holdout_scores,
)
from riskloom.sources.records import read_raw_cohorts
from riskloom.sources.store import Store
from riskloom.workspace import materialize

STAGES = ("ingest", "preprocess", "train", "evaluate", "explain")

# Maps each stage to the upstream stage whose outputs it reads.
_INPUT_STAGE = {
    "preprocess": "ingest",
    "train": "preprocess",
    "evaluate": "train",
    "explain": "train",
}


@dataclass(frozen=True)
class _ProgressTracker:
    """Tracks stage completion per cohort, along with the upstream run that each stage consumed."""

    store: Store

    def _mark(self, stage: str | None, cohort: str) -> dict:
        try:
            return self.store.load(f"progress/{stage}_{cohort}") if stage else {}
        except (FileNotFoundError, ValueError):
            return {}

    def _input_run(self, stage: str, cohort: str) -> str | None:
        return self._mark(_INPUT_STAGE.get(stage), cohort).get("run")

    def is_current(self, stage: str, cohort: str) -> bool:
        """Return whether the stage has finished and no upstream stage has been rerun since."""
        marker = self._mark(stage, cohort)
        upstream_run_id = self._input_run(stage, cohort)
        if not marker.get("finished") or marker["input_run"] != upstream_run_id:
            return False
        return upstream_run_id is None or self.is_current(_INPUT_STAGE[stage], cohort)

    def note(self, stage: str, cohorts: Iterable[str], finished: bool) -> None:
        for cohort in cohorts:
            marker = {
                "finished": finished,
                "run": uuid.uuid4().hex,
                "input_run": self._input_run(stage, cohort),
            }
            self.store.save(f"progress/{stage}_{cohort}", marker)


@dataclass(frozen=True)
class _StageRunner:
    """Runs pipeline stages, one per method. Each reads upstream outputs and persists its own for downstream stages."""

    store: Store
    data_dir: str
    skip_ingestion: bool
    learner: Learner
    calibrated: bool

    def ingest(self, cohorts: Sequence[str]) -> None:
        ingest_paired_files(self.store.spark, self.data_dir, self.store.root, cohorts)
        if HEADERLESS_COHORT in cohorts:
            ingest_headerless_files(self.store.spark, self.data_dir, self.store.root)

    def preprocess(self, cohorts: Sequence[str]) -> None:
        records_dir = None
        if not self.skip_ingestion:
            for cohort in cohorts:
                self.store.require(
                    f"raw/{COHORTS[cohort].table}.parquet", made_by="ingest"
                )
            records_dir = self.store.path("raw")
        write_processed(
            self.store,
            clean(
                read_raw_cohorts(self.store.spark, self.data_dir, cohorts, records_dir)
            ),
        )

    def train(self, cohorts: Sequence[str]) -> None:
        write_bundles(self.store, cohorts, self.learner, self.calibrated)

    def _trained(self, cohorts: Sequence[str]) -> tuple[Design, Bundles]:
        design = read_processed(self.store, cohorts)[0]
        bundles = load_bundles(self.store, cohorts)
        return design.keep(lambda trial: trial.cohort in bundles), bundles

    def evaluate(self, cohorts: Sequence[str]) -> None:
        design, bundles = self._trained(cohorts)
        scores_df = materialize(holdout_cases(design.test_rows, bundles))
        write_holdout_scores(self.store, scores_df)
        curve_df = score_curve(scores_df.where("split = 'test'"), ["cohort"])
        with_threshold_df = with_columns(
            curve_df,
            decision_threshold=bundle_attribute(
                bundles, "decision_threshold", "double"
            ),
        )
        for row in build_metrics_documents(
            evaluate(with_threshold_df, ["cohort"]), "cohort"
        ).collect():
            self.store.save(f"evaluations/{row.cohort}", row.asDict(recursive=True))

    def explain(self, cohorts: Sequence[str]) -> None:
        design, bundles = self._trained(cohorts)
        backgrounds = {
            cohort: prototypes.snapped
            for cohort, prototypes in fit_prototypes(design).items()
        }
        bundles = {
            cohort: replace(bundle, background=backgrounds[cohort])
            for cohort, bundle in bundles.items()
        }
        importance_df = write_importance(
            self.store, ensure_parallelism(design.test_rows, "record_id"), bundles
        )
        for row in importance_df.where("importance_rank = 1").collect():
            summary = {
                "top_feature": row.feature,
                "background": backgrounds[row.cohort],
            }
            self.store.save(f"explanations/{row.cohort}", summary)


def _build_summary(store: Store, cohorts: Sequence[str]) -> DataFrame:
    progress, rows = _ProgressTracker(store), []
    for cohort in cohorts:
        if not progress.is_current("preprocess", cohort):
            continue
        split_stats = split_statistics(*load_fit(store, cohort))
        scores, top_feature = (None, None, None), None
        if split_stats["n_train"] and progress.is_current("evaluate", cohort):
            metrics = store.load(f"evaluations/{cohort}")
            scores = (
                metrics["roc_auc"],
                metrics["default_rule"]["accuracy"],
                metrics["default_rule"]["f1"],
            )
        if split_stats["n_train"] and progress.is_current("explain", cohort):
            top_feature = store.load(f"explanations/{cohort}")["top_feature"]
        rows.append((cohort, *split_stats.values(), *scores, top_feature))
    schema = """cohort string, n_train bigint, n_test bigint, n_features int, train_positive_rate double,
        test_positive_rate double, roc_auc double, accuracy double, f1 double, top_feature string"""
    return create_local_dataframe(store.spark, rows, schema).where("n_train > 0")


def run_all_stages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cohorts: CohortNames = None,
    stages: str | Iterable[str] | None = None,
    skip_ingestion: bool = True,
    calibrated: bool = True,
    resume: bool = False,
    learner: Learner = Logistic(),
) -> DataFrame:
    """Run the selected stages for the given cohorts, in order: ingest, preprocess, train, evaluate, explain.

    With `skip_ingestion`, the records tables in `data_dir` are the raw input. With `resume`, a stage is skipped
    for cohorts whose outputs are already up to date. Returns one row per cohort, read from the stored outputs;
    metrics are null for stages that have not run on their current input.

    The evaluate stage also writes the `holdout_scores` table, so the output directory can be used as `data_dir` for
    any job that computes curves, compares thresholds or bootstraps confidence intervals.
    """
    cohorts, stages = choose("cohort", cohorts, COHORTS), choose(
        "stage", stages, STAGES
    )
    store = Store.at(spark, output_dir)
    runner = _StageRunner(store, data_dir, skip_ingestion, learner, calibrated)
    progress = _ProgressTracker(store)
    for stage in stages:
        pending_cohorts = [
            cohort
            for cohort in cohorts
            if not (resume and progress.is_current(stage, cohort))
        ]
        if pending_cohorts and not (stage == "ingest" and skip_ingestion):
            progress.note(stage, pending_cohorts, finished=False)
            getattr(runner, stage)(pending_cohorts)
            progress.note(stage, pending_cohorts, finished=True)
    return _build_summary(store, cohorts)
