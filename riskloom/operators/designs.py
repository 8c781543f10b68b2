"""Study designs that assign records to training and test sets.

A trial is one split of a cohort into training and held-out rows: the production holdout split, one cross-validation
fold, or younger versus older patients. A design holds the rows of many trials in one DataFrame, keyed by the
`trial` column. Operators fit all trials in the same Spark jobs, so fifteen folds take no more passes over the
data than one.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from riskloom.cohorts import Layout
from riskloom.frames import aggregate, with_columns, ensure_parallelism, union
from riskloom.functions.literals import lookup, is_in
from riskloom.operators.cleaning import CleanCohorts
from riskloom.operators.encoding import Preparation
from riskloom.operators.ranking import quantile, rank_values
from riskloom.operators.stratify import (
    ClassSizes,
    StratifiedPartition,
    fold_count,
    fold_edges,
    held_out_count,
    partition_classes,
    seeded_order,
)
from riskloom.settings import SEED, TEST_FRACTION
from riskloom.workspace import materialize


@dataclass(frozen=True)
class Trial:
    name: str
    layout: Layout
    train_classes: ClassSizes
    test_classes: ClassSizes
    repeat_no: int = 0
    fold: int | None = None
    variant: str = "standard"
    # Number of categories per feature, or 0 for numeric features. Set by `Design.prepared_by`.
    n_categories: tuple[int, ...] = ()

    @property
    def cohort(self) -> str:
        return self.layout.name

    @property
    def n_train(self) -> int:
        return sum(self.train_classes)

    @property
    def n_test(self) -> int:
        return sum(self.test_classes)

    @property
    def n_inner_folds(self) -> int:
        return fold_count(self.train_classes)


TRIAL_COLUMN_TYPES = {
    "cohort": "string",
    "variant": "string",
    "repeat_no": "int",
    "fold": "int",
    "n_train": "bigint",
    "n_test": "bigint",
}


@dataclass(frozen=True)
class Design:
    """Trials and their rows: `trial`, `cohort`, `record_id`, `target`, `split` and the patient's feature values."""

    rows: DataFrame
    trials: tuple[Trial, ...]

    @property
    def train_rows(self) -> DataFrame:
        return self.rows.where("split = 'train'")

    @property
    def test_rows(self) -> DataFrame:
        return self.rows.where("split = 'test'")

    def with_rows(self, rows: DataFrame) -> Design:
        return replace(self, rows=rows)

    def prepared_by(self, preprocessors: Mapping[str, Preparation]) -> Design:
        """Return a copy with each trial's `n_categories` set from its preprocessor."""
        counts = {
            name: tuple(len(rule.categories) for rule in preprocessor.rules)
            for name, preprocessor in preprocessors.items()
        }
        return replace(
            self,
            trials=tuple(
                replace(trial, n_categories=counts[trial.name]) for trial in self.trials
            ),
        )

    def keep(self, predicate: Callable[[Trial], bool]) -> Design:
        """Filter the design to the trials that satisfy `predicate`."""
        selected_trials = tuple(filter(predicate, self.trials))
        if selected_trials == self.trials:
            return self
        return Design(
            self.rows.where(is_in("trial", [trial.name for trial in selected_trials])),
            selected_trials,
        )

    def describe(self, results: DataFrame, *attributes: str) -> DataFrame:
        """Add the given trial attributes as columns to `results`, which must have a `trial` column."""
        columns = {
            name: lookup(
                "trial",
                {trial.name: getattr(trial, name) for trial in self.trials},
                TRIAL_COLUMN_TYPES[name],
            )
            for name in attributes
        }
        return with_columns(results, **columns)

    def __add__(self, other: Design) -> Design:
        return Design(union([self.rows, other.rows]), self.trials + other.trials)


def holdout(
    cohorts: CleanCohorts, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> Design:
    """Create one trial per cohort, named after it, that holds out `test_fraction` of each class, rounded up."""
    partition = partition_classes(
        cohorts.rows,
        cohorts.n_rows,
        "cohort",
        seeded_order(seed=seed),
        lambda class_size, _: [held_out_count(class_size, test_fraction)],
    )
    trials = []
    for layout in cohorts.layouts:
        sizes = partition.sizes(layout.name)
        test_sizes = tuple(held_out_count(size, test_fraction) for size in sizes)
        trials.append(
            Trial(
                layout.name,
                layout,
                _subtract_class_sizes(sizes, test_sizes),
                test_sizes,
            )
        )
    rows = with_columns(
        partition.assign(cohorts.rows, "part"),
        trial="cohort",
        split="if(part = 0, 'test', 'train')",
    )
    return Design(rows.drop("part"), tuple(trials))


def _subtract_class_sizes(sizes: ClassSizes, test_sizes: ClassSizes) -> ClassSizes:
    return sizes[0] - test_sizes[0], sizes[1] - test_sizes[1]


def _fold_starts(class_size: int, sizes: ClassSizes) -> list[int]:
    return fold_edges(class_size, fold_count(sizes))[1:-1]


def _partition_repeats(
    rows: DataFrame, n_rows: int, n_repeats: int
) -> tuple[DataFrame, StratifiedPartition]:
    stratum = "concat(cohort, '/', repeat_no)"
    repeated = with_columns(rows, repeat_no=f"explode(sequence(0, {n_repeats - 1}, 1))")
    partition = partition_classes(
        repeated, n_rows, stratum, seeded_order("repeat_no"), _fold_starts
    )
    fold_counts = {
        name: fold_count(sizes) for name, sizes in partition.class_sizes.items()
    }
    return (
        with_columns(
            partition.assign(repeated, "fold"),
            n_folds=lookup(stratum, fold_counts, "int"),
        ),
        partition,
    )


def assign_folds(cohorts: CleanCohorts, n_repeats: int) -> DataFrame:
    """Return one row per record and repeat, with `repeat_no`, `n_folds` and a balanced, stratified `fold`."""
    return _partition_repeats(cohorts.rows, cohorts.n_rows, n_repeats)[0]


def cross_validation(cohorts: CleanCohorts, n_repeats: int = 1) -> Design:
    """Create one trial per cohort, repeat and fold, testing on that fold and training on the repeat's other folds."""
    records = ensure_parallelism(cohorts.rows, "record_id")
    records = records if records is cohorts.rows else materialize(records)
    fold_assignments, partition = _partition_repeats(records, cohorts.n_rows, n_repeats)
    trials = []
    for layout in cohorts.layouts:
        sizes = partition.sizes(f"{layout.name}/0")
        edges = [fold_edges(size, fold_count(sizes)) for size in sizes]
        for repeat_no in range(n_repeats):
            for fold in range(fold_count(sizes)):
                test_sizes = tuple(
                    class_edges[fold + 1] - class_edges[fold] for class_edges in edges
                )
                name = f"{layout.name}/{repeat_no}/{fold}"
                trials.append(
                    Trial(
                        name,
                        layout,
                        _subtract_class_sizes(sizes, test_sizes),
                        test_sizes,
                        repeat_no,
                        fold,
                    )
                )
    rows = with_columns(
        with_columns(
            fold_assignments, tested_fold="explode_outer(sequence(0, n_folds - 1))"
        ),
        trial="concat_ws('/', cohort, repeat_no, tested_fold)",
        split="if(fold = tested_fold, 'test', 'train')",
    )
    design = Design(
        rows.drop("repeat_no", "fold", "n_folds", "tested_fold"), tuple(trials)
    )
    return design.keep(lambda trial: trial.n_test > 0)


def with_inner_folds(design: Design) -> Design:
    """Add a `fold` column with stratified folds for each trial's training rows, and null for all other rows."""
    max_train_rows = max((trial.n_train for trial in design.trials), default=0)
    partition = partition_classes(
        design.train_rows, max_train_rows, "trial", seeded_order("0"), _fold_starts
    )
    return design.with_rows(
        with_columns(
            partition.assign(design.rows, "fold"),
            fold="if(split = 'train', fold, NULL)",
        )
    )


@dataclass(frozen=True)
class AgeGroups:
    median_age: float | None
    n_with_age: int
    n_without_age: int


def age_shift_split(
    cohorts: CleanCohorts, field_name: str = "age"
) -> tuple[Design, dict[str, AgeGroups]]:
    """Create one holdout trial per cohort from patients up to the median age, assigning the rest to the 'old' split.

    Patients with a missing age are excluded. Also returns each cohort's median age and row counts.
    """
    age_expr = cohorts.by_cohort(lambda layout: layout.slot(field_name))
    summary = aggregate(
        rank_values(cohorts.rows, ["cohort"], age_expr),
        ["cohort"],
        median_age=quantile(0.5),
        n_with_age="sum(copies)",
        n_without_age="sum(gaps)",
    )
    age_groups = {row.cohort: AgeGroups(*row[1:]) for row in summary.collect()}
    median_expr = lookup(
        "cohort",
        {name: group.median_age for name, group in age_groups.items()},
        "double",
    )
    young = holdout(
        replace(cohorts, rows=cohorts.rows.where(f"{age_expr} <= {median_expr}"))
    )
    old = with_columns(cohorts.rows.where(f"{age_expr} > {median_expr}"), split="'old'")
    rows = with_columns(union([young.rows, old]), trial="concat(cohort, '/young')")
    return (
        Design(
            rows,
            tuple(
                replace(trial, name=f"{trial.cohort}/young") for trial in young.trials
            ),
        ),
        age_groups,
    )
