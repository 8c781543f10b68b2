"""Cohort definitions: fields, diagnosis column and derived features."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from riskloom.functions.text import parse_number


@dataclass(frozen=True)
class Choice:
    """One option of a categorical field, with its display label and stored value."""

    caption: str | None
    raw_value: str | None


@dataclass(frozen=True)
class Field:
    """An entry in the field registry."""

    name: str
    field_no: int
    label: str
    is_numeric: bool
    min_value: float | None = None
    max_value: float | None = None
    default_value: float | None = None
    unit: str | None = None
    zero_is_missing: bool = False
    choices: tuple[Choice, ...] = ()

    @property
    def holds_numbers(self) -> bool:
        """Whether the field is numeric, or categorical with only numeric codes."""
        codes = [parse_number(choice.raw_value) for choice in self.choices]
        return self.is_numeric or (bool(codes) and None not in codes)


Registry = dict[str, tuple[Field, ...]]


@dataclass(frozen=True)
class Cohort:
    """Cohort rules that are defined in code rather than in the field registry.

    `ill_when` is the SQL comparison on the cleaned diagnosis that identifies a positive case. `derived` lists
    formula names from `functions.derived`, in feature order.
    """

    name: str
    title: str
    diagnosis: str
    diagnosis_type: str
    ill_when: str
    derived: tuple[str, ...]
    key_measurements: tuple[str, str, str, str]

    @property
    def table(self) -> str:
        return f"{self.name}_records"


COHORTS = {
    "heart": Cohort(
        name="heart",
        title="Heart disease",
        diagnosis="num",
        diagnosis_type="int",
        ill_when="> 0",
        derived=("rate_pressure_product", "heart_rate_reserve", "chol_age_ratio"),
        key_measurements=("thalach", "oldpeak", "chol", "age"),
    ),
    "diabetes": Cohort(
        name="diabetes",
        title="Diabetes",
        diagnosis="outcome",
        diagnosis_type="int",
        ill_when="= 1",
        derived=("glucose_bmi_interaction", "insulin_glucose_ratio"),
        key_measurements=("glucose", "bmi", "age", "insulin"),
    ),
    "ckd": Cohort(
        name="ckd",
        title="Kidney disease",
        diagnosis="ckd_class",
        diagnosis_type="string",
        ill_when="= 'ckd'",
        derived=("comorbidity_count",),
        key_measurements=("hemo", "pcv", "sc", "bgr"),
    ),
    "liver": Cohort(
        name="liver",
        title="Liver disease",
        diagnosis="selector",
        diagnosis_type="int",
        ill_when="= 1",
        derived=("ast_alt_ratio", "bilirubin_ratio"),
        key_measurements=("tb", "db", "sgot", "sgpt"),
    ),
}

CohortNames = str | Iterable[str] | None


def choose(
    kind: str, requested: str | Iterable[str] | None, valid_names: Iterable[str]
) -> list[str]:
    """Return the requested names (all if None) in `valid_names` order. Raise on unknown names or an empty selection."""
    valid_names = list(valid_names)
    if requested is None:
        return valid_names
    requested = {requested} if isinstance(requested, str) else set(requested)
    if unknown := sorted(requested.difference(valid_names)):
        raise ValueError(
            f"Unknown {kind}: {', '.join(unknown)}. Choose from {', '.join(valid_names)}."
        )
    if not requested:
        raise ValueError(f"Name at least one {kind} out of {', '.join(valid_names)}.")
    return [name for name in valid_names if name in requested]


def select_cohorts(names: CohortNames) -> list[Cohort]:
    return [COHORTS[name] for name in choose("cohort", names, COHORTS)]


@dataclass(frozen=True)
class Layout:
    """A cohort's fields, grouped by kind (numeric or categorical) and by storage type in the raw table.

    The two are independent: a categorical field may be stored as a number.
    """

    cohort: Cohort
    fields: tuple[Field, ...]
    text_columns: tuple[str, ...]
    integer_columns: tuple[str, ...] = ()

    @property
    def name(self) -> str:
        return self.cohort.name

    @property
    def number_fields(self) -> list[Field]:
        return [field for field in self.fields if field.name not in self.text_columns]

    @property
    def text_fields(self) -> list[Field]:
        return [field for field in self.fields if field.name in self.text_columns]

    @property
    def numeric_fields(self) -> list[Field]:
        return [field for field in self.fields if field.is_numeric]

    @property
    def categorical_fields(self) -> list[Field]:
        return [field for field in self.fields if not field.is_numeric]

    def slot(self, field_name: str) -> str:
        """Return SQL that reads the field, in its storage type, from the `measurements` or `choices` array."""
        numeric_names = [field.name for field in self.numeric_fields]
        if field_name in numeric_names:
            return f"measurements[{numeric_names.index(field_name)}]"
        choice_sql = f"choices[{[field.name for field in self.categorical_fields].index(field_name)}]"
        return (
            choice_sql if field_name in self.text_columns else f"double({choice_sql})"
        )
