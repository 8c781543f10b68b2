"""Clinical features derived from a record's imputed, clipped and encoded fields."""

from __future__ import annotations

from collections.abc import Mapping

# Keeps a ratio finite when its denominator is zero.
EPSILON = "0.001D"


def safe_ratio(numerator: str, denominator: str) -> str:
    """Return SQL for a ratio that is 0 if the denominator is zero, and null if either operand is null."""
    return f"if({denominator} = 0, abs({numerator}) * 0, try_divide({numerator}, {denominator}))"


# SQL templates keyed by feature name, with input fields as placeholders.
FORMULAS = {
    "rate_pressure_product": "{thalach} * {trestbps} / 100",
    "heart_rate_reserve": "220 - {age} - {thalach}",
    "chol_age_ratio": safe_ratio("{chol}", "if({age} = 0, " + EPSILON + ", {age})"),
    "glucose_bmi_interaction": "{glucose} * {bmi} / 100",
    "insulin_glucose_ratio": safe_ratio("{insulin}", "{glucose} + " + EPSILON),
    "comorbidity_count": "{htn} + {dm} + {cad}",
    "ast_alt_ratio": safe_ratio("{sgot}", "{sgpt} + " + EPSILON),
    "bilirubin_ratio": safe_ratio("{db}", "{tb} + " + EPSILON),
}


def derived_feature_sql(name: str, sql_by_field: Mapping[str, str]) -> str:
    """Return SQL for the named feature, given the SQL expression for each encoded field."""
    if name not in FORMULAS:
        raise ValueError(f"No formula is registered for the derived feature {name!r}.")
    try:
        return FORMULAS[name].format_map(sql_by_field)
    except KeyError as error:
        raise ValueError(
            f"The derived feature {name!r} needs the field {error}."
        ) from None
