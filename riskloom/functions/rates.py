"""Classification metrics as SQL expressions over confusion matrix counts."""

from __future__ import annotations

from riskloom.functions.literals import literal
from riskloom.settings import HIGH_RISK_THRESHOLD, MODERATE_RISK_THRESHOLD


def safe_rate(numerator: str, denominator: str) -> str:
    """Return the ratio of two counts, or 0 if the denominator is zero or either count is null."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def classification_metrics(prefix: str = "") -> dict[str, str]:
    """Return accuracy and positive-class precision, recall and F1, computed from `tn`, `fp`, `fn` and `tp`."""
    tn, fp, fn, tp = (prefix + count for count in ("tn", "fp", "fn", "tp"))
    return {
        f"{prefix}accuracy": safe_rate(f"{tp} + {tn}", f"{tp} + {tn} + {fp} + {fn}"),
        f"{prefix}precision": safe_rate(tp, f"{tp} + {fp}"),
        f"{prefix}recall": safe_rate(tp, f"{tp} + {fn}"),
        f"{prefix}f1": safe_rate(f"2 * {tp}", f"2 * {tp} + {fp} + {fn}"),
    }


def screening_metrics() -> dict[str, str]:
    """Return the metrics used to compare decision thresholds. Balanced accuracy ignores classes with no samples."""
    sensitivity = "try_divide(tp, tp + fn)"
    specificity = "try_divide(tn, tn + fp)"
    metrics = classification_metrics()
    return {
        "balanced_accuracy": f"coalesce(({sensitivity} + {specificity}) / 2, {sensitivity}, {specificity})",
        "sensitivity": metrics["recall"],
        "specificity": specificity,
        "precision": metrics["precision"],
        "f1": metrics["f1"],
    }


def risk_level(probability: str) -> str:
    return f"""CASE
        WHEN {probability} < {literal(MODERATE_RISK_THRESHOLD)} THEN 'Low'
        WHEN {probability} < {literal(HIGH_RISK_THRESHOLD)} THEN 'Moderate'
        ELSE 'High'
    END"""


def risk_counts() -> dict[str, str]:
    """Return aggregate expressions that count rows by `risk_level`."""
    return {
        f"n_{level.lower()}": f"count_if(risk_level = '{level}')"
        for level in ("Low", "Moderate", "High")
    }


def direction(contribution: str) -> str:
    return f"if({contribution} > 0, 'increases_risk', 'decreases_risk')"
