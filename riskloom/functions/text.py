"""Helpers for parsing numbers from strings and formatting them for display."""

from __future__ import annotations

import math
import re
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.functions.literals import literal, is_in

# An ASCII decimal with optional sign, fraction, exponent and surrounding spaces. A plain cast would also
# accept 'Infinity', '0x1p3' and '12d'.
NUMBER_PATTERN = (
    r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)

# For strings limited to these characters and this length, a plain cast accepts only finite numbers.
_PLAIN_DIGITS = r"\A[-0-9.]{0,300}+\z"

# Every character with the Unicode property White_Space.
_WHITE_SPACE_CODES = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITE_SPACE = "".join(map(chr, _WHITE_SPACE_CODES))


def finite_or_null(value: str) -> str:
    """Return SQL for the value as a double, or null for NaN and infinities. Adding zero normalizes -0.0 to 0.0."""
    return f"if(abs(double({value})) < double('inf'), {value} + 0D, NULL)"


def try_cast_number(text: str) -> str:
    """Return SQL that parses a string as a finite double, or null if it is invalid."""
    return f"if({text} RLIKE {literal(NUMBER_PATTERN)}, {finite_or_null(f'try_cast({text} AS double)')}, NULL)"


def numbers(texts: str) -> str:
    """Apply `try_cast_number` to each array element. Arrays of plain decimals need only one check and one cast."""
    return f"""if(
        array_join({texts}, '') RLIKE {literal(_PLAIN_DIGITS)},
        try_cast({texts} AS array<double>),
        transform({texts}, text -> {try_cast_number("text")}))"""


def parse_number(text: str | None) -> float | None:
    """Parse a config value in Python using the same rules as `try_cast_number`."""
    if text is None or not re.match(NUMBER_PATTERN.replace(r"\z", r"\Z"), text):
        return None
    return float(text) + 0.0 if math.isfinite(float(text)) else None


def strip(text: str, common_values: Iterable[str | None] = ()) -> str:
    """Return SQL that trims surrounding whitespace. Already trimmed `common_values` skip the expensive trim."""
    is_trimmed = is_in(
        text,
        [
            value
            for value in common_values
            if value and value == value.strip(WHITE_SPACE)
        ],
    )
    return f"if({is_trimmed}, {text}, btrim({text}, {literal(WHITE_SPACE)}))"


def format_whole_percent(fraction: str) -> str:
    """Return SQL that formats a fraction like '47%', rounding half to even."""
    return f"concat(try_cast(rint({fraction} * 100) AS bigint), '%')"


def format_percent_one_decimal(fraction: str) -> str:
    """Return SQL that formats a fraction like '7.9%', rounding half to even.

    Multiplying by ten can turn a near tie into an exact tie. The floating-point error of that product
    is recovered exactly from 10x = 8x + 2x and used to break such ties.
    """
    percent = f"({fraction} * 100)"
    tenths = f"({percent} * 10)"
    error = f"2 * {percent} - ({tenths} - 8 * {percent})"
    correction = f"if(abs({tenths} - rint({tenths})) = 0.5D, signum({error}) / 4, 0D)"
    return f"concat(try_cast(rint({tenths} + {correction}) AS int) * 0.1, '%')"


def format_three_significant_digits(value: str) -> str:
    """Return SQL that formats to three significant digits without trailing zeros, like '2.5' or '7.8e+03'."""
    trailing_zeros = literal(r"(?:(\.[0-9]*[1-9])|\.)0+(?=e|$)")
    return f"regexp_replace(format_string('%.3g', {value}), {trailing_zeros}, '$1')"


def format_plain_decimal(value: float) -> str:
    """Return the shortest round-trip decimal string without an exponent, such as '3' or '1.01'."""
    return np.format_float_positional(value + 0.0, trim="-")


def format_plain_decimal_column(column: str) -> Column:
    """Apply `format_plain_decimal` to a double column. Intended for aggregated values."""

    @F.arrow_udf("string")
    def format_batch(values: pa.Array) -> pa.Array:
        texts = [
            None if value is None else format_plain_decimal(value)
            for value in values.to_pylist()
        ]
        return pa.array(texts, pa.string())

    return format_batch(column)


def title_case(name: str) -> str:
    """Convert a snake_case name to a fallback display label: 'chol_age_ratio' becomes 'Chol Age Ratio'."""
    return " ".join(word.capitalize() for word in name.split("_"))
