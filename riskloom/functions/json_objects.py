"""Strict parsing of JSON objects from string columns."""

from __future__ import annotations

from collections.abc import Sequence

from riskloom.functions.literals import literal

_STRICT_JSON_OPTIONS = "'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false'"

_STRING = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER = r"-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+"
_NEXT_NUMBER_VALUE = literal(
    rf'\G((?:[^":]++|{_STRING}|:(?!\s*+[-0-9]))*+:\s*+)({_NUMBER})'
)


def parse_valid_json(text: str, schema: str) -> str:
    """Parse text that is known to be valid JSON. Values that do not match the schema become null."""
    return f"from_json({text}, {literal(schema)}, map({_STRICT_JSON_OPTIONS}))"


def try_parse_object(text: str, field_names: Sequence[str] | None = None) -> str:
    """Parse text into a single-element array if it is exactly one valid JSON object, otherwise an empty array.

    The object is a struct of `field_names` if given, or a map of all fields. Values are strings in both cases.

    `from_json` stops after the first value and may partially parse a malformed one. The text is therefore wrapped
    in a JSON array between two sentinels holding its own hash, which the text cannot contain. Both sentinels are
    parsed into the same array only if the text neither closes that array nor leaves anything unterminated.
    """
    fields = (
        ""
        if field_names is None
        else ", ".join(f"{name} string" for name in (*field_names, "seal"))
    )
    object_type = f"struct<{fields}>" if fields else "map<string, string>"
    parsed = f"""from_json(
        concat('{{"items": [{{"seal": "', seal, '"}}, ', given, ', {{"seal": "', seal, '"}}]}}'),
        {literal(f"items array<{object_type}>, damage string")},
        map({_STRICT_JSON_OPTIONS}, 'columnNameOfCorruptRecord', 'damage'))"""
    is_valid = """parsed.damage IS NULL AND size(parsed.items) = 3 AND get(parsed.items, 1) IS NOT NULL
        AND get(parsed.items, 0)['seal'] = seal AND get(parsed.items, 2)['seal'] = seal"""
    validated = f"transform(filter(array({parsed}), parsed -> {is_valid}), parsed -> parsed.items[1])"
    return f"transform(array({text}), given -> transform(array(md5(given)), seal -> {validated})[0])[0]"


def quote_number_values(text: str) -> str:
    """Quote an object's numeric values so that parsing preserves their formatting: 1.50 does not become 1.5."""
    return f"""regexp_replace({text}, {_NEXT_NUMBER_VALUE}, '$1"$2"')"""
