"""SQL expressions for CSV documents stored in a string column, each with its own header.

Spark's CSV reader needs one schema for all its input, so these documents are parsed with regular
expressions instead. All quantifiers are possessive, which keeps matching linear in the cell length.
"""

from __future__ import annotations

from riskloom.functions.literals import literal, is_in
from riskloom.functions.text import try_cast_number

# Cell values that are treated as null.
NULL_MARKERS = ("", "NA", "NaN")
BYTE_ORDER_MARK = chr(0xFEFF)

_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_CELL_START = rf'(?:"{_QUOTED_CONTENT}"|(?!"))'
_CELL = rf"{_CELL_START}(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD = rf"{_CELL}(?:,{_CELL})*+"
_NEXT_RECORD = literal(rf"\G({_RECORD})(?:\r?\n|\z)")
_DOCUMENT = literal(rf"\A{_RECORD}(?:\r?\n{_RECORD})*+\z")
_NEXT_CELL = literal(rf"\G({_CELL_START}[^,]*+),")
_QUOTED_CELL = literal(rf'(?s)\A"({_QUOTED_CONTENT})"(.*)')
_LINE_BREAK = literal(r"\r?\n")
_NEEDS_QUOTES = literal(r'[",\r\n]')
_PLAIN_NUMBER = literal(r"\A[0-9]{1,300}+\.?+[0-9]*+\z")


def strip_byte_order_mark(document: str) -> str:
    return f"if(startswith({document}, {literal(BYTE_ORDER_MARK)}), substr({document}, 2), {document})"


def split_records(document: str) -> str:
    """Split a document into its raw, non-empty records. The result is null if a quote is unterminated."""
    return f"""array_remove(CASE
        WHEN NOT contains({document}, '"') THEN split({document}, {_LINE_BREAK})
        WHEN {document} RLIKE {_DOCUMENT} THEN regexp_extract_all({document}, {_NEXT_RECORD}, 1)
    END, '')"""


def cells(record: str) -> str:
    """Split a record into unquoted cells. Text after a closing quote is appended to its cell."""
    unquoted = f"""concat(
        replace(regexp_extract(written, {_QUOTED_CELL}, 1), '""', '"'),
        regexp_extract(written, {_QUOTED_CELL}, 2))"""
    return f"""if(
        contains({record}, '"'),
        transform(
            regexp_extract_all(concat({record}, ','), {_NEXT_CELL}, 1),
            written -> if(startswith(written, '"'), {unquoted}, written)),
        split({record}, ','))"""


def value(cell: str) -> str:
    """Return the cell's text, or null if it is a null marker."""
    return f"if({is_in(cell, NULL_MARKERS)}, NULL, {cell})"


def is_invalid_number(cell: str) -> str:
    """Check whether the cell is neither null, a null marker nor a number. The first test short-circuits most cells."""
    return f"({cell} NOT RLIKE {_PLAIN_NUMBER} AND {value(cell)} IS NOT NULL AND {try_cast_number(cell)} IS NULL)"


def format_csv_cell(text: str) -> str:
    """Format text as a CSV cell, quoting it only when required."""
    return f"""if({text} RLIKE {_NEEDS_QUOTES}, concat('"', replace({text}, '"', '""'), '"'), {text})"""
