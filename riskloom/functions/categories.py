"""Category index lookup. Values match numerically if both are numbers (3 equals 3.0), otherwise as exact strings."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from riskloom.functions.arrays import array_lookup
from riskloom.functions.text import try_cast_number, parse_number

INDEX_TYPE = "struct<spellings array<string>, places array<int>, numbers array<double>>"


@dataclass(frozen=True)
class CategoryIndex:
    """Maps common string forms to the first matching category position, with numeric values as a fallback."""

    spellings: list[str]
    places: list[int]
    numbers: list[float | None]

    @classmethod
    def of(
        cls, categories: Sequence[str | None], match_numbers: bool = True
    ) -> CategoryIndex:
        numbers = [
            parse_number(category) if match_numbers else None for category in categories
        ]
        index_by_text: dict[str, int] = {}
        for index, (category, value) in enumerate(zip(categories, numbers)):
            if value is not None:
                index_by_text[category] = index_by_text.setdefault(repr(value), index)
            elif category is not None:
                index_by_text.setdefault(category, index)
        return cls(list(index_by_text), list(index_by_text.values()), numbers)

    def find(self, text: str | None) -> int:
        """Return the position of the first matching category, or -1. Python equivalent of `position`."""
        value = parse_number(text)
        if value is not None and value in self.numbers:
            return self.numbers.index(value)
        return self.places[self.spellings.index(text)] if text in self.spellings else -1


def position(text: str, index: str) -> str:
    """Return SQL for the zero-based position of the first category that matches the text, or -1."""
    exact_match = array_lookup(text, f"{index}.spellings", f"{index}.places")
    return f"coalesce({exact_match}, int(array_position({index}.numbers, {try_cast_number(text)})) - 1, -1)"
