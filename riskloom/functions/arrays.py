"""SQL expressions for per-row lookups and statistics on array columns. Null elements are skipped."""

from __future__ import annotations


def array_lookup(key: str, keys: str, values: str) -> str:
    """Return the element of `values` at the first position of `key` in `keys`, or null if it is not found."""
    return f"get({values}, int(array_position({keys}, {key})) - 1)"


def array_count_non_null(values: str) -> str:
    return f"coalesce(array_size(filter({values}, element -> element IS NOT NULL)), 0)"


def array_sum(values: str) -> str:
    return f"aggregate({values}, 0D, (total, element) -> total + coalesce(element, 0D))"


def array_mean(values: str) -> str:
    return f"try_divide({array_sum(values)}, {array_count_non_null(values)})"


def array_variance(values: str, mean: str) -> str:
    """Return the sample variance around the given mean, or null for fewer than two values."""
    sum_of_squares = array_sum(
        f"transform({values}, item -> (item - {mean}) * (item - {mean}))"
    )
    return (
        f"try_divide({sum_of_squares}, greatest({array_count_non_null(values)} - 1, 0))"
    )


def sorted_array_median(sorted_values: str) -> str:
    """Return the median of a sorted array that contains no nulls."""
    size = f"array_size({sorted_values})"
    return f"(get({sorted_values}, int(({size} - 1) / 2)) + get({sorted_values}, int({size} / 2))) / 2"


def top_k_abs_indices(values: str, k: int | str) -> str:
    """Return the zero-based indices of the `k` largest absolute values, largest first and ties in array order."""
    sort_keys = f"transform({values}, (item, place) -> named_struct('weakness', -abs(item), 'place', place))"
    return f"slice(sort_array({sort_keys}), 1, {k}).place"
