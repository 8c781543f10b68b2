"""Suffix array construction by Lyndon grouping, based on Baier, "Linear-time Suffix Sorting" (CPM 2016).

Suffixes are initially grouped by their first byte. Phase 1 processes the groups in descending order. Each member
extends the prefix of its previous smaller suffix, which moves to a new group directly above its old one. At the end
of this phase, each group holds the suffixes with the same longest Lyndon prefix. Phase 2 processes the groups in
ascending order and induces the order within each from the suffixes that are already sorted. The algorithm needs
neither lexicographic renaming nor recursion.

The groups of a single string must be processed sequentially, so the sort is vectorized across strings: each step
processes the next group of every string.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from riskloom.llm.texts import RaggedArray, concat_ranges, find_runs

# Three positions are packed into one 64-bit sort key.
_BITS = 21
_MASK = (1 << _BITS) - 1


class _GroupingStep(NamedTuple):
    """The groups finalized in one step.

    Each member's suffix consists of `repeats` copies of its Lyndon prefix, followed by the smaller suffix `rest`.
    """

    members: np.ndarray
    groups: np.ndarray
    repeats: np.ndarray
    rest: np.ndarray


class _SuffixGrouping:
    """An ordered partition of the suffixes. A group's id is its start index in the suffix array."""

    def __init__(self, symbols: np.ndarray):
        n = len(symbols)
        (
            self.group_of,
            self.ending_at,
            self._size,
            self._list_start,
            self._list_length,
        ) = np.zeros((5, n), np.int64)
        # Lazy deletion: a moved suffix is appended under its new group, and its stale entry is skipped on read.
        self._listed = np.empty(2 * n, np.int64)
        self._n_listed = 0
        keys = np.sort(symbols << _BITS | np.arange(n))
        starts, sizes = find_runs(keys >> _BITS)
        self._open(starts, keys & _MASK, starts, sizes)

    def _open(
        self,
        groups: np.ndarray,
        members: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
    ) -> None:
        self.group_of[members] = np.repeat(groups, sizes)
        self.ending_at[groups + sizes - 1] = groups
        self._size[groups] = self._list_length[groups] = sizes
        self._list_start[groups] = self._n_listed + starts
        self._listed[self._n_listed : self._n_listed + len(members)] = members
        self._n_listed += len(members)

    def members(self, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the suffixes in `groups` in text order, along with their group ids."""
        lengths = self._list_length[groups]
        suffixes = self._listed[concat_ranges(self._list_start[groups], lengths)]
        group_ids = np.repeat(groups, lengths)
        valid_indices = (self.group_of[suffixes] == group_ids).nonzero()[0]
        return suffixes[valid_indices], group_ids[valid_indices]

    def promote(self, suffixes: np.ndarray, extension_counts: np.ndarray) -> None:
        """Move suffixes to new groups at the upper end of their old ones, ordered by ascending extension count."""
        keys = np.sort(
            (self.group_of[suffixes] << _BITS | extension_counts) << _BITS | suffixes
        )
        run_starts, n_moved = find_runs(keys >> 2 * _BITS)
        old_groups = keys[run_starts] >> 2 * _BITS
        self._size[old_groups] = n_remaining = self._size[old_groups] - n_moved
        self.ending_at[old_groups + np.maximum(n_remaining, 1) - 1] = old_groups
        starts, sizes = find_runs(keys >> _BITS)
        self._open(
            concat_ranges(old_groups + n_remaining, n_moved)[starts],
            keys & _MASK,
            starts,
            sizes,
        )


def _group_by_lyndon_prefix(
    symbols: np.ndarray, offsets: np.ndarray
) -> list[_GroupingStep]:
    grouping, steps = _SuffixGrouping(symbols), []
    sentinels, cursors = offsets[:-1], offsets[1:] - 1
    # Unprocessed suffixes form a circular linked list per string. All suffixes between two adjacent nodes are larger.
    prev_suffix = np.arange(len(symbols)) - 1
    next_suffix = np.arange(len(symbols)) + 1
    next_suffix[cursors] = sentinels
    while (is_active := cursors > sentinels).any():
        sentinels = sentinels[is_active]
        current_groups = grouping.ending_at[cursors[is_active]]
        members, groups = grouping.members(current_groups)
        predecessors = prev_suffix[members]
        # Members that are adjacent in the list have the same previous smaller suffix.
        is_boundary = np.ones(len(members) + 1, bool)
        is_boundary[1:-1] = predecessors[1:] != members[:-1]
        run_offsets = is_boundary.nonzero()[0]
        run_lengths = run_offsets[1:] - run_offsets[:-1]
        prev_smaller = predecessors[run_offsets[:-1]]
        next_smaller = next_suffix[members[run_offsets[1:] - 1]]
        next_suffix[prev_smaller], prev_suffix[next_smaller] = (
            next_smaller,
            prev_smaller,
        )
        grouping.promote(prev_smaller, run_lengths)
        repeats = np.repeat(run_offsets[1:], run_lengths) - np.arange(len(members))
        steps.append(
            _GroupingStep(
                members, groups, repeats, np.repeat(next_smaller, run_lengths)
            )
        )
        cursors = current_groups - 1
    return steps


def _emit_groups(steps: list[_GroupingStep], n_symbols: int) -> np.ndarray:
    # Sentinels are already in their final positions.
    suffix_array = np.arange(n_symbols)
    ranks = np.arange(n_symbols)
    for members, groups, repeats, next_smaller in reversed(steps):
        members = members[
            np.argsort((groups << _BITS | repeats) << _BITS | ranks[next_smaller])
        ]
        starts, sizes = find_runs(groups)
        member_ranks = concat_ranges(groups[starts], sizes)
        suffix_array[member_ranks], ranks[members] = members, member_ranks
    return suffix_array


def suffix_arrays(strings: RaggedArray) -> np.ndarray:
    """Return the concatenated suffix arrays of the byte strings, as positions in `strings.values`."""
    rows = strings.rows
    offsets = strings.bounds + np.arange(len(strings) + 1)
    if offsets[-1] > _MASK:
        raise ValueError(f"At most {_MASK:,} bytes can be sorted at once.")
    # Each string gets a disjoint alphabet and is treated as cyclic, with its smallest symbol as a leading sentinel.
    symbols = np.repeat(257 * np.arange(len(strings)), np.diff(offsets))
    positions = np.arange(len(rows)) + rows + 1
    symbols[positions] += strings.values.astype(np.int64) + 1
    return (
        _emit_groups(_group_by_lyndon_prefix(symbols, offsets), len(symbols))[positions]
        - rows
        - 1
    )
