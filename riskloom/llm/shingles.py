"""Word shingle sets and their pairwise Jaccard comparison in bounded-size tiles."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskloom.llm.texts import (
    NON_WHITE_SPACE_CLASSES,
    RaggedArray,
    lengths_to_offsets,
    distinct,
    hash_words,
    mix64,
    hash_ngrams,
    concat_ranges,
    to_utf8_bytes,
)

# Maximum number of cells in each indicator matrix used to compute set intersections.
MAX_MATRIX_CELLS = 1 << 21


def shingle_sets(texts: pa.Array, shingle_size: int) -> RaggedArray:
    """Return each text's distinct 64-bit shingle hashes in ascending order.

    A text with at least one word but fewer than `shingle_size` is padded to a single shingle.
    """
    word_hashes = hash_words(
        to_utf8_bytes(pc.ascii_lower(texts)), NON_WHITE_SPACE_CLASSES
    )
    offsets = lengths_to_offsets(
        np.where(
            word_hashes.lengths > 0, np.maximum(word_hashes.lengths, shingle_size), 0
        )
    )
    padded = np.zeros(offsets[-1], np.uint64)
    padded[concat_ranges(offsets[:-1], word_hashes.lengths)] = word_hashes.values
    ngram_hashes = hash_ngrams(RaggedArray(padded, offsets), shingle_size)
    shingles = RaggedArray(ngram_hashes.values.view(np.int64), ngram_hashes.bounds)
    for row in shingles:
        row.sort()
    is_first = np.ones(len(shingles.values) + 1, bool)
    is_first[1:-1] = shingles.values[1:] != shingles.values[:-1]
    is_first[shingles.bounds] = True
    return shingles.where(is_first[:-1])


def min_required_overlap(set_sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return the minimum number of shingles a set of each size must share to reach the Jaccard threshold."""
    return -(-set_sizes * threshold.numerator // threshold.denominator)


def _find_sorted_indices(sorted_values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of each target in `sorted_values`, or -1 if it is missing."""
    if not len(sorted_values):
        return np.full(len(targets), -1)
    indices = np.minimum(
        np.searchsorted(sorted_values, targets), len(sorted_values) - 1
    )
    return np.where(sorted_values[indices] == targets, indices, -1)


def intersection_sizes(left: RaggedArray, right: RaggedArray) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes between the left and right sets."""
    common = np.intersect1d(
        distinct(left.values)[0], distinct(right.values)[0], assume_unique=True
    )
    coordinates = [
        (side.rows, _find_sorted_indices(common, side.values)) for side in (left, right)
    ]
    sizes = np.zeros((len(left), len(right)), np.int64)
    block_width = MAX_MATRIX_CELLS // max(len(left), len(right), 1)
    for start in range(0, len(common), block_width):
        matrices = [
            np.zeros((len(side), min(block_width, len(common) - start)), np.float32)
            for side in (left, right)
        ]
        for matrix, (rows, columns) in zip(matrices, coordinates):
            in_block = (columns >= start) & (columns < start + block_width)
            matrix[rows[in_block], columns[in_block] - start] = 1
        sizes += (matrices[0] @ matrices[1].T).astype(np.int64)
    return sizes


@dataclass(frozen=True)
class Tile:
    """A block of shingle sets.

    `copies` is the number of documents each set represents, and `frequencies` is the number of tiles that contain
    each `shared` shingle.
    """

    nodes: np.ndarray
    copies: np.ndarray
    sets: RaggedArray
    shared: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def each_of(cls, column: pa.StructArray) -> Iterator[Tile]:
        """Yield a tile per row of a struct column (members: [(node, copies, shingles)], shared: [(shingle, n_rows)])."""
        members, shared = column.flatten()
        nodes, copies, shingles = members.flatten().flatten()
        nodes = nodes.to_numpy()
        copies = copies.to_numpy()
        sets = RaggedArray.from_arrow(shingles)
        shared_shingles, frequencies = (
            field.to_numpy() for field in shared.flatten().flatten()
        )
        member_offsets = RaggedArray.bounds_in(members)
        shared_offsets = RaggedArray.bounds_in(shared)
        for row in range(len(column)):
            indices = np.arange(*member_offsets[row : row + 2])
            shared_slice = slice(*shared_offsets[row : row + 2])
            yield cls(
                nodes[indices],
                copies[indices],
                sets.take(indices),
                shared_shingles[shared_slice],
                frequencies[shared_slice],
            )

    def prefixes(self, seed: int, threshold: Fraction) -> RaggedArray:
        """Return each set's prefix for prefix filtering: sets that meet the threshold must share a prefix shingle.

        The global ordering puts rare shingles first, and a hash seeded by `seed` orders those of similar frequency.
        """
        frequency = np.append(self.frequencies, 1)[
            _find_sorted_indices(self.shared, self.sets.values)
        ]
        frequency_bin = np.ceil(np.log2(frequency) / 2).astype(np.uint64)
        sort_keys = RaggedArray(
            frequency_bin << 60
            | mix64(self.sets.values.view(np.uint64) + np.uint64(seed)) >> 4,
            self.sets.bounds,
        )
        cutoff_ranks = sort_keys.lengths - min_required_overlap(
            sort_keys.lengths, threshold
        )
        cutoff_keys = np.array(
            [
                np.partition(row, rank)[rank]
                for row, rank in zip(sort_keys, cutoff_ranks)
            ]
        )
        return self.sets.where(
            sort_keys.values <= np.repeat(cutoff_keys, sort_keys.lengths)
        )

    def outward_prefixes(
        self, n_orderings: int, threshold: Fraction
    ) -> Iterator[np.ndarray]:
        """For each ordering, yield the shared prefix shingles of sets that could match a set in another tile."""
        n_shared = self.sets.where(
            _find_sorted_indices(self.shared, self.sets.values) >= 0
        ).lengths
        candidate_rows = np.flatnonzero(
            n_shared >= min_required_overlap(self.sets.lengths, threshold)
        )
        for seed in range(n_orderings if len(candidate_rows) else 0):
            prefixes, _ = distinct(
                self.prefixes(seed, threshold).take(candidate_rows).values
            )
            yield prefixes[_find_sorted_indices(self.shared, prefixes) >= 0]

    def links(self, other: Tile, n_orderings: int, threshold: Fraction) -> np.ndarray:
        """Return a boolean matrix of the set pairs from the two tiles that meet the Jaccard threshold.

        When a tile is compared with itself, each pair is reported once.
        """
        is_match = np.ones((len(self.nodes), len(other.nodes)), bool)
        if other is self:
            is_match = np.triu(is_match, 1)
        for seed in range(n_orderings):
            prefixes = self.prefixes(seed, threshold)
            is_match &= (
                intersection_sizes(
                    prefixes,
                    prefixes if other is self else other.prefixes(seed, threshold),
                )
                > 0
            )
        rows = np.flatnonzero(is_match.any(axis=1))
        columns = np.flatnonzero(is_match.any(axis=0))
        left = self.sets.take(rows)
        right = other.sets.take(columns)
        intersection = intersection_sizes(left, right)
        union = left.lengths[:, None] + right.lengths - intersection
        is_match[np.ix_(rows, columns)] &= (
            intersection * threshold.denominator >= union * threshold.numerator
        )
        return is_match
