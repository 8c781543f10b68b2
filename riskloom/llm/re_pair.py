"""Re-Pair grammar compression of token ids (Larsson and Moffat, 1999), and the binary layout of a compressed shard.

Frequent pairs of adjacent symbols are iteratively replaced by new symbols. Each pass replaces all pairs in the top
frequency band, resolving overlaps in favour of the more frequent pair. Every symbol's expansion length is stored,
so a reader can decode any range of ids without decompressing the whole shard.

A shard has a header of five little-endian uint32 values (`MAGIC`, bytes per symbol, and the three counts below),
followed by:

    terminals   uint32[n_terminals]    the token id of symbols 0, 1, ...
    lengths     uint32[n_rules]        the number of ids each nonterminal expands to
    rules       symbol[n_rules][2]     the two lower-numbered symbols each nonterminal replaces
    sequence    symbol[n_symbols]
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from riskloom.llm.texts import (
    HASH_MULTIPLIER,
    RaggedArray,
    lengths_to_offsets,
    distinct,
    mix64,
)

MAGIC = int.from_bytes(b"RPG1", "little")
# A rule uses as much storage as four symbols, so replacing a less frequent pair saves no space.
MIN_PAIR_COUNT = 5
# Each pass's count threshold is this fraction of the highest count or the previous threshold, whichever is lower.
FREQUENCY_BAND = 1 / 6
# Stop once all frequency bands are processed and a pass shortens the sequence by less than this fraction.
MIN_GAIN = 0.005
# Maximum number of distinct ids for which two-byte symbols are used.
MAX_NARROW_TERMINALS = 3 << 14


def _encode_adjacent_pairs(sequence: np.ndarray) -> np.ndarray:
    """Pack each pair of adjacent symbols into a single integer."""
    width = sequence.itemsize
    return np.ndarray(
        len(sequence) - 1, f"<u{2 * width}", sequence, strides=(width,)
    ).copy()


def _find_frequent_pairs(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs that occur at least `MIN_PAIR_COUNT` times and their counts, in ascending count order."""
    sorted_pairs = np.sort(pairs)
    lag = MIN_PAIR_COUNT - 1
    values, counts = distinct(
        sorted_pairs[lag:].compress(sorted_pairs[lag:] == sorted_pairs[:-lag])
    )
    # Break ties by hash. A repeated phrase's pairs have equal counts, so ranked by value each would lose its overlap.
    order = np.lexsort([mix64(values.astype(np.uint64)), counts])
    return values[order], counts[order] + lag


def _find_non_overlapping_occurrences(
    pairs: np.ndarray, selected: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return non-overlapping positions of the selected pairs, and the index into `selected` of each match."""
    bits = min(len(selected).bit_length() + 6, 20)
    multiplier = HASH_MULTIPLIER.astype(pairs.dtype)
    shift = 8 * pairs.itemsize - bits
    # On a hash collision, the less frequent pair is deferred to a later pass.
    hash_table = np.zeros(1 << bits, np.min_scalar_type(len(selected)))
    hash_table[selected * multiplier >> shift] = np.arange(1, len(selected) + 1)
    entries = hash_table.take(pairs * multiplier >> shift)
    positions = np.flatnonzero(entries != 0)
    ranks = entries[positions].astype(np.int64) - 1
    exact_matches = np.flatnonzero(selected[ranks] == pairs[positions])
    positions = positions[exact_matches]
    ranks = ranks[exact_matches]
    # Pairs in a run of one symbol have equal rank; break the tie in favour of odd positions.
    overlaps = np.flatnonzero(positions[1:] - positions[:-1] == 1)
    keep_left = ranks[overlaps] + (positions[overlaps] & 1) > ranks[overlaps + 1]
    keep_mask = np.ones(len(positions), bool)
    keep_mask[overlaps + keep_left] = False
    return positions.compress(keep_mask), ranks.compress(keep_mask)


@dataclass(frozen=True)
class Grammar:
    terminals: np.ndarray
    lengths: np.ndarray
    rules: np.ndarray
    sequence: np.ndarray

    @classmethod
    def compress(cls, ids: np.ndarray) -> Grammar:
        in_use = np.zeros(ids.max(initial=0) + 1, bool)
        in_use[ids] = True
        terminals = np.flatnonzero(in_use)
        symbol_dtype = np.dtype(
            "<u2" if len(terminals) <= MAX_NARROW_TERMINALS else "<u4"
        )
        sequence = (np.cumsum(in_use) - 1).astype(symbol_dtype).take(ids)
        rules = np.empty((0, 2), symbol_dtype)
        lengths = np.ones(len(terminals), "<u4")
        threshold, gain = np.inf, 1.0
        while len(sequence) > MIN_PAIR_COUNT and (
            threshold > MIN_PAIR_COUNT or gain >= MIN_GAIN
        ):
            candidates, counts = _find_frequent_pairs(
                pairs := _encode_adjacent_pairs(sequence)
            )
            if not len(candidates) or not (
                n_free := np.iinfo(symbol_dtype).max - len(lengths)
            ):
                break
            threshold = FREQUENCY_BAND * min(threshold, counts[-1])
            positions, ranks = _find_non_overlapping_occurrences(
                pairs, selected := candidates[counts >= threshold][-n_free:]
            )
            gain = len(positions) / len(sequence)
            used = np.bincount(ranks, minlength=len(selected)) > 0
            sequence[positions] = (len(lengths) - 1 + np.cumsum(used))[ranks]
            keep_mask = np.ones(len(sequence), bool)
            keep_mask[positions + 1] = False
            new_rules = selected[used].view(symbol_dtype).reshape(-1, 2)
            sequence = sequence.compress(keep_mask)
            rules = np.vstack([rules, new_rules])
            lengths = np.append(lengths, lengths[new_rules].sum(1, "<u4"))
        return cls(terminals.astype("<u4"), lengths[len(terminals) :], rules, sequence)

    def to_bytes(self) -> bytes:
        header = [
            MAGIC,
            self.sequence.itemsize,
            len(self.terminals),
            len(self.rules),
            len(self.sequence),
        ]
        parts = (
            np.array(header, "<u4"),
            self.terminals,
            self.lengths,
            self.rules,
            self.sequence,
        )
        return b"".join(part.tobytes() for part in parts)

    @classmethod
    def from_bytes(cls, shard: bytes) -> Grammar:
        magic, width, n_terminals, n_rules, n_symbols = np.frombuffer(
            shard, "<u4", 5
        ).tolist()
        section_ends = np.cumsum(
            [20, 4 * n_terminals, 4 * n_rules, 2 * width * n_rules, width * n_symbols]
        )
        if magic != MAGIC or section_ends[-1] != len(shard):
            raise ValueError("This is not a whole shard of compressed token ids.")
        _, terminals, lengths, rules, sequence = np.split(
            np.frombuffer(shard, np.uint8), section_ends[:-1]
        )
        symbol_dtype = f"<u{width}"
        return cls(
            terminals.view("<u4"),
            lengths.view("<u4"),
            rules.view(symbol_dtype).reshape(-1, 2),
            sequence.view(symbol_dtype),
        )

    @cached_property
    def _widths(self) -> np.ndarray:
        return np.append(np.ones(len(self.terminals), np.int64), self.lengths)

    @cached_property
    def _offsets(self) -> np.ndarray:
        return lengths_to_offsets(self._widths[self.sequence])

    def read(self, start: int, stop: int) -> np.ndarray:
        """Decode the ids in `[start, stop)`, expanding only the symbols that overlap this range."""
        first = np.searchsorted(self._offsets, start, "right") - 1
        symbols = self.sequence[first : np.searchsorted(self._offsets, stop)].astype(
            np.int64
        )
        base_offset = self._offsets[first]
        n_terminals = len(self.terminals)
        while (is_rule := symbols >= n_terminals).any():
            children = self.rules[symbols[is_rule] - n_terminals]
            symbols = np.repeat(symbols, is_rule + 1)
            symbols[np.repeat(is_rule, is_rule + 1)] = children.ravel()
            offsets = base_offset + lengths_to_offsets(self._widths[symbols])
            first = np.searchsorted(offsets, start, "right") - 1
            symbols = symbols[first : np.searchsorted(offsets, stop)]
            base_offset = offsets[first]
        return self.terminals[symbols]

    def read_all(self) -> np.ndarray:
        """Decode all ids. Each rule is expanded once, bottom-up, and its expansion is copied to every occurrence."""
        expansions = RaggedArray(self.terminals, np.arange(len(self.terminals) + 1))
        rules = self.rules.astype(np.int64)
        while len(rules):
            n_ready = np.append(rules.max(axis=1) >= len(expansions), True).argmax()
            if not n_ready:
                raise ValueError(
                    "A rule refers to a symbol that is not defined before it."
                )
            children = expansions.take(rules[:n_ready].ravel())
            rules = rules[n_ready:]
            bounds = np.append(
                expansions.bounds, len(expansions.values) + children.bounds[2::2]
            )
            expansions = RaggedArray(
                np.append(expansions.values, children.values), bounds
            )
        return expansions.take(self.sequence.astype(np.int64)).values
