"""A BM25 inverted index that uses block-max WAND to find every entry meeting a score threshold.

The search follows Ding and Suel (SIGIR 2011), with blocks defined as ranges of entry IDs as in Dimopoulos et al.
(SIGIR 2013). A query has one cursor per term. With cursors sorted by entry, the pivot is the first at which the
cumulative upper bound reaches the threshold, so no earlier entry can qualify. The pivot then skips all blocks whose
tighter bounds are below the threshold. An entry is scored only when the cursors are aligned on it.

The search is vectorized across queries, with one row of the cursor matrix per query.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from riskloom.llm.texts import RaggedArray, lengths_to_offsets, distinct, concat_ranges

K1 = 1.2
B = 0.75
# Scores are quantized to integers. An entry queried with itself scores this value, or slightly more due to rounding.
SCORE_SCALE = 1 << 14
MIN_BLOCK_ENTRIES = 4
MAX_BLOCK_TABLE_CELLS = 1 << 24
WORKING_CELLS = 1 << 21


@dataclass(frozen=True)
class Vocabulary:
    """Maps word hashes to term IDs using a hash table with linear probing. The last ID means out of vocabulary."""

    hashes: np.ndarray
    slots: np.ndarray
    shift: int

    @classmethod
    def of(cls, words: np.ndarray) -> Vocabulary:
        hashes, _ = distinct(words)
        bits = len(hashes).bit_length() + 4
        term_ids = np.arange(len(hashes))
        slots = np.full((1 << bits) + len(hashes), len(hashes), np.int32)
        slots[
            np.maximum.accumulate((hashes >> 64 - bits).view(np.int64) - term_ids)
            + term_ids
        ] = term_ids
        return cls(np.append(hashes, np.uint64(0)), slots, 64 - bits)

    def __len__(self) -> int:
        return len(self.hashes) - 1

    def numbers(self, words: np.ndarray) -> np.ndarray:
        slot_indices = (words >> self.shift).view(np.int64)
        term_ids = self.slots[slot_indices]
        collisions = np.flatnonzero(
            (term_ids < len(self)) & (self.hashes[term_ids] != words)
        )
        while len(collisions):
            slot_indices[collisions] += 1
            term_ids[collisions] = probed_ids = self.slots[slot_indices[collisions]]
            collisions = collisions[
                (probed_ids < len(self))
                & (self.hashes[probed_ids] != words[collisions])
            ]
        return term_ids


class Bm25Index:
    """Inverted index over entries given as word hashes. Scores are normalized by each entry's score against itself."""

    def __init__(self, entries: RaggedArray):
        self.vocabulary = Vocabulary.of(entries.values)
        self.n_entries = len(entries)
        n_terms = len(self.vocabulary) + 1
        stride = self.n_entries + 1
        keys, term_freqs = distinct(
            self.vocabulary.numbers(entries.values).astype(np.int64) * stride
            + entries.rows
        )
        terms, entry_ids = np.divmod(keys, stride)
        doc_freqs = np.bincount(terms, minlength=n_terms)[terms]
        relative_length = (
            entries.lengths[entry_ids] * self.n_entries / max(len(entries.values), 1)
        )
        weights = np.log1p((self.n_entries - doc_freqs + 0.5) / (doc_freqs + 0.5))
        weights *= (
            term_freqs * (K1 + 1) / (term_freqs + K1 * (1 - B + B * relative_length))
        )
        impacts = np.ceil(
            SCORE_SCALE * weights / np.bincount(entry_ids, weights)[entry_ids]
        ).astype(np.int32)

        self._block_entries = max(
            MIN_BLOCK_ENTRIES, -(-n_terms * self.n_entries // MAX_BLOCK_TABLE_CELLS)
        )
        self._block_max = np.zeros(
            (n_terms, self.n_entries // self._block_entries + 1), np.int16
        )
        np.maximum.at(
            self._block_max, (terms, entry_ids // self._block_entries), impacts
        )

        # Every posting list ends with a sentinel. A cursor is an index into the postings sorted by entry ID.
        keys = np.append(keys, np.arange(n_terms) * stride + self.n_entries)
        entry_order = np.argsort(keys % stride, kind="stable")
        terms, self._entry = np.divmod(keys[entry_order], stride)
        self._impact = np.append(impacts, np.zeros(n_terms, np.int32))[entry_order]
        self._bound = self._block_max.max(axis=1).astype(np.int32)[terms]
        self._list_key = terms * stride
        self._cursor_at = np.argsort(keys[entry_order]).astype(np.int32)
        self._keys = np.sort(keys)
        self._first_cursor = self._cursor_at[
            np.searchsorted(self._keys, np.arange(n_terms) * stride)
        ]

    def _live_starts(self, terms: np.ndarray, threshold: int) -> np.ndarray:
        """For each query and block, return the first entry of the next block whose upper bound meets the threshold."""
        bounds = np.zeros((len(terms), self._block_max.shape[1]), np.int32)
        for column in terms.T:
            bounds += self._block_max[column]
        starts = np.where(
            bounds >= threshold,
            np.arange(bounds.shape[1]) * self._block_entries,
            self.n_entries,
        )
        return np.minimum.accumulate(starts[:, ::-1], axis=1)[:, ::-1]

    def _wand(self, terms: np.ndarray, threshold: int) -> np.ndarray:
        live_starts = self._live_starts(terms, threshold)
        hits = [np.empty((3, 0), np.int64)]
        queries = np.flatnonzero(live_starts[:, 0] < self.n_entries)
        cursors = self._first_cursor[terms[queries]]
        while len(queries):
            cursors.sort(axis=1)
            meets_threshold = (
                np.cumsum(self._bound[cursors], axis=1, dtype=np.int32) >= threshold
            )
            pivots = self._entry[
                cursors[np.arange(len(queries)), meets_threshold.argmax(axis=1)]
            ]
            targets = np.maximum(
                pivots, live_starts[queries, pivots // self._block_entries]
            )
            is_active = meets_threshold[:, -1] & (targets < self.n_entries)
            queries = queries[is_active]
            cursors = cursors[is_active]
            targets = targets[is_active]

            entries = self._entry[cursors]
            aligned = np.flatnonzero(entries[:, 0] == targets)
            scores = (
                self._impact[cursors[aligned]]
                * (entries[aligned] == targets[aligned, None])
            ).sum(axis=1)
            hits.append(
                np.stack([queries[aligned], targets[aligned], scores])[
                    :, scores >= threshold
                ]
            )
            targets[aligned] += 1
            lagging = np.nonzero(entries < targets[:, None])
            seek_keys = self._list_key[cursors[lagging]] + targets[lagging[0]]
            cursors[lagging] = self._cursor_at[np.searchsorted(self._keys, seek_keys)]
        return np.hstack(hits)

    def search(
        self, queries: RaggedArray, min_score: float
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return all (query, entry, score) hits scoring at least `min_score`. Queries are given as term IDs."""
        in_vocab = queries.where(queries.values < len(self.vocabulary))
        pairs, _ = distinct(in_vocab.rows << 32 | in_vocab.values)
        query_terms = RaggedArray(
            pairs & 0xFFFFFFFF,
            lengths_to_offsets(np.bincount(pairs >> 32, minlength=len(queries))),
        )
        width = query_terms.lengths.max(initial=1)
        hits = [np.empty((3, 0), np.int64)]
        batch_size = max(WORKING_CELLS // max(width, self._block_max.shape[1]), 1)
        for start in range(0, len(queries), batch_size):
            batch = query_terms.take(
                np.arange(start, min(start + batch_size, len(queries)))
            )
            terms = np.full((len(batch), width), len(self.vocabulary))
            terms[batch.rows, concat_ranges(0, batch.lengths)] = batch.values
            hits.append(
                self._wand(terms, max(int(np.ceil(min_score * SCORE_SCALE)), 1))
                + [[start], [0], [0]]
            )
        query_ids, entries, scores = np.hstack(hits)
        return query_ids, entries, scores / SCORE_SCALE
