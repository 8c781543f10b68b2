"""A cache of token ids by word, to avoid tokenizing every occurrence of the same word."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from riskloom.llm.texts import (
    RaggedArray,
    lengths_to_offsets,
    hash_spans,
    concat_ranges,
)


class WordCache:
    """A fixed-size, direct-mapped cache keyed by 64-bit word hash. A slot collision evicts the older word."""

    def __init__(
        self,
        encode_words: Callable[[list[bytes]], RaggedArray],
        slot_bits: int = 22,
        pool_ids: int = 1 << 23,
    ):
        self._encode_words = encode_words
        self._shift = 64 - slot_bits
        self._slots = np.zeros(
            1 << slot_bits,
            [("hash", np.uint64), ("start", np.int32), ("count", np.int32)],
        )
        self._pool = np.empty(pool_ids, np.int32)
        self._n_pooled = 0

    def encode(
        self, texts: RaggedArray, starts: RaggedArray, lengths: np.ndarray
    ) -> RaggedArray:
        """Return the concatenated token ids of each text's words, given their byte offsets and lengths."""
        hashes = hash_spans(texts.values, starts.values, lengths)
        slot_indices = (hashes >> self._shift).view(np.int64)
        entries = self._slots.take(slot_indices)
        misses = np.flatnonzero(entries["hash"] != hashes)
        _, first_indices, inverse = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        unique_misses = misses[first_indices]
        encoded = self._encode_words(
            texts.spans(starts.values[unique_misses], lengths[unique_misses])
        )

        new_entries = np.empty(len(unique_misses), self._slots.dtype)
        new_entries["hash"], new_entries["count"] = (
            hashes[unique_misses],
            encoded.lengths,
        )
        new_entries["start"] = self._n_pooled + encoded.bounds[:-1]
        self._slots[slot_indices[unique_misses]], entries[misses] = (
            new_entries,
            new_entries[inverse],
        )
        pool = self._pool
        end_offset = self._n_pooled + len(encoded.values)
        if end_offset <= len(pool):
            pool[self._n_pooled : end_offset], self._n_pooled = (
                encoded.values,
                end_offset,
            )
        else:
            pool, self._n_pooled = np.append(pool[: self._n_pooled], encoded.values), 0
            self._slots[:] = 0
        counts = entries["count"].astype(np.int64)
        return RaggedArray(
            pool.take(concat_ranges(entries["start"], counts)),
            lengths_to_offsets(counts)[starts.bounds],
        )
