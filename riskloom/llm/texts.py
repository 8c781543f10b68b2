"""Vectorized word splitting and hashing for batches of documents stored as flat byte arrays."""

from __future__ import annotations

import itertools
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = b" \t\n\v\f\r"
PUNCTUATION = string.punctuation.encode()

# Lookup tables from byte to character class. A word is a run of bytes of the same class; class 0 marks delimiters.
NON_WHITE_SPACE_CLASSES = bytes(byte not in WHITE_SPACE for byte in range(256))
ALPHANUMERIC_CLASSES = bytes(
    byte > 32 and byte not in PUNCTUATION for byte in range(256)
)
WORD_AND_PUNCTUATION_CLASSES = bytes(
    2 if byte in PUNCTUATION else byte not in WHITE_SPACE for byte in range(256)
)

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([2 ** (8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hashes into one order-sensitive hash."""
    return mix64(first * HASH_MULTIPLIER + second)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.append(0, np.cumsum(lengths, dtype=np.int64))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run in which all keys are constant."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = keys[0][1:] != keys[0][:-1]
    for key in keys[1:]:
        is_boundary[1:-1] |= key[1:] != key[:-1]
    offsets = is_boundary.nonzero()[0]
    return offsets[:-1], offsets[1:] - offsets[:-1]


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order, along with their counts."""
    values = np.sort(values)
    starts, counts = find_runs(values)
    return values[starts], counts


def chunk_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most `max_size`. An oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


@dataclass(frozen=True)
class RaggedArray:
    """A numeric array with variable-length rows: row i is `values[bounds[i]:bounds[i + 1]]`."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, rows: Sequence[Sequence[int]], dtype: type) -> RaggedArray:
        offsets = lengths_to_offsets(np.fromiter(map(len, rows), np.int64, len(rows)))
        return cls(
            np.fromiter(itertools.chain.from_iterable(rows), dtype, offsets[-1]),
            offsets,
        )

    @classmethod
    def from_arrow(cls, column: pa.Array) -> RaggedArray:
        return cls(column.flatten().to_numpy(), cls.bounds_in(column))

    @staticmethod
    def bounds_in(column: pa.Array) -> np.ndarray:
        """Return the row offsets of an Arrow list column, treating nulls as empty lists."""
        return lengths_to_offsets(column.value_lengths().fill_null(0).to_numpy())

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:stop]
            for start, stop in zip(self.bounds[:-1], self.bounds[1:])
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def rows(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def take(self, row_indices: np.ndarray) -> RaggedArray:
        starts = self.bounds[row_indices]
        lengths = self.bounds[row_indices + 1] - starts
        return RaggedArray(
            self.values[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter the values with a boolean mask, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.bounds))

    def spans(self, starts: np.ndarray, lengths: np.ndarray) -> list[bytes]:
        """Return the given byte ranges of the values buffer."""
        raw_bytes = self.values.tobytes()
        return [
            raw_bytes[start:stop]
            for start, stop in zip(starts.tolist(), (starts + lengths).tolist())
        ]

    def to_arrow(self) -> pa.Array:
        return pa.ListArray.from_arrays(
            pa.array(self.bounds, pa.int32()), pa.array(self.values)
        )

    def to_binary(self) -> pa.Array:
        """Return an Arrow binary array containing the raw bytes of each row."""
        buffers = [
            None,
            pa.py_buffer(self.bounds * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )


def to_utf8_bytes(texts: pa.Array) -> RaggedArray:
    """Return the bytes of a string or binary column, treating nulls as empty."""
    _, offsets_buffer, data_buffer = (
        binary := texts.cast(pa.large_binary()).fill_null(b"")
    ).buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return RaggedArray(
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the 8-byte window at each position as a little-endian uint64, zero-padded past the end."""
    padded = np.append(data, np.zeros(8, np.uint8))
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of the full contents of each byte span."""
    windows = sliding_uint64(data)
    hashes = (
        mix64(windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * HASH_MULTIPLIER
    )
    long_spans = np.flatnonzero(lengths > 8)
    n_extra_blocks = (lengths[long_spans] - 1) >> 3
    span_indices = np.repeat(long_spans, n_extra_blocks)
    offsets = 8 * concat_ranges(1, n_extra_blocks)
    extra_blocks = (
        windows[starts[span_indices] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_indices] - offsets, 8)]
    )
    np.add.at(
        hashes,
        span_indices,
        combine_hashes(offsets.astype(np.uint64), mix64(extra_blocks)),
    )
    return hashes


def word_spans(
    texts: RaggedArray, class_table: bytes, split_points: np.ndarray | int = 0
) -> tuple[RaggedArray, np.ndarray]:
    """Return the byte offsets of the words in each text, and all word lengths. `split_points` force word boundaries."""
    byte_classes = np.frombuffer(
        texts.values.tobytes().translate(class_table), np.uint8
    )
    is_boundary = np.empty(len(byte_classes) + 1, bool)
    is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_boundary[texts.bounds] = is_boundary[split_points] = True
    in_word = byte_classes != 0
    starts = np.flatnonzero(is_boundary[:-1] & in_word)
    last_indices = np.flatnonzero(is_boundary[1:] & in_word)
    return (
        RaggedArray(starts, np.searchsorted(starts, texts.bounds)),
        last_indices + 1 - starts,
    )


def hash_words(texts: RaggedArray, class_table: bytes) -> RaggedArray:
    starts, lengths = word_spans(texts, class_table)
    return RaggedArray(hash_spans(texts.values, starts.values, lengths), starts.bounds)


def normalize_texts(texts: pa.Array) -> RaggedArray:
    """Lowercase the texts and replace typographic quotes, dashes, spaces and similar symbols with ASCII spaces."""
    lowercased = to_utf8_bytes(pc.utf8_lower(texts))
    data = lowercased.values.copy()
    # UTF-8 prefixes and byte widths for Latin-1 symbols, general punctuation and CJK punctuation.
    for prefix, width in ((b"\xc2", 2), (b"\xe2\x80", 3), (b"\xe3\x80", 3)):
        starts = np.flatnonzero(data == prefix[0])
        starts = starts[data[starts + len(prefix) - 1] == prefix[-1]]
        data[starts[:, None] + np.arange(width)] = ord(" ")
    return RaggedArray(data, lowercased.bounds)


def hash_ngrams(word_hashes: RaggedArray, ngram_size: int) -> RaggedArray:
    """Return the hashes of all word n-grams in each row."""
    n_windows = max(len(word_hashes.values) - ngram_size + 1, 0)
    hashes = word_hashes.values[:n_windows]
    for offset in range(1, ngram_size):
        hashes = combine_hashes(hashes, word_hashes.values[offset : offset + n_windows])
    lengths = np.maximum(word_hashes.lengths - ngram_size + 1, 0)
    return RaggedArray(
        hashes[concat_ranges(word_hashes.bounds[:-1], lengths)],
        lengths_to_offsets(lengths),
    )
