"""Exact substring deduplication across a corpus, using suffix arrays over groups of segments.

A *window* is a string of `min_bytes` bytes. Its *anchor* is its minimizer: the position in its prefix with the
lowest hash, so equal windows have their anchors at the same offset. Consecutive windows with the same anchor form a
*segment*, and all of them contain the segment's *core* substring. Equal windows therefore belong to segments with
equal cores, which partitions the corpus into independent groups:

1. Shuffle only the core hashes, to find those that occur more than once. This filters out most of the text.
2. Extract the segments around these cores and deduplicate them, keeping the earliest.
3. Build a suffix array per group to make equal windows adjacent, and keep the earliest occurrence of each.
4. Split hot groups by anchor offset, which lengthens the cores, and repeat steps 2 and 3. At a single offset the
   core is the whole window, so no hot groups remain.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.frames import MAX_HOT_KEYS, aggregate, with_columns, project, union
from riskloom.llm.scratch import scratch_tables
from riskloom.llm.skew import shared_postings, with_saturating_count
from riskloom.llm.suffix_array import suffix_arrays
from riskloom.llm.tables import deduplicate_by_id
from riskloom.llm.tasks import (
    CHUNK_SIZE,
    TEXT_SQL,
    split_batches,
    coalesce_batches_by_bytes,
    align_batches_to_groups,
    map_batches,
    with_arrow_columns,
)
from riskloom.llm.texts import (
    HASH_MULTIPLIER,
    RaggedArray,
    chunk_slices,
    sliding_uint64,
    hash_spans,
    find_runs,
    to_utf8_bytes,
)
from riskloom.workspace import materialize

# A group with at least this many distinct segments is hot, and is split into `FAN_OUT` anchor offset buckets.
HOT_GROUP_THRESHOLD = 32
FAN_OUT = 8
BLOCK_WINDOWS = 1 << 16

# `anchor` is relative to the segment's first byte. A null anchor denotes a marker for `n_windows` windows from `start`.
_SEGMENT_SCHEMA = (
    "doc_id bigint, start int, n_windows int, anchor int, core bigint, bytes binary"
)
_SEGMENT_COLUMNS = [field.split()[0] for field in _SEGMENT_SCHEMA.split(",")]


class _AnchorRuns(NamedTuple):
    """Runs of windows that share an anchor. Positions are offsets into the concatenated bytes of all rows."""

    rows: np.ndarray
    starts: np.ndarray
    n_windows: np.ndarray
    anchors: np.ndarray
    cores: np.ndarray


def _build_marker_rows(
    doc_ids: np.ndarray, starts: np.ndarray, n_windows: np.ndarray
) -> Sequence:
    """Build one marker row, with no byte payload, per run of consecutive windows."""
    run_starts, _ = find_runs(doc_ids, starts - np.cumsum(n_windows) + n_windows)
    return (
        doc_ids[run_starts],
        starts[run_starts],
        np.add.reduceat(n_windows, run_starts),
        *[pa.nulls(len(run_starts))] * 3,
    )


def _remove_spans(
    texts: RaggedArray, starts: np.ndarray, stops: np.ndarray
) -> pa.Array:
    """Remove the given byte spans from the texts. Spans must be in ascending order."""
    boundaries = np.maximum.accumulate(np.column_stack([starts, stops]).ravel())
    run_lengths = np.diff(boundaries, prepend=0, append=len(texts.values))
    n_removed = np.append(0, np.cumsum(run_lengths[1::2]))[
        np.searchsorted(boundaries[1::2], texts.bounds, "right")
    ]
    keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    return RaggedArray(texts.values[keep_mask], texts.bounds - n_removed).to_binary()


def _align_to_char_boundaries(
    data: np.ndarray, positions: np.ndarray, step: int
) -> np.ndarray:
    for _ in range(3):
        is_continuation = (positions < len(data)) & (
            data[np.minimum(positions, len(data) - 1)] >> 6 == 2
        )
        positions = positions + step * is_continuation
    return positions


@dataclass(frozen=True)
class _WindowProcessor:
    """Executor-side operations on fixed-length byte windows."""

    length: int

    @property
    def n_offsets(self) -> int:
        """Number of possible anchor offsets: a power of two that leaves at least a third of the window as the core."""
        return 1 << min(2 * self.length // 3, self.length - 7).bit_length() - 1

    def _anchored(self, texts: RaggedArray) -> Iterator[_AnchorRuns]:
        stops = np.maximum(texts.bounds[1:] - self.length + 1, texts.bounds[:-1])
        for block_start in range(0, len(texts.values) - self.length + 1, BLOCK_WINDOWS):
            block = texts.values[
                block_start : block_start + BLOCK_WINDOWS + self.length - 1
            ]
            n_positions = len(block) - self.length + self.n_offsets
            minimizers = sliding_uint64(block)[
                :n_positions
            ] * HASH_MULTIPLIER >> 32 << 32 | np.arange(n_positions, dtype=np.uint64)
            for bit in range(self.n_offsets.bit_length() - 1):
                minimizers = np.minimum(
                    minimizers[: -(1 << bit)], minimizers[1 << bit :]
                )
            is_boundary = np.ones(len(minimizers) + 1, bool)
            is_boundary[1:-1] = minimizers[1:] != minimizers[:-1]
            is_boundary[
                np.clip(
                    np.append(texts.bounds, stops) - block_start, 0, len(minimizers)
                )
            ] = True
            boundaries = np.flatnonzero(is_boundary)
            rows = (
                np.searchsorted(texts.bounds, block_start + boundaries[:-1], "right")
                - 1
            )
            in_bounds = block_start + boundaries[:-1] < stops[rows]
            starts = boundaries[:-1][in_bounds]
            anchors = minimizers[starts].astype(np.uint32).astype(np.int64)
            cores = hash_spans(
                block, anchors, np.full(len(anchors), self.length - self.n_offsets + 1)
            )
            yield _AnchorRuns(
                rows[in_bounds],
                block_start + starts,
                np.diff(boundaries)[in_bounds],
                block_start + anchors,
                cores.view(np.int64),
            )

    def list_cores(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            for runs in self._anchored(to_utf8_bytes(chunk["text"])):
                yield pa.record_batch(
                    {"owner": chunk["doc_id"].take(runs.rows), "key": runs.cores}
                )

    def cut_pieces(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        """Yield the segments around each document's shared cores, and marker rows for their windows."""
        for chunk in split_batches(batches):
            texts = to_utf8_bytes(chunk["text"])
            shared_cores = chunk["cores"].flatten()
            if not (blocks := list(self._anchored(texts))):
                continue
            runs = _AnchorRuns(*map(np.concatenate, zip(*blocks)))
            shared_indices = np.flatnonzero(pc.is_in(runs.cores, shared_cores))
            for part in chunk_slices(
                runs.n_windows[shared_indices] + self.length, 8 * CHUNK_SIZE
            ):
                rows, starts, n_windows, anchors, cores = (
                    column[shared_indices[part]] for column in runs
                )
                segments = texts.spans(starts, n_windows + self.length - 1)
                location_cols = (
                    chunk["doc_id"].to_numpy()[rows],
                    starts - texts.bounds[rows],
                    n_windows,
                )
                yield *location_cols, anchors - starts, cores, pa.array(
                    segments, pa.binary()
                )
                yield _build_marker_rows(*location_cols)

    def _earliest_windows(self, segments: pa.RecordBatch) -> Sequence:
        data = to_utf8_bytes(segments["bytes"])
        doc_ids, starts, n_windows = (
            segments[name].to_numpy() for name in ("doc_id", "start", "n_windows")
        )
        group_starts, _ = find_runs(segments["core"].to_numpy())
        suffixes = suffix_arrays(
            RaggedArray(data.values, data.bounds[np.append(group_starts, len(data))])
        )
        byte_to_segment = data.rows
        windows = suffixes[
            suffixes < (data.bounds[:-1] + n_windows)[byte_to_segment[suffixes]]
        ]
        window_bytes = sliding_window_view(data.values, self.length)[windows]
        is_run_start = np.append(
            True, (window_bytes[1:] != window_bytes[:-1]).any(axis=1)
        )
        # Equal windows belong to different segments, and a group's segments are in corpus order.
        earliest = np.sort(np.minimum.reduceat(windows, np.flatnonzero(is_run_start)))
        rows = byte_to_segment[earliest]
        return _build_marker_rows(
            doc_ids[rows],
            starts[rows] + earliest - data.bounds[rows],
            np.ones(len(rows), int),
        )

    def settle(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        """Yield markers for the earliest occurrence of each window. Segments of hot groups pass through unresolved."""
        for batch in align_batches_to_groups(
            coalesce_batches_by_bytes(batches), "unit"
        ):
            sizes, segments = batch["n_rows"].to_numpy(), batch.drop_columns(
                ["n_rows", "unit"]
            )
            yield segments.filter(sizes == HOT_GROUP_THRESHOLD).columns
            yield _build_marker_rows(
                *(column.to_numpy()[sizes == 1] for column in segments.columns[:3])
            )
            # Batch groups of similar size together, because the largest determines the number of suffix sort steps.
            by_size = np.argsort(sizes, kind="stable")
            segments = segments.take(
                by_size[(sizes[by_size] > 1) & (sizes[by_size] < HOT_GROUP_THRESHOLD)]
            )
            group_bounds = np.append(
                find_runs(segments["core"].to_numpy())[0], len(segments)
            )
            for groups in chunk_slices(
                np.diff(to_utf8_bytes(segments["bytes"]).bounds[group_bounds]),
                CHUNK_SIZE,
            ):
                yield self._earliest_windows(
                    segments[group_bounds[groups.start] : group_bounds[groups.stop]]
                )

    def remove(
        self, column: pa.Array, marker_starts: pa.Array, signed_counts: pa.Array
    ) -> Sequence:
        """Remove windows marked as shared (positive count) but not as the earliest occurrence (negative count)."""
        texts = to_utf8_bytes(column)
        markers = RaggedArray.from_arrow(marker_starts)
        counts = RaggedArray.from_arrow(signed_counts).values
        range_starts = markers.values + texts.bounds[markers.rows]
        positions = np.append(range_starts, range_starts + np.abs(counts))
        order = np.argsort(positions)
        positions = positions[order]
        depth = np.cumsum(np.sign(np.append(counts, -counts))[order])
        repeated = np.flatnonzero((depth[:-1] > 0) & (positions[1:] > positions[:-1]))
        starts = positions[repeated]
        stops = positions[repeated + 1] + self.length - 1
        is_boundary = np.ones(len(starts) + 1, bool)
        is_boundary[1:-1] = (starts[1:] > stops[:-1]) | np.isin(
            starts[1:], texts.bounds
        )
        starts = starts[is_boundary[:-1]]
        stops = stops[is_boundary[1:]]

        starts_by_doc = RaggedArray(starts, np.searchsorted(starts, texts.bounds))
        doc_offsets = texts.bounds[starts_by_doc.rows]
        spans = pa.StructArray.from_arrays(
            [starts - doc_offsets, stops - doc_offsets], ["start", "stop"]
        )
        aligned_spans = _align_to_char_boundaries(
            texts.values, starts, -1
        ), _align_to_char_boundaries(texts.values, stops, 1)
        deduplicated_text = pc.if_else(
            column.is_null(), None, _remove_spans(texts, *aligned_spans)
        )
        kept_bytes = _remove_spans(texts, starts, stops)
        return (
            deduplicated_text,
            kept_bytes,
            texts.lengths,
            pa.ListArray.from_arrays(starts_by_doc.bounds, spans),
        )


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    """Keep each segment's earliest occurrence. (`doc_id`, `start`) is packed into a decimal for hash aggregation."""
    deduplicated = aggregate(
        segments,
        ["core", "bytes", "n_windows", "anchor"],
        place=f"min(doc_id * {2**32}BD + start)",
    )
    with_start = with_columns(deduplicated, start=f"int(pmod(place, {2**32}))")
    return with_columns(with_start, doc_id=f"(place - start) div {2**32}").select(
        _SEGMENT_COLUMNS
    )


def _group_segments(segments: DataFrame) -> DataFrame:
    """Add group sizes to materialized segments. Rows of each non-hot group are contiguous and in corpus order."""
    hot_groups = aggregate(segments, ["core"], crowd="count(*)").where(
        f"crowd >= {HOT_GROUP_THRESHOLD}"
    )
    hot_keys = F.broadcast(
        hot_groups.orderBy(F.desc("crowd"), "core").limit(MAX_HOT_KEYS)
    )
    salt_sql = f"if(crowd IS NULL, 0, 1 + pmod(hash(doc_id, start), {2**30}))"
    salted = with_columns(segments.join(hot_keys, "core", "left"), salt=salt_sql)
    with_counts = with_saturating_count(
        salted, "core", HOT_GROUP_THRESHOLD, order=["doc_id", "start"]
    )
    return project(
        with_counts,
        *_SEGMENT_COLUMNS,
        "n_rows",
        unit=f"if(n_rows < {HOT_GROUP_THRESHOLD}, core, xxhash64(doc_id, start))",
    )


def _split_by_anchor_offset(
    segments: DataFrame, length: int, n_offsets: int
) -> DataFrame:
    """Split segments so that the anchor offsets of each part's windows fall in one bucket of width `n_offsets`."""
    bucket_starts = f"sequence((anchor - n_windows + 1) div {n_offsets} * {n_offsets}, anchor, {n_offsets})"
    parts = with_columns(segments, least_offset=f"explode({bucket_starts})")
    parts = with_columns(
        parts, skipped=f"int(greatest(anchor - least_offset - {n_offsets - 1}, 0))"
    )
    parts = with_columns(
        parts, n_windows="int(least(n_windows, anchor - least_offset + 1) - skipped)"
    )
    return project(
        parts,
        "doc_id",
        "n_windows",
        start="start + skipped",
        anchor="anchor - skipped",
        core=f"xxhash64(least_offset, substring(bytes, int(anchor - least_offset + 1), {length - n_offsets + 1}))",
        bytes=f"substring(bytes, skipped + 1, n_windows + {length - 1})",
    )


def remove_repeated_spans(docs: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Remove every byte covered by a substring of `min_bytes` bytes that also starts earlier in the corpus.

    Corpus order is by `doc_id`, then by byte offset. Matches may overlap, never cross documents, and are evaluated
    against the original input. Returns the documents with these columns added or replaced:

    - `n_bytes`: the length of the original text in UTF-8.
    - `removed_spans`: the maximal removed spans, as (start, stop) byte offsets into the original text.
    - `kept_bytes`: the remaining bytes. A span can end inside a character, so they may not be valid UTF-8.
    - `text`: the characters that had no bytes removed.

    Null and empty texts have zero bytes and are left unchanged. Rows with a null `doc_id` are dropped, and rows that
    share a `doc_id` are deduplicated, keeping the greatest text. Empty input returns an empty DataFrame.
    """
    if not 8 <= min_bytes <= 10_000:
        raise ValueError("min_bytes must lie between 8 and 10,000.")
    processor = _WindowProcessor(min_bytes)
    texts = project(docs.where("doc_id IS NOT NULL"), text=TEXT_SQL, doc_id="doc_id")
    with scratch_tables(docs.sparkSession) as store:
        shared_cores = project(
            shared_postings(texts, processor.list_cores, 2), doc_id="owner", core="key"
        )
        shared_cores = store(
            aggregate(
                shared_cores.repartition("doc_id"),
                ["doc_id"],
                cores="collect_set(core)",
            )
        )
        candidate_docs = deduplicate_by_id(docs.select("doc_id", "text")).join(
            shared_cores, "doc_id"
        )
        candidate_docs = project(
            candidate_docs, text=TEXT_SQL, doc_id="doc_id", cores="cores"
        )
        segments = store(
            map_batches(candidate_docs, processor.cut_pieces, _SEGMENT_SCHEMA)
        )

        markers, n_offsets = [segments.where("anchor IS NULL")], processor.n_offsets
        unresolved = segments.where("anchor IS NOT NULL")
        while not unresolved.isEmpty():
            result = store(
                map_batches(
                    _group_segments(store(_deduplicate_segments(unresolved))),
                    processor.settle,
                    _SEGMENT_SCHEMA,
                )
            )
            markers.append(
                with_columns(result.where("anchor IS NULL"), n_windows="-n_windows")
            )
            n_offsets = max(n_offsets // FAN_OUT, 1)
            unresolved = _split_by_anchor_offset(
                result.where("anchor IS NOT NULL"), min_bytes, n_offsets
            )
        markers_sql = "collect_list(struct(start, n_windows))"
        markers_by_doc = materialize(
            aggregate(
                union(markers).repartition("doc_id"),
                ["doc_id"],
                removed_spans=markers_sql,
            )
        )

    return with_arrow_columns(
        deduplicate_by_id(docs)
        .drop("removed_spans")
        .join(markers_by_doc, "doc_id", "left"),
        ["make_valid_utf8(text)", "removed_spans.start", "removed_spans.n_windows"],
        processor.remove,
        "text string, kept_bytes binary, n_bytes bigint, removed_spans array<struct<start bigint, stop bigint>>",
    )
