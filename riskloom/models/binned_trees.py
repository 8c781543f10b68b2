"""Histogram-based training of many shallow tree ensembles in shared passes over binned rows.

The algorithm follows Spark ML: features are binned at sampled quantiles, and trees grow level by level from
histograms over all rows, choosing the split with the largest variance reduction. Here the rows are stored once, in
blocks with one byte per feature, and bootstrap counts are derived from each row's id. This avoids per-row, per-tree
state and makes the trees independent of partitioning. Forests that differ only in their held-out fold share one
copy of the rows and most of the histogram aggregation.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskloom.frames import with_columns, project
from riskloom.functions.literals import is_in
from riskloom.functions.vectors import (
    MAX_DIRECT_SUM_TASKS,
    coalesce_batches_by_rows,
    pack,
    group_indices_by_key,
    to_numpy,
    unpack,
)
from riskloom.models.base import FitRequest, fold_column
from riskloom.operators.designs import Design
from riskloom.operators.sampling import sample_vectors
from riskloom.workspace import materialize

BINS = 32
MAX_DEPTH = 6
BINNING_SAMPLE_ROWS = 12_500
BLOCK_ROWS = 1 << 16
BLOCKS_PER_TASK = 32
# Boosting checkpoints the row margins at this interval. Trees added since the last checkpoint are applied in each pass.
TREES_PER_REWRITE = 10
# Small enough that the forest bitmask and a bin index over the union of the forests' bin edges each fit in a byte.
FORESTS_PER_GROUP = 6

# A row's count and response are packed into one double (an "entry"), so a single sum aggregates both. These units
# keep the sums exact within a block.
_COUNT_UNIT = 2.0**20
_RESPONSE_UNIT = 2.0**-15

_DRAW_BITS = 12
_POISSON_CDF = np.cumsum([1 / (math.e * math.factorial(count)) for count in range(12)])
_BOOTSTRAP_COUNTS = np.searchsorted(
    _POISSON_CDF, (np.arange(2**_DRAW_BITS) + 0.5) / 2**_DRAW_BITS
).astype(float)

_BLOCK_SCHEMA = "subset bigint, block binary"
_TREE_BLOCK_SCHEMA = "subset bigint, fit bigint, tree bigint, block binary"


@dataclass(frozen=True)
class Binning:
    """Per-feature upper edges of all bins but the last; None for a categorical feature, binned as its code plus 1."""

    cuts: tuple[np.ndarray | None, ...]

    @classmethod
    def of(cls, sample: np.ndarray, n_categories: Sequence[int]) -> Binning:
        def find_edges(column: np.ndarray) -> np.ndarray:
            values, counts = np.unique(column, return_counts=True)
            lower_indices = np.arange(len(values) - 1)
            if len(values) > BINS:
                quantile_indices = np.searchsorted(
                    counts.cumsum(), np.arange(1, BINS) * len(column) / BINS
                )
                lower_indices = np.unique(np.minimum(quantile_indices, len(values) - 2))
            return (values[lower_indices] + values[lower_indices + 1]) / 2

        arities = n_categories or [0] * sample.shape[1]
        return cls(
            tuple(
                None if 0 < arity < BINS else find_edges(column)
                for column, arity in zip(sample.T, arities)
            )
        )

    def bins(self, features: np.ndarray) -> np.ndarray:
        """Return bin indices with shape (n_features, n_rows)."""
        if not np.isfinite(features).all():
            raise ValueError("Trees take no missing or infinite features.")
        columns = [
            x + 1 if edges is None else np.searchsorted(edges, x)
            for x, edges in zip(features.T, self.cuts)
        ]
        return np.array(columns, dtype=np.uint8)


def _is_in_bitmask(bins: np.ndarray, bitmask: int) -> np.ndarray:
    if bitmask & (bitmask + 1) == 0:
        return bins < bitmask.bit_length()
    return reduce(
        np.logical_or,
        (bins == bit for bit in range(bitmask.bit_length()) if bitmask >> bit & 1),
    )


def _unpack_counts_and_sums(totals: np.ndarray) -> np.ndarray:
    counts = np.rint(totals / _COUNT_UNIT)
    return np.array([counts, totals - counts * _COUNT_UNIT])


class Ensemble:
    """A tree ensemble in training, with nodes in heap order. A row goes left if its bin's bit is set in `left_bins`."""

    def __init__(
        self,
        binning: Binning,
        is_boosted: bool,
        trees: int,
        depth: int,
        seed: int,
        min_leaf=1,
        rate=1.0,
    ):
        self.binning = binning
        self.is_boosted = is_boosted
        self.depth = depth
        self.min_leaf = min_leaf
        self.weights = np.append(1.0, np.full(trees - 1, rate))
        shape = (trees, 2 ** (depth + 1))
        n_features = len(binning.cuts)
        self.feature = np.zeros(shape, np.int32)
        self.left_bins = np.zeros(shape, np.uint32)
        self.value = np.zeros(shape)
        self._seed = seed % 2**64
        self._n_tried = n_features if is_boosted else math.ceil(math.sqrt(n_features))

    def open_nodes(self, tree: int, level: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the active nodes at this level and the candidate split features of each."""
        nodes = np.arange(2**level, 2 ** (level + 1))
        nodes = nodes[self.left_bins[tree, nodes // 2] != 0] if level else nodes
        draws = np.random.default_rng([self._seed, tree, level + 1]).random(
            (len(nodes), len(self.binning.cuts))
        )
        return nodes, np.sort(np.argsort(draws)[:, : self._n_tried])

    def _members(
        self, tree: int, level: int, bins: np.ndarray, root_mask: np.ndarray
    ) -> dict[int, np.ndarray]:
        """Return a row mask for each node at this level and each leaf above it."""
        row_masks = {1: root_mask}
        splits = zip(
            self.feature[tree].tolist(), self.left_bins[tree, : 2**level].tolist()
        )
        for node, (feature, left_bins) in enumerate(splits):
            if left_bins:
                row_masks[2 * node] = row_masks[node] & _is_in_bitmask(
                    bins[feature], left_bins
                )
                row_masks[2 * node + 1] = row_masks.pop(node) ^ row_masks[2 * node]
        return row_masks

    def advanced(
        self, margins: np.ndarray, trees: range, bins: np.ndarray
    ) -> np.ndarray:
        """Return the margins plus the weighted predictions of the given trees."""
        for tree in range(trees.start, min(trees.stop, len(self.weights))):
            row_masks = self._members(
                tree, self.depth, bins, np.ones(len(margins), bool)
            )
            leaves = sum(
                mask.view(np.uint8) * np.uint8(node) for node, mask in row_masks.items()
            )
            margins = margins + (self.weights[tree] * self.value[tree]).astype(
                margins.dtype
            ).take(leaves)
        return margins

    def bootstrap_counts(self, tree: int, hashes: np.ndarray) -> np.ndarray:
        multiplier = np.random.default_rng([self._seed, tree, 0]).integers(
            2**64, dtype=np.uint64
        ) | np.uint64(1)
        draws = hashes.view(np.uint64) * multiplier
        draws >>= np.uint64(64 - _DRAW_BITS)
        return _BOOTSTRAP_COUNTS.take(draws.view(np.int64), mode="wrap")

    def histograms(
        self, tree: int, level: int, bins: np.ndarray, entries: np.ndarray
    ) -> np.ndarray:
        """Return row counts and response sums by node, candidate feature and bin."""
        (nodes, candidates), row_masks = self.open_nodes(tree, level), self._members(
            tree, level, bins, entries > 0
        )
        totals = np.empty((*candidates.shape, BINS))
        for node, features, node_totals in zip(
            nodes.tolist(), candidates.tolist(), totals
        ):
            (rows,) = row_masks[node].nonzero()
            node_entries = entries.take(rows, mode="wrap")
            for i, feature in enumerate(features):
                node_totals[i] = np.bincount(
                    bins[feature].take(rows, mode="wrap"), node_entries, BINS
                )
        return _unpack_counts_and_sums(totals)

    def best_splits(
        self, tree: int, level: int, histograms: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the nodes, their best features, left-bin masks (0 if no gain), and node and child mean responses."""
        (nodes, candidates), (counts, sums) = self.open_nodes(tree, level), histograms
        is_categorical = np.array([edges is None for edges in self.binning.cuts])[
            candidates, np.newaxis
        ]
        # The optimal categorical split is a threshold on the categories sorted by mean response (Fisher, 1958).
        means = np.divide(
            sums, counts, out=np.full(sums.shape, np.inf), where=counts > 0
        )
        order = np.argsort(np.where(is_categorical, means, 0), kind="stable")
        left_stats = np.take_along_axis(histograms, order[np.newaxis], -1).cumsum(-1)
        parent_stats = np.broadcast_to(left_stats[..., -1:], left_stats.shape)
        sizes, totals = np.stack(
            [parent_stats, left_stats, parent_stats - left_stats], axis=1
        )
        means = totals / np.maximum(sizes, 1)
        gains = np.where(
            sizes.min(axis=0) >= self.min_leaf,
            sizes[1] * sizes[2] * (means[1] - means[2]) ** 2,
            0,
        )
        best = np.arange(len(nodes)), *np.divmod(
            gains.reshape(len(nodes), self._n_tried * BINS).argmax(axis=1), BINS
        )
        left_bins = np.where(gains[best] > 0, (1 << order).cumsum(-1)[best], 0)
        return (
            nodes,
            candidates[best[:2]],
            left_bins,
            np.array([node_means[best] for node_means in means]),
        )

    def split(
        self,
        tree: int,
        nodes: np.ndarray,
        feature: np.ndarray,
        left: np.ndarray,
        means: np.ndarray,
    ) -> None:
        self.feature[tree, nodes], self.left_bins[tree, nodes] = feature, left
        self.value[tree, np.array([nodes, 2 * nodes, 2 * nodes + 1])] = means


@dataclass(frozen=True)
class _BoostingSubset:
    """A trial's training rows excluding the held-out fold, and the boosted ensembles fitted on them."""

    trial: str
    held_out: int | None
    fits: Sequence[Ensemble]

    def columns(
        self,
        features: np.ndarray,
        targets: np.ndarray,
        folds: np.ndarray,
        hashes: np.ndarray,
    ) -> list:
        train_mask = folds != self.held_out
        return [
            self.fits[0].binning.bins(features[train_mask]),
            targets[train_mask],
            hashes[train_mask],
        ]

    def block(self, bins: np.ndarray, targets: np.ndarray, _: np.ndarray) -> bytes:
        """Serialize the bins, the targets and each ensemble's initial row margins."""
        return pack(
            bins,
            targets.astype(np.int8),
            np.zeros((len(self.fits), len(targets)), np.float32),
        )


class _ForestGroup:
    """A trial's training rows, and forests that share hyperparameters but each hold out a different fold, or none.

    These forests use the same bootstrap counts and candidate features, so a row usually reaches the same node in
    all of them. Each row is therefore aggregated once per node it reaches, keyed by the set of forests that route it
    there and by its bin over the union of their bin edges. Each forest's histogram is rolled up from those cells.
    """

    def __init__(
        self, trial: str, held_out: Sequence[int | None], fits: Sequence[Ensemble]
    ):
        self.trial = trial
        self.held_out = held_out
        self.fits = fits
        feature_edges = list(zip(*(ensemble.binning.cuts for ensemble in fits)))
        self.binning = Binning(
            tuple(
                None if e[0] is None else np.unique(np.concatenate(e))
                for e in feature_edges
            )
        )
        # Per-feature lookup table from each shared bin to the corresponding bin in each forest.
        self.own_bins = [
            np.column_stack(
                [
                    (
                        np.arange(BINS)
                        if e is None
                        else e.searchsorted([*shared_edges, np.inf])
                    )
                    for e in edges
                ]
            )
            for edges, shared_edges in zip(feature_edges, self.binning.cuts)
        ]

    def columns(
        self,
        features: np.ndarray,
        targets: np.ndarray,
        folds: np.ndarray,
        hashes: np.ndarray,
    ) -> list:
        forest_masks = np.packbits(
            [folds != fold for fold in self.held_out], axis=0, bitorder="little"
        )[0]
        return [self.binning.bins(features), targets, hashes, forest_masks]

    def block(
        self,
        bins: np.ndarray,
        targets: np.ndarray,
        hashes: np.ndarray,
        forest_masks: np.ndarray,
    ) -> bytes:
        """Serialize each row's bins, target, hash and bitmask of the forests that train on it."""
        return pack(bins, targets.astype(np.int8), hashes, forest_masks)

    def growing(self, level: int) -> range:
        return range(len(self.fits[0].weights) if level < self.fits[0].depth else 0)

    def shared_bits(self, place: int, feature: int, left_bins: int) -> int:
        """Convert a left-bin mask of the forest at index `place` to a mask over the shared bins."""
        if self.binning.cuts[feature] is None:
            return left_bins
        return (
            1
            << int(
                self.own_bins[feature][:, place].searchsorted(left_bins.bit_length())
            )
        ) - 1


class _SharedLevel:
    """One level of the same tree across all forests in a group. Sets of forests are stored as one-byte bitmasks."""

    def __init__(self, group: _ForestGroup, tree: int, level: int):
        self._first_node = 2**level
        self._open = [ensemble.open_nodes(tree, level) for ensemble in group.fits]
        self._splits = defaultdict(lambda: defaultdict(int))
        self._tried = defaultdict(set)
        for fit_idx, (ensemble, (nodes, candidates)) in enumerate(
            zip(group.fits, self._open)
        ):
            for node in np.flatnonzero(ensemble.left_bins[tree, : 2**level]).tolist():
                feature = int(ensemble.feature[tree, node])
                left_bins = int(ensemble.left_bins[tree, node])
                self._splits[node][
                    feature, group.shared_bits(fit_idx, feature, left_bins)
                ] |= (1 << fit_idx)
            for node, features in zip(nodes.tolist(), candidates.tolist()):
                self._tried[node].update(features)

    def _members(
        self, node: int, bins: np.ndarray, forest_masks: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each active node in this subtree, with a per-row bitmask of the forests that route the row to it."""
        if node in self._tried:
            yield node, forest_masks
        elif splits := self._splits.get(node):
            routed = (
                _is_in_bitmask(bins[feat], bits).view(np.uint8) * mask
                for (feat, bits), mask in splits.items()
            )
            left_masks = forest_masks & reduce(np.bitwise_or, routed)
            yield from self._members(2 * node, bins, left_masks)
            yield from self._members(
                2 * node + 1, bins, (forest_masks & sum(splits.values())) ^ left_masks
            )

    def histograms(self, block: _ForestBlock, counts: np.ndarray) -> list[np.ndarray]:
        """Return each forest's histograms, equivalent to `Ensemble.histograms` on that forest's rows and bins."""
        entries = counts * block.entries
        totals = np.empty((len(self._open), self._first_node, len(block.bins), BINS))
        for node, masks in self._members(
            1, block.bins, block.forests * (counts > 0).view(np.uint8)
        ):
            (rows,) = (masks != 0).nonzero()
            node_entries = entries.take(rows, mode="wrap")
            node_masks = masks.take(rows, mode="wrap").astype(np.uint16)
            for feature in self._tried[node]:
                totals[:, node - self._first_node, feature] = block.totals(
                    feature, rows, node_masks, node_entries
                )
        return [
            _unpack_counts_and_sums(
                forest_totals[nodes[:, np.newaxis] - self._first_node, candidates]
            )
            for forest_totals, (nodes, candidates) in zip(totals, self._open)
        ]


class _ForestBlock:
    """A block of a group's rows, laid out for aggregation by shared bin and forest bitmask."""

    def __init__(
        self,
        group: _ForestGroup,
        bins: np.ndarray,
        targets: np.ndarray,
        forest_masks: np.ndarray,
    ):
        self.bins = bins
        self.forests = forest_masks
        self.entries = targets + _COUNT_UNIT
        fit_ids = np.arange(len(group.fits))
        self._first_cells = bins.astype(np.uint16) << len(fit_ids)
        self._in_set = (
            np.arange(2 ** len(fit_ids))[:, np.newaxis] >> fit_ids & 1
        ).astype(float)
        self._slots = [
            lut[: last + 1] + BINS * fit_ids
            for lut, last in zip(group.own_bins, bins.max(axis=1).tolist())
        ]

    def totals(
        self, feature: int, rows: np.ndarray, masks: np.ndarray, entries: np.ndarray
    ) -> np.ndarray:
        """Sum the given rows' packed entries by forest and by that forest's bin for the feature."""
        slots, (n_masks, n_forests) = self._slots[feature], self._in_set.shape
        cells = np.bincount(
            self._first_cells[feature].take(rows, mode="wrap") | masks,
            entries,
            len(slots) * n_masks,
        )
        forest_totals = cells.reshape(-1, n_masks) @ self._in_set
        return np.bincount(
            slots.ravel(), forest_totals.ravel(), n_forests * BINS
        ).reshape(n_forests, BINS)


def _to_blocks(
    subsets: Sequence[_BoostingSubset | _ForestGroup], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffers = defaultdict(list)

    def pop_block(subset_idx: int) -> pa.RecordBatch:
        columns = [
            np.concatenate(chunks, axis=-1) for chunks in zip(*buffers[subset_idx])
        ]
        buffers[subset_idx] = [[column[..., BLOCK_ROWS:].copy() for column in columns]]
        block = subsets[subset_idx].block(
            *(column[..., :BLOCK_ROWS] for column in columns)
        )
        return pa.record_batch(
            {"subset": [subset_idx], "block": [block], "first_hash": columns[2][:1]}
        )

    def flush_blocks(min_rows: int) -> Iterator[pa.RecordBatch]:
        for subset_idx in buffers:
            while (
                sum(len(targets) for _, targets, *_ in buffers[subset_idx]) >= min_rows
            ):
                yield pop_block(subset_idx)

    for batch in coalesce_batches_by_rows(batches):
        for trial, rows in group_indices_by_key(batch["trial"]):
            examples = [to_numpy(column.take(rows)) for column in batch.columns[1:]]
            for subset_idx, subset in enumerate(subsets):
                if subset.trial == trial:
                    buffers[subset_idx].append(subset.columns(*examples))
        yield from flush_blocks(BLOCK_ROWS)
    yield from flush_blocks(1)


@dataclass(frozen=True)
class _LevelPass:
    """A pass that adds one `level` to the given `trees`. The checkpointed margins exclude the `unwritten` trees."""

    subsets: Sequence[_BoostingSubset | _ForestGroup]
    trees: range
    unwritten: range
    level: int = 0

    def _entries(
        self,
        ensemble: Ensemble,
        place: int,
        bins: np.ndarray,
        targets: np.ndarray,
        margins: np.ndarray,
    ) -> Iterator:
        """Yield each of the ensemble's trees in this pass, with the packed row counts and responses."""
        for tree in range(
            self.trees.start, min(self.trees.stop, len(ensemble.weights))
        ):
            responses = signed_targets = 2.0 * targets - 1
            if tree:
                responses = 2 * (
                    signed_targets
                    - np.tanh(ensemble.advanced(margins[place], self.unwritten, bins))
                )
            yield tree, np.rint(
                responses / _RESPONSE_UNIT
            ) * _RESPONSE_UNIT + _COUNT_UNIT

    def tally_boosted(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(float)
        for (subset_idx,), (bins, targets, margins) in _unpack_blocks(batches):
            for fit_idx, ensemble in enumerate(self.subsets[subset_idx].fits):
                if self.level < ensemble.depth:
                    for tree, entries in self._entries(
                        ensemble, fit_idx, bins, targets, margins
                    ):
                        totals[subset_idx, fit_idx, tree] += ensemble.histograms(
                            tree, self.level, bins, entries
                        )
        return _pack_tree_blocks({key: [total] for key, total in totals.items()})

    def tally_forests(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        totals, level_cache = defaultdict(float), {}
        for (group_idx,), (bins, targets, hashes, forest_masks) in _unpack_blocks(
            batches
        ):
            group = self.subsets[group_idx]
            if group_idx not in level_cache:
                level_cache = {
                    group_idx: [
                        _SharedLevel(group, tree, self.level)
                        for tree in group.growing(self.level)
                    ]
                }
            block = _ForestBlock(group, bins, targets, forest_masks)
            for tree, level in enumerate(level_cache[group_idx]):
                for fit_idx, hist in enumerate(
                    level.histograms(
                        block, group.fits[0].bootstrap_counts(tree, hashes)
                    )
                ):
                    totals[group_idx, fit_idx, tree] += hist
        return _pack_tree_blocks({key: [total] for key, total in totals.items()})

    def choose(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(float)
        for key, (hist,) in _unpack_blocks(batches):
            totals[key] += hist
        for (subset_idx, fit_idx, tree), hist in totals.items():
            totals[subset_idx, fit_idx, tree] = (
                self.subsets[subset_idx]
                .fits[fit_idx]
                .best_splits(tree, self.level, hist)
            )
        return _pack_tree_blocks(totals)

    def rewrite(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (subset_idx,), (bins, targets, margins) in _unpack_blocks(batches):
            updated = [
                ens.advanced(m, self.unwritten, bins)
                for ens, m in zip(self.subsets[subset_idx].fits, margins)
            ]
            yield pa.record_batch(
                {
                    "subset": [subset_idx],
                    "block": [pack(bins, targets, np.array(updated))],
                }
            )


def _unpack_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple, list[np.ndarray]]]:
    for batch in batches:
        yield from zip(
            zip(*(column.to_pylist() for column in batch.columns[:-1])),
            map(unpack, batch["block"]),
        )


def _pack_tree_blocks(
    arrays_by_tree: Mapping[tuple, Sequence[np.ndarray]],
) -> Iterator[pa.RecordBatch]:
    if arrays_by_tree:
        blocks = [pack(*arrays) for arrays in arrays_by_tree.values()]
        yield pa.record_batch(
            [*map(list, zip(*arrays_by_tree)), blocks],
            names=["subset", "fit", "tree", "block"],
        )


def _build_boosting_subsets(
    requests: Sequence[FitRequest], fits: Sequence[Ensemble]
) -> list[_BoostingSubset]:
    fits_by_fold = defaultdict(list)
    for request, ensemble in zip(requests, fits):
        fits_by_fold[request.trial, request.held_out].append(ensemble)
    return [_BoostingSubset(*key, ensembles) for key, ensembles in fits_by_fold.items()]


def _build_forest_groups(
    requests: Sequence[FitRequest], fits: Sequence[Ensemble]
) -> list[_ForestGroup]:
    fits_by_learner = defaultdict(list)
    for request, ensemble in zip(requests, fits):
        fits_by_learner[request.trial, request.learner].append(
            (request.held_out, ensemble)
        )
    return [
        _ForestGroup(trial, *zip(*group))
        for (trial, _), fold_fits in fits_by_learner.items()
        for group in batched(fold_fits, FORESTS_PER_GROUP)
    ]


def fit_ensembles(
    design: Design, requests: Sequence[FitRequest], is_boosted: bool
) -> list[Ensemble]:
    """Fit an ensemble for each request on all its training rows. All forests share one pass per tree level."""
    trials = {
        trial.name: trial
        for trial in design.trials
        if any(request.trial == trial.name for request in requests)
    }
    train_df = with_columns(design.train_rows, fold=fold_column(design)).where(
        is_in("trial", trials)
    )
    sizes = {name: trial.n_train for name, trial in trials.items()}
    features_with_fold = "array_append(features, double(fold))"
    samples = sample_vectors(
        train_df,
        "trial",
        features_with_fold,
        sizes,
        dict.fromkeys(sizes, BINNING_SAMPLE_ROWS),
    )
    ensembles = []
    for request in requests:
        sample = samples[request.trial]
        binning = Binning.of(
            sample[sample[:, -1] != request.held_out, :-1],
            trials[request.trial].n_categories,
        )
        ensembles.append(Ensemble(binning, is_boosted, **vars(request.learner)))
    subsets = (_build_boosting_subsets if is_boosted else _build_forest_groups)(
        requests, ensembles
    )

    # Range-partition by subset so that each task covers few subsets and emits few partial histograms.
    cores = train_df.sparkSession.sparkContext.defaultParallelism
    n_blocks = math.ceil(sum(sizes[subset.trial] for subset in subsets) / BLOCK_ROWS)
    n_tasks = min(
        math.ceil(n_blocks / (1 + 3 * is_boosted)),
        cores * math.ceil(n_blocks / BLOCKS_PER_TASK / cores),
    )
    input_df = project(
        train_df, "trial", "features", "target", "fold", row_hash="xxhash64(record_id)"
    )
    blocks_df = materialize(
        input_df.mapInArrow(
            partial(_to_blocks, subsets), f"{_BLOCK_SCHEMA}, first_hash bigint"
        )
    )
    blocks_df = materialize(
        blocks_df.repartitionByRange(n_tasks, "subset", "first_hash").drop("first_hash")
    )

    n_trees = max(len(ensemble.weights) for ensemble in ensembles)
    n_checkpointed = 0
    for trees in (
        [range(tree, tree + 1) for tree in range(n_trees)]
        if is_boosted
        else [range(n_trees)]
    ):
        if trees.start - n_checkpointed == TREES_PER_REWRITE:
            update_margins = _LevelPass(
                subsets, trees, range(n_checkpointed, trees.start)
            ).rewrite
            blocks_df = materialize(blocks_df.mapInArrow(update_margins, _BLOCK_SCHEMA))
            n_checkpointed = trees.start
        for level in range(
            max(
                ensemble.depth
                for ensemble in ensembles
                if len(ensemble.weights) > trees.start
            )
        ):
            step = _LevelPass(subsets, trees, range(n_checkpointed, trees.start), level)
            hist_df = blocks_df.mapInArrow(
                step.tally_boosted if is_boosted else step.tally_forests,
                _TREE_BLOCK_SCHEMA,
            )
            if is_boosted and n_tasks <= MAX_DIRECT_SUM_TASKS:
                split_batches = step.choose(hist_df.toArrow().to_batches())
            else:
                repartitioned_df = hist_df.repartition(n_tasks, "subset", "fit", "tree")
                split_batches = (
                    repartitioned_df.mapInArrow(step.choose, _TREE_BLOCK_SCHEMA)
                    .toArrow()
                    .to_batches()
                )
            for (subset_idx, fit_idx, tree), splits in _unpack_blocks(split_batches):
                subsets[subset_idx].fits[fit_idx].split(tree, *splits)
    return ensembles
