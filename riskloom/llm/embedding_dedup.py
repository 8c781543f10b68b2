"""Near-duplicate vector detection by collision counting, based on Huang et al., "Query-Aware Locality-Sensitive Hashing" (2015).

Unit vectors are projected onto random directions, and each projection is sorted. A vector *collides* with those in
a window centred on it. Similar vectors collide in most projections and dissimilar ones in few, so only pairs with a
high collision count are verified.

A window holds a fixed fraction of all vectors, so vectors are first hashed into *cells* (LSH buckets) by the signs of
additional projections, using as many independent hash *tables* as the target recall requires. A pair is counted only
in the first table where it shares a cell. Large cells are split into *tiles*, and a task compares two tiles at a
time. Vectors within half the threshold angle of the same centre form a *clique*: they are all linked, so comparisons
between them are skipped.

Exact duplicates are merged by digest, the distinct vectors are stored once, and each table is shuffled separately.
Peak disk usage therefore does not grow with the number of tables.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.frames import aggregate, with_columns, look_up, project, union
from riskloom.functions.vectors import to_numpy
from riskloom.llm.components import (
    LINK_SUMMARY_SCHEMA,
    assign_components,
    summarise_links,
)
from riskloom.llm.scratch import Store, scratch_tables
from riskloom.llm.tables import deduplicate_by_id
from riskloom.llm.tasks import split_batches, align_batches_to_groups, map_batches
from riskloom.llm.texts import RaggedArray, lengths_to_offsets, find_runs
from riskloom.settings import SEED
from riskloom.shipping import broadcast_fitted
from riskloom.workspace import materialize, get_rows_per_task

# Window half-width, in standard deviations of the projected distance between two vectors at the similarity threshold.
WINDOW_DEVIATIONS = 1.6
NO_CLIQUE = -1

_CELL_KEYS = ["space", "table_no", "cell"]
# Two 64-bit hashes form a 128-bit digest.
_DIGEST = {f"digest_{half}": f"xxhash64({half}, embedding)" for half in (0, 1)}
_IS_VALID_VECTOR = """label IS NOT NULL AND exists(embedding, x -> x != 0)
    AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('infinity'))"""


def collision_threshold(n_projections: int, miss_rate: float) -> int:
    """Return the highest collision count that a pair at the threshold angle misses with probability at most `miss_rate`."""
    collision_prob = math.erf(WINDOW_DEVIATIONS / math.sqrt(2))
    cumulative_prob = 0.0
    for count in range(n_projections):
        cumulative_prob += (
            math.comb(n_projections, count)
            * collision_prob**count
            * (1 - collision_prob) ** (n_projections - count)
        )
        if cumulative_prob > miss_rate:
            return count
    return n_projections


def count_collisions(
    queries: np.ndarray, points: np.ndarray, half_width: float
) -> np.ndarray:
    """For each query and point, count the projections (columns) in which the point falls in the query's window."""
    counts = np.zeros((len(queries), len(points)), np.uint8)
    ranks = np.empty(len(points), np.uint16)
    for centres, projection in zip(queries.T, points.T):
        order = np.argsort(projection)
        ranks[order] = np.arange(len(points))
        starts = np.searchsorted(
            projection[order], centres - half_width, "left"
        ).astype(np.uint16)
        ends = np.searchsorted(projection[order], centres + half_width, "right").astype(
            np.uint16
        )
        # Ranks below the window wrap around in unsigned arithmetic, so one comparison checks both bounds.
        counts += (ranks - starts[:, None] < (ends - starts)[:, None]).view(np.uint8)
    return counts


def _to_unit_vectors(column: pa.Array) -> np.ndarray:
    vectors = to_numpy(column).astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _iter_groups(batch: pa.RecordBatch, key: str) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(start, length)
        for start, length in zip(*find_runs(batch[key].to_numpy()))
    )


@dataclass(frozen=True)
class _LshSearch:
    """LSH parameters and the batch operations run in Spark tasks. A *space* groups vectors by label and length."""

    min_cosine: float
    recall: float
    n_projections: int
    tile_rows: int
    seed: int
    _drawn: dict[tuple[int, int, int], np.ndarray] = field(default_factory=dict)

    def _lines(self, stream_id: int, dimensions: int, count: int) -> np.ndarray:
        if (key := (stream_id, dimensions, count)) not in self._drawn:
            self._drawn[key] = np.random.default_rng(
                [self.seed, stream_id]
            ).standard_normal((dimensions, count))
        return self._drawn[key]

    def layout(self, n_vectors: int) -> tuple[int, int]:
        """Return the number of sign bits per table and the number of tables.

        Cells are sized to about half a tile, and bucketing may use half of the false-negative budget (1 - recall).
        """
        n_bits = max(math.ceil(math.log2(2 * n_vectors / self.tile_rows)), 0)
        miss_prob = 1 - (1 - math.acos(self.min_cosine) / math.pi) ** n_bits
        return n_bits, (
            math.ceil(math.log((1 - self.recall) / 2, miss_prob)) if miss_prob else 1
        )

    def clique_centres(self, sample: pa.Table, n_vectors: int) -> dict[int, np.ndarray]:
        """Return, per space, the centres of sampled clusters whose estimated full size is at least half a tile."""
        min_cluster_size = max(len(sample) * self.tile_rows / (2 * n_vectors), 3)
        centres = {}
        for batch in sample.sort_by("space").combine_chunks().to_batches():
            for rows in _iter_groups(batch, "space"):
                points = _to_unit_vectors(rows["embedding"])
                cluster_sums = []
                adjacency = points @ points.T >= self.min_cosine
                while (
                    cluster_mask := adjacency[adjacency.sum(axis=1).argmax()].copy()
                ).sum() >= min_cluster_size:
                    cluster_sums.append(points[cluster_mask].sum(axis=0))
                    adjacency[:, cluster_mask] = False
                if cluster_sums:
                    centres[rows["space"][0].as_py()] = cluster_sums / np.linalg.norm(
                        cluster_sums, axis=1, keepdims=True
                    )
        return centres

    def place(
        self, batches: Iterator[pa.RecordBatch], centres: dict[int, np.ndarray]
    ) -> Iterator[Sequence]:
        """Append each vector's clique and its cell in every hash table."""
        half_angle_cosine = math.cos(math.acos(self.min_cosine) / 2) + 1e-12
        for chunk in split_batches(batches):
            for rows in _iter_groups(chunk.sort_by("space"), "space"):
                points = _to_unit_vectors(rows["embedding"])
                cliques = np.full(len(rows), NO_CLIQUE)
                if (space_centres := centres.get(rows["space"][0].as_py())) is not None:
                    in_clique = points @ space_centres.T >= half_angle_cosine
                    cliques = np.where(
                        in_clique.any(axis=1), in_clique.argmax(axis=1), NO_CLIQUE
                    )
                n_bits, n_tables = self.layout(rows["n_vectors"][0].as_py())
                signs = points @ self._lines(0, points.shape[1], n_bits * n_tables) > 0
                cells = signs.reshape(len(rows) * n_tables, n_bits) @ (
                    1 << np.arange(n_bits)
                )
                yield *rows.columns, cliques, RaggedArray(
                    cells, lengths_to_offsets(np.full(len(rows), n_tables))
                ).to_arrow()

    def _links(self, left: pa.RecordBatch, right: pa.RecordBatch) -> np.ndarray:
        queries = _to_unit_vectors(left["embedding"])
        points = _to_unit_vectors(right["embedding"])
        directions = self._lines(1, points.shape[1], self.n_projections)
        half_width = WINDOW_DEVIATIONS * math.sqrt(2 - 2 * self.min_cosine)
        min_collisions = collision_threshold(self.n_projections, (1 - self.recall) / 2)
        linked = (
            count_collisions(queries @ directions, points @ directions, half_width)
            >= min_collisions
        )
        linked = np.triu(linked, 1) if left is right else linked
        rows = np.flatnonzero(linked.any(axis=1))
        columns = np.flatnonzero(linked.any(axis=0))
        verified = queries[rows] @ points[columns].T >= self.min_cosine
        for left_cells, right_cells in zip(
            to_numpy(left["earlier"]).T, to_numpy(right["earlier"]).T
        ):
            verified &= left_cells[rows, None] != right_cells[columns]
        linked[np.ix_(rows, columns)] &= verified
        return linked

    def compare(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        """Yield link summaries for each tile pair (`meeting`). `side` is -1 or 1, or 0 for a tile paired with itself."""
        for batch in align_batches_to_groups(batches, "meeting"):
            for rows in _iter_groups(batch, "meeting"):
                side = rows["side"].to_numpy()
                tiles = (
                    (rows.filter(side < 0), rows.filter(side > 0))
                    if side.any()
                    else (rows, rows)
                )
                if len(rows) > 1 and all(map(len, tiles)):
                    nodes, copies = (
                        tuple(tile[name].to_numpy() for tile in tiles)
                        for name in ("node", "copies")
                    )
                    yield summarise_links(self._links(*tiles), nodes, copies)


def _deduplicate_nodes(vectors: DataFrame) -> DataFrame:
    return deduplicate_by_id(vectors, "node", "(embedding, label)")


def _assign_cliques_and_cells(
    vectors: DataFrame,
    duplicate_groups: DataFrame,
    search: _LshSearch,
    sample_size: int,
    store: Store,
) -> tuple[DataFrame, int]:
    """Return the distinct vectors with `clique` and `cells`, and the number of tables. Single-vector spaces are skipped."""
    spaces = aggregate(
        duplicate_groups, ["label", "length"], space="min(node)", n_vectors="count(*)"
    ).where("n_vectors > 1")
    total_vectors, max_space_size = spaces.selectExpr(
        "coalesce(sum(n_vectors), 1)", "coalesce(max(n_vectors), 1)"
    ).first()
    metadata_columns = ["node", "copies", "space", "n_vectors"]
    members = store(
        look_up(duplicate_groups, spaces, ["label", "length"], "node").select(
            metadata_columns
        )
    )

    sampled = F.broadcast(
        members.orderBy(F.xxhash64("node", F.lit(search.seed))).limit(sample_size)
    )
    sample = _deduplicate_nodes(vectors.join(sampled, "node")).toArrow().sort_by("node")
    centres = broadcast_fitted(search.clique_centres(sample, total_vectors))

    members = (
        _deduplicate_nodes(vectors)
        .join(members, "node")
        .select("embedding", *metadata_columns)
    )
    schema = ", ".join(
        [*map(" ".join, members.dtypes), "clique int", "cells array<bigint>"]
    )
    assigned = map_batches(
        members, lambda batches: search.place(batches, centres.value), schema
    )
    return store(assigned), search.layout(max_space_size)[1]


@dataclass(frozen=True)
class _CellTilings:
    """Tile counts by clique for each cell that contains a clique or needs more than one tile."""

    cells: DataFrame
    fit_in_a_task: bool

    @classmethod
    def of(cls, members: DataFrame, tile_rows: int, store: Store) -> _CellTilings:
        assignments = members.selectExpr(
            "space", "clique", "posexplode(cells) AS (table_no, cell)"
        )
        tile_counts = aggregate(
            assignments,
            [*_CELL_KEYS, "clique"],
            n_tiles=f"int(ceil(count(*) / {tile_rows}))",
        )
        cells = aggregate(
            tile_counts,
            _CELL_KEYS,
            is_plain=f"max(clique) = {NO_CLIQUE} AND sum(n_tiles) = 1",
            tiling="map_from_entries(collect_list((clique, n_tiles)))",
        )
        cells = store(cells.where("NOT is_plain").drop("is_plain"))
        (n_entries,) = cells.selectExpr("coalesce(sum(size(tiling)), 0)").first()
        return cls(cells, n_entries <= get_rows_per_task(members.sparkSession))

    def deal(self, members: DataFrame, table_no: int) -> DataFrame:
        """Return the members of one hash table, each with its `cell` and that cell's `tiling`."""
        rows = with_columns(
            members.where(f"size(cells) > {table_no}"), cell=f"cells[{table_no}]"
        )
        cells = self.cells.where(f"table_no = {table_no}").drop("table_no")
        if self.fit_in_a_task:
            rows = rows.join(F.broadcast(cells), ["space", "cell"], "left")
        else:
            rows = look_up(rows, cells, ["space", "cell"], "node", "left")
        return with_columns(rows, tiling=f"coalesce(tiling, map({NO_CLIQUE}, 1))")


def _search_table(
    members: DataFrame, table_no: int, tilings: _CellTilings, search: _LshSearch
) -> DataFrame:
    """Compare the vectors within each cell of one hash table and return link summaries."""
    rows = with_columns(
        tilings.deal(members, table_no),
        tile="int(pmod(xxhash64(node), tiling[clique]))",
    )
    rows = rows.selectExpr("*", "explode(tiling) AS (other_clique, n_tiles)")
    rows = with_columns(
        rows.where(f"clique = {NO_CLIQUE} OR clique != other_clique"),
        other="explode(sequence(0, n_tiles - 1))",
    )
    tile_key = "array(clique, tile)"
    other_key = "array(other_clique, other)"
    tile_pair_rows = project(
        rows,
        "node",
        "copies",
        "embedding",
        earlier=f"slice(cells, 1, {table_no})",
        meeting=f"xxhash64(space, cell, least({tile_key}, {other_key}), greatest({tile_key}, {other_key}))",
        side=f"int({tile_key} > {other_key}) - int({tile_key} < {other_key})",
    )
    return map_batches(
        tile_pair_rows.repartition("meeting").sortWithinPartitions("meeting"),
        search.compare,
        LINK_SUMMARY_SCHEMA,
    )


def _summarise_clique_links(members: DataFrame) -> DataFrame:
    clique_members = members.where(f"clique != {NO_CLIQUE}").select(
        "space", "clique", "node", "copies"
    )
    cliques = aggregate(
        clique_members, ["space", "clique"], parent="min(node)", n_clique="sum(copies)"
    )
    return project(
        look_up(clique_members, cliques, ["space", "clique"], "node"),
        "node",
        "parent",
        n_links="n_clique - copies",
    )


def near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.93,
    recall: float = 0.995,
    n_projections: int = 32,
    tile_rows: int = 1024,
    sample_size: int = 2000,
    seed: int = SEED,
) -> DataFrame:
    """Link vectors (`vec_id`, `embedding`, `label`) with the same label and a cosine similarity of at least `min_cosine`.

    A pair at the threshold is found with probability at least `recall`, which rises for more similar pairs. Pairs
    below the threshold are never linked. Returns one row per vector with `vec_id`, `n_links`, `component_id` (the
    smallest id in its connected component) and `kept` (whether `vec_id` equals `component_id`). Clique centres are
    estimated from `sample_size` vectors and serve only to reduce comparisons.

    Vectors that are null, empty, all zero or unlabelled, or that contain null or non-finite values, are never linked.
    Vectors of different lengths are not compared. Rows with a null `vec_id` are dropped, and duplicate ids are
    resolved by keeping the greatest vector. Other columns are ignored. Empty input produces empty output.
    """
    if not (
        0 < min_cosine < 1
        and 0 < recall < 1
        and 0 < n_projections < 256
        and 1 < tile_rows <= 8192
    ):
        raise ValueError(
            "Give min_cosine and recall in (0, 1), 1 to 255 projections and tiles of 2 to 8,192 rows."
        )
    spark = vectors.sparkSession
    search = _LshSearch(min_cosine, recall, n_projections, tile_rows, seed)
    vectors = project(vectors, "embedding", "label", node="bigint(vec_id)")
    with scratch_tables(spark) as store:
        metadata_exprs = {
            "vec_id": "node",
            "usable": f"coalesce({_IS_VALID_VECTOR}, false)",
            "length": "size(embedding)",
            **_DIGEST,
        }
        digests = store(project(_deduplicate_nodes(vectors), "label", **metadata_exprs))
        valid_digests = digests.where("usable")
        dedup_keys = ["label", "length", *_DIGEST]
        duplicate_groups = store(
            aggregate(valid_digests, dedup_keys, node="min(vec_id)", copies="count(*)")
        )
        members, n_tables = _assign_cliques_and_cells(
            vectors, duplicate_groups, search, sample_size, store
        )

        tilings = _CellTilings.of(members, tile_rows, store)
        table_summaries = [
            store(_search_table(members, table_no, tilings, search))
            for table_no in range(n_tables)
        ]
        summaries = union([*table_summaries, store(_summarise_clique_links(members))])
        components = look_up(
            valid_digests,
            assign_components(duplicate_groups, summaries, store),
            dedup_keys,
            "vec_id",
        )
        singletons = with_columns(
            digests.where("NOT usable"), n_links="0L", component_id="vec_id"
        )
        result = project(
            union([components, singletons]),
            "vec_id",
            "n_links",
            "component_id",
            kept="vec_id = component_id",
        )
        return materialize(result)
