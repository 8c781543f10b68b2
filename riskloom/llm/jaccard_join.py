"""An exact Jaccard self-join on word shingles, by prefix filtering under several global orders.

If two sets are similar, then in any order of all shingles their first few must overlap. Dissimilar sets may pass
that test in one order by chance, but hardly in several, so the filters are intersected before anything is verified.

1. The first order is that of the hashes, which needs no counts. It drops documents that share next to nothing.
2. Equal sets are merged. Similar ones are gathered in *families*, which are cut into *tiles* of bounded size.
3. Further orders put rare shingles first. Two families are candidates if their prefixes meet in every order.
4. A task takes two tiles, applies the same filters to single documents, and verifies those that pass. It reports
   a count and one reachable document per member, never the pairs.

Jaccard distance is a metric, so documents close enough to their family's head are all linked. Where they fill
more than a tile, they form a *clique* and are not compared with each other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskloom.frames import (
    aggregate,
    with_columns,
    with_columns_no_inline,
    look_up,
    project,
    union,
)
from riskloom.llm.components import (
    LINK_SUMMARY_SCHEMA,
    assign_components,
    summarise_links,
)
from riskloom.llm.scratch import Store, scratch_tables
from riskloom.llm.shingles import Tile, min_required_overlap, shingle_sets
from riskloom.llm.skew import shared_postings
from riskloom.llm.tables import deduplicate_by_id
from riskloom.llm.tasks import TEXT_SQL, split_batches, map_batches
from riskloom.llm.texts import concat_ranges
from riskloom.workspace import materialize

# The first prefix is longer than it need be by one shingle in so many, and must have that many more in common.
EXTRA_PREFIX_LENGTH = 24
# A set joins the family that most of its first few shingles name.
SKETCH_SHINGLES = 9
TILE_SHINGLES = 200_000
# Shingles that occur in this many tiles or more count as equally frequent.
MAX_FREQUENCY = 257


@dataclass(frozen=True)
class _JaccardJoin:
    """The work that tasks do."""

    shingle_words: int
    threshold: Fraction
    n_orders: int

    def first_prefixes(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        def postings(chunk: pa.RecordBatch) -> pa.RecordBatch:
            sets = shingle_sets(chunk["text"], self.shingle_words)
            sizes = sets.lengths
            lengths = np.minimum(
                sizes,
                sizes
                - min_required_overlap(sizes, self.threshold)
                + 1
                + sizes // EXTRA_PREFIX_LENGTH,
            )
            owners = np.repeat(chunk["doc_id"].to_numpy(), lengths)
            return pa.record_batch(
                {
                    "owner": owners,
                    "key": sets.values[concat_ranges(sets.bounds[:-1], lengths)],
                }
            )

        return map(postings, split_batches(batches))

    def surviving_sets(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        """Every document's set size; the set and its digest only if enough of its first prefix is shared."""
        for chunk in split_batches(batches):
            sets = shingle_sets(chunk["text"], self.shingle_words)
            needed = (
                1
                + min_required_overlap(sets.lengths, self.threshold)
                // EXTRA_PREFIX_LENGTH
            )
            kept = sets.where(
                np.repeat(chunk["n_shared"].to_numpy() >= needed, sets.lengths)
            )
            digests = [
                hashlib.sha256(row).digest()[:16] if len(row) else None for row in kept
            ]
            yield chunk["doc_id"], sets.lengths, pa.array(
                digests, pa.binary()
            ), kept.to_arrow()

    def further_prefixes(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for batch in batches:
            for row, tile in enumerate(Tile.each_of(batch["content"])):
                for order, shingles in enumerate(
                    tile.outward_prefixes(self.n_orders, self.threshold)
                ):
                    owner = batch.select(["family", "n_tiles"]).take(
                        np.full(len(shingles), row)
                    )
                    yield np.full(len(shingles), order), shingles, *owner.columns

    def verify(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        """Compare each `content` with the `other`, or with itself where there is no other."""
        for batch in filter(len, batches):
            summaries = []
            for tile, other in zip(
                Tile.each_of(batch["content"]), Tile.each_of(batch["other"])
            ):
                other = other if len(other.nodes) else tile
                linked = tile.links(other, self.n_orders, self.threshold)
                summaries.append(
                    summarise_links(
                        linked, (tile.nodes, other.nodes), (tile.copies, other.copies)
                    )
                )
            yield [np.concatenate(column) for column in zip(*summaries)]


def _prefilter_documents(
    docs: DataFrame, join: _JaccardJoin, store: Store
) -> DataFrame:
    docs = docs.select("doc_id", "text").where("doc_id IS NOT NULL")
    texts = project(docs, text=TEXT_SQL, doc_id="doc_id")
    shared = project(shared_postings(texts, join.first_prefixes, 2), doc_id="owner")
    counted = deduplicate_by_id(docs).join(
        store(aggregate(shared, ["doc_id"], n_shared="count(*)")), "doc_id", "left"
    )
    counted = project(
        counted, text=TEXT_SQL, doc_id="doc_id", n_shared="coalesce(n_shared, 0)"
    )
    schema = "doc_id bigint, n_shingles bigint, digest binary, shingles array<bigint>"
    return store(map_batches(counted, join.surviving_sets, schema))


def _assign_tiles(
    members: DataFrame, radius: Fraction, tile_rows: int, store: Store
) -> DataFrame:
    """Give each member a `family` and one of its `n_tiles`. Those of a clique also get its `head` and `n_clique`."""
    sketches = store(
        project(
            members,
            "node",
            "n_shingles",
            shingle=f"explode(slice(shingles, 1, {SKETCH_SHINGLES}))",
        )
    )
    # Among the sets with a shingle, a short one is likeliest to consist of what they all share.
    heads = aggregate(
        sketches, ["shingle"], head="min_by(node, (int(log2(n_shingles)), node))"
    )
    votes = store(
        aggregate(
            look_up(sketches, heads, ["shingle"], "node"),
            ["node"],
            head="mode(head, true)",
        )
    )

    followers = votes.where("head != node")
    head_sets = project(members, head="node", of_head="shingles")
    head_sets = store(head_sets.join(followers.select("head").distinct(), "head"))
    beside_head = members.join(
        look_up(followers, head_sets, ["head"], "node"), "node", "left"
    )
    measured = with_columns_no_inline(
        beside_head,
        common="coalesce(array_size(array_intersect(shingles, of_head)), n_shingles)",
    )
    measured = with_columns(
        measured,
        either="n_shingles + coalesce(array_size(of_head), n_shingles) - common",
    )
    measured = project(
        measured,
        "node",
        "copies",
        head="if(2 * common >= either, coalesce(head, node), node)",
        near=f"2 * common >= either AND (either - common) * {radius.denominator} <= either * {radius.numerator}",
        load=f"greatest(n_shingles, {TILE_SHINGLES // tile_rows})",
    )
    measured = store(measured)
    loads = aggregate(
        measured,
        ["head"],
        whole=f"sum(load) / {TILE_SHINGLES}",
        of_near=f"sum(if(near, load, 0)) / {TILE_SHINGLES}",
        n_near="sum(if(near, copies, 0))",
    )
    sized = look_up(measured, loads.where("whole > 1"), ["head"], "node", "left")
    sized = with_columns(
        sized,
        n_clique="if(near AND of_near > 1, n_near, NULL)",
        n_tiles="int(coalesce(ceil(if(of_near > 1, if(near, of_near, whole - of_near), whole)), 1))",
    )
    family = "xxhash64(head, n_clique IS NULL)"
    tile = "int(pmod(xxhash64(node), n_tiles))"
    return store(
        project(
            sized,
            "node",
            "copies",
            "head",
            "n_clique",
            "n_tiles",
            family=family,
            tile=tile,
        )
    )


def _build_tiles(members: DataFrame, places: DataFrame, store: Store) -> DataFrame:
    """One row per tile, with the `content` that `Tile` reads."""
    tiles = aggregate(
        members.select("node", "shingles")
        .join(places, "node")
        .repartition("family", "tile"),
        ["family", "tile", "n_tiles"],
        is_clique="max(n_clique) IS NOT NULL",
        first_node="min(node)",
        members="collect_list(struct(node, copies, shingles))",
    )
    tiles = store(tiles)
    contents = project(
        tiles,
        owner="first_node",
        key="explode(array_distinct(flatten(members.shingles)))",
    )
    shared = shared_postings(contents, iter, MAX_FREQUENCY)
    shared = project(shared, "n_rows", first_node="owner", shingle="key").repartition(
        "first_node"
    )
    shared = store(
        aggregate(
            shared,
            ["first_node"],
            shared="sort_array(collect_list(struct(shingle, n_rows)))",
        )
    )
    return with_columns(
        tiles.join(shared, "first_node", "left"), content="struct(members, shared)"
    )


def _find_candidate_family_pairs(postings: DataFrame, store: Store) -> DataFrame:
    """The pairs of families whose prefixes meet in an order, without a row for every shingle that a pair shares.

    The first family with a shingle is its *host*, and every family that a host meets gets a seat there. Families
    with much in common have few hosts, so a shingle's families are the bits of a few masks of 64 seats. A family
    merges the masks of all its shingles before any pair is spelled out.
    """
    shingle = ["order_no", "shingle"]
    bench = ["host", "bench"]
    hosted = store(
        look_up(
            postings,
            aggregate(postings, shingle, host="min(family)"),
            shingle,
            "family",
        )
    )
    guests = hosted.select("host", "family", "n_tiles").distinct()
    guests = with_columns(
        guests, place="row_number() OVER (PARTITION BY host ORDER BY family) - 1"
    )
    seats = store(
        with_columns(guests, bench="place div 64", seat="place % 64").drop("place")
    )
    seated = hosted.join(seats.drop("n_tiles"), ["host", "family"])
    masks = aggregate(seated, [*shingle, "bench"], mask="bit_or(shiftleft(1L, seat))")
    visits = look_up(hosted, masks, shingle, "family")
    met = store(
        aggregate(
            visits, ["order_no", "family", "n_tiles", *bench], mask="bit_or(mask)"
        )
    )
    benches = aggregate(
        seats,
        bench,
        guests="collect_list(struct(seat, family AS other, n_tiles AS tiles))",
    )
    present = (
        "filter(guests, guest -> getbit(mask, guest.seat) = 1 AND family < guest.other)"
    )
    pairs = with_columns(
        look_up(met, benches, bench, "family"), guest=f"explode({present})"
    )
    return project(
        pairs,
        "order_no",
        "family",
        "n_tiles",
        other_family="guest.other",
        other_n_tiles="guest.tiles",
    )


def _find_candidate_tile_pairs(
    tiles: DataFrame, join: _JaccardJoin, store: Store
) -> DataFrame:
    """The pairs of different tiles that must be compared."""
    sharing = tiles.where("shared IS NOT NULL").select("family", "n_tiles", "content")
    schema = "order_no int, shingle bigint, family bigint, n_tiles int"
    postings = store(map_batches(sharing, join.further_prefixes, schema).distinct())
    keys = ["family", "n_tiles", "other_family", "other_n_tiles"]
    families = aggregate(
        _find_candidate_family_pairs(postings, store),
        keys,
        orders="bit_or(shiftleft(1L, order_no))",
    )
    families = families.where(f"bit_count(orders) = {join.n_orders}").select(keys)
    large = (
        tiles.where("n_tiles > 1 AND NOT is_clique")
        .select("family", "n_tiles")
        .distinct()
    )

    pairs = union(
        [families, with_columns(large, other_family="family", other_n_tiles="n_tiles")]
    )
    pairs = with_columns(pairs, tile="explode(sequence(0, n_tiles - 1))").repartition(
        "family", "tile", "other_family"
    )
    pairs = with_columns(pairs, other_tile="explode(sequence(0, other_n_tiles - 1))")
    return store(pairs.where("family < other_family OR tile < other_tile"))


def _verify_tiles(
    tiles: DataFrame, pairs: DataFrame, join: _JaccardJoin, store: Store
) -> DataFrame:
    """Link summaries from within each tile, and from between the paired ones."""
    own = ["family", "tile"]
    other = ["other_family", "other_tile"]
    paired = (
        pairs.select(own)
        .union(pairs.select(other))
        .distinct()
        .join(tiles.select(*own, "first_node"), own)
    )
    paired = store(
        tiles.join(paired.select("first_node"), "first_node").select(*own, "content")
    )
    between = look_up(pairs, paired, own, ", ".join(other))
    between = look_up(between, paired.toDF(*other, "other"), other, ", ".join(own))
    within = tiles.where("size(members) > 1 AND NOT is_clique")
    contents = union([between.select("content", "other"), within.select("content")])
    return map_batches(contents, join.verify, LINK_SUMMARY_SCHEMA)


def jaccard_components(
    docs: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    n_orders: int = 3,
    count_links: bool = True,
    tile_rows: int = 500,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of `threshold` or more.

    Words are runs between ASCII white space, with A to Z in lower case, and shingles are compared by 64-bit hashes.
    Returns per document `doc_id`, `n_shingles`, `component_id` (the smallest id that links lead to) and `n_links`
    (documents linked directly). Without `count_links` that column is left out, and cliques need only be connected
    through their head, so they may be twice as wide. `n_orders` and `tile_rows` change the cost but not the result.

    A text with fewer words than a shingle is one shingle. Null and blank texts have none and link with nothing.
    Rows without a `doc_id` are dropped, and rows that repeat one count as one document, with the greatest of their
    texts. Other columns are ignored. An empty table gives an empty table.
    """
    if not 0 < threshold <= 1 or shingle_words < 1 or not 1 <= n_orders < 64:
        raise ValueError(
            "Give a threshold in (0, 1], a positive shingle length and 1 to 63 orders."
        )
    join = _JaccardJoin(
        shingle_words, Fraction(threshold).limit_denominator(10**6), n_orders
    )
    radius = (1 - join.threshold) / (2 if count_links else 1)
    with scratch_tables(docs.sparkSession) as store:
        sets = _prefilter_documents(docs, join, store)
        survivors = sets.where("digest IS NOT NULL")
        classes = store(
            aggregate(survivors, ["digest"], node="min(doc_id)", copies="count(*)")
        )
        members = project(survivors, "n_shingles", "shingles", node="doc_id").join(
            classes, "node"
        )
        places = _assign_tiles(members, radius, tile_rows, store)
        tiles = _build_tiles(members, places, store)
        verified = _verify_tiles(
            tiles, _find_candidate_tile_pairs(tiles, join, store), join, store
        )
        in_cliques = project(
            places.where("n_clique IS NOT NULL"),
            "node",
            parent="head",
            n_links="n_clique - copies",
        )
        summaries = store(union([verified, in_cliques]))

        linked = look_up(
            survivors,
            assign_components(classes, summaries, store),
            ["digest"],
            "doc_id",
        )
        alone = with_columns(
            sets.where("digest IS NULL"), component_id="doc_id", n_links="0L"
        )
        columns = ["doc_id", "n_shingles", "component_id", *["n_links"] * count_links]
        return materialize(union([linked, alone]).select(columns))


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.75, shingle_words: int = 5
) -> DataFrame:
    """Keep, with all its columns, the document with the smallest id in each of the `jaccard_components`."""
    components = jaccard_components(docs, threshold, shingle_words, count_links=False)
    return deduplicate_by_id(docs).join(
        components.where("doc_id = component_id"), "doc_id", "left_semi"
    )
