"""Connected components, each identified by its smallest node ID."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from riskloom.frames import aggregate, look_up, project, union
from riskloom.llm.scratch import Store

# Per-node summary that tasks emit instead of the full edge list: one reachable node and the node's degree.
LINK_SUMMARY_SCHEMA = "node bigint, parent bigint, n_links bigint"


def summarise_links(
    adjacency: np.ndarray,
    ids: tuple[np.ndarray, np.ndarray],
    copies: tuple[np.ndarray, np.ndarray],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Reduce the adjacency matrix between two tiles to one `LINK_SUMMARY_SCHEMA` row per linked node.

    `ids` and `copies` hold the node IDs and copy counts for the rows and the columns. A node represents all of its
    duplicates, so an edge to it is weighted by its copy count.
    """
    n_links = np.append(
        np.einsum("ij,j->i", adjacency, copies[1]),
        np.einsum("ij,i->j", adjacency, copies[0]),
    )
    left, right = ids
    sentinel = np.iinfo(np.int64).max
    while True:
        left = np.minimum(
            left,
            np.broadcast_to(right, adjacency.shape).min(
                1, where=adjacency, initial=sentinel
            ),
        )
        min_labels = np.broadcast_to(left[:, None], adjacency.shape).min(
            0, where=adjacency, initial=sentinel
        )
        if not (min_labels < right).any():
            break
        right = np.minimum(right, min_labels)
    has_links = n_links > 0
    return (
        np.append(*ids)[has_links],
        np.append(left, right)[has_links],
        n_links[has_links],
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child node has exactly one parent and every parent is a root."""
    endpoints = union(
        [
            project(edges, "node", as_child="1"),
            project(edges, node="parent", as_child="0"),
        ]
    )
    degrees = aggregate(
        endpoints, ["node"], n_edges="count(*)", n_parents="sum(as_child)"
    )
    return degrees.where("n_parents > 0 AND n_edges > 1").count() == 0


def connected_components(links: DataFrame, store: Store) -> DataFrame:
    """Compute (node, component_id) from (node, parent) edges, omitting the smallest node of each component.

    Each iteration hooks both endpoints of an edge to the smallest parent of either, which halves path lengths. No
    task collects a node's neighbours, so components can be arbitrarily large.
    """
    edges = project(
        links.where("node != parent"),
        node="greatest(node, parent)",
        parent="least(node, parent)",
    )
    edges = store(edges.distinct())
    while not _is_star_forest(edges):
        min_parents = aggregate(edges, ["node"], lowest="min(parent)")
        ancestors = look_up(
            edges,
            project(min_parents, parent="node", above="lowest"),
            ["parent"],
            "node",
            "left",
        )
        ancestors = store(project(ancestors, "node", above="coalesce(above, parent)"))
        joined = look_up(ancestors, min_parents, ["node"], "above")
        new_edges = project(
            joined,
            node="explode(array(node, greatest(lowest, above)))",
            parent="least(lowest, above)",
        )
        edges = store(new_edges.where("node != parent").distinct())
    return project(edges, "node", component_id="parent")


def assign_components(
    nodes: DataFrame, summaries: DataFrame, store: Store
) -> DataFrame:
    """Add `component_id` and `n_links` columns. Each input row is a `node` representing `copies` identical records."""
    degrees = aggregate(summaries, ["node"], n_links="sum(n_links)")
    joined = nodes.join(degrees, "node", "left").join(
        connected_components(summaries, store), "node", "left"
    )
    return project(
        joined,
        *nodes.columns,
        component_id="coalesce(component_id, node)",
        n_links="coalesce(n_links, 0) + copies - 1",
    )
