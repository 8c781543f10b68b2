from __future__ import annotations

import math

import numpy as np

from riskloom.frames import create_local_dataframe
from riskloom.llm.embedding_dedup import (
    WINDOW_DEVIATIONS,
    collision_threshold,
    count_collisions,
    near_duplicate_vectors,
)
from tests.llm.support import (
    collect_by_id,
    find_connected_components,
    with_conflicting_columns,
)

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def unit(points: np.ndarray) -> np.ndarray:
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def make_vectors_at_cosines(
    points: np.ndarray, cosines: np.ndarray | float, rng: np.random.Generator
) -> np.ndarray:
    """Generate unit vectors with exactly the given cosine similarities to `points`."""
    orthogonal = rng.standard_normal(points.shape)
    orthogonal = unit(
        orthogonal - points * (orthogonal * points).sum(axis=1, keepdims=True)
    )
    return cosines * points + np.sqrt(1 - np.square(cosines)) * orthogonal


def search(spark, points, labels, **options):
    rows = zip(range(len(points)), points.tolist(), labels.tolist())
    actual = collect_by_id(
        near_duplicate_vectors(create_local_dataframe(spark, rows, SCHEMA), **options),
        "vec_id",
    )
    adjacency = (
        (points @ points.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(points), dtype=bool)
    )
    return [actual[vec_id] for vec_id in range(len(points))], adjacency


def test_collision_counts_match_brute_force():
    queries, points = np.random.default_rng(0).integers(-9, 9, (2, 200, 16)) / 4
    expected = (np.abs(queries[:, None] - points) <= 0.5).sum(axis=2)
    assert (count_collisions(queries, points, 0.5) == expected).all()


def test_collision_threshold_has_high_recall_and_few_false_positives():
    rng = np.random.default_rng(1)
    points = unit(rng.standard_normal((3000, 64)))
    projection = rng.standard_normal((64, 32))
    counts = count_collisions(
        points @ projection,
        make_vectors_at_cosines(points, 0.93, rng) @ projection,
        WINDOW_DEVIATIONS * math.sqrt(0.14),
    )
    is_candidate = counts >= collision_threshold(32, 0.01)
    assert is_candidate.diagonal().mean() >= 0.985 and is_candidate.mean() < 0.002


def test_matches_pairs_just_above_threshold_but_not_below(spark):
    rng = np.random.default_rng(2)
    points = unit(rng.standard_normal((1500, 32)))
    points = np.vstack(
        [
            points,
            make_vectors_at_cosines(points[:1000], 0.9301, rng),
            make_vectors_at_cosines(points[1000:], 0.9299, rng),
        ]
    )
    actual, adjacency = search(spark, points, np.zeros(3000, int), tile_rows=128)
    n_links = np.array([row.n_links for row in actual])
    assert (
        n_links <= adjacency.sum(axis=1)
    ).all() and n_links.sum() >= 0.99 * adjacency.sum()


def test_handles_skewed_cluster_exact_duplicates_and_labels(spark):
    rng = np.random.default_rng(3)
    points = unit(rng.standard_normal((900, 24)))
    points[:300] = make_vectors_at_cosines(
        points[[0] * 300], 1 - rng.exponential(0.015, (300, 1)), rng
    )
    points[300:450] = points[7]
    labels = (np.arange(900) % 10 == 0).astype(int)
    actual, adjacency = search(spark, points, labels, tile_rows=64, recall=0.999999)
    roots = find_connected_components(range(900), np.argwhere(adjacency).tolist())
    assert actual == [
        (n, adjacency[n].sum(), roots[n], roots[n] == n) for n in range(900)
    ]


def test_handles_split_cell_count_above_broadcast_limit(spark, small_tasks):
    rng = np.random.default_rng(4)
    labels = np.arange(12 * small_tasks) // 12
    points = make_vectors_at_cosines(
        unit(rng.standard_normal((small_tasks, 16)))[labels], 0.995, rng
    )
    actual, adjacency = search(spark, points, labels, tile_rows=8, recall=0.9999)
    assert adjacency.sum() == 11 * len(points)
    assert actual == [(n, 11, n - n % 12, n % 12 == 0) for n in range(len(points))]


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    invalid_embeddings = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [(n, embedding, 1) for n, embedding in enumerate(invalid_embeddings * 2)]
    rows += [
        (20, [1.0, 0.0], 1),
        (21, [1e300, 0.0], 1),
        (21, [0.0, 1.0], 1),
        *[(22, [1.0, -0.0], 1)] * 2,
    ]
    rows += [
        (23, [1.0, 0.0], None),
        (24, [1.0, 0.0], None),
        (25, [1.0, 0.0, 0.0], 1),
        (None, [1.0, 0.0], 1),
    ]
    actual = collect_by_id(
        near_duplicate_vectors(
            with_conflicting_columns(create_local_dataframe(spark, rows, SCHEMA))
        ),
        "vec_id",
    )
    expected = {n: (n, 0, n, True) for n in [*range(12), 23, 24, 25]} | {
        n: (n, 2, 20, n == 20) for n in (20, 21, 22)
    }
    assert actual == expected
    assert (
        near_duplicate_vectors(create_local_dataframe(spark, [], SCHEMA)).count() == 0
    )
