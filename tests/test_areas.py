from __future__ import annotations

import numpy as np
from pytest import approx

from riskloom.frames import create_local_dataframe
from riskloom.operators.areas import compute_roc_aucs
from tests import brute_force


def test_roc_auc_is_exact_across_partitions_and_ties_and_null_for_single_class(
    spark, small_tasks
):
    rng = np.random.default_rng(1)
    targets = rng.integers(0, 2, 900)
    continuous_scores = rng.normal(targets)
    scores = np.column_stack(
        [continuous_scores, continuous_scores.round(), np.zeros(900)]
    )
    rows = [("large", n, int(targets[n]), scores[n].tolist()) for n in range(900)] + [
        ("ill", 0, 1, [0.5])
    ]
    scores_df = create_local_dataframe(
        spark, rows, "name string, record_id bigint, target int, rivals array<double>"
    ).repartition(4)
    actual = compute_roc_aucs(
        scores_df, "name", "rivals", {"large": 900, "ill": 1}
    ).collect()
    expected = {
        ("large", n): approx(brute_force.roc_auc(scores[:, n], targets), abs=1e-12)
        for n in range(3)
    }
    assert {(row.key, row.place): row.area for row in actual} == expected | {
        ("ill", 0): None
    }
