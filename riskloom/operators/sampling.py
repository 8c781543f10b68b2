"""Deterministic fixed-size sampling, for algorithms that run on a sample or are initialised from one."""

from __future__ import annotations

import math
from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame

from riskloom.frames import project
from riskloom.functions.literals import lookup
from riskloom.functions.vectors import group_indices_by_key, to_numpy
from riskloom.settings import SEED


def uniform_draw(*columns: str, seed: int = SEED) -> str:
    """Return SQL for a pseudorandom number in (0, 1] that depends only on the seed and the column values."""
    return f"((shiftrightunsigned(xxhash64({seed}, {', '.join(columns)}), 11) + 1) / {float(2**53)}D)"


def sample_vectors(
    df: DataFrame,
    key_expr: str,
    vector_expr: str,
    row_counts: Mapping[str, int],
    sample_sizes: Mapping[str, int],
    seed: int = SEED,
) -> dict[str, np.ndarray]:
    """Collect a uniform sample of vectors for each key, in random order.

    `row_counts` gives the number of rows per key. The records with the smallest random draws are selected: a
    filter keeps slightly more rows than the sample size, which avoids a large shuffle or sort.
    """
    fractions = {
        name: (size + 8 * math.sqrt(size) + 32) / max(row_counts[name], 1)
        for name, size in sample_sizes.items()
    }
    candidates = project(
        df, key=key_expr, vector=vector_expr, draw=uniform_draw("record_id", seed=seed)
    )
    table = (
        candidates.where(f"draw <= {lookup('key', fractions, 'double')}")
        .toArrow()
        .sort_by("draw")
    )
    vectors = table["vector"].combine_chunks()
    return {
        name: to_numpy(vectors.take(indices[: sample_sizes[name]]))
        for name, indices in group_indices_by_key(table["key"].combine_chunks())
    }
