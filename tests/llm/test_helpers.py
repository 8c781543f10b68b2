from __future__ import annotations

import random
from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from riskloom.frames import create_local_dataframe, look_up
from riskloom.llm.components import connected_components
from riskloom.llm.scratch import scratch_tables
from riskloom.llm.skew import salt_hot_keys, shared_postings, with_saturating_count
from riskloom.llm.tasks import align_batches_to_groups, map_batches
from riskloom.llm.texts import (
    NON_WHITE_SPACE_CLASSES,
    ALPHANUMERIC_CLASSES,
    normalize_texts,
    hash_words,
    to_utf8_bytes,
)
from riskloom.workspace import materialize
from tests.llm.support import find_connected_components


@given(st.lists(st.none() | st.text("ab é\n\0", max_size=60), max_size=6))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    hashes = hash_words(
        to_utf8_bytes(pa.array(["skipped", *texts], pa.string())[1:]),
        NON_WHITE_SPACE_CLASSES,
    )
    words = [(text or "").encode().split() for text in texts]
    assert hashes.lengths.tolist() == list(map(len, words))
    all_words = [word for row in words for word in row]
    assert (
        len(set(all_words))
        == len(set(hashes.values))
        == len(set(zip(all_words, hashes.values)))
    )


def test_normalization_ignores_case_and_typography():
    typographic, plain = hash_words(
        normalize_texts(pa.array(["«ÉTÉ» — it’s", "été, it's"])), ALPHANUMERIC_CLASSES
    )
    assert typographic.tolist() == plain.tolist() and len(plain) == 3


def test_batches_are_aligned_to_group_boundaries():
    batches = [
        pa.record_batch({"key": pa.array(keys, pa.int64())})
        for keys in ([1, 1], [], [1, 2], [2, 3, 4], [4])
    ]
    assert [
        batch["key"].to_pylist() for batch in align_batches_to_groups(batches, "key")
    ] == [[1, 1, 1], [2, 2, 3], [4, 4]]


def test_lookup_spreads_skewed_join_key_across_partitions(spark):
    skewed_df = spark.range(30_000).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    lookup_df = spark.range(0, 30_000, 2).selectExpr("id AS key", "-id AS value")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined_rows = (
            look_up(skewed_df, lookup_df, ["key"], "id", "left")
            .selectExpr("*", "spark_partition_id() AS task")
            .collect()
        )
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert len(joined_rows) == 30_000 and all(
        row.value == (None if row.key % 2 else -row.key) for row in joined_rows
    )
    assert max(Counter(row.task for row in joined_rows).values()) < 30_000 / 4


def test_saturating_count_is_exact_below_cap_and_bounds_group_size(spark):
    keys = np.random.default_rng(0).zipf(1.5, 20_000).tolist()
    df = create_local_dataframe(spark, zip(keys), "key bigint").repartition(4)
    df = map_batches(
        df, lambda batches: salt_hot_keys(batches, "key", 5), "key bigint, salt int"
    )
    result, exact_counts = with_saturating_count(materialize(df), "key", 5), Counter(
        keys
    )
    assert result._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    result = result.collect()
    assert len(result) == len(keys) and all(
        row.n_rows == min(exact_counts[row.key], 5) for row in result
    )
    assert max(Counter((row.key, row.lane) for row in result).values()) <= 4 * 4


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(1)
    path = rng.sample(range(150), 150)
    edges = [
        *zip(path, path[1:]),
        *((1999, leaf) for leaf in range(1000, 1500)),
        (7, 7),
    ]
    edges += [(rng.randrange(-900, -1), rng.randrange(-900, -1)) for _ in range(400)]
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    with scratch_tables(spark) as store:
        actual = dict(
            connected_components(
                create_local_dataframe(spark, edges, "node bigint, parent bigint"),
                store,
            ).collect()
        )
    assert actual == {node: root for node, root in expected.items() if node != root}


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_exit(spark):
    with scratch_tables(spark) as store:
        file_path = Path(urlparse(store(spark.range(3)).inputFiles()[0]).path)
        assert file_path.exists() and file_path.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not file_path.exists()


def test_shared_postings_counts_are_exact_up_to_cap(spark):
    key_expr = "xxhash64(CASE WHEN id % 2 = 0 THEN -1 WHEN id < 3000 THEN id % 1000 ELSE id END)"
    postings_df = spark.range(0, 4000, numPartitions=7).selectExpr(
        "id AS owner", f"{key_expr} AS key"
    )
    actual = sorted(
        (row.owner, row.n_rows)
        for row in shared_postings(postings_df, iter, 5).collect()
    )
    assert actual == [
        (n, 3 if n % 2 else 5) for n in range(4000) if n % 2 == 0 or n < 3000
    ]
