"""Synthetic corpora and reference implementations for testing the operators."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, Row, SparkSession

from riskloom.frames import with_columns, create_local_dataframe

# Names of the columns that the operators create, used to test for conflicts with input columns.
CONFLICTING_COLUMN_NAMES = """core cores salt n_rows start anchor bytes removed_spans kept_bytes n_bytes shingle shingles digest
    node parent copies component_id n_links n_shingles lane key_hash marked is_target log_weight sampling_key selected
    score predicted ids n_tokens decoded leaks contaminated licenses words paragraph space usable kept""".split()


def documents(
    spark: SparkSession, texts: dict | Iterable[tuple], clashing: bool = False
) -> DataFrame:
    rows = list(texts.items() if isinstance(texts, dict) else texts)
    docs = create_local_dataframe(
        spark, rows, "doc_id bigint, text string"
    ).repartition(3)
    return with_conflicting_columns(docs) if clashing else docs


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return with_columns(df, **dict.fromkeys(CONFLICTING_COLUMN_NAMES, "'extra'"))


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict[int, Row]:
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


class ZipfTextGenerator:
    """Generate synthetic text whose word frequencies follow Zipf's law."""

    def __init__(self, seed: int, n_words: int = 3000):
        self.random = random.Random(seed)
        syllables = "ka lo mi ne ru sa ti vo wé zü an or".split()
        self.words = [
            "".join(self.random.choices(syllables, k=self.random.randint(1, 5)))
            for _ in range(n_words)
        ]
        self._weights = [1 / rank for rank in range(1, n_words + 1)]

    def text(self, n_words: int) -> str:
        return " ".join(self.random.choices(self.words, self._weights, k=n_words))

    def edited(self, text: str, n_edits: int) -> str:
        words = text.split()
        for index in self.random.sample(range(len(words)), n_edits):
            words[index] = f"edit{self.random.randrange(10**6)}"
        return " ".join(words)


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for src, dst in edges:
        min_root, max_root = sorted((find_root(src), find_root(dst)))
        parent[max_root] = min_root
    return {node: find_root(node) for node in parent}
