from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from riskloom.llm.jobs import WORD_VOCABULARY, stored_token_checksums
from riskloom.llm.re_pair import Grammar
from riskloom.llm.tables import resolve_tokenizer_path
from riskloom.llm.texts import (
    NON_WHITE_SPACE_CLASSES,
    RaggedArray,
    to_utf8_bytes,
    word_spans,
)
from riskloom.llm.token_store import (
    read_token_range,
    read_token_store,
    write_token_store,
)
from riskloom.llm.tokenizing import TextEncoder
from riskloom.llm.word_cache import WordCache
from tests.llm.support import ZipfTextGenerator, collect_by_id, documents

FRAGMENTS = [
    *"aSz   .,!'\n\t1<|é\u0301\u0338\u00a0\u2003\x1c\0İΣß梦😀",
    "'re",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


@pytest.fixture(scope="module")
def library_ids():
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(WORD_VOCABULARY)))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module", params=[WORD_VOCABULARY, "byte_bpe_50k.json"])
def encoders(request):
    return TextEncoder(
        tokenizer_path := resolve_tokenizer_path(request.param)
    ), Tokenizer.from_file(str(tokenizer_path))


@settings(max_examples=1000)
@given(
    texts=st.lists(
        st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
        max_size=3,
    )
)
def test_cached_encoding_matches_reference_tokenizer(encoders, texts):
    encoder, reference = encoders
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        ids.tolist() for ids in encoder.encode(pa.array(texts, pa.string()))
    ] == expected


def test_word_cache_returns_correct_ids_after_eviction():
    cache = WordCache(
        lambda words: RaggedArray.of(words, np.int32), slot_bits=5, pool_ids=900
    )
    generator = ZipfTextGenerator(1)
    for text in (generator.text(n) for n in range(0, 300, 7)):
        data = to_utf8_bytes(pa.array([text]))
        ids = cache.encode(data, *word_spans(data, NON_WHITE_SPACE_CLASSES))
        assert ids.values.tolist() == [*text.replace(" ", "").encode()]


@settings(max_examples=200)
@given(
    st.lists(st.integers(0, 3), max_size=80),
    st.integers(1, 30),
    st.integers(0, 2500),
    st.integers(0, 2500),
)
def test_grammar_round_trips_full_and_range_reads(pattern, repeats, offset_a, offset_b):
    ids = pattern * repeats
    grammar = Grammar.from_bytes(Grammar.compress(np.array(ids, np.int32)).to_bytes())
    start, stop = sorted((offset_a % (len(ids) + 1), offset_b))
    assert (
        grammar.read_all().tolist() == ids
        and grammar.read(start, stop).tolist() == ids[start:stop]
    )


def test_compress_replaces_most_frequent_pair_and_nests_rules():
    grammar = Grammar.compress(np.array([7, 9, 1, 7, 9, 2, 7, 9, 3, 7, 9, 4, 7, 9]))
    assert (
        grammar.terminals[grammar.rules].tolist() == [[7, 9]]
        and len(grammar.sequence) == 9
    )
    nested_grammar = Grammar.compress(np.tile(np.arange(100), 1000))
    assert (
        nested_grammar.lengths.max() > 10_000 and len(nested_grammar.to_bytes()) < 1500
    )
    with pytest.raises(ValueError, match="not a whole shard"):
        Grammar.from_bytes(nested_grammar.to_bytes()[:-1])


@pytest.mark.parametrize("n_ids", [49_000, 120_000])
def test_shards_round_trip_at_and_above_16_bit_symbol_limit(n_ids):
    ids = np.tile(np.random.default_rng(0).permutation(n_ids), 6)
    assert (
        Grammar.from_bytes(Grammar.compress(ids).to_bytes()).read_all() == ids
    ).all()


def test_store_supports_full_and_range_reads_of_edge_case_rows(
    spark, tmp_path, library_ids
):
    generator = ZipfTextGenerator(2)
    path = str(tmp_path / "store")
    texts = {3 * n - 50: generator.text(n) for n in range(120)} | {
        1000: None,
        1001: "",
        2: generator.text(150_000),
        5: "z",
    }
    docs_df = documents(
        spark, [*texts.items(), (None, "lost"), (5, "a"), (5, "z")], clashing=True
    )
    write_token_store(
        docs_df,
        path,
        resolve_tokenizer_path(WORD_VOCABULARY),
        end_id=2,
        shard_bytes=3000,
    )
    actual = collect_by_id(read_token_store(spark, path))
    expected_ids = []
    for doc_id in sorted(texts):
        assert actual.pop(doc_id) == (
            doc_id,
            len(expected_ids),
            ids := [*library_ids(texts[doc_id]), 2],
        )
        expected_ids += ids
    assert not actual
    for start, stop in [
        (0, 5),
        (200, 4000),
        (len(expected_ids) - 9000, len(expected_ids) + 9),
        (7, 7),
    ]:
        assert (
            read_token_range(spark, path, start, stop).tolist()
            == expected_ids[start:stop]
        )


def test_empty_store_returns_no_rows(spark, tmp_path):
    write_token_store(
        documents(spark, []),
        str(tmp_path / "store"),
        resolve_tokenizer_path(WORD_VOCABULARY),
        end_id=2,
    )
    assert read_token_store(spark, str(tmp_path / "store")).count() == 0


def test_sample_corpus_checksums_match_reference_tokenizer(spark, small, library_ids):
    actual = collect_by_id(stored_token_checksums(spark, small.path))
    offset = 0
    for row in sorted(small.rows("documents"), key=lambda row: row["doc_id"]):
        ids = np.array([*library_ids(row["text"]), 2], "<u4")
        assert actual[row["doc_id"]] == (
            row["doc_id"],
            offset,
            len(ids),
            zlib.crc32(ids.tobytes()),
        )
        offset += len(ids)
