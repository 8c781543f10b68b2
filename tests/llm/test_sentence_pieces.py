from __future__ import annotations

import random
import struct
from itertools import cycle, islice, product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from riskloom.frames import create_local_dataframe
from riskloom.llm.jobs import SENTENCEPIECE_MODEL, piece_round_trip
from riskloom.llm.sentence_pieces import (
    SentencePieceCodec,
    decode_pieces,
    encode_pieces,
)
from riskloom.llm.tables import resolve_tokenizer_path
from riskloom.llm.viterbi import Segmenter
from tests.llm.support import ZipfTextGenerator, collect_by_id, documents

FRAGMENTS = [*"aethinrs .,\n0é▁梦𐀀\0", "    ", "the", "ing", "====", "<s>", "<0x41>"]


def make_piece_scores() -> dict[str, float]:
    rng = random.Random(0)
    multi_char_pieces = [
        "".join(letters)
        for length in (2, 3, 4)
        for letters in product("ab▁", repeat=length)
    ]
    return {
        piece: -rng.randrange(1000, 9000) / 1024
        for piece in [*"ab▁", *rng.sample(multi_char_pieces, 50)]
    }


def build_unigram_model(scores: dict[str, float]) -> bytes:
    """Manually serialize the given pieces and scores as a SentencePiece unigram model protobuf."""

    def serialize_piece(text: str, score: float, piece_type: int) -> bytes:
        payload = bytes(
            [
                0x0A,
                len(text.encode()),
                *text.encode(),
                0x15,
                *struct.pack("<f", score),
                0x18,
                piece_type,
            ]
        )
        return bytes([0x0A, len(payload), *payload])

    return serialize_piece("<unk>", 0, 2) + b"".join(
        serialize_piece(text, score, 1) for text, score in scores.items()
    )


def best_segmentation_score(text: str, scores: dict[str, float]) -> float:
    prefixes = [text[:length] for length in range(1, len(text) + 1)]
    return max(
        (
            scores[prefix] + best_segmentation_score(text[len(prefix) :], scores)
            for prefix in prefixes
            if prefix in scores
        ),
        default=0,
    )


@pytest.fixture(scope="module")
def bpe():
    return SentencePieceCodec(
        model_path := resolve_tokenizer_path(SENTENCEPIECE_MODEL)
    ), SentencePieceProcessor(model_file=str(model_path))


@pytest.fixture(scope="module")
def unigram(tmp_path_factory):
    (model_path := tmp_path_factory.mktemp("model") / "unigram.model").write_bytes(
        build_unigram_model(make_piece_scores())
    )
    return SentencePieceCodec(model_path), SentencePieceProcessor(
        model_file=str(model_path)
    )


@settings(max_examples=500)
@given(text=st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=60).map("".join))
def test_bpe_encoding_matches_sentencepiece_and_round_trips(bpe, text):
    codec, reference = bpe
    ids = codec.encode(pa.array([text]))
    assert ids.values.tolist() == reference.encode(text)
    assert codec.decode(ids.to_arrow())[0].as_py().decode() == text.replace("▁", " ")


@settings(max_examples=300)
@given(texts=st.lists(st.text("ab  xé", max_size=60), min_size=1, max_size=3))
def test_unigram_encoding_matches_sentencepiece(unigram, texts):
    codec, reference = unigram
    assert [ids.tolist() for ids in codec.encode(pa.array(texts))] == reference.encode(
        texts
    )


@given(st.text("ab▁", max_size=12))
def test_viterbi_finds_highest_scoring_segmentation(text):
    pieces = list(
        Segmenter(scores := make_piece_scores(), by_merging=False).pieces(text)
    )
    assert "".join(pieces) == text and sum(
        map(scores.get, pieces)
    ) == best_segmentation_score(text, scores)


def test_streaming_segmentation_has_bounded_lookahead(bpe):
    consumed = []
    stream = (
        consumed.append(character) or character
        for character in cycle("thequickbrownfox▁▁▁▁▁jumps========")
    )
    n_emitted = 0
    for piece in islice(bpe[0].segmenter.pieces(stream), 5000):
        n_emitted += len(piece)
        assert len(consumed) - n_emitted <= 32


def test_handles_edge_case_rows_and_conflicting_columns(spark, bpe):
    rows = [
        (1, None),
        (2, ""),
        (None, " a  b "),
        (3, "x"),
        (3, "x"),
        (4, ZipfTextGenerator(1).text(150_000)),
        (5, "ab" * 50_000),
    ]
    model_path = resolve_tokenizer_path(SENTENCEPIECE_MODEL)
    actual = decode_pieces(
        encode_pieces(documents(spark, rows, clashing=True), model_path), model_path
    ).collect()
    assert len(actual) == len(rows) and actual[0].n_tokens == "extra"
    assert all(
        row.ids == bpe[1].encode(row.text or "") and row.decoded == (row.text or "")
        for row in actual
    )
    assert (
        decode_pieces(
            encode_pieces(documents(spark, []), model_path), model_path
        ).count()
        == 0
    )


def test_decode_handles_control_unknown_and_invalid_ids(spark, bpe):
    hello_ids = bpe[1].encode("hello")
    rows = [
        (1, None),
        (2, [1, *hello_ids, 2]),
        (3, [*hello_ids, None, -1, 99_999]),
        (4, [bpe[1].piece_to_id("<0xFF>")]),
    ]
    decoded_df = decode_pieces(
        create_local_dataframe(spark, rows, "doc_id int, ids array<int>"),
        resolve_tokenizer_path(SENTENCEPIECE_MODEL),
    )
    assert [row.decoded for row in decoded_df.orderBy("doc_id").collect()] == [
        "",
        "hello",
        "hello" + " ⁇ " * 3,
        "�",
    ]


def test_verify_flags_round_trip_failures(spark):
    encoded_df = encode_pieces(
        documents(spark, {1: "a b", 2: "a▁b", 3: None}),
        resolve_tokenizer_path(SENTENCEPIECE_MODEL),
        verify=True,
    )
    assert [row.round_trip for row in encoded_df.orderBy("doc_id").collect()] == [
        True,
        False,
        True,
    ]


def test_sample_corpus_matches_sentencepiece_and_round_trips(spark, small, bpe):
    actual = collect_by_id(piece_round_trip(spark, small.path))
    for row in small.rows("documents"):
        assert actual[row["doc_id"]].round_trip and actual[row["doc_id"]].ids == bpe[
            1
        ].encode(row["text"])
