"""SentencePiece encoding and decoding for DataFrames.

The `sentencepiece` library is used only to read the model file and normalise text. The `viterbi` module handles
segmentation for both unigram and BPE models, and its output matches the library's.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from riskloom.frames import with_columns
from riskloom.llm.tasks import TEXT_SQL, with_arrow_columns
from riskloom.llm.texts import RaggedArray, to_utf8_bytes
from riskloom.llm.viterbi import MemoCache, Segmenter
from riskloom.llm.word_cache import WordCache
from riskloom.shipping import broadcast_fitted

SPACE_SYMBOL = "▁"


def _is_bpe_model(model: SentencePieceProcessor) -> bool:
    """Return whether this is a BPE model. The library only exposes this by raising an error on n-best encoding."""
    try:
        model.nbest_encode_as_ids("a", 2)
    except RuntimeError:
        return True
    return False


class SentencePieceCodec:
    """Executor-side SentencePiece codec. Broadcast it so each worker builds the lookup tables only once."""

    def __init__(self, model_file: str | Path):
        self._definition = Path(model_file).read_bytes()

    @cached_property
    def _model(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._definition)

    @cached_property
    def _ids(self) -> dict[str, int]:
        """Piece-to-id mapping for the pieces that can match input text."""
        model = self._model
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        return {
            model.id_to_piece(i): i
            for i in range(len(model))
            if not any(check(i) for check in special_checks)
        }

    @cached_property
    def segmenter(self) -> Segmenter:
        scores = {
            piece: self._model.get_score(token_id)
            for piece, token_id in self._ids.items()
        }
        return Segmenter(scores, _is_bpe_model(self._model))

    @cached_property
    def _always_boundary(self) -> np.ndarray:
        """Lookup table indexed by packed byte pair: true at character boundaries that no piece spans."""
        is_boundary = np.ones(1 << 16, bool)
        is_boundary[0x8000:0xC000] = False
        pieces = [piece.encode() for piece in self._ids]
        is_boundary[
            [
                first | second << 8
                for piece in pieces
                for first, second in zip(piece, piece[1:])
            ]
        ] = False
        return is_boundary

    @cached_property
    def _cache(self) -> WordCache:
        ids_by_piece = MemoCache(self._ids_of_piece)

        def encode_spans(spans: list[bytes]) -> RaggedArray:
            paths = (self.segmenter.pieces(span.decode()) for span in spans)
            return RaggedArray.of(
                [
                    [token_id for piece in path for token_id in ids_by_piece[piece]]
                    for path in paths
                ],
                np.int32,
            )

        return WordCache(encode_spans)

    def _ids_of_piece(self, piece: str) -> Sequence[int]:
        """Return a piece's ids. Unknown characters use byte fallback, or the unknown id if the model lacks it."""
        if piece in self._ids:
            return [self._ids[piece]]
        return [self._model.piece_to_id(f"<0x{byte:02X}>") for byte in piece.encode()]

    def encode(self, texts: pa.Array) -> RaggedArray:
        data = to_utf8_bytes(
            pa.array(
                [self._model.normalize(text) for text in texts.to_pylist()], pa.string()
            )
        )
        # Every segmentation splits at boundaries no piece can cross, so the spans between are encoded independently.
        boundaries = np.ones(len(data.values) + 1, bool)
        boundaries[1:-1] = self._always_boundary.take(
            data.values[:-1] | data.values[1:].astype(np.uint16) << 8
        )
        boundaries[data.bounds] = True
        boundaries = np.flatnonzero(boundaries)
        ids = self._cache.encode(
            data,
            RaggedArray(boundaries[:-1], np.searchsorted(boundaries, data.bounds)),
            np.diff(boundaries),
        )
        if not (is_unknown := ids.values == self._model.unk_id()).any():
            return ids
        is_repeated_unknown = np.concatenate(
            [[False], is_unknown[1:] & is_unknown[:-1], [False]]
        )
        is_repeated_unknown[ids.bounds] = False
        return ids.where(~is_repeated_unknown[:-1])

    @cached_property
    def _spellings(self) -> RaggedArray:
        """Decoding table: the bytes of every id in mid-text, followed by those of every id at the start of a text."""
        model = self._model
        token_ids = range(len(self._model))
        initial_bytes = [
            (
                bytes.fromhex(model.id_to_piece(i)[3:-1])
                if model.is_byte(i)
                else model.decode([i]).encode()
            )
            for i in token_ids
        ]
        interior_bytes = list(initial_bytes)
        for piece, token_id in self._ids.items():
            interior_bytes[token_id] = piece.replace(SPACE_SYMBOL, " ").encode()
        return to_utf8_bytes(pa.array(interior_bytes + initial_bytes))

    def decode(self, column: pa.Array) -> pa.Array:
        vocab_size = len(self._model)
        token_bytes = self._spellings
        flat_ids = pc.list_flatten(column).fill_null(-1).to_numpy()
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < vocab_size), flat_ids, self._model.unk_id()
        ).astype(np.int64)
        ids = RaggedArray(flat_ids, RaggedArray.bounds_in(column))
        ids = ids.where((token_bytes.lengths > 0)[ids.values])
        ids.values[ids.bounds[:-1][ids.lengths > 0]] += vocab_size
        decoded = token_bytes.take(ids.values)
        return RaggedArray(decoded.values, decoded.bounds[ids.bounds]).to_binary()


def encode_pieces(
    docs: DataFrame, model_file: str | Path, verify: bool = False
) -> DataFrame:
    """Add or replace `ids` with the token ids of `text`, without BOS or EOS tokens.

    With `verify`, the same task also decodes the ids, and `round_trip` reports whether the result matches the text.
    Null and empty texts have no ids. Rows are encoded independently and other columns are preserved. Empty input
    returns an empty DataFrame. User-defined symbols get no precedence over other pieces.
    """
    codec = broadcast_fitted(SentencePieceCodec(model_file))

    def encode(texts: pa.Array) -> Sequence:
        ids = codec.value.encode(texts).to_arrow()
        return (
            [ids, pc.equal(codec.value.decode(ids), texts.cast(pa.binary()))]
            if verify
            else [ids]
        )

    return with_arrow_columns(
        docs, [TEXT_SQL], encode, "ids array<int>" + ", round_trip boolean" * verify
    )


def decode_pieces(encoded: DataFrame, model_file: str | Path) -> DataFrame:
    """Add or replace `decoded` with the text decoded from `ids`.

    The result is the original text as normalised by the model, except that the whitespace marker (U+2581) becomes a
    space. Null and empty arrays decode to an empty string, and control ids are skipped. Null and out-of-range ids
    decode as the unknown piece, and invalid UTF-8 bytes as U+FFFD. Other columns are preserved.
    """
    codec = broadcast_fitted(SentencePieceCodec(model_file))
    decoded = with_arrow_columns(
        encoded, ["ids"], lambda ids: [codec.value.decode(ids)], "decoded binary"
    )
    return with_columns(decoded, decoded="make_valid_utf8(string(decoded))")
