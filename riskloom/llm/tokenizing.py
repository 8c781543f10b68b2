"""Encoding texts with a vocabulary file of the `tokenizers` library."""

from __future__ import annotations

import os
import string
from collections.abc import Callable
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from riskloom.llm.texts import (
    NON_WHITE_SPACE_CLASSES,
    RaggedArray,
    lengths_to_offsets,
    to_utf8_bytes,
    word_spans,
)
from riskloom.llm.word_cache import WordCache

WORDS_PER_CALL = 100
# A word is cut again between an ASCII letter (1) and one of these marks (2), so "end" and "end." share an entry.
_LETTER_AND_PUNCTUATION_CLASSES = bytes(
    (chr(byte) in string.ascii_letters) + 2 * (chr(byte) in ".,;:!?#$%&*")
    for byte in range(256)
)
# Only a tokenizer that encodes this text alike in one piece and word by word is used word by word.
_PROBE_TEXT = "It's a  TEST,\n\tof 12 Words!! (Déjà-vu; x.y\u00a0z) A\u0301 end?\r\n"

# Texts, where each one's words start, and the length of every word.
Words = tuple[RaggedArray, RaggedArray, np.ndarray]


def _split_lowercase_words(texts: RaggedArray) -> Words:
    """Words in lower case and without white space, for a tokenizer that marks word ends."""
    lowered = texts.values.tobytes().lower()
    kinds = np.frombuffer(lowered.translate(_LETTER_AND_PUNCTUATION_CLASSES), np.uint8)
    texts = RaggedArray(np.frombuffer(lowered, np.uint8), texts.bounds)
    return texts, *word_spans(
        texts,
        NON_WHITE_SPACE_CLASSES,
        np.flatnonzero((kinds[:-1] == 1) & (kinds[1:] == 2)) + 1,
    )


def _split_space_prefixed_words(texts: RaggedArray) -> Words:
    """Words with the space before them. A byte-level tokenizer cuts at any space beside a visible ASCII character."""
    data = np.append(texts.values, np.uint8(0))
    visible = (data > 32) & (data < 127)
    visible[texts.bounds] = False
    cuts = np.flatnonzero((data[1:-1] == 32) & (visible[:-2] | visible[2:])) + 1
    return texts, *word_spans(texts, b"\1" * 256, cuts)


class TextEncoder:
    """Turns texts into ids, adding no special tokens. Broadcast it, and a worker keeps one cache for all its tasks.

    A byte-level tokenizer, or one that lower-cases and marks word ends, sees only the words that are not cached. Any
    other sees every text whole. With `special_as_text`, the spelling of a special token is ordinary text.
    """

    def __init__(self, tokenizer_file: str | Path, special_as_text: bool = False):
        self._definition = Path(tokenizer_file).read_text(encoding="utf-8")
        self._special_as_text = special_as_text

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # A task has one core, and the library would start a thread for every core of the machine.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = self._special_as_text
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _ends_word(self) -> np.ndarray:
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self._tokenizer.get_vocab()
        ends = np.zeros(max(vocabulary.values()) + 1, bool)
        ends[
            [
                number
                for token, number in vocabulary.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True
        return ends

    @cached_property
    def _added_tokens(self) -> list[bytes]:
        return [
            token.content.encode().lower()
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]

    @cached_property
    def _cache(self) -> WordCache:
        return WordCache(self._encode_words)

    @cached_property
    def _split(self) -> Callable[[RaggedArray], Words] | None:
        first_step = self._tokenizer.pre_tokenizer
        if self._ends_word.any():
            split = _split_lowercase_words
        elif (
            isinstance(first_step, ByteLevel)
            and first_step.use_regex
            and self._tokenizer.normalizer is None
        ):
            split = _split_space_prefixed_words
        else:
            return None
        by_word = self._cache.encode(*split(to_utf8_bytes(pa.array([_PROBE_TEXT]))))
        return (
            split
            if np.array_equal(by_word.values, self._encode_whole([_PROBE_TEXT]).values)
            else None
        )

    def _encode_whole(self, texts: list[str]) -> RaggedArray:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return RaggedArray.of([encoding.ids for encoding in encodings], np.int32)

    def _encode_words(self, raw_words: list[bytes]) -> RaggedArray:
        words = [word.decode() for word in raw_words]
        # Words of letters alone are encoded many to a call, and told apart again by their word ends.
        is_plain = np.fromiter(map(str.isalpha, words), bool, len(words))
        plain = list(filter(str.isalpha, words))
        calls = [
            " ".join(plain[at : at + WORDS_PER_CALL])
            for at in range(0, len(plain), WORDS_PER_CALL)
        ]
        joined = self._encode_whole(calls).values
        if len(ends := np.flatnonzero(self._ends_word[joined]) + 1) != len(plain):
            return self._encode_whole(words)
        others = self._encode_whole([word for word in words if not word.isalpha()])
        both = RaggedArray(
            np.append(joined, others.values),
            lengths_to_offsets(np.append(np.diff(ends, prepend=0), others.lengths)),
        )
        return both.take(
            np.where(is_plain, np.cumsum(is_plain), len(plain) + np.cumsum(~is_plain))
            - 1
        )

    def id_of(self, token: str) -> int:
        if (number := self._tokenizer.token_to_id(token)) is None:
            raise ValueError(f"The vocabulary has no token {token!r}.")
        return number

    def encode(self, texts: pa.Array) -> RaggedArray:
        data = to_utf8_bytes(texts)
        lowered = data.values.tobytes().lower()
        # Added tokens are matched before the text is lower-cased or split.
        if self._split is None or any(token in lowered for token in self._added_tokens):
            return self._encode_whole(texts.fill_null("").to_pylist())
        return self._cache.encode(*self._split(data))
