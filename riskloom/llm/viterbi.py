"""Streaming Viterbi segmentation of normalised text into the pieces of a SentencePiece vocabulary.

Each position stores a backpointer: the last piece of the best path ending there. A path can only be extended from
positions where a partially matched piece starts, and these lie in a window no longer than the longest piece. Once all
their paths share a boundary, the pieces before it are final, so they are emitted and dropped from the buffer.

For a unigram model, the best path has the highest total score. For a BPE model, the scores are merge priorities and
are not additive. The BPE encoding is the unique path in which every adjacent pair of pieces is unchanged when
re-encoded in isolation, so the same recurrence applies, with each transition either valid or invalid.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise

MAX_CACHE_ENTRIES = 1 << 18


class MemoCache(dict):
    """A memoisation cache that is cleared completely when it is full."""

    def __init__(self, function: Callable):
        self._function = function

    def __missing__(self, key):
        if len(self) >= MAX_CACHE_ENTRIES:
            self.clear()
        self[key] = value = self._function(key)
        return value


class Segmenter:
    """Segments text into pieces. An out-of-vocabulary character is emitted as its own piece."""

    def __init__(self, scores: Mapping[str, float], by_merging: bool):
        self._scores = scores
        self._by_merging = by_merging
        self._unknown_score = min(scores.values(), default=0) - 10
        self._unfinished = {
            piece[:length] for piece in scores for length in range(len(piece))
        } | {""}
        self._steps, self._may_follow = MemoCache(self._step), MemoCache(
            self._stay_apart
        )
        self._histories = MemoCache(self._merge_history)

    def _merge_history(self, piece: str) -> Sequence[tuple[float, str, str]]:
        """Return (merge priority, first symbol, last symbol) before each BPE merge in the piece and after the last."""
        symbols, history = list(piece), []
        while True:
            priorities = [
                self._scores.get(left + right, -math.inf)
                for left, right in pairwise(symbols)
            ]
            history.append(
                (
                    max_priority := max(priorities, default=-math.inf),
                    symbols[0],
                    symbols[-1],
                )
            )
            if max_priority == -math.inf:
                return history
            merge_idx = priorities.index(max_priority)
            symbols[merge_idx : merge_idx + 2] = [
                symbols[merge_idx] + symbols[merge_idx + 1]
            ]

    def _stay_apart(self, pair: tuple[str, str]) -> bool:
        """Replay two adjacent pieces' merges in priority order, and return True if no merge crosses their boundary."""
        left_history, right_history = (iter(self._histories[piece]) for piece in pair)
        (left_priority, _, left_symbol), (right_priority, right_symbol, _) = next(
            left_history
        ), next(right_history)
        while (
            not left_priority
            < self._scores.get(left_symbol + right_symbol, -math.inf)
            >= right_priority
        ):
            if left_priority < right_priority:
                right_priority, right_symbol, _ = next(right_history)
            elif left_priority > -math.inf:
                left_priority, _, left_symbol = next(left_history)
            else:
                return True
        return False

    def _step(self, window: str) -> tuple[str, Sequence[tuple[str, int]]]:
        """Return the window's longest suffix that is a proper prefix of a piece, and the candidate final pieces."""
        suffixes = [window[start:] for start in range(len(window) + 1)]
        pieces = [
            suffix for suffix in suffixes if suffix in self._scores or len(suffix) == 1
        ]
        if self._by_merging:
            pieces = [
                piece for piece in pieces if self._histories[piece][-1][1] == piece
            ]
        return next(filter(self._unfinished.__contains__, suffixes)), [
            (piece, len(piece)) for piece in pieces
        ]

    def pieces(self, characters: Iterable[str]) -> Iterator[str]:
        """Segment a stream of characters, yielding each piece as soon as it is final."""
        # Backpointers are kept from the last emitted boundary onwards. Path scores and boundary bitmasks are kept
        # only for positions in the window.
        backpointers, path_scores, path_masks, window = [""], [0.0], [1], ""
        for character in characters:
            window, candidates = self._steps[window + character]
            best_score = -math.inf
            if self._by_merging:
                for best_piece, best_length in candidates:
                    if (
                        not (prev_piece := backpointers[-best_length])
                        or self._may_follow[prev_piece, best_piece]
                    ):
                        break
            else:
                for piece, length in candidates:
                    if (
                        score := path_scores[-length]
                        + self._scores.get(piece, self._unknown_score)
                    ) > best_score:
                        best_piece = piece
                        best_length = length
                        best_score = score
            path_masks.append(
                common_mask := path_masks[-best_length] | 1 << len(backpointers)
            )
            backpointers.append(best_piece)
            path_scores.append(best_score)
            del path_masks[: ~len(window)], path_scores[: ~len(window)]
            for mask in path_masks:
                common_mask &= mask
            if common_mask > 1:
                boundary = common_mask.bit_length() - 1
                yield from _backtrack(backpointers, boundary)
                del backpointers[:boundary]
                path_masks = [mask >> boundary for mask in path_masks]
        yield from _backtrack(backpointers, len(backpointers) - 1)


def _backtrack(backpointers: Sequence[str], position: int) -> Iterator[str]:
    path = []
    while position:
        path.append(backpointers[position])
        position -= len(path[-1])
    return reversed(path)
