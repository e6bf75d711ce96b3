"""Single-pass byte-pair encoding (BPE) using a last-token table instead of a merge queue.

A token sequence is the encoding of its text if and only if every adjacent pair is *compatible*:
encoding their concatenation returns the same two tokens. Every prefix of a text therefore has
exactly one possible last token: the piece ending there that is compatible with the preceding token
(van Antwerpen and Neubeck, "So many tokens, so little time", 2024).
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from functools import partial

import ahocorasick

_NO_MERGE_SCORE = -math.inf
_PAIR_CACHE_SIZE = 500_000


class MemoCache(dict):
    """Memoise a single-argument function with far less memory than a ``functools`` cache."""

    def __init__(self, function: Callable):
        self._function = function

    def __missing__(self, key):
        self[key] = result = self._function(key)
        return result


class PrefixTable:
    """A BPE tokenizer equivalent to repeatedly merging the highest-scoring pair, leftmost first."""

    def __init__(self, scores: Mapping[str, float]):
        self._scores = scores
        self._automaton = ahocorasick.Automaton()
        for piece in scores:
            self._automaton.add_word(piece, piece)
        self._automaton.make_automaton()
        self._history = MemoCache(self._merge_history)
        self._may_follow = MemoCache(
            lambda right: MemoCache(partial(self._stay_apart, right=right))
        )

    def forget(self) -> None:
        """Clear the pair compatibility cache if it exceeds its size limit."""
        if sum(map(len, self._may_follow.values())) > _PAIR_CACHE_SIZE:
            self._may_follow.clear()

    def split(self, text: str) -> list[str]:
        """Split text into pieces, emitting out-of-vocabulary characters individually."""
        last_tokens = [""] * (len(text) + 1)
        is_compatible = self._may_follow
        for index, piece in self._automaton.iter(text):
            if (
                not last_tokens[index + 1]
                and is_compatible[piece][last_tokens[index + 1 - len(piece)]]
            ):
                last_tokens[index + 1] = piece

        pieces, end = [], len(text)
        while end:
            pieces.append(last_tokens[end] or text[end - 1])
            end -= len(pieces[-1])
        return pieces[::-1]

    def _merge_history(self, piece: str) -> list[tuple[float, str, str]]:
        """Return the merge states that build a piece, or an empty list if it is unreachable.

        Each state holds the next merge's score and the first and last symbols before that merge.
        """
        symbols, states = list(piece), []
        while len(symbols) > 1:
            scores = [
                self._scores.get(a + b, _NO_MERGE_SCORE)
                for a, b in zip(symbols, symbols[1:])
            ]
            best = scores.index(max(scores))
            if scores[best] == _NO_MERGE_SCORE:
                return []
            states.append((scores[best], symbols[0], symbols[-1]))
            symbols[best : best + 2] = [symbols[best] + symbols[best + 1]]
        return [*states, (_NO_MERGE_SCORE, piece, piece)]

    def _stay_apart(self, left: str, right: str) -> bool:
        """Replay both pieces' merges and check that no cross-boundary merge takes priority."""
        if not left or not self._history[right]:
            return bool(self._history[right])
        left_states = iter(self._history[left])
        right_states = iter(self._history[right])
        (left_score, _, left_symbol), (right_score, right_symbol, _) = next(
            left_states
        ), next(right_states)
        while True:
            boundary_score = self._scores.get(
                left_symbol + right_symbol, _NO_MERGE_SCORE
            )
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == _NO_MERGE_SCORE:
                return True
            if left_score >= right_score:
                left_score, _, left_symbol = next(left_states)
            else:
                right_score, right_symbol, _ = next(right_states)
