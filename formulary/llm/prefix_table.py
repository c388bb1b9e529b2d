"""Single-pass BPE encoding that avoids applying merges to the input text.

A token sequence is a valid BPE encoding if and only if every adjacent pair is compatible, meaning that
encoding their concatenation yields the same two tokens. Each prefix of a text therefore has exactly one
possible last token: the one that ends there and is compatible with the preceding prefix's last token. An
Aho-Corasick automaton finds the tokens ending at each position, a table stores the compatible one, and
the encoding is recovered by backtracking through the table (van Antwerpen and Neubeck, 2024).
"""

import math
from collections.abc import Mapping

import ahocorasick

MAX_KNOWN_PAIRS = 250_000
_NO_MERGE_SCORE = -math.inf

# The state at each step of merging a token's characters: (first piece, last piece, next merge score).
MergeHistory = list[tuple[str, str, float]]


class PrefixTableEncoder:
    """Tokenizer equivalent to BPE that applies the highest-scoring merge first, breaking ties left to right."""

    def __init__(self, scores: Mapping[str, float]) -> None:
        self._scores = scores
        self._histories: dict[str, MergeHistory | None] = {}
        self._n_known_pairs = 0
        self._automaton = ahocorasick.Automaton()
        for token in scores:
            if len(token) > 1:
                self._automaton.add_word(token, (token, len(token) - 1, {}))
        self._automaton.make_automaton()

    def tokens(self, text: str) -> list[str]:
        """Tokenize ``text``. An unmerged character becomes its own token, even if it is out of vocabulary."""
        # Every position has one compatible token, so default to the character itself unless a longer token qualifies.
        last_tokens, resolved_end = ["", *text], -1
        for end, (token, lookback, compatibility_cache) in (
            self._automaton.iter(text) if len(self._automaton) else ()
        ):
            if end != resolved_end:
                prev_token = last_tokens[end - lookback]
                is_compatible = compatibility_cache.get(prev_token)
                if is_compatible is None:
                    self._make_room()
                    is_compatible = compatibility_cache[prev_token] = self._compatible(
                        prev_token, token
                    )
                if is_compatible:
                    last_tokens[end + 1], resolved_end = token, end

        tokens, end = [], len(text)
        while end:
            tokens.append(last_tokens[end])
            end -= len(last_tokens[end])
        return tokens[::-1]

    def _make_room(self) -> None:
        self._n_known_pairs += 1
        if self._n_known_pairs > MAX_KNOWN_PAIRS:
            self._n_known_pairs = 0
            for _, _, compatibility_cache in self._automaton.values():
                compatibility_cache.clear()

    def _compatible(self, left: str, right: str) -> bool:
        """Replay both tokens' merges in priority order and check that no cross-boundary merge takes precedence."""
        right_history = self._history(right)
        if not left or not right_history:
            return bool(right_history)
        left_states = iter(self._history(left))
        right_states = iter(right_history)
        (_, left_piece, left_score), (right_piece, _, right_score) = next(
            left_states
        ), next(right_states)
        while True:
            boundary_score = self._scores.get(left_piece + right_piece, _NO_MERGE_SCORE)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == _NO_MERGE_SCORE:
                return True
            if left_score >= right_score:
                _, left_piece, left_score = next(left_states)
            else:
                right_piece, _, right_score = next(right_states)

    def _history(self, token: str) -> MergeHistory | None:
        """Return the token's merge history, or None if BPE cannot produce it from its characters."""
        if token not in self._histories:
            pieces, history = list(token), []
            while True:
                merge_scores = [
                    self._scores.get(left + right, _NO_MERGE_SCORE)
                    for left, right in zip(pieces, pieces[1:])
                ]
                best_score = max(merge_scores, default=_NO_MERGE_SCORE)
                history.append((pieces[0], pieces[-1], best_score))
                if best_score == _NO_MERGE_SCORE:
                    break
                index = merge_scores.index(best_score)
                pieces[index : index + 2] = [pieces[index] + pieces[index + 1]]
            self._histories[token] = history if len(pieces) == 1 else None
        return self._histories[token]
