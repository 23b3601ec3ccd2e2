"""Segment sorted words into vocabulary pieces with a Viterbi search that reuses common prefixes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from math import inf

# Penalty for an out-of-vocabulary character, relative to the rarest piece of a unigram model.
_UNKNOWN_PENALTY = 10.0
_PAIR_CACHE_SIZE = 2**19


class UnigramSegmenter:
    """Finds the highest-scoring segmentation of a word under a unigram model.

    Each out-of-vocabulary character becomes its own piece.
    """

    def __init__(self, scores: Mapping[str, float]):
        self._scores = dict(scores)
        self._unknown = min(scores.values()) - _UNKNOWN_PENALTY
        # Map each piece prefix to the pieces that are suffixes of it, longest first.
        prefixes = {piece[:end] for piece in scores for end in range(1, len(piece) + 1)}
        self._endings = {
            prefix: (
                *(prefix[i:] for i in range(len(prefix) - 1) if prefix[i:] in scores),
                prefix[-1],
            )
            for prefix in prefixes
        }

    def cut_sorted(self, words: Iterable[str]) -> Iterator[list[str]]:
        """Yield the pieces of each word.

        Iterating over sorted words is a depth-first traversal of their trie. The stack holds the
        path to the current node. Each entry stores the forward score, the last piece of the best
        segmentation, and the longest suffix that is a prefix of some piece. Nodes shared with the
        previous word are reused, so only the remaining ones are computed.
        """
        suffix_pieces = self._endings
        advance = self._advance
        stack, previous = [(0.0, "", "")], ""
        for word in words:
            depth = 0
            for current_char, previous_char in zip(word, previous):
                if current_char != previous_char:
                    break
                depth += 1
            del stack[depth + 1 :]
            suffix = stack[-1][2]
            for char in word[depth:]:
                suffix += char
                while suffix not in suffix_pieces and len(suffix) > 1:
                    suffix = suffix[1:]
                stack.append(
                    advance(stack, suffix_pieces.get(suffix) or (char,), suffix)
                )

            pieces, depth, previous = [], len(word), word
            while depth:
                pieces.append(stack[depth][1])
                depth -= len(pieces[-1])
            yield pieces[::-1]

    def _advance(
        self, stack: list[tuple], pieces: tuple[str, ...], suffix: str
    ) -> tuple:
        """Return the next node, choosing the candidate piece with the best forward score."""
        best_score, best_piece = -inf, ""
        for piece in pieces:
            score = stack[-len(piece)][0] + self._scores.get(piece, self._unknown)
            if score > best_score:
                best_score, best_piece = score, piece
        return best_score, best_piece, suffix


class BpeSegmenter(UnigramSegmenter):
    """Adapts the search to a BPE model, whose scores are merge ranks rather than probabilities.

    A segmentation matches BPE's if and only if BPE reproduces every pair of adjacent pieces in
    isolation. Transitions between such pieces score 0 and all others are disallowed, so each node
    has exactly one path to it and the result equals that of applying the merges.
    """

    def __init__(self, scores: Mapping[str, float]):
        super().__init__(scores)
        self._may_follow: dict[tuple[str, str], bool] = {}

    def _advance(
        self, stack: list[tuple], pieces: tuple[str, ...], suffix: str
    ) -> tuple:
        for piece in pieces:
            pair = stack[-len(piece)][1], piece
            allowed = self._may_follow.get(pair)
            if allowed is None:
                if len(self._may_follow) >= _PAIR_CACHE_SIZE:
                    self._may_follow.clear()
                allowed = self._may_follow[pair] = self._merge(pair) == [
                    *filter(None, pair)
                ]
            if allowed:
                break
        return 0.0, piece, suffix

    def _merge(self, pair: tuple[str, str]) -> list[str]:
        symbols = list("".join(pair))
        while len(symbols) > 1:
            merge_scores = [
                self._scores.get(a + b, -inf) for a, b in zip(symbols, symbols[1:])
            ]
            best_index = merge_scores.index(max(merge_scores))
            if merge_scores[best_index] == -inf:
                break
            symbols[best_index : best_index + 2] = [
                symbols[best_index] + symbols[best_index + 1]
            ]
        return symbols
