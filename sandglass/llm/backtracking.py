"""Left-to-right byte-pair encoding (BPE) that avoids simulating merges over the whole text.

A sequence of pieces is the encoding of its text if and only if re-encoding each adjacent pair from
its characters gives the same two pieces; see Berglund and van der Merwe, "Formalizing BPE
Tokenization" (NCMA 2023). The encoder therefore greedily takes the longest valid piece and backtracks
when there is none. Each prefix has a unique encoding, so a failed position never needs to be retried
and the running time is linear in the text length.
"""

from __future__ import annotations

import math
from array import array
from collections.abc import Mapping
from functools import lru_cache
from itertools import pairwise

import ahocorasick

MAX_CACHED_PAIRS = 2**18

_NO_PIECE = -1


class BacktrackingEncoder:
    """BPE encoder in which the lowest-ranked pair merges first, with ties broken by leftmost position."""

    def __init__(self, ids: Mapping[str, int], ranks: Mapping[str, float]):
        self._ranks = ranks
        self._texts = {piece_id: text for text, piece_id in ids.items()} | {
            _NO_PIECE: ""
        }
        self._lengths = {piece_id: len(text) for text, piece_id in ids.items()}
        self._shorter = {
            piece_id: next(
                (
                    ids[text[:end]]
                    for end in range(len(text) - 1, 0, -1)
                    if text[:end] in ids
                ),
                _NO_PIECE,
            )
            for text, piece_id in ids.items()
        }
        # Aho-Corasick reports matches by end position, so match on reversed text to get their start positions.
        self._automaton = ahocorasick.Automaton()
        for text, piece_id in ids.items():
            self._automaton.add_word(text[::-1], piece_id)
        self._automaton.make_automaton()
        self._may_follow = lru_cache(MAX_CACHED_PAIRS)(self._survives_merging)

    def encode(self, text: str) -> list[int]:
        """Encode a non-empty text as piece ids. Every character must be in the vocabulary."""
        # Positions are counted from the end of the text. At each position, the longest match is reported first.
        longest_matches, position = array("i"), -1
        for end, piece_id in self._automaton.iter(text[::-1]):
            if end != position:
                position = end
                longest_matches.append(piece_id)
        lengths = self._lengths
        longest_prefix = self._shorter
        is_valid_pair = self._may_follow
        remaining = len(text)
        failed_bitset = bytearray(remaining // 8 + 1)
        stack = [_NO_PIECE]
        piece_id = longest_matches[remaining - 1]
        while True:
            next_remaining = remaining - lengths[piece_id]
            if not failed_bitset[next_remaining >> 3] >> (
                next_remaining & 7
            ) & 1 and is_valid_pair(stack[-1], piece_id):
                stack.append(piece_id)
                if not next_remaining:
                    return stack[1:]
                remaining = next_remaining
                piece_id = longest_matches[next_remaining - 1]
                continue
            while longest_prefix[piece_id] == _NO_PIECE:
                failed_bitset[remaining >> 3] |= 1 << (remaining & 7)
                piece_id = stack.pop()
                remaining += lengths[piece_id]
            piece_id = longest_prefix[piece_id]

    def _survives_merging(self, prev_id: int, piece_id: int) -> bool:
        """Return whether re-encoding two adjacent pieces, or one at the start of the text, gives the same pieces."""
        first = self._texts[prev_id]
        second = self._texts[piece_id]
        get_rank = self._ranks.get
        parts = list(first + second)
        ranks = [get_rank(left + right, math.inf) for left, right in pairwise(parts)]
        while ranks and (min_rank := min(ranks)) != math.inf:
            idx = ranks.index(min_rank)
            parts[idx] += parts.pop(idx + 1)
            del ranks[idx]
            if idx:
                ranks[idx - 1] = get_rank(parts[idx - 1] + parts[idx], math.inf)
            if idx < len(ranks):
                ranks[idx] = get_rank(parts[idx] + parts[idx + 1], math.inf)
        return parts == ([first, second] if first else [second])
