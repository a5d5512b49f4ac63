"""Byte-pair encoding by dynamic programming over prefixes (van Antwerpen and Neubeck, 2024).

A token sequence is a valid BPE encoding if and only if every adjacent pair is a valid encoding of its own bytes. The
encoding of a prefix therefore ends in the unique token that matches at that position and is compatible with the last
token of the preceding prefix. A table of these last tokens encodes every prefix, and no entry depends on later bytes.
"""

import math
from functools import lru_cache

import ahocorasick

_PAIR_CACHE_SIZE = 1 << 18


class PrefixEncoder:
    """BPE encoder for a vocabulary ordered by rank. Lower ranks merge first, and ties merge left to right."""

    def __init__(self, tokens: list[bytes]):
        self._tokens = tokens
        self._ranks = {token: rank for rank, token in enumerate(tokens) if token}
        if any(bytes([byte]) not in self._ranks for byte in range(256)):
            raise ValueError("A byte-level vocabulary has a token for every byte.")
        self._formed_at = [
            rank if len(token) > 1 else -1 for rank, token in enumerate(tokens)
        ]
        self._halves: dict[int, tuple[int, int]] = {}
        self._matcher = ahocorasick.Automaton()
        for token, rank in self._ranks.items():
            self._matcher.add_word(token.decode("latin-1"), (rank, len(token)))
            if len(token) > 1:
                self._halves[rank] = self._last_merge(token, rank)
        self._matcher.make_automaton()
        self._longest = max(map(len, tokens))
        self._may_follow = lru_cache(_PAIR_CACHE_SIZE)(self._stay_apart)

    def _last_merge(self, token: bytes, rank: int) -> tuple[int, int]:
        for split in range(1, len(token)):
            left = self._ranks.get(token[:split], rank)
            right = self._ranks.get(token[split:], rank)
            if max(
                self._formed_at[left], self._formed_at[right]
            ) < rank and self._stay_apart(left, right, rank):
                return left, right
        raise ValueError(f"Token {rank} is not a merge of two earlier tokens.")

    def _stay_apart(self, left: int, right: int, rank_limit: float = math.inf) -> bool:
        """Return True if no merge ranked below ``rank_limit`` crosses the boundary between two tokens.

        Undoes their merges in reverse order, checking at each step that the two subtokens at the boundary would
        not have merged first.
        """
        while (
            self._ranks.get(self._tokens[left] + self._tokens[right], rank_limit)
            >= rank_limit
        ):
            if self._formed_at[left] > self._formed_at[right]:
                rank_limit, left = left, self._halves[left][1]
            elif self._formed_at[right] >= 0:
                rank_limit = right + 1
                right = self._halves[right][0]
            else:
                return True
        return False

    def last_tokens(
        self, data: bytes, precomputed: list[int] | tuple = ()
    ) -> list[int]:
        """Return the last token id of every prefix, resuming after any ``precomputed`` leading entries."""
        last_ids = list(precomputed)
        is_valid_pair = self._may_follow
        for end, (token_id, length) in self._matcher.iter(
            data.decode("latin-1"), max(len(last_ids) - self._longest, 0)
        ):
            if end == len(last_ids) and (
                length > end or is_valid_pair(last_ids[end - length], token_id)
            ):
                last_ids.append(token_id)
        return last_ids

    def read_back(self, last_ids: list[int]) -> list[int]:
        """Backtrack through a last-token table, or several concatenated tables, to recover the token ids."""
        ids, end = [], len(last_ids)
        while end:
            ids.append(last_ids[end - 1])
            end -= len(self._tokens[ids[-1]])
        return ids[::-1]
