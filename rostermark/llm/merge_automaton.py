"""BPE merges as a deterministic automaton over the symbols of a word.

A sequence of tokens is the BPE encoding of its text if and only if no merge would have crossed the boundary
between any two adjacent tokens (Berglund, Martens and van der Merwe, 2024). A left-to-right scan therefore only
needs to track the partially matched tokens that are still valid, given the token preceding each. There are
finitely many such configurations, and they form the automaton's states.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import cache

# A word-final symbol is treated as a distinct symbol, encoded by adding this offset to its code point.
_WORD_END_OFFSET = 0x1000

# State layout: the pending token count if the word ends here, the last complete token, and the pending count
# through that token. Three entries follow per partial match: its prefix, a bitmask of its candidate tokens,
# and the pending count before it.
WordState = tuple
WORD_START: WordState = (0, "", 0)


def _mark_word_end(symbol: str) -> str:
    return chr(ord(symbol) + _WORD_END_OFFSET)


class MergeAutomaton:
    """Counts the BPE tokens in a word. Each merged token in the vocabulary must come from exactly one merge."""

    def __init__(
        self, alphabet: Iterable[str], merges: Sequence[Sequence[str]], word_end: str
    ) -> None:
        def normalize_token(token: str) -> str:
            stem = token.removesuffix(word_end)
            return token if stem == token else stem[:-1] + _mark_word_end(stem[-1])

        tokens = {
            variant
            for symbol in alphabet
            for variant in (symbol, _mark_word_end(symbol))
        }
        self._right_part: dict[str, tuple[str, int]] = {}
        self._merges_after: dict[str, list[tuple[str, int]]] = defaultdict(list)
        for rank, (left, right) in enumerate(
            (normalize_token(left), normalize_token(right)) for left, right in merges
        ):
            if left not in tokens or right not in tokens or left + right in tokens:
                raise ValueError(
                    f"merge {rank} does not make a new token of two earlier ones"
                )
            tokens.add(left + right)
            self._right_part[left + right] = (right, rank)
            self._merges_after[left].append((right, rank))
        # Sorting makes tokens with a common prefix contiguous, so a set of them fits in a short bitmask.
        self._tokens = sorted(tokens)
        self._branch, self._crossings, self._followers = map(
            cache, (self._branch, self._crossings, self._followers)
        )
        self._masks: dict[int, int] = {}

    def _place(self, prefix: str) -> int:
        return bisect_left(self._tokens, prefix)

    def _all_from(self, prefix: str) -> int:
        return (1 << self._place(prefix + "\uffff") - self._place(prefix)) - 1

    def _is_token(self, candidate: str) -> bool:
        index = self._place(candidate)
        return self._tokens[index : index + 1] == [candidate]

    def _branch(self, prefix: str) -> tuple[str, int, int, bool, int | None]:
        """Locate the tokens starting with ``prefix``, and its word-final variant, in the bitmask of ``prefix[:-1]``."""
        base_index = self._place(prefix[:-1])
        word_end_token = prefix[:-1] + _mark_word_end(prefix[-1])
        word_end_bit = (
            self._place(word_end_token) - base_index
            if self._is_token(word_end_token)
            else None
        )
        return (
            prefix,
            self._place(prefix) - base_index,
            self._all_from(prefix),
            self._is_token(prefix),
            word_end_bit,
        )

    def _led_by(self, token: str, rank: int) -> int:
        """Return a bitmask of the tokens whose leftmost part is still ``token`` when merge ``rank`` is reached."""
        mask, base_index = 1, self._place(token)
        for right, merge_rank in self._merges_after.get(token, ()):
            if merge_rank >= rank:
                mask |= (
                    self._led_by(token + right, 0)
                    << self._place(token + right) - base_index
                )
        return mask

    def _crossings(self, left: str, symbol: str) -> tuple[tuple[int, int], ...]:
        """Return the rank and affected-token bitmask of each merge of ``left`` with a token starting with ``symbol``."""
        return tuple(
            (
                rank,
                self._led_by(right, rank) << self._place(right) - self._place(symbol),
            )
            for right, rank in self._merges_after[left]
            if right[0] == symbol
        )

    def _followers(self, token: str, symbol: str) -> int:
        """Return a bitmask of the tokens starting with ``symbol`` that may follow ``token``."""
        mask = self._all_from(symbol)
        suffix = token
        parent_rank = math.inf
        while suffix:
            if suffix in self._merges_after:
                for rank, affected_mask in self._crossings(suffix, symbol):
                    if rank < parent_rank:
                        mask &= ~affected_mask
            suffix, parent_rank = self._right_part.get(suffix, ("", 0))
        return self._masks.setdefault(mask, mask)

    def step(self, state: WordState, symbol: str) -> tuple[WordState, int]:
        """Consume one symbol and return the next state and the number of tokens committed to the count."""
        _, previous_token, n_pending = state[:3]
        # Unless a longer token ends here, the symbol is a token by itself.
        n_at_word_end = n_pending + 1
        last_token = symbol
        n_through_last = n_pending + 1
        mask = self._followers(previous_token, symbol)
        partial_matches = [(symbol, mask, n_pending)] if mask > 1 else []
        for index in range(3, len(state), 3):
            prefix, mask, n_before = state[index : index + 3]
            next_prefix, shift, prefix_mask, is_token, word_end_bit = self._branch(
                prefix + symbol
            )
            if word_end_bit is not None and mask >> word_end_bit & 1:
                n_at_word_end = n_before + 1
            mask = mask >> shift & prefix_mask
            if is_token and mask & 1:
                last_token = next_prefix
                n_through_last = n_before + 1
                mask = mask - 1
            if mask:
                partial_matches.append((next_prefix, mask, n_before))
        n_committed = min(
            n_at_word_end,
            n_through_last,
            *[n_before for _, _, n_before in partial_matches],
        )
        next_state = [
            n_at_word_end - n_committed,
            last_token,
            n_through_last - n_committed,
        ]
        for prefix, mask, n_before in partial_matches:
            next_state += prefix, mask, n_before - n_committed
        return tuple(next_state), n_committed
