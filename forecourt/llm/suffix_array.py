"""A suffix array over integer tokens, with vectorized construction and multi-pattern search."""

import numpy as np

from forecourt.llm.arrays import differs_from_previous


class SuffixArray:
    """The suffixes of ``tokens`` in ascending ``order``. The last token must be unique."""

    def __init__(self, tokens: np.ndarray) -> None:
        self.tokens = tokens
        self.order = _sort_suffixes(tokens)

    def find(
        self, text: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the range of suffixes starting with each ``text[start:start + length]``."""
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), len(self.order))
        active = np.arange(len(starts))
        for depth in range(lengths.max(initial=0)):
            active = active[(lengths[active] > depth) & (low[active] < high[active])]
            targets = text[starts[active] + depth]
            low[active] = self._first_not_below(
                targets, depth, low[active], high[active]
            )
            high[active] = self._first_not_below(
                targets + 1, depth, low[active], high[active]
            )
        return low, high

    def match_lengths(
        self, text: np.ndarray, starts: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return the common prefix length of each ``text[start:]`` and ``tokens[position:]``.

        ``text`` must end with a sentinel that does not occur in ``tokens``.
        """
        lengths = np.zeros(len(starts), np.int64)
        active = np.arange(len(starts))
        depth = 0
        while len(active):
            lengths[active] = depth
            active = active[
                text[starts[active] + depth] == self.tokens[positions[active] + depth]
            ]
            depth += 1
        return lengths

    def _first_not_below(
        self, targets: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Binary search for each target's lower bound at ``depth`` among same-prefix suffixes."""
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) >> 1
            is_below = self.tokens[self.order[middle] + depth] < targets[active]
            low[active[is_below]] = middle[is_below] + 1
            high[active[~is_below]] = middle[~is_below]
        return low


def _sort_suffixes(tokens: np.ndarray) -> np.ndarray:
    """Sort suffixes by Larsson-Sadakane prefix doubling, re-sorting only those still tied."""
    n = len(tokens)
    order, rank = np.arange(n), np.zeros(n, np.int64)
    slots, (keys, depth) = np.arange(n), _leading_tokens(tokens)
    while len(slots):
        sort_order = np.argsort(keys)
        suffixes = order[slots][sort_order]
        is_group_start = differs_from_previous(keys[sort_order])
        order[slots] = suffixes
        rank[suffixes] = np.maximum.accumulate(np.where(is_group_start, slots, 0))
        is_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        slots = slots[is_tied]
        suffixes = suffixes[is_tied]
        keys = rank[suffixes] * n + rank[suffixes + depth]
        depth = 2 * depth
    return order


def _leading_tokens(tokens: np.ndarray) -> tuple[np.ndarray, int]:
    """Pack each suffix's leading tokens into an int64. Return the keys and how many tokens fit."""
    bits = max(1, int(tokens.max(initial=0)).bit_length())
    depth = min(63 // bits, len(tokens))
    keys = np.zeros(len(tokens), np.int64)
    for offset in range(depth):
        keys <<= bits
        keys[: len(tokens) - offset] |= tokens[offset:]
    return keys, depth
