"""Vectorized internal pattern matching: find repeated occurrences of blocks within a sequence."""

from __future__ import annotations

import numpy as np


class SuffixArray:
    """Suffix array built by prefix doubling. `order` holds the start of each suffix in sort order.

    `ranks[level][i]` is the first index in `order` of the suffixes that share their first
    2^level symbols with suffix i. At the last level, all ranks are distinct.
    """

    def __init__(self, symbols: np.ndarray):
        size = len(symbols)
        self.ranks: list[np.ndarray] = []
        rank = np.append(np.zeros(size, np.int32), np.int32(-1))
        tied, keys = np.arange(size), symbols
        while len(tied):
            sort_order = np.argsort(keys)
            tied, keys = tied[sort_order], keys[sort_order]
            prev_rank = rank[tied]
            is_new_key = _mark_value_changes(keys)
            rank = rank.copy()
            rank[tied] = (
                prev_rank
                + _last_marked_index(is_new_key)
                - _last_marked_index(_mark_value_changes(prev_rank))
            )
            tied = tied[~(is_new_key & np.append(is_new_key[1:], True))]
            keys = rank[tied] * np.int64(size + 1) + rank[tied + 2 ** len(self.ranks)]
            self.ranks.append(rank)
        self.order = np.empty(size, np.int32)
        self.order[rank[:-1]] = np.arange(size)

    def repeated_blocks(self, level: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start positions of repeated dyadic blocks and their ranges in `order`."""
        rank = self.ranks[level][:-1]
        block_ranks = rank[:: 2**level]
        counts = np.bincount(rank)[block_ranks]
        blocks = np.flatnonzero(counts > 1)
        return (
            blocks << level,
            block_ranks[blocks],
            block_ranks[blocks] + counts[blocks],
        )

    def agree_from(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the longest common prefix length for each pair of distinct start positions."""
        length = np.zeros(len(left), np.int64)
        for level, rank in reversed(list(enumerate(self.ranks))):
            length += (rank[left + length] == rank[right + length]) * 2**level
        return length

    def agree_before(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the longest common suffix length just before each pair, where `left < right`."""
        length = np.zeros(len(left), np.int64)
        for level, rank in reversed(list(enumerate(self.ranks))):
            candidate_length = length + 2**level
            offset = np.minimum(candidate_length, left)
            is_match = (candidate_length <= left) & (
                rank[left - offset] == rank[right - offset]
            )
            length = np.where(is_match, candidate_length, length)
        return length


class WaveletTree:
    """Answers range successor queries on values below `bound`, in one step per bit.

    Each level partitions the values by one bit, most significant first, and stores prefix counts
    of the zeros. All nodes of a level are stored contiguously in one array.
    """

    def __init__(self, values: np.ndarray, bound: int):
        self._bound = bound
        self._zeros: dict[int, np.ndarray] = {}
        for bit in reversed(range(bound.bit_length())):
            is_zero = values >> bit & 1 == 0
            self._zeros[bit] = np.append(
                np.int32(0), np.cumsum(is_zero, dtype=np.int32)
            )
            values = np.concatenate([values[is_zero], values[~is_zero]])

    def successor(
        self, start: np.ndarray, end: np.ndarray, min_value: np.ndarray
    ) -> np.ndarray:
        """Return the smallest value >= `min_value` in `values[start:end]`, or `bound` if none."""
        min_value = np.minimum(min_value, self._bound)
        num_smaller = 0
        span = np.array([start, end])
        for bit, zeros in self._zeros.items():
            left = zeros[span]
            goes_right = min_value >> bit & 1
            num_smaller += goes_right * (left[1] - left[0])
            span = np.where(goes_right, zeros[-1] + span - left, left)

        exists = num_smaller < end - start
        result = 0
        span = np.array([start, end])
        for bit, zeros in self._zeros.items():
            left = zeros[span]
            goes_right = num_smaller >= left[1] - left[0]
            num_smaller -= goes_right * (left[1] - left[0])
            result += goes_right * 2**bit
            span = np.where(goes_right, zeros[-1] + span - left, left)
        return np.where(exists, result, self._bound)


def _mark_value_changes(values: np.ndarray) -> np.ndarray:
    return np.append(True, values[1:] != values[:-1])


def _last_marked_index(mask: np.ndarray) -> np.ndarray:
    """Return the index of the last true value at or before each position."""
    return np.maximum.accumulate(np.arange(len(mask)) * mask)
