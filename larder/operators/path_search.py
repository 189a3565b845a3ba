"""The trie search described in `coverage`, run within a single task whose sets fit in memory."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

PAIRS_AT_ONCE = 250_000
# The trie stops growing at this many postings. Baskets then check every set at the leaves they reach.
MOST_OFFERS = 3_000_000

# A batch of basket row indices, each basket's current item position, and the key of its path.
_Visits = tuple[np.ndarray, np.ndarray, np.ndarray]


class _FlattenedLists:
    """The `items` of all rows in one flat array, with each row's starting position for its `cell`."""

    def __init__(self, rows: pa.Table):
        lists = rows["items"].combine_chunks()
        self.items = lists.flatten().to_numpy()
        self.sizes = lists.value_lengths().to_numpy()
        self.ends = self.sizes.cumsum()
        self.starts = self.ends - self.sizes
        self.cells, self.entries = (
            rows["cell"].to_numpy(),
            self.starts + rows["place"].to_numpy(),
        )


class _TrieLevel(NamedTuple):
    """The paths at one trie depth and their postings: the `sets` on each path, shortest first."""

    keys: np.ndarray
    starts: np.ndarray
    listed: np.ndarray
    is_crowded: np.ndarray
    sets: np.ndarray
    places: np.ndarray


class PathSearch:
    """Finds the best matching sets within each basket's cell. `sets` must be sorted best first."""

    def __init__(
        self, baskets: pa.Table, sets: pa.Table, top_n: int, max_missing: int, room: int
    ):
        self._baskets = _FlattenedLists(baskets)
        self._sets = _FlattenedLists(sets)
        self._entries = sets["entry"]
        self._count = top_n
        self._most_missing = max_missing
        rows = np.arange(len(baskets))
        self._held = rows.repeat(self._baskets.sizes) << 32 | self._baskets.items
        self._levels = list(self._grow(room))
        self._found = [np.empty((3, 0), np.int32)]
        self.checked = np.zeros(len(baskets), int)
        stack = [self._arrive(0, rows, self._baskets.entries, self._baskets.cells)]
        while stack:
            if visits := next(stack[-1], None):
                stack.append(self._arrive(len(stack), *visits))
            else:
                stack.pop()

    def suiting(self) -> pa.ListArray:
        """Return each basket's best matches as structs of `lacking`, `entry` and `missing`.

        A set is omitted if its path skipped an item that it shares with the basket. That match
        belongs to the cell of the first shared item.
        """
        rows, set_ids, missing_counts = self._best()
        missing_chunks = [np.empty((2, 0), int)]
        for pair_ids, positions in _iter_range_chunks(
            self._sets.starts[set_ids], self._sets.sizes[set_ids]
        ):
            is_missing = self._lacks(rows[pair_ids], positions)
            missing_chunks.append(
                np.array(
                    [pair_ids[is_missing], self._sets.items[positions[is_missing]]]
                )
            )
        pair_ids, items = np.hstack(missing_chunks)
        missing = _to_list_array(pair_ids, len(rows), pa.array(items, pa.int32()))
        fields = [
            pa.array(missing_counts),
            self._entries.take(set_ids).combine_chunks(),
            missing,
        ]
        matches = pa.StructArray.from_arrays(fields, ["lacking", "entry", "missing"])
        belongs_to_cell = missing.value_lengths().to_numpy() == missing_counts
        return _to_list_array(
            rows[belongs_to_cell], len(self.checked), matches.filter(belongs_to_cell)
        )

    def _grow(self, room: int) -> Iterator[_TrieLevel]:
        sets = self._sets
        set_ids = np.argsort(sets.sizes, kind="stable").astype(np.int32)
        keys = sets.cells[set_ids]
        positions = sets.entries[set_ids]
        path_length = 1
        num_postings = len(set_ids)
        while len(set_ids):
            order = np.argsort(keys, kind="stable")
            set_ids = set_ids[order]
            positions = positions[order]
            keys, starts, sizes = np.unique(
                keys[order], return_index=True, return_counts=True
            )
            paths = np.arange(len(keys)).repeat(sizes)
            skips_left = self._most_missing - (
                positions + 1 - sets.starts[set_ids] - path_length
            )
            fanout = (
                np.minimum(skips_left + 1, sets.ends[set_ids] - positions - 1)
                * (sizes > room)[paths]
            )
            num_postings += fanout.sum()
            should_split = (sizes > room) & (num_postings <= MOST_OFFERS)
            match_counts = np.bincount(
                paths, sets.sizes[set_ids] - path_length <= self._most_missing
            ).astype(int)
            candidate_counts = np.where(
                should_split, np.minimum(match_counts, self._count), sizes
            )
            yield _TrieLevel(
                keys, starts, candidate_counts, should_split, set_ids, positions
            )
            parents, positions = _expand_ranges(
                positions + 1, fanout * should_split[paths]
            )
            keys = paths[parents] << 32 | sets.items[positions]
            set_ids = set_ids[parents]
            path_length = path_length + 1

    def _arrive(
        self, depth: int, rows: np.ndarray, positions: np.ndarray, keys: np.ndarray
    ) -> Iterator[_Visits]:
        """Check each path's candidate sets, then yield visits to the children of split paths."""
        level = self._levels[depth]
        paths, exists = _search_sorted(level.keys, keys)
        rows = rows[exists]
        positions = positions[exists]
        paths = paths[exists]
        np.add.at(self.checked, rows, level.listed[paths])
        for visits, postings in _iter_range_chunks(
            level.starts[paths], level.listed[paths]
        ):
            self._check(
                depth, rows[visits], level.sets[postings], level.places[postings]
            )
        if depth + 1 < len(self._levels):
            num_remaining = (
                self._baskets.ends[rows] - positions - 1
            ) * level.is_crowded[paths]
            for visits, next_positions in _iter_range_chunks(
                positions + 1, num_remaining
            ):
                yield rows[visits], next_positions, paths[
                    visits
                ] << 32 | self._baskets.items[next_positions]

    def _check(
        self, depth: int, rows: np.ndarray, set_ids: np.ndarray, positions: np.ndarray
    ) -> None:
        """Scan each set until it ends or has too many missing items. Skipped items count as missing."""
        missing_counts = positions - self._sets.starts[set_ids] - depth
        while len(rows):
            at_end = positions + 1 == self._sets.ends[set_ids]
            self._found.append(
                np.array(
                    [rows[at_end], set_ids[at_end], missing_counts[at_end]], np.int32
                )
            )
            positions = positions + ~at_end
            missing_counts = missing_counts + self._lacks(rows, positions)
            active = np.flatnonzero(~at_end & (missing_counts <= self._most_missing))
            rows = rows[active]
            set_ids = set_ids[active]
            positions = positions[active]
            missing_counts = missing_counts[active]
        if (
            sum(chunk.shape[1] for chunk in self._found)
            > 2 * self._found[0].shape[1] + PAIRS_AT_ONCE
        ):
            self._found = [self._best()]

    def _best(self) -> np.ndarray:
        """Return the basket row, set id and missing count of each basket's best matches so far."""
        matches = np.hstack(self._found)
        matches = matches[:, np.lexsort(matches[[1, 2, 0]])]
        _, unique_indices = np.unique(
            matches[0].astype(int) << 32 | matches[1], return_index=True
        )
        matches = matches[:, np.sort(unique_indices)]
        return matches[
            :,
            np.arange(len(unique_indices)) - np.searchsorted(matches[0], matches[0])
            < self._count,
        ]

    def _lacks(self, rows: np.ndarray, positions: np.ndarray) -> np.ndarray:
        return ~_search_sorted(
            self._held, rows.astype(int) << 32 | self._sets.items[positions]
        )[1]


def _search_sorted(
    sorted_values: np.ndarray, wanted: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    positions = np.searchsorted(sorted_values[:-1], wanted)
    return positions, sorted_values[positions] == wanted


def _expand_ranges(
    starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand integer ranges into parallel arrays of range indices and values."""
    range_ids = np.arange(len(sizes)).repeat(sizes)
    return (
        range_ids,
        np.arange(len(range_ids)) + (starts + sizes - sizes.cumsum())[range_ids],
    )


def _iter_range_chunks(
    starts: np.ndarray, sizes: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the output of `_expand_ranges` in chunks of bounded size."""
    _, chunk_starts = np.unique(sizes.cumsum() // PAIRS_AT_ONCE, return_index=True)
    for start, end in zip(chunk_starts, [*chunk_starts[1:], len(sizes)]):
        range_ids, values = _expand_ranges(starts[start:end], sizes[start:end])
        yield range_ids + start, values


def _to_list_array(
    owners: np.ndarray, num_lists: int, values: pa.Array
) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.searchsorted(owners, np.arange(num_lists + 1)), values
    )
