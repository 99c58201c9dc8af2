"""Non-recursive suffix array construction by grouping Lyndon prefixes (Baier, 2016).

Suffixes are initially grouped by their first byte. Phase one processes the groups in descending
order. When a group is processed, its prefix is final: it is the longest Lyndon word starting at each
member. That prefix is appended to the prefix of the members' previous smaller suffixes, moving them
into new groups just above their old ones. Phase two processes the groups in ascending order and sorts
each by the suffixes that follow its prefix, which are in lower groups and already ranked.

Groups must be processed sequentially, so the algorithm is vectorized across texts instead: each
NumPy step processes the next group of every text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tickloom.llm.arrays import segment_ids, concat_ranges, run_bounds
from tickloom.llm.texts import Texts


class _FinalizedGroups(NamedTuple):
    """One finalized group per text, with its `members` and the suffix array `slots` they occupy.

    A member's prefix may repeat. `tiers` is a sort key that increases with the group and the repeat
    count, and `rests` holds the suffixes that follow the last repeat.
    """

    members: np.ndarray
    slots: np.ndarray
    tiers: np.ndarray
    rests: np.ndarray


class _SuffixGroups:
    """An ordered partition of suffixes. Each group owns a range of slots, and its ID is the first slot.

    Members are stored in text order in an append-only log. Moving a suffix leaves a stale entry in
    its old group's list, which is skipped on read.
    """

    def __init__(self, order: np.ndarray, bounds: np.ndarray):
        size = len(order)
        self.group_of, self._end, self._listed_at, self._listed = (
            np.empty(size, np.int32) for _ in range(4)
        )
        self.ending_at = np.empty(size + 1, np.int32)
        self._log = np.empty(2 * size, np.int32)
        self._logged = 0
        self._open(order, bounds, bounds[:-1])

    def members(self, group_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the current members of the given groups and each member's group ID."""
        counts = self._listed[group_ids]
        log_entries = self._log[
            concat_ranges(self._listed_at[group_ids], counts)
        ].astype(np.intp)
        current_groups = self.group_of[log_entries]
        valid_indices = (current_groups == group_ids.repeat(counts)).nonzero()[0]
        return log_entries[valid_indices], current_groups[valid_indices]

    def promote(self, suffixes: np.ndarray, repeat_counts: np.ndarray) -> None:
        """Split suffixes off the top of their groups, creating one new group per repeat count."""
        keys = self.group_of[suffixes].astype(np.int64) << 32 | repeat_counts
        order = keys.argsort(kind="stable")
        keys = keys[order]
        new_bounds = run_bounds(keys)
        source_groups = keys[new_bounds[:-1]] >> 32
        source_bounds = run_bounds(source_groups)
        old_groups = source_groups[source_bounds[:-1]]
        starts = (self._end[old_groups] - new_bounds[source_bounds[1:]]).repeat(
            source_bounds[1:] - source_bounds[:-1]
        ) + new_bounds[:-1]
        old_ends = starts[source_bounds[:-1]]
        nonempty = (old_ends > old_groups).nonzero()[0]
        self._end[old_groups] = old_ends
        self.ending_at[old_ends[nonempty]] = old_groups[nonempty]
        self._open(suffixes[order], new_bounds, starts)

    def _open(
        self, suffixes: np.ndarray, bounds: np.ndarray, starts: np.ndarray
    ) -> None:
        sizes = bounds[1:] - bounds[:-1]
        ends = starts + sizes
        self.group_of[suffixes] = starts.repeat(sizes)
        self._end[starts], self.ending_at[ends] = ends, starts
        self._listed_at[starts], self._listed[starts] = (
            bounds[:-1] + self._logged,
            sizes,
        )
        self._log[self._logged : self._logged + len(suffixes)] = suffixes
        self._logged += len(suffixes)


def build_suffix_arrays(texts: Texts) -> np.ndarray:
    """Return the concatenated suffix arrays of all texts, as byte positions in `texts.data`."""
    # A minimal sentinel before each text gives every suffix a previous smaller suffix and terminates the preceding text.
    symbols = np.insert(texts.data.astype(np.uint16) + 1, texts.bounds[:-1], 0)
    bounds = texts.bounds + np.arange(len(texts.bounds))
    ranks = np.zeros(len(symbols) + 1, np.int32)
    for groups in reversed(list(_iter_lyndon_groups(symbols, bounds))):
        order = (groups.tiers.astype(np.int64) << 32 | ranks[groups.rests]).argsort()
        ranks[groups.members[order]] = groups.slots
    positions = np.empty(len(texts.data), np.int32)
    positions[ranks[:-1][symbols > 0] - segment_ids(texts.sizes) - 1] = np.arange(
        len(positions), dtype=np.int32
    )
    return positions


def _group_by_first_symbol(symbols: np.ndarray, bounds: np.ndarray) -> _SuffixGroups:
    order = np.empty(len(symbols), np.int32)
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        order[start:end] = symbols[start:end].argsort(kind="stable") + start
    return _SuffixGroups(order, np.union1d(run_bounds(symbols[order]), bounds))


def _iter_lyndon_groups(
    symbols: np.ndarray, bounds: np.ndarray
) -> Iterator[_FinalizedGroups]:
    """Finalize and yield the groups of every text in descending order.

    Unprocessed suffixes form a linked list in text order. All of them are smaller than a processed
    group, so a run of its members finds its previous smaller suffix by following one pointer.
    """
    groups = _group_by_first_symbol(symbols, bounds)
    prev_suffix = np.arange(-1, len(symbols), dtype=np.int32)
    next_suffix = np.arange(1, len(symbols) + 1, dtype=np.int32)
    slot_starts = bounds[:-1] + 1
    slot_ends = bounds[1:]
    while len(unfinished := (slot_ends > slot_starts).nonzero()[0]):
        slot_starts = slot_starts[unfinished]
        slot_ends = slot_ends[unfinished]
        current_groups = groups.ending_at[slot_ends].astype(np.intp)
        members, group_ids = groups.members(current_groups)

        is_run_boundary = np.ones(len(members) + 1, bool)
        successors = next_suffix[members]
        np.not_equal(successors[:-1], members[1:], out=is_run_boundary[1:-1])
        run_offsets = is_run_boundary.nonzero()[0]
        repeat_counts = run_offsets[1:] - run_offsets[:-1]
        prev_smaller = prev_suffix[members[run_offsets[:-1]]].astype(np.intp)
        run_successors = successors[run_offsets[1:] - 1]
        next_suffix[prev_smaller], prev_suffix[run_successors] = (
            run_successors,
            prev_smaller,
        )
        groups.promote(prev_smaller, repeat_counts)

        sort_keys = (
            group_ids
            + (run_offsets[1:] - 1).repeat(repeat_counts)
            - np.arange(len(members))
        )
        slots = concat_ranges(current_groups, slot_ends - current_groups)
        yield _FinalizedGroups(
            members.astype(np.int32),
            slots.astype(np.int32),
            sort_keys.astype(np.int32),
            run_successors.repeat(repeat_counts),
        )
        slot_ends = current_groups
