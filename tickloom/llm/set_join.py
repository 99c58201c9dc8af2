"""An exact in-memory Jaccard self-join that exploits relations between sets (Wang et al., 2017).

Only each set's prefix is indexed, in blocks that a probe stops scanning at the first entry that fails
the position filter. A set close to an already processed one skips full verification: its overlaps are
computed incrementally from that set's overlaps and their small symmetric difference.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from tickloom.llm.arrays import RaggedArray, segment_ids, concat_ranges, run_bounds


@dataclass(frozen=True)
class JaccardThreshold:
    """A minimum Jaccard similarity stored as an exact fraction, with the filter bounds derived from it."""

    shared: int
    united: int

    @classmethod
    def of(cls, similarity: float) -> JaccardThreshold:
        """Create a threshold from a decimal similarity such as 0.9."""
        if not 0 < similarity <= 1:
            raise ValueError("A similarity threshold lies above 0 and at most at 1")
        return cls(*Fraction(similarity).limit_denominator(10**6).as_integer_ratio())

    def overlap(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        """Return the minimum number of tokens that two sets of these sizes must share."""
        return -(-self.shared * (size + other_size) // (self.shared + self.united))

    def smallest_partner(self, size: np.ndarray) -> np.ndarray:
        """Return the minimum size of a similar set."""
        return -(-self.shared * size // self.united)

    def largest_partner(
        self, size: np.ndarray, position: np.ndarray | int = 0
    ) -> np.ndarray:
        """Return the maximum size of a similar set that shares no token before `position`."""
        return (size - position) * (self.shared + self.united) // self.shared - size

    def prefix(self, size: np.ndarray) -> np.ndarray:
        """Return the prefix length guaranteed to include the first token shared with any similar set."""
        return np.minimum(size - self.smallest_partner(size) + 1, size)


def build_inverted_index(sets: RaggedArray) -> tuple[RaggedArray, RaggedArray]:
    """Return the sets re-encoded with dense, order-preserving token IDs from 0, and each token's posting list."""
    order = sets.values.argsort()
    bounds = run_bounds(sets.values[order])
    token_ids = np.empty(len(order), np.int64)
    token_ids[order] = segment_ids(np.diff(bounds))
    return RaggedArray(token_ids, sets.bounds), RaggedArray(
        segment_ids(sets.sizes)[order], bounds
    )


class PrefixIndex:
    """An inverted index of prefix tokens. Each posting list has one block per set size, sorted by token position."""

    def __init__(self, sets: RaggedArray, threshold: JaccardThreshold):
        self._sets = sets
        self._sizes = sets.sizes
        self._threshold = threshold
        self._stride = self._sizes.max() + 1
        set_ids, tokens, positions = self._prefixes(np.arange(len(self._sizes)))
        block_keys = tokens * self._stride + self._sizes[set_ids]
        order = np.lexsort((positions, block_keys))
        self._holders = set_ids[order]
        self._block_bounds = run_bounds(block_keys[order])
        self._block_keys = block_keys[order[self._block_bounds[:-1]]]
        self._entry_keys = (
            segment_ids(np.diff(self._block_bounds)) * self._stride + positions[order]
        )

    def candidates(self, probe_ids: np.ndarray) -> np.ndarray:
        """Return the sorted IDs of the sets that pass the length and position filters for any probe set."""
        set_ids, tokens, positions = self._prefixes(probe_ids)
        sizes = self._sizes[set_ids]
        base_keys = tokens * self._stride
        max_sizes = np.minimum(
            self._threshold.largest_partner(sizes, positions), self._stride - 1
        )
        first_blocks = self._block_keys.searchsorted(
            base_keys + self._threshold.smallest_partner(sizes)
        )
        counts = (
            self._block_keys.searchsorted(base_keys + max_sizes, "right") - first_blocks
        )
        blocks = concat_ranges(first_blocks, counts)

        # Past this position a set has too few tokens left to match, so the rest of its block can be skipped.
        block_sizes = self._block_keys[blocks] % self._stride
        last_position = block_sizes - self._threshold.overlap(
            sizes.repeat(counts), block_sizes
        )
        cutoffs = np.sort(blocks * self._stride + last_position)
        cutoffs = cutoffs[run_bounds(cutoffs // self._stride)[1:] - 1]
        starts = self._block_bounds[cutoffs // self._stride]
        mask = np.zeros(len(self._sizes), bool)
        mask[
            self._holders[
                concat_ranges(
                    starts, self._entry_keys.searchsorted(cutoffs, "right") - starts
                )
            ]
        ] = True
        return mask.nonzero()[0]

    def _prefixes(
        self, selected_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        prefix_lengths = self._threshold.prefix(self._sizes[selected_ids])
        set_ids = selected_ids.repeat(prefix_lengths)
        positions = concat_ranges(0, prefix_lengths)
        return (
            set_ids,
            self._sets.values[self._sets.bounds[set_ids] + positions],
            positions,
        )


def find_similar_sets(
    sets: RaggedArray, threshold: JaccardThreshold
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each set's ID with the IDs of all similar sets, including itself.

    Each set must be sorted and non-empty; rare tokens should sort first.
    """
    sets, postings = build_inverted_index(sets)
    index = PrefixIndex(sets, threshold)
    sizes = sets.sizes
    processed = np.zeros(len(sizes), bool)
    token_mask = np.zeros(len(postings.bounds), bool)

    def is_in_set(tokens: np.ndarray, set_id: int) -> np.ndarray:
        token_mask[sets.at(set_id)] = True
        is_member = token_mask[tokens]
        token_mask[sets.at(set_id)] = False
        return is_member

    def count_overlaps(set_id: int, other_ids: np.ndarray) -> np.ndarray:
        other_sets = sets.take(other_ids)
        return np.add.reduceat(
            is_in_set(other_sets.values, set_id), other_sets.bounds[:-1], dtype=np.int64
        )

    def count_diff_overlaps(set_id: int, other_id: int) -> np.ndarray:
        """Count every set's overlap with the tokens that are in set `set_id` but not in set `other_id`."""
        tokens = sets.at(set_id)
        return np.bincount(
            postings.take(tokens[~is_in_set(tokens, other_id)]).values,
            minlength=len(sizes),
        )

    for pivot in range(len(sizes)):
        if processed[pivot]:
            continue
        candidates = index.candidates(np.array([pivot]))
        overlaps = np.full(len(sizes), -1)
        overlaps[candidates] = count_overlaps(pivot, candidates)
        # Incremental counting pays off when the difference is small relative to the set. The pivot is also a member.
        diff_sizes = sizes[candidates] + sizes[pivot] - 2 * overlaps[candidates]
        members = candidates[
            ~processed[candidates] & (2 * diff_sizes <= sizes[candidates])
        ]
        processed[members] = True
        if len(members) > 1 and len(candidates) < len(sizes):
            candidates = index.candidates(members)
            unverified = candidates[overlaps[candidates] < 0]
            overlaps[unverified] = count_overlaps(pivot, unverified)
        for member in members.tolist():
            member_overlaps = overlaps[candidates]
            if member != pivot:
                member_overlaps += (
                    count_diff_overlaps(member, pivot)
                    - count_diff_overlaps(pivot, member)
                )[candidates]
            yield member, candidates[
                member_overlaps >= threshold.overlap(sizes[member], sizes[candidates])
            ]
