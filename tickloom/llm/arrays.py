"""NumPy helpers for ragged arrays: many short sequences concatenated into one flat array."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_SLICE_ELEMENTS = 2**19


class RaggedArray(NamedTuple):
    """Variable-length numeric lists, where list i is `values[bounds[i]:bounds[i + 1]]`."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> RaggedArray:
        """Build a ragged array from an Arrow list column, treating nulls as empty lists."""
        return cls(
            column.flatten().to_numpy(zero_copy_only=False),
            sizes_to_bounds(element_lengths(column)),
        )

    @property
    def sizes(self) -> np.ndarray:
        """The length of each list."""
        return np.diff(self.bounds)

    def at(self, index: int) -> np.ndarray:
        """Return the list at `index`."""
        return self.values[self.bounds[index] : self.bounds[index + 1]]

    def take(self, indices: np.ndarray) -> RaggedArray:
        """Return the lists at `indices`."""
        sizes = self.bounds[indices + 1] - self.bounds[indices]
        return RaggedArray(
            self.values[concat_ranges(self.bounds[indices], sizes)],
            sizes_to_bounds(sizes),
        )

    def sort_each(self) -> None:
        """Sort every list in place."""
        for start, end in pairwise(self.bounds.tolist()):
            self.values[start:end].sort()

    def to_arrow(self) -> pa.Array:
        """Convert to an Arrow list column."""
        return pa.ListArray.from_arrays(self.bounds.astype(np.int32), self.values)


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit values."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(31)
    return mixed


def sizes_to_bounds(sizes: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    bounds = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=bounds[1:])
    return bounds


def segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment sizes."""
    return np.arange(len(sizes)).repeat(sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for each start and size."""
    indices = (starts - sizes.cumsum() + sizes).repeat(sizes)
    indices += np.arange(len(indices))
    return indices


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of rows equal in all columns, followed by the end offset of the last run."""
    is_boundary = np.empty(len(columns[0]) + 1, bool)
    is_boundary[0] = is_boundary[-1] = True
    np.not_equal(columns[0][1:], columns[0][:-1], out=is_boundary[1:-1])
    for column in columns[1:]:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return is_boundary.nonzero()[0]


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans. The input must be sorted by start."""
    max_ends = np.maximum.accumulate(ends)
    gaps = np.flatnonzero(starts[1:] > max_ends[:-1])
    return np.concatenate([starts[:1], starts[gaps + 1]]), np.concatenate(
        [max_ends[gaps], max_ends[-1:]]
    )


def element_lengths(column: pa.Array) -> np.ndarray:
    """Return the length of each list, or the byte length of each text. Nulls have length 0."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(column.type) else pc.binary_length
    )
    return length_fn(column).fill_null(0).to_numpy().astype(np.int64)


def iter_slices(
    column: pa.Array, target_elements: int = _SLICE_ELEMENTS
) -> Iterator[slice]:
    """Split a text or list column into slices of about `target_elements` elements to keep temporary arrays small."""
    slice_ids = np.cumsum(element_lengths(column) + 1) // target_elements
    return (
        slice(start, end) for start, end in pairwise(run_bounds(slice_ids).tolist())
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split each batch into smaller batches by applying `iter_slices` to `column`."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(batch[column])
    )


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch],
    keys: Sequence[str],
    column: str,
    target_elements: int,
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by `keys` to about `target_elements` of `column` per batch, without splitting a group."""
    buffered: list[pa.RecordBatch] = []
    size = 0
    for batch in split_batches(batches, column):
        buffered.append(batch)
        size += element_lengths(batch[column]).sum()
        if size >= target_elements:
            combined = pa.concat_batches(buffered)
            last_group_start = run_bounds(*(combined[key].to_numpy() for key in keys))[
                -2
            ]
            if last_group_start:
                yield combined[:last_group_start]
            buffered, size = [combined[last_group_start:]], 0
    if buffered:
        yield pa.concat_batches(buffered)
