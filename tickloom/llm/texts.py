"""Vectorized word splitting, shingling and hashing for a batch of texts stored in one byte array."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tickloom.llm.arrays import GOLDEN_GAMMA, sizes_to_bounds, mix, concat_ranges

_UINT64_BYTES = 8
_BYTE_MASKS = np.array(
    [2 ** (8 * size) - 1 for size in range(_UINT64_BYTES + 1)], np.uint64
)
_INVERSE_GOLDEN = np.uint64(pow(int(GOLDEN_GAMMA), -1, 2**64))


class Spans(NamedTuple):
    """Half-open ranges of an array. The spans of text i are at indices `bounds[i]:bounds[i + 1]`."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of spans in each text."""
        return np.diff(self.bounds)


class Texts(NamedTuple):
    """A batch of UTF-8 texts, where text i is `data[bounds[i]:bounds[i + 1]]`."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Texts:
        """Build a batch from an Arrow string or binary column, treating nulls as empty texts."""
        filled = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = filled.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(filled) + 1, filled.offset * 8)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    @property
    def sizes(self) -> np.ndarray:
        """The length of each text in bytes."""
        return np.diff(self.bounds)

    def to_arrow(self) -> pa.Array:
        """Convert the texts to an Arrow binary array."""
        buffers = [
            None,
            pa.py_buffer(self.bounds.astype(np.int32)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self.bounds) - 1, buffers)

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> Texts:
        """Extract each byte range as a separate text."""
        return Texts(
            self.data[concat_ranges(starts, ends - starts)],
            sizes_to_bounds(ends - starts),
        )

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each byte position."""
        return np.searchsorted(self.bounds, positions, "right") - 1

    def lowered(self) -> Texts:
        """Return the texts with ASCII letters lowercased."""
        is_upper = self.data - np.uint8(ord("A")) < 26
        return Texts(
            self.data + is_upper.view(np.uint8) * np.uint8(ord("a") - ord("A")),
            self.bounds,
        )

    def runs(self, mask: np.ndarray) -> Spans:
        """Return the maximal runs of bytes where `mask` is true, split at text boundaries."""
        continues_run = np.zeros(len(mask) + 1, bool)
        np.logical_and(mask[1:], mask[:-1], out=continues_run[1:-1])
        continues_run[self.bounds] = False
        starts = np.flatnonzero(mask > continues_run[:-1])
        return Spans(
            starts,
            np.flatnonzero(mask > continues_run[1:]) + 1,
            np.searchsorted(starts, self.bounds),
        )

    def words(self) -> Spans:
        """Return the byte spans of words, splitting on ASCII whitespace."""
        return self.runs(
            (self.data != ord(" "))
            & (self.data - np.uint8(ord("\t")) > ord("\r") - ord("\t"))
        )

    def cells(self) -> np.ndarray:
        """Return the 8 bytes starting at each position as a little-endian uint64, zero-padding the end of the batch."""
        padded = np.concatenate([self.data, np.zeros(_UINT64_BYTES, np.uint8)])
        return np.ndarray(len(self.data), "<u8", padded, strides=1)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash of each byte range. Ranges must be non-empty."""
        sizes = ends - starts
        block_counts = (sizes + _UINT64_BYTES - 1) // _UINT64_BYTES
        bounds = sizes_to_bounds(block_counts)
        offsets = concat_ranges(0, block_counts) * _UINT64_BYTES
        blocks = self.cells()[starts.repeat(block_counts) + offsets]
        blocks[bounds[1:] - 1] &= _BYTE_MASKS[
            sizes - (block_counts - 1) * _UINT64_BYTES
        ]
        blocks += (offsets + _UINT64_BYTES).view(np.uint64) * GOLDEN_GAMMA
        return mix(np.add.reduceat(mix(blocks), bounds[:-1]) + sizes.view(np.uint64))


def hash_sequences(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit polynomial rolling hash of each short range of `hashes`, using prefix sums."""
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(
        hashes * np.full(len(hashes), GOLDEN_GAMMA).cumprod(), out=prefix_sums[1:]
    )
    return mix(
        (prefix_sums[ends] - prefix_sums[starts])
        * np.full(len(hashes), _INVERSE_GOLDEN).cumprod()[starts]
    )


def build_shingles(words: Spans, width: int) -> Spans:
    """Return all `width`-word shingles as word index ranges. The words of a shorter text form a single shingle."""
    counts = np.where(words.counts > 0, np.maximum(words.counts - width + 1, 1), 0)
    starts = concat_ranges(words.bounds[:-1], counts)
    return Spans(
        starts,
        starts + np.minimum(words.counts, width).repeat(counts),
        sizes_to_bounds(counts),
    )
