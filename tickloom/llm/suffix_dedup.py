"""Exact substring deduplication of a corpus using suffix arrays (based on Lee et al., 2022).

`passages` shards the corpus so that equal substrings are co-located. In each shard's suffix array,
suffixes with a common prefix are adjacent. Every occurrence but the earliest is a duplicate.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8

from tickloom.llm.arrays import GOLDEN_GAMMA, concat_ranges, run_bounds
from tickloom.llm.corpus import to_keyed_documents
from tickloom.llm.passages import (
    SHARD_BYTES,
    Anchors,
    Passages,
    Windows,
    remove_repeats,
)
from tickloom.llm.suffix_array import build_suffix_arrays
from tickloom.llm.texts import Texts

_SEED_BYTES = 8
_WINDOW_BATCH_SIZE = 2**15
_POSITION_MASK = np.uint64(2**32 - 1)


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 100, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every substring of `min_bytes` UTF-8 bytes that also occurs earlier in the corpus.

    An earlier occurrence has a smaller `doc_id`, or a smaller offset in the same text, even if the two
    overlap. Duplicates are detected on the original input and never span documents. Returns one row per
    input row: `doc_id`, `n_bytes`, the merged `removed` ranges (`start`, exclusive `end`), the `kept`
    bytes, and those bytes decoded as `text`, with partially removed characters replaced by U+FFFD.

    Null text is treated as empty, and null IDs sort last. Duplicate rows count as the same document and
    do not match each other. Other columns are ignored, and empty input gives empty output.
    """
    if min_bytes < 1:
        raise ValueError("A repeat has at least one byte")
    return remove_repeats(
        to_keyed_documents(docs), _SuffixMatcher(min_bytes), shard_bytes
    ).select(
        "doc_id",
        col("size").alias("n_bytes"),
        "removed",
        "kept",
        make_valid_utf8(col("kept").cast("string")).alias("text"),
    )


@dataclass(frozen=True)
class _SuffixMatcher:
    length: int
    counts_own_document = True

    def sizes(self, texts: Texts) -> np.ndarray:
        return texts.sizes

    def anchors(self, texts: Texts) -> Anchors:
        """Select a content-defined anchor for each window, covering just over half of it.

        The anchor starts at the offset of the window's 8-byte minimizer, modulo the number of candidate
        offsets, so adjacent windows usually share an anchor (mod-minimizers; Groot Koerkamp and Pibiri, 2024).
        """
        n_candidates = max((self.length - _SEED_BYTES + 1) // 2, 1)
        seeds = texts.cells()
        anchor_batches = [np.empty((3, 0), np.int64)]
        for batch_start in range(0, len(seeds) - self.length + 1, _WINDOW_BATCH_SIZE):
            batch_end = batch_start + _WINDOW_BATCH_SIZE
            starts = positions = self._window_starts(
                np.clip(texts.bounds, batch_start, batch_end + self.length - 1)
            )
            if n_candidates > 1:
                minimizers = (
                    _find_minimizer_positions(
                        seeds[batch_start : batch_end + 2 * n_candidates],
                        2 * n_candidates,
                    )[starts - batch_start]
                    + batch_start
                )
                positions = minimizers - n_candidates * (
                    minimizers - starts >= n_candidates
                )
            run_offsets = run_bounds(positions)
            anchor_batches.append(
                np.stack(
                    [
                        positions[run_offsets[:-1]],
                        starts[run_offsets[:-1]],
                        starts[run_offsets[1:] - 1] + self.length,
                    ]
                )
            )
        positions, starts, ends = np.hstack(anchor_batches)
        return Anchors(
            texts.hashes(positions, positions + self.length - n_candidates + 1),
            starts,
            ends,
            np.zeros_like(starts),
        )

    def windows(self, passages: Passages) -> Windows:
        texts = passages.texts
        starts = self._window_starts(texts.bounds)
        is_window_start = np.zeros(len(texts.data), bool)
        is_window_start[starts] = True
        suffixes = build_suffix_arrays(
            Texts(texts.data, texts.bounds[passages.shard_bounds])
        )
        suffixes = suffixes[is_window_start[suffixes]]

        group_starts = np.flatnonzero(self._differs_from_previous(texts.data, suffixes))
        corpus_positions = concat_ranges(
            (passages.documents << 32) + passages.offsets, texts.sizes
        )[suffixes]
        first_positions = np.minimum.reduceat(corpus_positions, group_starts).repeat(
            np.diff(group_starts, append=len(suffixes))
        )
        is_duplicate = np.zeros(len(texts.data), bool)
        is_duplicate[suffixes] = corpus_positions > first_positions
        return Windows(starts, starts + self.length, is_duplicate[starts])

    def canonical(self, window: bytes) -> bytes:
        return window

    def _window_starts(self, bounds: np.ndarray) -> np.ndarray:
        return concat_ranges(
            bounds[:-1], np.maximum(np.diff(bounds) - self.length + 1, 0)
        )

    def _differs_from_previous(
        self, data: np.ndarray, suffixes: np.ndarray
    ) -> np.ndarray:
        windows = np.lib.stride_tricks.sliding_window_view(data, self.length)
        differs = np.ones(len(suffixes), bool)
        for batch_start in range(1, len(suffixes), _WINDOW_BATCH_SIZE):
            batch = windows[
                suffixes[batch_start - 1 : batch_start + _WINDOW_BATCH_SIZE]
            ]
            differs[batch_start : batch_start + _WINDOW_BATCH_SIZE] = (
                batch[1:] != batch[:-1]
            ).any(axis=1)
        return differs


def _find_minimizer_positions(seeds: np.ndarray, width: int) -> np.ndarray:
    """Return the position of the leftmost minimum hash in each sliding window of `width` seeds."""
    min_keys = (seeds * GOLDEN_GAMMA) & ~_POSITION_MASK | np.arange(
        len(seeds), dtype=np.uint64
    )
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
        current_width = current_width + step
    return (min_keys & _POSITION_MASK).view(np.int64)
