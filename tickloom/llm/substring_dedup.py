"""Deduplicate word sequences across documents using difference cover sampling.

A difference cover is a set of residues such that any two positions can be shifted into it by the same
offset, smaller than the period (Burkhardt and Kärkkäinen, 2003). Word n-grams are therefore hashed
only at covered positions, about a fifth of the total, and two equal windows still contain such an
anchor at the same offset. Duplicate anchors are then extended word by word in both directions.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from tickloom.llm.arrays import mix, segment_ids, concat_ranges, run_bounds
from tickloom.llm.corpus import to_keyed_documents
from tickloom.llm.passages import (
    SHARD_BYTES,
    Anchors,
    Passages,
    Windows,
    remove_repeats,
)
from tickloom.llm.texts import Spans, Texts, hash_sequences

# Perfect difference sets by period: every nonzero residue is the difference of exactly one pair.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
    91: (0, 1, 3, 9, 27, 49, 56, 61, 77, 81),
}


def remove_repeated_words(
    docs: DataFrame, min_words: int = 50, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every sequence of `min_words` words that also occurs in a document with a smaller `doc_id`.

    Words are split on ASCII whitespace and compared exactly. Duplicates are detected on the original
    input, and repeats within a single document are kept. Returns one row per input row: `doc_id`,
    `n_words`, `n_removed`, the `removed` UTF-8 byte ranges (`start`, exclusive `end`) and the remaining
    `text` with its whitespace preserved.

    Null text is treated as empty, and null IDs sort last. Duplicate rows count as the same document and
    do not match each other. Other columns are ignored, and empty input gives empty output.
    """
    if min_words < 1:
        raise ValueError("A repeat has at least one word")
    # A longer period hashes fewer positions, but makes the anchors shorter.
    period = max(
        period for period in DIFFERENCE_COVERS if period <= max(2 * min_words // 3, 1)
    )
    return remove_repeats(
        to_keyed_documents(docs), _CoverMatcher(min_words, period), shard_bytes
    ).selectExpr(
        "doc_id",
        "size AS n_words",
        "size - kept_size AS n_removed",
        "removed",
        "string(kept) AS text",
    )


@dataclass(frozen=True)
class _CoverMatcher:
    length: int
    period: int
    counts_own_document = False

    def sizes(self, texts: Texts) -> np.ndarray:
        return texts.words().counts

    def anchors(self, texts: Texts) -> Anchors:
        """Return the anchors at covered positions. A span's phase is the index of its first word in the text."""
        words = texts.words()
        positions, rows, hashes = self._covered(
            words, texts.hashes(words.starts, words.ends), 0
        )
        first_word = np.maximum(positions - self.period + 1, words.bounds[rows])
        last_word = np.minimum(positions + self.length, words.bounds[rows + 1]) - 1
        return Anchors(
            hashes,
            words.starts[first_word],
            words.ends[last_word],
            first_word - words.bounds[rows],
        )

    def windows(self, passages: Passages) -> Windows:
        words = passages.texts.words()
        # Dictionary-encode the words so that comparisons are exact.
        word_ids = (
            passages.texts.cut(words.starts, words.ends)
            .to_arrow()
            .dictionary_encode()
            .indices.to_numpy()
        )
        positions, rows, hashes = self._covered(
            words, mix(word_ids.astype(np.uint64)), passages.phases
        )

        # Pad with unique sentinels so that a match cannot extend past the ends of its passage.
        padded_positions = (
            np.arange(len(word_ids)) + segment_ids(words.counts) + self.period
        )
        padded_ids = -1 - np.arange(
            padded_positions[-1] + self.length + 1, dtype=np.int32
        )
        padded_ids[padded_positions] = word_ids
        is_duplicate = self._extend(
            padded_ids, padded_positions[positions], hashes, passages.documents[rows]
        )

        window_starts = concat_ranges(
            words.bounds[:-1], np.maximum(words.counts - self.length + 1, 0)
        )
        return Windows(
            words.starts[window_starts],
            words.ends[window_starts + self.length - 1],
            is_duplicate[padded_positions[window_starts]],
        )

    def canonical(self, window: bytes) -> bytes:
        return b" ".join(window.split())

    def _covered(
        self, words: Spans, word_hashes: np.ndarray, phases: np.ndarray | int
    ) -> tuple[np.ndarray, ...]:
        """Return each anchor's word position, row index and hash, skipping texts shorter than a window."""
        anchor_length = self.length - self.period + 1
        counts = np.where(
            words.counts >= self.length, words.counts - anchor_length + 1, 0
        )
        is_covered = np.isin(np.arange(self.period), DIFFERENCE_COVERS[self.period])
        positions = concat_ranges(words.bounds[:-1], counts)[
            is_covered[concat_ranges(phases, counts) % self.period]
        ]
        rows = np.searchsorted(words.bounds, positions, "right") - 1
        return (
            positions,
            rows,
            hash_sequences(word_hashes, positions, positions + anchor_length),
        )

    def _extend(
        self,
        word_ids: np.ndarray,
        positions: np.ndarray,
        hashes: np.ndarray,
        documents: np.ndarray,
    ) -> np.ndarray:
        """Extend anchor matches and flag the first word of each window that also occurs in an earlier document.

        Each occurrence of an anchor is compared only with the earliest one, which resolves the windows
        inside the match. A window that spans a mismatch can only equal windows with the same word at
        that offset, so it is retried within that subgroup. This avoids comparing all pairs.
        """
        # Each occurrence represents the windows that start at word offsets [low, high) from it.
        low = np.full(len(positions), 1 - self.period)
        high = np.ones(len(positions), np.int64)
        pending = np.stack([hashes.view(np.int64), documents, positions, low, high])
        coverage_deltas = np.zeros(len(word_ids), np.int64)
        while pending.size:
            pending = pending[:, np.lexsort(pending[1::-1])]
            group_bounds = run_bounds(pending[0])
            first_indices = group_bounds[:-1].repeat(np.diff(group_bounds))
            later_indices = np.flatnonzero(
                first_indices != np.arange(len(first_indices))
            )
            group_keys, documents, positions, low, high = pending[:, later_indices]
            _, first_documents, first_positions, _, _ = pending[
                :, first_indices[later_indices]
            ]

            left, right = self._mismatches(word_ids, positions, first_positions)
            match_low = np.clip(left + 1, low, high)
            match_high = np.clip(right - self.length + 1, match_low, high)
            is_later_document = documents > first_documents
            np.add.at(coverage_deltas, (positions + match_low)[is_later_document], 1)
            np.add.at(coverage_deltas, (positions + match_high)[is_later_document], -1)

            unresolved = []
            for mismatch, start, end in (
                (left, low, match_low),
                (right, match_high, high),
            ):
                subgroup_keys = mix(
                    (
                        group_keys + (mismatch << 32) + word_ids[positions + mismatch]
                    ).view(np.uint64)
                ).view(np.int64)
                unresolved.append(
                    np.stack([subgroup_keys, documents, positions, start, end])[
                        :, start < end
                    ]
                )
            pending = np.hstack(unresolved)
        return coverage_deltas.cumsum() > 0

    def _mismatches(
        self, word_ids: np.ndarray, positions: np.ndarray, other_positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the nearest mismatch offsets before and at or after each position pair, capped at the window limits."""
        contexts = np.lib.stride_tricks.sliding_window_view(
            word_ids, self.period + self.length + 1
        )
        is_mismatch = (
            contexts[positions - self.period] != contexts[other_positions - self.period]
        )
        is_mismatch[:, [0, -1]] = True
        return -1 - is_mismatch[:, self.period - 1 :: -1].argmax(axis=1), is_mismatch[
            :, self.period :
        ].argmax(axis=1)
