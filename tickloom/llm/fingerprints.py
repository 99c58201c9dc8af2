"""Compact MinHash fingerprints for estimating the Jaccard similarity of two texts' word shingles.

One-permutation hashing hashes each shingle once, assigns it to a bin and keeps the minimum hash per bin
(Li, Owen and Zhang, 2012). Densification fills each empty bin from the first non-empty bin in its own
fixed random probe sequence (Shrivastava, 2017). As in b-bit MinHash, only a few low bits of each bin are
stored, and the estimate corrects for chance collisions (Li and König, 2010).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    arrow_udf,
    bit_count,
    greatest,
    lit,
    lower,
    lpad,
    shiftrightunsigned,
    transform,
    when,
    zip_with,
)

from tickloom.llm.arrays import GOLDEN_GAMMA, RaggedArray, mix, segment_ids, iter_slices
from tickloom.llm.corpus import null_to_empty
from tickloom.llm.texts import Texts, hash_sequences, build_shingles

_EMPTY_BIN = np.uint64(2**64 - 1)
_MAX_PROBES_PER_BATCH = 2**18


@dataclass(frozen=True)
class MinHasher:
    """MinHash with `bins` values of `bits` bits each, over ASCII-lowercased shingles of `shingle_words` words."""

    bins: int = 256
    bits: int = 4
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if (
            self.bits not in (1, 2, 4, 8, 16)
            or self.bins < 1
            or self.bins * self.bits % 64
            or self.shingle_words < 1
        ):
            raise ValueError(
                "Bins hold 1, 2, 4, 8 or 16 bits and fill whole 64-bit words; a shingle has a word"
            )

    def fingerprint(self, text: Column | str) -> Column:
        """Compute a text's fingerprint, with its bins bit-packed into an array of longs.

        A text shorter than `shingle_words` words forms a single shingle. All texts without words, including
        null, share one fingerprint that is distinct from all others.
        """

        @arrow_udf("array<bigint>")
        def min_hash(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    self._packed(Texts.of(texts[row_slice])).to_arrow()
                    for row_slice in iter_slices(texts)
                ]
            )

        return min_hash(null_to_empty(text))

    def similarity(self, left: Column | str, right: Column | str) -> Column:
        """Estimate the Jaccard similarity, between 0 and 1, from two fingerprints."""
        lowest_bits = sum(1 << shift for shift in range(0, 64, self.bits))
        mask = lit(int(np.uint64(lowest_bits).view(np.int64)))

        def count_mismatched_bins(left_word: Column, right_word: Column) -> Column:
            shifted = [
                shiftrightunsigned(left_word.bitwiseXOR(right_word), shift)
                for shift in range(self.bits)
            ]
            return bit_count(
                reduce(lambda acc, x: acc.bitwiseOR(x), shifted).bitwiseAND(mask)
            )

        mismatches = aggregate(
            zip_with(left, right, count_mismatched_bins), lit(0), lambda acc, x: acc + x
        )
        return when(
            mismatches.isNotNull(),
            greatest(1 - mismatches / (self.bins * (1 - 2.0**-self.bits)), lit(0.0)),
        )

    def _packed(self, texts: Texts) -> RaggedArray:
        words = texts.words()
        shingles = build_shingles(words, self.shingle_words)
        hashes = hash_sequences(
            texts.lowered().hashes(words.starts, words.ends),
            shingles.starts,
            shingles.ends,
        )
        min_hashes = np.full((len(shingles.counts), self.bins), _EMPTY_BIN)
        np.minimum.at(
            min_hashes.reshape(-1),
            segment_ids(shingles.counts) * self.bins + self._bin_of(hashes),
            hashes,
        )
        self._densify(min_hashes)
        # Rehash with the bin index so that bins densified from the same value have independent low-bit collisions.
        low_bits = mix(
            min_hashes + np.arange(self.bins, dtype=np.uint64) * GOLDEN_GAMMA
        ) & np.uint64(2**self.bits - 1)
        shifts = np.arange(0, 64, self.bits, dtype=np.uint64)
        packed = np.bitwise_or.reduce(
            low_bits.reshape(-1, len(shifts)) << shifts, axis=1
        )
        return RaggedArray(
            packed.view(np.int64),
            np.arange(len(min_hashes) + 1) * (self.bins // len(shifts)),
        )

    def _bin_of(self, hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> np.uint64(32)) * np.uint64(self.bins) >> np.uint64(32)).view(
            np.int64
        )

    def _densify(self, min_hashes: np.ndarray) -> None:
        """Fill empty bins in place, skipping all-empty rows. Probes depend only on the bin index and attempt number."""
        is_filled = min_hashes != _EMPTY_BIN
        rows, bins = np.nonzero(~is_filled & is_filled.any(axis=1, keepdims=True))
        num_attempts = 0
        while len(rows):
            probes_per_bin = max(
                min(num_attempts, _MAX_PROBES_PER_BATCH // len(rows)), 1
            )
            attempts = np.arange(
                num_attempts + 1, num_attempts + probes_per_bin + 1, dtype=np.uint64
            )
            probes = self._bin_of(
                mix(bins.astype(np.uint64)[:, None] + attempts * GOLDEN_GAMMA)
            )
            hits = is_filled[rows[:, None], probes]
            has_hit = hits.any(axis=1)
            source_bins = probes[has_hit, hits[has_hit].argmax(axis=1)]
            min_hashes[rows[has_hit], bins[has_hit]] = min_hashes[
                rows[has_hit], source_bins
            ]
            rows = rows[~has_hit]
            bins = bins[~has_hit]
            num_attempts = num_attempts + probes_per_bin


def with_fingerprints(docs: DataFrame, hasher: MinHasher = MinHasher()) -> DataFrame:
    """Add a `fingerprint` column computed from the full `text`, without a shuffle.

    Identical texts have identical fingerprints, and null is treated as empty. All rows are kept, including
    duplicates. Other columns pass through; an existing `fingerprint` column is replaced.
    """
    return docs.withColumn("fingerprint", hasher.fingerprint("text"))


def as_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as a lowercase hexadecimal string."""
    return lower(
        array_join(transform(fingerprint, lambda word: lpad(F.hex(word), 16, "0")), "")
    )
