"""Represent documents as sorted sets of word shingles, with rare shingles first.

Prefix filtering returns the same results under any global ordering, but a good ordering produces
fewer candidate pairs. Shingles are ordered by corpus frequency, estimated with a sketch, and then
by descending length, since long words are rare.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from tickloom.llm.arrays import (
    RaggedArray,
    sizes_to_bounds,
    mix,
    segment_ids,
    concat_ranges,
    run_bounds,
    split_batches,
)
from tickloom.llm.set_join import JaccardThreshold
from tickloom.llm.texts import Texts, hash_sequences, build_shingles

SKETCH_CELLS = 2**20

_SKETCH_ROWS = 2**8
# Token layout, high to low: a zero bit, 3 bits of frequency level, 6 bits of inverted length, then the hash.
_LEVEL_SHIFT, _SHORTNESS_SHIFT = 60, 54
_TOP_LEVEL, _LONGEST = 7, 63
# Signature layout, high to low: a zero bit, 8 bits of inverted rarity score, then the hash.
_COMMONNESS_SHIFT, _RAREST = 55, 255
# Extra bins make it unlikely that the tokens of a small set collide in too few bins.
_SPARE_BINS = 16


@dataclass(frozen=True)
class Shingler:
    """Converts texts to token sets, with one token per distinct ASCII-lowercased shingle of `width` words."""

    width: int
    levels: Broadcast

    @classmethod
    def ordered_for(cls, docs: DataFrame, width: int) -> Shingler:
        """Build a shingler from a corpus frequency sketch, broadcasting one byte for each of its `SKETCH_CELLS`."""
        schema = "row int, counts array<bigint>"
        partial_counts = docs.select("text").mapInArrow(
            partial(_count_sketch_cells, width=width), schema
        )
        merged_counts = (
            partial_counts.repartition("row")
            .mapInArrow(_merge_sketch_batches, schema)
            .toArrow()
        )
        counts = _sum_sketch_counts(merged_counts.to_batches()).ravel()
        # A cell is frequent only if it exceeds the noise floor that rare shingles add to every cell.
        median_count = np.median(counts)
        noise = 4 + 6 * np.median(np.abs(counts - median_count))
        levels = np.ceil(
            np.log2(np.maximum((counts - median_count) / noise, 1)) / 2
        ).clip(max=_TOP_LEVEL)
        return cls(
            width, docs.sparkSession.sparkContext.broadcast(levels.astype(np.uint8))
        )

    def of(self, texts: Texts) -> RaggedArray:
        """Return each text's sorted, distinct tokens. A text under `width` words has one, or none if it is blank."""
        tokens, bounds = _shingle_tokens(texts, self.width)
        tokens |= (
            self.levels.value[tokens % SKETCH_CELLS].astype(np.int64) << _LEVEL_SHIFT
        )
        RaggedArray(tokens, bounds).sort_each()
        distinct_indices = run_bounds(tokens, segment_ids(np.diff(bounds)))[:-1]
        return RaggedArray(
            tokens[distinct_indices], distinct_indices.searchsorted(bounds)
        )


def signatures(sets: RaggedArray, threshold: JaccardThreshold) -> RaggedArray:
    """Compute a few signatures per set, such that similar sets always share one and unrelated sets rarely do.

    Tokens are hash-partitioned into bins, and the hash of each bin is a signature. Sets that differ in
    d tokens differ in at most d bins (Deng et al., 2015), so they share one of their d + 1 rarest bins.
    Unlike a single token, a combination of tokens stays selective as the corpus grows.

    The number of bins depends on the size class. Two sets are matched in the larger set's class, which
    is either the smaller set's class or the next one. Below a threshold of about 0.6, empty bins are
    needed as signatures too, so all sets of similar size become candidate pairs.
    """
    class_width = max(3 * math.log(threshold.united / threshold.shared), 0.1)
    max_partner_sizes = threshold.largest_partner(sets.sizes)
    min_class, max_class = (
        (np.log1p(size) // class_width).astype(np.int64)
        for size in (sets.sizes, max_partner_sizes)
    )
    class_counts = (max_class - min_class + 1) * (sets.sizes > 0)
    rows = segment_ids(class_counts)
    size_classes = concat_ranges(min_class, class_counts)
    max_differences = np.exp((size_classes + 1) * class_width) * (
        threshold.united / threshold.shared - 1
    )
    bins = _bin_hashes(
        sets.take(rows),
        (1.25 * max_differences).astype(np.int64) + _SPARE_BINS + size_classes,
    )
    bins.sort_each()
    prefix_sizes = (max_partner_sizes - sets.sizes + 1)[rows]
    return RaggedArray(
        bins.values[concat_ranges(bins.bounds[:-1], prefix_sizes)],
        sizes_to_bounds(prefix_sizes)[sizes_to_bounds(class_counts)],
    )


def _bin_hashes(sets: RaggedArray, bin_counts: np.ndarray) -> RaggedArray:
    """Partition each set into bins and hash each bin, so that bins with many long, rare shingles sort first."""
    tokens = sets.values
    bounds = sizes_to_bounds(bin_counts)
    bin_ids = bounds[:-1].repeat(sets.sizes) + tokens % bin_counts.repeat(sets.sizes)
    hash_sums = mix(concat_ranges(bin_counts << 32, bin_counts).view(np.uint64))
    rarity = np.zeros(bounds[-1], np.int64)
    np.add.at(hash_sums, bin_ids, mix(tokens.view(np.uint64)))
    shingle_lengths = _LONGEST - (tokens >> _SHORTNESS_SHIFT & _LONGEST)
    np.add.at(rarity, bin_ids, 1 + (shingle_lengths >> (tokens >> _LEVEL_SHIFT)))
    hashes = (hash_sums >> np.uint64(64 - _COMMONNESS_SHIFT)).view(np.int64)
    return RaggedArray(
        np.maximum(_RAREST - rarity, 0) << _COMMONNESS_SHIFT | hashes, bounds
    )


def _shingle_tokens(texts: Texts, width: int) -> RaggedArray:
    words = texts.words()
    starts, ends, bounds = build_shingles(words, width)
    hashes = hash_sequences(
        texts.lowered().hashes(words.starts, words.ends), starts, ends
    )
    cumulative_bytes = sizes_to_bounds(words.ends - words.starts)
    inverted_lengths = np.maximum(
        _LONGEST - (cumulative_bytes[ends] - cumulative_bytes[starts]), 0
    )
    return RaggedArray(
        inverted_lengths << _SHORTNESS_SHIFT
        | (hashes >> np.uint64(64 - _SHORTNESS_SHIFT)).view(np.int64),
        bounds,
    )


def _sketch_to_batch(counts: np.ndarray) -> pa.RecordBatch:
    sketch = counts.reshape(_SKETCH_ROWS, -1)
    nonzero_rows = np.flatnonzero(sketch.any(axis=1))
    cells = RaggedArray(
        sketch[nonzero_rows].ravel(), np.arange(len(nonzero_rows) + 1) * sketch.shape[1]
    )
    return pa.record_batch(
        {"row": nonzero_rows.astype(np.int32), "counts": cells.to_arrow()}
    )


def _count_sketch_cells(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(SKETCH_CELLS, np.int64)
    for batch in split_batches(batches):
        np.add.at(
            counts,
            _shingle_tokens(Texts.of(batch["text"]), width).values % SKETCH_CELLS,
            1,
        )
    yield _sketch_to_batch(counts)


def _sum_sketch_counts(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
    sketch = np.zeros((_SKETCH_ROWS, SKETCH_CELLS // _SKETCH_ROWS), np.int64)
    for batch in batches:
        cells = RaggedArray.of(batch["counts"])
        for index, row in enumerate(batch["row"].to_pylist()):
            sketch[row] += cells.at(index)
    return sketch


def _merge_sketch_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    yield _sketch_to_batch(_sum_sketch_counts(batches))
