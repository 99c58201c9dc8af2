"""Co-locate candidate duplicate passages in shards of bounded size.

A window is the shortest span that counts as a duplicate. A `Matcher` selects anchors in the texts
such that equal windows share an anchor. The first stage shuffles only anchor hashes, and a window
whose anchors occur once is known to be unique. Every other anchor gets a shard key (`home`): the
minimum ID of the text blocks that contain it. Adjacent anchors in a copied passage have the same
key, so the passage is shuffled as a single row, and the matcher compares the actual texts.

A skewed key is salted into several shards. The matcher then pre-aggregates: only the first occurrence
of each window in a task is shuffled, as a digest in a packed bucket, for deduplication across tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    expr,
    pmod,
    shiftleft,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tickloom.llm.arrays import (
    sizes_to_bounds,
    element_lengths,
    merge_spans,
    segment_ids,
    run_bounds,
    split_batches,
    rebatch_by_group,
)
from tickloom.llm.corpus import DOC_KEY, DOC_KEY_SCHEMA, materialize
from tickloom.llm.texts import Texts
from tickloom.llm.window_digests import (
    SPAN_COLUMNS,
    WINDOW_RECORD_DTYPE,
    build_digest_records,
    split_first_and_duplicates,
    pack_into_buckets,
    unpack_records,
)

SHARD_BYTES = 2**16
# All windows in a passage start within a range of this many bytes.
PASSAGE_BYTES = 2**12

_BYTES_PER_SHARD_KEY = 2**10
_BATCH_BYTES = 3 * 2**19
# Number of windows a task buffers before flushing. Also the target number of windows per bucket.
_MAX_BUFFERED_WINDOWS = 2**19

_SPANS_ARROW_SCHEMA = pa.schema(
    {"id": pa.int64(), "variant": pa.int32(), "start": pa.int32(), "end": pa.int32()}
)
_MATCH_RESULTS_SCHEMA = pa.schema(
    [*_SPANS_ARROW_SCHEMA, ("bucket", pa.int64()), ("packed", pa.binary())]
)


class Anchors(NamedTuple):
    """Anchors in text order, each with its hash and the byte range its windows cover in the batch."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    phases: np.ndarray


class Passages(NamedTuple):
    """A batch of complete shards. Shard i holds passages `shard_bounds[i]` to `shard_bounds[i + 1]`.

    `documents` ranks the passages' documents in corpus order. `offsets` holds each passage's byte
    offset in its document, and `phases` holds its start position as reported by its first anchor.
    """

    texts: Texts
    shard_bounds: np.ndarray
    documents: np.ndarray
    offsets: np.ndarray
    phases: np.ndarray


class Windows(NamedTuple):
    """Byte ranges of all windows in a batch of passages, in text order, flagged if they duplicate an earlier one."""

    starts: np.ndarray
    ends: np.ndarray
    repeated: np.ndarray


class Matcher(Protocol):
    """Interface for defining windows and finding duplicates among passages that fit in memory.

    A window has `length` bytes or words. It is a duplicate if it occurs in an earlier document or,
    when `counts_own_document` is true, earlier in the same document.
    """

    length: int
    counts_own_document: bool

    def sizes(self, texts: Texts) -> np.ndarray:
        """Return the number of bytes or words in each text."""

    def anchors(self, texts: Texts) -> Anchors:
        """Select anchors such that any two equal windows are covered by anchors with the same hash."""

    def windows(self, passages: Passages) -> Windows:
        """Flag duplicates by comparing each window with at least all other windows in its shard."""

    def canonical(self, window: bytes) -> bytes:
        """Return a canonical encoding that two windows share if and only if they are equal."""


def remove_repeats(
    documents: DataFrame, matcher: Matcher, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove all duplicate windows from keyed documents.

    Returns each row's `doc_id`, the remaining bytes (`kept`), `size` and `kept_size` in the matcher's
    units, and the maximal `removed` byte ranges, each with a `start` and an exclusive `end`.
    """
    candidate_spans = _find_candidate_spans(documents, matcher)
    key_loads = materialize(
        candidate_spans.groupBy("home").agg(expr("sum(end - start) AS load")),
        "home-loads",
    )
    salt = pmod(xxhash64(*DOC_KEY, "start"), ceil(col("load") / shard_bytes))
    passages = documents.join(
        _collect_spans_by_document(
            candidate_spans.join(key_loads, "home").withColumn("salt", salt)
        ),
        DOC_KEY,
    ).mapInArrow(
        _extract_passages,
        f"{DOC_KEY_SCHEMA}, text binary, start int, phase int, home bigint, load bigint, salt bigint",
    )
    salted_bytes = (
        key_loads.where(col("load") > shard_bytes).agg(F.sum("load")).first()[0] or 1
    )
    duplicate_spans = _collect_spans_by_document(
        _find_repeated_spans(
            passages,
            matcher,
            shard_bytes,
            math.ceil(salted_bytes / _MAX_BUFFERED_WINDOWS),
        )
    )
    return documents.join(duplicate_spans, DOC_KEY, "left").mapInArrow(
        partial(_remove_spans, matcher=matcher),
        "doc_id bigint, kept binary, size bigint, kept_size bigint, removed array<struct<start: bigint, end: bigint>>",
    )


def _collect_spans_by_document(spans: DataFrame) -> DataFrame:
    return spans.groupBy(*DOC_KEY).agg(
        collect_list(struct(*spans.drop(*DOC_KEY).columns)).alias("spans")
    )


def _find_candidate_spans(documents: DataFrame, matcher: Matcher) -> DataFrame:
    """Return spans with an anchor that occurs more than once, each with its shard key (`home`)."""
    anchors = documents.mapInArrow(
        partial(_find_anchors, matcher=matcher),
        f"{DOC_KEY_SCHEMA}, hash bigint, hits int, start int, end int, phase int",
    )
    block_id = shiftleft("id", 16).bitwiseXOR(expr(f"start div {_BYTES_PER_SHARD_KEY}"))
    shard_keys = anchors.groupBy("hash").agg(
        F.min(block_id).alias("home"), F.sum("hits").alias("hits")
    )
    return materialize(
        anchors.join(
            materialize(shard_keys.where("hits > 1").drop("hits"), "anchor-homes"),
            "hash",
        )
        .groupBy(*DOC_KEY, "home", expr(f"start div {PASSAGE_BYTES}").alias("part"))
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.min("phase").alias("phase"),
        )
        .drop("part"),
        "passages",
    )


def _find_repeated_spans(
    passages: DataFrame, matcher: Matcher, shard_bytes: int, buckets: int
) -> DataFrame:
    """Return spans that together cover all duplicate windows in the passages."""
    # Sort by load so that similarly sized shards are batched together.
    shards = passages.repartition("home", "salt").sortWithinPartitions(
        "load", "home", "salt"
    )
    match_shards = partial(
        _match_shards, matcher=matcher, shard_bytes=shard_bytes, buckets=buckets
    )
    match_results = materialize(
        shards.mapInArrow(match_shards, from_arrow_schema(_MATCH_RESULTS_SCHEMA)),
        "repeats",
    )

    def find_bucket_duplicates(bucket: pa.Table) -> pa.Table:
        _, duplicates = split_first_and_duplicates(
            unpack_records(bucket["packed"]), matcher.counts_own_document
        )
        return pa.table(duplicates)

    cross_task_duplicates = (
        match_results.select("bucket", "packed")
        .dropna()
        .groupBy("bucket")
        .applyInArrow(find_bucket_duplicates, from_arrow_schema(_SPANS_ARROW_SCHEMA))
    )
    # Windows that start this close together overlap. Merging them keeps the span list short for long documents.
    overlapping_spans = (
        match_results.select(*SPAN_COLUMNS)
        .dropna()
        .union(cross_task_duplicates)
        .groupBy(*DOC_KEY, expr(f"start div {matcher.length}"))
    )
    return overlapping_spans.agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    ).select(*SPAN_COLUMNS)


def _to_span_columns(
    batch: pa.RecordBatch,
    texts: Texts,
    starts: np.ndarray,
    ends: np.ndarray,
    offsets: np.ndarray | int = 0,
) -> dict[str, pa.Array]:
    """Convert batch-relative spans to `SPAN_COLUMNS`, given the `offsets` of the texts in their documents."""
    rows = texts.row_at(starts)
    shift = (texts.bounds[:-1] - offsets)[rows]
    positions = {
        "start": pa.array(starts - shift, pa.int32()),
        "end": pa.array(ends - shift, pa.int32()),
    }
    return {name: batch[name].take(rows) for name in DOC_KEY} | positions


def _find_anchors(
    batches: Iterator[pa.RecordBatch], matcher: Matcher
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        texts = Texts.of(batch["text"])
        anchors = matcher.anchors(texts)
        rows = texts.row_at(anchors.starts)
        # Periodic text produces runs of the same anchor, so collapse each run into one row.
        runs = run_bounds(
            anchors.hashes, rows, (anchors.starts - texts.bounds[rows]) // PASSAGE_BYTES
        )
        run_starts = runs[:-1]
        columns = _to_span_columns(
            batch, texts, anchors.starts[run_starts], anchors.ends[runs[1:] - 1]
        ) | {
            "hash": anchors.hashes[run_starts].view(np.int64),
            "hits": np.diff(runs).astype(np.int32),
            "phase": anchors.phases[run_starts].astype(np.int32),
        }
        yield pa.record_batch(columns).select(
            [*DOC_KEY, "hash", "hits", "start", "end", "phase"]
        )


def _flatten_spans(
    batch: pa.RecordBatch, texts: Texts
) -> tuple[pa.StructArray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the flattened spans, their row indices, and their batch-relative start and end offsets."""
    spans = batch["spans"].flatten()
    rows = segment_ids(element_lengths(batch["spans"]))
    starts, ends = (
        texts.bounds[rows] + spans.field(name).to_numpy() for name in ("start", "end")
    )
    return spans, rows, starts, ends


def _extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        texts = Texts.of(batch["text"])
        spans, rows, starts, ends = _flatten_spans(batch, texts)
        data = texts.data.tobytes()
        passage_texts = pa.array(
            (data[start:end] for start, end in zip(starts.tolist(), ends.tolist())),
            pa.binary(),
        )
        metadata = {
            name: spans.field(name)
            for name in ("start", "phase", "home", "load", "salt")
        }
        yield pa.record_batch(
            {name: batch[name].take(rows) for name in DOC_KEY}
            | {"text": passage_texts}
            | metadata
        )


def _match_shards(
    batches: Iterator[pa.RecordBatch], matcher: Matcher, shard_bytes: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Yield duplicate spans, plus buckets of windows that may have an earlier occurrence in another task."""
    buffered_records = np.empty(0, WINDOW_RECORD_DTYPE)
    for batch in rebatch_by_group(batches, ["home", "salt"], "text", _BATCH_BYTES):
        passages = _batch_to_passages(batch)
        texts, windows = passages.texts, matcher.windows(passages)
        rows = texts.row_at(windows.starts)
        duplicate_spans = _merge_spans_within_texts(
            *(
                column[windows.repeated]
                for column in (rows, windows.starts, windows.ends)
            )
        )
        yield _build_match_results(
            _to_span_columns(batch, texts, *duplicate_spans, passages.offsets)
        )

        unresolved = np.flatnonzero(
            (batch["load"].to_numpy() > shard_bytes)[rows] & ~windows.repeated
        )
        if len(unresolved):
            starts, ends, data = (
                windows.starts[unresolved],
                windows.ends[unresolved],
                texts.data.tobytes(),
            )
            contents = (
                matcher.canonical(data[start:end])
                for start, end in zip(starts.data, ends.data)
            )
            new_records = build_digest_records(
                _to_span_columns(batch, texts, starts, ends, passages.offsets), contents
            )
            buffered_records, duplicates = split_first_and_duplicates(
                np.concatenate([buffered_records, new_records]),
                matcher.counts_own_document,
            )
            yield _build_match_results(duplicates)
        if len(buffered_records) > _MAX_BUFFERED_WINDOWS:
            yield _build_match_results(pack_into_buckets(buffered_records, buckets))
            buffered_records = buffered_records[:0]
    yield _build_match_results(pack_into_buckets(buffered_records, buckets))


def _build_match_results(columns: dict) -> pa.RecordBatch:
    """Build a batch of span rows or bucket rows, filling the missing columns with nulls."""
    num_rows = len(next(iter(columns.values())))
    return pa.record_batch(
        {field.name: pa.nulls(num_rows, field.type) for field in _MATCH_RESULTS_SCHEMA}
        | columns
    )


def _batch_to_passages(batch: pa.RecordBatch) -> Passages:
    ids, variants, shard_keys, salts, offsets, phases = (
        batch[name].to_numpy() for name in (*DOC_KEY, "home", "salt", "start", "phase")
    )
    order = np.lexsort((variants, ids))
    doc_ranks = np.empty(len(order), np.int64)
    doc_ranks[order] = segment_ids(np.diff(run_bounds(ids[order], variants[order])))
    return Passages(
        Texts.of(batch["text"]),
        run_bounds(shard_keys, salts),
        doc_ranks,
        offsets,
        phases,
    )


def _merge_spans_within_texts(
    rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge the sorted spans of a batch without crossing text boundaries."""
    row_offsets = rows << 32
    merged_starts, merged_ends = merge_spans(starts + row_offsets, ends + row_offsets)
    return merged_starts & (2**32 - 1), merged_ends & (2**32 - 1)


def _remove_spans(
    batches: Iterator[pa.RecordBatch], matcher: Matcher
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        texts = Texts.of(batch["text"])
        _, rows, starts, ends = _flatten_spans(batch, texts)
        order = np.argsort(starts)
        starts, ends = _merge_spans_within_texts(
            rows[order], starts[order], ends[order]
        )

        boundaries = np.concatenate(
            [[0], np.column_stack([starts, ends]).ravel(), [len(texts.data)]]
        )
        keep_mask = (np.arange(len(boundaries) - 1) % 2 == 0).repeat(
            np.diff(boundaries)
        )
        list_offsets = np.searchsorted(starts, texts.bounds)
        deduplicated = Texts(
            texts.data[keep_mask],
            texts.bounds - sizes_to_bounds(ends - starts)[list_offsets],
        )

        text_starts = texts.bounds[texts.row_at(starts)]
        removed_spans = pa.StructArray.from_arrays(
            [starts - text_starts, ends - text_starts], ["start", "end"]
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "kept": deduplicated.to_arrow(),
                "size": matcher.sizes(texts),
                "kept_size": matcher.sizes(deduplicated),
                "removed": pa.ListArray.from_arrays(
                    list_offsets.astype(np.int32), removed_spans
                ),
            }
        )
