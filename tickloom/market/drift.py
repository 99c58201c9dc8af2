"""Detect price drift events: ticks whose price has moved by at least a threshold since the last event.

Each event sets the *anchor* (reference price) for the next, which creates a sequential dependency
within each symbol and day. To parallelize this, ticks are split into segments. For any starting
anchor, a segment's first event must be an *entry*, a tick that sets a new running high or low in
the segment, and that tick determines all later events. This gives exact results in three steps:

1. Summarize each segment: compute the event count and final anchor for every entry.
2. Scan the summaries of each symbol and day in order to resolve each segment's starting anchor.
3. Replay each segment from that anchor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id, struct

from tickloom.functions.clock import (
    MICROSECOND,
    epoch_micros,
    start_of_period,
    utc_date,
)
from tickloom.functions.prices import THRESHOLD_PCT, change_pct
from tickloom.functions.vectors import parent_row_indices
from tickloom.market.ticks import TICK_ORDER
from tickloom.session import cut_lineage

_SERIES_KEY = ("symbol", "trade_date")
_TICK_TYPE = "struct<time_us bigint, message_id bigint, price double>"
_ENTRY_TYPE = "struct<price double, events bigint, exit_us bigint, exit_price double>"
_SEGMENT_SCHEMA = f"symbol string, trade_date date, ticks array<{_TICK_TYPE}>, entries array<{_ENTRY_TYPE}>"
_START_SCHEMA = (
    "segment_no bigint, anchor_us bigint, anchor_price double, events_before bigint"
)
_EVENT_SCHEMA = f"symbol string, trade_date date, event_no bigint, tick {_TICK_TYPE}, anchor_us bigint, anchor_price double"

Batches = Iterator[pa.RecordBatch]


def detect_drift_events(
    ticks: DataFrame, threshold_pct: float = THRESHOLD_PCT
) -> DataFrame:
    """Return drift events with their previous anchors, numbered from 1 per symbol and day. Prices must be positive."""
    sorted_ticks = ticks.select("symbol", *TICK_ORDER).orderBy("symbol", *TICK_ORDER)
    tick_struct = struct(
        epoch_micros("tick_time").alias("time_us"), "message_id", "price"
    )
    segments = cut_lineage(
        sorted_ticks.select(
            "symbol",
            utc_date("tick_time").alias("trade_date"),
            tick_struct.alias("tick"),
        )
        .mapInArrow(
            lambda batches: (
                _summarize_segments(batch, threshold_pct) for batch in batches
            ),
            _SEGMENT_SCHEMA,
        )
        .withColumn("segment_no", monotonically_increasing_id())
    )
    start_anchors = (
        segments.selectExpr(
            *_SERIES_KEY, "segment_no", "ticks[0] AS first_tick", "entries"
        )
        .repartition(*_SERIES_KEY)
        .sortWithinPartitions("segment_no")
        .mapInArrow(
            lambda batches: _resolve_start_anchors(batches, threshold_pct),
            _START_SCHEMA,
        )
    )
    events = (
        segments.drop("entries")
        .join(start_anchors, "segment_no")
        .mapInArrow(
            lambda batches: (
                _replay_segments(batch, threshold_pct) for batch in batches
            ),
            _EVENT_SCHEMA,
        )
    )
    return events.select(
        *_SERIES_KEY,
        "event_no",
        start_of_period("tick.time_us", MICROSECOND).alias("tick_time"),
        "tick.message_id",
        "tick.price",
        start_of_period("anchor_us", MICROSECOND).alias("anchor_time"),
        "anchor_price",
        change_pct("anchor_price", "tick.price").alias("change_pct"),
    )


def _reaches_threshold(
    price: np.ndarray | float, anchor_price: np.ndarray | float, threshold_pct: float
) -> np.ndarray | bool:
    return abs((price - anchor_price) / anchor_price * 100) >= threshold_pct


def _find_next_events(
    prices: np.ndarray, segment_ends: np.ndarray, threshold_pct: float
) -> np.ndarray:
    """For each tick as the anchor, return the index of the next event in its segment, or its own index if none.

    Uses vectorized binary lifting over a min/max sparse table, skipping ranges that do not reach the threshold.
    """
    indices = np.arange(len(prices))
    sparse_table = [(1, prices, prices)]
    while 2 * sparse_table[-1][0] < (segment_ends - indices).max():
        length, highs, lows = sparse_table[-1]
        sparse_table.append(
            (
                2 * length,
                np.maximum(highs[:-length], highs[length:]),
                np.minimum(lows[:-length], lows[length:]),
            )
        )
    next_indices = indices + 1
    for length, highs, lows in reversed(sparse_table):
        in_bounds = next_indices + length <= segment_ends
        start = np.where(in_bounds, next_indices, 0)
        has_breach = _reaches_threshold(
            highs[start], prices, threshold_pct
        ) | _reaches_threshold(lows[start], prices, threshold_pct)
        next_indices += length * (in_bounds & ~has_breach)
    return np.where(next_indices < segment_ends, next_indices, indices)


def _trace_event_chains(
    successors: np.ndarray, is_reachable: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Follow event chains by pointer doubling and return the final index and hop count for each tick.

    Updates `is_reachable` in place to include every event reachable from an already marked tick.
    """
    hops = (successors != np.arange(len(successors))).astype(np.int64)
    while True:
        is_reachable[successors[is_reachable]] = True
        if not hops[successors].any():
            return successors, hops
        hops = hops + hops[successors]
        successors = successors[successors]


def _summarize_segments(batch: pa.RecordBatch, threshold_pct: float) -> pa.RecordBatch:
    """Build one segment per series in a sorted batch, with its entries and candidate event ticks."""
    ticks = batch["tick"]
    prices, times = (ticks.field(name).to_numpy() for name in ("price", "time_us"))
    key_changed = pc.or_(
        *(pc.not_equal(batch[key][1:], batch[key][:-1]) for key in _SERIES_KEY)
    )
    is_first = np.append(True, key_changed.to_numpy(zero_copy_only=False))
    segment_offsets = np.append(np.flatnonzero(is_first), len(prices))
    segment_ends = np.repeat(segment_offsets[1:], np.diff(segment_offsets))

    by_segment = pd.Series(prices).groupby(segment_ends)
    is_entry = (
        is_first
        | (by_segment.cummax().diff() > 0).to_numpy()
        | (by_segment.cummin().diff() < 0).to_numpy()
    )

    is_reachable = is_entry.copy()
    exit_indices, hops = _trace_event_chains(
        _find_next_events(prices, segment_ends, threshold_pct), is_reachable
    )

    def collect_by_segment(values: pa.Array, mask: np.ndarray) -> pa.ListArray:
        return pa.ListArray.from_arrays(
            np.append(0, np.cumsum(mask))[segment_offsets], values.filter(mask)
        )

    chain_summaries = pa.StructArray.from_arrays(
        [prices, hops + 1, times[exit_indices], prices[exit_indices]],
        ["price", "events", "exit_us", "exit_price"],
    )
    key_columns = {key: batch[key].take(segment_offsets[:-1]) for key in _SERIES_KEY}
    return pa.record_batch(
        {
            **key_columns,
            "ticks": collect_by_segment(ticks, is_reachable),
            "entries": collect_by_segment(chain_summaries, is_entry),
        }
    )


def _resolve_start_anchors(batches: Batches, threshold_pct: float) -> Batches:
    """Yield the starting anchor of each segment that has an event. Memory use is independent of series length."""
    series_key = None
    anchor_us = 0
    anchor_price = 0.0
    event_count = 0
    for batch in batches:
        offsets = batch["entries"].offsets.to_numpy()
        entries = batch["entries"].values
        prices = entries.field("price").to_numpy()
        start_anchors = []
        for segment, start, end in zip(
            batch.drop_columns("entries").to_pylist(), offsets, offsets[1:]
        ):
            if series_key != (series_key := [segment[key] for key in _SERIES_KEY]):
                anchor_us = segment["first_tick"]["time_us"]
                anchor_price = segment["first_tick"]["price"]
                event_count = 0
            breach_indices = np.flatnonzero(
                _reaches_threshold(prices[start:end], anchor_price, threshold_pct)
            )
            if breach_indices.size:
                start_anchors.append(
                    (segment["segment_no"], anchor_us, anchor_price, event_count)
                )
                entry = entries[start + breach_indices[0]].as_py()
                anchor_us = entry["exit_us"]
                anchor_price = entry["exit_price"]
                event_count = event_count + entry["events"]
        if start_anchors:
            yield pa.record_batch(
                list(zip(*start_anchors)),
                ["segment_no", "anchor_us", "anchor_price", "events_before"],
            )


def _replay_segments(batch: pa.RecordBatch, threshold_pct: float) -> pa.RecordBatch:
    """Replay each segment from its resolved starting anchor and return the events."""
    ticks, parent_rows = batch["ticks"].flatten(), parent_row_indices(batch["ticks"])
    prices, times = (ticks.field(name).to_numpy() for name in ("price", "time_us"))
    start_us, start_price, events_before = (
        batch[name].to_numpy()
        for name in ("anchor_us", "anchor_price", "events_before")
    )

    breach_indices = np.flatnonzero(
        _reaches_threshold(prices, start_price[parent_rows], threshold_pct)
    )
    is_event = np.zeros(len(prices), bool)
    is_event[breach_indices[np.diff(parent_rows[breach_indices], prepend=-1) > 0]] = (
        True
    )
    _trace_event_chains(
        _find_next_events(
            prices, parent_rows.searchsorted(parent_rows, "right"), threshold_pct
        ),
        is_event,
    )

    event_indices = np.flatnonzero(is_event)
    parent_rows, anchor_indices = parent_rows[event_indices], np.roll(event_indices, 1)
    rank_in_segment = np.arange(len(parent_rows)) - parent_rows.searchsorted(
        parent_rows
    )
    return pa.record_batch(
        {
            **{key: batch[key].take(parent_rows) for key in _SERIES_KEY},
            "event_no": events_before[parent_rows] + rank_in_segment + 1,
            "tick": ticks.take(event_indices),
            "anchor_us": np.where(
                rank_in_segment, times[anchor_indices], start_us[parent_rows]
            ),
            "anchor_price": np.where(
                rank_in_segment, prices[anchor_indices], start_price[parent_rows]
            ),
        }
    )
