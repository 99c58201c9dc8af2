"""Aggregate a stream of ticks into OHLC bars.

`aggregate_final_bars` emits each bar once, using a Spark watermark. The micro-batch steps emit a bar as soon
as it is due and again for each late tick, following `market.firing`; they persist open bars in the store.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tickloom.functions.clock import (
    DAY,
    MILLISECOND,
    SECOND,
    from_instant,
    interval_literal,
    to_instant,
)
from tickloom.functions.prices import THRESHOLD_PCT, meets_threshold
from tickloom.jobs.bars import store_emissions
from tickloom.jobs.feed import accept_records
from tickloom.market.bars import BAR_KEY, PARTIAL_BAR_SCHEMA, make_bars, with_change_pct
from tickloom.market.emissions import MergePolicy, merge_latest
from tickloom.market.firing import (
    START_OF_TIME,
    BatchTimes,
    Timing,
    advance_clock,
    extract_firings,
    update_open_bars,
    find_expired_ticks,
    evict_expired_bars,
)
from tickloom.market.progress import PROGRESS_SCHEMA, track_partition_progress
from tickloom.market.ticks import storage_rules, filter_valid_ticks, with_tick_time
from tickloom.session import cut_lineage
from tickloom.sources.store import Commit, Table

_LOG = logging.getLogger(__name__)

DROPPED_TICKS_MARK = "dropped_ticks"
MAX_AHEAD = 10 * SECOND

# Spark's initial watermark is the Unix epoch, so event times are shifted forward by about this much for watermarking.
_WATERMARK_LEAD = 10_000 * 366 * DAY

OPEN_BARS = Table(
    "open_bars", f"symbol string, window_no bigint, {PARTIAL_BAR_SCHEMA}, firings int"
)
PARTITION_PROGRESS = Table("partition_progress", PROGRESS_SCHEMA)

FIRINGS = Table(
    "firings",
    """symbol string, window_start timestamp_ntz, firing_no int, fired_at timestamp_ntz, open double, high double,
       low double, close double, event_count bigint, first_message_id bigint, last_message_id bigint""",
    partitions={"fired_day": "date(fired_at)"},
)

LATE_TICKS = Table(
    "late_ticks",
    """message_id bigint, symbol string, price double, tick_time timestamp_ntz, window_start timestamp_ntz,
       received_at timestamp_ntz, newest_time timestamp_ntz""",
    partitions={"received_day": "date(received_at)"},
)


def aggregate_final_bars(
    ticks: DataFrame, timing: Timing = Timing(), slide: timedelta | None = None
) -> DataFrame:
    """Aggregate a stream of valid ticks, emitting each bar when its window expires. Spark then evicts its state."""
    time_shift = interval_literal(
        _WATERMARK_LEAD - _WATERMARK_LEAD % (slide or timing.window)
    )
    watermarked_ticks = ticks.withColumn(
        "instant", to_instant(col("tick_time") + time_shift)
    ).withWatermark("instant", f"{timing.expiry // MILLISECOND} milliseconds")
    bars = make_bars(watermarked_ticks, timing.window, slide, time="instant")
    return bars.withColumns(
        {
            bound: from_instant(bound) - time_shift
            for bound in ("window_start", "window_end")
        }
    )


def detect_sliding_moves(
    ticks: DataFrame,
    timing: Timing = Timing(),
    slide: timedelta = 15 * SECOND,
    threshold_pct: float = THRESHOLD_PCT,
) -> DataFrame:
    """Detect large price moves in sliding windows, including moves that cross a minute boundary."""
    large_moves = with_change_pct(aggregate_final_bars(ticks, timing, slide)).filter(
        meets_threshold("change_pct", threshold_pct)
    )
    return large_moves.select(
        *BAR_KEY, "window_end", "open", "close", "event_count", "change_pct"
    )


def wind_clock(
    commit: Commit,
    clock_name: str,
    ticks: DataFrame,
    clock_readings: DataFrame | None = None,
) -> BatchTimes:
    """Advance the named event-time clock for a batch of ticks and save it in the commit metadata."""
    clock_key = f"clock:{clock_name}"
    batch_times = advance_clock(
        datetime.fromisoformat(commit.marks.get(clock_key, START_OF_TIME.isoformat())),
        ticks,
        clock_readings,
    )
    commit.marks[clock_key] = batch_times.after.isoformat()
    return batch_times


def fire_bars(
    commit: Commit,
    ticks: DataFrame,
    timing: Timing,
    idle_timeout: timedelta | None = None,
) -> DataFrame:
    """Merge a batch of valid ticks into the store's open bars and return the resulting window firings.

    With `idle_timeout`, the event-time clock follows the slowest active partition instead of the latest tick.
    """
    if commit.marks.setdefault("timing", repr(timing)) != repr(timing):
        raise ValueError(
            f"The open bars of this store were formed under {commit.marks['timing']}"
        )
    clock_readings = None
    if idle_timeout is not None:
        clock_readings, partition_progress = track_partition_progress(
            commit.read(PARTITION_PROGRESS), ticks, timing, idle_timeout
        )
        commit.replace(PARTITION_PROGRESS, partition_progress)
    batch_times = wind_clock(commit, OPEN_BARS.name, ticks, clock_readings)
    bar_states = cut_lineage(
        update_open_bars(
            commit.read(OPEN_BARS), ticks, timing, batch_times, clock_readings
        )
    )
    commit.replace(OPEN_BARS, evict_expired_bars(bar_states, timing, batch_times.after))
    return extract_firings(bar_states, timing)


@dataclass(frozen=True)
class IngestRecords:
    """Main ingestion job: aggregate raw records into bars and commit them atomically with their anomalies.

    A single far-future tick would expire every symbol's windows. With `max_ahead`, a tick whose event time
    exceeds the broker timestamp by more than that is quarantined instead. With `idle`, a window waits for
    every partition that delivered a tick within that timeout, so a stalled partition's ticks are not dropped.
    `tick_id` is the column that breaks timestamp ties and identifies a bar's first and last tick.
    """

    timing: Timing = Timing()
    threshold_pct: float = THRESHOLD_PCT
    policy: MergePolicy = merge_latest
    max_ahead: timedelta | None = None
    idle: timedelta | None = None
    tick_id: str = "message_id"

    def __call__(self, commit: Commit, records: DataFrame) -> None:
        rules = dict(storage_rules())
        if self.max_ahead is not None:
            rules["future_time"] = col("event_time") <= col(
                "record_time"
            ) + interval_literal(self.max_ahead)
        ticks = with_tick_time(accept_records(commit, records, rules)).withColumn(
            "message_id", col(self.tick_id)
        )
        firings = fire_bars(commit, ticks, self.timing, self.idle)
        emissions = firings.withColumnsRenamed(
            {"firing_no": "emission_no", "fired_at": "emitted_at"}
        )
        store_emissions(commit, emissions, self.policy, self.threshold_pct)


@dataclass(frozen=True)
class LogFirings:
    """Append every bar firing, including corrections, to the firings log."""

    timing: Timing = Timing()

    def __call__(self, commit: Commit, ticks: DataFrame) -> None:
        commit.append(
            FIRINGS, fire_bars(commit, filter_valid_ticks(ticks), self.timing)
        )


@dataclass(frozen=True)
class CaptureLateTicks:
    """Store ticks that arrive after their window has expired, and track their running count in the commit metadata."""

    timing: Timing = Timing()

    def __call__(self, commit: Commit, ticks: DataFrame) -> None:
        valid_ticks = filter_valid_ticks(ticks)
        previous_clock = wind_clock(commit, LATE_TICKS.name, valid_ticks).before
        late_ticks = cut_lineage(
            find_expired_ticks(valid_ticks, self.timing, previous_clock)
        )
        dropped_count = late_ticks.count()
        commit.append(LATE_TICKS, late_ticks)
        commit.marks[DROPPED_TICKS_MARK] = (
            commit.marks.get(DROPPED_TICKS_MARK, 0) + dropped_count
        )
        _LOG.info(
            "%d ticks came too late in this batch, %d in all",
            dropped_count,
            commit.marks[DROPPED_TICKS_MARK],
        )
