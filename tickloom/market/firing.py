"""Window triggers, late firings and expiry, evaluated at each arrival time.

The event-time *clock* is the maximum tick time seen across all symbols; ticks with the same
`received_at` are treated as simultaneous. A Spark watermark only advances between micro-batches, so
the rows it drops depend on batch boundaries. The rules here depend only on the input ticks.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    floor,
    greatest,
    isnotnull,
    isnull,
    lead,
    least,
    when,
)

from tickloom.functions.clock import (
    MICROSECOND,
    MINUTE,
    SECOND,
    floor_time,
    epoch_micros,
    timestamp_literal,
    period_index,
    start_of_period,
)
from tickloom.market.bars import (
    BAR_MEASURES,
    PARTIAL_BAR_COLUMNS,
    to_partial_bars,
    finalize_partial_bars,
    partial_bar_merge_exprs,
)
from tickloom.operators.groups import broadcast_if_small
from tickloom.operators.ordered import with_running_max

# Initial value of the event-time clock, before any tick has arrived.
START_OF_TIME = datetime.min

_ARRIVAL_BLOCK = 5 * MINUTE
_BLOCK_WINDOWS = 10_000
_BROADCAST_WINDOWS = 1_000_000


@dataclass(frozen=True)
class Timing:
    """Window duration, watermark delay (`disorder`) and allowed lateness.

    A window fires once the clock is `disorder` past its end, then accepts late ticks for a further `lateness`.
    """

    window: timedelta = MINUTE
    disorder: timedelta = 10 * SECOND
    lateness: timedelta = 10 * SECOND

    def __post_init__(self):
        if self.window <= timedelta(0) or min(self.disorder, self.lateness) < timedelta(
            0
        ):
            raise ValueError(
                "The window must be positive, and disorder and lateness must not be negative"
            )

    @property
    def expiry(self) -> timedelta:
        """The event-time delay after a window's end at which late ticks start being dropped."""
        return self.disorder + self.lateness

    def last_due(self, clock: Column) -> Column:
        """Return the index of the latest window that is due to fire as of `clock`."""
        return period_index(clock, self.window, earlier_by=self.disorder) - 1

    def last_expired(self, clock: Column) -> Column:
        """Return the index of the latest window that has expired as of `clock`."""
        return period_index(clock, self.window, earlier_by=self.expiry) - 1


class BatchTimes(NamedTuple):
    """The event-time clock `before` and `after` a batch, and the batch's `oldest` and `newest` tick times."""

    before: datetime
    oldest: datetime
    newest: datetime
    after: datetime


def advance_clock(
    clock: datetime, ticks: DataFrame, readings: DataFrame | None = None
) -> BatchTimes:
    """Advance the event-time clock over a batch, using progress `readings` instead of tick times if provided."""
    clamped_time = least(
        greatest("tick_time", timestamp_literal(datetime.min)),
        timestamp_literal(datetime.max),
    )
    if readings is None:
        min_time, max_time = ticks.agg(F.min(clamped_time), F.max(clamped_time)).first()
        max_progress = max_time
    else:
        boundary_time = when(isnull("received_at"), clamped_time)
        progress_time = when(isnotnull("received_at"), clamped_time)
        min_time, max_time, max_progress = readings.agg(
            F.min(boundary_time), F.max(boundary_time), F.max(progress_time)
        ).first()
    return BatchTimes(
        clock, min_time or clock, max_time or clock, max(max_progress or clock, clock)
    )


def find_deadline_arrivals(
    ticks: DataFrame,
    window_duration: timedelta,
    delays: Mapping[str, timedelta],
    at_most: float = math.inf,
) -> DataFrame:
    """Return the arrival time, if any, at which the clock reaches each window's end plus each named delay.

    A tick that passes one window's deadline also passes all earlier ones. Each arrival is therefore
    assigned to the latest window whose deadline it passes, and the result is a reverse running
    minimum over `window_no`. This is computed in blocks unless `at_most`, an upper bound on the
    window count, fits in a single block.
    """
    tick_time = col("tick_time")
    last_passed_windows = [
        (period_index(tick_time, window_duration, earlier_by=delay) - 1).alias(name)
        for name, delay in delays.items()
    ]
    window_arrivals = (
        ticks.groupBy(
            period_index(tick_time, window_duration).alias("own"), *last_passed_windows
        )
        .agg(F.min("received_at").alias("at"))
        .unpivot("at", ["own", *delays], "delay", "window_no")
    )
    first_arrival_exprs = {
        name: F.min(when(col("delay") == name, col("at"))) for name in delays
    }
    if at_most <= _BLOCK_WINDOWS:
        descending_window = Window.orderBy(desc("window_no"))
        return window_arrivals.select(
            "window_no",
            *(
                expr.over(descending_window).alias(name)
                for name, expr in first_arrival_exprs.items()
            ),
        ).distinct()
    # Negate arrival times so the running minimum can be computed with `with_running_max`.
    negated_arrivals = window_arrivals.groupBy("window_no").agg(
        *(
            (-epoch_micros(expr)).alias(name)
            for name, expr in first_arrival_exprs.items()
        )
    )
    descending_key = -col("window_no")
    block = floor(descending_key / _BLOCK_WINDOWS)
    running_max = with_running_max(
        negated_arrivals, {name: name for name in delays}, [], block, [descending_key]
    )
    return running_max.withColumns(
        {name: start_of_period(-col(name), MICROSECOND) for name in delays}
    )


def find_expired_ticks(
    ticks: DataFrame, timing: Timing, clock: datetime = START_OF_TIME
) -> DataFrame:
    """Return ticks that arrived after window expiry, with `window_start` and the clock on arrival as `newest_time`.

    The clock is computed per arrival time rather than per tick, and only the few arrivals that contain
    expired ticks are joined back.
    """

    def is_expired(time_column: str) -> Column:
        return period_index(time_column, timing.window) <= timing.last_expired(
            col("newest_time")
        )

    arrivals = ticks.groupBy("received_at").agg(
        F.min("tick_time").alias("oldest"), F.max("tick_time").alias("newest")
    )
    block = period_index("received_at", _ARRIVAL_BLOCK)
    late_arrivals = (
        with_running_max(
            arrivals,
            {"newest_time": "newest"},
            [],
            block,
            ["received_at"],
            exclusive=True,
        )
        .withColumn("newest_time", greatest("newest_time", timestamp_literal(clock)))
        .filter(is_expired("oldest"))
        .select("received_at", "newest_time")
    )
    expired_ticks = ticks.join(broadcast_if_small(late_arrivals), "received_at").filter(
        is_expired("tick_time")
    )
    return expired_ticks.withColumn(
        "window_start", floor_time("tick_time", timing.window)
    )


def update_open_bars(
    open_bars: DataFrame,
    ticks: DataFrame,
    timing: Timing,
    batch_times: BatchTimes,
    readings: DataFrame | None = None,
) -> DataFrame:
    """Merge a batch of `ticks` into `open_bars` and return successive snapshots of each bar.

    A snapshot is a cumulative partial aggregate, keyed by `symbol` and `window_no`, with a running
    count of `firings`. Rows with a non-null `fired_at` are this batch's firings. The `is_current` row
    is the bar's new state and has the same schema as `open_bars`. If `readings` is provided, the clock
    follows its `tick_time` at each `received_at` instead of the ticks'. Its rows with a null
    `received_at` must include a timestamp in every window that has ticks.
    """
    bar_key = ["symbol", "window_no"]
    window_no = col("window_no")
    new_partial_bars = (
        to_partial_bars(ticks)
        .select(
            "symbol",
            period_index("tick_time", timing.window).alias("window_no"),
            *PARTIAL_BAR_COLUMNS,
            "received_at",
        )
        .filter(window_no > timing.last_expired(timestamp_literal(batch_times.before)))
    )
    partial_bars = open_bars.unionByName(new_partial_bars, allowMissingColumns=True)
    delays = {"due_at": timing.disorder, "expired_at": timing.expiry}
    clock_inputs = partial_bars.select("last_tick.tick_time", "received_at")
    if readings is not None:
        unexpired_readings = readings.filter(
            period_index("tick_time", timing.window)
            > timing.last_expired(timestamp_literal(batch_times.before))
        )
        clock_inputs = open_bars.select("last_tick.tick_time").unionByName(
            unexpired_readings, allowMissingColumns=True
        )
    # The deadline table has one row per window, so the time range of the unexpired ticks bounds its size.
    max_windows = (
        max(batch_times.newest, batch_times.after)
        - max(batch_times.before, batch_times.oldest)
        + 2 * timing.expiry
    ) / timing.window
    deadlines = find_deadline_arrivals(
        clock_inputs, timing.window, delays, at_most=max_windows
    )
    if max_windows <= _BROADCAST_WINDOWS:
        deadlines = broadcast(deadlines)

    # Existing state has a null `received_at`: it merges into the first firing, or sorts first if it has already fired.
    was_due = window_no <= timing.last_due(timestamp_literal(batch_times.before))
    fired_at = when(was_due, col("received_at")).when(
        isnotnull("due_at"), greatest("received_at", "due_at")
    )
    increments = (
        partial_bars.join(deadlines, "window_no")
        .filter("(received_at > expired_at) IS NOT TRUE")
        .groupBy(*bar_key, fired_at.alias("fired_at"))
        .agg(*partial_bar_merge_exprs(), F.expr("coalesce(max(firings), 0) AS firings"))
    )
    firing_window = Window.partitionBy(*bar_key).orderBy("fired_at")
    return increments.select(
        *bar_key,
        "fired_at",
        *partial_bar_merge_exprs(over=firing_window),
        (F.max("firings").over(firing_window) + count("fired_at").over(firing_window))
        .cast("int")
        .alias("firings"),
        lead("window_no").over(firing_window).isNull().alias("is_current"),
    )


def extract_firings(snapshots: DataFrame, timing: Timing) -> DataFrame:
    """Return the fired snapshots from `update_open_bars` as finalized bars."""
    return finalize_partial_bars(snapshots.filter("fired_at IS NOT NULL")).select(
        "symbol",
        start_of_period("window_no", timing.window).alias("window_start"),
        start_of_period(F.expr("window_no + 1"), timing.window).alias("window_end"),
        col("firings").alias("firing_no"),
        "fired_at",
        *BAR_MEASURES,
    )


def evict_expired_bars(
    snapshots: DataFrame, timing: Timing, clock: datetime
) -> DataFrame:
    """Return the state for the next batch: the current snapshot of each bar that has not expired as of `clock`."""
    return snapshots.filter(
        col("is_current")
        & (col("window_no") > timing.last_expired(timestamp_literal(clock)))
    )
