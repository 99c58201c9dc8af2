"""Aggregate ticks into OHLC (open, high, low, close) bars and roll bars up to coarser resolutions.

A *partial bar* holds the intermediate aggregation state: first and last tick, high, low and count.
Partial bars can be merged in any order, so Spark pre-aggregates them before the shuffle, even for
heavily skewed symbols, and a streaming query keeps constant-size state per bar.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, inline, lit, struct

from tickloom.functions.clock import (
    DAY,
    HOUR,
    MICROSECOND,
    MINUTE,
    floor_time,
    utc_date,
)
from tickloom.functions.prices import change_pct
from tickloom.market.ticks import TICK_ORDER

BAR_KEY = ("symbol", "window_start")
PRICES = ("open", "high", "low", "close")
BAR_MEASURES = (*PRICES, "event_count", "first_message_id", "last_message_id")
BAR_COLUMNS = (*BAR_KEY, "window_end", *BAR_MEASURES)

_TICK_TYPE = "struct<tick_time timestamp_ntz, message_id bigint, price double>"
PARTIAL_BAR_SCHEMA = f"first_tick {_TICK_TYPE}, last_tick {_TICK_TYPE}, high double, low double, event_count bigint"

RESOLUTIONS = {"5m": 5 * MINUTE, "1h": HOUR, "1d": DAY}

_MERGE_FUNCTIONS = {
    "first_tick": F.min,
    "last_tick": F.max,
    "high": F.max,
    "low": F.min,
    "event_count": F.sum,
}
PARTIAL_BAR_COLUMNS = tuple(_MERGE_FUNCTIONS)


def to_partial_bars(ticks: DataFrame) -> DataFrame:
    """Add the columns that turn each tick into a single-tick partial bar."""
    tick = struct(*TICK_ORDER)
    price = col("price")
    return ticks.withColumns(
        {
            "first_tick": tick,
            "last_tick": tick,
            "high": price,
            "low": price,
            "event_count": expr("1L"),
        }
    )


def partial_bar_merge_exprs(over: WindowSpec | None = None) -> list[Column]:
    """Return the aggregate expressions that merge the partial bars in a group or window frame."""
    return [
        (merge(name) if over is None else merge(name).over(over)).alias(name)
        for name, merge in _MERGE_FUNCTIONS.items()
    ]


def finalize_partial_bars(partial_bars: DataFrame) -> DataFrame:
    """Replace `first_tick` and `last_tick` with the open and close prices and their message IDs."""
    return partial_bars.selectExpr(
        "* EXCEPT (first_tick, last_tick)",
        "first_tick.price AS open",
        "last_tick.price AS close",
        "first_tick.message_id AS first_message_id",
        "last_tick.message_id AS last_message_id",
    )


def make_bars(
    ticks: DataFrame,
    window: timedelta = MINUTE,
    slide: timedelta | None = None,
    time: str = "tick_time",
) -> DataFrame:
    """Aggregate batch or streaming ticks into one bar per symbol and non-empty, epoch-aligned, end-exclusive window.

    Set `slide` for overlapping sliding windows. For a stream, pass the watermarked column as `time`.
    """
    window_duration, slide_duration = (
        f"{duration // MICROSECOND} microseconds"
        for duration in (window, slide or window)
    )
    partial_bars = (
        to_partial_bars(ticks)
        .groupBy("symbol", F.window(time, window_duration, slide_duration))
        .agg(*partial_bar_merge_exprs())
    )
    return finalize_partial_bars(partial_bars).selectExpr(
        "symbol",
        "window.start AS window_start",
        "window.end AS window_end",
        *BAR_MEASURES,
    )


def with_change_pct(bars: DataFrame) -> DataFrame:
    """Add `change_pct`, the percentage change from each bar's open to its close."""
    return bars.withColumn("change_pct", change_pct())


def compute_bar_moves(bars: DataFrame) -> DataFrame:
    """Filter to bars with a positive open and close, adding `change_pct` and its absolute value as `size`."""
    return with_change_pct(bars.filter("open > 0 AND close > 0")).withColumn(
        "size", F.abs("change_pct")
    )


def roll_up_bars(
    bars: DataFrame, resolutions: Mapping[str, timedelta] = RESOLUTIONS
) -> DataFrame:
    """Roll up stored bars to each named resolution in a single shuffle, ignoring nulls."""
    periods = [
        struct(
            lit(name).alias("resolution"),
            floor_time("window_start", duration).alias("period_start"),
        )
        for name, duration in resolutions.items()
    ]
    return (
        bars.select("*", inline(array(*periods)))
        .groupBy("resolution", "symbol", "period_start")
        .agg(
            expr("min_by(open, window_start) FILTER (WHERE open IS NOT NULL) AS open"),
            expr("max(high) AS high"),
            expr("min(low) AS low"),
            expr(
                "max_by(close, window_start) FILTER (WHERE close IS NOT NULL) AS close"
            ),
            expr("sum(event_count) AS event_count"),
            expr("count(*) AS minute_bars"),
        )
    )


def compute_vwap_bars(ticks: DataFrame) -> DataFrame:
    """Compute each symbol's volume and volume-weighted average price (VWAP), per minute and cumulatively per day.

    The running sums use per-minute aggregates, so each symbol-day partition has at most 1,440 rows.
    """
    per_minute = (
        ticks.filter("volume > 0")
        .groupBy("symbol", floor_time("tick_time", MINUTE).alias("window_start"))
        .agg(
            expr("count(*) AS tick_count"),
            expr("sum(volume) AS volume"),
            expr("sum(price * volume) AS turnover"),
        )
    )
    day_window = Window.partitionBy("symbol", "trade_date").orderBy("window_start")
    day_volume = F.sum("volume").over(day_window)
    return per_minute.withColumn("trade_date", utc_date("window_start")).select(
        *BAR_KEY,
        "tick_count",
        "volume",
        expr("turnover / volume AS vwap"),
        day_volume.alias("day_volume"),
        (F.sum("turnover").over(day_window) / day_volume).alias("day_vwap"),
    )
