"""Queries for the dashboard's two charts: recent closing prices and recent anomalies."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, concat_ws, desc, row_number, when

from tickloom.functions.clock import format_to_minute, timestamp_literal
from tickloom.functions.prices import MOVE_TYPE, THRESHOLD_PCT
from tickloom.market.bars import BAR_KEY, PRICES
from tickloom.operators.ranking import global_top_k

# Dashboard row limits and chart colors.
BAR_LIMIT = 100
ANOMALY_LIMIT = 20
FALL_COLOR = "red"
RISE_COLOR = "green"
GUIDE_COLOR = "orange"


def get_latest_bars(bars: DataFrame, limit: int = BAR_LIMIT) -> DataFrame:
    """Return the latest bars across all symbols, with their rank as `position`."""
    columns = (*BAR_KEY, *PRICES, "event_count")
    return global_top_k(
        bars.select(*columns), [desc("window_start"), "symbol"], limit
    ).select("position", *columns)


def get_latest_anomalies(anomalies: DataFrame, limit: int = ANOMALY_LIMIT) -> DataFrame:
    """Return the most recently detected anomalies, with their rank as `position`."""
    latest = global_top_k(anomalies, [desc("detected_at"), desc("id")], limit)
    return latest.select("position", *BAR_KEY, "price_change_pct", "open", "close")


def get_chart_symbols(latest_bars: DataFrame) -> DataFrame:
    """Return the distinct symbols in the output of `get_latest_bars`, for the chart legend."""
    return latest_bars.select("symbol").distinct()


def get_close_points(latest_bars: DataFrame, symbol: str | None = None) -> DataFrame:
    """Number the closes from `get_latest_bars` in plot order (by symbol, oldest first), optionally for one symbol."""
    filtered_bars = (
        latest_bars if symbol is None else latest_bars.filter(col("symbol") == symbol)
    )
    return filtered_bars.select(
        row_number().over(Window.orderBy(*BAR_KEY)).alias("position"), *BAR_KEY, "close"
    )


def with_labels(anomalies: DataFrame) -> DataFrame:
    """Add a two-line axis `label` and a `color` based on the direction of each anomaly's price change."""
    return anomalies.withColumns(
        {
            "label": concat_ws("\n", "symbol", format_to_minute("window_start")),
            "color": when(col("price_change_pct") < 0, FALL_COLOR).otherwise(
                RISE_COLOR
            ),
        }
    )


def check_has_anomalies(anomalies: DataFrame) -> DataFrame:
    """Return a single row with a `has_anomalies` flag, avoiding a full scan of the log."""
    return anomalies.limit(1).selectExpr("count(*) > 0 AS has_anomalies")


def build_panels(
    bars: DataFrame,
    anomalies: DataFrame,
    bar_limit: int = BAR_LIMIT,
    anomaly_limit: int = ANOMALY_LIMIT,
    threshold_pct: float = THRESHOLD_PCT,
) -> DataFrame:
    """Build one row per chart element: 'close' points, 'anomaly' bars, and two 'guide' lines or an 'empty' placeholder."""
    closes = get_close_points(get_latest_bars(bars, bar_limit)).selectExpr(
        "'close' AS panel",
        "position",
        *BAR_KEY,
        f"CAST(close AS {MOVE_TYPE}) AS value",
        "symbol AS label",
    )
    alerts = with_labels(get_latest_anomalies(anomalies, anomaly_limit)).selectExpr(
        "'anomaly' AS panel",
        "position",
        *BAR_KEY,
        "price_change_pct AS value",
        "label",
        "color",
    )
    anomaly_flag = check_has_anomalies(anomalies)
    threshold_sql = f"CAST({threshold_pct} AS {MOVE_TYPE})"
    guides = anomaly_flag.filter("has_anomalies").selectExpr(
        "'guide' AS panel",
        f"stack(2, 1, {threshold_sql}, 2, -{threshold_sql}) AS (position, value)",
        f"'{GUIDE_COLOR}' AS color",
    )
    placeholder = anomaly_flag.filter("NOT has_anomalies").selectExpr(
        "'empty' AS panel", "1 AS position"
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        [closes, alerts, guides, placeholder],
    )


def in_range(
    time_column: str, start: datetime, end: datetime, symbol: str | None = None
) -> Column:
    """Build a predicate for rows with `time_column` in [start, end), optionally restricted to one symbol."""
    time_filter = (col(time_column) >= timestamp_literal(start)) & (
        col(time_column) < timestamp_literal(end)
    )
    return time_filter if symbol is None else time_filter & (col("symbol") == symbol)


def get_bars_in_range(
    bars: DataFrame,
    anomalies: DataFrame,
    start: datetime,
    end: datetime,
    symbol: str | None = None,
) -> DataFrame:
    """Return bars that start in [start, end) with their `alerts` count, optionally for one symbol."""
    predicate = in_range("window_start", start, end, symbol)
    alert_counts = anomalies.filter(predicate).groupBy(*BAR_KEY).count()
    return (
        bars.filter(predicate)
        .join(alert_counts, list(BAR_KEY), "left")
        .selectExpr(*BAR_KEY, *PRICES, "event_count", "coalesce(count, 0) AS alerts")
    )
