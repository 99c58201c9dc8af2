"""Bars and anomalies computed from the tick archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.market import alerts
from tickloom.market.anomalies import detect_anomalies
from tickloom.market.bars import BAR_KEY, make_bars, compute_vwap_bars, with_change_pct
from tickloom.market.drift import detect_drift_events
from tickloom.market.ticks import (
    filter_positive_ticks,
    filter_storable_ticks,
    filter_valid_ticks,
)
from tickloom.plans.shared_sql import (
    BAR_MEASURES,
    IS_STORABLE_TICK,
    CHANGE_PCT,
    VALID_TICKS,
    as_decimal,
    select_as_decimals,
    minute_bars,
)
from tickloom.sources.tables import load


def ohlc_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one-minute OHLC bars per symbol, with tick count, first and last message, and percentage change."""
    return with_change_pct(
        make_bars(filter_valid_ticks(load(spark, data_dir, "ticks")))
    )


OHLC_BARS_SQL = f"SELECT *, {CHANGE_PCT} AS change_pct FROM {minute_bars(VALID_TICKS)}"


def anomaly_detect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find one-minute bars in which the price moved at least 2% in either direction."""
    bars = make_bars(filter_storable_ticks(load(spark, data_dir, "ticks")))
    return detect_anomalies(bars).select(
        *BAR_KEY, "price_change_pct", "open", "close", "event_count"
    )


ANOMALY_DETECT_SQL = f"""
SELECT symbol, window_start, {as_decimal("move", "DECIMAL(18,4)")} AS price_change_pct,
       {select_as_decimals("open", "close")}, event_count
FROM (SELECT *, {CHANGE_PCT} AS move FROM {minute_bars(VALID_TICKS, IS_STORABLE_TICK)})
WHERE abs(move) >= 2"""


def vwap_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's traded volume and VWAP, per minute and cumulatively for the day."""
    return compute_vwap_bars(filter_positive_ticks(load(spark, data_dir, "ticks")))


VWAP_BARS_SQL = f"""
SELECT symbol, window_start, tick_count, traded::BIGINT AS volume, turnover / traded AS vwap,
       (sum(traded) OVER so_far)::BIGINT AS day_volume, sum(turnover) OVER so_far / day_volume AS day_vwap
FROM (SELECT symbol, window_start, count(*) AS tick_count, sum(volume) AS traded, sum(price * volume) AS turnover
      FROM {VALID_TICKS} WHERE price > 0 AND volume > 0 GROUP BY ALL)
WINDOW so_far AS (PARTITION BY symbol, window_start::DATE ORDER BY window_start)"""


def anomaly_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the detector by counting alerts for each combination of four window lengths and four thresholds."""
    return alerts.sweep_thresholds(filter_valid_ticks(load(spark, data_dir, "ticks")))


ANOMALY_THRESHOLD_SWEEP_SQL = f"""
WITH bars AS (
    SELECT window_minutes, symbol, {BAR_MEASURES}
    FROM {VALID_TICKS}, unnest([1, 5, 15, 60]) AS lengths(window_minutes)
    GROUP BY window_minutes, symbol, time_bucket(to_minutes(window_minutes), tick_time))
SELECT window_minutes, threshold_pct, count(symbol) AS bars,
       count(*) FILTER (move >= threshold_pct) AS up_alerts,
       count(*) FILTER (move <= -threshold_pct) AS down_alerts,
       count(DISTINCT symbol) FILTER (abs(move) >= threshold_pct) AS alerted_symbols
FROM (SELECT *, unnest([1, 2, 3, 5]) AS threshold_pct FROM unnest([1, 5, 15, 60]) AS lengths(window_minutes))
LEFT JOIN (SELECT *, {CHANGE_PCT} AS move FROM bars) USING (window_minutes)
GROUP BY ALL"""


def anomaly_tick_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the largest tick-to-tick price move in each anomalous minute, with its message and producer."""
    return alerts.find_largest_tick_moves(
        filter_positive_ticks(load(spark, data_dir, "ticks"))
    )


ANOMALY_TICK_DRILLDOWN_SQL = f"""
WITH steps AS (
    SELECT *, lag(price) OVER (PARTITION BY symbol, window_start ORDER BY tick_time, message_id, price) AS previous
    FROM {VALID_TICKS} WHERE price > 0)
SELECT symbol, window_start, {CHANGE_PCT} AS change_pct, event_count, (price - previous) / previous * 100 AS step_pct,
       message_id, tick_time, (message_id >> 17 & 31)::INT AS datacenter_id, (message_id >> 12 & 31)::INT AS machine_id
FROM {minute_bars(VALID_TICKS, "price > 0")} JOIN steps USING (symbol, window_start)
WHERE abs(change_pct) >= 2
QUALIFY row_number() OVER (
    PARTITION BY symbol, window_start ORDER BY abs(step_pct) DESC NULLS LAST, tick_time, message_id, price) = 1"""


def bad_tick_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect erroneous prices by their deviation from the rolling median of neighbouring ticks."""
    return alerts.detect_price_spikes(
        filter_positive_ticks(load(spark, data_dir, "ticks"))
    )


BAD_TICK_SPIKES_SQL = f"""
SELECT *, median(price) OVER nearby AS local_median
FROM (SELECT DISTINCT symbol, tick_time, message_id, price FROM {VALID_TICKS} WHERE price > 0)
WINDOW nearby AS (
    PARTITION BY symbol, tick_time::DATE ORDER BY tick_time, message_id, price ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING)
QUALIFY count(*) OVER nearby >= 3 AND (price > 2 * local_median OR price < local_median / 2)"""


def threshold_move_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert whenever a price drifts at least 2% from its level at the previous alert, however slowly."""
    return detect_drift_events(filter_positive_ticks(load(spark, data_dir, "ticks")))


THRESHOLD_MOVE_EVENTS_SQL = f"""
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT symbol, tick_time::DATE AS trade_date, tick_time, message_id, price,
           row_number() OVER (PARTITION BY symbol, trade_date ORDER BY tick_time, message_id, price) AS place
    FROM {VALID_TICKS} WHERE price > 0),
anchors AS (
    SELECT symbol, trade_date, 0::BIGINT AS event_no, place, price FROM numbered WHERE place = 1
    UNION ALL
    SELECT symbol, trade_date, event_no + 1, min(later.place), arg_min(later.price, later.place)
    FROM anchors JOIN numbered later USING (symbol, trade_date)
    WHERE later.place > anchors.place AND abs((later.price - anchors.price) / anchors.price * 100) >= 2
    GROUP BY ALL)
SELECT symbol, trade_date, event_no, tick_time, message_id, price,
       lag(tick_time) OVER in_order AS anchor_time, lag(price) OVER in_order AS anchor_price,
       (price - anchor_price) / anchor_price * 100 AS change_pct
FROM anchors JOIN numbered USING (symbol, trade_date, place, price)
WINDOW in_order AS (PARTITION BY symbol, trade_date ORDER BY event_no)
QUALIFY event_no > 0"""
