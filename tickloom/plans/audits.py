"""Audits of the bar store and the anomaly log, and analyses of the logged alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.market import alerts, audits
from tickloom.market.emissions import sound_emissions
from tickloom.market.ticks import filter_storable_ticks
from tickloom.plans.shared_sql import (
    GUARDED_MERGE_CTE,
    IS_STORABLE_TICK,
    CHANGE_PCT,
    VALID_EMISSIONS,
    STORED_BAR_PROJECTION,
    VALID_TICKS,
    minute_bars,
)
from tickloom.sources.tables import load


def bar_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the bar store with the tick archive, classifying bars as matching, differing, missing or orphaned."""
    return audits.reconcile_bars(
        filter_storable_ticks(load(spark, data_dir, "ticks")),
        load(spark, data_dir, "stored_bars"),
    )


BAR_RECONCILE_SQL = f"""
WITH rebuilt AS (SELECT {STORED_BAR_PROJECTION} FROM {minute_bars(VALID_TICKS, IS_STORABLE_TICK)}),
kept AS (
    SELECT * FROM stored_bars
    WHERE window_start BETWEEN (SELECT min(window_start) FROM rebuilt) AND (SELECT max(window_start) FROM rebuilt)),
paired AS (
    SELECT symbol, window_start, coalesce(rebuilt.event_count, 0)::BIGINT AS tick_count,
           kept.event_count AS stored_count,
           CASE WHEN rebuilt.window_end IS NOT NULL AND kept.window_end IS NOT NULL THEN coalesce(
               rebuilt.open = kept.open AND rebuilt.high = kept.high AND rebuilt.low = kept.low
               AND rebuilt.close = kept.close, false) END AS prices_agree
    FROM rebuilt FULL JOIN kept USING (symbol, window_start))
SELECT symbol, window_start,
       CASE WHEN tick_count = 0 THEN 'orphan' WHEN prices_agree IS NULL THEN 'missing'
            WHEN prices_agree AND tick_count = stored_count THEN 'match' ELSE 'differs' END AS status,
       tick_count, stored_count, prices_agree
FROM paired"""


def upsert_guard_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bars that the guarded upsert leaves incorrect by ignoring corrections or accepting stale replays."""
    return audits.audit_guarded_merge(
        sound_emissions(load(spark, data_dir, "bar_emissions"))
    )


UPSERT_GUARD_AUDIT_SQL = f"""
WITH RECURSIVE steps AS MATERIALIZED (
    SELECT *, row_number() OVER in_order AS step, first(open) OVER in_order AS first_open FROM {VALID_EMISSIONS}
    WINDOW in_order AS (PARTITION BY symbol, window_start ORDER BY emission_no)),
{GUARDED_MERGE_CTE},
fullest AS (
    SELECT * FROM steps
    QUALIFY row_number() OVER (PARTITION BY symbol, window_start ORDER BY event_count DESC, emission_no) = 1)
SELECT symbol, window_start,
       concat_ws(',', if(first_open != open, 'open', NULL), if(guarded.high != fullest.high, 'high', NULL),
                 if(guarded.low != fullest.low, 'low', NULL), if(guarded.close != fullest.close, 'close', NULL),
                 if(guarded.event_count != fullest.event_count, 'event_count', NULL)) AS wrong_columns,
       emission_no AS fullest_emission_no, guarded.step AS emissions, ignored
FROM guarded JOIN fullest USING (symbol, window_start) WHERE wrong_columns != ''"""


def anomaly_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the anomaly log with the stored bars to find missing, duplicate, outdated and orphaned alerts."""
    return audits.audit_anomaly_log(
        load(spark, data_dir, "stored_bars"), load(spark, data_dir, "stored_anomalies")
    )


ANOMALY_LOG_AUDIT_SQL = f"""
SELECT symbol, window_start,
       CASE WHEN has_bar IS NULL THEN 'orphan' WHEN logged IS NULL THEN 'unlogged'
            WHEN abs(change_pct) >= 2 THEN 'confirmed' ELSE 'outdated' END AS status,
       coalesce(logged, 0) AS alerts, first_alert_id, change_pct
FROM (SELECT symbol, window_start, true AS has_bar, {CHANGE_PCT} AS change_pct FROM stored_bars)
FULL JOIN (SELECT symbol, window_start, count(*) AS logged, min(id) AS first_alert_id
           FROM stored_anomalies GROUP BY ALL) USING (symbol, window_start)
WHERE logged > 0 OR abs(change_pct) >= 2"""


def anomaly_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each symbol's alerts into episodes so that each volatile period is reported once."""
    return alerts.sessionize_alerts(load(spark, data_dir, "stored_anomalies"))


ANOMALY_EPISODES_SQL = """
WITH starts AS (
    SELECT symbol, window_start AS first_window FROM (SELECT DISTINCT symbol, window_start FROM stored_anomalies)
    QUALIFY coalesce(
        window_start > lag(window_start) OVER (PARTITION BY symbol ORDER BY window_start) + INTERVAL 5 MINUTE, true))
SELECT starts.symbol, first_window, max(window_start) AS last_window, count(DISTINCT window_start) AS minutes,
       count(*) AS alerts, first(id ORDER BY abs(price_change_pct) DESC NULLS LAST, id) AS peak_id,
       first(price_change_pct ORDER BY abs(price_change_pct) DESC NULLS LAST, id) AS peak_pct
FROM stored_anomalies logged ASOF JOIN starts ON logged.symbol = starts.symbol AND window_start >= first_window
GROUP BY ALL"""


def anomaly_follow_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify whether the price move continued or reversed in the five minutes after each alert."""
    return alerts.classify_follow_through(
        load(spark, data_dir, "stored_anomalies"), load(spark, data_dir, "stored_bars")
    )


ANOMALY_FOLLOW_THROUGH_SQL = """
SELECT id, symbol, window_start, later_bars, later_close,
       (later_close::DOUBLE - close::DOUBLE) / close::DOUBLE * 100 AS follow_pct,
       CASE WHEN later_bars = 0 THEN 'no_data' WHEN follow_pct = 0 THEN 'flat'
            WHEN sign(follow_pct) = sign(price_change_pct) THEN 'continued' ELSE 'reversed' END AS outcome
FROM (SELECT alert.*, count(bar.close) AS later_bars, arg_max(bar.close, bar.window_start) AS later_close
      FROM stored_anomalies alert
      LEFT JOIN stored_bars bar ON bar.symbol = alert.symbol AND bar.close > 0
           AND bar.window_start > alert.window_start AND bar.window_start <= alert.window_start + INTERVAL 5 MINUTE
      WHERE alert.close > 0 AND price_change_pct != 0 GROUP BY ALL)"""
