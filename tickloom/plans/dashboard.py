"""Dashboard and ad hoc queries over the stored bars and anomalies."""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tickloom.jobs.serving import symbol_anomalies, sync_anomalies
from tickloom.jobs.setup import initialize_store
from tickloom.market import dashboard
from tickloom.sources.database import Database
from tickloom.sources.store import scratch_store
from tickloom.sources.tables import load

DATABASE_URL_SETTING = "spark.tickloom.database.url"


def latest_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 100 bars across all symbols."""
    return dashboard.get_latest_bars(load(spark, data_dir, "stored_bars"))


LATEST_BARS_SQL = """
SELECT (row_number() OVER (ORDER BY window_start DESC, symbol))::INT AS position,
       symbol, window_start, open, high, low, close, event_count
FROM stored_bars QUALIFY position <= 100"""


def latest_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most recently detected anomalies."""
    return dashboard.get_latest_anomalies(load(spark, data_dir, "stored_anomalies"))


LATEST_ANOMALIES_SQL = """
SELECT (row_number() OVER (ORDER BY detected_at DESC NULLS LAST, id DESC))::INT AS position,
       symbol, window_start, price_change_pct, open, close
FROM stored_anomalies QUALIFY position <= 20"""


def close_series(
    spark: SparkSession, data_dir: str, symbol: str | None = None
) -> DataFrame:
    """Return the close prices of the latest 100 bars in plot order, optionally filtered by symbol."""
    return dashboard.get_close_points(latest_bars(spark, data_dir), symbol)


CLOSE_SERIES_SQL = f"""
SELECT (row_number() OVER (ORDER BY symbol, window_start))::INT AS position, symbol, window_start, close
FROM ({LATEST_BARS_SQL})"""


def distinct_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct symbols in the latest 100 bars, for the close price chart's legend."""
    return dashboard.get_chart_symbols(latest_bars(spark, data_dir))


DISTINCT_SYMBOLS_SQL = f"SELECT DISTINCT symbol FROM ({LATEST_BARS_SQL})"


def anomaly_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the axis label and color for each stored anomaly."""
    return dashboard.with_labels(load(spark, data_dir, "stored_anomalies")).select(
        "id", "label", "color"
    )


_LABEL_AND_COLOR = """
    symbol || chr(10) || strftime(window_start, '%Y-%m-%d %H:%M') AS label,
    if(price_change_pct < 0, 'red', 'green') AS color"""

ANOMALY_LABELS_SQL = f"SELECT id, {_LABEL_AND_COLOR} FROM stored_anomalies"


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data for both charts: recent close prices, and recent anomalies with labels and guide lines."""
    return dashboard.build_panels(
        load(spark, data_dir, "stored_bars"), load(spark, data_dir, "stored_anomalies")
    )


DASHBOARD_REFRESH_SQL = f"""
SELECT 'close' AS panel, position, symbol, window_start, close::DECIMAL(18,4) AS value, symbol AS label
FROM ({CLOSE_SERIES_SQL})
UNION ALL BY NAME
SELECT 'anomaly' AS panel, position, symbol, window_start, price_change_pct AS value, {_LABEL_AND_COLOR}
FROM ({LATEST_ANOMALIES_SQL})
UNION ALL BY NAME
SELECT 'guide' AS panel, position, value, 'orange' AS color FROM (VALUES (1, 2), (2, -2)) AS guides(position, value)
WHERE EXISTS (FROM stored_anomalies)
UNION ALL BY NAME
SELECT 'empty' AS panel, 1 AS position WHERE NOT EXISTS (FROM stored_anomalies)"""


def bar_range_scan(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2026, 3, 9, 15),
    end: datetime = datetime(2026, 3, 9, 16),
    symbol: str | None = None,
) -> DataFrame:
    """Return the stored bars in a time range, with the alert count for each bar."""
    bars = load(spark, data_dir, "stored_bars")
    anomalies = load(spark, data_dir, "stored_anomalies")
    return dashboard.get_bars_in_range(bars, anomalies, start, end, symbol)


BAR_RANGE_SCAN_SQL = """
SELECT symbol, window_start, bars.open, high, low, bars.close, event_count, count(id) AS alerts
FROM stored_bars bars LEFT JOIN stored_anomalies USING (symbol, window_start)
WHERE window_start >= '2026-03-09 15:00:00' AND window_start < '2026-03-09 16:00:00'
GROUP BY ALL"""


def symbol_anomaly_lookup(
    spark: SparkSession, data_dir: str, symbol: str = "QUZVAX"
) -> DataFrame:
    """Store the anomaly log, then return one symbol's full anomaly history, latest first."""
    store = scratch_store(spark, "anomalies")
    initialize_store(store, anomalies=load(spark, data_dir, "stored_anomalies"))
    change_expr = "CAST(price_change_pct AS decimal(8,4)) AS price_change_pct"
    anomalies = symbol_anomalies(store, symbol)
    return anomalies.selectExpr(
        "id",
        "position",
        "symbol",
        "window_start",
        change_expr,
        "open",
        "close",
        "detected_at",
    )


SYMBOL_ANOMALY_LOOKUP_SQL = """
SELECT id, row_number() OVER (ORDER BY detected_at DESC NULLS LAST, id DESC) AS position, * EXCLUDE (id)
FROM stored_anomalies WHERE symbol = 'QUZVAX'"""


def anomaly_database_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the anomaly log to a relational database and read it back.

    `spark.tickloom.database.url` sets the JDBC URL. The default is a new in-memory Derby
    database that is visible only to this process, so the setting is required on a cluster.
    """
    url = (
        spark.conf.get(DATABASE_URL_SETTING, None)
        or f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    )
    database = Database(spark, url)
    return database.read(
        sync_anomalies(load(spark, data_dir, "stored_anomalies"), database)
    )


ANOMALY_DATABASE_SYNC_SQL = "SELECT * FROM stored_anomalies"
