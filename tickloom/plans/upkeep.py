"""Store maintenance: file compaction and archival of expired rows."""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr, lit

from tickloom.jobs.maintenance import (
    TARGET_FILE_BYTES,
    DayFileStats,
    compact_days,
    day_partition_column,
    expire_bars,
    file_stats_by_day,
)
from tickloom.jobs.setup import initialize_store
from tickloom.market.bars import BAR_KEY, BAR_MEASURES
from tickloom.sources.catalog import ANOMALIES, BARS
from tickloom.sources.store import Store, Table, scratch_store
from tickloom.sources.tables import load

# A query's scratch store has no other readers, so replaced files can be deleted immediately.
_NO_GRACE_PERIOD = timedelta(0)


def _quarter_hour_sql(time_col: str) -> str:
    return f"unix_date(date({time_col})) * 96L + (hour({time_col}) * 60 + minute({time_col})) div 15"


def _with_file_counts(
    store: Store, table: Table, stats_before: dict[str, DayFileStats]
) -> DataFrame:
    daily_stats = [
        (day, stats_before[day].count, *stats)
        for day, stats in file_stats_by_day(store, table).items()
    ]
    counts = store.spark.createDataFrame(
        daily_stats,
        "day string, files_before bigint, files_after bigint, day_bytes bigint",
    )
    df = store.read(table).withColumn(
        "day", expr(table.partition_sql(day_partition_column(table)))
    )
    return df.join(broadcast(counts), "day").withColumn("table_name", lit(table.name))


def store_compaction(
    spark: SparkSession, data_dir: str, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Write files split by 15-minute interval, compact them, and return every row with its day's file stats."""
    store = scratch_store(spark, "compacted")
    with store.commit() as commit:
        commit.append(
            BARS,
            load(spark, data_dir, "stored_bars"),
            apart=_quarter_hour_sql("created_at"),
        )
        commit.append(
            ANOMALIES,
            load(spark, data_dir, "stored_anomalies"),
            apart=_quarter_hour_sql("detected_at"),
        )
    stats_before = [
        (table, file_stats_by_day(store, table)) for table in (BARS, ANOMALIES)
    ]
    compact_days(store, target_bytes)
    store.free_replaced(_NO_GRACE_PERIOD)
    bars, anomalies = (
        _with_file_counts(store, table, stats) for table, stats in stats_before
    )
    return bars.unionByName(anomalies, allowMissingColumns=True).selectExpr(
        "table_name",
        *BAR_KEY,
        "coalesce(id, 0) AS id",
        "window_end",
        *BAR_MEASURES,
        "CAST(price_change_pct AS decimal(8,4)) AS price_change_pct",
        "coalesce(created_at, detected_at) AS written_at",
        "files_before",
        "files_after",
        "day_bytes",
    )


def store_retention(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2026, 3, 9, 15)
) -> DataFrame:
    """Archive bars older than `cutoff` with their anomalies, then summarize both tiers by table, symbol and day."""
    tiers = {name: scratch_store(spark, name) for name in ("live", "archive")}
    initialize_store(
        tiers["live"],
        load(spark, data_dir, "stored_bars"),
        load(spark, data_dir, "stored_anomalies"),
    )
    expire_bars(tiers["live"], tiers["archive"], cutoff)
    tiers["live"].free_replaced(_NO_GRACE_PERIOD)
    table_dfs = (
        store.read(table).selectExpr(
            f"'{tier}' AS tier", f"'{table.name}' AS table_name", *BAR_KEY, "close"
        )
        for tier, store in tiers.items()
        for table in (BARS, ANOMALIES)
    )
    return (
        reduce(DataFrame.union, table_dfs)
        .groupBy(
            "tier", "table_name", "symbol", expr("date(window_start) AS trade_date")
        )
        .agg(
            expr("count(*) AS row_count"),
            expr("min(window_start) AS first_window"),
            expr("max(window_start) AS last_window"),
            expr("sum(close) AS close_sum"),
        )
    )


STORE_RETENTION_SQL = """
SELECT if(window_start < '2026-03-09 15:00:00', 'archive', 'live') AS tier, table_name, symbol,
       window_start::DATE AS trade_date, count(*) AS row_count, min(window_start) AS first_window,
       max(window_start) AS last_window, sum(close)::DECIMAL(22,2) AS close_sum
FROM (SELECT 'bars' AS table_name, symbol, window_start, close FROM stored_bars
      UNION ALL SELECT 'anomalies', symbol, window_start, close FROM stored_anomalies)
GROUP BY ALL"""
