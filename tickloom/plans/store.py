"""Jobs that load or update the result store and then read back their output."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tickloom.jobs.bars import (
    REJECTED_INSERTS,
    ROLLUPS,
    backfill,
    insert_anomalies,
    validate_inserts,
    upsert_bars,
    write_rollups,
)
from tickloom.jobs.setup import initialize_store
from tickloom.market.bars import BAR_COLUMNS, BAR_KEY
from tickloom.market.emissions import merge_guarded, merge_latest
from tickloom.plans.inputs import create_store_from_input
from tickloom.plans.shared_sql import (
    GUARDED_MERGE_CTE,
    IS_STORABLE_TICK,
    VALID_EMISSIONS,
    STORED_BAR_PROJECTION,
    VALID_TICKS,
    as_decimal,
    select_as_decimals,
    minute_bars,
)
from tickloom.sources.catalog import ANOMALIES, BARS, CHUNKS
from tickloom.sources.store import scratch_store
from tickloom.sources.tables import load


def result_store_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and load the bar, anomaly and chunk tables, then summarize the stored rows by table and day."""
    store = scratch_store(spark, "setup")
    initialize_store(
        store,
        *(
            load(spark, data_dir, name)
            for name in ("stored_bars", "stored_anomalies", "stored_chunks")
        ),
    )
    snapshot = store.snapshot()
    table_dfs = [
        snapshot.read(BARS).selectExpr(
            "'bars' AS table_name", "date(window_start) AS day", "symbol", "close"
        ),
        snapshot.read(ANOMALIES).selectExpr(
            "'anomalies' AS table_name",
            "date(detected_at) AS day",
            "symbol",
            "close",
            "id",
        ),
        snapshot.read(CHUNKS).selectExpr(
            "'chunks' AS table_name", "id", "array_size(embedding) AS vector_length"
        ),
    ]
    return (
        reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), table_dfs)
        .groupBy("table_name", expr("coalesce(string(day), 'none') AS day_label"))
        .agg(
            expr("count(*) AS row_count"),
            expr("count(DISTINCT symbol) AS symbols"),
            expr("sum(close) AS close_sum"),
            expr("max(id) AS max_id"),
            expr("coalesce(sum(vector_length), 0) AS vector_values"),
        )
    )


RESULT_STORE_SETUP_SQL = """
SELECT table_name, coalesce(day::VARCHAR, 'none') AS day_label, count(*) AS row_count,
       count(DISTINCT symbol) AS symbols, sum(close)::DECIMAL(22,2) AS close_sum, max(id) AS max_id,
       coalesce(sum(vector_length), 0)::BIGINT AS vector_values
FROM (SELECT 'bars' AS table_name, window_start::DATE AS day, symbol, close FROM stored_bars
      UNION ALL BY NAME
      SELECT 'anomalies' AS table_name, detected_at::DATE AS day, symbol, close, id FROM stored_anomalies
      UNION ALL BY NAME
      SELECT 'chunks' AS table_name, id, len(embedding) AS vector_length FROM stored_chunks)
GROUP BY ALL"""


def tick_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill bars from the tick archive, replacing stored bars that have fewer events, and return the bar table."""
    store = create_store_from_input(spark, data_dir, "stored_bars", BARS)
    backfill(store, load(spark, data_dir, "ticks"))
    return store.read(BARS).select(*BAR_COLUMNS)


TICK_BACKFILL_SQL = f"""
SELECT * EXCLUDE (is_rebuilt)
FROM (SELECT * EXCLUDE (created_at), false AS is_rebuilt FROM stored_bars
      UNION ALL SELECT {STORED_BAR_PROJECTION}, true FROM {minute_bars(VALID_TICKS, IS_STORABLE_TICK)})
QUALIFY row_number() OVER (PARTITION BY symbol, window_start ORDER BY event_count DESC NULLS LAST, is_rebuilt) = 1"""


_STORED_AND_EMITTED = f"""(
    SELECT *, NULL AS emission_no FROM stored_bars
    UNION ALL SELECT {STORED_BAR_PROJECTION}, emitted_at, emission_no FROM {VALID_EMISSIONS})"""


def bar_upsert_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert emissions, keeping each bar's snapshot with the highest event count, and return the bar table."""
    store = create_store_from_input(spark, data_dir, "stored_bars", BARS)
    upsert_bars(store, load(spark, data_dir, "bar_emissions"), merge_latest)
    return store.read(BARS)


BAR_UPSERT_LATEST_SQL = f"""
SELECT * EXCLUDE (created_at, emission_no),
       first(created_at) OVER (bar ORDER BY emission_no IS NOT NULL, created_at) AS created_at
FROM {_STORED_AND_EMITTED}
WINDOW bar AS (PARTITION BY symbol, window_start)
QUALIFY row_number() OVER (bar ORDER BY event_count DESC NULLS LAST, emission_no NULLS FIRST) = 1"""


def bar_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert emissions, skipping any that repeat a bar's current last message ID, and return the bar table."""
    store = create_store_from_input(spark, data_dir, "stored_bars", BARS)
    upsert_bars(store, load(spark, data_dir, "bar_emissions"), merge_guarded)
    return store.read(BARS)


BAR_UPSERT_SQL = f"""
WITH RECURSIVE steps AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY symbol, window_start ORDER BY emission_no NULLS FIRST) AS step
    FROM {_STORED_AND_EMITTED}),
{GUARDED_MERGE_CTE}
SELECT symbol, window_start, window_end, open, guarded.high, guarded.low, guarded.close, guarded.event_count,
       first_message_id, guarded.last_message_id, created_at
FROM guarded JOIN steps USING (symbol, window_start) WHERE steps.step = 1"""


def anomaly_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append missing alerts with generated IDs and return the anomaly log, flagging inserted rows with `is_new`."""
    store = create_store_from_input(spark, data_dir, "stored_anomalies", ANOMALIES)
    existing = load(spark, data_dir, "stored_anomalies")
    insert_anomalies(store, load(spark, data_dir, "bar_emissions"))
    flagged = store.read(ANOMALIES).join(
        existing.selectExpr("id", "true AS was_stored"), "id", "left"
    )
    return flagged.selectExpr(*existing.columns, "was_stored IS NULL AS is_new")


ANOMALY_INSERT_SQL = f"""
WITH candidates AS (
    SELECT symbol, window_start, {as_decimal("change_pct", "DECIMAL(18,4)")} AS price_change_pct,
           {select_as_decimals("open", "close")}, emitted_at AS detected_at, emission_no,
           (epoch_us(emitted_at) // 1000 - 1704067200000) * 4096 AS earliest
    FROM {VALID_EMISSIONS} WHERE abs(change_pct) >= 2
    QUALIFY row_number() OVER (PARTITION BY symbol, window_start, event_count ORDER BY emission_no) = 1),
numbered AS (
    SELECT *, row_number() OVER (ORDER BY detected_at, emission_no) AS place
    FROM candidates ANTI JOIN stored_anomalies USING (symbol, window_start, open, close)
    WHERE earliest >= 0 AND earliest < 1::BIGINT << 53),
entries AS (
    SELECT (slot >> 12 << 22) + (1 << 17) + (2 << 12) + slot % 4096 AS id,
           * EXCLUDE (emission_no, earliest, place, slot)
    FROM (SELECT *, place + max(earliest - place) OVER (ORDER BY place) AS slot FROM numbered))
SELECT *, true AS is_new FROM entries ANTI JOIN stored_anomalies USING (id)
UNION ALL SELECT *, false FROM stored_anomalies"""


def bar_constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the emissions that would violate the bar table's constraints on insert, with the rejection reason."""
    store = scratch_store(spark, "inserts")
    validate_inserts(
        store,
        load(spark, data_dir, "bar_emissions"),
        load(spark, data_dir, "stored_bars"),
    )
    return store.read(REJECTED_INSERTS).select("emission_no", *BAR_KEY, "reason")


BAR_CONSTRAINT_CHECK_SQL = f"""
WITH judged AS (
    SELECT emission_no, symbol, window_start,
        CASE WHEN symbol IS NULL THEN 'null_symbol'
             WHEN length(symbol) > 10 THEN 'long_symbol'
             WHEN list_bool_or([price IS NOT NULL AND {as_decimal("price")} IS NULL
                                FOR price IN [open, high, low, close]])
                  THEN 'bad_price'
             WHEN is_stored THEN 'stored_key' END AS own_reason
    FROM bar_emissions
    LEFT JOIN (SELECT symbol, window_start, true AS is_stored FROM stored_bars) USING (symbol, window_start))
SELECT emission_no, symbol, window_start, coalesce(own_reason, 'repeated_key') AS reason FROM judged
QUALIFY own_reason IS NOT NULL
     OR row_number() OVER (PARTITION BY symbol, window_start, own_reason ORDER BY emission_no) > 1"""


def bar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write five-minute, hourly and daily rollups, partitioned by resolution and date, and read them back."""
    store = scratch_store(spark, "rollups")
    write_rollups(store, load(spark, data_dir, "stored_bars"))
    return store.read(ROLLUPS)


BAR_ROLLUP_SQL = """
SELECT resolution, symbol, time_bucket(to_minutes(length), window_start) AS period_start,
       arg_min(open, window_start) AS open, max(high) AS high, min(low) AS low, arg_max(close, window_start) AS close,
       sum(event_count)::BIGINT AS event_count, count(*) AS minute_bars
FROM stored_bars, (VALUES ('5m', 5), ('1h', 60), ('1d', 1440)) AS resolutions(resolution, length)
GROUP BY ALL"""
