"""Streaming jobs that monitor the feed, run by replaying archived tables in order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tickloom.functions.text import try_decode_utf8
from tickloom.market.ticks import filter_valid_ticks
from tickloom.plans.shared_sql import BAR_MEASURES, CHANGE_PCT, VALID_TICKS
from tickloom.sources.store import scratch_store
from tickloom.sources.tables import load, load_stream
from tickloom.streaming.feed import (
    ARCHIVE_PARTITIONS,
    FIRST_ARRIVALS,
    WatchSilences,
    with_record_date,
    pass_first_arrivals,
    get_silence_alerts,
)
from tickloom.streaming.runner import append_all, replay_through_step
from tickloom.streaming.serving import build_quote_board, update_quote_board


def stream_tick_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each raw record exactly once to a date-partitioned archive and read the archive back."""
    records = load_stream(spark, data_dir, "tick_records")
    return append_all(
        with_record_date(records), partition_by=ARCHIVE_PARTITIONS
    ).select(
        "topic",
        "partition_no",
        "record_offset",
        "record_time",
        "record_date",
        try_decode_utf8("record_value").alias("value_text"),
        length("record_value").cast("bigint").alias("value_bytes"),
    )


STREAM_TICK_ARCHIVE_SQL = """
SELECT topic, partition_no, record_offset, record_time, record_time::DATE AS record_date,
       try(decode(record_value)) AS value_text, octet_length(record_value) AS value_bytes
FROM tick_records"""


def stream_tick_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate ticks by message ID, keeping the first arrival and dropping duplicates however late they are."""
    ticks = load(spark, data_dir, "ticks")
    store = scratch_store(spark, "first-arrivals")
    return replay_through_step(ticks, "received_at", pass_first_arrivals, store).read(
        FIRST_ARRIVALS
    )


STREAM_TICK_DEDUP_SQL = f"""
SELECT message_id, symbol, price, event_time, volume, received_at FROM {VALID_TICKS}
QUALIFY row_number() OVER (
    PARTITION BY message_id ORDER BY received_at, event_time NULLS LAST, symbol, price, volume NULLS LAST) = 1"""


def stream_last_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live quote board: each symbol's last price with that day's open, high, low and percent change."""
    store = replay_through_step(
        load(spark, data_dir, "ticks"),
        "received_at",
        update_quote_board,
        scratch_store(spark, "board"),
    )
    return build_quote_board(store.snapshot())


STREAM_LAST_PRICE_SQL = f"""
SELECT symbol, last_time, last_message_id, close AS last_price, open AS day_open, high AS day_high, low AS day_low,
       event_count AS day_ticks, {CHANGE_PCT} AS day_change_pct
FROM (SELECT symbol, max(tick_time) AS last_time, {BAR_MEASURES} FROM {VALID_TICKS} GROUP BY symbol, tick_time::DATE)
QUALIFY last_time = max(last_time) OVER (PARTITION BY symbol)"""


def stream_feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each gap of over two minutes in a symbol's ticks, with `resumed_at` set if they resumed."""
    ticks = filter_valid_ticks(load(spark, data_dir, "ticks"))
    return get_silence_alerts(
        replay_through_step(
            ticks, "tick_time", WatchSilences(), scratch_store(spark, "silences")
        ).snapshot()
    )


STREAM_FEED_GAPS_SQL = f"""
SELECT symbol, tick_time AS last_seen, lead(tick_time) OVER (PARTITION BY symbol ORDER BY tick_time) AS resumed_at
FROM (SELECT DISTINCT symbol, tick_time FROM {VALID_TICKS})
QUALIFY coalesce(resumed_at, max(tick_time) OVER ()) > tick_time + INTERVAL 120 SECOND"""
