"""Health metrics for the tick feed: producers, latency, topic partitions and consumer lag."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, inline, percentile_approx

from tickloom.functions.clock import (
    DAY,
    HOUR,
    MICROSECOND,
    MILLISECOND,
    MINUTE,
    SECOND,
    floor_time,
    epoch_micros,
    period_index,
    format_to_second,
    start_of_period,
)
from tickloom.functions.ids import id_datacenter, id_machine, id_sequence, id_unix_ms
from tickloom.market.firing import Timing, find_deadline_arrivals
from tickloom.operators.groups import broadcast_if_small
from tickloom.operators.ordered import with_running_max

ALLOWED_LATENESS_SECONDS = (0, 5, 10, 20, 30, 60, 120, 300)

# 2^14 HyperLogLog registers keep the standard error of distinct counts below 1%.
_SKETCH_BITS = 14


def _producer_columns() -> list[Column]:
    return [
        id_datacenter("message_id").alias("datacenter_id"),
        id_machine("message_id").alias("machine_id"),
    ]


def decode_message_ids(ticks: DataFrame) -> DataFrame:
    """Decode each distinct non-negative message ID into its timestamp, producer and sequence number."""
    created_ms = id_unix_ms("message_id")
    message_ids = ticks.filter("message_id >= 0").select("message_id").distinct()
    return message_ids.select(
        "message_id",
        created_ms.alias("timestamp_ms"),
        format_to_second(start_of_period(created_ms, MILLISECOND)).alias("created_at"),
        *_producer_columns(),
        id_sequence("message_id").alias("sequence"),
    )


def audit_producers(ticks: DataFrame) -> DataFrame:
    """Report duplicate IDs, ID collisions and clock skew relative to the broker for each producer."""
    payload_sql = "struct(symbol, price, event_time, volume)"
    id_stats = (
        ticks.filter("message_id >= 0")
        .withColumn(
            "lag_ms",
            period_index("received_at", MILLISECOND) - id_unix_ms("message_id"),
        )
        .groupBy("message_id")
        .agg(
            expr("count(*) AS ticks"),
            expr(f"min({payload_sql}) != max({payload_sql}) AS clashes"),
            expr("count_if(lag_ms < 0) AS ahead_ticks"),
            expr("min(lag_ms) AS min_lag_ms"),
            expr("max(lag_ms) AS max_lag_ms"),
        )
    )
    return id_stats.groupBy(*_producer_columns()).agg(
        expr("sum(ticks) AS tick_count"),
        expr("count(*) AS distinct_ids"),
        expr("count_if(ticks > 1) AS repeated_ids"),
        expr("count_if(clashes) AS clashing_ids"),
        expr("sum(ahead_ticks) AS ahead_ticks"),
        expr("min(min_lag_ms) AS min_lag_ms"),
        expr("max(max_lag_ms) AS max_lag_ms"),
    )


def count_drops_by_lateness(
    ticks: DataFrame, allowed_lateness_seconds: Sequence[int] = ALLOWED_LATENESS_SECONDS
) -> DataFrame:
    """Count the valid ticks and minute bars a stream would drop at each allowed lateness, measured from window end."""
    deadlines = find_deadline_arrivals(
        ticks,
        MINUTE,
        {
            f"expired_{lateness}": lateness * SECOND
            for lateness in allowed_lateness_seconds
        },
    )
    bar_counts = (
        ticks.withColumn("window_no", period_index("tick_time", MINUTE))
        .join(broadcast_if_small(deadlines), "window_no")
        .groupBy("symbol", "window_no")
        .agg(
            expr("count(*) AS ticks"),
            *(
                expr(
                    f"count_if(received_at > expired_{lateness}) AS dropped_{lateness}"
                )
                for lateness in allowed_lateness_seconds
            ),
        )
    )
    summary_exprs = (
        f"""struct({lateness} AS allowance_seconds,
                   coalesce(sum(dropped_{lateness}), 0) AS dropped_ticks,
                   sum(dropped_{lateness}) / sum(ticks) AS dropped_share,
                   count_if(dropped_{lateness} > 0) AS affected_bars,
                   count_if(dropped_{lateness} = ticks) AS lost_bars)"""
        for lateness in allowed_lateness_seconds
    )
    return bar_counts.selectExpr(
        f"array({', '.join(summary_exprs)}) AS outcomes"
    ).select(inline("outcomes"))


def compute_delay_quantiles(
    ticks: DataFrame, delay_threshold: timedelta = Timing.disorder, accuracy: int = 2000
) -> DataFrame:
    """Compute hourly producer-to-broker latency percentiles, with a relative rank error of at most 1/`accuracy`."""
    return (
        ticks.filter("event_time IS NOT NULL")
        .withColumn(
            "delay_us", epoch_micros("received_at") - epoch_micros("event_time")
        )
        .groupBy(floor_time("received_at", HOUR).alias("hour_start"))
        .agg(
            expr("count(*) AS tick_count"),
            expr(
                f"count_if(delay_us > {delay_threshold // MICROSECOND}) AS over_bound"
            ),
            expr("max(delay_us) AS max_delay_us"),
            percentile_approx("delay_us", [0.5, 0.95, 0.99], accuracy).alias("delays"),
        )
        .selectExpr(
            "* EXCEPT (delays)",
            "delays[0] AS p50_us",
            "delays[1] AS p95_us",
            "delays[2] AS p99_us",
        )
    )


def estimate_coverage(ticks: DataFrame) -> DataFrame:
    """Count ticks and estimate distinct messages and symbols per hour and day, using merged hourly HLL sketches."""
    sketch_columns = {"distinct_messages": "message_id", "distinct_symbols": "symbol"}
    # Hash values first because the sketch ignores empty strings and would miss an empty symbol.
    hourly_sketches = ticks.groupBy(
        floor_time("received_at", HOUR).alias("hour_start")
    ).agg(
        expr("count(*) AS tick_count"),
        *(
            expr(
                f"hll_sketch_agg(nvl2({source_column}, xxhash64({source_column}), NULL), {_SKETCH_BITS}) AS {name}"
            )
            for name, source_column in sketch_columns.items()
        ),
    )
    return (
        hourly_sketches.withColumn("day_start", floor_time("hour_start", DAY))
        .selectExpr(
            "stack(2, 'hour', hour_start, 'day', day_start) AS (period, period_start)",
            "tick_count",
            *sketch_columns,
        )
        .groupBy("period", "period_start")
        .agg(
            expr("sum(tick_count) AS tick_count"),
            *(
                expr(f"hll_sketch_estimate(hll_union_agg({name})) AS {name}")
                for name in sketch_columns
            ),
        )
    )


def compute_partition_health(records: DataFrame) -> DataFrame:
    """Report load, key skew, offset gaps and keys split across partitions for each topic partition.

    Records are pre-aggregated by partition and key, so the rows in either window frame are bounded
    by the topic's partition count.
    """
    key_stats = records.groupBy("topic", "partition_no", "record_key").agg(
        expr("count(*) AS key_records"),
        expr("sum(coalesce(length(record_value), 0)) AS value_bytes"),
        expr("min(record_offset) AS first_offset"),
        expr("max(record_offset) AS last_offset"),
    )
    partition_stats = (
        key_stats.withColumn(
            "homes", count("record_key").over(Window.partitionBy("topic", "record_key"))
        )
        .groupBy("topic", "partition_no")
        .agg(
            expr("sum(key_records) AS records"),
            expr("sum(value_bytes) AS value_bytes"),
            expr("min(first_offset) AS first_offset"),
            expr("max(last_offset) AS last_offset"),
            expr("sum(IF(record_key IS NULL, key_records, 0)) AS null_keys"),
            expr("count(record_key) AS distinct_keys"),
            expr("max(IF(record_key IS NULL, 0, key_records)) AS top_key_records"),
            expr("count_if(homes > 1) AS split_keys"),
        )
    )
    return partition_stats.selectExpr(
        "topic",
        "partition_no",
        "records",
        "records / sum(records) OVER (PARTITION BY topic) AS topic_share",
        "value_bytes",
        "first_offset",
        "last_offset",
        "last_offset - first_offset - records + 1 AS missing_offsets",
        "null_keys",
        "distinct_keys",
        "top_key_records",
        "split_keys",
    )


def compute_consumer_lag(commits: DataFrame, records: DataFrame) -> DataFrame:
    """Compute each consumer group's lag behind the partition's log end offset at every commit.

    Implements an as-of join by unioning commits with records and taking the running maximum of the
    end offset per partition.
    """
    partition_key = ["topic", "partition_no"]
    committed_offsets = (
        commits.filter("next_offset >= 0")
        .groupBy("group_name", *partition_key, col("committed_at").alias("at"))
        .agg(F.max("next_offset").alias("next_offset"))
    )
    end_offsets = records.groupBy(*partition_key, col("record_time").alias("at")).agg(
        expr("max(record_offset) + 1 AS end_offset")
    )
    timeline = committed_offsets.unionByName(end_offsets, allowMissingColumns=True)
    return (
        with_running_max(
            timeline,
            {"end_offset": "end_offset"},
            partition_key,
            period_index("at", 10 * MINUTE),
            ["at"],
        )
        .filter("next_offset IS NOT NULL")
        .selectExpr(
            "group_name",
            *partition_key,
            "at AS committed_at",
            "next_offset",
            "end_offset",
            "IF(end_offset < next_offset, 0, end_offset - next_offset) AS lag_offsets",
        )
    )
