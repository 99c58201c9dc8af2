"""Track event-time progress per partition, so that a lagging partition's ticks are not dropped as late.

A partition's *progress* is its maximum tick time so far. It is *active* until the idle timeout elapses
without a tick. After each arrival, the event-time clock advances to the minimum progress across
active partitions.
"""

from __future__ import annotations

from datetime import timedelta
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, expr, isnull, lead, lit

from tickloom.functions.clock import MINUTE, interval_literal, period_index
from tickloom.market.firing import Timing
from tickloom.session import cut_lineage

IDLE_TIMEOUT = 5 * MINUTE
PARTITION_KEY = ("topic", "partition_no")
PROGRESS_SCHEMA = "topic string, partition_no bigint, received_at timestamp_ntz, tick_time timestamp_ntz"


class Progress(NamedTuple):
    """Event-time progress readings and per-partition state for a batch.

    `readings` holds the minimum progress across active partitions at each arrival where it can advance.
    `partitions` holds each partition's last arrival and progress. Both store arrival time in
    `received_at` and progress in `tick_time`. Readings with a null `received_at` describe the batch's
    time range: its minimum and maximum tick times, and a timestamp from each window that has ticks.
    """

    readings: DataFrame
    partitions: DataFrame


def track_partition_progress(
    partition_state: DataFrame,
    ticks: DataFrame,
    timing: Timing,
    idle_timeout: timedelta,
) -> Progress:
    """Compute progress readings and updated partition state from the next batch of ticks.

    Tick times between consecutive window deadlines are equivalent, and a partition cannot go idle
    within a timeout-length period in which it received a tick. A single aggregation can therefore reduce
    the input to a few arrivals per partition and window, and the periods are then processed in parallel.
    """
    if idle_timeout <= timedelta(0):
        raise ValueError("The idle timeout must be positive")
    tick_time = col("tick_time")
    period = period_index("received_at", idle_timeout)
    aggregated_arrivals = (
        ticks.groupBy(
            *PARTITION_KEY,
            period,
            timing.last_due(tick_time),
            timing.last_expired(tick_time).alias("expired"),
        )
        .agg(
            expr("array(min(received_at), max(received_at)) AS ends"),
            F.min(tick_time).alias("oldest"),
            F.max(tick_time).alias("newest"),
        )
        .selectExpr(
            *PARTITION_KEY,
            "explode(array_distinct(ends)) AS received_at",
            "oldest",
            "newest",
        )
        .withColumns({"tick_time": col("newest"), "is_new": lit(True)})
    )
    arrival_window = Window.partitionBy(*PARTITION_KEY).orderBy("received_at")
    events = cut_lineage(
        aggregated_arrivals.unionByName(
            partition_state.withColumn("is_new", lit(False)), allowMissingColumns=True
        ).withColumns(
            {
                "tick_time": F.max(tick_time).over(arrival_window),
                "next": lead("received_at").over(arrival_window),
                "period": period,
            }
        )
    )
    # Once a partition goes idle, the clock can advance at the next arrival on any other partition.
    timeout_at = col("received_at") + interval_literal(idle_timeout)
    timeouts = events.where(isnull("next") | (col("next") > timeout_at)).select(
        timeout_at.alias("timeout"), expr("period + 1 AS period")
    )
    post_timeout_arrivals = (
        ticks.select("received_at", period.alias("period"))
        .join(timeouts, "period")
        .where("received_at > timeout")
        .groupBy("period", "timeout")
        .agg(F.min("received_at").alias("received_at"), lit(True).alias("is_new"))
    )
    carryover_events = events.where(
        isnull("next") | (period_index("next", idle_timeout) > col("period"))
    ).withColumns({"period": col("period") + 1, "is_new": lit(False)})
    min_progress = (
        events.unionByName(carryover_events)
        .unionByName(post_timeout_arrivals, allowMissingColumns=True)
        .select(
            "period",
            concat_ws(" ", *PARTITION_KEY).alias("partition"),
            "received_at",
            "tick_time",
            "is_new",
        )
        .groupBy("period")
        .applyInArrow(
            lambda period_events: _compute_min_active_progress(
                period_events, idle_timeout
            ),
            "received_at timestamp_ntz, tick_time timestamp_ntz",
        )
    )
    # Tick times between consecutive deadlines span at most two windows, so their minimum and maximum cover both.
    boundary_times = events.where("is_new").selectExpr(
        "explode(array(oldest, newest)) AS tick_time"
    )
    return Progress(
        cut_lineage(min_progress.unionByName(boundary_times, allowMissingColumns=True)),
        events.where("next IS NULL"),
    )


def _compute_min_active_progress(events: pa.Table, idle_timeout: timedelta) -> pa.Table:
    """Return the minimum progress across active partitions after each new arrival in one period."""
    arrivals = np.unique(events.filter(events["is_new"])["received_at"].to_numpy())
    min_progress = np.full(len(arrivals), np.datetime64("NaT", "us"))
    for _, partition_events in (
        events.drop_null().sort_by("received_at").to_pandas().groupby("partition")
    ):
        received_at = partition_events["received_at"].to_numpy()
        progress = partition_events["tick_time"].to_numpy()
        latest_indices = received_at.searchsorted(arrivals, "right") - 1
        is_active = (latest_indices >= 0) & (
            received_at[latest_indices] >= arrivals - np.timedelta64(idle_timeout)
        )
        min_progress[is_active] = np.fmin(
            min_progress[is_active], progress[latest_indices[is_active]]
        )
    return pa.table({"received_at": arrivals, "tick_time": min_progress})
