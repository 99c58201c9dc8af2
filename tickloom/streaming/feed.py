"""Feed maintenance: archiving, deduplication and gap detection."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, expr, lag, lit

from tickloom.functions.clock import (
    MINUTE,
    interval_literal,
    timestamp_literal,
    period_index,
    utc_date,
)
from tickloom.market.ticks import filter_valid_ticks
from tickloom.operators.groups import find_existing_keys
from tickloom.operators.ordered import (
    compute_covering_ranges,
    with_bounded_window_columns,
)
from tickloom.operators.ranking import first_per_group
from tickloom.session import cut_lineage
from tickloom.sources.store import Commit, Snapshot, Table
from tickloom.sources.tables import SCHEMAS
from tickloom.streaming.bars import wind_clock

ARCHIVE_PARTITIONS = ("record_date",)

# The high bits of an ID encode its timestamp, so each partition covers about 19 hours of IDs.
FIRST_ARRIVALS = Table(
    "first_arrivals",
    SCHEMAS["ticks"],
    partitions={"id_block": "shiftright(message_id, 48)"},
    sort_by=("message_id",),
    spans={"ids": "message_id"},
)

LAST_SEEN = Table(
    "last_seen", "symbol string, last_seen timestamp_ntz, is_silent boolean"
)
ENDED_SILENCES = Table(
    "ended_silences",
    "symbol string, last_seen timestamp_ntz, resumed_at timestamp_ntz",
    partitions={"resumed_day": "date(resumed_at)"},
)

_BLOCK_PERIODS = 10_000
# IDs that differ only in these low bits were generated within about a minute of each other.
_MINUTE_BITS = 38


def with_record_date(records: DataFrame) -> DataFrame:
    """Add the archive's `record_date` partition column to raw records."""
    return records.withColumn("record_date", utc_date("record_time"))


def pass_first_arrivals(commit: Commit, ticks: DataFrame) -> None:
    """Deduplicate by message ID, appending only the first valid tick regardless of how late duplicates arrive.

    The output table serves as the deduplication state. Spark's streaming `dropDuplicates` would retain every
    ID in state indefinitely and keep an arbitrary duplicate within a batch. Only directories and Parquet
    pages that overlap the batch's ID ranges are read, regardless of history size.
    """
    valid_ticks = filter_valid_ticks(ticks)
    order_by = [
        "received_at",
        asc_nulls_last("event_time"),
        "symbol",
        "price",
        asc_nulls_last("volume"),
    ]
    id_ranges = compute_covering_ranges(valid_ticks, "message_id", _MINUTE_BITS)
    range_filter = reduce(
        or_,
        (
            col("message_id").between(id_range.start, id_range.stop - 1)
            for id_range in id_ranges
        ),
        lit(False),
    )
    existing_ids = find_existing_keys(
        valid_ticks,
        commit.read(FIRST_ARRIVALS, ids=id_ranges).filter(range_filter),
        ["message_id"],
    )
    commit.append(
        FIRST_ARRIVALS,
        first_per_group(valid_ticks, ["message_id"], order_by).join(
            existing_ids, "message_id", "left_anti"
        ),
    )


@dataclass(frozen=True)
class WatchSilences:
    """Flag symbols with no ticks for longer than `gap`, and log each gap once ticks resume."""

    gap: timedelta = 2 * MINUTE

    def __call__(self, commit: Commit, ticks: DataFrame) -> None:
        valid_ticks = filter_valid_ticks(ticks)
        previous_state = commit.read(LAST_SEEN)
        max_gap = interval_literal(self.gap)

        # A reportable gap cannot fit within a period of length `gap`, so only each period's min and max times matter.
        periods = cut_lineage(
            valid_ticks.select("symbol", "tick_time")
            .union(previous_state.select("symbol", "last_seen"))
            .groupBy("symbol", period_index("tick_time", self.gap).alias("period"))
            .agg(
                F.min("tick_time").alias("resumed_at"),
                F.max("tick_time").alias("newest"),
            )
        )
        periods_with_lag = with_bounded_window_columns(
            periods,
            lambda window: {"last_seen": lag("newest").over(window)},
            ["symbol"],
            expr(f"period div {_BLOCK_PERIODS}"),
            ["period"],
        )
        # A late tick older than the symbol's last known tick must not cause an old gap to be reported again.
        closed_gaps = (
            periods_with_lag.filter(col("resumed_at") > col("last_seen") + max_gap)
            .join(
                previous_state.selectExpr("symbol", "last_seen AS reported_until"),
                "symbol",
                "left",
            )
            .filter("(resumed_at <= reported_until) IS NOT TRUE")
        )
        commit.append(ENDED_SILENCES, closed_gaps)
        clock = wind_clock(
            commit, LAST_SEEN.name, periods.selectExpr("newest AS tick_time")
        ).after
        latest_per_symbol = periods.groupBy("symbol").agg(
            F.max("newest").alias("last_seen")
        )
        commit.replace(
            LAST_SEEN,
            latest_per_symbol.withColumn(
                "is_silent", timestamp_literal(clock) > col("last_seen") + max_gap
            ),
        )


def get_silence_alerts(snapshot: Snapshot) -> DataFrame:
    """Return all feed gaps detected so far. Ongoing gaps have a null `resumed_at`."""
    ongoing_gaps = (
        snapshot.read(LAST_SEEN).filter("is_silent").select("symbol", "last_seen")
    )
    return snapshot.read(ENDED_SILENCES).unionByName(
        ongoing_gaps, allowMissingColumns=True
    )
