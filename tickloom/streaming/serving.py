"""Small serving tables for dashboards to poll, updated incrementally from a stream."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from tickloom.functions.clock import SECOND, utc_date
from tickloom.functions.prices import THRESHOLD_PCT, change_pct, meets_threshold
from tickloom.market.anomalies import FIRING_KEY, deduplicate_emissions
from tickloom.market.bars import (
    BAR_KEY,
    PARTIAL_BAR_COLUMNS,
    PARTIAL_BAR_SCHEMA,
    to_partial_bars,
    partial_bar_merge_exprs,
    with_change_pct,
)
from tickloom.market.dashboard import ANOMALY_LIMIT, BAR_LIMIT
from tickloom.market.emissions import FULLEST_FIRST, sound_emissions
from tickloom.market.ticks import filter_valid_ticks
from tickloom.operators.ranking import first_per_group, global_top_k
from tickloom.session import cut_lineage
from tickloom.sources.store import Commit, Snapshot, Table
from tickloom.sources.tables import SCHEMAS

REFRESH_INTERVAL = 30 * SECOND

_SERVED_SCHEMA = f"position int, {SCHEMAS['bar_emissions']}, change_pct double"
SERVED_BARS = Table("served_bars", _SERVED_SCHEMA)
SERVED_ANOMALIES = Table("served_anomalies", _SERVED_SCHEMA)
ALERTED_FIRINGS = Table(
    "alerted_firings",
    "symbol string, window_start timestamp_ntz, event_count int",
    partitions={"bar_day": "date(window_start)"},
)

LATEST_DAYS = Table(
    "latest_days", f"symbol string, {PARTIAL_BAR_SCHEMA}", sort_by=("symbol",)
)


@dataclass(frozen=True)
class RefreshDashboard:
    """Update the latest bars and latest anomalies from a stream of bar emissions.

    A bar evicted from the top K can never re-enter it, so bars need no state beyond the serving table.
    An anomaly could reappear on replay, so the keys of alerted firings are stored for deduplication.
    """

    bar_limit: int = BAR_LIMIT
    anomaly_limit: int = ANOMALY_LIMIT
    threshold_pct: float = THRESHOLD_PCT

    def __call__(self, commit: Commit, emissions_df: DataFrame) -> None:
        valid_df = with_change_pct(sound_emissions(emissions_df))

        bar_versions_df = (
            commit.read(SERVED_BARS).drop("position").unionByName(valid_df)
        )
        most_complete_df = first_per_group(
            bar_versions_df, BAR_KEY, [expr(FULLEST_FIRST)]
        )
        commit.replace(
            SERVED_BARS,
            global_top_k(
                most_complete_df, [desc("window_start"), "symbol"], self.bar_limit
            ),
        )

        candidates_df = valid_df.filter(
            meets_threshold("change_pct", self.threshold_pct)
        )
        alerted_df = commit.read(
            ALERTED_FIRINGS,
            bar_day=ALERTED_FIRINGS.partitions_of(candidates_df, "bar_day"),
        )
        new_anomalies_df = cut_lineage(
            deduplicate_emissions(candidates_df).join(
                alerted_df, list(FIRING_KEY), "left_anti"
            )
        )
        commit.append(ALERTED_FIRINGS, new_anomalies_df)
        anomalies_df = (
            commit.read(SERVED_ANOMALIES).drop("position").unionByName(new_anomalies_df)
        )
        newest_first = [desc("emitted_at"), desc("emission_no")]
        commit.replace(
            SERVED_ANOMALIES,
            global_top_k(anomalies_df, newest_first, self.anomaly_limit),
        )


def update_quote_board(commit: Commit, ticks: DataFrame) -> None:
    """Merge ticks into each symbol's latest daily bar. Late ticks are aggregated but never replace the last tick."""
    partial_bars_df = commit.read(LATEST_DAYS).unionByName(
        to_partial_bars(filter_valid_ticks(ticks)).select(
            "symbol", *PARTIAL_BAR_COLUMNS
        )
    )
    daily_bars_df = partial_bars_df.groupBy(
        "symbol", utc_date("last_tick.tick_time").alias("day")
    ).agg(*partial_bar_merge_exprs())
    commit.replace(
        LATEST_DAYS, first_per_group(daily_bars_df, ["symbol"], [desc("day")])
    )


def build_quote_board(snapshot: Snapshot) -> DataFrame:
    """Return each symbol's last tick with that day's open, high, low, tick count and percentage change."""
    quotes_df = snapshot.read(LATEST_DAYS).selectExpr(
        "symbol",
        "last_tick.tick_time AS last_time",
        "last_tick.message_id AS last_message_id",
        "last_tick.price AS last_price",
        "first_tick.price AS day_open",
        "high AS day_high",
        "low AS day_low",
        "event_count AS day_ticks",
    )
    return quotes_df.withColumn("day_change_pct", change_pct("day_open", "last_price"))
