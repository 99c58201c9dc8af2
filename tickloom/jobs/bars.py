"""Jobs that write bars and anomalies to the store."""

from __future__ import annotations

from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr, greatest, lit, when

from tickloom.functions.checks import get_rejected_rows
from tickloom.functions.clock import MINUTE
from tickloom.functions.ids import SLOT_COUNT, first_slot, id_slot
from tickloom.functions.prices import (
    PRICE_TYPE,
    THRESHOLD_PCT,
    change_pct,
    meets_threshold,
)
from tickloom.market.anomalies import (
    FIRING_KEY,
    detect_anomalies,
    build_anomaly_log_entries,
    deduplicate_emissions,
)
from tickloom.market.bars import BAR_KEY, make_bars, roll_up_bars
from tickloom.market.emissions import (
    MergePolicy,
    bar_records,
    merge_latest,
    refused_emissions,
    sound_emissions,
    with_insert_refusal,
)
from tickloom.market.ticks import filter_storable_ticks, storage_rules
from tickloom.session import cut_lineage
from tickloom.sources.catalog import ANOMALIES, BAR_TIME, BARS, build_quarantine_table
from tickloom.sources.store import Commit, Store, Table, at_least
from tickloom.sources.tables import SCHEMAS

REJECTED_EMISSIONS = build_quarantine_table("bar_emissions", arrival="emitted_at")
REJECTED_TICKS = build_quarantine_table("ticks", arrival="received_at")
ACCEPTED_INSERTS = Table("accepted_inserts", SCHEMAS["bar_emissions"])
REJECTED_INSERTS = Table("refused_inserts", REJECTED_EMISSIONS.ddl)

ROLLUPS = Table(
    "bar_rollups",
    f"""resolution string, symbol string, period_start timestamp_ntz, open {PRICE_TYPE}, high {PRICE_TYPE},
        low {PRICE_TYPE}, close {PRICE_TYPE}, event_count bigint, minute_bars bigint""",
    partitions={"grain": "resolution", "period_day": "date(period_start)"},
    sort_by=("symbol", "period_start"),
)


class _EmissionSummary(NamedTuple):
    """Statistics for a batch of emissions: the bar time range per day (`days`) and the alert count (`alerts`)."""

    days: dict[str, range]
    alerts: int


def _summarize_emissions(
    emissions: DataFrame, threshold_pct: float = THRESHOLD_PCT
) -> _EmissionSummary:
    bar_time = expr(BAR_TIME)
    is_alert = meets_threshold(change_pct(), threshold_pct)
    daily_stats = emissions.groupBy(expr(BARS.partition_sql("bar_day"))).agg(
        F.min(bar_time), F.max(bar_time), count_if(is_alert)
    )
    rows = daily_stats.collect()
    return _EmissionSummary(
        {day: range(min_time, max_time + 1) for day, min_time, max_time, _ in rows},
        sum(row[-1] for row in rows),
    )


def _merge_bars(
    commit: Commit, emissions: DataFrame, policy: MergePolicy, summary: _EmissionSummary
) -> None:
    """Merge emissions into the bar table, rewriting only folders that may contain affected bars.

    Older bars in those folders move to a separate folder, which the next micro-batch can skip.
    This keeps the cost per batch from growing with the size of the daily partition.
    """
    min_bar_time = min(
        (time_range.start for time_range in summary.days.values()), default=0
    )
    pruning_filters = {
        "bar_time": at_least(min_bar_time),
        "bar_day": summary.days.keys(),
    }
    existing_bars = commit.read(BARS, **pruning_filters)
    is_older = expr(BAR_TIME) < min_bar_time
    if commit.folders(BARS, **pruning_filters):
        commit.replace(BARS, existing_bars.filter(is_older), **pruning_filters)
    commit.append(BARS, policy(existing_bars.filter(~is_older), bar_records(emissions)))


def store_emissions(
    commit: Commit,
    emissions: DataFrame,
    policy: MergePolicy = merge_latest,
    threshold_pct: float = THRESHOLD_PCT,
) -> None:
    """Merge valid emissions into the bar table and log each anomalous firing once, in the same commit.

    New anomaly IDs are allocated above the maximum ID in the log, which keeps them unique across
    commits. This also applies to emissions whose timestamps are outside the range an ID can encode.
    """
    commit.create(BARS, ANOMALIES)
    summary = _summarize_emissions(emissions, threshold_pct)
    _merge_bars(commit, emissions, policy, summary)
    if summary.alerts:
        existing_anomalies = commit.read(ANOMALIES, bar_time=summary.days.values())
        new_anomalies = deduplicate_emissions(
            detect_anomalies(emissions, threshold_pct)
        ).join(existing_anomalies, list(FIRING_KEY), "left_anti")
        emission_slot = first_slot("emitted_at")
        next_free_slot = (
            id_slot(lit(commit.greatest_serial(ANOMALIES)).cast("bigint")) + 1
        )
        min_slot = greatest(
            when(emission_slot < SLOT_COUNT, emission_slot), next_free_slot, lit(0)
        )
        commit.append(
            ANOMALIES,
            build_anomaly_log_entries(new_anomalies, min_slot, at_most=summary.alerts),
        )


def apply_emissions(
    commit: Commit,
    emissions: DataFrame,
    policy: MergePolicy = merge_latest,
    threshold_pct: float = THRESHOLD_PCT,
) -> None:
    """Validate a micro-batch of emissions, quarantine invalid rows and pass the rest to `store_emissions`."""
    commit.append(REJECTED_EMISSIONS, refused_emissions(emissions))
    store_emissions(commit, sound_emissions(emissions), policy, threshold_pct)


def upsert_bars(
    store: Store, emissions: DataFrame, policy: MergePolicy = merge_latest
) -> None:
    """Upsert valid emissions into the bar table and quarantine the rest, without logging anomalies.

    Idempotent with the `merge_latest` policy.
    """

    def merge(commit: Commit) -> None:
        commit.append_absent(REJECTED_EMISSIONS, refused_emissions(emissions))
        valid_emissions = sound_emissions(emissions)
        _merge_bars(
            commit, valid_emissions, policy, _summarize_emissions(valid_emissions)
        )

    store.apply(merge)


def validate_inserts(
    store: Store, emissions: DataFrame, existing_bars: DataFrame
) -> None:
    """Split emissions into accepted and rejected tables by whether a plain insert into `existing_bars` would succeed."""
    with store.commit() as commit:
        validation_results = cut_lineage(with_insert_refusal(emissions, existing_bars))
        commit.replace(ACCEPTED_INSERTS, validation_results.filter("reason IS NULL"))
        commit.replace(
            REJECTED_INSERTS, validation_results.filter("reason IS NOT NULL")
        )


def insert_anomalies(
    store: Store, emissions: DataFrame, threshold_pct: float = THRESHOLD_PCT
) -> None:
    """Insert missing anomalies into an externally written log whose entries do not identify their firing.

    Firings are matched to existing entries on bar key, open and close. IDs are derived only from the
    detection time, so they sort chronologically with existing IDs. Entries whose ID already exists are skipped.
    """
    join_keys = [*BAR_KEY, "open", "close"]
    emission_slot = first_slot("emitted_at")
    anomalies = detect_anomalies(sound_emissions(emissions), threshold_pct)

    def insert_missing(commit: Commit) -> None:
        new_anomalies = deduplicate_emissions(anomalies).join(
            commit.read(ANOMALIES), join_keys, "left_anti"
        )
        entries = build_anomaly_log_entries(
            new_anomalies.filter(emission_slot.between(0, SLOT_COUNT - 1)),
            emission_slot,
            at_most=anomalies.count(),
        )
        commit.append_absent(ANOMALIES, entries, ["id"])

    store.apply(insert_missing)


def backfill(
    store: Store,
    ticks: DataFrame,
    window: timedelta = MINUTE,
    threshold_pct: float = THRESHOLD_PCT,
) -> None:
    """Rebuild bars from archived ticks, upsert those that are new or have more events, and log their anomalies.

    Rebuilt bars use the window end as `emitted_at`, so the job is idempotent and its result does not
    depend on when it runs. It can run concurrently with a stream: on a commit conflict, only the
    merge is retried, without rereading the ticks.
    """
    store.apply(
        lambda commit: commit.append_absent(
            REJECTED_TICKS, get_rejected_rows(ticks, storage_rules())
        )
    )
    rebuilt_bars = cut_lineage(make_bars(filter_storable_ticks(ticks), window))

    def merge(commit: Commit) -> None:
        existing_bars = commit.read(
            BARS, bar_day=BARS.partitions_of(rebuilt_bars, "bar_day")
        )
        bars_to_upsert = (
            rebuilt_bars.join(
                existing_bars.selectExpr(*BAR_KEY, "event_count AS stored_count"),
                list(BAR_KEY),
                "left",
            )
            .filter("stored_count IS NULL OR stored_count < event_count")
            .selectExpr("*", "window_end AS emitted_at", "1L AS emission_no")
        )
        store_emissions(commit, bars_to_upsert, merge_latest, threshold_pct)

    store.apply(merge)


def write_rollups(store: Store, bars: DataFrame) -> None:
    """Overwrite the five-minute, hourly and daily rollups for each day in `bars`, which must contain complete days."""
    with store.commit() as commit:
        commit.replace(
            ROLLUPS, roll_up_bars(bars), period_day=BARS.partitions_of(bars, "bar_day")
        )
