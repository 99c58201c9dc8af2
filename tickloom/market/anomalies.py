"""Detect bars with anomalous price moves and convert them to anomaly log entries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from tickloom.functions.prices import (
    MOVE_TYPE,
    THRESHOLD_PCT,
    change_pct,
    meets_threshold,
    to_decimal_price,
)
from tickloom.market.bars import BAR_KEY
from tickloom.operators.id_assignment import PRODUCER, with_time_ordered_ids
from tickloom.operators.ranking import first_per_group

# The datacenter and machine IDs encoded in every anomaly ID.
DETECTOR_PRODUCER = {"datacenter_id": 1, "machine_id": 2}

# Deduplication key: a replayed bar has the same event count, while a late-tick correction increases it.
FIRING_KEY = (*BAR_KEY, "event_count")


def detect_anomalies(
    bars: DataFrame, threshold_pct: float = THRESHOLD_PCT
) -> DataFrame:
    """Return bars whose price change meets the threshold, casting the change, open and close to the log's types.

    The threshold is checked before rounding. A change that overflows its column type becomes null.
    """
    price_change = change_pct()
    return bars.filter(meets_threshold(price_change, threshold_pct)).withColumns(
        {
            "price_change_pct": price_change.try_cast(MOVE_TYPE),
            "open": to_decimal_price("open"),
            "close": to_decimal_price("close"),
        }
    )


def deduplicate_emissions(emissions: DataFrame) -> DataFrame:
    """Keep the first emission for each `FIRING_KEY`."""
    return first_per_group(emissions, FIRING_KEY, ["emission_no"])


def build_anomaly_log_entries(
    anomalous_emissions: DataFrame, earliest_slot: Column, at_most: int | None = None
) -> DataFrame:
    """Build anomaly log rows with IDs that increase in detection order, starting from each row's `earliest_slot`."""
    detail_columns = (*BAR_KEY, "price_change_pct", "open", "close", "event_count")
    with_producer = anomalous_emissions.select(
        *detail_columns,
        "emitted_at",
        "emission_no",
        *(lit(DETECTOR_PRODUCER[name]).alias(name) for name in PRODUCER),
    )
    with_ids = with_time_ordered_ids(
        with_producer,
        "id",
        earliest_slot,
        ["emitted_at", "emission_no", *BAR_KEY],
        at_most,
    )
    return with_ids.selectExpr("id", *detail_columns, "emitted_at AS detected_at")
