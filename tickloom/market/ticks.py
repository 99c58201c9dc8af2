"""Tick validation and timestamp assignment.

Symbol comparisons are always case- and whitespace-sensitive. Ticks are not deduplicated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from tickloom.functions.checks import Rules, passes_all_rules
from tickloom.functions.prices import MAX_SYMBOL_LENGTH, is_finite, fits_price_type

# Deterministic sort order for a symbol's ticks, so results do not depend on arrival order or partitioning.
TICK_ORDER = ("tick_time", "message_id", "price")


def tick_rules() -> Rules:
    """Return the validation rules that every tick must pass."""
    return {
        "message_id": expr("message_id IS NOT NULL"),
        "symbol": expr("symbol IS NOT NULL"),
        "price": is_finite("price"),
    }


def storage_rules() -> Rules:
    """Return the tick validation rules plus the bar table's schema constraints."""
    return {
        **tick_rules(),
        "long_symbol": expr(f"length(symbol) <= {MAX_SYMBOL_LENGTH}"),
        "price_range": fits_price_type("price"),
    }


def with_tick_time(ticks: DataFrame) -> DataFrame:
    """Add `tick_time`: the producer's event time, falling back to the broker's receive time."""
    return ticks.withColumn("tick_time", coalesce("event_time", "received_at"))


def filter_valid_ticks(ticks: DataFrame) -> DataFrame:
    """Return ticks that have a message ID, a symbol and a finite price, with `tick_time` added."""
    return with_tick_time(ticks.filter(passes_all_rules(tick_rules())))


def filter_storable_ticks(ticks: DataFrame) -> DataFrame:
    """Return valid ticks whose symbol and price fit the bar table's schema."""
    return with_tick_time(ticks.filter(passes_all_rules(storage_rules())))


def filter_positive_ticks(ticks: DataFrame) -> DataFrame:
    """Return valid ticks with a positive price, as required to compute percentage changes."""
    return filter_valid_ticks(ticks).filter("price > 0")
