"""Reconcile stored bars and the anomaly log against their source data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from tickloom.functions.clock import MINUTE, period_index, start_of_period
from tickloom.functions.prices import PRICE_TYPE, THRESHOLD_PCT, meets_threshold
from tickloom.market.bars import BAR_KEY, PRICES, make_bars, with_change_pct
from tickloom.market.emissions import FULLEST_FIRST, fold_guarded


def reconcile_bars(ticks: DataFrame, stored_bars: DataFrame) -> DataFrame:
    """Recompute bars from ticks that are valid for storage and compare them with stored bars in the same time range.

    Each key gets a status: 'match', 'differs', 'missing' (not stored) or 'orphan' (stored without ticks).
    The time range is collected first so that only stored bars in that range are read.
    """
    minute_bounds = ticks.select(
        period_index(F.min("tick_time"), MINUTE),
        period_index(F.max("tick_time"), MINUTE),
    ).first()
    first_minute, last_minute = (
        start_of_period(lit(index).cast("bigint"), MINUTE) for index in minute_bounds
    )
    prices_sql = f"CAST(array({', '.join(PRICES)}) AS array<{PRICE_TYPE}>)"
    recomputed = make_bars(ticks).selectExpr(
        *BAR_KEY, f"{prices_sql} AS tick_prices", "event_count AS tick_count"
    )
    stored_in_range = stored_bars.filter(
        col("window_start").between(first_minute, last_minute)
    ).selectExpr(
        *BAR_KEY, f"{prices_sql} AS stored_prices", "event_count AS stored_count"
    )
    return recomputed.join(stored_in_range, list(BAR_KEY), "full").selectExpr(
        *BAR_KEY,
        """CASE WHEN stored_prices IS NULL THEN 'missing'
                WHEN tick_prices IS NULL THEN 'orphan'
                WHEN tick_prices = stored_prices AND tick_count = stored_count THEN 'match'
                ELSE 'differs' END AS status""",
        "coalesce(tick_count, 0) AS tick_count",
        "stored_count",
        "tick_prices = stored_prices AS prices_agree",
    )


def audit_guarded_merge(emissions: DataFrame) -> DataFrame:
    """Return bars whose guarded merge result differs from their most complete emission, listing the mismatched columns."""
    compared_columns = (*PRICES, "event_count")
    extra_aggregates = [
        expr(
            f"min_by(struct(emission_no, {', '.join(compared_columns)}), {FULLEST_FIRST}) AS fullest"
        ),
        expr("count(*) AS emissions"),
    ]
    mismatches_sql = ", ".join(
        f"IF({name} != fullest.{name}, '{name}', NULL)" for name in compared_columns
    )
    return (
        fold_guarded(
            emissions.withColumnRenamed("emitted_at", "created_at"),
            others=extra_aggregates,
        )
        .selectExpr(
            *BAR_KEY,
            f"concat_ws(',', {mismatches_sql}) AS wrong_columns",
            "fullest.emission_no AS fullest_emission_no",
            "emissions",
            "emissions - 1 - applied AS ignored",
        )
        .filter("wrong_columns != ''")
    )


def audit_anomaly_log(
    bars: DataFrame, anomalies: DataFrame, threshold_pct: float = THRESHOLD_PCT
) -> DataFrame:
    """Classify each bar key that has alerts or meets the threshold as 'confirmed', 'unlogged', 'outdated' or 'orphan'."""
    logged_alerts = anomalies.groupBy(*BAR_KEY).agg(
        count("*").alias("alerts"), F.min("id").alias("first_alert_id")
    )
    evaluated_bars = with_change_pct(bars).select(
        *BAR_KEY,
        "change_pct",
        meets_threshold("change_pct", threshold_pct)
        .eqNullSafe(True)
        .alias("qualifies"),
    )
    return (
        evaluated_bars.join(logged_alerts, list(BAR_KEY), "full")
        .filter("qualifies OR alerts IS NOT NULL")
        .selectExpr(
            *BAR_KEY,
            """CASE WHEN alerts IS NULL THEN 'unlogged'
                    WHEN qualifies THEN 'confirmed'
                    WHEN NOT qualifies THEN 'outdated'
                    ELSE 'orphan' END AS status""",
            "coalesce(alerts, 0) AS alerts",
            "first_alert_id",
            "change_pct",
        )
    )
