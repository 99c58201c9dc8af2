"""Alert analysis: root causes, subsequent price moves and detector tuning."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    col,
    count,
    count_if,
    explode,
    expr,
    lag,
    lead,
    lit,
    max_by,
    struct,
    when,
)

from tickloom.functions.clock import (
    DAY,
    MINUTE,
    floor_time,
    interval_literal,
    epoch_micros,
    period_index,
    utc_date,
)
from tickloom.functions.ids import id_datacenter, id_machine
from tickloom.functions.prices import THRESHOLD_PCT, change_pct, meets_threshold
from tickloom.market.bars import BAR_KEY, make_bars, with_change_pct
from tickloom.market.ticks import TICK_ORDER
from tickloom.operators.groups import broadcast_if_small
from tickloom.operators.ordered import balanced_block_id, with_bounded_window_columns

_EPISODE_BLOCK = 7 * DAY


def sessionize_alerts(anomalies: DataFrame, gap: timedelta = 5 * MINUTE) -> DataFrame:
    """Group each symbol's alerts at most `gap` apart into episodes, and report each episode's largest move.

    Alerts are first sessionized within multi-day blocks. Only episodes near a block boundary go
    through a second merge across the symbol's full history.
    """
    per_minute = anomalies.groupBy(
        "symbol", col("window_start").alias("first_window")
    ).agg(
        expr("max(window_start) AS last_window"),
        expr("1L AS minutes"),
        expr("count(*) AS alerts"),
        expr(
            "min(struct(price_change_pct IS NULL, -abs(price_change_pct), id, price_change_pct)) AS peak"
        ),
    )
    with_blocks = per_minute.withColumn(
        "block", period_index("first_window", _EPISODE_BLOCK)
    )
    partial_episodes = _merge_close_spans(with_blocks, ["symbol", "block"], gap).drop(
        "block"
    )
    gap_interval = interval_literal(gap)
    near_boundary = period_index(
        col("first_window") - gap_interval, _EPISODE_BLOCK
    ) != period_index(col("last_window") + gap_interval, _EPISODE_BLOCK)
    episodes = partial_episodes.filter(~near_boundary).unionByName(
        _merge_close_spans(partial_episodes.filter(near_boundary), ["symbol"], gap)
    )
    return episodes.selectExpr(
        "* EXCEPT (peak)", "peak.id AS peak_id", "peak.price_change_pct AS peak_pct"
    )


def _merge_close_spans(
    spans: DataFrame, keys: Sequence[str], gap: timedelta
) -> DataFrame:
    window_spec = Window.partitionBy(*keys).orderBy("first_window")
    return (
        spans.withColumn(
            "breaks",
            col("first_window")
            > lag("last_window").over(window_spec) + interval_literal(gap),
        )
        .withColumn("episode", count_if("breaks").over(window_spec))
        .groupBy(*keys, "episode")
        .agg(
            expr("min(first_window) AS first_window"),
            expr("max(last_window) AS last_window"),
            expr("sum(minutes) AS minutes"),
            expr("sum(alerts) AS alerts"),
            expr("min(peak) AS peak"),
        )
        .drop("episode")
    )


def classify_follow_through(
    anomalies: DataFrame, bars: DataFrame, horizon: timedelta = 5 * MINUTE
) -> DataFrame:
    """Classify the price move within `horizon` after each alert as 'continued', 'reversed', 'flat' or 'no_data'.

    The range join is implemented as an equi-join on `horizon`-length periods, since the matching
    bars always fall in the alert's period or the next one.
    """
    period = period_index("window_start", horizon)
    alerts = anomalies.filter("close > 0 AND price_change_pct != 0").withColumn(
        "period", explode(array(period, period + 1))
    )
    later_bars = bars.filter("close > 0").select(
        "symbol",
        period.alias("period"),
        expr("window_start AS later_start"),
        expr("close AS later_close"),
    )
    elapsed = col("later_start") - col("window_start")
    start_in_horizon = when(
        (elapsed > interval_literal(timedelta(0)))
        & (elapsed <= interval_literal(horizon)),
        col("later_start"),
    )
    return (
        alerts.join(later_bars, ["symbol", "period"], "left")
        .groupBy("id", *BAR_KEY, "close", "price_change_pct")
        .agg(
            count(start_in_horizon).alias("later_bars"),
            max_by("later_close", start_in_horizon).alias("later_close"),
        )
        .withColumn("follow_pct", change_pct("close", "later_close"))
        .selectExpr(
            "* EXCEPT (close, price_change_pct)",
            """CASE WHEN later_bars = 0 THEN 'no_data'
                    WHEN follow_pct = 0 THEN 'flat'
                    WHEN (follow_pct > 0) = (price_change_pct > 0) THEN 'continued'
                    ELSE 'reversed' END AS outcome""",
        )
    )


def _deduplicate_and_assign_blocks(ticks: DataFrame) -> DataFrame:
    block_id = balanced_block_id(
        ticks, "symbol", [epoch_micros("tick_time"), "message_id", "price"]
    )
    return ticks.distinct().withColumn("block", block_id)


def find_largest_tick_moves(
    ticks: DataFrame, threshold_pct: float = THRESHOLD_PCT
) -> DataFrame:
    """Return the largest tick-to-tick move and its producer for each anomalous minute. Expects positive prices."""
    anomalous_bars = with_change_pct(make_bars(ticks)).filter(
        meets_threshold("change_pct", threshold_pct)
    )
    matched_ticks = ticks.select(
        "symbol", floor_time("tick_time", MINUTE).alias("window_start"), *TICK_ORDER
    ).join(
        broadcast_if_small(
            anomalous_bars.select(*BAR_KEY, "change_pct", "event_count")
        ),
        list(BAR_KEY),
    )
    # Deduplication is safe: a duplicate tick is a zero move, never the largest in a minute whose price changed.
    with_previous_price = with_bounded_window_columns(
        _deduplicate_and_assign_blocks(matched_ticks),
        lambda minute_window: {"previous": lag("price").over(minute_window)},
        BAR_KEY,
        col("block"),
        TICK_ORDER,
    )
    return (
        with_previous_price.filter("previous IS NOT NULL")
        .withColumn("step_pct", change_pct("previous", "price"))
        .groupBy(*BAR_KEY, "change_pct", "event_count")
        .agg(F.min(struct(-F.abs("step_pct"), *TICK_ORDER, "step_pct")).alias("step"))
        .selectExpr(
            "* EXCEPT (step)", "step.step_pct", "step.message_id", "step.tick_time"
        )
        .withColumns(
            {
                "datacenter_id": id_datacenter("message_id"),
                "machine_id": id_machine("message_id"),
            }
        )
    )


def detect_price_spikes(
    ticks: DataFrame, neighbours: int = 5, factor: float = 2.0
) -> DataFrame:
    """Return ticks priced more than a factor of `factor` above or below the centered rolling median.

    The median covers the tick and up to `neighbours` ticks on each side, within the same symbol
    and day. Expects positive prices.
    """

    def is_outlier(low: Column, high: Column) -> Column:
        return (col("price") > low * factor) | (col("price") < high / factor)

    def collect_nearby_prices(day_window: WindowSpec) -> dict[str, Column]:
        return {
            "nearby": array(
                *(
                    lead("price", offset).over(day_window)
                    for offset in range(-neighbours, neighbours + 1)
                )
            )
        }

    unique_ticks = _deduplicate_and_assign_blocks(
        ticks.select("symbol", *TICK_ORDER)
    ).withColumn("trade_date", utc_date("tick_time"))
    return (
        with_bounded_window_columns(
            unique_ticks,
            collect_nearby_prices,
            ["symbol", "trade_date"],
            col("block"),
            TICK_ORDER,
            neighbours,
            neighbours,
        )
        # The median is bounded by the min and max, so this cheap prefilter avoids the sort for nearly all ticks.
        .filter(is_outlier(array_min("nearby"), array_max("nearby")))
        .selectExpr(
            "symbol",
            *TICK_ORDER,
            "sort_array(array_compact(nearby)) AS sorted",
            "size(sorted) AS n",
        )
        .filter("n >= 3")
        .selectExpr(
            "symbol",
            *TICK_ORDER,
            "sorted[int((n - 1) / 2)] / 2 + sorted[int(n / 2)] / 2 AS local_median",
        )
        .filter(is_outlier(col("local_median"), col("local_median")))
    )


def sweep_thresholds(
    ticks: DataFrame,
    window_minutes: Sequence[int] = (1, 5, 15, 60),
    thresholds_pct: Sequence[float] = (1, 2, 3, 5),
) -> DataFrame:
    """Count the alerts each combination of window length and threshold would raise, in one pass over the ticks."""

    def explode_values(values: Sequence[float], name: str) -> Column:
        return explode(lit(list(values))).alias(name)

    resampled_bars = (
        make_bars(ticks)
        .select(
            "symbol",
            "open",
            "close",
            period_index("window_start", MINUTE).alias("minute_no"),
        )
        .select("*", explode_values(window_minutes, "window_minutes"))
        .groupBy(
            "window_minutes",
            "symbol",
            expr("minute_no - pmod(minute_no, window_minutes) AS first_minute"),
        )
        .agg(
            expr("min_by(open, minute_no) AS open"),
            expr("max_by(close, minute_no) AS close"),
        )
    )
    param_columns = ["window_minutes", "threshold_pct"]
    per_symbol = (
        with_change_pct(resampled_bars)
        .select("*", explode_values(thresholds_pct, "threshold_pct"))
        .groupBy(*param_columns, "symbol")
        .agg(
            expr("count(*) AS bars"),
            expr("count_if(change_pct >= threshold_pct) AS ups"),
            expr("count_if(change_pct <= -threshold_pct) AS downs"),
        )
    )
    param_grid = (
        ticks.sparkSession.range(1, numPartitions=1)
        .select(explode_values(window_minutes, "window_minutes"))
        .select("*", explode_values(thresholds_pct, "threshold_pct"))
    )
    return (
        per_symbol.unionByName(param_grid, allowMissingColumns=True)
        .groupBy(*param_columns)
        .agg(
            expr("coalesce(sum(bars), 0) AS bars"),
            expr("coalesce(sum(ups), 0) AS up_alerts"),
            expr("coalesce(sum(downs), 0) AS down_alerts"),
            expr("count_if(ups + downs > 0) AS alerted_symbols"),
        )
    )
