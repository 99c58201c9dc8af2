"""Time series indicators over each symbol's bars.

A symbol has at most one bar per minute, so partitioning by day or by block of days bounds the window
size. No bar-level window spans a symbol's full history.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count_if,
    desc,
    expr,
    isnotnull,
    lag,
    lead,
    max_by,
    percentile_approx,
    row_number,
    stddev_pop,
    struct,
)

from tickloom.functions.clock import (
    DAY,
    MINUTE,
    floor_time,
    period_index,
    start_of_period,
    utc_date,
)
from tickloom.functions.prices import THRESHOLD_PCT, change_pct, meets_threshold
from tickloom.market.bars import BAR_KEY, compute_bar_moves
from tickloom.operators.ordered import with_bounded_window_columns
from tickloom.operators.ranking import top_k_per_group

_HISTORY_BLOCK = 30 * DAY

# Limit the bars per EMA run so the cumulative decay and its inverse do not underflow or overflow a double.
_RUN_BARS = 512

# Prices span twelve orders of magnitude, so a weight this small has no effect at double precision.
_NEGLIGIBLE_WEIGHT = 1e-40


def _history_block() -> Column:
    return period_index("window_start", _HISTORY_BLOCK)


def fill_gaps(bars: DataFrame) -> DataFrame:
    """Forward-fill the close for every minute between a symbol's first and last bar of each day.

    Filled rows have an `event_count` of 0 and record the age of the close in `stale_minutes`.
    """
    is_minute_aligned = col("window_start") == floor_time("window_start", MINUTE)
    observed_bars = bars.filter(isnotnull("close") & is_minute_aligned).withColumn(
        "minute_no", period_index("window_start", MINUTE)
    )
    day_window = Window.partitionBy("symbol", utc_date("window_start")).orderBy(
        "minute_no"
    )
    return (
        observed_bars.withColumn("next_no", lead("minute_no").over(day_window))
        .withColumn(
            "stale_minutes",
            expr("explode(sequence(0, int(coalesce(next_no - minute_no - 1, 0))))"),
        )
        .select(
            "symbol",
            start_of_period(expr("minute_no + stale_minutes"), MINUTE).alias(
                "window_start"
            ),
            "close",
            expr("IF(stale_minutes = 0, event_count, 0) AS event_count"),
            "stale_minutes",
        )
    )


def get_recent_closes(bars: DataFrame, max_points: int = 100) -> DataFrame:
    """Return each symbol's latest closes and their timestamps as two arrays in chronological order."""
    latest_bars = top_k_per_group(
        bars.filter("close IS NOT NULL"), ["symbol"], [desc("window_start")], max_points
    )
    return (
        latest_bars.groupBy("symbol")
        .agg(expr("sort_array(collect_list(struct(window_start, close))) AS line"))
        .selectExpr(
            "symbol",
            "size(line) AS points",
            "line.window_start AS window_starts",
            "line.close AS closes",
        )
    )


def compute_bollinger_bands(
    bars: DataFrame, window_size: int = 20, num_stddevs: float = 2.0
) -> DataFrame:
    """Compute the moving average and Bollinger Bands for each full window of `window_size` positive closes."""

    def build_rolling_stats(symbol_window: WindowSpec) -> dict[str, Column]:
        rolling_window = symbol_window.rowsBetween(1 - window_size, 0)
        return {
            "stretch_start": lag("window_start", window_size - 1).over(symbol_window),
            "moving_mean": avg("price").over(rolling_window),
            "spread": stddev_pop("price").over(rolling_window),
        }

    prices = bars.filter("close > 0").selectExpr(
        *BAR_KEY, "close", "double(close) AS price"
    )
    band_offset = col("spread") * num_stddevs
    return (
        with_bounded_window_columns(
            prices,
            build_rolling_stats,
            ["symbol"],
            _history_block(),
            ["window_start"],
            before=window_size - 1,
        )
        .filter("stretch_start IS NOT NULL")
        .select(
            *BAR_KEY,
            "close",
            "moving_mean",
            (col("moving_mean") + band_offset).alias("upper_band"),
            (col("moving_mean") - band_offset).alias("lower_band"),
        )
    )


def compute_emas(bars: DataFrame, spans: Sequence[int] = (12, 26)) -> DataFrame:
    """Compute exponential moving averages (`ema_N`) over all of a symbol's positive closes, seeded with the first.

    The recurrence is linear: within a run of consecutive bars, the EMA is a weighted sum of the run's
    closes plus its decayed initial EMA. Partial sums are computed for each run in parallel, and only
    the run totals are combined sequentially.
    """
    if min(spans) < 2:
        raise ValueError("A span must cover at least two bars")
    decays = {f"ema_{span}": 1 - 2 / (span + 1) for span in spans}
    run_key = ["symbol", "block", "run"]

    row_index = (
        row_number().over(Window.partitionBy("symbol", "block").orderBy("window_start"))
        - 1
    )
    indexed_bars = (
        bars.filter("close > 0")
        .select(*BAR_KEY, "close", _history_block().alias("block"))
        .withColumn("place", row_index)
        .selectExpr(
            "*", f"place div {_RUN_BARS} AS run", f"place % {_RUN_BARS} + 1 AS step"
        )
    )
    run_window = Window.partitionBy(*run_key).orderBy("step")
    partial_emas = indexed_bars.withColumns(
        {
            name: expr(f"sum(double(close) * pow({decay}D, -step))").over(run_window)
            * expr(f"{1 - decay}D * pow({decay}D, step)")
            for name, decay in decays.items()
        }
    )

    lookback_bars = _RUN_BARS + math.ceil(
        math.log(_NEGLIGIBLE_WEIGHT, max(decays.values()))
    )
    symbol_window = Window.partitionBy("symbol")
    initial_emas = (
        partial_emas.groupBy(*run_key)
        .agg(
            expr("count(*) AS steps"),
            expr("min_by(double(close), step) AS first_close"),
            *(max_by(name, "step").alias(name) for name in decays),
        )
        .withColumn(
            "bars_before",
            F.sum("steps").over(symbol_window.orderBy("block", "run")) - col("steps"),
        )
        .withColumn(
            "earlier",
            collect_list(struct("steps", "first_close", *decays)).over(
                symbol_window.orderBy("bars_before").rangeBetween(-lookback_bars, -1)
            ),
        )
        .selectExpr(
            *run_key,
            *(
                f"""aggregate(earlier, coalesce(get(earlier, 0).first_close, first_close),
                              (start, past) -> past.{name} + start * pow({decay}D, past.steps)) AS start_{name}"""
                for name, decay in decays.items()
            ),
        )
    )
    return partial_emas.join(initial_emas, run_key).selectExpr(
        *BAR_KEY,
        "close",
        *(
            f"{name} + start_{name} * pow({decay}D, step) AS {name}"
            for name, decay in decays.items()
        ),
    )


def detect_price_gaps(
    bars: DataFrame, threshold_pct: float = THRESHOLD_PCT
) -> DataFrame:
    """Return bars that opened at least `threshold_pct` from the symbol's previous close, which intrabar moves miss."""

    def build_lag_columns(symbol_window: WindowSpec) -> dict[str, Column]:
        return {
            "previous_start": lag("window_start").over(symbol_window),
            "previous_close": lag("close").over(symbol_window),
        }

    prices = compute_bar_moves(bars).select(*BAR_KEY, "open", "close")
    return (
        with_bounded_window_columns(
            prices, build_lag_columns, ["symbol"], _history_block(), ["window_start"]
        )
        .select(
            *BAR_KEY,
            "previous_start",
            "previous_close",
            "open",
            change_pct("previous_close", "open").alias("jump_pct"),
            expr("date(previous_start) != date(window_start) AS overnight"),
        )
        .filter(meets_threshold("jump_pct", threshold_pct))
    )


def compute_daily_risk(bars: DataFrame) -> DataFrame:
    """Compute realized volatility (from log returns) and maximum drawdown per symbol and day."""
    day_window = Window.partitionBy("symbol", "trade_date").orderBy("window_start")
    return (
        bars.filter("close > 0")
        .selectExpr(
            *BAR_KEY, "date(window_start) AS trade_date", "double(close) AS price"
        )
        .withColumns(
            {
                "previous": lag("price").over(day_window),
                "peak": F.max("price").over(day_window),
            }
        )
        .groupBy("symbol", "trade_date")
        .agg(
            expr("count(*) AS bars"),
            expr("sqrt(sum(pow(ln(price / previous), 2))) AS realized_volatility"),
            expr("max((peak - price) / peak * 100) AS max_drawdown_pct"),
        )
    )


def compute_move_quantiles(
    bars: DataFrame, threshold_pct: float = THRESHOLD_PCT, accuracy: int = 1000
) -> DataFrame:
    """Compute exact bar counts and move size percentiles per symbol, with a relative rank error of at most 1/`accuracy`."""
    return (
        compute_bar_moves(bars)
        .groupBy("symbol")
        .agg(
            expr("count(*) AS bars"),
            count_if(meets_threshold("size", threshold_pct)).alias("anomalous_bars"),
            percentile_approx("size", [0.5, 0.9, 0.99], accuracy).alias("sizes"),
        )
        .selectExpr(
            "* EXCEPT (sizes)", "sizes[0] AS p50", "sizes[1] AS p90", "sizes[2] AS p99"
        )
    )
