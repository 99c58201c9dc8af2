"""Forecast whether a symbol's next one-minute bar will be anomalous.

Volatility varies by symbol and clusters in time, so the features measure each symbol's volatility
over several lookback horizons. They use only the current and earlier bars to avoid look-ahead bias.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
)

from tickloom.functions.clock import MICROSECOND, MINUTE, epoch_micros, utc_date
from tickloom.functions.prices import THRESHOLD_PCT, meets_threshold
from tickloom.market.bars import BAR_KEY
from tickloom.market.baselines import with_range

_HORIZONS_MINUTES = (3, 10, 30)

FEATURES = (
    "move_level",
    "range_level",
    "tick_level",
    *(f"range_level_{minutes}" for minutes in _HORIZONS_MINUTES),
    "range_level_ever",
    "alert_odds_ever",
)

# Clip percentages to these bounds before the log transform, so that neither a flat
# bar nor an erroneous price can dominate an average.
_LEAST_PCT, _GREATEST_PCT = 0.05, 20.0

_MIN_PROBABILITY = 1e-6


def _clipped_log_sql(pct_sql: str) -> str:
    return f"ln(least(greatest({pct_sql}, {_LEAST_PCT}), {_GREATEST_PCT}))"


def build_labelled_features(
    moves: DataFrame, threshold_pct: float = THRESHOLD_PCT
) -> DataFrame:
    """Compute each bar's `FEATURES` and `next_anomalous` label, which is null unless a bar starts exactly a minute later."""
    bars = with_range(moves).select(
        *BAR_KEY,
        utc_date("window_start").alias("day"),
        epoch_micros("window_start").alias("start_us"),
        meets_threshold("size", threshold_pct).alias("anomalous"),
        F.expr(f"{_clipped_log_sql('size')} AS move_level"),
        F.expr(f"{_clipped_log_sql('greatest(abs(range_pct), size)')} AS range_level"),
        F.expr("ln(greatest(event_count, 1)) AS tick_level"),
    )
    agg_exprs = {
        "bars": count("*"),
        "alerts": count_if("anomalous"),
        "range_sum": F.sum("range_level"),
    }

    # Pre-aggregate history to one row per symbol and day, so bar-level windows never span more than a day.
    prior_days_window = (
        Window.partitionBy("symbol")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_totals = (
        bars.groupBy("symbol", "day")
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
        .withColumns(
            {
                name: coalesce(F.sum(name).over(prior_days_window), lit(0))
                for name in agg_exprs
            }
        )
    )
    day_window = Window.partitionBy("symbol", "day").orderBy("start_us")
    rolling_features = {
        f"range_level_{minutes}": avg("range_level").over(
            day_window.rangeBetween(-minutes * MINUTE // MICROSECOND, 0)
        )
        for minutes in _HORIZONS_MINUTES
    }
    labels = bars.selectExpr(
        "symbol",
        "window_start - INTERVAL 1 MINUTE AS window_start",
        "anomalous AS next_anomalous",
    )
    return (
        bars.join(prior_totals, ["symbol", "day"])
        .withColumns(
            {
                **rolling_features,
                **{
                    name: col(name) + expr.over(day_window)
                    for name, expr in agg_exprs.items()
                },
            }
        )
        .selectExpr(
            "*",
            "range_sum / bars AS range_level_ever",
            "ln((alerts + 0.5) / (bars - alerts + 10)) AS alert_odds_ever",
        )
        .join(labels, list(BAR_KEY), "left")
        .select(*BAR_KEY, "next_anomalous", *FEATURES)
    )


def _with_feature_vector(examples: DataFrame) -> DataFrame:
    return examples.withColumn("features", array_to_vector(array(*FEATURES)))


def train(examples: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression to the labelled examples.

    Adds one all-zero example per class as a prior, so training also succeeds on single-class or empty input.
    """
    prior = examples.sparkSession.range(2, numPartitions=1).selectExpr(
        "id = 1", *("0D" for _ in FEATURES)
    )
    labelled = (
        examples.filter("next_anomalous IS NOT NULL")
        .select("next_anomalous", *FEATURES)
        .union(prior)
    )
    training_data = _with_feature_vector(labelled).selectExpr(
        "features", "double(next_anomalous) AS label"
    )
    return LogisticRegression(regParam=1e-3, tol=1e-4, maxIter=50).fit(training_data)


def predict(model: LogisticRegressionModel, examples: DataFrame) -> DataFrame:
    """Predict the `probability` that each example's next minute is anomalous, clipped to exclude 0 and 1."""
    raw_probability = vector_to_array("probability")[1]
    probability = least(
        greatest(raw_probability, lit(_MIN_PROBABILITY)), lit(1 - _MIN_PROBABILITY)
    )
    return model.transform(_with_feature_vector(examples)).select(
        *BAR_KEY, "next_anomalous", probability.alias("probability")
    )
