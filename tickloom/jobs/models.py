"""Jobs that train a model on all but the latest day of bars, save it, and score the latest day."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tickloom.market import forecast
from tickloom.market.bars import compute_bar_moves
from tickloom.market.baselines import (
    judge_by_thresholds,
    learn_thresholds,
    start_of_latest_day,
)
from tickloom.session import cut_lineage
from tickloom.sources.store import Store, Table

THRESHOLDS = Table(
    "thresholds", "symbol string, threshold_pct double", sort_by=("symbol",)
)


def apply_learned_thresholds(store: Store, bars: DataFrame) -> DataFrame:
    """Fit and save a threshold per symbol, then evaluate the latest day's bars against the saved thresholds."""
    moves = compute_bar_moves(bars)
    is_history = col("window_start") < start_of_latest_day(moves)
    with store.commit() as commit:
        commit.replace(THRESHOLDS, learn_thresholds(moves.filter(is_history)))
    return judge_by_thresholds(moves.filter(~is_history), store.read(THRESHOLDS))


def forecast_anomalies(bars: DataFrame, model_path: str) -> DataFrame:
    """Train the forecast model, save it to a new folder, and score the latest day's bars with the saved model."""
    moves = compute_bar_moves(bars)
    is_history = col("window_start") < start_of_latest_day(moves)
    examples = cut_lineage(forecast.build_labelled_features(moves))
    forecast.train(examples.filter(is_history)).save(model_path)
    return forecast.predict(
        LogisticRegressionModel.load(model_path), examples.filter(~is_history)
    )
