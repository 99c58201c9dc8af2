"""Tests comparing sketches with exact values and evaluating trained detectors on held-out bars."""

import numpy as np
import pandas as pd
import pytest

from tests.build import bars, at_minute, collect_sorted_rows
from tickloom.market.bars import compute_bar_moves
from tickloom.market.forecast import FEATURES, build_labelled_features

DAY = 24 * 60
INVALID_BARS = [
    ("odd", at_minute(0), 0, 5),
    ("odd", at_minute(1), 5, None),
    ("odd", at_minute(2), -1, 5),
]


def assert_rank_error_within(estimates, values, quantiles, tolerance):
    for estimate, quantile in zip(estimates, quantiles, strict=True):
        assert estimate in values
        assert (values < estimate).mean() <= quantile + tolerance and (
            values <= estimate
        ).mean() >= quantile - tolerance


def area_under_curve(scores, labels):
    positives = labels.sum()
    return (
        pd.Series(scores).rank()[labels].sum() - positives * (positives + 1) / 2
    ) / (positives * (~labels).sum())


@pytest.fixture(scope="module")
def turbulent_bars():
    """Generate four days of bars for 20 symbols, with per-symbol base volatility and volatility clustering."""
    rng, rows = np.random.default_rng(10), []
    for symbol in range(20):
        for day in range(4):
            volatility = (0.4 + symbol / 25) * np.repeat(
                rng.choice([1, 1, 3], size=6), 25
            )
            closes = 100 + rng.normal(0, volatility)
            rows += [
                (f"S{symbol}", at_minute(day * DAY + minute), 100, close)
                for minute, close in enumerate(closes)
                if minute % 37
            ]
    return rows


def test_features_have_no_lookahead_bias(turbulent_bars):
    cutoff = at_minute(2 * DAY + 70)
    past_bars = [row for row in turbulent_bars if row[1] <= cutoff]
    past_features, all_features = (
        collect_sorted_rows(
            build_labelled_features(compute_bar_moves(bars(rows))),
            "window_start",
            "symbol",
            *FEATURES,
        )
        for rows in (past_bars, turbulent_bars)
    )
    np.testing.assert_allclose(
        [row[2:] for row in past_features],
        [row[2:] for row in all_features[: len(past_features)]],
        atol=1e-12,
    )
