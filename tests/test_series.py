"""Check parallelized time series computations against sequential reference implementations."""

import itertools
import random
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from tests.build import NAN, at, bars, make_df, at_minute, collect_sorted_rows
from tickloom.market.alerts import sessionize_alerts, detect_price_spikes
from tickloom.market.drift import detect_drift_events
from tickloom.market.series import compute_emas, compute_bollinger_bands
from tickloom.market.ticks import filter_positive_ticks

TILINGS = pytest.mark.parametrize(
    "tiling",
    [{}, {"tile_series": 4, "slab_cells": 12}],
    ids=["one tile", "tiles and slabs"],
)


def test_emas_and_bollinger_bands_match_reference_over_long_history():
    closes = np.round(
        np.exp(np.random.default_rng(5).normal(0, 0.02, 6000).cumsum()) * 100, 2
    )
    closes[[0, 700]] = 9e9
    closes[-20:] = 19.99
    history = [
        ("HOT", at_minute(step * 29), 1, close) for step, close in enumerate(closes)
    ]
    bars_df = bars(
        [
            *history,
            ("HOT", at_minute(1), 1, 0),
            ("HOT", at_minute(2), 1, None),
            ("ONE", at_minute(0), 1, 7),
        ]
    )

    emas = (
        compute_emas(bars_df, spans=(2, 26, 900))
        .orderBy("symbol", "window_start")
        .toPandas()
    )
    for span in (2, 26, 900):
        expected = [*pd.Series(closes).ewm(span=span, adjust=False).mean(), 7]
        np.testing.assert_allclose(emas[f"ema_{span}"], expected, rtol=1e-12)

    bands = compute_bollinger_bands(bars_df).orderBy("window_start").toPandas()
    windows = np.lib.stride_tricks.sliding_window_view(closes, 20)
    np.testing.assert_allclose(
        bands.upper_band, windows.mean(axis=1) + 2 * windows.std(axis=1), rtol=1e-12
    )
    assert (
        bands.upper_band.iloc[-1]
        == bands.moving_mean.iloc[-1]
        == bands.lower_band.iloc[-1]
    )


def test_drift_events_match_sequential_reference_per_day():
    rng = random.Random(6)
    prices_by_symbol = {
        "WALK": list(
            itertools.accumulate((rng.gauss(0, 0.3) for _ in range(3000)), initial=100)
        ),
        "SPIKY": [rng.choice([1000, *[100] * 60, 101]) for _ in range(900)],
        "RISING": [100 * 1.0003**step for step in range(900)],
        "WILD": [rng.uniform(1, 100) for _ in range(500)],
        "FLAT": [5] * 450,
        "EXACT": [100, 101.99, 102, 102, 99.96],
        "ONE": [1],
    }
    ticks = [
        (step % 5, symbol, float(price), at_minute(step // 3), 1, at_minute(0))
        for symbol, prices in prices_by_symbol.items()
        for step, price in enumerate(prices)
    ]
    expected = []
    sorted_ticks = sorted(
        (symbol, time.date(), time, message_id, price)
        for message_id, symbol, price, time, _, _ in ticks
    )
    for _, (anchor, *later_rows) in itertools.groupby(
        sorted_ticks, key=lambda row: row[:2]
    ):
        event_numbers = itertools.count(1)
        for row in later_rows:
            change_pct = (row[4] - anchor[4]) / anchor[4] * 100
            if abs(change_pct) >= 2:
                expected.append(
                    (
                        *row[:2],
                        next(event_numbers),
                        *row[2:],
                        anchor[2],
                        anchor[4],
                        change_pct,
                    )
                )
                anchor = row

    invalid_ticks = [
        (1, "WALK", price, at_minute(5), 1, at_minute(0))
        for price in (0.0, -3.0, NAN, None)
    ]
    assert (
        collect_sorted_rows(
            detect_drift_events(
                filter_positive_ticks(make_df("ticks", ticks + invalid_ticks))
            )
        )
        == expected
    )


def test_price_spikes_match_rolling_median_for_hot_symbol():
    prices = pd.Series(
        np.random.default_rng(14).choice([100, 101, 99, 100, 1000, 10, 200], 3000),
        dtype=float,
    )
    ticks = [
        (i, "HOT", price, at_minute(i // 1000), 1, at_minute(0))
        for i, price in prices.items()
    ]
    ticks += [
        *ticks[:500],
        (1, "PAIR", 1.0, None, 1, at_minute(0)),
        (2, "PAIR", 99.0, None, 1, at_minute(0)),
    ]
    medians = prices.rolling(11, center=True, min_periods=3).median()
    expected = list(medians[(prices > 2 * medians) | (prices < medians / 2)].items())
    assert (
        collect_sorted_rows(
            detect_price_spikes(filter_positive_ticks(make_df("ticks", ticks))),
            "message_id",
            "local_median",
        )
        == expected
    )


def test_alert_session_can_span_multiple_blocks():
    hours = [*range(0, 600, 5), 606, 700, 700, 705]
    alert_rows = [
        (i, "A", at_minute(hour * 60), [None, 3, -4, 4][i % 4])
        for i, hour in enumerate(hours)
    ]
    assert collect_sorted_rows(
        sessionize_alerts(
            make_df("stored_anomalies", alert_rows), gap=timedelta(hours=5)
        )
    ) == [
        ("A", at_minute(0), at_minute(595 * 60), 120, 120, 2, -4),
        ("A", at_minute(606 * 60), at_minute(606 * 60), 1, 1, 120, None),
        ("A", at_minute(700 * 60), at_minute(705 * 60), 2, 3, 122, -4),
    ]
