"""Tests for OHLC bar aggregation, anomaly detection and dashboard panels."""

import json
import random
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.build import (
    INFINITY,
    NAN,
    at,
    bars,
    make_df,
    at_minute,
    collect_sorted_rows,
    tick,
)
from tickloom.market.anomalies import detect_anomalies
from tickloom.market.bars import make_bars
from tickloom.market.dashboard import get_close_points, get_latest_bars, build_panels
from tickloom.market.ticks import filter_valid_ticks

STORED_MEASURES = (100, 103, 99, 102, 4, 1, 4)


def test_bars_handle_out_of_order_ticks_boundaries_ties_and_duplicates():
    ticks = [
        tick(3, "A", 86.79, "13:11:40"),
        tick(1, "A", 90.45, "13:11:00"),
        tick(4, "A", 102.19, "13:11:59.999999"),
        tick(2, "A", 105.18, "13:11:20"),
        (5, "A", -1.0, None, None, at("13:12:00")),
        tick(7, "a ", 381.0, "13:11:30"),
        tick(6, "a ", 382.0, "13:11:30"),
        tick(6, "a ", 380.0, "13:11:30"),
        *[tick(9, "B", 195.0, "13:11:10")] * 2,
        tick(8, "B", 190.0, "13:11:50"),
        *(tick(10, "A", price, "13:11:01") for price in (None, NAN, INFINITY)),
        tick(None, "A", 1.0, "13:11:01"),
        tick(11, None, 1.0, "13:11:01"),
    ]
    assert collect_sorted_rows(
        make_bars(filter_valid_ticks(make_df("ticks", ticks)))
    ) == [
        ("A", at("13:11"), at("13:12"), 90.45, 105.18, 86.79, 102.19, 4, 1, 4),
        ("A", at("13:12"), at("13:13"), -1.0, -1.0, -1.0, -1.0, 1, 5, 5),
        ("B", at("13:11"), at("13:12"), 195.0, 195.0, 190.0, 190.0, 3, 9, 8),
        ("a ", at("13:11"), at("13:12"), 380.0, 382.0, 380.0, 381.0, 3, 6, 7),
    ]


@settings(max_examples=4, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.integers(0, 5),
            st.sampled_from("AB"),
            st.integers(1, 99),
            st.integers(0, 9),
        ),
        min_size=20,
    )
)
def test_bars_include_every_tick_regardless_of_input_order(samples):
    ticks = [
        (tick_id, symbol, float(price), at_minute(step / 4), 1, at_minute(9))
        for tick_id, symbol, price, step in samples
    ]
    forward_bars, reversed_bars = (
        make_bars(filter_valid_ticks(make_df("ticks", rows))).collect()
        for rows in (ticks, ticks[::-1])
    )
    assert sorted(forward_bars) == sorted(reversed_bars)
    assert sum(bar.event_count for bar in forward_bars) == len(ticks)
    assert all(
        bar.low <= min(bar.open, bar.close) and max(bar.open, bar.close) <= bar.high
        for bar in forward_bars
    )


def test_anomaly_threshold_is_inclusive_and_uses_double_precision():
    normal_prices = [(100, 101.99), (185, 188.7), (0, 5)]
    expected_anomalies = {
        (1e-9, 9e9): (None, "0.00"),
        (100, 98): ("-2.0000", "100.00"),
        (1, 101): ("10000.0000", "1.00"),
        (100, 102): ("2.0000", "100.00"),
        (195, 198.9): ("2.0000", "195.00"),
        (1.005, 2): ("99.0050", "1.01"),
    }
    anomalies_df = detect_anomalies(
        make_df("open double, close double", [*normal_prices, *expected_anomalies])
    )
    assert collect_sorted_rows(
        anomalies_df, "string(price_change_pct)", "string(open)"
    ) == list(expected_anomalies.values())


def test_close_points_use_latest_bars_across_all_symbols():
    latest_df = get_latest_bars(
        bars(
            (symbol, at_minute(minute), 1, minute)
            for symbol in "AB"
            for minute in range(5)
        ),
        limit=3,
    )
    assert collect_sorted_rows(
        get_close_points(latest_df, "A"), "position", "close"
    ) == [(1, Decimal(3)), (2, Decimal(4))]
    assert collect_sorted_rows(
        get_close_points(latest_df, "B"), "position", "close"
    ) == [(1, Decimal(4))]


def test_dashboard_without_anomalies_shows_empty_panel():
    panels_df = build_panels(
        bars([("A", at_minute(0), 1, None)]), make_df("stored_anomalies", [])
    )
    assert collect_sorted_rows(panels_df) == [
        ("close", 1, "A", at_minute(0), None, "A", None),
        ("empty", 1, None, None, None, None, None),
    ]
