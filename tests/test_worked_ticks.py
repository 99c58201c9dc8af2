"""Check tick and raw record queries against hand-computed results, covering ties, nulls and boundaries."""

from datetime import datetime, timedelta

from tests.build import at, make_df, at_minute, collect_sorted_rows, tick
from tickloom.plans import bars


def ticks(*rows):
    return make_df("ticks", rows)


def message_id(time, datacenter, machine):
    return (
        (at(time) - datetime(2024, 1, 1)) // timedelta(milliseconds=1) << 22
        | datacenter << 17
        | machine << 12
    )


def test_vwap_volumes_can_exceed_int32_and_accumulate_per_day(run_on):
    int32_max = 2**31 - 1
    trades = [
        (0, 1.0, int32_max),
        (0.5, 3.0, int32_max),
        (0.5, 9.0, 0),
        (0.5, -9.0, 5),
        (1, 5.0, int32_max),
        (660, 7.0, 2),
    ]
    ticks_df = ticks(
        *(
            (1, "A", price, None, size, at_minute(minute))
            for minute, price, size in trades
        )
    )
    assert collect_sorted_rows(run_on(bars.vwap_bars, ticks=ticks_df)) == [
        ("A", at_minute(0), 2, 2 * int32_max, 2, 2 * int32_max, 2),
        ("A", at_minute(1), 1, int32_max, 5, 3 * int32_max, 3),
        ("A", at_minute(660), 1, 2, 7, 2, 7),
    ]


def test_threshold_sweep_is_inclusive_and_does_not_alert_on_zero_open(run_on):
    prices = [
        ("A", 100.0, "13:00"),
        ("A", 102.0, "13:00:59"),
        ("A", 50.0, "13:05"),
        ("Z", 0.0, "13:00"),
    ]
    ticks_df = ticks(*(tick(1, *row) for row in prices), tick(2, "Z", 9.0, "13:00"))
    assert collect_sorted_rows(
        run_on(bars.anomaly_threshold_sweep, ticks=ticks_df)
    ) == [
        *(
            (minutes, threshold, 3, int(threshold <= 2), 0, int(threshold <= 2))
            for minutes in (1, 5)
            for threshold in (1, 2, 3, 5)
        ),
        *(
            (minutes, threshold, 2, 0, 1, 1)
            for minutes in (15, 60)
            for threshold in (1, 2, 3, 5)
        ),
    ]


def test_drilldown_selects_earlier_tick_when_price_changes_tie(run_on):
    expected_id = message_id("13:00", 3, 31)
    rows = [
        (1, 999.0, "12:59:59"),
        (1, 100.0, "13:00"),
        (expected_id, 50.0, "13:00"),
        (2, 0.0, "13:00:01"),
    ]
    ticks_df = ticks(
        *(tick(tick_id, "A", price, time) for tick_id, price, time in rows),
        tick(3, "A", 75.0, "13:00:02")
    )
    assert collect_sorted_rows(run_on(bars.anomaly_tick_drilldown, ticks=ticks_df)) == [
        ("A", at_minute(0), -25, 3, -50, expected_id, at_minute(0), 3, 31)
    ]


RECORDS = [
    ("t", 0, 2, b"A", b"abc", at_minute(0)),
    ("t", 0, 3, b"A", None, at_minute(1)),
    ("t", 0, 9, None, b"d", at_minute(2)),
    ("t", 1, 0, b"A", b"", at_minute(0)),
    ("u", 0, 5, None, None, at_minute(0)),
]


PRE_EPOCH_TIME = datetime(1969, 7, 20, 20, 17)
STREAMED_TICKS = [
    (2, "OLD", 125.0, PRE_EPOCH_TIME, 1, at_minute(0)),
    (1, "OLD", 100.0, PRE_EPOCH_TIME, 1, at_minute(0)),
    tick(3, "A", 100.0, "13:00:50"),
    tick(4, "A", 102.0, "13:01:00"),
    tick(5, "CLOCK", 1.0, "13:01:35"),
]
