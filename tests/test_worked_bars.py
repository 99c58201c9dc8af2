"""Check stored bar and alert queries against hand-computed results, covering ties, nulls and boundaries."""

import math
from datetime import date

from pytest import approx

from tests.build import (
    at,
    bars,
    emission_row,
    make_df,
    at_minute,
    collect_sorted_rows,
    tick,
)
from tickloom.plans import audits, store

DAY = 24 * 60
TODAY = date(2026, 5, 10)


def alerts(*rows):
    return make_df("stored_anomalies", rows)


def test_rollup_skips_nulls_and_excludes_period_end(run_on):
    bars_df = bars(
        [
            ("A", at_minute(0), None, 2, 9, 1),
            ("A", at_minute(4), 3, None, 0.5, 4),
            ("A", at_minute(5), 5, 6),
        ]
    )
    assert collect_sorted_rows(run_on(store.bar_rollup, stored_bars=bars_df)) == [
        ("1d", "A", at("00:00"), 3, 9, 1, 6, 12, 3),
        ("1h", "A", at_minute(0), 3, 9, 1, 6, 12, 3),
        ("5m", "A", at_minute(0), 3, 9, 1, 2, 8, 2),
        ("5m", "A", at_minute(5), 5, 6, 5, 6, 4, 1),
    ]


def test_follow_through_looks_exactly_five_minutes_ahead(run_on):
    bars_df = bars(
        ("A", at_minute(minute), 1, close)
        for minute, close in {0: 1, 1: 50, 2: 0, 5: 125, 6: 999}.items()
    )
    moves = [
        (0, 3, 100),
        (0, -3, 100),
        (0, 3, 125),
        (6, 3, 100),
        (0, 0, 100),
        (0, 3, None),
    ]
    alerts_df = alerts(
        *(
            (i, "A", at_minute(start), change_pct, 1, close)
            for i, (start, change_pct, close) in enumerate(moves)
        )
    )
    result_df = run_on(
        audits.anomaly_follow_through, stored_bars=bars_df, stored_anomalies=alerts_df
    )
    assert collect_sorted_rows(
        result_df, "id", "later_bars", "later_close", "follow_pct", "outcome"
    ) == [
        (0, 2, 125, 25, "continued"),
        (1, 2, 125, 25, "reversed"),
        (2, 2, 125, 0, "flat"),
        (3, 0, None, None, "no_data"),
    ]


def test_anomaly_log_audit_distinguishes_all_four_states(run_on):
    prices = [(100, 102), (100, 75), (0, 5), (100, 101.99)]
    bars_df = bars(("A", at_minute(minute), *bar) for minute, bar in enumerate(prices))
    alerts_df = alerts(
        (9, "A", at_minute(1)),
        (7, "A", at_minute(1)),
        (3, "A", at_minute(2)),
        (4, "a", at_minute(0)),
    )
    assert collect_sorted_rows(
        run_on(
            audits.anomaly_log_audit, stored_bars=bars_df, stored_anomalies=alerts_df
        )
    ) == [
        ("A", at_minute(0), "unlogged", 0, None, 2),
        ("A", at_minute(1), "confirmed", 2, 7, -25),
        ("A", at_minute(2), "outdated", 1, 3, None),
        ("a", at_minute(0), "orphan", 1, 4, None),
    ]


def test_reconciliation_rounds_half_up_and_is_limited_to_archive_time_range(run_on):
    ticks_df = make_df(
        "ticks", [tick(1, "A", 1.005, f"13:0{minute}") for minute in range(4)]
    )
    bar_rows = [
        ("A", at_minute(minute), 1.01, close, 1.01, 1.01, count)
        for minute, close, count in ((0, 1.01, 1), (1, 1.01, 2))
    ]
    bar_rows += [
        ("A", at_minute(2), 1.01, None, 1.01, 1.01, 1),
        ("B", at_minute(3), 1, 1),
        ("B", at_minute(4), 1, 1),
    ]
    assert collect_sorted_rows(
        run_on(audits.bar_reconcile, ticks=ticks_df, stored_bars=bars(bar_rows))
    ) == [
        ("A", at_minute(0), "match", 1, 1, True),
        ("A", at_minute(1), "differs", 1, 2, True),
        ("A", at_minute(2), "differs", 1, 1, False),
        ("A", at_minute(3), "missing", 1, None, None),
        ("B", at_minute(3), "orphan", 0, 4, None),
    ]


def test_upsert_guard_audit_detects_ignored_corrections_and_stale_replays(run_on):
    snapshots = [
        ("IGNORED", (10, 11, 10, 11, 2, 1, 2)),
        ("IGNORED", (9, 11, 9, 11, 3, 0, 2)),
        ("STALE", (10, 12, 10, 12, 3, 1, 3)),
        ("STALE", (10, 11, 10, 11, 2, 1, 2)),
        ("STALE", (10, 11, 10, None, 9, 1, 9)),
        ("RIGHT", (10, 11, 10, 11, 2, 1, 2)),
        ("RIGHT", (10, 15, 10, 15, 2, 1, None)),
    ]
    emissions_df = make_df(
        "bar_emissions",
        [emission_row(i, *snapshot) for i, snapshot in enumerate(snapshots)],
    )
    assert collect_sorted_rows(
        run_on(audits.upsert_guard_audit, bar_emissions=emissions_df)
    ) == [
        ("IGNORED", at("13:11"), "open,low,event_count", 1, 2, 1),
        ("STALE", at("13:11"), "close,event_count", 2, 2, 0),
    ]
